"""Plan shapes: top lists are bounded selections, counting stays in the JVM, the report reads input once."""

from __future__ import annotations

import re

import pytest

from logkiln.plans import caching, navigation, report, rollups, traffic
from logkiln.plans.common import parsed_lines
from logkiln.sources.lines import ACCESS_LINES_SCHEMA
from logkiln.streaming import visitors

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "MapInPandas", "FlatMapGroupsInPandas")


def executed_plan(df) -> str:
    """The plan that ran, as adaptive execution left it."""
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]


def test_top_lists_plan_as_bounded_selection(spark, sf_small):
    for job in (traffic.top_ips, traffic.bottom_status_codes, traffic.top_dates_hour, traffic.top_uris):
        plan = executed_plan(job(spark, sf_small))
        assert "TakeOrderedAndProject" in plan, job.__name__
        assert not any(node in plan for node in PYTHON_NODES), job.__name__


def test_counting_jobs_have_no_python_and_no_sort_aggregate(spark, sf_small):
    for job in (traffic.hits_by_ip, traffic.hits_by_hour, traffic.unique_ips, traffic.bytes_by_status):
        plan = executed_plan(job(spark, sf_small))
        assert not any(node in plan for node in PYTHON_NODES), job.__name__
        assert "SortAggregate" not in plan, job.__name__


def test_report_reads_the_line_table_once(spark, sf_small):
    from logkiln.operators.parse import parse_access_log
    from logkiln.operators.report import report_aggregate, report_inputs
    from logkiln.sources.lines import access_lines

    # One counting pass over the lines, whose result is kept; the report reads only that.
    lines = access_lines(spark, sf_small)
    assert executed_plan(report_aggregate(report_inputs(parse_access_log(lines), "none"))).count("FileScan") == 1
    assert "FileScan" not in executed_plan(report.analyze_lines(lines))


def test_merging_reads_the_rollups_once(spark, sf_small):
    assert executed_plan(rollups.merge_rollups(spark, sf_small)).count("FileScan") == 1


@pytest.fixture
def one_line(spark, tmp_path):
    """A folder whose line table holds one line, made up for the test, twice."""
    line = '10.0.0.1 - - [03/Mar/2025:10:00:00 +0000] "GET / HTTP/1.1" 200 5 "-" "An agent"'
    spark.createDataFrame([(1, 1, line, None)] * 2, ACCESS_LINES_SCHEMA).write.parquet(f"{tmp_path}/access_lines.parquet")
    return str(tmp_path)


def test_whole_agent_is_read_in_one_pass(spark, one_line):
    plan = parsed_lines(spark, one_line, unquote=True)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("{11}") == 1  # the pattern that skips the tokens before the agent


STREAMS = [
    visitors.visited_pages,
    visitors.errors_and_successes,
]


@pytest.mark.parametrize("stream", STREAMS, ids=lambda stream: stream.__name__)
def test_streams_shuffle_only_what_they_keep_of_a_line(spark, one_line, stream):
    rows = stream(spark.read.parquet(f"{one_line}/access_lines.parquet"))
    plan = rows._jdf.queryExecution().analyzed().toString()
    assert rows.count() == 1 and plan.index("Deduplicate") < plan.index("Generate")


def kept_plans(monkeypatch, module) -> list[str]:
    """The plans of what ``module`` keeps in the shared folder from now on."""
    plans, keep = [], module.checkpointed

    def kept(df):
        plans.append(df._jdf.queryExecution().optimizedPlan().toString())
        return keep(df)

    monkeypatch.setattr(module, "checkpointed", kept)
    return plans


def test_each_round_of_ranks_reads_the_ranks_before_it_once(spark, monkeypatch):
    plans = kept_plans(monkeypatch, navigation)
    edges = spark.createDataFrame([("a", "b", 1.0), ("b", "c", 2.0), ("b", "a", 1.0)], "src STRING, dst STRING, weight DOUBLE")
    navigation.pagerank(edges, check_every=5)
    assert max(plan.count("LogicalRDD") for plan in plans) <= 2 * 5 + 1  # the links and the nodes in each round


def test_cache_replay_drops_copies_without_method_and_status(spark, one_line):
    plan = caching.edge_cache_savings(spark, one_line)._jdf.queryExecution().optimizedPlan().toString()
    assert re.search("Aggregate [^\n]*line_no", plan) and not re.search("Aggregate [^\n]*(method|status)", plan)
