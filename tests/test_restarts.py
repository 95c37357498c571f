"""Reruns, restarts and odd input: nothing is lost, counted twice or taken from an earlier run."""

import datetime as dt
import os
import subprocess
import sys

import pytest
from pyspark.sql import functions as F

from logkiln.plans import ingest, navigation, report
from logkiln.session import job_dir, shared_dir
from logkiln.sources.lines import ACCESS_LINES_SCHEMA


def line(i, day=3, hour=10, status=200):
    """An invented log line."""
    return f'10.0.0.{i % 250} - - [{day:02d}/Mar/2025:{hour:02d}:00:{i % 60:02d} +0000] "GET /p{i} HTTP/1.1" {status} 10 "-" "agent"'


@pytest.fixture
def tables(spark, tmp_path):
    """Writes invented line and file tables; each call replaces the lines."""

    def write(values, name="tables"):
        folder = tmp_path / name
        rows = [(1 + i % 2, i, value, dt.datetime(2025, 3, 3, 12)) for i, value in enumerate(values)]
        spark.createDataFrame(rows, ACCESS_LINES_SCHEMA).coalesce(1).write.mode("overwrite").parquet(f"{folder}/access_lines.parquet")
        files = [(k, f"web{k}", "/log", dt.datetime(2025, 3, 3), None, False) for k in (1, 2)]
        spark.createDataFrame(files, "file_id long, host string, path string, opened_at timestamp, rotated_at timestamp, gzip boolean").write.mode("overwrite").parquet(f"{folder}/log_files.parquet")
        return str(folder)

    return write


def test_incremental_ingest_takes_lines_that_arrive_later_the_same_day(spark, tables):
    assert ingest.ingest_incremental(spark, tables([line(i) for i in range(5)])).count() == 5
    grown = tables([line(i) for i in range(10)])
    assert ingest.ingest_incremental(spark, grown).count() == 10
    assert ingest.ingest_incremental(spark, grown).count() == 10


def test_incremental_ingest_reads_only_new_files(spark, tables, tmp_path, monkeypatch):
    read = []
    run = ingest.IncrementalIngest.run

    def noted(self, run_id, lines, **options):
        read.append(lines.count())
        return run(self, run_id, lines, **options)

    monkeypatch.setattr(ingest.IncrementalIngest, "run", noted)
    folder, target = tables([line(i) for i in range(5)]), str(tmp_path / "requests")
    lines = spark.read.parquet(f"{folder}/access_lines.parquet")
    for copies, want in ((0, 5), (0, 5), (1, 10), (0, 10)):
        if copies:  # one line comes again and five are new
            more = lines.withColumn("line_no", F.col("line_no") + 100).union(lines.limit(1))
            more.coalesce(1).write.mode("append").parquet(f"{folder}/access_lines.parquet")
        assert ingest.ingest_incremental(spark, folder, target).count() == want
    assert read == [5, 6]


def test_daily_reports_return_only_days_of_the_input(spark, tables):
    assert report.daily_reports(spark, tables([line(i, day=3 + i % 2) for i in range(6)])).count() == 2
    assert [r.day for r in report.daily_reports(spark, tables([line(i, day=4) for i in range(6)])).collect()] == [dt.date(2025, 3, 4)]


def test_referrers_with_line_separators_count(spark):
    rows = [(f"https://{navigation.SITE}/a{mark}b", "/c") for mark in ("", "\u2028", "\u0085")]
    assert navigation.transitions(spark.createDataFrame(rows, "referrer string, uri string")).count() == 3


def replay_last_batch(checkpoint):
    """Forget that the last micro-batch was finished, as after a stop just before that was noted."""
    commits = f"{checkpoint}/commits"
    last = max(int(name) for name in os.listdir(commits) if name.isdigit())
    for name in (str(last), f".{last}.crc"):
        if os.path.exists(f"{commits}/{name}"):
            os.remove(f"{commits}/{name}")


def test_a_saved_report_replaces_the_one_before(spark, tables, tmp_path):
    place = str(tmp_path / "report")
    for values in ([line(i) for i in range(3)], [line(9).replace("agent", "caf\u00e9")], ["x"]):
        saved = report.write_report_json(spark, tables(values), place)
        found = report.saved_report(spark, place).collect()
        assert found == saved.collect() and found[0].totalRequests == (0 if values == ["x"] else len(values))
        assert [r.totalRequests for r in spark.read.json(place).collect()] == [found[0].totalRequests]  # a plain reader
        assert [name for name in os.listdir(tmp_path) if name.startswith("report")] == ["report"]


def test_a_plain_local_session_needs_no_settings():
    code = "from logkiln.session import build_session, checkpointed; s = build_session('local[1]'); print(checkpointed(s.range(3)).count())"
    done = subprocess.run([sys.executable, "-c", code], capture_output=True, text=True, timeout=300, cwd=os.path.dirname(os.path.dirname(__file__)))
    assert done.stdout.split() == ["3"], done.stderr[-2000:]


def test_clusters_need_a_shared_folder():
    class Context:
        master = "spark://host:7077"
        getCheckpointDir = staticmethod(lambda: None)

    class Session:
        sparkContext = Context
        conf = {}

    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_dir(Session)


def test_job_folders_of_remote_tables_ignore_the_working_directory(spark, monkeypatch, tmp_path):
    before = job_dir(spark, "x", "s3a://bucket/tables")
    monkeypatch.chdir(tmp_path)
    assert job_dir(spark, "x", "s3a://bucket/tables") == before
