"""Operators on small hand-built inputs: the report over text logs, top-N, weighted keys, merge."""

from __future__ import annotations

import os
import tempfile

import pytest

from logkiln.operators import hits as H
from logkiln.plans.report import analyze
from logkiln.sources.size import input_size

ROW = {
    "a": ("192.168.1.100", "25/Dec/2023:10:30:45", "GET", "/api/users", 200, 1234, "Mozilla/5.0"),
    "b": ("192.168.1.101", "25/Dec/2023:10:31:45", "POST", "/api/users", 201, 567, "Mozilla/5.0"),
    "c": ("192.168.1.100", "25/Dec/2023:10:32:45", "GET", "/api/posts", 404, 123, "Mozilla/5.0"),
    "d": ("192.168.1.102", "25/Dec/2023:10:33:45", "GET", "/api/users", 200, 1234, "Chrome/5.0"),
    "e": ("192.168.1.101", "25/Dec/2023:11:30:45", "POST", "/api/users", 201, 567, "Mozilla/5.0"),
    "f": ("192.168.1.102", "26/Dec/2023:10:30:45", "GET", "/api/posts", 404, 123, "Mozilla/5.0"),
}


def line(key):
    ip, t, m, u, s, b, a = ROW[key]
    return f'{ip} - - [{t} +0000] "{m} {u} HTTP/1.1" {s} {b} "https://example.com" "{a}"'


def write_log(lines, final_newline=False):
    folder = tempfile.mkdtemp(prefix="logkiln-log-")
    path = os.path.join(folder, "access.log")
    with open(path, "w") as fh:
        fh.write("\n".join(lines) + ("\n" if final_newline else ""))
    return path


def report_of(spark, lines, final_newline=False, **kw):
    return analyze(spark, write_log(lines, final_newline), **kw).first()


def test_report_valid_lines(spark):
    r = report_of(spark, [line(k) for k in "abcd"], desc=True, dates_by="hour")
    assert (r.totalRequests, r.uniqueIps, r.uniqueUserAgents, r.processingStats.parseErrors) == (4, 3, 2, 0)
    assert len(r.ips) == 3 and (r.ips[0].key, r.ips[0].hits) == ("192.168.1.100", 2)
    assert len(r.codes) == 3 and (r.codes[0].key, r.codes[0].hits) == (200, 2)
    assert len(r.dates) == 1 and r.dates[0].key == "2023-12-25T10:00:00Z"
    assert r.timeRange.start == "2023-12-25T10:30:45Z" and r.timeRange.end == "2023-12-25T10:33:45Z"
    assert r.userAgents is None and [c.key for c in r.statusCodes] == [200, 201, 404]


def test_report_invalid_mixed_day_and_ascending(spark):
    # Invalid lines, made up for the test.
    r = report_of(spark, ["invalid entry 1", "invalid entry 2"], final_newline=True, dates_by="hour")
    assert (r.totalRequests, r.uniqueIps, r.uniqueUserAgents, r.processingStats.parseErrors) == (0, 0, 0, 2)
    assert list(r.ips) == [] and r.timeRange.start is None and r.timeRange.end is None
    r = report_of(spark, [line("a"), "invalid log entry", line("b")])
    assert (r.totalRequests, r.processingStats.parseErrors, r.uniqueUserAgents) == (2, 1, 1)
    r = report_of(spark, [line(k) for k in "aef"], dates_by="day")
    assert r.totalRequests == 3 and len(r.dates) == 2
    r = report_of(spark, [line(k) for k in "abc"], desc=False, dates_by="hour")
    assert [ip.hits for ip in r.ips] == [1, 2]


def test_report_parameters_and_missing_path(spark):
    with pytest.raises(ValueError):
        analyze(spark, "/nonexistent/never-read.log", top=0)
    with pytest.raises(ValueError):
        analyze(spark, "/nonexistent/never-read.log", dates_by="week")
    with pytest.raises(Exception):
        analyze(spark, "/nonexistent/missing.log").first()


def test_report_counts_all_keys_and_file_size(spark):
    lines = [line("a").replace("192.168.1.100", f"10.0.0.{i}") for i in range(12)]
    path = write_log(lines)
    r = analyze(spark, path, top=10).first()
    assert r.uniqueIps == 12 and len(r.ips) == 10
    assert [ip.key for ip in r.ips] == sorted(ip.key for ip in r.ips)  # equal counts in key order
    assert input_size(spark, path).first().bytes == os.path.getsize(path)
    # A tiny split size gives the same report.
    spark.conf.set("spark.sql.files.maxPartitionBytes", "256")
    try:
        again = analyze(spark, path, top=10).first()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert again == r


def test_report_empty_file(spark):
    path = write_log([])
    r = analyze(spark, path).first()
    assert r.totalRequests == 0 and list(r.ips) == [] and r.timeRange.start is None


def hits_df(spark, pairs):
    return spark.createDataFrame(pairs, "key STRING, hits BIGINT")


def test_top_hits_both_directions(spark):
    df = hits_df(spark, [("a", 10), ("b", 30), ("c", 20), ("d", 5)])
    assert [r.key for r in H.top_hits(df, ["key"], 3, True).collect()] == ["b", "c", "a"]
    assert [r.key for r in H.top_hits(df, ["key"], 3, False).collect()] == ["d", "a", "c"]
    assert H.top_hits(hits_df(spark, []), ["key"], 10).count() == 0
    assert H.top_hits(hits_df(spark, [("a", 10), ("b", 20)]), ["key"], 5).count() == 2
    ranked = H.ranked_top(df, ["key"], 2).collect()
    assert [(r["rank"], r.key) for r in ranked] == [(1, "b"), (2, "c")]
    with pytest.raises(ValueError):
        H.top_hits(df, ["key"], 0)


def test_weighted_top_keys(spark):
    df = spark.createDataFrame([("a", 5), ("a", 1), ("b", 1)], "key STRING, weight BIGINT")
    assert {r.key: r.weight for r in H.weighted_top_keys(df, ["key"], "weight").collect()} == {"a": 6, "b": 1}
    df = spark.createDataFrame([("a", 5), ("b", 10), ("c", 3), ("d", 8), ("e", 1)], "key STRING, weight BIGINT")
    assert [r.key for r in H.weighted_top_keys(df, ["key"], "weight", 3).collect()] == ["b", "d", "a"]
    assert H.weighted_top_keys(df, ["key"], "weight", 10).count() == 5
    assert [r.key for r in H.weighted_top_keys(df, ["key"], "weight", 3, desc=False).collect()] == ["e", "c", "a"]
