"""Requests rescued from rejected lines, replayed through a cache and followed live, against plain Python."""

from __future__ import annotations

import datetime as dt
import os
import re
from collections import defaultdict

import pytest
from conftest import data_dir
from pyspark.sql import functions as F
from test_restarts import replay_last_batch

from logkiln.functions.ipaddr import canonical_ip
from logkiln.functions.logtime import parse_log_time
from logkiln.operators.recover import recover_requests
from logkiln.plans import caching
from logkiln.plans.common import requests
from logkiln.streaming import visitors

COLUMNS = ["ip", "ts", "method", "uri", "status", "resp_bytes"]


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables(request, spark):
    path = data_dir(request.param)
    return path, requests(spark, path, COLUMNS, unquote=True).collect()


def replayed(reqs, lifetime_s=3600):
    """uri -> requests, fetches, saved bytes; one request after the other."""
    found, fetched = {}, {}
    for r in sorted(reqs, key=lambda r: (r.ts, r.file_id, r.line_no)):
        n, fetches, saved = found.get(r.uri, (0, 0, 0))
        if r.uri not in fetched or (r.ts - fetched[r.uri]).total_seconds() > lifetime_s:
            fetched[r.uri] = r.ts
            found[r.uri] = n + 1, fetches + 1, saved
        else:
            found[r.uri] = n + 1, fetches, saved + r.resp_bytes
    return found


def test_edge_cache_savings(spark, tables):
    path, reqs = tables
    want = replayed([r for r in reqs if r.method == "GET" and r.status == 200])
    found = {r.uri: (r.requests, r.fetches, r.saved_bytes) for r in caching.edge_cache_savings(spark, path).collect()}
    assert found == want and want


def test_cached_responses_expire_after_their_fetch_not_after_their_last_use(spark):
    seconds = [0, 0, 10, 11, 20, 21, 22, 40]  # with a lifetime of 10 s, 0, 11, 22 and 40 are fetched
    start = dt.datetime(2025, 3, 3)
    rows = [(1, i, "/a", start + dt.timedelta(seconds=s), 1 << i) for i, s in enumerate(seconds)]
    reqs = spark.createDataFrame(rows, "file_id long, line_no long, uri string, ts timestamp, resp_bytes long")
    saved = sum(1 << i for i in (1, 2, 4, 5))
    assert [tuple(r) for r in caching.cache_savings(reqs, 10).collect()] == [("/a", 8, 4, saved)]
    assert caching.cache_savings(reqs.limit(0), 10).collect() == []


def test_replay_goes_on_where_the_last_part_ended():
    import pandas as pd

    whole = pd.DataFrame({"uri": ["/a"] * 6 + ["/b"] * 2, "second": [0, 5, 11, 20, 22, 23, 23, 40], "n": 1, "bytes": 3, "first_bytes": 3})
    for size in (1, 3, 8):
        parts = [whole[k : k + size] for k in range(0, 8, size)]
        found = pd.concat(caching.replay(parts, 10)).groupby("uri").sum()
        assert found.values.tolist() == [[6, 3, 9], [2, 2, 0]]


def quoted(text):
    """The text up to the first quote before a gap or the end, and what follows; None if there is none."""
    if text.startswith('"'):
        for i in range(1, len(text)):
            if text[i] == '"' and text[i + 1 : i + 2] in ("", " ", "\t"):
                return text[1:i], text[i + 1 :]
    return None, ""


def by_hand(line):
    """The fields of a line as text, read from left to right; None if they can't be read."""
    line = line[:-1] if line.endswith("\r") else line
    fields, rest = [], line.lstrip(" \t")
    for _ in range(3):
        field, gap, rest = re.fullmatch(r"(?s)([^ \t]*)([ \t]*)(.*)", rest).groups()
        if not field or not gap:
            return None
        fields.append(field)
    inside, closed, rest = rest.partition("]")
    time = re.split(r"[ \t]+", inside[1:])
    if not inside.startswith("[") or not closed or len(time) != 2 or rest[:1] not in (" ", "\t"):
        return None
    request, rest = quoted(rest.lstrip(" \t"))
    words = re.split(r"[ \t]+", (request or "").strip(" \t"))
    numbers = re.match(r"[ \t]+([^ \t]+)[ \t]+([^ \t]+)", rest)
    if len(words) < 3 or not words[-1].startswith("HTTP/") or not numbers:
        return None
    uri = request.strip(" \t")[len(words[0]) : -len(words[-1])].strip(" \t")
    status, size = (("0" if n == "-" and k else n) for k, n in enumerate(numbers.groups()))
    if not all(re.fullmatch("[0-9]+", n) for n in (status, size)) or int(status) > 65535 or int(size) > 4294967295:
        return None
    rest = rest[numbers.end() :]
    referrer, rest = quoted(rest.lstrip(" \t"))
    agent, _ = quoted(rest.lstrip(" \t"))
    return fields[0], fields[2], " ".join(time), words[0], uri, words[-1], int(status), int(size), referrer, agent


def recovered_by_hand(spark, rejected):
    """The same, with addresses and times read by the library."""
    read = [(r.file_id, r.line_no, r.error, *by_hand(r.line)) for r in rejected.collect() if by_hand(r.line)]
    schema = """file_id long, line_no long, error string, _ip string, user string, _time string, method string, uri string,
        protocol string, status int, resp_bytes long, referrer string, user_agent string"""
    typed = spark.createDataFrame(read, schema).withColumns({"ip": canonical_ip(F.col("_ip")), "_t": parse_log_time(F.col("_time"))})
    return typed.select("*", "_t.*").where("ip is not null and ts is not null")


HEAD = "10.0.0.1 - ann [03/Mar/2025:10:00:00 +0000]"
# Invented lines, each with the URI, referrer and agent that can be read, or None.
LINES = [
    (f'{HEAD} "GET /a?q=1 or  1=1 HTTP/1.1" 200 5 "-" "x y"', ("/a?q=1 or  1=1", "-", "x y")),
    (f' \t{HEAD}\t"GET /a"b HTTP/1.1"  404 -', ('/a"b', None, None)),
    (f'{HEAD} "GET /a b HTTP/1.1" 200 5 "ref" agent\r', ("/a b", "ref", None)),
    (f'{HEAD} "GET /a b HTTP/1.1" 200 5 ref "agent"', ("/a b", None, None)),
    (f'{HEAD} "GET /a b HTTP/1.1" 200 5 "" "open', ("/a b", "", None)),
    (f'{HEAD} "GET /a\nb HTTP/1.1" 200 5 "r" "a" more', ("/a\nb", "r", "a")),
    (f'{HEAD} "GET /a HTTP/1.1" 2000000 5 "r" "a"', None),
    (f'{HEAD} "GET HTTP/1.1" 200 5 "r" "a"', None),
    (f'{HEAD} "GET /a b" 200 5 "HTTP/1.1" "a"', None),
    (f'{HEAD} "GET /a b HTTP/1.1" 200 5\r\r', None),
    (HEAD.replace("03/", "32/") + ' "GET /a b HTTP/1.1" 200 5', None),
    ("", None),
    ('"' * 20000 + " " * 20000, None),
]


def test_lines_read_by_brackets_and_quotes(spark):
    rows = [(1, i, line, "x") for i, (line, _) in enumerate(LINES)]
    rejected = spark.createDataFrame(rows, "file_id long, line_no long, line string, error string")
    found = {r.line_no: (r.uri, r.referrer, r.user_agent) for r in recover_requests(rejected).collect()}
    assert found == {i: want for i, (_, want) in enumerate(LINES) if want}
    assert {r.line_no for r in recovered_by_hand(spark, rejected).collect()} == set(found)


@pytest.fixture
def landing(spark, tables, tmp_path):
    """The lines in three files, dealt out by line so that each brings late lines, some of them twice."""
    lines = spark.read.parquet(f"{tables[0]}/access_lines.parquet")
    for k in range(3):
        here = F.pmod(F.xxhash64("file_id", "line_no"), F.lit(4)).isin(k, 3)  # a quarter comes in every file
        lines.where(here).coalesce(1).write.parquet(f"{tmp_path}/landing/p{k}")
    return f"{tmp_path}/landing/*"


def test_retries_after_errors(spark, tables, landing, tmp_path):
    successes = defaultdict(list)
    for r in tables[1]:
        if 200 <= r.status < 400:
            successes[r.ip, r.method, r.uri].append(r.ts)
    want = set()
    for r in tables[1]:
        if 500 <= r.status < 600:
            later = [ts for ts in successes[r.ip, r.method, r.uri] if 0 < (ts - r.ts).total_seconds() <= 1800]
            want.add((r.file_id, r.line_no, r.ip, r.uri, r.ts, r.status, min(later, default=None)))
    for _ in range(2):
        visitors.run_error_retries(spark, landing, f"{tmp_path}/out", f"{tmp_path}/ck", max_files_per_trigger=1)
        found = visitors.retried_errors(spark, f"{tmp_path}/out").collect()
        assert len(found) == len(want) and set(map(tuple, found)) == want
        replay_last_batch(f"{tmp_path}/ck")
    assert want


def test_first_retry_in_time_counts(spark):
    start = dt.datetime(2025, 3, 3, 9, 59, 59)
    seconds = [(0, 500), (0, 200), (1800, 503), (1800, 200), (3601, 304), (9000, 599), (10801, 200)]
    rows = [(1, i, "10.0.0.1", "GET", "/a", start + dt.timedelta(seconds=s), status) for i, (s, status) in enumerate(seconds)]
    found = visitors.next_success(spark.createDataFrame(rows, visitors.OUTCOMES), 1800).collect()
    assert {r.line_no: r.recovered_at and (r.recovered_at - start).seconds for r in found} == {0: 1800, 2: None, 5: None}


def test_streams_without_requests(spark, tmp_path):
    from logkiln.sources.lines import ACCESS_LINES_SCHEMA

    rows = [(1, 1, "no request", dt.datetime(2025, 3, 3))]
    spark.createDataFrame(rows, ACCESS_LINES_SCHEMA).write.parquet(f"{tmp_path}/access_lines.parquet")
    assert visitors.stream_client_sessions(spark, str(tmp_path)).collect() == []
    assert visitors.stream_error_retries(spark, str(tmp_path)).collect() == []
