"""Line parsing: every field rule, every error code, both quoting modes, odd input."""

from __future__ import annotations

import datetime as dt
import ipaddress
import random

from pyspark.sql import functions as F

from logkiln.operators.parse import parse_access_log
from logkiln.functions.ipaddr import canonical_ip, network
from logkiln.functions.logtime import parse_log_time

GOOD = ('192.168.1.100 - - [25/Dec/2023:10:30:45 +0000] "GET /api/users HTTP/1.1" 200 1234 '
        '"https://example.com" "Mozilla/5.0"')


def parse_one(spark, line, unquote=False):
    return parse_many(spark, [line], unquote)[0]


def parse_many(spark, lines, unquote=False):
    df = spark.createDataFrame([(1, i, v) for i, v in enumerate(lines)], "file_id BIGINT, line_no BIGINT, value STRING")
    rows = parse_access_log(df, unquote=unquote).collect()
    return [r.asDict() for r in sorted(rows, key=lambda r: r["line_no"])]


def replace_token(line, i, new):
    toks = line.split(" ")
    toks[i] = new
    return " ".join(toks)


def cut(line, n):
    return " ".join(line.split(" ")[:n])


def test_good_line_fields(spark):
    r = parse_one(spark, GOOD)
    assert r["error"] is None
    assert r["ip"] == "192.168.1.100"
    assert r["user"] == "-"
    assert r["ts"] == dt.datetime(2023, 12, 25, 10, 30, 45)
    assert r["local_ts"] == dt.datetime(2023, 12, 25, 10, 30, 45)
    assert r["tz_offset_min"] == 0
    assert (r["method"], r["uri"], r["protocol"]) == ('"GET', "/api/users", 'HTTP/1.1"')
    assert (r["status"], r["resp_bytes"]) == (200, 1234)
    assert r["referrer"] == '"https://example.com"'
    assert r["user_agent"] == '"Mozilla/5.0"'
    assert r["line"] == GOOD


ERROR_CASES = [
    ("", "ip_empty"),
    ("   ", "ip_empty"),
    (replace_token(GOOD, 8, "abc"), "status_invalid"),
    (replace_token(GOOD, 9, "abc"), "bytes_invalid"),
    (GOOD.replace("[25/Dec/2023:10:30:45 +0000]", "[invalid-date]"), "date_invalid"),
    (GOOD.replace(" ", "\t"), "ip_invalid"),
    (replace_token(GOOD, 0, "999.1.1.1"), "ip_invalid"),
    (replace_token(GOOD, 0, "01.2.3.4"), "ip_invalid"),
    (replace_token(GOOD, 0, "1.2.3.4:80"), "ip_invalid"),
    (replace_token(GOOD, 0, "example.com"), "ip_invalid"),
    (cut(GOOD, 1), "user_empty"),
    (cut(GOOD, 3), "date_invalid"),
    (cut(GOOD, 5), "method_empty"),
    (cut(GOOD, 6), "uri_empty"),
    (cut(GOOD, 7), "protocol_empty"),
    (cut(GOOD, 8), "status_invalid"),
    (cut(GOOD, 9), "bytes_invalid"),
    (cut(GOOD, 10), "referrer_empty"),
    (cut(GOOD, 11), "user_agent_empty"),
    (GOOD.replace("25/Dec/2023", "31/Feb/2023"), "date_invalid"),
    (replace_token(GOOD, 8, "65536"), "status_invalid"),
    (replace_token(GOOD, 8, "+200"), "status_invalid"),
    (replace_token(GOOD, 8, "-1"), "status_invalid"),
    (replace_token(GOOD, 9, "4294967296"), "bytes_invalid"),
    (replace_token(GOOD, 9, "-"), "bytes_invalid"),
    (GOOD.replace("/api/users", "/api/my users"), "status_invalid"),
    (GOOD.replace('"GET /api/users HTTP/1.1"', '"-"'), "status_invalid"),
]


def test_error_codes(spark):
    for unquote in (False, True):
        got = parse_many(spark, [line for line, _ in ERROR_CASES], unquote)
        for (line, error), r in zip(ERROR_CASES, got):
            assert r["error"] == error, (line, r["error"])
            assert r["ip"] is None and r["status"] is None and r["ts"] is None


VALID_CASES = [
    GOOD.replace(" ", "  "),
    GOOD.replace("[", "").replace("]", ""),
    GOOD + " extra fields rt=0.1",
    replace_token(GOOD, 8, "0"),
    replace_token(GOOD, 8, "0200"),
    replace_token(GOOD, 8, "65535"),
    replace_token(GOOD, 9, "4294967295"),
    GOOD.replace("Dec", "DEC"),
]


def test_valid_variants(spark):
    for line, r in zip(VALID_CASES, parse_many(spark, VALID_CASES)):
        assert r["error"] is None, (line, r["error"])


def test_ipv6_canonical_and_offset(spark):
    r = parse_one(spark, replace_token(GOOD, 0, "2001:DB8:0:0:0:0:0:1"))
    assert r["ip"] == "2001:db8::1"
    r = parse_one(spark, GOOD.replace("+0000", "+0530"))
    assert r["ts"] == dt.datetime(2023, 12, 25, 5, 0, 45)
    assert r["local_ts"] == dt.datetime(2023, 12, 25, 10, 30, 45)
    assert r["tz_offset_min"] == 330
    assert parse_one(spark, GOOD.replace("+0000", "-0800"))["tz_offset_min"] == -480


def test_agent_modes_and_carriage_return(spark):
    line = GOOD.replace('"Mozilla/5.0"', '"Mozilla/5.0 (X11; Linux)"')
    assert parse_one(spark, line)["user_agent"] == '"Mozilla/5.0'
    r = parse_one(spark, line, unquote=True)
    assert r["user_agent"] == "Mozilla/5.0 (X11; Linux)"
    assert (r["method"], r["protocol"], r["referrer"]) == ("GET", "HTTP/1.1", "https://example.com")
    crlf = parse_one(spark, GOOD + "\r")
    assert crlf["error"] is None and crlf["user_agent"] == '"Mozilla/5.0"\r'
    # Both modes accept and reject the same lines.
    assert parse_one(spark, cut(GOOD, 11), unquote=True)["error"] == "user_agent_empty"


def test_session_time_zone_does_not_change_values(spark):
    df = spark.createDataFrame([(1, 1, GOOD.replace("10:30:45 +0000", "02:30:00 -0500").replace("25/Dec", "10/Mar"))],
                               "file_id BIGINT, line_no BIGINT, value STRING")
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        ny = parse_access_log(df).select(F.unix_seconds("ts").alias("s"), F.hour("local_ts").alias("h")).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    utc = parse_access_log(df).select(F.unix_seconds("ts").alias("s"), F.hour("local_ts").alias("h")).first()
    assert ny == utc and utc["h"] == 2


def _random_ipv6(rng):
    groups = [rng.choice([0, 0, 0, rng.randrange(1 << 16)]) for _ in range(8)]
    addr = ipaddress.IPv6Address(":".join(f"{g:x}" for g in groups))
    spellings = [addr.exploded, addr.compressed, addr.exploded.upper(), addr.compressed.upper(),
                 ":".join(f"{g:x}" for g in groups)]
    return rng.choice(spellings), addr.compressed


def test_ipv6_matches_python_ipaddress(spark):
    rng = random.Random(3)
    cases = [_random_ipv6(rng) for _ in range(400)]
    # Invalid spellings, made up for the test.
    bad = ["1::2::3", "12345::1", "1:2:3:4:5:6:7:8:9", ":1:2", "g::1", "1:2:3:4:5:6:7::8", "::ffff:1.2.3.4", "fe80::1%eth0"]
    rows = [(raw, want) for raw, want in cases] + [(b, None) for b in bad]
    df = spark.createDataFrame(rows, "raw STRING, want STRING")
    got = df.select("raw", "want", canonical_ip(F.col("raw")).alias("got")).collect()
    wrong = [(r["raw"], r["want"], r["got"]) for r in got if r["want"] != r["got"]]
    assert not wrong, wrong[:5]


def test_network_of_an_address(spark):
    cases = [("10.1.2.34", "10.1.2.0"), ("2001:db8:7:1::9", "2001:db8:7::"), ("2001:db8::1", "2001:db8::"), ("::1", "::"),
             ("::3:4:5:6:7:8", "0:0:3::"), ("1::4:5:6:7:8", "1::")]
    df = spark.createDataFrame(cases, "ip STRING, want STRING")
    for row in df.withColumn("got", network(F.col("ip"))).collect():
        assert row.got == str(ipaddress.ip_address(row.want)), row


def test_parse_log_time_rules(spark):
    df = spark.createDataFrame(
        [("25/Dec/2023:10:30:45 +0000",), ("25/dec/2023:10:30:45 +0000",), ("invalid-date",), (None,),
         ("29/Feb/2024:00:00:00 +0000",), ("29/Feb/2023:00:00:00 +0000",), ("25/Dec/2023:24:00:00 +0000",),
         ("5/Dec/2023:10:30:45 +0000",)],
        "raw STRING",
    )
    got = [r["t"]["ts"] for r in df.select(parse_log_time(F.col("raw")).alias("t")).collect()]
    assert got[0] == got[1] == dt.datetime(2023, 12, 25, 10, 30, 45)
    assert got[2] is None and got[3] is None
    assert got[4] == dt.datetime(2024, 2, 29) and got[5] is None and got[6] is None and got[7] is None


def test_parse_plan_is_one_codegen_stage_without_python(spark):
    df = spark.createDataFrame([(1, 1, GOOD)], "file_id BIGINT, line_no BIGINT, value STRING")
    plan = parse_access_log(df).where(F.col("error").isNull())._jdf.queryExecution().executedPlan().toString()
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan
    assert plan.count("split(value") == 1
