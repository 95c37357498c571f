"""Jobs whose answer SQL cannot state briefly, against plain Python over the same parsed requests."""

from __future__ import annotations

import datetime as dt
import ipaddress
from collections import Counter, defaultdict

import pytest
from conftest import data_dir
from pyspark.sql import functions as F

from logkiln.functions.ipaddr import canonical_ip
from logkiln.plans import networks, sketches, synth
from logkiln.plans.common import requests, with_host
from logkiln.sources.lines import read_table

COLUMNS = ["ip", "user", "ts", "method", "uri", "protocol", "status", "resp_bytes", "referrer", "user_agent"]


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables(request, spark):
    path = data_dir(request.param)
    return path, with_host(requests(spark, path, COLUMNS, unquote=True), spark, path).collect()


def rows(df):
    found = [tuple(row) for row in df.collect()]
    assert len(found) == len(set(found))
    return set(found)


def labels_of(spark, path, table):
    return read_table(spark, path, table).withColumn("ip", F.coalesce(canonical_ip(F.col("ip")), F.col("ip"))).collect()


def latest(found):
    return min(found, key=lambda r: (-r.labeled_at.timestamp(), r.label is None, r.label or "")).label


def test_requests_by_listed_network(spark, tables):
    path, reqs = tables
    said = defaultdict(list)
    for row in read_table(spark, path, "feed_labels").collect():
        head, slash, size = (row.ip or "").partition("/")
        try:
            if slash and (not size.isdecimal() or str(int(size)) != size):
                continue
            said[ipaddress.ip_network(row.ip, strict=False), row.source].append(row)
        except ValueError:
            continue
    listed = {key: latest(found) for key, found in said.items() if latest(found) is not None}
    nets = defaultdict(Counter)
    for ip, n in Counter(r.ip for r in reqs).items():
        address = ipaddress.ip_address(ip)
        around = [net for net, _ in listed if net.version == address.version and address in net]
        if around:
            nets[max(around, key=lambda net: net.prefixlen)][ip] += n
    want = {(str(net), source, label, sum(nets[net].values()), len(nets[net])) for (net, source), label in listed.items() if net in nets}
    assert rows(networks.requests_by_listed_network(spark, path)) == want and want


def test_build_blocklist(spark, tables, tmp_path):
    path, reqs = tables
    said = defaultdict(list)
    for row in labels_of(spark, path, "client_labels"):
        try:
            said[ipaddress.ip_address(row.ip)].append(row)
        except ValueError:
            continue
    hits = Counter(ipaddress.ip_address(r.ip) for r in reqs)
    scanners = {ip for ip, found in said.items() if latest(found) == "scanner"}
    others = (set(said) | set(hits)) - scanners
    blocked = defaultdict(set)
    for ip in scanners:
        sizes = range(24, 33) if ip.version == 4 else range(48, 129)
        nets = (ipaddress.ip_network((ip, size), strict=False) for size in sizes)
        blocked[next(net for net in nets if not any(x.version == ip.version and x in net for x in others))].add(ip)
    want = {(str(net), len(ips), sum(hits[ip] for ip in ips)) for net, ips in blocked.items()}
    place = f"{tmp_path}/list.txt"
    for _ in range(2):
        assert rows(networks.build_blocklist(spark, path, place=place)) == want
        assert open(place).read().splitlines() == sorted(net for net, _, _ in want)


def test_label_at_request_time(spark, tables):
    path, reqs = tables
    said = defaultdict(list)
    for row in labels_of(spark, path, "client_labels"):
        said[row.ip].append(row)

    def then(request):
        known = [row for row in said[request.ip] if row.labeled_at <= request.ts]
        at = max((row.labeled_at for row in known), default=None)
        return latest(known) if known else None, at

    want = {(r.file_id, r.line_no, r.ip, r.ts, *then(r)) for r in reqs}
    assert rows(networks.label_at_request_time(spark, path)) == want


def split_visits(reqs, key):
    by_client = defaultdict(list)
    for r in reqs:
        by_client[key(r)].append(r)
    for client, own in by_client.items():
        own.sort(key=lambda r: r.ts)
        visit = [own[0]]
        for r in own[1:]:
            if (r.ts - visit[-1].ts).total_seconds() > 1800:
                yield client, visit
                visit = []
            visit.append(r)
        yield client, visit


def plain_templates(paths):
    """Piece by piece, as a tree."""
    done = {}

    def grow(group, so_far):
        k = len(so_far)
        for path in group:
            if path.count("/") + 1 == k:
                done[path] = "/".join(so_far)
        group = [path for path in group if path.count("/") + 1 > k]
        pieces = Counter()
        for path in group:
            pieces[path.split("/")[k]] += paths[path]
        whole = sum(pieces.values())
        rare = {p for p, n in pieces.items() if len(pieces) > 1 and (n == 1 or n * 1000 < whole)}
        if sum(pieces[p] for p in rare) * 20 > whole:
            rare = set(pieces)
        onward = defaultdict(list)
        for path in group:
            piece = path.split("/")[k]
            onward["*" if piece in rare else piece].append(path)
        for piece, own in onward.items():
            grow(own, [*so_far, piece])

    grow(list(paths), [])
    return done


def test_rolling_unique_ips(spark, tables):
    path, reqs = tables
    seen = defaultdict(set)
    for r in reqs:
        seen[r.ts.date()].add(r.ip)
    found = {r.day: r for r in sketches.rolling_unique_ips(spark, path).collect()}
    assert set(found) == set(seen)
    for day, row in found.items():
        for days, estimate in ((7, row.ips_7), (28, row.ips_28)):
            exact = len(set().union(*(ips for other, ips in seen.items() if 0 <= (day - other).days < days)))
            assert abs(estimate - exact) <= max(1, exact * 0.05)


def test_traffic_profile_from_logs(spark, tables, tmp_path):
    path, reqs = tables
    want = Counter()
    for r in reqs:
        low = 1 << max(r.resp_bytes.bit_length() - 1, 0) if r.resp_bytes else 0
        values = {"ip": r.ip, "method": r.method, "uri": r.uri, "protocol": r.protocol, "status": str(r.status), "bytes": f"{low}-{2 * low - 1 if low else 0}", "referrer": r.referrer, "user_agent": r.user_agent}
        want.update(values.items())
    found = rows(synth.traffic_profile_from_logs(spark, path, target=str(tmp_path / "learned")))
    assert found == {("learned", *choice, n) for choice, n in want.items()}
    drawn = synth.generate_requests(spark, str(tmp_path / "learned"), "learned", n=50).collect()
    assert len(drawn) == 50 and {r.uri for r in drawn} <= {r.uri for r in reqs}


def components(nodes, links):
    root = {x: x for x in nodes}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for a, b in links:
        a, b = sorted([find(a), find(b)])
        root[b] = a
    return {x: find(x) for x in nodes}
