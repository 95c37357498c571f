"""Jobs without reference SQL, checked against brute-force versions, exact round trips and bounds."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from compare import rows_of_spark
from logkiln.plans import ( navigation, synth,
                           )
from logkiln.plans.common import requests


def same(a, b):
    return Counter(rows_of_spark(a, 6)) == Counter(rows_of_spark(b, 6))


def test_pagerank_matches_power_iteration(spark, sf_small):
    edges = navigation.uri_transitions(spark, sf_small).toPandas()
    got = navigation.page_rank(spark, sf_small).toPandas().set_index("path")
    nodes = sorted(set(edges.from_path) | set(edges.to_path))
    idx = {p: i for i, p in enumerate(nodes)}
    n = len(nodes)
    w = np.zeros((n, n))
    for r in edges.itertuples():
        w[idx[r.from_path], idx[r.to_path]] += r.hits
    out = w.sum(axis=1)
    rank = np.full(n, 1.0 / n)
    for _ in range(1000):
        share = np.divide(rank, out, out=np.zeros(n), where=out > 0)
        new = 0.15 / n + 0.85 * (share @ w + rank[out == 0].sum() / n)
        done = np.abs(new - rank).max() < 1e-15
        rank = new
        if done:
            break
    assert abs(got["rank"].sum() - 1) < 1e-9
    for p, i in idx.items():
        assert abs(got.loc[p, "rank"] - rank[i]) <= 1e-4 * rank[i]
    in_hits = edges.groupby("to_path")["hits"].sum()
    assert all(got.loc[p, "in_hits"] == in_hits.get(p, 0) for p in nodes)


def test_generated_requests_follow_profile(spark, sf_small):
    n = 200_000
    df = synth.generate_requests(spark, sf_small, n=n, seed=3)
    pdf = df.toPandas()
    assert len(pdf) == n and pdf["id"].nunique() == n and not pdf.isna().any().any()
    profile = {}
    for row in spark.read.parquet(f"{sf_small}/traffic_profiles.parquet").where("profile = 'storefront'").collect():
        profile.setdefault(row["field"], []).append((row["choice"], row["weight"]))
    for field, col in [("ip", "ip"), ("method", "method"), ("status", "status"), ("user_agent", "user_agent")]:
        total = sum(w for _, w in profile[field])
        share = pdf[col].astype(str).value_counts(normalize=True)
        for choice, weight in profile[field]:
            assert abs(share.get(choice, 0.0) - weight / total) <= 0.005
    end = pd.Timestamp("2025-04-01")
    assert (pdf["ts"] < end).all() and (pdf["ts"] >= end - pd.Timedelta(days=1)).all()
    per_hour = pdf["ts"].dt.floor("h").value_counts()
    assert len(per_hour) == 24 and (abs(per_hour - n / 24) <= 0.05 * n / 24).all()
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        again = synth.generate_requests(spark, sf_small, n=1000, seed=3).repartition(7)
        assert same(again, df.where(F.col("id") < 1000))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")


def test_profiles_may_have_many_choices(spark):
    # an invented profile: one frequent address and 20,000 rare ones
    rows = [("p", "ip", f"10.0.{i // 250}.{i % 250}", 1) for i in range(20_000)] + [("p", "ip", "192.0.2.1", 20_000)]
    rows += [("p", field, "5-5" if field == "bytes" else "200", 1) for field in synth.FIELDS if field != "ip"]
    choices = synth.weighted_choices(spark.createDataFrame(rows, "profile STRING, field STRING, choice STRING, weight INT"), "p")
    made = synth.generate_from_profile(spark, choices, 40_000, seed=1)
    total, frequent, kinds = made.agg(F.count("id"), F.count(F.when(F.col("ip") == "192.0.2.1", 1)), F.count_distinct("ip")).first()
    assert total == 40_000 and abs(frequent - 20_000) < 600 and kinds > 10_000
