from zlib import crc32

import numpy as np
import pytest

from logkiln.llm.queries import sharded_documents
from logkiln.llm.shards import shard_rows, shuffled_places, write_shards

SCHEMA = "doc_id long, text string, shard string, slot double"


@pytest.mark.parametrize("rows", [0, 1, 2, 3, 10, 97, 1000, 4096])
def test_each_row_has_one_place(rows):
    places = shuffled_places(np.arange(rows), rows, seed=5)
    assert sorted(places) == list(range(rows))
    assert shuffled_places(places, rows, seed=5, back=True).tolist() == list(range(rows))


def test_seeds_give_unlike_orders():
    orders = [shuffled_places(np.arange(2000), 2000, seed) for seed in (0, 1, 2**63)]
    for a in range(3):
        assert np.abs(np.corrcoef(orders[a], np.arange(2000))[0, 1]) < 0.1
        assert all((orders[a] == orders[b]).sum() < 20 for b in range(a))


def placed(table, **options):
    return sorted((r.doc_id is not None, r.doc_id or 0, r.text or "", r.text is None, r.shard, r.slot) for r in shard_rows(table, **options).collect())


def test_shards_are_even_and_do_not_depend_on_partitions(spark):
    rows = [(i % 400, f"text {i % 700}", "x", 1.0) for i in range(1000)] + [(None, None, "x", 1.0), (None, "", None, None)] + [(7, "same", "x", 1.0)] * 600
    table = spark.createDataFrame(rows, SCHEMA)
    found = placed(table, shards=7, seed=3)
    assert found == placed(table.repartition(5).orderBy("text"), shards=7, seed=3)
    assert [row[:4] for row in found] == sorted((i is not None, i or 0, t or "", t is None) for i, t, _, _ in rows)
    slots = {}
    for row in found:
        slots.setdefault(row[4], []).append(row[5])
    assert sorted(slots) == list(range(7)) and {len(s) for s in slots.values()} <= {len(rows) // 7, len(rows) // 7 + 1}
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_empty_table_and_one_shard(spark):
    table = spark.createDataFrame([(3, "a", "x", 1.0), (1, "b", "x", 1.0)], SCHEMA)
    assert shard_rows(table.limit(0)).collect() == []
    assert {(r.shard, r.slot) for r in shard_rows(table, shards=1).collect()} == {(0, 0), (0, 1)}
    with pytest.raises(ValueError):
        shard_rows(table, shards=0)


def test_written_shards_hold_their_rows_in_order(spark, tmp_path):
    table = spark.createDataFrame([(i, f"text {i}", "x", 1.0) for i in range(100)], SCHEMA)
    write_shards(shard_rows(table, shards=3), f"{tmp_path}/out")
    slots = [r.slot for r in spark.read.parquet(f"{tmp_path}/out/shard=1").coalesce(1).collect()]
    assert sorted(slots) == list(range(33))


def test_sizes_and_checksums_of_documents(spark, tmp_path):
    spark.createDataFrame([(1, "é"), (2, None), (3, "")], "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    found = {r.doc_id: (r.size, r.text_crc32, r.law, r.grown_shard) for r in sharded_documents(spark, str(tmp_path)).collect()}
    assert found == {1: (3, crc32("é".encode()), "rows", None), 2: (1, 0, "rows", None), 3: (1, 0, "rows", None)}
