import hashlib
import os
from glob import glob

import corpus_pipeline
from logkiln.session import shared_dir


def test_every_stage_takes_effect(spark, tmp_path):
    """Invented texts with one reason each to be changed or dropped."""
    prose = lambda k: " ".join(f"w{(k * 7919 + i * i * (k + 3)) % 5003}x" for i in range(80))
    question = " ".join(f"q{i}a" for i in range(30))
    rows = [(i, prose(i) + (" blorg" if i % 5 == 0 else "")) for i in range(200)]
    rows += [(301, prose(1)), (302, prose(2) + " " + question), (303, prose(303) + " mail a@b.com"), (304, None), (305, ""), (None, prose(400)), (1, prose(1))]
    spark.createDataFrame([(i, t, "en", "s", len(t or "")) for i, t in rows], "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(i, 1, int(i % 5 == 0)) for i in range(150)], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(1, question)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    found = {r.doc_id: r for r in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    assert set(found) == {i for i in range(200) if i % 5} | {303, 304, None}
    assert found[303].text_sha256 == hashlib.sha256((prose(303) + " mail <email>").encode()).hexdigest()
    assert found[304].n_tokens == 0 and found[7].n_tokens == len(found[7].ids) > 80
    folder = max(glob(f"{shared_dir(spark)}/corpus-*"), key=os.path.getmtime)
    assert os.listdir(folder) == ["5-token-ids"]  # texts with personal data are gone


def test_tables_without_rows_long_texts_and_clashing_columns(spark, tmp_path):
    schema = "doc_id long, text string, doc string, score string, component long, n_chars int"
    long = " ".join(f"w{k}" for k in range(150_000))
    for name, rows in (("none", []), ("some", [(1, long, "x", "x", 1, 1), (2, long, "x", "x", 1, 1), (3, "short", "x", "x", 1, 1)])):
        spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/{name}/documents.parquet")
        spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/{name}/labels.parquet")
        spark.createDataFrame([], "item_id long, text string").write.parquet(f"{tmp_path}/{name}/benchmark.parquet")
        assert {r.doc_id for r in corpus_pipeline.run(spark, f"{tmp_path}/{name}").collect()} == ({1, 3} if rows else set())


def test_stages_keep_the_columns_of_documents(spark, sf_tiny):
    docs = spark.read.parquet(f"{sf_tiny}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs, sf_tiny).schema.simpleString() == docs.schema.simpleString()
