"""Table-level queries of this package: each reads its tables and applies one operator to all rows."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logkiln.llm.bytepairs import decode_ids, encode_texts
from logkiln.llm.counts import count_tokens
from logkiln.llm.decontaminate import find_benchmark_items
from logkiln.llm.infill import fill_in_middle, restored
from logkiln.llm.neighbours import nearest_vectors
from logkiln.llm.packing import pack_texts
from logkiln.llm.personal import KINDS, find_personal_data, of_kinds, written
from logkiln.llm.repeats import remove_repeats
from logkiln.llm.sentences import remove_repeated_passages
from logkiln.llm.shards import shard_rows
from logkiln.llm.simhash import near_duplicates
from logkiln.llm.toxicity import ToxicityModel, score_toxicity, train_toxicity


def documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/documents.parquet")


def ranks_path() -> str:
    """The rank file of the many-language vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


def repeated_strings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What removing repeated 100-byte strings takes from each document."""
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda total, x: total + x["end"] - x["start"])
    return remove_repeats(documents(spark, tables_dir)).select(
        F.col("doc").alias("doc_id"),
        "n_bytes",
        removed.alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
        "spans",
    )


def near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint of each document and the smallest document its near copies lead to."""
    return near_duplicates(documents(spark, tables_dir), words=4, distance=4).select(
        F.col("doc").alias("doc_id"),
        F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        F.col("component").alias("component_id"),
    )


def token_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests of each document's token ids and of the text decoded from them."""
    return decode_ids(encode_texts(documents(spark, tables_dir), ranks_path()), ranks_path()).select(
        F.col("doc").alias("doc_id"),
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def packed_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents as rows of 2,048 token ids, with the edges of their segments."""
    return pack_texts(documents(spark, tables_dir), ranks_path(), length=2048)


def token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes, words and longest-match tokens of each document."""
    return count_tokens(documents(spark, tables_dir), ranks_path()).withColumnRenamed("doc", "doc_id")


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten nearest embeddings to every hundredth one."""
    table = spark.read.parquet(f"{tables_dir}/embeddings.parquet")
    return nearest_vectors(table, table.where("vec_id % 100 = 0"), k=10)


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents without the sentences of passages that occur earlier."""
    return remove_repeated_passages(documents(spark, tables_dir)).withColumnRenamed("doc", "doc_id")


#: Kinds whose matches count whatever stands around them.
BASE_KINDS = ["email", "ip", "card", "phone"]


def personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in each document: counts by kind and the places of all spans."""
    found = find_personal_data(documents(spark, tables_dir).select("doc_id", "text"))
    counts = [F.size(of_kinds(F.col("spans"), [kind])).cast("long").alias(f"n_{kind}") for kind in BASE_KINDS]
    return found.select("doc_id", *counts, F.sha2(written(F.col("spans"), BASE_KINDS), 256).alias("base_sha256"), written(F.col("spans"), [kind.name for kind in KINDS]).alias("spans"))


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that hold benchmark items, with their own values or others."""
    benchmark = spark.read.parquet(f"{tables_dir}/benchmark.parquet")
    return find_benchmark_items(documents(spark, tables_dir), benchmark).withColumnsRenamed({"doc": "doc_id", "item": "item_id"})


#: A text with this score or more counts as toxic.
TOXIC_FROM = 0.3


def held_out() -> Column:
    """The quarter of all documents whose labels are for testing only."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))


def toxicity_model(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    return train_toxicity(docs, labels.where(~held_out()))


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How toxic each document is, by a model that has not seen the labels of the held-out ones."""
    docs = documents(spark, tables_dir).select("doc_id", "text")
    scored = score_toxicity(docs, toxicity_model(docs, spark.read.parquet(f"{tables_dir}/labels.parquet")))
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"))


def sharded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The shard and slot of each document, with its size and checksum."""
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + 1
    rows = documents(spark, tables_dir).select("doc_id", size.alias("size"), F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"))
    return shard_rows(rows, shards=8).select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def infilled_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The form in which each document is written to teach filling in, with digests of it and of the text rebuilt from it."""
    return fill_in_middle(documents(spark, tables_dir)).select(
        F.col("doc").alias("doc_id"),
        "n",
        "form",
        F.col("prefix").alias("prefix_chars"),
        F.col("middle").alias("middle_chars"),
        F.sha2("output", 256).alias("output_sha256"),
        F.sha2(restored(F.col("output"), F.col("form")), 256).alias("restored_sha256"),
    )
