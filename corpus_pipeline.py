"""From raw documents to token ids: the cleaning stages of a training corpus, in order.

Each stage takes the documents its predecessor kept, with all their columns, and is written
as Parquet before the next one reads it, so a lost executor costs one stage at most.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logkiln.llm.bytepairs import decode_ids, encode_texts
from logkiln.llm.decontaminate import remove_contaminated
from logkiln.llm.personal import mask_personal_data
from logkiln.llm.queries import TOXIC_FROM, ranks_path, toxicity_model
from logkiln.llm.simhash import near_duplicates
from logkiln.llm.toxicity import score_toxicity
from logkiln.session import hadoop_path, shared_dir


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that do not score as toxic."""
    scored = score_toxicity(docs, toxicity_model(docs, spark.read.parquet(f"{tables_dir}/labels.parquet")), score_column="__score")
    return scored.where(F.col("__score") < TOXIC_FROM).drop("__score")


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near copies, the one with the smallest id.

    Documents without an id cannot be told apart and stay.
    """
    kept = near_duplicates(docs, words=4, distance=4).where("doc = component").select("doc").distinct()
    named = docs.join(kept, docs["doc_id"] == kept["doc"], "left_semi").dropDuplicates(["doc_id"])
    return named.unionByName(docs.where("doc_id is null"))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without a benchmark item in them."""
    return remove_contaminated(docs, spark.read.parquet(f"{tables_dir}/benchmark.parquet"))


def mask_personal(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, with personal data replaced by its kind."""
    masked = mask_personal_data(docs)
    return masked.withColumn("n_chars", F.length("text").cast(masked.schema["n_chars"].dataType)) if "n_chars" in docs.columns else masked


def encode(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The token ids of each document; the digest of the decoded text shows that none was lost."""
    decoded = decode_ids(encode_texts(docs, ranks_path()), ranks_path())
    return decoded.select(F.col("doc").alias("doc_id"), "ids", F.size("ids").cast("long").alias("n_tokens"), F.sha2("decoded", 256).alias("text_sha256"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near copies", drop_near_copies),
    ("benchmark leaks", drop_benchmark_leaks),
    ("personal data", mask_personal),
    ("token ids", encode),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents`` and return the token ids of what is left.

    Null and empty texts go through all stages as empty ones, and one of them stays. Of
    repeated rows one stays, and rows without an id stay unless they are toxic. What the
    stages before the last one wrote, some of it with personal data, is removed in the end.
    """
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    folder = f"{shared_dir(spark)}/corpus-{uuid.uuid4().hex[:12]}"
    paths = [f"{folder}/{number}-{name.replace(' ', '-')}" for number, (name, _) in enumerate(STAGES, 1)]
    try:
        for (_, stage), path in zip(STAGES, paths, strict=True):
            stage(spark, docs, tables_dir).write.parquet(path)
            docs = spark.read.parquet(path)
    finally:
        for path in paths[:-1]:
            written, fs = hadoop_path(spark, path)
            fs.delete(written, True)
    return docs
