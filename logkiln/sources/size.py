"""How many bytes of log input a job reads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

MIB = 1048576


def _with_mib(total: DataFrame) -> DataFrame:
    return total.select(
        F.col("bytes"),
        F.round(F.col("bytes").cast("decimal(38,0)") / F.lit(MIB), 2).cast("double").alias("mib"),
    )


def input_size(spark: SparkSession, paths) -> DataFrame:
    """One row ``(bytes, mib)``: the total size of the files at ``paths``.

    Uses the ``binaryFile`` source's file listing and selects only ``length``, so no
    file content is read. Empty input gives 0.
    """
    if isinstance(paths, str):
        paths = [paths]
    files = spark.read.format("binaryFile").load(list(paths)).select("length")
    return _with_mib(files.agg(F.coalesce(F.sum("length"), F.lit(0)).cast("bigint").alias("bytes")))
