"""Writers: JSON reports and plain text logs."""

from __future__ import annotations

import uuid
from typing import Callable, Sequence

from pyspark.sql import DataFrame

from ..session import hadoop_path


def write_json(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Write ``df`` as JSON Lines into the new folder ``path``.

    Null fields are written out (``ignoreNullFields=False``) so every key of a report
    is present. The folder must not exist yet: jobs that replace a report write a
    new version folder (see :func:`logkiln.session.new_version`).
    """
    writer = df.write.mode("errorifexists").option("ignoreNullFields", "false")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.json(path)


def write_text(lines: DataFrame, path: str, col: str = "line", compression: str | None = None) -> None:
    """Write one text column as newline-terminated lines into the new folder ``path``."""
    writer = lines.select(col).write.mode("errorifexists")
    if compression:
        writer = writer.option("compression", compression)
    writer.text(path)


def replace_file(df: DataFrame, place: str, write: Callable[[DataFrame, str], None]) -> None:
    """Save the small table ``df`` as the one file ``place``, in the stead of an earlier file there.

    ``write`` writes a table into a new folder, such as :func:`write_json`. The file is
    written beside its place and moved there in one step, so readers see either the old or
    the new content, whole. A folder at ``place`` is an error and stays.
    """
    spark = df.sparkSession
    beside = f"{place}.{uuid.uuid4().hex[:12]}"
    write(df.coalesce(1), beside)
    folder, fs = hadoop_path(spark, beside)
    parts = [status.getPath() for status in fs.listStatus(folder) if status.getPath().getName().startswith("part-")]
    hadoop, conf = spark.sparkContext._jvm.org.apache.hadoop.fs, spark.sparkContext._jsc.hadoopConfiguration()
    if not parts:  # Spark writes no file for a table without rows and partitions
        parts = [hadoop.Path(folder, "part-empty")]
        fs.create(parts[0]).close()
    how = getattr(hadoop, "Options$Rename")
    over = spark.sparkContext._gateway.new_array(how, 1)
    over[0] = how.OVERWRITE
    try:
        hadoop.FileContext.getFileContext(fs.getUri(), conf).rename(parts[0], hadoop_path(spark, place)[0], over)
    finally:
        fs.delete(folder, True)
