"""Writing a version of a table that readers see only once its keys have been checked."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Spark leaves this file when all tasks have finished; with a key check it is made after the check.
MARKER = "_SUCCESS"
_MARK = "mapreduce.fileoutputcommitter.marksuccessfuljobs"


class KeyViolation(RuntimeError):
    """Raised to stop a load whose key check found NULL or repeated keys."""


def require_unique_keys(df: DataFrame, keys: list[str]) -> None:
    """Stop the load when any key is NULL or repeated (one aggregate, no collect of rows)."""
    missing = reduce(lambda a, b: a | b, [F.col(k).isNull() for k in keys])
    bad = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n")).filter(missing | (F.col("_n") > 1))
    sample = bad.limit(5).collect()
    if sample:
        raise KeyViolation(f"key violations on {keys}: {sample}")


def write_checked(df: DataFrame, path: str, keys: list[str] | None = None, partition_by: list[str] = (), folders: list[str] = ()) -> None:
    """Writes ``df`` to the new folder ``path`` and marks it as committed, after a check of its ``keys`` if there are any.

    The rows are computed once, and the check reads only the key columns of the files. A folder that fails
    stays unmarked, so no reader takes it. ``folders`` are made inside it where they are missing.
    """
    spark = df.sparkSession
    writer = df.write.mode("errorifexists").option(_MARK, "false")
    (writer.partitionBy(*partition_by) if partition_by else writer).parquet(path)
    jvm = spark.sparkContext._jvm
    fs = jvm.org.apache.hadoop.fs.Path(path).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    for folder in folders:
        fs.mkdirs(jvm.org.apache.hadoop.fs.Path(f"{path}/{folder}"))
    if keys:
        require_unique_keys(spark.read.schema(df.schema).parquet(path), keys)
    fs.create(jvm.org.apache.hadoop.fs.Path(f"{path}/{MARKER}")).close()
