"""A folder of published tables, each written as immutable versions.

Every publish writes a complete new version folder next to the previous ones; Spark's commit
protocol marks it with ``_SUCCESS`` only once every task has finished, and readers always take
the newest committed version. A failed or interrupted job therefore never leaves a half-written
table visible, the write never reads and overwrites the same files, and nothing is deleted.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.session import store_root
from ledgerlake.sinks.commits import write_checked
from ledgerlake.sinks.periods import PERIOD, SYMBOL_PARTS, PeriodTable, by_company

PARTS_CONF = "spark.ledgerlake.store.parts"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p, jvm


def warehouse_root(spark: SparkSession, tables_dir: str) -> str:
    """Store folder of the warehouse built from one landing folder."""
    import hashlib

    digest = hashlib.sha1(tables_dir.rstrip("/").encode()).hexdigest()[:12]
    return f"{store_root(spark)}/warehouse-{digest}"


class TableStore:
    """Published tables under one root folder (a shared cluster folder in production)."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = (root or store_root(spark)).rstrip("/")

    def table_dir(self, name: str) -> str:
        return f"{self.root}/{name}"

    def versions(self, name: str) -> list[str]:
        """Committed version folders of a table, oldest first."""
        fs, p, jvm = _fs(self.spark, self.table_dir(name))
        if not fs.exists(p):
            return []
        out = []
        for st in fs.listStatus(p):
            child = st.getPath()
            if st.isDirectory() and child.getName().startswith("v=") and fs.exists(jvm.org.apache.hadoop.fs.Path(child, "_SUCCESS")):
                out.append(child.toString())
        return sorted(out)

    def exists(self, name: str) -> bool:
        return bool(self.versions(name))

    def read(self, name: str) -> DataFrame:
        """The newest committed version of a table."""
        versions = self.versions(name)
        if not versions:
            raise FileNotFoundError(f"table {name} has no committed version under {self.root}")
        fs, newest, _ = _fs(self.spark, versions[-1])
        if any(s.getPath().getName().startswith(PERIOD) for s in fs.listStatus(newest)):
            return self.by_company(name).read()
        return self.spark.read.parquet(versions[-1])

    def by_company(self, name: str) -> PeriodTable:
        """A table whose loads rewrite only the parts that hold the loaded companies.

        Large stores want more parts (``spark.ledgerlake.store.parts``); the number stays the same for the life of a store.
        """
        parts = int(self.spark.conf.get(PARTS_CONF, str(SYMBOL_PARTS)))
        return PeriodTable(self.spark, self.table_dir(name), by_company(parts))

    def publish_all(self, tables: dict[str, DataFrame], parallelism: int = 4) -> dict[str, str]:
        """Publish independent tables as concurrent Spark jobs (the scheduler shares executors).

        Each table is still an atomic version of its own; a failure is raised after all finish.
        """
        from concurrent.futures import ThreadPoolExecutor

        with ThreadPoolExecutor(max_workers=max(1, min(parallelism, len(tables)))) as pool:
            futures = {name: pool.submit(self.publish, df, name) for name, df in tables.items()}
        return {name: f.result() for name, f in futures.items()}

    def publish(self, df: DataFrame, name: str, keys: list[str] | None = None) -> str:
        """Write ``df`` as a new version of ``name``; it becomes current when committed.

        With ``keys``, a version in which they are NULL or repeated is never committed.
        """
        path = f"{self.table_dir(name)}/v={time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
        write_checked(df, path, keys)
        return path


def align_schema(old: DataFrame, new: DataFrame) -> DataFrame:
    """``old`` with the new table's columns and types, so a stored table can follow schema changes.

    Columns present in both take the new type (values that cannot convert become NULL); columns
    only in ``new`` are NULL; columns only in ``old`` are kept after the new ones.
    """
    old_types = dict(old.dtypes)
    cols = []
    for name, dtype in new.dtypes:
        if name not in old_types:
            cols.append(F.lit(None).cast(dtype).alias(name))
        elif old_types[name] == dtype:
            cols.append(F.col(f"`{name}`"))
        else:
            cols.append(F.col(f"`{name}`").try_cast(dtype).alias(name))
    extra = [F.col(f"`{c}`") for c in old.columns if c not in dict(new.dtypes)]
    return old.select(*cols, *extra)


def _union(kept_old: DataFrame, new: DataFrame) -> DataFrame:
    return align_schema(kept_old, new).unionByName(new, allowMissingColumns=True)


def replace_entities(old: DataFrame | None, new: DataFrame, entity: str = "symbol") -> DataFrame:
    """All new rows plus the old rows of entities absent from the new load."""
    if old is None:
        return new
    loaded = new.select(entity).distinct()
    return _union(old.join(loaded, entity, "left_anti"), new)


def upsert_by_key(old: DataFrame | None, new: DataFrame, keys: list[str]) -> DataFrame:
    """Old rows without a new row on the key, plus all new rows (NULLs overwrite too)."""
    if old is None:
        return new
    return _union(old.join(new.select(*keys), keys, "left_anti"), new)


def load_report(companies: DataFrame, loaded: DataFrame) -> DataFrame:
    """Per company of the universe: rows actually loaded and 'loaded' or 'failed'."""
    counts = loaded.groupBy("symbol").agg(F.count(F.lit(1)).alias("statement_rows"))
    return (
        companies.select("symbol")
        .distinct()
        .join(counts, "symbol", "left")
        .select(
            "symbol",
            F.coalesce(F.col("statement_rows"), F.lit(0)).cast("bigint").alias("statement_rows"),
            F.when(F.col("statement_rows") > 0, F.lit("loaded")).otherwise(F.lit("failed")).alias("status"),
        )
    )
