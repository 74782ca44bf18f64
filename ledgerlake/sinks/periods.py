"""A keyed table split by calendar period or by company, where a load rewrites only the parts it touches.

Layout: ``<table>/v=<version>/_period=<k>/part-*.parquet``. Each upsert writes one new version
folder holding just the periods with changed keys, committed by Spark's ``_SUCCESS`` marker. The
current table is, for every period, its data in the newest committed version that has it. New rows
are mostly recent, so a micro-batch costs as much as the latest periods hold, however long the
history grows; nothing is deleted, and an interrupted write leaves the previous versions current.
After a number of upserts the current rows are written as one full version, and readers look no further back.
"""

from __future__ import annotations

import time
import uuid
from typing import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.functions.text import strip_ws
from ledgerlake.session import cut_lineage, drop_stage
from ledgerlake.sinks.commits import write_checked

PERIOD = "_period"
FULL = "-full"
SYMBOL_PARTS = 16


def company_key(symbol: str = "symbol") -> Column:
    """A company's symbol whatever its case and surrounding blanks."""
    return F.upper(strip_ws(F.col(symbol)))


def by_company(parts: int = SYMBOL_PARTS) -> Column:
    """Part of a table that holds all rows of a company; its symbol decides."""
    return F.pmod(F.xxhash64(company_key()), F.lit(parts))


class PeriodTable:
    """``period`` is an integer expression over key columns, so that a key never changes its period."""

    def __init__(self, spark: SparkSession, path: str, period: Column, compact_every: int = 64):
        self.spark = spark
        self.compact_every = compact_every
        self.path = path.rstrip("/")
        self.period = F.coalesce(period.cast("int"), F.lit(0))

    def _fs(self):
        jvm = self.spark.sparkContext._jvm
        p = jvm.org.apache.hadoop.fs.Path(self.path)
        return p.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()), jvm

    def versions(self) -> list:
        """Committed version folders, newest first, back to the last full one."""
        fs, jvm = self._fs()
        root = jvm.org.apache.hadoop.fs.Path(self.path)
        if not fs.exists(root):
            return []
        found = [s.getPath() for s in fs.listStatus(root) if s.isDirectory() and s.getPath().getName().startswith("v=")]
        current = []
        for version in sorted(found, key=lambda p: p.getName(), reverse=True):
            if fs.exists(jvm.org.apache.hadoop.fs.Path(version, "_SUCCESS")):
                current.append(version)
                if version.getName().endswith(FULL):
                    break
        return current

    def current_files(self) -> dict[int, str]:
        """Period -> folder of its newest committed version (file-system metadata only)."""
        fs, _ = self._fs()
        latest: dict[int, str] = {}
        for version in reversed(self.versions()):
            for b in fs.listStatus(version):
                name = b.getPath().getName()
                if b.isDirectory() and name.startswith(PERIOD + "="):
                    latest[int(name.split("=", 1)[1])] = b.getPath().toString()
        return latest

    def read(self, only: list[int] | None = None) -> DataFrame | None:
        files = self.current_files()
        paths = self._filled([p for k, p in sorted(files.items()) if only is None or k in only])
        if not paths:
            return None
        # Each period's folder is read as its own root, so no partition column is inferred.
        return self.spark.read.parquet(*paths)

    def _filled(self, paths: list[str]) -> list[str]:
        """The folders that hold files; those of emptied parts hold none."""
        fs, jvm = self._fs()
        return [p for p in paths if len(fs.listStatus(jvm.org.apache.hadoop.fs.Path(p)))]

    def upsert(self, changes: DataFrame, choose: Callable[[DataFrame], DataFrame]) -> None:
        """Merge ``changes`` into the table with the associative ``choose`` (one row per key)."""
        changes = cut_lineage(changes, "changes")
        touched = [r[0] for r in changes.select(self.period.alias(PERIOD)).distinct().collect()]
        if touched:
            current = self.read(only=touched)
            self._write(choose(changes if current is None else current.unionByName(changes)))
            if len(self.versions()) > self.compact_every:
                self.compact()
        drop_stage(changes)

    def rewrite(self, rows: DataFrame, keys: list[str] | None = None) -> None:
        """Makes ``rows`` the whole table."""
        self._write(rows, FULL, keys)

    def replace_companies(self, rows: DataFrame, companies: DataFrame, keys: list[str] | None = None) -> None:
        """Replaces the rows of all ``companies`` (``symbol``) by ``rows``, which hold no others, in a table split by company.

        The list of companies is small against their rows, so it tells which parts to read. Their new rows are
        computed once, while they are written. Other parts keep their files.
        """
        loaded = companies.select(company_key().alias("symbol")).distinct()
        touched = [r[0] for r in loaded.select(self.period.alias(PERIOD)).distinct().collect()]
        current = self.read(only=touched)
        if current is not None:
            loaded = loaded.withColumnRenamed("symbol", "_loaded")
            others = current.join(loaded, company_key() == F.col("_loaded"), "left_anti")
            rows = others.unionByName(rows, allowMissingColumns=True)
        if touched:
            self._write(rows, keys=keys, emptied=touched)

    def _write(self, df: DataFrame, mark: str = "", keys: list[str] | None = None, emptied: list[int] = ()) -> None:
        """Writes one version; readers see it once its ``keys`` have been found unique.

        Parts in ``emptied`` that end up without rows get an empty folder, which hides their former rows.
        """
        version = f"{self.path}/v={time.time_ns():020d}-{uuid.uuid4().hex[:8]}{mark}"
        # Rebalancing gives each period few files and still splits a large period over tasks.
        rows = df.withColumn(PERIOD, self.period).hint("rebalance", PERIOD)
        write_checked(rows, version, keys, [PERIOD], [f"{PERIOD}={k}" for k in emptied])

    def compact(self) -> None:
        """Write every period's current rows into one new version, so readers list one folder."""
        current = self.read()
        if current is not None:
            self._write(current, FULL)
