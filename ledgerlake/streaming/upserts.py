"""Streaming upserts of landed rows into published tables.

Each micro-batch is reduced to one row per key with an associative, idempotent choice (a min or
max over a total order) and merged into a table split by calendar period, rewriting only the
periods it touches. Because the choice is associative, the result does not depend on arrival order
or batch boundaries; because it is idempotent, replaying a batch after a failure (which
Structured Streaming does from its checkpoint) changes nothing. Progress lives in the stream's
checkpoint folder, so a restart neither loses nor repeats input files.
"""

from __future__ import annotations

from typing import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.functions.text import strip_ws
from ledgerlake.operators.prices import bar_date, latest_per_day
from ledgerlake.functions.numeric import nan_to_null
from ledgerlake.session import checkpoint_root
from ledgerlake.sinks.periods import PeriodTable
from ledgerlake.sinks.store import TableStore
from ledgerlake.sources.filings import accepted_form, is_amendment, parse_iso_date

FACT_KEY = ["cik_code", "taxonomy", "concept", "unit", "start_date", "end_date"]
FACT_VALUES = ["val", "accn", "fy", "fp", "form", "filed"]
BAR_KEY = ["symbol", "date"]
BAR_VALUES = ["open", "high", "low", "close", "volume", "landed_at"]


def normalize_facts(batch: DataFrame) -> DataFrame:
    """Report-form facts with upper-cased unit and DATE columns (the stream's row shape)."""
    return batch.filter(accepted_form(F.col("form"), trim=True)).select(
        "cik_code",
        "taxonomy",
        "concept",
        F.upper("unit").alias("unit"),
        parse_iso_date(F.col("start_date")).alias("start_date"),
        parse_iso_date(F.col("end_date")).alias("end_date"),
        "val",
        "accn",
        "fy",
        "fp",
        "form",
        parse_iso_date(F.col("filed")).alias("filed"),
    )


def choose_facts(facts: DataFrame) -> DataFrame:
    """One fact per key: an amendment first, then the earliest filed, smallest accn, non-NULL fy."""
    order = F.struct(
        (~is_amendment(strip_ws(F.col("form")))).alias("_a"),
        F.col("filed").isNull().alias("_fn"),
        F.col("filed").alias("_f"),
        F.col("accn").isNull().alias("_cn"),
        F.col("accn").alias("_c"),
        F.col("fy").isNull().alias("_yn"),
        F.col("val").alias("_v"),
        *[F.col(c).alias(c) for c in FACT_VALUES],
    )
    picked = facts.groupBy(*FACT_KEY).agg(F.min(order).alias("_m"))
    return picked.select(*FACT_KEY, *[F.col(f"_m.{c}").alias(c) for c in FACT_VALUES])


def normalize_bars(batch: DataFrame) -> DataFrame:
    return batch.select(
        F.upper(strip_ws(F.col("symbol"))).alias("symbol"),
        bar_date(F.col("t")).alias("date"),
        nan_to_null(F.col("o")).alias("open"),
        nan_to_null(F.col("h")).alias("high"),
        nan_to_null(F.col("l")).alias("low"),
        nan_to_null(F.col("c")).alias("close"),
        nan_to_null(F.col("v")).alias("volume"),
        "landed_at",
    )


def choose_bars(bars: DataFrame) -> DataFrame:
    """One bar per (symbol, date): the latest landing; exact repeats collapse."""
    return latest_per_day(bars).select(*BAR_KEY, *BAR_VALUES)


def run_stream_upsert(
    spark: SparkSession,
    source_path: str,
    table: str,
    normalize: Callable[[DataFrame], DataFrame],
    choose: Callable[[DataFrame], DataFrame],
    store: TableStore | None = None,
    checkpoint: str | None = None,
    max_files_per_trigger: int | None = None,
    period: Column | None = None,
) -> DataFrame:
    """Stream the landed Parquet rows at ``source_path`` into the keyed table ``table``.

    ``period`` splits the table, by default by the date of bars or facts. Runs until all available input is processed (``availableNow``) and returns the table.
    """
    store = store or TableStore(spark)
    target = PeriodTable(spark, store.table_dir(table), _period_of(choose) if period is None else period)
    checkpoint = checkpoint or f"{checkpoint_root(spark)}/streams/{table}"
    schema = spark.read.parquet(source_path).schema
    folder, _, name = source_path.rstrip("/").rpartition("/")
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if not _status(spark, source_path).isDirectory():
        # A single landed file: watch its folder, admitting only that file name.
        stream = reader.option("pathGlobFilter", name).parquet(folder)
    else:
        stream = reader.parquet(source_path)

    def upsert(batch: DataFrame, batch_id: int) -> None:
        target.upsert(choose(normalize(batch)), choose)

    query = stream.writeStream.foreachBatch(upsert).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    current = target.read()
    if current is None:
        return choose(normalize(spark.read.schema(schema).parquet(source_path).limit(0)))
    return current


def _status(spark: SparkSession, path: str):
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getFileStatus(folder)


def source_version(spark: SparkSession, path: str) -> str:
    """What a stream's table and checkpoint are named after.

    A folder keeps its name while files are added. A single file that is replaced in place counts as
    a new source, because a stream never reads a path again.
    """
    status = _status(spark, path)
    return path if status.isDirectory() else f"{path}:{status.getLen()}:{status.getModificationTime()}"


def _period_of(choose) -> Column:
    """Bars are kept by month, facts by the year in which their period ends."""
    return {choose_facts: F.year("end_date"), choose_bars: F.year("date") * 100 + F.month("date")}[choose]
