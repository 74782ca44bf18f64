"""Watches over landed tables read as streams: symbols that skip trading days, and filings that land late.

Each stream keeps the distinct keys it has seen in a table split by month, merged by a set union. The union doesn't
depend on arrival order or batch boundaries, and repeating a batch after a failure adds nothing. Gaps and delays
are read off the stored keys, so a late row corrects them, and each is reported once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlake.functions.text import strip_ws
from ledgerlake.operators.prices import bar_date
from ledgerlake.streaming.upserts import run_stream_upsert

LATE_AFTER_HOURS = 168


def _month(day: Column) -> Column:
    return F.year(day) * 100 + F.month(day)


def seen_bars(bars: DataFrame) -> DataFrame:
    """The (symbol, date) pairs of landed bars."""
    return bars.select(F.upper(strip_ws(F.col("symbol"))).alias("symbol"), bar_date(F.col("t")).alias("date"))


def skipped_days(seen: DataFrame) -> DataFrame:
    """One row per run of trading days that a symbol misses after its first bar, open while it has not resumed.

    A trading day is a date on which any symbol has a bar. The calendar has one row per such day, so it is
    numbered in one task and broadcast; a symbol's window holds its own trading days.
    """
    days = seen.filter("date is not null").select("date").distinct()
    calendar = days.withColumn("day", F.row_number().over(Window.orderBy("date")))
    calendar = F.broadcast(calendar)
    last_day = F.broadcast(days.agg(F.count("*").alias("last_day")))
    in_time = Window.partitionBy("symbol").orderBy("day")
    held = seen.distinct().join(calendar, "date")
    held = held.select("symbol", "day", F.lead("day").over(in_time).alias("next_day"), F.lead("date").over(in_time).alias("resumed_on"))
    missed = F.coalesce("next_day", F.col("last_day") + 1) - F.col("day") - 1
    gaps = held.join(last_day).withColumn("days_missing", missed.cast("int")).filter("days_missing > 0")
    gaps = gaps.withColumns({"from_day": F.col("day") + 1, "to_day": F.col("day") + F.col("days_missing")}).drop("day")
    for column, bound in [("first_missing", "from_day"), ("last_missing", "to_day")]:
        gaps = gaps.join(calendar.select(F.col("date").alias(column), F.col("day").alias(bound)), bound)
    return gaps.select("symbol", "first_missing", "last_missing", "days_missing", "resumed_on")


def landed_rows(facts: DataFrame) -> DataFrame:
    """Filing, landing time and a 128-bit digest of each landed row; rows equal in all columns share it."""
    plain = [F.col(c) + 0.0 if kind == "double" else F.col(c) for c, kind in facts.dtypes]  # -0.0 equals 0.0
    values = [F.coalesce(c.cast("string"), F.lit("\0")) for c in plain]
    return facts.select("cik_code", "accn", "landed_at", F.xxhash64(*values).alias("row_a"), F.xxhash64(F.lit(1), *values).alias("row_b"))


def landing_delays(rows: DataFrame, hours: int = LATE_AFTER_HOURS) -> DataFrame:
    """Per filing its first and last landing and how many of its distinct rows came over ``hours`` after the first."""
    filing = ["cik_code", "accn"]
    first = F.min("landed_at").over(Window.partitionBy(*filing))
    late = F.col("landed_at") > F.col("first_landed") + F.make_dt_interval(hours=F.lit(hours))
    return rows.distinct().withColumn("first_landed", first).groupBy(*filing).agg(
        F.min("landed_at").alias("first_landed"),
        F.max("landed_at").alias("last_landed"),
        F.count_if(~late).alias("facts_on_time"),
        F.count_if(late).alias("facts_late"),
    )


def watch_skipped_days(spark: SparkSession, source_path: str, table: str, **options) -> DataFrame:
    """Reads newly landed bars into the stored keys, then gives the gaps of all symbols."""
    period = _month(F.col("date"))
    return skipped_days(run_stream_upsert(spark, source_path, table, seen_bars, DataFrame.distinct, period=period, **options))


def watch_landings(spark: SparkSession, source_path: str, table: str, **options) -> DataFrame:
    """Reads newly landed facts into the stored keys, then gives the delays of all filings."""
    period = _month(F.col("landed_at"))
    return landing_delays(run_stream_upsert(spark, source_path, table, landed_rows, DataFrame.distinct, period=period, **options))
