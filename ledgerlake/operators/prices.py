"""Daily price bars: latest landing per day, returns, volatility, moving averages, summaries.

Windows are partitioned by symbol and ordered by date. A symbol holds at most one bar per
trading day, so a partition is bounded by the calendar (about 252 rows a year) however large
the table grows; partitions scale out with the number of symbols.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.functions.numeric import nan_to_null, round_half_even, safe_div
from ledgerlake.functions.text import strip_ws
from ledgerlake.operators.companies import ATTRIBUTE_COLUMNS, META_COLUMNS
from ledgerlake.operators.sets import dedupe_by_key

BAR_COLUMNS = ["symbol", "date", "open", "high", "low", "close", "volume", "landed_at"]
TRADING_DAYS = 252
MS_PER_DAY = 86_400_000


def bar_date(t):
    """UTC calendar date of an epoch-millisecond timestamp, independent of the session zone."""
    return F.date_from_unix_date(F.floor(t / F.lit(MS_PER_DAY)).cast("int"))


def _typed(bars: DataFrame, symbol) -> DataFrame:
    return bars.select(
        symbol.alias("symbol"),
        bar_date(F.col("t")).alias("date"),
        nan_to_null(F.col("o")).alias("open"),
        nan_to_null(F.col("h")).alias("high"),
        nan_to_null(F.col("l")).alias("low"),
        nan_to_null(F.col("c")).alias("close"),
        nan_to_null(F.col("v")).alias("volume"),
        "landed_at",
    )


def decode_bars(bars: DataFrame) -> DataFrame:
    """Every landed bar as a dated OHLCV row (symbol as landed, NaN as NULL); repeats kept."""
    return _typed(bars, F.col("symbol"))


def price_bars_decode(bars: DataFrame, as_of, years: int = 5) -> DataFrame:
    """Dated OHLCV rows within ``years`` x 365 + 30 days up to ``as_of``; repeats kept."""
    last = F.unix_date(F.lit(as_of).cast("date")).cast("bigint")
    first = last - (years * 365 + 30)
    # Bounds on the landed column itself, so that they reach the Parquet scan.
    return decode_bars(bars.filter((F.col("t") >= first * MS_PER_DAY) & (F.col("t") < (last + 1) * MS_PER_DAY)))


def latest_per_day(typed: DataFrame) -> DataFrame:
    """One row per (symbol, date): the latest landing; equal landings are told apart by their values."""
    values = [c for c in typed.columns if c not in ("symbol", "date", "landed_at")]
    return dedupe_by_key(typed.select("symbol", "date", "landed_at", *values), ["symbol", "date"], [], keep="last")


def latest_bars(bars: DataFrame) -> DataFrame:
    """One bar per (symbol, date): the latest landing wins; NaN becomes NULL.

    A partial-aggregating max over (landed_at, values), so exact repeats collapse map-side.
    """
    typed = _typed(bars, F.upper(strip_ws(F.col("symbol"))))
    return latest_per_day(typed).select(*BAR_COLUMNS)


def check_keys(decoded: DataFrame) -> DataFrame:
    """Key values (symbol, date) that are NULL or occur more than once, with their row count."""
    counts = decoded.groupBy("symbol", "date").agg(F.count(F.lit(1)).alias("row_count"))
    reason = F.when(F.col("symbol").isNull() | F.col("date").isNull(), F.lit("null key")).when(
        F.col("row_count") > 1, F.lit("repeated key")
    )
    return counts.withColumn("reason", reason).filter(F.col("reason").isNotNull())


def _by_symbol():
    return Window.partitionBy("symbol").orderBy("date")


def with_returns(bars: DataFrame) -> DataFrame:
    """Adds previous_close, change (%, 3 decimals) and log_return r per symbol and date."""
    prev = F.lag("close").over(_by_symbol())
    staged = bars.withColumn("previous_close", prev)
    ratio = safe_div(F.col("close"), F.col("previous_close"))
    return staged.withColumn(
        "change",
        round_half_even(safe_div(F.col("close") - F.col("previous_close"), F.col("previous_close")) * F.lit(100.0), 3),
    ).withColumn("log_return", F.when(ratio > 0, F.log(ratio)))


def with_volatility(bars: DataFrame, n: int = TRADING_DAYS) -> DataFrame:
    """Annualised sample deviation of the n log returns ending at each row (NULL until n exist)."""
    w = _by_symbol().rowsBetween(-(n - 1), 0)
    vol = F.when(
        F.count("log_return").over(w) == n,
        round_half_even(F.stddev_samp("log_return").over(w) * F.lit(math.sqrt(TRADING_DAYS)), 4),
    )
    return bars.withColumn("volatility_past_year", vol)


def dollar_volume(close, volume):
    """close x volume rounded half-even to a multiple of ten."""
    return round_half_even(close * volume, -1)


def moving_average_signal(bars: DataFrame, short: int = 50, long: int = 200) -> DataFrame:
    """Short and long moving averages of close and whether the short one is above."""

    def ma(n):
        # Summed as decimals: a sliding double sum drifts, the decimal mean of prices is exact.
        w = _by_symbol().rowsBetween(-(n - 1), 0)
        exact = F.avg(F.col("close").cast("decimal(24,8)")).over(w).cast("double")
        return F.when(F.count("close").over(w) == n, exact)

    staged = bars.select("symbol", "date", ma(short).alias("ma50"), ma(long).alias("ma200"))
    signal = F.when(F.col("ma50") > F.col("ma200"), F.lit("Above")).when(F.col("ma50") < F.col("ma200"), F.lit("Below"))
    return staged.withColumn("signal", signal)


def prices_build(bars: DataFrame, companies: DataFrame, n: int = TRADING_DAYS) -> DataFrame:
    """Daily bars enriched with change, dollar volume, volatility and company attributes."""
    enriched = with_volatility(with_returns(bars), n)
    attrs = companies.select("symbol", *ATTRIBUTE_COLUMNS).dropDuplicates(["symbol"])
    return enriched.join(attrs, "symbol", "left").select(
        "symbol",
        "date",
        "open",
        "high",
        "low",
        "close",
        "volume",
        *ATTRIBUTE_COLUMNS,
        F.col("close").alias("adjusted_close"),
        "change",
        dollar_volume(F.col("close"), F.col("volume")).alias("dollar_volume"),
        "volatility_past_year",
    )


def monthly_price_summary(prices: DataFrame, companies: DataFrame) -> DataFrame:
    """Per company and month: mean adjusted close, volume, dollar volume and the high-low range."""
    month = F.trunc("date", "month")
    agg = prices.groupBy("symbol", month.alias("month_start_date")).agg(
        F.avg("adjusted_close").alias("average_adjusted_close"),
        F.avg("volume").alias("average_volume"),
        F.avg("dollar_volume").alias("average_dollar_volume"),
        (F.max("high") - F.min("low")).alias("monthly_high_low_range_volatility"),
    )
    attrs = companies.select("symbol", *META_COLUMNS).dropDuplicates(["symbol"])
    return agg.join(attrs, "symbol", "left").select(
        "symbol",
        *META_COLUMNS,
        "month_start_date",
        "average_adjusted_close",
        "average_volume",
        "average_dollar_volume",
        "monthly_high_low_range_volatility",
    )
