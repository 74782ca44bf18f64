"""Falls from the highest close so far, and each company's beta against its sector.

Windows are partitioned by symbol and hold its trading days; the sector index is an aggregate per sector and day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.functions.numeric import safe_div
from ledgerlake.functions.text import strip_ws
from ledgerlake.operators.prices import TRADING_DAYS

LEAST_FALL = 20.0


def drawdowns(bars: DataFrame, least_fall: float = LEAST_FALL) -> DataFrame:
    """Every fall of more than ``least_fall`` percent from a symbol's highest close so far.

    Each close that reaches all earlier ones starts an island, and the lower closes up to the next such one belong
    to it. The island's first close is the peak, its lowest the trough, and the next island starts with the
    recovery. Bars without a positive close don't count.
    """
    so_far = Window.partitionBy("symbol").orderBy("date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    closes = bars.filter(F.col("close") > 0).select("symbol", "date", "close", F.max("close").over(so_far).alias("highest"))
    peak = F.when(F.col("close") == F.col("highest"), F.col("date"))
    islands = closes.withColumn("peak_date", F.max(peak).over(so_far)).groupBy("symbol", "peak_date").agg(
        F.max("highest").alias("peak_close"), F.min(F.struct("close", "date")).alias("trough")
    )
    recovery = F.lead("peak_date").over(Window.partitionBy("symbol").orderBy("peak_date"))
    falls = islands.select(
        "symbol",
        "peak_date",
        "peak_close",
        F.col("trough.date").alias("trough_date"),
        F.col("trough.close").alias("trough_close"),
        recovery.alias("recovery_date"),
        ((1 - F.col("trough.close") / F.col("peak_close")) * 100).alias("fall_pct"),
    )
    return falls.filter(F.col("fall_pct") > least_fall)


def sector_beta(prices: DataFrame, valuation: DataFrame, n: int = TRADING_DAYS) -> DataFrame:
    """Beta and alpha of each symbol's last ``n`` daily returns against its sector's index.

    The index is the mean return of the sector's companies weighted by their market value at the end of the month
    before, so that no day's weight knows that day's prices. Days without a return or an index don't count,
    and dates with fewer than ``n`` such days so far give no row.
    """
    by_date = Window.partitionBy("symbol").orderBy("date")
    before = F.lag("close").over(by_date)
    x = F.when((F.col("close") > 0) & (F.col("before") > 0), F.col("close") / F.col("before") - 1)
    rows = prices.select("symbol", "date", "close", before.alias("before"), strip_ws(F.col("sector")).alias("sector"))
    returns = rows.filter(F.col("sector") != "").withColumn("x", x).filter("x is not null").select("symbol", "date", "sector", "x")
    weights = valuation.filter("market_cap > 0").select("symbol", F.add_months("month", 1).alias("month"), "market_cap")
    weighed = returns.withColumn("month", F.trunc("date", "month").cast("date")).join(weights, ["symbol", "month"])
    index = weighed.groupBy("sector", "date").agg(
        (F.sum(F.col("x") * F.col("market_cap")) / F.sum("market_cap")).alias("index_return")
    )
    window = by_date.rowsBetween(1 - n, 0)
    measured = returns.join(index, ["sector", "date"]).select(
        "symbol",
        "date",
        "sector",
        "index_return",
        F.count("*").over(window).alias("days"),
        F.avg("x").over(window).alias("mean"),
        F.avg("index_return").over(window).alias("index_mean"),
        F.covar_samp("x", "index_return").over(window).alias("together"),
        F.var_samp("index_return").over(window).alias("spread"),
    )
    beta = measured.filter(F.col("days") == n).withColumn("beta", safe_div(F.col("together"), F.col("spread")))
    return beta.select("symbol", "date", "sector", "index_return", "beta", (F.col("mean") - F.col("beta") * F.col("index_mean")).alias("alpha"))
