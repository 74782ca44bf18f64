"""Closes adjusted for dividends, and what a share returned with them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.functions.numeric import is_finite
from ledgerlake.functions.text import strip_ws
from ledgerlake.operators.sets import dedupe_by_key
from ledgerlake.sources.filings import parse_iso_date


def effective_actions(actions: DataFrame) -> DataFrame:
    """The latest landing of each dividend and split, if its date and figure are usable."""
    rows = actions.select(F.upper(strip_ws(F.col("symbol"))).alias("symbol"), "action", "ex_date", "landed_at", "amount", "ratio")
    latest = dedupe_by_key(rows, ["symbol", "action", "ex_date"], [], keep="last")
    figure = F.when(F.col("action") == "dividend", F.col("amount")).when(F.col("action") == "split", F.col("ratio"))
    usable = latest.select("symbol", "action", parse_iso_date(F.col("ex_date")).alias("date"), figure.alias("figure"))
    return usable.filter(F.col("date").isNotNull() & is_finite(F.col("figure")) & (F.col("figure") > 0))


def dividends_on_bars(bars: DataFrame, actions: DataFrame) -> DataFrame:
    """Per symbol and bar date the cash dividends that fall on it, on today's shares.

    A dividend is declared on the shares of its day, so later splits divide it. It falls on the first bar on or
    after its date; one before the symbol's first bar is ignored.
    """
    later = Window.partitionBy("symbol").orderBy(F.unix_date("date")).rangeBetween(1, Window.unboundedFollowing)
    split = F.product(F.when(F.col("action") == "split", F.col("figure"))).over(later)
    paid = effective_actions(actions).withColumn("dividend", F.col("figure") / F.coalesce(split, F.lit(1.0))).filter("action = 'dividend'")
    # Going back in time with bars before dividends of the same day, the smallest bar date so far is the next bar.
    onward = Window.partitionBy("symbol").orderBy(F.col("date").desc(), F.col("bar").isNull()).rowsBetween(Window.unboundedPreceding, 0)
    timeline = bars.select("symbol", "date", F.col("date").alias("bar")).unionByName(paid.select("symbol", "date", "dividend"), allowMissingColumns=True)
    placed = timeline.withColumns({"next_bar": F.min("bar").over(onward), "first_bar": F.min("bar").over(Window.partitionBy("symbol"))})
    placed = placed.filter(F.col("dividend").isNotNull() & (F.col("date") >= F.col("first_bar")) & F.col("next_bar").isNotNull())
    return placed.groupBy("symbol", F.col("next_bar").alias("date")).agg(F.sum("dividend").alias("dividend"))


def total_return(bars: DataFrame, actions: DataFrame) -> DataFrame:
    """Per bar its dividend, the close adjusted for all later dividends, and the return with dividends reinvested."""
    in_time = Window.partitionBy("symbol").orderBy("date")
    later = Window.partitionBy("symbol").orderBy(F.col("date").desc()).rowsBetween(Window.unboundedPreceding, -1)
    rows = bars.select("symbol", "date", "close").join(dividends_on_bars(bars, actions), ["symbol", "date"], "left").fillna(0.0, ["dividend"])
    before = F.col("before")
    factor = F.when((F.col("dividend") > 0) & (F.col("dividend") < before), 1 - F.col("dividend") / before).otherwise(1.0)
    rows = rows.withColumn("before", F.lag("close").over(in_time)).withColumn("factor", factor)
    adjusted = rows.withColumn("adjusted_close", F.col("close") * F.coalesce(F.product("factor").over(later), F.lit(1.0)))
    previous = adjusted.withColumn("previous", F.lag("adjusted_close").over(in_time))
    gained = F.when(F.col("previous") > 0, F.col("adjusted_close") / F.col("previous") - 1)
    return previous.select("symbol", "date", "close", "dividend", "adjusted_close", gained.alias("total_return"))
