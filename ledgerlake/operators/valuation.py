"""Monthly company valuation from prices and the figures already filed at that time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.functions.numeric import is_finite, safe_div
from ledgerlake.functions.text import normalize_cik

# Figure -> (item, whether only full-year values count, whether it is an amount of money).
FIGURES = {
    "shares_outstanding": ("Shares Outstanding", False, False),
    "revenue": ("Revenue", True, True),
    "net_income": ("Net Income", True, True),
    "equity": ("Total Equity", False, True),
}
FULL_YEAR_DAYS = 350


def month_end_closes(bars: DataFrame) -> DataFrame:
    """Per symbol and calendar month, the last date that has a close, and that close."""
    last = (
        bars.filter(F.col("close").isNotNull())
        .groupBy("symbol", F.trunc("date", "month").alias("month"))
        .agg(F.max(F.struct("date", "close")).alias("_m"))
    )
    return last.select("symbol", "month", F.col("_m.date").alias("price_date"), F.col("_m.close").alias("close"))


def _figures_by_filing_day(resolved: DataFrame, rates: DataFrame) -> DataFrame:
    """Per filer and filing day, the best candidate for every figure among the facts filed that day.

    A candidate starts with its rank: latest period first, then latest filed. The smallest one of all
    days up to a date is therefore the figure known on that date.
    """
    items = [item for item, _, _ in FIGURES.values()]
    facts = resolved.filter(
        F.col("item").isin(items) & F.col("end_date").isNotNull() & F.col("filed").isNotNull() & is_finite(F.col("val"))
    ).withColumn("_ym", F.date_format("end_date", "yyyy-MM"))
    monthly = F.broadcast(rates.select(F.col("year_month").alias("_ym"), F.col("currency_code").alias("unit"), "rate_to_usd"))
    priced = facts.join(monthly, ["_ym", "unit"], "left")
    usd = F.col("val") * F.when(F.col("unit") == "USD", F.lit(1.0)).otherwise(F.col("rate_to_usd"))
    full_year = (F.col("fp") == "FY") & (F.datediff("end_date", "start_date") >= FULL_YEAR_DAYS)

    def candidate(item: str, yearly: bool, money: bool) -> Column:
        counts = (F.col("item") == item) & (full_year if yearly else F.lit(True))
        order = [(-F.unix_date("end_date")).alias("period"), (-F.unix_date("filed")).alias("day"), "concept", "unit", "accn", "val"]
        return F.min(F.when(counts, F.struct(*order, (usd if money else F.col("val")).alias("figure"))))

    return priced.groupBy("cik_code", "filed").agg(*[candidate(*how).alias(name) for name, how in FIGURES.items()])


def valuation_history(bars: DataFrame, companies: DataFrame, resolved: DataFrame, rates: DataFrame) -> DataFrame:
    """Market value and its ratio to earnings, sales and book, per company and month.

    Each month uses only facts filed up to its last priced day, so later restatements never reach
    back. Facts are reduced to one row per filer and filing day before they meet the months in one
    window per company, which holds at most its filing days and months.
    """
    listed = companies.select("symbol", "company_name", normalize_cik(F.col("cik_code")).alias("cik_code"))
    months = month_end_closes(bars).join(listed.drop("cik_code"), "symbol").withColumn("_day", F.col("price_date"))
    filed = (
        _figures_by_filing_day(resolved, rates)
        .join(listed.select("symbol", "cik_code"), "cik_code")
        .drop("cik_code")
        .withColumnRenamed("filed", "_day")
    )
    known = Window.partitionBy("symbol").orderBy("_day").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    timeline = months.unionByName(filed, allowMissingColumns=True)
    figures = timeline.select(
        "symbol", "company_name", "month", "price_date", "close", *[F.min(name).over(known)["figure"].alias(name) for name in FIGURES]
    ).filter(F.col("month").isNotNull())
    valued = figures.withColumn("market_cap", F.col("close") * F.col("shares_outstanding"))

    def multiple(of: str) -> Column:
        return F.when(F.col(of) > 0, safe_div(F.col("market_cap"), F.col(of)))

    return valued.select(
        *figures.columns,
        "market_cap",
        multiple("net_income").alias("price_to_earnings"),
        multiple("revenue").alias("price_to_sales"),
        multiple("equity").alias("price_to_book"),
    )
