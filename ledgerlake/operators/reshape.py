"""Wide views: one value column per period, newest period first.

A single ``groupBy(...).pivot(header, ordered_headers)`` builds the view for all companies at
once; a company's view is a filter on ``symbol``. The header list is small metadata (years
times period kinds) read from the data, so the pivot does not need a second pass to find it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.functions.periods import PIVOT_PERIOD_RANK, RATIO_PIVOT_PERIOD_RANK, header_year, period_rank

COMPANIES_PER_TASK = 100


def _ordered_headers(df: DataFrame, ranks: dict) -> list[str]:
    hs = df.select("header").distinct().select(
        "header", header_year(F.col("header")).alias("y"), period_rank(F.col("header"), ranks).alias("r")
    )
    return [r["header"] for r in hs.orderBy(F.desc("y"), F.desc("r"), F.desc("header")).collect() if r["header"] is not None]


def _latest_values(rows: DataFrame, keys: list[str]) -> DataFrame:
    """One value per row and column of a wide view: the latest dated one where periods share a header.

    The pivot groups by the same columns first, so this adds no shuffle.
    """
    given = F.when(F.col("value").isNotNull(), F.struct("period_date", "value"))
    return rows.groupBy(*keys, "header").agg(F.max(given)["value"].alias("value")).groupBy(*keys)


def statement_wide(rows: DataFrame, companies: DataFrame) -> DataFrame:
    """Per company and statement: items and metrics as rows, US-dollar values per period."""
    headers = _ordered_headers(rows, PIVOT_PERIOD_RANK)
    keys = ["symbol", "statement_type", "statement_sort_order", "sort_order_item", "sort_order_metric", "item"]
    # A wide row has a place for every period, so tasks are cut by companies, not by the size of the narrow rows.
    tasks = max(companies.sparkSession.sparkContext.defaultParallelism, companies.count() // COMPANIES_PER_TASK)
    wide = _latest_values(rows.repartition(tasks, "symbol"), keys).pivot("header", headers).agg(F.first("value", ignorenulls=True))
    attrs = companies.select("symbol", "company_name", "sector", "industry").dropDuplicates(["symbol"])
    return wide.join(attrs, "symbol", "left").select(
        "symbol", "company_name", "sector", "industry", *keys[1:], *[F.col(f"`{h}`") for h in headers]
    )


def ratio_wide(ratios: DataFrame) -> DataFrame:
    """Per company: one row per ratio with company attributes and a value column per period."""
    headers = _ordered_headers(ratios, RATIO_PIVOT_PERIOD_RANK)
    attrs = ["company_name", "sector", "industry", "market_cap_group", "country", "analyst_rating", "ma50_vs_200d"]
    wide = _latest_values(ratios, ["symbol", "item", *attrs]).pivot("header", headers).agg(F.first("value", ignorenulls=True))
    return wide.select("symbol", *attrs, "item", *[F.col(f"`{h}`") for h in headers])
