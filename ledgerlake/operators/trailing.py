"""Trailing twelve-month totals of flow items, comparable between companies with different fiscal years."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.functions.numeric import pct_change
from ledgerlake.operators.vocabulary import non_additive_items

FLOW_STATEMENTS = ["Income Statement", "Cash Flow Statement", "Comprehensive Income"]


def trailing_year_figures(converted: DataFrame, concept_map: DataFrame) -> DataFrame:
    """Twelve-month total per company, flow item and period, with its change over a year.

    A quarter sums the last four quarters, a half-year replaces last year's half in last year's total, and a full year
    stands for itself where there is no fourth quarter. A total needs every value it is made of. All of
    a company's periods of one item meet in one window.
    """
    flows = concept_map.filter(F.col("statement_type").isin(FLOW_STATEMENTS)).select("item").distinct()
    flows = flows.join(non_additive_items(concept_map), "item", "left_anti")
    rows = converted.filter("value is not null").join(F.broadcast(flows), "item", "left_semi")
    part = F.regexp_extract("header", r"^(Q[1-4]|H1|FY)_([0-9]{4})$", 1)
    year = F.regexp_extract("header", r"_([0-9]{4})$", 1).try_cast("int")
    rows = rows.select("symbol", "item", "header", "value", F.coalesce("fx_rate_missing", F.lit(False)).alias("missing"), part.alias("part"), year.alias("year"))
    rows = rows.filter("part != ''")

    # Quarters count on by one, so that the last four are a range; halves and years lie in ranges of whole years.
    quarter = F.when(F.col("part").startswith("Q"), F.col("year") * 4 + F.substring("part", 2, 1).cast("int") - 1)
    rows = rows.withColumn("quarter", quarter)
    last_four = Window.partitionBy("symbol", "item").orderBy("quarter").rangeBetween(-3, 0)
    this_year, last_year = (Window.partitionBy("symbol", "item").orderBy("year").rangeBetween(i, i) for i in (0, -1))

    def of(name: str, column: str):
        return F.max(F.when(F.col("part") == name, F.col(column))).over(last_year)

    found = rows.select(
        "*",
        F.count("quarter").over(last_four).alias("quarters"),
        F.sum("value").over(last_four).alias("four"),
        F.max("missing").over(last_four).alias("four_missing"),
        F.max(F.col("part") == "Q4").over(this_year).alias("has_q4"),
        (of("FY", "value") - of("H1", "value") + F.col("value")).alias("rolled"),
        (of("FY", "missing") | of("H1", "missing") | F.col("missing")).alias("rolled_missing"),
    )

    def pick(quarterly: str, half: str, full: str):
        by_quarter = F.when(F.col("quarter").isNotNull() & (F.col("quarters") == 4), F.col(quarterly))
        return by_quarter.when(F.col("part") == "H1", F.col(half)).when((F.col("part") == "FY") & ~F.col("has_q4"), F.col(full))

    totals = found.withColumns({"trailing_value": pick("four", "rolled", "value"), "fx_rate_missing": pick("four_missing", "rolled_missing", "missing")})
    year_before = Window.partitionBy("symbol", "item", "part").orderBy("year").rangeBetween(-1, -1)
    totals = totals.filter("trailing_value is not null").withColumn("previous_value", F.max("trailing_value").over(year_before))
    change = pct_change(F.col("trailing_value"), F.col("previous_value")).alias("change_pct")
    return totals.select("symbol", "item", "header", "trailing_value", "previous_value", change, "fx_rate_missing")
