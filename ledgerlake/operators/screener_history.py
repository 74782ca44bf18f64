"""Screener metrics over time, from small daily summaries that merge into any longer period or larger group.

A summary holds count, least and largest value and a quantile sketch. Sketches merge without the values they
were made of, so payloads are decoded once, on the day they land.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.operators.screener import latest_batches, screener_decode, screener_number
from ledgerlake.functions.text import strip_ws

#: Accuracy of the sketches: ranks are off by less than 0.5 % of a group's values.
SKETCH_K = 1000


def daily_summaries(batches: DataFrame) -> DataFrame:
    """Per fetch day, sector and metric a mergeable summary of every value fetched in batches 1 to 6.

    All fetches count, a company fetched twice counts twice. Its sector comes from its latest batch 0.
    """
    values = screener_decode(batches.filter(F.col("batch").between(1, 6)))
    values = values.withColumn("value", screener_number(F.col("value_number"), F.col("value_text"))).filter("value is not null")
    described = screener_decode(latest_batches(batches.filter("batch = 0"))).filter("metric_code = 'sector'")
    text = strip_ws(F.coalesce("value_text", F.col("value_number").cast("string")))
    sectors = described.groupBy("symbol").agg(F.max(F.when((text != "") & (F.lower(text) != "nan"), text)).alias("sector"))
    return values.join(sectors, "symbol", "left").groupBy(
        F.to_date("fetched_at").alias("day"), "sector", F.col("metric_code").alias("screener_metric")
    ).agg(
        F.count("*").alias("count_of_values"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
        F.kll_sketch_agg_double("value", SKETCH_K).alias("sketch"),
    )


def merged_summaries(summaries: DataFrame, *by) -> DataFrame:
    """Summaries of larger groups, such as longer periods or all sectors, from those of their parts."""
    return summaries.groupBy(*by).agg(
        F.sum("count_of_values").alias("count_of_values"),
        F.min("min_value").alias("min_value"),
        F.max("max_value").alias("max_value"),
        F.kll_merge_agg_double("sketch").alias("sketch"),
    )


def screener_history(summaries: DataFrame) -> DataFrame:
    """Count, range and approximate median of each sector's metrics per day and per month."""
    group = ["sector", "screener_metric"]
    days = summaries.withColumnRenamed("day", "period_start")
    months = merged_summaries(summaries, F.trunc("day", "month").alias("period_start"), *group)
    both = days.withColumn("grain", F.lit("day")).unionByName(months.withColumn("grain", F.lit("month")))
    median = F.kll_sketch_get_quantile_double("sketch", F.lit(0.5))
    return both.select("grain", "period_start", *group, "count_of_values", "min_value", "max_value", median.alias("median_approx"))
