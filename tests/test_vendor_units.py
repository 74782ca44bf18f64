"""Vendor values that are not amounts of money keep their size in the published statements."""

from pyspark.sql import functions as F

from ledgerlake import jobs
from ledgerlake.operators.statements import PER_SHARE_ITEMS, statement_share_units


def test_units_of_shares_and_rates(spark):
    rows = [("EPS Basic", "vendor"), ("Shares Basic", "vendor"), ("Effective Tax Rate", "vendor"), ("Revenue", "vendor"), ("EPS Basic", "filing"), ("Shares Diluted", "filing")]
    typed = spark.createDataFrame([(*r, "EUR") for r in rows], "item string, source string, currency string")
    assert [r["currency"] for r in statement_share_units(typed).collect()] == ["EUR/SHARES", "SHARES", "PURE", "EUR", "EUR", "SHARES"]


def test_published_earnings_per_share_are_not_rounded_away(spark, sf001):
    built = jobs.statements_build(spark, sf001)
    eps = built.filter(F.col("item").isin(PER_SHARE_ITEMS) & (F.abs("original_value") >= 1) & ~F.col("fx_rate_missing"))
    total, zero, plain = eps.agg(F.count("*"), F.count_if(F.col("value") == 0), F.count_if(~F.col("original_currency").contains("/"))).first()
    assert total > 0 and plain == 0 and zero < total / 10
