"""FX: monthly US-dollar value of one unit of each currency, and conversion of statements.

FX data is a fixed, bounded catalogue (dozens of series, one value a day at most), so the
monthly rate table stays at currencies x months and is broadcast into the conversion join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake.functions.numeric import decimal_text_to_double, round_half_even

FREQUENCY_RANK = {"d": 1, "m": 2, "q": 3}


MICRO = 1_000_000
# Decimal text with at most six decimals converts exactly to an integer count of micro-units.
MICRO_TEXT = r"^[+-]?[0-9]{1,12}(\.[0-9]{0,6})?$"


def fx_observations_decode(series: DataFrame, observations: DataFrame) -> DataFrame:
    """Typed observations of known series; '.' and unreadable values or dates are dropped.

    Besides the DOUBLE value, ``units`` holds the exact value in micro-units when the text has at
    most six decimals, so that monthly means can be rounded exactly.
    """
    text = F.trim(F.col("value"))
    typed = observations.select(
        "series_id",
        F.try_to_date(F.col("obs_date"), "yyyy-MM-dd").alias("obs_date"),
        decimal_text_to_double(F.col("value")).alias("value"),
        F.when(text.rlike(MICRO_TEXT), (text.try_cast("decimal(20,6)") * F.lit(MICRO)).cast("long")).alias("units"),
        "landed_at",
    ).filter(F.col("obs_date").isNotNull() & F.col("value").isNotNull())
    one = typed.groupBy("series_id", "obs_date").agg(F.max(F.struct("landed_at", "value", "units")).alias("_m"))
    cat = F.broadcast(series.select("series_id", "currency_code", "frequency", "invert").dropDuplicates(["series_id"]))
    return one.join(cat, "series_id", "inner").select(
        "series_id", "currency_code", "frequency", "invert", "obs_date", F.col("_m.value").alias("value"), F.col("_m.units").alias("units")
    )


def _half_even_quotient(a: Column, b: Column) -> Column:
    """round(a / b) with ties to even, exactly, for non-negative a and positive b (longs)."""
    q = F.floor(a / b).cast("long")
    q = F.when(q * b > a, q - 1).when((q + 1) * b <= a, q + 1).otherwise(q)
    r2 = (a - q * b) * 2
    return F.when((r2 > b) | ((r2 == b) & (q % 2 == 1)), q + 1).otherwise(q)


def exact_rate_4dp(total_units: Column, n: Column, invert: Column) -> Column:
    """Monthly mean (inverted if needed) rounded half-even to 4 decimals, in exact arithmetic.

    With S the sum of micro-units over n days: rate x 10^4 is S / (100 n), or 10^10 n / S when
    the series quotes units per dollar. The sign is taken apart so the quotient is of magnitudes.
    """
    sign = F.signum(total_units)
    s_abs = F.abs(total_units)
    a = F.when(invert, n * F.lit(10**10)).otherwise(s_abs)
    b = F.when(invert, s_abs).otherwise(n * F.lit(100))
    return sign * _half_even_quotient(a, b).cast("double") / F.lit(10_000.0)


def _to_usd(value: Column, invert: Column) -> Column:
    return F.when(invert, F.lit(1.0) / value).otherwise(value)


def _month(c: Column) -> Column:
    return F.date_format(c, "yyyy-MM")


def _monthly_mean(decoded: DataFrame, frequency: str) -> DataFrame:
    return (
        decoded.filter(F.col("frequency") == frequency)
        .groupBy("currency_code", _month(F.col("obs_date")).alias("year_month"))
        .agg(
            F.avg("value").alias("m"),
            F.max("invert").alias("invert"),
            F.sum("units").alias("s_units"),
            F.count("value").alias("n"),
            F.count("units").alias("n_units"),
        )
        .filter(F.col("m") != 0)
    )


def fx_monthly_average(decoded: DataFrame) -> DataFrame:
    """Daily series: mean per month, then inverted if quoted per dollar, rounded to 4 decimals.

    The mean is exact (integer micro-units) whenever every value of the month allows it, so a
    rounding tie does not depend on the order in which the values were summed.
    """
    m = _monthly_mean(decoded, "d")
    exact = F.when(
        (F.col("n_units") == F.col("n")) & (F.col("s_units") != 0), exact_rate_4dp(F.col("s_units"), F.col("n"), F.col("invert"))
    )
    approx = round_half_even(_to_usd(F.col("m"), F.col("invert")), 4)
    return m.select("currency_code", "year_month", F.coalesce(exact, approx).alias("rate_to_usd"))


def fx_monthly_series(decoded: DataFrame) -> DataFrame:
    """Monthly series: mean per month, inverted if needed, not rounded."""
    m = _monthly_mean(decoded, "m")
    return m.select("currency_code", "year_month", _to_usd(F.col("m"), F.col("invert")).alias("rate_to_usd"))


def fx_quarter_expand(decoded: DataFrame) -> DataFrame:
    """Quarterly series: each non-zero quarter-start observation covers its three months."""
    q = decoded.filter(
        (F.col("frequency") == "q")
        & (F.col("value") != 0)
        & (F.dayofmonth("obs_date") == 1)
        & F.month("obs_date").isin(1, 4, 7, 10)
    )
    expanded = q.select(
        "currency_code",
        F.explode(F.array(*[F.add_months(F.col("obs_date"), k) for k in range(3)])).alias("month"),
        _to_usd(F.col("value"), F.col("invert")).alias("rate_to_usd"),
        "series_id",
        "obs_date",
    )
    one = expanded.groupBy("currency_code", _month(F.col("month")).alias("year_month")).agg(
        F.min(F.struct("obs_date", "series_id", "rate_to_usd"))["rate_to_usd"].alias("rate_to_usd")
    )
    return one.select("currency_code", "year_month", "rate_to_usd")


def fx_frequency_fallback(decoded: DataFrame) -> DataFrame:
    """Per currency, the first of daily, monthly, quarterly whose series has a usable value."""
    rank = F.when(F.col("frequency") == "d", 1).when(F.col("frequency") == "m", 2).when(F.col("frequency") == "q", 3)
    usable = decoded.select("currency_code", "frequency", "series_id", rank.alias("_r")).filter(F.col("_r").isNotNull()).distinct()
    best = usable.groupBy("currency_code").agg(F.min(F.struct("_r", "frequency", "series_id")).alias("_b"))
    return best.select("currency_code", F.col("_b.frequency").alias("frequency"), F.col("_b.series_id").alias("series_id"))


def fx_rates_build(decoded: DataFrame) -> DataFrame:
    """Monthly USD rate per currency from its best available frequency. USD itself has no rows."""
    choice = F.broadcast(fx_frequency_fallback(decoded).select("currency_code", F.col("frequency").alias("_chosen")))
    chosen = decoded.join(choice, (decoded["currency_code"] == choice["currency_code"]) & (decoded["frequency"] == choice["_chosen"]), "left_semi")
    rates = fx_monthly_average(chosen).unionByName(fx_monthly_series(chosen)).unionByName(fx_quarter_expand(chosen))
    return rates.select("year_month", "currency_code", "rate_to_usd")


PASS_THROUGH_ITEMS = ["Gross Margin", "Operating Margin"]


def fx_convert(rows: DataFrame, rates: DataFrame) -> DataFrame:
    """US-dollar values: money x rate rounded to tens, per-share amounts to 4 decimals.

    Share counts, pure numbers, ratios and margins pass unchanged. A missing rate counts as
    1.0 and is flagged for currencies other than USD; share counts and pure numbers need none.
    """
    code = F.split(F.col("currency"), "/", 2).getItem(0)
    r = F.broadcast(rates.select(F.col("year_month").alias("_ym"), F.col("currency_code").alias("_code"), F.col("rate_to_usd").alias("_rate")))
    staged = rows.withColumn("_code_of", code).withColumn("_ym_of", _month(F.col("period_date")))
    joined = staged.join(r, (staged["_ym_of"] == r["_ym"]) & (staged["_code_of"] == r["_code"]), "left")
    is_usd = F.coalesce(F.col("_code_of") == "USD", F.lit(False))
    rate = F.when(is_usd | F.col("_rate").isNull(), F.lit(1.0)).otherwise(F.col("_rate"))
    tag = F.col("derived_tag") if "derived_tag" in rows.columns else F.lit(None).cast("string")
    unitless = F.coalesce(F.col("_code_of").isin("SHARES", "PURE"), F.lit(False))
    passes = (
        unitless
        | F.coalesce(tag == "Derived-Ratio", F.lit(False))
        | F.col("item").isin(PASS_THROUGH_ITEMS)
    )
    per_share = F.coalesce(F.col("currency").contains("/SHARES"), F.lit(False))
    value = (
        F.when(passes, F.col("value"))
        .when(per_share, round_half_even(F.col("value") * rate, 4))
        .otherwise(round_half_even(F.col("value") * rate, -1))
    )
    return joined.select(
        *rows.columns,
        F.col("value").alias("original_value"),
        F.col("currency").alias("original_currency"),
        rate.alias("forex_rate_vs_usd"),
        value.alias("usd_value"),
        (~is_usd & ~unitless & F.col("_rate").isNull()).alias("fx_rate_missing"),
    )
