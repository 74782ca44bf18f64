"""Numeric column helpers.

Rounding is spelled out explicitly rather than through ``round``/``bround`` so that the result
does not depend on how an engine rounds a binary double that sits next to a tie.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INF = float("inf")


def round_half_even(col: Column, digits: int) -> Column:
    """Round to ``digits`` decimals (negative digits round to tens, hundreds...), ties to even."""
    if digits >= 0:
        scale = float(10**digits)
        return F.rint(col * F.lit(scale)) / F.lit(scale)
    scale = float(10 ** (-digits))
    return F.rint(col / F.lit(scale)) * F.lit(scale)


def round_half_up(col: Column, digits: int) -> Column:
    """Round to ``digits`` decimals, ties away from zero (SQL ``ROUND`` on numerics)."""
    scale = float(10**digits)
    return F.signum(col) * F.floor(F.abs(col) * F.lit(scale) + F.lit(0.5)) / F.lit(scale)


def is_finite(col: Column) -> Column:
    """True for a non-NULL value that is neither NaN nor infinite."""
    return col.isNotNull() & ~F.isnan(col) & (F.abs(col) != F.lit(INF))


def finite_or_null(col: Column) -> Column:
    """The value when finite, else NULL."""
    return F.when(is_finite(col), col)


def nan_to_null(col: Column) -> Column:
    """NaN becomes NULL; everything else is kept."""
    return F.when(~F.isnan(col), col)


def safe_div(num: Column, den: Column) -> Column:
    """Division that yields NULL for a zero or NULL denominator (never raises under ANSI)."""
    return F.when(den != F.lit(0.0), num.cast("double") / den.cast("double"))


def pct_change(current: Column, previous: Column) -> Column:
    """(current - previous) / |previous| * 100, rounded half away from zero to 4 decimals.

    NULL when the previous value is zero or either side is NULL.
    """
    raw = safe_div(current - previous, F.abs(previous)) * F.lit(100.0)
    return round_half_up(raw, 4)


DECIMAL_TEXT = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def decimal_text_to_double(text: Column) -> Column:
    """Parse trimmed text as a finite decimal number (exponent allowed); NULL otherwise.

    'NaN', 'Infinity', '-', '.', empty text and NULL all give NULL.
    """
    t = F.trim(text)
    return F.when(t.rlike(DECIMAL_TEXT), finite_or_null(t.try_cast("double")))
