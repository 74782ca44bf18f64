"""Period headers such as ``Q1_2023``: parsing and the three chronological orders."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Statements whose items are flows over a period (as opposed to balances at a date).
FLOW_STATEMENTS = ["Income Statement", "Cash Flow Statement", "Comprehensive Income"]

# Display order of statements; any other statement sorts as 99.
STATEMENT_ORDER = {
    "Balance Sheet": 1,
    "Income Statement": 2,
    "Comprehensive Income": 3,
    "Cash Flow Statement": 4,
    "Equity Changes": 5,
    "Supplemental Disclosures": 6,
    "Supplemental Cash Flow": 7,
}

# Order of periods within a year for statement rows.
STATEMENT_PERIOD_RANK = {"Q1": 1, "H1": 2, "Q2": 3, "Q3": 4, "H2": 5, "Q4": 6, "FY": 7}
# Order of periods within a year for pivot columns and ratio rows.
PIVOT_PERIOD_RANK = {"Q1": 1, "Q2": 2, "H1": 3, "Q3": 4, "Q4": 5, "H2": 6, "FY": 7}
# Order of periods within a year for ratio pivot columns (halves share a slot with quarters).
RATIO_PIVOT_PERIOD_RANK = {"Q1": 1, "Q2": 2, "H1": 2, "Q3": 3, "Q4": 4, "H2": 4, "FY": 5}

HEADER_RE = r"^([^_]+)_([0-9]{4})$"


def map_lookup(key: Column, mapping: dict, default) -> Column:
    """Look ``key`` up in a small literal mapping, with a default for other keys."""
    expr = None
    for k, v in mapping.items():
        expr = (F.when(key == F.lit(k), F.lit(v))) if expr is None else expr.when(key == F.lit(k), F.lit(v))
    return expr.otherwise(F.lit(default))


def statement_sort_order(statement_type: Column) -> Column:
    return map_lookup(statement_type, STATEMENT_ORDER, 99)


def header_period(header: Column) -> Column:
    """Text before '_' of a header (the whole text when there is no '_')."""
    return F.substring_index(header, "_", 1)


def header_year_text(header: Column) -> Column:
    """Text after the first '_' of a header (NULL when there is no '_')."""
    at = F.instr(header, "_")
    return F.when(at > 0, header.substr(at + 1, F.length(header)))


def header_is_well_formed(header: Column) -> Column:
    return F.coalesce(header.rlike(HEADER_RE), F.lit(False))


def header_year(header: Column) -> Column:
    """Year of a well-formed header; 0 otherwise."""
    return F.coalesce(F.regexp_extract(header, HEADER_RE, 2).try_cast("int"), F.lit(0))


def period_rank(header: Column, ranks: dict) -> Column:
    """Rank of the header's period under ``ranks``: 99 for unknown periods, 0 when malformed.

    Looked up in a map, so that the period is extracted once and not for each rank.
    """
    malformed = {"": 0}
    known = F.create_map(*[F.lit(x) for pair in (malformed | ranks).items() for x in pair])
    unknown = F.when(header.isNull(), F.lit(0)).otherwise(F.lit(99))
    return F.coalesce(F.try_element_at(known, F.regexp_extract(header, HEADER_RE, 1)), unknown)


def frequency_letters(header: Column) -> Column:
    """Leading capital letters of a header: 'Q', 'H' or 'FY'."""
    return F.regexp_extract(header, r"^([A-Z]+)", 1)


def make_header(period: Column, year: Column) -> Column:
    return F.concat(period, F.lit("_"), year.cast("string"))
