"""Landed filing facts: typing, form filtering and validation.

``filing_facts`` is the largest table. Everything here is a narrow, map-only projection, so
these steps never shuffle and their filters reach the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake.functions.numeric import is_finite
from ledgerlake.functions.text import strip_ws

# Annual, quarterly and foreign annual reports whose facts feed the statements.
REPORT_FORMS = ["10-K", "10-Q", "20-F", "40-F"]
ACCEPTED_FORMS = REPORT_FORMS + [f + "/A" for f in REPORT_FORMS]

FACT_COLUMNS = [
    "cik_code",
    "taxonomy",
    "concept",
    "unit",
    "start_date",
    "end_date",
    "val",
    "accn",
    "fy",
    "fp",
    "form",
    "filed",
]


def parse_iso_date(col: Column) -> Column:
    """'yyyy-MM-dd' text to DATE; anything else (including impossible dates) gives NULL.

    A cast is several times faster than parsing by a pattern, but also takes shorter and padded forms.
    """
    dashes = (F.substring(col, 5, 1) == "-") & (F.substring(col, 8, 1) == "-")
    return F.when((F.length(col) == 10) & dashes & F.substring(col, 10, 1).between("0", "9"), col.try_cast("date"))


def accepted_form(form: Column, trim: bool = False) -> Column:
    """True when the form, upper-cased, is a report form or its amendment."""
    f = F.upper(strip_ws(form) if trim else form)
    return F.coalesce(f.isin(ACCEPTED_FORMS), F.lit(False))


def is_amendment(form: Column) -> Column:
    return F.coalesce(F.upper(form).endswith("/A"), F.lit(False))


def filing_form_filter(facts: DataFrame) -> DataFrame:
    """Keep facts from 10-K, 10-Q, 20-F, 40-F reports and their '/A' amendments (any case)."""
    return facts.filter(accepted_form(F.col("form")))


def type_facts(facts: DataFrame, more: tuple[str, ...] = ()) -> DataFrame:
    """Typed fact records: upper-cased unit, DATE columns, every row kept, ``landed_at`` dropped.

    ``more`` names further columns to keep as they are.
    """
    return facts.select(
        "cik_code",
        "taxonomy",
        "concept",
        F.upper("unit").alias("unit"),
        parse_iso_date(F.col("start_date")).alias("start_date"),
        parse_iso_date(F.col("end_date")).alias("end_date"),
        "val",
        "accn",
        "fy",
        "fp",
        "form",
        parse_iso_date(F.col("filed")).alias("filed"),
        *more,
    )


def validate_facts(facts: DataFrame, concept_map: DataFrame) -> DataFrame:
    """Tag every landed fact with the first rule it fails, or accept it.

    Rules in order: 'bad form', 'bad date', 'no period', 'unmapped', 'bad value'.
    The concept lookup is a small fixed table and is broadcast.
    """
    keys = F.broadcast(
        concept_map.select("taxonomy", "concept").distinct().withColumn("_mapped", F.lit(True))
    )
    start = parse_iso_date(F.col("start_date"))
    end = parse_iso_date(F.col("end_date"))
    filed = parse_iso_date(F.col("filed"))
    bad_date = (
        end.isNull()
        | filed.isNull()
        | (F.col("start_date").isNotNull() & (start.isNull() | (start > end)))
    )
    reason = (
        F.when(~accepted_form(F.col("form")), F.lit("bad form"))
        .when(bad_date, F.lit("bad date"))
        .when(F.col("fy").isNull() | F.col("fp").isNull(), F.lit("no period"))
        .when(F.col("_mapped").isNull(), F.lit("unmapped"))
        .when(~is_finite(F.col("val")), F.lit("bad value"))
    )
    return (
        facts.join(keys, ["taxonomy", "concept"], "left")
        .withColumn("reason", reason)
        .withColumn("accepted", F.col("reason").isNull())
    )
