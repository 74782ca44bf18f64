"""Filing facts: concept resolution, choice among restatements, fiscal headers and quarters.

Keys always include the filer (``cik_code``) and the canonical item. Company-specific concepts,
which make up most of a very large filer's rows, are dropped by the broadcast concept join
before any shuffle. Each "pick one fact" step is a min over an ordered struct, so partial
aggregation collapses repeats and restatements map-side before the shuffle: even a filer, item
or period holding a large share of all rows never reaches one task whole.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.functions.numeric import pct_change
from ledgerlake.functions.periods import FLOW_STATEMENTS, make_header
from ledgerlake.sources.filings import accepted_form, filing_form_filter, is_amendment, parse_iso_date, type_facts

RESOLVED_COLUMNS = [
    "cik_code",
    "item",
    "statement_type",
    "sort_order_item",
    "additive",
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

# Items counted as share quantities rather than money.
SHARE_ITEMS = ["Shares Basic", "Shares Diluted", "Shares Outstanding"]

# A fact spanning at most this many days is a discrete quarter rather than year-to-date.
DISCRETE_MAX_DAYS = 100


def concept_lookup(concept_map: DataFrame) -> DataFrame:
    """One row per (taxonomy, concept) of the fixed concept lookup, ready to broadcast."""
    return F.broadcast(
        concept_map.select("taxonomy", "concept", "statement_type", "item", "sort_order_item", "additive").dropDuplicates(
            ["taxonomy", "concept"]
        )
    )


def concept_resolve(facts: DataFrame, concept_map: DataFrame) -> DataFrame:
    """Report-form facts joined to the concept lookup on (taxonomy, concept); unmapped dropped before they are typed."""
    mapped = filing_form_filter(facts).join(concept_lookup(concept_map), ["taxonomy", "concept"], "inner")
    return type_facts(mapped, ("statement_type", "item", "sort_order_item", "additive")).select(*RESOLVED_COLUMNS)


def share_unit_tag(resolved: DataFrame) -> DataFrame:
    """Set the unit of share-count items to SHARES so that currency conversion skips them."""
    return resolved.withColumn("unit", F.when(F.col("item").isin(SHARE_ITEMS), F.lit("SHARES")).otherwise(F.col("unit")))


def _pick_min(df: DataFrame, keys: list[str], order: list, columns: list[str]) -> DataFrame:
    """One row per key: the row whose ``order`` tuple is smallest (a partial-aggregating min).

    ``order`` holds expressions and names of columns. Keys and named columns are carried once, as these
    rows are sorted and shuffled.
    """
    ranked = [F.col(o) if isinstance(o, str) else o.alias(f"_o{i}") for i, o in enumerate(order)]
    packed = F.struct(*ranked, *[F.col(c) for c in columns if c not in keys and c not in [o for o in order if isinstance(o, str)]])
    picked = df.groupBy(*keys).agg(F.min(packed).alias("_m"))
    return picked.select(*[F.col(c if c in keys else f"_m.{c}").alias(c) for c in columns])


def best_filing(resolved: DataFrame) -> DataFrame:
    """One fact per (cik_code, item, end_date): amendments first, then the earliest filed.

    Further ties: earliest start_date (NULL last), smallest concept, unit, accn, non-NULL fy,
    smallest val, so exact repeats and row order cannot change the choice.
    """
    order = [
        ~is_amendment(F.col("form")),
        F.col("filed").isNull(),
        "filed",
        F.col("start_date").isNull(),
        "start_date",
        "concept",
        "unit",
        "accn",
        F.col("fy").isNull(),
        "val",
    ]
    return _pick_min(resolved, ["cik_code", "item", "end_date"], order, RESOLVED_COLUMNS)


def first_filed_per_period(best: DataFrame) -> DataFrame:
    """One fact per (cik_code, item, fp_fy header): the first filed, then the latest end_date."""
    with_header = best.filter(F.col("fy").isNotNull() & F.col("fp").isNotNull()).withColumn(
        "header", make_header(F.col("fp"), F.col("fy"))
    )
    order = [
        F.col("filed").isNull(),
        "filed",
        F.col("end_date").isNull(),
        F.datediff(F.lit("9999-12-31").cast("date"), F.col("end_date")),
        "concept",
        "unit",
        "accn",
        "val",
    ]
    return _pick_min(with_header, ["cik_code", "item", "header"], order, RESOLVED_COLUMNS + ["header"])


def fiscal_period_labels(facts: DataFrame) -> DataFrame:
    """Header such as Q2_2023 for every landed fact (NULL when fy or fp is missing)."""
    fp = F.upper(F.regexp_replace(F.col("fp"), r"^\s+|\s+$", ""))
    return facts.select(
        "cik_code",
        "concept",
        "accn",
        "end_date",
        "fy",
        fp.alias("fp"),
        F.when(F.col("fy").isNotNull() & F.col("fp").isNotNull(), make_header(fp, F.col("fy"))).alias("header"),
    )


def is_cumulative(start_date, end_date):
    """False for a discrete period (known start, at most 100 days long), else True."""
    return ~F.coalesce(
        start_date.isNotNull() & (F.datediff(end_date, start_date) <= F.lit(DISCRETE_MAX_DAYS)), F.lit(False)
    )


def ytd_to_quarters(periods: DataFrame) -> DataFrame:
    """Turn cumulative Q2 and Q3 flow figures into discrete quarters per (cik_code, item, fy).

    Uses the original values of the year: Q2 -= Q1; Q3 -= Q2 when Q2 is cumulative, or
    Q3 -= Q1 + Q2 when Q2 is discrete. Rows of other statements and non-additive items pass.
    """
    flow = F.col("statement_type").isin(FLOW_STATEMENTS)
    changeable = flow & F.coalesce(F.col("additive"), F.lit(True))
    df = periods.filter(~flow | F.col("val").isNotNull()).withColumn(
        "is_cumulative", is_cumulative(F.col("start_date"), F.col("end_date"))
    )
    w = Window.partitionBy("cik_code", "item", "fy")

    def period_val(p):
        return F.max(F.when(F.col("fp") == p, F.col("val"))).over(w)

    def period_cum(p):
        return F.max(F.when(F.col("fp") == p, F.col("is_cumulative"))).over(w)

    q1, q2, q2_cum = period_val("Q1"), period_val("Q2"), period_cum("Q2")
    v = F.col("val")
    cum = F.col("is_cumulative")
    new_q2 = F.when(cum & q1.isNotNull(), v - q1).otherwise(v)
    new_q3 = (
        F.when(cum & q2.isNotNull() & q2_cum, v - q2)
        .when(cum & q2.isNotNull() & ~q2_cum & q1.isNotNull(), v - q1 - q2)
        .otherwise(v)
    )
    value = F.when(changeable & (F.col("fp") == "Q2"), new_q2).when(changeable & (F.col("fp") == "Q3"), new_q3).otherwise(v)
    return df.select(
        "cik_code",
        "item",
        "header",
        "statement_type",
        "unit",
        "fy",
        "fp",
        "end_date",
        "is_cumulative",
        value.alias("value"),
        "additive",
    )


def derive_q4(quarters: DataFrame) -> DataFrame:
    """Add Q4 = FY - Q1 - Q2 - Q3 for additive flow items whose year has those four but no Q4.

    The derived row copies the FY row's columns and is tagged 'Derived-Q4'.
    """
    w = Window.partitionBy("cik_code", "item", "fy")

    def period_val(p):
        return F.max(F.when(F.col("fp") == p, F.col("value"))).over(w)

    has_q4 = F.max(F.when(F.col("fp") == "Q4", F.lit(1))).over(w).isNotNull()
    q1, q2, q3 = period_val("Q1"), period_val("Q2"), period_val("Q3")
    eligible = (
        (F.col("fp") == "FY")
        & F.col("statement_type").isin(FLOW_STATEMENTS)
        & F.coalesce(F.col("additive"), F.lit(True))
        & q1.isNotNull()
        & q2.isNotNull()
        & q3.isNotNull()
        & F.col("value").isNotNull()
        & ~has_q4
    )
    staged = quarters.withColumn("_q4", F.when(eligible, F.col("value") - q1 - q2 - q3))
    base = F.struct(
        F.col("header").alias("header"),
        F.col("fp").alias("fp"),
        F.col("value").alias("value"),
        F.lit(None).cast("string").alias("derived_tag"),
    )
    derived = F.struct(
        make_header(F.lit("Q4"), F.col("fy")).alias("header"),
        F.lit("Q4").alias("fp"),
        F.col("_q4").alias("value"),
        F.lit("Derived-Q4").alias("derived_tag"),
    )
    versions = F.when(F.col("_q4").isNotNull(), F.array(base, derived)).otherwise(F.array(base))
    return staged.select(
        "cik_code",
        "item",
        "statement_type",
        "unit",
        "fy",
        "end_date",
        "additive",
        F.explode(versions).alias("_v"),
    ).select(
        "cik_code",
        "item",
        F.col("_v.header").alias("header"),
        "statement_type",
        "unit",
        "fy",
        F.col("_v.fp").alias("fp"),
        "end_date",
        F.col("_v.value").alias("value"),
        F.col("_v.derived_tag").alias("derived_tag"),
        "additive",
    )


def primary_taxonomy(facts: DataFrame, concept_map: DataFrame) -> DataFrame:
    """'us-gaap' for filers with any mapped US-GAAP concept (any form), else 'ifrs-full'."""
    keys = F.broadcast(
        concept_map.filter(F.col("taxonomy") == "us-gaap").select("taxonomy", "concept").distinct().withColumn("_us", F.lit(True))
    )
    flagged = facts.select("cik_code", "taxonomy", "concept").join(keys, ["taxonomy", "concept"], "left")
    return flagged.groupBy("cik_code").agg(
        F.when(F.max(F.coalesce(F.col("_us"), F.lit(False))), F.lit("us-gaap")).otherwise(F.lit("ifrs-full")).alias(
            "primary_taxonomy"
        )
    )


def quarterly_coverage(periods: DataFrame, threshold: int = 10) -> DataFrame:
    """Per filer, counts of first-, second- and third-quarter flow rows over all years."""
    counts = periods.groupBy("cik_code").agg(
        *[
            F.count(F.when(F.col("statement_type").isin(FLOW_STATEMENTS) & (F.col("fp") == q), F.lit(1))).alias(f"q{i}_rows")
            for i, q in enumerate(["Q1", "Q2", "Q3"], start=1)
        ]
    )
    return counts.withColumn(
        "sufficient",
        (F.col("q1_rows") >= threshold) & (F.col("q2_rows") >= threshold) & (F.col("q3_rows") >= threshold),
    )


def restatement_audit(facts: DataFrame) -> DataFrame:
    """Facts whose amended filing changed the originally reported value.

    Original: the earliest filed report (ties: smallest accn); amended: the latest filed
    amendment (ties: largest accn). Both are min/max aggregates, so one partial-aggregating pass.
    """
    form = F.upper(F.col("form"))
    base = facts.select(
        "cik_code",
        "taxonomy",
        "concept",
        F.upper("unit").alias("unit"),
        "start_date",
        "end_date",
        "val",
        "accn",
        "filed",
        form.alias("_form"),
    ).filter(accepted_form(F.col("_form")))
    amended = is_amendment(F.col("_form"))
    keys = ["cik_code", "taxonomy", "concept", "unit", "start_date", "end_date"]
    agg = base.groupBy(*keys).agg(
        F.min(F.when(~amended, F.struct(parse_iso_date(F.col("filed")).alias("f"), F.col("accn"), F.col("filed"), F.col("val")))).alias(
            "o"
        ),
        F.max(F.when(amended, F.struct(parse_iso_date(F.col("filed")).alias("f"), F.col("accn"), F.col("filed"), F.col("val")))).alias(
            "a"
        ),
    )
    return agg.filter(F.col("o").isNotNull() & F.col("a").isNotNull() & (F.col("o.val") != F.col("a.val"))).select(
        *keys,
        F.col("o.val").alias("original_value"),
        F.col("a.val").alias("amended_value"),
        F.col("o.filed").alias("original_filed"),
        F.col("a.filed").alias("amended_filed"),
        pct_change(F.col("a.val"), F.col("o.val")).alias("change_pct"),
    )


def quarterly_revenue_yoy(facts: DataFrame, concept_map: DataFrame) -> DataFrame:
    """Discrete quarterly revenue per filer and fiscal year, with change against the same quarter
    of the previous available fiscal year.

    Quarters come from three-month facts where filed, else from differences of year-to-date
    facts; Q4 is the year less its first three quarters.
    """
    revenue_concepts = F.broadcast(
        concept_map.filter(F.col("item") == "Revenue").select("taxonomy", "concept").distinct()
    )
    forms = ["10-K", "10-Q", "10-K/A", "10-Q/A"]
    typed = (
        facts.filter(
            F.upper("form").isin(forms)
            & (F.upper("unit") == "USD")
            & F.col("fy").isNotNull()
            & F.col("fp").isNotNull()
            & F.col("start_date").isNotNull()
        )
        .join(revenue_concepts, ["taxonomy", "concept"], "inner")
        .select(
            "cik_code",
            "fy",
            "fp",
            "form",
            "val",
            parse_iso_date(F.col("start_date")).alias("start_date"),
            parse_iso_date(F.col("end_date")).alias("end_date"),
            parse_iso_date(F.col("filed")).alias("filed"),
        )
        .filter(F.col("fy").isNotNull() & F.col("fp").isNotNull() & F.col("start_date").isNotNull())
        .withColumn(
            "class",
            F.when(F.datediff("end_date", "start_date") <= DISCRETE_MAX_DAYS, F.lit("q")).otherwise(F.lit("ytd")),
        )
    )
    chosen = typed.groupBy("cik_code", "fy", "fp", "class").agg(
        F.min(
            F.struct(
                ~is_amendment(F.col("form")),
                F.col("filed").isNull(),
                F.col("filed"),
                F.col("end_date").isNull(),
                F.datediff(F.lit("9999-12-31").cast("date"), F.col("end_date")),
                -F.col("val"),
                F.col("val").alias("v"),
            )
        )["v"].alias("v")
    )

    def pick(fp, cls):
        return F.max(F.when((F.col("fp") == fp) & (F.col("class") == cls), F.col("v")))

    year = chosen.groupBy("cik_code", "fy").agg(
        pick("Q1", "q").alias("q1"),
        pick("Q2", "q").alias("q2q"),
        pick("Q2", "ytd").alias("y2"),
        pick("Q3", "q").alias("q3q"),
        pick("Q3", "ytd").alias("y3"),
        pick("FY", "ytd").alias("fyv"),
    )
    q2 = F.coalesce(F.col("q2q"), F.col("y2") - F.col("q1"))
    q3 = F.coalesce(F.col("q3q"), F.col("y3") - F.col("y2"))
    quarters = year.select("cik_code", "fy", F.col("q1"), q2.alias("q2"), q3.alias("q3"), "fyv").select(
        "cik_code",
        "fy",
        F.explode(
            F.array(
                F.struct(F.lit("Q1").alias("q"), F.col("q1").alias("v")),
                F.struct(F.lit("Q2").alias("q"), F.col("q2").alias("v")),
                F.struct(F.lit("Q3").alias("q"), F.col("q3").alias("v")),
                F.struct(F.lit("Q4").alias("q"), (F.col("fyv") - F.col("q1") - F.col("q2") - F.col("q3")).alias("v")),
            )
        ).alias("e"),
    )
    rows = quarters.select(
        "cik_code", F.col("fy").alias("fiscal_year"), F.col("e.q").alias("fiscal_quarter"), F.col("e.v").alias("value")
    ).filter(F.col("value").isNotNull())
    w = Window.partitionBy("cik_code", "fiscal_quarter").orderBy("fiscal_year")
    prev = F.lag("value").over(w)
    return rows.select(
        "cik_code",
        "fiscal_year",
        "fiscal_quarter",
        "value",
        prev.alias("previous_year_value"),
        pct_change(F.col("value"), prev).alias("yoy_percent_change"),
    )
