"""Statement facts from filings and vendor pages, merged into one table per company.

From the merge on, every step is keyed by ``symbol`` plus other columns. The merge is a
partial-aggregating min per (symbol, item, header), so repeated vendor fetches collapse map-side
before the shuffle; after it a company's rows are bounded by its items times its periods, and
the later symbol-keyed windows and aggregates cluster on that deduplicated data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.functions.numeric import pct_change
from ledgerlake.functions.periods import (
    FLOW_STATEMENTS,
    STATEMENT_PERIOD_RANK,
    header_period,
    header_year,
    header_year_text,
    period_rank,
    statement_sort_order,
)
from ledgerlake.functions.text import label_key, normalize_cik, strip_ws
from ledgerlake.operators.filings import SHARE_ITEMS
from ledgerlake.operators.vocabulary import item_sort_orders, non_additive_items

PER_SHARE_ITEMS = ["EPS Basic", "EPS Diluted"]
RATE_ITEMS = ["Effective Tax Rate"]
MERGED_COLUMNS = ["symbol", "item", "header", "statement_type", "period_date", "value", "currency", "source"]
TAGGED_COLUMNS = MERGED_COLUMNS + ["derived_tag"]

# Page modes each source strategy still needs from the vendor.
STRATEGY_MODES = {"filings": [], "hybrid": ["quarterly"], "fallback": ["annual", "quarterly"]}


def _label_lookups(item_aliases: DataFrame, concept_map: DataFrame):
    exact = item_aliases.groupBy(F.lower("alias").alias("_lower")).agg(F.min("item").alias("_exact"))
    by_alias_key = item_aliases.groupBy(label_key(F.col("alias")).alias("_key")).agg(F.min("item").alias("_alias_item"))
    by_item_key = (
        concept_map.select("item").distinct().groupBy(label_key(F.col("item")).alias("_key")).agg(F.min("item").alias("_map_item"))
    )
    return F.broadcast(exact), F.broadcast(by_alias_key), F.broadcast(by_item_key)


def item_resolve(decoded: DataFrame, item_aliases: DataFrame, concept_map: DataFrame) -> DataFrame:
    """Canonical item, statement and sort order for decoded vendor rows, or 'Unknown'.

    Exact (case-insensitive) alias first, then alias match key, then concept item match key.
    Every lookup is a small fixed table, broadcast, so this stays a map-only stage.
    """
    exact, by_alias_key, by_item_key = _label_lookups(item_aliases, concept_map)
    orders = F.broadcast(item_sort_orders(concept_map).withColumnRenamed("item", "_resolved"))
    staged = decoded.withColumn("_lower", F.lower("item")).withColumn("_key", label_key(F.col("item")))
    staged = (
        staged.join(exact, "_lower", "left")
        .join(by_alias_key, "_key", "left")
        .join(by_item_key, "_key", "left")
        .withColumn("_resolved", F.coalesce("_exact", "_alias_item", "_map_item"))
        .join(orders, "_resolved", "left")
    )
    known = F.col("_resolved").isNotNull()
    st = F.when(known, F.coalesce(orders["statement_type"], F.lit("Unknown"))).otherwise(F.lit("Unknown"))
    return staged.select(
        "symbol",
        "landed_at",
        "mode",
        F.col("item").alias("title"),
        F.coalesce(F.col("_resolved"), F.col("item")).alias("item"),
        st.alias("statement_type"),
        F.when(known, F.coalesce(F.col("sort_order_item"), F.lit(9999))).otherwise(F.lit(9999)).alias("sort_order_item"),
        statement_sort_order(st).alias("statement_sort_order"),
        "header",
        "value",
        F.col("fiscal_period"),
        F.col("fiscal_year"),
        decoded["statement_type"].alias("page_statement_type"),
    )


def period_end_date(period, year):
    """Nominal end date of a fiscal period: Q1 31 Mar, Q2/H1 30 Jun, Q3 30 Sep, else 31 Dec."""
    md = F.when(period == "Q1", F.lit("03-31")).when(period.isin("Q2", "H1"), F.lit("06-30")).when(period == "Q3", F.lit("09-30")).otherwise(
        F.lit("12-31")
    )
    return F.try_to_date(F.concat(F.lpad(year.cast("string"), 4, "0"), F.lit("-"), md), "yyyy-MM-dd")


def period_end_impute(decoded: DataFrame) -> DataFrame:
    """Period end date for vendor rows; rows without item or fiscal year are dropped."""
    kept = decoded.filter(F.col("item").isNotNull() & (F.col("item") != "") & F.col("fiscal_year").isNotNull())
    return kept.withColumn("period_date", period_end_date(F.col("fiscal_period"), F.col("fiscal_year")))


def reporting_currency(companies: DataFrame, profile_currencies: DataFrame) -> DataFrame:
    """Per company: its profile currency, else USD."""
    return (
        companies.select("symbol")
        .join(profile_currencies, "symbol", "left")
        .select("symbol", F.coalesce(F.col("currency"), F.lit("USD")).alias("currency"))
    )


def source_strategy(companies: DataFrame, periods: DataFrame, taxonomy: DataFrame, coverage: DataFrame) -> DataFrame:
    """Per company: 'filings', 'hybrid' or 'fallback', and the vendor page modes that implies."""
    filers = periods.select("cik_code").distinct().withColumn("_has", F.lit(True))
    base = companies.select("symbol", normalize_cik(F.col("cik_code")).alias("cik_code"))
    joined = (
        base.join(filers, "cik_code", "left")
        .join(taxonomy, "cik_code", "left")
        .join(coverage.select("cik_code", "sufficient"), "cik_code", "left")
    )
    has = F.coalesce(F.col("_has"), F.lit(False)) & F.col("cik_code").isNotNull()
    strategy = (
        F.when(has & (F.col("primary_taxonomy") == "us-gaap") & F.coalesce(F.col("sufficient"), F.lit(False)), F.lit("filings"))
        .when(has, F.lit("hybrid"))
        .otherwise(F.lit("fallback"))
    )
    modes = F.when(strategy == "filings", F.lit("none")).when(strategy == "hybrid", F.lit("quarterly")).otherwise(
        F.lit("annual,quarterly")
    )
    return joined.select("symbol", "cik_code", strategy.alias("strategy"), modes.alias("vendor_modes"))


def pages_needed(pages: DataFrame, strategy: DataFrame) -> DataFrame:
    """Only the landed pages whose (company, mode) the source strategy asks for, before decoding."""
    wanted = strategy.select(
        F.col("symbol").alias("_sym"), F.explode(F.split("vendor_modes", ",")).alias("_mode")
    ).filter(F.col("_mode") != "none")
    return pages.join(
        wanted, (F.upper(strip_ws(pages["symbol"])) == wanted["_sym"]) & (pages["mode"] == wanted["_mode"]), "left_semi"
    )


def source_merge(filing_rows: DataFrame, companies: DataFrame, vendor_rows: DataFrame, currencies: DataFrame) -> DataFrame:
    """Union filing and vendor rows per company; a filing row wins on (symbol, item, header).

    Among vendor rows the latest landing wins, then quarterly pages before annual ones.
    """
    ciks = companies.select("symbol", normalize_cik(F.col("cik_code")).alias("cik_code")).filter(F.col("cik_code").isNotNull())
    filings = filing_rows.join(ciks, "cik_code", "inner").select(
        "symbol",
        "item",
        "header",
        "statement_type",
        F.col("end_date").alias("period_date"),
        "value",
        F.col("unit").alias("currency"),
        F.lit("filing").alias("source"),
        F.lit(0).alias("_src"),
        F.lit(None).cast("timestamp").alias("_landed"),
        F.lit(0).alias("_mode"),
        F.lit(None).cast("string").alias("_page"),
    )
    vendor = (
        vendor_rows.withColumn("symbol", F.upper(strip_ws(F.col("symbol"))))
        .join(currencies, "symbol", "left")
        .select(
            "symbol",
            "item",
            "header",
            "statement_type",
            "period_date",
            "value",
            F.coalesce(F.col("currency"), F.lit("USD")).alias("currency"),
            F.lit("vendor").alias("source"),
            F.lit(1).alias("_src"),
            F.col("landed_at").alias("_landed"),
            F.when(F.col("mode") == "quarterly", F.lit(0)).otherwise(F.lit(1)).alias("_mode"),
            F.col("page_statement_type").alias("_page"),
        )
    )
    both = filings.unionByName(vendor)
    order = F.struct(
        F.col("_src"),
        F.col("_landed").isNull(),
        -F.unix_micros(F.col("_landed")),
        F.col("_mode"),
        F.col("_page"),
        *[F.col(c) for c in ["statement_type", "value", "period_date", "currency", "source"]],
    )
    picked = both.groupBy("symbol", "item", "header").agg(F.min(order).alias("_m"))
    return picked.select(
        "symbol",
        "item",
        "header",
        *[F.col(f"_m.{c}").alias(c) for c in ["statement_type", "period_date", "value", "currency", "source"]],
    )


def source_reconcile(filing_rows: DataFrame, companies: DataFrame, vendor_rows: DataFrame, currencies: DataFrame) -> DataFrame:
    """Filing and vendor value of every (symbol, item, header) that both sources have.

    The difference is in percent of the filing value. It is NULL when that value is zero or the two are
    in different currencies; share counts and pure numbers compare with any vendor value.
    """
    ciks = companies.select("symbol", normalize_cik(F.col("cik_code")).alias("cik_code")).filter(F.col("cik_code").isNotNull())
    filings = filing_rows.join(ciks, "cik_code").select(
        "symbol", "item", "header", "statement_type", F.col("value").alias("filing_value"), F.col("unit").alias("filing_currency")
    )
    order = F.struct(
        (-F.unix_micros("landed_at")).alias("landed"),
        F.when(F.col("mode") == "quarterly", 0).otherwise(1).alias("mode"),
        "title",
        F.col("value").isNull().alias("missing"),
        "value",
    )
    vendor = (
        vendor_rows.filter(F.col("statement_type") != "Unknown")
        .groupBy(F.upper(strip_ws(F.col("symbol"))).alias("symbol"), "item", "header")
        .agg(F.min(order)["value"].alias("vendor_value"))
        .join(currencies, "symbol", "left")
        .withColumn("vendor_currency", F.coalesce("currency", F.lit("USD")))
    )
    code = F.split("filing_currency", "/", 2)[0]
    comparable = code.isin("SHARES", "PURE") | (code == F.col("vendor_currency"))
    return filings.join(vendor, ["symbol", "item", "header"]).select(
        *filings.columns,
        "vendor_value",
        "vendor_currency",
        F.when(comparable, pct_change(F.col("vendor_value"), F.col("filing_value"))).alias("difference_pct"),
    )


def _in_year(*periods: str) -> Column:
    """Whether the item has a row for one of these periods in the row's year."""
    found = F.max(F.when(header_period(F.col("header")).isin(*periods), F.lit(1)))
    return found.over(Window.partitionBy("symbol", "item", "year")).isNotNull()


def semiannual_relabel(merged: DataFrame) -> DataFrame:
    """Relabel half-year reporters: Q2 -> H1 and Q4 -> FY; a reported H1 or FY keeps precedence.

    Takes one row per (symbol, item, header). Adds ``is_semiannual`` and the header's ``year`` for the steps that follow,
    and leaves rows sorted by item and year, so that they all share one sort.
    """
    period = header_period(F.col("header"))
    flow = F.col("statement_type").isin(FLOW_STATEMENTS)
    w = Window.partitionBy("symbol")

    def seen(p):
        return F.max(F.when(flow & (period == p), F.lit(1))).over(w).isNotNull()

    staged = merged.withColumn("year", header_year_text(F.col("header"))).sortWithinPartitions("symbol", "item", "year")
    staged = staged.withColumn("is_semiannual", seen("Q2") & seen("Q4") & ~seen("Q1") & ~seen("Q3"))
    staged = staged.withColumn("_h1", _in_year("H1")).withColumn("_fy", _in_year("FY"))
    half, full = F.col("is_semiannual") & (period == "Q2"), F.col("is_semiannual") & (period == "Q4")
    taken = F.coalesce((half & F.col("_h1")) | (full & F.col("_fy")), F.lit(False))
    new_period = F.when(half, F.lit("H1")).when(full, F.lit("FY"))
    header = F.when(new_period.isNotNull(), F.concat(new_period, F.lit("_"), F.col("year"))).otherwise(F.col("header"))
    return staged.filter(~taken).select(
        "symbol", "item", header.alias("header"), *[c for c in MERGED_COLUMNS if c not in ("symbol", "item", "header")], "is_semiannual", "year"
    )


def balance_sheet_mirror(relabelled: DataFrame) -> DataFrame:
    """For companies that are not half-year reporters, mirror balance-sheet Q4 and FY rows.

    A Q4_Y balance gets an FY_Y copy ('Derived-FY-BS') and FY_Y a Q4_Y copy ('Derived-Q4-BS')
    unless that (item, header) already exists.
    """
    period, year = header_period(F.col("header")), F.col("year")
    staged = relabelled.withColumn("_q4", _in_year("Q4")).withColumn("_fy", _in_year("FY"))
    mirrorable = ~F.col("is_semiannual") & (F.col("statement_type") == "Balance Sheet") & period.isin("Q4", "FY") & ~(F.col("_q4") & F.col("_fy"))
    mirror_header = F.when(period == "Q4", F.concat(F.lit("FY_"), year)).otherwise(F.concat(F.lit("Q4_"), year))
    mirror_tag = F.when(period == "Q4", F.lit("Derived-FY-BS")).otherwise(F.lit("Derived-Q4-BS"))
    original = F.struct(F.col("header").alias("h"), F.lit(None).cast("string").alias("t"))
    copy = F.struct(mirror_header.alias("h"), mirror_tag.alias("t"))
    exploded = staged.withColumn("_v", F.explode(F.when(mirrorable, F.array(original, copy)).otherwise(F.array(original))))
    cols = ["statement_type", "period_date", "value", "currency", "source", "is_semiannual"]
    return exploded.select("symbol", "item", F.col("_v.h").alias("header"), *cols, F.col("_v.t").alias("derived_tag"))


def derive_fy(mirrored: DataFrame, concept_map: DataFrame) -> DataFrame:
    """Add FY_Y = Q1 + Q2 + Q3 + Q4 for additive flow items that have all four but no FY_Y.

    The derived row copies the Q4 row and is tagged 'Derived-FY'.
    """
    non_additive = F.broadcast(non_additive_items(concept_map).withColumn("_non_additive", F.lit(True)))
    staged = mirrored.join(non_additive, "item", "left")
    period = header_period(F.col("header"))
    year = header_year_text(F.col("header"))
    staged = staged.withColumn("_period", period).withColumn("_year", year)
    w = Window.partitionBy("symbol", "item", "_year")

    def val(p):
        return F.max(F.when(F.col("_period") == p, F.col("value"))).over(w)

    def has(p):
        return F.max(F.when(F.col("_period") == p, F.lit(1))).over(w).isNotNull()

    eligible = (
        (F.col("_period") == "Q4")
        & F.col("statement_type").isin(FLOW_STATEMENTS)
        & F.col("_non_additive").isNull()
        & has("Q1")
        & has("Q2")
        & has("Q3")
        & ~has("FY")
    )
    staged = staged.withColumn("_fy", F.when(eligible, val("Q1") + val("Q2") + val("Q3") + F.col("value")))
    original = F.struct(F.col("header").alias("h"), F.col("value").alias("v"), F.col("derived_tag").alias("t"))
    derived = F.struct(F.concat(F.lit("FY_"), F.col("_year")).alias("h"), F.col("_fy").alias("v"), F.lit("Derived-FY").alias("t"))
    exploded = staged.withColumn(
        "_e", F.explode(F.when(F.col("_fy").isNotNull(), F.array(original, derived)).otherwise(F.array(original)))
    )
    return exploded.select(
        "symbol",
        "item",
        F.col("_e.h").alias("header"),
        "statement_type",
        "period_date",
        F.col("_e.v").alias("value"),
        "currency",
        "source",
        F.col("_e.t").alias("derived_tag"),
    )


def drop_reported_metrics(rows: DataFrame, names) -> tuple[DataFrame, DataFrame]:
    """Split rows into (kept, removed) by item name against the recomputed metric names."""
    lowered = [n.strip().lower() for n in names]
    hit = F.coalesce(F.lower(strip_ws(F.col("item"))).isin(lowered), F.lit(False))
    return rows.filter(~hit), rows.filter(hit)


def statement_order(rows: DataFrame, concept_map: DataFrame, metric_orders: DataFrame | None = None) -> DataFrame:
    """Number each company's rows in statement, item, metric and period order.

    ``sort_key`` is 0-based within the company, ``extracted_order`` 1-based within an item.
    """
    orders = F.broadcast(item_sort_orders(concept_map).select("item", F.col("sort_order_item").alias("_soi")))
    staged = rows.join(orders, "item", "left")
    if "sort_order_item" in rows.columns:
        soi = F.coalesce(F.col("sort_order_item"), F.col("_soi"), F.lit(9999))
    else:
        soi = F.coalesce(F.col("_soi"), F.lit(9999))
    som = F.coalesce(F.col("sort_order_metric"), F.lit(0)) if "sort_order_metric" in rows.columns else F.lit(0)
    staged = (
        staged.withColumn("statement_sort_order", statement_sort_order(F.col("statement_type")))
        .withColumn("sort_order_item", soi)
        .withColumn("sort_order_metric", som)
        .withColumn("_year", header_year(F.col("header")))
        .withColumn("_rank", period_rank(F.col("header"), STATEMENT_PERIOD_RANK))
    )
    order = ["statement_sort_order", "sort_order_item", "sort_order_metric", "item", "_year", "_rank", "header"]
    by_symbol = Window.partitionBy("symbol").orderBy(*order)
    by_item = Window.partitionBy("symbol", "item").orderBy("sort_key")
    return staged.withColumn("sort_key", (F.row_number().over(by_symbol) - 1).cast("int")).withColumn(
        "extracted_order", F.row_number().over(by_item).cast("int")
    ).drop("_soi", "_year", "_rank")


def statement_share_units(rows: DataFrame) -> DataFrame:
    """Units of values that are not amounts of money, so that currency conversion keeps them right.

    Share counts are SHARES whatever their source. Vendor pages name one currency for all items, so
    their values per share become ``<currency>/SHARES`` and their rates PURE, as filings have them.
    """
    vendor = F.coalesce(F.col("source") == "vendor", F.lit(False))
    unit = (
        F.when(F.col("item").isin(SHARE_ITEMS), F.lit("SHARES"))
        .when(vendor & F.col("item").isin(PER_SHARE_ITEMS), F.concat("currency", F.lit("/SHARES")))
        .when(vendor & F.col("item").isin(RATE_ITEMS), F.lit("PURE"))
        .otherwise(F.col("currency"))
    )
    return rows.withColumn("currency", unit)
