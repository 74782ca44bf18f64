"""Whole jobs that publish tables: statements, ratios, prices and screener.

Each job writes its main table once and derives its views from the stored rows, so the views neither
recompute the upstream plan nor replay it after a lost executor. Statements, ratios and prices are stored in parts
by company, so that loading some companies rewrites only the parts that hold them.
"""

from __future__ import annotations

import hashlib
import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.functions.text import clean_name_py, normalize_cik, strip_ws
from ledgerlake.operators import changes as co
from ledgerlake.operators import companies as cmp
from ledgerlake.operators import prices as po
from ledgerlake.operators import ratios as ro
from ledgerlake.operators import reshape as rs
from ledgerlake.operators import screener as sc
from ledgerlake.operators import statements as so
from ledgerlake.plans.statements import StatementPlan, validated_plan
from ledgerlake.session import cut_lineage, passing_stages
from ledgerlake.sinks import store as st
from ledgerlake.sinks.commits import require_unique_keys
from ledgerlake.sinks.periods import company_key
from ledgerlake.sources import pages as pg
from ledgerlake.sources.tables import Tables, utc_timestamp

STATEMENT_COLUMNS = [
    "symbol",
    *cmp.META_COLUMNS,
    "statement_type",
    "item",
    "header",
    "original_value",
    "original_currency",
    "forex_rate_vs_usd",
    "value",
    "fx_rate_missing",
    "sort_order_item",
    "sort_order_metric",
    "statement_sort_order",
    "sort_key",
    "extracted_order",
    "period_date",
    "filing_type",
]

STATEMENT_KEY = ["symbol", "item", "header"]


def run_table_name(base: str) -> str:
    """A table name unique to this run."""
    return f"{base}_{uuid.uuid4().hex[:12]}"


def source_table_name(base: str, source: str) -> str:
    """A table name stable for one source folder, so a restarted stream resumes its own table."""
    return f"{base}_{hashlib.sha1(source.encode()).hexdigest()[:12]}"


def statement_rows(plan: StatementPlan) -> DataFrame:
    """Ordered US-dollar statement rows of the plan's companies, with their attributes."""
    tagged = plan.converted().withColumn(
        "filing_type",
        F.coalesce(F.col("derived_tag"), F.when(F.col("source") == "vendor", F.lit("Scraped-JSON")).otherwise(F.col("source"))),
    )
    ordered = so.statement_order(tagged.drop("value").withColumnRenamed("usd_value", "value"), plan.i.concept_map)
    return cmp.attach_attributes(ordered, plan.i.companies, cmp.META_COLUMNS).select(*STATEMENT_COLUMNS)


def publish_statement_views(store: st.TableStore, companies: DataFrame) -> DataFrame:
    """Rebuilds the wide view, both change tables and the load report from the stored statements, which it returns."""
    statements = store.read("statements")
    store.publish_all(
        {
            "statement_wide": rs.statement_wide(statements, companies),
            "statement_changes": co.statement_sequential_change(statements, companies),
            "statement_yoy_changes": co.statement_yoy_change(statements, companies),
            "statement_load_report": st.load_report(companies, statements),
        }
    )
    return statements


def statements_build(spark: SparkSession, t: Tables, store: st.TableStore | None = None) -> DataFrame:
    """Filings or vendor pages to ordered US-dollar statement rows, plus views.

    Publishes: the quarantined filing facts, the statements table (all companies), its wide
    view and both change tables, each rebuilt in full. The statements are written once, and the views read them.
    """
    store = store or st.TableStore(spark, st.warehouse_root(spark, t.tables_dir))
    with passing_stages():
        plan = validated_plan(t)
        store.publish(plan.quarantined, "filing_facts_quarantine")
        store.by_company("statements").rewrite(statement_rows(plan), STATEMENT_KEY)
    return publish_statement_views(store, plan.i.companies)


def ratio_rows(t: Tables) -> DataFrame:
    """Ordered, relabelled ratio rows with company attributes."""
    ordered = ro.ratio_order(ro.ratio_period_relabel(pg.ratio_pages_decode(t.ratio_pages)))
    attached = cmp.attach_attributes(ordered.dropna(subset=["symbol", "item", "period_date"]), t.companies)
    return attached.select(
        F.lower("symbol").alias("symbol"),
        "item",
        "period_date",
        "header",
        "value",
        *cmp.ATTRIBUTE_COLUMNS,
        "sort_key",
        "extracted_order",
        F.lit("Financial Ratios").alias("statement_type"),
    )


def publish_ratio_views(store: st.TableStore) -> DataFrame:
    """Rebuilds the wide view and both change tables from the stored ratios, which it returns."""
    ratios = store.read("ratios")
    store.publish_all(
        {"ratio_wide": rs.ratio_wide(ratios), "ratio_changes": co.ratio_sequential_change(ratios), "ratio_yoy_changes": co.ratio_yoy_change(ratios)}
    )
    return ratios


def ratios_build(spark: SparkSession, t: Tables, store: st.TableStore | None = None) -> DataFrame:
    """Vendor ratio pages to ordered, relabelled ratio rows with attributes, plus views."""
    store = store or st.TableStore(spark, st.warehouse_root(spark, t.tables_dir))
    store.by_company("ratios").rewrite(ratio_rows(t))
    return publish_ratio_views(store)


def companies_landed_since(t: Tables, since: str) -> tuple[DataFrame, DataFrame]:
    """Companies (``symbol``, upper-case) with new filings, statement pages or profiles, and those with new ratio pages."""

    def landed(name: str) -> DataFrame:
        return getattr(t, name).filter(F.col("landed_at") >= utc_timestamp(since))

    filers = landed("filing_facts").select(F.col("cik_code").alias("_filer")).distinct()
    filed = t.companies.join(filers, normalize_cik(F.col("cik_code")) == F.col("_filer"), "left_semi")
    statements, ratios = ([landed(n).select(company_key().alias("symbol")) for n in names] for names in (["statement_pages", "profiles"], ["ratio_pages"]))
    return reduce(DataFrame.union, statements, filed.select(company_key().alias("symbol"))).distinct(), ratios[0].distinct()


def reload_companies(spark: SparkSession, t: Tables, store: st.TableStore, since: str) -> DataFrame:
    """Brings the stored statements and ratios up to date by loading only companies with data landed since then.

    Their rows are made anew from everything landed and replace those stored; other companies' rows stay as
    they are. The views are rebuilt from the stored tables. Gives per company whether its statements and ratios were
    loaded and how many rows of each are stored now. Running it again changes nothing.
    """
    for_statements, for_ratios = (cut_lineage(c, "reloaded") for c in companies_landed_since(t, since))
    with passing_stages():
        plan = validated_plan(t.only(for_statements))
        store.by_company("statements").replace_companies(statement_rows(plan), for_statements, STATEMENT_KEY)
    store.by_company("ratios").replace_companies(ratio_rows(t.only(for_ratios)), for_ratios)
    stored = publish_statement_views(store, t.companies), publish_ratio_views(store)

    report = t.companies.select("symbol", company_key().alias("_key"))
    for name, loaded, rows in zip(("statement", "ratio"), (for_statements, for_ratios), stored):
        counts = rows.groupBy(company_key().alias("_key")).agg(F.count("*").alias(f"{name}_rows"))
        flags = loaded.select(F.col("symbol").alias("_key"), F.lit(True).alias(f"{name}s_reloaded"))
        report = report.join(counts, "_key", "left").join(flags, "_key", "left")
    return report.select(
        "symbol",
        *[F.coalesce(c, F.lit(False)).alias(c) for c in ("statements_reloaded", "ratios_reloaded")],
        *[F.coalesce(c, F.lit(0).cast("bigint")).alias(c) for c in ("statement_rows", "ratio_rows")],
    )


def prices_build(
    spark: SparkSession, t: Tables, store: st.TableStore | None = None, table: str = "prices", keep_others: bool = True
) -> DataFrame:
    """Enriched daily bars per company; replaces each loaded symbol's rows in the prices table.

    Stored rows of symbols that are not loaded stay, unless ``keep_others`` is false. Rows are written once, into the
    parts that hold the loaded symbols, and become visible when their (symbol, date) keys are neither NULL nor
    repeated. Then the monthly summary is rebuilt over the stored table.
    """
    store = store or st.TableStore(spark, st.warehouse_root(spark, t.tables_dir))
    prices, stored = po.prices_build(po.latest_bars(t.price_bars), t.companies), store.by_company(table)
    key = ["symbol", "date"]
    if not keep_others or not store.exists(table):
        stored.rewrite(prices, key)
        loaded = store.read(table)
    else:
        symbols = t.price_bars.select(company_key().alias("symbol")).distinct()
        stored.replace_companies(prices, symbols, key)
        loaded = store.read(table).join(symbols, "symbol", "left_semi")
    store.publish(po.monthly_price_summary(store.read(table), t.companies), "monthly_prices")
    return loaded


def screener_build(spark: SparkSession, t: Tables, store: st.TableStore | None = None) -> DataFrame:
    """Screener payloads to a long numeric table; upserts the wide table; rebuilds the summary."""
    store = store or st.TableStore(spark, st.warehouse_root(spark, t.tables_dir))
    with passing_stages():
        decoded = cut_lineage(sc.screener_decode(t.screener_batches))  # payloads are parsed once for both tables
        store.publish(sc.screener_long(sc.latest_landed(decoded, t.screener_batches)), "screener_long")
        long = store.read("screener_long")
        old = store.read("screener_wide") if store.exists("screener_wide") else None
        wide = st.upsert_by_key(old, sc.screener_wide(decoded), ["symbol"])
        store.publish_all({"screener_wide": wide, "screener_summary": sc.screener_summary(long)})
    return long


def sector_build(spark: SparkSession, tables_dir: str, sector: str) -> DataFrame:
    """The statement, ratio and price jobs for the companies of one sector, with a report per company.

    Each sector has a store of its own, so other sectors' tables stay as they are. The report counts
    the rows that the written tables hold.
    """
    name = sector.strip().lower()
    root = f"{st.warehouse_root(spark, tables_dir)}/{source_table_name(f'sector_{clean_name_py(name)}', name)}"
    store = st.TableStore(spark, root)
    t = Tables(spark, tables_dir, sector)
    statements_build(spark, t, store)
    ratios_build(spark, t, store)
    prices_build(spark, t, store, keep_others=False)

    def counted(table: str, prefix: str, date: str) -> DataFrame:
        rows = store.read(table).groupBy(F.upper(strip_ws(F.col("symbol"))).alias("_key"))
        return rows.agg(F.count("*").alias(f"{prefix}_rows"), F.max(date).alias(f"last_{prefix}_date"))

    report = cmp.company_universe(t.companies, sector).select("symbol", "company_name", F.upper(strip_ws(F.col("symbol"))).alias("_key"))
    for table, prefix, date in [("statements", "statement", "period_date"), ("ratios", "ratio", "period_date"), ("prices", "price", "date")]:
        report = report.join(counted(table, prefix, date), "_key", "left")
    counts = [F.coalesce(f"{prefix}_rows", F.lit(0)) for prefix in ("statement", "ratio", "price")]
    status = F.when(F.least(*counts) > 0, "loaded").when(F.greatest(*counts) > 0, "partial").otherwise("failed")
    return report.select(
        "symbol",
        "company_name",
        counts[0].alias("statement_rows"),
        counts[1].alias("ratio_rows"),
        counts[2].alias("price_rows"),
        F.col("last_statement_date").alias("last_period_date"),
        "last_price_date",
        status.alias("status"),
    )


def store_then_load(spark: SparkSession, old: DataFrame, new: DataFrame, mode: str) -> DataFrame:
    """Publish ``old`` as the stored bar table, apply ``new`` by replace or upsert, return it."""
    store = st.TableStore(spark)
    table = run_table_name(f"bars_{mode}")
    require_unique_keys(new, ["symbol", "date"])
    store.publish(old, table)
    stored = store.read(table)
    if mode == "replace":
        result = st.replace_entities(stored, new, "symbol")
    else:
        result = st.upsert_by_key(stored, new, ["symbol", "date"])
    store.publish(result, table)
    return store.read(table)
