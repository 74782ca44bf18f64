"""Named jobs over a folder of landed tables: ``job(spark, tables_dir) -> DataFrame``.

Each job reads the landed Parquet tables it needs from ``tables_dir`` and returns its result
lazily (except where it must publish tables first). Jobs that publish write under the session's
table store (``spark.ledgerlake.store.dir``, else a folder inside ``spark.checkpoint.dir``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.operators import changes as co
from ledgerlake.operators import companies as cmp
from ledgerlake.operators import filings as fo
from ledgerlake.operators import fx as fxo
from ledgerlake.operators import history as hi
from ledgerlake.operators import identities as ids
from ledgerlake.operators import market as mk
from ledgerlake.operators import matching as ma
from ledgerlake.operators import metrics as mo
from ledgerlake.operators import prices as po
from ledgerlake.operators import ratios as ro
from ledgerlake.operators import reactions as re
from ledgerlake.operators import reshape as rs
from ledgerlake.operators import return_patterns as rp
from ledgerlake.operators import screener as sc
from ledgerlake.operators import screener_history as sh
from ledgerlake.operators import statements as so
from ledgerlake.operators import total_return as tr
from ledgerlake.operators import trailing as tl
from ledgerlake.operators import valuation as va
from ledgerlake.operators import vocabulary as vo
from ledgerlake.plans import builds
from ledgerlake.plans.statements import StatementPlan, plan_for
from ledgerlake.session import cut_lineage
from ledgerlake.sinks import lake as lk
from ledgerlake.sinks import store as st
from ledgerlake.sources import filings as sf
from ledgerlake.sources import pages as pg
from ledgerlake.sources.tables import LANDED_TABLES, Tables, table_path, utc_timestamp
from ledgerlake.streaming import upserts as su
from ledgerlake.streaming import watches as wa

DEFAULT_CUTOFF = "2026-06-10 00:00:00"


def _t(spark: SparkSession, tables_dir: str) -> Tables:
    return Tables(spark, tables_dir)


def _plan(spark: SparkSession, tables_dir: str) -> StatementPlan:
    return plan_for(spark, tables_dir)


# ---------------------------------------------------------------- filings
def xbrl_facts_flatten(spark, tables_dir):
    """Typed filing facts: DATE columns, upper-cased units, every row kept."""
    return sf.type_facts(_t(spark, tables_dir).filing_facts)


def filing_form_filter(spark, tables_dir):
    """Filing facts from annual, quarterly and foreign annual reports and their amendments."""
    return sf.filing_form_filter(_t(spark, tables_dir).filing_facts)


def filing_facts_validate(spark, tables_dir):
    """Every landed fact, accepted or tagged with the first rule it fails.

    The quarantined facts, with their reason, are published as their own table.
    """
    t = _t(spark, tables_dir)
    checked = sf.validate_facts(t.filing_facts, t.concept_map)
    store = st.TableStore(spark, st.warehouse_root(spark, tables_dir))
    store.publish(checked.filter(~F.col("accepted")).select(*t.filing_facts.columns, "reason"), "filing_facts_quarantine")
    return checked.select(
        "cik_code", "taxonomy", "concept", "unit", "end_date", "accn", "fy", "fp", "form", "accepted", "reason"
    )


def fiscal_period_labels(spark, tables_dir):
    """Fiscal header such as Q1_2023 per landed fact."""
    return fo.fiscal_period_labels(_t(spark, tables_dir).filing_facts)


def concept_resolve(spark, tables_dir):
    """Report-form facts with statement, item, sort order and additivity."""
    return _plan(spark, tables_dir).resolved()


def share_unit_tag(spark, tables_dir):
    """Resolved facts with share counts tagged as SHARES."""
    return fo.share_unit_tag(_plan(spark, tables_dir).resolved())


def best_filing(spark, tables_dir):
    """One fact per filer, item and period end."""
    return _plan(spark, tables_dir).best()


def first_filed_per_period(spark, tables_dir):
    """One fact per filer, item and fiscal header."""
    return _plan(spark, tables_dir).first_filed()


def ytd_to_quarters(spark, tables_dir):
    """Discrete quarters from year-to-date flow facts."""
    return _plan(spark, tables_dir).quarters().drop("additive")


def derive_q4(spark, tables_dir):
    """Quarters plus derived fourth quarters."""
    return _plan(spark, tables_dir).filing_rows().drop("additive")


def primary_taxonomy(spark, tables_dir):
    """US or international taxonomy per filer."""
    return _plan(spark, tables_dir).taxonomy()


def quarterly_coverage(spark, tables_dir):
    """Per filer, whether quarterly filings are complete enough to skip vendor pages."""
    return _plan(spark, tables_dir).coverage()


def restatement_audit(spark, tables_dir):
    """Facts whose amendment changed the originally reported value."""
    return fo.restatement_audit(_t(spark, tables_dir).filing_facts)


def facts_as_known(spark, tables_dir):
    """Each reported fact's values with the days on which each was the latest filed one."""
    return hi.facts_as_known(_t(spark, tables_dir).filing_facts)


def quarterly_revenue_yoy(spark, tables_dir):
    """Discrete quarterly revenue per filer with year-over-year change."""
    t = _t(spark, tables_dir)
    return fo.quarterly_revenue_yoy(t.filing_facts, t.concept_map)


# ---------------------------------------------------------------- companies and vendor pages
def cik_normalize(spark, tables_dir):
    """Raw and ten-digit filer number per company, flagging numbers that cannot be valid."""
    return cmp.cik_normalize(_t(spark, tables_dir).companies)


def company_universe(spark, tables_dir, sector: str = "Utilities"):
    """Companies of one sector with attributes and a validated ten-digit filer number."""
    return cmp.company_universe(_t(spark, tables_dir).companies, sector)


def source_strategy(spark, tables_dir):
    """Per company: statements from filings only, filings plus vendor quarterly pages, or vendor pages."""
    return _plan(spark, tables_dir).strategy()


def statement_pages_decode(spark, tables_dir):
    """Vendor statement pages resolved into (item, fiscal period, value) rows."""
    return pg.statement_pages_decode(_t(spark, tables_dir).statement_pages)


def ratio_pages_decode(spark, tables_dir):
    """Vendor ratio pages resolved into dated ratio values labelled by calendar quarter."""
    return pg.ratio_pages_decode(_t(spark, tables_dir).ratio_pages)


def profile_currency_decode(spark, tables_dir):
    """Reporting currency per symbol from its latest usable vendor profile."""
    return pg.profile_currency_decode(_t(spark, tables_dir).profiles)


def payload_quarantine(spark, tables_dir):
    """Undecodable landed payloads, also published as a table for re-fetching."""
    t = _t(spark, tables_dir)
    bad = pg.payload_quarantine(t.statement_pages, t.ratio_pages, t.profiles, t.screener_batches)
    st.TableStore(spark, st.warehouse_root(spark, tables_dir)).publish(bad, "payload_quarantine")
    return bad


def item_label_keys(spark, tables_dir):
    """Match key of every item label and vendor alias."""
    t = _t(spark, tables_dir)
    return vo.item_label_keys(t.item_aliases, t.concept_map)


def unknown_item_match(spark, tables_dir):
    """The standard item that each unknown vendor label and filing concept resembles most."""
    t = _t(spark, tables_dir)
    # Read twice, so every page is decoded once.
    unknown = cut_lineage(ma.unknown_labels(item_resolve(spark, tables_dir), t.filing_facts, t.concept_map), "unknown-labels")
    return ma.suggest_items(unknown, ma.known_labels(t.item_aliases, t.concept_map))


def synonym_roles(spark, tables_dir):
    """Every label key that stands for each calculation role (revenue, debt, ...)."""
    t = _t(spark, tables_dir)
    return vo.synonym_roles(spark, t.concept_map, t.item_aliases)


def metric_placement(spark, tables_dir):
    """Statement, item order and own order of each derived metric under its root item."""
    return vo.metric_placement(spark, _t(spark, tables_dir).concept_map)


def item_resolve(spark, tables_dir):
    """Decoded vendor statement rows with canonical item, statement and sort order, or Unknown."""
    return _plan(spark, tables_dir).resolved_pages(all_pages=True).select(
        "symbol", "landed_at", "mode", "title", "item", "statement_type", "sort_order_item", "statement_sort_order", "header", "value"
    )


def period_end_impute(spark, tables_dir):
    """Decoded vendor statement rows dated at the nominal end of their fiscal period."""
    decoded = pg.statement_pages_decode(_t(spark, tables_dir).statement_pages)
    return so.period_end_impute(decoded)


def reporting_currency(spark, tables_dir):
    """Currency of each company's vendor rows: its profile currency, else US dollars."""
    return _plan(spark, tables_dir).currencies()


def source_merge(spark, tables_dir):
    """Filing and vendor statement rows merged per company; filings win on item and period."""
    return _plan(spark, tables_dir).merged()


def source_reconcile(spark, tables_dir):
    """Filing and vendor values of the same company, item and period, with their difference."""
    return _plan(spark, tables_dir).reconciled()


def semiannual_relabel(spark, tables_dir):
    """Merged rows with half-year reporters' Q2/Q4 relabelled H1/FY."""
    return _plan(spark, tables_dir).relabelled().select(*so.MERGED_COLUMNS)


def balance_sheet_mirror(spark, tables_dir):
    """Relabelled rows with balance-sheet Q4 and FY mirrored where only one exists."""
    return _plan(spark, tables_dir).mirrored().select(*so.TAGGED_COLUMNS)


def derive_fy(spark, tables_dir):
    """Mirrored rows plus full years derived from four reported quarters."""
    return _plan(spark, tables_dir).completed()


def drop_reported_metrics(spark, tables_dir):
    """Supplied rows of metrics the job recomputes, removed before the metrics are derived."""
    return _plan(spark, tables_dir).kept_and_dropped()[1].select(*so.MERGED_COLUMNS)


def statement_share_units(spark, tables_dir):
    """Statement rows with share counts, per-share values and rates in their own units."""
    return _plan(spark, tables_dir).share_units().select(*so.TAGGED_COLUMNS)


def statement_order(spark, tables_dir):
    """Statement rows numbered per company in statement, item, metric and period order."""
    plan = _plan(spark, tables_dir)
    ordered = so.statement_order(plan.completed(), plan.i.concept_map)
    return ordered.select(
        "symbol", "item", "header", "statement_sort_order", "sort_order_item", "sort_order_metric", "sort_key", "extracted_order"
    )


# ---------------------------------------------------------------- metrics
def statement_components(spark, tables_dir):
    """Per company and period, the role values the derived metrics need."""
    return _plan(spark, tables_dir).components().drop("has_template")


def identity_fill(spark, tables_dir):
    """Figures that follow from others by accounting identities, and periods that contradict them."""
    return ids.identity_fill(_plan(spark, tables_dir).kept_and_dropped()[0])


def prior_year_average(spark, tables_dir):
    """Average of this and the prior year's assets, equity and receivables per period."""
    return _plan(spark, tables_dir).averages()


def _metric_group(spark, tables_dir, name):
    rows = _plan(spark, tables_dir).metrics()
    return rows.filter(F.col("item").isin(mo.METRIC_GROUPS[name])).select(*mo.METRIC_COLUMNS)


def gross_profit(spark, tables_dir):
    """Gross profit where the income statement lacks it."""
    return _metric_group(spark, tables_dir, "gross_profit")


def ebit_ebitda(spark, tables_dir):
    """EBIT and EBITDA per company and period."""
    return _metric_group(spark, tables_dir, "ebit_ebitda")


def margins(spark, tables_dir):
    """Gross and operating margin per company and period."""
    return _metric_group(spark, tables_dir, "margins")


def return_ratios(spark, tables_dir):
    """Return on assets and on equity per company and period."""
    return _metric_group(spark, tables_dir, "return_ratios")


def turnover_ratios(spark, tables_dir):
    """Asset and receivables turnover per company and period."""
    return _metric_group(spark, tables_dir, "turnover_ratios")


def interest_coverage(spark, tables_dir):
    """Operating income over interest expense per company and period."""
    return _metric_group(spark, tables_dir, "interest_coverage")


def liquidity_ratios(spark, tables_dir):
    """Current, quick and cash ratios per company and period."""
    return _metric_group(spark, tables_dir, "liquidity_ratios")


def leverage_ratios(spark, tables_dir):
    """Debt to equity and debt to assets per company and period."""
    return _metric_group(spark, tables_dir, "leverage_ratios")


# ---------------------------------------------------------------- FX and conversion
def _fx_decoded(spark, tables_dir):
    t = _t(spark, tables_dir)
    return fxo.fx_observations_decode(t.fx_series, t.fx_observations)


def fx_observations_decode(spark, tables_dir):
    """Typed FX observations of known series, missing values removed."""
    return _fx_decoded(spark, tables_dir).drop("units")


def fx_monthly_average(spark, tables_dir):
    """Monthly US-dollar rate of each daily FX series, rounded to four decimals."""
    return fxo.fx_monthly_average(_fx_decoded(spark, tables_dir))


def fx_frequency_fallback(spark, tables_dir):
    """The series frequency (daily, else monthly, else quarterly) supplying each currency."""
    return fxo.fx_frequency_fallback(_fx_decoded(spark, tables_dir))


def fx_quarter_expand(spark, tables_dir):
    """Quarterly FX observations spread over the three months of their quarter."""
    return fxo.fx_quarter_expand(_fx_decoded(spark, tables_dir))


def fx_rates_build(spark, tables_dir):
    """Monthly US-dollar value of one unit of each currency from its best series."""
    return fxo.fx_rates_build(_fx_decoded(spark, tables_dir))


def fx_convert(spark, tables_dir):
    """Statement and metric rows converted to US dollars, with missing rates flagged."""
    return _plan(spark, tables_dir).converted().select(
        "symbol",
        "item",
        "header",
        "original_value",
        "original_currency",
        "forex_rate_vs_usd",
        F.col("usd_value").alias("value"),
        "fx_rate_missing",
    )


def trailing_year_figures(spark, tables_dir):
    """Trailing twelve-month total of every flow item per company and period, in US dollars."""
    return tl.trailing_year_figures(fx_convert(spark, tables_dir), _t(spark, tables_dir).concept_map)


def _published(spark, tables_dir, rows: DataFrame, table: str) -> DataFrame:
    """Rebuilds a table of the folder's warehouse from ``rows`` and returns what is stored."""
    store = st.TableStore(spark, st.warehouse_root(spark, tables_dir))
    store.publish(rows, table)
    return store.read(table)


def _usd_rows(spark, tables_dir) -> DataFrame:
    return _plan(spark, tables_dir).converted().drop("value").withColumnRenamed("usd_value", "value")


def statement_sequential_change(spark, tables_dir):
    """Change of each flow item against its previous period of the same frequency."""
    t = _t(spark, tables_dir)
    changes = co.statement_sequential_change(_usd_rows(spark, tables_dir), t.companies)
    return _published(spark, tables_dir, changes, "statement_sequential_change")


def statement_yoy_change(spark, tables_dir):
    """Change of each flow item against the previous available year's same period."""
    t = _t(spark, tables_dir)
    changes = co.statement_yoy_change(_usd_rows(spark, tables_dir), t.companies)
    return _published(spark, tables_dir, changes, "statement_yoy_change")


def load_report(spark, tables_dir):
    """Per company, converted statement rows written and whether it loaded."""
    return st.load_report(_t(spark, tables_dir).companies, _plan(spark, tables_dir).converted())


def statement_wide(spark, tables_dir):
    """Per company and statement, items as rows and US-dollar values per period, newest first."""
    plan = _plan(spark, tables_dir)
    rows = so.statement_order(_usd_rows(spark, tables_dir), plan.i.concept_map)
    return rs.statement_wide(rows, plan.i.companies)


def statements_build(spark, tables_dir):
    """Whole statement job: validated filings and vendor pages to published statement tables."""
    return builds.statements_build(spark, _t(spark, tables_dir))


def sector_build(spark, tables_dir, sector: str = "Utilities"):
    """Statement, ratio and price tables of one sector's companies, and what each company got."""
    return builds.sector_build(spark, tables_dir, sector)


# ---------------------------------------------------------------- ratios
def _relabelled_ratios(spark, tables_dir):
    return ro.ratio_period_relabel(pg.ratio_pages_decode(_t(spark, tables_dir).ratio_pages))


def ratio_period_relabel(spark, tables_dir):
    """Latest vendor ratio rows with Q4 as FY and half-year Q2 as H1."""
    return _relabelled_ratios(spark, tables_dir)


def attach_company_metadata(spark, tables_dir):
    """Relabelled ratio rows with company attributes and a lower-case symbol."""
    return ro.attach_company_metadata(_relabelled_ratios(spark, tables_dir), _t(spark, tables_dir).companies)


def ratio_order(spark, tables_dir):
    """Ratio rows numbered per company by ratio name and period."""
    return ro.ratio_order(_relabelled_ratios(spark, tables_dir)).drop("value")


def ratio_sequential_change(spark, tables_dir):
    """Change of each ratio against its previous row of the same period family."""
    return co.ratio_sequential_change(attach_company_metadata(spark, tables_dir))


def ratio_yoy_change(spark, tables_dir):
    """Change of each ratio against the previous row of the same period type."""
    return co.ratio_yoy_change(attach_company_metadata(spark, tables_dir))


def ratio_wide(spark, tables_dir):
    """Per company, ratios as rows and a value column per period, newest first."""
    return rs.ratio_wide(attach_company_metadata(spark, tables_dir))


def ratio_peer_benchmark(spark, tables_dir):
    """Each company's ratio against its sector's median for the same ratio and period."""
    return ro.ratio_peer_benchmark(attach_company_metadata(spark, tables_dir))


def ratios_build(spark, tables_dir):
    """Whole ratio job: vendor ratio pages to published ratio tables and views."""
    return builds.ratios_build(spark, _t(spark, tables_dir))


def period_order(spark, tables_dir):
    """Year and the three within-year ranks of every period header in use."""
    from ledgerlake.functions.periods import (
        PIVOT_PERIOD_RANK,
        RATIO_PIVOT_PERIOD_RANK,
        STATEMENT_PERIOD_RANK,
        header_year,
        period_rank,
    )

    t = _t(spark, tables_dir)
    headers = (
        fo.fiscal_period_labels(t.filing_facts)
        .select("header")
        .union(pg.statement_pages_decode(t.statement_pages).select("header"))
        .filter(F.col("header").isNotNull())
        .distinct()
    )
    h = F.col("header")
    return headers.select(
        "header",
        header_year(h).alias("year"),
        period_rank(h, STATEMENT_PERIOD_RANK).alias("statement_rank"),
        period_rank(h, PIVOT_PERIOD_RANK).alias("pivot_rank"),
        period_rank(h, RATIO_PIVOT_PERIOD_RANK).alias("ratio_pivot_rank"),
    )


# ---------------------------------------------------------------- prices
def _bars(spark, tables_dir) -> DataFrame:
    return po.latest_bars(_t(spark, tables_dir).price_bars)


def price_bars_decode(spark, tables_dir, years: int = 5, as_of=None):
    """Dated OHLCV rows within a look-back window ending at the latest bar."""
    bars = _t(spark, tables_dir).price_bars
    if as_of is None:
        as_of = bars.agg(F.max(po.bar_date(F.col("t")))).first()[0]
    return po.price_bars_decode(bars, as_of, years)


def check_keys(spark, tables_dir):
    """NULL or repeated (symbol, date) keys over every decoded bar of the table."""
    return po.check_keys(po.decode_bars(_t(spark, tables_dir).price_bars))


def dollar_volume(spark, tables_dir):
    """Adjusted close and traded dollar value per daily bar."""
    b = _bars(spark, tables_dir)
    return b.select("symbol", "date", F.col("close").alias("adjusted_close"), po.dollar_volume(F.col("close"), F.col("volume")).alias("dollar_volume"))


def daily_change(spark, tables_dir):
    """Percent change of each bar's close from the previous bar."""
    return po.with_returns(_bars(spark, tables_dir)).select("symbol", "date", "close", "previous_close", "change")


def log_return(spark, tables_dir):
    """Log return of each bar's close against the previous bar."""
    return po.with_returns(_bars(spark, tables_dir)).select("symbol", "date", "log_return")


def rolling_volatility(spark, tables_dir, n: int = po.TRADING_DAYS):
    """Annualised volatility of the last n daily log returns per symbol and date."""
    return po.with_volatility(po.with_returns(_bars(spark, tables_dir)), n).select("symbol", "date", "volatility_past_year")


def moving_average_signal(spark, tables_dir):
    """50- and 200-day moving averages of close and whether the short is above."""
    return po.moving_average_signal(_bars(spark, tables_dir))


def prices_build(spark, tables_dir):
    """Whole price job: enriched daily bars, published with a monthly summary."""
    return builds.prices_build(spark, _t(spark, tables_dir))


def monthly_price_summary(spark, tables_dir):
    """Per company and month: mean adjusted close, volume, dollar volume and range."""
    t = _t(spark, tables_dir)
    summary = po.monthly_price_summary(po.prices_build(_bars(spark, tables_dir), t.companies), t.companies)
    return _published(spark, tables_dir, summary, "monthly_price_summary")


def valuation_history(spark, tables_dir):
    """Monthly market value and valuation ratios from the figures filed by then."""
    t = _t(spark, tables_dir)
    return va.valuation_history(_bars(spark, tables_dir), t.companies, _plan(spark, tables_dir).resolved(), fx_rates_build(spark, tables_dir))


def drawdowns(spark, tables_dir):
    """Falls of more than 20 % from a symbol's highest close so far."""
    return mk.drawdowns(_bars(spark, tables_dir))


def total_return_build(spark, tables_dir):
    """Closes adjusted for dividends and each day's total return; also published as a table."""
    returns = tr.total_return(_bars(spark, tables_dir), _t(spark, tables_dir).corporate_actions)
    return _published(spark, tables_dir, returns, "total_returns")


def filing_reaction(spark, tables_dir):
    """How each company's share price moved around its report filings, against its sector."""
    t = _t(spark, tables_dir)
    return re.filing_reaction(t.filing_facts, t.companies, _bars(spark, tables_dir))


def sector_beta(spark, tables_dir):
    """One-year beta of each company's daily returns against its sector's index."""
    prices = po.prices_build(_bars(spark, tables_dir), _t(spark, tables_dir).companies)
    return mk.sector_beta(prices, valuation_history(spark, tables_dir))


def volatility_regimes(spark, tables_dir):
    """Calm and turbulent stretches of each symbol's price history."""
    return rp.volatility_regimes(log_return(spark, tables_dir))


def return_neighbours(spark, tables_dir):
    """The ten symbols whose daily returns correlate most with each symbol's."""
    return rp.return_neighbours(log_return(spark, tables_dir))


def _split_by_cutoff(spark, tables_dir, cutoff: str):
    bars, cut = _t(spark, tables_dir).price_bars, utc_timestamp(cutoff)
    old = po.latest_bars(bars.filter(F.col("landed_at") < cut))
    new = po.latest_bars(bars.filter(F.col("landed_at") >= cut))
    return old, new


def replace_entities(spark, tables_dir, cutoff: str = DEFAULT_CUTOFF):
    """Stored bars landed before the cutoff, then every symbol of the later load replaced."""
    return builds.store_then_load(spark, *_split_by_cutoff(spark, tables_dir, cutoff), mode="replace")


def upsert_by_key(spark, tables_dir, cutoff: str = DEFAULT_CUTOFF):
    """Stored bars landed before the cutoff, upserted by (symbol, date) with the later load."""
    return builds.store_then_load(spark, *_split_by_cutoff(spark, tables_dir, cutoff), mode="upsert")


def price_bars_stream_upsert(spark, tables_dir):
    """Latest bar per symbol and day, kept current from price bars read as a stream."""
    return su.run_stream_upsert(
        spark,
        table_path(tables_dir, "price_bars"),
        builds.source_table_name("price_bars_by_month", su.source_version(spark, table_path(tables_dir, "price_bars"))),
        su.normalize_bars, su.choose_bars
    )


def filing_facts_stream_ingest(spark, tables_dir):
    """One chosen fact per filer, concept, unit and period, kept current from a stream."""
    return su.run_stream_upsert(
        spark,
        table_path(tables_dir, "filing_facts"),
        builds.source_table_name("filing_facts_by_year", su.source_version(spark, table_path(tables_dir, "filing_facts"))),
        su.normalize_facts, su.choose_facts
    )


def _watched(spark, tables_dir, name, watch, table):
    path = table_path(tables_dir, name)
    return watch(spark, path, builds.source_table_name(table, su.source_version(spark, path)))


def skipped_days_stream(spark, tables_dir):
    """Trading days that each symbol missed, from price bars read as a stream."""
    return _watched(spark, tables_dir, "price_bars", wa.watch_skipped_days, "seen_bars")


def landing_delay_stream(spark, tables_dir):
    """Filings whose facts landed piecemeal, from filing facts read as a stream."""
    return _watched(spark, tables_dir, "filing_facts", wa.watch_landings, "landed_facts")


# ---------------------------------------------------------------- screener
def _screener_decoded(spark, tables_dir):
    return sc.screener_decode(_t(spark, tables_dir).screener_batches)


def screener_decode(spark, tables_dir):
    """Screener payloads as one row per company, batch and metric code."""
    return _screener_decoded(spark, tables_dir)


def screener_merge(spark, tables_dir):
    """One value per company and metric code across batches, lowest batch first."""
    return sc.screener_merge(_screener_decoded(spark, tables_dir))


def nan_to_null(spark, tables_dir):
    """Screener values as finite numbers, with unreadable values NULL."""
    return sc.nan_to_null(_screener_decoded(spark, tables_dir))


def infer_column_types(spark, tables_dir):
    """Numeric, date or text class of each screener metric code."""
    return sc.infer_column_types(sc.screener_merge(_screener_decoded(spark, tables_dir)))


def screener_conform(spark, tables_dir):
    """One typed wide screener row per company, descriptive columns first."""
    return sc.screener_wide(_screener_decoded(spark, tables_dir))


def _screener_long(spark, tables_dir):
    return sc.screener_build(_t(spark, tables_dir).screener_batches)


def screener_build(spark, tables_dir):
    """Whole screener job: long metrics table, upserted wide table and peer summary."""
    return builds.screener_build(spark, _t(spark, tables_dir))


def screener_summary(spark, tables_dir):
    """Peer statistics of every screener metric over 33 grouping sets."""
    return _published(spark, tables_dir, sc.screener_summary(_screener_long(spark, tables_dir)), "screener_summary")


def screener_summary_approx(spark, tables_dir):
    """Peer statistics over the same grouping sets with an approximate median."""
    return sc.screener_summary_approx(_screener_long(spark, tables_dir))


def sector_benchmark(spark, tables_dir):
    """Each company's screener metric against its sector and industry median."""
    return sc.sector_benchmark(_screener_long(spark, tables_dir))


def screener_history(spark, tables_dir):
    """Each sector's screener metrics per day and month, from stored daily summaries."""
    summaries = sh.daily_summaries(_t(spark, tables_dir).screener_batches)
    return sh.screener_history(_published(spark, tables_dir, summaries, "screener_days"))


def company_dimension(spark, tables_dir):
    """Every company with all descriptive fields that the company table and the screener know."""
    return sc.company_dimension(_t(spark, tables_dir).companies, screener_merge(spark, tables_dir))


def screener_melt(spark, tables_dir):
    """The typed wide screener table melted back to numeric long rows."""
    return sc.screener_melt(sc.screener_wide(_screener_decoded(spark, tables_dir)))


# ---------------------------------------------------------------- lake
def _landed(spark, tables_dir) -> dict[str, DataFrame]:
    t = _t(spark, tables_dir)
    return {name: getattr(t, name) for name in LANDED_TABLES}


def catalog_inventory(spark, tables_dir):
    """Every landed table's columns with their types and the table's row count."""
    return lk.catalog_inventory(spark, _landed(spark, tables_dir))


def lake_normalize_names(spark, tables_dir, schema: str = "public"):
    """Cleaned lake table and column names with collisions flagged."""
    return lk.lake_normalize_names(spark, _landed(spark, tables_dir), schema)


def lake_replicate(spark, tables_dir, schema: str = "public"):
    """Every landed table copied over its last copy in the lake, under cleaned names, with a report."""
    lake = st.TableStore(spark, f"{st.warehouse_root(spark, tables_dir)}/lake")
    return lk.lake_replicate(spark, _landed(spark, tables_dir), lake, schema)
