"""Valuation, source comparison, company dimension and sector warehouse against plain recomputation."""

import datetime as dt
import math
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from ledgerlake import jobs
from ledgerlake.operators.statements import source_reconcile
from ledgerlake.sinks import store as st


def test_valuation_uses_only_what_was_filed(spark, sf001):
    facts = defaultdict(list)
    for r in jobs.concept_resolve(spark, sf001).collect():
        if r.end_date and r.filed and r.val is not None and math.isfinite(r.val):
            facts[r.cik_code, r.item].append(r)
    rates = {(r.year_month, r.currency_code): r.rate_to_usd for r in jobs.fx_rates_build(spark, sf001).collect()}
    ciks = {r.symbol: r.cik_code for r in jobs.cik_normalize(spark, sf001).collect()}
    closes = {}
    for r in jobs.daily_change(spark, sf001).collect():
        month = (r.symbol, r.date.replace(day=1))
        if r.close is not None and r.symbol in ciks:
            closes[month] = max(closes.get(month, (dt.date.min, 0.0)), (r.date, r.close))

    def known(symbol, item, day, yearly=False, money=True):
        rows = [
            f for f in facts[ciks[symbol], item]
            if f.filed <= day and (not yearly or (f.fp == "FY" and f.start_date and (f.end_date - f.start_date).days >= 350))
        ]
        if not rows:
            return None
        f = min(rows, key=lambda f: (-f.end_date.toordinal(), -f.filed.toordinal(), f.concept, f.unit, f.accn, f.val))
        rate = 1.0 if not money or f.unit == "USD" else rates.get((f.end_date.strftime("%Y-%m"), f.unit))
        return None if rate is None else f.val * rate

    got = {(r.symbol, r.month): r for r in jobs.valuation_history(spark, sf001).collect()}
    assert set(got) == set(closes)
    for (symbol, month), (day, close) in closes.items():
        r = got[symbol, month]
        shares = known(symbol, "Shares Outstanding", day, money=False)
        assert (r.price_date, r.close, r.shares_outstanding) == (day, close, shares)
        assert r.revenue == known(symbol, "Revenue", day, yearly=True)
        assert r.net_income == known(symbol, "Net Income", day, yearly=True)
        assert r.equity == known(symbol, "Total Equity", day)
        cap = None if shares is None else close * shares
        assert r.market_cap == cap
        for ratio, of in [(r.price_to_earnings, r.net_income), (r.price_to_sales, r.revenue), (r.price_to_book, r.equity)]:
            assert ratio == (cap / of if cap is not None and of is not None and of > 0 else None)


def test_sources_compare_in_one_currency(spark):
    companies = spark.createDataFrame([("A", "12")], "symbol string, cik_code string")
    filings = spark.createDataFrame(
        [("0000000012", i, "FY_2023", "Income Statement", v, u) for i, v, u in
         [("Revenue", 200.0, "EUR"), ("Net Income", 0.0, "EUR"), ("Shares Basic", 10.0, "SHARES"), ("Gross Profit", 5.0, "USD"), ("Tax", 1.0, "EUR")]],
        "cik_code string, item string, header string, statement_type string, value double, unit string",
    )
    early, late = dt.datetime(2024, 1, 1), dt.datetime(2024, 2, 1)
    pages = [
        (" a", "Revenue", "Sales", "Income Statement", early, "quarterly", 1.0),
        ("a", "Revenue", "Sales", "Income Statement", late, "annual", 2.0),
        ("a", "Revenue", "Sales", "Income Statement", late, "quarterly", 210.0),
        ("a", "Net Income", "Net", "Income Statement", late, "annual", 3.0),
        ("a", "Shares Basic", "Shares", "Income Statement", late, "annual", 11.0),
        ("a", "Gross Profit", "Gross", "Income Statement", late, "annual", 5.0),
        ("a", "Tax", "Tax", "Unknown", late, "annual", 1.0),
    ]
    vendor = spark.createDataFrame(
        [(*p, "FY_2023") for p in pages],
        "symbol string, item string, title string, statement_type string, landed_at timestamp, mode string, value double, header string",
    )
    currencies = spark.createDataFrame([("A", "EUR")], "symbol string, currency string")
    got = {r.item: (r.vendor_value, r.difference_pct) for r in source_reconcile(filings, companies, vendor, currencies).collect()}
    assert got == {"Revenue": (210.0, 5.0), "Net Income": (3.0, None), "Shares Basic": (11.0, 10.0), "Gross Profit": (5.0, None)}


@pytest.fixture(scope="module")
def sector_report(spark, sf001):
    return jobs.sector_build(spark, sf001, " energy").collect()


def test_sector_tables_equal_the_full_ones_filtered(spark, sf001, sector_report):
    members = [r.symbol for r in jobs.company_universe(spark, sf001, "Energy").collect()]
    assert sorted(r.symbol for r in sector_report) == sorted(members) and members
    root = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(st.warehouse_root(spark, sf001))
    folders = [f.getPath().toString() for f in root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listStatus(root)]
    store = st.TableStore(spark, next(f for f in folders if "/sector_energy" in f))
    full = {
        "statements": jobs.statements_build(spark, sf001),
        "ratios": jobs.attach_company_metadata(spark, sf001),
        "prices": jobs.prices_build(spark, sf001),
    }
    for table, rows in full.items():
        want = rows.filter(F.upper("symbol").isin(members))
        got = store.read(table).select(*want.columns)
        assert not want.isEmpty() and Counter(want.collect()) == Counter(got.collect()), table
    for view in ["statement_wide", "statement_changes", "ratio_wide", "ratio_changes", "monthly_prices"]:
        assert store.exists(view)


def test_sector_report_counts_what_was_written(sector_report):
    for r in sector_report:
        counts = [r.statement_rows, r.ratio_rows, r.price_rows]
        assert r.status == ("loaded" if min(counts) > 0 else "partial" if max(counts) > 0 else "failed")
