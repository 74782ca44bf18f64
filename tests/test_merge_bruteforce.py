"""Vendor item resolution, source strategy and the source merge against a pandas computation."""

import datetime
import os
import re

import pandas as pd
import pyarrow.parquet as pq
import pytest

from ledgerlake import jobs
from test_decoders_bruteforce import statement_rows

FLOW = {"Income Statement", "Cash Flow Statement", "Comprehensive Income"}
FORMS = {f + a for f in ["10-K", "10-Q", "20-F", "40-F"] for a in ["", "/A"]}
ENDS = {"Q1": (3, 31), "Q2": (6, 30), "H1": (6, 30), "Q3": (9, 30)}


def key(label):
    s = (label or "").lower()
    s = re.sub(r"\(.*?\)", "", s).replace("&", "and").replace("/", " ").replace("-", " ")
    s = re.sub(r"[^\w\s]", "", s)
    return " ".join(s.split())


def cik(raw):
    if raw is None:
        return None
    s = raw.strip()
    s = s[:-2] if s.endswith(".0") else s
    if re.fullmatch(r"[0-9]{1,10}", s):
        s = s.zfill(10)
    return s if re.fullmatch(r"[0-9]{10}", s) else None


def read(folder, name):
    return pq.read_table(os.path.join(folder, f"{name}.parquet")).to_pandas()


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


def test_vendor_rows_strategy_and_merge(spark, folder):
    aliases, cmap, companies = read(folder, "item_aliases"), read(folder, "concept_map"), read(folder, "companies")
    exact = aliases.groupby(aliases.alias.str.lower()).item.min().to_dict()
    by_alias = aliases.groupby(aliases.alias.map(key)).item.min().to_dict()
    items = pd.Series(sorted(set(cmap.item)))
    by_item = items.groupby(items.map(key)).min().to_dict()
    orders = cmap.sort_values(["sort_order_item", "statement_type"]).groupby("item").first()

    # Strategy, from the Spark filing stages (checked elsewhere against SQL).
    first = jobs.first_filed_per_period(spark, folder).toPandas()
    coverage = {r.cik_code: r.sufficient for r in jobs.quarterly_coverage(spark, folder).collect()}
    taxonomy = {r.cik_code: r.primary_taxonomy for r in jobs.primary_taxonomy(spark, folder).collect()}
    filers = set(first.cik_code)
    strategy = {}
    for r in companies.itertuples():
        c = cik(r.cik_code)
        has = c is not None and c in filers
        strategy[r.symbol] = (
            "filings" if has and taxonomy.get(c) == "us-gaap" and coverage.get(c) else "hybrid" if has else "fallback"
        )
    got_strategy = {r.symbol: r.strategy for r in jobs.source_strategy(spark, folder).collect()}
    assert got_strategy == strategy

    currencies = {r.symbol: r.currency for r in jobs.reporting_currency(spark, folder).collect()}
    modes = {"filings": set(), "hybrid": {"quarterly"}, "fallback": {"quarterly", "annual"}}
    vendor = {}
    for p in read(folder, "statement_pages").itertuples():
        sym = p.symbol.strip().upper()
        if sym not in strategy or p.mode not in modes[strategy[sym]]:
            continue
        for (title, header), value in statement_rows(p.payload).items():
            item = exact.get(title.lower()) or by_alias.get(key(title)) or by_item.get(key(title))
            st = orders.statement_type.get(item, "Unknown") if item else "Unknown"
            period, year = header.split("_")
            month, day = ENDS.get(period, (12, 31))
            rank = (0, -p.landed_at.value, 0 if p.mode == "quarterly" else 1, p.statement_type, st, value)
            k = (sym, item or title, header)
            row = (st, datetime.date(int(year), month, day), value, currencies.get(sym, "USD"), "vendor")
            if k not in vendor or rank < vendor[k][0]:
                vendor[k] = (rank, row)
    ciks = {cik(r.cik_code): r.symbol for r in companies.itertuples() if cik(r.cik_code)}
    merged = {k: v[1] for k, v in vendor.items()}
    for r in jobs.derive_q4(spark, folder).collect():
        if r.cik_code in ciks:
            merged[(ciks[r.cik_code], r.item, r.header)] = (r.statement_type, r.end_date, r.value, r.unit, "filing")
    got = {(r.symbol, r.item, r.header): (r.statement_type, r.period_date, r.value, r.currency, r.source) for r in jobs.source_merge(spark, folder).collect()}
    assert set(got) == set(merged)
    assert got == merged
