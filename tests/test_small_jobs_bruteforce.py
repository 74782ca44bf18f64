"""Ordering, period ranks, currencies and catalogue jobs against direct Python computations."""

import os
import re

import pyarrow.parquet as pq
import pytest

from ledgerlake import jobs
from test_decoders_bruteforce import _at, _load, statement_rows

STATEMENTS = {
    "Balance Sheet": 1, "Income Statement": 2, "Comprehensive Income": 3, "Cash Flow Statement": 4,
    "Equity Changes": 5, "Supplemental Disclosures": 6, "Supplemental Cash Flow": 7,
}
STATEMENT_RANK = {"Q1": 1, "H1": 2, "Q2": 3, "Q3": 4, "H2": 5, "Q4": 6, "FY": 7}
PIVOT_RANK = {"Q1": 1, "Q2": 2, "H1": 3, "Q3": 4, "Q4": 5, "H2": 6, "FY": 7}
RATIO_PIVOT_RANK = {"Q1": 1, "Q2": 2, "H1": 2, "Q3": 3, "Q4": 4, "H2": 4, "FY": 5}


def ranks(header, table):
    m = re.fullmatch(r"([^_]+)_([0-9]{4})", header)
    return (int(m.group(2)), table.get(m.group(1), 99)) if m else (0, 0)


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


def test_statement_order(spark, folder):
    cmap = pq.read_table(os.path.join(folder, "concept_map.parquet")).to_pandas()
    soi = cmap.groupby("item").sort_order_item.min().to_dict()
    rows = [(r.symbol, r.item, r.header, r.statement_type) for r in jobs.derive_fy(spark, folder).collect()]
    want = {}
    by_symbol = {}
    for sym, item, header, st in rows:
        by_symbol.setdefault(sym, []).append((STATEMENTS.get(st, 99), soi.get(item, 9999), 0, item.encode(), *ranks(header, STATEMENT_RANK), header.encode(), item, header))
    for sym, lst in by_symbol.items():
        lst.sort()
        counts = {}
        for i, r in enumerate(lst):
            counts[r[-2]] = counts.get(r[-2], 0) + 1
            want[(sym, r[-2], r[-1])] = (r[0], r[1], 0, i, counts[r[-2]])
    got = {
        (r.symbol, r.item, r.header): (r.statement_sort_order, r.sort_order_item, r.sort_order_metric, r.sort_key, r.extracted_order)
        for r in jobs.statement_order(spark, folder).collect()
    }
    assert got == want


def test_period_order(spark, folder):
    headers = set()
    for r in pq.read_table(os.path.join(folder, "filing_facts.parquet")).to_pylist():
        if r["fy"] is not None and r["fp"] is not None:
            headers.add(f"{r['fp'].strip().upper()}_{r['fy']}")
    for r in pq.read_table(os.path.join(folder, "statement_pages.parquet")).to_pylist():
        headers |= {h for _, h in statement_rows(r["payload"])}
    got = {r.header: (r.year, r.statement_rank, r.pivot_rank, r.ratio_pivot_rank) for r in jobs.period_order(spark, folder).collect()}
    want = {}
    for h in headers:
        y, s = ranks(h, STATEMENT_RANK)
        want[h] = (y, s, ranks(h, PIVOT_RANK)[1], ranks(h, RATIO_PIVOT_RANK)[1])
    assert got == want


def profile_currency(payload):
    doc = _load(payload)
    nodes = doc.get("nodes") if isinstance(doc, dict) else None
    for n in nodes if isinstance(nodes, list) else []:
        if isinstance(n, dict) and n.get("type") == "data" and isinstance(n.get("data"), list):
            d = n["data"]
            obj = next((x for x in d if isinstance(x, dict) and "symbol" in x and "currency" in x), None)
            if obj is not None:
                v = _at(d, obj["currency"])
                return v.strip().upper() if isinstance(v, str) else None
    return None


def test_profile_and_reporting_currency(spark, folder):
    best = {}
    for r in pq.read_table(os.path.join(folder, "profiles.parquet")).to_pylist():
        cur = profile_currency(r["payload"])
        best.setdefault(r["symbol"], None)
        if cur is not None and (best[r["symbol"]] is None or r["landed_at"] > best[r["symbol"]][0]):
            best[r["symbol"]] = (r["landed_at"], cur)
    want = {s: (v[1] if v else None) for s, v in best.items()}
    assert {r.symbol: r.currency for r in jobs.profile_currency_decode(spark, folder).collect()} == want
    companies = pq.read_table(os.path.join(folder, "companies.parquet")).to_pandas()
    got = {r.symbol: r.currency for r in jobs.reporting_currency(spark, folder).collect()}
    assert got == {s: (want.get(s) or "USD") for s in companies.symbol}


def test_catalog_and_lake_names(spark, folder):
    inventory = {(r.table_name, r.column_name): (r.ordinal, r.data_type, r.row_count) for r in jobs.catalog_inventory(spark, folder).collect()}
    names = {(r.table_name, r.column_name): (r.target_table, r.target_column, r.collision) for r in jobs.lake_normalize_names(spark, folder).collect()}
    spark_types = {"string": "string", "int32": "int", "int64": "bigint", "double": "double", "bool": "boolean", "timestamp[us, tz=UTC]": "timestamp"}
    for table in ["companies", "filing_facts", "price_bars", "fx_series"]:
        f = pq.ParquetFile(os.path.join(folder, f"{table}.parquet"))
        for i, field in enumerate(f.schema_arrow, start=1):
            assert inventory[(table, field.name)] == (i, spark_types[str(field.type)], f.metadata.num_rows)
            assert names[(table, field.name)] == (table, field.name, False)


def test_attach_company_metadata_and_load_report(spark, folder):
    companies = pq.read_table(os.path.join(folder, "companies.parquet")).to_pandas()
    attrs = ["company_name", "sector", "industry", "market_cap_group", "country", "analyst_rating", "ma50_vs_200d"]
    by_symbol = {s.strip().upper(): tuple(row) for s, row in zip(companies.symbol, companies[attrs].itertuples(index=False))}
    relabelled = {(r.symbol, r.item, r.period_date): r for r in jobs.ratio_period_relabel(spark, folder).collect()}
    attached = jobs.attach_company_metadata(spark, folder).collect()
    assert len(attached) == len(relabelled)
    for r in attached:
        src = relabelled[(r.symbol.upper(), r.item, r.period_date)]
        assert r.symbol == src.symbol.lower() and (r.header, r.value) == (src.header, src.value)
        assert tuple(getattr(r, a) for a in attrs) == by_symbol.get(src.symbol, (None,) * len(attrs))
    counts = {}
    for r in jobs.fx_convert(spark, folder).collect():
        counts[r.symbol] = counts.get(r.symbol, 0) + 1
    got = {r.symbol: (r.statement_rows, r.status) for r in jobs.load_report(spark, folder).collect()}
    assert got == {s: (counts.get(s, 0), "loaded" if counts.get(s, 0) else "failed") for s in companies.symbol}


def _melt(wide, id_cols):
    periods = [c for c in wide.columns if re.fullmatch(r"[^_]+_[0-9]{4}", c)]
    out = {}
    for r in wide.collect():
        for h in periods:
            if r[h] is not None:
                out[tuple(r[c] for c in id_cols) + (h,)] = r[h]
    return out, periods


def test_wide_views_round_trip(spark, folder):
    wide, periods = _melt(jobs.statement_wide(spark, folder), ["symbol", "item"])
    years = [int(h.split("_")[1]) for h in periods]
    assert years == sorted(years, reverse=True)
    long = {(r.symbol, r.item, r.header): r.value for r in jobs.fx_convert(spark, folder).collect() if r.value is not None}
    assert wide == long
    rwide, rperiods = _melt(jobs.ratio_wide(spark, folder), ["symbol", "item"])
    assert [int(h.split("_")[1]) for h in rperiods] == sorted((int(h.split("_")[1]) for h in rperiods), reverse=True)
    rlong = {}
    for r in jobs.attach_company_metadata(spark, folder).collect():
        if r.value is not None:
            rlong.setdefault((r.symbol, r.item, r.header), r.value)
    assert set(rwide) == set(rlong)
