"""The ratio jobs against a pandas computation over the brute-force decoded ratio pages."""

import math
import os
import statistics

import pandas as pd
import pyarrow.parquet as pq
import pytest

from ledgerlake import jobs
from test_decoders_bruteforce import ratio_rows


def _half_up(x, digits):
    scale = 10**digits
    return math.copysign(math.floor(abs(x) * scale + 0.5) / scale, x)


def _pct(v, p):
    return None if p == 0 else _half_up((v - p) / abs(p) * 100, 4)


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


@pytest.fixture(scope="module")
def relabelled(folder):
    pages = pq.read_table(os.path.join(folder, "ratio_pages.parquet")).to_pylist()
    rows = []
    for r in pages:
        for (item, dt), v in ratio_rows(r["payload"]).items():
            rows.append((r["symbol"].strip().upper(), r["landed_at"], item, dt, v))
    df = pd.DataFrame(rows, columns=["symbol", "landed_at", "item", "period_date", "value"])
    df = df.sort_values("landed_at").groupby(["symbol", "item", "period_date"], as_index=False).last()
    df["period"] = df.period_date.map(lambda d: f"Q{(d.month - 1) // 3 + 1}")
    df["year"] = df.period_date.map(lambda d: d.year)
    semi = df.groupby("symbol").period.apply(lambda p: not set(p) & {"Q1", "Q3"})
    df["period"] = [
        "FY" if p == "Q4" else ("H1" if p == "Q2" and semi[s] else p) for s, p in zip(df.symbol, df.period)
    ]
    df["header"] = df.period + "_" + df.year.astype(str)
    return df


def test_relabel_matches(spark, folder, relabelled):
    got = {(r.symbol, r.item, r.period_date): (r.header, r.value) for r in jobs.ratio_period_relabel(spark, folder).collect()}
    want = {(r.symbol, r.item, r.period_date): (r.header, r.value) for r in relabelled.itertuples()}
    assert got == want


def test_changes_match(spark, folder, relabelled):
    df = relabelled[relabelled.value.notna() & (relabelled.value != 0)].sort_values("period_date")
    seq, yoy = {}, {}
    for (sym, item), g in df.groupby(["symbol", "item"]):
        for family, out in [(g.header.str.extract(r"^([A-Z]+)")[0], seq), (g.header.str.split("_").str[0], yoy)]:
            for _, fam in g.groupby(family):
                vals = list(zip(fam.period_date, fam.value))
                for (d0, p), (d1, v) in zip(vals, vals[1:]):
                    out[(sym.lower(), item, d1)] = (v, p, _pct(v, p))
    got_seq = {
        (r.symbol, r.financial_ratio, r.period_date): (r.current_value, r.previous_period_value, r.sequential_percent_change)
        for r in jobs.ratio_sequential_change(spark, folder).collect()
    }
    got_yoy = {
        (r.symbol, r.financial_ratio, r.period_date): (r.current_value, r.previous_year_value, r.yoy_percent_change)
        for r in jobs.ratio_yoy_change(spark, folder).collect()
    }
    assert got_seq == seq
    assert got_yoy == yoy


def test_order_and_peer_medians(spark, folder, relabelled):
    df = relabelled.copy()
    rank = {"Q1": 1, "Q2": 2, "H1": 3, "Q3": 4, "Q4": 5, "H2": 6, "FY": 7}
    df["r"] = df.period.map(lambda p: rank.get(p, 99))
    df = df.sort_values(["symbol", "item", "year", "r", "period_date"], key=lambda c: c.map(lambda x: x.encode() if isinstance(x, str) else x))
    want = {}
    for sym, g in df.groupby("symbol"):
        counts = {}
        for i, row in enumerate(g.itertuples()):
            counts[row.item] = counts.get(row.item, 0) + 1
            want[(sym, row.item, row.period_date)] = (i, counts[row.item])
    got = {(r.symbol, r.item, r.period_date): (r.sort_key, r.extracted_order) for r in jobs.ratio_order(spark, folder).collect()}
    assert got == want

    companies = pq.read_table(os.path.join(folder, "companies.parquet")).to_pandas()
    sectors = {s.strip().upper(): sec for s, sec in zip(companies.symbol, companies.sector)}
    df["sector"] = df.symbol.map(sectors)
    peers = df[df.sector.notna() & df.value.notna()]
    medians = peers.groupby(["sector", "item", "header"]).value.agg(lambda v: (statistics.median(v), len(v)))
    got = {(r.symbol, r.item, r.period_date): (r.sector_median, r.peer_count) for r in jobs.ratio_peer_benchmark(spark, folder).collect()}
    assert len(got) == len(peers)
    for row in peers.itertuples():
        m, n = medians[(row.sector, row.item, row.header)]
        gm, gn = got[(row.symbol.lower(), row.item, row.period_date)]
        assert gn == n and math.isclose(gm, m, rel_tol=1e-12)
