"""Statement completion, metrics and conversion against a pandas computation from the merged rows."""

import calendar
import datetime
import math
import os

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest

from ledgerlake import jobs

FLOW = {"Income Statement", "Cash Flow Statement", "Comprehensive Income"}
METRICS = [
    "Gross Margin", "Operating Margin", "EBIT", "EBITDA", "Interest Coverage", "Receivables Turnover", "Asset Turnover",
    "Current Ratio", "Quick Ratio", "Cash Ratio", "Return on Equity", "Return on Assets", "Debt to Equity", "Debt to Assets",
]


def _even(x, digits):
    if digits >= 0:
        return float(np.rint(x * 10**digits) / 10**digits)
    return float(np.rint(x / 10 ** (-digits)) * 10 ** (-digits))


def complete(merged, concept_map):
    df = merged.copy()
    df["period"] = df.header.str.split("_").str[0]
    df["year"] = df.header.str.split("_").str[1]
    flow = df[df.statement_type.isin(FLOW)]
    semi = {}
    for sym, g in flow.groupby("symbol"):
        p = set(g.period)
        semi[sym] = "Q2" in p and "Q4" in p and not ({"Q1", "Q3"} & p)
    df["semi"] = df.symbol.map(lambda s: semi.get(s, False))
    relabel = {"Q2": "H1", "Q4": "FY"}
    df["new"] = [relabel.get(p) if s else None for s, p in zip(df.semi, df.period)]
    df["rel"] = df.new.notna()
    df.loc[df.rel, "period"] = df.loc[df.rel, "new"]
    df["header"] = df.period + "_" + df.year
    df = df.sort_values("rel").drop_duplicates(["symbol", "item", "header"], keep="first")
    df["derived_tag"] = None
    bs = df[~df.semi & (df.statement_type == "Balance Sheet") & df.period.isin(["Q4", "FY"])].copy()
    bs["derived_tag"] = np.where(bs.period == "Q4", "Derived-FY-BS", "Derived-Q4-BS")
    bs["period"] = np.where(bs.period == "Q4", "FY", "Q4")
    bs["header"] = bs.period + "_" + bs.year
    df = pd.concat([df, bs]).drop_duplicates(["symbol", "item", "header"], keep="first")
    non_additive = set(concept_map[~concept_map.additive].item)
    fys = []
    for (sym, item, year), g in df[df.statement_type.isin(FLOW) & ~df.item.isin(non_additive)].groupby(["symbol", "item", "year"]):
        by = dict(zip(g.period, g.itertuples()))
        if {"Q1", "Q2", "Q3", "Q4"} <= set(by) and "FY" not in by and by["Q4"].statement_type in FLOW:
            total = sum(by[q].value for q in ["Q1", "Q2", "Q3", "Q4"])
            if not math.isnan(total):
                row = by["Q4"]._asdict()
                row.update(header=f"FY_{year}", period="FY", value=total, derived_tag="Derived-FY")
                row.pop("Index")
                fys.append(row)
    return pd.concat([df, pd.DataFrame(fys)], ignore_index=True)


def metrics(rows, concept_map):
    out = []
    item_order = concept_map.groupby("item").sort_order_item.min()
    for (sym, header), g in rows.groupby(["symbol", "header"]):
        def v(st, item):
            hit = g[(g.statement_type == st) & (g.item == item)].value
            return None if hit.empty or pd.isna(hit.iloc[0]) else float(hit.iloc[0])

        def either(*xs):
            xs = [x for x in xs if x is not None]
            return sum(xs) if xs else None

        def first(*xs):
            return next((x for x in xs if x is not None), None)

        inc, cf, bal = "Income Statement", "Cash Flow Statement", "Balance Sheet"
        money = g[g.currency.fillna("") != "SHARES"].copy()
        if money.empty:
            continue
        money["neg"] = money.period_date.map(lambda d: -d.toordinal() if d is not None and not pd.isna(d) else math.inf)
        t = money.sort_values(["neg", "item"]).iloc[0]
        c = dict(
            revenue=first(v(inc, "Revenue"), either(v(inc, "Product Sales"), v(inc, "Service Sales"))),
            cogs=first(v(inc, "Cost of Revenue"), v(inc, "Cost of Goods Sold")),
            gp=v(inc, "Gross Profit"), oi=v(inc, "Operating Income"), ni=v(inc, "Net Income"),
            interest=either(v(inc, "Interest Expense"), v(inc, "Lease Interest Expense")),
            dna=first(v(cf, "Depreciation and Amortization"), v(cf, "Depreciation")),
            debt=first(v(bal, "Total Borrowings"), either(v(bal, "Noncurrent Long-Term Debt"), v(bal, "Short-Term Borrowings"))),
            inv=v(bal, "Net Inventory"), ca=v(bal, "Total Current Assets"), cl=v(bal, "Total Current Liabilities"),
            cash=v(bal, "Cash and Equivalents"), assets=v(bal, "Total Assets"), equity=v(bal, "Total Equity"),
            ar=v(bal, "Accounts Receivable"),
        )
        prior = None
        if t.period_date is not None and not pd.isna(t.period_date):
            d = t.period_date
            y, m = d.year - 1, d.month
            target = datetime.date(y, m, min(d.day, calendar.monthrange(y, m)[1]))
            prior = target
        out.append(dict(symbol=sym, header=header, period_date=t.period_date, currency=t.currency, prior=prior, **c))
    comps = pd.DataFrame(out)
    by_date = {}
    for r in comps.sort_values("header").itertuples():
        by_date.setdefault((r.symbol, r.period_date), r)

    def avg(cur, prev):
        if cur is None or pd.isna(cur):
            return None
        return cur if prev is None or pd.isna(prev) else (cur + prev) / 2

    rows_out = {}
    for r in comps.itertuples():
        p = by_date.get((r.symbol, r.prior))
        aa = avg(r.assets, p.assets if p is not None else None)
        ae = avg(r.equity, p.equity if p is not None else None)
        ar = avg(r.ar, p.ar if p is not None else None)

        def nz(x):
            return x is not None and not pd.isna(x) and x != 0

        def ratio(n, dnm, ok=True):
            return _even(n / dnm, 4) if ok and nz(dnm) and n is not None and not pd.isna(n) else None

        c = {k: (None if (x is None or pd.isna(x)) else x) for k, x in r._asdict().items()}
        gp = c["gp"] if c["gp"] is not None else (c["revenue"] - c["cogs"] if c["revenue"] is not None and c["cogs"] is not None else None)
        vals = {
            "Gross Profit": (c["revenue"] - c["cogs"]) if c["gp"] is None and c["revenue"] is not None and c["cogs"] is not None else None,
            "EBIT": _even(c["oi"], 4) if c["oi"] is not None else None,
            "EBITDA": _even(c["oi"] + (c["dna"] if nz(c["dna"]) else 0.0), 4) if c["oi"] is not None else None,
            "Gross Margin": ratio(gp, c["revenue"], gp is not None),
            "Operating Margin": ratio(c["oi"], c["revenue"], c["oi"] is not None),
            "Return on Assets": ratio(c["ni"], aa, nz(c["ni"])),
            "Return on Equity": ratio(c["ni"], ae, nz(c["ni"])),
            "Asset Turnover": ratio(c["revenue"], aa, nz(c["revenue"])),
            "Receivables Turnover": ratio(c["revenue"], ar, nz(c["revenue"])),
            "Interest Coverage": ratio(c["oi"], c["interest"], nz(c["oi"])),
            "Current Ratio": ratio(c["ca"], c["cl"], nz(c["ca"])),
            "Quick Ratio": ratio((c["ca"] or 0) - (c["inv"] or 0), c["cl"], nz(c["ca"]) and nz(c["inv"])),
            "Cash Ratio": ratio(c["cash"], c["cl"], nz(c["cash"])),
            "Debt to Equity": ratio(c["debt"], c["equity"], nz(c["debt"])),
            "Debt to Assets": ratio(c["debt"], c["assets"], nz(c["debt"])),
        }
        for item, val in vals.items():
            if val is not None and math.isfinite(val):
                tag = "Derived-Calc" if item in ("Gross Profit", "EBIT", "EBITDA", "Gross Margin", "Operating Margin") else "Derived-Ratio"
                rows_out[(r.symbol, r.header, item)] = (val, r.period_date, r.currency, tag)
    return rows_out


def own_unit(row):
    """The unit in which a row's value is converted."""
    if row.item in ("Shares Basic", "Shares Diluted", "Shares Outstanding"):
        return "SHARES"
    if row.source == "vendor" and row.item in ("EPS Basic", "EPS Diluted"):
        return f"{row.currency}/SHARES"
    if row.source == "vendor" and row.item == "Effective Tax Rate":
        return "PURE"
    return row.currency


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


def test_completion_metrics_and_conversion(spark, folder):
    concept_map = pq.read_table(os.path.join(folder, "concept_map.parquet")).to_pandas()
    merged = jobs.source_merge(spark, folder).toPandas()
    completed = complete(merged, concept_map)
    got_completed = {(r.symbol, r.item, r.header): (r.value, r.derived_tag) for r in jobs.derive_fy(spark, folder).collect()}
    want_completed = {(r.symbol, r.item, r.header): (r.value, r.derived_tag) for r in completed.itertuples()}
    assert set(got_completed) == set(want_completed)
    for k, (v, tag) in want_completed.items():
        gv, gtag = got_completed[k]
        assert gtag == tag and (gv == v or math.isclose(gv, v, rel_tol=1e-12))

    kept = completed[~completed.item.str.strip().str.lower().isin([m.lower() for m in METRICS])]
    want_metrics = metrics(kept, concept_map)
    got_metrics = {}
    for name in ["gross_profit", "ebit_ebitda", "margins", "return_ratios", "turnover_ratios", "interest_coverage", "liquidity_ratios", "leverage_ratios"]:
        for r in getattr(jobs, name)(spark, folder).collect():
            got_metrics[(r.symbol, r.header, r.item)] = (r.value, r.period_date, r.currency, r.derived_tag)
    assert set(got_metrics) == set(want_metrics)
    for k, want in want_metrics.items():
        got = got_metrics[k]
        assert got[1:] == want[1:] and math.isclose(got[0], want[0], rel_tol=1e-9, abs_tol=1e-12), (k, got, want)

    fx = {(r.currency_code, r.year_month): r.rate_to_usd for r in jobs.fx_rates_build(spark, folder).collect()}
    converted = {(r.symbol, r.item, r.header): r for r in jobs.fx_convert(spark, folder).collect()}
    rows = [(k[0], k[1], k[2], v[0], v[1]) for k, v in want_completed.items() if k[1].strip().lower() not in [m.lower() for m in METRICS]]
    assert len(converted) == len(kept) + len(want_metrics)
    currencies = {(r.symbol, r.item, r.header): (own_unit(r), r.period_date) for r in completed.itertuples()}
    for (sym, item, header), val, tag in [(k[:3], v[0], v[1]) for k, v in [((r[0], r[1], r[2]), (r[3], r[4])) for r in rows]]:
        cur, date = currencies[(sym, item, header)]
        code = cur.split("/")[0] if cur else None
        rate = fx.get((code, date.strftime("%Y-%m"))) if date is not None and code is not None else None
        used = 1.0 if code == "USD" or rate is None else rate
        if code in ("SHARES", "PURE"):
            want = val
        elif cur and "/SHARES" in cur:
            want = _even(val * used, 4)
        else:
            want = _even(val * used, -1)
        got = converted[(sym, item, header)]
        assert got.forex_rate_vs_usd == used and got.fx_rate_missing == (code not in ("USD", "SHARES", "PURE") and rate is None)
        assert got.value == want or math.isclose(got.value, want, rel_tol=1e-12), (sym, item, header, got.value, want)
