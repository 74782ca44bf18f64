"""Total returns, moves around filings and trailing totals against direct computations over landed tables."""

import datetime
import math
import os
import re
from collections import defaultdict
from statistics import median

import duckdb
import pytest

from ledgerlake import jobs

FORMS = {f + a for f in ("10-K", "10-Q", "20-F", "40-F") for a in ("", "/A")}


def date(text):
    try:
        return datetime.datetime.strptime(text or "", "%Y-%m-%d").date()
    except ValueError:
        return None


def alike(a, b):
    return all(x == y if None in (x, y) else math.isclose(x, y, rel_tol=1e-9, abs_tol=1e-9) for x, y in zip(a, b, strict=True))


@pytest.fixture(params=["sf0.01", "odd"])
def tables(request, data_root):
    return os.path.join(data_root, request.param)


def read(tables, name, columns="*"):
    return duckdb.sql(f"SELECT {columns} FROM read_parquet('{tables}/{name}.parquet')").fetchall()


@pytest.fixture
def closes(spark, tables):
    found = defaultdict(list)
    for r in sorted(jobs._bars(spark, tables).select("symbol", "date", "close").collect(), key=lambda r: (r["symbol"], r["date"])):
        found[r["symbol"]].append((r["date"], r["close"]))
    return found


def test_total_returns(spark, tables, closes):
    latest = {}
    for symbol, action, ex_date, amount, ratio, landed in read(tables, "corporate_actions", "symbol, action, ex_date, amount, ratio, epoch_us(landed_at)"):
        key, row = (symbol.strip().upper(), action, ex_date), (landed, amount is not None, amount or 0, ratio or 0)
        latest[key] = max(latest.get(key, row), row)
    actions = [(s, a, date(d), amount if a == "dividend" else ratio) for (s, a, d), (_, _, amount, ratio) in latest.items()]
    actions = [x for x in actions if x[2] and x[3] and x[3] > 0 and math.isfinite(x[3])]
    expected = {}
    for symbol, own in closes.items():
        paid = defaultdict(float)
        for s, a, day, amount in actions:
            bars = [d for d, _ in own if d >= day]
            if s == symbol and a == "dividend" and bars and day >= own[0][0]:
                paid[bars[0]] += amount / math.prod(r for t, b, on, r in actions if t == s and b == "split" and on > day)
        factor, rows = 1.0, []
        for i in range(len(own) - 1, -1, -1):
            day, close = own[i]
            rows.append((day, close, paid[day], None if close is None else close * factor))
            p = own[i - 1][1] if i else None
            if p and 0 < paid[day] < p:
                factor *= 1 - paid[day] / p
        before = None
        for day, close, dividend, adjusted in reversed(rows):
            gained = adjusted / before - 1 if adjusted is not None and before and before > 0 else None
            expected[symbol, day] = (close, dividend, adjusted, gained)
            before = adjusted
    got = {(r["symbol"], r["date"]): tuple(r)[2:] for r in jobs.total_return_build(spark, tables).collect()}
    assert got.keys() == expected.keys() and sum(v[1] > 0 for v in got.values())
    assert all(alike(got[k], expected[k]) for k in got)


def test_moves_around_filings(spark, tables, closes):
    closes = {s: {d: c for d, c in own if c and c > 0} for s, own in closes.items()}
    companies = {r["symbol"]: r["cik"] for r in jobs.cik_normalize(spark, tables).toDF("symbol", "raw", "cik", *jobs.cik_normalize(spark, tables).columns[3:]).collect()}
    sector = {s: (x or "").strip() for s, x in read(tables, "companies", "symbol, sector")}
    days = defaultdict(set)
    for cik, form, filed in read(tables, "filing_facts", "cik_code, form, filed"):
        if form.upper() in FORMS and date(filed):
            days[cik].add(date(filed))
    expected = {}
    for symbol, cik in companies.items():
        own = closes.get(symbol, {})
        for filed in days.get(cik, ()):
            before, after = max((d for d in own if d < filed), default=None), min((d for d in own if d > filed), default=None)
            if before and after and (filed - before).days <= 10 and (after - filed).days <= 10:
                move = lambda c: (c[after] / c[before] - 1) * 100
                peers = [move(c) for s, c in closes.items() if s != symbol and sector.get(s) and sector[s] == sector[symbol] and before in c and after in c]
                rest = median(peers) if peers else None
                expected[symbol, filed] = (before, after, move(own), rest, None if rest is None else move(own) - rest)
    got = {(r["symbol"], r["filed"]): tuple(r)[2:] for r in jobs.filing_reaction(spark, tables).collect()}
    assert got.keys() == expected.keys() and len(got) > 50
    for k, v in got.items():
        assert v[:2] == expected[k][:2] and alike(v[2:], expected[k][2:])


def test_trailing_totals(spark, tables):
    concepts = read(tables, "concept_map", "item, statement_type, additive")
    flows = {i for i, s, _ in concepts if s in ("Income Statement", "Cash Flow Statement", "Comprehensive Income")} - {i for i, _, a in concepts if not a}
    rows = {(r["symbol"], r["item"], r["header"]): (r["value"], r["fx_rate_missing"]) for r in jobs.fx_convert(spark, tables).collect() if r["value"] is not None and r["item"] in flows}
    totals = {}
    for (s, i, h) in rows:
        if not (m := re.fullmatch("(Q[1-4]|H1|FY)_([0-9]{4})", h)):
            continue
        part, year = m[1], int(m[2])
        if part[0] == "Q":
            q = year * 4 + int(part[1]) - 1
            needed = [(1, f"Q{k % 4 + 1}_{k // 4}") for k in range(q - 3, q + 1)]
        elif part == "H1":
            needed = [(1, f"FY_{year - 1}"), (-1, f"H1_{year - 1}"), (1, h)]
        else:
            needed = [(1, h)] if (s, i, f"Q4_{year}") not in rows else [(1, "none")]
        if all((s, i, x) in rows for _, x in needed):
            totals[s, i, part, year] = (sum(k * rows[s, i, x][0] for k, x in needed), any(rows[s, i, x][1] for _, x in needed))
    got = {(r["symbol"], r["item"], r["header"]): r for r in jobs.trailing_year_figures(spark, tables).collect()}
    assert got.keys() == {(s, i, f"{p}_{y}") for s, i, p, y in totals} and len(got) > 500
    for (s, i, p, y), (value, missing) in totals.items():
        r, before = got[s, i, f"{p}_{y}"], totals.get((s, i, p, y - 1), (None,))[0]
        assert r["trailing_value"] == pytest.approx(value) and r["fx_rate_missing"] == missing
        assert r["previous_value"] == (None if before is None else pytest.approx(before))
        assert r["change_pct"] == (pytest.approx((value - before) / abs(before) * 100, abs=1e-4) if before else None)
