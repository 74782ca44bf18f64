"""Statement change views against a pandas computation over the converted rows."""

import math
import os
import re

import pytest

from ledgerlake import jobs

FLOW = {"Income Statement", "Cash Flow Statement", "Comprehensive Income"}
RANK = {"Q1": 1, "H1": 2, "Q2": 3, "Q3": 4, "H2": 5, "Q4": 6, "FY": 7}


def _pct(v, p):
    if p == 0:
        return None
    x = (v - p) / abs(p) * 100
    return math.copysign(math.floor(abs(x) * 10**4 + 0.5) / 10**4, x)


def _order(header):
    m = re.fullmatch(r"([^_]+)_([0-9]{4})", header)
    return (int(m.group(2)), RANK.get(m.group(1), 99)) if m else (0, 0)


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


def test_sequential_and_yoy(spark, folder):
    types = {(r.symbol, r.item, r.header): (r.statement_type, r.period_date) for r in jobs.derive_fy(spark, folder).collect()}
    for r in jobs.gross_profit(spark, folder).unionByName(jobs.ebit_ebitda(spark, folder)).unionByName(jobs.margins(spark, folder)).unionByName(
        jobs.interest_coverage(spark, folder)
    ).collect():
        types[(r.symbol, r.item, r.header)] = (r.statement_type, r.period_date)
    rows = []
    for r in jobs.fx_convert(spark, folder).collect():
        st, date = types.get((r.symbol, r.item, r.header), (None, None))
        if st in FLOW and r.value is not None:
            rows.append((r.symbol, st, r.item, r.header, date, r.value))
    seq, yoy = {}, {}
    groups_seq, groups_yoy = {}, {}
    for row in rows:
        sym, st, item, header, date, v = row
        groups_seq.setdefault((sym, st, item, re.match(r"^[A-Z]*", header).group(0)), []).append(row)
        groups_yoy.setdefault((sym, st, item, header.split("_")[0]), []).append(row)
    for g in groups_seq.values():
        g.sort(key=lambda r: (r[4], *_order(r[3]), r[3]))
        for a, b in zip(g, g[1:]):
            seq[(b[0], b[1], b[2], b[3])] = (b[5], a[5], _pct(b[5], a[5]))
    for g in groups_yoy.values():
        g.sort(key=lambda r: (r[4], r[3]))
        for a, b in zip(g, g[1:]):
            yoy[(b[0], b[1], b[2], b[3])] = (b[5], a[5], _pct(b[5], a[5]))
    got_seq = {
        (r.symbol, r.statement_type, r.financial_metric, r.period): (r.current_value, r.previous_period_value, r.sequential_percent_change)
        for r in jobs.statement_sequential_change(spark, folder).collect()
    }
    got_yoy = {
        (r.symbol, r.statement_type, r.financial_metric, r.period): (r.current_value, r.previous_year_value, r.yoy_percent_change)
        for r in jobs.statement_yoy_change(spark, folder).collect()
    }
    assert got_seq == seq
    assert got_yoy == yoy
