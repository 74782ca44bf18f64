"""Pointer-page decoders against a brute-force Python decoding of every landed page."""

import json
import math
import os
import re
from datetime import date

import pyarrow.parquet as pq
import pytest

from ledgerlake import jobs

HEADER = re.compile(r"([A-Z0-9]+) ([0-9]{4})")
ISO = re.compile(r"([0-9]{4}-[0-9]{2}-[0-9]{2})")
DECIMAL = re.compile(r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$")


def _load(payload):
    try:
        return json.loads(payload) if payload is not None else None
    except (ValueError, TypeError):
        return None


def _at(d, i):
    if isinstance(i, bool) or not isinstance(i, int) or i < 0 or i >= len(d):
        return None
    return d[i]


def _number(v):
    if isinstance(v, list):
        v = v[0] if v else None
    if isinstance(v, bool) or v is None:
        return None
    if isinstance(v, (int, float)):
        return float(v) if math.isfinite(v) else None
    if isinstance(v, str) and DECIMAL.match(v.strip()):
        f = float(v.strip())
        return f if math.isfinite(f) else None
    return None


def _text(v):
    if isinstance(v, str):
        return v
    if isinstance(v, bool):
        return "true" if v else "false"
    if isinstance(v, (int, float)):
        return json.dumps(v)
    return None


def _financial_nodes(doc):
    nodes = doc.get("nodes") if isinstance(doc, dict) else None
    if not isinstance(nodes, list):
        return []
    out = []
    for n in nodes:
        if isinstance(n, dict) and n.get("type") == "data" and isinstance(n.get("data"), list) and n["data"]:
            if isinstance(n["data"][0], dict) and "financialData" in n["data"][0]:
                out.append(n["data"])
    return out


def _titles(d):
    titles = {}
    for e in d:
        if isinstance(e, dict) and "id" in e and "title" in e:
            k, t = _at(d, e["id"]), _at(d, e["title"])
            if isinstance(k, str) and isinstance(t, str):
                titles[k] = t
    return titles


def statement_rows(payload):
    nodes = _financial_nodes(_load(payload))
    if not nodes:
        return {}
    d = nodes[0]
    f = _at(d, d[0].get("financialData"))
    if not isinstance(f, dict):
        return {}
    texts = None
    col = _at(d, d[0].get("column"))
    if isinstance(col, dict):
        cols = _at(d, col.get("columns"))
        if isinstance(cols, list):
            texts = [_text((_at(d, j) or {}).get("t")) if isinstance(_at(d, j), dict) else None for j in cols]
    if texts is None:
        years = _at(d, f.get("fiscalYear"))
        quarters = _at(d, f.get("fiscalQuarter"))
        years = [_text(_at(d, j)) for j in years] if isinstance(years, list) else []
        quarters = [_text(_at(d, j)) for j in quarters] if isinstance(quarters, list) else []
        if len(quarters) == 1:
            quarters = quarters * len(years)
        texts = [" ".join(x for x in (q, y) if x is not None) for q, y in zip(quarters, years)]
    periods, seen = [], set()
    for i, h in enumerate(texts):
        m = HEADER.search(h) if h else None
        if m and (m.group(1), int(m.group(2))) not in seen:
            seen.add((m.group(1), int(m.group(2))))
            periods.append((i, m.group(1), int(m.group(2))))
    titles = _titles(d)
    out, done = {}, set()
    for k in sorted(f):
        t = titles.get(k)
        ptrs = _at(d, f[k])
        if t is None or "ttm" in t.lower() or not isinstance(ptrs, list) or t in done:
            continue
        done.add(t)
        for i, p, y in periods:
            v = _number(_at(d, ptrs[i]) if i < len(ptrs) else None)
            if v is not None:
                out[(t, f"{p}_{y}")] = v
    return out


def ratio_rows(payload):
    out = {}
    for d in _financial_nodes(_load(payload)):
        f = _at(d, d[0].get("financialData"))
        if not isinstance(f, dict):
            continue
        cols = _at(d, f.get("datekey"))
        cols = cols if isinstance(cols, list) else []
        dated = []
        for i, j in enumerate(cols):
            text = _at(d, j)
            m = ISO.search(text) if isinstance(text, str) else None
            if m:
                try:
                    dated.append((i, date.fromisoformat(m.group(1))))
                except ValueError:
                    pass
        titles = _titles(d)
        for k in f:
            t = titles.get(k)
            ptr = f[k]
            if not t or t.lower() in ("ttm", "last 12 months") or isinstance(ptr, bool) or not isinstance(ptr, int):
                continue
            target = _at(d, ptr)
            for i, dt in dated:
                idx = target[i] if isinstance(target, list) and i < len(target) else (None if isinstance(target, list) else ptr + i)
                v = _number(_at(d, idx))
                if v is not None and (t, dt) not in out:
                    out[(t, dt)] = v
    return out


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


def test_statement_pages_match_bruteforce(spark, folder):
    table = pq.read_table(os.path.join(folder, "statement_pages.parquet")).to_pylist()
    want = {}
    for r in table:
        for (item, header), v in statement_rows(r["payload"]).items():
            want[(r["symbol"], r["statement_type"], r["mode"], r["landed_at"].replace(tzinfo=None), item, header)] = v
    got = {
        (r.symbol, r.statement_type, r.mode, r.landed_at, r.item, r.header): r.value
        for r in jobs.statement_pages_decode(spark, folder).collect()
    }
    assert set(got) == set(want)
    assert all(math.isclose(got[k], want[k], rel_tol=1e-12) for k in got)


def test_ratio_pages_match_bruteforce(spark, folder):
    table = pq.read_table(os.path.join(folder, "ratio_pages.parquet")).to_pylist()
    want = {}
    for r in table:
        for (item, dt), v in ratio_rows(r["payload"]).items():
            want[(r["symbol"], r["landed_at"].replace(tzinfo=None), item, dt)] = v
    got = {(r.symbol, r.landed_at, r.item, r.period_date): r.value for r in jobs.ratio_pages_decode(spark, folder).collect()}
    assert set(got) == set(want)
    assert all(math.isclose(got[k], want[k], rel_tol=1e-12) for k in got)
