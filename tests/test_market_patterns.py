"""Falls, sector betas, regimes, neighbours and screener history against direct computations."""

import datetime
import itertools
import math
from collections import defaultdict

import numpy as np
import pytest

from ledgerlake import jobs
from ledgerlake.operators.market import drawdowns, sector_beta
from ledgerlake.operators.return_patterns import return_neighbours, stretches
from ledgerlake.operators.screener_history import daily_summaries, merged_summaries, screener_history

START = datetime.date(2024, 1, 30)


def on(days):
    return START + datetime.timedelta(int(days))


def test_a_fall_ends_with_its_recovery(spark):
    rows = [("A", on(i), float(c)) for i, c in enumerate([10, 12, 12, 9, 11, 12, 13, 0, 10, 8, 8])]
    found = drawdowns(spark.createDataFrame(rows, "symbol string, date date, close double")).orderBy("peak_date").collect()
    assert [tuple(r) for r in found] == [
        ("A", on(2), 12.0, on(3), 9.0, on(5), pytest.approx(25)),
        ("A", on(6), 13.0, on(9), 8.0, None, pytest.approx((1 - 8 / 13) * 100)),
    ]


def test_beta_equals_a_least_squares_fit(spark):
    draw = np.random.default_rng(1)
    closes = {s: 100 * np.exp(np.cumsum(draw.normal(0, 0.02, 80))) for s in "ABCD"}
    closes["B"][30], sector = -1.0, {"A": " Energy", "B": "Energy ", "C": "Energy", "D": None}
    rows = [(s, on(i), float(c), sector[s]) for s, own in closes.items() for i, c in enumerate(own) if (s, i) != ("C", 50)]
    caps = [(s, datetime.date(2024, m, 1), float(ord(s) * m)) for s in "AB" for m in (1, 2, 3)] + [("C", datetime.date(2024, 1, 1), -5.0)]
    tables = spark.createDataFrame(rows, "symbol string, date date, close double, sector string"), spark.createDataFrame(caps, "symbol string, month date, market_cap double")
    x = defaultdict(dict)
    for s, group in itertools.groupby(rows, lambda r: r[0]):
        for (_, _, p, _), (_, d, c, _) in itertools.pairwise(group):
            if p > 0 and c > 0 and sector[s]:
                x[s][d] = c / p - 1
    weight = {(s, m.month + 1): w for s, m, w in caps if w > 0}
    index = {}
    for d in {d for own in x.values() for d in own}:
        known = [(x[s][d], weight[s, d.month]) for s in x if d in x[s] and (s, d.month) in weight]
        if known:
            index[d] = sum(a * w for a, w in known) / sum(w for _, w in known)
    expected = {}
    for s, own in x.items():
        dates = sorted(d for d in own if d in index)
        for i in range(19, len(dates)):
            last = dates[i - 19 : i + 1]
            expected[s, dates[i]] = (index[dates[i]], *np.polyfit([index[d] for d in last], [own[d] for d in last], 1))
    got = {(r["symbol"], r["date"]): tuple(r)[3:] for r in sector_beta(*tables, n=20).collect()}
    assert got.keys() == expected.keys() and len(got) > 100
    assert all(got[k] == pytest.approx(expected[k]) for k in got)


def cheapest(x, shortest):
    """Best cut by trying all of them."""
    n, options = len(x), []
    for k in range(n // shortest):
        for inner in itertools.combinations(range(shortest, n - shortest + 1), k):
            cuts = [0, *inner, n]
            if min(b - a for a, b in itertools.pairwise(cuts)) >= shortest:
                cost = sum((b - a) * math.log(max(np.var(x[a:b]), 1e-8)) + 3 * math.log(n) for a, b in itertools.pairwise(cuts))
                options.append((cost, cuts))
    least = min(options)[0]
    return min((len(c), c) for cost, c in options if cost <= least + 1e-9)[1]


@pytest.mark.parametrize("seed", range(6))
def test_regimes_equal_an_exhaustive_search(seed):
    draw = np.random.default_rng(seed)
    x = np.concatenate([draw.normal(0, s, draw.integers(4, 12)) for s in (0.01, 0.05, 0.002)]) if seed else np.zeros(17)
    assert stretches(x, 4) == cheapest(x, 4)


def test_regimes_of_the_landed_bars(spark, sf001):
    found, returns = defaultdict(list), defaultdict(list)
    for r in jobs.volatility_regimes(spark, sf001).orderBy("symbol", "regime").collect():
        found[r["symbol"]].append(r)
    for r in jobs.log_return(spark, sf001).filter("log_return is not null").orderBy("date").collect():
        returns[r["symbol"]].append((r["date"], r["log_return"]))
    assert found.keys() == {s for s, own in returns.items() if len(own) >= 20}
    for symbol, rows in found.items():
        at = 0
        for r in rows:
            own = returns[symbol][at : at + r["days"]]
            assert r["days"] >= 20 and (r["start_date"], r["end_date"]) == (own[0][0], own[-1][0])
            assert r["volatility"] == pytest.approx(np.std([v for _, v in own], ddof=1) * math.sqrt(252))
            at += r["days"]
        assert at == len(returns[symbol])


@pytest.mark.parametrize("block", [512, 3])
def test_neighbours_equal_all_pairs(spark, block):
    draw = np.random.default_rng(5)
    common = draw.normal(size=(3, 60))
    series = {f"S{i:02d}": common[i % 3] * 0.5 + draw.normal(size=60) for i in range(14)} | {"FLAT": np.full(60, 0.01), "NEW": draw.normal(size=60)}
    rows = [(s, on(d), float(v)) for s, own in series.items() for d, v in enumerate(own) if ((d * 7 + ord(s[-1]) * 3 + len(s)) % 9) and (s != "NEW" or d > 50)]
    held = defaultdict(dict)
    for s, d, v in rows:
        held[s][d] = v
    expected = {}
    for a in held:
        near = []
        for b in held:
            days = sorted(held[a].keys() & held[b].keys())
            x, y = ([held[s][d] for d in days] for s in (a, b))
            if a != b and len(days) >= 30 and "FLAT" not in (a, b):
                near.append((-np.corrcoef(x, y)[0, 1], b, len(days)))
        expected |= {(a, i): (b, pytest.approx(-r), n) for i, (r, b, n) in enumerate(sorted(near)[:4], 1)}
    table = spark.createDataFrame(rows, "symbol string, date date, log_return double")
    found = return_neighbours(table, neighbours=4, least_days=30, block=block).collect()
    assert {(r["symbol"], r["position"]): (r["neighbour"], r["correlation"], r["common_days"]) for r in found} == expected


def test_screener_medians_stay_within_their_rank_error(spark):
    draw = np.random.default_rng(7)
    values = draw.lognormal(size=(9000,)).round(2)
    rows = [(f"c{i % 50} ", 1 + i % 2, datetime.datetime(2026, 5 + i % 2, 1 + i % 9), f'{{"pe": {v}, "no": "-"}}') for i, v in enumerate(values)]
    rows += [(f"C{i}", 0, datetime.datetime(2026, 1, day), f'{{"sector": "{name}"}}') for i in range(40) for day, name in ((1, "Old"), (2, f"S{i % 2}"))]
    summaries = daily_summaries(spark.createDataFrame(rows, "symbol string, batch int, fetched_at timestamp, payload string")).cache()
    groups = defaultdict(list)
    for i, (_, _, at, _) in enumerate(rows[:9000]):
        sector = f"S{i % 50 % 2}" if i % 50 < 40 else None
        groups["day", at.date(), sector].append(values[i])
        groups["month", at.date().replace(day=1), sector].append(values[i])
    found = screener_history(summaries).collect()
    assert {(r["grain"], r["period_start"], r["sector"]) for r in found} == groups.keys()

    def close(r, own):
        own, n = np.sort(own), len(own)
        low, high = np.searchsorted(own, r["median_approx"], "left") + 1, np.searchsorted(own, r["median_approx"], "right")
        middle, error = math.ceil(n / 2), math.ceil(n / 100)
        return r["count_of_values"] == n and low <= high and low - error <= middle <= high + error

    for r in found:
        own = groups[r["grain"], r["period_start"], r["sector"]]
        assert close(r, own) and (r["min_value"], r["max_value"]) == (min(own), max(own))
    whole = screener_history(merged_summaries(summaries, "screener_metric").selectExpr("date'2026-01-01' as day", "'all' as sector", "*")).first()
    assert close(whole, values)
