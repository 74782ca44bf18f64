"""Validity intervals, label matching and accounting identities against direct computations."""

import datetime
import itertools
import math
import os
import random
import re
from collections import Counter, defaultdict

import duckdb
import pytest

from ledgerlake import jobs
from ledgerlake.operators.history import FACT, facts_as_known, known_on
from ledgerlake.operators.identities import IDENTITIES, identity_fill
from ledgerlake.operators.matching import suggest_items

FACTS = "cik_code string, taxonomy string, concept string, unit string, start_date string, end_date string, val double, accn string, form string, filed string"


def day(text):
    return datetime.date.fromisoformat(text)


def test_facts_as_known_on_any_day_equal_a_replay_of_the_filings(spark):
    draw = random.Random(6)
    rows = [
        (f"c{draw.randint(1, 2)}", "t", draw.choice("xy"), draw.choice(["usd", "USD"]), draw.choice([None, "2020-01-01"]), "2020-12-31",
         draw.choice([1.0, 2.0, 3.0, float("nan")]), f"a{draw.randint(1, 5)}", draw.choice(["10-K", "10-k/A", "8-K", "10-Q"]),
         f"2021-{draw.randint(1, 13):02d}-{draw.randint(1, 28):02d}")
        for _ in range(200)
    ]
    history = facts_as_known(spark.createDataFrame(rows, FACTS))
    days = [(c, datetime.date(2021, 1, 1) + datetime.timedelta(d)) for c in ("c1", "c2", "c3") for d in range(0, 420, 7)]
    got = {}
    for r in known_on(history, spark.createDataFrame(days, "cik_code string, day date")).collect():
        key = (r["day"], *[r[c] for c in FACT])
        assert key not in got
        got[key] = r["val"]
    expected = {}
    for cik, on in days:
        known = {}
        for c, tax, concept, unit, start, end, val, accn, form, filed in rows:
            if c == cik and filed < "2021-13" and day(filed) <= on and form != "8-K" and not math.isnan(val):
                fact = (on, c, tax, concept, unit.upper(), start, end)
                known[fact] = max(known.get(fact, ("",)), (filed, form.upper().endswith("/A"), accn, val))
        expected |= {k: v[3] for k, v in known.items()}
    assert got == expected and len(got) > 300


def key_of(label, concept=False):
    if concept:
        label = re.sub("(?<=[a-z0-9])(?=[A-Z])", " ", label)
    label = re.sub(r"\(.*?\)", "", label.lower()).replace("&", "and")
    return re.sub(r"\s+", " ", re.sub(r"[^\w\s]", "", re.sub("[/-]", " ", label))).strip()


def cut(key):
    key = f" {key} "
    return {key[i : i + 3] for i in range(len(key) - 2)}


def closest(key, known):
    """Best item by comparing with every known (key, item)."""
    keys = {k for k, _ in known}
    held = Counter(p for k in keys for p in cut(k))
    weigh = lambda found: sum(1 + math.log((len(keys) + 1) / (held[p] + 1)) for p in found)
    alike = [(weigh(cut(key) & cut(k)) / weigh(cut(key) | cut(k)) if cut(key) & cut(k) else 0.0, i) for k, i in known]
    best = max(s for s, _ in alike)
    return (min(i for s, i in alike if s >= best - 1e-9) if best >= 0.5 else None), best


def test_misspelt_labels_find_their_item(spark):
    known = [("total assets", "Total Assets"), ("total equity", "Total Equity"), ("stockholders equity", "Total Equity"), ("revenue", "Revenue"), ("", "Empty")]
    unknown = [("vendor", k, k, 1) for k in ("totl assets", "revenues", "goodwill", "", "x", "stockholder equity", "zzz")]
    tables = spark.createDataFrame(unknown, "source string, label string, key string, occurrences long"), spark.createDataFrame(known, "key string, item string")
    got = {r["label"]: (r["item"], r["similarity"]) for r in suggest_items(*tables).collect()}
    for label, (item, similarity) in got.items():
        assert (item, pytest.approx(similarity)) == closest(label, known), label
    assert got["totl assets"][0] == "Total Assets" and got["goodwill"][0] is None


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_unknown_labels_of_the_landed_tables(spark, data_root, folder):
    tables = os.path.join(data_root, folder)
    con = duckdb.connect()
    read = lambda name, columns: con.execute(f"SELECT {columns} FROM read_parquet('{tables}/{name}.parquet')").fetchall()
    concepts, aliases = read("concept_map", "taxonomy, concept, item"), read("item_aliases", "alias, item")
    known = {(key_of(a), i) for a, i in aliases} | {(key_of(i), i) for *_, i in (*aliases, *concepts)} | {(key_of(c, True), i) for _, c, i in concepts}
    mapped = {c[:2] for c in concepts}
    counts = Counter(("filing", c) for t, c in read("filing_facts", "taxonomy, concept") if (t, c) not in mapped)
    counts += Counter(("vendor", r["title"]) for r in jobs.item_resolve(spark, tables).filter("statement_type = 'Unknown'").collect())
    got = jobs.unknown_item_match(spark, tables).collect()
    assert {(r["source"], r["label"]): r["occurrences"] for r in got} == counts
    for r in got:
        item, similarity = closest(key_of(r["label"], r["source"] == "filing"), known)
        assert r["item"] == item and r["similarity"] == pytest.approx(similarity)


def settled(values):
    """Identities applied one at a time until nothing changes."""
    values, out = dict(values), {}
    while gaps := [(n, i) for n, i in enumerate(IDENTITIES, 1) if sum(x not in values for x in i) == 1]:
        n, (total, a, b) = gaps[0]
        item = next(x for x in (total, a, b) if x not in values)
        values[item] = values[a] + values[b] if item == total else values[total] - values[b if item == a else a]
        out[n] = ("filled", item, values[item])
    for n, (total, a, b) in enumerate(IDENTITIES, 1):
        if n not in out and {total, a, b} <= set(values):
            right = values[a] + values[b]
            if abs(values[total] - right) > 0.01 * max(abs(values[total]), abs(right)):
                out[n] = ("conflict", total, right)
    return out


def compare_fills(rows, found):
    groups = defaultdict(dict)
    for r in rows:
        if r["value"] is not None and math.isfinite(r["value"]):
            groups[r["symbol"], r["header"], r["currency"]][r["item"]] = r["value"]
    expected = {(*k, n): v for k, values in groups.items() for n, v in settled(values).items()}
    got = {(r["symbol"], r["header"], r["currency"], r["identity"]): (r["status"], r["item"], r["value"]) for r in found}
    assert got == expected
    return Counter(v[0] for v in got.values())


def test_identities_on_every_set_of_present_items(spark):
    items = sorted({i for identity in IDENTITIES for i in identity})
    rows = [
        (f"s{n}", "FY_2020", None if n % 2 else "USD", item, float(7 * k + n % 5))
        for n, present in enumerate(itertools.product((0, 1), repeat=len(items))) for k, item in enumerate(items) if present[k]
    ]
    table = spark.createDataFrame([*rows, ("s0", "H", "USD", "Revenue", float("nan"))], "symbol string, header string, currency string, item string, value double")
    statuses = compare_fills(table.collect(), identity_fill(table).collect())
    assert min(statuses["filled"], statuses["conflict"]) > 100


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_identities_of_the_landed_tables(spark, data_root, folder):
    tables = os.path.join(data_root, folder)
    rows = jobs._plan(spark, tables).kept_and_dropped()[0].select("symbol", "header", "currency", "item", "value").collect()
    assert compare_fills(rows, jobs.identity_fill(spark, tables).collect())["filled"]


def test_labels_are_compared_by_many_tasks(spark):
    # Made-up labels.
    unknown = spark.createDataFrame([("vendor", f"Net {i}", f"net {i}", 1) for i in range(40)], "source string, label string, key string, occurrences long")
    known = spark.createDataFrame([("net income", "Net Income"), ("revenue", "Revenue")], "key string, item string")
    suggested = suggest_items(unknown.coalesce(1), known)
    assert suggested.count() == 40
    tasks = 4 * spark.sparkContext.defaultParallelism
    assert re.search(rf"hashpartitioning\(key#\d+, {tasks}\), REPARTITION_BY_NUM", suggested._jdf.queryExecution().executedPlan().toString())
