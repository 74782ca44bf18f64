"""Watches over streams: any split into batches gives the result of one direct computation."""

import datetime
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from ledgerlake import jobs
from ledgerlake.sinks.periods import PeriodTable
from ledgerlake.sinks.store import TableStore
from ledgerlake.sources.tables import table_path
from ledgerlake.streaming import watches

DAY = 86_400_000


def gaps(pairs):
    """Gaps by walking through the calendar of each symbol."""
    calendar, out = sorted({d for _, d in pairs}), []
    for symbol in {s for s, _ in pairs}:
        run = None
        days = {d for s, d in pairs if s == symbol}
        for d in [d for d in calendar if d > min(days)] + [None]:
            if d is not None and d not in days:
                run = [run[0] if run else d, d, run[2] + 1 if run else 1]
            elif run:
                out.append((symbol, *run, d))
                run = None
    return sorted(out, key=str)


def delays(rows):
    filings = defaultdict(set)
    for r in rows:
        filings[r["cik_code"], r["accn"]].add(tuple(r))
    out = []
    for key, found in filings.items():
        landed = [r[rows[0].__fields__.index("landed_at")] for r in found]
        late = sum(t - min(landed) > datetime.timedelta(hours=168) for t in landed)
        out.append((*key, min(landed), max(landed), len(landed) - late, late))
    return sorted(out, key=str)


def run(spark, watch, tmp_path, rows, batches):
    """Lands the rows in some batches, each followed by a run of the watch."""
    store = TableStore(spark, str(tmp_path / "store"))
    for i in range(batches):
        rows.filter(F.col("batch") == i).drop("batch").coalesce(1).write.mode("append").parquet(str(tmp_path / "landing"))
        found = watch(spark, str(tmp_path / "landing"), "seen", store=store, checkpoint=str(tmp_path / "progress"))
        got = found.collect()
    assert sorted(map(tuple, found.collect()), key=str) == sorted(map(tuple, got), key=str)
    return sorted(map(tuple, got), key=str)


def test_skipped_days_in_any_arrival_order(spark, tmp_path):
    draw = random.Random(9)
    pairs = {(f"S{s}", d) for s in range(6) for d in range(s, 40 - 5 * (s % 2)) if draw.random() < 0.8 and d % 7 < 5}
    rows = [(draw.choice([s, s.lower() + " "]), d * DAY + 18_000_000, draw.randrange(3)) for s, d in pairs for _ in range(draw.randint(1, 2))]
    table = spark.createDataFrame(rows, "symbol string, t long, batch int")
    first = datetime.date(1970, 1, 1)
    assert run(spark, watches.watch_skipped_days, tmp_path, table, 3) == gaps({(s, first + datetime.timedelta(d)) for s, d in pairs})


def test_landing_delays_in_any_arrival_order(spark, tmp_path):
    draw = random.Random(10)
    start = datetime.datetime(2026, 1, 20)
    rows = [
        (draw.choice(["1", "2"]), draw.choice(["a", None]), draw.choice([0.0, -0.0, None, 1.5]), start + datetime.timedelta(hours=draw.choice([0, 1, 168, 169, 400])), draw.randrange(3))
        for _ in range(120)
    ] + [("3", "x", 1.0, start, 0), ("3", "x", 1.0, start + datetime.timedelta(hours=168, microseconds=1), 1), ("3", "x", 1.0, start, 2)]
    table = spark.createDataFrame(rows, "cik_code string, accn string, val double, landed_at timestamp, batch int")
    assert run(spark, watches.watch_landings, tmp_path, table, 3) == delays(table.drop("batch").collect())


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_watches_of_the_landed_tables(spark, data_root, folder):
    tables = f"{data_root}/{folder}"
    bars = watches.seen_bars(spark.read.parquet(table_path(tables, "price_bars"))).distinct().collect()
    assert sorted(map(tuple, jobs.skipped_days_stream(spark, tables).collect()), key=str) == gaps({tuple(b) for b in bars})
    facts = spark.read.parquet(table_path(tables, "filing_facts")).collect()
    found = jobs.landing_delay_stream(spark, tables).collect()
    assert sorted(map(tuple, found), key=str) == delays(facts) and sum(r["facts_late"] for r in found)


def test_many_small_batches_list_few_folders(spark, tmp_path):
    table = PeriodTable(spark, str(tmp_path / "t"), F.col("k") % 2, compact_every=3)
    for i in range(9):
        table.upsert(spark.createDataFrame([(i,)], "k int"), lambda df: df.distinct())
        assert len(table.versions()) <= 3
    assert sorted(r["k"] for r in table.read().collect()) == list(range(9))
