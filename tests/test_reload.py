"""Loading some companies into the shared tables gives the tables of a full build."""

import glob

import pytest

from ledgerlake.plans import builds
from ledgerlake.sinks.commits import KeyViolation
from ledgerlake.sinks.periods import PeriodTable, by_company
from ledgerlake.sinks.store import TableStore
from ledgerlake.sources.tables import Tables

CUTOFF, LATER = "2026-06-24 00:00:00", "2026-10-20 00:00:00"


def rows_of(df):
    return sorted(map(str, df.select(*sorted(df.columns)).collect()))


def test_replacing_a_company_leaves_other_parts_alone(spark, tmp_path):
    table = PeriodTable(spark, str(tmp_path / "t"), by_company(8))
    schema = "symbol string, v int"
    table.rewrite(spark.createDataFrame([(f"S{i}", i) for i in range(40)] + [(" s3 ", 33)], schema), ["symbol"])
    table.replace_companies(spark.createDataFrame([("S3", 100), ("S3", 101)], schema), spark.createDataFrame([("s3",)], "symbol string"))
    assert len(glob.glob(str(sorted(tmp_path.glob("t/v=*"))[-1] / "_period=*"))) == 1
    got = sorted(map(tuple, table.read().collect()))
    assert got == sorted([(f"S{i}", i) for i in range(40) if i != 3] + [("S3", 100), ("S3", 101)])
    everyone = spark.createDataFrame([(f"S{i}",) for i in range(39)], "symbol string")
    table.replace_companies(spark.createDataFrame([], schema), everyone)
    assert [tuple(r) for r in table.read().collect()] == [("S39", 39)]


def test_repeated_keys_are_never_seen(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    schema = "symbol string, date int"
    store.publish(spark.createDataFrame([("A", 1)], schema), "t", ["symbol", "date"])
    for bad in ([("A", 1), ("A", 1)], [("B", None)]):
        with pytest.raises(KeyViolation):
            store.publish(spark.createDataFrame(bad, schema), "t", ["symbol", "date"])
    assert [tuple(r) for r in store.read("t").collect()] == [("A", 1)] and len(store.versions("t")) == 1


def test_reload_equals_full_builds(spark, sf001, tmp_path):
    now, then = Tables(spark, sf001), Tables(spark, sf001, before=CUTOFF)
    shared, full = TableStore(spark, str(tmp_path / "shared")), TableStore(spark, str(tmp_path / "full"))
    for store, t in ((shared, then), (full, now)):
        builds.statements_build(spark, t, store)
        builds.ratios_build(spark, t, store)
    assert rows_of(shared.read("statements")) != rows_of(full.read("statements"))
    report = builds.reload_companies(spark, now, shared, CUTOFF).collect()
    assert {r["ratios_reloaded"] for r in report} == {True, False}
    views = ["statement_wide", "statement_changes", "statement_yoy_changes", "statement_load_report", "ratio_wide", "ratio_changes", "ratio_yoy_changes"]
    for table in ("statements", "ratios", *views):
        assert rows_of(shared.read(table)) == rows_of(full.read(table)), table
    again = builds.reload_companies(spark, now, shared, LATER).collect()
    assert {r["statements_reloaded"] for r in again} == {True, False}
    assert rows_of(shared.read("statements")) == rows_of(full.read("statements"))
    counts = {r["symbol"].upper(): r["count"] for r in full.read("statements").groupBy("symbol").count().collect()}
    assert all(r["statement_rows"] == counts.get(r["symbol"].strip().upper(), 0) for r in report)
