"""Landed tables as folders and as replaced files; metrics with unreadable values."""

import shutil

import pytest

from ledgerlake import jobs
from ledgerlake.sinks.store import TableStore, warehouse_root


@pytest.mark.parametrize("form", ["folder", "replaced"])
def test_stream_equals_batch(spark, sf001, tmp_path, form):
    bars = spark.read.parquet(f"{sf001}/price_bars.parquet")
    target = tmp_path / "price_bars.parquet"
    if form == "folder":
        bars.repartition(3).write.parquet(str(target))
    else:
        bars.limit(500).coalesce(1).write.parquet(str(tmp_path / "first"))
        shutil.copy(next((tmp_path / "first").glob("part-*")), target)
        assert jobs.price_bars_stream_upsert(spark, str(tmp_path)).count() > 0
        shutil.copy(f"{sf001}/price_bars.parquet", target)
        spark.catalog.refreshByPath(str(target))
    keys = ["symbol", "date"]
    streamed = jobs.price_bars_stream_upsert(spark, str(tmp_path)).select(*keys)
    batch = jobs.price_bars_decode(spark, sf001).select(*keys).distinct()
    assert streamed.count() >= batch.count() > 0
    assert batch.exceptAll(streamed).count() == 0


def test_melt_keeps_metrics_with_unreadable_values(spark, sf001):
    pairs = [job(spark, sf001).select("symbol", "metric_value").count() for job in (jobs.screener_build, jobs.screener_melt)]
    assert pairs[0] == pairs[1] > 0


def test_summaries_are_rebuilt_as_stored_tables(spark, sf001):
    store = TableStore(spark, warehouse_root(spark, sf001))
    for name in ("monthly_price_summary", "screener_summary"):
        first = getattr(jobs, name)(spark, sf001)
        before = len(store.versions(name))
        again = getattr(jobs, name)(spark, sf001)
        assert len(store.versions(name)) == before + 1
        assert first.count() == again.count() == store.read(name).count() > 0


def test_ratio_build_keeps_every_attached_ratio(spark, sf001):
    built = jobs.ratios_build(spark, sf001)
    attached = jobs.attach_company_metadata(spark, sf001)
    rows = sorted(map(repr, attached.collect()))
    assert rows and sorted(map(repr, built.select(attached.columns).collect())) == rows
    assert built.groupBy("symbol", "sort_key").count().filter("count > 1").isEmpty()
