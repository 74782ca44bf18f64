import datetime
import os

from pyspark.sql import functions as F

from ledgerlake.session import checkpoint_root
from ledgerlake.streaming import upserts as su

BARS = "symbol string, t bigint, o double, h double, l double, c double, v double, landed_at timestamp"


def test_stream_upsert_matches_batch_result_across_batches(spark, tmp_path):
    landing = str(tmp_path / "landing")
    day = 1_704_171_600_000
    first = [("AAA", day, 1.0, 1.0, 1.0, 10.0, 1.0, datetime.datetime(2026, 1, 1))]
    second = [
        ("AAA", day, 1.0, 1.0, 1.0, 11.0, 1.0, datetime.datetime(2026, 2, 1)),
        ("aaa", day + 86_400_000, 1.0, 1.0, 1.0, 12.0, float("nan"), datetime.datetime(2026, 1, 1)),
    ]
    stale = [("AAA", day, 1.0, 1.0, 1.0, 9.0, 1.0, datetime.datetime(2025, 12, 1))]
    spark.createDataFrame(first, BARS).coalesce(1).write.mode("append").parquet(landing)
    spark.createDataFrame(second, BARS).coalesce(1).write.mode("append").parquet(landing)
    table = "bars_stream_test"
    checkpoint = checkpoint_root(spark) + "/stream_test"

    def run():
        return su.run_stream_upsert(
            spark, landing, table, su.normalize_bars, su.choose_bars, checkpoint=checkpoint, max_files_per_trigger=1
        )

    out = run().orderBy("date").collect()
    assert [(r.symbol, r.close, r.volume) for r in out] == [("AAA", 11.0, 1.0), ("AAA", 12.0, None)]
    # A later, older landing arrives after a restart: progress resumes and the newer bar stays.
    spark.createDataFrame(stale, BARS).coalesce(1).write.mode("append").parquet(landing)
    out = run().orderBy("date").collect()
    assert [(r.close) for r in out] == [11.0, 12.0]
    assert os.path.isdir(checkpoint.replace("file:", ""))


def test_upsert_rewrites_only_touched_periods(spark, tmp_path):
    import glob

    from ledgerlake.sinks.periods import PeriodTable

    table = PeriodTable(spark, str(tmp_path / "t"), F.substring("k", 2, 1))

    def latest(df):
        return df.groupBy("k").agg(F.max("v").alias("v"))

    table.upsert(spark.createDataFrame([(f"k{i}", i) for i in range(40)], "k string, v int"), latest)
    table.upsert(spark.createDataFrame([("k3", 100), ("k3", 50)], "k string, v int"), latest)
    versions = sorted(glob.glob(str(tmp_path / "t" / "v=*")))
    assert len(versions) == 2
    assert len(glob.glob(versions[1] + "/_period=*")) == 1
    got = {r.k: r.v for r in table.read().collect()}
    assert len(got) == 40 and got["k3"] == 100 and got["k7"] == 7


def test_compaction_keeps_rows(spark, tmp_path):
    from ledgerlake.sinks.periods import PeriodTable

    table = PeriodTable(spark, str(tmp_path / "c"), F.ascii("k"))

    def latest(df):
        return df.groupBy("k").agg(F.max("v").alias("v"))

    table.upsert(spark.createDataFrame([("a", 1), ("b", 2)], "k string, v int"), latest)
    table.upsert(spark.createDataFrame([("a", 5)], "k string, v int"), latest)
    before = sorted(map(tuple, table.read().collect()))
    table.compact()
    newest = sorted(set(p.rsplit("/", 1)[0] for p in table.current_files().values()))
    assert len(newest) == 1
    assert sorted(map(tuple, table.read().collect())) == before == [("a", 5), ("b", 2)]


def test_one_day_of_bars_writes_one_month(spark, tmp_path):
    import glob

    from ledgerlake.sinks.store import TableStore

    landing, store = str(tmp_path / "bars"), TableStore(spark, str(tmp_path / "store"))
    day = 1_704_171_600_000

    def land(first_day, days):
        rows = [(f"S{i}", day + d * 86_400_000, 1.0, 1.0, 1.0, 1.0, 1.0, datetime.datetime(2026, 1, 1)) for i in range(20) for d in range(first_day, first_day + days)]
        spark.createDataFrame(rows, BARS).coalesce(1).write.mode("append").parquet(landing)
        return su.run_stream_upsert(spark, landing, "bars", su.normalize_bars, su.choose_bars, store=store, checkpoint=str(tmp_path / "progress"))

    assert land(0, 90).count() == 1800
    assert land(90, 1).count() == 1820
    newest = sorted(glob.glob(str(tmp_path / "store/bars/v=*")))[-1]
    assert len(glob.glob(newest + "/_period=*")) == 1 and len(glob.glob(newest + "/_period=*/*.parquet")) == 1
