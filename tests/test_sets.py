import datetime

from pyspark.sql import functions as F

from ledgerlake.operators.sets import dedupe_by_key, union_entities

# Made-up landed rows for the tests.
ROWS = [
    ("A", datetime.datetime(2026, 1, 1), 1.0),
    ("A", datetime.datetime(2026, 3, 1), 3.0),
    ("A", datetime.datetime(2026, 2, 1), 2.0),
    ("B", datetime.datetime(2026, 1, 1), 9.0),
    ("B", datetime.datetime(2026, 1, 1), 9.0),
]


def test_keep_first_and_last(spark):
    df = spark.createDataFrame(ROWS, "k string, landed_at timestamp, v double")
    first = {r.k: r.v for r in dedupe_by_key(df, ["k"], [F.col("landed_at")], "first").collect()}
    last = {r.k: r.v for r in dedupe_by_key(df.repartition(3), ["k"], [F.col("landed_at")], "last").collect()}
    assert first == {"A": 1.0, "B": 9.0} and last == {"A": 3.0, "B": 9.0}
    assert dedupe_by_key(df, ["k"], [F.col("landed_at")]).columns == df.columns


def test_union_entities_matches_by_name(spark):
    a = spark.createDataFrame([("A", 1.0)], "symbol string, value double")
    b = spark.createDataFrame([(2.0, "B", "x")], "value double, symbol string, note string")
    got = sorted((r.symbol, r.value, r.note) for r in union_entities([a, b]).collect())
    assert got == [("A", 1.0, None), ("B", 2.0, "x")]
