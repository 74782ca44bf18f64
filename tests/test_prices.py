import datetime

from pyspark.sql import functions as F

from ledgerlake.operators import prices as po

BARS = "symbol string, t bigint, o double, h double, l double, c double, v double, landed_at timestamp"


# Made-up price bars for the tests.
def ts(s):
    return datetime.datetime.fromisoformat(s)


def day_ms(s):
    # New York midnight in UTC, as the price feed stamps its bars.
    return int(datetime.datetime.fromisoformat(s + "T05:00:00+00:00").timestamp() * 1000)


def test_change_and_volatility_example(spark):
    rows = [
        ("AAA", day_ms("2024-01-02"), 1.0, 1.0, 1.0, 100.0, 10.0, ts("2026-01-01 00:00:00")),
        ("AAA", day_ms("2024-01-03"), 1.0, 1.0, 1.0, 110.0, 10.0, ts("2026-01-01 00:00:00")),
        ("AAA", day_ms("2024-01-04"), 1.0, 1.0, 1.0, 99.0, 10.0, ts("2026-01-01 00:00:00")),
    ]
    bars = po.latest_bars(spark.createDataFrame(rows, BARS))
    out = po.with_volatility(po.with_returns(bars), n=2).orderBy("date").collect()
    assert [r.change for r in out] == [None, 10.0, -10.0]
    assert [r.volatility_past_year for r in out] == [None, None, 2.2525]


def test_latest_landing_wins_and_nan_is_null(spark):
    rows = [
        (" aaa", day_ms("2024-01-02"), 1.0, 1.0, 1.0, 100.0, float("nan"), ts("2026-01-01 00:00:00")),
        ("AAA", day_ms("2024-01-02"), 1.0, 1.0, 1.0, 101.0, 5.0, ts("2026-02-01 00:00:00")),
        ("AAA", day_ms("2024-01-03"), 1.0, 1.0, 1.0, 102.0, float("nan"), ts("2026-01-01 00:00:00")),
        ("AAA", day_ms("2024-01-03"), 1.0, 1.0, 1.0, 102.0, float("nan"), ts("2026-01-01 00:00:00")),
    ]
    out = po.latest_bars(spark.createDataFrame(rows, BARS)).orderBy("date").collect()
    assert [(r.symbol, str(r.date), r.close, r.volume) for r in out] == [
        ("AAA", "2024-01-02", 101.0, 5.0),
        ("AAA", "2024-01-03", 102.0, None),
    ]


def test_dollar_volume_rounds_half_even_to_tens(spark):
    df = spark.createDataFrame([(2.5, 10.0), (3.5, 10.0), (1.0, None)], "c double, v double")
    assert [r[0] for r in df.select(po.dollar_volume(F.col("c"), F.col("v"))).collect()] == [20.0, 40.0, None]


def test_check_keys_flags_repeats_and_nulls(spark):
    rows = [
        ("AAA", day_ms("2024-01-02"), 1.0, 1.0, 1.0, 1.0, 1.0, ts("2026-01-01 00:00:00")),
        ("AAA", day_ms("2024-01-02"), 1.0, 1.0, 1.0, 1.0, 1.0, ts("2026-01-01 00:00:00")),
        (None, day_ms("2024-01-02"), 1.0, 1.0, 1.0, 1.0, 1.0, ts("2026-01-01 00:00:00")),
        ("BBB", day_ms("2024-01-02"), 1.0, 1.0, 1.0, 1.0, 1.0, ts("2026-01-01 00:00:00")),
    ]
    decoded = po.price_bars_decode(spark.createDataFrame(rows, BARS), "2024-12-31")
    got = sorted((r.symbol or "", r.row_count, r.reason) for r in po.check_keys(decoded).collect())
    assert got == [("", 1, "null key"), ("AAA", 2, "repeated key")]


def test_moving_average_signal(spark):
    rows = [("AAA", day_ms("2024-01-01") + i * 86_400_000, 1.0, 1.0, 1.0, float(i), 1.0, ts("2026-01-01 00:00:00")) for i in range(1, 201)]
    out = po.moving_average_signal(po.latest_bars(spark.createDataFrame(rows, BARS))).orderBy("date").collect()
    assert out[48].ma50 is None and out[49].ma50 == 25.5
    assert out[198].ma200 is None and out[199].ma200 == 100.5 and out[199].signal == "Above"
