from pyspark.sql import functions as F

from ledgerlake.functions.numeric import decimal_text_to_double, pct_change, round_half_even, round_half_up
from ledgerlake.functions.periods import PIVOT_PERIOD_RANK, STATEMENT_PERIOD_RANK, header_period, header_year, header_year_text, period_rank
from ledgerlake.functions.text import clean_name_py, label_key, normalize_cik
from ledgerlake.sources.filings import parse_iso_date


def one(spark, expr, schema="x double", rows=None):
    df = spark.createDataFrame(rows, schema)
    return [r[0] for r in df.select(expr).collect()]


def test_rounding_modes(spark):
    assert one(spark, round_half_even(F.col("x"), -1), rows=[(25.0,), (35.0,), (1234567 * 0.008,)]) == [20.0, 40.0, 9880.0]
    assert one(spark, round_half_up(F.col("x"), 3), rows=[(2.6457513,), (-0.0005,)]) == [2.646, -0.001]


def test_pct_change_signed_denominator_and_zero(spark):
    df = spark.createDataFrame([(25.0, -50.0), (0.0, 25.0), (10.0, 0.0)], "v double, p double")
    got = [r[0] for r in df.select(pct_change(F.col("v"), F.col("p"))).collect()]
    assert got == [150.0, -100.0, None]


def test_decimal_text(spark):
    rows = [("1.5",), (" 2e3 ",), ("NaN",), ("-",), ("",), (".",), (None,), ("Infinity",), ("0",)]
    assert one(spark, decimal_text_to_double(F.col("x")), "x string", rows) == [1.5, 2000.0, None, None, None, None, None, None, 0.0]


def test_label_key(spark):
    rows = [("Selling, General & Admin (SG&A)",), ("EPS (Basic)",), ("Research  &  Development",), ("Net-Income/Loss",), (None,)]
    got = one(spark, label_key(F.col("x")), "x string", rows)
    assert got == ["selling general and admin", "eps", "research and development", "net income loss", ""]


def test_normalize_cik(spark):
    # Made-up filer numbers in the shapes the screener gives them.
    rows = [("12345.0",), ("nan",), (" 0002000040 ",), ("2000077.0",), ("123456789012",), ("",), (None,)]
    got = one(spark, normalize_cik(F.col("x")), "x string", rows)
    assert got == ["0000012345", None, "0002000040", "0002000077", None, None, None]


def test_period_ranks(spark):
    rows = [("Q1_2023",), ("H1_2023",), ("FY_2023",), ("Z9_2023",), ("bad",), ("Q2_20x3",)]
    df = spark.createDataFrame(rows, "h string")
    got = df.select(
        header_year(F.col("h")), period_rank(F.col("h"), STATEMENT_PERIOD_RANK), period_rank(F.col("h"), PIVOT_PERIOD_RANK)
    ).collect()
    assert [tuple(r) for r in got] == [(2023, 1, 1), (2023, 2, 3), (2023, 7, 7), (2023, 99, 99), (0, 0, 0), (0, 0, 0)]


def test_clean_name():
    assert "r_" + clean_name_py("ABC.B--Ratios") == "r_abc_b_ratios"
    assert clean_name_py("__Market Cap (USD)__") == "market_cap_usd"


def test_parts_of_headers(spark):
    rows = [("Q1_2023",), ("FY_2023_A",), ("Q1",), ("",), ("_2023",), (None,)]
    assert one(spark, header_period(F.col("x")), "x string", rows) == ["Q1", "FY", "Q1", "", "", None]
    assert one(spark, header_year_text(F.col("x")), "x string", rows) == ["2023", "2023_A", None, None, "2023", None]


def test_only_whole_iso_dates_are_dates(spark):
    wrong = ["2023-1-05", "2023-01-5 ", "2023-01-5T", " 2023-1-05", "2023-02-30", "12023-01-05", "2023-01-05T", "2023/01/05", "", None]
    got = one(spark, parse_iso_date(F.col("x")).cast("string"), "x string", [("2023-01-05",), *[(x,) for x in wrong]])
    assert got == ["2023-01-05", *[None] * len(wrong)]
