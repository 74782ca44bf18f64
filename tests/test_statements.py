from pyspark.sql import functions as F

from ledgerlake.operators import fx as fxo
from ledgerlake.operators import metrics as mo
from ledgerlake.operators import reshape
from ledgerlake.operators import statements as so

ROWS = "symbol string, item string, header string, statement_type string, period_date date, value double, currency string, source string"
CONCEPTS = "concept string, taxonomy string, statement_type string, item string, sort_order_item int, additive boolean"


# Made-up statement rows and lookups for the tests.
def concept_map(spark):
    rows = [
        ("R", "us-gaap", "Income Statement", "Revenue", 10, True),
        ("C", "us-gaap", "Income Statement", "Cost of Revenue", 20, True),
        ("G", "us-gaap", "Income Statement", "Gross Profit", 29, True),
        ("O", "us-gaap", "Income Statement", "Operating Income", 80, True),
        ("I", "us-gaap", "Income Statement", "Interest Expense", 92, True),
        ("N", "us-gaap", "Income Statement", "Net Income", 120, True),
        ("E", "us-gaap", "Income Statement", "EPS Basic", 130, False),
        ("D", "us-gaap", "Cash Flow Statement", "Depreciation and Amortization", 20, True),
        ("A", "us-gaap", "Balance Sheet", "Total Assets", 110, True),
        ("Q", "us-gaap", "Balance Sheet", "Total Equity", 260, True),
        ("AR", "us-gaap", "Balance Sheet", "Accounts Receivable", 30, True),
        ("CA", "us-gaap", "Balance Sheet", "Total Current Assets", 60, True),
        ("CL", "us-gaap", "Balance Sheet", "Total Current Liabilities", 150, True),
        ("INV", "us-gaap", "Balance Sheet", "Net Inventory", 40, True),
        ("CASH", "us-gaap", "Balance Sheet", "Cash and Equivalents", 10, True),
        ("DEBT", "us-gaap", "Balance Sheet", "Total Borrowings", 175, True),
    ]
    return spark.createDataFrame(rows, CONCEPTS)


def merged(spark, rows):
    return spark.createDataFrame(rows, ROWS)


def d(s):
    import datetime

    return datetime.date.fromisoformat(s)


def test_semiannual_relabel_keeps_reported_fy(spark):
    rows = [
        ("H", "Revenue", "Q2_2023", "Income Statement", d("2023-06-30"), 10.0, "USD", "filing"),
        ("H", "Revenue", "Q4_2023", "Income Statement", d("2023-12-31"), 12.0, "USD", "filing"),
        ("H", "Revenue", "FY_2023", "Income Statement", d("2023-12-31"), 22.0, "USD", "filing"),
        ("Q", "Revenue", "Q1_2023", "Income Statement", d("2023-03-31"), 5.0, "USD", "filing"),
        ("Q", "Revenue", "Q2_2023", "Income Statement", d("2023-06-30"), 6.0, "USD", "filing"),
    ]
    got = {(r.symbol, r.header): r.value for r in so.semiannual_relabel(merged(spark, rows)).collect()}
    assert got == {("H", "H1_2023"): 10.0, ("H", "FY_2023"): 22.0, ("Q", "Q1_2023"): 5.0, ("Q", "Q2_2023"): 6.0}


def test_relabelling_and_mirroring_share_one_sort(spark):
    rows = [("S", "Total Assets", "FY_2023", "Balance Sheet", d("2023-12-31"), 900.0, "USD", "filing")]
    mirrored = so.balance_sheet_mirror(so.semiannual_relabel(merged(spark, rows).repartition(4, "symbol")))
    physical = mirrored._jdf.queryExecution().executedPlan().toString()
    assert physical.count("Sort [") == 1 and physical.count("Exchange hashpartitioning") == 1


def test_balance_sheet_mirror_and_derived_fy(spark):
    rows = [
        ("S", "Total Assets", "FY_2023", "Balance Sheet", d("2023-12-31"), 900.0, "USD", "filing"),
        ("S", "Revenue", "Q1_2023", "Income Statement", d("2023-03-31"), 100.0, "USD", "vendor"),
        ("S", "Revenue", "Q2_2023", "Income Statement", d("2023-06-30"), 150.0, "USD", "vendor"),
        ("S", "Revenue", "Q3_2023", "Income Statement", d("2023-09-30"), 170.0, "USD", "vendor"),
        ("S", "Revenue", "Q4_2023", "Income Statement", d("2023-12-31"), 180.0, "USD", "vendor"),
        ("S", "EPS Basic", "Q1_2023", "Income Statement", d("2023-03-31"), 1.0, "USD/SHARES", "vendor"),
        ("S", "EPS Basic", "Q2_2023", "Income Statement", d("2023-06-30"), 1.0, "USD/SHARES", "vendor"),
        ("S", "EPS Basic", "Q3_2023", "Income Statement", d("2023-09-30"), 1.0, "USD/SHARES", "vendor"),
        ("S", "EPS Basic", "Q4_2023", "Income Statement", d("2023-12-31"), 1.0, "USD/SHARES", "vendor"),
    ]
    completed = so.derive_fy(so.balance_sheet_mirror(so.semiannual_relabel(merged(spark, rows))), concept_map(spark))
    got = {(r.item, r.header): (r.value, r.derived_tag) for r in completed.collect()}
    assert got[("Total Assets", "Q4_2023")] == (900.0, "Derived-Q4-BS")
    assert got[("Revenue", "FY_2023")] == (600.0, "Derived-FY")
    assert ("EPS Basic", "FY_2023") not in got


def _metrics(spark, rows):
    kept, _ = so.drop_reported_metrics(merged(spark, rows).withColumn("derived_tag", F.lit(None).cast("string")), ["EBIT"])
    comps = mo.statement_components(kept)
    out = mo.derived_metrics(spark, comps, concept_map(spark)).filter(F.col("header") == "FY_2023")
    return {r.item: r.value for r in out.collect()}


def test_worked_metric_examples(spark):
    inc, bal, cf = "Income Statement", "Balance Sheet", "Cash Flow Statement"

    def row(item, st, v, h="FY_2023", date="2023-12-31"):
        return ("S", item, h, st, d(date), v, "USD", "filing")

    rows = [
        row("Revenue", inc, 1000.0),
        row("Cost of Revenue", inc, 600.0),
        row("Operating Income", inc, 200.0),
        row("Depreciation and Amortization", cf, 50.0),
        row("Net Income", inc, 120.0),
        row("Interest Expense", inc, 40.0),
        row("Total Assets", bal, 2200.0),
        row("Total Assets", bal, 1800.0, "FY_2022", "2022-12-31"),
        row("Total Equity", bal, 900.0),
        row("Total Equity", bal, 700.0, "FY_2022", "2022-12-31"),
        row("Accounts Receivable", bal, 150.0),
        row("Accounts Receivable", bal, 100.0, "FY_2022", "2022-12-31"),
        row("Total Current Assets", bal, 500.0),
        row("Net Inventory", bal, 100.0),
        row("Cash and Equivalents", bal, 80.0),
        row("Total Current Liabilities", bal, 250.0),
        row("Total Borrowings", bal, 660.0),
        row("EBIT", inc, 1.0),
    ]
    got = _metrics(spark, rows)
    assert got == {
        "Gross Profit": 400.0,
        "Gross Margin": 0.4,
        "Operating Margin": 0.2,
        "EBIT": 200.0,
        "EBITDA": 250.0,
        "Return on Assets": 0.06,
        "Return on Equity": 0.15,
        "Asset Turnover": 0.5,
        "Receivables Turnover": 8.0,
        "Interest Coverage": 5.0,
        "Current Ratio": 2.0,
        "Quick Ratio": 1.6,
        "Cash Ratio": 0.32,
        "Debt to Equity": 0.7333,
        "Debt to Assets": 0.3,
    }


def test_missing_cost_gives_no_gross_profit(spark):
    rows = [("S", "Revenue", "FY_2023", "Income Statement", d("2023-12-31"), 1000.0, "USD", "filing")]
    got = _metrics(spark, rows)
    assert "Gross Profit" not in got and "Gross Margin" not in got


def test_fx_conversion_rules(spark):
    rows = spark.createDataFrame(
        [
            ("S", "Revenue", "FY_2023", d("2023-05-31"), 1234567.0, "EUR", None),
            ("S", "EPS Basic", "FY_2023", d("2023-05-31"), 2.35, "USD/SHARES", None),
            ("S", "Shares Basic", "FY_2023", d("2023-05-31"), 1000.0, "SHARES", None),
            ("S", "Current Ratio", "FY_2023", d("2023-05-31"), 1.5, "EUR", "Derived-Ratio"),
            ("S", "Net Income", "FY_2023", d("2023-07-31"), 100.0, "EUR", None),
        ],
        "symbol string, item string, header string, period_date date, value double, currency string, derived_tag string",
    )
    rates = spark.createDataFrame([("2023-05", "EUR", 0.008)], "year_month string, currency_code string, rate_to_usd double")
    got = {r.item: (r.usd_value, r.forex_rate_vs_usd, r.fx_rate_missing) for r in fxo.fx_convert(rows, rates).collect()}
    assert got["Revenue"] == (9880.0, 0.008, False)
    assert got["EPS Basic"] == (2.35, 1.0, False)
    assert got["Shares Basic"][0] == 1000.0
    assert got["Current Ratio"][0] == 1.5
    assert got["Net Income"] == (100.0, 1.0, True)


def test_fx_monthly_average_means_before_inverting(spark):
    obs = spark.createDataFrame(
        [("X", "2023-01-02", "100", "2026-01-01"), ("X", "2023-01-03", ".", "2026-01-01"), ("X", "2023-01-04", "150", "2026-01-01")],
        "series_id string, obs_date string, value string, landed_at string",
    ).withColumn("landed_at", F.col("landed_at").cast("timestamp"))
    series = spark.createDataFrame([("X", "JPY", "d", True)], "series_id string, currency_code string, frequency string, invert boolean")
    got = fxo.fx_monthly_average(fxo.fx_observations_decode(series, obs)).collect()
    assert [(r.year_month, r.rate_to_usd) for r in got] == [("2023-01", 0.008)]


def test_fx_quarter_expand(spark):
    obs = spark.createDataFrame(
        [("Q", "2023-04-01", "2.0", "2026-01-01"), ("Q", "2023-05-15", "9.0", "2026-01-01")],
        "series_id string, obs_date string, value string, landed_at string",
    ).withColumn("landed_at", F.col("landed_at").cast("timestamp"))
    series = spark.createDataFrame([("Q", "ILS", "q", True)], "series_id string, currency_code string, frequency string, invert boolean")
    got = sorted((r.year_month, r.rate_to_usd) for r in fxo.fx_quarter_expand(fxo.fx_observations_decode(series, obs)).collect())
    assert got == [("2023-04", 0.5), ("2023-05", 0.5), ("2023-06", 0.5)]


def test_component_options(spark):
    rows = merged(
        spark,
        [
            ("S", "Revenue", "FY_2023", "Income Statement", d("2023-12-31"), 1000.0, "USD", "filing"),
            ("S", "Product Sales", "FY_2023", "Income Statement", d("2023-12-31"), 600.0, "USD", "filing"),
            ("S", "Total Assets", "FY_2023", "Balance Sheet", d("2023-12-31"), 10.0, "USD", "filing"),
        ],
    )
    plain = mo.statement_components(rows).collect()[0]
    assert plain.revenue == 1000.0 and plain.cogs is None and plain.equity is None
    summed = mo.statement_components(rows, sum_all_synonyms=True).collect()[0]
    assert summed.revenue == 1600.0
    zeros = mo.statement_components(rows, missing_as_zero=True).collect()[0]
    assert zeros.cogs == 0.0 and zeros.equity == 0.0 and zeros.d_and_a is None


def test_tasks_of_the_wide_view_grow_with_the_companies(spark, monkeypatch):
    monkeypatch.setattr(reshape, "COMPANIES_PER_TASK", 2)
    # Made-up companies with one figure each.
    companies = spark.range(80).select(F.concat(F.lit("S"), "id").alias("symbol"), *[F.lit("x").alias(c) for c in ("company_name", "sector", "industry")])
    figures = {"statement_type": "Balance Sheet", "item": "Total Assets", "header": "FY_2023", "period_date": None, "value": 1.0}
    orders = {c: 1 for c in ("statement_sort_order", "sort_order_item", "sort_order_metric")}
    rows = companies.select("symbol", *[F.lit(v).alias(c) for c, v in (figures | orders).items()]).withColumn("period_date", F.lit("2023-12-31").cast("date"))
    wide = reshape.statement_wide(rows, companies).groupBy(F.spark_partition_id().alias("task")).agg(F.count("FY_2023").alias("n")).collect()
    assert sum(r["n"] for r in wide) == 80 and len(wide) > 16
