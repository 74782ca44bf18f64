from datetime import date

from pyspark.sql import functions as F

from ledgerlake.operators import filings as fo

FACT_SCHEMA = (
    "cik_code string, taxonomy string, concept string, unit string, start_date string, end_date string, val double, "
    "accn string, fy int, fp string, form string, filed string, landed_at timestamp"
)
CONCEPTS = "concept string, taxonomy string, statement_type string, item string, sort_order_item int, additive boolean"


def concepts(spark):
    return spark.createDataFrame(
        [
            ("Rev", "us-gaap", "Income Statement", "Revenue", 10, True),
            ("Assets", "us-gaap", "Balance Sheet", "Total Assets", 110, True),
            ("Eps", "us-gaap", "Income Statement", "EPS Basic", 130, False),
        ],
        CONCEPTS,
    )


# Made-up filing facts for the tests (invented filer numbers, values and dates).
def fact(concept, start, end, val, fy, fp, form, filed, accn="a1", cik="0000000001", unit="USD"):
    return (cik, "us-gaap", concept, unit, start, end, val, accn, fy, fp, form, filed, None)


def test_best_filing_prefers_amendment_then_earliest(spark):
    rows = [
        fact("Assets", None, "2023-12-31", 500.0, 2023, "FY", "10-K", "2024-02-10", "a1"),
        fact("Assets", None, "2023-12-31", 499.0, 2023, "FY", "8-K", "2024-03-10", "a2"),
        fact("Assets", None, "2023-12-31", 510.0, 2023, "FY", "10-K/A", "2024-05-10", "a3"),
        fact("Assets", None, "2023-12-31", 512.0, 2023, "FY", "10-K/A", "2024-08-10", "a4"),
        fact("Assets", None, "2023-12-31", 512.0, 2023, "FY", "10-K/A", "2024-08-10", "a4"),
    ]
    facts = spark.createDataFrame(rows, FACT_SCHEMA)
    best = fo.best_filing(fo.concept_resolve(facts, concepts(spark))).collect()
    assert [(r.val, r.form) for r in best] == [(510.0, "10-K/A")]


def test_choosing_a_fact_carries_each_column_once(spark):
    facts = spark.createDataFrame([fact("Assets", None, "2023-12-31", 500.0, 2023, "FY", "10-K", "2024-02-10")], FACT_SCHEMA)
    best = fo.best_filing(fo.concept_resolve(facts, concepts(spark)))
    spark.conf.set("spark.sql.debug.maxToStringFields", 100)
    try:
        for chosen in (best, fo.first_filed_per_period(best)):
            packed = chosen._jdf.queryExecution().analyzed().toString().split("min(struct(")[1].split(" AS _m")[0]
            assert [packed.count(f" {c}#") for c in ("accn", "concept", "unit", "val", "item")] == [1, 1, 1, 1, 0]
    finally:
        spark.conf.unset("spark.sql.debug.maxToStringFields")


def _quarters(spark, rows):
    facts = spark.createDataFrame(rows, FACT_SCHEMA)
    first = fo.first_filed_per_period(fo.best_filing(fo.concept_resolve(facts, concepts(spark))))
    out = fo.derive_q4(fo.ytd_to_quarters(first))
    return {(r.header, r.derived_tag): r.value for r in out.collect()}


def test_year_to_date_becomes_quarters_and_q4_is_derived(spark):
    rows = [
        fact("Rev", "2023-01-01", "2023-03-31", 100.0, 2023, "Q1", "10-Q", "2023-05-01"),
        fact("Rev", "2023-01-01", "2023-06-30", 250.0, 2023, "Q2", "10-Q", "2023-08-01"),
        fact("Rev", "2023-01-01", "2023-09-30", 420.0, 2023, "Q3", "10-Q", "2023-11-01"),
        fact("Rev", "2023-01-01", "2023-12-31", 600.0, 2023, "FY", "10-K", "2024-02-01"),
    ]
    got = _quarters(spark, rows)
    assert got == {
        ("Q1_2023", None): 100.0,
        ("Q2_2023", None): 150.0,
        ("Q3_2023", None): 170.0,
        ("FY_2023", None): 600.0,
        ("Q4_2023", "Derived-Q4"): 180.0,
    }


def test_without_q1_only_q3_is_decumulated(spark):
    rows = [
        fact("Rev", "2023-01-01", "2023-06-30", 250.0, 2023, "Q2", "10-Q", "2023-08-01"),
        fact("Rev", "2023-01-01", "2023-09-30", 420.0, 2023, "Q3", "10-Q", "2023-11-01"),
        fact("Rev", "2023-01-01", "2023-12-31", 600.0, 2023, "FY", "10-K", "2024-02-01"),
    ]
    got = _quarters(spark, rows)
    assert got == {("Q2_2023", None): 250.0, ("Q3_2023", None): 170.0, ("FY_2023", None): 600.0}


def test_discrete_q2_then_cumulative_q3_subtracts_both(spark):
    rows = [
        fact("Rev", "2023-01-01", "2023-03-31", 100.0, 2023, "Q1", "10-Q", "2023-05-01"),
        fact("Rev", "2023-04-01", "2023-06-30", 150.0, 2023, "Q2", "10-Q", "2023-08-01"),
        fact("Rev", "2023-01-01", "2023-09-30", 420.0, 2023, "Q3", "10-Q", "2023-11-01"),
    ]
    got = _quarters(spark, rows)
    assert got[("Q2_2023", None)] == 150.0 and got[("Q3_2023", None)] == 170.0


def test_non_additive_items_are_not_decumulated(spark):
    rows = [
        fact("Eps", "2023-01-01", "2023-03-31", 1.0, 2023, "Q1", "10-Q", "2023-05-01", unit="USD/shares"),
        fact("Eps", "2023-01-01", "2023-06-30", 2.5, 2023, "Q2", "10-Q", "2023-08-01", unit="USD/shares"),
    ]
    got = _quarters(spark, rows)
    assert got[("Q2_2023", None)] == 2.5


def test_quarterly_revenue_yoy_uses_previous_available_year(spark):
    rows = []
    for fy, scale in [(2020, 1.0), (2022, 2.0)]:
        rows += [
            fact("Rev", f"{fy}-01-01", f"{fy}-03-31", 100.0 * scale, fy, "Q1", "10-Q", f"{fy}-05-01"),
            fact("Rev", f"{fy}-01-01", f"{fy}-06-30", 250.0 * scale, fy, "Q2", "10-Q", f"{fy}-08-01"),
            fact("Rev", f"{fy}-04-01", f"{fy}-06-30", 150.0 * scale, fy, "Q2", "10-Q", f"{fy}-08-01"),
            fact("Rev", f"{fy}-01-01", f"{fy}-09-30", 420.0 * scale, fy, "Q3", "10-Q", f"{fy}-11-01"),
            fact("Rev", f"{fy}-01-01", f"{fy}-12-31", 600.0 * scale, fy, "FY", "10-K", f"{fy + 1}-02-01"),
        ]
    facts = spark.createDataFrame(rows, FACT_SCHEMA)
    out = {(r.fiscal_year, r.fiscal_quarter): (r.value, r.yoy_percent_change) for r in fo.quarterly_revenue_yoy(facts, concepts(spark)).collect()}
    assert out[(2020, "Q4")] == (180.0, None)
    assert out[(2022, "Q3")] == (340.0, 100.0)
    assert out[(2022, "Q4")] == (360.0, 100.0)


def test_restatement_audit_reports_changed_values(spark):
    rows = [
        fact("Assets", None, "2023-12-31", 500.0, 2023, "FY", "10-K", "2024-02-10", "a1"),
        fact("Assets", None, "2023-12-31", 510.0, 2023, "FY", "10-K/A", "2024-05-10", "a3"),
        fact("Assets", None, "2022-12-31", 400.0, 2023, "FY", "10-K", "2024-02-10", "a1"),
        fact("Assets", None, "2022-12-31", 400.0, 2023, "FY", "10-K/A", "2024-05-10", "a3"),
    ]
    got = fo.restatement_audit(spark.createDataFrame(rows, FACT_SCHEMA)).collect()
    assert [(r.end_date, r.original_value, r.amended_value, r.change_pct) for r in got] == [("2023-12-31", 500.0, 510.0, 2.0)]


def test_validation_reasons(spark):
    from ledgerlake.sources.filings import validate_facts

    rows = [
        fact("Assets", None, "2023-12-31", 1.0, 2023, "FY", "8-K", "2024-02-10"),
        fact("Assets", "2024-01-01", "2023-12-31", 1.0, 2023, "FY", "10-K", "2024-02-10"),
        fact("Assets", None, "2023-12-31", 1.0, None, "FY", "10-K", "2024-02-10"),
        fact("Custom", None, "2023-12-31", 1.0, 2023, "FY", "10-K", "2024-02-10"),
        fact("Assets", None, "2023-12-31", float("nan"), 2023, "FY", "10-K", "2024-02-10"),
        fact("Assets", None, "2023-12-31", 1.0, 2023, "FY", "10-q", "2024-02-10"),
    ]
    got = [r.reason for r in validate_facts(spark.createDataFrame(rows, FACT_SCHEMA), concepts(spark)).orderBy(F.monotonically_increasing_id()).collect()]
    assert sorted(got, key=str) == sorted(["bad form", "bad date", "no period", "unmapped", "bad value", None], key=str)
