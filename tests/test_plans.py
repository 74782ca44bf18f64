"""Physical-plan checks: no Python UDFs, no cartesian products, no window over an unpartitioned
table (a single-partition exchange), and filters reach the scan."""

import re

import pytest
from pyspark.sql import functions as F

from ledgerlake import jobs
from ledgerlake.functions.periods import period_rank
from ledgerlake.operators.metrics import derived_metrics
from ledgerlake.plans.statements import StatementInputs, StatementPlan, validated_inputs
from ledgerlake.sinks.store import TableStore
from ledgerlake.sources.tables import Tables

CHECKED = [
    "quarterly_revenue_yoy",
    "best_filing",
    "statement_pages_decode",
    "ratio_pages_decode",
    "rolling_volatility",
    "screener_summary",
    "fx_rates_build",
    "restatement_audit",
    "statement_yoy_change",
    "statement_sequential_change",
    "ratio_sequential_change",
    "moving_average_signal",
    "monthly_price_summary",
    "screener_build",
    "sector_benchmark",
    "source_merge",
]


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture
def published(monkeypatch):
    """Plans of the tables that a job publishes, which its result only reads back."""
    plans, publish = [], TableStore.publish

    def noted(self, df, *args, **options):
        plans.append(plan_text(df))
        return publish(self, df, *args, **options)

    monkeypatch.setattr(TableStore, "publish", noted)
    return plans


@pytest.mark.parametrize("name", CHECKED)
def test_no_python_udf_or_cartesian(spark, sf001, published, name):
    text = "\n".join([plan_text(getattr(jobs, name)(spark, sf001)), *published])
    assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text
    assert "CartesianProduct" not in text and "BroadcastNestedLoopJoin" not in text
    assert "SinglePartition" not in text


def test_filing_filters_and_pruning_reach_the_scan(spark, sf001):
    df = jobs.quarterly_revenue_yoy(spark, sf001)
    text = df._jdf.queryExecution().executedPlan().toString()
    scan = [line for line in text.split("\n") if "filing_facts.parquet" in line][0]
    pushed = scan.split("PushedFilters: [")[1].split("]")[0]
    assert {"IsNotNull(fy)", "IsNotNull(fp)", "IsNotNull(start_date)"} <= set(pushed.split(", "))
    assert "landed_at" not in scan.split("ReadSchema:")[1] and "accn" not in scan.split("ReadSchema:")[1]


def test_price_filters_reach_the_scan(spark, sf001, published):
    text = plan_text(jobs.price_bars_decode(spark, sf001, years=1))
    assert "GreaterThanOrEqual(t," in text and "LessThan(t," in text
    jobs.upsert_by_key(spark, sf001)
    assert "LessThan(landed_at," in published[0]


def largest_method(df):
    """Bytes of the largest method that Spark generates for a query."""
    spark = df.sparkSession
    adaptive = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        text = spark._jvm.PythonSQLUtils.explainString(df.select("*")._jdf.queryExecution(), "codegen")
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)
    return max(int(size) for size in re.findall(r"maxMethodCodeSize:(\d+)", text))


def test_code_of_metrics_and_checked_facts_can_be_compiled(spark, sf001):
    """The JVM interprets methods of more than 8000 bytes, which takes many times as long."""
    t = Tables(spark, sf001)
    plan = StatementPlan(spark, StatementInputs.from_tables(t))
    assert largest_method(derived_metrics(spark, plan.components(), t.concept_map)) < 8000
    inputs, quarantined = validated_inputs(plan.i)
    assert largest_method(quarantined) < 8000
    for checked in (inputs.filing_facts, quarantined):
        assert all("checked-facts" in file for file in checked.inputFiles())


def test_period_rank_extracts_the_period_once(spark):
    rows = spark.createDataFrame([(h,) for h in ("Q1_2023", "FY_2023", "XX_2023", "Q1", "", "Q1_20234", None)], "h string")
    ranked = rows.select(period_rank(F.col("h"), {"Q1": 1, "FY": 7}).alias("r"))
    assert [r.r for r in ranked.collect()] == [1, 7, 99, 0, 0, 0, 0]
    assert ranked._jdf.queryExecution().analyzed().toString().count("regexp_extract") == 1
