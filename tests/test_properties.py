"""Properties: quarters add up to the year, and results do not depend on row order,
partitioning, or which other companies are present."""

import os
import random

import pytest
from pyspark.sql import functions as F

from ledgerlake import jobs
from ledgerlake.operators import filings as fo
from test_filings import FACT_SCHEMA, concepts, fact


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_derived_quarters_sum_to_the_year(spark, seed):
    rng = random.Random(seed)
    rows = []
    for cik in range(5):
        q = [round(rng.uniform(-50, 500), 2) for _ in range(4)]
        ytd = [sum(q[: i + 1]) for i in range(4)]
        c = f"{cik:010d}"
        rows += [
            fact("Rev", "2023-01-01", "2023-03-31", ytd[0], 2023, "Q1", "10-Q", "2023-05-01", cik=c),
            fact("Rev", "2023-01-01", "2023-06-30", ytd[1], 2023, "Q2", "10-Q", "2023-08-01", cik=c),
            fact("Rev", "2023-01-01", "2023-09-30", ytd[2], 2023, "Q3", "10-Q", "2023-11-01", cik=c),
            fact("Rev", "2023-01-01", "2023-12-31", ytd[3], 2023, "FY", "10-K", "2024-02-01", cik=c),
        ]
    rng.shuffle(rows)
    facts = spark.createDataFrame(rows, FACT_SCHEMA)
    out = fo.derive_q4(fo.ytd_to_quarters(fo.first_filed_per_period(fo.best_filing(fo.concept_resolve(facts, concepts(spark))))))
    by = {}
    for r in out.collect():
        by.setdefault(r.cik_code, {})[r.fp] = r.value
    for values in by.values():
        assert values["Q1"] + values["Q2"] + values["Q3"] + values["Q4"] == pytest.approx(values["FY"], abs=1e-6)


def _rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_independent_of_row_order_and_partitioning(spark, data_root):
    folder = os.path.join(data_root, "odd")
    facts = spark.read.parquet(os.path.join(folder, "filing_facts.parquet"))
    cmap = spark.read.parquet(os.path.join(folder, "concept_map.parquet"))
    shuffled = facts.orderBy(F.rand(7)).repartition(13)
    a = fo.best_filing(fo.concept_resolve(facts, cmap))
    b = fo.best_filing(fo.concept_resolve(shuffled, cmap))
    assert _rows(a) == _rows(b)
    c = fo.quarterly_revenue_yoy(facts.coalesce(1), cmap)
    d = fo.quarterly_revenue_yoy(shuffled, cmap)
    assert _rows(c) == _rows(d)


def test_independent_of_other_companies(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    facts = spark.read.parquet(os.path.join(folder, "filing_facts.parquet"))
    cmap = spark.read.parquet(os.path.join(folder, "concept_map.parquet"))
    full = fo.quarterly_revenue_yoy(facts, cmap)
    one = full.select("cik_code").distinct().orderBy("cik_code").first()[0]
    alone = fo.quarterly_revenue_yoy(facts.filter(F.col("cik_code") == one), cmap)
    assert _rows(full.filter(F.col("cik_code") == one)) == _rows(alone)
    bars = jobs.rolling_volatility(spark, folder)
    sym = bars.select("symbol").distinct().orderBy("symbol").first()[0]
    from ledgerlake.operators import prices as po

    raw = spark.read.parquet(os.path.join(folder, "price_bars.parquet"))
    solo = po.with_volatility(po.with_returns(po.latest_bars(raw.filter(F.upper(F.trim("symbol")) == sym)))).select(
        "symbol", "date", "volatility_past_year"
    )
    assert _rows(bars.filter(F.col("symbol") == sym)) == _rows(solo)
