"""Each job with reference SQL must equal DuckDB's answer over the same tables."""

import datetime
import decimal
import glob
import math
import os

import duckdb
import pytest

from ledgerlake import jobs
from ledgerlake.sql import ORACLE_SQL


def _norm(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else v
    if isinstance(v, decimal.Decimal):
        return _norm(float(v))
    if isinstance(v, datetime.datetime):
        if v.tzinfo:
            v = v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, datetime.date):
        return v.isoformat()
    return v


def _key(row):
    return tuple((x is None, f"{x:.6g}" if isinstance(x, float) else str(x)) for x in row)


@pytest.fixture(scope="module")
def duck(sf001):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for f in glob.glob(os.path.join(sf001, "*.parquet")):
        con.execute(f"CREATE VIEW {os.path.basename(f)[:-8]} AS SELECT * FROM read_parquet('{f}')")
    return con


@pytest.mark.parametrize("name", sorted(ORACLE_SQL))
def test_job_matches_reference_sql(spark, sf001, duck, name):
    df = getattr(jobs, name)(spark, sf001)
    got = sorted((tuple(_norm(x) for x in r) for r in df.collect()), key=_key)
    res = duck.execute(ORACLE_SQL[name])
    assert [c[0] for c in res.description] == df.columns
    want = sorted((tuple(_norm(x) for x in r) for r in res.fetchall()), key=_key)
    assert len(got) == len(want)
    mismatched = [(a, b) for a, b in zip(got, want) if a != b]
    close = all(
        all(x == y or (isinstance(x, float) and isinstance(y, float) and math.isclose(x, y, rel_tol=1e-9, abs_tol=1e-9)) for x, y in zip(a, b))
        for a, b in mismatched
    )
    assert close, mismatched[:3]
