"""Keyed de-duplication and unions of per-company tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def dedupe_by_key(df: DataFrame, keys: list[str], order: list[Column], keep: str = "first") -> DataFrame:
    """One row per key: the first (or last) row under ``order``, whatever the input row order.

    A min/max over a struct of the ordering columns followed by the row, so partial aggregation
    collapses repeats before the shuffle. Ties on ``order`` fall back to the row's own values.
    """
    if keep not in ("first", "last"):
        raise ValueError("keep must be 'first' or 'last'")
    values = [c for c in df.columns if c not in keys]
    packed = F.struct(*[o.alias(f"_o{i}") for i, o in enumerate(order)], *[F.col(c) for c in values])
    pick = F.min(packed) if keep == "first" else F.max(packed)
    out = df.groupBy(*keys).agg(pick.alias("_m"))
    return out.select(*keys, *[F.col(f"_m.{c}").alias(c) for c in values]).select(*df.columns)


def union_entities(frames: list[DataFrame]) -> DataFrame:
    """One table from per-company (or per-load) tables, matching columns by name."""
    if not frames:
        raise ValueError("no tables to union")
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)
