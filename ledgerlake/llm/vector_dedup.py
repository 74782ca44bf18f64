"""Near-duplicate vectors by cross-polytope hashing.

A vector is turned by random signs and fast Hadamard transforms, three times over. The axis that it then
lies closest to names its bucket; several such axes together make buckets fine enough for large tables.
Each vector also goes to the buckets it narrowly missed. Members of a bucket are compared exactly. Pairs
are counted where they are found and never leave the task: per vector a bucket returns one row with the
number of its links and one link that keeps the group together.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil, log

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StructField, StructType

from ledgerlake.llm.components import connected
from ledgerlake.llm.rows import packed, unpacked
from ledgerlake.llm.simhash import spanning
from ledgerlake.session import cut_lineage

COSINE = 0.93
#: Buckets per hash table that a vector goes to.
PROBES = 3
#: Members that chance alone may put into a bucket.
FILL = 64
#: Members of a bucket that one task compares with each other or with as many others.
BLOCK_ROWS = 4096
#: Share of the pairs at the limit itself that the tables have to bring together; closer pairs meet more often.
MEET = 0.98
SEED = 11


def turned(vectors: np.ndarray, *turn: int) -> np.ndarray:
    """The vectors after three rounds of random signs and a Hadamard transform; their width is a power of two."""
    n, width = vectors.shape
    for signs in np.random.default_rng((SEED, *turn)).choice((-1.0, 1.0), (3, width)):
        vectors, half = vectors * signs, 1
        while half < width:
            pairs = vectors.reshape(n, -1, 2, half)
            vectors = np.stack((pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]), 2).reshape(n, width)
            half *= 2
    return vectors / width**1.5


def bucket_codes(vectors: np.ndarray, table: int, axes: int) -> np.ndarray:
    """For each vector the codes of its nearest bucket and of the ``PROBES`` - 1 that it missed by least."""
    n, rows = len(vectors), np.arange(len(vectors))[:, None]
    near, loss = np.zeros((axes, 3, n), np.int64), np.zeros((axes, 3, n))
    for axis in range(axes):
        spun = turned(vectors, table, axis)
        best = np.argpartition(-np.abs(spun), 2, axis=1)[:, :3]
        best = best[rows, np.argsort(-np.abs(spun[rows, best]), axis=1)]
        found = spun[rows, best]
        near[axis], loss[axis] = (2 * best + (found < 0)).T + 1, (np.abs(found[:, :1]) - np.abs(found)).T
    salts = np.random.default_rng((SEED, table)).integers(1 << 62, size=axes) * 2 + 1
    first = (near[:, 0] * salts[:, None]).sum(0) + table
    others = first + ((near[:, 1:] - near[:, :1]) * salts[:, None, None]).reshape(-1, n)
    order = np.argsort(loss[:, 1:].reshape(-1, n), axis=0)[: PROBES - 1]
    return np.vstack((first[None], np.take_along_axis(others, order, 0))).T


def tables_needed(width: int, axes: int, cosine: float = COSINE) -> int:
    """How many hash tables bring together ``MEET`` of 1,000 random pairs that are just ``cosine`` alike."""
    draw = np.random.default_rng(SEED)
    a, b = draw.normal(size=(2, 1000, width))
    a /= np.linalg.norm(a, axis=1, keepdims=True)
    b -= (a * b).sum(1, keepdims=True) * a
    b = cosine * a + (1 - cosine**2) ** 0.5 * b / np.linalg.norm(b, axis=1, keepdims=True)
    met, table = np.zeros(1000, bool), 0
    while met.mean() < MEET:
        met |= (bucket_codes(a, table, axes)[:, :, None] == bucket_codes(b, table, axes)[:, None]).any((1, 2))
        table += 1
    return table


def _prepared(frame: pd.DataFrame, width: int) -> np.ndarray:
    """Unit vectors in double precision; shorter ones go on with zeros."""
    out = np.zeros((len(frame), width))
    for row, vector in zip(out, frame["embedding"]):
        row[: len(vector)] = vector
    return out / np.linalg.norm(out, axis=1, keepdims=True)


def _hashed(width: int, axes: int, tables: int):
    def apply(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            if len(frame):
                unit = _prepared(frame, width)
                codes = np.hstack([bucket_codes(unit, t, axes) for t in range(tables)])
                yield frame.assign(codes=list(codes))

    return apply


def _whole(frames: Iterator[pd.DataFrame], keys: list[str]) -> Iterator[pd.DataFrame]:
    """The groups of two and more rows out of frames that are sorted by ``keys``."""
    held, last = [], None
    for frame in frames:
        values = frame[keys].to_numpy()
        cuts = np.flatnonzero((values[1:] != values[:-1]).any(1)) + 1
        for start, end in zip(np.r_[0, cuts], np.r_[cuts, len(frame)]):
            if start < end and last != (last := tuple(values[start])):
                if sum(map(len, held)) > 1:
                    yield pd.concat(held, ignore_index=True)
                held = []
            held.append(frame.iloc[start:end])
    if sum(map(len, held)) > 1:
        yield pd.concat(held, ignore_index=True)


def bucket_links(group: pd.DataFrame, width: int, cosine: float) -> pd.DataFrame:
    """Links of one bucket: how many vectors each member is linked to, and a link to the least member it reaches.

    Two vectors that share several buckets are linked in the one with the smallest code only.
    """
    unit, codes, copies = _prepared(group, width), np.stack(group["codes"]), group["copies"].to_numpy()
    code, one, two = group["code"].iat[0], group["one"].iat[0], group["two"].iat[0]
    mine, others = (np.flatnonzero(group["own"] == side) for side in (one, two))
    earlier = np.where(codes < code, codes, code)
    n, pairs = np.zeros(len(group), np.int64), []
    for start in range(0, len(mine), 128):
        rows = mine[start : start + 128]
        a, b = np.nonzero(unit[rows] @ unit[others].T >= cosine)
        a, b = rows[a], others[b]
        if one == two:
            a, b = a[a < b], b[a < b]
        met = np.zeros(len(a), bool)
        for i in range(codes.shape[1]):
            mark = earlier[a, i]
            met |= (mark < code) & (codes[b] == mark[:, None]).any(1)
        a, b = a[~met], b[~met]
        n += np.bincount(a, copies[b], len(n)).astype(np.int64) + np.bincount(b, copies[a], len(n)).astype(np.int64)
        root = spanning(len(n), iter([(np.minimum(a, b), np.maximum(a, b))]))
        moved = np.flatnonzero(root != np.arange(len(n)))
        pairs.append((root[moved], moved))
    root = spanning(len(n), iter(pairs))
    linked, node = np.flatnonzero(n), group["node"].to_numpy()
    return pd.DataFrame({"a": node[linked], "b": node[root[linked]], "n": n[linked]})


def near_vectors(vectors: DataFrame, cosine: float = COSINE, fill: int = FILL, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Adds ``n_links``, ``component_id`` and ``kept`` to each vector (``vec_id``, ``embedding``, ``label``).

    Vectors with the same label link at a cosine of ``cosine`` or more. ``n_links`` counts the other vectors
    that a vector is linked to, ``component_id`` is the smallest ``vec_id`` that links lead to, and ``kept``
    marks the vectors that bear it. No pair below the limit is linked; a few at the limit may be missed.

    Equal vectors are compared once and counted as often as they come. A shorter vector goes on with
    zeros. Vectors that are NULL, empty, all zero or hold NULL, NaN or infinity link with nothing, like those
    without a label. A NULL ``vec_id`` names a component only where there is no other.
    """
    value = F.col("embedding")
    usable = F.col("label").isNotNull() & F.forall(value, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = F.coalesce(usable & F.exists(value, lambda x: x != 0), F.lit(False))
    keys = {"same": F.when(usable, F.xxhash64("label", "embedding")), "too": F.when(usable, F.xxhash64(F.lit(SEED), "label", "embedding"))}
    classes = vectors.filter(usable).select("vec_id", F.xxhash64("label").alias("label"), "embedding", *[k.alias(c) for c, k in keys.items()])
    classes = classes.groupBy("same", "too").agg(
        F.count("*").alias("copies"), F.min("vec_id").alias("least"), *[F.any_value(c).alias(c) for c in ("label", "embedding")]
    )
    classes = cut_lineage(classes.withColumn("node", F.monotonically_increasing_id()), "vector-classes")
    sizes = classes.groupBy("label").agg(F.count("*").alias("n"), F.max(F.size("embedding")).alias("width"))
    most, longest = sizes.agg(F.max("n"), F.max("width")).first()
    width = 1 << max(2, ((longest or 1) - 1).bit_length())
    axes = max(1, ceil(log(max(most or 1, fill) / fill) / log(2 * width)))

    hashed = classes.select("node", "copies", "label", "embedding")
    hashed = hashed.mapInPandas(_hashed(width, axes, tables_needed(width, axes, cosine)), StructType([*hashed.schema, StructField("codes", ArrayType(LongType()))]))
    hashed = cut_lineage(hashed, "vector-codes")
    bucket = F.explode(F.array_distinct("codes")).alias("code")
    crowded = hashed.select("label", bucket).groupBy("label", "code").count().filter(F.col("count") > 1)
    crowded = crowded.withColumn("blocks", F.ceil(F.col("count") / block_rows)).drop("count")
    own = F.pmod(F.xxhash64("node"), F.col("blocks"))
    met = hashed.select("*", bucket).join(crowded, ["label", "code"]).withColumn("own", own)
    met = met.select("*", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("blocks") - 1)).alias("other"))
    group = ["label", "code", "one", "two"]
    met = met.withColumns({"one": F.least("own", "other"), "two": F.greatest("own", "other")}).drop("other", "blocks")

    def links(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for found in _whole(frames, group):
            yield bucket_links(found, width, cosine)

    found = met.repartition(*group).sortWithinPartitions(*group).mapInPandas(links, "a bigint, b bigint, n bigint")
    found = cut_lineage(found, "vector-links")
    counts = found.groupBy(F.col("a").alias("node")).agg(F.sum("n").alias("n"))
    rooted = classes.select("node", "same", "too", "copies", "least").join(counts, "node", "left").join(connected(found), "node", "left")
    rooted = cut_lineage(rooted.withColumn("root", F.coalesce("root", "node")), "vector-roots")
    components = rooted.groupBy("root").agg(F.min("least").alias("component"))
    rooted = rooted.join(components, "root").select(
        *[F.col(c).alias(f"class_{c}") for c in keys], (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n"), "component"
    )
    rows = packed(vectors, **keys, id=F.col("vec_id"))
    rows = rows.join(rooted, (F.col("same") == F.col("class_same")) & (F.col("too") == F.col("class_too")), "left")
    component = F.coalesce("component", "id")
    return unpacked(
        rows, vectors.columns, n_links=F.coalesce("n", F.lit(0).cast("bigint")), component_id=component, kept=F.col("id").eqNullSafe(component)
    )
