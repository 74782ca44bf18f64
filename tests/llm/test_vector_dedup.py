"""Near-duplicate vectors against comparing all pairs, on vectors made up for the test."""

import numpy as np
import pytest

from ledgerlake.llm.vector_dedup import COSINE, near_vectors, turned

SCHEMA = "vec_id long, embedding array<float>, label int, n string, node int"


def expected(rows, cosine=COSINE):
    """Links, components and all pairs by brute force."""
    width = max(len(v or ()) for _, v, *_ in rows)
    x, able = np.zeros((len(rows), width)), np.zeros(len(rows), bool)
    for i, (_, v, label, *_) in enumerate(rows):
        if v and label is not None and None not in v and np.isfinite(v).all() and any(v):
            x[i, : len(v)], able[i] = np.array(v, np.float32), True
    x /= np.maximum(np.linalg.norm(x, axis=1, keepdims=True), 1e-30)
    labels = np.array([-1 if r[2] is None else r[2] for r in rows])
    links = (x @ x.T >= cosine) & (labels[:, None] == labels) & able & able[:, None] & ~np.eye(len(rows), dtype=bool)
    ids = np.array([r[0] for r in rows])
    while True:
        least = np.minimum(ids, np.where(links, ids, np.iinfo(np.int64).max).min(1))
        if (least == ids).all():
            return links, least
        ids = least


def made_up(seed, groups, alone, width=24):
    draw = np.random.default_rng(seed)
    rows = [draw.normal(size=width) for _ in range(alone)]
    for size, noise in groups:
        centre = draw.normal(size=width)
        rows += [centre + noise * draw.normal(size=width) for _ in range(size)]
    labels = draw.integers(0, 2, len(rows))
    return [(i + 1, v.astype(np.float32).tolist(), int(k), "own", 5) for i, (v, k) in enumerate(zip(rows, labels))]


@pytest.mark.parametrize(("fill", "block_rows"), [(64, 4096), (1, 16)])
def test_equals_all_pairs(spark, fill, block_rows):
    rows = made_up(1, [(60, 0.1), (40, 0.2), *[(3, 0.15)] * 40], 300)
    rows += [(1000 + i, rows[400][1], rows[400][2], "own", 5) for i in range(5)]
    inf, nan = float("inf"), float("nan")
    odd = [None, [], [0.0] * 24, [nan] * 24, [inf, 1.0], [None, 1.0], [1.0], [2.0, 0.1]]
    rows += [(2000 + i, v, 1, "own", 5) for i, v in enumerate(odd)] + [(3000 + i, rows[0][1], None, "own", 5) for i in range(2)]
    links, least = expected(rows)
    found = near_vectors(spark.createDataFrame(rows, SCHEMA).repartition(5), fill=fill, block_rows=block_rows)
    got = {r["vec_id"]: r for r in found.collect()}
    counts = np.array([got[r[0]]["n_links"] for r in rows])
    assert (counts <= links.sum(1)).all() and counts.sum() >= 0.98 * links.sum()
    same = np.array([got[r[0]]["component_id"] for r in rows]) == least
    assert same.mean() > 0.99
    assert all(r["kept"] == (i == r["component_id"]) for i, r in got.items()) and set(found.columns) >= {"n", "node", "label"}


def test_turns_keep_angles():
    x = np.random.default_rng(3).normal(size=(5, 16))
    assert np.allclose(turned(x, 1, 2) @ turned(x, 1, 2).T, x @ x.T)


def test_empty_tables(spark):
    assert near_vectors(spark.createDataFrame([], SCHEMA)).collect() == []
    none = near_vectors(spark.createDataFrame([(None, None, None, "", 1)], SCHEMA)).collect()
    assert [(r["n_links"], r["component_id"], r["kept"]) for r in none] == [(0, None, True)]
