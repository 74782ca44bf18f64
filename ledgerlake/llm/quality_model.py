"""Document quality learned from preference pairs (Bradley-Terry).

Every good document is preferred to every poor one. The strength of a document is linear in its
features, and the chance that one document beats another is the logistic function of the difference
of their strengths; so the weights follow from a logistic loss on feature differences. The share of
poor documents among the labels then says at which quantile of the strengths to cut.

All labelled documents count, each against all of the other kind. How a document fares against them
depends on its strength alone, so each step sums over documents, given how the strengths spread.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.llm.grams import gram_buckets
from ledgerlake.llm.quality_rules import BLOCK_BYTES, IdSet, grouped_ids
from ledgerlake.session import cut_lineage, drop_stage

BITS = 8
RIDGE = 1e-3
STEPS = 30
#: Steps end when no weight moves further than this.
SETTLED = 1e-3
#: Equal parts of the range of strengths, in which documents are counted.
BINS = 2048
#: Score of a document whose strength lies at the cut.
KEEP = 0.7


def features(text: str | None) -> np.ndarray:
    """Square roots of the shares that hashed character trigrams have in a text; its length; its share of distinct words."""
    buckets = gram_buckets(text, BITS)
    shares = np.bincount(buckets, minlength=1 << BITS) / max(len(buckets), 1)
    words = (text or "").split()
    varied = len(set(words)) / max(len(words), 1)
    return np.append(np.sqrt(shares), [np.log1p(len(buckets)) / 10, varied]).astype(np.float32)


@dataclass(frozen=True)
class Ranking:
    """Fitted weights, and the strength at which documents are cut."""

    weights: np.ndarray
    cut: float

    def score(self, text: str | None) -> float:
        """From 0 to 1; ``KEEP`` at the cut."""
        above = np.clip(features(text) @ self.weights - self.cut, -500, 500)
        return float(KEEP / (KEEP + (1 - KEEP) * np.exp(-above)))


def _summed(rows: DataFrame, measure: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> np.ndarray:
    """Sum of ``measure(features, good)`` over all parts of the labelled documents."""

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = sum(measure(np.stack(f["x"].to_numpy()), f["quality"].to_numpy() == 1) for f in frames if len(f))
        if np.ndim(total):
            yield pd.DataFrame({"total": [total.tobytes()]})

    return rows.mapInPandas(run, "total binary").rdd.map(lambda r: np.frombuffer(r["total"])).treeReduce(np.add)


def _spread(rows: DataFrame, weights: np.ndarray, low: float, high: float) -> np.ndarray:
    """Number and summed strength of the poor and the good documents in each part of a range; the outer parts are open."""

    def measure(x: np.ndarray, good: np.ndarray) -> np.ndarray:
        strength = x @ weights
        part = np.clip((strength - low) / (high - low) * BINS, 0, BINS - 1).astype(int) + BINS * good
        return np.concatenate([np.bincount(part, minlength=2 * BINS), np.bincount(part, strength, 2 * BINS)])

    return _summed(rows, measure).reshape(2, 2, BINS)


def _reach(weights: np.ndarray) -> float:
    """No strength is further from 0: the roots of shares have length 1, and no text has e^30 trigrams."""
    return float(np.linalg.norm(weights[:-2]) + 3 * abs(weights[-2]) + abs(weights[-1])) + 1e-6


def _step(rows: DataFrame, weights: np.ndarray) -> np.ndarray:
    """Weights after a Newton step on the mean loss of all pairs."""
    reach = _reach(weights)
    n, strengths = _spread(rows, weights, -reach, reach)
    at = np.linspace(-reach, reach, BINS)
    upset, doubt = [], []
    for kind, sign in ((1, 1), (0, -1)):  # poor documents meet the good ones, good documents the poor ones
        filled = n[kind] > 0
        lost = 1 / (1 + np.exp(np.clip(sign * (strengths[kind][filled] / n[kind][filled] - at[:, None]), -500, 500)))
        share = n[kind][filled] / n[kind].sum()
        upset.append(lost @ share)
        doubt.append((lost * (1 - lost)) @ share)
    size = len(weights)

    def measure(x: np.ndarray, good: np.ndarray) -> np.ndarray:
        x, strength, sums = x.astype(float), x @ weights, []
        for kind in (0, 1):
            own, place = x[good == kind], strength[good == kind]
            unsure = np.interp(place, at, doubt[kind])
            sums += [np.interp(place, at, upset[kind]) @ own, unsure @ own, ((own * unsure[:, None]).T @ own).ravel(), [unsure.sum()]]
        return np.concatenate(sums)

    (poor_upset, poor_mean, poor_curve, unsure), (good_upset, good_mean, good_curve, _) = (
        np.split(kind / n[i].sum(), [size, 2 * size, 2 * size + size**2]) for i, kind in enumerate(_summed(rows, measure).reshape(2, -1))
    )
    # The product of a pair's features is taken from the means of both kinds; this shapes the step, not where steps end.
    both = np.outer(good_mean, poor_mean) / max(unsure[0], 1e-300)
    curve = (poor_curve + good_curve).reshape(size, size) - both - both.T + RIDGE * np.eye(size)
    return weights + np.linalg.solve(curve, good_upset - poor_upset - RIDGE * weights)


def _quantile(rows: DataFrame, weights: np.ndarray, share: float) -> float:
    """Strength below which a share of the documents lies, narrowed down to a part of a part of the range."""
    low, high = -_reach(weights), _reach(weights)
    for _ in range(2):
        below = np.cumsum(_spread(rows, weights, low, high)[0].sum(axis=0))
        part = int(np.searchsorted(below, share * below[-1]))
        low, high = low + (high - low) * part / BINS, low + (high - low) * (part + 1) / BINS
    return (low + high) / 2


def fit_ranking(rows: DataFrame) -> Ranking:
    """Fits to all ``rows`` (``quality``, ``x``). With labels of one kind only, every document is at the cut."""
    weights = np.zeros(len(features(None)))
    n = dict(rows.groupBy("quality").count().collect())
    if len(n) < 2:
        return Ranking(weights, 0.0)
    for _ in range(STEPS):
        before, weights = weights, _step(rows, weights)
        if np.abs(weights - before).max() < SETTLED:
            break
    weights = weights.round(6)  # the order of sums changes the last digits
    return Ranking(weights, _quantile(rows, weights, n[0] / (n[0] + n[1])))


def _labelled(docs: DataFrame, labels: DataFrame) -> list[DataFrame]:
    """Stored ``quality`` and features ``x`` of all documents with a label.

    The labelled ids go to the tasks as sets, so that no text is shuffled; only where they take more than
    ``BLOCK_BYTES`` are the documents read again, once for each further block. Repeated labels count once.
    """
    ids = [labels.filter(F.col("quality") == kind).select(F.col("doc_id").cast("bigint").alias("id")).dropna() for kind in (0, 1)]
    poor, good = (grouped_ids(i).withColumn("quality", F.lit(kind)) for kind, i in enumerate(ids))
    groups = cut_lineage(poor.unionByName(good), "labelled-ids")
    blocks = (groups.agg(F.sum(F.coalesce(F.length("bits"), F.size("ids") * 8))).first()[0] or 0) // BLOCK_BYTES + 1
    named = docs.select(F.col("doc_id").cast("bigint").alias("id"), "text").filter("id is not null")

    def stored(block: int) -> DataFrame:
        rows = groups.filter(F.pmod(F.xxhash64("high"), F.lit(blocks)) == block).toArrow()
        sent = docs.sparkSession.sparkContext.broadcast([IdSet(rows.filter(pc.equal(rows["quality"], kind))) for kind in (0, 1)])

        def read(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for frame in frames:
                for kind, held in enumerate(sent.value):
                    texts = frame["text"][held.holds(frame["id"].to_numpy())]
                    yield pd.DataFrame({"quality": kind, "x": pd.Series([features(t) for t in texts], dtype=object)})

        found = cut_lineage(named.mapInPandas(read, "quality int, x array<float>"), "labelled-features")
        sent.destroy()
        return found

    found = [stored(block) for block in range(blocks)]
    drop_stage(groups)
    return found


def learn_ranking(docs: DataFrame, labels: DataFrame) -> Ranking:
    """Fits to all documents that have ``labels`` (``doc_id``, ``quality`` 1 or 0)."""
    stages = _labelled(docs, labels)
    ranking = fit_ranking(reduce(DataFrame.unionByName, stages))
    for stage in stages:
        drop_stage(stage)
    return ranking


def quality_score(ranking: Ranking):
    """Column function from a text to its score; NULL counts as empty."""

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series([ranking.score(t) for t in texts], dtype="float64")

    return score


def keep_good(docs: DataFrame, ranking: Ranking) -> DataFrame:
    """The documents that score ``KEEP`` or more, with all their columns."""
    return docs.filter(quality_score(ranking)(docs["text"]) >= KEEP)
