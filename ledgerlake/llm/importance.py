"""Importance resampling: draw the documents that read most like a target collection.

Every run of one to three words is a feature and falls into a hashed bucket. An array holds for each
bucket how much more often the target uses it than the corpus does, and a document's weight is the sum
over its features. A fixed random number per document is added to the weight, so that taking the
highest scores draws without replacement in proportion to the weights.

The lowest score that is drawn is found by bisection: jobs count, over the stored scores, how many
documents reach a threshold, until one value is left. Ties there are cut by id in the same way. Only the
documents drawn are sorted, for their ranks.
"""

from __future__ import annotations

from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake.llm.ordered import numbered
from ledgerlake.llm.rows import packed, unpacked
from ledgerlake.session import cut_lineage

BUCKETS = 10_000
WORDS = 3
MIN_WORDS = 20
PERCENT = 5
SEED = 42
#: Words of a text whose features are held at once.
PORTION = 1 << 16
#: Thresholds counted by one job: five halvings.
THRESHOLDS = 31

#: Letters A to Z become small; other ASCII characters that are no letter or digit separate words.
_FOLD = bytes(c if c >= 128 or chr(c).isalnum() else 32 for c in range(256)).lower()


def feature_buckets(words: list[bytes], buckets: int, longest: int) -> Iterator[np.ndarray]:
    """Bucket of each run of 1 to ``longest`` words, in portions of bounded size."""
    for start in range(0, len(words), PORTION):
        part = words[start : start + PORTION + longest - 1]
        spaced = [b" " + w for w in part]
        codes = list(map(crc32, part[:PORTION]))
        for k in range(1, longest + 1):
            yield np.array(codes, np.int64) % buckets
            codes = list(map(crc32, spaced[k:], codes))


def _words(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8", "surrogatepass").translate(_FOLD).split()


def bucket_counts(texts: DataFrame, buckets: int = BUCKETS, longest: int = WORDS) -> np.ndarray:
    """How many features of all ``text`` values fall into each bucket; a task sends one row per bucket."""

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found = np.zeros(buckets, np.int64)
        for frame in frames:
            for text in frame["text"]:
                for codes in feature_buckets(_words(text), buckets, longest):
                    found += np.bincount(codes, minlength=buckets)
        used = np.flatnonzero(found)
        yield pd.DataFrame({"bucket": used, "n": found[used]})

    counts = np.zeros(buckets, np.int64)
    for bucket, n in texts.select("text").mapInPandas(count, "bucket bigint, n bigint").groupBy("bucket").agg(F.sum("n")).collect():
        counts[bucket] = n
    return counts


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio between a bucket's share of the target and of the corpus, rounded down."""
    s, t, n = corpus.astype(float), target.astype(float), len(corpus)
    return np.floor(1000 * np.log((t + 1) * (s.sum() + n) / ((s + 1) * (t.sum() + n)))).astype(np.int64)


def importance_scores(
    docs: DataFrame, target: DataFrame, buckets: int = BUCKETS, longest: int = WORDS, seed: int = SEED
) -> DataFrame:
    """Adds ``n_words``, ``n_features``, ``weight`` and ``score`` to each document (``doc_id``, ``text``).

    All texts of ``docs`` and of ``target`` are counted. NULL and empty texts have no features and
    weight 0. The random part of the score depends on ``doc_id`` and ``seed`` alone; a NULL id counts as
    an empty one.
    """
    gains = bucket_gains(bucket_counts(docs, buckets, longest), bucket_counts(target, buckets, longest))

    @F.pandas_udf("n_words bigint, n_features bigint, weight bigint")
    def weigh(texts: pd.Series) -> pd.DataFrame:
        found = np.zeros((len(texts), 3), np.int64)
        for row, text in zip(found, texts):
            words = _words(text)
            row[0] = len(words)
            for codes in feature_buckets(words, buckets, longest):
                row[1:] += len(codes), gains[codes].sum()
        return pd.DataFrame(found, columns=["n_words", "n_features", "weight"])

    name = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("row.doc_id").cast("string"), F.lit("")))
    drawn = F.conv(F.substring(F.sha2(name, 256), 1, 8), 16, 10).cast("double")
    noise = F.floor(-1000 * F.log(-F.log((drawn + 0.5) / 4294967296.0))).cast("bigint")
    rows = packed(docs, found=weigh("text"))
    counts = {c: F.col(f"found.{c}") for c in ("n_words", "n_features", "weight")}
    return unpacked(rows, docs.columns, **counts, score=F.col("found.weight") + noise)


def threshold(rows: DataFrame, value: Column, k: int) -> int:
    """The largest integer that at least ``k`` of the values reach; ``rows`` holds k or more, and k is not 0."""
    low, high = rows.agg(F.min(value), F.max(value)).first()
    while low < high:
        steps = sorted({low + (high - low) * i // (THRESHOLDS + 1) + 1 for i in range(THRESHOLDS + 1)})
        reached = rows.filter(value >= low).agg(*[F.count_if(value >= F.lit(s).cast("bigint")) for s in steps]).first()
        enough = sum(n >= k for n in reached)
        low, high = steps[enough - 1] if enough else low, steps[enough] - 1 if enough < len(steps) else high
    return low


def draw_highest(scored: DataFrame, percent: int = PERCENT, min_words: int = MIN_WORDS) -> DataFrame:
    """Adds ``rank``: 1, 2, 3 ... in falling order of score for the documents drawn, NULL for the others.

    ``percent`` of the documents with ``min_words`` or more words are drawn, rounded down. Ties go to the
    smaller ``doc_id``, a missing one last; of rows equal in score and id, those with fewer features go
    first. Small tables may draw nothing.
    """
    scored = cut_lineage(scored, "importance-scores")
    able = F.col("n_words") >= min_words
    k = scored.filter(able).count() * percent // 100
    undrawn = F.lit(None).cast("bigint")
    if not k:
        return unpacked(packed(scored), scored.columns, rank=undrawn)
    cut = threshold(scored.filter(able), F.col("score"), k)
    above = scored.filter(able & (F.col("score") > cut)).count()
    late = F.coalesce(F.col("doc_id"), F.lit(2**63 - 1))
    last = threshold(scored.filter(able & (F.col("score") == cut)), F.bitwise_not(late), k - above)
    drawn = able & ((F.col("score") > cut) | (F.col("score") == cut) & (F.bitwise_not(late) >= last))
    keys = {"falling": -F.col("score"), "late": late, "size": F.col("n_features")}
    ranked = numbered(packed(scored.filter(drawn), **keys), [F.col(c) for c in keys])
    ranked = unpacked(ranked, scored.columns, rank=F.when(F.col("number") <= k, F.col("number")))
    return ranked.union(unpacked(packed(scored.filter(~drawn)), scored.columns, rank=undrawn))


def resample(docs: DataFrame, target: DataFrame, percent: int = PERCENT, min_words: int = MIN_WORDS, **options) -> DataFrame:
    """The documents drawn, with all their columns, ``weight``, ``score`` and ``rank``."""
    return draw_highest(importance_scores(docs, target, **options), percent, min_words).filter("rank is not null")
