"""Quality rules: counted defects, and likeness to trusted text.

Character n-grams are hashed into buckets. Their frequencies in trusted documents and in the whole
corpus are two multinomials, and the log of their ratio, averaged over a document's n-grams, tells
how much more the document reads like the trusted ones. Every document is compared with the same
fixed threshold; none is sampled.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.llm.grams import gram_buckets
from ledgerlake.session import cut_lineage, drop_stage

BITS = 14
#: Least mean log-likelihood ratio (in nats for each n-gram) of a document that is kept.
THRESHOLD = -0.2
#: Bytes of trusted ids, on average, that every task holds during one pass over the documents.
BLOCK_BYTES = 64_000_000
#: Ids that share all but their last 15 bits fill one bitmap of 4 KB.
LOW_BITS = 15
#: N-grams of corpus text that the trusted frequencies are blended with.
PRIOR = 1000
WINDOW = 5
BLANKS = b" \t\n\r\x0b\x0c"
SYMBOLS = b"#*$%&|<>"
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def defects(text: str | None) -> tuple[int, ...]:
    """The numbers named by ``COUNTS``.

    Words, the characters in them, symbols of markup and code, lines that repeat an earlier one,
    and words inside five-word windows that occur more than once.
    """
    text = text or ""
    data = text.encode("utf-8", "surrogatepass")
    words = data.split()
    lines = [line for line in text.split("\n") if line.strip(BLANKS.decode())]
    repeated = 0
    if len(words) > WINDOW:
        hashes = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
        n = len(words) - WINDOW + 1
        windows = np.zeros(n, np.uint64)
        for i in range(WINDOW):
            windows = windows * np.uint64(0x9E3779B97F4A7C15) + hashes[i : i + n]
        _, which, times = np.unique(windows, return_inverse=True, return_counts=True)
        starts = np.flatnonzero(times[which] > 1)
        edges = np.bincount(starts, minlength=len(words) + 1) - np.bincount(starts + WINDOW, minlength=len(words) + 1)
        repeated = int((np.cumsum(edges) > 0).sum())
    blanks = len(data) - len(data.translate(None, BLANKS))
    symbols = len(data) - len(data.translate(None, SYMBOLS))
    return len(words), len(text) - blanks, symbols, len(lines) - len(set(lines)), repeated


class IdSet:
    """A set of integers: bitmaps where they lie close together, and a sorted list of the rest."""

    def __init__(self, groups: pa.Table):
        dense = groups.filter(pc.is_valid(groups["bits"])).sort_by("high")
        self.high = dense["high"].to_numpy()
        bits = b"".join(dense["bits"].to_pylist())
        self.bits = np.frombuffer(bits, np.uint8).reshape(len(self.high), -1) if bits else np.zeros((0, 1), np.uint8)
        self.single = np.sort(pc.list_flatten(groups["ids"]).to_numpy())

    def holds(self, ids: np.ndarray) -> np.ndarray:
        found = np.zeros(len(ids), bool)
        if len(self.single):
            found |= self.single[np.minimum(np.searchsorted(self.single, ids), len(self.single) - 1)] == ids
        if len(self.high):
            place = np.minimum(np.searchsorted(self.high, ids >> LOW_BITS), len(self.high) - 1)
            low = ids & ((1 << LOW_BITS) - 1)
            found |= (self.high[place] == ids >> LOW_BITS) & (self.bits[place, low >> 3] >> (low & 7) & 1 > 0)
        return found


def grouped_ids(ids: DataFrame) -> DataFrame:
    """The column ``id`` by its high bits: ``high``, and ``bits`` or ``ids``, whichever takes less room.

    A group has at most 2^LOW_BITS different ids, and repeats are dropped before they meet.
    """
    each = ids.distinct().groupBy(F.shiftright("id", LOW_BITS).alias("high"))
    low = F.col("id").bitwiseAND((1 << LOW_BITS) - 1)
    groups = each.agg(F.bitmap_construct_agg(low).alias("bits"), F.collect_list("id").alias("ids"))
    dense = F.size("ids") * 8 > F.length("bits")
    return groups.select("high", F.when(dense, F.col("bits")).alias("bits"), F.when(~dense, F.col("ids")).alias("ids"))


def log_ratios(docs: DataFrame, trusted: DataFrame) -> np.ndarray:
    """For each bucket the log of its frequency in trusted documents over that in all.

    ``trusted`` holds the ``doc_id`` of documents that are known to be good. All of them count, and so
    does the whole corpus. The ids go to the tasks as an ``IdSet``. One pass over the documents is enough for
    500 million consecutive ids or 8 million scattered ones; more come in blocks, with one pass
    for each. Each task sums up its documents first, so that no text and at most 2^BITS rows of it
    are shuffled. Without trusted documents all ratios are 0.
    """
    groups = cut_lineage(grouped_ids(trusted.select(F.col("doc_id").cast("bigint").alias("id")).dropna()), "trusted-ids")
    room = F.coalesce(F.length("bits"), F.size("ids") * 8)
    blocks = (groups.agg(F.sum(room)).first()[0] or 0) // BLOCK_BYTES + 1
    named = docs.select(F.coalesce(F.col("doc_id").cast("bigint"), F.lit(0)).alias("id"), F.col("doc_id").isNotNull().alias("named"), "text")

    def counted(block: int) -> pd.DataFrame:
        rows = groups.filter(F.pmod(F.xxhash64("high"), F.lit(blocks)) == block)
        sent = docs.sparkSession.sparkContext.broadcast(IdSet(rows.toArrow()))

        def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            held = sent.value
            both = np.zeros((2, 1 << BITS), np.int64)
            for frame in frames:
                good = frame["named"].to_numpy(bool) & held.holds(frame["id"].to_numpy())
                read = good if block else np.ones(len(frame), bool)
                for text, is_good in zip(frame["text"][read], good[read]):
                    both[int(is_good)] += np.bincount(gram_buckets(text, BITS), minlength=1 << BITS)
            yield pd.DataFrame({"bucket": np.arange(1 << BITS), "all": both.sum(0) if block == 0 else 0, "good": both[1]})

        sums = named.mapInPandas(count, "bucket int, all bigint, good bigint").groupBy("bucket")
        found = sums.agg(F.sum("all").alias("all"), F.sum("good").alias("good")).toPandas().set_index("bucket")
        sent.destroy()
        return found.reindex(range(1 << BITS), fill_value=0)

    rows = counted(0)
    for block in range(1, blocks):
        rows += counted(block)
    drop_stage(groups)
    good = rows["good"].to_numpy(float)
    everything = rows["all"].to_numpy(float)
    if not good.sum():
        return np.zeros(1 << BITS)
    corpus = (everything + 1) / (everything.sum() + len(everything))
    return np.log((good + PRIOR * corpus) / (good.sum() + PRIOR) / corpus)


def apply_rules(docs: DataFrame, trusted: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """``doc_id``, the counts, ``base_failed``, ``likeness`` and ``kept`` for every document.

    A document fails the counted rules with fewer than 10 words or with over a fifth of them in
    repeated windows. Others are kept when their likeness is at least ``threshold``. NULL counts as
    an empty text, whose likeness is 0. Repeated rows are judged alike.
    """
    ratios = log_ratios(docs, trusted)

    def judge(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            found = pd.DataFrame([defects(t) for t in frame["text"]], columns=COUNTS, index=frame.index)
            found.insert(0, "doc_id", frame["doc_id"])
            found["likeness"] = [float(ratios[b].mean()) if len(b := gram_buckets(t, BITS)) else 0.0 for t in frame["text"]]
            yield found

    counted = ", ".join(f"{c} bigint" for c in COUNTS)
    judged = docs.select("doc_id", "text").mapInPandas(judge, f"doc_id bigint, {counted}, likeness double")
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    return judged.withColumn("base_failed", failed).withColumn("kept", ~failed & (F.col("likeness") >= threshold))
