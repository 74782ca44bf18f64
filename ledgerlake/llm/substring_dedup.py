"""Removing every stretch of bytes that stands earlier in the corpus.

A stretch of 100 bytes goes when the same 100 bytes start at an earlier place. To find such
stretches, suffixes are sorted bucket by bucket. A cover sample of positions has the property that
equal stretches hold a sampled position at equal distance from their start. The sample is taken
by content (the least hash of 48 bytes in the stretch), which needs a fortieth of all positions.
A bucket holds the suffixes whose sampled position begins with the same 48 bytes, and Spark sorts
each by the rank, a hash, of the whole span of stretches that share the position. Equal spans are
decided there without looking at the text again; only spans that differ somewhere are taken apart
into single stretches and sorted once more.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.session import cut_lineage

LENGTH = 100
SAMPLED = 48
#: Starts of stretches handled at once; longer texts are taken in parts.
PART = 1 << 18
#: Rows found that a task holds at once, whatever the number and length of the texts they come from.
HELD_ROWS = 1 << 17
#: Texts cut at once.
CUT_ROWS = 1000
#: Stored bytes up to which a table of places is sent to every task rather than joined by a shuffle.
SENT_BYTES = 16 << 20

_STEP = 0x9E3779B97F4A7C15


@cache
def _tables() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A random number for each byte value, and the powers of the hash's base and of its inverse."""
    values = np.random.default_rng(1).integers(0, 2**64, 256, dtype=np.uint64)
    powers = [np.full(PART + LENGTH, b % 2**64, np.uint64) for b in (_STEP, pow(_STEP, -1, 2**64))]
    for p in powers:
        p[0] = 1
    return values, *map(np.cumprod, powers)


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def rolling(data: np.ndarray, sizes: tuple[int, ...]) -> list[np.ndarray]:
    """Hashes of all runs of each size in ``data``; equal runs have equal hashes anywhere."""
    values, powers, inverse = _tables()
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(values[data] * powers[: len(data)], out=sums[1:])
    return [_mixed((sums[size:] - sums[:-size]) * inverse[: len(data) - size + 1]) for size in sizes]


def _parts(text: str | None) -> Iterator[tuple[int, np.ndarray]]:
    data = np.frombuffer((text or "").encode("utf-8", "surrogatepass"), np.uint8)
    for start in range(0, len(data) - LENGTH + 1, PART):
        yield start, data[start : start + PART + LENGTH - 1]


def spans(text: str | None) -> Iterator[tuple[np.ndarray, ...]]:
    """Groups the starts of stretches by sampled position: (bucket, rank, first start, how many)."""
    width, low = LENGTH - SAMPLED + 1, np.uint64((1 << 21) - 1)
    for offset, data in _parts(text):
        bucket, whole = rolling(data, (SAMPLED, LENGTH))
        order = (bucket & ~low) | np.arange(len(bucket), dtype=np.uint64)
        blocks = np.append(order, np.full(-len(order) % width, 2**64 - 1, np.uint64)).reshape(-1, width)
        ahead = np.minimum.accumulate(blocks, 1).ravel()[width - 1 : len(order)]
        behind = np.minimum.accumulate(blocks[:, ::-1], 1)[:, ::-1].ravel()[: len(whole)]
        sampled = (np.minimum(ahead, behind) & low).astype(np.int64)
        first = np.flatnonzero(np.r_[True, sampled[1:] != sampled[:-1]])
        n = np.diff(np.r_[first, len(sampled)])
        rank = _mixed(np.add.reduceat(whole, first) + (sampled[first] - first).astype(np.uint64) * np.uint64(_STEP))
        yield bucket[sampled[first]].view(np.int64), (rank + n.astype(np.uint64)).view(np.int64), first + offset, n


def _place() -> Column:
    """Place of a text among those of its id, in the upper half; the start is added to it."""
    return F.shiftleft(F.crc32(F.coalesce("text", F.lit("")).cast("binary")), 31)


def _found(rows: list[tuple], columns: list[str]) -> pd.DataFrame:
    """One frame of the arrays found for each text, each led by its id and place."""
    of = [len(r[-1]) for r in rows]
    heads = {c: np.repeat([r[i] for r in rows], of) for i, c in enumerate(columns[:2])}
    tails = {c: np.concatenate([r[i + 2] for r in rows]) if rows else [] for i, c in enumerate(columns[2:])}
    found = pd.DataFrame(heads | tails)
    found["at"] = found["at"] + found.pop("place")
    return found


def _in_groups(rows: Iterator[tuple], columns: list[str]) -> Iterator[pd.DataFrame]:
    held, n = [], 0
    for row in rows:
        held.append(row)
        n += len(row[-1])
        if n >= HELD_ROWS:
            yield _found(held, columns)
            held, n = [], 0
    if held:
        yield _found(held, columns)


def _repeats_apart(found: pd.DataFrame) -> pd.DataFrame:
    """Marks spans that a task reads again as ``later`` and takes them out of their buckets.

    So the spans held at once add each one to a bucket once, however often the texts repeat it.
    """
    found = found.sort_values(["bucket", "rank", "id", "at"], ignore_index=True)
    found["later"] = found.duplicated(["bucket", "rank"])
    alone = _mixed(np.arange(len(found), dtype=np.uint64) * np.uint64(_STEP) ^ found["at"].to_numpy().astype(np.uint64)).view(np.int64)
    found["bucket"] = np.where(found["later"], alone, found["bucket"])
    return found


def _read_spans(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    rows = ((i, p, *s) for frame in frames for i, p, t in zip(frame["id"], frame["place"], frame["text"]) for s in spans(t))
    yield from map(_repeats_apart, _in_groups(rows, ["id", "place", "bucket", "rank", "at", "n"]))


def _stretches(frames: Iterator[pd.DataFrame]) -> Iterator[tuple]:
    for frame in frames:
        for i, p, text, listed in zip(frame["id"], frame["place"], frame["text"], frame["listed"]):
            wanted = np.array([(r["at"], r["n"]) for r in listed]) - [p, 0]
            for offset, data in _parts(text):
                mine = wanted[(wanted[:, 0] >= offset) & (wanted[:, 0] < offset + PART)]
                if len(mine):
                    starts = np.concatenate([np.arange(s, s + n) for s, n in mine])
                    yield i, p, rolling(data, (LENGTH,))[0][starts - offset].view(np.int64), starts


def _read_stretches(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Hashes of the single stretches at the places listed with each text."""
    yield from _in_groups(_stretches(frames), ["id", "place", "stretch", "at"])


def runs(listed, place: int) -> list[tuple[int, int]]:
    """Byte ranges covered by stretches that start at the listed places."""
    merged: list[tuple[int, int]] = []
    for start, n in sorted((r["at"] - place, r["n"]) for r in listed):
        end = start + n - 1 + LENGTH
        if merged and start <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(end, merged[-1][1]))
        else:
            merged.append((start, end))
    return merged


def _merge(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for frame in frames:
        frame["runs"] = [[{"start": s, "end": e} for s, e in runs(x, p)] for x, p in zip(frame.pop("listed"), frame["place"])]
        yield frame


def _by_text(places: DataFrame) -> DataFrame:
    """All places of a text in one row."""
    place = F.shiftleft(F.shiftright("at", 31), 31).alias("place")
    return places.groupBy("id", place).agg(F.collect_list(F.struct("at", "n")).alias("listed"))


def _sized(stage: DataFrame) -> DataFrame:
    """The stage, marked for sending to every task if its stored size allows it."""
    size = stage._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return F.broadcast(stage) if int(str(size)) <= SENT_BYTES else stage


def repeated_runs(docs: DataFrame) -> DataFrame:
    """``id``, ``place`` and ``runs`` of every text with bytes that stand earlier."""
    keyed = docs.select(F.coalesce("doc_id", F.lit(-(2**63))).alias("id"), _place().alias("place"), "text")
    sample = keyed.mapInPandas(_read_spans, "id bigint, bucket bigint, rank bigint, at bigint, n int, later boolean")
    bucket = Window.partitionBy("bucket").orderBy("rank", "id", "at")
    whole = Window.partitionBy("bucket").orderBy("rank", "id", "at").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    later = F.col("later") | F.coalesce(F.lag("rank").over(bucket) == F.col("rank"), F.lit(False))
    judged = sample.withColumns({"later": later, "mixed": F.first("rank").over(whole) != F.last("rank").over(whole)})
    judged = cut_lineage(judged.filter("later or mixed").select("id", "at", "n", "later"), "suffix-spans")
    unsure = _sized(cut_lineage(_by_text(judged.filter("not later")), "suffix-unsure"))
    single = keyed.join(unsure, ["id", "place"]).mapInPandas(_read_stretches, "id bigint, stretch bigint, at bigint")
    again = F.lag("at").over(Window.partitionBy("stretch").orderBy("id", "at")).isNotNull()
    repeated = single.withColumn("later", again).filter("later").select("id", "at", F.lit(1).alias("n"))
    places = _by_text(judged.filter("later").select("id", "at", "n").union(repeated))
    return cut_lineage(places.mapInPandas(_merge, "id bigint, place bigint, runs array<struct<start:int,end:int>>"), "suffix-runs")


def remove_repeated_bytes(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans``, ``kept_sha256``, ``removed`` and ``kept``.

    Earlier means a smaller ``doc_id`` (NULL first), or the same text and a smaller start. Texts are
    read as UTF-8, NULL as empty; fewer than 100 bytes are never removed. ``removed`` lists the byte
    ranges that went and ``kept`` holds the rest, whose ends may cut a character. Wholly repeated
    rows count as one text and get equal results; other rows of one id are ordered by checksum.
    """

    def cut(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in (f[i : i + CUT_ROWS] for f in frames for i in range(0, len(f), CUT_ROWS)):
            rows = []
            for doc_id, text, listed in zip(frame["doc_id"], frame["text"], frame["runs"]):
                data = (text or "").encode("utf-8", "surrogatepass")
                gone = [(r["start"], r["end"]) for r in listed] if listed is not None else []
                ends = [0, *(x for r in gone for x in r), len(data)]
                kept = b"".join(data[s:e] for s, e in zip(ends[::2], ends[1::2]))
                spans = [{"start": s, "end": e} for s, e in gone]
                rows.append((doc_id, len(data), len(data) - len(kept), len(gone), hashlib.sha256(kept).hexdigest(), spans, kept))
            yield pd.DataFrame(rows, columns=["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "removed", "kept"])

    rows = docs.select("doc_id", "text", F.coalesce("doc_id", F.lit(-(2**63))).alias("id"), _place().alias("place"))
    marked = rows.join(_sized(repeated_runs(docs)), ["id", "place"], "left").select("doc_id", "text", "runs")
    counts = "n_bytes bigint, n_removed bigint, n_spans bigint, kept_sha256 string"
    return marked.mapInPandas(cut, f"doc_id bigint, {counts}, removed array<struct<start:int,end:int>>, kept binary")
