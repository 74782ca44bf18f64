"""Near-duplicates by SimHash and a Gray-order hierarchical index.

Documents with close fingerprints are linked. The index's upper nodes are masked bit patterns that
fingerprints share: fingerprints that differ in at most three bits agree on at least one block of
any four. Spark gathers each such node in one task. Below it the fingerprints are sorted by Gray
rank, which brings those that share bits together, and runs of 16 factor out the bits common to
all of them, in several levels. A search adds up the differences on the way down and leaves a whole
group as soon as they exceed the limit. An upper node with many members is split by further blocks.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate, combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.llm.components import connected
from ledgerlake.llm.rows import row_key
from ledgerlake.session import cut_lineage

SHINGLE = 3
MAX_BITS = 3
#: Members of an upper node beyond which it is split.
NODE_ROWS = 4096
FAN = 16


def fingerprint(text: str | None, shingle: int = SHINGLE) -> int:
    """Unsigned 64-bit SimHash: a bit is set when most shingle hashes have it; 0 for no words."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = list(accumulate((len(w) + 1 for w in words), initial=0))
    hashed = xxhash.xxh64_intdigest
    spans = zip(ends, ends[shingle:]) if len(words) >= shingle else [(0, len(joined) + 1)]
    hashes = np.array([hashed(joined[s : e - 1], 42) for s, e in spans], "<u8")
    ones = np.zeros(64, np.int64)
    for part in np.array_split(hashes, len(hashes) // 65536 + 1):
        ones += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(hashes), bitorder="little").tobytes(), "little")


def fingerprints(docs: DataFrame, shingle: int = SHINGLE) -> DataFrame:
    """``doc_id``, ``key``, which tells rows of the same id apart, and ``fp``, the fingerprint as a signed bigint."""

    @F.pandas_udf("bigint")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([fingerprint(t, shingle) for t in texts], np.uint64).view(np.int64))

    return docs.select("doc_id", row_key(F.col("doc_id"), F.col("text")).alias("key"), of("text").alias("fp"))


def gray_rank(codes: np.ndarray) -> np.ndarray:
    """Place of each code in the sequence in which neighbours differ by one bit."""
    for shift in (1, 2, 4, 8, 16, 32):
        codes = codes ^ (codes >> np.uint64(shift))
    return codes


def close_pairs(node: np.ndarray, codes: np.ndarray, limit: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Index pairs of ``codes`` in the same node that differ in at most ``limit`` bits.

    Both arrays are sorted by node and Gray rank. Pairs come in portions of bounded size.
    """
    first = np.flatnonzero(np.r_[True, node[1:] != node[:-1]])
    members = np.diff(np.r_[first, len(node)])
    place = np.arange(len(node)) - np.repeat(first, members)
    levels, width, above = [], FAN, np.zeros(len(node), np.uint64)
    while width < members.max():
        width *= FAN
    while width:
        starts = np.flatnonzero(place % width == 0)
        ones, zeros = (np.bitwise_and.reduceat(x, starts) for x in (codes, ~codes))
        levels.append((starts, ones, (ones | zeros) & ~above[starts]))
        above = np.repeat(ones | zeros, np.diff(np.r_[starts, len(node)]))
        width //= FAN
    tops = np.searchsorted(levels[0][0], first)
    group = np.repeat(np.arange(len(first)), members)
    for rows in np.split(np.arange(len(node)), np.flatnonzero(np.diff(np.cumsum(members[group]) >> 21)) + 1):
        at, differ = tops[group[rows]], np.zeros(len(rows), np.uint8)
        for depth, (starts, ones, shared) in enumerate(levels):
            if depth:
                upper = np.searchsorted(starts, np.r_[levels[depth - 1][0], len(node)])
                n = (upper[1:] - upper[:-1])[at]
                offset = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
                rows, differ, at = np.repeat(rows, n), np.repeat(differ, n), np.repeat(upper[at], n) + offset
            differ = differ + np.bitwise_count((codes[rows] ^ ones[at]) & shared[at])
            near = differ <= limit
            rows, at, differ = rows[near], at[near], differ[near]
        yield rows[at > rows], at[at > rows]


def spanning(n: int, pairs: Iterator[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
    """For each of n items the least item that the pairs link it to."""
    root = np.arange(n)
    for a, b in pairs:
        while (apart := root[a] != root[b]).any():
            a, b = a[apart], b[apart]
            np.minimum.at(root, np.maximum(root[a], root[b]), np.minimum(root[a], root[b]))
            while (root[root] != root).any():
                root = root[root]
    return root


def _node_links(limit: int):
    """Links of whole nodes, each node's members joined as stars: fewer links than members."""

    def links(frame: pd.DataFrame) -> pd.DataFrame:
        codes = frame["fp"].to_numpy().view(np.uint64)
        node = frame.groupby(["mask", "shared"], sort=False).ngroup().to_numpy()
        order = np.lexsort((gray_rank(codes), node))
        codes = codes[order]
        root = spanning(len(codes), close_pairs(node[order], codes, limit))
        linked = np.flatnonzero(root != np.arange(len(root)))
        return pd.DataFrame({"a": codes[linked].view(np.int64), "b": codes[root[linked]].view(np.int64)})

    def apply(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: list[pd.DataFrame] = []
        for frame in frames:
            last = (frame["mask"] == frame["mask"].iat[-1]) & (frame["shared"] == frame["shared"].iat[-1])
            if not last.all():
                held.append(frame[~last])
                whole = pd.concat(held)
                held = [frame[last]]
                if (whole["mask"].iat[-1], whole["shared"].iat[-1]) == (frame["mask"].iat[-1], frame["shared"].iat[-1]):
                    held.insert(0, whole)
                else:
                    yield links(whole)
            else:
                held.append(frame)
        if held:
            yield links(pd.concat(held))

    return apply


def _signed(bits) -> int:
    value = sum(1 << b for b in bits)
    return value - (1 << 64) if value >> 63 else value


def _blocks(bits: list[int], n: int) -> list[list[int]]:
    return [list(map(int, part)) for part in np.array_split(bits, n)]


def upper_nodes(codes: DataFrame, limit: int, node_rows: int = NODE_ROWS) -> DataFrame:
    """``fp`` under every ``mask`` and its ``shared`` masked bits, with few members to a node.

    Codes within ``limit`` bits meet in at least one node. With b blocks of bits, each mask keeps
    all but ``limit`` blocks; b grows with the number of codes, so that chance alone does not fill
    a node. Nodes that alike codes fill are split by one of limit + 1 blocks of their open bits.
    """
    n, blocks = codes.count(), limit + 1
    while n >> (64 * (blocks - limit) // blocks) > node_rows // 16:
        blocks += 1
    masks = {}
    for kept in combinations(_blocks(range(64), blocks), blocks - limit):
        bits = sorted(sum(kept, []))
        masks[_signed(bits)] = bits

    def under(rows: DataFrame, children: dict[int, list[int]]) -> DataFrame:
        options = [F.lit(v).cast("bigint") for v in children]
        return rows.select("fp", F.explode(F.array(*options)).alias("mask")).withColumn("shared", F.col("fp").bitwiseAND(F.col("mask")))

    nodes, done = under(codes, masks), []
    while True:
        nodes = cut_lineage(nodes, "simhash-nodes")
        full = cut_lineage(nodes.groupBy("mask", "shared").count().filter(F.col("count") > node_rows).drop("count"), "simhash-full")
        splits = [m for (m,) in full.select("mask").distinct().collect() if 64 - len(masks[m]) > limit]
        if not splits:
            break
        full = full.filter(F.col("mask").isin(splits))
        done.append(nodes.join(full, ["mask", "shared"], "left_anti").select("fp", "mask", "shared"))
        deeper, crowded = None, nodes.join(full, ["mask", "shared"], "left_semi")
        found = {}
        for m in splits:
            free = [b for b in range(64) if b not in masks[m]]
            children = {_signed(bits): bits for part in _blocks(free, limit + 1) if (bits := sorted(masks[m] + part))}
            found |= children
            rows = under(crowded.filter(F.col("mask") == m), children)
            deeper = rows if deeper is None else deeper.union(rows)
        masks, nodes = found, deeper.distinct()
    for rows in done:
        nodes = nodes.select("fp", "mask", "shared").union(rows)
    return nodes


def near_groups(docs: DataFrame, shingle: int = SHINGLE, max_bits: int = MAX_BITS) -> DataFrame:
    """``doc_id``, ``key``, ``fp``, ``root`` and ``component_id``: the smallest id reachable over links of close texts.

    ``key`` tells rows of the same id apart; ``root`` is a fingerprint that names the group.

    Fingerprints link at ``max_bits`` or fewer differing bits. Copies share one fingerprint and are
    searched once. NULL and empty texts have fingerprint 0 and are linked like any other. Repeated
    rows are returned as often as they come, and a NULL id counts only where no other is reachable.
    """
    prints = cut_lineage(fingerprints(docs, shingle), "simhash")
    codes = cut_lineage(prints.groupBy("fp").agg(F.min("doc_id").alias("first")), "simhash-codes")
    nodes = upper_nodes(codes.select("fp"), max_bits).repartition("mask", "shared").sortWithinPartitions("mask", "shared")
    roots = connected(nodes.mapInPandas(_node_links(max_bits), "a bigint, b bigint"))
    rooted = codes.join(roots, codes.fp == roots.node, "left").select("fp", "first", F.coalesce("root", "fp").alias("root"))
    least = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    groups = cut_lineage(rooted.join(least, "root").select("fp", "root", "component_id"), "simhash-groups")
    return prints.join(groups, "fp").select("doc_id", "key", "fp", "root", "component_id")


def drop_near_copies(docs: DataFrame, shingle: int = SHINGLE, max_bits: int = MAX_BITS) -> DataFrame:
    """The documents without near-copies: of each group the one with the smallest id stays.

    Only texts count: rows that share an id, or have none, are copies when their texts are close. One
    row stays even where a group has no id, or its smallest id more than once.
    """
    groups = cut_lineage(near_groups(docs.select("doc_id", "text"), shingle, max_bits), "simhash-members")
    least = F.col("doc_id").eqNullSafe(F.col("component_id"))
    first = groups.filter(least).groupBy("root").agg(F.min("key").alias("first"), F.max("key").alias("last")).filter("first < last")
    others = groups.filter(least).join(first, "root").filter(F.col("key") != F.col("first"))
    dropped = groups.filter(~least).select(F.col("key").alias("dropped")).union(others.select("key")).distinct()
    kept = docs.join(dropped, row_key(docs["doc_id"], docs["text"]) == dropped["dropped"], "left_anti")
    repeats = groups.groupBy("key").count().filter("count > 1").limit(1).count()
    return kept.dropDuplicates(["doc_id", "text"]) if repeats else kept
