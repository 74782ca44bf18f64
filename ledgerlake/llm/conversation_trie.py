"""Prefix trie of conversations: which of them share their first turns, and what sharing saves.

A node is a distinct sequence of first turns. It is known by a hash of that sequence: each turn is hashed
with its position, and the hashes of a prefix are combined as running totals over the sorted turns.

Subtrees are summed up by an Euler tour. Every node has an arc that enters it and one that leaves it; from
the numbers of the nodes follows which arc comes next. The tour is ranked as a distributed list, the nodes'
own figures are run up in that order, and a subtree's figure is the difference between its two arcs. The
depth of the trie thus costs no further passes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.llm.list_ranking import SHORT, steps_to_end
from ledgerlake.llm.ordered import numbered
from ledgerlake.session import cut_lineage

KEY = ["key_a", "key_b"]
PARENT = ["parent_a", "parent_b"]
#: Children of a node that look up their parent under one key.
BLOCK = 10_000


def prefixes(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """One row per conversation and number of first turns (``depth``, from 0) with the keys of node and parent."""
    text = F.coalesce("text", F.lit(""))
    content = [F.coalesce("role", F.lit("")), text]
    rows = turns.select(
        "conv_id", "turn", *[F.xxhash64(F.lit(s), *content).alias(c) for s, c in enumerate(KEY)], F.length(text).cast("bigint").alias("size")
    )
    placed = numbered(rows, [F.col(c) for c in ("conv_id", "turn", *KEY)], ["conv_id"])
    own = [F.xxhash64("place", c) for c in KEY]
    salted = placed.select("conv_id", F.col("place").alias("depth"), "size", *[h.alias(c) for h, c in zip(own * 2, KEY + PARENT)])
    run = numbered(salted, [F.col("conv_id"), F.col("depth")], ["conv_id"], **dict.fromkeys(KEY, "xor"))
    below = run.select("conv_id", "depth", "size", *KEY, *[F.col(k).bitwiseXOR(F.col(p)).alias(p) for k, p in zip(KEY, PARENT)])
    zero, none = F.lit(0).cast("bigint"), F.lit(None).cast("bigint")
    roots = turns.select("conv_id").union(conversations.select("conv_id")).distinct()
    return cut_lineage(below.union(roots.select("conv_id", zero, zero, zero, zero, none, none)), "trie-prefixes")


def _joined_ids(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Ids of one node that stand together become one text; ``part`` keeps the order."""
    part = TaskContext.get().partitionId() << 32
    for part, frame in enumerate(frames, part):
        yield frame.groupby(KEY, sort=False)["id"].agg(",".join).reset_index(name="ids").assign(part=part)


def _digests(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """SHA-256 of each node's texts joined by commas, fed piece by piece."""
    key, digest = None, None
    for frame in frames:
        done = []
        for a, b, ids in zip(frame[KEY[0]], frame[KEY[1]], frame["ids"]):
            if key == (a, b):
                digest.update(b"," + ids.encode())
                continue
            if key:
                done.append((*key, digest.hexdigest()))
            key, digest = (a, b), hashlib.sha256(ids.encode())
        yield pd.DataFrame(done, columns=[*KEY, "ends_sha256"])
    if key:
        yield pd.DataFrame([(*key, digest.hexdigest())], columns=[*KEY, "ends_sha256"])


def ends(members: DataFrame) -> DataFrame:
    """Per node at which conversations end, the digest of their ids in ascending order."""
    last = members.groupBy("conv_id").agg(F.max(F.struct("depth", *KEY)).alias("last"))
    named = last.select(*[f"last.{c}" for c in KEY], "conv_id", F.coalesce(F.col("conv_id").cast("string"), F.lit("")).alias("id"))
    order = [*KEY, "conv_id"]
    pieces = named.repartitionByRange(*order).sortWithinPartitions(*order).select(*KEY, "id")
    pieces = pieces.mapInPandas(_joined_ids, "key_a bigint, key_b bigint, ids string, part bigint")
    return pieces.repartition(*KEY).sortWithinPartitions(*KEY, "part").mapInPandas(_digests, "key_a bigint, key_b bigint, ends_sha256 string")


def tour(tree: DataFrame) -> DataFrame:
    """Each arc of the Euler tour with the ``next`` one; node n is entered by arc 2n and left by 2n + 1.

    Siblings have consecutive numbers and are visited from the highest to the lowest.
    """
    enter, leave, inner = F.col("number") * 2, F.col("number") * 2 + 1, F.col("n_children") > 0
    onward = F.when(F.col(PARENT[0]).isNull(), 0).when(F.col("place") > 1, enter - 2)
    steps = [(enter, F.when(inner, F.col("top") * 2).otherwise(leave)), (leave, onward), (F.when(inner, F.col("bottom") * 2 + 1), leave)]
    arcs = F.explode(F.array(*[F.struct(a.cast("bigint").alias("arc"), b.cast("bigint").alias("next")) for a, b in steps]))
    return tree.select(arcs.alias("step")).select("step.*").filter("arc is not null and next is not null")


def conversation_trie(turns: DataFrame, conversations: DataFrame | None = None, short: int = SHORT) -> DataFrame:
    """One row per node of the prefix trie of ``turns`` (``conv_id``, ``turn``, ``role``, ``text``).

    ``conv_id`` is the smallest conversation through the node and ``parent_conv_id`` that of its parent;
    with ``depth`` they name the nodes. ``n_convs`` counts conversations, ``n_children`` nodes right below,
    ``n_leaves`` childless nodes of the subtree, and ``saved_tokens`` what storing each shared turn of the
    subtree once saves, in characters. ``ends_sha256`` is a digest of the conversations that end here.

    Turns are ordered by ``turn``, NULL first; equal ones by a hash of their content. A NULL role or text
    is empty, repeated rows are turns of their own, and rows without ``conv_id`` form one conversation.
    ``conversations`` adds ids that may have no turn; those end at the root. No rows give no root.
    """
    members = prefixes(turns, turns.select("conv_id").limit(0) if conversations is None else conversations)
    nodes = members.groupBy("depth", *KEY).agg(
        F.count("*").alias("n_convs"), F.min("conv_id").alias("conv_id"), F.min("size").alias("size"), *[F.min(p).alias(p) for p in PARENT]
    )
    nodes = cut_lineage(numbered(nodes, [F.col(c) for c in (*PARENT, "conv_id", *KEY)], PARENT), "trie-nodes")
    children = nodes.filter(F.col(PARENT[0]).isNotNull()).groupBy(*[F.col(p).alias(k) for p, k in zip(PARENT, KEY)])
    children = children.agg(F.count("*").alias("n_children"), F.min("number").alias("bottom"), F.max("number").alias("top"))
    tree = nodes.join(children, KEY, "left").withColumn("n_children", F.coalesce("n_children", F.lit(0).cast("bigint")))
    own = {"leaves": (F.col("n_children") == 0).cast("bigint"), "saved": (F.col("n_convs") - 1) * F.col("size")}
    tree = cut_lineage(tree.withColumns(own), "trie")

    none = F.lit(0).cast("bigint")
    figures = [(F.col("number") * 2, F.col("leaves"), F.col("saved")), (F.col("number") * 2 + 1, none, none)]
    figures = F.explode(F.array(*[F.struct(a.alias("arc"), b.alias("leaves"), c.alias("saved")) for a, b, c in figures]))
    ranked = tree.select(figures.alias("figures")).select("figures.*").join(steps_to_end(tour(tree), short), "arc")
    run = numbered(ranked, [F.col("after").desc()], leaves="sum", saved="sum")
    sign = F.when(F.col("arc") % 2 == 1, 1).otherwise(-1)
    below = run.groupBy(F.shiftright("arc", 1).alias("number")).agg(
        F.sum(sign * F.col("leaves")).alias("leaves_below"), F.sum(sign * F.col("saved")).alias("saved_below")
    )

    spread = F.explode(F.sequence(F.lit(0), F.floor((F.col("n_children") - 1) / BLOCK)))
    parents = tree.filter("n_children > 0").select(
        *[F.col(k).alias(p) for k, p in zip(KEY, PARENT)], F.col("conv_id").alias("parent_conv_id"), spread.alias("block")
    )
    found = tree.withColumn("block", F.floor((F.col("place") - 1) / BLOCK)).join(parents, [*PARENT, "block"], "left")
    found = found.join(below, "number").join(ends(members), KEY, "left")
    return found.select(
        "conv_id",
        "depth",
        "parent_conv_id",
        "n_convs",
        "n_children",
        (F.col("leaves") + F.col("leaves_below")).alias("n_leaves"),
        (F.col("saved") + F.col("saved_below")).alias("saved_tokens"),
        F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"),
    )
