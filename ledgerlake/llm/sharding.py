"""Sharding by a Feistel permutation of global row numbers.

Rows are numbered 0 to n - 1 in the order of a hash of their content, and a keyed permutation
shuffles the numbers. Shard and slot of a row follow from its permuted number by one division, so
a reader can compute where row i went, and the shuffle can be repeated from the seed alone.
"""

from __future__ import annotations

from math import isqrt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.llm.rows import packed, range_bits, row_key, unpacked
from ledgerlake.session import cut_lineage

SHARDS = 40
SEED = 29
ROUNDS = 6


def _feistel(number: Column, left: int, right: int, seed: int) -> Column:
    """Permutes 0 .. left * right - 1: halves swap, and each is shifted by a hash of the other."""
    start = F.struct(F.floor(number / F.lit(right)).cast("bigint").alias("a"), (number % right).cast("bigint").alias("b"))

    def turn(state: Column, i: Column) -> Column:
        modulus = F.when(i % 2 == 1, F.lit(left)).otherwise(F.lit(right)).cast("bigint")
        shifted = F.pmod(state["a"] + F.pmod(F.xxhash64(F.lit(seed), i, state["b"]), modulus), modulus)
        return F.struct(state["b"].alias("a"), shifted.alias("b"))

    return F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), start, turn, lambda s: s["a"] * F.lit(right) + s["b"])


def permuted(spark, number: Column, n: int, seed: int = SEED) -> Column:
    """Permutation of 0 .. n - 1 by cycle walking.

    The Feistel network permutes the smallest near-square grid that holds n numbers. A number that
    leaves the range is permuted again until it is back. Fewer than sqrt(n) + 1 grid numbers lie
    outside, and the longest walk through them is measured here, so that every row returns. Once a
    step brings none of them back, those left go round among themselves and no row meets them.
    """
    left = isqrt(max(n - 1, 0)) + 1
    right = max(1, -(-n // left))
    walks, left_outside, outside = 0, left * right - n, spark.range(n, left * right).toDF("p")
    while left_outside:
        walks += 1
        outside = cut_lineage(outside.select(_feistel(F.col("p"), left, right, seed).alias("p")).filter(F.col("p") >= n), "walk")
        before, left_outside = left_outside, outside.count()
        if left_outside == before:
            break
    once = _feistel(number, left, right, seed)
    again = F.array_repeat(F.lit(0), walks)
    return F.aggregate(again, once, lambda p, _: F.when(p < n, p).otherwise(_feistel(p, left, right, seed)))


def numbered(docs: DataFrame, content: str = "text", seed: int = SEED) -> tuple[DataFrame, int]:
    """Packed rows with a global row ``number`` from 0, and how many there are.

    Hash keys are cut into equal ranges; a row's number is the count of rows in earlier ranges plus
    its place in its own. No task sorts more than one range.
    """
    keys = docs.select(row_key(F.col("doc_id"), F.col(content), seed).alias("key"))
    n = docs.count()
    shift = 63 - range_bits(n)
    counts = keys.groupBy(F.shiftright("key", shift).alias("range")).agg(F.count("*").alias("rows"))
    offsets = cut_lineage(
        counts.select("range", (F.sum("rows").over(Window.orderBy("range")) - F.col("rows")).alias("before")), "shard-offsets"
    )
    rows = packed(docs, key=row_key(F.col("doc_id"), F.col(content), seed)).withColumn("range", F.shiftright("key", shift))
    place = F.row_number().over(Window.partitionBy("range").orderBy("key"))
    return rows.withColumn("place", place).join(offsets, "range").withColumn("number", F.col("before") + F.col("place") - 1), n


def shard_documents(docs: DataFrame, shards: int = SHARDS, content: str = "text", seed: int = SEED) -> DataFrame:
    """Adds ``shard`` and ``slot`` to every row: shards differ by at most one row, slots have no gaps.

    The result depends on the rows' ``doc_id`` and ``content`` alone, not on their order or
    partitioning; a table without texts can name a checksum as its content. NULLs and empty texts are content like any other; of wholly repeated rows each
    gets a place of its own. With fewer rows than shards the last shards stay empty, and an empty
    table gives an empty result.
    """
    rows, n = numbered(docs, content, seed)
    place = rows.withColumn("place", permuted(docs.sparkSession, F.col("number"), n, seed))
    return unpacked(
        place,
        docs.columns,
        shard=(F.col("place") % shards).cast("int"),
        slot=F.floor(F.col("place") / shards).cast("bigint"),
    )
