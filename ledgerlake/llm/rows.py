"""Carrying input rows through an operator, and the word rule shared by the text operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: A word is a run of characters other than the six ASCII blanks.
WORD = r"[^\x20\x09-\x0D]+"


def packed(docs: DataFrame, **added: Column) -> DataFrame:
    """One column ``row`` with all input columns, beside the ``added`` ones."""
    return docs.select(F.struct("*").alias("row"), *[c.alias(n) for n, c in added.items()])


def unpacked(df: DataFrame, columns: list[str], **results: Column) -> DataFrame:
    """The input columns again, then ``results``; a result replaces an input column of its name."""
    taken = {n.lower() for n in results}
    made = df.select("row", *[c.alias(f"result_{i}") for i, c in enumerate(results.values())])
    kept = [F.col("row").getField(c).alias(c) for c in columns if c.lower() not in taken]
    return made.select(*kept, *[F.col(f"result_{i}").alias(n) for i, n in enumerate(results)])


def n_words(text: Column) -> Column:
    """Number of words of a text as bigint; NULL has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("bigint")


def row_key(doc_id: Column, text: Column, seed: int = 0) -> Column:
    """Hash of id and text from 0 to 2^63 - 1; only wholly repeated documents share one."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), doc_id, F.lit("|"), text), 1)


def range_bits(n_rows: int) -> int:
    """Leading key bits that cut ``n_rows`` uniform keys into about sqrt(n) ranges of sqrt(n) rows.

    Both the list of ranges and the rows of one range then stay small: 5 * 10^10 rows give
    262,144 ranges of some 190,000 rows.
    """
    return max(1, (max(n_rows, 1).bit_length() + 1) // 2)
