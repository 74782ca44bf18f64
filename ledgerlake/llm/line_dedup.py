"""Removing passages of lines that an earlier document already has.

Three consecutive lines form a window, and windows overlap. A window found anywhere before is a
repeat; the lines it covers go. Only hashes of windows are grouped and joined, with their counts
pre-aggregated, so that a passage held by a third of all documents does not meet in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.llm.rows import packed, row_key, unpacked
from ledgerlake.session import cut_lineage

WINDOW = 3


def remove_repeated_lines(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """Drops lines of ``text`` covered by a window of lines that starts earlier in the corpus.

    Earlier means a smaller ``doc_id`` (NULL first), or the same document and a smaller line
    number. Lines end at a newline and are compared without surrounding spaces; windows of blank
    lines never count. Adds ``n_lines`` and ``n_removed``. Texts of fewer lines than a window stay as
    they are, NULL stays NULL with 0 lines. Wholly repeated rows count as one document and keep the
    same lines; rows that share an id but not the text are ordered by a hash of the text.
    """
    lines = F.split("text", "\n", -1)
    trimmed = F.transform(lines, lambda x: F.trim(x))
    starts = F.sequence(F.lit(0), F.size("lines") - window)

    def digest(i):
        of = [F.get(F.col("lines"), i + k) for k in range(window)]
        return F.when(F.concat(*of) != "", F.struct(F.xxhash64(*of).alias("a"), F.xxhash64(*of[::-1]).alias("b")))

    windows = cut_lineage(
        docs.select("doc_id", row_key(F.col("doc_id"), F.col("text")).alias("key"), trimmed.alias("lines"))
        .filter(F.size("lines") >= window)
        .select("doc_id", "key", F.posexplode(F.transform(starts, digest)).alias("line", "digest"))
        .filter("digest is not null")
        .select("doc_id", "key", "line", "digest.*"),
        "line-windows",
    )
    start = F.struct("doc_id", "key", "line")
    repeated = cut_lineage(
        windows.groupBy("a", "b").agg(F.min(start).alias("first"), F.count("*").alias("n")).filter("n > 1").drop("n"), "line-repeats"
    )
    covered = (
        windows.join(repeated, ["a", "b"])
        .filter(~start.eqNullSafe(F.col("first")))
        .select("doc_id", "key", F.explode(F.sequence("line", F.col("line") + (window - 1))).alias("line"))
        .groupBy("doc_id", "key")
        .agg(F.collect_set("line").alias("covered"))
    )
    rows = packed(docs, id=F.col("doc_id"), own=row_key(F.col("doc_id"), F.col("text")))
    joined = rows.join(covered, F.col("id").eqNullSafe(F.col("doc_id")) & (F.col("own") == F.col("key")), "left")
    text = F.col("row.text")
    split = F.split(text, "\n", -1)
    left = F.array_except(F.sequence(F.lit(0), F.size(split) - 1), F.col("covered"))
    kept = F.array_join(F.transform(left, lambda i: F.get(split, i)), "\n")
    return unpacked(
        joined,
        docs.columns,
        text=F.when(F.col("covered").isNull(), text).otherwise(kept),
        n_lines=F.when(text.isNull(), 0).otherwise(F.size(split)),
        n_removed=F.coalesce(F.size("covered"), F.lit(0)),
    )
