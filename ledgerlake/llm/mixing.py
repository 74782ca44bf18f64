"""Mixing sources to target weights.

Every document gets a hash-random key. Within its source the keys are put in order, the words are
summed up along that order, and the source's list is cut where its budget is used up; a source
whose budget exceeds its size is read whole as often as it fits before the cut. Only sizes and
keys are shuffled: a first pass sums words over equal ranges of keys, a second sorts the one range
of each source that holds the cut. The cut is a key, so the texts are marked where they lie.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.llm.rows import n_words, packed, range_bits, row_key, unpacked
from ledgerlake.session import cut_lineage

WEIGHTS = (5.0, 2.0, 1.0)
MAX_EPOCHS = 3
SEED = 17


def source_targets(totals: DataFrame, weights: Sequence[float] = WEIGHTS, max_epochs: int = MAX_EPOCHS) -> DataFrame:
    """Adds ``target`` to one row per ``source`` with its ``source_size``.

    Sources in code-point order, NULL last, take the weights in turn and share the size of all.
    No target exceeds ``max_epochs`` times its source; what is cut off goes to the others by
    weight. That is min(cap, level * weight) for one common level, which is the largest of the
    levels reached when the k sources with the least room are taken as full, for k = 0, 1, ...
    The windows without partitions hold one row per source.
    """
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (F.col("rank") % len(weights) + 1).cast("int"))
    by_room = Window.orderBy(F.col("cap") / F.col("weight"), "rank")
    everything = Window.partitionBy()
    full_before = F.sum("cap").over(by_room) - F.col("cap")
    open_weight = F.sum("weight").over(everything) - F.sum("weight").over(by_room) + F.col("weight")
    return (
        totals.withColumn("rank", F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1)
        .withColumn("weight", weight)
        .withColumn("cap", F.col("source_size") * float(max_epochs))
        .withColumn("level", (F.sum("source_size").over(everything) - full_before) / open_weight)
        .withColumn("target", F.least("cap", F.max("level").over(everything) * F.col("weight")))
        .select("source", "source_size", "target")
    )


def source_cuts(docs: DataFrame, weights: Sequence[float], max_epochs: int, seed: int) -> DataFrame:
    """Per source its size, target, whole epochs and the key at which the last epoch is cut."""
    sizes = cut_lineage(
        docs.select("source", row_key(F.col("doc_id"), F.col("text"), seed).alias("key"), n_words(F.col("text")).alias("size")),
        "mix-sizes",
    )
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    budget = F.floor("target").cast("bigint")
    targets = cut_lineage(
        source_targets(totals, weights, max_epochs)
        .withColumn("epochs", F.when(F.col("source_size") > 0, F.floor(budget / F.col("source_size"))).otherwise(0).cast("int"))
        .withColumn("rest", budget - F.col("epochs") * F.col("source_size")),
        "mix-targets",
    )

    def holding_cut(sums: DataFrame, at: str, room: Column) -> DataFrame:
        """Of each source, the row of ``sums`` in which the words summed up along ``at`` reach ``room``."""
        upto = F.sum("words").over(Window.partitionBy("source").orderBy(at))
        found = sums.withColumn("before", upto - F.col("words"))
        return found.filter((F.col("before") < room) & (room <= F.col("before") + F.col("words")))

    ranged = sizes.withColumn("range", F.shiftright("key", 63 - range_bits(sizes.count())))
    same_source = F.col("s.source").eqNullSafe(F.col("t.source"))
    sums = ranged.groupBy("source", "range").agg(F.sum("size").alias("words"))
    sums = sums.alias("s").join(targets.alias("t"), same_source).select("s.*", "rest")
    at_range = holding_cut(sums, "range", F.col("rest"))
    inside = (
        ranged.alias("s")
        .join(at_range.alias("t"), same_source & (F.col("s.range") == F.col("t.range")))
        .groupBy("s.source", "key", (F.col("rest") - F.col("before")).alias("room"))
        .agg(F.sum("size").alias("words"))
    )
    at_key = holding_cut(inside, "key", F.col("room")).select(
        "source", F.col("key").alias("cut_key"), (F.col("room") - F.col("before")).alias("cut_room"), F.col("words").alias("cut_words")
    )
    return cut_lineage(
        targets.alias("s").join(at_key.alias("t"), same_source, "left").select("s.*", "cut_key", "cut_room", "cut_words"), "mix-cuts"
    )


def mix_sources(
    docs: DataFrame, weights: Sequence[float] = WEIGHTS, max_epochs: int = MAX_EPOCHS, seed: int = SEED
) -> DataFrame:
    """Adds to each document (``doc_id``, ``text``, ``source``) how much of it the mix takes.

    ``size`` is its number of words, ``source_size`` and ``target`` are those of its source, and
    ``taken`` counts the words taken, repeats included: the whole document once per epoch, and of
    the one document at the cut only the words that still fit. The words taken of a source are its
    target rounded down. NULL and empty texts have size 0 and nothing is taken of them; NULL is a
    source like any other; wholly repeated rows share the cut in proportion, each rounded down.
    An empty table gives an empty result.
    """
    cuts = source_cuts(docs, weights, max_epochs, seed)
    rows = packed(
        docs, own=F.col("source"), key=row_key(F.col("doc_id"), F.col("text"), seed), size=n_words(F.col("text"))
    ).join(cuts, F.col("own").eqNullSafe(F.col("source")))
    last = (
        F.when(F.col("key") < F.col("cut_key"), F.col("size"))
        .when(F.col("key") == F.col("cut_key"), F.floor(F.col("size") * F.col("cut_room") / F.col("cut_words")))
        .otherwise(0)
    )
    return unpacked(
        rows,
        docs.columns,
        size=F.col("size"),
        source_size=F.col("source_size"),
        target=F.col("target"),
        taken=(F.col("epochs") * F.col("size") + last).cast("bigint"),
    )


def mixed_documents(docs: DataFrame, **options) -> DataFrame:
    """The mix itself: the columns of ``docs``, each document repeated as often as it is taken.

    The last copy of a document at a source's cut ends after the words that fit, and ``n_chars``,
    where there is one, follows the text. Documents of which nothing is taken are left out.
    """
    mixed = packed(mix_sources(packed(docs, **{c: F.col(c) for c in ("doc_id", "text", "source")}), **options))
    whole, size, taken = F.col("row.row"), F.col("row.size"), F.col("row.taken")
    copies = F.explode(F.sequence(F.lit(1), F.ceil(taken / size).cast("int"))).alias("copy")
    copied = mixed.filter(taken > 0).select(whole.alias("row"), size.alias("size"), taken.alias("taken"), copies)
    fits = F.least(F.col("size"), F.col("taken") - (F.col("copy") - 1) * F.col("size")).cast("int")
    text = F.col("row.text")
    pieces = F.split(F.ltrim(text), r"(?<=[\x20\x09-\x0D])(?=[^\x20\x09-\x0D])")
    cut = F.when(fits < F.col("size"), F.array_join(F.slice(pieces, F.lit(1), fits), "")).otherwise(text)
    results = {"text": cut} | ({"n_chars": F.length(cut).cast("bigint")} if "n_chars" in docs.columns else {})
    return unpacked(copied, docs.columns, **results).select(*docs.columns)
