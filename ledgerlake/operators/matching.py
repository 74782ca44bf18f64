"""Suggest a standard item for labels that the lookups don't know, by similarity of wording.

Labels are compared by the three-character pieces of their match keys; rare pieces weigh more. The lookups
are small fixed tables, so their pieces are an index that is broadcast. An unknown label meets only the known
labels with which it shares a piece.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake.functions.text import label_key

PIECE = 3
LEAST_SIMILARITY = 0.5
TIE = 1e-9


def concept_words(concept: Column) -> Column:
    """'NetIncomeLoss' as 'Net Income Loss'."""
    return F.regexp_replace(concept, r"(?<=[\p{Ll}0-9])(?=\p{Lu})", " ")


def pieces(key: Column) -> Column:
    """Distinct substrings of three characters of a key with a blank at both ends; shorter ones have none."""
    padded = F.concat(F.lit(" "), key, F.lit(" "))
    last = F.length(padded) - PIECE + 1
    cut = F.transform(F.sequence(F.lit(1), F.greatest(last, F.lit(1))), lambda i: F.substr(padded, i, F.lit(PIECE)))
    return F.when(last > 0, F.array_distinct(cut)).otherwise(F.array().cast("array<string>"))


def known_labels(item_aliases: DataFrame, concept_map: DataFrame) -> DataFrame:
    """Every ``key`` of the lookups with an ``item`` it stands for."""
    items = item_aliases.select("item").union(concept_map.select("item"))
    labels = (
        item_aliases.select(label_key(F.col("alias")).alias("key"), "item")
        .union(items.select(label_key(F.col("item")), "item"))
        .union(concept_map.select(label_key(concept_words(F.col("concept"))), "item"))
    )
    return labels.distinct()


def unknown_labels(resolved: DataFrame, facts: DataFrame, concept_map: DataFrame) -> DataFrame:
    """``source``, ``label``, its ``key`` and ``occurrences`` for vendor titles and concepts without an item."""
    vendor = resolved.filter("statement_type = 'Unknown'").groupBy(F.col("title").alias("label")).count()
    mapped = F.broadcast(concept_map.select("taxonomy", "concept").distinct())
    filing = facts.groupBy("taxonomy", "concept").count().join(mapped, ["taxonomy", "concept"], "left_anti")
    filing = filing.groupBy(F.col("concept").alias("label")).agg(F.sum("count").alias("count"))
    keyed = [
        vendor.select(F.lit("vendor").alias("source"), "label", label_key(F.col("label")).alias("key"), "count"),
        filing.select(F.lit("filing"), "label", label_key(concept_words(F.col("label"))), "count"),
    ]
    return keyed[0].union(keyed[1]).withColumnRenamed("count", "occurrences")


def suggest_items(unknown: DataFrame, known: DataFrame, least: float = LEAST_SIMILARITY) -> DataFrame:
    """The most similar known item of each unknown label; NULL where the similarity is below ``least``.

    Similarity is the weight of the pieces two keys share over that of all pieces in either. A piece held by n
    of N known keys weighs 1 + ln((N + 1) / (n + 1)). Ties go to the smallest item. A label's candidates are at
    most the known keys.
    """
    keys = known.select("key").distinct()
    held = keys.select("key", F.explode(pieces(F.col("key"))).alias("piece"))
    n_keys = keys.agg(F.count("*").alias("n_keys"))
    weights = held.groupBy("piece").agg(F.count("*").alias("n"), F.collect_list("key").alias("keys"))

    def weight(n: Column) -> Column:
        return 1 + F.log((F.col("n_keys") + 1) / (n + 1))

    index = weights.join(F.broadcast(n_keys)).select("piece", "keys", weight(F.col("n")).alias("weight"))
    totals = index.select(F.explode("keys").alias("known_key"), "weight").groupBy("known_key").agg(F.sum("weight").alias("known_weight"))
    totals = totals.join(known.select(F.col("key").alias("known_key"), "item"), "known_key")

    # Few labels have very many candidates, so they are dealt over all cores however small they are.
    tasks = 4 * unknown.sparkSession.sparkContext.defaultParallelism
    own = unknown.select("key").distinct().repartition(tasks, "key").select("key", F.explode(pieces(F.col("key"))).alias("piece"))
    own = own.join(F.broadcast(index), "piece", "left").join(F.broadcast(n_keys))
    own = own.withColumn("weight", F.coalesce("weight", weight(F.lit(0))))
    weighed = own.groupBy("key").agg(F.sum("weight").alias("own_weight"))
    shared = own.select("key", "weight", F.explode("keys").alias("known_key")).groupBy("key", "known_key").agg(F.sum("weight").alias("shared"))
    found = shared.join(weighed, "key").join(F.broadcast(totals), "known_key")
    similarity = F.col("shared") / (F.col("own_weight") + F.col("known_weight") - F.col("shared"))
    candidates = found.groupBy("key").agg(F.collect_list(F.struct(similarity.alias("similarity"), "item")).alias("found"))
    best = F.array_max("found")["similarity"]
    item = F.array_min(F.transform(F.filter("found", lambda c: c["similarity"] >= F.col("similarity") - TIE), lambda c: c["item"]))
    picked = candidates.withColumn("similarity", best).select("key", "similarity", F.when(F.col("similarity") >= least, item).alias("item"))
    return unknown.join(picked, "key", "left").select(
        "source", "label", "item", F.coalesce("similarity", F.lit(0.0)).alias("similarity"), "occurrences"
    )
