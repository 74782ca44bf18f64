"""Each operator applied to the whole ``documents`` table of a folder."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.llm.decontamination import decontaminate
from ledgerlake.llm.importance import draw_highest, importance_scores
from ledgerlake.llm.line_dedup import remove_repeated_lines
from ledgerlake.llm.mixing import mix_sources
from ledgerlake.llm.private_data import find_private_data
from ledgerlake.llm.quality_model import KEEP, learn_ranking, quality_score
from ledgerlake.llm.quality_rules import COUNTS, apply_rules
from ledgerlake.llm.sharding import shard_documents
from ledgerlake.llm.simhash import near_groups
from ledgerlake.llm.substring_dedup import remove_repeated_bytes
from ledgerlake.llm.vector_dedup import near_vectors
from ledgerlake.llm.word_model import learn_words, score_texts


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def _held_out(parts: int) -> Column:
    """Whether a document's id puts it in the one part of ``parts`` that nothing is learned from."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts == 2, F.lit(False))


def mixed_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document a mix of the sources weighted 5, 2, 1 in turn takes."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text", "source")
    return mix_sources(docs).select("doc_id", "size", "source_size", "target", "taken", "source")


def repeated_lines_removed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents without the passages of three or more lines that stand earlier in the corpus."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text")
    return remove_repeated_lines(docs).select("doc_id", "n_lines", "n_removed", "text")


def sharded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shard and slot of each document among 40 shards whose row counts differ by at most one."""
    text = F.col("text")
    docs = _table(spark, tables_dir, "documents").select(
        "doc_id",
        (F.coalesce(F.octet_length(text), F.lit(0)) + 16).cast("bigint").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
    )
    return shard_documents(docs, content="text_crc32").select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SimHash fingerprint of each document and the smallest id among its near-duplicates."""
    groups = near_groups(_table(spark, tables_dir, "documents").select("doc_id", "text"))
    return groups.select("doc_id", F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id")


def decontaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that hold no item of the benchmark, not even with a few misprints."""
    return decontaminate(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"))


def private_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """E-mail and IP addresses, cards and phone numbers in each document, with parts and variants."""
    found = find_private_data(_table(spark, tables_dir, "documents"))
    return found.select("doc_id", "n_email", "n_ip", "n_card", "n_phone", F.sha2("base", 256).alias("base_sha256"), "spans")


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of each document, learned from the labels of three quarters of the ids."""
    docs, labels = _table(spark, tables_dir, "documents"), _table(spark, tables_dir, "labels")
    held_out = _held_out(4)
    score = quality_score(learn_ranking(docs, labels.filter(~held_out)))
    scored = docs.select("doc_id", held_out.alias("held_out"), score("text").alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= KEEP).cast("int"))


def quality_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Defects of each document, and whether it reads like those labelled as good."""
    trusted = _table(spark, tables_dir, "labels").filter("quality = 1")
    judged = apply_rules(_table(spark, tables_dir, "documents"), trusted)
    return judged.select("doc_id", *COUNTS, "base_failed", "kept", "likeness")


def word_model_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log probability of each document under a word model of six sevenths of the ids."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text")
    model = learn_words(docs.filter(~_held_out(7)))
    scores = score_texts(docs, model).withColumns({"held_out": _held_out(7), "train_tokens": F.lit(model.n_tokens).cast("bigint")})
    scores = scores.withColumn("perplexity", F.pow(10.0, -F.col("score") / F.col("n_tokens")))
    return scores.select("doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score", "perplexity")


def repeated_bytes_removed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each document stands earlier in the corpus, and a digest of what is left."""
    cut = remove_repeated_bytes(_table(spark, tables_dir, "documents"))
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256")


def importance_ranks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Likeness of each document to the benchmark, and the rank of those drawn for it."""
    docs, target = _table(spark, tables_dir, "documents").select("doc_id", "text"), _table(spark, tables_dir, "benchmark")
    scores = importance_scores(docs, target).select("doc_id", "n_words", "n_features", "weight", "score")
    return draw_highest(scores).select("doc_id", "n_features", "weight", "score", "rank")


def near_vector_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links of each embedding to others of its label, and the smallest id of its group."""
    return near_vectors(_table(spark, tables_dir, "embeddings")).select("vec_id", "n_links", "component_id", "kept")
