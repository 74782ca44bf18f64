"""From raw documents to shuffled shards of a training corpus.

Poor documents go first, then near-copies, then documents that hold benchmark items. What is left is
mixed to the weights of its sources and dealt into shards. Every stage takes the documents that the
one before kept, with the columns of ``documents``; the last adds ``shard`` and ``slot``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlake.llm.decontamination import decontaminate
from ledgerlake.llm.mixing import mixed_documents
from ledgerlake.llm.quality_model import keep_good, learn_ranking
from ledgerlake.llm.sharding import shard_documents
from ledgerlake.llm.simhash import drop_near_copies
from ledgerlake.session import cut_lineage, drop_stage, passing_stages


def good_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the quality model, learned from ``labels``, does not reject."""
    return keep_good(docs, learn_ranking(docs, spark.read.parquet(f"{tables_dir}/labels.parquet")))


def distinct_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of every group of near-copies."""
    return drop_near_copies(docs)


def clean_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without items of ``benchmark``."""
    return decontaminate(docs, spark.read.parquet(f"{tables_dir}/benchmark.parquet"))


def weighted_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents repeated or left out so that the sources have their weights."""
    return mixed_documents(docs)


def sharded_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents in random order, with their shard and the slot in it."""
    return shard_documents(docs)


STAGES = [
    ("quality", good_documents),
    ("near-duplicates", distinct_documents),
    ("decontamination", clean_documents),
    ("mixing", weighted_documents),
    ("sharding", sharded_documents),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Applies all stages to the ``documents`` of a folder; each is stored before the next reads it.

    What a stage wrote for itself is deleted once its documents are stored, and those once the next has read them.
    """
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for name, stage in STAGES:
        with passing_stages() as kept:
            done, docs = docs, cut_lineage(stage(spark, docs, tables_dir), f"corpus-{name}")
            kept.append(docs)
        drop_stage(done)
    return docs
