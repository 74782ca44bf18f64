"""Documents with awkward columns and items, and all stages of the corpus pipeline on a small folder."""

import os

import corpus_pipeline
from ledgerlake.llm.decontamination import benchmark_matches, decontaminate
from ledgerlake.llm.simhash import drop_near_copies
from ledgerlake.session import checkpoint_root


def test_columns_may_have_any_name(spark):
    rows = [(1, "nothing of note here", "a", 1, 2, 3), (2, "he said No.", "b", 1, 2, 3), (3, None, None, None, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, leaked string, dropped int, key int, root int")
    items = spark.createDataFrame([(7, "no"), (8, "note her")], "item_id long, text string")
    kept = decontaminate(docs, items)
    assert kept.columns == docs.columns and sorted(r["doc_id"] for r in kept.collect()) == [1, 3]
    copies = drop_near_copies(docs.union(docs))
    assert copies.columns == docs.columns and sorted(r["doc_id"] for r in copies.collect()) == [1, 2, 3]


def test_all_stages(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    before = spark.read.parquet(f"{folder}/documents.parquet")
    stages = os.path.join(checkpoint_root(spark), "ledgerlake-stages")
    earlier = set(os.listdir(stages)) if os.path.isdir(stages) else set()
    after = corpus_pipeline.run(spark, folder)
    assert [name.split("-")[:2] for name in set(os.listdir(stages)) - earlier] == [["corpus", "sharding"]]
    assert after.columns == [*before.columns, "shard", "slot"]
    rows = after.collect()
    assert 0 < len({r["doc_id"] for r in rows}) < before.count()
    sizes = [sum(r["shard"] == s for r in rows) for s in range(40)]
    assert sum(sizes) == len(rows) and max(sizes) - min(sizes) <= 1
    assert benchmark_matches(after, spark.read.parquet(f"{folder}/benchmark.parquet")).count() == 0
