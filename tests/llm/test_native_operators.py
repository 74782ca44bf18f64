"""Mixing, sharding and line removal against direct computations on small tables."""

import re
from collections import Counter, defaultdict

import pytest

from ledgerlake.llm.line_dedup import remove_repeated_lines
from ledgerlake.llm.mixing import mix_sources, mixed_documents
from ledgerlake.llm.sharding import shard_documents

SCHEMA = "doc_id long, text string, source string, size string, row int, key int"
ODD = [
    (1, "a b c d", "x", "own", 1, 1),
    (1, "a b c d", "x", "own", 1, 1),
    (2, None, "x", None, None, None),
    (3, "", None, "own", 3, 3),
    (None, "one two", None, "own", 4, 4),
    (5, "long " * 5000, "y", "own", 5, 5),
    (6, " tab\tand\nline ", "z", "own", 6, 6),
]


def words(text):
    return len(re.findall(r"[^\x20\x09-\x0D]+", text or ""))


def filled(sizes, weights):
    """Targets by handing out the excess again and again."""
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    target, open_, left = dict.fromkeys(sizes, 0.0), set(sizes), float(sum(sizes.values()))
    while left > 1e-9 and open_:
        total = sum(weight[s] for s in open_)
        for s in open_:
            target[s] += left * weight[s] / total
        left = sum(max(0, target[s] - 3 * sizes[s]) for s in open_)
        for s in [s for s in open_ if target[s] >= 3 * sizes[s]]:
            target[s] = 3.0 * sizes[s]
            open_.remove(s)
    return target


def test_mix_meets_the_targets(spark):
    rows = [(i, "w " * (i % 37), f"s{i % 7 if i % 3 else 0}", "", 0, 0) for i in range(600)] + ODD
    mixed = mix_sources(spark.createDataFrame(rows, SCHEMA).repartition(5)).collect()
    sizes, taken = Counter(), Counter()
    for r in mixed:
        assert r["size"] == words(r["text"]) and 0 <= r["taken"] <= 3 * r["size"]
        sizes[r["source"]] += r["size"]
        taken[r["source"]] += r["taken"]
    target = filled(sizes, (5, 2, 1))
    assert len(mixed) == len(rows)
    for r in mixed:
        assert r["source_size"] == sizes[r["source"]] and r["target"] == pytest.approx(target[r["source"]])
    assert all(target[s] - 3 < taken[s] <= target[s] + 1e-6 for s in sizes)


def test_mixed_documents_carry_the_words_taken(spark):
    docs = spark.createDataFrame(ODD, SCHEMA)
    taken = sum(r["taken"] for r in mix_sources(docs).collect())
    out = mixed_documents(docs)
    assert out.columns == docs.columns
    assert sum(words(r["text"]) for r in out.collect()) == taken


def test_shards_are_even_and_do_not_depend_on_order(spark):
    rows = [(i, f"t{i}", "s", "", 0, 0) for i in range(203)] + ODD
    one = shard_documents(spark.createDataFrame(rows, SCHEMA), shards=8).collect()
    two = shard_documents(spark.createDataFrame(rows[::-1], SCHEMA).repartition(7), shards=8).collect()
    assert sorted(one, key=str) == sorted(two, key=str)
    slots = defaultdict(list)
    for r in one:
        slots[r["shard"]].append(r["slot"])
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())


@pytest.mark.parametrize("n", [1, 2, 3, 10, 50])
def test_few_rows_are_sharded_once_each(spark, n):
    out = shard_documents(spark.range(n).selectExpr("id as doc_id", "string(id) as text"), shards=4).collect()
    assert sorted((r["slot"], r["shard"]) for r in out) == [(i // 4, i % 4) for i in range(n)]


def test_lines_of_repeated_windows_go(spark):
    rows = [(1, "a\nb\nc\nd"), (2, "x\na\nb\nc\nd\ny"), (3, "b\nc"), (4, None), (5, ""), (6, "\n\n\n\n"), (7, "q\n b \nc\nd"), (8, "\n\n\n")]
    got = {r["doc_id"]: r for r in remove_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert {i: r["text"] for i, r in got.items()} == {
        1: "a\nb\nc\nd", 2: "x\ny", 3: "b\nc", 4: None, 5: "", 6: "\n\n\n\n", 7: "q", 8: "\n\n\n",
    }
    assert (got[2]["n_lines"], got[2]["n_removed"]) == (6, 4)


def test_empty_tables(spark):
    none = spark.createDataFrame([], SCHEMA)
    for operator in (mix_sources, mixed_documents, shard_documents, remove_repeated_lines):
        assert operator(none).collect() == []
