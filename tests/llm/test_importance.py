"""Importance resampling and global row numbers against direct computations on small made-up rows."""

import hashlib
import math
import random
import re
from collections import Counter, defaultdict
from zlib import crc32

import pytest
from pyspark.sql import functions as F

from ledgerlake.llm import importance
from ledgerlake.llm.ordered import numbered


def grams(text):
    words = re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    runs = [" ".join(words[i : i + k]) for k in (1, 2, 3) for i in range(len(words) - k + 1)]
    return len(words), [crc32(r.encode()) % 10000 for r in runs]


def expected(docs, target):
    corpus, aim = (Counter(b for _, t in rows for b in grams(t)[1]) for rows in (docs, target))
    s_all, t_all = sum(corpus.values()), sum(aim.values())
    out = []
    for i, text in docs:
        n, found = grams(text)
        weight = sum(
            math.floor(1000 * math.log((aim[b] + 1.0) * (s_all + 10000.0) / ((corpus[b] + 1.0) * (t_all + 10000.0)))) for b in found
        )
        h = int(hashlib.sha256(f"42:{i}".encode()).hexdigest()[:8], 16)
        out.append([i, n, len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))])
    able = sorted((r for r in out if r[1] >= 20), key=lambda r: (-r[4], r[0]))
    rank = {r[0]: k for k, r in enumerate(able[: 5 * len(able) // 100], 1)}
    return sorted((*r, rank.get(r[0])) for r in out)


def test_ranks_equal_a_direct_computation(spark, monkeypatch):
    monkeypatch.setattr(importance, "PORTION", 7)
    draw = random.Random(8)
    vocabulary = ["the", "Of", "É-tude", "naïve", "x1", "z", "中文", "a_b", "İ", "K"]
    docs = [(i, " ".join(draw.choices(vocabulary, k=draw.randint(0, 60)))) for i in range(400)] + [(900, None), (901, ""), (902, "--- \x7f")]
    target = [(1, "the the x1 z naïve z"), (2, None), (3, "z z z")]
    tables = [spark.createDataFrame(rows, "doc_id long, text string").repartition(5) for rows in (docs, target)]
    scores = importance.importance_scores(*tables)
    columns = ["doc_id", "n_words", "n_features", "weight", "score", "rank"]
    got = importance.draw_highest(scores).select(columns).collect()
    assert sorted(map(tuple, got)) == expected(docs, target)
    assert sum(r["rank"] is not None for r in got) > 10


def test_odd_rows(spark):
    schema = "doc_id long, text string, score string, rank int, row string"
    text = "word " * 30
    rows = [(None, text, "own", 7, "r")] * 30 + [(5, text, "own", 7, "r")] * 30
    drawn = importance.resample(spark.createDataFrame(rows, schema), spark.createDataFrame([], schema), percent=60)
    got = drawn.collect()
    assert sorted(r["rank"] for r in got) == list(range(1, 37)) and {r["row"] for r in got} == {"r"}
    none = spark.createDataFrame([], schema)
    assert importance.draw_highest(importance.importance_scores(none, none)).collect() == []


@pytest.mark.parametrize("k", [1, 2, 7, 99, 100])
def test_threshold(spark, k):
    values = [-(2**63), 2**63 - 1] + [v // 3 for v in range(98)]
    rows = spark.createDataFrame([(v,) for v in values], "v long")
    assert importance.threshold(rows, F.col("v"), k) == sorted(values)[-k]


def test_groups_go_on_across_ranges(spark):
    draw = random.Random(4)
    rows = [(draw.choice([None, 0, 1, 1, 1, 1, 2**62, -5]), i, draw.getrandbits(62), draw.getrandbits(40)) for i in range(3000)]
    table = spark.createDataFrame(rows, "g long, i long, x long, s long")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "100")
    try:
        got = numbered(table, [F.col("g"), F.col("i")], ["g"], x="xor", s="sum").orderBy("number").collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    groups = defaultdict(lambda: [0, 0, 0])
    for n, (g, i, x, s) in enumerate(sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1])), 1):
        state = groups[g]
        state[:] = state[0] + 1, state[1] ^ x, state[2] + s
        r = got[n - 1]
        assert (r["number"], r["g"], r["i"], r["place"], r["x"], r["s"]) == (n, g, i, *state)
