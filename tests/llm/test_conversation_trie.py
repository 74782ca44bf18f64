"""The conversation trie against one built with dictionaries, over short chat turns made up for the test."""

import hashlib
import random
from collections import defaultdict

import pytest

from ledgerlake.llm.conversation_trie import conversation_trie
from ledgerlake.llm.list_ranking import steps_to_end

SCHEMA = "conv_id long, turn long, role string, text string, depth int, number string"


def expected(rows, ids=()):
    turns = defaultdict(list, {i: [] for i in ids})
    for conv, turn, role, text, *_ in rows:
        turns[conv].append((turn is not None, turn or 0, role or "", text or ""))
    chats = {c: [t[2:] for t in sorted(own)] for c, own in turns.items()}
    members = defaultdict(list)
    for c, chat in chats.items():
        for d in range(len(chat) + 1):
            members[tuple(chat[:d])].append(c)
    out = []
    for node, convs in members.items():
        under = [n for n in members if n[: len(node)] == node]
        ends = ",".join(str(c) for c in sorted(convs) if len(chats[c]) == len(node))
        out.append((
            min(convs), len(node), min(members[node[:-1]]) if node else None, len(convs),
            sum(len(n) == len(node) + 1 for n in under),
            sum(not any(m[:-1] == n and m for m in members) for n in under),
            sum((len(members[n]) - 1) * len(n[-1][1]) for n in under if n),
            hashlib.sha256(ends.encode()).hexdigest(),
        ))
    return sorted(out, key=str)


@pytest.mark.parametrize("short", [10, 1 << 16])
def test_equals_a_trie_of_dictionaries(spark, short):
    draw = random.Random(2)
    rows = []
    for conv in draw.sample(range(5000), 120):
        for turn in range(draw.randint(1, 5)):
            rows.append((conv, turn or None, draw.choice(["user", None]), draw.choice(["hi", "", "long text", None]), 1, "own"))
    rows += [(9000 + i, t, "user", f"same {t}", 1, "own") for i in range(30) for t in range(12)]
    draw.shuffle(rows)
    ids = [7000, 7001, rows[0][0]]
    table = spark.createDataFrame(rows, SCHEMA).repartition(4)
    got = conversation_trie(table, spark.createDataFrame([(i,) for i in ids], "conv_id long"), short).collect()
    assert sorted(map(tuple, got), key=str) == expected(rows, ids)


def test_odd_rows(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert conversation_trie(none).collect() == []
    rows = [(None, 1, "user", "a", 1, "")] * 2 + [(3, None, None, None, None, None)]
    got = conversation_trie(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted((r["depth"], r["n_convs"], r["n_leaves"]) for r in got) == [(0, 2, 2), (1, 1, 1), (1, 1, 1), (2, 1, 1)]


def test_list_ranks(spark):
    order = random.Random(1).sample(range(1, 10_000), 500)
    links = spark.createDataFrame(list(zip(order, [*order[1:], 0])), "arc long, next long")
    found = {r["arc"]: r["after"] for r in steps_to_end(links, short=50).collect()}
    assert found == {arc: len(order) - i for i, arc in enumerate(order)}
