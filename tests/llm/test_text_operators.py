"""Near-duplicates, decontamination, byte removal, models and rules on small rows made up here."""

import hashlib
import random
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerlake.llm import quality_rules, simhash, word_model
from ledgerlake.llm.components import connected
from ledgerlake.llm.decontamination import decontaminate, passage_distance
from ledgerlake.llm.private_data import Field, find_private_data, pattern_spans
from ledgerlake.llm.quality_model import RIDGE, features, keep_good, learn_ranking
from ledgerlake.llm.quality_rules import apply_rules, defects
from ledgerlake.llm.substring_dedup import remove_repeated_bytes
from ledgerlake.llm.word_model import learn_words, score_texts

DOCS = "doc_id long, text string, key string, row int"


def table(spark, texts, start=0):
    return spark.createDataFrame([(i, t, "own", 1) for i, t in enumerate(texts, start)], DOCS)


def prose(draw, n):
    return " ".join("".join(draw.choices("abcdefgh", k=draw.randint(2, 6))) for _ in range(n))


def test_components(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, 90), (90, 95), (7, 7)]
    found = {r["node"]: r["root"] for r in connected(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == dict.fromkeys(range(41), 0) | dict.fromkeys((90, 95, 100), 90)


@pytest.mark.parametrize("node_rows", [4096, 8])
def test_every_close_pair_of_codes_is_linked(spark, node_rows):
    draw = random.Random(3)
    codes = {draw.getrandbits(64) for _ in range(60)}
    for code in list(codes)[:20]:
        codes |= {code ^ sum(1 << b for b in draw.sample(range(64), draw.randint(1, 4))) for _ in range(12)}
    codes = sorted(codes)
    root = {c: c for c in codes}
    for a, b in combinations(codes, 2):
        if (a ^ b).bit_count() <= 3 and root[a] != root[b]:
            old = root[b]
            root = {c: root[a] if r == old else r for c, r in root.items()}
    signed = [(int(np.uint64(c).astype(np.int64)),) for c in codes]
    nodes = simhash.upper_nodes(spark.createDataFrame(signed, "fp long"), 3, node_rows)
    nodes = nodes.repartition("mask", "shared").sortWithinPartitions("mask", "shared")
    links = nodes.mapInPandas(simhash._node_links(3), "a bigint, b bigint")
    found = {r["node"] % 2**64: r["root"] % 2**64 for r in connected(links).collect()}
    groups = lambda of: {frozenset(c for c in codes if of[c] == r) for r in set(of.values())}
    assert groups({c: found.get(c, c) for c in codes}) == groups(root)


def test_near_copies(spark):
    draw = random.Random(5)
    text = prose(draw, 400)
    docs = table(spark, [text, prose(draw, 50), text + " end", None, "", text.upper(), "one two"])
    found = {r["doc_id"]: (r["component_id"], r["fp"]) for r in simhash.near_groups(docs).collect()}
    assert [found[i][0] for i in range(7)] == [0, 1, 0, 3, 3, 0, 6]
    assert found[3][1] == 0
    one = spark.range(1).select(F.xxhash64(F.lit("one two"))).first()[0]
    assert found[6][1] == one
    kept = simhash.drop_near_copies(docs.union(docs))
    assert kept.columns == docs.columns and sorted(r["doc_id"] for r in kept.collect()) == [0, 1, 3, 6]


def test_near_copies_are_told_apart_by_text(spark):
    draw = random.Random(12)
    a, b, c, d, e = (prose(draw, 200) for _ in range(5))
    rows = [(1, a), (None, a), (None, b), (None, c), (None, c.upper()), (2, d), (2, e), (2, d.upper()), (3, e)]
    kept = simhash.drop_near_copies(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r["doc_id"] or 0, r["text"].lower()) for r in kept) == sorted([(1, a), (0, b), (0, c), (2, d), (2, e)])


def test_passage_distance():
    def slow(item, text):
        row = [0] * (len(text) + 1)
        for i, a in enumerate(item, 1):
            new = [i]
            for j, b in enumerate(text, 1):
                new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (a != b)))
            row = new
        return min(row)

    draw = random.Random(1)
    for _ in range(300):
        item, text = ("".join(draw.choices("abc", k=draw.randint(1, n))) for n in (9, 20))
        assert passage_distance(item, text) == slow(item, text)


def test_documents_with_benchmark_items_go(spark):
    draw = random.Random(2)
    item = prose(draw, 30)
    misprinted = item[:40] + "Z" + item[41:90] + item[92:]
    items = spark.createDataFrame([(1, item), (2, None), (3, " ")], "item_id long, text string")
    texts = [prose(draw, 80), f"before {item.upper()} after", f"x {misprinted} y", item[: len(item) // 2], None, "", item.replace(" ", "\n")]
    kept = decontaminate(table(spark, texts), items)
    assert sorted(r["doc_id"] for r in kept.collect()) == [0, 3, 4, 5]
    assert decontaminate(table(spark, texts), items.limit(0)).count() == len(texts)


def test_repeated_bytes(spark):
    draw = random.Random(4)
    shared, other = prose(draw, 60), prose(draw, 30)
    texts = [shared, prose(draw, 40) + shared[50:190] + "é", None, "", "ab" * 400, shared, other + other, "b" + "ab" * 90, shared[:99], other[3:103]]
    got = {r["doc_id"]: r for r in remove_repeated_bytes(table(spark, texts)).collect()}
    seen = set()
    for i, text in enumerate(texts):
        data = (text or "").encode()
        gone = set()
        for at in range(len(data) - 99):
            piece = data[at : at + 100]
            gone |= set(range(at, at + 100)) if piece in seen else set()
            seen.add(piece)
        kept = bytes(b for at, b in enumerate(data) if at not in gone)
        runs = sum(at - 1 not in gone for at in gone)
        assert (got[i]["n_bytes"], got[i]["n_removed"], got[i]["n_spans"]) == (len(data), len(gone), runs)
        assert got[i]["kept_sha256"] == hashlib.sha256(kept).hexdigest() and got[i]["kept"] == kept


def test_private_data(spark):
    """All addresses and numbers are made up for the test."""
    text = "Mail a.b@mail.example.com or +1 (555) 010-9999; card 4111 1111 1111 1111, host 10.0.0.300 or 10.0.0.30."
    spans, _ = pattern_spans(text)
    assert [(k, text[s:e]) for s, k, e in spans] == [
        (0, "a.b@mail.example.com"), (3, "+1 (555) 010-9999"), (2, "4111 1111 1111 1111"), (1, "10.0.0.30"),
    ]
    texts = [f"Call +1 (555) 010-{n} now" for n in range(1000, 1060)] + ["Call 010-1007 now, +1 (555) 010-1007", None, "", "1" * 50_000, "@" * 1000]
    found = {r["doc_id"]: r for r in find_private_data(table(spark, texts)).collect()}
    assert found[60]["n_phone"] == 1 and found[60]["spans"] == "phone:5:13,phone:19:36" and found[60]["base"] == "phone:19:36"
    assert [found[i]["spans"] for i in range(61, 65)] == [""] * 4


def test_repeats_of_private_data(spark):
    """Numbers and addresses are made up. Parts of them are repeated without prefix or in other groups."""
    draw = random.Random(8)
    texts, planted = [], []
    for i in range(400):
        a, b, c = draw.randint(20, 99), draw.randint(1000, 9999), draw.randint(1000, 9999)
        whole, part = draw.choice([
            (f"+49 {a} {b} {c}", f"{a} {b} {c}"),
            (f"+1 (5{a}) 0{a}-{b}", f"5{a} 0{a}{b}"),
            (f"anna.{b}@mail.example.com", f"anna.{b}@mail"),
        ])
        first, second = (whole, part) if i % 2 else (part, whole)
        text = f"{prose(draw, 9)} {first} {prose(draw, 12)} {second} {prose(draw, 3)} in {draw.randint(1990, 2030)}"
        texts.append(text)
        planted.append(((text.rindex if i % 2 else text.index)(f" {part} ") + 1, len(part)))
    clean = [f"{prose(draw, 9)} {(n := draw.randint(10**6, 10**12))}, {prose(draw, 5)} {n} or {draw.randint(1, 999)} {n % 10**5}" for _ in range(400)]
    found = {r["doc_id"]: r for r in find_private_data(table(spark, texts + clean)).collect()}
    caught = sum(f":{start}:{start + size}" in found[i]["spans"] for i, (start, size) in enumerate(planted))
    assert caught >= 0.9 * len(planted)
    assert all(found[i]["spans"].count(":") == 4 for i in range(400) if f":{planted[i][0]}:" in found[i]["spans"])
    assert not any(found[i]["spans"] != found[i]["base"] for i in range(400, 800))


def test_long_text_of_numbers():
    text = " ".join(map(str, range(200_000)))
    field = Field(text)
    assert field.base == [] and len(field.words) == 200_000


def test_long_words_differ_in_shape():
    start = "x1/" * 30
    one, other, again = (Field(start + end).shape[0] for end in ("a=1", "a-22", "b=7"))
    assert one == again != other
    assert Field("1" * 50).shape[0] == Field("2" * 5000).shape[0] != Field("1" * 12).shape[0]


def test_quality_model_ranks_unseen_documents(spark):
    draw = random.Random(6)
    texts = [prose(draw, 60) if i % 3 else " ".join("$$" + w for w in prose(draw, 60).split()) for i in range(300)]
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(200)], "doc_id long, quality int")
    docs = table(spark, [*texts, None, ""])
    ranking = learn_ranking(docs, labels)
    kept = {r["doc_id"] for r in keep_good(docs, ranking).collect()}
    assert sum((i in kept) == (i % 3 > 0) for i in range(200, 300)) >= 98
    assert keep_good(docs, learn_ranking(docs, labels.limit(0))).count() == 302


def test_quality_model_compares_every_labelled_pair(spark):
    draw = random.Random(12)
    good = np.array([draw.random() < 0.8 for _ in range(8500)])
    texts = [" ".join(draw.choices(["abc", "bcd", "cde"], [2 + g, 2, 2 - g], k=4)) for g in good]
    labels = spark.createDataFrame([(i, int(g)) for i, g in enumerate(good)], "doc_id long, quality int")
    ranking = learn_ranking(table(spark, texts), labels)
    x = np.array([features(t) for t in texts], float)
    strength = x @ ranking.weights
    upset = 1 / (1 + np.exp(strength[good][:, None] - strength[~good]))
    slope = upset.mean(axis=1) @ x[good] / good.sum() - upset.mean(axis=0) @ x[~good] / (~good).sum()
    assert np.allclose(slope, RIDGE * ranking.weights, atol=1e-5)
    assert (strength < ranking.cut - 1e-3).mean() <= 1 - good.mean() <= (strength < ranking.cut + 1e-3).mean()


def test_quality_rules(spark):
    assert defects("a b\na b\n\n  \n#x") == (5, 6, 1, 1, 0)
    assert defects("a b c d e a b c d e f") == (11, 11, 0, 0, 10)
    assert defects(None) == (0,) * 5
    draw = random.Random(8)
    known = prose(draw, 40).split()
    docs = table(spark, [" ".join(draw.choices(known, k=60)) for _ in range(40)] + ["%%%% " * 3 + " ".join(f"%{i}%%" for i in range(40)), None, "few words"])
    kept = {r["doc_id"]: r["kept"] for r in apply_rules(docs, docs.filter("doc_id < 20")).collect()}
    assert all(kept[i] for i in range(40)) and not any(kept[i] for i in (40, 41, 42))


def test_every_trusted_document_counts(spark, monkeypatch):
    draw = random.Random(10)
    docs = table(spark, [prose(draw, 20) for _ in range(60)]).union(spark.createDataFrame([(None, "no id", "own", 1)], DOCS))
    listed = spark.range(200_000).select(F.col("id").alias("doc_id"))
    codes = [quality_rules.gram_buckets(r["text"], quality_rules.BITS) for r in docs.collect()]
    good, everything = (np.bincount(np.concatenate(c), minlength=1 << quality_rules.BITS) for c in (codes[:60], codes))
    corpus = (everything + 1) / (everything.sum() + len(everything))
    expected = np.log((good + quality_rules.PRIOR * corpus) / (good.sum() + quality_rules.PRIOR) / corpus)
    assert np.allclose(quality_rules.log_ratios(docs, listed), expected)
    monkeypatch.setattr(quality_rules, "BLOCK_BYTES", 10_000)
    assert np.allclose(quality_rules.log_ratios(docs, listed.union(listed.limit(9))), expected)


def test_id_set(spark):
    draw = random.Random(11)
    ids = [*draw.sample(range(-40_000, 90_000), 30_000), *(draw.randint(-(2**63), 2**63 - 1) for _ in range(500)), 2**63 - 1, -(2**63), 5, 5]
    groups = quality_rules.grouped_ids(spark.createDataFrame([(i,) for i in ids], "id long")).toArrow()
    room = sum(len(g["bits"] or b"") + 8 * len(g["ids"] or []) for g in groups.to_pylist())
    assert room < 30_000  # the close ids take less than a byte each
    asked = np.array([*range(-50_000, 100_000), *ids[30_000:], 2**62], np.int64)
    assert (quality_rules.IdSet(groups).holds(asked) == np.isin(asked, np.array(ids, np.int64))).all()
    assert not quality_rules.IdSet(groups.slice(0, 0)).holds(asked).any()


def test_word_model_learns_context(spark):
    draw = random.Random(9)
    first, second = ["the", "cat", "sat", "mat"], ["der", "hund", "lag", "dort"]
    texts = [" ".join(draw.choices(first if i % 2 else second, k=30)) for i in range(200)]
    model = learn_words(table(spark, texts))
    assert (model.n_tokens, model.n_words) == (200 * 31, 9)
    ask = [f"the {w}" for w in [*first, *second, "unseen"]] + ["the", None, "", "the"]
    scores = {r["doc_id"]: r for r in score_texts(table(spark, ask), model).collect()}
    assert scores[1]["score"] > scores[4]["score"] + 1
    assert scores[8]["n_known"] == 2 and scores[8]["n_tokens"] == 3
    assert scores[10]["score"] == scores[11]["score"] and scores[10]["n_tokens"] == 1
    held = [" ".join(draw.choices(first, k=30)) for _ in range(20)]
    assert all(r["score"] > r["base_score"] for r in score_texts(table(spark, held), model).collect())


def test_word_model_knows_the_previous_word(spark, monkeypatch):
    draw = random.Random(11)
    names = [f"n{i}" for i in range(100)]
    texts = [" ".join(f"{n} of{n}" for n in draw.choices(names, k=30)) for _ in range(200)]
    model = learn_words(table(spark, texts))
    ask = table(spark, ["n7 ofn7 n8 ofn8", "n7 ofn8 n8 ofn7", "n7 unseen ofn7", None])
    scores = {r["doc_id"]: r for r in score_texts(ask, model).collect()}
    assert scores[0]["score"] > scores[1]["score"] + 3
    for name, value in (("FREQUENT", 90), ("PAIR_SHARE", 1)):
        monkeypatch.setattr(word_model, name, value, raising=False)
        for r in score_texts(ask, model).collect():
            assert tuple(r) == pytest.approx(tuple(scores[r["doc_id"]]), rel=1e-5)


def test_customers_of_repeated_pairs_are_seated(spark):
    draw = random.Random(5)
    model = learn_words(table(spark, [" ".join(draw.choices("abcdef", k=40)) for _ in range(50)]))
    opened = {r["word"]: r["opened"] for r in model.vocabulary.collect()}
    taken = dict.fromkeys(opened, 0.0)
    for r in model.pairs.collect():
        assert 1 <= r["tables"] <= r["n"] and (r["n"] > 1 or r["tables"] == 1)
        taken[r["previous"]] += r["tables"]
    assert taken == pytest.approx(opened)
    assert sum(taken.values()) > model.pairs.count()


def test_frequent_words_are_stored_by_rank(spark, monkeypatch):
    monkeypatch.setattr(word_model, "FREQUENT", 3)
    texts = ["b b b b a a a", "b b a", "rare"]
    pairs = learn_words(table(spark, texts)).pairs.collect()
    assert {r["previous"] for r in pairs} | {r["word"] for r in pairs} > {0, 1, 2}
    assert {(r["previous"], r["word"]): r["n"] for r in pairs}[0, 0] == 4
    assert len({r["word"] for r in pairs} - {0, 1, 2}) == 1


def test_empty_tables(spark):
    none = spark.createDataFrame([], DOCS)
    model = learn_words(none)
    for rows in (simhash.near_groups(none), simhash.drop_near_copies(none), remove_repeated_bytes(none), find_private_data(none), apply_rules(none, none), score_texts(none, model)):
        assert rows.collect() == []
    assert score_texts(table(spark, ["a b"]), model).count() == 1
