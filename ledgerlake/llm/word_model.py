"""A hierarchical Pitman-Yor language model of words.

Each context has a restaurant whose customers are the words seen in it; the first customer at a
table orders its word from the restaurant above. The lowest restaurants belong to the previous word,
whichever it is. Above them are those of the latest landmark, one of the most frequent words of the
corpus; landmarks are never far and tell language and style. They order from the restaurant that all
contexts share, and the tables there from a uniform choice among all words and one unknown.

The seating of all restaurants is sampled. In a previous word's restaurant a word that came once has one
table, so only repeated pairs are seated there; all tables of a pair order from the landmark of one of
its customers. Above, all customers of a word sit in one row. A Gibbs sweep seats pairs and words in
parallel, given the table totals of the sweep before. The later sweeps are averaged.
Frequent words and pairs are scored where the texts lie, from tables of bounded size; the rest are joined
with the vocabulary and the pairs, in which none left is frequent enough to crowd a task.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake.llm.rows import row_key
from ledgerlake.session import cut_lineage, drop_stage

LANDMARKS = 64
#: Words that are numbered by rank, and scored from a table that every task holds.
FREQUENT = 65_536
#: Pairs that are at least one in so many tokens are held by every task too; there cannot be more of them.
PAIR_SHARE = 4_194_304
#: Texts that are scored at once.
PORTION = 2000
SWEEPS = 4
BURN_IN = 2
#: Discount and strength of the restaurants of previous words, of those of landmarks and of the shared one.
PREVIOUS = (0.75, 1.0)
CONTEXT = (0.6, 20.0)
SHARED = (0.7, 20.0)
END = "\n"


@dataclass
class Numbers:
    """Ranks of the most frequent words, which take the place of their hashes: small numbers pack well."""

    hashes: np.ndarray
    ranks: np.ndarray

    @classmethod
    def ranked(cls, hashes: np.ndarray) -> Numbers:
        ranks = np.argsort(hashes)
        return cls(hashes[ranks], ranks)

    def of(self, hashes: np.ndarray) -> np.ndarray:
        place, there = held(self.hashes, hashes)
        return np.where(there, self.ranks[place], hashes) if len(self.ranks) else hashes


def tokens(texts: pd.Series, numbers: Numbers | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Number or hash of each distinct word, the words as places in that list, and the text each is in.

    Words are lower-cased (A to Z) and lie between ASCII blanks; one end follows each text.
    """
    split = pc.ascii_split_whitespace(pc.ascii_lower(pa.array(texts.fillna(""), pa.large_string())))
    words, text = split.flatten(), pc.list_parent_indices(split)
    filled = pc.not_equal(words, "")
    coded, text = words.filter(filled).dictionary_encode(), text.filter(filled).to_numpy()
    hashes = [xxhash.xxh3_64_intdigest(w) for w in [*coded.dictionary.to_pylist(), END]]
    ends = np.searchsorted(text, np.arange(len(texts)), side="right")
    codes = np.insert(coded.indices.to_numpy().astype(np.int64), ends, len(hashes) - 1)
    hashes = np.array(hashes, np.uint64).view(np.int64)
    return numbers.of(hashes) if numbers else hashes, codes, np.insert(text, ends, np.arange(len(texts)))


def contexts(words: np.ndarray, codes: np.ndarray, text: np.ndarray) -> np.ndarray:
    """For each word the number of the latest landmark before it in its text, from 1; 0 for none."""
    mark = np.where((words >= 0) & (words < LANDMARKS), words + 1, 0)[codes]
    at = np.where(mark > 0, np.arange(len(codes)), -1)
    before = np.r_[-1, np.maximum.accumulate(at)[:-1]] if len(at) else at
    same = (before >= 0) & (text[before] == text)
    return np.where(same, mark[before], 0)


def previous(hashes: np.ndarray, codes: np.ndarray) -> np.ndarray:
    """For each word the place of the one before it; a text's first word follows an end."""
    return np.r_[len(hashes) - 1, codes][:-1]


def pair_hash(before: np.ndarray, word: np.ndarray) -> np.ndarray:
    """Hash of two neighbouring words from theirs, small for ranked words; ``_pair`` is the same for columns."""
    bits = before.view(np.uint64)
    return word ^ (bits << np.uint64(17) | bits >> np.uint64(47)).view(np.int64)


def _pair(before: str, word: str) -> Column:
    return F.col(word).bitwiseXOR(F.shiftleft(before, 17).bitwiseOR(F.shiftrightunsigned(before, 47)))


def held(listed: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Place of each wanted value in a sorted list, and whether it is there."""
    if not len(listed):
        return np.zeros(len(wanted), np.int64), np.zeros(len(wanted), bool)
    place = np.minimum(np.searchsorted(listed, wanted), len(listed) - 1)
    return place, listed[place] == wanted


def seated(customers: np.ndarray, opening: np.ndarray, discount: float, draw: np.random.Generator) -> np.ndarray:
    """Tables taken when a word's customers come in one after the other.

    ``opening`` is the weight of a new table. Customers come singly at first, later in groups of a
    sixteenth of those seated, within which the chance of a new table hardly changes.
    """
    tables, there = np.ones(len(customers), np.int64), 1
    left = np.flatnonzero(customers > there)
    while len(left):
        group = max(1, there // 16)
        chance = opening[left] / (opening[left] + there - discount * tables[left])
        tables[left] += draw.binomial(np.minimum(group, customers[left] - there), chance)
        there += group
        left = left[customers[left] > there]
    return tables


@dataclass
class Totals:
    """Customers and tables of every context, and of the shared restaurant, after a sweep."""

    customers: np.ndarray
    tables: np.ndarray
    shared_tables: int
    n_words: int

    def backoff(self) -> np.ndarray:
        """Share of each context's probability that is left to the shared restaurant."""
        discount, strength = CONTEXT
        return (strength + discount * self.tables) / (strength + self.customers)

    def shared(self, served: np.ndarray, tables: np.ndarray) -> np.ndarray:
        """Probability of words in the shared restaurant."""
        discount, strength = SHARED
        new = (strength + discount * self.shared_tables) / (self.n_words + 1)
        return (served - discount * tables + new) / (strength + max(self.tables.sum(), 0))


STATE = "word bigint, n bigint, followers bigint, context array<int>, pairs array<bigint>, seen array<bigint>, tables array<bigint>, shared_tables bigint, excess array<double>, parents array<double>"


REPEATED = "previous bigint, word bigint, context int, n bigint, tables bigint, mean double"


def _seat_pairs(totals: Totals, number: int):
    """Seats the customers of repeated pairs anew; ``mean`` is the average of the sweeps after the burn-in."""
    discount, strength = PREVIOUS

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            context, n, seen, taken, served, shared, opened, mean = (
                batch[c].to_numpy() for c in ("context", "n", "seen", "taken", "served", "shared_tables", "opened", "mean")
            )
            above = (seen - CONTEXT[0] * taken) / (CONTEXT[1] + totals.customers[context]) + totals.backoff()[context] * totals.shared(served, shared)
            draw = np.random.default_rng([number, *(batch[c][0].as_py() & (2**63 - 1) for c in ("word", "previous"))])
            tables = seated(n, (strength + discount * opened) * above, discount, draw)
            if number >= BURN_IN:
                mean = mean + tables / (SWEEPS - BURN_IN)
            kept = [batch[c] for c in ("previous", "word", "context", "n")]
            yield pa.RecordBatch.from_arrays([*kept, pa.array(tables), pa.array(mean)], ["previous", "word", "context", "n", "tables", "mean"])

    return run


def _more_tables(repeated: DataFrame, tables: str) -> DataFrame:
    """Tables in the restaurant of each previous word beyond one for each word that follows it."""
    return repeated.groupBy(F.col("previous").alias("word")).agg(F.sum(F.col(tables) - 1).alias("more"))


def _seated_pairs(repeated: DataFrame, state: DataFrame, totals: Totals, number: int) -> DataFrame:
    """The repeated pairs with new tables, given the words' seating above and the tables of the sweep before."""
    served = F.aggregate("tables", F.lit(0).cast("bigint"), lambda a, x: a + x).alias("served")
    above = state.select("word", "shared_tables", served, F.explode(F.arrays_zip("context", "seen", "tables")).alias("r"))
    above = above.select("word", "shared_tables", "served", "r.context", "r.seen", F.col("r.tables").alias("taken"))
    opened = state.select("word", "followers").join(_more_tables(repeated, "tables"), "word")
    opened = opened.select(F.col("word").alias("previous"), (F.col("followers") + F.col("more")).alias("opened"))
    known = repeated.join(opened, "previous").join(above, ["word", "context"]).sortWithinPartitions("word", "previous")
    return cut_lineage(known.mapInArrow(_seat_pairs(totals, number), REPEATED), "repeated-pairs")


def _with_customers(state: DataFrame, repeated: DataFrame) -> DataFrame:
    """The words with ``coming``, their customers in each context: the tables of all pairs."""
    more = repeated.groupBy("word", "context").agg(F.sum(F.col("tables") - 1).alias("more"))
    more = more.groupBy("word").agg(F.map_from_entries(F.collect_list(F.struct("context", "more"))).alias("more"))
    coming = F.zip_with("pairs", "context", lambda n, c: n + F.coalesce(F.try_element_at("more", c), F.lit(0)))
    joined = state.join(more, "word", "left").withColumn("coming", F.when(F.col("more").isNull(), F.col("pairs")).otherwise(coming))
    return joined.drop("more").sortWithinPartitions("word")


def _sweep(totals: Totals, number: int, keep: bool, last: bool):
    """Keeps the present seating for the averages where asked to, then seats all ``coming`` customers anew."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            ends = np.cumsum(pc.list_value_length(batch["context"]).to_numpy())
            starts = np.r_[0, ends[:-1]]
            context, seen, tables, excess, parents = (batch[c].flatten().to_numpy() for c in ("context", "seen", "tables", "excess", "parents"))
            shared_tables = batch["shared_tables"].to_numpy()
            parent = totals.shared(np.add.reduceat(tables, starts), shared_tables)
            parents = parents.reshape(batch.num_rows, -1)
            if keep:
                excess = excess + (seen - CONTEXT[0] * tables) / (CONTEXT[1] + totals.customers[context]) / (SWEEPS - BURN_IN)
                parents = np.column_stack([parents, parent])
            if not last:
                seen = batch["coming"].flatten().to_numpy()
                draw = np.random.default_rng([number, batch["word"][0].as_py() & (2**63 - 1)])
                opening = (CONTEXT[1] + CONTEXT[0] * totals.tables[context]) * np.repeat(parent, ends - starts)
                tables = seated(seen, opening, CONTEXT[0], draw)
                new = (SHARED[1] + SHARED[0] * totals.shared_tables) / (totals.n_words + 1)
                shared_tables = seated(np.add.reduceat(tables, starts), np.full(batch.num_rows, new), SHARED[0], draw)
            offsets = np.r_[0, ends].astype(np.int32)
            new = {"seen": _lists(offsets, seen), "tables": _lists(offsets, tables), "excess": _lists(offsets, excess), "shared_tables": pa.array(shared_tables)}
            new["parents"] = _lists(np.arange(batch.num_rows + 1) * parents.shape[1], parents.ravel())
            names = [c for c in batch.schema.names if c != "coming"]
            yield pa.RecordBatch.from_arrays([new[c] if c in new else batch[c] for c in names], names)

    return run


def _lists(offsets: np.ndarray, values: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values))


@dataclass
class WordModel:
    """A fitted model: the vocabulary and the pairs as stored tables, and what every task needs."""

    vocabulary: DataFrame
    pairs: DataFrame
    numbers: Numbers
    backoff: np.ndarray
    unknown: np.ndarray
    n_tokens: int
    n_words: int


def learn_words(docs: DataFrame) -> WordModel:
    """Counts the pairs of neighbouring words of all ``docs`` and samples the seating of all restaurants."""

    def words(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            hashes, codes, _ = tokens(frame["text"])
            yield pd.DataFrame({"word": hashes, "n": np.bincount(codes, minlength=len(hashes))})

    frequent = docs.select("text").mapInPandas(words, "word bigint, n bigint").groupBy("word").agg(F.sum("n").alias("n"))
    numbers = Numbers.ranked(frequent.orderBy(F.desc("n"), "word").limit(FREQUENT).select("word").toArrow()["word"].to_numpy())
    kinds = LANDMARKS + 1

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            hashes, codes, text = tokens(frame["text"], numbers)
            before = previous(hashes, codes)
            # The landmark of a pair's table is that of one customer; turned by the hash, the least is an even choice.
            turned = (contexts(hashes, codes, text) + pair_hash(hashes[before], hashes[codes]) % kinds) % kinds
            each, n = np.unique((before * len(hashes) + codes) * kinds + turned, return_counts=True)
            pair = each // kinds
            first = np.flatnonzero(np.r_[True, pair[1:] != pair[:-1]][: len(pair)])
            before, word = np.divmod(pair[first], len(hashes))
            n = np.add.reduceat(n, first) if len(first) else n
            yield pd.DataFrame({"previous": hashes[before], "word": hashes[word], "turned": each[first] % kinds, "n": n})

    pairs = docs.select("text").mapInPandas(count, "previous bigint, word bigint, turned int, n bigint").groupBy("previous", "word")
    pairs = pairs.agg(F.min("turned").alias("turned"), F.sum("n").alias("n"))
    context = F.pmod(F.col("turned") - F.pmod(_pair("previous", "word"), F.lit(kinds)), F.lit(kinds)).cast("int")
    pairs = cut_lineage(pairs.select("previous", "word", context.alias("context"), "n").sortWithinPartitions("previous", "word"), "word-pairs")
    followers = pairs.groupBy(F.col("previous").alias("word")).agg(F.count("*").alias("followers"))
    pair = F.col("pairs")
    one = F.transform(pair, lambda _: F.lit(1).cast("bigint"))
    state = (
        pairs.groupBy("word", "context")
        .agg(F.count("*").alias("seen"), F.sum("n").alias("n"))
        .groupBy("word")
        .agg(F.sum("n").alias("n"), F.sort_array(F.collect_list(F.struct("context", "seen"))).alias("pairs"))
        .join(followers, "word", "left")
        .select(
            "word", "n", F.coalesce("followers", F.lit(0)).alias("followers"), pair["context"].alias("context"),
            pair["seen"].alias("pairs"), pair["seen"].alias("seen"),
            one.alias("tables"), F.lit(1).cast("bigint").alias("shared_tables"),
            F.transform(pair, lambda _: F.lit(0.0)).alias("excess"), F.array().cast("array<double>").alias("parents"),
        )
        .sortWithinPartitions("word")
    )
    state = cut_lineage(state, "words")
    repeated = pairs.filter("n > 1").withColumn("tables", F.lit(1).cast("bigint")).withColumn("mean", F.lit(0.0))
    backoff, unknown = [], []
    for number in range(SWEEPS + 1):
        totals = _totals(state)
        keep = number > BURN_IN
        if keep:
            backoff.append(totals.backoff())
            unknown.append(totals.shared(np.zeros(1), np.zeros(1))[0])
        last, before, coming = number == SWEEPS, state, state
        if not last:
            seated_before, repeated = repeated, _seated_pairs(repeated, state, totals, number)
            drop_stage(seated_before)
            coming = _with_customers(state, repeated)
        state = cut_lineage(coming.mapInArrow(_sweep(totals, number, keep, last), STATE), "words")
        drop_stage(before)
    n_tokens = state.agg(F.sum("n")).first()[0] or 0
    opened = (F.col("followers") + F.coalesce("more", F.lit(0.0))).alias("opened")
    words = state.join(_more_tables(repeated, "mean"), "word", "left").select("word", "n", opened, "context", "excess", "parents")
    before, state = state, cut_lineage(words, "words")
    drop_stage(before)
    once = pairs.filter("n = 1").select("previous", "word", "n", F.lit(1.0).alias("tables"))
    pairs = once.union(repeated.select("previous", "word", "n", "mean"))
    return WordModel(state, pairs, numbers, np.array(backoff), np.array(unknown), n_tokens, totals.n_words)


def _totals(state: DataFrame) -> Totals:
    customers, tables = np.zeros(LANDMARKS + 1, np.int64), np.zeros(LANDMARKS + 1, np.int64)
    each = state.select(F.explode(F.arrays_zip("context", "seen", "tables")).alias("r")).select("r.*")
    for context, seen, taken in each.groupBy("context").agg(F.sum("seen"), F.sum("tables")).collect():
        customers[context], tables[context] = seen, taken
    n_words, shared = state.agg(F.count("*"), F.coalesce(F.sum("shared_tables"), F.lit(0))).first()
    return Totals(customers, tables, shared, n_words)


def _log_base(n: Column, model: WordModel) -> Column:
    return F.log10((n + 1) / F.lit(float(model.n_tokens + model.n_words + 1)))


def score_texts(docs: DataFrame, model: WordModel) -> DataFrame:
    """``doc_id``, ``n_tokens``, ``n_known``, ``base_score`` and ``score`` for every document.

    ``score`` is the log10 probability of the text's words and its end; ``base_score`` that of
    single words by add-one counts. A token is known when the training texts have it. NULL and empty
    texts consist of the end alone. Repeated rows get equal scores.
    """
    discount, strength = PREVIOUS
    frequent = model.vocabulary.orderBy(F.desc("n"), "word").limit(FREQUENT).select("word", "n", "opened", "context", "excess", "parents")
    frequent = frequent.toArrow().sort_by("word").combine_chunks()  # Arrow keeps the lists flat
    words, n = frequent["word"].to_numpy(), frequent["n"].to_numpy()
    table = np.zeros((len(words), LANDMARKS + 1), np.float32)
    if len(words):
        context, excess, parents = (pc.list_flatten(frequent[c]).to_numpy() for c in ("context", "excess", "parents"))
        table += (parents.reshape(len(words), -1) @ model.backoff / len(model.backoff)).astype(np.float32)
        table[np.repeat(np.arange(len(words)), pc.list_value_length(frequent["context"]).to_numpy()), context] += excess
    base = np.log10((n + 1) / (model.n_tokens + model.n_words + 1))
    opening, total = strength + discount * frequent["opened"].to_numpy(), np.log10(strength + n)
    pairs = model.pairs.select(_pair("previous", "word").alias("pair"), "n", (F.col("n") - discount * F.col("tables")).alias("own"))
    common = pairs.filter(F.col("n") >= model.n_tokens / PAIR_SHARE).toArrow().sort_by("pair")
    pairs = pairs.drop("n")
    numbers = model.numbers
    sent = docs.sparkSession.sparkContext.broadcast((words, table, base, opening, total, common["pair"].to_numpy(), common["own"].to_numpy()))

    def local(rare: bool):
        """Sums of each text and the pairs left to look up, or the tokens with a word that is not held."""

        def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            words, table, base, opening, total, common, owned = sent.value
            for part in (f.iloc[i : i + PORTION] for f in frames for i in range(0, len(f), PORTION)):
                hashes, codes, text = tokens(part["text"], numbers)
                before, context, key = previous(hashes, codes), contexts(hashes, codes, text), part["key"].to_numpy()
                place, there = held(words, hashes)
                pair, easy = pair_hash(hashes[before], hashes[codes]), there[codes] & there[before]
                if rare:
                    pair, context, of, word, before = pair[~easy], context[~easy], key[text[~easy]], codes[~easy], before[~easy]
                    parent, left, less = np.full(len(of), -1.0), np.full(len(of), -1.0), np.zeros(len(of))
                    a, b = there[word], there[before]
                    parent[a] = table[place[word[a]], context[a]]
                    left[b], less[b] = opening[place[before[b]]], total[place[before[b]]]
                    names = {"word": np.where(a, of, hashes[word]), "previous": np.where(b, of, hashes[before])}
                    yield pd.DataFrame({"key": of, "pair": pair, "context": context, "parent": parent, "opening": left, "total": less} | names)
                    continue
                known, size = there[codes], len(part)
                sums = {"n_tokens": np.bincount(text, minlength=size), "n_known": np.bincount(text[known], minlength=size)}
                sums["base_score"] = np.bincount(text[known], weights=base[place[codes[known]]], minlength=size)
                pair, text, word, before, context = pair[easy], text[easy], codes[easy], before[easy], context[easy]
                above = opening[place[before]] * table[place[word], context]
                at, found = held(common, pair)
                score = -total[place[before]]
                score[found] += np.log10(owned[at[found]] + above[found])
                sums["score"] = np.bincount(text, weights=score, minlength=size)
                yield pd.DataFrame({"doc_id": part["doc_id"].array, "key": key, "pair": key, "above": -1.0, "copies": 1} | sums)
                nothing = {"doc_id": None, "copies": 0, "n_tokens": 0, "n_known": 0, "base_score": 0.0, "score": 0.0}
                yield pd.DataFrame({"key": key[text[~found]], "pair": pair[~found], "above": above[~found]} | nothing)

        return run

    keyed = docs.select("doc_id", row_key(F.col("doc_id"), F.col("text")).alias("key"), "text")
    counts = "n_tokens bigint, n_known bigint, base_score double, score double"
    easy = keyed.mapInPandas(local(False), f"doc_id bigint, key bigint, pair bigint, above float, copies int, {counts}")
    rare = keyed.mapInPandas(local(True), "key bigint, pair bigint, context int, parent float, opening double, total double, word bigint, previous bigint")
    seen = F.map_from_arrays("in", "excess")
    vocabulary = model.vocabulary.select("word", "n", F.col("context").alias("in"), "excess", "parents")
    parents = F.coalesce("parents", F.array(*[F.lit(float(u)) for u in model.unknown]))
    left = F.get(F.array(*[F.array(*[F.lit(float(x)) for x in share]) for share in model.backoff.T]), F.col("context"))
    shared = F.aggregate(F.zip_with(parents, left, lambda p, b: p * b), F.lit(0.0), lambda a, x: a + x) / len(model.backoff)
    known, open_word = F.coalesce("n", F.lit(0)), F.col("parent") < 0
    rare = rare.join(vocabulary, "word", "left").select(
        "key", "pair", "previous", "opening", "total",
        F.when(open_word, F.coalesce(F.try_element_at(seen, F.col("context")), F.lit(0.0)) + shared).otherwise(F.col("parent")).alias("parent"),
        (open_word & (known > 0)).cast("bigint").alias("n_known"),
        F.when(open_word, _log_base(known, model)).otherwise(0.0).alias("base_score"),
    )
    leading = model.vocabulary.select(F.col("word").alias("previous"), F.col("n").alias("led"), "opened")
    open_previous = F.col("opening") < 0
    opening_weight = F.when(open_previous, strength + discount * F.coalesce("opened", F.lit(0))).otherwise(F.col("opening"))
    rare = rare.join(leading, "previous", "left").select(
        F.lit(None).cast("bigint").alias("doc_id"), "key", "pair", (opening_weight * F.col("parent")).cast("float").alias("above"),
        F.lit(0).alias("copies"), F.lit(0).cast("bigint").alias("n_tokens"), "n_known", "base_score",
        (-F.when(open_previous, F.log10(strength + F.coalesce("led", F.lit(0)))).otherwise(F.col("total"))).alias("score"),
    )
    own = F.coalesce("own", F.lit(0.0))
    scored = easy.unionByName(rare).join(pairs, "pair", "left")
    scored = scored.withColumn("score", F.col("score") + F.when(F.col("above") >= 0, F.log10(own + F.col("above"))).otherwise(0.0))
    names = ("n_tokens", "n_known", "base_score", "score")
    sums = scored.groupBy("key").agg(F.max("doc_id").alias("doc_id"), F.sum("copies").alias("copies"), *[F.sum(c).alias(c) for c in names])
    each = [(F.col(c) / F.col("copies")).cast("bigint" if c[0] == "n" else "double").alias(c) for c in names]
    return sums.select("doc_id", *each, F.explode(F.array_repeat(F.lit(1), F.col("copies").cast("int")))).drop("col")
