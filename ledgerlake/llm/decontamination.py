"""Removing documents that hold items of a benchmark, misprints included.

An item counts as present where the text has a passage within a small edit distance of it. Cut into
one piece more than the edits allowed, at least one piece of such a passage is unharmed. So exact
hits of the pieces, found for all items in one pass by an Aho-Corasick automaton, give every place
worth a look, and Myers' bit-parallel distance decides there.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import ahocorasick
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.llm.rows import row_key
from ledgerlake.session import cut_lineage

#: Edits allowed for each character of an item.
ERROR_RATE = 0.05
#: Characters of items searched for in one pass over the documents.
BLOCK_CHARS = 4_000_000


def plain(text: str | None) -> str:
    """Lower case, with single spaces between words."""
    return " ".join((text or "").lower().split())


def passage_distance(item: str, text: str) -> int:
    """Least edit distance between ``item`` and any passage of ``text`` (Myers 1999)."""
    places: dict[str, int] = defaultdict(int)
    for i, char in enumerate(item):
        places[char] |= 1 << i
    full, last = (1 << len(item)) - 1, 1 << (len(item) - 1)
    up, down, score = full, 0, len(item)
    best = score
    for char in text:
        equal = places.get(char, 0)
        across = (((equal & up) + up) ^ up) | equal
        more, less = down | (full & ~(across | up)), up & across
        score += bool(more & last) - bool(less & last)
        best = min(best, score)
        more, less = more << 1, less << 1
        up, down = full & (less | ~(equal | down | more)), more & (equal | down)
    return best


def stands_alone(text: str, start: int, end: int) -> bool:
    """Whether a passage of ``text`` neither starts nor ends inside a word."""
    return not any(0 < cut < len(text) and text[cut - 1].isalnum() and text[cut].isalnum() for cut in (start, end))


class ItemSearch:
    """Finds the items of one block in a text."""

    def __init__(self, items: list[tuple[int, str]], error_rate: float):
        self.items = [(i, t, int(len(t) * error_rate)) for i, t in items]
        self.pieces = ahocorasick.Automaton()
        for n, (_, text, edits) in enumerate(self.items):
            cuts = [len(text) * k // (edits + 1) for k in range(edits + 2)]
            for start, end in zip(cuts, cuts[1:]):
                self.pieces.add_word(text[start:end], (*self.pieces.get(text[start:end], ()), (n, end)))
        self.pieces.make_automaton()

    def found(self, text: str) -> Iterator[tuple[int, int]]:
        """Item id and distance of each item in ``text``."""
        starts = defaultdict(set)
        for end, pieces in self.pieces.iter(text) if self.items else ():
            for n, piece_end in pieces:
                starts[n].add(end + 1 - piece_end)
        for n, begins in starts.items():
            item_id, item, edits = self.items[n]
            if not edits:
                if any(stands_alone(text, begin, begin + len(item)) for begin in begins):
                    yield item_id, 0
                continue
            best, low, high = edits + 1, None, None
            for begin in [*sorted(begins), None]:
                if low is not None and (begin is None or begin > high + len(item)):
                    best = min(best, passage_distance(item, text[max(0, low - edits) : high + len(item) + edits]))
                    low = None
                low, high = begin if low is None else low, begin
            if best <= edits:
                yield item_id, best


def benchmark_matches(docs: DataFrame, benchmark: DataFrame, error_rate: float = ERROR_RATE) -> DataFrame:
    """One row (``doc_id``, ``key``, ``item_id``, ``distance``) per document and item found in it.

    ``key`` tells rows of the same id apart. Case and the width of blanks do not count. Items
    without a word are not searched for; NULL and empty texts hold none. Items too short to allow an
    edit only count as whole words. Items go to the executors
    in blocks of bounded size, with one pass over the documents for each.
    """
    items = benchmark.select("item_id", "text").filter(F.trim("text") != "")
    chars = items.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = chars // BLOCK_CHARS + 1
    keyed = docs.select("doc_id", row_key(F.col("doc_id"), F.col("text")).alias("key"), "text")

    def matches(block: int) -> DataFrame:
        rows = items.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()
        listed = [(i, t) for i, text in rows if (t := plain(text))]

        def search(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            searched = ItemSearch(listed, error_rate)
            for frame in frames:
                hits = [(d, k, *m) for d, k, t in zip(frame["doc_id"], frame["key"], frame["text"]) for m in searched.found(plain(t))]
                yield pd.DataFrame(hits, columns=["doc_id", "key", "item_id", "distance"])

        return keyed.mapInPandas(search, "doc_id bigint, key bigint, item_id bigint, distance int")

    found = cut_lineage(matches(0), "benchmark-matches")
    for block in range(1, blocks):
        found = found.union(cut_lineage(matches(block), "benchmark-matches"))
    return found


def decontaminate(docs: DataFrame, benchmark: DataFrame, error_rate: float = ERROR_RATE) -> DataFrame:
    """The documents in which no item of ``benchmark`` was found, with all their columns.

    NULL and empty texts stay. Repeated rows stay or go together. An empty benchmark removes nothing.
    """
    leaked = benchmark_matches(docs, benchmark, error_rate).select(F.col("key").alias("leaked")).distinct()
    return docs.join(leaked, row_key(docs["doc_id"], docs["text"]) == leaked["leaked"], "left_anti")
