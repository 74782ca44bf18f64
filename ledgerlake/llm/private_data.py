"""Personal data in texts: patterns, completed by a skip-chain conditional random field.

Patterns find e-mail addresses, IP addresses, payment cards and phone numbers that are complete.
Parts and variants of them, such as a number repeated later without its prefix or in other groups, are
left to the field. Its variables are the words with a digit or an at sign; words inside a pattern's match
are known. Neighbouring words share a potential, and so do distant words that hold the same part of a
repeated number or the same mailbox. Loopy message passing then brings the labels of a document into
line. All potentials are tables counted over the whole corpus, each factor by itself (piecewise
training), with the patterns' matches as labels. Words that repeat a part of a match without being
matched have no known label, so they are not counted.
"""

from __future__ import annotations

import hashlib
import re
from array import array
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KINDS = ("email", "ip", "card", "phone")
LABELS = len(KINDS) + 1
#: Rows of the table of word shapes, which are hashed into it.
SHAPES = 4096
SWEEPS = 10
#: Least posterior probability of a label that is reported.
CERTAIN = 0.9
#: Equal digits up to the end of a word that make two numbers the same, and the most that a card has.
SAME_DIGITS, MOST_DIGITS = 7, 19
#: Neighbours are at most so many characters apart.
GAP = 3
#: Edges that send their messages at once.
PORTION = 65_536
#: Least probability of a label by the shape of a word alone.
LEAST = 1e-3
#: Repeats of which the table of skip edges is sure beforehand, and the share of them with two labels.
REPEATS, MISTAKEN = 1000, 1e-6

_LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_HOST = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)++")
_IP = re.compile(r"(?<![0-9])[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
#: Without a way back, which would be stored for every digit of a long run.
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_MARK = re.compile(r"[0-9@]")
_WORD = re.compile(r"[^\x20\x09-\x0D]*[0-9@][^\x20\x09-\x0D]*")
#: Equal signs beyond the twentieth in a row; no card or phone number has so many digits.
_LONG_RUN = re.compile(r"((.)\2{19})\2+")
_EDGE = ".,;:!?()[]{}<>\"'"


def _digits(text: str) -> str:
    return "".join(c for c in text if c in "0123456789")


def _luhn(digits: str) -> bool:
    twice = (0, 2, 4, 6, 8, 1, 3, 5, 7, 9)
    return sum(twice[int(d)] if i % 2 else int(d) for i, d in enumerate(reversed(digits))) % 10 == 0


_VALID = {
    "ip": lambda m: all(len(part.lstrip("0")) < 4 and int(part.lstrip("0") or 0) <= 255 for part in m.split(".")),
    "card": lambda m: 14 <= len(d := _digits(m)) <= 19 and _luhn(d),
    "phone": lambda m: 10 <= len(_digits(m)) <= 15,
}


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Each at sign with a host behind it, and the characters of a mailbox before it."""
    start, at = 0, text.find("@")
    while at >= 0:
        begin = start + len(text[start:at].rstrip(_LOCAL))
        host = _HOST.match(text, at + 1) if begin < at else None
        if host:
            yield begin, host.end()
        start = host.end() if host else at + 1
        at = text.find("@", start)


def pattern_spans(text: str) -> tuple[list[tuple[int, int, int]], list[tuple[int, int]]]:
    """Matches as (start, kind number, end) in order, and the places of matches that were refused."""
    found, refused = [], []
    if not _MARK.search(text):
        return found, refused
    found += [(s, 0, e) for s, e in _emails(text)]
    for kind, pattern in ((1, _IP), (2, _CARD), (3, _PHONE)):
        for m in pattern.finditer(text):
            if _VALID[KINDS[kind]](m[0]):
                found.append((m.start(), kind, m.end()))
            elif kind != 2 or m.end() - m.start() > 13:
                refused.append(m.span())
    return sorted(found), refused


class Field:
    """The variables and edges of one text. Label 0 is none; the others follow ``KINDS``."""

    def __init__(self, text: str):
        self.base, refused = pattern_spans(text)
        places = (place for m in _WORD.finditer(text) for place in m.span()) if _MARK.search(text) else ()
        self.words = np.fromiter(places, np.int64).reshape(-1, 2)
        match, barred = self._inside([(s, e) for s, _, e in self.base]), self._inside(sorted(refused))
        self.label = np.array([0, *(k + 1 for _, k, _ in self.base)], np.int64)[match]
        self.shape = np.zeros(len(self.words), np.int64)
        for i, (start, end) in enumerate(self.words):
            shape = re.sub(r"[^\W\d_]+", "a", re.sub(r"[0-9]", "9", text[start:end].strip(_EDGE)))
            shape = _LONG_RUN.sub(r"\1", shape)
            digest = hashlib.blake2b(f"{shape}{'!' if barred[i] else ''}".encode(), digest_size=4).digest()
            self.shape[i] = int.from_bytes(digest, "little") % SHAPES
        near = self.words[1:, 0] - self.words[:-1, 1] <= GAP
        self.chain = np.flatnonzero(near)
        earlier = self._repeats(text, np.r_[True, ~near | (match[1:] != match[:-1])])
        later = np.flatnonzero(earlier >= 0)
        self.skips = earlier[later], later

    def _inside(self, spans: list[tuple[int, int]]) -> np.ndarray:
        """For each word the number of a span that it overlaps, from 1, or 0."""
        numbers, at = np.zeros(len(self.words), np.int64), 0
        for i, (start, end) in enumerate(self.words):
            while at < len(spans) and spans[at][1] <= start:
                at += 1
            if at < len(spans) and spans[at][0] < end:
                numbers[i] = at + 1
        return numbers

    def _repeats(self, text: str, opens: np.ndarray) -> np.ndarray:
        """For each word the number of an earlier one that it repeats, or -1.

        Neighbouring words make one number, which starts where ``opens`` says; a match is one of its own. Two
        numbers are the same if their last digits up to the end of some word are; then the words
        that hold the same of these digits are linked, however they are grouped.
        """
        earlier = np.full(len(self.words), -1)
        mailboxes: dict[str, int] = {}
        ends: dict[int, int] = {}
        digits, owner = bytearray(), array("q")
        begins, stops = array("q"), array("q")
        first = 0
        for i, (start, end) in enumerate(self.words):
            word = text[start:end]
            mailbox, at, _ = word.strip(_EDGE).lower().partition("@")
            if opens[i] or at:
                first = len(digits)
            if len(mailbox) > 3 and at:
                earlier[i] = mailboxes.get(mailbox, -1)
                mailboxes[mailbox] = i
            own = b"" if at else _digits(word).encode()
            digits += own
            owner.extend([i] * len(own))
            begins.append(first)
            stops.append(len(digits))
            if at or len(digits) - first < SAME_DIGITS:
                continue
            key = int(digits[-SAME_DIGITS:])
            if key in ends:
                stop, begin, word_before = stops[ends[key]], begins[ends[key]], i
                for back in range(1, min(MOST_DIGITS, stop - begin, len(digits) - first) + 1):
                    now, then = owner[-back], owner[stop - back]
                    if digits[-back] != digits[stop - back] or now < word_before and earlier[now] == then:
                        break  # they differ, or the rest was linked from an earlier word
                    if then < now:
                        earlier[now] = then
                    word_before = now
            ends[key] = i
        return earlier

    def counts(self) -> Iterator[tuple[str, int, int]]:
        """What the potentials are counted from: (factor, row, label)."""
        private = self.label > 0
        earlier, later = self.skips
        for i in reversed(range(len(later))):
            private[earlier[i]] |= private[later[i]]
        for a, b in zip(earlier, later):
            private[b] |= private[a]
        sure = ~private | (self.label > 0)
        yield from (("word", int(s), int(k)) for s, k in zip(self.shape[sure], self.label[sure]))
        for factor, a, b in (("chain", self.chain, self.chain + 1), ("skip", earlier, later)):
            both = sure[a] & sure[b]
            yield from ((factor, int(x), int(y)) for x, y in zip(self.label[a[both]], self.label[b[both]]))

    def added(self, potentials: dict[str, np.ndarray]) -> list[tuple[int, int]]:
        """(word number, kind number) of the words that message passing labels with certainty."""
        free = np.flatnonzero(self.label == 0)
        if not len(free):
            return []
        own = np.log(potentials["word"]).astype(np.float32)[self.shape]
        known = np.flatnonzero(self.label)
        own[known] = -30
        own[known, self.label[known]] = 0
        belief = own.copy()
        edges = [(a, b, potentials[f].astype(np.float32)) for f, a, b in (("chain", self.chain, self.chain + 1), ("skip", *self.skips)) if len(a)]
        ways = [way for a, b, table in edges for way in ((a, b, table), (b, a, table.T))]
        messages = [np.zeros((len(a), LABELS), np.float32) for a, _, _ in ways]
        for _ in range(SWEEPS if ways else 0):
            for i, (source, _, table) in enumerate(ways[::2]):
                there, back = messages[2 * i], messages[2 * i + 1]
                for start in range(0, len(source), PORTION):
                    part = slice(start, start + PORTION)
                    sent = [
                        _sent(belief[way[0][part]] - other[part], way[2])
                        for way, other in ((ways[2 * i], back), (ways[2 * i + 1], there))
                    ]
                    there[part], back[part] = (0.5 * old[part] + 0.5 * new for old, new in zip((there, back), sent))
            belief[:] = own
            for (_, target, _), message in zip(ways, messages):
                for label in range(LABELS):
                    belief[:, label] += np.bincount(target, message[:, label], len(belief))
        posterior = np.exp(belief - belief.max(1, keepdims=True))
        posterior /= posterior.sum(1, keepdims=True)
        certain = free[posterior[free, 1:].max(1) >= CERTAIN]
        return list(zip(certain.tolist(), (posterior[certain].argmax(1) - 1).tolist()))


def _sent(belief: np.ndarray, table: np.ndarray) -> np.ndarray:
    """Log messages along edges that share a table, from what their sources believe without them."""
    sent = np.exp(belief - belief.max(1, keepdims=True)) @ table
    return np.log(sent / sent.sum(1, keepdims=True))


def all_spans(text: str, field: Field, potentials: dict[str, np.ndarray]) -> list[tuple[int, int, int]]:
    """The patterns' spans and those of the field; neighbouring words of a kind make one span."""
    extra: list[tuple[int, int, int]] = []
    for i, kind in field.added(potentials):
        start, end = field.words[i]
        start += end - start - len(text[start:end].lstrip(_EDGE))
        end = start + len(text[start:end].rstrip(_EDGE))
        if extra and extra[-1][1] == kind and not text[extra[-1][2] : start].strip(" " + _EDGE) and start - extra[-1][2] <= GAP:
            extra[-1] = (extra[-1][0], kind, end)
        elif start < end:
            extra.append((start, kind, end))
    return sorted(field.base + extra)


def learn_potentials(docs: DataFrame) -> dict[str, np.ndarray]:
    """Counts the factors over all texts; a bounded table of hashed shapes and two of label pairs."""

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            rows = [c for text in frame["text"] if text for c in Field(text).counts()]
            counted = pd.DataFrame(rows, columns=["factor", "row", "label"])
            yield counted.groupby(["factor", "row", "label"], as_index=False).size().rename(columns={"size": "n"})

    rows = docs.select("text").mapInPandas(count, "factor string, row int, label int, n bigint")
    sums = {"word": np.zeros((SHAPES, LABELS)), "chain": np.zeros((LABELS, LABELS)), "skip": np.zeros((LABELS, LABELS))}
    for factor, row, label, n in rows.groupBy("factor", "row", "label").agg(F.sum("n")).collect():
        sums[factor][row, label] = n
    prior = sums["word"].sum(0) + 1
    sums["word"] = sums["word"] + 2 * prior / prior.sum()
    sums["word"] = np.maximum(sums["word"] / sums["word"].sum(1, keepdims=True), LEAST)
    sums["chain"] += np.outer(prior, prior) / prior.sum() ** 2 + 1
    sums["skip"] += REPEATS * np.where(np.eye(LABELS), 1 / LABELS, MISTAKEN)
    for factor in ("chain", "skip"):
        pairs = sums[factor] + sums[factor].T
        alone = pairs.sum(1) / pairs.sum()
        sums[factor] = pairs / pairs.sum() / np.outer(alone, alone)
    return sums


def _listed(spans: list[tuple[int, int, int]]) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end in spans)


def find_private_data(docs: DataFrame) -> DataFrame:
    """``doc_id``, the number of matches of each pattern, ``base`` and ``spans``.

    Both list ``kind:start:end`` in code points, end exclusive, by start and then kind: ``base`` has
    the patterns' matches, ``spans`` those and what the field adds. NULL counts as an empty text, which
    has none. Repeated rows get equal results.
    """
    potentials = learn_potentials(docs)

    def find(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            rows = []
            for text in frame["text"]:
                field = Field(text or "")
                kinds = [k for _, k, _ in field.base]
                rows.append((*map(kinds.count, range(len(KINDS))), _listed(field.base), _listed(all_spans(text or "", field, potentials))))
            found = pd.DataFrame(rows, columns=[*(f"n_{k}" for k in KINDS), "base", "spans"], index=frame.index)
            found.insert(0, "doc_id", frame["doc_id"])
            yield found

    counted = ", ".join(f"n_{k} bigint" for k in KINDS)
    return docs.select("doc_id", "text").mapInPandas(find, f"doc_id bigint, {counted}, base string, spans string")
