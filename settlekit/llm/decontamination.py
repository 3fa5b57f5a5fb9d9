"""Finds the items of benchmarks in training text, and cuts them out.

The words of the items form one suffix automaton. A document's words run
through it once, which gives at each word the longest stretch that ends there
and stands somewhere in an item. Every word of a stretch as long as the window
is a leaked one, and so is every word of a whole item that is shorter than
that. Only words whose neighbours also stand side by side in some item are run
through the automaton; no longer stretch can match.

Items travel to the tasks as text. An automaton holds a bounded number of
words; items beyond that fill further ones, which a task builds one after the
other. Should the items themselves outgrow what can be sent to a task, the
documents are read in several passes.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, functions as F
from pyspark.sql.types import StructType

from settlekit.llm.arrow import BLOCK_BYTES, blocks, free_name, per_text, word_codes

WINDOW = 10  # words
LARGEST_SHARE = 0.5  # of a document's words; if more are leaked, nothing of it is kept
AUTOMATON_WORDS = 400_000
PASS_WORDS = 8_000_000
PIECE_WORDS = 50_000
PAIR_SLOTS = 1 << 22

# Lower case for A-Z, and a space for every other ASCII character that is no letter or digit.
_TO_WORDS = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()
_WORDS = r"([^\x00-\x2F\x3A-\x60\x7B-\x7F]+)"
ADDED = ("n_words long, n_hit long, items array<string>, spans array<struct<first:bigint,last:bigint>>, "
         "contaminated boolean, kept boolean, clean string")


class ItemAutomaton:
    """Suffix automaton of item pieces, which knows whose windows end in each state."""

    def __init__(self, pieces: tuple[tuple[str | None, str], ...], window: int):
        texts = [(item, text.split(" ")) for item, text in pieces]
        self.number: dict[str, int] = {}
        self.window = window
        self.next: list[dict[int, int]] = [{}]
        self.link, self.size = [-1], [0]
        self.pairs = np.zeros(PAIR_SLOTS, bool)
        self.least = min([window, *(len(words) for _, words in texts)])
        coded = [(item, [self.number.setdefault(w, len(self.number)) for w in words]) for item, words in texts]
        for _, words in coded:
            last = 0
            for word in words:
                last = self._grown(last, word)
            row = np.array(words)
            self.pairs[self.slots(row[:-1], row[1:])] = True
        by_size = sorted(range(1, len(self.size)), key=self.size.__getitem__)
        # Of the suffixes of a state's sequences: the state of the one that is a window long.
        self.at_window = [0] * len(self.size)
        for state in by_size:
            if self.size[state] >= window:
                above = self.link[state]
                self.at_window[state] = state if self.size[above] < window else self.at_window[above]
        self.owners: dict[int, set[str | None]] = {}
        short: dict[int, set[str | None]] = {}
        for item, words in coded:
            state = 0
            for at, word in enumerate(words):
                state = self.next[state][word]
                if at + 1 >= window:
                    self.owners.setdefault(self.at_window[state], set()).add(item)
            if len(words) < window:
                short.setdefault(state, set()).add(item)
        self.short = short
        # The nearest state, going to shorter suffixes, that is a whole short item.
        self.whole = [0] * len(self.size)
        if short:
            for state in by_size:
                self.whole[state] = state if state in short else self.whole[self.link[state]]

    @staticmethod
    def slots(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Where pairs of neighbouring words are marked; other pairs may share a place."""
        return (left.astype(np.int64) * 2_654_435_761 + right) % PAIR_SLOTS

    def _parted(self, before: int, word: int) -> int:
        """The state one word after ``before``, without the longer sequences it shared a state with."""
        old = self.next[before][word]
        size = self.size[before] + 1
        if self.size[old] == size:
            return old
        new = len(self.size)
        self.next.append(dict(self.next[old]))
        self.link.append(self.link[old])
        self.size.append(size)
        self.link[old] = new
        while before != -1 and self.next[before].get(word) == old:
            self.next[before][word] = new
            before = self.link[before]
        return new

    def _grown(self, last: int, word: int) -> int:
        """The state of the current item after one more word."""
        if word in self.next[last]:
            return self._parted(last, word)
        new = len(self.size)
        self.next.append({})
        self.link.append(0)
        self.size.append(self.size[last] + 1)
        while last != -1 and word not in self.next[last]:
            self.next[last][word] = new
            last = self.link[last]
        if last != -1:
            self.link[new] = self._parted(last, word)
        return new

    def leaks(self, words: list[int]) -> tuple[list[tuple[int, int]], set[str | None]]:
        """Leaked stretches of a document as (first, last word), and the items they come from."""
        steps, link, size, window = self.next, self.link, self.size, self.window
        found, items = [], set()
        state = length = 0
        for at, word in enumerate(words):
            while state and word not in steps[state]:
                state = link[state]
                length = size[state]
            if word not in steps[state]:
                continue
            state, length = steps[state][word], length + 1
            if length >= window:
                found.append((at - length + 1, at))
                items |= self.owners[self.at_window[state]]
            if self.short:
                whole = self.whole[state if length == size[state] else link[state]]
                while whole:
                    found.append((at - size[whole] + 1, at))
                    items |= self.short[whole]
                    whole = self.whole[link[whole]]
        return found, items


@lru_cache(maxsize=1)
def _automaton(pieces: tuple[tuple[str | None, str], ...], window: int) -> ItemAutomaton:
    """Kept between the tasks of a Python worker."""
    return ItemAutomaton(pieces, window)


def _mark(automaton: ItemAutomaton, codes: np.ndarray, distinct: list[str], owner: np.ndarray, hit: np.ndarray,
          items: list[set[str | None]]) -> None:
    """Adds one automaton's leaks to ``hit`` (changes at word borders) and to each document's items."""
    number = automaton.number
    numbers = np.array([*(number.get(w, -1) for w in distinct), -1])[codes]
    known = numbers >= 0
    joined = known[:-1] & known[1:] & (owner[:-1] == owner[1:])
    joined[joined] = automaton.pairs[automaton.slots(numbers[:-1][joined], numbers[1:][joined])]
    first = np.flatnonzero(known & ~np.concatenate([[False], joined]))
    last = np.flatnonzero(known & ~np.concatenate([joined, [False]]))
    long_enough = last - first + 1 >= automaton.least
    for a, b in zip(first[long_enough].tolist(), last[long_enough].tolist()):
        found, sources = automaton.leaks(numbers[a:b + 1].tolist())
        items[owner[a]] |= sources
        for x, y in found:
            hit[a + x] += 1
            hit[a + y + 1] -= 1


def _without(text: bytes, spans: list[tuple[int, int]]) -> bytes:
    """The text without the given stretches of words."""
    inside = np.frombuffer(text.translate(_TO_WORDS), np.uint8) != 32
    edges = np.flatnonzero(np.diff(np.concatenate([[False], inside, [False]])))
    left, at = [], 0
    for first, last in spans:
        left.append(text[at:edges[2 * first]])
        at = edges[2 * last + 1]
    return b"".join([*left, text[at:]])


def _search(texts: list[bytes | None], before: list[tuple[list[dict], list[str]]] | None,
            parts: list[tuple[tuple[str | None, str], ...]], window: int, largest_share: float) -> dict[str, pa.Array]:
    """The added columns for one block of texts; ``before`` holds spans and items of earlier passes."""
    codes, starts, distinct = word_codes([t and t.translate(_TO_WORDS) for t in texts])
    owner = np.repeat(np.arange(len(texts)), np.diff(starts))
    change = np.zeros(len(codes) + 1, np.int64)
    items: list[set[str | None]] = [set() for _ in texts]
    for row, (spans, known) in enumerate(before or ()):
        items[row] |= set(known)
        for span in spans:
            change[starts[row] + span["first"]] += 1
            change[starts[row] + span["last"] + 1] -= 1
    for part in parts if len(codes) else ():
        _mark(_automaton(part, window), codes, distinct, owner, change, items)
    hit = np.cumsum(change[:-1]) > 0
    n_words, n_hit = np.diff(starts), per_text(hit, starts)
    spans = [[] for _ in texts]
    for row in np.flatnonzero(n_hit):
        edges = np.flatnonzero(np.diff(np.concatenate([[0], hit[starts[row]:starts[row + 1]], [0]])))
        spans[row] = list(zip(edges[::2].tolist(), (edges[1::2] - 1).tolist()))
    kept = n_hit <= largest_share * n_words
    clean = [t if not s else _without(t, s) if k else b"" for t, s, k in zip(texts, spans, kept)]
    return {
        "n_words": pa.array(n_words, pa.int64()), "n_hit": pa.array(n_hit, pa.int64()),
        "items": pa.array([sorted(i - {None}) for i in items], pa.list_(pa.string())),
        "spans": pa.array([[{"first": a, "last": b} for a, b in s] for s in spans],
                          pa.list_(pa.struct([("first", pa.int64()), ("last", pa.int64())]))),
        "contaminated": pa.array(n_hit > 0), "kept": pa.array(kept),
        "clean": pa.array(clean, pa.binary()).cast(pa.string())}


def _item_pieces(items: DataFrame, key: str, text: str, window: int) -> DataFrame:
    """Normalised words of the items, in pieces of bounded length that miss no window."""
    lower = F.translate(F.col(text), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    words = items.select(F.col(key).cast("string").alias("item"),
                         F.regexp_extract_all(lower, F.lit(_WORDS), F.lit(1)).alias("words")).where(F.size("words") > 0)
    starts = F.sequence(F.lit(0), F.greatest(F.size("words") - window, F.lit(0)), F.lit(PIECE_WORDS))
    piece = F.slice("words", F.col("start") + 1, F.lit(PIECE_WORDS + window - 1))
    return (words.withColumn("start", F.explode(starts))
            .select("item", "start", F.size(piece).alias("n"), F.array_join(piece, " ").alias("text")).distinct())


def _parts(rows: list) -> list[tuple[tuple[str | None, str], ...]]:
    """Pieces by automaton."""
    rows = sorted(rows, key=lambda r: (r["item"] or "", r["start"], r["text"]))
    return [tuple((r["item"], r["text"]) for r in rows[part]) for part in blocks([r["n"] for r in rows], AUTOMATON_WORDS)]


def decontaminate(docs: DataFrame, items: DataFrame, text: str = "text", item_key: str = "item_id",
                  item_text: str = "text", window: int = WINDOW, largest_share: float = LARGEST_SHARE,
                  pass_words: int = PASS_WORDS) -> DataFrame:
    """Adds what each document shares with the items of benchmarks.

    Words are stretches of letters, digits and characters beyond ASCII, in
    lower case for A-Z. A word is hit if it lies in ``window`` consecutive
    words that also stand in an item, or in a whole shorter item.

    ``n_words``, ``n_hit``: words of the text, and those that are hit;
    ``items``: the ids of the items concerned, as sorted text; ``spans``: the
    stretches of hit words; ``contaminated``: whether there are any; ``kept``:
    false if more than ``largest_share`` of the words are hit; ``clean``: the
    text without its spans, empty if it is not kept.

    A null text has no words and stays null. Items without words match nothing,
    and those without an id are not listed. Columns of these names are replaced.
    """
    pieces = _item_pieces(items, item_key, item_text, window)
    total = pieces.agg(F.sum("n")).first()[0] or 0
    passes = max(1, -(-total // pass_words))
    names = StructType.fromDDL(ADDED).fieldNames()
    kept = [c for c in docs.columns if c.lower() not in names]
    found: list[str] = []
    for number in range(passes):
        parts = _parts(pieces.where(F.pmod(F.xxhash64("text"), F.lit(passes)) == number).collect())
        source = docs.select(*[F.col(f"`{c}`") for c in kept],
                             F.col(f"`{text}`").cast("binary").alias(free_name([*kept, *names], "_bytes")), *found)
        schema = StructType([*source.schema[:len(kept)], *StructType.fromDDL(ADDED)])

        def run(batches, parts=parts, later=bool(found)):
            for batch in batches:
                texts = batch.column(len(kept))
                sizes = [x or 0 for x in pc.binary_length(texts).to_pylist()]
                # A larger block is worth while if several automata are built for it.
                for part in blocks(sizes, BLOCK_BYTES * min(4, max(1, len(parts)))):
                    piece = batch.slice(part.start, part.stop - part.start)
                    before = list(zip(*(piece.column(len(kept) + i).to_pylist() for i in (1, 2)))) if later else None
                    new = _search(piece.column(len(kept)).to_pylist(), before, parts, window, largest_share)
                    yield pa.RecordBatch.from_arrays([*piece.columns[:len(kept)], *(new[c] for c in names)],
                                                     names=[*kept, *names])

        docs = source.mapInArrow(run, schema)
        if number + 1 < passes:
            docs, found = docs.checkpoint(), ["spans", "items"]
    return docs
