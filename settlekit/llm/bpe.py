"""Byte-pair encoding of whole texts with word-end vocabularies, and decoding.

A text splits into words that never span white space, so every distinct word
is encoded once per block of texts. All short words of a block are encoded
together: in each round every word makes the merge that comes first in it, until
no word has one left.

A long word would take very many rounds. Such words are put in order, which lays them
out as the depth-first walk of their trie, and each trie node keeps only one
state: the last token of the encoding of the prefix that ends there. That
token fixes the whole encoding, since dropping it leaves the encoding of a
shorter prefix. Words with a common prefix therefore share all its states.

The last token of a prefix is the one vocabulary entry ending there that no
merge would join, or break up, across its boundary with the token before it.
"""

from __future__ import annotations

import json
import re
import unicodedata
from array import array
from collections.abc import Iterable
from functools import cached_property, lru_cache

import ahocorasick
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, functions as F
from pyspark.sql.types import StringType, StructField, StructType

from settlekit.llm.arrow import BLOCK_BYTES, blocks, map_text

WORD_END = "</w>"
_END_MARK = "\0"
_CACHE_WORDS = 20_000
_PAIR_LIMIT = 300_000
_LONG_WORD = 64  # bytes; longer words are encoded one by one
_KEPT_WORD = 1024  # letters; longer words are not kept for later texts
_NEVER = 1 << 60
_NO_TOKEN = (1 << 31) - 1
# How vocabularies of this kind tell words apart, in lower-case text.
_WORDS = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_LETTER, _NUMBER = 1, 2
_WIDE_SPACE = re.compile("[\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]")


def byte_letters() -> list[str]:
    """The printable character that stands for each byte value in byte-level vocabularies."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    spare = iter(range(256, 512))
    return [chr(b) if b in printable else chr(next(spare)) for b in range(256)]


def _normal(text: str) -> str:
    """Composed and lower case, letter by letter, with all white space in ASCII."""
    if not text.isascii():
        text = _WIDE_SPACE.sub(" ", unicodedata.normalize("NFC", text)).replace("Σ", "σ")
    return text.lower()


def token_strings(spec: dict) -> list[str]:
    """The string of each id, special ones included."""
    known = spec["model"]["vocab"] | {t["content"]: t["id"] for t in spec["added_tokens"]}
    tokens = [""] * (1 + max(known.values()))
    for text, i in known.items():
        tokens[i] = text
    return tokens


@lru_cache(maxsize=1)
def _kinds() -> np.ndarray:
    """For each code point, whether it is a letter, a number or neither."""
    kinds = np.zeros(0x110000, np.uint8)
    # Surrogates, which are neither, can't stand in a text.
    for begin, end in ((0, 0xD800), (0xE000, 0x110000)):
        points = "".join(map(chr, range(begin, end)))
        for kind, pattern in ((_LETTER, r"\p{L}+"), (_NUMBER, r"\p{N}+")):
            for m in regex.finditer(pattern, points):
                kinds[begin + m.start():begin + m.end()] = kind
    return kinds


def _utf8(strings: pa.LargeStringArray) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all strings in a row, and where each string's begin (one more entry for the end)."""
    if not len(strings):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = strings.buffers()
    starts = np.frombuffer(offsets, np.int64)[strings.offset:strings.offset + len(strings) + 1]
    return np.frombuffer(data or b"", np.uint8)[starts[0]:starts[-1]], starts - starts[0]


def _words_of(stretches: pa.LargeStringArray) -> tuple[pa.LargeStringArray, np.ndarray]:
    """The words of stretches without white space, in a row, and where each stretch's begin."""
    letters, starts = _utf8(stretches)
    # Where each character begins; three more entries let every character look ahead.
    at = np.flatnonzero((letters & 0xC0) != 0x80)
    points = np.zeros(len(at) + 3, np.uint32)
    points[:-3] = np.frombuffer(letters.tobytes().decode().encode("utf-32-le"), "<u4")
    kinds, cut, begins = _kinds()[points], np.zeros(len(points), bool), np.ones(len(points), bool)
    cut[np.searchsorted(at, starts)] = True
    begins[1:] = cut[1:] | (kinds[1:] != kinds[:-1]) | (kinds[1:] == _NUMBER)
    # An apostrophe that begins a word takes certain letters after it along.
    quote = np.flatnonzero((points == ord("'")) & begins)
    quote = quote[~cut[quote + 1]]
    one = quote[np.isin(points[quote + 1], [ord(c) for c in "stmd"])]
    pairs = points[quote + 1] << 8 | points[quote + 2]
    two = quote[np.isin(pairs, [ord(a) << 8 | ord(b) for a, b in ("re", "ve", "ll")]) & ~cut[quote + 2]]
    for taken, size in ((one, 2), (two, 3)):
        begins[taken + 1] = False
        begins[taken + size] = True
    offsets = np.append(at[begins[:-3]], len(letters))
    words = pa.LargeStringArray.from_buffers(len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(letters))
    return words, np.searchsorted(offsets, starts)


def _gather(values: np.ndarray, starts: np.ndarray, which: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The stretches ``which`` of ``values`` in a row, and where each begins (one more entry for the end)."""
    sizes = np.diff(starts)[which]
    ends = np.concatenate([[0], np.cumsum(sizes)])
    return values[np.arange(ends[-1]) + np.repeat(starts[which] - ends[:-1], sizes)], ends


class WordBpe:
    """A vocabulary file of the word-end kind, with its text rules.

    Long words are kept, up to a bound, for the texts that follow.
    """

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        model = spec["model"]
        vocab = model["vocab"]
        if model.get("end_of_word_suffix") != WORD_END:
            raise ValueError(f"{path} is not a vocabulary with word ends")
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.tokens = token_strings(spec)
        self._special_at = regex.compile("|".join(map(regex.escape, self.special)) or "(?!)")
        split = next(p for p in spec["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split")
        if split["pattern"]["Regex"] != _WORDS:
            raise ValueError(f"{path} tells words apart in an unknown way")
        self._letters = dict(enumerate(byte_letters()))
        self._vocab = vocab
        self._rank = {}
        made = {}
        for rank, pair in enumerate(model["merges"]):
            left, right = pair if isinstance(pair, list) else pair.split(" ")
            self._rank[vocab[left], vocab[right]] = rank
            made.setdefault(vocab[left + right], (vocab[left], vocab[right], rank))
        self._made = made
        # Merges by their two tokens, in the order in which they apply, and what each makes.
        merges = sorted(self._rank, key=self._rank.get)
        self._merges = pd.Index([left << 32 | right for left, right in merges], dtype="int64")
        self._merged = np.array([vocab[self.tokens[left] + self.tokens[right]] for left, right in merges], np.int64)
        self._first_ids, self._last_ids = (np.array([vocab.get(c + end, _NO_TOKEN) for c in byte_letters()], np.int64)
                                           for end in ("", WORD_END))
        self._pairs: dict[int, bool] = {}
        self._cache: dict[str, bytes] = {}

    @cached_property
    def _finder(self) -> ahocorasick.Automaton:
        """Finds every token in a word; a mark stands for the word end."""
        finder = ahocorasick.Automaton()
        for text, token in self._vocab.items():
            text = text.removesuffix(WORD_END) + _END_MARK if len(text) > 4 and text.endswith(WORD_END) else text
            finder.add_word(text, (token, len(text)))
        finder.make_automaton()
        return finder

    def _edge(self, token: int, side: int) -> list[tuple[int, int]]:
        """The pieces at one side of a token while it is built, each with the merge that ends it."""
        pieces, until = [], _NEVER
        while True:
            pieces.append((token, until))
            if token not in self._made:
                return pieces
            until = self._made[token][2]
            token = self._made[token][side]

    def _stand(self, left: int, right: int) -> bool:
        """Whether two adjacent tokens stay apart: no merge across them comes before their own.

        On equal rank the merge further left goes first.
        """
        for a, a_until in self._edge(left, 1):
            for b, b_until in self._edge(right, 0):
                rank = self._rank.get((a, b), _NEVER)
                if rank < a_until and rank <= b_until and rank < _NEVER:
                    return False
        return True

    def _whole(self, token: int) -> bool:
        """Whether a token's own text encodes to it: its parts stand until it is made."""
        known = self._pairs.get(-token - 1)
        if known is None:
            if token not in self._made:
                known = len(self.tokens[token].removesuffix(WORD_END) or WORD_END) == 1
            else:
                left, right, rank = self._made[token]
                known = self._whole(left) and self._whole(right) and not any(
                    self._rank.get((a, b), _NEVER) < min(a_until, b_until + 1, rank)
                    for a, a_until in self._edge(left, 1) for b, b_until in self._edge(right, 0))
            self._pairs[-token - 1] = known
        return known

    def encode_words(self, words: Iterable[str]) -> dict[str, bytes]:
        """Packed ids of each distinct word."""
        letters, pairs = self._letters, self._pairs
        if len(pairs) > _PAIR_LIMIT:
            pairs.clear()
        listed = sorted((w if w.isascii() and w.isprintable()
                         else w.encode().decode("latin-1").translate(letters), w) for w in words)
        # By prefix length: the last token of the current word's prefix, and that token's length.
        states, sizes, out, before = [0], [0], {}, ""
        find = self._finder.iter
        for word, raw in listed:
            full = len(word)
            done, most = 0, min(full, len(before)) - 1
            while done < most and word[done] == before[done]:
                done += 1
            del states[done + 1:], sizes[done + 1:]
            before = word
            for at, (token, size) in find(word + _END_MARK):
                # Prefixes shared with the last word are known; the last letter needs its end mark.
                if at < done or at == full - 1:
                    continue
                start = at + 1 - size
                key = states[start] << 20 | token if start else -token - 1
                stands = pairs.get(key)
                if stands is None:
                    stands = pairs[key] = (self._stand(states[start], token) if start
                                           else self._whole(token))
                if stands:
                    if at == full:
                        break
                    states.append(token)
                    sizes.append(size)
                    done = at + 1
            else:
                raise ValueError(f"the vocabulary cannot encode {raw!r}")
            ids = [token]
            while start:
                ids.append(states[start])
                start -= sizes[start]
            ids.reverse()
            out[raw] = array("I", ids).tobytes()
        return out

    def _first_merges(self, ids: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """For the tokens at two places each: rank of their merge and the left place as one number, or never."""
        rank = self._merges.get_indexer(ids[left] << 32 | ids[right])
        return np.where(rank < 0, _NEVER, rank << 32 | left)

    def _encode_short(self, words: pa.LargeStringArray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of words in a row, and how many each has; the words are given by rising length in bytes."""
        letters, offsets = _utf8(words)
        sizes = np.diff(offsets)
        # A place without a token follows each word, so that no merge spans two.
        ends = np.cumsum(sizes + 1) - 1
        starts = ends - sizes
        ids = np.full(len(letters) + len(sizes), _NO_TOKEN)
        inside = np.ones(len(ids), bool)
        inside[ends] = False
        ids[inside] = self._first_ids[letters]
        ids[ends - 1] = self._last_ids[letters[offsets[1:] - 1]]
        if (ids[inside] == _NO_TOKEN).any():
            raise ValueError("the vocabulary cannot encode every byte")
        place = np.arange(len(ids))
        before, after = place - 1, place + 1
        merges = np.append(self._first_merges(ids, place[:-1], place[1:]), _NEVER)
        for done in range(1, sizes[-1] if len(sizes) else 0):
            # After so many merges, words of so many letters are one token.
            word = np.searchsorted(sizes, done, side="right")
            first = np.minimum.reduceat(merges[starts[word]:], starts[word:] - starts[word])
            first = first[first < _NEVER]
            if not len(first):
                break
            at = first & 0xFFFFFFFF
            joined = after[at]
            ids[at], merges[joined], inside[joined] = self._merged[first >> 32], _NEVER, False
            follows, leads = after[joined], before[at]
            after[at], before[follows] = follows, at
            left = np.concatenate([leads, at])
            merges[left] = self._first_merges(ids, left, np.concatenate([at, follows]))
        return ids[inside].astype(np.int32), np.add.reduceat(inside, starts, dtype=np.int64)

    def _encode_long(self, words: list[str]) -> list[bytes]:
        """Packed ids of each word; those met before are looked up."""
        found = {w: self._cache[w] for w in words if w in self._cache}
        new = self.encode_words([w for w in words if w not in found])
        if len(self._cache) + len(new) > _CACHE_WORDS:
            self._cache.clear()
        self._cache.update((w, ids) for w, ids in new.items() if len(w) <= _KEPT_WORD)
        return [found[w] if w in found else new[w] for w in words]

    def _encode_stretches(self, stretches: pa.LargeStringArray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of stretches of text between white space, in a row, and where each stretch's begin."""
        found, starts = _words_of(stretches)
        found = found.dictionary_encode()
        words = found.dictionary
        sizes = pc.binary_length(words).to_numpy()
        order = np.argsort(sizes, kind="stable")
        short = np.searchsorted(sizes[order], _LONG_WORD, side="right")
        ids, counts = self._encode_short(words.take(pa.array(order[:short])))
        if short < len(order):
            packed = self._encode_long(words.take(pa.array(order[short:])).to_pylist())
            ids = np.concatenate([ids, np.frombuffer(b"".join(packed), np.int32)])
            counts = np.concatenate([counts, np.fromiter(map(len, packed), np.int64, len(packed)) >> 2])
        sorted_as = np.empty(len(order), np.int64)
        sorted_as[order] = np.arange(len(order))
        ids, ends = _gather(ids, np.concatenate([[0], np.cumsum(counts)]), sorted_as[found.indices.to_numpy()])
        return ids, ends[starts]

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """All ids in a row, and where each text's begin (one more entry for the end)."""
        # Texts are cut at special tokens, each of which leaves an empty piece.
        rows, pieces, special = [], [], {}
        for i, text in enumerate(texts):
            at = 0
            for m in self._special_at.finditer(text) if "<" in text else ():
                special[len(pieces) + 1] = self.special[m[0]]
                pieces += [_normal(text[at:m.start()]), ""]
                rows += [i, i]
                at = m.end()
            pieces.append(_normal(text[at:] if at else text))
            rows.append(i)
        split = pc.ascii_split_whitespace(pa.array(pieces, pa.large_string()))
        stretches = split.flatten().dictionary_encode()
        ids, starts = self._encode_stretches(stretches.dictionary)
        ids, ends = _gather(ids, starts, stretches.indices.to_numpy())
        per_piece = ends[split.offsets.to_numpy()]
        if special:
            cut = np.fromiter(special, np.int64, len(special))
            ids = np.insert(ids, per_piece[cut], list(special.values()))
            per_piece = per_piece + np.searchsorted(cut, np.arange(len(per_piece)))
        return ids, per_piece[np.searchsorted(rows, np.arange(len(texts) + 1))]


@lru_cache(maxsize=2)
def load(path: str) -> WordBpe:
    """One encoder per Python worker, so that tasks share its cache."""
    return WordBpe(path)


def encode_documents(docs: DataFrame, vocabulary: str, text: str = "text") -> DataFrame:
    """Adds ``ids``: the token ids of each whole text; a null text gives no ids.

    ``vocabulary`` is the path of the vocabulary file on every machine.
    """
    def make():
        bpe = load(vocabulary)

        def block(texts):
            ids, starts = bpe.encode(["" if t is None else t.decode() for t in texts])
            return {"ids": pa.ListArray.from_arrays(pa.array(starts, pa.int32()), pa.array(ids))}

        return block

    return map_text(docs, text, "ids array<int>", make, block_bytes=BLOCK_BYTES // 2)


def decode_documents(encoded: DataFrame, vocabulary: str) -> DataFrame:
    """Adds ``decoded``: the text of each row's ``ids``; null ids decode to an empty text."""
    kept = [c for c in encoded.columns if c.lower() != "decoded"]
    at = kept.index("ids")

    def run(batches):
        with open(vocabulary, encoding="utf-8") as file:
            tokens = pa.array(token_strings(json.load(file)), pa.string())
        for batch in batches:
            counts = pc.fill_null(pc.list_value_length(batch.column(at)), 0).to_pylist()
            for part in blocks([8 * n for n in counts]):
                piece = batch.slice(part.start, part.stop - part.start)
                ends = np.cumsum([0, *counts[part]])
                words = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), tokens.take(piece.column(at).flatten()))
                texts = pc.binary_join(words, " ")
                yield pa.RecordBatch.from_arrays([*piece.columns, texts], names=[*kept, "decoded"])

    source = encoded.select(*[F.col(f"`{c}`") for c in kept])
    return source.mapInArrow(run, StructType([*source.schema, StructField("decoded", StringType())]))
