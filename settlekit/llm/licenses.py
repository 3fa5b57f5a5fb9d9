"""Finds licence texts in documents, whole or in part.

The words of the licence templates form one suffix automaton. A document's
words run through it once, which gives at each word the longest stretch that
ends there and stands somewhere in a template. Long stretches are chained per
template, in the order they have there, into spans; a licence is named when a
chain covers enough of its template, and no other licence fits the same words
as well. Each paragraph of a licence text is a template, so that parts of it
are found too. Fixed phrases name a licence by themselves.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from settlekit.llm.arrow import map_text, per_text, word_codes

# Phrases that name a licence wherever their words stand consecutively.
PHRASES = {"under the mit license": "mit", "apache license version 2": "apache-2", "cc by nc": "cc-by-nc"}

# Notices of public licences, by the label they stand for. Whole texts are in license_texts.
TEMPLATES = {
    "mit": (
        "permission is hereby granted free of charge to any person obtaining a copy of this software and "
        "associated documentation files the software to deal in the software without restriction including "
        "without limitation the rights to use copy modify merge publish distribute sublicense and or sell "
        "copies of the software",
        "released under the mit license"),
    "apache-2": (
        "licensed under the apache license version 2 0 the license you may not use this file except in "
        "compliance with the license you may obtain a copy of the license at",
        "licensed under the apache license version 2 0"),
    "gpl-3": (
        "this program is free software you can redistribute it and or modify it under the terms of the gnu "
        "general public license as published by the free software foundation either version 3 of the license "
        "or at your option any later version",
        "this work is licensed under the gnu general public license version 3"),
    "gpl-2": ("this work is licensed under the gnu general public license version 2",),
    "lgpl-3": (
        "this library is free software you can redistribute it and or modify it under the terms of the gnu "
        "lesser general public license as published by the free software foundation either version 3 of the "
        "license or at your option any later version",
        "this program is free software you can redistribute it and or modify it under the terms of the gnu "
        "lesser general public license as published by the free software foundation either version 3 of the "
        "license or at your option any later version",
        "this work is licensed under the gnu lesser general public license version 3"),
    "agpl-3": (
        "this program is free software you can redistribute it and or modify it under the terms of the gnu "
        "affero general public license as published by the free software foundation either version 3 of the "
        "license or at your option any later version",
        "this work is licensed under the gnu affero general public license version 3"),
    "bsd": (
        "redistribution and use in source and binary forms with or without modification are permitted provided "
        "that the following conditions are met redistributions of source code must retain the above copyright "
        "notice this list of conditions and the following disclaimer",),
    "mpl-2": (
        "this source code form is subject to the terms of the mozilla public license v 2 0 if a copy of the mpl "
        "was not distributed with this file you can obtain one at",),
    "cc-by": (
        "this work is licensed under a creative commons attribution 4 0 international license",),
    "cc-by-nc": (
        "this work is licensed under a creative commons attribution noncommercial 4 0 international license",
        "licensed under cc by nc 4 0"),
    "cc-by-sa": ("this work is licensed under a creative commons attribution sharealike 4 0 international license",),
    "cc-by-nd": ("this work is licensed under a creative commons attribution noderivatives 4 0 international license",),
    "cc-by-nc-sa": (
        "this work is licensed under a creative commons attribution noncommercial sharealike 4 0 international license",),
    "cc-by-nc-nd": (
        "this work is licensed under a creative commons attribution noncommercial noderivatives 4 0 international "
        "license",),
}
LEAST_PARAGRAPH = 12  # words; shorter ones are headings
LEAST_MATCH = 4  # words in a stretch that counts
LARGEST_GAP = 12  # words of the document between two stretches of a chain
LEAST_COVER = 0.7  # share of a template's words

# Lower case for A-Z, and a space for every other ASCII character that is no letter or digit.
_TO_WORDS = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()


@lru_cache(maxsize=1)
def all_templates() -> dict[str, tuple[str, ...]]:
    """The notices, and the paragraphs of the licence texts."""
    found = dict(TEMPLATES)
    for path in sorted((Path(__file__).parent / "license_texts").glob("*.txt")):
        parts = [p.translate(_TO_WORDS).decode().split() for p in re.split(rb"\n\s*\n", path.read_bytes())]
        found[path.stem] = (*found.get(path.stem, ()), *(" ".join(p) for p in parts if len(p) >= LEAST_PARAGRAPH))
    return found


class Automaton:
    """Suffix automaton of several word sequences, with the places where each state's words end."""

    def __init__(self, sequences: list[list[int]]):
        self.next: list[dict[int, int]] = [{}]
        self.link, self.size, self.ends = [-1], [0], [set()]
        for number, words in enumerate(sequences):
            last = 0
            for at, word in enumerate(words):
                last = self._extend(last, word)
                self.ends[last].add((number, at))
        for state in sorted(range(1, len(self.size)), key=self.size.__getitem__, reverse=True):
            self.ends[self.link[state]] |= self.ends[state]
        self.ends[0] = set()

    def _state(self, size: int, steps: dict[int, int], link: int) -> int:
        self.next.append(steps)
        self.size.append(size)
        self.link.append(link)
        self.ends.append(set())
        return len(self.size) - 1

    def _split(self, before: int, word: int) -> int:
        """The state reached from ``before`` that holds no longer sequences than by that step."""
        target = self.next[before][word]
        if self.size[target] == self.size[before] + 1:
            return target
        copy = self._state(self.size[before] + 1, dict(self.next[target]), self.link[target])
        self.link[target] = copy
        while before >= 0 and self.next[before].get(word) == target:
            self.next[before][word] = copy
            before = self.link[before]
        return copy

    def _extend(self, last: int, word: int) -> int:
        if word in self.next[last]:
            return self._split(last, word)
        new = self._state(self.size[last] + 1, {}, 0)
        while last >= 0 and word not in self.next[last]:
            self.next[last][word] = new
            last = self.link[last]
        if last >= 0:
            self.link[new] = self._split(last, word)
        return new

    def matches(self, words: list[int], least: int) -> Iterator[tuple[int, int, int]]:
        """Stretches that cannot go on to the right, as (first word, length, state)."""
        state = length = 0
        for at, word in enumerate(words):
            before, had = state, length
            while state and word not in self.next[state]:
                state = self.link[state]
                length = self.size[state]
            if word in self.next[state]:
                state, length = self.next[state][word], length + 1
            if length <= had and had >= least:
                yield at - had, had, before
        if length >= least:
            yield len(words) - length, length, state


class Scanner:
    """The templates, ready to be found in word sequences."""

    def __init__(self, templates: dict[str, tuple[str, ...]], phrases: dict[str, str]):
        texts = [(label, t.split()) for label, ts in templates.items() for t in ts]
        self.labels = [label for label, _ in texts]
        self.sizes = [len(words) for _, words in texts]
        self.phrases = [(label, p.split()) for p, label in phrases.items()]
        known = sorted({w for _, words in [*texts, *self.phrases] for w in words})
        self.number = {w: i for i, w in enumerate(known)}
        self.automaton = Automaton([[self.number[w] for w in words] for _, words in texts])
        self.phrases = [(label, [self.number[w] for w in words]) for label, words in self.phrases]

    def spans(self, numbers: np.ndarray) -> list[tuple[str, int, int, float]]:
        """Chained matches as (label, first word, last word, covered share), best chain per template.

        Where chains of several licences overlap, the one with most words matched, less those
        of its template that are missing, counts; if two fit equally well, neither does.
        """
        known = np.flatnonzero(np.diff(np.concatenate([[0], numbers >= 0, [0]])))
        open_chains: dict[int, tuple[int, int, int, int]] = {}
        best: dict[int, tuple[int, int, int]] = {}
        for lo, hi in zip(known[::2], known[1::2]):
            if hi - lo < LEAST_MATCH:
                continue
            for start, length, state in self.automaton.matches(numbers[lo:hi].tolist(), LEAST_MATCH):
                start += int(lo)
                for template, end in sorted(self.automaton.ends[state]):
                    first, last, at, covered = open_chains.get(template, (start, start - 1, -1, 0))
                    # Words already covered by the chain count once.
                    new = min(length, start + length - 1 - last, end - at)
                    if new <= 0:
                        continue
                    if start - last > LARGEST_GAP or covered and end - new + 1 <= at:
                        first, covered, new = start, 0, length
                    open_chains[template] = (first, start + length - 1, end, covered + new)
                    if covered + new > best.get(template, (0,))[0]:
                        best[template] = (covered + new, first, start + length - 1)
        found = [(self.labels[t], first, last, min(n, self.sizes[t]), self.sizes[t])
                 for t, (n, first, last) in sorted(best.items()) if n >= LEAST_COVER * self.sizes[t]]
        return [(label, first, last, n / size) for label, first, last, n, size in found
                if not any(other != label and a <= last and first <= b and 2 * m - whole >= 2 * n - size
                           for other, a, b, m, whole in found)]


@lru_cache(maxsize=2)
def _scanner(templates: tuple, phrases: tuple) -> Scanner:
    """One scanner per Python worker, so that tasks share it."""
    return Scanner(dict(templates), dict(phrases))


def scan_licenses(docs: DataFrame, text: str = "text", templates: dict[str, tuple[str, ...]] | None = None,
                  phrases: dict[str, str] | None = None) -> DataFrame:
    """Adds what licence texts each document holds.

    ``n_words``: words of the text; ``n_base``, ``first_word``, ``last_word``,
    ``base_labels``: the places of the fixed phrases (null or empty without
    any); ``labels``: these labels and those of covered templates, sorted and
    joined by commas; ``score``: 1 with a phrase, else the greatest covered
    share; ``spans``: the covered stretches. A null text counts as empty.
    """
    templates, phrases = tuple((templates or all_templates()).items()), tuple((phrases or PHRASES).items())

    def make():
        scanner = _scanner(templates, phrases)

        def block(texts):
            codes, starts, distinct = word_codes([t and t.translate(_TO_WORDS) for t in texts])
            numbers = np.array([*(scanner.number.get(w, -1) for w in distinct), -1])[codes]
            owner = np.repeat(np.arange(len(texts)), np.diff(starts))
            places, named = np.zeros(len(codes), bool), [set() for _ in texts]
            for label, phrase in scanner.phrases:
                n = len(codes) - len(phrase) + 1
                if n <= 0:
                    continue
                hit = owner[:n] == owner[len(phrase) - 1:]
                for i, word in enumerate(phrase):
                    hit &= numbers[i:i + n] == word
                places[:n] |= hit
                for row in np.unique(owner[:n][hit]):
                    named[row].add(label)
            count = per_text(places, starts)
            at = np.flatnonzero(places)
            edge = np.concatenate([[0], np.cumsum(count)])
            base = [(int(at[edge[i]] - starts[i]), int(at[edge[i + 1] - 1] - starts[i])) if count[i] else (None, None)
                    for i in range(len(texts))]
            spans = [scanner.spans(numbers[a:b]) for a, b in zip(starts, starts[1:])]
            return {
                "n_words": pa.array(np.diff(starts), pa.int64()), "n_base": pa.array(count, pa.int64()),
                "first_word": pa.array([b[0] for b in base], pa.int64()),
                "last_word": pa.array([b[1] for b in base], pa.int64()),
                "base_labels": pa.array([",".join(sorted(n)) for n in named], pa.string()),
                "labels": pa.array([",".join(sorted(n | {s[0] for s in found})) for n, found in zip(named, spans)],
                                   pa.string()),
                "score": pa.array([1.0 if n else max((s[3] for s in found), default=0.0)
                                   for n, found in zip(named, spans)], pa.float64()),
                "spans": pa.array([[dict(zip(("label", "first_word", "last_word", "covered"), s)) for s in found]
                                   for found in spans],
                                  pa.list_(pa.struct([("label", pa.string()), ("first_word", pa.int64()),
                                                      ("last_word", pa.int64()), ("covered", pa.float64())])))}

        return block

    return map_text(docs, text, "n_words long, n_base long, first_word long, last_word long, base_labels string, "
                    "labels string, score double, "
                    "spans array<struct<label:string,first_word:bigint,last_word:bigint,covered:double>>", make)
