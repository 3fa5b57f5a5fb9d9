"""Benchmark passages in documents against a search for every window, on made-up words."""

from __future__ import annotations

import random
import re

import pytest

from settlekit.llm import decontamination
from settlekit.llm.decontamination import decontaminate
from tests.llm.rows import ODD_TEXTS, documents, with_clashing_columns

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def words(text):
    return WORD.findall((text or "").translate(LOWER))


def plain(text, items, window):
    """Hit words and items of one text, by comparing every window with every place."""
    have, hit, found = words(text), set(), set()
    for item, item_text in items:
        w = words(item_text)
        size = min(window, len(w))
        for i in range(len(w) - size + 1 if w else 0):
            for j in range(len(have) - size + 1):
                if have[j:j + size] == w[i:i + size]:
                    hit |= set(range(j, j + size))
                    found.add(item)
    return len(have), len(hit), sorted(str(i) for i in found if i is not None)


def made_up(seed):
    rng = random.Random(seed)
    letters = ["a", "b", "é", "漢", "d7"]
    items = [(i, " ".join(rng.choices(letters, k=rng.choice([0, 2, 3, 7, 12, 30])))) for i in range(12)]
    items += [(None, "B, b! d7"), (3, "Ab ab-ab"), (50, None), (51, items[0][1])]
    texts = [None, "", "?!", *(" ".join(rng.choices([*letters, "X.", "A"], k=rng.randrange(60))) for _ in range(60))]
    texts += [f"zz {t[:40]}\n{t} yy" for _, t in items if t]
    return texts, items


@pytest.mark.parametrize("limits", [{}, {"AUTOMATON_WORDS": 25}])
@pytest.mark.parametrize("pass_words", [decontamination.PASS_WORDS, 40])
def test_equals_comparing_every_window(spark, monkeypatch, limits, pass_words):
    for name, value in limits.items():
        monkeypatch.setattr(decontamination, name, value)
    texts, items = made_up(5)
    got = decontaminate(documents(spark, texts), spark.createDataFrame(items, "item_id int, text string"), window=4,
                        pass_words=pass_words).orderBy("doc_id").collect()
    assert [(r.n_words, r.n_hit, r["items"]) for r in got] == [plain(t, items, 4) for t in texts]
    assert all(r.contaminated == (r.n_hit > 0) and sum(s.last - s.first + 1 for s in r.spans) == r.n_hit for r in got)


def test_long_items_are_found_across_their_pieces(spark, monkeypatch):
    monkeypatch.setattr(decontamination, "PIECE_WORDS", 5)
    item = " ".join(f"w{i}" for i in range(40))
    got = decontaminate(documents(spark, [item]), spark.createDataFrame([(1, item)], "item_id int, text string")).first()
    assert (got.n_hit, got.kept, got.clean) == (40, False, "")


def test_cuts_leaked_passages_only(spark):
    item = "one two three four five six seven eight nine ten eleven"
    texts = [f"Ünder {item.upper()}! and then so much more text stands here that it is worth keeping", item[:40]]
    got = decontaminate(documents(spark, texts), spark.createDataFrame([(1, item)], "item_id int, text string"))
    rows = got.orderBy("doc_id").collect()
    assert rows[0].clean == "Ünder ! and then so much more text stands here that it is worth keeping"
    assert [r.clean == t for r, t in zip(rows, texts)] == [False, True]


def test_odd_rows_and_empty_tables(spark):
    docs = with_clashing_columns(documents(spark, ODD_TEXTS)).withColumnRenamed("n_words", "N_Words")
    items = spark.createDataFrame([(1, "same text here"), (1, "same text here"), (None, None)], "item_id int, text string")
    got = decontaminate(docs, items).select("doc_id", "n_words", "n_hit", "text").orderBy("doc_id").collect()
    assert [r.text for r in got] == ODD_TEXTS
    assert [r.doc_id for r in got if r.n_hit] == [4, 5]
    assert decontaminate(docs.where("false"), items).count() == 0
    assert decontaminate(docs, items.where("false")).where("n_hit > 0 or not kept").isEmpty()
