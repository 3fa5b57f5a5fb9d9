"""The corpus pipeline from documents to packed sequences."""

from __future__ import annotations

import random

import corpus_pipeline
from tests.llm.rows import SCHEMA

WORDS = "the river ran under old stone bridges while people sang about winter and bread".split()


def test_stages_take_effect_and_keep_clean_documents(spark, tmp_path):
    rng = random.Random(1)
    prose = [" ".join(rng.choices(WORDS, k=200)) for _ in range(6)]
    shared = " ".join(rng.choices(WORDS, k=60))
    texts = [*prose, prose[0], None, "", "12345", f"{prose[1][:700]} {shared}", f"{shared} {prose[2][:700]}",
             "card 4111 1111 1111 1111 of a customer, a made-up number for this test"]
    docs = spark.createDataFrame([(i, t, "en", "s", len(t or "")) for i, t in enumerate(texts)], SCHEMA)
    kept = []
    for i, (_, stage) in enumerate(corpus_pipeline.STAGES):
        stage(spark, docs, str(tmp_path)).write.parquet(f"{tmp_path}/{i}")
        docs = spark.read.parquet(f"{tmp_path}/{i}")
        kept.append({r.doc_id: r for r in docs.collect()})
        if i < len(corpus_pipeline.STAGES) - 1:
            assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
    assert set(kept[0]) == set(range(13)) - {7, 8, 9}
    assert set(kept[0]) - set(kept[1]) == {6}
    assert shared not in kept[2][11].text and all(kept[2][i].text == prose[i] for i in range(6))
    assert "4111" not in kept[3][12].text
    assert set(kept[4]) == set(kept[3])


def test_rows_that_share_or_lack_a_key_keep_their_text_once(spark, tmp_path):
    rng = random.Random(2)
    a, b, c, d, e = (" ".join(rng.choices(WORDS, k=100)) for _ in range(5))
    rows = [(1, a), (1, a), (2, b), (2, c), (None, d), (None, d), (None, e), (None, a)]
    docs = spark.createDataFrame([(i, t, "en", "s", len(t)) for i, t in rows], SCHEMA)
    for stage in (corpus_pipeline.one_of_each_group, corpus_pipeline.no_repeats):
        docs = stage(spark, docs, str(tmp_path))
        assert sorted((r.doc_id or 0, r.text) for r in docs.collect()) == sorted(
            [(1, a), (2, b), (2, c), (0, d), (0, e)])


def test_texts_stay_when_no_language_is_told(spark, tmp_path):
    texts = ["the river ran", None, "", "12 !", "漢字"]
    docs = spark.createDataFrame([(i, t, None, "s", len(t or "")) for i, t in enumerate(texts)], SCHEMA)
    got = corpus_pipeline.known_language(spark, docs, str(tmp_path)).collect()
    assert sorted((r.doc_id, r.text, r.lang) for r in got) == [(0, texts[0], None), (4, texts[4], None)]
