"""Every text operator gives each odd row its stated result, and takes empty tables."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from settlekit.llm import (bpe, decontamination, language, licenses, packing, pseudonyms, quality_model, quality_rules,
                           repeats, simhash)
from tests.llm.rows import ODD_TEXTS, documents, with_clashing_columns


def vocabulary():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def _scored(docs):
    labels = docs.select("doc_id", F.pmod("doc_id", F.lit(2)).cast("int").alias("quality"))
    return quality_model.score_quality(docs, quality_model.train(docs, labels))


OPERATORS = {
    "encode": lambda d: bpe.decode_documents(bpe.encode_documents(d, vocabulary()), vocabulary()),
    "rules": quality_rules.judge_quality,
    "language": lambda d: language.identify(d, language.train(d)),
    "licenses": licenses.scan_licenses,
    "personal data": lambda d: pseudonyms.hide_personal_data(d, "test"),
    "quality model": _scored,
    "repeats": repeats.remove_repeats,
    "near duplicates": simhash.near_duplicates,
    "benchmark items": lambda d: decontamination.decontaminate(d, d.selectExpr("doc_id AS item_id", "text")),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_one_row_per_document(spark, name):
    docs = with_clashing_columns(documents(spark, ODD_TEXTS, [None, *["en", "fr"] * 6]))
    got = OPERATORS[name](docs).collect()
    assert sorted(r.doc_id for r in got) == list(range(len(ODD_TEXTS)))


@pytest.mark.parametrize("name", OPERATORS)
def test_columns_that_differ_in_case_can_be_read_afterwards(spark, name):
    docs = documents(spark, ["Some text.", "More text, of ten words or so."])
    new = [c for c in OPERATORS[name](docs).columns if c not in docs.columns]
    clashing = docs.select("*", *[F.lit("x").alias(c.upper()) for c in new])
    assert len(OPERATORS[name](clashing).select("doc_id", *new).collect()) == 2


@pytest.mark.parametrize("name", OPERATORS)
def test_an_empty_table_gives_an_empty_result(spark, name):
    assert OPERATORS[name](documents(spark, ["x"]).where("false")).count() == 0


def test_nothing_to_pack(spark):
    pieces = packing.token_pieces(documents(spark, ["x"]).where("false"), vocabulary(), 16, 1)
    assert packing.pack(pieces, 16, ["doc_id", "piece"]).count() == 0
