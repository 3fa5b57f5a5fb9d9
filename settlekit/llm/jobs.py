"""The operators as jobs over the tables in a folder, each ``job(spark, root)``.

Vocabulary files come from the folder in the environment variable
``TOKENIZER_DIR``, which every machine must have.
"""

from __future__ import annotations

import os
import secrets

from pyspark.sql import DataFrame, SparkSession, functions as F

from settlekit.llm import (bpe, decontamination, embeddings, language, licenses, packing, pseudonyms, quality_model,
                           quality_rules, repeats, simhash)
from settlekit.sources.tables import read_table

SEQUENCE_TOKENS = 4096
END_ID = 1
GOOD_SCORE = 0.7
# Setting that holds the secret of the pseudonyms; Spark hides the values of settings so named.
SECRET_SETTING = "spark.settlekit.pseudonyms.secret"


def vocabulary() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def pseudonym_secret(spark: SparkSession) -> str:
    """The secret from the session's settings; without one, a new random one, so that runs are not linked."""
    return spark.conf.get(SECRET_SETTING, None) or secrets.token_hex(32)


def _documents(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "documents").select("doc_id", "text")


def linked_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Embeddings of equal label with a cosine of 0.98 or more, as components."""
    return embeddings.near_equal_vectors(read_table(spark, root, "embeddings"))


def encoded_documents(spark: SparkSession, root: str) -> DataFrame:
    """Token counts, and digests of the ids and of the text they decode to."""
    encoded = bpe.encode_documents(_documents(spark, root), vocabulary()).drop("text")
    ids = F.concat_ws(" ", F.col("ids").cast("array<string>"))
    return bpe.decode_documents(encoded, vocabulary()).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(ids, 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def documents_by_compression(spark: SparkSession, root: str) -> DataFrame:
    """Quality counts, compression ratios and verdicts per document."""
    return quality_rules.judge_quality(_documents(spark, root)).drop("text")


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """All documents, tokenised and packed into sequences of 4096 tokens."""
    return pack_documents(_documents(spark, root))


def pack_documents(docs: DataFrame) -> DataFrame:
    """Where each piece of each document goes, with a checksum of its ids."""
    pieces = packing.token_pieces(docs, vocabulary(), SEQUENCE_TOKENS, END_ID)
    marked = pieces.select("doc_id", F.col("piece").cast("int").alias("piece"), "start", "length",
                           F.crc32("ids").alias("ids_crc32"))
    return packing.pack(marked, SEQUENCE_TOKENS, ["doc_id", "piece"])


def documents_without_repeats(spark: SparkSession, root: str) -> DataFrame:
    """What is removed from each document as repeated, and a digest of the rest."""
    return repeats.remove_repeats(_documents(spark, root)).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def documents_by_quality(spark: SparkSession, root: str) -> DataFrame:
    """A quality score per document, from a model that never sees the held-out quarter's labels."""
    docs, held_out = _documents(spark, root), language.remainder("doc_id", 4) == 2
    model = quality_model.train(docs, read_table(spark, root, "labels").where(~held_out))
    return quality_model.score_quality(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= GOOD_SCORE).cast("int").alias("predicted"))


def documents_without_personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Each text with pseudonyms for its personal values, and how many of each kind."""
    hidden = pseudonyms.hide_personal_data(_documents(spark, root), pseudonym_secret(spark))
    return hidden.withColumn("n_values", F.size("pii_kinds").cast("long"))


def documents_by_language(spark: SparkSession, root: str) -> DataFrame:
    """A predicted language per document, from a model that never sees the held-out fifth."""
    docs, held_out = read_table(spark, root, "documents"), language.remainder("doc_id", 5) == 0
    model = language.train(docs.where(~held_out))
    return language.identify(docs.select("doc_id", "text"), model).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score")


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprints of all documents and the groups of near duplicates among them."""
    return simhash.near_duplicates(_documents(spark, root))


def licensed_documents(spark: SparkSession, root: str) -> DataFrame:
    """Licence phrases and licence texts per document."""
    return licenses.scan_licenses(_documents(spark, root)).drop("text")


def documents_without_benchmarks(spark: SparkSession, root: str) -> DataFrame:
    """Words that each document shares with benchmark items, and which items those are."""
    found = decontamination.decontaminate(_documents(spark, root), read_table(spark, root, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated")
