"""Prepares a corpus for training: from raw documents to packed token sequences.

``STAGES`` lists the steps in order. Each takes (spark, docs, root) and returns
a DataFrame, which ``run`` writes and reads again for the next one, so a lost
executor never repeats more than one step.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from settlekit.llm import jobs, language, pseudonyms, repeats, simhash
from settlekit.llm.arrow import free_name
from settlekit.sources.tables import read_table
from settlekit.workspace import new_workdir


def known_language(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drops documents without a letter; sets the missing languages of the others.

    If no document tells its language, none can be learned, and all stay null.
    """
    found = language.identify(docs.where(F.col("text").rlike(r"\p{L}")), language.train(docs))
    known = F.nullif("lang_pred", F.lit(language.UNDETERMINED))
    return found.withColumn("lang", F.coalesce("lang", known)).select(*docs.columns)


def _told_apart(docs: DataFrame) -> tuple[DataFrame, str]:
    """The documents, and the column whose values tell their rows apart.

    This is ``doc_id``, unless rows share one or have none. Then it is a new
    number in the order of ``doc_id``: each row is a document of its own, and
    rows without a ``doc_id`` come last.
    """
    if docs.groupBy("doc_id").count().where("doc_id is null or count > 1").isEmpty():
        return docs, "doc_id"
    number = free_name(docs.columns, "_number")
    # The last column only deals many equal rows out to several tasks.
    ordered = docs.orderBy(F.col("doc_id").asc_nulls_last(), F.xxhash64("text"), F.rand(0))
    return ordered.withColumn(number, F.monotonically_increasing_id()).checkpoint(), number


def one_of_each_group(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keeps one row, the one of smallest ``doc_id``, of each group of near duplicates."""
    rows, key = _told_apart(docs)
    kept = simhash.near_duplicates(rows, key).where(F.col(key) == F.col("component_id")).select(key)
    return rows.join(kept, key, "left_semi").select(*docs.columns)


def no_repeats(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Cuts passages that an earlier document, or the same one, already has.

    A document of which nothing is left goes. A cut inside a letter drops the
    letter's other bytes.
    """
    rows, key = _told_apart(docs)
    cut = repeats.remove_repeats(rows, key, as_text=True).where("n_bytes = 0 or n_removed < n_bytes")
    return (cut.withColumn("text", F.when(F.col("n_removed") > 0, F.col("kept")).otherwise(F.col("text")))
            .withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns))


def no_personal_data(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Puts pseudonyms in the place of personal values; a null text stays null."""
    hidden = pseudonyms.hide_personal_data(docs, jobs.pseudonym_secret(spark))
    return hidden.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def packed(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Places every document's tokens in training sequences; a null text counts as empty."""
    return jobs.pack_documents(docs)


STAGES = [
    ("language", known_language),
    ("near duplicates", one_of_each_group),
    ("repeated passages", no_repeats),
    ("personal data", no_personal_data),
    ("packing", packed),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Runs all stages over the documents in ``root``; returns what the last one gives."""
    folder = new_workdir(spark, "corpus")
    docs = read_table(spark, root, "documents")
    for i, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{i}"
        stage(spark, docs, root).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
