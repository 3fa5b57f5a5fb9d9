"""Small made-up documents that the tests of the text operators share."""

from __future__ import annotations

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
# Names that the operators use for columns of their own.
CLASHING = "score double, kept string, ids string, doc string, n_words string, _bytes string"

ODD_TEXTS = [None, "", " \n\t ", "word", "Same text here, twice over.", "Same text here, twice over.",
             "é ÀÉ 漢字 😀 \x1c\x85　 İſ ΑΣ", "x" * 50_000, "many words " * 8_000, "<|endoftext|> a<|startoftext|>",
             "0", "!!!", "Released under the MIT License."]


def documents(spark, texts, langs=None):
    rows = [(i, t, (langs or ["en"] * len(texts))[i], None, None) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


def with_clashing_columns(df):
    from pyspark.sql import functions as F
    return df.select("*", *[F.lit(None).cast(part.split()[1]).alias(part.split()[0])
                            for part in CLASHING.split(", ")])
