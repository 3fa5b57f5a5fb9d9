"""Named Parquet tables under a root folder."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

# The four landed change feeds and the loader's control list.
FEED_TABLES = ("user_feed", "merchant_feed", "txn_feed", "settlement_feed")
CONTROL_TABLE = "load_specs"

# Compression of the tables that the flow keeps: their ids and keys hardly shrink under Snappy.
CODEC = "zstd"


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Reads table ``name`` stored as ``<root>/<name>.parquet``.

    The scan is lazy; Catalyst prunes columns and pushes filters into it.
    """
    return spark.read.parquet(table_path(root, name))


def nothing_stored(error: AnalysisException) -> bool:
    """Whether a read failed only because its folder is missing or has no files."""
    return error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA")


def read_if_stored(spark: SparkSession, path: str) -> DataFrame | None:
    """Reads a Parquet folder with all columns its files have; None if nothing is stored there."""
    try:
        return spark.read.option("mergeSchema", "true").parquet(path)
    except AnalysisException as error:
        if not nothing_stored(error):
            raise
        return None
