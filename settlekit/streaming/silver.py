"""Landed files to append-only silver tables.

Each drain reads the landing folder as a file stream, each file once (the
stream's checkpoint remembers consumed files), appends to a Parquet sink
whose metadata log makes the append exactly-once, processes what is
pending and stops (``availableNow``). The stream's schema is inferred from
the landed files before each drain and merged with the silver table's, which
remembers columns whose files have since been archived. So a column added
later is admitted, older rows read NULL there, and a conflicting type stops
the job instead of being cast.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from settlekit.sources.tables import CODEC, read_if_stored
from settlekit.streaming.columns import ColumnRegister


def landed_schema(spark: SparkSession, landing_path: str) -> StructType:
    """Union of the columns of all landed files (fails on conflicting types)."""
    return (spark.read.option("mergeSchema", "true").option("recursiveFileLookup", "true")
            .parquet(landing_path).schema)


def remembered_schema(landed: StructType, table: DataFrame | None) -> StructType:
    """The landed columns, then those that only the table has; a column of two types is an error."""
    if table is None:
        return landed
    types = {f.name: f.dataType for f in landed}
    for f in table.schema:
        if types.get(f.name, f.dataType) != f.dataType:
            raise ValueError(f"column {f.name} landed as {types[f.name].simpleString()}, "
                             f"but the table has {f.dataType.simpleString()}")
    return StructType([*landed, *[f for f in table.schema if f.name not in types]])


def read_file_stream(spark: SparkSession, landing_path: str, schema: StructType,
                     max_files_per_trigger: int | None = None) -> DataFrame:
    """Streams the Parquet files under ``landing_path``, each once, oldest first."""
    reader = (spark.readStream.schema(schema).option("recursiveFileLookup", "true")
              .option("mergeSchema", "true"))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(landing_path)


def read_table_files(spark: SparkSession, path: str) -> DataFrame:
    """Batch read of a sink folder: committed files only, schemas merged."""
    return spark.read.option("mergeSchema", "true").parquet(path)


def drain(stream: DataFrame, sink_path: str, checkpoint: str) -> None:
    """Appends everything pending to the Parquet sink, then stops."""
    q = (stream.writeStream.format("parquet").outputMode("append").option("compression", CODEC)
         .option("checkpointLocation", checkpoint).trigger(availableNow=True)
         .start(sink_path))
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()


def register_table(spark: SparkSession, name: str, path: str) -> None:
    """Names ``path`` as an external Parquet table ``name``, replacing the entry."""
    db = name.split(".")[0] if "." in name else None
    if db:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {db}")
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    spark.sql(f"CREATE TABLE {name} USING parquet OPTIONS (mergeSchema 'true') "
              f"LOCATION '{path}'")


def to_silver(spark: SparkSession, landing_path: str, silver_path: str, checkpoint: str,
              transform: Callable[[DataFrame], DataFrame] | None = None,
              table: str | None = None,
              max_files_per_trigger: int | None = None, register: ColumnRegister | None = None) -> DataFrame:
    """Drains newly landed files into the silver folder; returns the silver rows.

    ``transform`` adds derived columns (such as a hash key) on the way. With a
    ``register``, the stream's schema comes from there, and only files that it
    does not know yet are looked at.
    """
    schema = register.update(landing_path) if register else remembered_schema(
        landed_schema(spark, landing_path), read_if_stored(spark, silver_path))
    stream = read_file_stream(spark, landing_path, schema, max_files_per_trigger)
    drain(transform(stream) if transform else stream, silver_path, checkpoint)
    if table:
        register_table(spark, table, silver_path)
    return read_table_files(spark, silver_path)


# -- reference SQL (DuckDB dialect) over the raw feeds, used by the tests ---------------

USERS_TO_SILVER_STREAM_SQL = """
SELECT *, sha256(concat_ws('||', user_id, user_name)) AS user_key FROM user_feed"""
MERCHANTS_TO_SILVER_STREAM_SQL = """
SELECT *, sha256(concat_ws(':', merchant_id)) AS merchant_key FROM merchant_feed"""
TRANSACTIONS_TO_SILVER_STREAM_SQL = "SELECT * FROM txn_feed"
SETTLEMENTS_TO_SILVER_STREAM_SQL = "SELECT * FROM settlement_feed"
