"""Business data from files instead of a database."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

# JSON timestamps are ISO text with microseconds.
JSON_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]"


def read_files(spark: SparkSession, path: str, fmt: str,
               schema: StructType | None = None) -> DataFrame:
    """Reads every file under ``path`` (recursively) in ``fmt`` ('json' or 'parquet').

    With a declared schema nothing is inferred: JSON text is parsed straight
    into the declared types (decimals exactly, timestamps to the microsecond).
    """
    reader = spark.read.format(fmt).option("recursiveFileLookup", "true")
    if fmt == "json":
        reader = reader.option("timestampNTZFormat", JSON_TIMESTAMP_FORMAT)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(path)


def write_json_lines(df: DataFrame, path: str, partition_by: str | None = None) -> None:
    """Writes JSON Lines with microsecond ISO timestamps and explicit nulls."""
    writer = (df.write.mode("errorifexists").option("ignoreNullFields", "false")
              .option("timestampNTZFormat", JSON_TIMESTAMP_FORMAT))
    if partition_by:
        writer = writer.partitionBy(partition_by)
    writer.json(path)
