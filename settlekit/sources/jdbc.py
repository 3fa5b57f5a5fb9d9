"""Relational sources over JDBC."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession


@dataclass(frozen=True)
class JdbcPartitioning:
    """Parallel extraction: ``num_partitions`` range queries over ``column``."""

    column: str
    lower_bound: int | str
    upper_bound: int | str
    num_partitions: int


def read_jdbc(spark: SparkSession, url: str, schema: str, table: str,
              properties: dict[str, str] | None = None,
              partitioning: JdbcPartitioning | None = None) -> DataFrame:
    """Reads every column of ``schema.table``.

    Filters applied to the result (such as the incremental cursor bound) are
    pushed into the source query by Spark; with ``partitioning`` the read is
    split into parallel range queries instead of one connection.
    """
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", f"{schema}.{table}")
    for k, v in (properties or {}).items():
        reader = reader.option(k, v)
    if partitioning is not None:
        reader = (reader.option("partitionColumn", partitioning.column)
                  .option("lowerBound", str(partitioning.lower_bound))
                  .option("upperBound", str(partitioning.upper_bound))
                  .option("numPartitions", str(partitioning.num_partitions)))
    return reader.load()
