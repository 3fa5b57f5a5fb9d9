"""Finds the rows in which two copies of a table differ, reading only where they do.

Each copy is stored by range of its keys' hashes, with a tree of checksums over
the ranges. Two trees are compared from the root down, and only below nodes that
differ; then only rows of the differing ranges are read and joined. An audit of
equal copies reads one row of each tree.

A checksum is a number of rows and a sum of their hashes, so a node's checksum is
the sum of those below it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

STEP_BITS = 4  # a node has 16 nodes below it
MOST_BITS = 16
ROWS_PER_RANGE = 250_000

MISSING, CHANGED, EXTRA = "MISSING", "CHANGED", "EXTRA"


def range_bits(rows: int) -> int:
    """How many bits of a key's hash tell its range, for a table of about this many rows."""
    ranges = -(-rows // ROWS_PER_RANGE)
    return next(b for b in range(STEP_BITS, MOST_BITS + 1, STEP_BITS) if 1 << b >= ranges or b == MOST_BITS)


def row_hash(columns: list[str]) -> Column:
    """A hash of the values; NULLs add nothing to one, so their places are hashed too."""
    return F.xxhash64(*[F.col(c) for c in columns], *[F.col(c).isNull() for c in columns]).cast("decimal(38,0)")


def store_ranged(rows: DataFrame, key: str, path: str, bits: int) -> None:
    """Stores a table whose keys are unique, by key range, with its checksums."""
    of_key = F.shiftrightunsigned(F.xxhash64(key), 64 - bits).cast("int")
    ranged = rows.withColumn("key_range", of_key)
    ranged.repartition("key_range").write.partitionBy("key_range").parquet(f"{path}/rows")
    stored = rows.sparkSession.read.schema(ranged.schema).parquet(f"{path}/rows")
    leaves = stored.groupBy("key_range").agg(F.count("*").alias("n"), F.sum(row_hash(rows.columns)).alias("hashes"))
    depths = F.explode(F.array(*[F.struct(F.lit(b).alias("bits"), F.shiftright("key_range", bits - b).alias("node"))
                                 for b in range(0, bits + 1, STEP_BITS)])).alias("at")
    (leaves.select(depths, "n", "hashes").groupBy("at.bits", "at.node")
     .agg(F.sum("n").alias("n"), F.sum("hashes").alias("hashes"))
     .coalesce(1).write.partitionBy("bits").parquet(f"{path}/checksums"))


def differing_ranges(spark: SparkSession, left: str, right: str, bits: int) -> list[int]:
    """Key ranges whose checksums differ; subtrees below equal nodes are not looked at."""
    nodes = [0]
    for depth in range(0, bits + 1, STEP_BITS):
        above = F.shiftright("node", STEP_BITS if depth else 0)
        a, b = (spark.read.schema("node int, n long, hashes decimal(38,0), bits int").parquet(f"{path}/checksums")
                .where((F.col("bits") == depth) & above.isin(nodes)).select("node", F.struct("n", "hashes").alias(side))
                for path, side in ((left, "a"), (right, "b")))
        differ = a.join(b, "node", "full").where(~F.col("a").eqNullSafe(F.col("b"))).select("node")
        nodes = sorted(r.node for r in differ.collect())
        if not nodes:
            break
    return nodes


def differences(source: DataFrame, copy: DataFrame, key: str, columns: list[str], keep: list[str]) -> DataFrame:
    """Keys that the copy lacks (``MISSING``), has besides (``EXTRA``) or has with other values (``CHANGED``).

    Returns ``key``, ``finding``, ``changed_columns`` (the names in order, joined by commas, for a changed row)
    and each ``keep`` column of both sides, as ``source_<name>`` and ``copy_<name>``. NULL equals NULL.
    """
    s, c = source.alias("s"), copy.alias("c")
    both = F.col(f"s.{key}").isNotNull() & F.col(f"c.{key}").isNotNull()
    changed = F.concat_ws(",", *[F.when(~F.col(f"s.{n}").eqNullSafe(F.col(f"c.{n}")), F.lit(n)) for n in columns])
    finding = F.when(F.col(f"c.{key}").isNull(), MISSING).when(F.col(f"s.{key}").isNull(), EXTRA).otherwise(CHANGED)
    return s.join(c, F.col(f"s.{key}") == F.col(f"c.{key}"), "full").where(~both | (changed != "")).select(
        F.coalesce(f"s.{key}", f"c.{key}").alias(key), finding.alias("finding"), F.when(both, changed).alias("changed_columns"),
        *[F.col(f"{side}.{n}").alias(f"{name}_{n}") for n in keep for side, name in (("s", "source"), ("c", "copy"))])


def audit_copy(spark: SparkSession, source: str, copy: str, key: str, bits: int, keep: list[str]) -> DataFrame:
    """:func:`differences` between two tables stored by :func:`store_ranged`, read only where their checksums differ."""
    ranges = differing_ranges(spark, source, copy, bits)
    s, c = (spark.read.parquet(f"{path}/rows").where(F.col("key_range").isin(ranges))
            .drop("key_range") for path in (source, copy))
    return differences(s, c, key, [n for n in s.columns if n != key], keep)
