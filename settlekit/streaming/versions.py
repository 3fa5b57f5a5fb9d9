"""Numbered versions of a table kept as ``<root>/v=<n>`` folders.

A version counts as committed once its folder holds data files: Spark's
commit protocol moves task output into the folder only when the write job
commits, so a write that died half-way leaves no visible version. Listing
uses the file index of a batch read (``inputFiles``), so it runs no job.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, functions as F

from settlekit.sources.tables import CODEC, nothing_stored, read_if_stored

COMPACT_EVERY = 100

# Files per task and version of a log that is dealt by a key. Stored logs are read by this number: it must stay.
BUCKETS = 32

_VERSION = re.compile(r"/v=(\d+)/")
_BUCKET_FILE = re.compile(r"_\d{5}\.c\d+[^/]*$")


def version_path(root: str, n: int) -> str:
    return f"{root.rstrip('/')}/v={n}"


def committed_versions(spark: SparkSession, root: str) -> list[int]:
    """Committed version numbers under ``root``, ascending."""
    try:
        files = spark.read.parquet(root).inputFiles()
    except AnalysisException as error:
        if not nothing_stored(error):
            raise
        return []
    return sorted({int(m.group(1)) for f in files if (m := _VERSION.search(f))})


def write_version(df: DataFrame, root: str, n: int) -> None:
    """Writes ``df`` as version ``n``, replacing a half-written or replayed one."""
    df.write.mode("overwrite").option("compression", CODEC).parquet(version_path(root, n))


def write_dealt_version(df: DataFrame, root: str, n: int, key: str) -> None:
    """As ``write_version``, with the rows of each file in one of the buckets of ``key``.

    A relative path gets no buckets: Spark would look for the table in its warehouse.
    """
    if not re.match(r"/|\w+:", root):
        write_version(df, root, n)
        return
    name = f"dealt_{uuid.uuid4().hex}"
    try:
        (df.write.mode("overwrite").option("compression", CODEC).option("path", version_path(root, n))
         .bucketBy(BUCKETS, key).saveAsTable(name))
    finally:
        df.sparkSession.sql(f"DROP TABLE IF EXISTS {name}")


def read_dealt_versions(spark: SparkSession, root: str, key: str) -> DataFrame | None:
    """The rows of all versions, which Spark merges by ``key`` without a shuffle; None if there are none.

    Only a table can tell Spark of its buckets, so one is named while the rows are
    looked up. Versions that were stored without buckets are read as they are. All versions are
    one scan: in Spark 4.1 a union of bucketed scans is taken for bucketed, but is not.
    """
    stored = read_if_stored(spark, root)
    if stored is None or not all(_BUCKET_FILE.search(f) for f in stored.inputFiles()):
        return None if stored is None else stored.drop("v")
    name = f"dealt_{uuid.uuid4().hex}"
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in stored.drop("v").schema)
    try:
        spark.sql(f"CREATE TABLE {name} ({columns}) USING parquet OPTIONS (recursiveFileLookup 'true') "
                  f"CLUSTERED BY (`{key}`) INTO {BUCKETS} BUCKETS LOCATION '{root}'")
        return spark.table(name)
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")


def read_version(spark: SparkSession, root: str, n: int) -> DataFrame:
    return spark.read.option("mergeSchema", "true").parquet(version_path(root, n))


def read_versions_after(spark: SparkSession, root: str, n: int | None) -> DataFrame | None:
    """The rows of all versions above ``n`` (None: of all), each with its version ``v``; other folders stay closed."""
    paths = [version_path(root, v) for v in committed_versions(spark, root) if n is None or v > n]
    return spark.read.option("mergeSchema", "true").option("basePath", root).parquet(*paths) if paths else None


def write_base(rows: DataFrame, root: str, n: int) -> None:
    """Stores ``rows`` as what everything up to version ``n`` comes to; it counts once its mark is written, last."""
    write_version(rows, f"{root}/base", n)
    rows.sparkSession.range(1).select(F.lit(n).cast("long").alias("batch")).write.mode("append").parquet(f"{root}/bases")


def newest_base(spark: SparkSession, root: str, before: int | None = None) -> int | None:
    """The version of the newest base, of those below ``before`` if given."""
    marks = read_if_stored(spark, f"{root}/bases")
    if marks is None:
        return None
    return marks.where(F.lit(True) if before is None else F.col("batch") < before).agg(F.max("batch")).first()[0]


class MergedLog:
    """Rows added batch by batch under ``root``, and merged into one base from time to time.

    Readers take the newest base and the batches after it. ``merge`` reduces rows to
    those that still matter; how often and in what order rows pass it must not matter.
    With ``dealt_by``, a column that is never NULL, rows are stored in its buckets, and
    until there is a base they are merged by it without a shuffle.
    """

    def __init__(self, spark: SparkSession, root: str, merge: Callable[[DataFrame], DataFrame],
                 dealt_by: str | None = None):
        self.spark, self.root, self.merge, self.dealt_by = spark, root, merge, dealt_by

    def read(self, before_base: int | None = None) -> DataFrame | None:
        """The newest base and all rows added after it; None if there are none yet.

        With ``before_base``, bases from that batch on are left out.
        """
        base = newest_base(self.spark, self.root, before_base)
        if base is None and self.dealt_by:
            return read_dealt_versions(self.spark, f"{self.root}/changes", self.dealt_by)
        added = read_versions_after(self.spark, f"{self.root}/changes", base)
        added = None if added is None else added.drop("v")
        if base is None:
            return added
        stored = read_version(self.spark, f"{self.root}/base", base)
        return stored if added is None else stored.unionByName(added, allowMissingColumns=True)

    def append(self, rows: DataFrame, batch_id: int) -> None:
        """Stores one batch's rows as they are, in place of those of an earlier try."""
        if self.dealt_by:
            write_dealt_version(rows, f"{self.root}/changes", batch_id, self.dealt_by)
        else:
            write_version(rows, f"{self.root}/changes", batch_id)

    def add(self, rows: DataFrame, batch_id: int) -> DataFrame:
        """Stores one batch's rows, merged, in place of those of an earlier try; returns them."""
        write_version(self.merge(rows), f"{self.root}/changes", batch_id)
        return read_version(self.spark, f"{self.root}/changes", batch_id)

    def compact(self, batch_id: int) -> None:
        """Merges everything up to the current batch into one base."""
        write_base(self.merge(self.read(before_base=batch_id)), self.root, batch_id)
