"""Merges the small files of many landing runs into few large ones, month by month.

Landed files are never changed or removed. Merged files go to a folder of their
own, so that a file stream over the landing folder never takes them for new
ones. Which files were replaced, and by which, is kept in a record that grows by
one file per merge. That file appears whole or not at all, so readers pass from
the old files to the merged ones in one step, and a merge that broke off is never
read. Replaced files may be deleted (see :meth:`LandedFiles.replaced`) once every
stream over the landing folder has taken them.

Merge one table's files in one process at a time.
"""

from __future__ import annotations

import uuid
from collections import defaultdict
from urllib.parse import unquote

from pyspark.sql import DataFrame, Row, SparkSession, functions as F

from settlekit.operators.checksums import row_hash
from settlekit.sources.tables import read_if_stored

FILE_BYTES = 128 << 20
_FILE = "file string, month date, n_bytes long, n_rows long"
_ENTRY = f"{_FILE}, replaced boolean"
_REPORT = "landed_month date, files_before long, files_after long, row_count long"


class LandedFiles:
    """The files of one table: those that landed under ``landing``, and those merged under ``merged``.

    A file belongs to the month of its earliest ``stamp``; files whose rows have
    none are merged with each other. Files without rows are left as they are.
    """

    def __init__(self, spark: SparkSession, landing: str, merged: str, stamp: str = "landed_at",
                 file_bytes: int = FILE_BYTES):
        self.spark, self.landing, self.merged = spark, landing, merged
        self.stamp, self.file_bytes = stamp, file_bytes

    def _record(self) -> list[Row]:
        """Every file that a merge read or wrote, with whether its rows are elsewhere by now."""
        stored = read_if_stored(self.spark, f"{self.merged}/record")
        return [] if stored is None else stored.groupBy("file").agg(
            *[F.first(c).alias(c) for c in ("month", "n_bytes", "n_rows")], F.bool_or("replaced").alias("replaced")).collect()

    def _unmerged(self, record: list[Row]) -> list[str]:
        known = {r.file for r in record}
        landed = (self.spark.read.schema(f"{self.stamp} timestamp_ntz").option("recursiveFileLookup", "true")
                  .parquet(self.landing).inputFiles())
        return [f for f in landed if f not in known]

    def _rows(self, files: list[str]) -> DataFrame:
        return (self.spark.read.option("mergeSchema", "true").option("recursiveFileLookup", "true")
                .parquet(*map(unquote, files)))

    def _measured(self, files: list[str]) -> list[Row]:
        """Month, size and rows of each file that has rows."""
        if not files:
            return []
        month = F.trunc(F.min(self.stamp), "month").alias("month")
        rows = self._rows(files)
        return (rows.select(self.stamp, F.input_file_name().alias("file"), F.col("_metadata.file_size").alias("n_bytes"))
                .groupBy("file", "n_bytes").agg(month, F.count("*").alias("n_rows"))
                .select("file", "month", "n_bytes", "n_rows").collect())

    def read(self) -> DataFrame:
        """Every landed row once, from the fewest files that hold it."""
        record = self._record()
        return self._rows([r.file for r in record if not r.replaced] + self._unmerged(record))

    def replaced(self) -> list[str]:
        """Files that no reader needs any more."""
        return sorted(r.file for r in self._record() if r.replaced)

    def _most_files(self, files: list[Row]) -> int:
        """One file per started ``file_bytes``."""
        return -(-sum(f.n_bytes for f in files) // self.file_bytes)

    def _merge(self, months: dict) -> list[Row]:
        """Writes the rows of each month's files to few new ones, compares the two, and records the change."""
        old = [f for files in months.values() for f in files]
        parts = {m: max(1, sum(f.n_bytes for f in files) // self.file_bytes) for m, files in months.items()}
        places = self.spark.createDataFrame([(f.file, f.month, parts[f.month]) for f in old],
                                            "_file string, _month date, _parts long")
        rows = self._rows([f.file for f in old])
        placed = rows.select("*", F.input_file_name().alias("_file"),
                             F.col("_metadata.row_index").alias("_row")).join(places, "_file")
        target = f"{self.merged}/rows/{uuid.uuid4().hex}"
        # A row's place follows from its file and position, so a task that runs again puts it there again.
        (placed.withColumn("_part", F.pmod(F.xxhash64("_file", "_row"), "_parts"))
         .repartition(sum(parts.values()), "_month", "_part").sortWithinPartitions("_month", self.stamp)
         .select(*rows.columns, "_month").write.partitionBy("_month").parquet(target))
        written = self.spark.read.schema(rows.schema).option("recursiveFileLookup", "true").parquet(target)
        sums = [F.count("*"), F.sum(row_hash(rows.columns))]
        if rows.agg(*sums).first() != written.agg(*sums).first():
            raise RuntimeError(f"merged rows under {target} differ from the landed ones; nothing was replaced")
        new = self._measured(written.inputFiles())
        entries = [(*f, True) for f in old] + [(*f, False) for f in new]
        self.spark.createDataFrame(entries, _ENTRY).coalesce(1).write.mode("append").parquet(f"{self.merged}/record")
        return new

    def compact(self) -> DataFrame:
        """Merges the files of each month that has more than one per started ``file_bytes``.

        Returns per month the files that held its rows before and hold them now,
        and its rows. Where nothing landed since the last call, no file changes.
        """
        record = self._record()
        live = [Row(file=r.file, month=r.month, n_bytes=r.n_bytes, n_rows=r.n_rows) for r in record if not r.replaced]
        months = defaultdict(list)
        for f in live + self._measured(self._unmerged(record)):
            months[f.month].append(f)
        before = {m: len(files) for m, files in months.items()}
        # Merged rows can take so much less room that their files must be merged once more.
        while due := {m: files for m, files in months.items() if len(files) > self._most_files(files)}:
            for m in due:
                months[m] = []
            for f in self._merge(due):
                months[f.month].append(f)
        return self.spark.createDataFrame([(m, before[m], len(files), sum(f.n_rows for f in files))
                                           for m, files in months.items()], _REPORT)
