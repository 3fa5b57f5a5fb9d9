"""What columns landed files had, and when: a register kept between runs.

Files of one landing run share a schema, so a run costs one look at a file and
one scan of its landing stamps, however many files it has. Runs stay in the
register when their files are archived. A stream that takes its schema from
here therefore keeps columns that no file in reach has any more, and never
looks at old files again.
"""

from __future__ import annotations

import json
import re
from concurrent.futures import ThreadPoolExecutor
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.types import StructField, StructType

from settlekit.sources.tables import read_if_stored

# Files of one Spark write differ in their numbers only.
_WRITE = re.compile(r"/part-\d+-([0-9a-f-]{36})[^/]*$")
_ROW = ("written_by string, position int, column_name string, column_type string, first_landed_at timestamp_ntz, "
        "last_landed_at timestamp_ntz")
READERS = 8


def _written_by(path: str) -> str:
    """Names the write that a file belongs to; a file of unknown origin stands for itself."""
    found = _WRITE.search(path)
    return found[1] if found else path


class ColumnRegister:
    """The columns of everything that ever landed for one table, stored under ``path``."""

    def __init__(self, spark: SparkSession, path: str, stamp: str = "landed_at"):
        self.spark, self.path, self.stamp = spark, path, stamp

    def rows(self) -> DataFrame:
        """One row per landing run and column."""
        stored = read_if_stored(self.spark, self.path)
        return self.spark.createDataFrame([], _ROW) if stored is None else stored

    def schema(self) -> StructType:
        """All columns that ever landed, in the order in which they first did."""
        order = self.rows().groupBy("column_name", "column_type").agg(
            F.min(F.struct("first_landed_at", "position")).alias("first")).orderBy("first", "column_name").collect()
        return StructType([StructField.fromJson({"name": r.column_name, "type": json.loads(r.column_type),
                                                 "nullable": True, "metadata": {}}) for r in order])

    def _columns_of(self, written_by: str, files: list[str]) -> list[tuple]:
        rows = self.spark.read.parquet(*files)
        first, last = rows.agg(F.min(self.stamp), F.max(self.stamp)).first()
        return [(written_by, i, f.name, f.dataType.json(), first, last) for i, f in enumerate(rows.schema)]

    def update(self, landing_path: str) -> StructType:
        """Registers the runs landed since the last call; returns the columns known then.

        Raises ValueError, and registers nothing, if a column landed with another
        type than before.
        """
        known = self.rows()
        seen = {r.written_by for r in known.select("written_by").distinct().collect()}
        files = (self.spark.read.schema(f"{self.stamp} timestamp_ntz").option("recursiveFileLookup", "true")
                 .parquet(landing_path).inputFiles())
        writes: dict[str, list[str]] = {}
        for path in map(unquote, files):
            if _written_by(path) not in seen:
                writes.setdefault(_written_by(path), []).append(path)
        with ThreadPoolExecutor(READERS) as pool:
            new = [row for rows in pool.map(self._columns_of, writes, writes.values()) for row in rows]
        types = {f.name: f.dataType.json() for f in self.schema()}
        for _, _, name, landed, *_ in new:
            if types.setdefault(name, landed) != landed:
                raise ValueError(f"column {name} landed as {landed}, but was {types[name]} before")
        if new:
            self.spark.createDataFrame(new, _ROW).coalesce(1).write.mode("append").parquet(self.path)
        return self.schema()

    def lives(self, table: DataFrame, columns: list[str]) -> DataFrame:
        """When each of the columns first and last landed, and how many rows of the table have a value there.

        A column that never landed has no times; one that the table lacks has no values.
        """
        filled = table.agg(*[(F.count(f"`{c}`") if c in table.columns else F.lit(0).cast("long")).alias(c)
                             for c in columns]).unpivot([], columns, "column_name", "filled_rows")
        landed = self.rows().groupBy("column_name").agg(F.min("first_landed_at").alias("first_landed_at"),
                                                        F.max("last_landed_at").alias("last_landed_at"))
        return filled.join(landed, "column_name", "left").select(
            "column_name", "first_landed_at", "last_landed_at", "filled_rows")
