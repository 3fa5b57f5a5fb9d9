"""Incremental extraction by high-water mark, landing and mark storage.

A table's load: read the stored mark; take the upper bound (the source's
greatest cursor above the mark) first; land the rows with
``mark < cursor <= upper`` as one Snappy Parquet folder
``<landing>/<table>/<table>_<yyyyMMddHHmmss>``; only then store ``upper`` as
the new mark. Reading the bound before copying means rows written during the
copy are left for the next run instead of being skipped, and storing the
mark last means a crash re-lands rows (absorbed by change capture) rather
than losing them. An empty increment lands nothing and keeps the mark. NULL
cursors never load.

Marks are kept append-only: each stored mark is its own small JSON folder
named by its run, and the current mark is the one of the latest run, so a
crash while writing never leaves a table without a mark.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.types import StringType, StructField, StructType

from settlekit.functions.temporal import run_label as make_run_label
from settlekit.sources.tables import nothing_stored

MARK_SCHEMA = StructType([StructField("run_label", StringType()),
                          StructField("cdc_timestamp", StringType())])


@dataclass(frozen=True)
class LoadSpec:
    """One row of the load control list."""

    table_name: str
    cursor_column: str
    schema_name: str = "dbo"


@dataclass(frozen=True)
class LoadResult:
    table_name: str
    rows_loaded: int
    old_mark: str | None
    new_mark: str | None
    landed_path: str | None


def cursor_type(df: DataFrame, cursor: str) -> str:
    return df.schema[cursor].dataType.simpleString()


def typed_mark(mark: str | None, type_name: str):
    """The stored text mark as a literal of the cursor's type (NULL: no mark)."""
    return None if mark is None else F.lit(mark).cast(type_name)


def extract_since(df: DataFrame, cursor: str, mark: str | None,
                  upper=None) -> DataFrame:
    """Rows whose cursor is strictly above ``mark`` (and at most ``upper``).

    The comparison is with a typed literal, so it is pushed into a Parquet or
    JDBC scan. With no mark, every row with a non-NULL cursor qualifies.
    """
    c = F.col(cursor)
    lo = typed_mark(mark, cursor_type(df, cursor))
    cond = c.isNotNull() if lo is None else (c > lo)
    if upper is not None:
        cond = cond & (c <= upper)
    return df.where(cond)


def mark_text(value) -> str | None:
    """Text for a cursor value that casts back to the same value."""
    if value is None:
        return None
    if isinstance(value, dt.datetime):
        return value.isoformat(sep=" ")
    return value.isoformat() if isinstance(value, dt.date) else str(value)


def read_mark(spark: SparkSession, marks_root: str, table: str) -> str | None:
    """The current stored mark of ``table``, or None when none is stored."""
    try:
        marks = (spark.read.schema(MARK_SCHEMA).option("recursiveFileLookup", "true")
                 .json(f"{marks_root}/{table}_cdc"))
    except AnalysisException as error:
        if not nothing_stored(error):
            raise
        return None
    row = marks.agg(F.max_by("cdc_timestamp", "run_label").alias("m")).first()
    return None if row is None else row["m"]


def write_mark(spark: SparkSession, marks_root: str, table: str, run: str,
               mark: str | None) -> None:
    """Stores ``mark`` as the mark of run ``run``; earlier marks are kept."""
    df = spark.createDataFrame([(run, mark)], MARK_SCHEMA)
    df.coalesce(1).write.mode("errorifexists").json(f"{marks_root}/{table}_cdc/{run}")


def land(df: DataFrame, landing_root: str, table: str, run: str) -> str:
    """Writes an increment as Snappy Parquet into a new run folder; returns its path."""
    path = f"{landing_root}/{table}/{run}"
    df.write.mode("errorifexists").option("compression", "snappy").parquet(path)
    return path


def load_increment(spark: SparkSession, source: DataFrame, spec: LoadSpec,
                   landing_root: str, marks_root: str,
                   at: dt.datetime | None = None) -> LoadResult:
    """Extracts, lands and advances the mark of one table (see module notes)."""
    at = at or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    old = read_mark(spark, marks_root, spec.table_name)
    pending = extract_since(source, spec.cursor_column, old)
    bound = pending.agg(F.max(spec.cursor_column).alias("u"), F.count(F.lit(1)).alias("n")).first()
    upper = bound["u"]
    if upper is None:
        return LoadResult(spec.table_name, 0, old, old, None)
    new = mark_text(upper)
    upper_lit = typed_mark(new, cursor_type(source, spec.cursor_column))
    increment = extract_since(source, spec.cursor_column, old, upper_lit)
    run = make_run_label(spec.table_name, at)
    path = land(increment, landing_root, spec.table_name, run)
    # Every pending row is at or below the bound read with it, so all of them landed.
    rows = bound["n"]
    write_mark(spark, marks_root, spec.table_name, run, new)
    return LoadResult(spec.table_name, rows, old, new, path)


def load_tables(spark: SparkSession, sources: dict[str, DataFrame], specs: list[LoadSpec],
                landing_root: str, marks_root: str,
                at: dt.datetime | None = None) -> list[LoadResult]:
    """Runs :func:`load_increment` for every spec, each table on its own.

    A failing table does not stop the others or touch their files and marks;
    the first failure is raised after every table has been attempted.
    """
    results, errors = [], []
    for spec in specs:
        try:
            results.append(load_increment(spark, sources[spec.table_name], spec,
                                          landing_root, marks_root, at))
        except Exception as exc:
            errors.append((spec.table_name, exc))
    if errors:
        name, exc = errors[0]
        raise RuntimeError(f"incremental load failed for {[n for n, _ in errors]}") from exc
    return results


def run_label_for_seed(table: str, at: dt.datetime) -> str:
    """Run name under which an externally supplied mark is stored: it comes before the run at ``at``."""
    return make_run_label(table, at - dt.timedelta(seconds=1)) + "_seed"
