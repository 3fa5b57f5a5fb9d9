"""Change capture: latest state (type 1) and version history (type 2).

A change is a whole row: NULLs overwrite and nothing is merged field by
field. Rows of a key are ordered by the ``sequence_by`` columns, then by the
remaining columns in table order, NULL lowest in every position, so every
tie is broken deterministically and any split of the input into batches, or
a replayed batch, gives the same result.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, functions as F

_PACK = "_latest"


def change_order(df: DataFrame, keys: Sequence[str], sequence_by: Sequence[str]) -> list[str]:
    """Ordering columns: the sequence, then every other non-key column in table order."""
    rest = [c for c in df.columns if c not in keys and c not in sequence_by]
    return [*sequence_by, *rest]


def latest_state(changes: DataFrame, keys: Sequence[str], sequence_by: Sequence[str],
                 exclude: Sequence[str] = ()) -> DataFrame:
    """Type 1: one row per key, its greatest row by the change order.

    Expressed as ``max(struct(order...))`` per key rather than a window: the
    maximum is combined map-side before the shuffle, so repeated copies and
    hot keys are reduced where they are read and only one row per key and
    partition crosses the network. Struct comparison is field by field with
    NULL lowest, which is exactly the change order.
    """
    order = change_order(changes, keys, sequence_by)
    packed = F.struct(*[F.col(c) for c in order])
    folded = changes.groupBy(*keys).agg(F.max(packed).alias(_PACK))
    out = folded.select(*keys, *[F.col(f"{_PACK}.{c}").alias(c) for c in order])
    return out.select(*[c for c in changes.columns if c not in exclude])


def _ordered_window(keys: Sequence[str], order: Sequence[str]) -> Window:
    return Window.partitionBy(*keys).orderBy(*[F.col(c).asc_nulls_first() for c in order])


def _changed(rows: DataFrame, w: Window, tracked: Sequence[str]) -> DataFrame:
    """Rows that differ from their predecessor in the window on a tracked column, and first rows."""
    same = F.lit(True)
    for c in tracked:
        same = same & F.col(c).eqNullSafe(F.lag(F.col(c)).over(w))
    first = F.lag(F.lit(1)).over(w).isNull()
    return rows.withColumn("_new_version", first | ~same).where("_new_version").drop("_new_version")


def history(changes: DataFrame, keys: Sequence[str], sequence_by: Sequence[str],
            tracked: Sequence[str], extra: Sequence[str] = (),
            valid_from: str | None = None, chunk: Column | None = None) -> DataFrame:
    """Type 2: one row per version of each key, with ``valid_from``/``valid_to``.

    A row equal to its predecessor on every ``tracked`` column (NULL equal to
    NULL) is no new version. ``valid_from`` is the row's first sequence
    column, ``valid_to`` the next version's, NULL for the open version.
    Intervals are half-open; two versions sharing a ``valid_from`` give an
    empty interval. Output: keys, tracked columns, ``extra`` columns,
    ``valid_from``, ``valid_to``.

    Both windows share one partitioning and ordering, so the plan has a
    single shuffle by key and a single sort.

    With ``chunk`` (a column that never decreases along the change order, such
    as the landing day), rows that repeat their predecessor are first dropped
    within each key and chunk, which spreads a key with very many rows over many
    tasks. The final window then holds a key's changes and one row per chunk.
    """
    seq = valid_from or sequence_by[0]
    order = change_order(changes, keys, sequence_by)
    w = _ordered_window(keys, order)
    if chunk is not None:
        changes = _changed(changes.withColumn("_chunk", chunk), _ordered_window([*keys, "_chunk"], order), tracked)
    versions = _changed(changes, w, tracked)
    out = versions.withColumn("valid_to", F.lead(F.col(seq)).over(w))
    return out.select(*keys, *tracked, *extra, F.col(seq).alias("valid_from"), "valid_to")


def open_versions(hist: DataFrame) -> DataFrame:
    """The current version of each key of a type 2 history."""
    return hist.where(F.col("valid_to").isNull())


def snapshot_as_of(hist: DataFrame, instant: Column) -> DataFrame:
    """Versions valid at ``instant``: ``valid_from <= instant < valid_to`` (open end)."""
    return hist.where((F.col("valid_from") <= instant)
                      & (F.col("valid_to").isNull() | (F.col("valid_to") > instant)))
