"""Generic data-quality operators: duplicates, orphans, column dropping."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, functions as F


def drop_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Drops the named columns that exist, matching names without regard to case.

    Unknown names and an empty list change nothing; the other columns keep
    their order.
    """
    gone = {c.lower() for c in columns}
    return df.select(*[F.col(f"`{c}`") for c in df.columns if c.lower() not in gone])


def duplicates(df: DataFrame, keys: Sequence[str], count_col: str = "count") -> DataFrame:
    """Key values occurring more than once, with their row counts (NULL is a value)."""
    return (df.groupBy(*keys).agg(F.count(F.lit(1)).alias(count_col))
            .where(F.col(count_col) > 1))


def orphans(children: DataFrame, parents: DataFrame, key: str,
            parent_key: str | None = None) -> DataFrame:
    """Child rows whose ``key`` equals no parent key, byte for byte (a left anti join)."""
    pk = parent_key or key
    p = parents.select(F.col(pk).alias("_parent_key"))
    return children.join(p, children[key] == p["_parent_key"], "left_anti")


def normalised_text(c: Column) -> Column:
    """Text with spaces, tabs, carriage returns and line feeds removed at both
    ends, lower-cased."""
    return F.lower(F.trim(c, F.lit(" \t\r\n")))


def count_if(cond: Column) -> Column:
    """Rows meeting ``cond``: a long, 0 when none (NULL conditions count as false)."""
    return F.count(F.when(cond, F.lit(1)))


def _truncated(c: Column, kind: str) -> Column:
    text, number = re.fullmatch(r"(?:var)?char\((\d+)\)", kind), re.fullmatch(r"decimal\(\d+, ?(\d+)\)", kind)
    if text:
        return F.substring(c.cast("string"), 1, int(text[1]))
    if number:
        places = F.lit(int(number[1]))
        c = F.when(c < 0, F.ceil(c, places)).otherwise(F.floor(c, places))
    return c.try_cast(kind)


def convert_types(df: DataFrame, types: dict[str, str]) -> DataFrame:
    """Converts the named columns to the types of a sink; other columns pass through.

    What the type has no room for is cut off: letters past its length,
    decimal places past its scale, the time of day of a date. A value that
    cannot be converted even so, such as a number too large, becomes NULL.
    """
    return df.withColumns({c: _truncated(F.col(c), t) for c, t in types.items() if c in df.columns})
