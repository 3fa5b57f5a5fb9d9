"""Streams text columns through Python in blocks of bounded size.

Spark hands tasks Arrow batches that are bounded by row count; single texts
can be very long, so the helpers here cut a batch further into blocks of a
few megabytes of text before any per-character array is built from them.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, functions as F
from pyspark.sql.types import StructType

BLOCK_BYTES = 8 << 20


def blocks(sizes: list[int], limit: int = BLOCK_BYTES) -> Iterator[slice]:
    """Consecutive slices whose sizes sum to about ``limit``; a larger item stands alone."""
    start = total = 0
    for i, size in enumerate(sizes):
        if total and total + size > limit:
            yield slice(start, i)
            start, total = i, 0
        total += size
    if start < len(sizes):
        yield slice(start, len(sizes))


def word_codes(texts: list[bytes | None]) -> tuple[np.ndarray, np.ndarray, list[str]]:
    """Numbers the words between ASCII white space (space and bytes 9 to 13).

    Returns the number of every word in a row, where each text's words begin
    (one more entry for the end), and the distinct words by number. A null
    text has no words.
    """
    split = pc.ascii_split_whitespace(pa.array([t or b"" for t in texts], pa.large_string()))
    words = split.flatten().dictionary_encode()
    distinct = words.dictionary.to_pylist()
    codes = words.indices.to_numpy(zero_copy_only=False)
    starts = split.offsets.to_numpy()
    if "" in distinct:  # left where a text begins or ends with white space
        real = codes != distinct.index("")
        starts = np.concatenate([[0], np.cumsum(real)])[starts]
        codes = codes[real]
    return codes, starts, distinct


def per_text(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Sums of each text's stretch of values."""
    return np.diff(np.concatenate([[0], np.cumsum(values)])[starts])


def free_name(columns: list[str], name: str) -> str:
    """The name, with underscores in front until no column bears it."""
    while name.lower() in {c.lower() for c in columns}:
        name = f"_{name}"
    return name


def map_text(df: DataFrame, text_col: str, added: str,
             make: Callable[[], Callable[[list[bytes | None]], dict[str, pa.Array]]],
             keep: list[str] | None = None, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Adds columns computed from whole texts, given as UTF-8 bytes (or None).

    ``make`` runs once per task and returns the function of one block of
    texts; ``added`` is the DDL of the new columns, in the order they are
    returned. ``keep`` names the input columns to carry (default: all but the
    new names). A column of the input that bears a new name, in whatever case, is
    replaced.
    """
    names = StructType.fromDDL(added).fieldNames()
    taken = {n.lower() for n in names}
    keep = [c for c in (df.columns if keep is None else keep) if c.lower() not in taken]
    source = df.select(*[F.col(f"`{c}`") for c in keep],
                       F.col(f"`{text_col}`").cast("binary").alias(free_name(keep, "_bytes")))
    schema = StructType([*source.schema[:-1], *StructType.fromDDL(added)])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        work = make()
        for batch in batches:
            texts = batch.column(len(keep))
            sizes = [0 if x is None else x for x in pc.binary_length(texts).to_pylist()]
            for part in blocks(sizes, block_bytes):
                n = part.stop - part.start
                new = work(texts.slice(part.start, n).to_pylist())
                yield pa.RecordBatch.from_arrays(
                    [batch.column(i).slice(part.start, n) for i in range(len(keep))]
                    + [new[c] for c in names], names=[*keep, *names])

    return source.mapInArrow(run, schema)
