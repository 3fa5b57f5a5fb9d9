"""Packs token sequences into as few training sequences of fixed length as it can.

Only how many pieces there are of each length decides the packing, and there
are at most as many lengths as a sequence has tokens. So the plan is made from
that small histogram, whatever the number of documents, and Spark then deals
the pieces of each length out to the places planned for them.

The plan follows linear grouping. Large lengths are put in order and cut into
groups of about equal count, and each is rounded up to the largest of its
group. With so few sizes, the best ways to fill a sequence are found by linear
programming with generated patterns. The actual lengths then take the places
of the rounded ones, which leaves some room, and small pieces go where they
fit best.
"""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from settlekit.llm.arrow import BLOCK_BYTES, map_text
from settlekit.llm.bpe import load

GROUPS = 24
LARGE_SHARE = 8  # lengths over this part of a sequence are grouped; the smaller ones fill up


def _patterns(sizes: list[int], counts: list[int], capacity: int) -> list[tuple[list[int], int]]:
    """Fillings of a sequence (how often each size) and how many whole sequences to fill so.

    Solves the linear relaxation by column generation and rounds down, so some
    pieces are left over.
    """
    n = len(sizes)
    basis = np.diag([float(capacity // s) for s in sizes])
    demand = np.array(counts, float)
    use = np.linalg.solve(basis, demand)
    for _ in range(40 * n + 200):
        price = np.linalg.solve(basis.T, np.ones(n))
        # The most valuable filling at these prices, by room used.
        best, last = np.zeros(capacity + 1), np.full(capacity + 1, -1)
        for room in range(min(sizes), capacity + 1):
            options = [(best[room - s] + price[i], i) for i, s in enumerate(sizes) if s <= room]
            value, i = max(options)
            best[room], last[room] = (value, i) if value > best[room - 1] else (best[room - 1], -1)
        if best[capacity] <= 1 + 1e-7:
            break
        column, room = np.zeros(n), capacity
        while room > 0:
            if last[room] < 0:
                room -= 1
            else:
                column[last[room]] += 1
                room -= sizes[last[room]]
        step = np.linalg.solve(basis, column)
        shares = np.where(step > 1e-9, use / np.where(step > 1e-9, step, 1), np.inf)
        out = int(shares.argmin())
        use -= shares[out] * step
        use[out] = shares[out]
        basis[:, out] = column
    return [(basis[:, i].round().astype(int).tolist(), int(use[i] + 1e-9)) for i in range(n) if use[i] >= 1]


def plan(histogram: dict[int, int], capacity: int, groups: int = GROUPS) -> np.ndarray:
    """Places for all pieces, as rows (length, first, count, sequence, offset).

    The pieces of a length are numbered from 0; those from ``first`` on go, one
    each, to the sequences from ``sequence`` on, all at the same offset.
    """
    places: list[tuple[int, int, int, int, int]] = []
    used: dict[int, int] = defaultdict(int)
    room: dict[int, list[tuple[int, int]]] = defaultdict(list)  # by tokens left: runs of sequences
    free = 0  # bit r is set while sequences with r tokens left exist
    sequences = 0

    def put(length: int, count: int, sequence: int, offset: int) -> None:
        places.append((length, used[length], count, sequence, offset))
        used[length] += count

    def leave(sequence: int, count: int, tokens: int) -> None:
        nonlocal free
        if tokens:
            room[tokens].append((sequence, count))
            free |= 1 << tokens

    left = {length: n for length, n in histogram.items() if n > 0}
    large = sorted((x for x in left if x * LARGE_SHARE > capacity and x < capacity), reverse=True)
    total = sum(left[x] for x in large)
    # Groups hold whole lengths, so a very common length is a group of its own.
    members: list[list[int]] = []
    filled = 0
    for length in large:
        if not members or filled * groups >= len(members) * total:
            members.append([])
        members[-1].append(length)
        filled += left[length]
    if members:
        sizes = [m[0] for m in members]
        for pattern, count in _patterns(sizes, [sum(left[x] for x in m) for m in members], capacity):
            runs = [(sequences, count, 0)]
            sequences += count
            for group in (g for g, k in enumerate(pattern) for _ in range(k)):
                new = []
                for sequence, n, offset in runs:
                    while n:
                        length = next((x for x in members[group] if left[x]), None)
                        if length is None:
                            new.append((sequence, n, offset))
                            break
                        k = min(n, left[length])
                        put(length, k, sequence, offset)
                        left[length] -= k
                        new.append((sequence, k, offset + length))
                        sequence, n = sequence + k, n - k
                runs = new
            for sequence, n, offset in runs:
                leave(sequence, n, capacity - offset)
    # Pieces left over from rounding, then the small ones: each where the least room remains.
    for length in sorted(left, reverse=True):
        while left[length]:
            fits = free >> length
            if not fits:
                each = capacity // length
                whole = max(1, left[length] // each)
                for i in range(min(each, left[length])):
                    put(length, whole, sequences, i * length)
                    left[length] -= whole
                leave(sequences, whole, capacity - min(each, i + 1) * length)
                sequences += whole
                continue
            tokens = length + (fits & -fits).bit_length() - 1
            sequence, n = room[tokens].pop()
            if not room[tokens]:
                free &= ~(1 << tokens)
            k = min(n, left[length])
            put(length, k, sequence, capacity - tokens)
            left[length] -= k
            leave(sequence, k, tokens - length)
            leave(sequence + k, n - k, tokens) if n > k else None
    return np.array(sorted(places), np.int64).reshape(-1, 5)


def token_pieces(docs: DataFrame, vocabulary: str, capacity: int, end_id: int, key: str = "doc_id",
                 text: str = "text") -> DataFrame:
    """Each document's ids and ``end_id``, cut into pieces of at most ``capacity`` tokens.

    Returns ``key``, ``piece`` (from 0), ``start``, ``length`` and ``ids``, as
    packed unsigned 32-bit little-endian integers. A null text has the end only.
    """
    piece = "array<struct<start:bigint,length:bigint,ids:binary>>"

    def make():
        bpe, end = load(vocabulary), np.array([end_id], "<u4").tobytes()
        kind = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("ids", pa.binary())]))

        def block(texts):
            ids, starts = bpe.encode(["" if t is None else t.decode() for t in texts])
            packed = [ids[a:b].astype("<u4").tobytes() + end for a, b in zip(starts, starts[1:])]
            return {"pieces": pa.array([[
                {"start": i // 4, "length": min(4 * capacity, len(p) - i) // 4, "ids": p[i:i + 4 * capacity]}
                for i in range(0, len(p), 4 * capacity)] for p in packed], kind)}

        return block

    return (map_text(docs, text, f"pieces {piece}", make, keep=[key], block_bytes=BLOCK_BYTES // 2)
            .select(key, F.posexplode("pieces").alias("piece", "_p")).select(key, "piece", "_p.*"))


def pack(pieces: DataFrame, capacity: int, order: list[str]) -> DataFrame:
    """Adds ``sequence_id`` and ``offset`` to pieces that have a ``length`` of 1 to ``capacity``.

    ``order`` names columns that tell the pieces apart. The pieces are written
    once to the checkpoint folder. Numbering those of one length needs no task
    that holds them all: each file partition numbers its own, and the counts of
    the partitions are summed.
    """
    stored = pieces.withColumn("_task", F.spark_partition_id()).checkpoint()
    counts = stored.groupBy("length", "_task").agg(F.count("*").alias("_n")).checkpoint()
    histogram = {r["length"]: r["n"] for r in counts.groupBy("length").agg(F.sum("_n").alias("n")).collect()}
    shared = pieces.sparkSession.sparkContext.broadcast(plan(histogram, capacity))
    before = Window.partitionBy("length").orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    first = counts.select("length", "_task", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_first"))
    own = Window.partitionBy("length", "_task").orderBy(*order)
    numbered = (stored.withColumn("_rank", F.row_number().over(own) - 1).join(first, ["length", "_task"])
                .withColumn("_rank", F.col("_rank") + F.col("_first")).select(*pieces.columns, "_rank"))
    names, at = pieces.columns, pieces.columns.index("length")

    def place(batches):
        table = shared.value
        # Ranks stay below 2^48, so length and rank make one ordered key.
        keys = table[:, 0] << 48 | table[:, 1]
        for batch in batches:
            length, rank = batch.column(at).to_numpy().astype(np.int64), batch.column(len(names)).to_numpy()
            row = np.searchsorted(keys, length << 48 | rank, side="right") - 1
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], pa.array(table[row, 3] + rank - table[row, 1]), pa.array(table[row, 4])],
                names=[*names, "sequence_id", "offset"])

    schema = pieces.schema.add("sequence_id", "long").add("offset", "long")
    return numbered.mapInArrow(place, schema)
