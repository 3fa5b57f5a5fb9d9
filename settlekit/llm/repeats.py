"""Removes passages that documents repeat, by suffix arrays over shared content.

A passage is repeated where a string of ``length`` bytes starts that also
starts earlier: in a document with a smaller key, or further up in the same
one. All bytes of such strings go, and the first occurrence stays.

Documents are not compared with each other. Every window of ``length`` bytes
names one of the shorter strings in it as its anchor, by a rule that looks at
the window only, so equal windows have equal anchors and meet in one task.
Neighbouring windows with the same anchor travel as one stretch. Equal
stretches are settled by their order alone; of each different one, only the
first occurrence is read again, and a suffix array over these finds the
windows that they share.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, functions as F

from settlekit.llm.arrow import free_name

LENGTH = 100
ANCHOR_BYTES = 32
SEGMENT = 1 << 20  # bytes of text looked at in one go
COMBINE_ROWS = 1 << 20  # stretches in which a task looks for equal ones before it sends them
SORT_BYTES = 1 << 20  # about so much text goes into one suffix array
_BASE = 0x9E3779B97F4A7C15 | 1


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)


class Stretches:
    """Cuts texts into stretches: runs of windows with the same anchor."""

    def __init__(self, length: int = LENGTH, anchor: int = ANCHOR_BYTES):
        self.length, self.anchor = length, min(anchor, length)
        n = SEGMENT + length + 1
        self._up, self._down = _powers(_BASE, n), _powers(pow(_BASE, -1, 1 << 64), n)

    def __call__(self, text: np.ndarray, owner: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
        """Stretches of joined texts; ``owner`` tells the text of each byte.

        Yields arrays: first window, number of windows, hash of the anchor and
        hash of all bytes of the stretch.
        """
        for at in range(0, len(text) - self.length + 1, SEGMENT):
            part = text[at:at + SEGMENT + self.length - 1]
            yield self._segment(part, owner[at:at + len(part)], at)

    def _segment(self, text: np.ndarray, owner: np.ndarray, at: int) -> tuple[np.ndarray, ...]:
        n, gap = len(text), self.length - self.anchor
        sums = np.zeros(n + 1, np.uint64)
        np.cumsum((text.astype(np.uint64) + np.uint64(1)) * self._up[:n], out=sums[1:])
        grams = _mix((sums[self.anchor:] - sums[:n + 1 - self.anchor]) * self._down[:n + 1 - self.anchor])
        # The least hash in reach of each window, with its place in the lower half.
        least = (grams & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(grams), dtype=np.uint64)
        width = 1
        while width < gap + 1:
            step = min(width, gap + 1 - width)
            least = np.minimum(least[:-step], least[step:])
            width += step
        place = (least & np.uint64(0xFFFFFFFF)).astype(np.int64)
        inside = owner[:len(place)] == owner[self.length - 1:]
        new = np.ones(len(place) + 1, bool)
        new[1:-1] = (place[1:] != place[:-1]) | (inside[1:] != inside[:-1]) | (owner[1:len(place)] != owner[:len(place) - 1])
        edge = np.flatnonzero(new)
        first, count = edge[:-1], np.diff(edge)
        real = inside[first]
        first, count = first[real], count[real]
        whole = (sums[first + count - 1 + self.length] - sums[first]) * self._down[first]
        where = (place[first] - first).astype(np.uint64)
        return first + at, count, grams[place[first]], _mix(whole ^ (where << np.uint64(32)) ^ count.astype(np.uint64))


def merge(owner: np.ndarray, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Joins overlapping and touching intervals of the same owner; sorted by owner and start."""
    if not len(owner):
        return owner, start, end
    order = np.lexsort((start, owner))
    owner, start, end = owner[order], start[order], end[order]
    group = np.concatenate([[0], np.cumsum(owner[1:] != owner[:-1])]).astype(np.int64) << 33
    reach = np.maximum.accumulate(group + end)
    new = np.ones(len(owner), bool)
    new[1:] = group[1:] + start[1:] > reach[:-1]
    first = np.flatnonzero(new)
    last = np.append(first[1:], len(owner)) - 1
    return owner[first], start[first], reach[last] - group[last]


def suffix_array(text: np.ndarray, depth: int) -> np.ndarray:
    """Start positions of all suffixes, in the order of their first ``depth`` bytes.

    Only suffixes that are smaller than their successor are sorted directly.
    The others follow from a scan of the buckets of equal first bytes, in
    order: what precedes a placed suffix comes next in its own bucket.
    """
    n = len(text)
    if not n:
        return np.zeros(0, np.int64)
    # The end of each run of equal bytes decides for the whole run; the text's end counts as smallest.
    run_end = np.append(np.flatnonzero(text[1:] != text[:-1]), n - 1)
    rises = np.append(text[run_end[:-1] + 1] > text[run_end[:-1]], False)
    smaller = np.repeat(rises, np.diff(np.concatenate([[-1], run_end])))
    direct = np.flatnonzero(smaller)
    padded = np.concatenate([text, np.zeros(depth, np.uint8)])
    prefixes = np.lib.stride_tricks.sliding_window_view(padded, depth)[direct].view(f"S{depth}").ravel()
    direct = direct[np.argsort(prefixes, kind="stable")]
    bounds = np.searchsorted(text[direct], np.arange(257))
    waiting: list[list[np.ndarray]] = [[] for _ in range(256)]
    waiting[text[n - 1]].append(np.array([n - 1]))
    out = []
    for byte in range(256):
        bucket = []
        level = np.concatenate(waiting[byte]) if waiting[byte] else np.zeros(0, np.int64)
        while len(level):  # runs of this byte, shortest first
            bucket.append(level)
            level = level[level > 0] - 1
            level = level[text[level] == byte]
        bucket = np.concatenate([*bucket, direct[bounds[byte]:bounds[byte + 1]]])
        out.append(bucket)
        before = bucket[bucket > 0].astype(np.int64) - 1
        before = before[text[before] > byte]
        before = before[np.argsort(text[before], kind="stable")]
        edges = np.searchsorted(text[before], np.arange(257))
        for b in np.flatnonzero(np.diff(edges)):
            waiting[b].append(before[edges[b]:edges[b + 1]])
    return np.concatenate(out).astype(np.int64)


def common_prefixes(text: np.ndarray, order: np.ndarray, depth: int) -> np.ndarray:
    """How many bytes, up to ``depth``, each suffix in order shares with the one before it."""
    padded = np.concatenate([text, np.zeros(depth + 8, np.uint8)])
    words = np.ndarray((len(text) + depth,), "<u8", padded.data, strides=(1,))
    shared = np.zeros(len(order), np.int64)
    at = np.arange(1, len(order))
    for done in range(0, depth, 8):
        differs = words[order[at] + done] ^ words[order[at - 1] + done]
        stops = differs != 0
        low = differs[stops] & (~differs[stops] + np.uint64(1))
        shared[at[stops]] += np.bitwise_count(low - np.uint64(1)).astype(np.int64) // 8
        at = at[~stops]
        shared[at] += 8
    ends = len(text) - order
    return np.minimum(np.minimum(shared, depth), np.minimum(ends, np.append(ends[:1], ends[:-1])))


def repeated_windows(text: np.ndarray, first: np.ndarray, count: np.ndarray, place: np.ndarray,
                     length: int = LENGTH) -> np.ndarray:
    """Which windows of joined stretches also start at an earlier place.

    Stretch i begins at ``first[i]`` and has ``count[i]`` windows; ``place``
    orders the windows' places (by stretch, for its first window). Returns a
    mark for each byte of the text, true where such a window starts.
    """
    order = suffix_array(text, length)
    same = common_prefixes(text, order, length) >= length
    rank = np.full(len(text), np.iinfo(np.int64).max)
    which = np.repeat(np.arange(len(first)), count)
    step = np.arange(len(which)) - np.repeat(np.cumsum(count) - count, count)
    rank[first[which] + step] = place[which] + step
    groups = np.flatnonzero(~same)
    ranks = rank[order]
    least = np.repeat(np.minimum.reduceat(ranks, groups), np.diff(np.append(groups, len(order))))
    marks = np.zeros(len(text), bool)
    marks[order] = (ranks > least) & (ranks < np.iinfo(np.int64).max)
    return marks


_STRETCH = "doc long, start long, windows int, anchor long, content long"
_FOUND = "doc long, start long, end long, anchor long"


def _firsts(doc, start, windows, anchor, content, length):
    """Splits stretches into the first of each content and the merged rest."""
    order = np.lexsort((start, doc, content, anchor))
    again = np.zeros(len(order), bool)
    again[1:] = (anchor[order[1:]] == anchor[order[:-1]]) & (content[order[1:]] == content[order[:-1]])
    rest = order[again]
    return order[~again], merge(doc[rest], start[rest], start[rest] + windows[rest] - 1 + length)


def _send(length: int):
    """Stretches of a task's texts; those equal to an earlier one here are told as intervals."""
    def run(batches):
        cut, held, size = Stretches(length), [], 0

        def flush():
            columns = [np.concatenate(c) for c in zip(*held)]
            first, (doc, start, end) = _firsts(*columns, length)
            yield pa.RecordBatch.from_arrays([pa.array(c[first]) for c in columns],
                                             names=["doc", "start", "windows", "anchor", "content"])
            # An interval travels without an anchor: 0 windows, its end in the content column.
            yield pa.RecordBatch.from_arrays(
                [pa.array(doc), pa.array(start), pa.array(np.zeros(len(doc), np.int32)),
                 pa.array(_mix((doc ^ start).view(np.uint64)).view(np.int64)), pa.array(end)],
                names=["doc", "start", "windows", "anchor", "content"])

        for batch in batches:
            docs = batch.column(0).to_numpy()
            for i, texts in _joined(batch.column(1)):
                text, starts = texts
                owner = np.repeat(np.arange(i, i + len(starts) - 1), np.diff(starts))
                for first, count, anchor, content in cut(text, owner):
                    row = owner[first]
                    held.append((docs[row], first - starts[row - i], count.astype(np.int32),
                                 anchor.view(np.int64), content.view(np.int64)))
                    size += len(first)
                if size > COMBINE_ROWS:
                    yield from flush()
                    held, size = [], 0
        if held:
            yield from flush()

    return run


def _joined(column: pa.Array) -> Iterator[tuple[int, tuple[np.ndarray, np.ndarray]]]:
    """Runs of texts as one byte array, without a copy, and where each begins; nulls are empty."""
    offsets = np.frombuffer(column.buffers()[1], np.int32)[column.offset:column.offset + len(column) + 1].astype(np.int64)
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)
    i = 0
    while i < len(column):
        j = max(i + 1, int(np.searchsorted(offsets, offsets[i] + 4 * SEGMENT)) - 1)
        j = min(j, len(column))
        yield i, (data[offsets[i]:offsets[j]], offsets[i:j + 1] - offsets[i])
        i = j


def _settle(length: int):
    """Of the stretches with one anchor: intervals to remove, and first occurrences to compare.

    The latter keep their anchor; intervals have anchor 0.
    """
    def run(batches):
        batches = list(batches)
        if not batches:
            return
        table = pa.Table.from_batches(batches)
        columns = [table.column(c).to_numpy() for c in ("doc", "start", "windows", "anchor", "content")]
        doc, start, windows, anchor, content = columns
        known = windows == 0
        first, rest = _firsts(*[c[~known] for c in columns], length)
        removed = merge(*[np.concatenate(x) for x in zip(rest, (doc[known], start[known], content[known]))])
        yield pa.RecordBatch.from_arrays([*map(pa.array, removed), pa.array(np.zeros(len(removed[0]), np.int64))],
                                         names=["doc", "start", "end", "anchor"])
        doc, start, windows, anchor = (c[~known][first] for c in columns[:4])
        same = anchor[1:] == anchor[:-1]
        several = np.append(same, False) | np.append([False], same) if len(anchor) else np.zeros(0, bool)
        yield pa.RecordBatch.from_arrays(
            [pa.array(c[several]) for c in (doc, start, start + windows - 1 + length, np.where(anchor == 0, 1, anchor))],
            names=["doc", "start", "end", "anchor"])

    return run


def _shrink(batches):
    """Compresses texts before they are shuffled."""
    compress = zstandard.ZstdCompressor(level=3).compress
    for batch in batches:
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(map(compress, batch.column(1).to_pylist()), pa.binary())],
            names=["doc", "text"])


def _read(batches):
    """The bytes of the wanted stretches of each compressed text."""
    decompress = zstandard.ZstdDecompressor().decompress
    for batch in batches:
        for doc, text, wanted in zip(*[batch.column(i).to_pylist() for i in range(3)]):
            text = decompress(text)
            yield pa.RecordBatch.from_arrays(
                [pa.array([doc] * len(wanted), pa.int64()), pa.array([w["start"] for w in wanted], pa.int64()),
                 pa.array([w["anchor"] for w in wanted], pa.int64()),
                 pa.array([text[w["start"]:w["end"]] for w in wanted], pa.binary())],
                names=["doc", "start", "anchor", "bytes"])


def _compare(length: int):
    """Windows that the stretches of an anchor share, by a suffix array over some anchors at a time."""
    def run(batches):
        held, size, last = [], 0, None
        for batch in batches:
            rows = list(zip(*[batch.column(i).to_pylist() for i in range(4)]))
            for row in rows:
                if size > SORT_BYTES and row[2] != last:
                    yield _shared(held, length)
                    held, size = [], 0
                held.append(row)
                size += len(row[3])
                last = row[2]
        if held:
            yield _shared(held, length)

    return run


def _shared(rows: list[tuple[int, int, int, bytes]], length: int) -> pa.RecordBatch:
    doc, start, sizes = (np.array(x, np.int64) for x in zip(*[(r[0], r[1], len(r[3])) for r in rows]))
    text = np.frombuffer(b"".join([r[3] for r in rows]), np.uint8)
    first = np.cumsum(sizes) - sizes
    rank = np.unique(doc, return_inverse=True)[1].astype(np.int64)
    marks = repeated_windows(text, first, sizes - length + 1, (rank << 32) + start, length)
    at = np.flatnonzero(marks)
    row = np.searchsorted(first, at, side="right") - 1
    place = start[row] + at - first[row]
    removed = merge(doc[row], place, place + length)
    return pa.RecordBatch.from_arrays([*map(pa.array, removed)], names=["doc", "start", "end"])


def repeated_spans(docs: DataFrame, key: str = "doc_id", text: str = "text", length: int = LENGTH) -> DataFrame:
    """The bytes to remove, as ``(doc, start, end)``; intervals of a document may overlap."""
    source = docs.select(F.col(key).cast("long").alias("doc"), F.col(text).cast("binary").alias("text")).where(
        F.col("doc").isNotNull() & (F.octet_length("text") >= length))
    found = (source.mapInArrow(_send(length), _STRETCH).repartition("anchor")
             .mapInArrow(_settle(length), _FOUND).checkpoint())
    wanted = (found.where("anchor != 0").groupBy("doc")
              .agg(F.collect_list(F.struct("start", "end", "anchor")).alias("wanted")))
    shared = (source.mapInArrow(_shrink, "doc long, text binary").join(wanted, "doc").select("doc", "text", "wanted")
              .mapInArrow(_read, "doc long, start long, anchor long, bytes binary")
              .repartition("anchor").sortWithinPartitions("anchor")
              .mapInArrow(_compare(length), "doc long, start long, end long"))
    return found.where("anchor = 0").select("doc", "start", "end").unionByName(shared)


def remove_repeats(docs: DataFrame, key: str = "doc_id", text: str = "text", length: int = LENGTH,
                   as_text: bool = False) -> DataFrame:
    """Adds what is left of each text without its repeated passages.

    ``kept``: the remaining UTF-8 bytes, in which a cut may have split a letter,
    or with ``as_text`` a string without the parts of split letters;
    ``n_bytes``, ``n_removed`` and ``n_spans`` (separate stretches removed).
    Null texts count as empty, and rows without a key are left as they are. Keys are
    integers; rows that share a key count as one document and should be removed before.
    """
    found, content = free_name(docs.columns, "_spans"), free_name(docs.columns, "_bytes")
    spans = (repeated_spans(docs, key, text, length).groupBy(F.col("doc").alias(key))
             .agg(F.collect_list(F.struct("start", "end")).alias(found)))
    joined = docs.join(spans, key, "left").select(
        *[f"`{c}`" for c in docs.columns if c.lower() not in ("kept", "n_bytes", "n_removed", "n_spans")],
        F.coalesce(F.col(text).cast("binary"), F.lit(b"")).alias(content), found)
    carried = joined.columns[:-2]
    n = len(carried)

    def cut(batches):
        for batch in batches:
            kept, removed, count = [], [], []
            for content, spans in zip(batch.column(n).to_pylist(), batch.column(n + 1).to_pylist()):
                if spans:
                    start, end = (np.array([s[c] for s in spans], np.int64) for c in ("start", "end"))
                    _, start, end = merge(np.zeros(len(start), np.int64), start, end)
                    edges = [0, *np.stack([start, end], 1).ravel().tolist(), len(content)]
                    left = b"".join([content[a:b] for a, b in zip(edges[::2], edges[1::2])])
                else:
                    start, left = (), content
                kept.append(left)
                removed.append(len(content) - len(left))
                count.append(len(start))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:n],
                 pa.array([k.decode(errors="ignore") for k in kept], pa.string()) if as_text
                 else pa.array(kept, pa.binary()),
                 pa.array([len(k) + r for k, r in zip(kept, removed)], pa.int64()),
                 pa.array(removed, pa.int64()), pa.array(count, pa.int64())],
                names=[*carried, "kept", "n_bytes", "n_removed", "n_spans"])

    schema = joined.schema[:-2]
    for name, kind in (("kept", "string" if as_text else "binary"), ("n_bytes", "long"), ("n_removed", "long"), ("n_spans", "long")):
        schema = schema.add(name, kind)
    return joined.mapInArrow(cut, schema)
