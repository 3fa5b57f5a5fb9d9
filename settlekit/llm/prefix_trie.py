"""The trie of shared openings of conversations, built from its deepest turns up.

A node is a distinct sequence of first turns. The longest conversations come
first: equal ones form a node, the last turn is stripped, and what is left
meets the conversations that end one turn earlier. So every node is found once,
and its figures come from those of the nodes below it.

Turns travel as digests. The step from one depth to the next is a grouped sum,
combined before the shuffle, so an opening that very many conversations share
costs no task more than others. Each depth is written before the next one is
built. Openings that no other conversation shares need no such steps: their
nodes follow from the conversation alone, so the number of steps depends on how
deep conversations agree, not on how long they are.
"""

from __future__ import annotations

import hashlib

import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from settlekit.workspace import new_workdir

DIGEST = 32  # characters of a turn's digest; its number of code points follows
BLOCK_IDS = 512
STRIDE = 16
NO_ENDS = hashlib.sha256(b"").hexdigest()
_ROW = "path array<string>, first long, n long, children long, leaves long, saved long, ends string"


def _points(turn: Column) -> Column:
    return F.substring(turn, DIGEST + 1, 20).cast("long")


def _node(path: Column) -> Column:
    """A digest that names the node of a sequence of turns."""
    return F.md5(F.array_join(path, ","))


def turn_paths(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Each conversation's turns in order, as ``conv_id`` and ``path`` (a digest and length per turn)."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    turn = F.concat(F.md5(F.concat_ws(" ", F.length(role), role, text)), F.length(text).cast("string"))
    paths = (turns.where(F.col("conv_id").isNotNull())
             .select("conv_id", F.struct("turn", role.alias("role"), turn.alias("digest")).alias("turn"))
             .groupBy("conv_id").agg(F.sort_array(F.collect_list("turn")).getField("digest").alias("path")))
    if conversations is None:
        return paths
    ids = conversations.select("conv_id").where(F.col("conv_id").isNotNull()).distinct()
    return ids.join(paths, "conv_id", "left").select("conv_id", F.coalesce("path", F.array().cast("array<string>"))
                                                     .alias("path"))


def _ended(paths: DataFrame) -> DataFrame:
    """Distinct conversations, each with a digest of the ids of all that are equal to it.

    Ids are joined in blocks first, so that those of a conversation with very many
    copies pass through the hash in order without being held together.
    """
    ids = F.array_join(F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ",")
    parts = (paths.select("*", _node(F.col("path")).alias("node"), F.floor(F.col("conv_id") / BLOCK_IDS).alias("block"))
             .groupBy("node", "block").agg(F.first("path").alias("path"), F.min("conv_id").alias("first"),
                                           F.count("*").alias("n"), ids.alias("ids")))

    def run(batches):
        node, path, first, n, digest = None, None, 0, 0, hashlib.sha256()
        out = []

        def table():
            rows, names = list(zip(*out)), ("path", "first", "n", "ends")
            types = (pa.list_(pa.string()), pa.int64(), pa.int64(), pa.string())
            return pa.RecordBatch.from_arrays([pa.array(r, t) for r, t in zip(rows, types)], names=names)

        for batch in batches:
            for row in zip(*(column.to_pylist() for column in batch.columns)):
                if row[0] != node:
                    if node is not None:
                        out.append((path, first, n, digest.hexdigest()))
                    node, _, path, first, n, ids = row
                    digest = hashlib.sha256(ids.encode())
                else:
                    digest.update(b"," + row[5].encode())
                    n += row[4]
            if out:
                yield table()
                out.clear()
        if node is not None:
            out.append((path, first, n, digest.hexdigest()))
            yield table()

    return (parts.repartition("node").sortWithinPartitions("node", "block")
            .select("node", "block", "path", "first", "n", "ids")
            .mapInArrow(run, "path array<string>, first long, n long, ends string"))


def _with_private_depth(ended: DataFrame) -> DataFrame:
    """Adds ``cut``: a depth from which on no other conversation has the same turns, or the full length."""
    length = F.size("path")
    marks = (ended.where(length >= STRIDE)
             .select("path", F.explode(F.sequence(F.lit(STRIDE), length, F.lit(STRIDE))).alias("depth"))
             .select(_node("path").alias("node"), "depth", F.md5(F.array_join(F.slice("path", 1, F.col("depth")), ","))
                     .alias("opening")))
    alone = marks.groupBy("depth", "opening").agg(F.count("*").alias("n"), F.min("node").alias("node")).where("n = 1")
    least = alone.groupBy("node").agg(F.min("depth").alias("cut"))
    return (ended.withColumn("node", _node(F.col("path"))).join(least, "node", "left")
            .select(*ended.columns, F.coalesce("cut", length).alias("cut")))


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Nodes of the trie of all conversations, from the root without turns down.

    ``turns`` has ``conv_id`` (a whole number), ``turn``, ``role`` and ``text``;
    turns stand in the order of ``turn``, a null first, and equal ones in that
    of role and digest. A null role or text counts as empty; turns without a
    ``conv_id`` belong to no conversation. ``conversations`` may name all ids,
    so that those without turns count too. Other columns are ignored.

    Per node: ``conv_id``, the least conversation that begins with it, and
    ``depth``; ``parent_conv_id``, the same of the node above; ``n_convs``;
    ``n_children``; ``n_leaves``, the childless nodes at or below it;
    ``saved_tokens``, the code points of turns at or below it that need not be
    stored again, since another conversation has them; ``ends_sha256``, a digest
    of the ids of the conversations that end there, in order, joined by commas.
    No conversation gives no node.
    """
    spark, work = turns.sparkSession, new_workdir(turns.sparkSession, "prefix-trie")
    ended = _with_private_depth(_ended(turn_paths(turns, conversations)))
    ended.write.parquet(f"{work}/ended")
    ended = spark.read.schema(ended.schema).parquet(f"{work}/ended")
    below = F.slice("path", F.col("cut") + 1, F.greatest(F.size("path") - F.col("cut"), F.lit(0)))
    copied = F.col("n") - 1
    rest = F.aggregate(below, F.lit(0).cast("long"), lambda total, turn: total + _points(turn)) * copied
    private = F.size("path") > F.col("cut")
    entering = ended.select(
        F.slice("path", 1, F.col("cut")).alias("path"), "first", "n", private.cast("long").alias("children"),
        private.cast("long").alias("leaves"), rest.alias("saved"), F.when(~private, F.col("ends")).alias("ends"), "cut")
    deepest = ended.agg(F.max("cut")).first()[0]
    levels, alive = [], None
    for depth in range(-1 if deepest is None else deepest, -1, -1):
        rows = entering.where(F.col("cut") == depth).drop("cut")
        rows = rows if alive is None else rows.unionByName(alive)
        nodes = rows.groupBy("path").agg(
            F.min("first").alias("first"), F.sum("n").alias("n"), F.sum("children").alias("children"),
            F.greatest(F.sum("leaves"), F.lit(1)).alias("leaves"), F.sum("saved").alias("saved"), F.max("ends").alias("ends"))
        if depth:
            nodes = nodes.withColumn("saved", F.col("saved") + copied * _points(F.element_at("path", -1)))
        nodes.write.parquet(f"{work}/nodes/{depth}")
        levels.append(f"{work}/nodes/{depth}")
        above = spark.read.schema(_ROW).parquet(levels[-1])
        alive = above.select(F.slice("path", 1, max(depth - 1, 0)).alias("path"), "first", "n",
                             F.lit(1).cast("long").alias("children"), "leaves", "saved",
                             F.lit(None).cast("string").alias("ends"))
    shared = (spark.read.schema(_ROW).parquet(*levels) if levels else spark.createDataFrame([], _ROW)).select(
        _node(F.col("path")).alias("node"), F.size("path").alias("depth"),
        F.when(F.size("path") > 0, _node(F.slice("path", 1, F.greatest(F.size("path") - 1, F.lit(0))))).alias("parent"),
        "first", "n", "children", "leaves", "saved", "ends")
    parents = shared.select(F.col("node").alias("parent"), F.col("first").alias("parent_conv_id"))
    shared = shared.join(parents, "parent", "left")
    # A conversation's own nodes, below all that others share.
    depths = F.explode(F.sequence(F.col("cut") + 1, F.size("path")))
    further = F.slice("path", F.col("depth"), F.size("path") - F.col("depth") + 1)
    last = F.col("depth") == F.size("path")
    own = ended.where(private).withColumn("depth", depths).select(
        "depth", "first", "n", (~last).cast("long").alias("children"), F.lit(1).cast("long").alias("leaves"),
        (F.aggregate(further, F.lit(0).cast("long"), lambda total, turn: total + _points(turn)) * copied).alias("saved"),
        F.when(last, F.col("ends")).alias("ends"), F.col("first").alias("parent_conv_id"))
    return shared.select(*own.columns).unionByName(own).select(
        F.col("first").alias("conv_id"), F.col("depth").cast("long").alias("depth"), "parent_conv_id",
        F.col("n").alias("n_convs"), F.col("children").alias("n_children"), F.col("leaves").alias("n_leaves"),
        F.col("saved").alias("saved_tokens"), F.coalesce("ends", F.lit(NO_ENDS)).alias("ends_sha256"))
