"""Prefix trie of conversations: what they share from their beginnings on, and what sharing saves.

A node stands for one distinct sequence of first turns; its id combines hashes of the turns
and their places, so every conversation finds its nodes by itself. Sums over subtrees are
taken in bands of a fixed height: a node sends its values only to its ancestors within its
band. The topmost nodes of the bands form a trie of their own, whose sums are taken first in
the same way and then count for the band above. A trie of depth d thus needs log(d) rounds
and at most ``height`` rows for each node, however long a conversation is.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quire.session import stored

HEIGHT = 32


def _prefixes(turns: DataFrame, conversations: DataFrame, size: Column) -> DataFrame:
    """``(conv_id, depth, node, size, last)`` for every conversation and number of first turns."""
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    hashed = turns.select(
        "conv_id", F.lit(1).alias("begun"), "turn", *[F.xxhash64(F.lit(i), role, text).alias(f"h{i}") for i in (0, 1)],
        F.coalesce(size.cast("long"), F.lit(0)).alias("size"),
    )
    none = F.lit(0).cast("long")
    heads = conversations.distinct().select(
        "conv_id", F.lit(0).alias("begun"), F.lit(None).cast(turns.schema["turn"].dataType).alias("turn"),
        none.alias("h0"), none.alias("h1"), none.alias("size"),
    )
    order = Window.partitionBy("conv_id").orderBy("begun", "turn", "h0", "h1")
    placed = heads.union(hashed).where("conv_id IS NOT NULL").withColumn("depth", F.row_number().over(order) - 1)
    steps = [F.when(F.col("depth") > 0, F.xxhash64("depth", f"h{i}")).otherwise(0) for i in (0, 1)]
    so_far = order.rowsBetween(Window.unboundedPreceding, 0)
    node = F.struct(*[F.bit_xor(step).over(so_far).alias(f"h{i}") for i, step in enumerate(steps)])
    return placed.withColumn("node", node).select(
        "conv_id", "depth", "node", "size", F.lead("depth").over(order).isNull().alias("last")
    )


def _nodes(prefixes: DataFrame, height: int) -> DataFrame:
    """One row for each node, with its parent and its ``path`` from the top of its band down to itself."""
    order, length = Window.partitionBy("conv_id").orderBy("depth"), F.col("depth") % height + 1
    path = F.slice(F.collect_list("node").over(order.rowsBetween(1 - height, 0)), -length, length)
    return prefixes.select("*", path.alias("path"), F.lag("node").over(order).alias("parent")).groupBy("node").agg(
        F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"),
        *[F.first(c).alias(c) for c in ("depth", "parent", "size", "path")],
    )


def _subtree_sums(prefixes: DataFrame, nodes: DataFrame, values: list[str], height: int, deepest: int) -> DataFrame:
    """``(node, *values)``: sums over each node and all nodes below it."""
    sums = [F.sum(v).alias(v) for v in values]
    if deepest >= height:
        tops = prefixes.where(F.col("depth") % height == 0).withColumn("depth", F.expr(f"depth div {height}"))
        of_bands = nodes.groupBy(F.col("path")[0].alias("node")).agg(*sums)
        top_nodes = stored(_nodes(tops, height).join(of_bands, "node"), "band-tops")
        whole = _subtree_sums(tops, top_nodes, values, height, deepest // height)
        below = whole.join(nodes.select("node", "parent"), "node").where("parent IS NOT NULL")
        below = below.groupBy(F.col("parent").alias("node")).agg(*[F.sum(v).alias(f"{v}_below") for v in values])
        nodes = nodes.join(below, "node", "left").select(
            "path", *[(F.col(v) + F.coalesce(f"{v}_below", F.lit(0))).alias(v) for v in values]
        )
    return nodes.select(F.explode("path").alias("node"), *values).groupBy("node").agg(*sums)


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[tuple, list, list]]:
    """Node, first ids and members of the stretches of rows with one node."""
    for batch in batches:
        rows = list(zip(batch["h0"].to_pylist(), batch["h1"].to_pylist(), strict=True))
        ids, members = batch["conv_id"].to_pylist(), batch["members"].to_pylist()
        start = 0
        for end in range(1, len(rows) + 1):
            if end == len(rows) or rows[end] != rows[start]:
                yield rows[start], ids[start:end], members[start:end]
                start = end


def _joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = [(*node, ids[0], ",".join(members)) for node, ids, members in _runs(iter([batch]))]
        if rows:
            kinds = [pa.int64(), pa.int64(), pa.int64(), pa.string()]
            columns = [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), kinds, strict=True)]
            yield pa.RecordBatch.from_arrays(columns, ["h0", "h1", "conv_id", "members"])


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def batch(rows: list[tuple]) -> pa.RecordBatch:
        columns = [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), [pa.int64(), pa.int64(), pa.string()], strict=True)]
        return pa.RecordBatch.from_arrays(columns, ["h0", "h1", "ends_sha256"])

    current, digest, done = None, None, []
    for node, _, members in _runs(batches):
        if node != current:
            if digest:
                done.append((*current, digest.hexdigest()))
            current, digest, first = node, hashlib.sha256(), True
        for part in members:
            digest.update(("" if first else ",").encode() + part.encode())
            first = False
        if len(done) >= 10_000:
            yield batch(done)
            done = []
    if digest:
        yield batch([*done, (*current, digest.hexdigest())])


def ends_digests(prefixes: DataFrame) -> DataFrame:
    """``(node, ends_sha256)``: a SHA-256 of the ascending ids, joined by commas, of the conversations that end at a node.

    Ids are joined in ranges of node and id first. The task that hashes a node with very many
    ends then reads few long strings, one after another.
    """
    ends = prefixes.where("last").select("node.h0", "node.h1", "conv_id", F.col("conv_id").cast("string").alias("members"))
    kinds = "h0 long, h1 long, conv_id long, members string"
    parts = ends.repartitionByRange("h0", "h1", "conv_id").sortWithinPartitions("h0", "h1", "conv_id").mapInArrow(_joined, kinds)
    whole = parts.repartition("h0", "h1").sortWithinPartitions("h0", "h1", "conv_id")
    return whole.mapInArrow(_digests, "h0 long, h1 long, ends_sha256 string").select(F.struct("h0", "h1").alias("node"), "ends_sha256")


def conversation_trie(
    turns: DataFrame, conversations: DataFrame | None = None, size: Column | None = None, height: int = HEIGHT
) -> DataFrame:
    """Return one row for each distinct sequence of first turns of ``turns(conv_id, turn, role, text)``.

    ``conv_id`` is the smallest conversation that begins with it, ``depth`` its number of turns
    (0 for the root, with which all begin), ``parent_conv_id`` the ``conv_id`` of the sequence
    without its last turn. ``n_convs`` counts the conversations, ``n_children`` the sequences one
    turn longer, ``n_leaves`` those in its subtree that nothing follows. ``saved`` is what storing
    or encoding its subtree's last turns once saves: the sum of ``size``, by default the bytes of
    the text, for all conversations of a node but one. ``ends_sha256`` is a digest of the ids of the
    conversations that end there.

    Null roles and texts count as empty. Turns follow their ``turn``, null first; those that share
    one follow an order that their role and text decide, and repeated rows count as turns.
    ``conversations(conv_id)`` adds conversations without turns, which end at the root. Ids are
    integers; rows without one are left out. An empty table has no nodes.
    """
    listed = turns.select("conv_id") if conversations is None else turns.select("conv_id").union(conversations.select("conv_id"))
    size = F.octet_length(F.col("text")) if size is None else size
    prefixes = stored(_prefixes(turns, listed, size), "prefixes")
    found = _nodes(prefixes, height)
    children = found.where("parent IS NOT NULL").groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("n_children"))
    nodes = stored(found.join(children, "node", "left").select(
        "node", "conv_id", "depth", "parent", "path", "n_convs", F.coalesce("n_children", F.lit(0)).cast("long").alias("n_children"),
        F.col("n_children").isNull().cast("long").alias("n_leaves"), ((F.col("n_convs") - 1) * F.col("size")).alias("saved"),
    ), "nodes")
    deepest = nodes.agg(F.max("depth")).first()[0] or 0
    sums = _subtree_sums(prefixes, nodes, ["n_leaves", "saved"], height, deepest)
    parents = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    return (
        nodes.drop("path", "n_leaves", "saved")
        .join(sums, "node")
        .join(ends_digests(prefixes), "node", "left")
        .join(parents, "parent", "left")
        .select(
            "conv_id", F.col("depth").cast("long").alias("depth"), "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved",
            F.coalesce("ends_sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("ends_sha256"),
        )
    )
