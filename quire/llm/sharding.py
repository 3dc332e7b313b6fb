"""Shards from a consistent-hash ring with bounded loads.

Each shard owns many points on a ring. A key belongs to the next point clockwise; where that
point's shard is full, it goes on to the next one. With no slack all shards fill up, so their
row counts differ by one at most; with some slack fewer keys move when shards are added.

Keys between two points share their way round the ring, so only the number of keys in each
of these arcs decides where they go: a table bounded by shards times points.
"""

from __future__ import annotations

import numpy as np
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quire.llm.ranges import range_of
from quire.session import ship_package
from quire.sources.tables import read_table


def ring(shards: int, points: int) -> tuple[list[int], list[int]]:
    """Places of all points in ascending order, and the shard that owns each."""
    placed = sorted((xxhash.xxh64_intdigest(f"{s}/{p}") - 2**63, s) for s in range(shards) for p in range(points))
    return [place for place, _ in placed], [shard for _, shard in placed]


def share_out(counts: list[int], owners: list[int], room: list[int]) -> list[tuple[int, int, int, int, int]]:
    """Send the keys of each arc clockwise until all have found room.

    Returns ``(arc, first, last, shard, slot)``: the keys from ``first`` up to, not including,
    ``last`` of an arc fill the shard from ``slot`` on.
    """
    room, sent, filled, placed = list(room), [0] * len(counts), [0] * len(room), []
    waiting = [arc for arc, n in enumerate(counts) if n]
    for step in range(len(owners)):
        for arc in waiting:
            shard = owners[(arc + step) % len(owners)]
            n = min(counts[arc] - sent[arc], room[shard])
            if n:
                placed.append((arc, sent[arc], sent[arc] + n, shard, filled[shard]))
                sent[arc], room[shard], filled[shard] = sent[arc] + n, room[shard] - n, filled[shard] + n
        waiting = [arc for arc in waiting if sent[arc] < counts[arc]]
    return placed


def assigned_shards(docs: DataFrame, shards: int = 24, points: int = 64, slack: float = 0.0) -> DataFrame:
    """Return ``docs`` with ``shard`` and ``slot``, the row's place in its shard, gapless from 0.

    A shard takes at most ``1 + slack`` times the mean number of rows. Rows are keyed by
    ``doc_id``; rows that share one, and null ids, lie on one place of the ring. Columns of
    ``docs`` named like the new ones are replaced.
    """
    ship_package(docs.sparkSession)
    places, owners = ring(shards, points)
    rows = docs.drop("shard", "slot")
    place = F.xxhash64("doc_id")
    keyed = rows.select(F.struct("*").alias("_row"), place.alias("_place"))
    keyed = keyed.withColumn("_arc", F.pmod(range_of(F.col("_place"), places), F.lit(len(places))))
    # The arcs are counted from the ids alone.
    arcs = docs.select(F.pmod(range_of(place, places), F.lit(len(places))).alias("arc")).groupBy("arc").count()
    counts = np.zeros(len(places), np.int64)
    for arc, n in arcs.collect():
        counts[arc] = n
    total = int(counts.sum())
    room = [total // shards + (s < total % shards) for s in range(shards)]
    if slack:
        room = [int(np.ceil((1 + slack) * total / shards))] * shards
    table = docs.sparkSession.createDataFrame(
        share_out(counts.tolist(), owners, room), "_arc int, _first long, _last long, shard int, _slot long"
    )
    rank = F.row_number().over(Window.partitionBy("_arc").orderBy("_place", F.hash("_row"))) - 1
    ranked = keyed.withColumn("_rank", rank)
    return ranked.join(F.broadcast(table), "_arc").where("_rank >= _first AND _rank < _last").select(
        "_row.*", "shard", (F.col("_slot") + F.col("_rank") - F.col("_first")).alias("slot")
    )


def write_shards(assigned: DataFrame, path: str) -> None:
    """Write one folder for each shard, its rows in order of their slots."""
    assigned.repartitionByRange("shard", "slot").sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(path)


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in 24 shards with row counts at most one apart."""
    docs = read_table(spark, data_dir, "documents", "doc_id", "text").select(
        "doc_id",
        (F.coalesce(F.octet_length("text"), F.lit(0)) + 8).cast("long").alias("size"),
        F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"),
    )
    return assigned_shards(docs).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", F.col("slot").cast("long"),
        F.lit(None).cast("int").alias("grown_shard"),
    )
