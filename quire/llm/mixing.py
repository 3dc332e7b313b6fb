"""Interleaving of sources so that every stretch of the stream holds their target shares.

A source's documents are cut into blocks of about equal text. Over the whole stream, block
``i`` of a source with share ``w`` is released at ``i / w`` and due at ``(i + 1) / w``; each
slot goes to the released block that is due first. At every slot each source then has
received less than one block more or less than its exact share. When a source ends, the
others share its slots and keep their ratios.
"""

from __future__ import annotations

import heapq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quire.llm.ranges import with_sum_before
from quire.session import broadcast_if_small
from quire.sources.tables import read_table

SPREAD = 1024  # parts that a source is dealt into, so that no source is summed up in one task


def block_order(weights: np.ndarray, blocks: np.ndarray) -> np.ndarray:
    """The source of every slot, given the weight and the number of blocks of each source.

    Time runs so that a source receives its weight in each unit until its blocks are used up.
    """
    weights = np.maximum(weights, 1e-12 * (weights.max(initial=0) or 1))
    ends = blocks / weights
    leaving = np.argsort(ends, kind="stable")
    active = np.cumsum(weights[leaving][::-1])[::-1].tolist()
    ends, weights, blocks = ends[leaving].tolist(), weights.tolist(), blocks.tolist()
    done, order = [0] * len(weights), np.empty(sum(blocks), np.int64)
    waiting, released = [(0.0, i) for i in range(len(weights))], []
    since, slot_then, gone = 0.0, 0.0, 0
    for slot in range(len(order)):
        while gone + 1 < len(ends) and slot_then + (ends[gone] - since) * active[gone] <= slot:
            slot_then, since, gone = slot_then + (ends[gone] - since) * active[gone], ends[gone], gone + 1
        now = since + (slot - slot_then) / active[gone]
        while waiting and (waiting[0][0] <= now * (1 + 1e-12) or not released):
            _, i = heapq.heappop(waiting)
            heapq.heappush(released, ((done[i] + 1) / weights[i], i))
        _, i = heapq.heappop(released)
        order[slot], done[i] = i, done[i] + 1
        if done[i] < blocks[i]:
            heapq.heappush(waiting, (done[i] / weights[i], i))
    return order


def slot_cycle(shares: DataFrame) -> DataFrame:
    """Return ``(source, nth, slot)`` for every block, given the blocks of each source as ``slots``.

    ``shares`` has one row for each source, with its ``weight`` if that is not its number of
    blocks. The order is found on the driver, with a few bytes for each block.
    """
    weight = "weight" if "weight" in shares.columns else "slots"
    rows = shares.select("source", F.col(weight).cast("double"), "slots").orderBy("source").collect()
    order = block_order(np.array([r[1] for r in rows], float), np.array([r[2] for r in rows], np.int64))
    slots = np.argsort(order, kind="stable")
    sizes = np.array([r[2] for r in rows], np.int64)
    nth = np.arange(len(order)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    names = pa.array([r[0] for r in rows], pa.string()).take(pa.array(order[slots]))
    return shares.sparkSession.createDataFrame(pa.table({"source": names, "nth": pa.array(nth, pa.int64()), "slot": pa.array(slots, pa.int64())}))


def mixed_sources(
    docs: DataFrame, weights: dict[str, float] | None = None, size: str = "char_length(text)",
    block: int = 100_000, power: float = 0.5,
) -> DataFrame:
    """Return ``docs`` with ``mix_slot`` and ``mix_rank``; sorted by both, sources are mixed.

    ``weights`` maps sources to target weights. Without it a source weighs its size to the
    ``power``, which raises small sources against large ones; so does a source that
    ``weights`` leaves out.
    ``block`` is the text in a block, in units of ``size``. All rows stay, each once. A null
    source counts as an empty name, a null text as empty. Inside a source documents are
    ordered by a hash of their id. Columns of ``docs`` named like the new ones are replaced.
    """
    rows = docs.drop("mix_slot", "mix_rank")
    keyed = rows.select(
        F.struct("*").alias("_row"), F.coalesce("source", F.lit("")).alias("source"),
        (F.coalesce(F.expr(size), F.lit(0)).cast("long") + 1).alias("_size"), F.xxhash64("doc_id").alias("mix_rank"),
    ).withColumn("_part", F.pmod("mix_rank", F.lit(SPREAD)))
    before = with_sum_before(keyed, "_part", ["mix_rank"], "_size", "_before", within=["source"])

    totals = keyed.groupBy("source").agg(F.pow(F.sum("_size"), F.lit(power)).alias("weight"), F.expr(f"(sum(_size) - 1) div {block} + 1").alias("slots"))
    if weights:
        given = F.create_map(*[F.lit(x) for pair in weights.items() for x in pair])[F.col("source")]
        known = sum(weights.values())
        totals = totals.withColumn("weight", F.coalesce(given, F.col("weight") / F.sum("weight").over(Window.partitionBy()) * known))
    slots = broadcast_if_small(slot_cycle(totals).withColumnRenamed("slot", "mix_slot"))
    placed = before.withColumn("nth", F.expr(f"_before div {block}")).join(slots, ["source", "nth"])
    return placed.select("_row.*", "mix_slot", "mix_rank")


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The place of every document in a mix of its sources."""
    docs = read_table(spark, data_dir, "documents", "doc_id", "source", "text")
    return mixed_sources(docs.select("doc_id", "source", F.char_length("text").alias("size")), size="size")
