"""Groups of documents whose sets of word shingles are nearly equal, found exactly.

Two sets are linked when their Jaccard similarity reaches a threshold. The join is aware
of size: a small set lists the subsets that it would share with any partner, and a group
of sets under one subset is linked by the set sizes alone; large sets meet in inverted
lists of their rarest shingles. The boundary between the two is where listing subsets
starts to cost more than scanning lists, given the sizes found in the table.

* Equal sets are joined first, so copies cost one row each, however many there are.
* A shingle's rank by rarity comes from a table of counts of fixed size. It decides how
  long the lists are, not which pairs are found.
* Members of a list are compared inside their task by parity sketches, which
  never rule out a linked pair. What remains is clustered, and every cluster is compared
  on the full sets. Lists and clusters beyond ``BLOCK`` members are split into pairs of blocks.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quire.llm.graph import components
from quire.llm.runs import run_bounds, whole_runs
from quire.llm.shingles import mixed, shingle_sets, text_slices
from quire.session import broadcast_if_small, checkpointed, ship_package
from quire.sources.tables import read_table

TALLY_BITS = 22  # the table of shingle counts has 2**22 cells
BLOCK = 4096
LARGEST_SMALL_SET = 32
# Costs in rows: an inverted list entry is counted, matched and compared.
ENTRY_COST = 4


def least_overlap(size: int, percent: int) -> int:
    """Shingles that a set must share with any set it is linked to."""
    return -(-size * percent // 100)


def _n_subsets(size: int, percent: int) -> int:
    return sum(comb(size, k) for k in range(size - least_overlap(size, percent) + 1))


def small_set_boundary(sizes: dict[int, int], percent: int) -> int:
    """The set size from which scanning lists is cheaper, for ``{size: number of sets}``."""
    def cost(boundary: int) -> int:
        listed = sum(n * _n_subsets(s, percent) for s, n in sizes.items() if s < boundary)
        entries = lambda s: ENTRY_COST * (s - least_overlap(s, percent) + 1) + s // 4
        return listed + sum(n * entries(s) for s, n in sizes.items() if s >= least_overlap(boundary, percent))

    return min(range(1, LARGEST_SMALL_SET + 1), key=cost)


def _digests(width: int):
    """Per document the size and digest of its set; then the cells with many shingles."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tally, waiting, held = np.zeros(1 << TALLY_BITS, np.int32), [], 0

        def rows(**columns) -> pa.RecordBatch:
            nulls = pa.nulls(len(next(iter(columns.values()))), pa.int64())
            names = ("doc_id", "n_shingles", "low", "high", "cell", "hits")
            return pa.RecordBatch.from_arrays([pa.array(columns.get(k, nulls)) for k in names], names)

        for batch in batches:
            for part in text_slices(batch["text"]):
                sets = shingle_sets(batch["text"][part], width, lower=True)
                sizes, flat = np.array([len(x) for x in sets]), np.concatenate(sets)
                sums = []
                for values in (spread := mixed(flat), mixed(spread)):
                    sums.append(np.zeros(len(sets), np.uint64))
                    if len(flat):
                        sums[-1][sizes > 0] = np.add.reduceat(values, (np.cumsum(sizes) - sizes)[sizes > 0])
                yield rows(doc_id=batch["doc_id"][part], n_shingles=sizes, low=sums[0].view(np.int64), high=sums[1].view(np.int64))
                waiting.append((flat >> np.uint64(64 - TALLY_BITS)).astype(np.int32))
                held += len(flat)
                if held > 2_000_000:
                    tally += np.bincount(np.concatenate(waiting), minlength=len(tally)).astype(np.int32)
                    waiting, held = [], 0
        if waiting:
            tally += np.bincount(np.concatenate(waiting), minlength=len(tally)).astype(np.int32)
        cells = np.flatnonzero(tally > 7 + 8 * tally.mean())
        yield rows(cell=cells, hits=tally[cells].astype(np.int64))

    return run


def _signatures(width: int, percent: int, boundary: int, cells: np.ndarray, hits: np.ndarray):
    """Per document its subset keys, its rarest shingles and its parity sketch."""
    def subsets(found: np.ndarray) -> Iterator[dict[str, int]]:
        spread = mixed(found)
        total, size = int(spread.sum(dtype=np.uint64)), len(found)
        for left_out in range(size - least_overlap(size, percent) + 1):
            for gone in combinations(spread.tolist(), left_out):
                kept = (total - sum(gone)) % 2**64
                yield {"common": size - left_out, "key": kept - 2**64 if kept >= 2**63 else kept}

    def rarest(found: np.ndarray) -> np.ndarray:
        cell = (found >> np.uint64(64 - TALLY_BITS)).astype(np.int64)
        at = np.minimum(np.searchsorted(cells, cell), max(len(cells) - 1, 0))
        count = np.where(cells[at] == cell, hits[at], 0) if len(cells) else np.zeros(len(found), np.int64)
        listed = len(found) - least_overlap(len(found), percent) + 1
        return found[np.argsort(count, kind="stable")[:listed]]

    def parity(found: np.ndarray) -> bytes:
        # Unrelated sets then differ in clearly more places than linked ones can.
        bits = max(64, 1 << (6 * len(found) * (100 - percent) // (100 + percent)).bit_length())
        odd = np.bincount((found & np.uint64(bits - 1)).astype(np.int64), minlength=bits) & 1
        return np.packbits(odd.astype(bool)).tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys = pa.list_(pa.struct([("common", pa.int64()), ("key", pa.int64())]))
        for batch in batches:
            for part in text_slices(batch["text"]):
                sets = shingle_sets(batch["text"][part], width, lower=True)
                small = [list(subsets(x)) if 0 < len(x) < boundary else [] for x in sets]
                large = [rarest(x).view(np.int64) if len(x) and len(x) >= least_overlap(boundary, percent) else [] for x in sets]
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"][part], pa.array(small, keys), pa.array(large, pa.list_(pa.int64())),
                     pa.array([parity(x) for x in sets], pa.binary())],
                    ["doc_id", "subsets", "rarest", "sketch"],
                )

    return run


def _connected(count: int, matches: Callable[[int, np.ndarray], np.ndarray]) -> Iterator[list[int]]:
    """Groups of two and more members that matches connect."""
    left = np.arange(count)
    while len(left) > 1:
        group, left, done = [int(left[0])], left[1:], 0
        while done < len(group) and len(left):
            hit = matches(group[done], left)
            group += left[hit].tolist()
            left, done = left[~hit], done + 1
        if len(group) > 1:
            yield group


def _sketch_matches(table: pa.Table, percent: int) -> Callable:
    """Whether two sets can be linked, by the places where their parity sketches differ.

    Sketches of different lengths are compared at the shorter one: a sketch is halved by
    adding its second half to its first.
    """
    sizes, sketches = table["n_shingles"].to_numpy(), table["sketch"].to_pylist()
    lengths = np.array([len(x) for x in sketches])
    levels = {}
    for length in np.unique(lengths).tolist():
        rows = np.flatnonzero(lengths >= length)
        bits = np.zeros((len(sizes), length // 8), np.uint64)
        for row in rows.tolist():
            bits[row] = np.bitwise_xor.reduce(np.frombuffer(sketches[row], np.uint64).reshape(-1, length // 8))
        levels[length] = bits

    def matches(member: int, others: np.ndarray) -> np.ndarray:
        least, most = np.minimum(sizes[others], sizes[member]), np.maximum(sizes[others], sizes[member])
        alike = 100 * least >= percent * most
        shorter = np.minimum(lengths[others], lengths[member])
        for length in np.unique(shorter[alike]).tolist():
            at = np.flatnonzero(alike & (shorter == length))
            bits = levels[length]
            differ = np.bitwise_count(bits[others[at]] ^ bits[member]).sum(1, dtype=np.int64)
            # Linked sets share at least percent / (100 + percent) of their summed sizes.
            alike[at] = (100 + percent) * differ <= (100 - percent) * (least + most)[at]
        return alike

    return matches


def _set_matches(table: pa.Table, percent: int) -> Callable:
    found = [np.frombuffer(x, np.uint64) for x in table["shingles"].to_pylist()]
    sizes = np.array([len(x) for x in found])
    _, every = np.unique(np.concatenate(found), return_inverse=True)
    ends = np.cumsum(sizes)
    own = [every[e - n : e] for e, n in zip(ends, sizes, strict=True)]
    flags = np.zeros(every.max() + 1, np.int64)
    shown: dict = {"rows": None}

    def matches(member: int, others: np.ndarray) -> np.ndarray:
        if shown["rows"] is None or 2 * len(others) < len(shown["rows"]):
            shown.update(rows=others, flat=np.concatenate([own[i] for i in others]))
            shown["starts"] = np.cumsum(sizes[others]) - sizes[others]
        flags[own[member]] = 1
        shared = np.add.reduceat(flags[shown["flat"]], shown["starts"])[np.searchsorted(shown["rows"], others)]
        flags[own[member]] = 0
        return 100 * shared >= percent * (sizes[member] + sizes[others] - shared)

    return matches


def _links_in_blocks(members: DataFrame, group: str, matching: Callable, percent: int) -> DataFrame:
    """Compare the members of each group and link what matches connects to its smallest id.

    ``members`` says in ``group_size`` how many members a row's group has. A group beyond
    ``BLOCK`` members is dealt into blocks, and each pair of blocks is compared on its own.
    """
    blocks = F.ceil(F.col("group_size") / BLOCK)
    dealt = members.withColumn("own", F.pmod(F.xxhash64("doc_id"), blocks))
    paired = dealt.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), blocks - 1))).withColumn(
        "run", F.xxhash64(group, F.least("own", "other"), F.greatest("own", "other"))
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_runs(batches, "run"):
            ids, a, b = table["doc_id"].to_numpy(), [], []
            for start, end in run_bounds(table["run"].to_numpy()):
                if end - start > 1:
                    for found in _connected(end - start, matching(table.slice(start, end - start), percent)):
                        found = ids[start + np.array(found)]
                        a += found.tolist()
                        b += [found.min()] * len(found)
            yield pa.RecordBatch.from_pydict({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})

    payload = [c for c in members.columns if c not in (group, "group_size")]
    sorted_runs = paired.select("run", *payload).repartition("run").sortWithinPartitions("run")
    return sorted_runs.mapInArrow(run, "a long, b long")


def similar_groups(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Return ``(doc_id, n_shingles, component_id)`` for every row of ``docs(doc_id, text)``.

    ``component_id`` is the smallest ``doc_id`` reachable by links of at least ``percent``
    per cent similarity, the document itself included. Letters A to Z count as lower case.
    A null text or one without words has no shingles and no links. Rows that share a
    ``doc_id`` share its links; a null ``doc_id`` is linked to nothing of its own.
    """
    ship_package(docs.sparkSession)
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary").alias("text"))
    counted = checkpointed(
        texts.mapInArrow(_digests(width), "doc_id long, n_shingles long, low long, high long, cell long, hits long")
    )
    sets = counted.where("cell IS NULL").select("doc_id", "n_shingles", "low", "high")
    full = sets.where("n_shingles > 0")
    classes = full.groupBy("n_shingles", "low", "high").agg(F.min("doc_id").alias("first_id"))
    firsts = classes.where("first_id IS NOT NULL").select(F.col("first_id").alias("doc_id"), "n_shingles")

    busy = counted.where("cell IS NOT NULL").groupBy("cell").agg(F.sum("hits").alias("hits")).orderBy("cell").toPandas()
    few = firsts.where(F.col("n_shingles") <= 2 * LARGEST_SMALL_SET).groupBy("n_shingles").count().collect()
    boundary = small_set_boundary({r[0]: r[1] for r in few}, percent)
    signed = texts.mapInArrow(
        _signatures(width, percent, boundary, busy["cell"].to_numpy(np.int64), busy["hits"].to_numpy(np.int64)),
        "doc_id long, subsets array<struct<common: long, key: long>>, rarest array<long>, sketch binary",
    )
    signed = checkpointed(signed.join(firsts, "doc_id"))

    links = _small_set_links(signed, percent).union(_large_set_links(signed, texts, width, percent))
    groups = components(links)
    first_groups = classes.join(groups, F.col("first_id") == F.col("node"), "left").select(
        "n_shingles", "low", "high", F.coalesce("component", "first_id").alias("component_id")
    )
    return sets.join(first_groups, ["n_shingles", "low", "high"], "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")
    )


def _small_set_links(signed: DataFrame, percent: int) -> DataFrame:
    """Links between sets under one shared subset, which follow from the sizes alone.

    If any two sets of a group are similar enough, both are so to the group's smallest.
    """
    keys = signed.select("doc_id", "n_shingles", F.explode("subsets").alias("s")).select("doc_id", "n_shingles", "s.*")
    least = keys.groupBy("key", "common").agg(F.min(F.struct("n_shingles", "doc_id")).alias("least"), F.count("*").alias("n"))
    both = keys.join(least.where("n > 1"), ["key", "common"])
    union = F.col("n_shingles") + F.col("least.n_shingles") - F.col("common")
    return both.where((100 * F.col("common") >= percent * union) & (F.col("doc_id") != F.col("least.doc_id"))).select(
        F.col("doc_id").alias("a"), F.col("least.doc_id").alias("b")
    )


def _large_set_links(signed: DataFrame, texts: DataFrame, width: int, percent: int) -> DataFrame:
    """Links between sets that meet in an inverted list of rare shingles."""
    entries = signed.select("doc_id", F.explode("rarest").alias("key"))
    lists = entries.groupBy("key").agg(
        F.count("*").alias("n"), F.min("doc_id").alias("lo"), F.max("doc_id").alias("hi"),
        F.bit_xor(F.xxhash64("doc_id")).alias("who"),
    ).where("lo < hi")
    lists = lists.groupBy("n", "lo", "hi", "who").agg(F.min("key").alias("key"))  # lists of the same sets
    members = entries.join(lists.select("key", F.col("n").alias("group_size")), "key")
    members = members.join(signed.select("doc_id", "n_shingles", "sketch"), "doc_id")
    near = components(_links_in_blocks(members, "key", _sketch_matches, percent))
    near = near.join(near.groupBy("component").agg(F.count("*").alias("group_size")), "component")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch["text"]):
                found = [x.tobytes() for x in shingle_sets(batch["text"][part], width, lower=True)]
                yield pa.RecordBatch.from_arrays(
                    [*(batch[c][part] for c in ("doc_id", "component", "group_size")), pa.array(found, pa.binary())],
                    ["doc_id", "component", "group_size", "shingles"],
                )

    clustered = texts.join(broadcast_if_small(near.withColumnRenamed("node", "doc_id")), "doc_id")
    sets = clustered.mapInArrow(run, "doc_id long, component long, group_size long, shingles binary")
    return _links_in_blocks(sets, "component", _set_matches, percent)


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of all documents whose sets of three-word shingles are at least 90% alike."""
    return similar_groups(read_table(spark, data_dir, "documents", "doc_id", "text"), width=3, percent=90)


def one_of_each_group(docs: DataFrame, groups: DataFrame) -> DataFrame:
    """Keep the document of each group that has the smallest id, with the columns of ``docs``.

    Rows that share a ``doc_id`` and their text count as one document. Where texts of one
    ``doc_id`` differ, each of them stays: groups name documents by id and cannot tell which of
    them is the copy. Rows with a null ``doc_id`` all stay.
    """
    ids = groups.groupBy("doc_id").agg(F.count("*").alias("rows"), F.min("component_id").alias("component_id"))
    gone = checkpointed(ids.where("doc_id <> component_id OR rows > 1"))
    others = docs.join(broadcast_if_small(gone.select("doc_id")), "doc_id", "left_anti").select(docs.columns)
    again = docs.join(broadcast_if_small(gone.where("rows > 1").select("doc_id")), "doc_id", "left_semi")
    text = F.struct("text")
    kept = again.groupBy("doc_id").agg((F.min(text) != F.max(text)).alias("_differ")).join(gone, "doc_id")
    kept = broadcast_if_small(kept.where("_differ OR doc_id = component_id").select("doc_id"))
    return others.union(again.join(kept, "doc_id", "left_semi").dropDuplicates(["doc_id", "text"]).select(docs.columns))
