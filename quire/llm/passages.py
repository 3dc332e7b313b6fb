"""Passages that repeat across documents, word for word or nearly.

A passage is a run of five-word shingles. Under one hash function, all runs of a minimal
length that share their least shingle form a compact window: the shingle and how far it
stays the least to either side. Splitting a text at its least shingle, and each side
again, gives all windows, about two for every minimal length. Windows of different
documents under the same shingle point to runs that are alike with the probability of
their Jaccard similarity; over several hash functions hardly any pair is missed.

Each window is paired with the first document of its key, never with all others, so a passage
shared by very many documents costs one row for each. The two runs are then compared by all
their shingles, and only what is really alike is returned.

A shingle alone would be a poor key: the first document that holds it may hold it in another
context and hide the ones that share the passage. Every window therefore has two keys, its
shingle with the least one of the half-length before it, and with that of the half-length after
it. At least one of the two lies inside the passage, wherever its least shingle is.

Passages that repeat word for word are also looked up as a whole. Whatever two texts share word
for word over the minimal length, they share its least seed, a run of half that length. Around
seeds that occur more than once and are not yet part of a find, all runs of the minimal length
are hashed, and equal ones lead to the first document of all.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quire.llm.shingles import mixed, shingle_hashes, text_slices
from quire.session import broadcast_if_small, checkpointed, ship_package
from quire.sources.tables import read_table

WIDTH = 5
FUNCTIONS = 3
GRID = 64  # runs of a first document are cut out on a grid, so that many partners share a cut
CHUNK = 4_000_000  # bytes of text whose windows are paired at once


def compact_windows(hashes: np.ndarray, starts: np.ndarray, ends: np.ndarray, least: int):
    """Centre, start and end of every window of at least ``least`` hashes.

    ``starts`` and ``ends`` bound the texts in ``hashes``, each at least ``least`` long. Of equal
    hashes the first counts as the least. Only hashes that are the least of some run of
    ``least`` can be centres, which leaves few to split the texts at.
    """
    bits = np.uint64(len(hashes).bit_length())
    lows, span = (hashes >> bits << bits) | np.arange(len(hashes), dtype=np.uint64), 1
    while 2 * span <= least:
        lows, span = np.minimum(lows[:-span], lows[span:]), 2 * span
    lows = np.minimum(lows[: len(lows) - (least - span)], lows[least - span :])
    sizes = ends - starts - least + 1
    inside = np.repeat(starts - (np.cumsum(sizes) - sizes), sizes) + np.arange(sizes.sum())
    lows = lows[inside]
    lows = lows[np.append(True, lows[1:] != lows[:-1])]
    places = (lows & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)

    ranked = np.append((lows >> bits << bits) | np.arange(len(lows), dtype=np.uint64), np.uint64(2**64 - 1))
    first, last = np.searchsorted(places, starts), np.searchsorted(places, ends)
    found = []
    while len(first):
        low = np.minimum.reduceat(ranked, np.column_stack([first, last]).ravel())[::2]
        at = (low & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)
        found.append((places[at], starts, ends))
        first, last = np.column_stack([first, at + 1]).ravel(), np.column_stack([at, last]).ravel()
        starts, ends = np.column_stack([starts, places[at] + 1]).ravel(), np.column_stack([places[at], ends]).ravel()
        some = first < last
        first, last, starts, ends = first[some], last[some], starts[some], ends[some]
    return tuple(np.concatenate(x) for x in zip(*found, strict=True))


def context_keys(hashes: np.ndarray, centres: np.ndarray, starts: np.ndarray, stops: np.ndarray, reach: int) -> np.ndarray:
    """Two keys for each window: its centre with the least hash up to ``reach`` places before and after it."""
    before = np.full(len(centres), 2**64 - 1, np.uint64)
    after = before.copy()
    for step in range(1, reach + 1):
        inside = centres - step >= starts
        before[inside] = np.minimum(before[inside], hashes[centres[inside] - step])
        inside = centres + step < stops
        after[inside] = np.minimum(after[inside], hashes[centres[inside] + step])
    own = mixed(hashes[centres])
    return np.concatenate([mixed(own + before), mixed(own - after)])


# Rows on their way to the first document of their key: a window, or a pair that was already
# found among the texts of one task, with the shift between its runs as its centre.
ROW = ("key", "doc_id", "centre", "start", "stop", "first_id", "paired")


def _paired(rows: dict[str, np.ndarray], least: int) -> tuple[dict[str, np.ndarray], np.ndarray]:
    """Pair windows, sorted by key and document, with the first of their key.

    Returns the pairs, and which rows belong to the first document of their key.
    """
    key, doc_id, centre, start, stop = (rows[c] for c in ROW[:5])
    opens = np.append(True, key[1:] != key[:-1])
    first = np.maximum.accumulate(np.where(opens, np.arange(len(key)), 0))
    shift = centre - centre[first]
    start, stop = np.maximum(start, start[first] + shift), np.minimum(stop, stop[first] + shift)
    own = doc_id == doc_id[first]
    good = ~own & (stop - start >= least)
    pairs = {"doc_id": doc_id, "centre": shift, "start": start, "stop": stop, "first_id": doc_id[first]}
    return {k: v[good] for k, v in pairs.items()}, own


def _windows(least: int):
    """Windows of all texts. Those of texts in one batch are paired at once, which leaves one
    row for each batch of a passage that very many documents share."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch["text"], CHUNK):
                flat, sizes = shingle_hashes(batch["text"][part], WIDTH)
                ids, ends = batch["doc_id"][part].to_numpy(), np.cumsum(sizes)
                long = sizes >= least
                if not long.any():
                    continue
                found = []
                for function in range(FUNCTIONS):
                    hashes = mixed(flat + np.uint64(function + 1))
                    centres, starts, stops = compact_windows(hashes, (ends - sizes)[long], ends[long], least)
                    text = np.searchsorted(ends, centres, side="right")
                    base = (ends - sizes)[text]
                    keys = context_keys(hashes, centres, starts, stops, (least + 1) // 2)
                    places = (np.tile(x, 2) for x in (ids[text], centres - base, starts - base, stops - base))
                    found.append((keys.view(np.int64), *places))
                rows = dict(zip(ROW, map(np.concatenate, zip(*found, strict=True)), strict=False))
                order = np.lexsort((rows["centre"], rows["doc_id"], rows["key"]))
                pairs, own = _paired(rows := {k: v[order] for k, v in rows.items()}, least)
                windows = {k: v[own] for k, v in rows.items()} | {"first_id": np.zeros(own.sum(), np.int64)}
                pairs["key"] = mixed(pairs["doc_id"].view(np.uint64)).view(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [np.concatenate([windows[c], pairs[c]]) for c in ROW[:-1]]
                    + [np.repeat([False, True], [own.sum(), len(pairs["key"])])], ROW
                )

    return run


def _pairs_of_runs(least: int):
    """Pair each window with the first of its key; only that one is remembered between batches."""
    names = ["doc_id", "first_doc_id", "shift", "start", "stop"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        head = None
        for batch in batches:
            done = batch.filter(batch["paired"])
            yield pa.RecordBatch.from_arrays([done[c] for c in ("doc_id", "first_id", "centre", "start", "stop")], names)
            windows = batch.filter(pa.compute.invert(batch["paired"]))
            if not windows.num_rows:
                continue
            rows = {c: windows[c].to_numpy() for c in ROW[:5]}
            if head is not None:
                rows = {c: np.append(head[c], v) for c, v in rows.items()}
            pairs, _ = _paired(rows, least)
            yield pa.RecordBatch.from_arrays([pairs[c] for c in ("doc_id", "first_id", "centre", "start", "stop")], names)
            head = {c: v[np.searchsorted(rows["key"], rows["key"][-1])] for c, v in rows.items()}

    return run


def _cut_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The shingles of the asked runs of each text, as 32-bit numbers."""
    for batch in batches:
        for part in text_slices(batch["text"]):
            flat, sizes = shingle_hashes(batch["text"][part], WIDTH)
            flat, rows = flat.astype(np.uint32), []
            texts = zip(batch["doc_id"][part].to_pylist(), batch["runs"][part].to_pylist(), np.cumsum(sizes).tolist(), sizes.tolist(), strict=True)
            for doc_id, runs, end, size in texts:
                found = flat[end - size : end]
                rows += [(doc_id, r["start"], r["stop"], found[max(r["start"], 0) : r["stop"]].tobytes()) for r in runs]
            columns = zip(zip(*rows, strict=True), (pa.int64(), pa.int64(), pa.int64(), pa.binary()), strict=True)
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in columns], ["doc_id", "start", "stop", "run"])


def alike_runs(same: np.ndarray, least: int, percent: int) -> list[tuple[int, int, float]]:
    """Runs of at least ``least`` places whose share of ``same`` means enough similarity.

    A run that is not similar enough as a whole is cut at its longest gap.
    """
    found, open_runs = [], [(0, len(same))]
    while open_runs:
        start, stop = open_runs.pop()
        places = start + np.flatnonzero(same[start:stop])
        if not len(places) or places[-1] + 1 - places[0] < least:
            continue
        start, stop, shared = int(places[0]), int(places[-1]) + 1, len(places)
        if 100 * shared >= percent * (2 * (stop - start) - shared):
            found.append((start, stop, shared / (2 * (stop - start) - shared)))
            continue
        gap = int(np.argmax(np.diff(places)))
        open_runs += [(start, int(places[gap]) + 1), (int(places[gap + 1]), stop)]
    return found


def _compare(least: int, percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            own, first = batch["run"], batch["first_run"]
            heads = zip(batch["doc_id"].to_pylist(), batch["first_doc_id"].to_pylist(), batch["start"].to_pylist(), strict=True)
            for i, (doc_id, first_id, at) in enumerate(heads):
                ours, theirs = (np.frombuffer(x[i].as_py(), np.uint32) for x in (own, first))
                for start, stop, alike in alike_runs(np.isin(ours, theirs), least, percent):
                    rows.append((doc_id, first_id, at + start, at + stop + WIDTH - 1, alike))
            columns = list(zip(*rows, strict=True)) or [[]] * 5
            kinds = (pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.float64())
            names = ["doc_id", "first_doc_id", "start_word", "end_word", "similarity"]
            yield pa.RecordBatch.from_arrays([pa.array(v, t) for v, t in zip(columns, kinds, strict=True)], names)

    return run


def repeated_passages(docs: DataFrame, min_words: int = 50, percent: int = 80) -> DataFrame:
    """Find passages of at least ``min_words`` words that an earlier document holds too.

    Returns ``(doc_id, first_doc_id, start_word, end_word, similarity)``: words from
    ``start_word`` up to, not including, ``end_word`` of ``doc_id`` are at least ``percent``
    per cent like a passage of ``first_doc_id``, which has a smaller id. Every passage that an
    earlier document holds word for word is found. Overlapping finds of one ``doc_id`` and ``first_doc_id`` are
    one row, and a find inside another one of its document is left out. Documents with fewer words, null texts
    and rows with a null ``doc_id`` hold no passages. Rows that share a ``doc_id`` count as one document.
    """
    ship_package(docs.sparkSession)
    least = max(1, min_words - WIDTH + 1)
    texts = docs.where("doc_id IS NOT NULL").select(F.col("doc_id").cast("long"), F.col("text").cast("binary").alias("text"))
    windows = texts.mapInArrow(
        _windows(least), "key long, doc_id long, centre long, start long, stop long, first_id long, paired boolean"
    )
    pairs = windows.repartition("key").sortWithinPartitions("key", "doc_id", "centre").mapInArrow(
        _pairs_of_runs(least), "doc_id long, first_doc_id long, shift long, start long, stop long"
    )
    pairs = pairs.withColumns({"first_start": F.col("start") - F.col("shift"), "first_stop": F.col("stop") - F.col("shift")})
    pairs = checkpointed(_merged(
        pairs, ["doc_id", "first_doc_id"], "start", "stop",
        (F.floor(F.min("first_start") / GRID) * GRID).alias("first_start"),
        (F.ceil(F.max("first_stop") / GRID) * GRID).alias("first_stop"),
    ))

    asked = pairs.select("doc_id", "start", "stop").union(pairs.select("first_doc_id", "first_start", "first_stop"))
    asked = asked.distinct().groupBy("doc_id").agg(F.collect_list(F.struct("start", "stop")).alias("runs"))
    runs = texts.join(broadcast_if_small(asked, 200_000), "doc_id").mapInArrow(
        _cut_out, "doc_id long, start long, stop long, run binary"
    )
    runs = checkpointed(runs)
    of_first = runs.select(*[F.col(c).alias(f"first_{c}") for c in runs.columns])
    both = pairs.join(runs, ["doc_id", "start", "stop"]).join(of_first, ["first_doc_id", "first_start", "first_stop"])
    found = both.select("doc_id", "first_doc_id", "start", "run", "first_run").mapInArrow(
        _compare(least, percent),
        "doc_id long, first_doc_id long, start_word long, end_word long, similarity double",
    )
    found = checkpointed(found)
    found = found.unionByName(_equal_passages(texts, found, least))
    found = _merged(found, ["doc_id", "first_doc_id"], "start_word", "end_word", F.max("similarity").alias("similarity"))
    before = Window.partitionBy("doc_id").orderBy("start_word", F.desc("end_word"), "first_doc_id")
    reached = F.max("end_word").over(before.rowsBetween(Window.unboundedPreceding, -1))
    return found.withColumn("_reached", reached).where("_reached IS NULL OR end_word > _reached").select(
        "doc_id", "first_doc_id", "start_word", "end_word", "similarity"
    )


def run_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """One hash for every run of ``length`` neighbouring hashes."""
    span = 1
    while 2 * span <= length:
        hashes, span = mixed(mixed(hashes[:-span]) + hashes[span:]), 2 * span
    rest = length - span
    return mixed(mixed(hashes[:-rest]) + hashes[rest:]) if rest else hashes


def _seeds(least: int):
    """The least seed of every run of ``least`` shingles, and the stretch that such runs cover."""
    size = (least + 1) // 2

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch["text"], CHUNK):
                flat, sizes = shingle_hashes(batch["text"][part], WIDTH)
                ids, ends = batch["doc_id"][part].to_numpy(), np.cumsum(sizes)
                long = sizes >= least
                if not long.any():
                    continue
                hashes = run_hashes(flat, size)
                at, starts, stops = compact_windows(hashes, (ends - sizes)[long], ends[long] - size + 1, least - size + 1)
                text = np.searchsorted(ends, at, side="right")
                base = (ends - sizes)[text]
                starts, stops = np.maximum(starts, at + size - least), np.minimum(stops + size - 1, at + least)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(x) for x in (hashes[at].view(np.int64), ids[text], starts - base, stops - base)],
                    ["key", "doc_id", "start", "stop"],
                )

    return run


def _whole_runs(least: int):
    """Hash and place of each run of ``least`` shingles inside the asked stretches of each text."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch["text"]):
                flat, sizes = shingle_hashes(batch["text"][part], WIDTH)
                hashes, bases = run_hashes(flat, least), np.cumsum(sizes) - sizes
                found = []
                for runs, base, size in zip(batch["runs"][part].to_pylist(), bases, sizes, strict=True):
                    places = np.unique(np.concatenate([np.arange(r["start"], r["stop"] - least + 1) for r in runs]))
                    found.append((places := places[places <= size - least], base + places))
                places, at = (np.concatenate(x) for x in zip(*found, strict=True))
                ids = np.repeat(batch["doc_id"][part].to_numpy(), [len(x) for x, _ in found])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(x) for x in (hashes[at].view(np.int64), ids, places)], ["run", "doc_id", "place"]
                )

    return run


def _equal_passages(texts: DataFrame, found: DataFrame, least: int) -> DataFrame:
    """Runs of ``least`` shingles that an earlier document holds word for word, beyond ``found``."""
    seeds = texts.mapInArrow(_seeds(least), "key long, doc_id long, start long, stop long")
    firsts = seeds.groupBy("key").agg(F.min("doc_id").alias("first_id"), F.max("doc_id").alias("last_id"))
    firsts = checkpointed(firsts.where("first_id < last_id").select("key", "first_id"))
    seeds = checkpointed(seeds.join(broadcast_if_small(firsts, 1_000_000), "key"))

    known = found.groupBy("doc_id").agg(F.collect_list(F.struct("start_word", "end_word")).alias("known"))
    inside = F.exists("known", lambda k: (k.start_word <= F.col("start")) & (k.end_word >= F.col("stop") + WIDTH - 1))
    later = seeds.where("doc_id > first_id").join(broadcast_if_small(known, 200_000), "doc_id", "left")
    still_open = checkpointed(later.where(~F.coalesce(inside, F.lit(False))).select("key").distinct())
    asked = seeds.join(broadcast_if_small(still_open, 1_000_000), "key", "left_semi")
    asked = checkpointed(asked.groupBy("doc_id").agg(F.collect_list(F.struct("start", "stop")).alias("runs")))

    runs = checkpointed(texts.join(broadcast_if_small(asked, 200_000), "doc_id").mapInArrow(
        _whole_runs(least), "run long, doc_id long, place long"
    ))
    first = runs.groupBy("run").agg(F.min("doc_id").alias("first_doc_id"), F.max("doc_id").alias("last_id"))
    first = checkpointed(first.where("first_doc_id < last_id").select("run", "first_doc_id"))
    return runs.join(broadcast_if_small(first, 1_000_000), "run").where("doc_id > first_doc_id").select(
        "doc_id", "first_doc_id", F.col("place").alias("start_word"),
        (F.col("place") + least + WIDTH - 1).alias("end_word"), F.lit(1.0).alias("similarity"),
    )


def _merged(df: DataFrame, keys: list[str], start: str = "start", stop: str = "stop", *more) -> DataFrame:
    """Join overlapping intervals of the same keys."""
    order = Window.partitionBy(*keys).orderBy(start, stop)
    before = F.max(stop).over(order.rowsBetween(Window.unboundedPreceding, -1))
    opened = df.withColumn("_new", F.when(F.col(start) <= before, 0).otherwise(1))
    numbered = opened.withColumn("_island", F.sum("_new").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    merged = numbered.groupBy(*keys, "_island").agg(F.min(start).alias(start), F.max(stop).alias(stop), *more)
    return merged.drop("_island")


def without_passages(docs: DataFrame, passages: DataFrame) -> DataFrame:
    """Cut repeated passages out of the texts; their first document keeps them.

    All documents stay, with the same columns; ``n_chars``, if there, is counted anew for
    texts that changed.
    """
    ship_package(docs.sparkSession)
    cuts = passages.groupBy("doc_id").agg(F.sort_array(F.collect_list(F.struct("start_word", "end_word"))).alias("_cuts"))

    @F.udf("string", useArrow=True)
    def cut(text: str | None, spans: list | None) -> str | None:
        if text is None or spans is None:
            return text
        words = [m.span() for m in re.finditer(r"[^\x20\x09-\x0D]+", text)]
        kept, at = [], 0
        for start, end in spans:
            if start >= len(words):  # found in another text with the same doc_id
                break
            kept.append(text[at : words[start][0]])  # nothing where two passages overlap
            at = max(at, words[min(end, len(words)) - 1][1])
        return "".join([*kept, text[at:]])

    joined = docs.join(broadcast_if_small(cuts, 200_000), "doc_id", "left")
    changed = joined.where("_cuts IS NOT NULL").withColumn("text", cut("text", "_cuts"))
    if "n_chars" in docs.columns:
        changed = changed.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))
    return joined.where("_cuts IS NULL").select(docs.columns).union(changed.select(docs.columns))


def document_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passages of 50 words and more that repeat across all documents."""
    return repeated_passages(read_table(spark, data_dir, "documents", "doc_id", "text"))
