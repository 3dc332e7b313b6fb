"""Packing of tokenized documents into training sequences of a fixed length.

Documents are dealt into groups of a few million bytes, and each group is packed on its
own. A document's full sequences stand alone. What remains of each document is placed in
descending order of length into the sequence that costs least so far and has room for it,
where a piece costs its length plus a quadratic attention term. A piece that fits nowhere
is cut to fill the roomiest sequence. A group thus pads less than one sequence in total.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quire.llm.ranges import range_of, range_starts
from quire.llm.runs import run_bounds, whole_runs
from quire.llm.shingles import text_slices
from quire.llm.tokens import default_tokenizer, encoder, forget_encoders, id_type
from quire.session import ship_package
from quire.sources.tables import read_table

GROUP_BYTES = 4_000_000
TEXT_BYTES = 1_000_000  # encoded at once


def pack(lengths: np.ndarray, size: int, quadratic: float) -> list[tuple[int, int, int, int, int]]:
    """Place documents of the given lengths into sequences of ``size`` tokens.

    Returns pieces ``(document, start, length, sequence, offset)``.
    """
    pieces, n = [], 0
    for doc in np.flatnonzero(lengths >= size).tolist():
        for k in range(lengths[doc] // size):
            pieces.append((doc, k * size, size, n, 0))
            n += 1
    rests = lengths % size
    open_sequences = -(-int(rests.sum()) // size)
    room, cost = np.full(open_sequences, size), np.zeros(open_sequences)
    for doc in np.argsort(-rests, kind="stable").tolist():
        left = int(rests[doc])
        while left:
            fits = room >= left
            at = int(np.argmin(np.where(fits, cost, np.inf))) if fits.any() else int(np.argmax(room))
            take = min(left, int(room[at]))
            pieces.append((doc, int(lengths[doc]) - left, take, n + at, size - int(room[at])))
            room[at] -= take
            cost[at] += take + quadratic * take * take / size
            left -= take
    return pieces


def packed_sequences(
    docs: DataFrame, tokenizer_file: str, size: int = 2048, end_id: int = 1, quadratic: float = 1.0, order: str | None = None
) -> DataFrame:
    """Return the pieces of all documents: where each lies and its ids.

    ``(doc_id, start, length, doc_tokens, sequence_id, offset, ids)``; ``ids`` holds unsigned
    32-bit little-endian numbers. ``order`` names an integer column: documents that are near
    each other by it are packed together, and sequence ids follow it; otherwise documents are
    dealt by a hash of their id. A null text is empty and has the end id alone. Rows that
    share a ``doc_id`` are packed as documents of their own.
    """
    ship_package(docs.sparkSession)
    octets = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    groups, kind = octets // GROUP_BYTES + 1, id_type(tokenizer_file)
    group = range_of(F.col(order), range_starts(docs, order, groups)) if order else F.pmod(F.xxhash64("doc_id"), F.lit(groups))
    dealt = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary").alias("text"), group.cast("long").alias("bin"))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder, press = encoder(tokenizer_file), zstandard.ZstdCompressor(level=1)
        for batch in batches:
            for part in text_slices(batch["text"], TEXT_BYTES):
                frames = [press.compress(ids.tobytes()) for ids in coder.encode(batch["text"][part], end_id)]
                n = len(frames)
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"].slice(part.start, n), batch["bin"].slice(part.start, n), pa.array(frames, pa.binary())],
                    ["doc_id", "bin", "frame"],
                )

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        forget_encoders()  # all texts are encoded
        press = zstandard.ZstdDecompressor()
        for table in whole_runs(batches, "bin"):
            bins, doc_ids = table["bin"].to_numpy(), table["doc_id"].to_pylist()
            for first, last in run_bounds(bins):
                ids = [np.frombuffer(press.decompress(f.as_py()), kind) for f in table["frame"][first:last]]
                lengths = np.array([len(x) for x in ids], np.int64)
                rows = [
                    (doc_ids[first + doc], start, length, len(ids[doc]), (int(bins[first]) << 32) + sequence, offset,
                     ids[doc][start : start + length].astype("<u4").tobytes())
                    for doc, start, length, sequence, offset in pack(lengths, size, quadratic)
                ]
                names = ["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"]
                kinds = [pa.int64()] * 6 + [pa.binary()]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), kinds, strict=True)], names)

    encoded = dealt.mapInArrow(encode, "doc_id long, bin long, frame binary")
    return encoded.repartition("bin").sortWithinPartitions("bin", "doc_id").mapInArrow(
        fill, "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"
    )


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into sequences of 2,048 tokens, with a checksum of each piece's ids."""
    docs = read_table(spark, data_dir, "documents", "doc_id", "text")
    return packed_sequences(docs, default_tokenizer()).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )
