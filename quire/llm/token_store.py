"""A file format for token ids: documents compressed one by one with a shared dictionary.

A store is a folder with two Parquet datasets. ``dictionary`` has one row: the zstandard
dictionary, its SHA-256 and the width of an id in bytes. ``blocks`` has rows of about a
megabyte in ascending order of document id. A block holds the compressed documents one
after another, their ids, token counts and end offsets, and the dictionary's hash, so one
short document is read by decompressing its own few bytes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quire.llm.ranges import range_numbers, range_starts
from quire.llm.shingles import text_slices
from quire.llm.tokens import default_tokenizer, encoder
from quire.session import new_folder, ship_package
from quire.sources.tables import read_table

BLOCK_BYTES = 1 << 20
TEXT_BYTES = 2_000_000  # encoded at once
KNOWN_WORDS = 2_000_000  # remembered by a task's encoder
BLOCK_SCHEMA = (
    "part long, first_id long, last_id long, tokens_before long, tokens long, doc_ids array<long>, "
    "n_tokens array<long>, ends array<long>, frames binary, dictionary_sha256 string"
)


def trained_dictionary(docs: DataFrame, tokenizer_file: str, end_id: int, samples: int = 1000, size: int = 64 << 10) -> bytes:
    """A zstandard dictionary trained on the ids of about ``samples`` documents, drawn at random.

    Of a sampled text the first 4,000 characters are used. The dictionary only affects the
    size of the files. It is empty where the samples are too few or too short to train one.
    """
    chosen = docs.sample(min(1.0, samples / max(1, docs.count())), seed=7).limit(2 * samples)
    texts = [bytes(r[0] or b"") for r in chosen.select(F.substring("text", 1, 4000).cast("binary")).collect()]
    try:
        ids = [x.tobytes() for x in encoder(tokenizer_file).encode(pa.array(texts, pa.binary()), end_id)]
        return zstandard.train_dictionary(size, ids).as_bytes()
    except zstandard.ZstdError:
        return b""


def _compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    return zstandard.ZstdCompressor(level=3, dict_data=zstandard.ZstdCompressionDict(dictionary) if dictionary else None)


def _decompressor(dictionary: bytes) -> zstandard.ZstdDecompressor:
    return zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(dictionary) if dictionary else None)


def write_token_store(docs: DataFrame, path: str, tokenizer_file: str, end_id: int = 1) -> None:
    """Encode ``docs(doc_id, text)`` and write them to a new store at ``path``.

    Each document ends with ``end_id``; a null text is empty. Rows that share a ``doc_id`` are
    all kept, next to each other; null ids come first.
    """
    spark = docs.sparkSession
    ship_package(spark)
    dictionary = trained_dictionary(docs, tokenizer_file, end_id)
    digest = hashlib.sha256(dictionary).hexdigest()
    width = np.dtype(encoder(tokenizer_file).dtype).itemsize
    spark.createDataFrame(
        [(digest, bytearray(dictionary), width)], "sha256 string, dictionary binary, id_bytes int"
    ).coalesce(1).write.parquet(f"{path}/dictionary")

    starts = range_starts(docs, "doc_id")

    def compress(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder, press = encoder(tokenizer_file, KNOWN_WORDS), _compressor(dictionary)
        for batch in batches:
            for part in text_slices(batch["text"], TEXT_BYTES):
                ids = coder.encode(batch["text"][part], end_id)
                doc_ids = batch["doc_id"].slice(part.start, len(ids))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(range_numbers(doc_ids, starts)), doc_ids, pa.array([len(x) for x in ids], pa.int64()),
                     pa.array([press.compress(x.tobytes()) for x in ids], pa.binary())],
                    ["part", "doc_id", "n_tokens", "frame"],
                )

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, before, rows, held = None, 0, [], 0

        def block() -> pa.RecordBatch:
            ids, counts, frames = zip(*rows, strict=True)
            known = [i for i in ids if i is not None]
            values = [part, min(known, default=None), max(known, default=None), before, sum(counts), list(ids), list(counts),
                      np.cumsum([len(f) for f in frames]).tolist(), b"".join(frames), digest]
            many = pa.list_(pa.int64())
            kinds = [pa.int64()] * 5 + [many] * 3 + [pa.binary(), pa.string()]
            names = [c.split()[0] for c in BLOCK_SCHEMA.split(", ")]
            return pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(values, kinds, strict=True)], names)

        for batch in batches:
            for new_part, doc_id, count, frame in zip(*(batch[c].to_pylist() for c in ("part", "doc_id", "n_tokens", "frame")), strict=True):
                if rows and (new_part != part or held >= BLOCK_BYTES):
                    yield block()
                    before, rows, held = before + sum(r[1] for r in rows), [], 0
                if new_part != part:
                    part, before = new_part, 0
                rows.append((doc_id, count, frame))
                held += len(frame)
        if rows:
            yield block()

    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary").alias("text"))
    frames = rows.mapInArrow(compress, "part long, doc_id long, n_tokens long, frame binary")
    frames.repartition("part").sortWithinPartitions("part", "doc_id").mapInArrow(blocks, BLOCK_SCHEMA).write.parquet(f"{path}/blocks")


def read_token_store(spark: SparkSession, path: str, doc_ids: list[int] | None = None) -> DataFrame:
    """Return ``(doc_id, start, n_tokens, ids)`` of all documents, or of those in a short list.

    ``start`` counts the ids of all documents before this one; ``ids`` holds unsigned 32-bit
    little-endian numbers. With ``doc_ids`` only blocks that can hold them are read, and only
    their own bytes are decompressed.
    """
    ship_package(spark)
    digest, dictionary, width = spark.read.parquet(f"{path}/dictionary").first()
    dictionary = bytes(dictionary)
    blocks = spark.read.parquet(f"{path}/blocks")
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    bases = blocks.groupBy("part").agg(F.sum("tokens").alias("n")).select("part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("base"))
    if doc_ids is not None:
        near = F.lit(False)
        for i in doc_ids:
            near = near | F.lit(i).between(F.col("first_id"), F.col("last_id"))
        blocks = blocks.where(near)
    wanted = None if doc_ids is None else set(doc_ids)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        press = _decompressor(dictionary)
        for batch in batches:
            for block in (batch.slice(i, 1).to_pylist()[0] for i in range(batch.num_rows)):
                if block["dictionary_sha256"] != digest:
                    raise ValueError("a block was written with another dictionary")
                rows, start, at = [], block["base"] + block["tokens_before"], 0
                for doc_id, count, end in zip(block["doc_ids"], block["n_tokens"], block["ends"], strict=True):
                    if wanted is None or doc_id in wanted:
                        ids = np.frombuffer(press.decompress(block["frames"][at:end]), f"<u{width}")
                        rows.append((doc_id, start, len(ids), ids.astype("<u4").tobytes()))
                    start, at = start + count, end
                columns = list(zip(*rows, strict=True)) or [[]] * 4
                kinds = (pa.int64(), pa.int64(), pa.int64(), pa.binary())
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(columns, kinds, strict=True)], ["doc_id", "start", "n_tokens", "ids"]
                )

    return blocks.join(F.broadcast(bases), "part").mapInArrow(read, "doc_id long, start long, n_tokens long, ids binary")


def stored_document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the token ids of all documents to a store and read them back, with a checksum of each."""
    path = new_folder(spark, "tokens")
    write_token_store(read_table(spark, data_dir, "documents", "doc_id", "text"), path, default_tokenizer())
    return read_token_store(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
