"""Document fingerprints: the smallest hashes of a text's five-word shingles.

A fingerprint holds up to ``SIZE`` hashes, base64-coded. From two of them follow estimates
of resemblance and containment, from one the number of distinct shingles; with fewer
shingles than ``SIZE`` all are exact. Fingerprints of parts merge into that of the whole.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quire.llm.ranges import range_of, range_starts
from quire.llm.shingles import shingle_sets, text_slices
from quire.session import ship_package
from quire.sources.tables import read_table

SIZE = 128
WIDTH = 5


def sketches(texts: list[str | bytes | None]) -> list[np.ndarray]:
    """The smallest shingle hashes of each text, ascending; none for a text without words."""
    return [found[:SIZE] for found in shingle_sets(pa.array(texts, pa.large_binary()), WIDTH)]


def encoded(hashes: np.ndarray) -> str:
    return base64.b64encode(hashes.astype("<u8").tobytes()).decode()


def decoded(fingerprint: str | None) -> np.ndarray:
    return np.frombuffer(base64.b64decode(fingerprint or ""), "<u8")


def resemblance_of(a: np.ndarray, b: np.ndarray) -> float:
    """Estimated Jaccard similarity of two shingle sets; 1 for two empty ones."""
    union = np.union1d(a, b)[:SIZE]
    return float(np.isin(union, np.intersect1d(a, b, assume_unique=True)).mean()) if len(union) else 1.0


def containment_of(a: np.ndarray, b: np.ndarray) -> float:
    """Estimated share of the first set that lies in the second; 1 for an empty first set."""
    for other in (a, b):  # beyond the last hash of a full sketch nothing is known
        if len(other) == SIZE:
            a = a[a <= other[-1]]
    return float(np.isin(a, b).mean()) if len(a) else 1.0


def _of_pairs(measure) -> callable:
    @F.pandas_udf("double")
    def run(a: pd.Series, b: pd.Series) -> pd.Series:
        return pd.Series([measure(decoded(x), decoded(y)) for x, y in zip(a, b, strict=True)], dtype="float64")

    return run


def resemblance(a: str | Column, b: str | Column) -> Column:
    return _of_pairs(resemblance_of)(a, b)


def containment(a: str | Column, b: str | Column) -> Column:
    return _of_pairs(containment_of)(a, b)


def distinct_shingles(fingerprint: str | Column) -> Column:
    """Estimated number of distinct shingles."""
    @F.pandas_udf("double")
    def run(prints: pd.Series) -> pd.Series:
        hashes = [decoded(x) for x in prints]
        return pd.Series([(SIZE - 1) / (int(h[-1]) / 2**64) if len(h) == SIZE else float(len(h)) for h in hashes], dtype="float64")

    return run(fingerprint)


def fingerprint(text: str | Column) -> Column:
    """Fingerprint of a text column. Null and blank texts have the empty fingerprint."""
    @F.pandas_udf("string")
    def run(texts: pd.Series) -> pd.Series:
        return pd.Series([encoded(x) for x in sketches(texts.tolist())], dtype="object")

    return run(F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit("")).cast("binary"))


def merged_fingerprints(prints: DataFrame, keys: list[str], column: str = "fingerprint") -> DataFrame:
    """One fingerprint for each value of ``keys``: that of all its parts' shingles together.

    Each task first keeps the smallest hashes of every key, so a key with very many parts is
    never gathered whole.
    """
    @F.pandas_udf("array<string>")
    def hashes(column: pd.Series) -> pd.Series:
        return column.map(lambda p: [f"{h:016x}" for h in decoded(p).tolist()])

    @F.pandas_udf("string")
    def joined(column: pd.Series) -> pd.Series:
        return column.map(lambda hs: encoded(np.array([int(h, 16) for h in hs], np.uint64)))

    each = prints.select(*keys, F.explode_outer(hashes(column)).alias("_hash")).distinct()
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(F.col("_hash").asc_nulls_last()))
    least = each.withColumn("_rank", rank).where(F.col("_rank") <= SIZE)
    return least.groupBy(*keys).agg(joined(F.sort_array(F.collect_list("_hash"))).alias(column))


def with_next_text(docs: DataFrame) -> DataFrame:
    """Lay documents out so that each one directly follows its successor by descending id.

    Returns ``(part, carried, doc_id, text)`` partitioned and sorted. Every part begins with a
    ``carried`` copy of the document that precedes its smallest id; before the smallest of
    all comes the largest. Only these copies, one for each part, are moved twice.
    """
    starts = range_starts(docs, "doc_id")
    ids = docs.select("doc_id").withColumn("part", range_of(F.col("doc_id"), starts))
    lasts = ids.groupBy("part").agg(F.max("doc_id").alias("last_id"))
    after = F.lead("part").over(Window.orderBy("part"))
    lasts = lasts.withColumn("after", F.coalesce(after, F.min("part").over(Window.partitionBy())))
    own = F.struct(F.col("part"), F.lit(False).alias("carried"))
    copy = F.struct(F.col("after").alias("part"), F.lit(True).alias("carried"))
    goals = F.when(F.col("doc_id").eqNullSafe(F.col("last_id")), F.array(own, copy)).otherwise(F.array(own))
    placed = docs.select("doc_id", "text").withColumn("part", range_of(F.col("doc_id"), starts)).join(F.broadcast(lasts), "part")
    rows = placed.select("doc_id", "text", F.explode(goals).alias("g")).select("g.*", "doc_id", "text")
    return rows.repartition("part").sortWithinPartitions("part", F.desc("carried"), "doc_id")


def edited_fingerprints(docs: DataFrame) -> DataFrame:
    """Fingerprint every text, and what becomes of it when its last third is replaced.

    The replacement is the beginning of the next document by descending id. Returns
    ``(doc_id, n_chars, edited_sha256, fingerprint, edited_fingerprint, near_edited,
    near_next)``: the last two are the resemblance to the edited and to the next text. A
    null text counts as empty. A single document is its own successor.
    """
    ship_package(docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        next_text, next_sketch = "", sketches([""])[0]
        for batch in batches:
            for part in text_slices(batch["text"]):
                texts = [t or "" for t in batch["text"][part].to_pylist()]
                thirds = [len(t) // 3 for t in texts]
                edited = [
                    (t[: len(t) - n] + after[:n]).encode() for t, n, after in zip(texts, thirds, [next_text, *texts], strict=False)
                ]
                own, changed = sketches(texts), sketches(edited)
                columns = [
                    batch["doc_id"][part], pa.array([len(t) for t in texts], pa.int64()),
                    pa.array([hashlib.sha256(t).hexdigest() for t in edited]),
                    pa.array([encoded(x) for x in own]), pa.array([encoded(x) for x in changed]),
                    pa.array([resemblance_of(a, b) for a, b in zip(own, changed, strict=True)]),
                    pa.array([resemblance_of(a, b) for a, b in zip(own, [next_sketch, *own], strict=False)]),
                ]
                rows = pa.RecordBatch.from_arrays(columns, names)
                yield rows.filter(pa.compute.invert(batch["carried"][part]))
                next_text, next_sketch = texts[-1], own[-1]

    names = ["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"]
    return with_next_text(docs.select(F.col("doc_id").cast("long"), "text")).mapInArrow(
        run, "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
             "near_edited double, near_next double"
    )


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of all documents and of their edited texts."""
    return edited_fingerprints(read_table(spark, data_dir, "documents", "doc_id", "text"))
