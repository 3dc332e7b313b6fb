"""Indexing: term counts and TF-IDF weights over a fitted vocabulary.

Counting uses ``CountVectorizerModel.from_vocabulary`` and weighting an
``ElementwiseProduct`` with the IDF vector; both are map-only JVM transforms that ship
the vocabulary (at most ``vocab_size`` terms) with the task. The IDF comes from the
document frequencies already computed while choosing the vocabulary, so it costs no
extra pass: ``idf = ln((N + 1) / (df + 1))`` with N counting empty documents.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.ml.feature import CountVectorizerModel, ElementwiseProduct
from pyspark.ml.linalg import Vectors
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quire.operators.analysis import analysed_bags, stem_bags
from quire.operators.vocabulary import vocabulary_fit
from quire.session import checkpointed, collect_bounded


@dataclass
class Index:
    """An indexed corpus: rows with ``bow``, ``vector_tf`` and ``features``, and its vocabulary."""

    rows: DataFrame
    vocabulary: DataFrame
    terms: list[str]
    idf: list[float]
    n_docs: int
    id_col: str
    bags: DataFrame

    def release(self) -> None:
        """Free all that the index keeps in memory."""
        for kept in (self.rows, self.vocabulary, self.bags):
            kept.unpersist()


def idf_values(doc_freqs: list[int], n_docs: int) -> list[float]:
    return [math.log((n_docs + 1.0) / (df + 1.0)) for df in doc_freqs]


def vectors(bags: DataFrame, terms: list[str], idf: list[float], bag_col: str = "bow") -> DataFrame:
    """Append term counts (``vector_tf``) and weights (``features``) over a vocabulary that is not empty."""
    counted = CountVectorizerModel.from_vocabulary(terms, inputCol=bag_col, outputCol="vector_tf").transform(bags)
    return ElementwiseProduct(scalingVec=Vectors.dense(idf), inputCol="vector_tf", outputCol="features").transform(counted)


def index_corpus(bags: DataFrame, id_col: str, vocab_size: int = 5000, min_df: float = 2.0,
                 bag_col: str = "bow", persist: bool = True) -> Index:
    """Fit the vocabulary on ``bags`` and append term-count and TF-IDF vectors.

    The bags are persisted because they are read three times (document count,
    vocabulary, vectors); the returned rows are persisted for reuse by model fits.
    """
    bags = bags.persist(StorageLevel.MEMORY_AND_DISK)
    n_docs = bags.count()
    vocab = vocabulary_fit(bags, vocab_size, min_df, n_docs, bag_col).persist()
    chosen = collect_bounded(vocab.select("term_id", "term", "doc_freq").orderBy("term_id"), vocab_size, "vocabulary")
    terms = [r["term"] for r in chosen]
    idf = idf_values([r["doc_freq"] for r in chosen], n_docs)
    if terms:
        rows = vectors(bags, terms, idf, bag_col)
    else:
        rows = bags.withColumn("vector_tf", F.lit(None)).withColumn("features", F.lit(None))
    if persist:
        rows = rows.persist(StorageLevel.MEMORY_AND_DISK)
    return Index(rows, vocab, terms, idf, n_docs, id_col, bags)


def index_texts(docs: DataFrame, text_col: str, stop_set: DataFrame, vocab_size: int = 5000, min_df: float = 2.0) -> Index:
    """Analyse and index a column of texts in one call.

    No key is needed: every row is a document of its own, repeated rows too, and gets a
    ``row_id``. The indexed rows keep the text.
    """
    numbered = docs.select(F.monotonically_increasing_id().alias("row_id"), text_col)
    return index_corpus(stem_bags(numbered, "row_id", text_col, stop_set, keep=(text_col,)), "row_id", vocab_size, min_df)


def index_tagged_texts(docs: DataFrame, text_col: str, stop_set: DataFrame, lexicon: DataFrame | None,
                       vocab_size: int = 5000, min_df: float = 2.0) -> Index:
    """Like :func:`index_texts` with only the texts' nouns and adjectives; all columns of ``docs`` stay.

    The numbered rows are checkpointed: a text is analysed without its row's other columns,
    and the bags meet their rows again by number.
    """
    numbered = checkpointed(docs.select(F.monotonically_increasing_id().alias("row_id"), "*"))
    bags = analysed_bags(numbered, "row_id", text_col, stop_set, lexicon)
    return index_corpus(numbered.join(bags, "row_id"), "row_id", vocab_size, min_df)


def _vector_arrays(vector_col: str, prefix: str) -> list:
    u = F.unwrap_udt(F.col(vector_col))
    empty_i, empty_v = F.array().cast("array<int>"), F.array().cast("array<double>")
    return [
        F.coalesce(u["indices"], empty_i).alias(f"{prefix}_indices"),
        F.coalesce(u["values"], empty_v).alias(f"{prefix}_values"),
    ]


def indexed_arrays(index: Index, *keep: str) -> DataFrame:
    """Rows with ``term_ids``, ``tf`` and ``tfidf`` as aligned arrays (empty, never NULL)."""
    rows = index.rows
    if not index.terms:
        return rows.select(index.id_col, *keep, "bow", F.array().cast("array<int>").alias("term_ids"),
                           F.array().cast("array<double>").alias("tf"), F.array().cast("array<double>").alias("tfidf"))
    tf_u, tfidf_u = F.unwrap_udt(F.col("vector_tf")), F.unwrap_udt(F.col("features"))
    return rows.select(
        index.id_col, *keep, "bow",
        tf_u["indices"].alias("term_ids"), tf_u["values"].alias("tf"), tfidf_u["values"].alias("tfidf"),
    )


def term_frequency_long(index: Index) -> DataFrame:
    """(id, term_id, tf) for every vocabulary term present in a document."""
    arrays = indexed_arrays(index)
    return arrays.select(index.id_col, F.explode(F.arrays_zip("term_ids", "tf")).alias("e")).select(
        index.id_col, F.col("e.term_ids").alias("term_id"), F.col("e.tf").alias("tf")
    )


def tfidf_long(index: Index) -> DataFrame:
    """(id, term_id, tfidf) aligned with :func:`term_frequency_long`; zero weights kept."""
    arrays = indexed_arrays(index)
    return arrays.select(index.id_col, F.explode(F.arrays_zip("term_ids", "tfidf")).alias("e")).select(
        index.id_col, F.col("e.term_ids").alias("term_id"), F.col("e.tfidf").alias("tfidf")
    )


def idf_table(index: Index) -> DataFrame:
    """(term_id, term, df, idf) for the vocabulary."""
    n = float(index.n_docs)
    return index.vocabulary.select(
        "term_id", "term", F.col("doc_freq").alias("df"),
        F.log((F.lit(n) + 1.0) / (F.col("doc_freq") + 1.0)).alias("idf"),
    )


def top_weighted_terms(index: Index, n: int = 5) -> DataFrame:
    """Each document's ``n`` heaviest vocabulary terms by TF-IDF, ties to the smaller id.

    Ranked inside each row (sort of a per-document array), so no shuffle is needed.
    """
    arrays = indexed_arrays(index)
    ranked = F.slice(
        F.array_sort(
            F.arrays_zip("term_ids", "tfidf"),
            lambda a, b: F.when(a["tfidf"] > b["tfidf"], -1).when(a["tfidf"] < b["tfidf"], 1)
            .when(a["term_ids"] < b["term_ids"], -1).when(a["term_ids"] > b["term_ids"], 1).otherwise(0),
        ),
        1, n,
    )
    picked = arrays.select(index.id_col, F.posexplode(ranked).alias("pos", "e"))
    vocab = index.vocabulary.select(F.col("term_id").alias("tid"), "term")
    return picked.join(F.broadcast(vocab), F.col("e.term_ids") == F.col("tid")).select(
        index.id_col, (F.col("pos") + 1).alias("rank"), "term", F.col("e.tfidf").alias("tfidf")
    )
