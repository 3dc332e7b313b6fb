"""Vocabulary selection and comparison.

Term statistics come from one explode of the bags. Each bag is sorted in-row so the
first occurrence of a term can be flagged without a second grouping; the grouped
count is then aggregated partially on the map side, so a very frequent term costs one
row per map task in the shuffle.

The chosen terms are numbered by (corpus frequency descending, term ascending), which
makes the vocabulary independent of partitioning. Only ``vocab_size`` rows reach the
numbering window, after a top-k.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def term_occurrences(bags: DataFrame, bag_col: str = "bow", keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per term occurrence: (*keep, term, first), ``first`` marking a bag's first copy of the term.

    The sorted bag is a column of its own, so each bag is sorted once; every element is
    then paired with its predecessor.
    """
    ordered = bags.select(*keep, F.array_sort(bag_col).alias("ordered"))
    previous = F.slice(F.concat(F.array(F.lit(None).cast("string")), F.col("ordered")), 1, F.size("ordered"))
    marked = F.transform(
        F.arrays_zip(F.col("ordered").alias("t"), previous.alias("p")),
        lambda e: F.struct(e["t"].alias("term"), (e["p"].isNull() | (e["t"] != e["p"])).alias("first")),
    )
    return ordered.select(*keep, F.explode(marked).alias("e")).select(*keep, "e.term", "e.first")


def term_stats(bags: DataFrame, bag_col: str = "bow") -> DataFrame:
    """Per term: corpus_freq (occurrences) and doc_freq (bags holding it)."""
    return term_occurrences(bags, bag_col).groupBy("term").agg(
        F.count(F.lit(1)).alias("corpus_freq"), F.count_if("first").alias("doc_freq")
    )


def min_doc_count(min_df: float, n_docs: int | None) -> float:
    """A minimum document frequency: a count when >= 1, else a fraction of ``n_docs``."""
    if min_df >= 1:
        return float(min_df)
    if n_docs is None:
        raise ValueError("a fractional min_df needs the number of documents")
    return min_df * n_docs


def vocabulary_fit(bags: DataFrame, vocab_size: int = 5000, min_df: float = 2.0,
                   n_docs: int | None = None, bag_col: str = "bow") -> DataFrame:
    """(term_id, term, corpus_freq, doc_freq) for the chosen terms, ids dense from 0."""
    if min_df < 1 and n_docs is None:
        n_docs = bags.count()
    threshold = min_doc_count(min_df, n_docs)
    order = [F.desc("corpus_freq"), F.asc("term")]
    top = (
        term_stats(bags, bag_col)
        .where(F.col("doc_freq") >= threshold)
        .orderBy(*order)
        .limit(vocab_size)
    )
    numbered = top.withColumn("term_id", (F.row_number().over(Window.orderBy(*order)) - 1).cast("int"))
    return numbered.select("term_id", "term", "corpus_freq", "doc_freq")


def vocabulary_diff(old: DataFrame, new: DataFrame) -> DataFrame:
    """Terms whose id changed between two vocabularies: added, removed or moved."""
    joined = old.select("term", F.col("term_id").alias("old_id")).join(
        new.select("term", F.col("term_id").alias("new_id")), "term", "full_outer"
    )
    change = (
        F.when(F.col("old_id").isNull(), "added")
        .when(F.col("new_id").isNull(), "removed")
        .otherwise("moved")
    )
    return joined.where(~F.col("old_id").eqNullSafe(F.col("new_id"))).select(
        "term", "old_id", "new_id", change.alias("change")
    )
