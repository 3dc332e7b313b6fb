"""Grouped term profiles: per product, per rating, per category, and bag-length histograms.

Every profile counts (group, term) pairs with a grouped count, which Spark aggregates
partially on the map side; a product holding a large share of all reviews therefore
sends one row per distinct term and map task into the shuffle, never all its
reviews. The per-group top-k uses ``row_number`` over a window with a rank filter,
which Spark turns into a partial group limit before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quire.operators.vocabulary import term_occurrences

RATINGS = (1.0, 2.0, 3.0, 4.0, 5.0)


def top_k_per_group(counts: DataFrame, group_cols: list[str], order: list[Column], k: int) -> DataFrame:
    """Keep the first ``k`` rows of each group by ``order``, numbered from 1 as ``rank``."""
    w = Window.partitionBy(*group_cols).orderBy(*order)
    return counts.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)


def top_terms_per_product(bags: DataFrame, k: int = 10) -> DataFrame:
    """(asin, rank, term, n_reviews): the stems in the most reviews of each product."""
    pairs = bags.where(F.col("asin").isNotNull()).select("asin", F.explode(F.array_distinct("bow")).alias("term"))
    counts = pairs.groupBy("asin", "term").agg(F.count(F.lit(1)).alias("n_reviews"))
    top = top_k_per_group(counts, ["asin"], [F.desc("n_reviews"), F.asc("term")], k)
    return top.select("asin", F.col("rank").cast("int"), "term", "n_reviews")


def vocabulary_by_rating(bags: DataFrame, k: int = 20) -> DataFrame:
    """(overall, rank, term, corpus_freq, doc_freq) for ratings 1.0 to 5.0."""
    rated = bags.where(F.col("overall").isin(*RATINGS))
    counts = term_occurrences(rated, keep=("overall",)).groupBy("overall", "term").agg(
        F.count(F.lit(1)).alias("corpus_freq"), F.count_if("first").alias("doc_freq")
    )
    top = top_k_per_group(counts, ["overall"], [F.desc("corpus_freq"), F.asc("term")], k)
    return top.select("overall", F.col("rank").cast("int"), "term", "corpus_freq", "doc_freq")


def vocabulary_by_category(bags: DataFrame, products: DataFrame, k: int = 20) -> DataFrame:
    """(category, rank, term, corpus_freq, n_reviews) over each category's reviews.

    Stems are first counted per product, then joined to the product's distinct
    categories, so the join carries one row per (product, term), not per review.
    """
    per_product_terms = (
        bags.where(F.col("asin").isNotNull())
        .select("asin", F.explode_outer("bow").alias("term"))
        .where(F.col("term").isNotNull())
        .groupBy("asin", "term").agg(F.count(F.lit(1)).alias("n"))
    )
    per_product_reviews = bags.where(F.col("asin").isNotNull()).groupBy("asin").agg(F.count(F.lit(1)).alias("reviews"))
    categories = products.select("asin", F.explode(F.array_distinct("categories")).alias("category")).where(
        F.col("category").isNotNull()
    )
    term_counts = (
        per_product_terms.join(categories, "asin")
        .groupBy("category", "term").agg(F.sum("n").alias("corpus_freq"))
    )
    category_reviews = per_product_reviews.join(categories, "asin").groupBy("category").agg(
        F.sum("reviews").alias("n_reviews")
    )
    top = top_k_per_group(term_counts, ["category"], [F.desc("corpus_freq"), F.asc("term")], k)
    return top.join(category_reviews, "category").select(
        "category", F.col("rank").cast("int"), "term", F.col("corpus_freq").cast("bigint"),
        F.col("n_reviews").cast("bigint"),
    )


def bag_length_histogram(bags: DataFrame) -> DataFrame:
    """Reviews and stems per power-of-two bucket of bag length (bucket 0 for empty bags)."""
    n = F.size("bow")
    # floor(log2(n)) + 1 is the length of n in binary, computed exactly.
    bucket = F.when(n == 0, 0).otherwise(F.length(F.bin(n)))
    return (
        bags.select(bucket.alias("bucket"), n.alias("n"))
        .groupBy("bucket")
        .agg(F.count(F.lit(1)).alias("n_reviews"), F.sum("n").cast("bigint").alias("n_stems"))
        .select(
            F.col("bucket").cast("int"),
            F.when(F.col("bucket") == 0, 0).otherwise(F.expr("shiftleft(1L, bucket - 1)")).cast("bigint").alias("lo"),
            F.when(F.col("bucket") == 0, 0).otherwise(F.expr("shiftleft(1L, bucket) - 1")).cast("bigint").alias("hi"),
            "n_reviews", "n_stems",
        )
    )
