"""Approximate profiles that stay cheap for the largest groups.

Each uses a mergeable sketch as the aggregation buffer (HyperLogLog for distinct
counts, Greenwald-Khanna summaries for quantiles, Misra-Gries summaries for frequent terms), so partial aggregates are merged
after the shuffle and no group is ever materialised in one task.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quire.operators.profiles import RATINGS

MERGED_FIRST = 64  # groups of tasks whose summaries are merged on their own


def approx_distinct_terms(bags: DataFrame, group_col: str = "asin", log2_cells: int = 12) -> DataFrame:
    """(group, n_reviews, approx_distinct): documents per group and an estimate of its distinct stems.

    The HyperLogLog sketch of a group with few stems is a short list; it grows to at most
    ``2 ** log2_cells`` cells, for a standard error of about 1.6% with 12. Documents are
    counted in the same pass. Groups whose bags are all empty keep their row with 0.
    """
    terms = bags.where(F.col(group_col).isNotNull()).select(
        group_col, F.posexplode_outer(F.array_distinct("bow")).alias("place", "term")
    )
    return terms.groupBy(group_col).agg(
        F.count_if(F.coalesce("place", F.lit(0)) == 0).alias("n_reviews"),
        F.hll_sketch_estimate(F.hll_sketch_agg("term", F.lit(log2_cells))).alias("approx_distinct"),
    )


def approx_length_quantiles(bags: DataFrame, quantiles=(0.5, 0.9, 0.99), accuracy: int = 10_000) -> DataFrame:
    """(overall, n_reviews, p50, p90, p99): bag-length quantiles per rating 1.0 to 5.0.

    The rank error of ``percentile_approx`` is at most n / ``accuracy``.
    """
    rated = bags.where(F.col("overall").isin(*RATINGS)).select("overall", F.size("bow").alias("n"))
    agg = rated.groupBy("overall").agg(
        F.count(F.lit(1)).alias("n_reviews"),
        F.percentile_approx("n", list(quantiles), accuracy).alias("q"),
    )
    names = [f"p{int(round(q * 100))}" for q in quantiles]
    return agg.select("overall", "n_reviews", *[F.col("q")[i].cast("bigint").alias(nm) for i, nm in enumerate(names)])


def heavy_terms(bags: DataFrame, share: float = 0.001, slack: float = 0.1) -> DataFrame:
    """(term, approx_count): stems making up at least ``share`` of all stem occurrences, in one pass.

    Every such stem is found, and none that makes up less than ``1 - slack`` of ``share``. Counts
    are off by at most ``slack * share`` of all occurrences. Each task keeps a summary of its most
    frequent stems and only summaries are shuffled, so rare stems cost nothing however many
    there are. They are merged in groups first, which keeps the last merge short.
    """
    # A summary of n stems misses a count by at most 3.5 / n of all occurrences; half the slack is left for it.
    tracked = math.ceil(3.5 / (share * slack / 2))
    least = share * (1 - slack / 2)
    # A plain explode would add a filter on the bag that repeats the text analysis.
    terms = bags.select(F.explode_outer("bow").alias("term"), (F.spark_partition_id() % MERGED_FIRST).alias("part"))
    parts = terms.where(F.col("term").isNotNull()).groupBy("part").agg(
        F.expr(f"approx_top_k_accumulate(term, {tracked})").alias("summary"), F.count("*").alias("n")
    )
    # Grouped by a constant: without any summary there is then no row, where a plain merge would fail.
    whole = parts.groupBy(F.lit("all")).agg(F.expr(f"approx_top_k_combine(summary, {tracked})").alias("summary"), F.sum("n").alias("n"))
    found = F.explode(F.expr(f"approx_top_k_estimate(summary, {math.ceil(1 / least)})"))
    return whole.select(found.alias("top"), "n").where(F.col("top.count") >= least * F.col("n")).select(
        F.col("top.item").alias("term"), F.col("top.count").alias("approx_count")
    )
