"""Two-word phrases that occur far more often than chance.

Each neighbouring pair of words is weighed by its log-likelihood ratio (Dunning, 1993): how
much better the counts fit a dependence of the two words than their independence.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quire.functions.udfs import stem_words
from quire.operators.analysis import folded
from quire.session import broadcast_if_small, ship_package, stored

# Two runs of letters with only white space between them; neither touches a digit, an
# apostrophe or a hyphen. Looking ahead finds pairs that overlap, too.
WORD_PAIR = r"(?<![a-z0-9'-])(?=([a-z]++\s++[a-z]++)(?![0-9'-]))"
SIGNIFICANT = 10.83  # chi-squared at one degree of freedom, 0.1%


def stem_pairs(docs: DataFrame, text_col: str, stop_set: DataFrame) -> DataFrame:
    """One row for each document with pairs: ``pairs``, sorted, each as its two stems with '-' between.

    Pairs with a stem in the stop list are left out. The list is kept by hand and does not grow.
    """
    ship_package(docs.sparkSession)
    stops = [r["word"] for r in stop_set.where("word IS NOT NULL").select("word").collect()]
    found = docs.select(F.regexp_extract_all(F.lower(folded(text_col)), F.lit(WORD_PAIR), F.lit(1)).alias("found"))
    words = found.where(F.size("found") > 0).select(F.flatten(F.transform("found", lambda p: F.split(p, r"\s+"))).alias("words"))
    stems = words.select(stem_words("words").alias("stems"))
    kept = F.transform(F.sequence(F.lit(0), F.size("stems") - 2, F.lit(2)), lambda i: F.when(
        ~F.get("stems", i).isin(stops) & ~F.get("stems", i + 1).isin(stops),
        F.concat_ws("-", F.get("stems", i), F.get("stems", i + 1)),
    ))
    return stems.select(F.sort_array(F.array_compact(kept)).alias("pairs"))


def _log_ratio(n: Column, first: Column, second: Column, total: Column) -> Column:
    """Twice the sum of O * ln(O / E) over the four cells of a pair's table; empty cells add nothing."""
    cells = [(n, first, second), (first - n, first, total - second), (second - n, total - first, second),
             (total - first - second + n, total - first, total - second)]
    parts = [F.when(o > 0, o * (F.log(o) + F.log(total) - F.log(a) - F.log(b))).otherwise(0.0) for o, a, b in cells]
    return 2 * sum(parts[1:], parts[0])


def significant_phrases(docs: DataFrame, text_col: str, stop_set: DataFrame, least_docs: int = 2,
                        least_score: float = SIGNIFICANT) -> DataFrame:
    """``(phrase, n, doc_freq, score)`` of the pairs of stems that attract each other.

    ``n`` counts all occurrences, ``doc_freq`` the documents. Each row of ``docs`` is a document;
    null and empty texts hold no pairs. Pairs are added up within each task before the shuffle, so
    a very common pair costs one row a task; texts are read once.
    """
    pairs = stem_pairs(docs, text_col, stop_set)
    # In a sorted list, a pair that differs from the one before it is new to the document.
    marked = F.transform("pairs", lambda p, i: F.struct(
        p.alias("phrase"), F.when((i > 0) & (F.get("pairs", i - 1) == p), 0).otherwise(1).alias("opens")))
    counts = stored(
        pairs.select(F.explode(marked).alias("p")).groupBy("p.phrase").agg(
            F.count(F.lit(1)).alias("n"), F.sum("p.opens").alias("doc_freq")
        ).select("*", F.substring_index("phrase", "-", 1).alias("a"), F.substring_index("phrase", "-", -1).alias("b")),
        "word-pairs",
    )
    firsts = counts.groupBy("a").agg(F.sum("n").alias("first"))
    seconds = counts.groupBy("b").agg(F.sum("n").alias("second"))
    total = counts.agg(F.sum("n")).first()[0] or 0
    common = counts.where(F.col("doc_freq") >= least_docs)
    both = common.join(broadcast_if_small(firsts), "a").join(broadcast_if_small(seconds), "b")
    # Products of counts can exceed 64 bits.
    exact = {c: F.col(c).cast("decimal(19,0)") for c in ("n", "first", "second")}
    attracted = both.where(exact["n"] * F.lit(total).cast("decimal(19,0)") > exact["first"] * exact["second"])
    score = _log_ratio(*[F.col(c).cast("double") for c in ("n", "first", "second")], F.lit(float(total)))
    return attracted.select("phrase", "n", "doc_freq", score.alias("score")).where(F.col("score") >= least_score)
