"""Grouping of spelling variants: words that differ by one inserted, deleted or replaced letter.

One such change moves a word's letter counts by at most two places: it takes a letter away,
adds one, or does both. The alphabet is dealt into four parts, so at least two of them keep
their letters exactly. Every word is filed once for each pair of parts, under the letters it
has there, and near words meet in at least one file. As the change also leaves one half of
the word as it was, files are split by the first and by the last half. Words that meet are
compared letter by letter, so the files only decide what is compared, never what is near.
"""

from __future__ import annotations

from collections.abc import Callable
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quire.session import checkpointed

PARTS = 4


def letter_runs(docs: DataFrame) -> DataFrame:
    """Return ``(doc_id, word)``: all runs of Latin letters of the texts, A to Z lower-cased, repeats included.

    A null text has none.
    """
    lower = F.translate("text", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return docs.select("doc_id", F.explode(F.regexp_extract_all(lower, F.lit("[a-zÀ-ÿ]+"), F.lit(0))).alias("word"))


def _in_part(part: int) -> Callable[[Column], Column]:
    return lambda letter: F.ascii(letter) % PARTS == part


def _files(shorter: Column) -> Column:
    """Where a word is filed to meet words when the shorter of two has ``shorter`` letters."""
    parts = [F.filter("letters", _in_part(part)) for part in range(PARTS)]
    half = F.floor(shorter / 2).cast("int")
    halves = [F.substring("word", F.lit(1), half), F.substring("word", -half, half)]
    return F.array(*[
        F.xxhash64(F.lit(10 * kept[0] + kept[1]), F.lit(side), shorter, text, *[parts[p] for p in kept])
        for kept in combinations(range(PARTS), 2) for side, text in enumerate(halves)
    ])


def near_words(vocabulary: DataFrame) -> DataFrame:
    """Return ``(word, n, near, near_n)`` for all ordered pairs of words of ``(word, n)`` that are one change apart."""
    letters = F.array_sort(F.regexp_extract_all("word", F.lit("(?s)."), F.lit(0)))
    known = vocabulary.select("word", "n", F.length("word").alias("size"), letters.alias("letters"))
    one = known.select("word", "n", "size", F.explode(_files(F.col("size"))).alias("file"))
    sizes = known.withColumn("shorter", F.explode(F.array("size", F.col("size") - 1)))
    other = sizes.select(
        F.col("word").alias("near"), F.col("n").alias("near_n"), F.col("size").alias("near_size"),
        F.explode(_files(F.col("shorter"))).alias("file"),
    )
    once = (F.col("near_size") > F.col("size")) | (F.col("near") > F.col("word"))
    met = one.join(other, "file").where(once & (F.levenshtein("word", "near", 1) == 1))
    pairs = met.select("word", "n", "near", "near_n").distinct()
    both = F.array(F.struct("word", "n", "near", "near_n"), F.struct(
        F.col("near").alias("word"), F.col("near_n").alias("n"), F.col("word").alias("near"), F.col("n").alias("near_n")))
    return pairs.select(F.explode(both).alias("pair")).select("pair.*")


def _roots(forms: DataFrame, steps: int) -> DataFrame:
    """Follow ``(word, form)`` to the last form, at most ``steps`` of them. Each round doubles the distance."""
    roots, reach = forms.select("word", F.col("form").alias("root")), 1
    while reach < steps:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        roots = checkpointed(roots.join(further, "root", "left").select("word", F.coalesce("further", "root").alias("root")))
        reach *= 2
    return roots


def spelling_variants(words: DataFrame, min_length: int = 6, min_count: int = 5, ratio: int = 5) -> DataFrame:
    """Return ``(word, form, root, n, n_near, form_n)`` for the frequent words among ``words(word)``, one row for each use.

    A word's ``form`` is its most frequent near word (of equals the first by code points) if that
    is at least ``ratio`` times as frequent, and ``root`` is where following forms ends: the word
    itself if it has none. ``n_near`` counts near words. Null words and words shorter than
    ``min_length`` or rarer than ``min_count`` are left out. ``ratio`` must be 2 or more.
    """
    if ratio < 2:
        raise ValueError("forms could follow each other in a circle")
    long_enough = words.select("word").where(F.length("word") >= min_length)
    vocabulary = checkpointed(long_enough.groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= min_count))
    best = F.min(F.struct((-F.col("near_n")).alias("less"), "near"))
    near = near_words(vocabulary).groupBy("word").agg(F.count("*").alias("n_near"), best.alias("best"))
    fits = -F.col("best.less") >= ratio * F.col("n")
    rated = checkpointed(vocabulary.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(fits, F.col("best.near")).alias("form"), F.when(fits, -F.col("best.less")).alias("form_n"),
    ))
    most, steps = vocabulary.agg(F.max("n")).first()[0] or 0, 0
    while max(min_count, 1) * ratio ** (steps + 1) <= most:
        steps += 1
    roots = _roots(rated.where("form IS NOT NULL"), steps)
    return rated.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
