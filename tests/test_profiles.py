"""Grouped profiles and sketches against brute-force counts over the odd tables' bags."""

import collections
import math
import os

import pytest
from pyspark.sql import functions as F

from quire.operators import analysis, corpus, profiles, sketches


@pytest.fixture(scope="module")
def bags(spark, data_root):
    odd = os.path.join(data_root, "odd")
    current = corpus.current_reviews(spark.read.parquet(os.path.join(odd, "reviews.parquet")))
    stops = analysis.stop_word_set(spark.read.parquet(os.path.join(odd, "stop_words.parquet")))
    out = analysis.stem_bags(current, "review_id", "review_text", stops, keep=("asin", "overall")).persist()
    return out, [r.asDict() for r in out.collect()]


def test_stem_bags_keep_every_review_and_drop_stems_in_the_stop_set(spark, data_root, bags):
    df, rows = bags
    odd = os.path.join(data_root, "odd")
    ids = spark.read.parquet(os.path.join(odd, "reviews.parquet")).select("review_id").distinct().count()
    assert len(rows) == ids and all(r["bow"] is not None for r in rows)
    stops = {r["word"] for r in analysis.stop_word_set(spark.read.parquet(os.path.join(odd, "stop_words.parquet"))).collect()}
    assert not any(t in stops for r in rows for t in r["bow"])


def test_top_terms_per_product(bags):
    df, rows = bags
    got = {(r["asin"], r["rank"]): (r["term"], r["n_reviews"]) for r in profiles.top_terms_per_product(df, 10).collect()}
    counts = collections.defaultdict(collections.Counter)
    for r in rows:
        if r["asin"] is not None:
            counts[r["asin"]].update(set(r["bow"]))
    expected = {}
    for asin, c in counts.items():
        for i, (t, n) in enumerate(sorted(c.items(), key=lambda kv: (-kv[1], kv[0]))[:10]):
            expected[(asin, i + 1)] = (t, n)
    assert got == expected


def test_vocabulary_by_rating(bags):
    df, rows = bags
    got = {(r["overall"], r["rank"]): (r["term"], r["corpus_freq"], r["doc_freq"])
           for r in profiles.vocabulary_by_rating(df, 20).collect()}
    occ, docs = collections.defaultdict(collections.Counter), collections.defaultdict(collections.Counter)
    for r in rows:
        if r["overall"] in (1.0, 2.0, 3.0, 4.0, 5.0):
            occ[r["overall"]].update(r["bow"])
            docs[r["overall"]].update(set(r["bow"]))
    expected = {}
    for g, c in occ.items():
        for i, (t, n) in enumerate(sorted(c.items(), key=lambda kv: (-kv[1], kv[0]))[:20]):
            expected[(g, i + 1)] = (t, n, docs[g][t])
    assert got == expected


def test_histogram(bags):
    df, rows = bags
    got = {r["bucket"]: tuple(r)[1:] for r in profiles.bag_length_histogram(df).collect()}
    expected = collections.defaultdict(lambda: [0, 0])
    for r in rows:
        n = len(r["bow"])
        b = 0 if n == 0 else n.bit_length()
        expected[b][0] += 1
        expected[b][1] += n
    assert got == {b: ((0 if b == 0 else 2 ** (b - 1)), (0 if b == 0 else 2 ** b - 1), v[0], v[1])
                   for b, v in expected.items()}


def test_sketches_stay_within_their_bounds(bags):
    df, rows = bags
    exact = collections.defaultdict(set)
    n_reviews = collections.Counter()
    for r in rows:
        if r["asin"] is not None:
            exact[r["asin"]].update(r["bow"])
            n_reviews[r["asin"]] += 1
    approx = {r["asin"]: r for r in sketches.approx_distinct_terms(df, "asin").collect()}
    assert set(approx) == set(n_reviews)
    for asin, r in approx.items():
        e = len(exact[asin])
        assert r["n_reviews"] == n_reviews[asin]
        assert abs(r["approx_distinct"] - e) <= 0.15 * e and (e > 0 or r["approx_distinct"] == 0)
    lengths = collections.defaultdict(list)
    for r in rows:
        if r["overall"] in (1.0, 2.0, 3.0, 4.0, 5.0):
            lengths[r["overall"]].append(len(r["bow"]))
    for r in sketches.approx_length_quantiles(df).collect():
        xs = lengths[r["overall"]]
        n = len(xs)
        assert r["n_reviews"] == n
        for q, v in ((0.5, r["p50"]), (0.9, r["p90"]), (0.99, r["p99"])):
            assert sum(x <= v for x in xs) >= (q - 0.01) * n and sum(x >= v for x in xs) >= (1 - q - 0.01) * n
    total = collections.Counter(t for r in rows for t in r["bow"])
    T = sum(total.values())
    heavy = {r["term"]: r["approx_count"] for r in sketches.heavy_terms(df, 0.001).collect()}
    assert {t for t, c in total.items() if c >= 0.001 * T} <= set(heavy)
    assert all(total[t] >= 0.0009 * T and abs(c - total[t]) <= 0.0001 * T for t, c in heavy.items())


def test_heavy_terms_among_very_many_rare_ones(spark):
    bags = spark.range(40_000, numPartitions=9).select(F.array(
        F.concat(F.lit("rare"), "id"), F.concat(F.lit("too"), "id"), F.concat(F.lit("often"), F.col("id") % 300),
        F.when(F.col("id") % 250 < 1, "edge").otherwise(F.concat(F.lit("x"), "id")),
    ).alias("bow"))
    counts = {r.term: r["count"] for r in bags.select(F.explode("bow").alias("term")).groupBy("term").count().collect()}
    found = {r.term: r.approx_count for r in sketches.heavy_terms(bags, 0.001).collect()}
    assert {t for t, n in counts.items() if n >= 160} <= set(found)
    assert all(counts[t] >= 144 and abs(n - counts[t]) <= 16 for t, n in found.items())
    assert "edge" in found and sketches.heavy_terms(bags.limit(0)).collect() == []
    assert sketches.heavy_terms(bags.select(F.array().cast("array<string>").alias("bow"))).collect() == []
