"""Topic models on a corpus with planted topics, and the laws of their descriptions."""

import hashlib

import pytest
from pyspark.sql import functions as F

from quire.operators import features, topics


def planted_bags():
    # 600 made-up documents of 40 tokens; a document's tokens all share one letter.
    rows = []
    for i in range(600):
        letter = "abc"[i % 3]
        toks = [f"{letter}{int(hashlib.md5(f'{i}:{j}'.encode()).hexdigest()[:8], 16) % 20:02d}" for j in range(40)]
        rows.append((i, toks))
    return rows


@pytest.fixture(scope="module")
def planted(spark):
    bags = spark.createDataFrame(planted_bags(), "doc_id long, bow array<string>")
    index = features.index_corpus(bags, "doc_id", 5000, 2.0)
    data = topics.fixed_layout(index.rows, "doc_id", "features", 4)
    return index, data


def letters_of(model, terms):
    return [{terms[i][0] for i in row["termIndices"]} for row in topics.describe(model, 20).collect()]


def test_three_planted_topics_are_recovered_exactly(spark, planted):
    index, data = planted
    assert sorted(map(sorted, letters_of(topics.lda_fit(data, 3, 10, 42), index.terms))) == [["a"], ["b"], ["c"]]


@pytest.mark.parametrize("features_col", ["features", "vector_tf"])
def test_five_topics_give_every_planted_letter_a_pure_topic(spark, planted, features_col):
    index, _ = planted
    data = topics.fixed_layout(index.rows, "doc_id", features_col, 4)
    found = letters_of(topics.lda_fit(data, 5, 10, 42, features_col=features_col), index.terms)
    pure = {next(iter(s)) for s in found if len(s) == 1}
    assert pure == {"a", "b", "c"}


def test_description_laws_and_matrix(spark, planted):
    index, data = planted
    model = topics.lda_fit(data, 5, 10, 42)
    described = topics.describe(model, 20).collect()
    assert sorted(r["topic"] for r in described) == list(range(5))
    for r in described:
        ids, w = r["termIndices"], r["termWeights"]
        assert len(ids) == 20 and len(set(ids)) == 20
        assert all(0 <= i < len(index.terms) for i in ids)
        assert all(a >= b for a, b in zip(w, w[1:])) and all(x > 0 for x in w)
    matrix = topics.topic_term_weights(model)
    sums = matrix.groupBy("topic").agg(F.sum("weight").alias("s"), F.count("*").alias("n")).collect()
    assert all(abs(r["s"] - 1) < 1e-6 and r["n"] == len(index.terms) for r in sums)


def test_fits_on_a_fixed_layout_repeat(spark, planted):
    _, data = planted
    a = topics.describe(topics.lda_fit(data, 5, 10, 42), 20).orderBy("topic").collect()
    b = topics.describe(topics.lda_fit(data, 5, 10, 42), 20).orderBy("topic").collect()
    assert [r["termWeights"] for r in a] == [r["termWeights"] for r in b]


def test_mixtures_and_dominant_topic(spark, planted):
    index, data = planted
    model = topics.lda_fit(data, 5, 10, 42)
    extra = spark.createDataFrame([(9999, [])], "doc_id long, bow array<string>")
    from pyspark.ml.feature import CountVectorizerModel

    empty = CountVectorizerModel.from_vocabulary(index.terms, inputCol="bow", outputCol="features").transform(extra)
    rows = index.rows.select("doc_id", "features").unionByName(empty.select("doc_id", "features"))
    mix = topics.topic_mixtures(model, rows, "doc_id")
    for r in mix.collect():
        assert len(r["mix"]) == 5 and abs(sum(r["mix"]) - 1) < 1e-6 and min(r["mix"]) >= 0
    dom = {r["doc_id"]: r for r in topics.dominant_topic(mix, "doc_id").collect()}
    assert all(0 <= r["topic"] <= 4 and 0.2 - 1e-12 <= r["share"] <= 1 for r in dom.values())
    alpha = [float(a) for a in model.estimatedDocConcentration()]
    assert dom[9999]["topic"] == alpha.index(max(alpha))
    profile = topics.mean_mixture(mix.withColumn("g", F.col("doc_id") % 2), "g", 5).collect()
    assert all(abs(sum(r["mix"]) - 1) < 1e-6 for r in profile)


def test_topic_trends_shares_sum_to_one(spark):
    import datetime as dt

    rows = [(1, dt.date(2016, 1, 3), 0), (2, dt.date(2016, 1, 20), 1), (3, dt.date(2016, 1, 21), 1),
            (4, dt.date(2016, 2, 1), 4), (5, None, 2)]
    dominant = spark.createDataFrame(rows, "review_id long, review_date date, topic int")
    got = {(r["month"], r["topic"]): (r["n_reviews"], round(r["share"], 9))
           for r in topics.topic_trends(dominant, "review_date").collect()}
    assert got == {(dt.date(2016, 1, 1), 0): (1, round(1 / 3, 9)), (dt.date(2016, 1, 1), 1): (2, round(2 / 3, 9)),
                   (dt.date(2016, 2, 1), 4): (1, 1.0)}
