"""Vocabulary, term counts, IDF and TF-IDF on a five-bag corpus with known values."""

import math

import pytest
from pyspark.sql import functions as F

from quire.operators import features
from quire.operators.vocabulary import vocabulary_diff, vocabulary_fit

BAGS = [
    (1, ["dragon", "dragon", "dragon", "sword", "stori"]),
    (2, ["dragon", "dragon", "sword", "stori"]),
    (3, ["murder", "murder", "stori", "clue"]),
    (4, ["murder", "stori"]),
    (5, []),
]


@pytest.fixture()
def bags(spark):
    return spark.createDataFrame(BAGS, "doc_id long, bow array<string>")


def test_vocabulary_ranks_by_occurrences_then_term(bags):
    rows = [tuple(r) for r in vocabulary_fit(bags, 5000, 2.0).orderBy("term_id").collect()]
    assert rows == [(0, "dragon", 5, 2), (1, "stori", 4, 4), (2, "murder", 3, 2), (3, "sword", 2, 2)]


def test_vocabulary_min_df_as_fraction_and_as_count(bags):
    assert [r["term"] for r in vocabulary_fit(bags, 5000, 0.5).collect()] == ["stori"]
    assert vocabulary_fit(bags, 5000, 5.0).count() == 0
    assert [r["term"] for r in vocabulary_fit(bags, 2, 2.0).orderBy("term_id").collect()] == ["dragon", "stori"]


def test_vocabulary_does_not_depend_on_layout(bags):
    a = vocabulary_fit(bags.repartition(1), 3, 2.0).collect()
    b = vocabulary_fit(bags.repartition(5, "doc_id"), 3, 2.0).collect()
    assert sorted(map(tuple, a)) == sorted(map(tuple, b))


def test_term_counts_and_tfidf_values(bags):
    index = features.index_corpus(bags, "doc_id", 5000, 2.0)
    assert index.n_docs == 5
    tf = {(r["doc_id"], r["term_id"]): r["tf"] for r in features.term_frequency_long(index).collect()}
    assert tf == {(1, 0): 3.0, (1, 1): 1.0, (1, 3): 1.0, (2, 0): 2.0, (2, 1): 1.0, (2, 3): 1.0,
                  (3, 1): 1.0, (3, 2): 2.0, (4, 1): 1.0, (4, 2): 1.0}
    w = {(r["doc_id"], r["term_id"]): round(r["tfidf"], 6) for r in features.tfidf_long(index).collect()}
    assert w[(1, 0)] == 2.079442 and w[(1, 1)] == 0.182322 and w[(1, 3)] == 0.693147
    assert w[(3, 2)] == 1.386294 and w[(4, 2)] == 0.693147
    idf = {r["term"]: (r["df"], round(r["idf"], 6)) for r in features.idf_table(index).collect()}
    assert idf == {"dragon": (2, 0.693147), "stori": (4, 0.182322), "murder": (2, 0.693147), "sword": (2, 0.693147)}
    arrays = {r["doc_id"]: r for r in features.indexed_arrays(index).collect()}
    assert arrays[5]["term_ids"] == [] and arrays[5]["tf"] == [] and arrays[5]["tfidf"] == []
    assert arrays[3]["term_ids"] == [1, 2]
    index.release()


def test_tfidf_keywords_rank_by_weight_then_id(bags):
    index = features.index_corpus(bags, "doc_id", 5000, 2.0)
    rows = [(r["doc_id"], r["rank"], r["term"]) for r in features.top_weighted_terms(index, 2).collect()]
    assert sorted(rows) == [(1, 1, "dragon"), (1, 2, "sword"), (2, 1, "dragon"), (2, 2, "sword"),
                            (3, 1, "murder"), (3, 2, "stori"), (4, 1, "murder"), (4, 2, "stori")]


def test_zero_weight_terms_are_kept(spark):
    same = spark.createDataFrame([(i, ["every", "word"]) for i in range(3)], "doc_id long, bow array<string>")
    index = features.index_corpus(same, "doc_id", 10, 2.0)
    weights = [r["tfidf"] for r in features.tfidf_long(index).collect()]
    assert len(weights) == 6 and all(abs(x - math.log(4 / 4)) < 1e-12 for x in weights)


def test_vocabulary_diff(spark):
    old = spark.createDataFrame([(0, "a"), (1, "b"), (2, "c")], "term_id int, term string")
    new = spark.createDataFrame([(0, "a"), (1, "c"), (2, "d")], "term_id int, term string")
    got = {r["term"]: (r["old_id"], r["new_id"], r["change"]) for r in vocabulary_diff(old, new).collect()}
    assert got == {"b": (1, None, "removed"), "c": (2, 1, "moved"), "d": (None, 2, "added")}


def test_texts_are_indexed_in_one_call_without_a_key(spark):
    docs = spark.createDataFrame([("A brave dragon",), ("A brave dragon",), ("The dragon",), (None,)], "body string")
    stops = spark.createDataFrame([("a",), ("the",)], "word string")
    index = features.index_texts(docs, "body", stops)
    assert [(r["term"], r["doc_freq"]) for r in index.vocabulary.orderBy("term_id").collect()] == [("dragon", 3), ("brave", 2)]
    assert index.n_docs == index.rows.select("row_id").distinct().count() == 4
    index.release()


def test_tagged_texts_keep_their_rows(spark):
    rows = [("A brave dragon sleeps.", 5.0), ("A brave dragon sleeps.", 5.0), ("The dragon", None), (None, 1.0), (" ", 2.0)]
    stops = spark.createDataFrame([("a",), ("the",)], "word string")
    index = features.index_tagged_texts(spark.createDataFrame(rows, "body string, stars double"), "body", stops, None)
    found = features.indexed_arrays(index, "body", "stars").collect()
    assert sorted(((r["body"], r["stars"]) for r in found), key=str) == sorted(rows, key=str)
    assert all(r["bow"] == r["term_ids"] == r["tf"] == [] for r in found if not (r["body"] or "").strip())
    assert len({str((r["bow"], r["term_ids"], r["tfidf"])) for r in found if r["stars"] == 5.0}) == 1
    assert {r["term"]: r["doc_freq"] for r in index.vocabulary.collect()}["dragon"] == 3
    index.release()


def test_each_bag_is_sorted_once(bags, capsys):
    vocabulary_fit(bags).explain("simple")
    assert capsys.readouterr().out.count("array_sort(") == 1
