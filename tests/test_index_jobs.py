"""Jobs that show parts of the index or fit several models on it."""

from __future__ import annotations

import os

from quire.plans import indexing, modelling
from quire.plans.corpus import received_corpus


def test_sample_rows_are_the_first_and_equal_the_index(spark, small):
    whole = {r.review_id: r for r in indexing.index_reviews(spark, small).collect()}
    first = sorted(whole.values(), key=lambda r: (r.overall is None, r.overall, r.review_id))[:7]
    assert indexing.indexed_sample_rows(spark, small, 7, "overall").collect() == first
    assert all(whole[r.review_id] == r for r in indexing.indexed_sample_rows(spark, small).collect())


def test_head_and_stored_copy_of_the_vocabulary(spark, small, scratch_dir):
    whole = {r.term_id: r.term for r in indexing.vocabulary_fit(spark, small).collect()}
    head = indexing.vocabulary_head(spark, small).collect()
    assert [(r.term_id, r.term) for r in head] == sorted(whole.items())[:50]
    for _ in range(2):  # a second run replaces the first copy
        saved = indexing.vocabulary_save_load(spark, small, os.path.join(scratch_dir, "vocabulary")).collect()
        assert {r.term_id: r.term for r in saved} == whole and len(saved) == len(whole)


def test_sweep_describes_every_model(spark, small):
    rows = modelling.lda_sweep(spark, small).collect()
    assert sorted((r.k, r.topic) for r in rows) == [(k, topic) for k in (5, 10, 20) for topic in range(k)]
    for row in rows:
        assert len(set(row.termIndices)) == 20 and row.termWeights == sorted(row.termWeights, reverse=True)


def test_one_gzipped_file_is_spread(spark, small, scratch_dir):
    path = os.path.join(scratch_dir, "corpus")
    reviews = spark.read.parquet(f"{small}/reviews.parquet").selectExpr("review_id AS reviewId", "review_text AS reviewText")
    reviews.coalesce(1).write.json(path, compression="gzip")
    found = received_corpus(spark, path)
    assert found.rdd.getNumPartitions() >= spark.sparkContext.defaultParallelism and found.count() == reviews.count()
