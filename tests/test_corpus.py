"""Current versions, counts, reports, sampling and JSON round trips on odd rows."""

import datetime as dt
import gzip
import os

import duckdb
import pytest
from pyspark.sql import functions as F

from quire.operators import corpus, inspect, merge
from quire.plans.corpus import received_corpus

T0 = dt.datetime(2016, 1, 1)


def reviews_frame(spark, rows):
    schema = ("review_id long, reviewer_id string, asin string, reviewer_name string, helpful array<long>, "
              "review_text string, overall double, summary string, unix_review_time long, review_time string, "
              "ingested_at timestamp")
    return spark.createDataFrame(rows, schema)


def row(rid, text, overall, ingested, asin="A1", t=1451606400):
    return (rid, "RV1", asin, None, [0, 0], text, overall, None, t, "01 1, 2016", ingested)


def test_current_versions_follow_the_tie_rules(spark):
    later = T0 + dt.timedelta(days=1)
    rows = [row(1, "old", 5.0, T0), row(1, "new", 4.0, later), row(1, "new", 4.0, later),
            row(2, None, 3.0, T0), row(2, "", 2.0, T0), row(3, "same", None, T0), row(3, "same", 1.0, T0),
            row(4, None, None, T0)]
    cur = {r["review_id"]: (r["review_text"], r["overall"]) for r in corpus.current_reviews(reviews_frame(spark, rows)).collect()}
    assert cur == {1: ("new", 4.0), 2: ("", 2.0), 3: ("same", 1.0), 4: (None, None)}
    counts = corpus.review_count(reviews_frame(spark, rows)).first()
    assert (counts["n_rows"], counts["n_reviews"], counts["n_blank"]) == (8, 4, 2)


def test_current_versions_match_brute_force_on_odd_table(spark, data_root):
    path = os.path.join(data_root, "odd", "reviews.parquet")
    got = {r["review_id"]: (r["ingested_at"], r["review_text"], r["overall"])
           for r in corpus.current_reviews(spark.read.parquet(path)).collect()}
    expected = {}
    for r in spark.read.parquet(path).collect():
        key = (r["ingested_at"], r["review_text"] is not None, r["review_text"] or "",
               r["overall"] is not None, r["overall"] if r["overall"] is not None else 0.0)
        if r["review_id"] not in expected or key > expected[r["review_id"]][0]:
            expected[r["review_id"]] = (key, (r["ingested_at"], r["review_text"], r["overall"]))
    assert got == {k: v for k, (_, v) in expected.items()}


def test_repeat_report_and_text_guard(spark):
    rows = [row(1, "a", 5.0, T0), row(1, "a", 5.0, T0), row(1, "b", 5.0, T0 + dt.timedelta(1)), row(2, "  ", 1.0, T0)]
    df = reviews_frame(spark, rows)
    rep = [tuple(r) for r in corpus.repeat_report(df).collect()]
    assert rep == [(1, 3, 2, T0 + dt.timedelta(1))]
    guard = sorted((r["review_id"], r["text"], r["is_blank"]) for r in corpus.text_guard(df).collect())
    assert guard == [(1, "a", False), (1, "a", False), (1, "b", False), (2, "  ", True)]


def test_preview_shortens_cells(spark):
    df = spark.createDataFrame([("x" * 30, 5.0), (None, None), ("short", 4.25)], "review_text string, overall double")
    got = sorted(map(tuple, inspect.preview(df, 10, 20).collect()), key=str)
    assert got == sorted([("x" * 17 + "...", "5.0"), ("null", "null"), ("short", "4.25")], key=str)


def test_merge_takes_latest_and_is_idempotent(spark):
    stored = reviews_frame(spark, [row(1, "old", 5.0, T0), row(2, "keep", 3.0, T0)])
    records = spark.createDataFrame(
        [(10, T0 + dt.timedelta(2), 1, "RV9", "A1", None, None, None, 2.0, None, None, None),
         (11, T0 + dt.timedelta(2), 1, "RV9", "A1", None, None, "newer", 1.0, None, None, None),
         (12, T0, 3, "RV9", "A2", None, None, "fresh", 4.0, None, None, None)],
        "delivery_seq long, arrived_at timestamp, review_id long, reviewer_id string, asin string, reviewer_name string, "
        "helpful array<long>, review_text string, overall double, summary string, unix_review_time long, review_time string")
    merged = merge.merge_reviews(stored, records)
    got = {r["review_id"]: (r["review_text"], r["overall"]) for r in merged.collect()}
    assert got == {1: ("newer", 1.0), 2: ("keep", 3.0), 3: ("fresh", 4.0)}
    again = merge.merge_reviews(merged, records)
    assert sorted(map(tuple, again.collect()), key=str) == sorted(map(tuple, merged.collect()), key=str)
    audit = {r["review_id"]: tuple(r)[1:] for r in merge.upsert_audit(corpus.current_reviews(stored), merged).collect()}
    assert audit == {1: ("update", 5.0, 1.0, True), 3: ("insert", None, 4.0, True)}


def test_orphans_and_late_report(spark):
    rows = [row(1, "a", 5.0, T0, asin="A1"), row(2, "b", 5.0, T0, asin="ZZ"), row(3, "c", 5.0, T0, asin=None),
            row(4, "d", 5.0, dt.datetime(2016, 3, 1), asin="ZZ", t=1451606400)]
    df = reviews_frame(spark, rows)
    products = spark.createDataFrame([("A1",)], "asin string")
    orphans = {r["asin"]: r["n_reviews"] for r in corpus.orphan_products(df, products).collect()}
    assert orphans == {"ZZ": 2, None: 1}
    late = corpus.late_report(df).collect()
    assert [(r["review_year"], r["n_reviews"], r["n_late"], r["max_delay_days"]) for r in late] == [(2016, 4, 1, 60)]


def test_received_corpus_is_read_from_gzipped_lines(spark, scratch_dir):
    # Made-up reviews: absent fields, a line break and an empty text.
    lines = ['{"reviewId": 1, "reviewText": "one\\ntwo", "overall": 4.0, "helpful": [1, 2]}', '{"reviewId": 2, "reviewText": ""}', "{}"]
    with gzip.open(f"{scratch_dir}/reviews.json.gz", "wt") as f:
        f.write("\n".join(lines))
    found = received_corpus(spark, scratch_dir)
    assert found.columns[0] == "review_id" and len(found.columns) == 10
    values = {(r["review_id"], r["review_text"], r["overall"], tuple(r["helpful"] or ())) for r in found.collect()}
    assert values == {(1, "one\ntwo", 4.0, (1, 2)), (2, "", None, ()), (None, None, None, ())}
