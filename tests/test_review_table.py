"""The bucketed review table against a merge of whole tables."""

from __future__ import annotations

import os

import pytest

from quire.plans.deliveries import delivered_records, merged_reviews
from quire.sources import review_table
from quire.sources.review_table import create_review_table, merge_into_review_table, read_review_table
from quire.sources.tables import read_table


def rows(df):
    return sorted(map(repr, df.collect()))


def files(df):
    return {r[0] for r in df.select("_metadata.file_path").distinct().collect()}


def test_merge_equals_one_of_whole_tables(spark, small, scratch_dir):
    root = os.path.join(scratch_dir, "table")
    create_review_table(read_table(spark, small, "reviews"), root, 8)
    for _ in range(2):  # the same deliveries again change nothing
        merge_into_review_table(spark, root, delivered_records(spark, small))
        assert rows(read_review_table(spark, root)) == rows(merged_reviews(spark, small))


def test_a_merge_writes_only_what_it_changes(spark, small, scratch_dir, monkeypatch):
    root = os.path.join(scratch_dir, "table")
    create_review_table(read_table(spark, small, "reviews"), root, 8)
    before = read_review_table(spark, root)
    old_files, old_rows = files(before), rows(before)
    few = delivered_records(spark, small).orderBy("delivery_seq").limit(2)

    def stop(*_):
        raise RuntimeError("made-up failure before the merge is published")

    with monkeypatch.context() as patch:
        patch.setattr(review_table, "publish_release", stop)
        with pytest.raises(RuntimeError):
            merge_into_review_table(spark, root, few)
    assert rows(read_review_table(spark, root)) == old_rows

    merge_into_review_table(spark, root, few)
    after = read_review_table(spark, root)
    assert len(old_files - files(after)) <= 2 and len(files(after) & old_files) >= 6
    assert {r.review_id for r in few.collect()} <= {r.review_id for r in after.select("review_id").collect()}
    assert rows(before) == old_rows  # readers of the table as it was go on


def test_empty_table_and_no_records(spark, small, scratch_dir):
    root, records = os.path.join(scratch_dir, "table"), delivered_records(spark, small)
    create_review_table(read_table(spark, small, "reviews").limit(0), root, 4)
    merge_into_review_table(spark, root, records.limit(0))
    assert read_review_table(spark, root).count() == 0
    merge_into_review_table(spark, root, records)
    assert read_review_table(spark, root).count() == records.select("review_id").distinct().count()
