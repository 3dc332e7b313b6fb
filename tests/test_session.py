"""Guarded broadcasts, bounded collects, spreading and the shared folder."""

import pytest

from quire import session


def plan_of(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_broadcast_only_within_the_bound(spark):
    small = spark.range(10).withColumnRenamed("id", "k")
    big = spark.range(100).withColumnRenamed("id", "k")
    facts = spark.range(1000).withColumnRenamed("id", "k")
    hinted = facts.join(session.broadcast_if_small(small, max_rows=10), "k")
    assert "BroadcastHashJoin" in plan_of(hinted)
    unhinted = session.broadcast_if_small(big, max_rows=10)
    assert unhinted is big


def test_collect_bounded_refuses_large_tables(spark):
    assert len(session.collect_bounded(spark.range(5), 5, "five rows")) == 5
    with pytest.raises(ValueError):
        session.collect_bounded(spark.range(6), 5, "six rows")


def test_spread_only_widens_narrow_inputs(spark):
    narrow = spark.range(100, numPartitions=1)
    wide = spark.range(100, numPartitions=16)
    assert session.spread(narrow, "id").rdd.getNumPartitions() == spark.sparkContext.defaultParallelism
    assert session.spread(wide, "id") is wide


def test_shared_root_and_new_folders(spark):
    root = session.shared_root(spark)
    a, b = session.new_folder(spark, "x"), session.new_folder(spark, "x")
    assert a.startswith(root) and b.startswith(root) and a != b
