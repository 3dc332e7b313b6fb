"""Whole-table order without a one-task sort: ranges of a key, and sums of what lies before."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def range_starts(df: DataFrame, key: str, parts: int | None = None) -> list[int]:
    """First keys of about equal ranges of ``key``, ascending; at most ``parts`` numbers.

    ``parts`` defaults to the session's number of shuffle partitions.
    """
    parts = parts or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    shares = [i / parts for i in range(1, parts)] or [0.5]
    cuts = df.select(F.percentile_approx(key, shares, 100 * parts)).first()[0] or []
    return sorted(set(cuts))


def range_numbers(keys: pa.Array, starts: list[int]) -> np.ndarray:
    """Number of the range that each key falls into, from 0; null keys come first."""
    return np.searchsorted(np.array(starts, np.int64), keys.fill_null(-(2**63)).to_numpy(), side="right").astype(np.int64)


def range_of(key: Column, starts: list[int]) -> Column:
    """:func:`range_numbers` as a column."""
    @F.pandas_udf("int")
    def find(keys: pd.Series) -> pd.Series:
        return pd.Series(range_numbers(pa.array(keys, pa.int64()), starts).astype(np.int32))

    return find(F.coalesce(key, F.lit(-(2**63))))


def with_sum_before(
    df: DataFrame, part: str, order: list[str], size: str, name: str, within: list[str] | None = None
) -> DataFrame:
    """Add ``name``: the sum of ``size`` over all rows before this one by (part, order).

    Sums start anew for each value of ``within``. They are taken part by part; only one row
    for each part meets in one task.
    """
    keys = [*(within or []), part]
    totals = df.groupBy(*keys).agg(F.sum(size).alias("_total"))
    earlier = Window.partitionBy(*(within or [])).orderBy(part).rowsBetween(Window.unboundedPreceding, -1)
    bases = totals.select(*keys, F.coalesce(F.sum("_total").over(earlier), F.lit(0)).alias("_base"))
    inside = Window.partitionBy(*keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return (
        df.withColumn(name, F.coalesce(F.sum(size).over(inside), F.lit(0)))
        .join(F.broadcast(bases), keys)
        .withColumn(name, F.col(name) + F.col("_base"))
        .drop("_base")
    )
