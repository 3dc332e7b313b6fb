"""Inspection helpers: a shortened preview and a few full rows.

Both are limits by design: they show a handful of rows for a person to read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, StringType


def shown(c: Column, data_type, truncate: int) -> Column:
    """A cell as ``show`` prints it: 'null' for NULL, shortest decimal for doubles, long text cut."""
    if isinstance(data_type, (DoubleType, FloatType)):
        text = F.when(F.isnan(c), "NaN").otherwise(
            F.when((c == F.floor(c)) & (F.abs(c) < 1e7), F.format_string("%.1f", c)).otherwise(c.cast("string"))
        )
    elif isinstance(data_type, StringType):
        text = c
    else:
        text = c.cast("string")
    text = F.coalesce(text, F.lit("null"))
    if truncate > 3:
        text = F.when(F.length(text) > truncate, F.concat(F.substring(text, 1, truncate - 3), F.lit("..."))).otherwise(text)
    return text


def preview(df: DataFrame, n: int = 10, truncate: int = 20, order_by: str | None = None) -> DataFrame:
    """Any ``n`` rows (the first ``n`` by ``order_by`` when given), every cell as a shortened string."""
    fields = df.schema.fields
    picked = df.orderBy(F.asc_nulls_last(order_by)).limit(n) if order_by else df.limit(n)
    return picked.select(*[shown(F.col(f.name), f.dataType, truncate).alias(f.name) for f in fields])


def take_rows(df: DataFrame, n: int = 5, order_by: str | None = None, tie_col: str | None = None) -> DataFrame:
    """``n`` rows in full; with ``order_by`` the first ``n`` by it (ties by ``tie_col``)."""
    if order_by:
        keys = [F.asc_nulls_last(order_by)] + ([F.asc(tie_col)] if tie_col else [])
        return df.orderBy(*keys).limit(n)
    return df.limit(n)
