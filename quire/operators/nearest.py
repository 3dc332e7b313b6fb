"""Nearest neighbours of all rows of a table by the Euclidean distance of short vectors.

Equal vectors are one point, with only as many of their ids as can be among the nearest, so
any number of equal rows costs the same. Space is cut into blocks of about equally many
points. Each point is first compared with its own block; the distance found there bounds the
search, and only blocks that reach into that bound are asked as well. Nothing is missed, and
no step compares a point with more than a few blocks unless it lies far from all others.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quire.session import ship_package, stored

BLOCK_ROWS = 2000
SAMPLE_ROWS = 200_000  # places the cuts between blocks; results do not depend on it
COMPARED = 500  # points compared with a block at once


@dataclass
class Blocks:
    """Boxes that fill space, from cuts at medians: block ``b`` spans ``low[b]`` to ``high[b]``."""

    low: np.ndarray
    high: np.ndarray

    @classmethod
    def around(cls, points: np.ndarray, count: int) -> Blocks:
        """At least ``count`` blocks with about equally many of the points, if they differ enough."""
        size = points.shape[1]
        waiting, done = [(points, np.full(size, -np.inf), np.full(size, np.inf))], []
        while waiting:
            inside, low, high = waiting.pop()
            axis = int(np.argmax(np.ptp(inside, axis=0))) if len(inside) else 0
            cut = np.median(inside[:, axis]) if len(inside) else 0.0
            left = inside[:, axis] < cut
            if len(inside) * count <= len(points) or not left.any():
                done.append((low, high))
                continue
            below, above = high.copy(), low.copy()
            below[axis] = above[axis] = cut
            waiting += [(inside[left], low, below), (inside[~left], above, high)]
        return cls(np.array([low for low, _ in done]), np.array([high for _, high in done]))

    def of(self, points: np.ndarray) -> np.ndarray:
        """The block of each point."""
        found = np.zeros(len(points), np.int64)
        for start in range(0, len(points), COMPARED):
            part = points[start : start + COMPARED, None]
            found[start : start + COMPARED] = np.argmax(((part >= self.low) & (part < self.high)).all(axis=2), axis=1)
        return found

    def within(self, point: np.ndarray, radius: float) -> np.ndarray:
        """The blocks that are at most ``radius`` away from a point."""
        nearest = np.clip(point, self.low, self.high)
        return np.flatnonzero(((nearest - point) ** 2).sum(axis=1) <= radius * radius * (1 + 1e-9))


def _nearest_ids(points: np.ndarray, block: np.ndarray, ids: list, n: int) -> Iterator[list[tuple[float, object]]]:
    """For each point, the ``n`` ids nearest to it in a block, with their distances, ties by id."""
    firsts = np.argsort(np.argsort(np.array([i[0] for i in ids], object), kind="stable"), kind="stable")
    for start in range(0, len(points), COMPARED):
        distances = np.sqrt(((points[start : start + COMPARED, None] - block) ** 2).sum(axis=2))
        for row in distances:
            few = np.flatnonzero(row <= np.partition(row, n - 1)[n - 1]) if len(row) > n else np.arange(len(row))
            few = few[np.lexsort((firsts[few], row[few]))][:n]
            yield sorted((float(row[i]), x) for i in few for x in ids[i])[:n]


def nearest_rows(rows: DataFrame, id_col: str, vector_col: str, n: int = 10, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Return ``(id, rank, similar, distance, vector)``: the ``n`` other rows nearest to each row, from rank 1.

    Ties go to the smaller id. With fewer than ``n`` other rows, each has all of them. Ids are
    unique; rows with a null id or vector are left out and are nobody's neighbour.
    """
    ship_package(rows.sparkSession)
    rows = stored(rows.select(F.col(id_col).alias("id"), F.col(vector_col).alias("vector")).dropna(), "vectors")
    kind, most = rows.schema["id"].dataType.simpleString(), n + 1
    rank = F.row_number().over(Window.partitionBy("vector").orderBy("id"))
    points = rows.withColumn("rank", rank).where(F.col("rank") <= most).groupBy("vector").agg(
        F.sort_array(F.collect_list("id")).alias("ids")
    )
    count = rows.count()
    sample = rows.sample(min(1.0, SAMPLE_ROWS / max(count, 1)), 7).limit(2 * SAMPLE_ROWS).select("vector").distinct().collect()
    blocks = Blocks.around(np.array([r.vector for r in sample] or [[0.0]], float), -(-count // block_rows))

    @F.pandas_udf("long")
    def block_of(vectors: pd.Series) -> pd.Series:
        return pd.Series(blocks.of(np.stack(vectors.to_list()))) if len(vectors) else pd.Series([], dtype="int64")

    found_kind = f"array<struct<distance: double, id: {kind}>>"

    def in_own_block(group: pd.DataFrame) -> pd.DataFrame:
        matrix, own = np.stack(group["vector"].to_list()), int(group["block"].iloc[0])
        found = list(_nearest_ids(matrix, matrix, group["ids"].to_list(), most))
        reach = [f[-1][0] if len(f) == most else np.inf for f in found]
        others = [[b for b in blocks.within(p, r).tolist() if b != own] for p, r in zip(matrix, reach, strict=True)]
        return pd.DataFrame({"vector": group["vector"], "found": found, "others": others})

    def in_other_block(group: pd.DataFrame, visitors: pd.DataFrame) -> pd.DataFrame:
        if not len(group) or not len(visitors):
            return pd.DataFrame({"vector": [], "found": []}, dtype=object)
        matrix, guests = (np.stack(x["vector"].to_list()) for x in (group, visitors))
        return pd.DataFrame({"vector": visitors["vector"], "found": list(_nearest_ids(guests, matrix, group["ids"].to_list(), most))})

    placed = stored(points.withColumn("block", block_of("vector")), "points")
    first = stored(placed.groupBy("block").applyInPandas(
        in_own_block, f"vector array<double>, found {found_kind}, others array<long>"
    ), "nearest-in-block")
    visits = first.select("vector", F.explode("others").alias("block"))
    second = placed.groupBy("block").cogroup(visits.groupBy("block")).applyInPandas(
        in_other_block, f"vector array<double>, found {found_kind}"
    )
    merged = first.select("vector", "found").union(second).groupBy("vector").agg(
        F.slice(F.array_sort(F.flatten(F.collect_list("found"))), 1, most).alias("found")
    )
    others = F.slice(F.filter("found", lambda x: x["id"] != F.col("id")), 1, n)
    return rows.join(merged, "vector").select("id", "vector", F.posexplode(others).alias("place", "near")).select(
        "id", (F.col("place") + 1).cast("int").alias("rank"), F.col("near.id").alias("similar"), "near.distance", "vector"
    )
