"""Texts with very long runs of one character, made up for the tests."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from quire.functions.text import tokens
from quire.operators.analysis import analysed_bags


@pytest.mark.parametrize("run", [")", "'", '"', "-", "7", "."])
def test_long_runs_are_tokenized(spark, run):
    df = spark.createDataFrame([("Great." + run * 100_000 + " end",), ("Great." + run * 100_000,)], "s string")
    found = [r.t for r in df.select(tokens(F.col("s")).alias("t")).collect()]
    assert all("".join(t).startswith("Great") for t in found)


@pytest.mark.parametrize("joint", ["-", "'", ".", ",", ":", "/", "_", " "])
@pytest.mark.parametrize("part", ["a", "1", "A"])
def test_long_chains_are_analysed(spark, joint, part):
    texts = [(1, f"Great {joint.join([part] * 100_000)} books."), (2, "Great books.")]
    stops = spark.createDataFrame([], "word string")
    docs = spark.createDataFrame(texts, "id long, s string")
    bags = {r.id: r.bow for r in analysed_bags(docs, "id", "s", stops, None).collect()}
    assert bags[2] == ["great", "book"] and bags[1][0] == "great" and bags[1][-1] == "book"
