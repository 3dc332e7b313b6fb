"""The Python helpers of the text analysis: right for every kind of row, in little memory."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import functions as F

from quire.functions.udfs import PIECE_ROWS, stem_words
from quire.operators.analysis import folded
from quire.session import ship_package


def test_stems_leave_a_large_batch_in_small_pieces():
    rows = [["books", "reading", "books"], None, [], ["stories", None]] * PIECE_ROWS
    pieces = list(stem_words.func(iter([pa.array(rows, pa.list_(pa.string()))])))
    assert max(map(len, pieces)) <= PIECE_ROWS
    assert [row for piece in pieces for row in piece.to_pylist()] == [["book", "read", "book"], None, [], ["stori", None]] * PIECE_ROWS


def test_stems_stay_with_their_rows(spark):
    ship_package(spark)
    words = F.when(F.col("id") % 7 != 0, F.array(F.lit("books"), F.concat(F.lit("x"), F.col("id").cast("string"))))
    found = spark.range(0, 3 * PIECE_ROWS + 1, 1, 1).select("id", stem_words(words).alias("stems")).collect()
    assert all(r.stems == (["book", f"x{r.id}"] if r.id % 7 else None) for r in found)
    assert len(found) == 3 * PIECE_ROWS + 1


def test_only_texts_with_other_characters_change(spark):
    ship_package(spark)
    texts = ["plain", "café ﬁn", "书", "", None]
    rows = spark.createDataFrame(list(enumerate(texts)), "id int, text string")
    found = {r.id: r.f for r in rows.select("id", folded("text").alias("f")).collect()}
    assert found == {0: "plain", 1: "cafe fin", 2: "", 3: "", 4: None}
