"""Genres learned from reviews of made-up books."""

from __future__ import annotations

import datetime as dt
import random

from quire.operators.genres import predicted_labels
from quire.plans.modelling import genre_from_reviews

GENRES = ["Fantasy", "Mystery", "Cooking", "History"]
LETTERS = "bcdfghjklmnpqrtvwxz"


def planted_tables(spark, folder):
    """400 books with five reviews each; four genres with 20 words of their own. Writes the tables."""
    rng = random.Random(1)
    invented = lambda: "".join(rng.choice(LETTERS) + rng.choice("aou") for _ in range(4))
    own, common = [[invented() for _ in range(20)] for _ in GENRES], [invented() for _ in range(60)]
    reviews, products = [], []
    for book in range(400):
        words = own[book % 4]
        products.append((f"B{book}", ["Books", GENRES[book % 4]] if book % 10 else ["Books"]))
        for _ in range(5):
            text = " ".join([rng.choice(common) for _ in range(20)] + [rng.choice(words) for _ in range(4)])
            reviews.append((len(reviews), f"B{book}", text, 5.0, dt.datetime(2016, 1, 1)))
    reviews += [(len(reviews), "unknown", None, 1.0, dt.datetime(2016, 1, 1))]
    spark.createDataFrame(reviews, "review_id long, asin string, review_text string, overall double, ingested_at timestamp").write.parquet(f"{folder}/reviews.parquet")
    spark.createDataFrame(products, "asin string, categories array<string>").write.parquet(f"{folder}/products.parquet")
    spark.createDataFrame([("the", "english")], "word string, list_name string").write.parquet(f"{folder}/stop_words.parquet")


def test_planted_genres_are_found(spark, scratch_dir):
    planted_tables(spark, scratch_dir)
    found = {r["asin"]: r for r in genre_from_reviews(spark, scratch_dir).collect()}
    truth = {f"B{i}": GENRES[i % 4] for i in range(400)}
    held_out = [a for a, r in found.items() if r["genre"] is not None]
    assert {a for a in truth if int(a[1:]) % 10 == 0} | {"unknown"} == set(found) - set(held_out)
    assert 50 <= len(held_out) <= 100 and all(found[a]["genre"] == truth[a] for a in held_out)
    right = sum(found[a]["predicted"] == truth[a] for a in found if a != "unknown")
    assert right >= 0.95 * (len(found) - 1) and found["unknown"]["predicted"] in GENRES


def test_defined_without_words_or_labels(spark):
    schema = "id long, book string, bow array<string>, genre string"
    new = spark.createDataFrame([(1, "x", ["a"], None), (2, "x", [], None), (3, "y", [], None)], schema)
    predict = lambda rows: {tuple(r) for r in predicted_labels(spark.createDataFrame(rows, schema), new, "id", "book", "genre").collect()}
    assert predict([]) == {("x", None), ("y", None)}
    assert predict([(5, "m", [], "B"), (6, "n", [], "A"), (7, "o", [], "B")]) == {("x", "B"), ("y", "B")}
    assert predict([(5, "m", ["a"], "A"), (6, "n", ["a"], "A")]) == {("x", "A"), ("y", "A")}
    # One much reviewed book does not outweigh two others where words are missing.
    texts = [(i, "m", ["a", "b"], "A") for i in range(9)] + [(10, "n", ["c"], "B"), (11, "o", ["c"], "B")]
    assert predict(texts) == {("x", "A"), ("y", "B")}
