"""Rating prediction on made-up bags: a telling word is used, noise is not."""

from __future__ import annotations

import random

from quire.operators.ratings import predicted_ratings


def bags(spark, first_id, rows):
    return spark.createDataFrame([(first_id + i, *row) for i, row in enumerate(rows)], "id long, bow array<string>, stars double")


def rows(count, telling, seed):
    rng = random.Random(seed)
    for i in range(count):
        good = rng.random() < 0.6
        words = [f"common{rng.randrange(30)}" for _ in range(8)]
        yield words + ([("dragon" if good else "murder")] if telling else []), 5.0 if good else 1.0


def test_a_telling_word_decides(spark):
    found = predicted_ratings(bags(spark, 0, rows(600, True, 1)), bags(spark, 1000, [*rows(200, True, 2), ([], 5.0)]), "id", "stars").collect()
    assert len(found) == 201
    near = [abs(r["stars"] - r["predicted"]) <= 0.5 for r in found if r["id"] < 1200]
    assert sum(near) >= 0.95 * len(near)
    assert all(1 <= r["predicted"] <= 5 for r in found)


def test_noise_stays_near_the_mean(spark):
    train = list(rows(600, False, 3))
    mean = sum(stars for _, stars in train) / len(train)
    found = predicted_ratings(bags(spark, 0, train), bags(spark, 1000, rows(300, False, 4)), "id", "stars").collect()
    squares = [((r["stars"] - r["predicted"]) ** 2, (r["stars"] - mean) ** 2) for r in found]
    assert sum(a for a, _ in squares) <= 1.1**2 * sum(b for _, b in squares)


def test_without_a_vocabulary_the_mean_is_predicted(spark):
    found = predicted_ratings(bags(spark, 0, [([], 2.0), ([], 4.0)]), bags(spark, 10, [(["new"], 5.0)]), "id", "stars").collect()
    assert [r["predicted"] for r in found] == [3.0]
