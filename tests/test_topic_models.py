"""Model releases, links between the topics of two models, and the refresh job."""

from __future__ import annotations

import datetime
import itertools
import os
import random
from collections import Counter

import pytest

from quire.operators import topics
from quire.operators.topic_links import best_pairing, jaccard, linked_topics
from quire.plans.indexing import vocabulary_fit


def test_best_pairing_equals_trying_all_pairings():
    rng = random.Random(6)
    for size in [0, 1, 2, 5, 6] * 20:
        gain = [[rng.choice([0.0, 0.1, 0.25, rng.random()]) for _ in range(size)] for _ in range(size)]
        found = best_pairing(gain)
        most = max(sum(gain[i][p[i]] for i in range(size)) for p in itertools.permutations(range(size)))
        assert sorted(found) == list(range(size)) and sum(gain[i][j] for i, j in enumerate(found)) == pytest.approx(most)


def test_links_follow_shared_terms():
    old = [["dragon", "castle"], ["murder", "clue"], ["cake", "oven"]]
    new = [["clue", "murder"], ["oven", "bread"], ["castle", "dragon"]]
    assert [(i, j, alike) for i, _, j, _, alike in linked_topics(new, old)] == [(0, 1, 1.0), (1, 2, 1 / 3), (2, 0, 1.0)]
    assert jaccard([], []) == 1


@pytest.fixture(scope="module")
def bags(spark):
    rng = random.Random(9)
    themes = [["dragon", "castle", "sword", "king"], ["murder", "clue", "police", "night"]]
    rows = [(i, [rng.choice(themes[i % 2]) for _ in range(12)]) for i in range(80)] + [(90, []), (91, ["unknown"])]
    return spark.createDataFrame(rows, "id long, bow array<string>")
