"""Topic coherence against a direct count over made-up bags."""

from __future__ import annotations

import math

import pytest

from quire.operators.topics import topic_coherence

BAGS = [["a", "b", "b"], ["a", "c"], ["b", "a", "c"], ["d"], [], ["d", "a"]]
TOPICS = [(1, 0, ["a", "b", "c"]), (2, 0, ["d", "b"]), (2, 1, ["c", "a"]), (3, 0, ["d"])]


def direct(terms):
    held = [set(b) for b in BAGS]
    return sum(
        math.log((sum({a, b} <= h for h in held) + 1) / sum(a in h for h in held))
        for i, a in enumerate(terms) for b in terms[i + 1 :]
    )


def test_coherence_equals_a_direct_count(spark):
    bags = spark.createDataFrame(list(enumerate(BAGS)), "id long, bow array<string>")
    found = topic_coherence(spark.createDataFrame(TOPICS, "k int, topic int, terms array<string>"), bags, "id").collect()
    assert len(found) == len(TOPICS)
    means = {k: [direct(t) for other, _, t in TOPICS if other == k] for k in (1, 2, 3)}
    means = {k: sum(v) / len(v) for k, v in means.items()}
    best = max(means, key=lambda k: (means[k], -k))
    for row in found:
        assert row["coherence"] == pytest.approx(direct(row["terms"]))
        assert row["model_coherence"] == pytest.approx(means[row["k"]])
        assert row["recommended"] == (row["k"] == best)
