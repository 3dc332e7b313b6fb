"""The prefix trie against one built in memory. All turns are made up for the test."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from quire.llm.trie import conversation_trie

COLUMNS = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved", "ends_sha256"]
SCHEMA = "conv_id long, turn int, role string, text string, depth string, node string"


def expected(talks: dict[int, list[tuple[str, str]]]) -> set[tuple]:
    members, children = defaultdict(list), defaultdict(list)
    for conv in sorted(talks):
        for n in range(len(talks[conv]) + 1):
            members[tuple(talks[conv][:n])].append(conv)
    for node in members:
        if node:
            children[node[:-1]].append(node)
    rows, below = set(), {}
    for node in sorted(members, key=len, reverse=True):
        convs, inner = members[node], [below[c] for c in children[node]]
        own = (len(convs) - 1) * len(node[-1][1].encode()) if node else 0
        below[node] = sum(x for x, _ in inner) or 1, own + sum(x for _, x in inner)
        ends = ",".join(str(c) for c in convs if len(talks[c]) == len(node))
        parent = members[node[:-1]][0] if node else None
        rows.add((convs[0], len(node), parent, len(convs), len(children[node]), *below[node], hashlib.sha256(ends.encode()).hexdigest()))
    return rows


@pytest.fixture(scope="module")
def talks() -> dict[int, list[tuple[str, str]]]:
    rng = random.Random(8)
    found = {i: [(rng.choice(["user", "bot"]), rng.choice(["hi", "é", ""])) for _ in range(rng.randint(1, 6))] for i in range(60)}
    chain = [("user", f"step {i}") for i in range(90)]
    found |= {70: chain, 71: chain[:75] + [("bot", "end")] * 9, 72: chain[:40], 73: [], 74: []}
    return found


@pytest.mark.parametrize("height", [2, 3, 32])
def test_trie_equals_one_in_memory(spark, talks, height):
    rows = [(c, i if i else None, r or None, t or None, "x", "y") for c, turns in talks.items() for i, (r, t) in enumerate(turns)]
    random.Random(1).shuffle(rows)
    everyone = spark.createDataFrame([(c,) for c in talks], "conv_id long")
    got = conversation_trie(spark.createDataFrame(rows, SCHEMA), everyone, height=height).select(COLUMNS).collect()
    assert len(got) == len(set(got)) and {tuple(r) for r in got} == expected(talks)


def test_own_size_repeats_and_rows_without_conversation(spark):
    rows = [(1, 0, "u", "a b"), (1, 0, "u", "a b"), (2, 0, "u", "a b"), (None, 0, "u", "z")]
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")
    got = conversation_trie(turns, size=F.size(F.split("text", " "))).select("conv_id", "depth", "n_convs", "saved").collect()
    assert {tuple(r) for r in got} == {(1, 0, 2, 2), (1, 1, 2, 2), (1, 2, 1, 0)}


def test_empty_table(spark):
    assert conversation_trie(spark.createDataFrame([], SCHEMA)).collect() == []
