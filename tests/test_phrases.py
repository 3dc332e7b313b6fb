"""Phrases against counts taken word by word in Python, on made-up texts."""

from __future__ import annotations

import math
import random
import re
import unicodedata
from collections import Counter

import pytest

from quire.functions.porter2 import stem
from quire.operators.phrases import significant_phrases

STOPS = ["the", "", "'", "book"]


def pairs_of(text: str | None) -> list[tuple[str, str]]:
    plain = unicodedata.normalize("NFKD", text or "").encode("ascii", "ignore").decode().lower()
    tokens = re.findall(r"[a-z]+|\s+|[^a-z\s]+", plain)
    touched = lambda i: any(0 <= j < len(tokens) and re.search(r"[0-9'-]", tokens[j][-1 if j < i else 0]) for j in (i - 1, i + 1))
    words = {i: stem(t) for i, t in enumerate(tokens) if t.isalpha() and not touched(i)}
    found = [(words[i], words[i + 2]) for i in words if i + 2 in words and tokens[i + 1].isspace()]
    return [p for p in found if not set(p) & set(STOPS)]


def expected(texts):
    bags = [pairs_of(t) for t in texts]
    n = Counter(p for bag in bags for p in bag)
    docs = Counter(p for bag in bags for p in set(bag))
    first, second, total = Counter(), Counter(), sum(n.values())
    for (a, b), count in n.items():
        first[a] += count
        second[b] += count
    found = {}
    for (a, b), count in n.items():
        rows, columns = (first[a], total - first[a]), (second[b], total - second[b])
        cells = [[count, first[a] - count], [second[b] - count, total - first[a] - second[b] + count]]
        score = 2 * sum(o * math.log(o * total / (rows[i] * columns[j])) for i, r in enumerate(cells) for j, o in enumerate(r) if o)
        if docs[a, b] >= 2 and count * total > first[a] * second[b] and score >= 10.83:
            found[f"{a}-{b}"] = (count, docs[a, b], pytest.approx(score))
    return found


def test_phrases_equal_counts_by_hand(spark):
    rng = random.Random(4)
    common = ["the", "old", "story", "stories", "ran", "running", "café", "book", "well-read", "don't", "3rd", "x2", "<br />", "end."]
    texts = []
    for _ in range(150):
        words = [rng.choice(common) for _ in range(rng.randint(0, 30))]
        for _ in range(rng.randint(0, 3)):
            words.insert(rng.randint(0, len(words)), rng.choice(["science fiction", "Plot\n\ttwists", "plot twist"]))
        texts.append(" ".join(words))
    texts += [None, "", " ", "science fiction", "one", "a" * 100_000, "ab " * 30_000, texts[0], texts[0]]
    docs = spark.createDataFrame([(t,) for t in texts], "text string")
    stops = spark.createDataFrame([(w,) for w in [*STOPS, None]], "word string")
    found = {r["phrase"]: (r["n"], r["doc_freq"], r["score"]) for r in significant_phrases(docs, "text", stops).collect()}
    assert found == expected(texts) and {"scienc-fiction", "plot-twist"} <= set(found)


def test_no_texts_no_phrases(spark):
    stops = spark.createDataFrame([], "word string")
    for rows in ([], [(None,)], [("one",)]):
        assert significant_phrases(spark.createDataFrame(rows, "text string"), "text", stops).count() == 0
