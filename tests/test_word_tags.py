"""Learned parts of speech: hidden words of the lexicon get their kind of tag back."""

from __future__ import annotations

import os
import random

from quire.operators.word_tags import learned_tags, usual_tags
from quire.plans import corpus


def test_hidden_words_get_their_kind_of_tag(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    sentences = corpus.review_sentences(spark, folder).persist()
    lexicon = corpus.lexicon(spark, folder)
    truth = {r["word"]: r["tag"] for r in usual_tags(lexicon).collect()}
    right = total = 0
    for seed in (1, 2):
        hidden = set(random.Random(seed).sample(sorted(truth), len(truth) // 5))
        kept = [(r["word"], r["tag"], r["weight"]) for r in lexicon.collect() if r["word"].strip().lower() not in hidden]
        found = learned_tags(sentences, spark.createDataFrame(kept, lexicon.schema)).collect()
        assert len({r["word"] for r in found}) == len(found) and {r["tag"] for r in found} <= {k[1] for k in kept}
        judged = [(r["tag"][0], truth[r["word"]][0]) for r in found if r["word"] in hidden and r["n"] >= 20]
        right, total = right + sum(a == b for a, b in judged), total + len(judged)
    sentences.unpersist()
    assert total and right >= 0.8 * total, (right, total)


def test_counts_and_empty_lexicon(spark):
    sentences = spark.createDataFrame([("A cat saw the Cat.",), ("42 !",), ("",), (None,)], "sentence string")
    lexicon = spark.createDataFrame([(" The", "DT", 1.0), ("a", "DT", 2.0), ("a", "NN", 1.0), (None, "NN", 1.0), ("x", "``", 1.0)], "word string, tag string, weight double")
    found = {r["word"]: (r["n"], r["tag"]) for r in learned_tags(sentences, lexicon).collect()}
    assert found == {"cat": (2, "DT"), "saw": (1, "DT")}
    found = {r["word"]: (r["n"], r["tag"]) for r in learned_tags(sentences, lexicon.limit(0)).collect()}
    assert found == {"cat": (2, None), "saw": (1, None), "the": (1, None), "a": (1, None)}
    assert learned_tags(sentences.limit(0), lexicon).count() == 0
