"""All stages from documents to packed sequences, on a small made-up table and an empty one."""

from __future__ import annotations

import random

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def documents(spark, folder, rows):
    spark.createDataFrame([(i, t, "en", s, None if t is None else len(t)) for i, t, s in rows], SCHEMA).write.parquet(f"{folder}/documents.parquet")
    return folder


def test_all_stages_take_effect(spark, scratch_dir):
    rng = random.Random(6)
    words = ["".join(rng.choices("abcdefghijklmnoprstuvw", k=rng.randint(3, 8))) for _ in range(4000)]
    prose = lambda n: " ".join(rng.choice(words) for _ in range(n)) + "."
    clean = {i: prose(rng.randint(120, 300)) for i in range(30)}
    shared = prose(80)
    clean |= {40: f"{prose(100)} {shared} {prose(100)}", 41: f"{prose(100)} {shared} {prose(100)}"}
    odd = [(50, clean[3], "a"), (51, f"{clean[4]} more", "b"), (52, None, None), (53, "", "a"), (54, "buy now " * 300, "b"), (5, clean[5], "c")]
    folder = documents(spark, scratch_dir, [(i, t, [None, "a", "b"][i % 3]) for i, t in clean.items()] + odd)
    packed = corpus_pipeline.run(spark, folder).collect()
    assert {r["doc_id"] for r in packed} == set(clean)
    tokens = {i: sum(r["length"] for r in packed if r["doc_id"] == i) for i in clean}
    assert all(tokens[r["doc_id"]] == r["doc_tokens"] for r in packed)
    assert tokens[41] < 0.9 * tokens[40]  # the passage stays in its first document only


def test_no_documents_no_sequences(spark, scratch_dir):
    assert corpus_pipeline.run(spark, documents(spark, scratch_dir, [])).count() == 0
