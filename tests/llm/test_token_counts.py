"""Stored token counts against the tokenizer itself. All texts are made up for the test."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from quire.llm.token_counts import PrefixCounter, beginning_tokens, bytes_within, token_counts
from quire.llm.tokens import default_tokenizer


@pytest.fixture(scope="module")
def size_of():
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(default_tokenizer())
    return lambda text: len(tokenizer.encode(text, add_special_tokens=False).ids)


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    rng = random.Random(2)
    parts = [*"abcdehinorstu'!-.,1234 \néßΣ", "é", "İ", "K", "漢", "　", "ไ", "\U0001f389", "the", "ing",
             "<|endoftext|>", "<|startof"]
    odd = ["x!<|endoftext|>'s", "don't we'll 'still !'s", "unbelievable INTERNATIONALIZATION", " \t ", "", None]
    return odd + ["".join(rng.choice(parts) for _ in range(rng.randint(1, 25))) for _ in range(300)]


def test_count_of_every_beginning(texts, size_of):
    found = PrefixCounter(default_tokenizer()).steps(pa.array(texts, pa.string()).cast(pa.binary()))
    for text, steps in zip(texts, found, strict=True):
        counts = np.append(0, np.cumsum(steps, dtype=np.int64))
        for end in range(len(text or "") + 1):
            assert counts[len(text[:end].encode()) if text else 0] == size_of((text or "")[:end]), (text, end)


def test_words_are_forgotten_and_learned_again(texts):
    batch = pa.array(texts, pa.string()).cast(pa.binary())
    small, large = PrefixCounter(default_tokenizer(), max_words=10), PrefixCounter(default_tokenizer())
    for part in (batch[:100], batch[50:], batch):
        assert all(np.array_equal(a, b) for a, b in zip(small.steps(part), large.steps(part), strict=True))


def test_questions_about_stored_counts(spark, texts, size_of):
    longer = [*texts, "word " * 30_000, "a" * 20_000]
    docs = spark.createDataFrame([(i, t, 7) for i, t in enumerate(longer)], "doc_id long, text string, n_tokens int")
    counted = token_counts(docs, default_tokenizer())
    half = F.floor(F.col("n_bytes") / 2)
    rows = counted.select("*", half.alias("half"), beginning_tokens(F.col("prefix_counts"), half).alias("of_half"),
                          bytes_within(F.col("prefix_counts"), 5).alias("within")).collect()
    assert len(rows) == len(longer)
    for row in rows:
        text = longer[row.doc_id] or ""
        assert (row.n_bytes, row.n_tokens) == (len(text.encode()), size_of(text))
        if text.isascii():
            assert row.of_half == size_of(text[: row.half])
        kept = text.encode()[: row.within].decode()
        assert size_of(kept) <= 5
        ends = range(len(kept) + 1, min(len(text), len(kept) + 40) + 1)
        assert all(size_of(text[:end]) > 5 for end in ends)


def test_no_documents(spark):
    assert token_counts(spark.createDataFrame([], "doc_id long, text string"), default_tokenizer()).collect() == []
