"""Folding, words, sentence boundaries and Treebank tokens."""

import re

import pytest
from pyspark.sql import functions as F

from quire.functions import text
from quire.functions.udfs import fold_text
from quire.operators import analysis

# Folding examples: NFKD, then every non-ASCII character deleted.
FOLDS = [
    ("Café", "Cafe"), ("ﬁne", "fine"), ("Straße", "Strae"), ("don’t", "dont"), ("a—b", "ab"),
    ("Łódź", "odz"), ("x²", "x2"), ("½", "12"), ("wait…", "wait..."), ("a b", "a b"),
    ("日本", ""), ("plain ASCII stays", "plain ASCII stays"),
]


def test_fold_examples_in_python():
    assert [fold_text(a) for a, _ in FOLDS] == [b for _, b in FOLDS]
    assert fold_text(None) is None


def test_fold_in_spark_is_ascii_and_idempotent(spark):
    rows = [(i, a) for i, (a, _) in enumerate(FOLDS)] + [(99, None)]
    df = spark.createDataFrame(rows, "id int, t string")
    once = df.select("id", analysis.folded("t").alias("f"))
    twice = once.select("id", "f", analysis.folded("f").alias("g")).orderBy("id").collect()
    expected = [b for _, b in FOLDS] + [None]
    assert [r["f"] for r in twice] == expected
    assert all(r["f"] == r["g"] for r in twice)
    assert all(r["f"] is None or r["f"].isascii() for r in twice)


def test_words_are_lowercase_letter_runs(spark):
    df = spark.createDataFrame([("Don't STOP-me now, 3 times!",), (None,), ("   ",)], "t string")
    got = [r[0] for r in df.select(text.words(F.col("t"))).collect()]
    assert got == [["don", "t", "stop", "me", "now", "times"], [], []]


def test_blank_uses_unicode_white_space(spark):
    # Made-up texts: a no-break space counts as white space, a zero-width space does not.
    df = spark.createDataFrame([(None,), ("",), (" \t\n",), ("  ",), ("​",), ("x",)], "t string")
    assert [r[0] for r in df.select(text.is_blank(F.col("t"))).collect()] == [True, True, True, True, False, False]


def sentences_of(spark, s):
    df = spark.createDataFrame([(s,)], "t string")
    return df.select(text.sentences(F.col("t"))).first()[0]


def tokens_of(spark, s):
    df = spark.createDataFrame([(s,)], "t string")
    return df.select(text.tokens(F.col("t"))).first()[0]


def test_sentence_boundaries_respect_abbreviations_and_numbers(spark):
    # Sentences made up for the test.
    got = sentences_of(spark, "Dr. Lee didn't pay 3.50. A well-known plot!")
    assert got == ["Dr. Lee didn't pay 3.50.", "A well-known plot!"]
    got = sentences_of(spark, "We met Mr. Smith at 3.50 p.m. on Monday. It rained! Did it? Yes.")
    assert got == ["We met Mr. Smith at 3.50 p.m. on Monday.", "It rained!", "Did it?", "Yes."]
    assert sentences_of(spark, "   ") == []
    assert sentences_of(spark, None) == []


def test_sentences_cover_the_text(spark):
    texts = [
        "First line.\nSecond line!  Third?? Fourth... fifth",
        '"Quoted." Then (a bracket.) And I. Me too.',
        "No punctuation at all",
    ]
    for t in texts:
        got = sentences_of(spark, t)
        assert all(s and s == s.strip() for s in got)
        assert "".join(got).replace(" ", "") == re.sub(r"\s", "", t)


def test_treebank_tokens(spark):
    assert tokens_of(spark, "Dr. Lee didn't pay 3.50.") == ["Dr.", "Lee", "did", "n't", "pay", "3.50", "."]
    assert tokens_of(spark, "A well-known plot!") == ["A", "well-known", "plot", "!"]
    assert tokens_of(spark, 'She said "it\'s fine," I cannot.') == [
        "She", "said", "``", "it", "'s", "fine", ",", "''", "I", "can", "not", "."]
    assert tokens_of(spark, "1,000 readers (mostly) loved it; really.") == [
        "1,000", "readers", "(", "mostly", ")", "loved", "it", ";", "really", "."]


@pytest.mark.parametrize("s", [
    "The dragons' castle wasn't ours -- or was it?",
    'He yelled "Stop!" and left at 3:50.',
    "Prices: $5, 10% off & more...",
])
def test_tokens_rebuild_the_sentence(spark, s):
    toks = tokens_of(spark, s)
    assert all(t and not re.search(r"\s", t) for t in toks)
    joined = "".join(toks).replace("``", '"').replace("''", '"')
    assert joined == re.sub(r"\s", "", s)


def test_stop_words_compared_as_listed_or_as_stems(spark, small):
    import os

    stop_words = spark.read.parquet(os.path.join(small, "stop_words.parquet"))
    stops = analysis.stop_word_set(stop_words)
    docs = spark.createDataFrame([(1, "Books and characters by the author")], "doc_id long, text string")
    plain = analysis.stem_bags(docs, "doc_id", "text", stops).first()["bow"]
    stemmed = analysis.stem_bags(docs, "doc_id", "text", stops, stem_stop_words=True).first()["bow"]
    assert plain == ["charact"] and stemmed == []


def test_only_whole_words_count_as_learned_abbreviations(spark):
    rows = spark.createDataFrame([('The text (publ." She) xpubl. He a.publ. It ran.',)], "t string")
    found = rows.select(text.sentences(F.col("t"), ["publ"]).alias("s")).first().s
    assert found == ['The text (publ." She) xpubl.', "He a.publ.", "It ran."]


def test_tokens_with_and_without_quotes(spark):
    # Made-up sentences: only some hold a quote or an apostrophe.
    cases = {
        "I cannot wait, really -- 1,000 pages (or so).": "I can not wait , really -- 1,000 pages ( or so ) .",
        'She said "no" and didn\'t go.': "She said `` no '' and did n't go .",
        "The 'old' map isn't Lee's.": "The ' old ' map is n't Lee 's .",
        " \t\n\x0b\f\r": "",
    }
    rows = spark.createDataFrame(list(enumerate(cases)), "id int, s string")
    got = rows.select("id", text.tokens(F.col("s")).alias("t")).orderBy("id").collect()
    assert [" ".join(r["t"]) for r in got] == list(cases.values())
