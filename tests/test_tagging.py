"""Part-of-speech tags against hand-tagged English sentences."""

import os

from pyspark.sql import functions as F

from quire.operators import analysis

# Hand-tagged sentences made up for the test (Penn Treebank tags, one per Treebank token).
TAGGED = [
    ("The dragons guarded ancient castles.", "DT NNS VBD JJ NNS ."),
    ("I didn't expect the story to be so dark.", "PRP VBD RB VB DT NN TO VB RB JJ ."),
    ("This book was very predictable.", "DT NN VBD RB JJ ."),
    ("The brave knight fought the cruel wizard near the old forest.", "DT JJ NN VBD DT JJ NN IN DT JJ NN ."),
    ("She loved the characters and the ending.", "PRP VBD DT NNS CC DT NN ."),
    ("The plot was slow, but the prose felt fresh.", "DT NN VBD JJ , CC DT NN VBD JJ ."),
    ("It is a wonderful story about a lonely kitten.", "PRP VBZ DT JJ NN IN DT JJ NN ."),
    ("My daughter enjoyed every chapter.", "PRP$ NN VBD DT NN ."),
    ("They would recommend this saga to anyone.", "PRP MD VB DT NN TO NN ."),
    ("The author has finished many great novels.", "DT NN VBZ VBN JJ JJ NNS ."),
    ("Dr. Lee paid 3.50 for the old map.", "NNP NNP VBD CD IN DT JJ NN ."),
    ("We love this series, and our friends love it too.", "PRP VBP DT NN , CC PRP$ NNS VBP PRP RB ."),
]


def tag_all(spark, lexicon):
    docs = spark.createDataFrame([(i, s) for i, (s, _) in enumerate(TAGGED)], "doc_id long, text string")
    sentences = analysis.sentence_table(docs, "doc_id", "text")
    tokens = analysis.token_table(sentences, "doc_id")
    tagged = analysis.pos_tags(tokens, "doc_id", lexicon)
    rows = tagged.orderBy("doc_id", "sent_pos", "tok_pos").collect()
    out = {}
    for r in rows:
        out.setdefault(r["doc_id"], []).append(r["tag"])
    return out


def test_tag_accuracy_at_least_ninety_percent(spark, small):
    lexicon = spark.read.parquet(os.path.join(small, "pos_lexicon.parquet"))
    got = tag_all(spark, lexicon)
    total = right = 0
    for i, (_, tags) in enumerate(TAGGED):
        expected = tags.split()
        assert len(got[i]) == len(expected), (TAGGED[i][0], got[i])
        total += len(expected)
        right += sum(a == b for a, b in zip(got[i], expected))
    assert right / total >= 0.9, right / total


def test_fixed_tags_without_a_lexicon(spark):
    got = tag_all(spark, None)
    flat = [t for i in sorted(got) for t in got[i]]
    tokens = [tok for s, _ in TAGGED for tok in s.replace(".", " .").split()]
    assert "CD" in flat and "." in flat
    assert got[10][3] == "CD" and got[10][-1] == "."


def test_full_bag_of_the_example_sentence(spark, small):
    stop_words = spark.read.parquet(os.path.join(small, "stop_words.parquet"))
    lexicon = spark.read.parquet(os.path.join(small, "pos_lexicon.parquet"))
    docs = spark.createDataFrame([(1, "The dragons guarded ancient castles."), (2, None), (3, "  ")],
                                 "review_id long, review_text string")
    bags = analysis.analysed_bags(docs, "review_id", "review_text", analysis.stop_word_set(stop_words), lexicon)
    got = {r["review_id"]: r["bow"] for r in bags.collect()}
    assert got == {1: ["dragon", "ancient", "castl"], 2: [], 3: []}
    assert bags.select(F.col("bow")).count() == 3


def test_full_bags_stay_within_stem_bags(spark, small):
    stop_words = spark.read.parquet(os.path.join(small, "stop_words.parquet"))
    lexicon = spark.read.parquet(os.path.join(small, "pos_lexicon.parquet"))
    stops = analysis.stop_word_set(stop_words)
    # Made-up review text with abbreviations, times, numbers and hyphenated words.
    docs = spark.createDataFrame(
        [(1, "Mr. Knight met Dr. Lee at 3.50 p.m. in the well-known castle. The U.S. edition was great!")],
        "review_id long, review_text string")
    full = analysis.analysed_bags(docs, "review_id", "review_text", stops, lexicon).first()["bow"]
    plain = analysis.stem_bags(docs, "review_id", "review_text", stops).first()["bow"]
    rest = list(plain)
    for w in full:
        assert w == w.lower() and w.isascii()
        if "-" in w or "'" in w or any(c.isdigit() for c in w):
            continue
        assert w in rest, (w, full, plain)
        rest.remove(w)


def test_tagging_shuffles_texts_and_not_their_tokens(spark, capsys):
    docs = spark.createDataFrame([(i, s) for i, (s, _) in enumerate(TAGGED)], "doc_id long, text string")
    sentences = analysis.sentence_table(docs, "doc_id", "text", clustered=True)
    tags = analysis.pos_tags(analysis.token_table(sentences, "doc_id"), "doc_id", None)
    bags = analysis.analysed_bags(docs, "doc_id", "text", spark.createDataFrame([], "word string"), None)
    for tagged in (tags, bags):
        tagged.explain()
        plan = capsys.readouterr().out
        assert plan.index("Window") < plan.index("Generate")
        assert "Exchange hashpartitioning" not in plan[: plan.index("Generate")]
