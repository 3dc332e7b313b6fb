"""Parts of speech of words that a lexicon lacks, learned from how its own words are used.

Words of one part of speech have alike neighbours and endings. Each word is described by the
frequent words right before and after it and by its last letters; naive Bayes then gives it the
tag whose words are described most alike.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quire.functions.text import tokens
from quire.session import broadcast_if_small, collect_bounded, stored

CONTEXT_WORDS = 1000  # most frequent tokens, which tell words apart as neighbours
ENDING_WEIGHT = 2.0  # of an ending, where a neighbour seen n times weighs ln(1 + n)
SMOOTHING = 0.1
MAX_TAGS = 1000


def usual_tags(lexicon: DataFrame) -> DataFrame:
    """The heaviest tag of each word ``(word, tag)``, trimmed and lower-case; ties to the first tag."""
    known = lexicon.select(F.lower(F.trim("word")).alias("word"), "tag", F.col("weight").cast("double").alias("weight"))
    best = F.min_by("tag", F.struct(F.negative("weight"), "tag"))
    return known.where("word IS NOT NULL AND tag IS NOT NULL").groupBy("word").agg(best.alias("tag"))


def word_contexts(sentences: DataFrame, context_words: int = CONTEXT_WORDS) -> DataFrame:
    """``(word, feature, n)``: how often each word with a letter follows or precedes each frequent token.

    Every occurrence counts once for its left side (features begin with '<') and once for its right.
    """
    split = stored(sentences.select(F.transform(tokens(F.col("sentence")), F.lower).alias("words")), "sentence-words")
    common = split.select(F.explode("words").alias("word")).groupBy("word").count().orderBy(F.desc("count"), "word")
    frequent = [r["word"] for r in common.limit(context_words).collect()]

    # Each sentence is laid beside itself, moved by one word to either side; its ends have no neighbour.
    beside = F.transform("words", lambda w: F.when(w.isin(frequent), w).otherwise("*"))
    end = F.array(F.lit(""))
    placed = split.select("words", beside.alias("beside")).select(F.explode(F.arrays_zip(
        "words",
        F.slice(F.concat(end, "beside"), F.lit(1), F.size("words")).alias("before"),
        F.concat(F.slice("beside", F.lit(2), F.size("words")), end).alias("after"),
    )).alias("u"))
    found = placed.select("u.*").where(F.col("words").rlike("[a-z]"))
    sides = F.array(F.concat(F.lit("<"), "before"), F.concat(F.lit(">"), "after"))
    return found.select(F.col("words").alias("word"), F.explode(sides).alias("feature")).groupBy("word", "feature").agg(F.count(F.lit(1)).alias("n"))


def learned_tags(sentences: DataFrame, lexicon: DataFrame) -> DataFrame:
    """``(word, n, tag)`` for every word of the sentences that ``lexicon`` (word, tag, weight) lacks.

    ``n`` counts its occurrences. Tags are those of the lexicon; with an empty one they are null.
    """
    contexts = stored(word_contexts(sentences), "word-contexts")
    known = stored(usual_tags(lexicon), "usual-tags")
    words = contexts.where(F.col("feature").startswith("<")).groupBy("word").agg(F.sum("n").alias("n"))
    asked = words.join(broadcast_if_small(known.select("word")), "word", "left_anti")
    tags = [r["tag"] for r in collect_bounded(known.groupBy("tag").count().orderBy(F.desc("count"), "tag"), MAX_TAGS, "list of tags")]
    if not tags:
        return asked.withColumn("tag", F.lit(None).cast("string"))

    endings = F.array_distinct(F.transform(F.array(*map(F.lit, (1, 2, 3))), lambda i: F.concat(F.lit("-"), F.right("word", i))))
    described = contexts.select("word", "feature", F.log1p("n").alias("weight")).unionByName(
        words.select("word", F.explode(endings).alias("feature"), F.lit(ENDING_WEIGHT).alias("weight"))
    )
    taught = described.join(broadcast_if_small(known), "word")
    by_tag = F.array(*[F.sum(F.when(F.col("tag") == t, F.col("weight")).otherwise(0.0)) for t in tags])
    by_feature = stored(taught.groupBy("feature").agg(by_tag.alias("w")), "tag-features")
    places = range(len(tags))
    totals = by_feature.agg(F.count(F.lit(1)), *[F.coalesce(F.sum(F.col("w")[i]), F.lit(0.0)) for i in places]).first()
    shares = [F.log((F.col("w")[i] + SMOOTHING) / F.lit(totals[i + 1] + SMOOTHING * max(totals[0], 1))) for i in places]
    model = by_feature.select("feature", F.array(*shares).alias("fit"))

    sizes = {r["tag"]: r["count"] for r in known.groupBy("tag").count().collect()}
    open_words = described.join(broadcast_if_small(known.select("word")), "word", "left_anti")
    fits = open_words.join(broadcast_if_small(model), "feature", "left").groupBy("word").agg(F.array(*[
        F.coalesce(F.sum(F.col("weight") * F.col("fit")[i]), F.lit(0.0)) + F.log(F.lit(float(sizes[t]))) for i, t in enumerate(tags)
    ]).alias("fits"))
    best = F.get(F.array(*map(F.lit, tags)), F.array_position("fits", F.array_max("fits")).cast("int") - 1)
    return asked.join(fits, "word").select("word", "n", best.alias("tag"))
