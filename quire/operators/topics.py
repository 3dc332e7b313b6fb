"""Topic models: LDA fits, topic descriptions and per-document topic mixtures.

Models are fitted with Spark MLlib's online variational LDA (Hoffman, Blei and Bach,
2010): each iteration samples a mini-batch of documents and aggregates the
topic-term statistics across executors. The model itself is k x vocabulary-size,
bounded by the vocabulary, and lives on the driver as MLlib's models do.

For repeatable fits the features are laid out in a fixed number of partitions,
sorted by document id, and checkpointed so that every fit of a sweep reads the same
layout without recomputing the text analysis.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.ml.clustering import LDA, LDAModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quire.session import checkpointed

DEFAULT_KS = (5, 10, 20)


def fixed_layout(rows: DataFrame, id_col: str, features_col: str, partitions: int) -> DataFrame:
    """Features in ``partitions`` hash partitions sorted by id, checkpointed for repeated fits.

    The layout is written once to the shared checkpoint folder, which cuts the lineage
    back through the text analysis: a lost executor during the many passes of a fit
    rereads its partitions instead of recomputing them. The checkpointed table is
    kept in memory (spilling to disk) for the fits.
    """
    laid_out = (
        rows.select(id_col, features_col)
        .repartition(partitions, id_col)
        .sortWithinPartitions(id_col)
        .persist(StorageLevel.MEMORY_AND_DISK)
    )
    saved = checkpointed(laid_out).persist(StorageLevel.MEMORY_AND_DISK)
    laid_out.unpersist()
    return saved


def lda_fit(data: DataFrame, k: int = 5, max_iter: int = 10, seed: int = 42,
            features_col: str = "features", subsampling_rate: float = 0.05) -> LDAModel:
    """Fit online LDA with the given settings; everything else stays at Spark's defaults."""
    lda = LDA(k=k, maxIter=max_iter, seed=seed, featuresCol=features_col, optimizer="online",
              subsamplingRate=subsampling_rate)
    return lda.fit(data)


def describe(model: LDAModel, n: int = 20) -> DataFrame:
    """(topic, termIndices, termWeights): the ``n`` heaviest terms per topic, heaviest first."""
    return model.describeTopics(n)


def topic_term_weights(model: LDAModel) -> DataFrame:
    """(topic, term_id, weight) for every topic and vocabulary term; weights sum to 1 per topic."""
    full = model.describeTopics(model.vocabSize())
    return full.select("topic", F.posexplode(F.arrays_zip("termIndices", "termWeights")).alias("rank", "e")).select(
        "topic", F.col("e.termIndices").alias("term_id"), F.col("e.termWeights").alias("weight")
    )


def ranked_terms(described: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Long form of a description with words: (topic, rank, term_id, term, weight).

    The vocabulary is bounded by its size parameter and is broadcast for the lookup.
    """
    long = described.select("topic", F.posexplode(F.arrays_zip("termIndices", "termWeights")).alias("rank", "e"))
    vocab = vocabulary.select(F.col("term_id").alias("tid"), "term")
    return long.join(F.broadcast(vocab), F.col("e.termIndices") == F.col("tid"), "left").select(
        "topic", F.col("rank").cast("int"), F.col("e.termIndices").alias("term_id"), "term",
        F.col("e.termWeights").alias("weight"),
    )


def sweep(data: DataFrame, ks=DEFAULT_KS, n: int = 20, max_iter: int = 10, seed: int = 42,
          features_col: str = "features") -> DataFrame:
    """Fit and describe one model per k on the same (persisted) features; models are not scored."""
    described = []
    for k in ks:
        model = lda_fit(data, k, max_iter, seed, features_col)
        described.append(describe(model, n).withColumn("k", F.lit(k)))
    out = described[0]
    for d in described[1:]:
        out = out.unionByName(d)
    return out.select("k", "topic", "termIndices", "termWeights")


def with_words(swept: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """The topics of a sweep as ``(k, topic, terms, weights)``, heaviest first.

    The vocabulary is bounded by its size parameter and is broadcast for the lookup.
    """
    long = swept.select("k", "topic", F.posexplode(F.arrays_zip("termIndices", "termWeights")).alias("rank", "e"))
    vocab = vocabulary.select(F.col("term_id").alias("tid"), "term")
    words = long.join(F.broadcast(vocab), F.col("e.termIndices") == F.col("tid"))
    grouped = words.groupBy("k", "topic").agg(
        F.array_sort(F.collect_list(F.struct("rank", "term", F.col("e.termWeights").alias("w")))).alias("t")
    )
    return grouped.select(
        "k", "topic", F.transform("t", lambda x: x["term"]).alias("terms"),
        F.transform("t", lambda x: x["w"]).alias("weights"),
    )


def topic_mixtures(model: LDAModel, rows: DataFrame, id_col: str, features_col: str = "features",
                   *keep: str) -> DataFrame:
    """(id, mix) where mix is the inferred topic distribution of each document.

    A document with no vocabulary term has no evidence, so it gets the model's prior:
    the document concentration normalised to sum to one.
    """
    alpha = [float(a) for a in model.estimatedDocConcentration()]
    total = sum(alpha)
    prior = F.array(*[F.lit(a / total) for a in alpha])
    scored = model.setFeaturesCol(features_col).setTopicDistributionCol("_mix").transform(
        rows.select(id_col, *keep, features_col)
    )
    arr = vector_to_array(F.col("_mix"))
    return scored.select(
        id_col, *keep,
        F.when(F.aggregate(arr, F.lit(0.0), lambda acc, x: acc + x) > 0, arr).otherwise(prior).alias("mix"),
    )


def dominant_topic(mixtures: DataFrame, id_col: str, *keep: str) -> DataFrame:
    """(id, topic, share): the largest entry of each mixture, ties to the smaller topic."""
    top = F.array_max("mix")
    return mixtures.select(
        id_col, *keep, (F.array_position("mix", top) - 1).cast("int").alias("topic"), top.alias("share")
    )


def topic_trends(dominant: DataFrame, date_col: str) -> DataFrame:
    """(month, topic, n_reviews, share): documents per dominant topic per calendar month.

    Counted per (month, topic) with partial aggregation; the monthly total comes from a
    window over each month's handful of topic rows.
    """
    month = F.trunc(F.col(date_col), "month")
    counts = dominant.where(F.col(date_col).isNotNull()).groupBy(month.alias("month"), "topic").agg(
        F.count(F.lit(1)).alias("n_reviews")
    )
    per_month = F.sum("n_reviews").over(Window.partitionBy("month"))
    return counts.select("month", "topic", "n_reviews", (F.col("n_reviews") / per_month).alias("share"))


def topic_coherence(top_terms: DataFrame, bags: DataFrame, id_col: str) -> DataFrame:
    """UMass coherence of topics ``(k, topic, terms)`` over the bags, and the best topic count.

    For terms a before b of a topic, the logarithm of (bags with both + 1) / (bags with a)
    is summed up. ``model_coherence`` is the mean over the topics of a model; ``recommended``
    marks the model with the largest, the smaller one of equals. The topics are a small
    table: they are broadcast, and each bag is reduced to the places of its top terms.
    """
    places = top_terms.select("k", "topic", F.posexplode("terms").alias("i", "term"))
    held = bags.select(id_col, F.explode(F.array_distinct("bow")).alias("term")).join(F.broadcast(places), "term")
    found = held.groupBy(id_col, "k", "topic").agg(F.sort_array(F.collect_list("i")).alias("p"))
    pairs = F.flatten(F.transform("p", lambda i: F.transform(
        F.filter("p", lambda j: j >= i), lambda j: F.struct(i.alias("i"), j.alias("j")))))
    # Many bags hold the same few top terms of a topic: each such set is paired up once.
    sets = found.groupBy("k", "topic", "p").agg(F.count(F.lit(1)).alias("bags"))
    counts = sets.select("k", "topic", "bags", F.explode(pairs).alias("e")).groupBy("k", "topic", "e.i", "e.j").agg(
        F.sum("bags").alias("count")
    )
    by_pair = counts.groupBy("k", "topic").agg(
        F.map_from_entries(F.collect_list(F.struct(F.struct("i", "j"), "count"))).alias("n")
    )
    size = F.size("terms")
    every = F.flatten(F.transform(F.sequence(F.lit(0), size - 1), lambda i: F.transform(
        F.filter(F.sequence(F.lit(0), size - 1), lambda j: j > i), lambda j: F.struct(i.alias("i"), j.alias("j")))))

    def score(total, pair):
        both = F.coalesce(F.col("n")[pair], F.lit(0))
        return total + F.log((both + 1) / F.col("n")[F.struct(pair["i"].alias("i"), pair["i"].alias("j"))])

    scored = top_terms.join(by_pair, ["k", "topic"]).select(
        "k", "topic", "terms", F.aggregate(every, F.lit(0.0), score).alias("coherence")
    )
    rated = scored.withColumn("model_coherence", F.avg("coherence").over(Window.partitionBy("k")))
    best = F.first("k").over(Window.partitionBy().orderBy(F.desc("model_coherence"), "k"))
    return rated.withColumn("recommended", F.col("k") == best)


def mean_mixture(mixtures: DataFrame, group_col: str, k: int) -> DataFrame:
    """Per group: number of documents and the mean topic mixture (partial aggregation per entry)."""
    sums = [F.sum(F.col("mix")[i]).alias(f"s{i}") for i in range(k)]
    agg = mixtures.groupBy(group_col).agg(F.count(F.lit(1)).alias("n_reviews"), *sums)
    return agg.select(
        group_col, "n_reviews", F.array(*[F.col(f"s{i}") / F.col("n_reviews") for i in range(k)]).alias("mix")
    )
