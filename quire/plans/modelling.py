"""Topic-model jobs: single fits, the topic-count sweep, training runs and topic mixtures.

Fits read features in a fixed layout (hash partitions by document id, sorted within
each partition, persisted), so repeated runs on the same cluster settings give the
same model, and every fit of a sweep reads the features without recomputing them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quire.operators import analysis, features, ratings, sampling, topics
from quire.operators.corpus import utc_date
from quire.operators.genres import predicted_labels
from quire.operators.nearest import nearest_rows
from quire.operators.saved_models import decode_terms, model_topics
from quire.operators.vocabulary import vocabulary_fit
from quire.plans.corpus import SUBSET_FRACTION, SUBSET_SEED, current, english_documents, lexicon, stop_set
from quire.plans.indexing import MIN_DF, VOCAB_SIZE, review_bags_with, review_index
from quire.plans.saved import model_folder_report
from quire.session import broadcast_if_small, new_folder, stored
from quire.sources import artifacts
from quire.sources.json_lines import any_path_matches
from quire.sources.tables import read_table

TOP_TERMS = 20
MAX_ITER = 10
SEED = 42


def layout_partitions(spark: SparkSession) -> int:
    """Partitions of the fixed feature layout: the session's shuffle partition count."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def fit_data(index: features.Index, features_col: str = "features") -> DataFrame:
    if not index.terms:
        raise ValueError("the vocabulary is empty; there is nothing to fit a topic model on")
    spark = index.rows.sparkSession
    return topics.fixed_layout(index.rows, index.id_col, features_col, layout_partitions(spark))


def lda_fit_k5(spark: SparkSession, data_dir: str) -> DataFrame:
    """Topic-term weights of a five-topic model of the current reviews' TF-IDF features."""
    model = topics.lda_fit(fit_data(review_index(spark, data_dir)), 5, MAX_ITER, SEED)
    return topics.topic_term_weights(model)


def lda_describe_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    model = topics.lda_fit(fit_data(review_index(spark, data_dir)), 5, MAX_ITER, SEED)
    return topics.describe(model, TOP_TERMS)


def lda_fit_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The same fit on raw term counts, the textbook input of LDA."""
    data = fit_data(review_index(spark, data_dir), "vector_tf")
    model = topics.lda_fit(data, 5, MAX_ITER, SEED, features_col="vector_tf")
    return topics.describe(model, TOP_TERMS)


def lda_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    return topics.sweep(fit_data(review_index(spark, data_dir)), topics.DEFAULT_KS, TOP_TERMS, MAX_ITER, SEED)


def review_dominant_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    index = review_index(spark, data_dir)
    model = topics.lda_fit(fit_data(index), 5, MAX_ITER, SEED)
    return topics.dominant_topic(topics.topic_mixtures(model, index.rows, "review_id"), "review_id")


def product_topic_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    index = review_index(spark, data_dir, "asin")
    model = topics.lda_fit(fit_data(index), 5, MAX_ITER, SEED)
    mixtures = topics.topic_mixtures(model, index.rows.where(F.col("asin").isNotNull()), "review_id", "features", "asin")
    return topics.mean_mixture(mixtures, "asin", 5)


def product_similar_by_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each product, the ten products whose reviews have the closest mean topic mixture."""
    found = nearest_rows(product_topic_profile(spark, data_dir), "asin", "mix", 10)
    return found.select(
        F.col("id").alias("asin"), "rank", F.col("similar").alias("similar_asin"), "distance", F.col("vector").alias("mix")
    )


def subset_index(spark: SparkSession, data_dir: str) -> features.Index:
    """The keyed review subset, reduced to current reviews and fully analysed, then indexed."""
    # The keyed sample depends only on review_id, so sampling the current versions
    # equals taking the current versions of the sampled rows.
    latest = sampling.keyed_sample(current(spark, data_dir, "review_text"), "review_id", SUBSET_FRACTION, SUBSET_SEED)
    bags = analysis.analysed_bags(latest, "review_id", "review_text", stop_set(spark, data_dir),
                                  lexicon(spark, data_dir))
    return features.index_corpus(bags, "review_id", VOCAB_SIZE, MIN_DF)


def train_topic_models(index: features.Index, model_root: str, ks=topics.DEFAULT_KS) -> DataFrame:
    """Save the vocabulary, fit one model per k and save each model's top terms.

    A root that holds any saved model is refused before anything is written, so the
    vocabulary beside older topics is never replaced. Returns
    (k, topic, rank, term_id, term, weight).
    """
    spark = index.rows.sparkSession
    if any_path_matches(spark, f"{model_root.rstrip('/')}/lda_*"):
        raise FileExistsError(f"{model_root} holds saved models already")
    data = fit_data(index)
    artifacts.save_vocabulary(index.vocabulary, f"{model_root.rstrip('/')}/vocabulary")
    described = []
    for k in ks:
        model = topics.lda_fit(data, k, MAX_ITER, SEED)
        described.append(topics.describe(model, TOP_TERMS).withColumn("k", F.lit(k)))
    all_topics = described[0]
    for d in described[1:]:
        all_topics = all_topics.unionByName(d)
    artifacts.save_topics(all_topics, model_root)
    saved = artifacts.read_topic_files(spark, model_root)
    decoded = decode_terms(model_topics(saved), artifacts.load_vocabulary(spark, f"{model_root.rstrip('/')}/vocabulary"))
    k_of = F.regexp_extract("model", "^lda_([0-9]+)_", 1).cast("int")
    return decoded.select(k_of.alias("k"), F.col("topic").cast("int"), "rank", "term_id", "term", "weight")


def topic_model_training(spark: SparkSession, data_dir: str, model_root: str | None = None) -> DataFrame:
    """Train and save the 5, 10 and 20 topic models of the subset; return what the saved files hold."""
    index = subset_index(spark, data_dir)
    saved = train_topic_models(index, model_root or new_folder(spark, "topic-models"))
    index.release()
    return saved


def trained_model_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save the models of the subset, then report their words from the saved files alone."""
    root = new_folder(spark, "topic-models")
    topic_model_training(spark, data_dir, root)
    return model_folder_report(spark, root)


def lda_topic_coherence(spark: SparkSession, data_dir: str) -> DataFrame:
    """How well the top terms of each topic of the sweep occur together, and the best topic count."""
    index = review_index(spark, data_dir)
    swept = topics.sweep(fit_data(index), topics.DEFAULT_KS, TOP_TERMS, MAX_ITER, SEED)
    top = topics.with_words(swept, index.vocabulary).select("k", "topic", "terms")
    return topics.topic_coherence(top, index.rows, "review_id")


def rating_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the stars of a fifth of the current reviews, chosen by key, from the texts of the others."""
    rated = review_bags_with(spark, data_dir, "overall").where(F.col("overall").between(1, 5))
    held_out = sampling.key_hash_below(F.col("review_id"), 0.2, SEED)
    return ratings.predicted_ratings(rated.where(~held_out), rated.where(held_out), "review_id", "overall", VOCAB_SIZE, MIN_DF)


def genre_from_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the genre of unlabelled books, and of a fifth of the labelled ones as a test, from their reviews.

    The genre is the second entry of a book's category path.
    """
    bags = stored(review_bags_with(spark, data_dir, "asin"), "review-bags")
    genres = read_table(spark, data_dir, "products", "asin", "categories").select("asin", F.get("categories", F.lit(1)).alias("genre"))
    books = stored(bags.select("asin").distinct().join(genres, "asin", "left"), "book-genres")
    held_out = sampling.key_hash_below(F.col("asin"), 0.2, SEED)
    taught = F.col("genre").isNotNull() & ~held_out
    train = bags.join(broadcast_if_small(books.where(taught)), "asin")
    asked = broadcast_if_small(books.where(~taught))
    predicted = predicted_labels(train, bags.join(asked, "asin"), "review_id", "asin", "genre", VOCAB_SIZE, MIN_DF)
    return books.where(~taught).join(predicted, "asin").select("asin", "genre", "predicted")


def topic_notebook_k5(spark: SparkSession, data_dir: str) -> DataFrame:
    """One five-topic model of the subset, each topic's 20 heaviest words; nothing is saved."""
    index = subset_index(spark, data_dir)
    model = topics.lda_fit(fit_data(index), 5, MAX_ITER, SEED)
    return topics.ranked_terms(topics.describe(model, TOP_TERMS), index.vocabulary).select(
        "topic", "rank", "term", "weight"
    )


def english_topics_slice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five topics of the English documents from unstemmed words without stop words."""
    bags = analysis.word_bags(english_documents(spark, data_dir), "doc_id", "text", stop_set(spark, data_dir))
    index = features.index_corpus(bags, "doc_id", VOCAB_SIZE, MIN_DF)
    model = topics.lda_fit(fit_data(index), 5, MAX_ITER, SEED)
    return topics.ranked_terms(topics.describe(model, TOP_TERMS), index.vocabulary).select(
        "topic", "rank", "term", "weight"
    )


def document_bags(spark: SparkSession, data_dir: str) -> DataFrame:
    return analysis.stem_bags(english_documents(spark, data_dir), "doc_id", "text", stop_set(spark, data_dir))


def documents_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    return vocabulary_fit(document_bags(spark, data_dir), VOCAB_SIZE, MIN_DF)


def lda_sweep_english_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 5, 10 and 20 topic sweep over the English documents' stem bags, with words."""
    index = features.index_corpus(document_bags(spark, data_dir), "doc_id", VOCAB_SIZE, MIN_DF)
    swept = topics.sweep(fit_data(index), topics.DEFAULT_KS, TOP_TERMS, MAX_ITER, SEED)
    return topics.with_words(swept, index.vocabulary)


def review_topic_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the five themes of the current reviews move over time.

    Each current review gets its dominant topic under the five-topic model of its
    TF-IDF features (as in ``review_dominant_topic``); reviews are then counted per
    review month (UTC) and topic, with each topic's share of that month's reviews.
    """
    index = review_index(spark, data_dir, "unix_review_time")
    model = topics.lda_fit(fit_data(index), 5, MAX_ITER, SEED)
    mixtures = topics.topic_mixtures(model, index.rows, "review_id", "features", "unix_review_time")
    dated = topics.dominant_topic(mixtures, "review_id", "unix_review_time").withColumn(
        "review_date", utc_date(F.col("unix_review_time"))
    )
    return topics.topic_trends(dated, "review_date")
