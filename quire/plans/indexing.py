"""Jobs that index the current reviews and profile their vocabulary.

The bags are the tagger-free stem bags of the current reviews. Indexing fits the
vocabulary (5000 terms, minimum document frequency 2), then appends term-count and
TF-IDF vectors; long forms and arrays are read out of those vectors on the JVM.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quire.operators import features, inspect, profiles, sketches
from quire.operators.vocabulary import vocabulary_fit as fit_vocabulary
from quire.plans.corpus import current, lexicon, reviews, stem_bags_of, stop_set
from quire.session import new_folder
from quire.sources import artifacts
from quire.sources.tables import read_table

VOCAB_SIZE = 5000
MIN_DF = 2.0


def review_bags_with(spark: SparkSession, data_dir: str, *keep: str) -> DataFrame:
    return stem_bags_of(current(spark, data_dir, "review_text", *keep), stop_set(spark, data_dir), keep=keep)


def review_index(spark: SparkSession, data_dir: str, *keep: str) -> features.Index:
    return features.index_corpus(review_bags_with(spark, data_dir, *keep), "review_id", VOCAB_SIZE, MIN_DF)


def vocabulary_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    return fit_vocabulary(review_bags_with(spark, data_dir), VOCAB_SIZE, MIN_DF)


def vocabulary_head(spark: SparkSession, data_dir: str, n: int = 50) -> DataFrame:
    return vocabulary_fit(spark, data_dir).where(F.col("term_id") < n).select("term_id", "term").orderBy("term_id")


def term_frequency_long(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.term_frequency_long(review_index(spark, data_dir))


def idf_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.idf_table(review_index(spark, data_dir))


def tfidf_long(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.tfidf_long(review_index(spark, data_dir))


def index_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.indexed_arrays(review_index(spark, data_dir, "overall"), "overall")


def index_raw_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index the texts of all stored reviews without using a key; repeated rows stay separate."""
    texts = reviews(spark, data_dir, "review_text", "overall")
    index = features.index_tagged_texts(texts, "review_text", stop_set(spark, data_dir), lexicon(spark, data_dir), VOCAB_SIZE, MIN_DF)
    return features.indexed_arrays(index, "review_text", "overall").drop("row_id")


def indexed_sample_rows(spark: SparkSession, data_dir: str, n: int = 5, order_by: str | None = None) -> DataFrame:
    """``n`` indexed reviews; with ``order_by`` the first by that column, ties by ``review_id``."""
    return inspect.take_rows(index_reviews(spark, data_dir), n, order_by, "review_id")


def tfidf_keywords_per_review(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.top_weighted_terms(review_index(spark, data_dir), 5)


def vocabulary_save_load(spark: SparkSession, data_dir: str, destination: str | None = None) -> DataFrame:
    """Store the vocabulary (replacing an earlier copy) and read it back in a fresh read."""
    destination = destination or new_folder(spark, "vocabulary")
    artifacts.save_vocabulary(vocabulary_fit(spark, data_dir), destination)
    return artifacts.load_vocabulary(spark, destination)


def bag_length_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiles.bag_length_histogram(review_bags_with(spark, data_dir))


def top_terms_per_product(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiles.top_terms_per_product(review_bags_with(spark, data_dir, "asin"), 10)


def vocabulary_by_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiles.vocabulary_by_rating(review_bags_with(spark, data_dir, "overall"), 20)


def vocabulary_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    products = read_table(spark, data_dir, "products", "asin", "categories")
    return profiles.vocabulary_by_category(review_bags_with(spark, data_dir, "asin"), products, 20)


def approx_distinct_stems_per_product(spark: SparkSession, data_dir: str) -> DataFrame:
    return sketches.approx_distinct_terms(review_bags_with(spark, data_dir, "asin"), "asin")


def approx_bag_length_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return sketches.approx_length_quantiles(review_bags_with(spark, data_dir, "overall"))


def approx_heavy_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    return sketches.heavy_terms(review_bags_with(spark, data_dir), 0.001)
