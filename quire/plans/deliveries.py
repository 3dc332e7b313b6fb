"""Jobs over raw review deliveries: parsing, quarantine, schema drift and the upsert merge."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quire.operators import corpus, merge
from quire.operators.vocabulary import vocabulary_fit, vocabulary_diff
from quire.plans.corpus import current, reviews, stem_bags_of, stop_set
from quire.plans.indexing import MIN_DF, VOCAB_SIZE
from quire.sources import deliveries
from quire.session import new_folder
from quire.sources.json_lines import ensure_absent
from quire.sources.tables import read_table


def raw_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "review_deliveries", "delivery_seq", "arrived_at", "file_name", "line_no", "line")


def parsed_first_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    return deliveries.parse_lines(deliveries.first_deliveries(raw_deliveries(spark, data_dir)))


def delivery_json_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every delivered line, redeliveries included, parsed with the explicit schema."""
    return deliveries.scan_with_corrupt_records(deliveries.parse_lines(raw_deliveries(spark, data_dir)))


def delivered_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Good first-delivered records, one per line."""
    return deliveries.valid_records(parsed_first_deliveries(spark, data_dir))


def delivery_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    return deliveries.rejected_lines(parsed_first_deliveries(spark, data_dir))


def delivery_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    return deliveries.schema_drift(parsed_first_deliveries(spark, data_dir))


def merged_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """The review table after merging the delivered records (not written)."""
    return merge.merge_reviews(reviews(spark, data_dir), delivered_records(spark, data_dir))


def review_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """All versions of the reviews, stored and delivered, with the periods in which they were current."""
    return merge.version_history(reviews(spark, data_dir), delivered_records(spark, data_dir))


def upsert_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return merge.upsert_audit(current(spark, data_dir), merged_reviews(spark, data_dir))


def vocabulary_refresh_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Term ids that change when the vocabulary is refitted after the merge."""
    stops = stop_set(spark, data_dir)
    old = vocabulary_fit(stem_bags_of(current(spark, data_dir, "review_text"), stops), VOCAB_SIZE, MIN_DF)
    new = vocabulary_fit(stem_bags_of(corpus.current_reviews(merged_reviews(spark, data_dir)), stops), VOCAB_SIZE, MIN_DF)
    return vocabulary_diff(old, new)


def ingest_deliveries(raw: DataFrame, records_path: str, quarantine_path: str) -> DataFrame:
    """Parse first deliveries once, write valid records and the quarantine, return the records.

    Both destinations are checked before either is written. The parsed lines are
    written to the record table and the quarantine from one persisted parse.
    """
    spark = raw.sparkSession
    ensure_absent(spark, records_path, quarantine_path)
    parsed = deliveries.parse_lines(deliveries.first_deliveries(raw)).persist()
    deliveries.valid_records(parsed).write.mode("errorifexists").parquet(records_path)
    deliveries.rejected_lines(parsed).write.mode("errorifexists").parquet(quarantine_path)
    parsed.unpersist()
    return spark.read.parquet(records_path)


def review_delivery_ingest(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Ingest every delivery into a record table and a quarantine under a new folder."""
    root = root or new_folder(spark, "delivery-ingest")
    return ingest_deliveries(raw_deliveries(spark, data_dir), f"{root}/records", f"{root}/quarantine")
