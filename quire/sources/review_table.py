"""The review table in buckets by review id, of which a merge rewrites only those that it changes.

Each release of the table (see ``releases``) lists one folder for every bucket: its own for
buckets that it wrote, those of earlier releases for all others. A reader sees the table
before or after a merge, never in between, and a merge that stops midway changes nothing.
Folders of earlier releases are left for readers that still use them; one merge must end
before the next one starts.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quire.operators.corpus import current_reviews
from quire.operators.merge import merge_reviews
from quire.session import stored
from quire.sources.releases import current_release, new_release, publish_release

BUCKETS = 64
REVIEW_SCHEMA = (
    "review_id bigint, reviewer_id string, asin string, reviewer_name string, helpful array<bigint>, review_text string, "
    "overall double, summary string, unix_review_time bigint, review_time string, ingested_at timestamp"
)
FOLDERS_SCHEMA = "bucket int, folder string"  # the folder is null for a bucket without rows


def _bucket(buckets: int) -> Column:
    return F.pmod(F.xxhash64("review_id"), F.lit(buckets)).cast("int")


def _folders(spark: SparkSession, root: str) -> dict[int, str | None]:
    rows = spark.read.schema(FOLDERS_SCHEMA).parquet(f"{current_release(spark, root)}/folders").collect()
    return {r.bucket: r.folder for r in rows}


def _read(spark: SparkSession, folders: Iterable[str | None]) -> DataFrame:
    there = [folder for folder in folders if folder]
    return spark.read.schema(REVIEW_SCHEMA).parquet(*there) if there else spark.createDataFrame([], REVIEW_SCHEMA)


def _publish(rows: DataFrame, root: str, folders: dict[int, str | None]) -> None:
    """Publish a release with the buckets of ``rows`` in new folders and all others where they are."""
    spark, release = rows.sparkSession, new_release(root)
    rows.withColumn("bucket", _bucket(len(folders))).repartition("bucket").write.partitionBy("bucket").parquet(f"{release}/rows")
    written = spark.read.schema("review_id bigint, bucket int").parquet(f"{release}/rows").select("bucket").distinct().collect()
    folders = folders | {r.bucket: f"{release}/rows/bucket={r.bucket}" for r in written}
    spark.createDataFrame(sorted(folders.items()), FOLDERS_SCHEMA).coalesce(1).write.parquet(f"{release}/folders")
    publish_release(spark, release)


def create_review_table(reviews: DataFrame, root: str, buckets: int = BUCKETS) -> None:
    """Store the current version of each review. A bucket should fit a task: choose their number by the table's size."""
    _publish(current_reviews(reviews), root, dict.fromkeys(range(buckets)))


def read_review_table(spark: SparkSession, root: str) -> DataFrame:
    """The table as the last complete merge left it."""
    return _read(spark, _folders(spark, root).values())


def merge_into_review_table(spark: SparkSession, root: str, records: DataFrame) -> None:
    """Merge delivered records into the table. Merging the same records again changes no row."""
    folders, records = _folders(spark, root), stored(records, "merged-records")
    changed = [r.bucket for r in records.select(_bucket(len(folders)).alias("bucket")).distinct().collect()]
    if changed:
        _publish(merge_reviews(_read(spark, [folders[b] for b in changed]), records), root, folders)
