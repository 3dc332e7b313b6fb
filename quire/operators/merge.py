"""Upserting delivered review records into the review table, and auditing the result.

Stored rows and delivered records are unioned and reduced to one version per review
id with the same grouped-maximum used for current versions. The ordering is
(ingested_at, delivered, delivery_seq, review_text, overall): the latest ingestion
wins, a delivered record wins a tie against a stored row, and a higher delivery
sequence wins among records. Running the merge again on its own output with the
same deliveries yields the same table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quire.operators.corpus import REVIEW_COLUMNS, latest_versions


def delivered_as_reviews(records: DataFrame) -> DataFrame:
    """Valid delivery records in the review table's shape, ingested when they arrived."""
    return records.withColumn("ingested_at", F.col("arrived_at"))


VERSION_TIES = ("delivered", "delivery_seq", "review_text", "overall")


def _all_versions(stored: DataFrame, records: DataFrame) -> DataFrame:
    rows = stored.select(*REVIEW_COLUMNS, F.lit(0).alias("delivered"), F.lit(None).cast("bigint").alias("delivery_seq"))
    new = delivered_as_reviews(records).select(*REVIEW_COLUMNS, F.lit(1).alias("delivered"), "delivery_seq")
    return rows.unionByName(new)


def merge_reviews(stored: DataFrame, records: DataFrame) -> DataFrame:
    """One row per review id over both inputs: its latest version, in the review table's columns."""
    merged = latest_versions(
        _all_versions(stored, records), "review_id", ("ingested_at", *VERSION_TIES),
        (*REVIEW_COLUMNS, "delivered", "delivery_seq"),
    )
    return merged.select(*REVIEW_COLUMNS)


def version_history(stored: DataFrame, records: DataFrame) -> DataFrame:
    """Every version of every review with the period in which it was current.

    ``valid_from`` is when the version was ingested, ``valid_to`` when the next one was; null means
    that it still holds. Of versions ingested at the same moment the one that the merge prefers
    counts, and a version that changes nothing only prolongs the one before it. Rows with
    ``valid_from <= t`` and a ``valid_to`` that is null or after ``t`` are the corpus as it stood at ``t``.
    """
    moment = F.struct("review_id", "ingested_at")
    versions = latest_versions(
        _all_versions(stored, records).withColumn("moment", moment), "moment", VERSION_TIES,
        ("moment", *REVIEW_COLUMNS, "delivered", "delivery_seq"),
    )
    content = [c for c in REVIEW_COLUMNS if c not in ("review_id", "ingested_at")]
    by_time = Window.partitionBy("review_id").orderBy("ingested_at")
    same = F.struct(*content).eqNullSafe(F.lag(F.struct(*content)).over(by_time))
    changes = versions.withColumn("same", same).where(~F.col("same"))
    return changes.select(
        "review_id", F.row_number().over(by_time).alias("version"), F.col("ingested_at").alias("valid_from"),
        F.lead("ingested_at").over(by_time).alias("valid_to"), *content,
    )


def upsert_audit(before: DataFrame, after: DataFrame) -> DataFrame:
    """(review_id, action, old_overall, new_overall, text_changed) for inserted or changed reviews."""
    old = before.select("review_id", F.struct(*REVIEW_COLUMNS).alias("o"))
    new = after.select("review_id", F.struct(*REVIEW_COLUMNS).alias("n"))
    joined = old.join(new, "review_id", "right")
    changed = joined.where(F.col("o").isNull() | ~F.col("o").eqNullSafe(F.col("n")))
    return changed.select(
        "review_id",
        F.when(F.col("o").isNull(), "insert").otherwise("update").alias("action"),
        F.col("o.overall").alias("old_overall"),
        F.col("n.overall").alias("new_overall"),
        (~F.col("o.review_text").eqNullSafe(F.col("n.review_text"))).alias("text_changed"),
    )
