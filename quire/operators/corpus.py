"""Corpus-level operators: current versions, blank-text guard, counts and data reports.

The review table stores every ingested copy of a review. The current version of a
review is the copy with the latest ``ingested_at``; ties go to the larger text (NULL
smallest), then the larger rating. It is computed with a grouped ``max`` over a
struct, which Spark aggregates partially on the map side, so a review id stored
many times costs one row per map task in the shuffle rather than all its copies.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quire.functions.text import is_blank

REVIEW_COLUMNS = (
    "review_id", "reviewer_id", "asin", "reviewer_name", "helpful", "review_text", "overall",
    "summary", "unix_review_time", "review_time", "ingested_at",
)
VERSION_ORDER = ("ingested_at", "review_text", "overall")


def latest_versions(df: DataFrame, key: str, order: tuple[str, ...], columns: tuple[str, ...] | None = None) -> DataFrame:
    """One row per ``key``: the row that is largest by ``order`` (NULLs smallest).

    Remaining columns break any further tie, so the result is deterministic.
    """
    columns = tuple(columns or df.columns)
    rest = [c for c in columns if c != key and c not in order]
    ranked = F.struct(*[F.col(c).alias(f"_o{i}") for i, c in enumerate(order)], *[F.col(c) for c in rest])
    best = df.groupBy(key).agg(F.max(ranked).alias("_best"))
    return best.select(
        *[F.col(key) if c == key else F.col(f"_best._o{order.index(c)}").alias(c) if c in order
          else F.col(f"_best.{c}").alias(c) for c in columns]
    )


def utc_date(unix_seconds) -> "F.Column":
    """The UTC calendar date of a count of seconds since the epoch, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(unix_seconds / 86400).cast("int"))


def current_reviews(reviews: DataFrame, columns: tuple[str, ...] | None = None) -> DataFrame:
    """The current version of every review (exact repeats collapse).

    With ``columns``, only those (plus the id and ordering columns) are read and
    shuffled; copies sharing an id and ingestion time are identical, so the other
    columns never decide between versions.
    """
    if columns is None:
        return latest_versions(reviews, "review_id", VERSION_ORDER, REVIEW_COLUMNS)
    wanted = tuple(dict.fromkeys(("review_id", *VERSION_ORDER, *columns)))
    return latest_versions(reviews.select(*wanted), "review_id", VERSION_ORDER, wanted)


def text_guard(reviews: DataFrame, text_col: str = "review_text", id_col: str = "review_id") -> DataFrame:
    """Every row keeps a non-NULL ``text``; ``is_blank`` marks NULL or white-space-only text."""
    text = F.col(text_col)
    return reviews.select(id_col, F.coalesce(text, F.lit("")).alias("text"), is_blank(text).alias("is_blank"))


def review_count(reviews: DataFrame) -> DataFrame:
    """Stored rows, distinct reviews, and reviews whose current text is blank, in one pass."""
    ranked = F.struct(*[F.col(c) for c in VERSION_ORDER])
    per_review = reviews.groupBy("review_id").agg(
        F.count(F.lit(1)).alias("copies"), F.max(ranked).alias("current")
    )
    return per_review.agg(
        F.sum("copies").cast("bigint").alias("n_rows"),
        F.count(F.lit(1)).alias("n_reviews"),
        F.count_if(is_blank(F.col("current.review_text"))).alias("n_blank"),
    )


def repeat_report(reviews: DataFrame) -> DataFrame:
    """Review ids stored more than once: copies, distinct versions, latest ingestion."""
    versions = reviews.groupBy(*reviews.columns).agg(F.count(F.lit(1)).alias("copies"))
    per_id = versions.groupBy("review_id").agg(
        F.sum("copies").alias("n_rows"),
        F.count(F.lit(1)).alias("n_versions"),
        F.max("ingested_at").alias("latest_ingested_at"),
    )
    return per_id.where(F.col("n_rows") > 1).select(
        "review_id", F.col("n_rows").cast("bigint"), F.col("n_versions").cast("bigint"), "latest_ingested_at"
    )


def orphan_products(current: DataFrame, products: DataFrame) -> DataFrame:
    """Product keys of current reviews that are NULL or missing from the catalog.

    Reviews are counted per product first, so the join sees one row per product even
    when one product holds a large share of all reviews.
    """
    per_asin = current.groupBy("asin").agg(F.count(F.lit(1)).alias("n_reviews"))
    known = products.select("asin").where(F.col("asin").isNotNull())
    return per_asin.join(known, "asin", "left_anti").select("asin", "n_reviews")


def late_report(current: DataFrame, late_days: int = 30) -> DataFrame:
    """Per UTC year of writing: reviews, reviews ingested more than ``late_days`` later, worst delay."""
    delay = F.unix_micros(F.col("ingested_at")) / 1_000_000 - F.col("unix_review_time")
    year = F.year(utc_date(F.col("unix_review_time")))
    return (
        current.select(year.alias("review_year"), delay.alias("delay"))
        .groupBy("review_year")
        .agg(
            F.count(F.lit(1)).alias("n_reviews"),
            F.count_if(F.col("delay") > late_days * 86400).alias("n_late"),
            F.floor(F.max("delay") / 86400).cast("bigint").alias("max_delay_days"),
        )
    )
