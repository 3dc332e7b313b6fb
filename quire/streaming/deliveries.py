"""Streaming ingestion of review deliveries with Structured Streaming.

A landing table of raw lines ``(delivery_seq, arrived_at, file_name, line_no, line)``
grows as files arrive; it is read with ``readStream`` and each micro-batch is
processed by ``foreachBatch``. Progress lives in the stream's checkpoint folder.

Exactly-once results come from idempotent batch outputs: everything a batch writes
goes to ``{root}/{table}/batch_id={N}`` in overwrite mode, and a batch only reads what
batches before it wrote. When a batch is replayed after a failure or restart, it
recomputes and replaces its own output, so no record is lost or doubled.

Per batch:

* ``keys``: (file_name, line_no) of every first delivery, so a line delivered again
  in a later batch is skipped (anti-join against earlier batches' keys).
* ``records`` and ``quarantine``: good records and rejected lines with reasons.
* optional ``daily`` counts: per review date, records on time or late, where a
  record is late when its review time is more than the allowed lateness below the
  largest review time among records that arrived strictly earlier. Between batches
  one row of state is carried (``maxima``): the last arrival time, the largest review
  time before it and the largest of all. Records that share an arrival time are
  therefore judged alike, however the stream is cut into batches.
* optional ``topics``: the topic mixture of each record's text under a fitted model that
  stays as it is. It depends on the text alone, so batches and restarts don't matter.
* optional ``docs`` and ``term_deltas``: the latest bag of each review seen in the
  batch, and the change it makes to document and corpus frequencies, withdrawing the
  counts of the version it supersedes.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quire.operators.analysis import stem_bags
from quire.operators.corpus import latest_versions, utc_date
from quire.operators.vocabulary import term_stats
from quire.sources.topic_models import TopicModel
from quire.sources import deliveries
from quire.session import broadcast_if_small
from quire.sources.json_lines import path_exists

RAW_SCHEMA = "delivery_seq bigint, arrived_at timestamp, file_name string, line_no int, line string"
LATENESS_SECONDS = 7 * 24 * 3600
MAXIMA_SCHEMA = "last_arrival bigint, max_before bigint, max_time bigint"  # arrival in microseconds


def batch_path(root: str, table: str, batch_id: int) -> str:
    return f"{root.rstrip('/')}/{table}/batch_id={batch_id}"


def earlier(spark: SparkSession, root: str, table: str, batch_id: int) -> DataFrame | None:
    """What batches before ``batch_id`` wrote to ``table`` (None when nothing yet)."""
    path = f"{root.rstrip('/')}/{table}"
    if not path_exists(spark, path):
        return None
    return spark.read.parquet(path).where(F.col("batch_id") < batch_id).drop("batch_id")


def read_output(spark: SparkSession, root: str, table: str) -> DataFrame | None:
    path = f"{root.rstrip('/')}/{table}"
    if not path_exists(spark, path):
        return None
    return spark.read.parquet(path)


@dataclass
class DeliveryBatches:
    """The ``foreachBatch`` function of the delivery stream.

    ``daily_counts`` turns on the per-day on-time and late counts, ``term_counts`` the running
    term frequencies, and ``topic_model`` the topics of each record. The last two need
    ``stop_set``, a stop-word table.
    """

    root: str
    daily_counts: bool = False
    stop_set: DataFrame | None = None
    term_counts: bool = False
    topic_model: TopicModel | None = None
    lateness_seconds: int = LATENESS_SECONDS

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        first = deliveries.first_deliveries(batch)
        seen = earlier(spark, self.root, "keys", batch_id)
        if seen is not None:
            first = first.join(seen.select("file_name", "line_no"), ["file_name", "line_no"], "left_anti")
        parsed = deliveries.parse_lines(first).persist()
        records = deliveries.valid_records(parsed)
        self._write(records, "records", batch_id)
        self._write(deliveries.rejected_lines(parsed), "quarantine", batch_id)
        if self.daily_counts:
            self._daily(spark, records, batch_id)
        if self.topic_model is not None:
            bags = stem_bags(records, "delivery_seq", "review_text", self.stop_set, keep=("review_id",))
            self._write(self.topic_model.scored(bags, "delivery_seq", "review_id"), "topics", batch_id)
        if self.term_counts:
            self._term_deltas(spark, records, batch_id)
        # Keys go last: a batch that fails before this point is replayed in full.
        self._write(parsed.select("file_name", "line_no"), "keys", batch_id)
        parsed.unpersist()

    def _write(self, df: DataFrame, table: str, batch_id: int) -> None:
        df.write.mode("overwrite").parquet(batch_path(self.root, table, batch_id))

    def _daily(self, spark: SparkSession, records: DataFrame, batch_id: int) -> None:
        timed = records.where(F.col("unix_review_time").isNotNull()).select("arrived_at", "unix_review_time")
        written = batch_path(self.root, "maxima", batch_id - 1)
        known = spark.read.parquet(written).first() if path_exists(spark, written) else (None, None, None)
        last_arrival, max_before, max_time = known
        carried = F.when(F.unix_micros("arrived_at") > F.lit(last_arrival), F.lit(max_time)).otherwise(F.lit(max_before))
        # Largest review time among records that arrived strictly earlier within the
        # batch, as a two-level prefix maximum: one row per arrival time, a running
        # maximum within each arrival hour (hours in parallel), and a running maximum
        # over the batch's hours (one row per hour).
        per_time = timed.groupBy("arrived_at").agg(F.max("unix_review_time").alias("m")).withColumn(
            "hour", F.date_trunc("hour", "arrived_at")
        )
        earlier_rows = Window.unboundedPreceding, -1
        in_hour = Window.partitionBy("hour").orderBy("arrived_at").rowsBetween(*earlier_rows)
        over_hours = Window.orderBy("hour").rowsBetween(*earlier_rows)
        hour_prior = per_time.groupBy("hour").agg(F.max("m").alias("hour_max")).select(
            "hour", F.max("hour_max").over(over_hours).alias("before_hour")
        )
        prior = per_time.join(hour_prior, "hour").select(
            "arrived_at", "m",
            F.greatest(F.max("m").over(in_hour), F.col("before_hour"), carried.cast("bigint")).alias("prior_max"),
        )
        flagged = timed.join(prior.drop("m"), "arrived_at").withColumn(
            "late", F.coalesce(F.col("unix_review_time") < F.col("prior_max") - self.lateness_seconds, F.lit(False))
        )
        counts = flagged.groupBy(utc_date(F.col("unix_review_time")).alias("review_date")).agg(
            F.count_if(~F.col("late")).alias("n_on_time"), F.count_if("late").alias("n_late")
        )
        self._write(counts, "daily", batch_id)
        top = prior.agg(F.max(F.struct(F.unix_micros("arrived_at"), "prior_max", "m"))).first()[0]
        if top is not None:
            arrival, prior_max, _ = top
            seen = max(v for v in top[1:] if v is not None)
            max_before = prior_max if last_arrival is None or arrival >= last_arrival else seen
            last_arrival = arrival if last_arrival is None else max(arrival, last_arrival)
            max_time = seen if max_time is None else max(seen, max_time)
        self._write(spark.createDataFrame([(last_arrival, max_before, max_time)], MAXIMA_SCHEMA), "maxima", batch_id)

    def _term_deltas(self, spark: SparkSession, records: DataFrame, batch_id: int) -> None:
        bags = stem_bags(records, "review_id", "review_text", self.stop_set, keep=("arrived_at", "delivery_seq"))
        latest = latest_versions(bags, "review_id", ("arrived_at", "delivery_seq"),
                                 ("review_id", "arrived_at", "delivery_seq", "bow"))
        self._write(latest, "docs", batch_id)
        # Read the written bags back: the analysis runs once and the lineage is cut.
        latest = spark.read.parquet(batch_path(self.root, "docs", batch_id))
        added = term_stats(latest)
        older = earlier(spark, self.root, "docs", batch_id)
        if older is not None:
            # Only the reviews of this batch are regrouped, not all that came before.
            again = older.join(broadcast_if_small(latest.select("review_id")), "review_id", "left_semi")
            replaced = latest_versions(again, "review_id", ("arrived_at", "delivery_seq"),
                                       ("review_id", "arrived_at", "delivery_seq", "bow"))
            removed = term_stats(replaced).select(
                "term", (-F.col("corpus_freq")).alias("corpus_freq"), (-F.col("doc_freq")).alias("doc_freq")
            )
            added = added.unionByName(removed)
        delta = added.groupBy("term").agg(
            F.sum("doc_freq").alias("doc_freq"), F.sum("corpus_freq").alias("corpus_freq")
        )
        self._write(delta, "term_deltas", batch_id)


def start(spark: SparkSession, source: str, checkpoint: str, process: Callable[[DataFrame, int], None],
          files_per_batch: int = 1000) -> StreamingQuery:
    """Process every file now present under ``source`` and stop (``availableNow``).

    Restarting with the same ``checkpoint`` continues where the last run stopped. A
    batch takes up to ``files_per_batch`` files; results do not depend on it.
    """
    stream = spark.readStream.schema(RAW_SCHEMA).option("maxFilesPerTrigger", files_per_batch).parquet(source)
    return (
        stream.writeStream.foreachBatch(process)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def ingested_records(spark: SparkSession, root: str) -> DataFrame:
    out = read_output(spark, root, "records")
    if out is None:
        return spark.createDataFrame([], deliveries.RECORD_SCHEMA)
    return out.select(*deliveries.RECORD_COLUMNS)


def quarantined_lines(spark: SparkSession, root: str) -> DataFrame:
    out = read_output(spark, root, "quarantine")
    if out is None:
        return spark.createDataFrame([], "delivery_seq bigint, file_name string, line_no int, line string, reason string")
    return out.drop("batch_id")


def review_topics(spark: SparkSession, root: str) -> DataFrame:
    """Number of known terms, likeliest topic and topic mixture of every record so far."""
    out = read_output(spark, root, "topics")
    if out is None:
        return spark.createDataFrame([], "delivery_seq bigint, review_id bigint, n_terms bigint, topic int, mix array<double>")
    return out.drop("batch_id")


def daily_review_counts(spark: SparkSession, root: str) -> DataFrame:
    """Final per-day counts over every processed batch."""
    out = read_output(spark, root, "daily")
    if out is None:
        return spark.createDataFrame([], "review_date date, n_on_time bigint, n_late bigint")
    return out.groupBy("review_date").agg(
        F.sum("n_on_time").cast("bigint").alias("n_on_time"), F.sum("n_late").cast("bigint").alias("n_late")
    )


def term_document_frequencies(spark: SparkSession, root: str) -> DataFrame:
    """Running document and corpus frequencies over the current version of each review."""
    out = read_output(spark, root, "term_deltas")
    if out is None:
        return spark.createDataFrame([], "term string, doc_freq bigint, corpus_freq bigint")
    summed = out.groupBy("term").agg(
        F.sum("doc_freq").cast("bigint").alias("doc_freq"), F.sum("corpus_freq").cast("bigint").alias("corpus_freq")
    )
    return summed.where(F.col("doc_freq") > 0)
