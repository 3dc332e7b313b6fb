"""The delivery stream across restarts and a failed batch equals the batch computation."""

import collections
import datetime as dt
import json
import os

import pytest
from pyspark.sql import functions as F

from quire.operators import analysis
from quire.sources import deliveries
from quire.streaming import deliveries as stream

T0 = dt.datetime(2017, 1, 1)


def line(rid, text, ut, overall=4.0):
    return json.dumps({"reviewId": rid, "reviewText": text, "overall": overall, "unixReviewTime": ut})


# Made-up deliveries in arrival order: corrections, a late review, bad lines and a redelivery.
ROWS = [
    (1, T0, "f1", 1, line(1, "Brave dragons guard castles.", 1483228800)),
    (2, T0 + dt.timedelta(hours=1), "f1", 2, line(2, "A quiet murder mystery.", 1483315200)),
    (3, T0 + dt.timedelta(hours=2), "f1", 3, "{oops"),
    (4, T0 + dt.timedelta(days=2), "f2", 1, line(1, "Dragons and more dragons.", 1483228800, 5.0)),
    (5, T0 + dt.timedelta(days=2), "f2", 2, line(3, "An old story of castles.", 1480000000)),
    (6, T0 + dt.timedelta(days=3), "f1", 2, line(2, "redelivered copy must be skipped", 1483315200)),
    (7, T0 + dt.timedelta(days=4), "f3", 1, line(4, "Fresh kittens everywhere.", 1483574400)),
    (8, T0 + dt.timedelta(days=4), "f3", 2, json.dumps({"reviewText": "no id"})),
]
SCHEMA = "delivery_seq long, arrived_at timestamp, file_name string, line_no int, line string"


def run_stream(spark, scratch_dir, process_factory):
    source, checkpoint = os.path.join(scratch_dir, "landing"), os.path.join(scratch_dir, "checkpoint")
    root = os.path.join(scratch_dir, "out")
    process = process_factory(root)
    failed = {"done": False}

    def flaky(df, batch_id):
        process(df, batch_id)
        if batch_id == 1 and not failed["done"]:
            failed["done"] = True
            raise RuntimeError("made-up failure after the batch wrote its output")

    for chunk in (ROWS[:3], ROWS[3:6], ROWS[6:]):
        spark.createDataFrame(chunk, SCHEMA).coalesce(1).write.mode("append").parquet(source)
        for _ in range(2):
            q = stream.start(spark, source, checkpoint, flaky)
            try:
                q.awaitTermination()
                break
            except Exception:
                assert failed["done"]
    assert failed["done"]
    return root


def test_ingest_equals_batch_records(spark, scratch_dir):
    root = run_stream(spark, scratch_dir, lambda r: stream.DeliveryBatches(r))
    raw = spark.createDataFrame(ROWS, SCHEMA)
    batch = deliveries.valid_records(deliveries.parse_lines(deliveries.first_deliveries(raw)))
    got = stream.ingested_records(spark, root)
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, batch.collect()))
    assert sorted(r["delivery_seq"] for r in stream.quarantined_lines(spark, root).collect()) == [3, 8]


def test_daily_counts_match_brute_force(spark, scratch_dir):
    root = run_stream(spark, scratch_dir, lambda r: stream.DeliveryBatches(r, daily_counts=True))
    good = [r for r in ROWS if r[0] not in (3, 6, 8)]
    expected = collections.defaultdict(lambda: [0, 0])
    for seq, arrived, *_ , text in good:
        ut = json.loads(text)["unixReviewTime"]
        earlier = [json.loads(o[4])["unixReviewTime"] for o in good if o[1] < arrived]
        late = bool(earlier) and ut < max(earlier) - 7 * 86400
        day = dt.datetime.fromtimestamp(ut, dt.timezone.utc).date()
        expected[day][1 if late else 0] += 1
    got = {r["review_date"]: [r["n_on_time"], r["n_late"]] for r in stream.daily_review_counts(spark, root).collect()}
    assert got == dict(expected)
    assert any(v[1] for v in got.values())


def test_term_frequencies_retract_superseded_versions(spark, scratch_dir, small):
    stops = analysis.stop_word_set(spark.read.parquet(os.path.join(small, "stop_words.parquet")))
    root = run_stream(spark, scratch_dir, lambda r: stream.DeliveryBatches(r, stop_set=stops, term_counts=True))
    got = {r["term"]: (r["doc_freq"], r["corpus_freq"]) for r in stream.term_document_frequencies(spark, root).collect()}
    latest = {1: "Dragons and more dragons.", 2: "A quiet murder mystery.", 3: "An old story of castles.",
              4: "Fresh kittens everywhere."}
    docs = spark.createDataFrame(list(latest.items()), "review_id long, review_text string")
    bags = [r["bow"] for r in analysis.stem_bags(docs, "review_id", "review_text", stops).collect()]
    expected = {}
    for bag in bags:
        for t in set(bag):
            d, c = expected.get(t, (0, 0))
            expected[t] = (d + 1, c + bag.count(t))
    assert got == expected
    assert "guard" not in got


# Made-up records (arrival hour, review day); several arrive at the same time and some arrive out of order.
TIMED = [(0, 10), (1, 40), (1, 20), (1, 60), (2, 45), (2, 55), (2, 90), (2, 70), (5, 80), (4, 85), (6, 95)]


@pytest.mark.parametrize("cuts", [[], [3], [2, 6], [1, 2, 3, 4, 5, 6, 7, 8]])
def test_late_counts_do_not_depend_on_batches(spark, scratch_dir, cuts):
    rows = [(i, T0 + dt.timedelta(hours=hour), "f", i, line(i, "text", day * 86400)) for i, (hour, day) in enumerate(TIMED)]
    process = stream.DeliveryBatches(scratch_dir, daily_counts=True)
    for batch_id, (start, end) in enumerate(zip([0, *cuts], [*cuts, len(rows)], strict=True)):
        process(spark.createDataFrame(rows[start:end], SCHEMA), batch_id)
    late = {d for h, d in TIMED if any(d < other - 7 for hour, other in TIMED if hour < h)}
    counts = stream.daily_review_counts(spark, scratch_dir).where("n_late > 0").collect()
    assert {(r["review_date"] - dt.date(1970, 1, 1)).days for r in counts} == late


def test_one_batch_takes_several_files(spark, scratch_dir):
    source, seen = os.path.join(scratch_dir, "landing"), []
    for chunk in (ROWS[:3], ROWS[3:6], ROWS[6:]):
        spark.createDataFrame(chunk, SCHEMA).coalesce(1).write.mode("append").parquet(source)
    query = stream.start(spark, source, os.path.join(scratch_dir, "checkpoint"), lambda df, i: seen.append(df.count()))
    query.awaitTermination()
    assert seen == [len(ROWS)]
