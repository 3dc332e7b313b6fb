"""Delivery parsing against a brute-force classifier written with Python's json module."""

import json
import os

import pytest

from quire.sources import deliveries

FIELDS = {name: t for name, _, t in deliveries.REVIEW_FIELDS}


def _reject_constant(name):
    raise ValueError(name)


def brute_force(line):
    """(reason, parsed object) for one line, following RFC 8259 and the field types."""
    try:
        v = json.loads(line, parse_constant=_reject_constant)
    except (ValueError, RecursionError):
        return "not_json", None
    if not isinstance(v, dict):
        return "not_object", None
    if type(v.get("reviewId")) is not int or abs(v["reviewId"]) >= 2**63:
        return "missing_id", v

    def fits(x, t):
        if x is None:
            return True
        if t == "bigint":
            return isinstance(x, int) and not isinstance(x, bool) and -(2**63) <= x < 2**63
        if t == "double":
            return isinstance(x, (int, float)) and not isinstance(x, bool)
        if t == "string":
            return isinstance(x, str)
        return isinstance(x, list) and all(fits(e, "bigint") for e in x)

    if not all(fits(v.get(name), t) for name, t in FIELDS.items()):
        return "bad_type", v
    if v.get("overall") is not None and not 1 <= v["overall"] <= 5:
        return "out_of_range", v
    return None, v


# Made-up delivery lines covering each rejection reason and odd but valid forms.
LINES = [
    '{"reviewId": 1, "reviewText": "fine", "overall": 5.0}',
    '  {"reviewId": 2, "overall": 4}\t',
    '{"reviewId": 3, "reviewText": "caf\\u00e9 \\"quoted\\" \\\\ done", "helpful": [1, 2]}',
    '{"reviewId": 4, "overall": 3.5, "image": ["x"], "style": {"a": 1}}',
    '{"reviewId": 5} trailing junk',
    '{"reviewId": 6}{"reviewId": 7}',
    '{oops',
    '',
    '[1, 2]',
    '"just a string"',
    'null',
    "{'reviewId': 8}",
    '{"reviewId": NaN}',
    '{"reviewText": "no id"}',
    '{"reviewId": null}',
    '{"reviewId": "9"}',
    '{"reviewId": 10.0}',
    '{"reviewId": 99999999999999999999999}',
    '{"reviewId": 11, "overall": "five"}',
    '{"reviewId": 12, "overall": "4.0"}',
    '{"reviewId": 13, "reviewText": 42}',
    '{"reviewId": 14, "overall": 7.0}',
    '{"reviewId": 15, "overall": 0.0}',
    '{"reviewId": 16, "helpful": [1, "x"]}',
    '{"reviewId": 17, "helpful": []}',
    '{"reviewId": 18, "unixReviewTime": 1.5e9}',
    '{"reviewId": 19, "reviewText": null, "overall": null}',
    '{"reviewId": 20, "overall": 1e0}',
    '{"reviewId": 21, "summary": "]} still text {["}',
    '{"reviewId": 22, "overall": 9, "overall": 3, "style": {"a": 1, "a": 2}}',
    '{"reviewId": 23, "reviewId": null}',
    '{"reviewId": 24}]',
    '{"reviewId": 25}, {"a": [1]}',
    '{"reviewId": 26, "style": {"a": [1, {"b": "}"}]}} "}',
    '{"reviewId": 27, "style": {"a": [1, {"b": "}"}]}}',
    '"text" {}',
]


def parsed_table(spark, lines):
    rows = [(i, None, f"f{i}", 1, line) for i, line in enumerate(lines)]
    raw = spark.createDataFrame(rows, "delivery_seq long, arrived_at timestamp, file_name string, line_no int, line string")
    return deliveries.parse_lines(raw)


def test_reasons_match_brute_force_on_crafted_lines(spark):
    got = {r["delivery_seq"]: r["reason"] for r in parsed_table(spark, LINES).collect()}
    expected = {i: brute_force(line)[0] for i, line in enumerate(LINES)}
    assert got == expected


def test_lines_are_parsed_once(spark, capsys):
    parsed = parsed_table(spark, LINES)
    for found in (deliveries.valid_records(parsed), deliveries.rejected_lines(parsed)):
        found.explain()
        assert capsys.readouterr().out.count("parseJson") == 1


def test_values_of_good_lines_are_kept_exactly(spark):
    records = deliveries.valid_records(parsed_table(spark, LINES)).collect()
    by_id = {r["review_id"]: r for r in records}
    assert by_id[3]["review_text"] == 'café "quoted" \\ done' and by_id[3]["helpful"] == [1, 2]
    assert by_id[2]["overall"] == 4.0 and by_id[20]["overall"] == 1.0
    assert by_id[22]["overall"] == 3.0  # the last value of a repeated name
    assert by_id[19]["review_text"] is None and by_id[21]["summary"] == "]} still text {["


def test_scan_marks_only_type_errors_as_corrupt(spark):
    scan = {r["delivery_seq"]: r for r in deliveries.scan_with_corrupt_records(parsed_table(spark, LINES)).collect()}
    assert scan[13]["corrupt_record"] is None and scan[13]["reviewId"] is None  # missing id is not corrupt
    assert scan[21]["corrupt_record"] is None and scan[21]["overall"] == 7.0  # out of range is not corrupt
    assert scan[15]["corrupt_record"] == LINES[15] and scan[15]["reviewId"] is None
    assert scan[4]["corrupt_record"] == LINES[4]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_table_lines_match_brute_force(spark, data_root, folder):
    raw = spark.read.parquet(os.path.join(data_root, folder, "review_deliveries.parquet"))
    first = deliveries.first_deliveries(raw)
    got = {r["delivery_seq"]: r["reason"] for r in deliveries.parse_lines(first).select("delivery_seq", "reason").collect()}
    lines = {r["delivery_seq"]: r["line"] for r in first.collect()}
    expected = {seq: brute_force(line)[0] for seq, line in lines.items()}
    assert got == expected
    records = {r["delivery_seq"]: r for r in deliveries.valid_records(deliveries.parse_lines(first)).collect()}
    for seq, rec in records.items():
        v = brute_force(lines[seq])[1]
        assert rec["review_id"] == v["reviewId"] and rec["review_text"] == v.get("reviewText")


def test_first_delivery_wins(spark):
    rows = [(1, None, "a", 1, '{"reviewId": 1}'), (2, None, "a", 2, "x"), (3, None, "a", 1, '{"reviewId": 99}')]
    raw = spark.createDataFrame(rows, "delivery_seq long, arrived_at timestamp, file_name string, line_no int, line string")
    assert sorted(r["delivery_seq"] for r in deliveries.first_deliveries(raw).collect()) == [1, 2]


def test_schema_drift_counts_extra_and_missing_fields(spark):
    drift = {(r["field"], r["kind"]): r["n_lines"] for r in deliveries.schema_drift(parsed_table(spark, LINES)).collect()}
    objects = [json.loads(l) for l in LINES if brute_force(l)[0] != "not_json" and brute_force(l)[0] != "not_object"]
    assert drift[("image", "extra")] == sum("image" in o for o in objects)
    assert drift[("reviewId", "missing")] == sum("reviewId" not in o for o in objects)
    assert drift[("asin", "missing")] == sum("asin" not in o for o in objects)
