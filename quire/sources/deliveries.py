"""Raw JSON review deliveries: first deliveries, strict parsing and quarantine.

A delivery is a table of raw lines ``(delivery_seq, arrived_at, file_name, line_no, line)``.
Lines are parsed on the JVM with Spark's VARIANT type. Each expected field is then
checked against its JSON type, so a string never passes for a number and a number
never passes for a string, which Spark's plain JSON reader would allow.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Expected top-level fields of a review line: JSON name, column name, SQL type.
REVIEW_FIELDS = (
    ("reviewId", "review_id", "bigint"),
    ("reviewerID", "reviewer_id", "string"),
    ("asin", "asin", "string"),
    ("reviewerName", "reviewer_name", "string"),
    ("helpful", "helpful", "array<bigint>"),
    ("reviewText", "review_text", "string"),
    ("overall", "overall", "double"),
    ("summary", "summary", "string"),
    ("unixReviewTime", "unix_review_time", "bigint"),
    ("reviewTime", "review_time", "string"),
)

# Order of the output columns of valid records.
RECORD_COLUMNS = (
    "delivery_seq", "arrived_at", "review_id", "reviewer_id", "asin", "reviewer_name", "helpful",
    "review_text", "overall", "summary", "unix_review_time", "review_time",
)

RECORD_SCHEMA = (
    "delivery_seq bigint, arrived_at timestamp, review_id bigint, reviewer_id string, asin string, "
    "reviewer_name string, helpful array<bigint>, review_text string, overall double, summary string, "
    "unix_review_time bigint, review_time string"
)

# Rejection reasons, in the order they are tested.
REASONS = ("not_json", "not_object", "missing_id", "bad_type", "out_of_range")

# A JSON string literal, matched without backtracking so long texts are safe.
_STRING_LITERAL = '"(?:[^"\\\\]++|\\\\.)*+"'
# All but brackets outside strings; a quote that opens no whole string stays too.
_NO_BRACKET = f'{_STRING_LITERAL}|[^"\\[\\]{{}}]++'
_JSON_SCALAR = '^(?:""|-?[0-9]+(?:\\.[0-9]+)?(?:[eE][+-]?[0-9]+)?|true|false|null)$'


def first_deliveries(raw: DataFrame) -> DataFrame:
    """Keep each (file_name, line_no) only at its lowest delivery_seq.

    A grouped minimum (with map-side partial aggregation) rather than a window, so
    redelivered lines collapse before the shuffle.
    """
    first = raw.groupBy("file_name", "line_no").agg(
        F.min(F.struct("delivery_seq", "arrived_at", "line")).alias("f")
    )
    return first.select("f.delivery_seq", "f.arrived_at", "file_name", "line_no", "f.line")


def _fits(kind: Column, sql_type: str) -> Column:
    """Does a JSON value whose variant type is ``kind`` fit the SQL type?"""
    if sql_type == "bigint":
        return kind == "BIGINT"
    if sql_type == "double":
        return kind.isin("BIGINT", "DOUBLE") | kind.startswith("DECIMAL")
    if sql_type == "string":
        return kind == "STRING"
    if sql_type == "array<bigint>":
        return kind.isin("ARRAY<BIGINT>", "ARRAY<VOID>")
    raise ValueError(sql_type)


def _whole_value(trimmed: Column) -> Column:
    """True when a line that starts with a valid JSON value holds nothing after it.

    A line that starts with an object or array must end with a bracket, and the root must
    close at the last bracket outside strings; any other value must be the whole line.
    """
    brackets = F.regexp_replace(trimmed, _NO_BRACKET, "")
    depth_scan = F.aggregate(
        F.split(brackets, ""),
        F.struct(F.lit(0).alias("d"), F.lit(-1).alias("end"), F.lit(0).alias("i")),
        lambda acc, c: F.struct(
            (acc["d"] + F.when(c.isin("{", "["), 1).when(c.isin("}", "]"), -1).otherwise(0)).alias("d"),
            F.when(
                (acc["end"] < 0) & c.isin("}", "]") & (acc["d"] == 1), acc["i"]
            ).otherwise(acc["end"]).alias("end"),
            (acc["i"] + 1).alias("i"),
        ),
    )
    nested = trimmed.startswith("{") | trimmed.startswith("[")
    closed = trimmed.endswith("}") | trimmed.endswith("]")
    scalar = F.regexp_replace(trimmed, _STRING_LITERAL, '""').rlike(_JSON_SCALAR)
    # Most lines are one flat object, whose brackets need no scan.
    root_is_last = brackets.isin("{}", "{[]}", "[]") | (depth_scan["end"] == F.length(brackets) - 1)
    return F.when(nested, closed & root_is_last).otherwise(scalar)


def parse_lines(df: DataFrame, line_col: str = "line") -> DataFrame:
    """Parse each line and add the review fields plus validation columns.

    Added columns: one per expected field under its JSON name (NULL unless the value
    fits), ``is_json``, ``is_object``, ``types_ok`` (every present non-null field fits
    its type) and ``reason`` (NULL for a good line, else the first rejection reason).
    An id that is not an integer counts as missing. Of a name that an object repeats the
    last value holds; the session setting for this is turned on here and stays on,
    because Spark reads it when the query runs.
    """
    df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    trimmed = F.regexp_replace(F.col(line_col), "^[ \\t\\n\\r]+|[ \\t\\n\\r]+$", "")
    parsed = df.withColumn("_trimmed", trimmed).withColumn("_v", F.try_parse_json("_trimmed"))
    v = F.col("_v")
    is_json = v.isNotNull() & _whole_value(F.col("_trimmed"))
    kinds = {name: F.schema_of_variant(F.variant_get(v, f"$.{name}", "variant")) for name, _, _ in REVIEW_FIELDS}
    checks = []
    for name, _, sql_type in REVIEW_FIELDS:
        kind = F.col(f"_k_{name}")
        checks.append(kind.isNull() | (kind == "VOID") | _fits(kind, sql_type))
    types_ok = checks[0]
    for c in checks[1:]:
        types_ok = types_ok & c

    with_kinds = parsed
    for name, kind in kinds.items():
        with_kinds = with_kinds.withColumn(f"_k_{name}", F.when(F.col("_trimmed").startswith("{"), kind))
    id_kind = F.col("_k_reviewId")
    overall = F.variant_get(v, "$.overall", "double")
    with_flags = (
        with_kinds.withColumn("is_json", is_json)
        .withColumn("is_object", F.col("is_json") & F.col("_trimmed").startswith("{"))
        .withColumn("types_ok", F.col("is_object") & types_ok)
    )
    reason = (
        F.when(~F.col("is_json"), "not_json")
        .when(~F.col("is_object"), "not_object")
        .when(id_kind.isNull() | (id_kind != "BIGINT"), "missing_id")
        .when(~F.col("types_ok"), "bad_type")
        .when(overall.isNotNull() & ((overall < 1.0) | (overall > 5.0)), "out_of_range")
    )
    # As rows of an explode the flags are computed once for a line. A filter on plain columns would
    # move below them and parse the line again for each of its conditions.
    flags = ("is_json", "is_object", "types_ok")
    flagged = with_flags.withColumn("_flags", F.explode(F.array(F.struct(*flags, reason.alias("reason")))))
    out = flagged.drop(*flags).select("*", "_flags.*").drop("_flags")
    for name, _, sql_type in REVIEW_FIELDS:
        out = out.withColumn(name, F.when(F.col("types_ok"), F.variant_get(v, f"$.{name}", sql_type)))
    return out.drop("_trimmed", "_v", *[f"_k_{n}" for n, _, _ in REVIEW_FIELDS])


def valid_records(parsed: DataFrame) -> DataFrame:
    """Good lines as review records, fields renamed to the review table's columns."""
    renamed = [F.col(src).alias(dst) for src, dst, _ in REVIEW_FIELDS]
    return parsed.where(F.col("reason").isNull()).select("delivery_seq", "arrived_at", *renamed).select(*RECORD_COLUMNS)


def rejected_lines(parsed: DataFrame) -> DataFrame:
    """Bad lines with the reason each was rejected."""
    return parsed.where(F.col("reason").isNotNull()).select("delivery_seq", "file_name", "line_no", "line", "reason")


def scan_with_corrupt_records(parsed: DataFrame) -> DataFrame:
    """Spark's permissive-reader shape: fields, or the whole line as ``corrupt_record``.

    A line is corrupt when it is not one JSON object or a present field has the wrong
    JSON type; a missing id or an out-of-range rating is not a parse error.
    """
    fields = [F.col(name) for name, _, _ in REVIEW_FIELDS]
    return parsed.select(
        "delivery_seq", *fields, F.when(~F.col("types_ok"), F.col("line")).alias("corrupt_record")
    )


def object_keys(parsed: DataFrame) -> DataFrame:
    """Top-level keys of every line that is one JSON object."""
    return parsed.where("is_object").withColumn("keys", F.json_object_keys("line"))


def schema_drift(parsed: DataFrame) -> DataFrame:
    """Unexpected fields, and expected fields some objects lack, with counts and first sighting."""
    expected = [name for name, _, _ in REVIEW_FIELDS]
    objects = object_keys(parsed).select("arrived_at", "keys")
    extra = (
        objects.select("arrived_at", F.explode(F.array_distinct("keys")).alias("field"))
        .where(~F.col("field").isin(expected))
        .withColumn("kind", F.lit("extra"))
    )
    missing = (
        objects.select("arrived_at", F.explode(
            F.filter(F.array(*[F.lit(n) for n in expected]), lambda f: ~F.array_contains(F.col("keys"), f))
        ).alias("field"))
        .withColumn("kind", F.lit("missing"))
    )
    return (
        extra.unionByName(missing)
        .groupBy("field", "kind")
        .agg(F.count(F.lit(1)).alias("n_lines"), F.min("arrived_at").alias("first_seen"))
    )
