"""Jobs over the review corpus: subsets, guards, text analysis stages and data reports.

Each job takes a Spark session and the folder holding the corpus tables and returns
a DataFrame. Jobs that write files put them in a fresh folder under the session's
shared checkpoint folder and return what they wrote, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quire.operators import analysis, corpus, inspect, sampling
from quire.operators.abbreviations import abbreviations, learned_abbreviations
from quire.operators.phrases import significant_phrases
from quire.operators.word_tags import learned_tags
from quire.session import new_folder, ship_package, spread
from quire.sources.deliveries import REVIEW_FIELDS
from quire.sources.json_lines import read_json_lines, write_json_lines
from quire.sources.tables import read_table

SUBSET_FRACTION = 0.05
SUBSET_SEED = 42
SUBSET_SCHEMA = "review_id bigint, review_text string, overall double"


def reviews(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    return read_table(spark, data_dir, "reviews", *columns)


def current(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Current reviews; with ``columns`` only those are read from the table and shuffled."""
    return corpus.current_reviews(reviews(spark, data_dir), columns or None)


def received_corpus(spark: SparkSession, path: str) -> DataFrame:
    """Reviews from JSON Lines as they are received, plain or gzipped, under the columns of the reviews table.

    The corpus may be one gzipped file, which a single task reads; its rows are dealt to all others.
    """
    schema = ", ".join(f"{name} {kind}" for name, _, kind in REVIEW_FIELDS)
    return read_json_lines(spark, path, schema, spread_by=REVIEW_FIELDS[0][0]).select(*[F.col(name).alias(column) for name, column, _ in REVIEW_FIELDS])


def stop_set(spark: SparkSession, data_dir: str) -> DataFrame:
    return analysis.stop_word_set(read_table(spark, data_dir, "stop_words", "word", "list_name"))


def lexicon(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "pos_lexicon", "word", "tag", "weight")


def review_subset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of reviews whose id falls in the keyed 5% subset (repeats kept), three columns."""
    rows = reviews(spark, data_dir, "review_id", "review_text", "overall")
    return sampling.keyed_sample(rows, "review_id", SUBSET_FRACTION, SUBSET_SEED)


def review_subset_export(spark: SparkSession, data_dir: str, destination: str | None = None) -> DataFrame:
    """Write the keyed subset as JSON Lines (refusing an existing folder) and read it back."""
    destination = destination or new_folder(spark, "review-subset")
    write_json_lines(review_subset(spark, data_dir), destination)
    return read_json_lines(spark, destination, SUBSET_SCHEMA)


def review_json_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """The subset written to a new folder and read back with an explicit schema."""
    return review_subset_export(spark, data_dir, new_folder(spark, "review-roundtrip"))


def bernoulli_review_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Independent 5% per-row sample of the stored rows."""
    rows = reviews(spark, data_dir, "review_id", "review_text", "overall")
    return sampling.bernoulli_sample(rows, SUBSET_FRACTION, SUBSET_SEED)


def review_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten rows of the subset with long cells shortened."""
    return inspect.preview(review_subset(spark, data_dir).select("review_text", "overall"), 10, 20)


def reviews_current(spark: SparkSession, data_dir: str) -> DataFrame:
    return current(spark, data_dir)


def review_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return corpus.review_count(reviews(spark, data_dir, "review_id", "ingested_at", "review_text", "overall"))


def review_repeat_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return corpus.repeat_report(reviews(spark, data_dir))


def review_text_guard(spark: SparkSession, data_dir: str) -> DataFrame:
    return corpus.text_guard(reviews(spark, data_dir, "review_id", "review_text"))


def review_ascii_fold(spark: SparkSession, data_dir: str) -> DataFrame:
    ship_package(spark)
    rows = reviews(spark, data_dir, "review_id", "review_text")
    return rows.select("review_id", analysis.folded("review_text").alias("folded"))


def review_sentences(spark: SparkSession, data_dir: str, clustered: bool = False) -> DataFrame:
    """Sentences of the current reviews; periods of abbreviations that the reviews teach end none."""
    latest = current(spark, data_dir, "review_text")
    return analysis.sentence_table(latest, "review_id", "review_text", learned_abbreviations(latest, "review_text"), clustered)


def abbreviation_learning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of the current reviews whose final period belongs to them."""
    return abbreviations(current(spark, data_dir, "review_text"), "review_text")


def review_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    return analysis.token_table(review_sentences(spark, data_dir), "review_id")


def review_pos_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    tokens = analysis.token_table(review_sentences(spark, data_dir, clustered=True), "review_id")
    return analysis.pos_tags(tokens, "review_id", lexicon(spark, data_dir)).select(
        "review_id", "sent_pos", "tok_pos", "token", "tag"
    )


def noun_adjective_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    return analysis.noun_adjective_words(review_pos_tags(spark, data_dir), "review_id")


def lexicon_expansion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parts of speech for the words of the reviews that the lexicon lacks."""
    return learned_tags(review_sentences(spark, data_dir), lexicon(spark, data_dir))


def token_stems(spark: SparkSession, data_dir: str) -> DataFrame:
    return analysis.token_stems(reviews(spark, data_dir, "review_text"), "review_text")


def stop_word_set(spark: SparkSession, data_dir: str) -> DataFrame:
    return stop_set(spark, data_dir)


def stem_bags_of(current_rows: DataFrame, stops: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Tagger-free bags of current reviews, with extra columns carried along."""
    return analysis.stem_bags(current_rows, "review_id", "review_text", stops, keep=keep)


def review_stem_bags(spark: SparkSession, data_dir: str) -> DataFrame:
    return stem_bags_of(current(spark, data_dir, "review_text"), stop_set(spark, data_dir))


def review_bags(spark: SparkSession, data_dir: str) -> DataFrame:
    return analysis.analysed_bags(current(spark, data_dir, "review_text"), "review_id", "review_text",
                                  stop_set(spark, data_dir), lexicon(spark, data_dir))


def review_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two-word phrases of the current reviews that are far more frequent than chance."""
    return significant_phrases(current(spark, data_dir, "review_text"), "review_text", stop_set(spark, data_dir))


def orphan_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    return corpus.orphan_products(current(spark, data_dir, "asin"), read_table(spark, data_dir, "products", "asin"))


def late_review_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return corpus.late_report(current(spark, data_dir, "unix_review_time"))


def documents_keyed_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    docs = read_table(spark, data_dir, "documents", "doc_id", "lang", "n_chars")
    return sampling.keyed_sample(docs, "doc_id", SUBSET_FRACTION, SUBSET_SEED)


def english_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """English documents, spread over the cores before their text is analysed."""
    docs = read_table(spark, data_dir, "documents", "doc_id", "text", "lang").where(F.col("lang") == "en")
    return spread(docs.select("doc_id", "text"), "doc_id")


def documents_stem_bags(spark: SparkSession, data_dir: str) -> DataFrame:
    return analysis.stem_bags(english_documents(spark, data_dir), "doc_id", "text", stop_set(spark, data_dir))


# Expected-result SQL (DuckDB, tables registered as views under their names) for jobs
# whose result plain SQL can state exactly; tests compare the jobs with them.

# Unicode White_Space as an RE2 character class.
_WHITE_SPACE_CLASS = "[\\t\\n\\x{0b}\\f\\r \\x{85}\\x{a0}\\x{1680}\\x{2000}-\\x{200a}\\x{2028}\\x{2029}\\x{202f}\\x{205f}\\x{3000}]"

CURRENT_REVIEWS_SQL = """
SELECT review_id, reviewer_id, asin, reviewer_name, helpful, review_text, overall, summary,
       unix_review_time, review_time, ingested_at
FROM (SELECT *, row_number() OVER (PARTITION BY review_id
        ORDER BY ingested_at DESC, review_text DESC NULLS LAST, overall DESC NULLS LAST) AS rn
      FROM reviews)
WHERE rn = 1
"""

REVIEW_COUNT_SQL = f"""
SELECT (SELECT count(*) FROM reviews) AS n_rows,
       count(*) AS n_reviews,
       count(*) FILTER (WHERE review_text IS NULL
                        OR regexp_full_match(review_text, '{_WHITE_SPACE_CLASS}*')) AS n_blank
FROM ({CURRENT_REVIEWS_SQL})
"""

TEXT_GUARD_SQL = f"""
SELECT review_id, coalesce(review_text, '') AS text,
       review_text IS NULL OR regexp_full_match(review_text, '{_WHITE_SPACE_CLASS}*') AS is_blank
FROM reviews
"""

REPEAT_REPORT_SQL = """
SELECT review_id, sum(copies)::BIGINT AS n_rows, count(*)::BIGINT AS n_versions,
       max(ingested_at) AS latest_ingested_at
FROM (SELECT review_id, reviewer_id, asin, reviewer_name, helpful, review_text, overall, summary,
             unix_review_time, review_time, ingested_at, count(*) AS copies
      FROM reviews GROUP BY ALL)
GROUP BY review_id
HAVING sum(copies) > 1
"""

ORPHAN_REVIEWS_SQL = f"""
SELECT c.asin, count(*) AS n_reviews
FROM ({CURRENT_REVIEWS_SQL}) c
WHERE c.asin IS NULL OR c.asin NOT IN (SELECT asin FROM products WHERE asin IS NOT NULL)
GROUP BY c.asin
"""

LATE_REVIEW_REPORT_SQL = f"""
SELECT year(make_timestamp(unix_review_time * 1000000))::INTEGER AS review_year,
       count(*) AS n_reviews,
       count(*) FILTER (WHERE epoch_us(ingested_at) / 1e6 - unix_review_time > 30 * 86400) AS n_late,
       floor(max(epoch_us(ingested_at) / 1e6 - unix_review_time) / 86400)::BIGINT AS max_delay_days
FROM ({CURRENT_REVIEWS_SQL})
GROUP BY 1
"""

_KEY_BELOW = "('0x' || substr(md5('42:' || {key}::VARCHAR), 1, 8))::BIGINT < 214748365"

KEYED_DOCUMENT_SAMPLE_SQL = f"""
SELECT doc_id, lang, n_chars FROM documents WHERE {_KEY_BELOW.format(key='doc_id')}
"""

REVIEW_SUBSET_SQL = f"""
SELECT review_id, review_text, overall FROM reviews WHERE {_KEY_BELOW.format(key='review_id')}
"""

STOP_WORD_SET_SQL = f"""
SELECT lower(regexp_replace(word, '^{_WHITE_SPACE_CLASS}+|{_WHITE_SPACE_CLASS}+$', '', 'g')) AS word,
       list_sort(list(DISTINCT list_name)) AS lists
FROM stop_words
GROUP BY 1
"""
