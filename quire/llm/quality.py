"""Quality rules kept as a ledger: measurements and one failure bit for each rule.

Every rule is evaluated once per document. A policy names the rules that reject, so a
new policy version or an ablation only reads the ledger's bits, never the texts again.

Words are runs of characters other than space, tab, newline, vertical tab, form feed and
carriage return. A null or blank text has no words and fails the ``short`` rule.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quire.sources.tables import read_table

SPACES = " \t\n\x0b\f\r"
MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_shouted"]

# Failure conditions over the measurements; a rule's bit is its position.
RULES = {
    "short": "n_words < 50",
    "repetitive": "100 * n_repeat_words > 50 * n_words",
    "symbols": "10 * n_symbols > n_words",
    "word_length": "word_chars < 2 * n_words OR word_chars > 20 * n_words",
    "repeated_lines": "n_dup_lines > 2 AND 10 * n_dup_lines > 3 * n_lines",
    "shouting": "2 * n_shouted > n_words",
}
BASE_RULES = ["short", "repetitive"]
POLICIES = {1: BASE_RULES, 2: list(RULES)}


def rule_mask(rules: list[str]) -> int:
    names = list(RULES)
    return sum(1 << names.index(rule) for rule in rules)


def _let(value: Column, body) -> Column:
    """Evaluate ``value`` once for an expression that uses it many times."""
    return F.transform(F.array(value), body)[0]


def _repeat_words(words: Column, n: Column) -> Column:
    """Words that lie in a three-word window found at least twice in the text.

    A window's key is its hash, rounded down to a multiple of the word count, plus its
    position: after one sort equal windows are neighbours and their positions can be read off.
    """
    def keys(ws: Column) -> Column:
        def key(i: Column) -> Column:
            h = F.shiftright(F.xxhash64(ws[i], ws[i + 1], ws[i + 2]), 1)
            return h - F.pmod(h, F.size(ws)) + i

        return F.sort_array(F.transform(F.sequence(F.lit(0), F.size(ws) - 3), key))

    def positions(k: Column, size: Column) -> Column:
        def same(x: Column, j: Column) -> Column:
            window = x - F.pmod(x, size)
            before, after = F.get(k, j - 1), F.get(k, j + 1)
            return F.coalesce(before - F.pmod(before, size) == window, F.lit(False)) | F.coalesce(
                after - F.pmod(after, size) == window, F.lit(False)
            )

        return F.sort_array(F.transform(F.filter(k, same), lambda x: F.pmod(x, size)))

    def covered(p: Column) -> Column:
        reach = F.transform(p, lambda x, j: F.least(F.lit(3), F.coalesce(F.get(p, j + 1) - x, F.lit(3))))
        return F.aggregate(reach, F.lit(0).cast("long"), lambda s, x: s + x)

    counted = _let(words, lambda ws: _let(keys(ws), lambda k: _let(positions(k, F.size(ws).cast("long")), covered)))
    return F.when(n >= 4, counted).otherwise(F.lit(0).cast("long"))


def rule_ledger(docs: DataFrame) -> DataFrame:
    """Return ``docs`` with the measurements and ``failed_rules``, a bit for each failed rule.

    Columns of ``docs`` that bear the name of a ledger column are replaced.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    trimmed = F.btrim(text, F.lit(SPACES))
    words = F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, r"[ \t\n\x0B\f\r]+"))
    lines = F.filter(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(SPACES)) != "")
    measured = F.transform(
        F.arrays_zip(F.array(words).alias("words"), F.array(lines).alias("lines")),
        lambda x: F.struct(
            F.size(x["words"]).cast("long").alias("n_words"),
            F.char_length(F.array_join(x["words"], "")).cast("long").alias("word_chars"),
            F.size(x["lines"]).cast("long").alias("n_lines"),
            (F.size(x["lines"]) - F.size(F.array_distinct(x["lines"]))).cast("long").alias("n_dup_lines"),
            _repeat_words(x["words"], F.size(x["words"])).alias("n_repeat_words"),
            F.size(F.filter(x["words"], lambda w: (w == F.upper(w)) & (w != F.lower(w)))).cast("long").alias("n_shouted"),
        ),
    )
    taken = {*MEASURES, "n_lines", "failed_rules"}
    kept = docs.select([c for c in docs.columns if c not in taken])
    ledger = (
        kept.withColumn("_m", F.explode(measured))
        .withColumn("n_symbols", F.regexp_count(text, F.lit("[#*$%&|<>]")).cast("long"))
        .select(*kept.columns, "_m.*", "n_symbols")
    )
    bits = [F.when(F.expr(rule), F.lit(1 << i)).otherwise(F.lit(0)) for i, rule in enumerate(RULES.values())]
    failed = bits[0]
    for bit in bits[1:]:
        failed = failed.bitwiseOR(bit)
    return ledger.withColumn("failed_rules", failed.cast("long"))


def passes(policy: int | list[str]) -> Column:
    """Whether a ledger row passes a policy: a version of ``POLICIES`` or a list of rules."""
    rules = POLICIES[policy] if isinstance(policy, int) else policy
    return F.col("failed_rules").bitwiseAND(F.lit(rule_mask(rules))) == 0


def ablations(ledger: DataFrame, policy: int | list[str]) -> DataFrame:
    """For each rule of a policy: rows that fail it, and rows rejected by it alone.

    The second number is what dropping the rule would bring back. Rows are first counted
    by their bits, so the rules are applied to at most one row for each bit pattern.
    """
    rules = POLICIES[policy] if isinstance(policy, int) else policy
    patterns = ledger.select(F.col("failed_rules").bitwiseAND(F.lit(rule_mask(rules))).alias("bits")).groupBy("bits").count()
    table = F.explode(F.array(*[F.struct(F.lit(r).alias("rule"), F.lit(rule_mask([r])).cast("long").alias("bit")) for r in rules]))
    each = patterns.select("bits", "count", table.alias("r")).select("bits", "count", "r.*")
    return each.groupBy("rule").agg(
        F.sum(F.when(F.col("bits").bitwiseAND(F.col("bit")) != 0, F.col("count")).otherwise(0)).alias("failed"),
        F.sum(F.when(F.col("bits") == F.col("bit"), F.col("count")).otherwise(0)).alias("failed_alone"),
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measurements and verdict of every document: the newest policy over the ledger."""
    ledger = rule_ledger(read_table(spark, data_dir, "documents", "doc_id", "text"))
    return ledger.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        (~passes(BASE_RULES)).alias("base_failed"), passes(max(POLICIES)).alias("kept"), "n_shouted", "failed_rules",
    )


def passing_documents(docs: DataFrame, policy: int | list[str] | None = None) -> DataFrame:
    """The rows of ``docs`` that pass a policy, by default the newest, with their own columns."""
    ledger = rule_ledger(docs.select(F.struct("*").alias("_document"), "text"))
    return ledger.where(passes(policy or max(POLICIES))).select("_document.*")
