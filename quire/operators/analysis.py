"""Text analysis: from raw text to bags of stems.

Two analyses are offered:

* ``stem_bags``: fold, lower-case, take runs of letters, stem, drop stop words. It is
  row-local, so it runs in one map stage with no shuffle.
* ``analysed_bags``: fold, split sentences, tokenize, tag parts of speech, keep nouns
  and adjectives, lower-case, stem, drop stop words. Tagging needs a lexicon join
  (broadcast, after a size check) and one context window per document: texts are
  shuffled once by document id, and neither tagging their tokens nor regrouping them
  into bags needs a further shuffle.

Stop words are compared with stems, not with the words before stemming.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quire.functions import text
from quire.functions.tagging import best_tags, tag_tokens
from quire.functions.udfs import ascii_fold, stem_word, stem_words
from quire.session import broadcast_if_small, ship_package


def normalise_word(word: Column) -> Column:
    """Trim Unicode white space and lower-case."""
    return F.lower(F.regexp_replace(word, "^\\p{IsWhite_Space}+|\\p{IsWhite_Space}+$", ""))


def stop_word_set(stop_words: DataFrame) -> DataFrame:
    """Distinct normalised stop words with the sorted lists each came from."""
    return (
        stop_words.select(normalise_word(F.col("word")).alias("word"), "list_name")
        .where(F.col("word").isNotNull())
        .groupBy("word")
        .agg(F.array_sort(F.collect_set("list_name")).alias("lists"))
    )


def drop_stop_words(bags: DataFrame, bag_col: str, stop_set: DataFrame) -> DataFrame:
    """Remove stop words from an array column, keeping order and repeats.

    Stop lists are maintained by hand and do not grow with the corpus, so the words
    become a hash set inside a ``filter`` expression and nothing is shuffled.
    """
    terms = [r["word"] for r in stop_set.select("word").collect()]
    return bags.withColumn(bag_col, text.drop_words(F.col(bag_col), terms))


def folded(text_col: str | Column) -> Column:
    """Text in NFKD with every non-ASCII character deleted (NULL stays NULL)."""
    whole = F.col(text_col) if isinstance(text_col, str) else text_col
    # ASCII texts, with as many bytes as characters, are folded already and stay out of Python.
    return F.coalesce(ascii_fold(F.when(F.octet_length(whole) != F.char_length(whole), whole)), whole)


def stemmed_stop_set(stop_set: DataFrame) -> DataFrame:
    """The stop set with each word replaced by its stem, for comparing stems with stems."""
    return stop_set.select(stem_word(F.col("word")).alias("word")).distinct()


def stem_bags(docs: DataFrame, id_col: str, text_col: str, stop_set: DataFrame, fold: bool = True,
              keep: tuple[str, ...] = (), stem_stop_words: bool = False) -> DataFrame:
    """Each document's ordered stems without stop words; ``[]`` for NULL or blank text.

    Stems are compared with the stop words as listed; with ``stem_stop_words`` they are
    compared with the stop words' stems instead (so "characters" is dropped too).
    """
    ship_package(docs.sparkSession)
    source = folded(text_col) if fold else F.col(text_col)
    words = docs.select(id_col, *keep, text.words(source).alias("words"))
    stems = words.select(id_col, *keep, stem_words(F.col("words")).alias("bow"))
    stops = stemmed_stop_set(stop_set) if stem_stop_words else stop_set
    return drop_stop_words(stems, "bow", stops)


def word_bags(docs: DataFrame, id_col: str, text_col: str, stop_set: DataFrame) -> DataFrame:
    """Lower-cased runs of letters a-z without stop words, unstemmed and unfolded."""
    words = docs.select(id_col, text.words(F.col(text_col)).alias("bow"))
    return drop_stop_words(words, "bow", stop_set)


def token_stems(docs: DataFrame, text_col: str) -> DataFrame:
    """The stem of every distinct word of a corpus, as a lookup table (word, stem)."""
    ship_package(docs.sparkSession)
    words = docs.select(F.explode(text.words(folded(text_col))).alias("word")).distinct()
    return words.select("word", stem_word(F.col("word")).alias("stem"))


def clustered_texts(docs: DataFrame, id_col: str, text_col: str, keep: tuple[str, ...] = ()) -> DataFrame:
    """(id, *keep, folded) with the documents dealt out and sorted by id.

    Their tokens then lie as tagging needs them: whole texts are shuffled, which are far
    smaller than their tokens with ids and positions. The number of partitions is given,
    as Spark would merge partitions by the size of the texts, not of the tokens.
    """
    texts = docs.select(id_col, *keep, folded(text_col).alias("folded"))
    partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return texts.repartition(partitions, id_col).sortWithinPartitions(id_col)


def sentence_table(docs: DataFrame, id_col: str, text_col: str, abbreviations: Iterable[str] = (),
                   clustered: bool = False) -> DataFrame:
    """One row per sentence of the folded text: (id, sent_pos, sentence).

    With ``clustered`` the sentences are dealt out by document, for tagging their tokens.
    """
    ship_package(docs.sparkSession)
    texts = clustered_texts(docs, id_col, text_col) if clustered else docs.select(id_col, folded(text_col).alias("folded"))
    return texts.select(id_col, F.posexplode(text.sentences(F.col("folded"), abbreviations)).alias("sent_pos", "sentence"))


def token_table(sentences: DataFrame, id_col: str) -> DataFrame:
    """One row per token: (id, sent_pos, tok_pos, token)."""
    return sentences.select(
        id_col, "sent_pos", F.posexplode(text.tokens(F.col("sentence"))).alias("tok_pos", "token")
    )


def pos_tags(tokens: DataFrame, id_col: str, lexicon: DataFrame | None) -> DataFrame:
    """Penn Treebank tag for every token, guided by an optional (word, tag, weight) lexicon."""
    lex = broadcast_if_small(best_tags(lexicon, tokens.sparkSession))
    return tag_tokens(tokens, lex, [id_col])


NOUN_OR_ADJECTIVE = "^[JN]"
# Letters, digits, inner hyphens and apostrophes, with at least one letter. The repeated group
# is possessive: otherwise Java's matcher recurses once for each part of a long chain.
CONTENT_WORD = "^(?=.*[a-z])[a-z0-9]+(?:['-][a-z0-9]+)*+$"


def noun_adjective_words(tagged: DataFrame, id_col: str) -> DataFrame:
    """Nouns and adjectives (tags starting J or N), lower-cased: (id, sent_pos, tok_pos, word)."""
    return tagged.where(F.col("tag").rlike(NOUN_OR_ADJECTIVE)).select(
        id_col, "sent_pos", "tok_pos", F.lower("token").alias("word")
    )


def analysed_bags(docs: DataFrame, id_col: str, text_col: str, stop_set: DataFrame,
                  lexicon: DataFrame | None, keep: tuple[str, ...] = (), stem_stop_words: bool = False,
                  abbreviations: Iterable[str] = ()) -> DataFrame:
    """The full analysis: one bag per document, sentence by sentence in token order.

    Documents without sentences or kept tokens keep their row (outer explodes and a
    conditional ``collect_list``) and get ``[]``.
    """
    ship_package(docs.sparkSession)
    sentences = clustered_texts(docs, id_col, text_col, keep).select(
        id_col, *keep, F.posexplode_outer(text.sentences(F.col("folded"), abbreviations)).alias("sent_pos", "sentence")
    )
    toks = sentences.select(
        id_col, *keep, "sent_pos",
        F.posexplode_outer(F.coalesce(text.tokens(F.col("sentence")), F.array().cast("array<string>"))).alias(
            "tok_pos", "token"
        ),
    )
    lex = broadcast_if_small(best_tags(lexicon, docs.sparkSession))
    tagged = tag_tokens(toks, lex, [id_col])
    # A kept word loses an abbreviation's final period ("Mr." gives "mr"); words still
    # holding other punctuation ("p.m") are not content words and are skipped.
    word = F.lower(F.regexp_replace(F.col("token"), "\\.$", ""))
    kept = F.when(
        F.col("token").isNotNull() & F.col("tag").rlike(NOUN_OR_ADJECTIVE) & word.rlike(CONTENT_WORD),
        F.struct("sent_pos", "tok_pos", word.alias("word")),
    )
    # Only kept words are grouped, and the first row of each document, so that none is lost.
    opening = (F.coalesce("sent_pos", F.lit(0)) == 0) & (F.coalesce("tok_pos", F.lit(0)) == 0)
    grouped = tagged.where(kept.isNotNull() | opening).groupBy(id_col, *keep).agg(F.sort_array(F.collect_list(kept)).alias("kept"))
    words = grouped.select(id_col, *keep, F.col("kept.word").alias("words"))
    stems = words.select(id_col, *keep, stem_words(F.col("words")).alias("bow"))
    stops = stemmed_stop_set(stop_set) if stem_stop_words else stop_set
    return drop_stop_words(stems, "bow", stops)
