"""JVM-side column expressions for the text analysis.

Everything here is a plain Spark SQL expression (regular expressions and
higher-order array functions), so it stays inside whole-stage code generation and
never leaves the JVM. The Python steps are in ``quire.functions.udfs``.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Words are maximal runs of ASCII letters, taken from folded, lower-cased text.
WORD_PATTERN = "[a-z]+"

# Abbreviations whose final period does not end a sentence. Single letters
# ("J.", and the parts of "p.m." or "e.g.") are handled by a separate rule.
ABBREVIATIONS = (
    "Mr", "Mrs", "Ms", "Dr", "Prof", "Sr", "Jr", "St", "Mt", "Ft", "Gen", "Col", "Lt", "Sgt",
    "Capt", "Cmdr", "Rev", "Hon", "Gov", "Sen", "Rep", "Pres", "Supt", "Messrs",
    "Inc", "Ltd", "Co", "Corp", "Bros", "Dept", "Univ", "Assn",
    "Jan", "Feb", "Mar", "Apr", "Jun", "Jul", "Aug", "Sep", "Sept", "Oct", "Nov", "Dec",
    "vs", "etc", "approx", "cf", "al", "fig", "figs", "vol", "vols", "eds",
    "pp", "nos", "chap", "pg", "esp", "incl", "misc",
)

# The patterns below are tried at every character of a corpus. They begin with the characters
# that a match can begin with, so that nearly all places fail before anything else is looked at.

# Contractions written as one word that Treebank splits in two.
_JOINED_CONTRACTIONS = "(?i)(?=[cgwl])\\b(?:(can)(not)|(gon|wan)(na)|(got)(ta)|(gim|lem)(me))\\b"

# A sentence ends at white space that follows ., ! or ? (and up to two closing
# quotes or brackets), unless the period closes a known abbreviation or a single
# letter other than "I".
_ABBREVIATION_ALTERNATION = "|".join(ABBREVIATIONS)
SENTENCE_BREAK = (
    "(?=\\s)(?<=[.!?][\"')\\]]{0,2})"
    f"(?<!\\b(?:{_ABBREVIATION_ALTERNATION})\\.)"
    f"(?<!\\b(?:{_ABBREVIATION_ALTERNATION.lower()})\\.)"
    "(?<!\\b[A-HJ-Za-z]\\.)"
    "\\s+"
)

# A word with its final period, as the last of a piece of text.
_CLOSED_WORD = "(?<![a-z.])([a-z]++(?:\\.[a-z]++)*+)\\.[\"')\\]]{0,2}$"
_MARK = "\ue000"  # folded text is ASCII and never holds it

# Unicode White_Space, as Java regular expressions name it.
_WHITE_SPACE_ONLY = "^\\p{IsWhite_Space}*$"
_ASCII_SPACE = " \t\n\x0b\f\r"


def words(folded: Column) -> Column:
    """Lower-case the folded text and return its ordered runs of letters; never NULL."""
    return F.coalesce(F.regexp_extract_all(F.lower(folded), F.lit(WORD_PATTERN), 0), F.array().cast("array<string>"))


def is_blank(text: Column) -> Column:
    """True for NULL text or text made only of Unicode white space."""
    return text.isNull() | text.rlike(_WHITE_SPACE_ONLY)


def strip_space(c: Column) -> Column:
    """Trim every kind of ASCII white space (``trim`` only removes blanks)."""
    return F.btrim(c, F.lit(_ASCII_SPACE))


def _ends_with(piece: Column, words: Iterable[str]) -> Column:
    """Whether a piece of text ends with one of the lower-case words and its period."""
    # The longest word, the character before it, its period and two closing quotes or brackets.
    end = F.right(piece, F.lit(max(map(len, words), default=0) + 4))
    last = F.substring_index(F.translate(F.lower(end), "\t\n\r\f\v", " " * 5), " ", -1)
    return F.regexp_extract(last, _CLOSED_WORD, 1).isin(sorted(set(words)))


def sentences(folded: Column, abbreviations: Iterable[str] = ()) -> Column:
    """Ordered, trimmed, non-empty sentences of folded text; empty for NULL or blank text.

    ``abbreviations`` are further words, lower-case and without their final period, whose
    period does not end a sentence.
    """
    pieces = F.split(F.coalesce(strip_space(folded), F.lit("")), SENTENCE_BREAK)
    if abbreviations := list(abbreviations):
        # All pieces become one text again, in which only those that end a sentence are marked.
        marked = F.transform(pieces, lambda p: F.concat(p, F.when(_ends_with(p, abbreviations), " ").otherwise(_MARK)))
        pieces = F.split(F.array_join(marked, ""), _MARK)
    return F.filter(F.transform(pieces, strip_space), lambda s: s != "")


def _treebank_spacing(sentence: Column, quotes: bool) -> Column:
    """Insert spaces so that splitting on white space yields Treebank tokens.

    Without ``quotes`` the steps are left out that only change sentences with a quote or an apostrophe.
    """
    s = sentence
    if quotes:
        # Double quotes become `` when opening and '' otherwise.
        s = F.regexp_replace(s, '"(?<![^\\s(\\[{<]")', " `` ")
        s = F.regexp_replace(s, '"', " '' ")
    # Tokens of their own: runs of periods, double dashes, commas and colons except
    # between digits (1,000 and 3:50), and other punctuation and symbols.
    s = F.regexp_replace(s, "[;@#$%&?!*+=|~^\\[\\](){}<>]|(?=[.,:-])(?:\\.{2,}|--|(?<!\\d)[,:]|[,:](?!\\d))", " $0 ")
    # The sentence-final period, possibly followed by closing quotes or brackets.
    s = F.regexp_replace(s, "\\.(?<![.\\s]\\.)([\\s')\\]}>]*)$", " .$1")
    if quotes:
        # Single quotes that open or close a quotation (before clitics are split off).
        s = F.regexp_replace(s, "'(?<!\\S')(?=[^\\s'])", "' ")
        s = F.regexp_replace(s, "'(?<=[^\\s']')(?=\\s|$)", " '")
        # Clitics: n't, 's, 'm, 'd, 'll, 're, 've.
        s = F.regexp_replace(s, "(?i)(?=n't|')(?:(?<=[a-z])(n't)|(?<=[a-z0-9])('(?:s|m|d|ll|re|ve)))\\b", " $1$2")
    s = F.regexp_replace(s, _JOINED_CONTRACTIONS, "$1$3$5$7 $2$4$6$8")
    return s


def tokens(sentence: Column) -> Column:
    """Ordered Treebank-style tokens of one sentence (case kept, no empty tokens)."""
    quoted = F.contains(sentence, F.lit("'")) | F.contains(sentence, F.lit('"'))
    spaced = strip_space(F.when(quoted, _treebank_spacing(sentence, True)).otherwise(_treebank_spacing(sentence, False)))
    return F.array_remove(F.split(spaced, "\\s+"), "")


def drop_words(bag: Column, stop: Iterable[str]) -> Column:
    """Remove every element found in ``stop`` from an array, keeping order and repeats."""
    stop = sorted(set(stop))
    if not stop:
        return bag
    return F.filter(bag, lambda x: ~x.isin(stop))
