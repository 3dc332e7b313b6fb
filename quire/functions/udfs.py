"""Vectorised (Arrow) Python helpers for the two text steps Spark has no built-in for.

* ``ascii_fold``: Unicode NFKD, then delete every character above U+007F.
* ``stem_words``: Porter2 stems for an array of lower-case words.

Both run inside executor Python workers and keep their batches in Arrow's memory: only
texts with characters to fold, and each distinct word of a batch once, become Python
strings. Everything else in the text analysis (sentence and word boundaries, tagging,
stop words) is expressed with JVM-side Spark functions.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType

from quire.functions.porter2 import stem

# Per-worker memo of stems. Vocabularies follow Zipf's law, so a bounded memo
# serves nearly every token; it is cleared when it grows past the bound.
_STEM_MEMO: dict[str, str] = {}
_STEM_MEMO_MAX = 100_000


def fold_text(text: str | None) -> str | None:
    """NFKD-normalise a string and drop everything outside ASCII."""
    if text is None:
        return None
    if text.isascii():
        return text
    return unicodedata.normalize("NFKD", text).encode("ascii", "ignore").decode("ascii")


def stem_many(words) -> list[str]:
    """Stem a sequence of words, computing each distinct word once."""
    memo = _STEM_MEMO
    if len(memo) > _STEM_MEMO_MAX:
        memo.clear()
    out = []
    for w in words:
        s = memo.get(w)
        if s is None:
            s = stem(w)
            memo[w] = s
        out.append(s)
    return out


@F.arrow_udf(StringType())
def ascii_fold(text: pa.Array) -> pa.Array:
    other = pc.invert(pc.string_is_ascii(text))
    if not pc.any(other).as_py():
        return text
    folded = pa.array([fold_text(t) for t in text.filter(other).to_pylist()], text.type)
    return pc.replace_with_mask(text, other, folded)


# Arrays of words are stemmed and returned in pieces of this many, so that a worker never holds
# the stems of a whole batch beside its words.
PIECE_ROWS = 500


def _stems(words: pa.Array) -> pa.Array:
    """The stem of each word of a flat array; NULL stays NULL."""
    coded = words.dictionary_encode()
    return pa.array(stem_many(coded.dictionary.to_pylist()), words.type).take(coded.indices)


def _stem_arrays(words: pa.Array) -> pa.Array:
    ends = pc.cumulative_sum(pc.fill_null(pc.list_value_length(words), 0))
    offsets = pa.concat_arrays([pa.array([0], ends.type), ends])
    return type(words).from_arrays(offsets, _stems(words.flatten()), mask=words.is_null())


@F.arrow_udf(ArrayType(StringType()))
def stem_words(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """Map each array of words to the array of their stems, keeping order and repeats."""
    for words in batches:
        for start in range(0, len(words), PIECE_ROWS):
            yield _stem_arrays(words.slice(start, PIECE_ROWS))


@F.arrow_udf(StringType())
def stem_word(word: pa.Array) -> pa.Array:
    """Porter2 stem of each word; used to build stem lookup tables."""
    return _stems(word)
