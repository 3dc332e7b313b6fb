"""Words and word shingles of many texts at once, as arrays of 64-bit hashes.

A word is a run of bytes other than space and the control characters tab to carriage
return. A text with fewer words than a shingle holds has one shingle: all of its words.
Null texts count as empty.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute

_STEP = np.uint64(0x9E3779B97F4A7C15)
_SHIFT = np.uint64(29)


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly over their range."""
    values = (values ^ (values >> _SHIFT)) * _STEP
    return values ^ (values >> np.uint64(32))


_SPACES = np.array([9 <= b <= 13 or b == 32 for b in range(256)])
_VALUES = np.where(_SPACES, np.uint64(0), mixed(mixed(np.arange(1, 257, dtype=np.uint64) * _STEP)))
_LOWER_VALUES = np.concatenate([_VALUES[:65], _VALUES[97:123], _VALUES[91:]])  # A to Z count as a to z


def text_slices(texts: pa.Array, size: int = 1_000_000) -> Iterator[slice]:
    """Slices of an array of texts with about ``size`` bytes each, so that memory stays bounded."""
    ends = np.cumsum(pa.compute.binary_length(texts).fill_null(0).to_numpy(zero_copy_only=False))
    start = 0
    while start < len(texts):
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + size)))
        yield slice(start, stop)
        start = stop


def word_places(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All bytes of the texts, where each word starts in them, and the number of words in each text."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    ends = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    raw = np.frombuffer(data, np.uint8)[ends[0] : ends[-1]] if data else np.zeros(0, np.uint8)
    ends = ends - ends[0]
    space = _SPACES[raw]
    opens = np.append(True, space)
    opens[ends] = True  # texts are apart, whatever they begin with
    starts = np.flatnonzero(opens[:-1] & ~space)
    return raw, starts, np.diff(np.searchsorted(starts, ends))


def hashes_at(raw: np.ndarray, starts: np.ndarray, lower: bool = False) -> np.ndarray:
    """Hashes of the words that start at the given places: polynomials of their bytes modulo 2**64."""
    if not len(starts):
        return np.zeros(0, np.uint64)
    reach = np.diff(np.append(starts, len(raw)))  # the white space after a word counts as zeros
    powers = np.cumprod(np.full(int(reach.max()), _STEP))
    place = np.arange(starts[0], len(raw)) - np.repeat(starts, reach)
    terms = (_LOWER_VALUES if lower else _VALUES)[raw[starts[0] :]] * powers[place]
    return mixed(np.add.reduceat(terms, starts - starts[0]))


def word_hashes(texts: pa.Array, lower: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words, text after text, and the number of words in each text."""
    raw, starts, counts = word_places(texts)
    return hashes_at(raw, starts, lower), counts


def shingle_hashes(texts: pa.Array, width: int, lower: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all shingles of ``width`` words in text order, repeats included, and their number in each text."""
    words, counts = word_hashes(texts, lower)
    ends = np.cumsum(counts)
    sizes = np.where(counts == 0, 0, np.maximum(1, counts - width + 1))
    text = np.repeat(np.arange(len(counts)), sizes)
    first = (ends - counts)[text] + np.arange(len(text)) - (np.cumsum(sizes) - sizes)[text]
    span = np.minimum(counts, width)[text]
    hashes = span.astype(np.uint64)
    for i in range(width):
        if len(counts) and counts[counts > 0].min(initial=width) >= width:
            hashes = mixed(hashes + words[first + i])
        else:
            inside = i < span
            hashes[inside] = mixed(hashes[inside] + words[first[inside] + i])
    return hashes, sizes


def shingle_sets(texts: pa.Array, width: int, lower: bool = False) -> list[np.ndarray]:
    """The distinct shingles of each text, ascending."""
    hashes, sizes = shingle_hashes(texts, width, lower)
    ends = np.cumsum(sizes).tolist()
    sets = []
    for start, end in zip([0, *ends], ends, strict=False):
        found = np.sort(hashes[start:end])
        sets.append(found[np.append(True, found[1:] != found[:-1])] if len(found) > 1 else found)
    return sets
