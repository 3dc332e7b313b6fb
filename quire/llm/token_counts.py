"""Exact token counts of every beginning of a text, from one pass over it.

Byte-pair encoding has this property: without its last token, the tokens of a string are the
tokens of the string that remains. So the last token of each beginning follows from those of
shorter beginnings: it is the one token that stays apart from the token before it when the two
are encoded together. Counts of a text's beginnings are stored as differences, one for each
byte, and answer how many tokens a beginning has, or how much of a text fits a budget,
without encoding anything again.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quire.llm.shingles import hashes_at, text_slices, word_places
from quire.llm.tokens import default_tokenizer
from quire.session import ship_package
from quire.sources.tables import read_table

TEXT_BYTES = 2_000_000  # counted at once
TOKEN_LIMIT = 2048
# White space of Unicode beyond ASCII.
WIDE_SPACES = re.compile("([\u0085\u00a0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]+)")


class PieceCounter:
    """Token counts of the beginnings of one piece, which the tokenizer never splits before encoding it.

    Each beginning ends a word, so its last token is one that ends words; the tokens before it
    are those of the same letters inside a longer word. What a piece shares with the one counted
    before is not computed again: sorted pieces are counted fastest.
    """

    def __init__(self, tokenizer_file: str, max_pairs: int = 500_000):
        from tokenizers import Tokenizer
        from tokenizers.models import BPE

        with open(tokenizer_file, encoding="utf-8") as file:
            model = json.load(file)["model"]
        merges = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in model["merges"]]
        mark = model["end_of_word_suffix"]
        self._inner = BPE(vocab=model["vocab"], merges=merges)
        self._whole = Tokenizer.from_file(tokenizer_file)
        self._ids = {t: i for t, i in model["vocab"].items() if not t.endswith(mark)}
        self._end_ids = {t.removesuffix(mark): i for t, i in model["vocab"].items() if t.endswith(mark)}
        self._longest, self._size = max(map(len, model["vocab"])), len(model["vocab"])
        self._max_pairs, self._apart = max_pairs, {}
        # For the piece's first 0, 1, 2, ... characters inside a longer word: the last token's length
        # and id, the number of tokens; and the number of tokens if the word ends there.
        self._piece, self._last, self._inside, self._counts = "", [(0, -1)], [0], [0]

    def _stay_apart(self, piece: str, start: int, end: int, token_id: int, ends: bool) -> bool:
        """Whether ``piece[start:end]`` stays a token when it is encoded together with the token before it."""
        length, before = self._last[start]
        if len(self._apart) > self._max_pairs:
            self._apart.clear()
        model = self._whole.model if ends else self._inner
        found = [t.id for t in model.tokenize(piece[start - length : end])]
        apart = self._apart[(before + 1) * self._size + token_id] = found == ([before, token_id] if length else [token_id])
        return apart

    def counts(self, piece: str) -> list[int]:
        """Tokens of the first 0, 1, 2, ... characters; the list is valid until the next call."""
        same = 0
        for a, b in zip(piece, self._piece, strict=False):
            if a != b:
                break
            same += 1
        self._piece, last, inside, counts = piece, self._last, self._inside, self._counts
        del last[same + 1 :], inside[same + 1 :], counts[same + 1 :]
        size, longest, apart, ids, end_ids = self._size, self._longest, self._apart, self._ids, self._end_ids
        for end in range(same + 1, len(piece) + 1):
            ended = continued = False
            likely = end - 1 - last[-1][0]  # the last token often grows by the next character
            for start in (likely, *range(end - 1, max(end - longest, 0) - 1, -1)):
                token, pair = piece[start:end], (last[start][1] + 1) * size
                if not ended and (token_id := end_ids.get(token)) is not None:
                    fits = apart.get(pair + token_id)
                    if self._stay_apart(piece, start, end, token_id, True) if fits is None else fits:
                        counts.append(inside[start] + 1)
                        ended = True
                if not continued and (token_id := ids.get(token)) is not None:
                    fits = apart.get(pair + token_id)
                    if self._stay_apart(piece, start, end, token_id, False) if fits is None else fits:
                        last.append((end - start, token_id))
                        inside.append(inside[start] + 1)
                        continued = True
                if ended and continued:
                    break
            else:
                raise ValueError("the tokenizer has no token for a byte")
        return counts


def _byte_lengths(text: str) -> list[int]:
    return [1 if c < "\x80" else 2 if c < "\u0800" else 3 if c < "\U00010000" else 4 for c in text]


class PrefixCounter:
    """Token counts of all beginnings of texts, word by word, each distinct word once.

    The tokenizer must be a byte-level one that lower-cases, drops white space, keeps letters
    together and marks word ends. Words are
    remembered by a 64-bit hash, at most about ``max_words`` of them with 16 bytes each on average.
    """

    def __init__(self, tokenizer_file: str, max_words: int = 1_000_000):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self._tokenizer, self._pieces = Tokenizer.from_file(tokenizer_file), PieceCounter(tokenizer_file)
        added = [re.escape(t.content) for t in self._tokenizer.get_added_tokens_decoder().values()]
        self._special = re.compile("|".join(added) or r"(?!)")
        self._max_words, self._characters = max_words, {}
        self._forget()

    def _forget(self) -> None:
        self._known, self._steps = np.zeros(0, np.uint64), np.zeros(0, np.int16)
        self._starts, self._sizes = np.zeros(0, np.int32), np.zeros(0, np.int32)

    def _encoded_size(self, text: str) -> int:
        return len(self._tokenizer.encode(text, add_special_tokens=False).ids)

    def _normal(self, character: str) -> str:
        if character not in self._characters:
            self._characters[character] = self._tokenizer.normalizer.normalize_str(character)
        return self._characters[character]

    def _plain(self, word: str, normal: str) -> list[int]:
        """Counts for a word that is normalized character by character to ``normal``."""
        counts = [0]
        for piece, (start, end) in self._tokenizer.pre_tokenizer.pre_tokenize_str(normal):
            counts += [counts[-1]] * (start + 1 - len(counts))  # white space
            base, text = counts[-1], normal[start:end]
            if text[0] == "'" and text[1:].isalpha():  # a contraction: its parts are split otherwise
                counts += [base + self._encoded_size(text[:n]) for n in range(1, len(text) + 1)]
            elif len(piece) == end - start:
                counts += [base + n for n in self._pieces.counts(piece)[1:]]
            else:
                found = self._pieces.counts(piece)
                counts += [base + found[n] for n in accumulate(_byte_lengths(text))]
        return counts + [counts[-1]] * (len(word) + 1 - len(counts))

    def word(self, word: str) -> list[int]:
        """Tokens of the first 0, 1, 2, ... characters of a word."""
        special = self._special.search(word)
        if special:  # counts as one token once it is complete, as ordinary text before
            head = self.word(word[: special.end() - 1])
            base = head[special.start()] + 1
            return head + [base + n for n in self.word(word[special.end() :])]
        parts = WIDE_SPACES.split(word)
        if len(parts) > 1:
            counts = [0]
            for i, part in enumerate(parts):
                counts += [counts[-1]] * len(part) if i % 2 else [counts[-1] + n for n in self.word(part)[1:]]
            return counts
        normal = self._tokenizer.normalizer.normalize_str(word)
        single = word.isascii() or (len(normal) == len(word) and all(self._normal(c) == n for c, n in zip(word, normal, strict=True)))
        if single:
            return self._plain(word, normal)
        # Characters merge or grow: a beginning is looked up by what it is normalized to.
        counts, found = self._plain(normal, normal), [0]
        for n in range(1, len(word) + 1):
            begun = self._tokenizer.normalizer.normalize_str(word[:n])
            found.append(counts[len(begun)] if normal.startswith(begun) else self._encoded_size(word[:n]))
        return found

    def _learn(self, hashes: np.ndarray, raw: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> None:
        words = [raw[a:b].tobytes().split(None, 1)[0] for a, b in zip(starts.tolist(), ends.tolist(), strict=True)]
        order = sorted(range(len(words)), key=words.__getitem__)
        sizes, counts = np.array([len(w) for w in words], np.int64), []
        for i in order:
            word = words[i].decode("utf-8", "replace")
            found = self._pieces.counts(word.lower()) if word.isascii() and word.isalpha() else self.word(word)
            if len(word) == len(words[i]):
                counts += found[1:]
            else:  # a character's bytes all have the count of the whole character
                spread = [n for n, size in zip(found[1:], _byte_lengths(word), strict=True) for _ in range(size)]
                counts += spread if len(spread) == len(words[i]) else found[-1:] * len(words[i])  # else it is no text
        firsts = np.zeros(len(words), np.int64)
        firsts[order] = np.cumsum(sizes[order]) - sizes[order]
        steps = np.diff(np.array(counts, np.int32), prepend=0)
        steps[firsts] = np.array(counts, np.int32)[firsts]
        firsts += len(self._steps)
        known = np.append(self._known, hashes)
        order = np.argsort(known, kind="stable")
        self._starts = np.append(self._starts, firsts.astype(np.int32))[order]
        self._sizes, self._known = np.append(self._sizes, sizes.astype(np.int32))[order], known[order]
        self._steps = np.append(self._steps, steps.astype(np.int16))

    def steps(self, texts: pa.Array) -> list[np.ndarray]:
        """For each byte of each text, how its character changes the number of tokens. A null text is empty."""
        raw, starts, _ = word_places(texts)
        lengths = pa.compute.binary_length(texts).fill_null(0).to_numpy(zero_copy_only=False)
        codes, distinct = pd.factorize(hashes_at(raw, starts))
        order = np.argsort(distinct)
        codes, distinct = np.argsort(order)[codes], distinct[order]
        first = np.zeros(len(distinct), np.int64)
        first[codes[::-1]] = np.arange(len(starts))[::-1]
        if len(self._known) > self._max_words or len(self._steps) > 16 * self._max_words:
            self._forget()
        new = np.append(self._known, ~distinct[-1:])[np.searchsorted(self._known, distinct)] != distinct
        if new.any():
            self._learn(distinct[new], raw, starts[first[new]], np.append(starts[1:], len(raw))[first[new]])
        place = np.searchsorted(self._known, distinct)[codes]
        sizes = self._sizes[place].astype(np.int64)
        inside = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        found = np.zeros(len(raw), np.int16)
        found[np.repeat(starts, sizes) + inside] = self._steps[np.repeat(self._starts[place], sizes) + inside]
        return np.split(found, np.cumsum(lengths)[:-1]) if len(texts) else []


_COUNTERS: dict[str, PrefixCounter] = {}


def prefix_counter(tokenizer_file: str) -> PrefixCounter:
    """This process's counter for a tokenizer file. It stays in memory between tasks."""
    if tokenizer_file not in _COUNTERS:
        _COUNTERS[tokenizer_file] = PrefixCounter(tokenizer_file)
    return _COUNTERS[tokenizer_file]


def token_counts(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Return ``(doc_id, n_bytes, n_tokens, prefix_counts)`` for every row of ``docs(doc_id, text)``.

    ``prefix_counts`` is for :func:`beginning_tokens` and :func:`bytes_within`. A null text is
    empty and has no tokens; repeated rows are counted each.
    """
    ship_package(docs.sparkSession)
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter, press = prefix_counter(tokenizer_file), zstandard.ZstdCompressor(level=1)
        for batch in batches:
            for part in text_slices(batch["text"], TEXT_BYTES):
                found = counter.steps(batch["text"][part])
                yield pa.RecordBatch.from_arrays([
                    batch["doc_id"].slice(part.start, len(found)),
                    pa.array([len(steps) for steps in found], pa.int64()),
                    pa.array([int(steps.sum(dtype=np.int64)) for steps in found], pa.int64()),
                    pa.array([press.compress(steps.tobytes()) for steps in found], pa.binary()),
                ], ["doc_id", "n_bytes", "n_tokens", "prefix_counts"])

    return rows.mapInArrow(count, "doc_id long, n_bytes long, n_tokens long, prefix_counts binary")


def _unpacked(frame: bytes) -> np.ndarray:
    return np.frombuffer(zstandard.ZstdDecompressor().decompress(frame), np.int16)


def beginning_tokens(prefix_counts: Column, n_bytes: Column) -> Column:
    """Tokens of a text's first ``n_bytes`` bytes; a character that is cut counts whole."""
    @F.pandas_udf("long")
    def look_up(frames: pd.Series, sizes: pd.Series) -> pd.Series:
        return pd.Series([int(_unpacked(f)[:n].sum(dtype=np.int64)) for f, n in zip(frames, sizes, strict=True)], dtype="int64")

    return look_up(prefix_counts, n_bytes)


def bytes_within(prefix_counts: Column, budget: int) -> Column:
    """Bytes of the longest beginning that has at most ``budget`` tokens; it never cuts a character."""
    @F.pandas_udf("long")
    def look_up(frames: pd.Series) -> pd.Series:
        counts = (np.append(0, np.cumsum(_unpacked(f), dtype=np.int64)) for f in frames)
        return pd.Series([int(np.flatnonzero(c <= budget)[-1]) for c in counts], dtype="int64")

    return look_up(prefix_counts)


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts of all documents, which exceed 2,048, and how many bytes of each fit that limit."""
    docs = read_table(spark, data_dir, "documents", "doc_id", "text")
    return token_counts(docs, default_tokenizer()).select(
        "doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > TOKEN_LIMIT).alias("over_limit"),
        bytes_within(F.col("prefix_counts"), TOKEN_LIMIT).alias("bytes_within_limit"),
    )
