"""Token ids of many texts with a tokenizer that drops white space."""

from __future__ import annotations

import os

import numpy as np
import pandas as pd
import pyarrow as pa

from quire.llm.shingles import hashes_at, word_places

SEPARATOR = "|"
JOINED = 500  # words that are encoded in one call


class WordEncoder:
    """Encode texts word by word, each distinct word once.

    The tokenizer must split at white space and drop it; the ids of a text are then the
    ids of its words in order. Corpora repeat most of their words, which makes this
    several times faster than encoding whole texts. Words are remembered by a 64-bit hash,
    at most about ``max_words`` of them with 16 ids each on average.
    """

    def __init__(self, tokenizer_file: str, max_words: int = 1_000_000):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(tokenizer_file)
        (self._separator,) = self._tokenizer.encode(SEPARATOR, add_special_tokens=False).ids
        self._max_words = max_words
        vocabulary = self._tokenizer.get_vocab_size(with_added_tokens=True)
        self.dtype = np.uint16 if vocabulary <= 65536 else np.uint32
        self._forget()

    def _forget(self) -> None:
        self._known, self._ids = np.zeros(0, np.uint64), np.zeros(0, self.dtype)
        self._starts, self._sizes = np.zeros(0, np.int32), np.zeros(0, np.int32)

    def _encoded(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of the words and how many each has. Words are joined by a separator that none of them holds."""
        alone = [SEPARATOR in w for w in words]
        plain = [w for w, a in zip(words, alone, strict=True) if not a]
        joined = [f" {SEPARATOR} ".join([*plain[i : i + JOINED], ""]) for i in range(0, len(plain), JOINED)]
        # One call at a time: an encoding takes far more memory than its ids.
        found = [np.array(e.ids, self.dtype) for j in joined for e in self._tokenizer.encode_batch_fast([j], add_special_tokens=False)]
        flat = np.concatenate(found) if found else np.zeros(0, self.dtype)
        cuts = np.flatnonzero(flat == self._separator)
        sizes, ids = np.diff(np.append(-1, cuts)) - 1, flat[flat != self._separator]
        if any(alone):
            others = [self._tokenizer.encode(w, add_special_tokens=False).ids for w, a in zip(words, alone, strict=True) if a]
            order = np.argsort(np.argsort(alone, kind="stable"), kind="stable")  # back to the order of the words
            sizes = np.append(sizes, [len(x) for x in others]).astype(np.int64)
            starts = np.cumsum(sizes) - sizes
            ids = np.append(ids, np.array([i for x in others for i in x], self.dtype))
            sizes, starts = sizes[order], starts[order]
            ids = ids[np.repeat(starts - (np.cumsum(sizes) - sizes), sizes) + np.arange(sizes.sum())]
        return ids, sizes

    def _learn(self, hashes: np.ndarray, raw: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> None:
        words = [raw[a:b].tobytes().split(None, 1)[0] for a, b in zip(starts.tolist(), ends.tolist(), strict=True)]
        ids, sizes = self._encoded([w.decode("utf-8", "replace") for w in words])
        known = np.append(self._known, hashes)
        order = np.argsort(known, kind="stable")  # merges the two sorted parts
        starts = len(self._ids) + np.cumsum(sizes) - sizes
        self._starts = np.append(self._starts, starts.astype(np.int32))[order]
        self._sizes, self._known = np.append(self._sizes, sizes.astype(np.int32))[order], known[order]
        self._ids = np.append(self._ids, ids)

    def encode(self, texts: pa.Array, end_id: int) -> list[np.ndarray]:
        """Ids of each text and ``end_id``. A null text is empty."""
        raw, starts, counts = word_places(texts)
        codes, distinct = pd.factorize(hashes_at(raw, starts))
        order = np.argsort(distinct)  # sorted keys are found much faster
        codes, distinct = np.argsort(order)[codes], distinct[order]
        first = np.zeros(len(distinct), np.int64)
        first[codes[::-1]] = np.arange(len(starts))[::-1]
        if len(self._known) > self._max_words or len(self._ids) > 16 * self._max_words:
            self._forget()
        new = np.append(self._known, ~distinct[-1:])[np.searchsorted(self._known, distinct)] != distinct
        if new.any():
            self._learn(distinct[new], raw, starts[first[new]], np.append(starts[1:], len(raw))[first[new]])
        place = np.searchsorted(self._known, distinct)[codes]
        sizes = self._sizes[place]
        ends = np.cumsum(sizes)
        flat = self._ids[np.repeat(self._starts[place] - (ends - sizes), sizes) + np.arange(sizes.sum())]
        text_ends = np.append(0, ends)[np.cumsum(counts)]
        return [np.append(p, self.dtype(end_id)) for p in np.split(flat, text_ends[:-1])] if len(texts) else []


_ENCODERS: dict[tuple[str, int], WordEncoder] = {}


def encoder(tokenizer_file: str, max_words: int = 1_000_000) -> WordEncoder:
    """This process's encoder for a tokenizer file. It stays in memory between tasks."""
    key = tokenizer_file, max_words
    if key not in _ENCODERS:
        _ENCODERS[key] = WordEncoder(*key)
    return _ENCODERS[key]


def forget_encoders() -> None:
    """Free this process's encoders. Workers that run no further tasks would keep them."""
    _ENCODERS.clear()
    pa.default_memory_pool().release_unused()


def id_type(tokenizer_file: str) -> np.dtype:
    """The type of the ids that an encoder for the file returns."""
    return np.dtype(WordEncoder(tokenizer_file, 0).dtype)


def default_tokenizer() -> str:
    """The word-level tokenizer in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
