"""Licences of files: from statements in their text, else from the nearest licence file above.

Stretches of each line are compared with known licence statements by the cosine of their
sparse TF-IDF vectors. A stretch has as many words as the statement, so that words around it do
not matter. Document frequencies count all files. SPDX tags are read as they are. A file without a statement of its own inherits from the licence file in its
directory or the nearest directory above it.
"""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quire.session import ship_package

# Licence statements, by SPDX-style name.
STATEMENTS = [
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"),
    ("Apache", "Licensed under the Apache License, Version 2.0"),
    ("GPL", "This work is licensed under the GNU General Public License, version 3"),
    ("GPL", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License"),
    ("LGPL", "Licensed under the GNU Lesser General Public License, version 2.1"),
    ("MPL", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"),
    ("BSD", "Use of this source code is governed by a BSD-style license"),
    ("BSD", "Redistribution and use in source and binary forms, with or without modification, are permitted"),
    ("CC-BY", "Licensed under CC BY 4.0."),
    ("CC-BY-SA", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-ND", "Licensed under CC BY-ND 4.0."),
    ("CC0", "To the extent possible under law, the author has waived all copyright, CC0 1.0 Universal"),
]
LICENCE_FILES = r"(?i)^(licen[cs]e|copying|notice)([-.].*)?$"
_TERM = re.compile(r"[a-z]+")
_TAG = re.compile(r"spdx-license-identifier:([^\n]*)")
TAGS = [
    ("MIT", r"mit"), ("Apache", r"apache-[\d.]+"), ("GPL", r"gpl-[\d.]+(\+|-only|-or-later)?"),
    ("LGPL", r"lgpl-[\d.]+(\+|-only|-or-later)?"), ("MPL", r"mpl-[\d.]+"), ("BSD", r"bsd-\d-clause"),
    ("CC-BY", r"cc-by-[\d.]+"), ("CC-BY-SA", r"cc-by-sa-[\d.]+"), ("CC-BY-NC", r"cc-by-nc-[\d.]+"),
    ("CC-BY-ND", r"cc-by-nd-[\d.]+"), ("CC0", r"cc0-[\d.]+"),
]


def terms(text: str) -> list[str]:
    """Words of letters; version numbers do not tell licences apart."""
    return _TERM.findall(text.lower())


def tagged(lowered: str) -> str | None:
    """The first known licence that an SPDX tag names."""
    for tag in _TAG.finditer(lowered):
        for name in re.findall(r"[a-z0-9.+-]+", tag[1]):
            for licence, pattern in TAGS:
                if re.fullmatch(pattern, name):
                    return licence
    return None


class StatementIndex:
    """Statements as unit vectors, with the terms that any close text must share with them.

    A word without a frequency weighs as little as one in every file, which makes a cosine
    only larger: what stays below the threshold with it does so with any frequency.
    """

    def __init__(self, files: int, frequencies: dict[str, int], threshold: float):
        self._idf = lambda t: math.log((1 + files) / (1 + frequencies.get(t, files))) + 1
        self._frequencies, self._threshold = frequencies, threshold
        self._statements, self._telling = [], defaultdict(list)
        for i, (_, statement) in enumerate(STATEMENTS):
            vector = self._vector(terms(statement))
            self._statements.append((len(terms(statement)), vector))
            spare = 0.0
            for term, weight in sorted(vector.items(), key=lambda kv: (kv[1], kv[0])):
                spare += weight * weight
                if spare >= threshold * threshold:  # the lighter terms alone cannot reach the threshold
                    self._telling[term].append(i)
        self._any_telling = re.compile(rf"(?<![a-z])(?:{'|'.join(sorted(self._telling))})(?![a-z])")

    def _vector(self, words: list[str]) -> dict[str, float]:
        weights = {t: n * self._idf(t) for t, n in Counter(words).items()}
        norm = math.sqrt(sum(w * w for w in weights.values()))
        return {t: w / norm for t, w in weights.items()}

    def _close(self, lowered: str) -> Iterator[tuple[int, float, list[str]]]:
        """Statement, cosine and words of each stretch that is close enough."""
        lines = {(lowered.rfind("\n", 0, m.start()) + 1) for m in self._any_telling.finditer(lowered)}
        for start in sorted(lines):
            end = lowered.find("\n", start)
            words = _TERM.findall(lowered[start : end if end >= 0 else len(lowered)])
            stretches = set()
            for place, word in enumerate(words):
                for i in self._telling.get(word, ()):
                    size = self._statements[i][0]
                    last = max(0, min(place, len(words) - size))
                    stretches.update((at, i) for at in range(min(last, max(0, place - size + 1)), last + 1))
            for at, i in sorted(stretches):
                size, statement = self._statements[i]
                found = words[at : at + size]
                score = sum(w * statement.get(t, 0.0) for t, w in self._vector(found).items())
                if score >= self._threshold:
                    yield i, score, found

    def best(self, text: str) -> tuple[str, float] | None:
        """Licence and cosine of the closest statement in a text, if close enough.

        Of equally close ones the longest counts, as "CC BY" also stands in "CC BY-NC".
        """
        lowered = text.lower()
        if licence := tagged(lowered):
            return licence, 1.0
        ranked = ((round(score, 9), self._statements[i][0], -i) for i, score, _ in self._close(lowered))
        score, _, i = max(ranked, default=(0.0, 0, 0))
        return (STATEMENTS[-i][0], score) if score else None

    def uncounted(self, text: str) -> set[str]:
        """Words whose frequency the closest statement of a text depends on."""
        lowered = text.lower()
        close = [] if tagged(lowered) else list(self._close(lowered))
        if any(score > 1 - 1e-9 and self._frequencies.keys() >= set(words) for _, score, words in close):
            return set()
        return {w for _, _, words in close for w in words if w not in self._frequencies}


def _directory(path: Column) -> Column:
    return F.regexp_extract(path, r"(?s)^(.*)/", 1)


def scanned_licences(files: DataFrame, threshold: float = 0.7) -> DataFrame:
    """Return every file with its ``licence``, ``similarity`` and ``licence_from``.

    ``files`` has a ``path`` and a ``text``; its other columns are kept, ``text`` is not.
    ``licence_from`` is the file's own path, or that of the licence file it inherits from. Null
    and empty texts have no statement; a null path lies in the top directory. Files without a
    licence anywhere have nulls. Of licence files in one directory the closest match counts,
    then the first path.
    """
    ship_package(files.sparkSession)

    def counted(known: set[str]) -> dict[str, int]:
        """In how many files each of the words stands; "" counts the files."""
        def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            counts: Counter = Counter()
            for batch in batches:
                for text in batch["text"]:
                    counts.update(known.intersection(_TERM.findall((text.as_py() or "").lower())))
                    counts[""] += 1
            yield pa.RecordBatch.from_arrays([pa.array(list(counts), pa.string()), pa.array(list(counts.values()), pa.int64())], ["term", "n"])

        totals = files.select("text").mapInArrow(count, "term string, n long").groupBy("term").agg(F.sum("n")).collect()
        return dict.fromkeys(known, 0) | dict(map(tuple, totals))

    frequencies = counted({t for _, s in STATEMENTS for t in terms(s)})
    n_files = frequencies.pop("", 0)

    def neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = StatementIndex(n_files, frequencies, threshold)
        for batch in batches:
            words = set().union(*(index.uncounted(text.as_py() or "") for text in batch["text"]))
            yield pa.RecordBatch.from_arrays([pa.array(list(words), pa.string())], ["term"])

    # Only words beside a nearly equal statement are counted as well.
    if others := {r.term for r in files.select("text").mapInArrow(neighbours, "term string").distinct().collect()}:
        frequencies = counted(others) | frequencies
        frequencies.pop("", 0)

    @F.udf("licence string, similarity double", useArrow=True)
    def own(text: str | None) -> tuple | None:
        if "index" not in state:
            state["index"] = StatementIndex(n_files, frequencies, threshold)
        return state["index"].best(text or "")

    state: dict = {}
    kept = [c for c in files.columns if c not in ("text", "licence", "similarity", "licence_from")]
    scanned = files.select(F.struct(*kept).alias("_row"), own("text").alias("own"))
    scanned = scanned.withColumn("_directory", _directory(F.coalesce("_row.path", F.lit(""))))

    name = F.regexp_extract(F.col("_row.path"), r"(?s)([^/]*)$", 1)
    above = scanned.where(name.rlike(LICENCE_FILES) & F.col("own").isNotNull()).groupBy("_directory").agg(
        F.min(F.struct(-F.col("own.similarity"), F.col("_row.path"), F.col("own"))).alias("f")
    ).select(F.col("_directory").alias("ancestor"), F.col("f.own").alias("from_above"), F.col("f.path").alias("file_above"))

    # Only distinct directories are joined to the directories above them.
    parts = F.split("_directory", "/")
    depths = F.transform(F.sequence(F.lit(0), F.size(parts)), lambda i: F.array_join(F.slice(parts, F.lit(1), i), "/"))
    directories = files.select(_directory(F.coalesce("path", F.lit(""))).alias("_directory")).distinct()
    nearest = directories.select("_directory", F.posexplode(F.array_distinct(depths)).alias("depth", "ancestor")).join(above, "ancestor")
    last = F.row_number().over(Window.partitionBy("_directory").orderBy(F.desc("depth")))
    nearest = nearest.withColumn("_n", last).where("_n = 1").select("_directory", "from_above", "file_above")

    joined = scanned.join(nearest, "_directory", "left")
    return joined.select(
        "_row.*", F.coalesce("own.licence", "from_above.licence").alias("licence"),
        F.coalesce("own.similarity", "from_above.similarity").alias("similarity"),
        F.when(F.col("own").isNotNull(), F.col("_row.path")).otherwise(F.col("file_above")).alias("licence_from"),
    )
