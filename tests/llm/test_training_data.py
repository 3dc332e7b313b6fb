"""Training-data operators on small rows with nulls, empty texts, repeats and clashing columns.

All texts, URLs and files here are made up for the tests.
"""

from __future__ import annotations

import os
import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from quire.llm import fingerprints, jaccard, licenses, mixing, packing, passages, quality, sharding, token_store, url_filter
from quire.llm.graph import components
from quire.llm.tokens import WordEncoder, default_tokenizer

SCHEMA = "doc_id long, text string, source string, n_chars long, shard string, host string"


@pytest.fixture(scope="module")
def texts() -> dict[int, str | None]:
    rng = random.Random(5)
    words = [f"w{i}" for i in range(3000)]
    prose = lambda n: " ".join(rng.choice(words) for _ in range(n))
    found = {i: prose(rng.randint(60, 200)) for i in range(40)}
    found |= {40: found[3], 41: found[3] + " more", 42: None, 43: "", 44: " \n\t", 45: "one", 46: "One", 47: "a b " * 400}
    shared = prose(70)
    for i in (50, 51, 52):
        found[i] = f"{prose(80)} {shared} {prose(60)}"
    found[53] = prose(30_000)
    return found


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(i, t, None if i % 7 == 0 else f"s{i % 3}", None, "x", "y") for i, t in texts.items()], SCHEMA)


def word_sets(texts, width):
    sets = {}
    for i, text in texts.items():
        w = (text or "").lower().split()
        sets[i] = {tuple(w[j : j + width]) for j in range(max(1, len(w) - width + 1))} if w else set()
    return sets


@pytest.mark.parametrize(("width", "percent"), [(3, 90), (5, 80), (1, 70)])
def test_groups_equal_brute_force(docs, texts, width, percent):
    sets, want = word_sets(texts, width), {i: i for i in texts}
    for _ in texts:
        for a in texts:
            for b in texts:
                common = len(sets[a] & sets[b])
                if common and 100 * common >= percent * len(sets[a] | sets[b]):
                    want[a] = want[b] = min(want[a], want[b])
        if all(want[want[a]] == want[a] for a in texts):
            break
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard.similar_groups(docs, width, percent).collect()}
    assert got == {i: (len(sets[i]), want[i]) for i in texts}


def test_one_row_of_each_group_stays(docs):
    twice = docs.union(docs.where("doc_id = 5"))
    kept = jaccard.one_of_each_group(twice, jaccard.similar_groups(twice))
    ids = [r.doc_id for r in kept.collect()]
    assert kept.columns == docs.columns and len(ids) == len(set(ids)) and 40 not in ids and 3 in ids


def test_different_texts_that_share_an_id_stay(spark):
    rng = random.Random(14)
    a, b, c = (" ".join(f"w{rng.randrange(10**6)}" for _ in range(60)) for _ in range(3))
    rows = [(1, a), (2, a), (3, b), (3, c), (3, c), (4, a), (4, a), (5, None), (5, ""), (None, a), (None, a)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = [tuple(r) for r in jaccard.one_of_each_group(docs, jaccard.similar_groups(docs)).collect()]
    assert Counter(kept) == Counter([(1, a), (3, b), (3, c), (5, None), (5, ""), (None, a), (None, a)])


def test_components_of_a_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(30)] + [(100, 90), (7, 7)], "a long, b long")
    assert {r.node: r.component for r in components(links).collect()} == {i: 0 for i in range(31)} | {90: 90, 100: 90}


def test_shared_passage_is_found_and_cut(docs, texts):
    found = passages.repeated_passages(docs)
    earlier = {r.doc_id: r.first_doc_id for r in found.collect()}
    assert set(earlier) == {40, 41, 51, 52} and earlier[40] == 3 and earlier[51] == 50
    assert earlier[41] in (3, 40) and earlier[52] in (50, 51)
    cut = {r.doc_id: r for r in passages.without_passages(docs, found).collect()}
    assert set(cut) == set(texts) and cut[50].text == texts[50] and cut[42].text is None
    assert 130 <= len(cut[51].text.split()) <= 142 and cut[51].n_chars == len(cut[51].text)


def test_passage_is_found_though_its_parts_occur_apart_before(spark):
    rng = random.Random(8)
    prose = lambda n: " ".join(f"w{rng.randrange(10**6)}" for _ in range(n))
    parts = [prose(10) for _ in range(5)]
    texts = [f"{prose(60)} {a} {b} {prose(60)}" for a, b in zip(parts, parts[1:], strict=False)]
    texts += [f"{prose(n)} {' '.join(parts)} {prose(60)}" for n in (30, 70, 0)]
    for tasks in (1, 3):
        docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(tasks)
        found = {tuple(r)[:4] for r in passages.repeated_passages(docs).collect()}
        assert found == {(5, 4, 70, 120), (6, 4, 0, 50)}


def test_nearly_alike_passages_are_found_behind_earlier_parts(spark):
    # Earlier documents hold every ten neighbouring words of the passages, but no passage.
    rng = random.Random(12)
    prose = lambda n: [f"w{rng.randrange(10**6)}" for _ in range(n)]
    rows, pairs = [], []
    for _ in range(40):
        passage = prose(70)
        changed = [*passage[:35], "other", *passage[36:]]
        for i in range(0, 60, 10):
            rows.append([*prose(40), *passage[i : i + 20], *prose(40)])
            rows.append([*prose(40), *changed[i : i + 20], *prose(40)])
        pairs.append((len(rows) + 1, len(rows)))
        rows += [[*prose(30), *passage, *prose(50)], [*prose(60), *changed, *prose(20)]]
    texts = [(i, " ".join(words)) for i, words in enumerate(rows)]
    for tasks in (1, 3, 12):
        docs = spark.createDataFrame(texts, "doc_id long, text string").repartition(tasks)
        found = {(r.doc_id, r.first_doc_id) for r in passages.repeated_passages(docs).collect()}
        assert found <= set(pairs) and len(found) >= 0.9 * len(pairs), (tasks, len(found))


def test_passages_of_two_documents_stay_apart(spark):
    rng = random.Random(13)
    first, second = (" ".join(f"w{rng.randrange(10**6)}" for _ in range(60)) for _ in range(2))
    docs = spark.createDataFrame([(1, first), (2, second), (3, f"{first} {second} end")], "doc_id long, text string")
    found = passages.repeated_passages(docs)
    assert {tuple(r)[:4] for r in found.collect()} == {(3, 1, 0, 60), (3, 2, 60, 120)}
    assert {r.doc_id: r.text.strip() for r in passages.without_passages(docs, found).collect()} == {1: first, 2: second, 3: "end"}


def test_compact_windows_equal_recursion():
    hashes = np.random.default_rng(1).permutation(300).astype(np.uint64) << np.uint64(40)
    want = set()

    def split(start, end):
        if end - start >= 20:
            at = start + int(np.argmin(hashes[start:end]))
            want.add((at, start, end))
            split(start, at)
            split(at + 1, end)

    split(0, 120)
    split(120, 300)
    got = passages.compact_windows(hashes, np.array([0, 120]), np.array([120, 300]), 20)
    assert set(zip(*(x.tolist() for x in got), strict=True)) == want


def test_rule_ledger_and_ablations(docs, texts):
    ledger = quality.rule_ledger(docs)
    for r in ledger.collect():
        w = (texts[r.doc_id] or "").split()
        windows = Counter(zip(w, w[1:], w[2:], strict=False))
        covered = {j for i in range(len(w) - 2) if windows[tuple(w[i : i + 3])] > 1 for j in (i, i + 1, i + 2)}
        assert (r.n_words, r.word_chars, r.n_repeat_words) == (len(w), sum(map(len, w)), len(covered))
    kept = {r.doc_id for r in quality.passing_documents(docs).collect()}
    assert {42, 43, 44, 45, 47}.isdisjoint(kept) and set(range(40)) <= kept
    rules = {r.rule: r for r in quality.ablations(ledger, 1).collect()}
    assert rules["short"].failed == 5 and rules["repetitive"].failed_alone == 1


def test_slots_stay_within_one_block_of_the_shares(spark):
    shares = {"a": 50, "b": 30, "c": 13, "d": 7}
    rows = mixing.slot_cycle(spark.createDataFrame(list(shares.items()), "source string, slots long")).orderBy("slot").collect()
    assert [r.slot for r in rows] == list(range(100))
    done = Counter()
    for t, r in enumerate(rows, 1):
        done[r.source] += 1
        assert all(abs(done[s] - t * n / 100) < 1 for s, n in shares.items())


def test_mixing_keeps_every_row(docs, texts):
    mixed = mixing.mixed_sources(docs, {"s1": 3.0}, block=500)
    assert mixed.columns == [*docs.columns, "mix_slot", "mix_rank"]
    assert sorted(r.doc_id for r in mixed.collect()) == sorted(texts)
    assert mixing.mixed_sources(docs.limit(0)).count() == 0


def test_small_targets_hold_over_the_whole_stream(spark):
    docs = spark.range(5004).selectExpr("id AS doc_id", "IF(id < 4, 'b', 'a') AS source")
    mixed = mixing.mixed_sources(docs, {"a": 0.9996, "b": 0.0004}, size="0", block=1)
    slots = sorted(r.mix_slot for r in mixed.where("source = 'b'").collect())
    assert slots[0] < 2500 <= slots[1] < 5000 <= slots[2]


def test_many_small_sources_leave_a_large_one_its_share():
    order = mixing.block_order(np.array([0.5] + [0.5 / 20_000] * 20_000), np.array([20_000] + [1] * 20_000))
    received = np.cumsum(order == 0)
    assert np.abs(received - np.arange(1, 40_001) / 2).max() < 1


def test_encoder_equals_the_tokenizer():
    from tokenizers import Tokenizer

    plain, rng = Tokenizer.from_file(default_tokenizer()), random.Random(2)
    parts = ["a", "B", "é", "'s", " ", "\n", "|", "<|endoftext|>", "#", "23", " ", "\x1c", "Σ", "́", "…", "中文", "."]
    made = ["".join(rng.choice(parts) for _ in range(rng.randint(0, 30))) for _ in range(2000)]
    got = WordEncoder(default_tokenizer()).encode(pa.array(made), 1)
    assert [x.tolist() for x in got] == [plain.encode(t, add_special_tokens=False).ids + [1] for t in made]


def test_store_and_packing_hold_all_ids(spark, docs, texts, scratch_dir):
    path = os.path.join(scratch_dir, "store")
    token_store.write_token_store(docs, path, default_tokenizer())
    stored = {r.doc_id: r for r in token_store.read_token_store(spark, path).collect()}
    at = 0
    for i in sorted(texts):
        assert stored[i].start == at
        at += stored[i].n_tokens
    one = token_store.read_token_store(spark, path, [45]).collect()
    assert [(r.doc_id, r.start, bytes(r.ids)) for r in one] == [(45, stored[45].start, bytes(stored[45].ids))]
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in packing.packed_sequences(docs, default_tokenizer()).collect():
        pieces[r.doc_id].append((r.start, bytes(r.ids)))
        sequences[r.sequence_id].append((r.offset, r.length))
    assert {i: b"".join(x for _, x in sorted(p)) for i, p in pieces.items()} == {i: bytes(s.ids) for i, s in stored.items()}
    for places in sequences.values():
        assert sorted(places)[0][0] == 0 and sum(n for _, n in places) <= 2048
    assert at > 0.97 * 2048 * (len(sequences) - 1)


def test_shards_are_even_and_stable(docs):
    rows = sharding.assigned_shards(docs, 7).collect()
    sizes = Counter(r.shard for r in rows)
    assert max(sizes.values()) - min(sizes.values()) <= 1
    assert all(sorted(r.slot for r in rows if r.shard == s) == list(range(n)) for s, n in sizes.items())


def test_fingerprints(docs, texts):
    rows = {r.doc_id: r for r in fingerprints.edited_fingerprints(docs).collect()}
    assert set(rows) == set(texts) and rows[3].fingerprint == rows[40].fingerprint and rows[42].fingerprint == rows[43].fingerprint
    assert rows[10].near_edited > 0.3 > rows[10].near_next
    halves = docs.where("doc_id IN (1, 2)").select(F.lit("all").alias("k"), fingerprints.fingerprint("text").alias("fingerprint"))
    merged = fingerprints.merged_fingerprints(halves, ["k"]).first().fingerprint
    both = np.union1d(*fingerprints.sketches([texts[1], texts[2]]))[: fingerprints.SIZE]
    assert merged == fingerprints.encoded(both)


def test_urls_by_rule_and_classifier(spark):
    urls = ["https://Sub.Example.com/en/1?x", "http://www.example.com/en/", "https://example.com", "nothing", None,
            "https://m.casino-bonus.test/a", "https://river-museum.test/b", "http://x.net/es/#"]
    pages = spark.createDataFrame([(i, u, "old") for i, u in enumerate(urls)], "page_id int, url string, verdict string")
    got = [tuple(r)[2:] for r in url_filter.judged_urls(pages, url_filter.trained_url_model(url_filter.labelled_urls(spark)), url_filter.RULES).orderBy("page_id").collect()]
    assert got[0] == ("sub.example.com", "/en/1", "example.com/en/", "block") and got[1][2:] == ("www.example.com/en/", "allow")
    assert got[2][:3] == ("example.com", "", None) and got[3][:3] == got[4][:3] == ("", "", None)
    assert got[5][3] == "block" and got[6][3] == "allow" and got[7][2:] == ("net/es/", "block")


def test_licences_are_inherited_from_the_nearest_directory(spark):
    files = [("a/LICENSE", "Released under the MIT License."), ("a/b/c/x.py", "code"), ("a/b/COPYING", None),
             ("a/y.py", "text\nLicensed under CC BY-NC 4.0.\nmore"), ("z/x.py", ""), (None, "no path")]
    got = {r.path: (r.licence, r.licence_from) for r in licenses.scanned_licences(spark.createDataFrame(files, "path string, text string")).collect()}
    assert got["a/b/c/x.py"] == ("MIT", "a/LICENSE") and got["a/y.py"] == ("CC-BY-NC", "a/y.py")
    assert got["z/x.py"] == got[None] == (None, None)


def test_licences_are_found_among_other_words(spark):
    # Made-up licence lines.
    lines = [("MIT", "Copyright (c) 2020 Jane Doe. Released under the MIT License."),
             ("Apache", "This file is part of Foo, licensed under the Apache License, Version 2.0."),
             ("MIT", "This project is licensed under the MIT License - see the LICENSE file for details."),
             ("MIT", "# SPDX-License-Identifier: MIT"), (None, "# SPDX-License-Identifier: ISC"), (None, "see the file for details")]
    files = [(f"d{i}/x.py", line) for i, (_, line) in enumerate(lines)] + [(f"e/{i}.py", f"the code of part {i}") for i in range(3000)]
    found = licenses.scanned_licences(spark.createDataFrame(files, "path string, text string"))
    got = {r.path: r.licence for r in found.where("path LIKE 'd%'").collect()}
    assert [got[f"d{i}/x.py"] for i in range(len(lines))] == [licence for licence, _ in lines]


def test_empty_tables(docs):
    none = docs.limit(0)
    assert jaccard.similar_groups(none).count() == passages.repeated_passages(none).count() == 0
    assert packing.packed_sequences(none, default_tokenizer()).count() == sharding.assigned_shards(none).count() == 0
    assert fingerprints.edited_fingerprints(none).count() == quality.rule_ledger(none).count() == 0
