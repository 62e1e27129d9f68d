"""Each operator against a plain Python version on small, odd tables made up for the tests."""

from __future__ import annotations

import hashlib
import os
import re
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ballotlens.llm import (chat, contamination, exact_duplicates, language, licenses, mixing, near_duplicates, quality, tokens,
                            toxicity)
from ballotlens.llm.exact_duplicates import merged, pack, unpack
from ballotlens.llm.graph import components

SPACED = re.compile(r"[^\x20\x09-\x0D]+")
ALPHANUMERIC = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def lowered(text):
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")


def grouped(links, nodes):
    """The smallest node each node reaches."""
    parent = {n: n for n in nodes}

    def top(n):
        while parent[n] != n:
            n = parent[n]
        return n

    for a, b in links:
        a, b = top(a), top(b)
        parent[max(a, b)] = min(a, b)
    return {n: top(n) for n in nodes}


def test_exact_duplicates(odd, odd_rows):
    groups = defaultdict(list)
    for row in odd_rows:
        groups[re.sub(r"[\x20\x09-\x0D]", "", row[1] or "")].append((-len(row[1] or ""), row[0]))
    want = sorted((i, min(g)[1], len(g), i == min(g)[1], hashlib.sha256(t.encode()).hexdigest()) for t, g in groups.items() for _, i in g)
    assert sorted(tuple(r)[:5] for r in exact_duplicates.exact_duplicates(odd).collect()) == want
    kept = exact_duplicates.without_exact_duplicates(odd)
    assert kept.columns == odd.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(min(g)[1] for g in groups.values())


@pytest.mark.parametrize("bits", [16, 20, 41])
def test_filters_merge_without_loss(bits):
    draw = np.random.default_rng(1)
    values = draw.integers(0, 2**64, 500, dtype=np.uint64)
    parts = [merged(v, np.ones(len(v), np.int64)) for v in (values[:400], values[100:], np.array([0, 2**64 - 1], np.uint64))]
    packed = [unpack(*block, bits) for part in parts for block in pack(*part, bits)]
    found = dict(zip(*(x.tolist() for x in merged(*(np.concatenate(x) for x in zip(*packed))))))
    assert sum(found.values()) == 802 and all(found[v] == 2 for v in values[100:400].tolist())


@pytest.mark.parametrize("words, percent", [(5, 80), (2, 50), (1, 30)])
def test_near_duplicates(odd, odd_rows, words, percent):
    sets = defaultdict(set)
    for row in odd_rows:
        w = SPACED.findall(lowered(row[1]))
        sets[row[0]] = {tuple(w[k: k + words]) for k in range(max(1, len(w) - words + 1))} if w else set()
    links = [(a, b) for a in sets for b in sets if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])]
    found = near_duplicates.near_duplicates(odd, words=words, percent=percent).collect()
    assert {r.doc_id: r.component_id for r in found} == grouped(links, sets)
    assert {r.doc_id: r.n_shingles for r in found} == {k: len(s) for k, s in sets.items()}
    assert len(found) == len(odd_rows)


def test_large_groups_of_near_copies_keep_their_links(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK_ROWS", 20)
    base = [f"w{k}" for k in range(60)]
    texts = [" ".join(base[:k % 50] + [f"new{k}"] + base[k % 50 + 1:]) for k in range(150)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    sets = [{tuple(t.split()[k: k + 5]) for k in range(56)} for t in texts]
    links = [(a, b) for a in range(150) for b in range(a) if 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    found = {r.doc_id: r.component_id for r in near_duplicates.near_duplicates(docs).collect()}
    assert found == grouped(links, range(150))


def test_components(spark):
    edges = [(k, k + 1) for k in range(0, 30) if k % 10 != 9] + [(100, k) for k in range(40, 60)] + [(7, 7)]
    found = components(spark.createDataFrame(edges, "a long, b long"))
    want = grouped(edges, {n for e in edges for n in e})
    assert {r.node: r.component for r in found.collect()} == {n: c for n, c in want.items() if n != c}


@pytest.mark.parametrize("block_chars", [1 << 24, 40])
def test_contamination(spark, odd, odd_rows, monkeypatch, block_chars):
    monkeypatch.setattr(contamination, "BLOCK_CHARS", block_chars)
    items = [("i1", odd_rows[7][1]), ("i2", " ".join(odd_rows[8][1].split()[2:20])), ("short", "a"), ("i3", None), (None, "!"), ("i2", "ab ab")]
    items += [("long", max((r[1] or "" for r in odd_rows[:60]), key=len))]
    windows = defaultdict(set)
    for name, text in items:
        w = ALPHANUMERIC.findall(lowered(text))
        n = min(13, len(w))
        for k in range(len(w) - n + 1 if n else 0):
            windows[tuple(w[k: k + n])].add(name)
    want = []
    for row in odd_rows:
        w, hit, found = ALPHANUMERIC.findall(lowered(row[1])), set(), set()
        for n in {len(x) for x in windows}:
            for k in range(len(w) - n + 1):
                if names := windows.get(tuple(w[k: k + n])):
                    hit.update(range(k, k + n))
                    found |= names
        want.append((row[0], len(w), len(hit), sorted(found)))
    benchmark = spark.createDataFrame(items, "item_id string, text string")
    got = contamination.benchmark_matches(odd, benchmark, ["doc_id"]).select("row.doc_id", "n_words", "n_hit", "items").collect()
    assert sorted(map(tuple, got)) == sorted(want)
    assert contamination.without_contaminated(odd, benchmark).columns == odd.columns


def test_mixing(odd, odd_rows):
    found = mixing.mix(odd, mixing.rotating_weight()).collect()
    sizes = {r[0]: len(SPACED.findall(r[1] or "")) for r in odd_rows}
    assert sorted((r.doc_id, r.size) for r in found) == sorted((r[0], sizes[r[0]]) for r in odd_rows)
    assert all(r.taken == r.copies * r.size and r.copies <= 3 for r in found)
    totals = {r.source: (r.source_size, r.target) for r in found}
    assert sum(t for _, t in totals.values()) == pytest.approx(sum(s for s, _ in totals.values()))
    assert all(t <= 3 * s + 1e-6 for s, t in totals.values())
    assert found == mixing.mix(odd, mixing.rotating_weight()).collect()


def test_the_mix_takes_the_words_of_its_targets(spark):
    draw = np.random.default_rng(6)
    rows = [(k, "w " * int(draw.integers(1, 60)), "abcd"[int(draw.choice(4, p=[0.6, 0.2, 0.15, 0.05]))]) for k in range(4000)]
    found = mixing.mix(spark.createDataFrame(rows, "doc_id long, text string, source string"), mixing.rotating_weight())
    sums = found.groupBy("source").agg(F.first("target").alias("target"), F.sum("taken").alias("taken")).collect()
    assert len(sums) == 4 and all(r.taken == pytest.approx(r.target, rel=0.02) for r in sums)


def test_the_mix_keeps_texts_of_one_id_apart(spark):
    rows = [(1, "a " * 500, "x", 1), (1, "b " * 500, "x", 2), (2, "c " * 10, "x", 3), (2, "c " * 10, "x", 3), (None, None, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, taken int")
    found = mixing.taken_documents(docs).collect()
    assert sorted((r.doc_id, r.copies, r.taken, r.document.taken) for r in found) == [(1, 1, 500, 1), (1, 1, 500, 2), (2, 2, 20, 3)]


def test_targets_follow_weights_up_to_the_cap(spark):
    sizes = spark.createDataFrame([("a", 100), ("b", 10), (None, 50), ("c", 0)], "source string, source_size long")
    found = {r.source: r.target for r in mixing.source_targets(sizes, mixing.rotating_weight()).collect()}
    # b (weight 2) stops at 30, c at 0; a and the null source share 130 as 1 to 1.
    assert found == {"a": pytest.approx(65), "b": 30, "c": 0, None: pytest.approx(65)}


def test_token_counts(spark, odd_rows):
    path = os.path.join(os.environ["TOKENIZER_DIR"], tokens.VOCABULARY)
    texts = [r[1] for r in odd_rows] + ["it's   two\n\n spaces ", "a<|endoftext|>b", "emoji 🎉 ՘ 漢字 123½", "\r\n\t'S 'll"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    want = [len(e.ids) for e in Tokenizer.from_file(path).encode_batch([t or "" for t in texts], add_special_tokens=False)]
    found = tokens.token_counts(docs, path).orderBy("doc_id").collect()
    assert [r.n_tokens for r in found] == want
    assert [r.n_bytes for r in found] == [len((t or "").encode()) for t in texts]


def test_licenses(spark):
    texts = ["Released under the MIT License. MIT\nlicense!", "Licensed under the Apache License, Version 2.0.", None, "", "permit licenses",
             "SPDX-License-Identifier: GPL-3.0-or-later", "CC BY, cc-by 4.0: licensed under CC BY-SA 4.0"]
    found = licenses.license_scan(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).orderBy("doc_id").collect()
    assert [tuple(r)[1:7] for r in found] == [
        (7, 2, 3, 5, "mit", "mit"), (8, 1, 3, 3, "apache", "apache,apache-2.0"), (0, 0, None, None, "", ""), (0, 0, None, None, "", ""),
        (2, 0, None, None, "", ""), (8, 0, None, None, "", "gpl-3.0"), (13, 3, 0, 8, "cc-by", "cc-by,cc-by-sa-4.0")]
    assert len(licenses.signatures()) > 200


def test_licenses_of_repeated_rows_and_long_texts(spark):
    text = "Under the GNU Lesser General Public License, version 2.1, and the Mozilla Public License 2.0."
    rows = [(1, text, "a"), (1, text, "b"), (1, text, "c"), (2, text, "d"), (1, "MIT License", "e"), (3, "word " * 50_000 + text, "f")]
    found = licenses.license_scan(spark.createDataFrame(rows, "doc_id long, text string, labels string")).collect()
    assert sorted((r.doc_id, r.labels) for r in found) == [(1, "lgpl-2.1,mpl-2.0")] * 3 + [(1, "mit"), (2, "lgpl-2.1,mpl-2.0"), (3, "lgpl-2.1,mpl-2.0")]


def test_license_headers_and_names_without_version(spark):
    """Opening sentences of real licences and file headers."""
    gnu = "under the terms of the GNU {}General Public License as published by\n * the Free Software Foundation; either version {} of the License, or"
    cases = [
        ("Redistribution and use in source and binary forms, with or without\n# modification, are permitted", "bsd"),
        ("Permission is hereby granted, free of charge, to any person obtaining a copy\nof this software and associated documentation files", "mit"),
        ("Permission is hereby granted, free of charge, to any person or organization\nobtaining a copy of the software", "boost-1.0"),
        ("Permission to use, copy, modify, and/or distribute this software for any\npurpose with or without fee is hereby granted, provided that", "isc"),
        ("you may not use this file except in compliance with the License.\n * You may obtain a copy of the License at\n *\n"
         " *     http://www.apache.org/licenses/LICENSE-2.0", "apache-2.0"),
        (gnu.format("", "3"), "gpl,gpl-3.0"), (gnu.format("Lesser ", "2.1"), "lgpl-2.1"), (gnu.format("Affero ", "3"), "agpl-3.0"),
        ("In no event will the authors be held liable for any damages\narising from the use of this software.", "zlib"),
        ("This is free and unencumbered software released into the public domain.", "unlicense"),
        ("BSD License", "bsd"), ("Mozilla Public License", "mpl"), ("GNU Lesser General Public License", "lgpl"),
        ("Mozilla Public License, v. 2.0", "mpl-2.0"), ("Permission is hereby granted to enter the garden", ""), ("held liable for a beer", "")]
    docs = spark.createDataFrame([(k, t) for k, (t, _) in enumerate(cases)], "doc_id long, text string")
    found = licenses.license_scan(docs).orderBy("doc_id").collect()
    assert [(c[0], r.labels) for c, r in zip(cases, found)] == cases
    assert all((r.score > 0) == (r.labels != "") for r in found)


def test_chat(spark):
    log = [(1, 1, "user", "hi"), (1, 2, "assistant", "hello"), (2, 1, "user", "hi"), (3, 1, "user", "hi"), (3, 2, "assistant", "hello"),
           (4, 1, "user", "hi"), (4, 2, "assistant", "bye"), (4, 2, "assistant", "bye"), (5, None, None, None), (None, 1, "user", "lost")]
    turns = chat.ordered_turns(spark.createDataFrame(log, "conv_id long, turn int, role string, text string"))
    found = chat.render(turns, chat.full_conversations(turns)).orderBy("conv_id").collect()
    assert [tuple(r) for r in found] == [
        (1, 2, 2, "<|user|>\nhi\n<|assistant|>\nhello\n"), (4, 2, 1, "<|user|>\nhi\n<|assistant|>\nbye\n"), (5, 1, 1, "<|unknown|>\n\n")]


def test_the_machine_learns_a_pair_that_single_words_miss():
    draw = np.random.default_rng(2)
    texts, labels = [], []
    for _ in range(3000):
        a, b = draw.random(2) < 0.5
        texts.append(np.unique(np.concatenate([draw.integers(10, 60, 5), [1] * int(a), [2] * int(b)])))
        labels.append(float(a == b))
    model = toxicity.fit(texts, np.array(labels))
    place = {int(t): k for k, t in enumerate(model.ids)}
    score = lambda *ids: model.raw(np.zeros(len(ids), int), np.array([place[i] for i in ids], int), 1)[0][0]
    assert score(1, 2) > max(score(1), score(2)) + 1


def test_the_machine_learns_a_pair_of_words_that_tell_nothing_alone():
    """Among 3,000 more frequent terms, 1 and 2 are toxic together, and each alone is as toxic as any text."""
    draw = np.random.default_rng(1)
    texts, labels = [], []
    for _ in range(12_000):
        a = draw.random() < 0.04
        b = draw.random() < (0.2 if a else 0.033)
        c = not a and not b and draw.random() < 0.2
        texts.append(np.unique(np.concatenate([draw.integers(10, 3010, 150), [1] * int(a), [2] * int(b), [3] * int(c)])).astype(int))
        labels.append(float((a and b) or c))
    counts = np.bincount(np.concatenate(texts))
    assert (counts[10:] > max(counts[1], counts[2])).sum() > 2500
    model = toxicity.fit(texts, np.array(labels))

    def score(*ids):
        at = np.flatnonzero(np.isin(model.ids, ids))
        return model.raw(np.zeros(len(at), int), at, 1)[0][0]

    assert score(1, 2) > max(score(1), score(2), score()) + 1


@pytest.mark.parametrize("job, column, least", [
    (quality.scored_documents, "quality", 0.95), (toxicity.document_toxicity, "toxic", 0.95), (language.document_languages, "lang", 0.97)])
def test_held_out_accuracy(spark, medium, job, column, least):
    found = job(spark, medium)
    answers = spark.read.parquet(f"{medium}/{'documents' if column == 'lang' else 'labels'}.parquet").select("doc_id", column)
    said = F.col("lang_pred") if column == "lang" else F.col("predicted")
    right = found.where("held_out").join(answers, "doc_id").agg(F.avg((said == F.col(column)).cast("int"))).first()[0]
    assert right >= least


def test_models_bear_odd_and_empty_tables(spark, odd, empty, odd_rows):
    labels = spark.createDataFrame([(k, k % 2, None) for k in range(60)], "doc_id long, quality int, toxic int")
    assert quality.good_documents(odd, labels).columns == odd.columns
    assert quality.good_documents(odd, labels.limit(0)).count() == len(odd_rows)
    found = language.detect(odd, language.fit(odd), ["doc_id"]).select("row.doc_id", "lang_pred", "score").collect()
    bare = {r[0] for r in odd_rows if not any(c.isalpha() for c in r[1] or "")}
    assert {r.doc_id for r in found if r.lang_pred == "und"} == bare
    assert toxicity.learned(odd, labels).score(odd.select("text").toArrow()["text"].combine_chunks()).max() < 0.5
    assert language.detect(empty, language.fit(empty), ["doc_id"]).count() == 0


def test_operators_bear_empty_tables(spark, empty):
    benchmark = spark.createDataFrame([], "item_id string, text string")
    assert exact_duplicates.without_exact_duplicates(empty).count() == 0
    assert near_duplicates.without_near_duplicates(empty).count() == 0
    assert contamination.without_contaminated(empty, benchmark).count() == 0
    assert mixing.taken_documents(empty).count() == 0
    assert licenses.license_scan(empty).count() == 0
