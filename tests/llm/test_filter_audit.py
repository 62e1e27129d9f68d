"""The filter audit against plain loops over every order, on made-up documents."""

from __future__ import annotations

import re
from collections import Counter
from itertools import permutations

from ballotlens.llm.filter_audit import COUNTS, filter_audit, unpacked, wide_mask


def expected(rows, labels):
    """Every order applied step by step; ``rows`` holds id, text and part."""
    good = {i for i, q, _ in labels if q == 1} - {None}
    toxic = {i for i, _, t in labels if t == 1} - {None}
    fails = []
    for i, text, part in rows:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        failed = {"A": len(words) < 100, "B": 100 * len(set(words)) < 80 * len(words),
                  "C": 100 * len(re.findall("[A-Z]", text)) > 10 * len(text), "D": bool(re.search("[#$%&*|]", text)),
                  "E": i is not None and any(j is not None and j < i and (other or "") == text for j, other, _ in rows)}
        fails.append((i, part or "", {name for name in failed if failed[name]}))
    out, shapley = {}, Counter()
    for part in {p for _, p, _ in fails}:
        for order in permutations("ABCDE"):
            left = [(i, f) for i, p, f in fails if p == part]
            gone = []
            for step, name in enumerate(order, 1):
                removed = [(i, f) for i, f in left if name in f]
                redundant = sum(name in f for _, f in gone)
                left = [(i, f) for i, f in left if name not in f]
                gone += removed
                shapley[part, name] += len(removed)
                out[part, "".join(order), step] = [len(left), len(removed), redundant,
                                                   sum(p == part and f == {name} for _, p, f in fails),
                                                   sum(i in good for i, _ in removed), sum(i in toxic for i, _ in removed)]
    return {key: (*found, shapley[key[0], key[1][key[2] - 1]]) for key, found in out.items()}


def result(df):
    return {(r.part, r.filter_order, r.step): tuple(r[name] for name in COUNTS) for r in df.collect()}


def test_audit_equals_plain_loops(spark, odd, odd_rows):
    rows = [(r[0], r[1], r[2]) for r in odd_rows]
    different = " ".join(f"word{k}" for k in range(120))
    more = [(None, "same text", "en"), (None, "same text", None), (900, "same text", "en"), (901, "same text", ""),
            (902, different, "en"), (903, different, "fr"), (904, different + " $", "en"), (905, different.upper(), "en")]
    docs = odd.select("doc_id", "text", "lang", "label").union(
        spark.createDataFrame([(*row, "x") for row in more], "doc_id long, text string, lang string, label string"))
    labels = [(1, 1, 0), (5, 1, 1), (5, 1, 1), (902, 1, None), (903, None, 1), (904, 1, 0), (905, 0, 1), (None, 1, 1)]
    found = result(filter_audit(docs, spark.createDataFrame(labels, "doc_id long, quality int, toxic int")))
    want = expected(rows + more, labels)
    assert len(want) == 3 * 600
    assert found == want


def test_empty_tables(spark, empty):
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert filter_audit(empty, labels).count() == 0


def test_fields_of_wide_numbers_do_not_run_over():
    removed = unpacked(2**62 * wide_mask(0b11111) + 5 * wide_mask(0b00001))
    assert set(removed[:, 0].tolist()) == {2**62, 2**62 + 5}
    assert set(removed[:, 1:].ravel().tolist()) == {0, 5}
