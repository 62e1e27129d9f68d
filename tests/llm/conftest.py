"""Small document tables, made up for the tests, with every odd case the operators must bear."""

from __future__ import annotations

import random

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score double, row string, label string, size int"


@pytest.fixture(scope="session")
def odd_rows():
    """Nulls, empty and very long texts, ties, repeated rows, and columns named like the operators' own."""
    draw = random.Random(4)
    word = lambda: "".join(draw.choice("abcdeéñ") for _ in range(draw.randint(1, 6)))
    texts = [" ".join(word() for _ in range(draw.choice([1, 3, 12, 60, 200]))) for _ in range(60)]
    texts += [texts[3], texts[3].replace(" ", "\n "), texts[4].upper(), None, "", " \t\n", "!!!", "a", "x" * 300_000, "ab " * 50_000]
    for k in range(40, 60):  # near copies
        words = texts[k].split()
        words[len(words) // 2] = "changed"
        texts.append(" ".join(words))
    rows = [(k, t, draw.choice(["en", "fr", None]), draw.choice(["b", "a", "é", None]), None, 1.0, "r", "l", 3) for k, t in enumerate(texts)]
    return rows + [rows[5], rows[5]]


@pytest.fixture(scope="session")
def odd(spark, odd_rows):
    return spark.createDataFrame(odd_rows, SCHEMA)


@pytest.fixture(scope="session")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)
