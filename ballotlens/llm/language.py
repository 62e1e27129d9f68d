"""Name the language of texts with an error-correcting output code.

Every language has a codeword. For each of its bits, a binary classifier over hashed runs of
four letters tells the languages with a one from those with a zero. A text gets the language
whose codeword costs least over all bits; a bit counts by how reliably its classifier was
right for that language, so a single wrong bit is outvoted. A small lead over the second best
marks a text as ambiguous.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ballotlens.llm.storage import annotated, documents, summed
from ballotlens.llm.text_bytes import LOWER, text_pieces

BUCKET_BITS = 15
PIECE_BYTES = 1 << 20
# A lead of the best language's probability below this is ambiguous.
AMBIGUOUS = 0.2
UNKNOWN = "und"

_code = np.arange(256)
_LETTER = (((_code >= 0x41) & (_code <= 0x5A)) | ((_code >= 0x61) & (_code <= 0x7A)) | (_code >= 0x80))
_LETTERS_ONLY = np.where(_LETTER, LOWER, 0x20).astype(np.uint32)


def letter_runs(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The bucket of the four bytes from each position on; past a text's end stand spaces."""
    plain = _LETTERS_ONLY[data]
    runs = plain.copy()
    for k in (1, 2, 3):
        ahead = np.full(len(plain), 0x20, dtype=np.uint32)
        ahead[:-k or None] = plain[k:]
        for back in range(1, k + 1):
            ends = offsets[1:] - back
            ahead[ends[ends >= 0]] = 0x20
        runs = (runs << np.uint32(8)) | ahead
    return (runs * np.uint32(0x9E3779B1)) >> np.uint32(32 - BUCKET_BITS)


def codewords(n: int) -> np.ndarray:
    """One row of -1 and 1 per language: all different splits of up to five languages, else random ones."""
    if n <= 5:
        splits = np.arange(1, 1 << max(1, n - 1))
        return np.array([[1 if k == n - 1 or s >> k & 1 == 0 else -1 for s in splits] for k in range(n)])
    bits = 15 * int(np.ceil(np.log2(n)))
    return np.random.default_rng(5).choice([-1, 1], size=(n, bits))


def _sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    total = np.append(0.0, np.cumsum(values, dtype=np.float64))
    return total[offsets[1:]] - total[offsets[:-1]]


@dataclass
class LanguageModel:
    languages: list[str]
    codes: np.ndarray
    weights: np.ndarray
    trust: np.ndarray

    def margins(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """How clearly each bit of a text is a one (positive) or a zero."""
        runs = letter_runs(data, offsets)
        sums = np.stack([_sums(w[runs], offsets) for w in self.weights], axis=1)
        return np.clip(sums / np.sqrt(np.maximum(np.diff(offsets), 1))[:, None], -4, 4)

    def probabilities(self, margins: np.ndarray) -> np.ndarray:
        losses = np.stack([(np.exp(-code * margins) * trust).sum(axis=1) for code, trust in zip(self.codes, self.trust)], axis=1)
        odds = np.exp(-2 * (losses - losses.min(axis=1, keepdims=True)))
        return odds / odds.sum(axis=1, keepdims=True)


def _texts_and_places(rows: DataFrame, languages: list[str]) -> DataFrame:
    place = F.array_position(F.array(*map(F.lit, languages)), F.col("lang")) - 1
    return rows.select(F.col("text"), place.cast("int").alias("place"))


def fit(rows: DataFrame) -> LanguageModel | None:
    """Learn from all rows of ``text`` and ``lang``; null where no row has both."""
    rows = rows.where("text is not null and lang is not null")
    languages = sorted(r[0] for r in rows.select("lang").distinct().collect())
    if not languages:
        return None
    n, size = len(languages), 1 << BUCKET_BITS
    placed = _texts_and_places(rows, languages)

    def count(batch: pa.RecordBatch, total: np.ndarray) -> None:
        places = batch.column(1).to_numpy()
        for first, last, data, offsets in text_pieces(batch.column(0), PIECE_BYTES):
            own = np.repeat(places[first:last], np.diff(offsets)).astype(np.int64)
            total += np.bincount(own * size + letter_runs(data, offsets), minlength=n * size)

    counts = summed(placed, n * size, count).reshape(n, size)
    shares = (counts + 0.5) / (counts.sum(axis=1, keepdims=True) + 0.5 * size)
    codes = codewords(n)
    codes = codes[:, (codes.min(axis=0) < codes.max(axis=0))] if n > 1 else codes
    ones = np.stack([np.log(shares[c > 0].mean(axis=0)) if (c > 0).any() else np.zeros(size) for c in codes.T])
    zeros = np.stack([np.log(shares[c < 0].mean(axis=0)) if (c < 0).any() else np.zeros(size) for c in codes.T])
    weights = (ones - zeros).astype(np.float32)
    model = LanguageModel(languages, codes, weights, np.ones(codes.shape))

    def check(batch: pa.RecordBatch, total: np.ndarray) -> None:
        places = batch.column(1).to_numpy()
        for first, last, data, offsets in text_pieces(batch.column(0), PIECE_BYTES):
            own = places[first:last]
            right = np.sign(model.margins(data, offsets)) == codes[own]
            for k in np.unique(own):
                total[k * (1 + codes.shape[1]): (k + 1) * (1 + codes.shape[1])] += np.append((own == k).sum(), right[own == k].sum(axis=0))

    right = summed(placed, codes.size + n, check).reshape(n, -1)
    trust = (right[:, 1:] + 1) / (right[:, :1] + 2)
    model.trust = trust / trust.sum(axis=1, keepdims=True)
    return model


def detect(docs: DataFrame, model: LanguageModel | None, keep: list[str], text: str = "text") -> DataFrame:
    """The columns ``keep`` of every row with ``lang_pred``, ``score`` (0 to 1) and ``ambiguous``.

    A text without any letter, a null one, and every text if nothing was learned, is ``und`` with score 0.
    """

    def describe(texts: pa.Array) -> list[pa.Array]:
        names, scores, leads = [], [], []
        for first, last, data, offsets in text_pieces(texts, PIECE_BYTES):
            letters, ascii_letters = (_sums(x[data], offsets) > 0 for x in (_LETTER, _LETTER & (_code < 0x80)))
            for row in np.flatnonzero(letters & ~ascii_letters):
                letters[row] = any(c.isalpha() for c in texts[first + int(row)].as_py())
            if model is None:
                letters[:] = False
                names += [UNKNOWN] * (last - first)
                scores.append(np.zeros(last - first))
                leads.append(np.zeros(last - first))
                continue
            p = model.probabilities(model.margins(data, offsets))
            best = p.argmax(axis=1)
            names += [model.languages[k] if known else UNKNOWN for k, known in zip(best, letters)]
            ranked = np.sort(np.append(p, np.zeros((len(p), 1)), axis=1), axis=1)
            scores.append(np.where(letters, ranked[:, -1], 0.0))
            leads.append(np.where(letters, ranked[:, -1] - ranked[:, -2], 0.0))
        join = lambda parts: np.concatenate(parts) if parts else np.zeros(0)
        return [pa.array(names, pa.string()), pa.array(join(scores)), pa.array(join(leads) < AMBIGUOUS)]

    return annotated(docs, text, keep, "lang_pred string, score double, ambiguous boolean", describe)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from the documents that are not held out."""
    docs = documents(spark, folder)
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    found = detect(docs, fit(docs.where(~held_out)), ["doc_id"])
    return found.select("row.doc_id", "lang_pred", "score", "ambiguous").withColumn("held_out", held_out)
