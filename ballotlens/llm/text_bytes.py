"""Hashes of words and word sequences, computed on the UTF-8 bytes of many texts at once.

The functions take the data of an Arrow string column as numpy arrays, so no Python object
is made per text or word. Words are runs of bytes of one class; both classes in use keep
every byte of a non-ASCII character together, and A-Z count as a-z.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

# Bytes handled at a time: bounds the memory of a task, whatever the length of a text.
PIECE_BYTES = 1 << 20
CHUNK_BYTES = 1 << 18
_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))

_code = np.arange(256)
# Words between white space.
SPACED = ~((_code == 0x20) | ((_code >= 0x09) & (_code <= 0x0D)))
# Words of letters, digits and non-ASCII characters.
ALPHANUMERIC = (((_code >= 0x30) & (_code <= 0x39)) | ((_code >= 0x41) & (_code <= 0x5A))
                | ((_code >= 0x61) & (_code <= 0x7A)) | (_code >= 0x80))
LOWER = np.where((_code >= 0x41) & (_code <= 0x5A), _code + 0x20, _code).astype(np.uint8)


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit numbers so that every input bit reaches every output bit."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * _BASE)[LOWER]


@lru_cache(maxsize=4)
def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def text_pieces(texts: pa.Array, size: int = PIECE_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Cut a column of texts into pieces of about ``size`` bytes, between rows.

    Yields the first row, the row after the last, the bytes, and the offsets of the rows
    in them. A null text has no bytes.
    """
    texts = texts.cast(pa.large_string()).fill_null("")
    if not len(texts):
        return
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, dtype=np.int64)[texts.offset: texts.offset + len(texts) + 1]
    data = np.frombuffer(data or b"", dtype=np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(at, at[first] + size, side="right")) - 1)
        yield first, last, data[at[first]: at[last]], at[first: last + 1] - at[first]
        first = last


def _next_gap(data: np.ndarray, cut: np.ndarray, letters: np.ndarray, at: int) -> int:
    """The first position from ``at`` on at which no word continues."""
    while at < len(data):
        gaps = np.flatnonzero(~letters[data[at: at + 4096]] | cut[at: min(at + 4096, len(data))])
        if len(gaps):
            return at + int(gaps[0])
        at += 4096
    return len(data)


def word_hashes(data: np.ndarray, offsets: np.ndarray, letters: np.ndarray,
                starts_of: tuple[int, ...] = ()) -> tuple[np.ndarray, ...]:
    """A 64-bit hash of every word, in order, and the number of words before each row.

    ``starts_of`` asks for further arrays with a hash of the first bytes of every word,
    one for each length.
    """
    cut = np.zeros(len(data) + 1, dtype=bool)
    cut[offsets] = True
    found: list[list[np.ndarray]] = [[] for _ in range(1 + len(starts_of))]
    places = []
    at = 0
    while at < len(data):
        stop = _next_gap(data, cut, letters, min(at + CHUNK_BYTES, len(data)))
        part = data[at:stop]
        inside = letters[part]
        first, last = inside.copy(), inside.copy()
        first[1:] &= ~inside[:-1] | cut[at + 1: stop]
        last[:-1] &= ~inside[1:] | cut[at + 1: stop]
        starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
        n = max(CHUNK_BYTES + 4096, len(part) + 1)
        sums = np.zeros(len(part) + 1, dtype=np.uint64)
        np.cumsum(_VALUES[part] * _powers(int(_BASE), n)[: len(part)], out=sums[1:])
        back = _powers(int(_INVERSE), n)[starts]
        found[0].append(mix((sums[ends] - sums[starts]) * back))
        for k, length in enumerate(starts_of, 1):
            short = (sums[np.minimum(starts + length, ends)] - sums[starts]) * back
            found[k].append(mix(short + np.uint64(length)))
        places.append(starts + at)
        at = stop
    join = lambda parts, kind: np.concatenate(parts) if parts else np.zeros(0, kind)
    bounds = np.searchsorted(join(places, np.int64), offsets)
    return join(found[0], np.uint64), bounds, *(join(x, np.uint64) for x in found[1:])


def sequence_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """A hash of the ``length`` words from each position on, rows not regarded."""
    n = max(0, len(words) - length + 1)
    out = np.full(n, length, dtype=np.uint64)
    for k in range(length):
        out = out * _BASE + words[k: k + n]
    return mix(out)


def starts_inside(bounds: np.ndarray, length: int) -> np.ndarray:
    """Whether ``length`` words from each position on lie in one row."""
    n = max(0, int(bounds[-1]) - length + 1)
    inside = np.ones(n, dtype=bool)
    for k in range(1, length):
        ends = bounds[1:] - k
        ends = ends[(ends >= np.maximum(bounds[:-1], 0)) & (ends < n)]
        inside[ends] = False
    return inside


def row_of(bounds: np.ndarray) -> np.ndarray:
    """The row of every word."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
