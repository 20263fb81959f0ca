"""Words and word shingles of whole text columns, hashed with array operations.

A word is a run of characters other than space and the controls tab to carriage
return; A-Z count as a-z. All functions read Arrow text columns as they arrive in a
Python worker, so that no text becomes a Python object. A null text has no words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Texts are hashed in pieces of about so many bytes, which bounds the memory.
PIECE_BYTES = 1 << 18

_RANDOM = np.random.default_rng(20240611)
_BYTE_VALUE = _RANDOM.integers(1, 1 << 63, 256, dtype=np.uint64)
_BYTE_VALUE[65:91] = _BYTE_VALUE[97:123]
_IN_WORD = np.ones(256, dtype=bool)
_IN_WORD[[9, 10, 11, 12, 13, 32]] = False
_STEP = 0x9E3779B97F4A7C15
_STEP_BACK = pow(_STEP, -1, 1 << 64)
_PLACE = _RANDOM.integers(1, 1 << 63, 64, dtype=np.uint64) | np.uint64(1)


def _powers(of: int, n: int) -> np.ndarray:
    """of**0 to of**(n - 1), modulo 2**64."""
    out = np.full(n, of, dtype=np.uint64)
    out[0] = 1
    return np.cumprod(out)


_FORWARD, _BACK = _powers(_STEP, PIECE_BYTES), _powers(_STEP_BACK, PIECE_BYTES)


def mixed(values: np.ndarray) -> np.ndarray:
    """The values with every bit depending on all others; one to one."""
    out = values ^ (values >> np.uint64(32))
    out = out * np.uint64(0xD6E8FEB86659FD93)
    out ^= out >> np.uint64(29)
    out = out * np.uint64(0xFF51AFD7ED558CCD)
    return out ^ (out >> np.uint64(32))


def pieces(texts: pa.Array | pa.ChunkedArray) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """The column in runs of whole texts: (first row, row after the last, bytes, offsets).

    A run holds about PIECE_BYTES at most, unless one text alone is longer.
    """
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    n = len(texts)
    if not n:
        return
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, dtype=np.int64)[texts.offset : texts.offset + n + 1]
    raw = np.frombuffer(data, dtype=np.uint8) if data is not None and data.size else np.zeros(0, dtype=np.uint8)
    first = 0
    while first < n:
        last = max(first + 1, int(np.searchsorted(at, at[first] + PIECE_BYTES, side="right")) - 1)
        yield first, last, raw[at[first] : at[last]], at[first : last + 1] - at[first]
        first = last


def word_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First byte and end of each word, and for each text the number of its first word
    (with the total at the end)."""
    inside = _IN_WORD[data]
    before, after = np.zeros(len(data), dtype=bool), np.zeros(len(data), dtype=bool)
    before[1:], after[:-1] = inside[:-1], inside[1:]
    edges = offsets[(offsets > 0) & (offsets < len(data))]
    before[edges] = False
    after[edges - 1] = False
    starts = np.flatnonzero(inside & ~before)
    return starts, np.flatnonzero(inside & ~after) + 1, np.searchsorted(starts, offsets)


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash of each word in order, and for each text the number of its first word."""
    starts, ends, first = word_spans(data, offsets)
    if len(data) <= PIECE_BYTES:
        forward, back = _FORWARD[: len(data)], _BACK
    else:
        forward, back = _powers(_STEP, len(data)), _powers(_STEP_BACK, len(data))
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(_BYTE_VALUE[data] * forward, out=sums[1:])
    return mixed((sums[ends] - sums[starts]) * back[starts]), first


def run_hashes(words: np.ndarray, width: int) -> np.ndarray:
    """A hash of each run of that many neighbouring words."""
    n = max(0, len(words) - width + 1)
    out = np.zeros(n, dtype=np.uint64)
    for k in range(width):
        out += words[k : k + n] * _PLACE[k]
    return mixed(out)


def shingle_sets(texts: pa.Array | pa.ChunkedArray, width: int) -> Iterator[np.ndarray]:
    """For each text the sorted hashes of its distinct runs of `width` words.

    A text with fewer words has one: its whole sequence. A text without words has none.
    """
    for _, _, data, offsets in pieces(texts):
        words, first = word_hashes(data, offsets)
        runs = run_hashes(words, width)
        for a, b in zip(first[:-1].tolist(), first[1:].tolist(), strict=True):
            if b - a >= width:
                yield np.unique(runs[a : b - width + 1])
            else:
                yield run_hashes(words[a:b], b - a) if b > a else runs[:0]
