"""Word and shingle hashes of whole Arrow text columns, computed with numpy.

A batch of texts is one byte buffer. Word hashes come from prefix sums of a polynomial
over that buffer, so no Python object is made per word. Hashes are 64 bits wide and the
same in every process.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SHINGLE_WORDS = 5
CHUNK_BYTES = 1 << 20  # texts are hashed in runs of about this size, or alone when longer
CHUNK_TEXTS = 2_000  # and at most this many texts

_BASE = 0x9E3779B97F4A7C15 | 1
_MASK = (1 << 64) - 1
_rng = np.random.default_rng(20)
_BYTE_VALUES = _rng.integers(1, 1 << 63, 256, dtype=np.uint64)
_BYTE_VALUES[65:91] = _BYTE_VALUES[97:123]  # A-Z count as a-z
_PLACE_FACTORS = _rng.integers(1, 1 << 63, 16, dtype=np.uint64) | np.uint64(1)

WHITE_SPACE = np.zeros(256, dtype=bool)
WHITE_SPACE[[0x20, *range(0x09, 0x0E)]] = True


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def text_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a text column and the offset of each text in them. Null texts
    are empty."""
    texts = pc.fill_null(pc.cast(texts, pa.large_string()), "")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    return np.frombuffer(data or b"", dtype=np.uint8), offsets


_powers: dict[str, np.ndarray] = {}


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    if len(_powers.get("up", ())) < n:
        size = max(n, CHUNK_BYTES * 2)
        for name, base in (("up", _BASE), ("down", pow(_BASE, -1, 1 << 64))):
            steps = np.full(size, base & _MASK, dtype=np.uint64)
            steps[0] = 1
            _powers[name] = np.cumprod(steps)
    return _powers["up"][:n], _powers["down"][:n]


def word_hashes(data: np.ndarray, offsets: np.ndarray, separators: np.ndarray = WHITE_SPACE) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Hash of every word of the texts, the offset of each text in the hashes, and the first
    byte and the end of each word. A word is a run of bytes that are not separators."""
    lo, hi = int(offsets[0]), int(offsets[-1])
    data, offsets = data[lo:hi], offsets - lo
    if not len(data):
        none = np.zeros(0, dtype=np.int64)
        return np.zeros(0, dtype=np.uint64), np.zeros(len(offsets), dtype=np.int64), none, none
    inside = ~separators[data]
    edge = np.zeros(len(data) + 1, dtype=bool)
    edge[offsets] = True
    before = np.empty(len(data), dtype=bool)
    before[0], before[1:] = True, ~inside[:-1]
    starts = np.flatnonzero(inside & (before | edge[:-1]))
    after = np.empty(len(data), dtype=bool)
    after[-1], after[:-1] = True, ~inside[1:]
    ends = np.flatnonzero(inside & (after | edge[1:])) + 1
    up, down = _power_tables(len(data))
    total = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(_BYTE_VALUES[data] * up, out=total[1:])
    hashes = mix((total[ends] - total[starts]) * down[starts])
    return hashes, np.searchsorted(starts, offsets), starts, ends


def shingle_hashes(data: np.ndarray, offsets: np.ndarray, words: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``words`` words, repeats included, and the offset of each text
    in them. A text with fewer words has one shingle, its whole sequence; one without words
    has none."""
    hashes, at, _, _ = word_hashes(data, offsets)
    counts = np.diff(at)
    n = len(hashes)
    if not n:
        return hashes, np.zeros(len(counts) + 1, dtype=np.int64)
    runs = np.zeros(n, dtype=np.uint64)
    for k in range(min(words, n)):
        runs[: n - k] += hashes[k:] * _PLACE_FACTORS[k]
    keep = np.ones(n, dtype=bool)
    last = at[1:][counts > 0]
    for k in range(1, words):
        keep[np.maximum(last - k, 0)] = False
    sizes = np.maximum(counts - words + 1, 0)
    for i in np.flatnonzero((counts > 0) & (counts < words)):
        a, b = at[i], at[i + 1]
        keep[a:b] = False
        keep[a] = True
        with np.errstate(over="ignore"):
            runs[a] = (hashes[a:b] * _PLACE_FACTORS[: b - a]).sum() + _PLACE_FACTORS[8 + b - a]
        sizes[i] = 1
    return mix(runs[keep]), np.concatenate([[0], np.cumsum(sizes)])


def text_chunks(texts: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """(first row, end row, bytes, offsets) for runs of rows of about CHUNK_BYTES,
    CHUNK_TEXTS rows at most."""
    data, offsets = text_buffer(texts)
    first = 0
    while first < len(texts):
        end = int(np.searchsorted(offsets, offsets[first] + CHUNK_BYTES, side="right")) - 1
        end = min(max(end, first + 1), first + CHUNK_TEXTS, len(texts))
        yield first, end, data, offsets[first : end + 1]
        first = end


def shingle_sets(texts: pa.Array) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text."""
    for _, _, data, offsets in text_chunks(texts):
        hashes, at = shingle_hashes(data, offsets)
        for a, b in zip(at[:-1], at[1:]):
            yield np.unique(hashes[a:b])
