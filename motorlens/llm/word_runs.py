"""Runs of words in whole Arrow text columns, as slices of one byte buffer.

Texts are rewritten with one space between words, so that a run of words is a slice of bytes and
equal runs are equal slices. Prefix sums of a polynomial give the hash of any slice at once.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

from motorlens.llm.shingles import mix

_BASE = 0xD1342543DE82EF95
_BYTE_VALUES = np.random.default_rng(12).integers(1, 1 << 63, 256, dtype=np.uint64)


def spaced_words(data: np.ndarray, offsets: np.ndarray, inside: np.ndarray, fold: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The words of some texts with one space after each, where each word starts and ends
    there, and how many words each text has.

    ``inside`` tells for every byte value whether it belongs to words; ``fold`` replaces bytes.
    """
    data, offsets = data[int(offsets[0]) : int(offsets[-1])], offsets - offsets[0]
    edges = np.zeros(len(data) + 1, dtype=bool)
    edges[offsets] = True
    held = np.append(inside[data], False)
    starts = np.flatnonzero(held & (edges | ~np.append(False, held[:-1])))
    ends = np.flatnonzero(held[:-1] & (edges[1:] | ~held[1:])) + 1
    sizes = ends - starts
    to = np.concatenate([[0], np.cumsum(sizes + 1)])
    out = np.full(to[-1], 32, dtype=np.uint8)
    kept = data[held[:-1]]
    out[np.arange(len(kept)) + np.repeat(np.arange(len(starts)), sizes)] = kept if fold is None else fold[kept]
    return out, to[:-1], to[1:] - 1, np.diff(np.searchsorted(starts, offsets))


def slice_hasher(data: np.ndarray) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
    """A function of (starts, ends) that gives the 64-bit hash of each slice of the bytes."""
    up, down = (np.full(len(data) + 1, base, dtype=np.uint64) for base in (_BASE, pow(_BASE, -1, 1 << 64)))
    up[0] = down[0] = 1
    np.cumprod(up, out=up)
    np.cumprod(down, out=down)
    total = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(_BYTE_VALUES[data] * up[:-1], out=total[1:])
    return lambda starts, ends: mix((total[ends] - total[starts]) * down[starts])
