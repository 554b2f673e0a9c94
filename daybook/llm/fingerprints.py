"""Fingerprints of all stretches of one length in many sequences at once, and sparse samples of them."""

from __future__ import annotations

from functools import lru_cache

import numpy as np

from .ngrams import mixed

BASE = 0xD6E8FEB86659FD93  # odd, so that it has an inverse modulo 2**64


@lru_cache(maxsize=4)
def powers(base: int, count: int) -> np.ndarray:
    out = np.full(count, base, np.uint64)
    out[0] = 1
    return np.cumprod(out)


def stretches(values: np.ndarray, length: int) -> np.ndarray:
    """A 64-bit fingerprint for the ``length`` values from each position on."""
    count = len(values) - length + 1
    if count <= 0:
        return np.zeros(0, np.uint64)
    size = 1 << (len(values) - 1).bit_length()
    total = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * powers(BASE, size)[:len(values)], out=total[1:])
    inverse = powers(pow(BASE, -1, 1 << 64), size)
    return mixed((total[length:] - total[:-length]) * inverse[:count])


def lowest(prints: np.ndarray, window: int) -> np.ndarray:
    """For each run of ``window`` neighbouring fingerprints, the position of the lowest, leftmost of equals."""
    count = len(prints) - window + 1
    if count <= 0:
        return np.zeros(0, np.int64)
    if len(prints) >= 1 << 28:
        raise ValueError("at most 2**28 fingerprints at once")
    keys = np.full(-(-len(prints) // window) * window, ~np.uint64(0))
    keys[:len(prints)] = (prints >> np.uint64(28) << np.uint64(28)) | np.arange(len(prints), dtype=np.uint64)
    blocks = keys.reshape(-1, window)
    ahead = np.minimum.accumulate(blocks, 1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], 1)[:, ::-1].ravel()
    best = np.minimum(behind[:count], ahead[window - 1:window - 1 + count])
    return (best & np.uint64((1 << 28) - 1)).astype(np.int64)


def starts_inside(bounds: np.ndarray, length: int) -> np.ndarray:
    """True for each position from which ``length`` values stay within one of the sequences."""
    room = np.repeat(bounds[1:], np.diff(bounds)) - np.arange(bounds[-1])
    return room >= length


def word_prints(texts: list, spaces: bytes) -> tuple[np.ndarray, np.ndarray]:
    """A fingerprint for each word of the UTF-8 texts, and where each text's words begin and end."""
    data = np.frombuffer(b" ".join([*texts, b""]), np.uint8)
    table = np.ones(256, bool)
    table[list(spaces)] = False
    inside = table[data]
    edges = np.flatnonzero(np.diff(np.concatenate([[False], inside, [False]])))
    begins, ends = edges[::2], edges[1::2]
    size = 1 << max(1, len(data)).bit_length()
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * powers(BASE, size)[:len(data)], out=total[1:])
    prints = mixed((total[ends] - total[begins]) * powers(pow(BASE, -1, 1 << 64), size)[begins])
    text_ends = np.cumsum([len(t) + 1 for t in texts])
    return prints, np.concatenate([[0], np.searchsorted(begins, text_ends)])
