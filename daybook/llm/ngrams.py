"""Hashes of character n-grams of many words at once."""

from __future__ import annotations

import numpy as np

MIX = np.uint64(0x9E3779B97F4A7C15)  # an odd constant with well-spread bits


def code_points(words: list[str], begin: str = "", end: str = "") -> tuple[np.ndarray, np.ndarray]:
    """Code points of all words, one after another with the marks around each, and the words' bounds."""
    text = "".join([f"{begin}{w}{end}" for w in words])
    points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64)
    sizes = np.fromiter(map(len, words), np.int64, len(words)) + len(begin) + len(end)
    return points, np.concatenate([[0], np.cumsum(sizes)])


def mixed(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(31))) * MIX
    return values ^ (values >> np.uint64(29))


def gram_hashes(points: np.ndarray, length: int) -> np.ndarray:
    """A 64-bit hash for the n-gram beginning at each position; positions too near the end have none."""
    count = max(0, len(points) - length + 1)
    value = np.full(count, length, np.uint64)
    for k in range(length):
        value = mixed(value + points[k:k + count])
    return value
