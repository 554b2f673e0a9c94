"""DartMinHash signatures of weighted sets.

An element of weight w owns a region of w unit cells, and every cell has darts at random
ranks, each aimed at one coordinate of the signature. All randomness comes from hashes of
the cell, so equal cells have equal darts in every set. A coordinate keeps its earliest
dart; two sets agree in a coordinate as often as their weighted Jaccard similarity says.
Darts are thrown in bands of growing rank, and only until every coordinate has one: so a
set costs about as many darts as the signature is long, not one hash per coordinate and element.
"""

from __future__ import annotations

import math

import numpy as np

from .ngrams import MIX, mixed

FIRST_BAND = 14  # the first band has ranks below 2**-14, each next one doubles the limit


def cells(elements: np.ndarray, sets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """One unit cell for each occurrence of an element in a set; returns cells and their sets, by set."""
    order = np.lexsort((elements, sets))
    elements, sets = elements[order], sets[order]
    new = np.concatenate([[True], (elements[1:] != elements[:-1]) | (sets[1:] != sets[:-1])])
    first = np.flatnonzero(new)
    number = np.arange(len(elements)) - np.repeat(first, np.diff(np.append(first, len(elements))))
    return mixed(elements + number.astype(np.uint64) * MIX), sets


def poisson_limits(rate: float) -> np.ndarray:
    """Chances of at most 0, 1, 2, ... darts, as 32-bit fractions."""
    chance, total, out = math.exp(-rate), 0.0, []
    for k in range(int(rate + 12 * math.sqrt(rate) + 12)):
        total += chance
        out.append(total)
        chance *= rate / (k + 1)
    return (np.minimum(np.array(out), 1) * 2.0 ** 32).astype(np.uint64)


def signatures(elements: np.ndarray, sets: np.ndarray, count: int, length: int) -> np.ndarray:
    """A row of ``length`` numbers for each of ``count`` sets, each of which needs an element."""
    cell, owner = cells(elements, sets)
    best = np.full(count * length, ~np.uint64(0))
    low, high, band = 0.0, 2.0 ** -FIRST_BAND, 0
    while cell.size:
        draw = mixed(cell + np.uint64((2 * band + 1) * int(MIX) % 2 ** 64))
        darts = np.searchsorted(poisson_limits(length * (high - low)), draw >> np.uint64(32), "right")
        hit = np.flatnonzero(darts)
        own = np.repeat(hit, darts[hit])
        number = np.arange(len(own)) - np.repeat(np.cumsum(darts[hit]) - darts[hit], darts[hit])
        dart = mixed(draw[own] ^ mixed(number.astype(np.uint64) + MIX))
        coordinate = (dart % np.uint64(length)).astype(np.int64)
        rank = low + (high - low) * (mixed(dart) >> np.uint64(11)).astype(float) * 2.0 ** -53
        # Ranks are below 2**16, so 40 bits after the point leave room; the low bits name the dart.
        value = (rank * 2.0 ** 40).astype(np.uint64) << np.uint64(8) | (dart >> np.uint64(56))
        np.minimum.at(best, owner[own] * length + coordinate, value)
        open_sets = (best.reshape(count, length) == ~np.uint64(0)).any(1)
        left = open_sets[owner]
        cell, owner = cell[left], owner[left]
        low, high, band = high, 2 * high, band + 1
    return best.reshape(count, length)
