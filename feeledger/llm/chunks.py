"""Content-defined cuts of byte arrays by a gear rolling hash.

The hash of a place depends on the sixteen bytes before it alone, so equal passages
are cut alike wherever they stand and whatever was inserted before them.
"""

from __future__ import annotations

import numpy as np

#: A fixed random number for each byte value.
GEAR = np.random.default_rng(20240229).integers(0, 1 << 16, 256, dtype=np.uint16)


def gear_hashes(data: np.ndarray) -> np.ndarray:
    """The gear hash after each byte: the previous one doubled, plus the byte's number, in 16 bits.

    Doubling pushes a byte's number out of the 16 bits after 16 steps, so the hash is a
    sum over 16 bytes, built here from sums over 1, 2, 4 and 8 bytes.
    """
    hashes = GEAR[data]
    for span in (1, 2, 4, 8):
        longer = hashes.copy()
        longer[span:] += hashes[:-span] << np.uint16(span)
        hashes = longer
    return hashes


def chunk_cuts(data: np.ndarray, average: int) -> np.ndarray:
    """Places to cut ``data``, about ``average`` bytes apart; a place is the index of the byte after it."""
    return np.flatnonzero(gear_hashes(data) < (1 << 16) // average) + 1


def minimum_cuts(data: np.ndarray, offsets: np.ndarray, reach: int) -> np.ndarray:
    """Cut each text where its gear hash is smallest within ``reach`` bytes on both sides.

    Cuts lie about ``2 * reach`` bytes apart and rarely much more, so that a passage of a
    few hundred bytes always holds whole chunks. Nothing outside a text affects its cuts.
    Returned are the cuts and the texts' own ``offsets``, in order.
    """
    top = np.uint16(0xFFFF)
    hashes = gear_hashes(data)
    sizes = np.diff(offsets)
    head = np.arange(len(data)) - np.repeat(offsets[:-1], sizes) < 15
    hashes[head] = top
    spread = np.arange(len(data)) + np.repeat(np.arange(1, len(offsets)) * reach, sizes)
    padded = np.full(len(data) + reach * (len(offsets) + 1), top, np.uint16)
    padded[spread] = hashes
    least, span = padded, 1
    while span < reach:
        step = min(span, reach - span)
        least, span = np.minimum(least[:-step], least[step:]), span + step
    smallest = (hashes < least[spread - reach]) & (hashes <= least[spread + 1])
    return np.unique(np.concatenate((offsets, np.flatnonzero(smallest) + 1)))
