"""Minimal perfect hashing of 128-bit keys: each of n known keys gets a number below n of its own.

Keys try slots in a bit table twice their number.  A key alone in its slot owns that bit; the
others try again in the next, smaller table.  A key's number is the count of owned bits before
its own.  About three bits a key are stored, and none of the keys.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

WORD = np.uint64(64)
ONE = np.uint64(1)


class PerfectHash(NamedTuple):
    """``starts`` holds where each table of bits begins and the last one ends; ``words`` the bits."""

    starts: np.ndarray
    words: np.ndarray


def _slots(high: np.ndarray, low: np.ndarray, table: int, size: int) -> np.ndarray:
    """Where each key falls in the given table, by the finaliser of SplitMix64."""
    mixed = high ^ (low * np.uint64(2 * table + 1)) ^ np.uint64(0x9E3779B97F4A7C15 * (table + 1) % (1 << 64))
    mixed = (mixed ^ (mixed >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    mixed = (mixed ^ (mixed >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return (mixed ^ (mixed >> np.uint64(31))) % np.uint64(size)


def perfect_hash(high: np.ndarray, low: np.ndarray) -> PerfectHash:
    """A perfect hash of distinct keys, given as the upper and lower halves of their bits."""
    starts, words = [0], [np.zeros(0, np.uint64)]
    while len(high):
        size = -(-2 * len(high) // 64) * 64
        slot = _slots(high, low, len(starts) - 1, size).astype(np.int64)
        alone = np.bincount(slot, minlength=size)[slot] == 1
        owned = np.zeros(size, np.uint8)
        owned[slot[alone]] = 1
        words.append(np.packbits(owned, bitorder="little").view(np.uint64))
        starts.append(starts[-1] + size)
        high, low = high[~alone], low[~alone]
    return PerfectHash(np.array(starts), np.concatenate(words))


def numbers(table: PerfectHash, high: np.ndarray, low: np.ndarray) -> np.ndarray:
    """The number of each key; a key that the hash wasn't made for gets any number, or -1."""
    found = np.full(len(high), -1)
    before = np.append(0, np.cumsum(np.bitwise_count(table.words), dtype=np.int64))
    open_ = np.arange(len(high))
    for nth, (start, stop) in enumerate(zip(table.starts, table.starts[1:])):
        slot = _slots(high[open_], low[open_], nth, int(stop - start)) + np.uint64(start)
        at = (slot // WORD).astype(np.int64)
        bit = ONE << (slot % WORD)
        own = (table.words[at] & bit) != 0
        found[open_[own]] = before[at[own]] + np.bitwise_count(table.words[at[own]] & (bit[own] - ONE))
        open_ = open_[~own]
    return found
