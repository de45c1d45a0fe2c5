"""Two-stage suffix sorting and common prefixes of neighbouring suffixes.

Only suffixes smaller than their successor are sorted by comparison.  The others follow
from them: scanning the buckets of first bytes in ascending order, each suffix found puts
the suffix one byte longer at the next free place of its own bucket.
"""

from __future__ import annotations

import numpy as np

from strandline.llm.bytetext import prefix_sums, range_hash

END = 0xFF  # never occurs in UTF-8


def suffix_order(text: np.ndarray, depth: int) -> np.ndarray:
    """Starts of all suffixes of ``text`` in byte order, exact in their first ``depth`` bytes.

    ``text`` must end in ``END``.
    """
    size = len(text)
    changes = np.flatnonzero(text[1:] != text[:-1])
    rising = np.zeros(size, bool)
    rising[: size - 1] = np.repeat(
        np.append(text[changes] < text[changes + 1], False),
        np.diff(np.concatenate([[-1], changes, [size - 2]])),
    )
    chars = text.tobytes().decode("latin-1")
    small = np.flatnonzero(rising)
    prefixes = [chars[i : i + depth] for i in small.tolist()]
    small = small[np.array(sorted(range(len(small)), key=prefixes.__getitem__), np.int64)]

    bucket = np.concatenate([[0], np.cumsum(np.bincount(text, minlength=256))])
    placed = np.concatenate([[0], np.cumsum(np.bincount(text[small], minlength=256))])
    order = np.empty(size, np.int64)
    free = bucket[:-1].copy()

    def induce(found: np.ndarray) -> None:
        longer = found[found > 0] - 1
        longer = longer[~rising[longer]]
        if len(longer):
            first = text[longer]
            by_bucket = np.argsort(first, kind="stable")
            counts = np.bincount(first, minlength=256)
            rank = np.arange(len(longer)) - np.repeat(np.cumsum(counts) - counts, counts)
            order[free[first[by_bucket]] + rank] = longer[by_bucket]
            free[:] += counts

    order[free[END]] = size - 1
    free[END] += 1
    for byte in np.flatnonzero(np.diff(bucket)):
        done = bucket[byte]
        while done < free[byte]:  # runs of one byte fill their own bucket step by step
            start, done = done, free[byte]
            induce(order[start:done])
        compared = small[placed[byte] : placed[byte + 1]]
        order[bucket[byte + 1] - len(compared) : bucket[byte + 1]] = compared
        induce(compared)
    return order


def repeated_starts(text: np.ndarray, allowed: np.ndarray, length: int) -> np.ndarray:
    """Which starts in ``allowed`` share their next ``length`` bytes with another allowed start.

    Equal strings are neighbours in suffix order, so it is enough that the common prefix
    with the suffix before or after reaches ``length``.
    """
    order = suffix_order(text, length)
    order = order[allowed[order]]
    window = range_hash(prefix_sums(text), order, order + length)
    same = window[1:] == window[:-1]
    repeated = np.zeros(len(text), bool)
    repeated[order[1:][same]] = True
    repeated[order[:-1][same]] = True
    return repeated
