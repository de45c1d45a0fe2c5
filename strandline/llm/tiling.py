"""Greedy string tiling of word sequences with Karp-Rabin hashes."""

from __future__ import annotations

import heapq

import numpy as np

from strandline.llm.bytetext import mixed, prefix_sums, range_hash

WORD_BYTE = np.zeros(256, bool)
WORD_BYTE[list(b"0123456789abcdefghijklmnopqrstuvwxyz")] = True
WORD_BYTE[128:] = True
#: First two UTF-8 bytes of characters of scripts written without spaces, as ranges: Thai and Lao,
#: Burmese, Khmer, Japanese syllables, and Chinese characters.
UNSPACED = [(0xE0B8, 0xE0BB), (0xE180, 0xE182), (0xE19E, 0xE19F), (0xE381, 0xE383), (0xE390, 0xE9BF), (0xEFA4, 0xEFAB), (0xF0A0, 0xF0AF)]
STEP = np.uint64(0x100000001B3)
SLICE = 1 << 20


def unspaced(part: np.ndarray) -> np.ndarray:
    """Where characters begin that are words of their own."""
    pairs = part[:-1].astype(np.uint16) << 8 | part[1:]
    found = np.zeros(len(pairs), bool)
    for low, high in UNSPACED:
        found |= (pairs >= low) & (pairs <= high)
    return np.flatnonzero(found)


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of lower-cased texts, and the offsets of the texts in them.

    A word is a run of letters a to z, digits and non-ASCII characters; in scripts written
    without spaces each character is a word.
    """
    hashes, begins = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
    at = 0
    while at < len(data):
        stop = min(len(data), at + SLICE)
        if stop < len(data):  # cut between words where possible
            gaps = np.flatnonzero(~WORD_BYTE[data[at:stop]])
            stop = at + int(gaps[-1]) + 1 if len(gaps) else stop
            while not len(gaps) and data[stop] & 0xC0 == 0x80:  # not within a character
                stop -= 1
        part = data[at:stop]
        word = WORD_BYTE[part]
        edge = np.zeros(len(part) + 1, bool)
        edge[offsets[(offsets >= at) & (offsets <= stop)] - at] = True
        alone = unspaced(part)
        edge[alone] = True
        edge[np.minimum(alone + np.where(part[alone] < 0xF0, 3, 4), len(part))] = True
        before = np.append(False, word[:-1]) & ~edge[:-1]
        after = np.append(word[1:], False) & ~edge[1:]
        first, last = np.flatnonzero(word & ~before), np.flatnonzero(word & ~after) + 1
        hashes.append(range_hash(prefix_sums(part), first, last))
        begins.append(first + at)
        at = stop
    return np.concatenate(hashes), np.searchsorted(np.concatenate(begins), offsets)


def gram_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """Karp-Rabin hash of every ``length`` consecutive words."""
    count = max(0, len(words) - length + 1)
    total = np.zeros(count, np.uint64)
    for i in range(length):
        total = total * STEP + words[i : i + count]
    return mixed(total)


def greedy_tiles(text: np.ndarray, test: np.ndarray, least: int) -> list[tuple[int, int, int]]:
    """Tiles ``(start in text, start in test, words)`` that cover as much of ``test`` as greedily possible.

    Equal hashes of ``least`` words seed the matches, which grow along their diagonal.  The
    longest match becomes a tile; what is left of overlapping matches competes again.
    """
    a, b = gram_hashes(text, least), gram_hashes(test, least)
    order = np.argsort(b, kind="stable")
    low, high = np.searchsorted(b[order], a), np.searchsorted(b[order], a, side="right")
    hits = np.flatnonzero(high > low)
    spread = (high - low)[hits]
    x = np.repeat(hits, spread)
    y = order[np.repeat(low[hits], spread) + np.arange(len(x)) - np.repeat(np.cumsum(spread) - spread, spread)]
    diagonal = np.lexsort((x, x - y))
    x, y = x[diagonal], y[diagonal]
    starts = np.flatnonzero(np.append(True, (np.diff(x) != 1) | (np.diff(y) != 1))[: len(x)])
    sizes = np.diff(np.append(starts, len(x))) + least - 1
    matches = [(-int(n), int(p), int(q)) for n, p, q in zip(sizes, x[starts], y[starts])]
    heapq.heapify(matches)
    used_text, used_test = np.zeros(len(text), bool), np.zeros(len(test), bool)
    tiles = []
    while matches:
        size, p, q = heapq.heappop(matches)
        free = ~(used_text[p : p - size] | used_test[q : q - size])
        if free.all():
            used_text[p : p - size] = used_test[q : q - size] = True
            tiles.append((p, q, -size))
            continue
        steps = np.flatnonzero(np.diff(np.concatenate([[False], free, [False]]).astype(np.int8)))
        for begin, end in zip(steps[::2].tolist(), steps[1::2].tolist()):
            if end - begin >= least:
                heapq.heappush(matches, (begin - end, p + begin, q + begin))
    return sorted(tiles)
