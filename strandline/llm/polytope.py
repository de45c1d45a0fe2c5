"""Cross-polytope hashing of vectors after fast pseudo-random rotations.

A rotation flips signs at random and applies a Hadamard transform, three times over.  The
rotated vector hashes to the axis it is closest to, with its direction.  A bucket combines
the axes of several rotations; further probes replace the least certain axis by the next
closest one.
"""

from __future__ import annotations

import math

import numpy as np


def rotated(vectors: np.ndarray, seed: int) -> np.ndarray:
    """The vectors, padded to a power of two, after one pseudo-random rotation."""
    count, dim = vectors.shape
    size = 1 << max(0, dim - 1).bit_length()
    out = np.zeros((count, size), np.float32)
    out[:, :dim] = vectors
    signs = np.random.default_rng(seed)
    for _ in range(3):
        out *= signs.choice(np.array([-1, 1], np.float32), size)
        half = 1
        while half < size:
            pairs = out.reshape(count, -1, 2, half)
            out = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], axis=2).reshape(count, size)
            half *= 2
        out /= np.float32(math.sqrt(size))
    return out


def buckets(vectors: np.ndarray, table: int, rotations: int, probes: int) -> np.ndarray:
    """For each vector, the ``probes`` buckets of one table that it most likely shares with its neighbours."""
    count = len(vectors)
    axes, doubts = [], []
    for turn in range(rotations):
        turned = rotated(vectors, table * 1000 + turn)
        size = turned.shape[1]
        strength = np.abs(turned)
        top = np.argsort(-strength, axis=1, kind="stable")[:, :probes]
        strength = np.take_along_axis(strength, top, axis=1)
        axes.append(2 * top + (np.take_along_axis(turned, top, axis=1) < 0))
        doubts.append(strength[:, :1] - strength)
    best = np.stack([a[:, 0] for a in axes], axis=1).astype(np.int64)
    scale = (2 * size) ** np.arange(rotations, dtype=np.int64)
    home = best @ scale
    options = np.concatenate([home[:, None] + (a - a[:, :1]) * s for a, s in zip(axes, scale)], axis=1)
    cost = np.concatenate([np.where(np.arange(d.shape[1]) == 0, np.inf, d) for d in doubts], axis=1)
    nearest = np.argsort(cost, axis=1, kind="stable")[:, : probes - 1]
    found = np.concatenate([home[:, None], np.take_along_axis(options, nearest, axis=1)], axis=1)
    return found.reshape(count, -1)


def tables_needed(dim: int, cosine: float, rotations: int, probes: int, recall: float) -> int:
    """Tables after which a pair at exactly ``cosine`` has met with probability ``recall``.

    The chance to meet in one table is measured on random pairs at that cosine.
    """
    random = np.random.default_rng(7)
    x = random.normal(size=(4000, dim))
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    y = random.normal(size=(4000, dim))
    y -= (x * y).sum(axis=1, keepdims=True) * x
    y /= np.maximum(np.linalg.norm(y, axis=1, keepdims=True), 1e-12)
    y = cosine * x + math.sqrt(1 - cosine**2) * y
    a, b = (buckets(v, 0, rotations, probes) for v in (x, y))
    met = (a[:, :, None] == b[:, None, :]).any(axis=(1, 2)).mean()
    return max(1, math.ceil(math.log(1 - recall) / math.log(1 - min(met, 1 - 1e-9))))
