"""Eigenvectors of a symmetric matrix by spectral divide and conquer.

The orthogonal factor of the polar decomposition of A - sI has the eigenvectors of A, with +1
for eigenvalues above s and -1 for those below.  Half its sum with the identity projects on the
space above s.  Turning A into bases of that space and of its complement leaves two smaller
problems, down to single components.  The polar factor comes from the QR-based dynamically
weighted Halley iteration (QDWH), which takes at most seven steps in double precision.
"""

from __future__ import annotations

import numpy as np

EPS = np.finfo(float).eps


def polar_factor(a: np.ndarray) -> np.ndarray:
    """The orthogonal polar factor of a symmetric matrix without eigenvalue zero."""
    size = len(a)
    x = a / np.linalg.norm(a)
    low = EPS
    while low < 1 - 4 * EPS:
        square = low * low
        d = np.cbrt(4 * (1 - square) / square**2)
        root = np.sqrt(1 + d)
        alpha = root + np.sqrt(8 - 4 * d + 8 * (2 - square) / (square * root)) / 2
        beta = (alpha - 1) ** 2 / 4
        gamma = alpha + beta - 1
        q, _ = np.linalg.qr(np.vstack([np.sqrt(gamma) * x, np.eye(size)]))
        x = beta / gamma * x + (alpha - beta / gamma) / np.sqrt(gamma) * q[:size] @ q[size:].T
        x = (x + x.T) / 2
        low = min(1.0, low * (alpha + beta * square) / (1 + gamma * square))
    return x


def _upper_basis(a: np.ndarray) -> tuple[np.ndarray, int] | None:
    """An orthogonal matrix whose first ``k`` columns span an upper invariant subspace, and ``k``."""
    size = len(a)
    mean, reach = np.trace(a) / size, np.linalg.norm(a - np.trace(a) / size * np.eye(size)) / np.sqrt(size)
    # a shift that meets an eigenvalue gives no projector, so others follow
    for shift in (np.median(np.diag(a)), mean, *(mean + t * reach for t in (0.11, -0.13, 0.37, -0.41, 0.71, -0.73))):
        projector = (polar_factor(a - shift * np.eye(size)) + np.eye(size)) / 2
        k = round(np.trace(projector))
        if 0 < k < size and np.abs(projector @ projector - projector).max() < 1e-8:
            basis = np.linalg.qr(projector @ np.random.default_rng(0).standard_normal((size, k)))[0]
            return np.linalg.qr(projector @ basis, mode="complete")[0], k
    return None


def eigen(a: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues of a symmetric matrix, largest first, and unit eigenvectors as columns."""
    if not len(a):
        return np.zeros(0), np.zeros((0, 0))
    scale = np.linalg.norm(a)

    def split(part: np.ndarray, basis: np.ndarray) -> list[tuple[float, np.ndarray]]:
        size = len(part)
        spread = np.linalg.norm(part - np.trace(part) / size * np.eye(size))
        found = _upper_basis(part) if size > 1 and spread > 4 * EPS * scale else None
        if found is None:
            return list(zip(np.diag(part), basis.T))
        turn, k = found
        pieces = turn[:, :k], turn[:, k:]
        return [pair for piece in pieces for pair in split((lambda m: (m + m.T) / 2)(piece.T @ part @ piece), basis @ piece)]

    pairs = sorted(split(np.asarray(a, float), np.eye(len(a))), key=lambda pair: -pair[0])
    return np.array([value for value, _ in pairs]), np.array([vector for _, vector in pairs]).reshape(len(pairs), len(a)).T
