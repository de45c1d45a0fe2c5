"""A generative model of many noisy voters, fitted without knowing the true classes."""

from __future__ import annotations

import numpy as np


def fit_label_model(
    patterns: np.ndarray, counts: np.ndarray, start: np.ndarray, prior: float, rounds: int = 50
) -> tuple[np.ndarray, np.ndarray]:
    """Accuracies and correlations of voters from how often each pattern of votes occurs.

    ``patterns`` has a row per pattern and a column per voter: 1 and -1 are votes for the
    two classes, 0 abstains.  ``start`` holds first guesses of the accuracies, ``prior``
    the share of class 1; the guesses keep half the say.  Expectation maximisation estimates how often each voter is
    right where it votes.  Voters that agree more often than their accuracies explain are
    correlated, and count less where they vote together.
    """
    votes, accuracy = patterns.astype(float), np.clip(start, 0.5, 0.995)
    voted = np.abs(votes)
    total = np.maximum(counts @ voted, 1e-9)
    correlation = np.zeros((votes.shape[1],) * 2)
    for _ in range(rounds):
        chance = posterior(patterns, accuracy, correlation, prior)[:, None]
        agrees = np.where(votes > 0, chance, 1 - chance) * voted
        accuracy = np.clip((counts @ agrees / total + start) / 2, 0.5, 0.995)
        surprise = (agrees - accuracy) * voted
        shared = (surprise * counts[:, None]).T @ surprise
        scale = np.sqrt(np.maximum(np.diag(shared), 1e-9))
        correlation = np.clip(shared / scale / scale[:, None], 0, 1)
        np.fill_diagonal(correlation, 0)
    return accuracy, correlation


def posterior(patterns: np.ndarray, accuracy: np.ndarray, correlation: np.ndarray, prior: float) -> np.ndarray:
    """The chance of class 1 for each pattern of votes."""
    weights = 1 / (1 + np.abs(patterns) @ correlation)
    odds = np.log(prior / (1 - prior)) + (patterns * weights) @ np.log(accuracy / (1 - accuracy))
    return 1 / (1 + np.exp(-odds))
