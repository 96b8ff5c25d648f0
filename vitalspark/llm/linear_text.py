"""Hashed character n-grams and small linear models for text classifiers.

Models are fitted with numpy on a bounded sample; their weights travel to the
tasks, which score whole texts in one pass.
"""

from __future__ import annotations

import numpy as np


def code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)


def ngram_counts(points: np.ndarray, buckets: int, sizes: tuple[int, ...]) -> np.ndarray:
    """How often each hashed n-gram of the given sizes occurs."""
    counts = np.zeros(buckets, np.float32)
    for size in sizes:
        if len(points) < size:
            continue
        mixed = np.full(len(points) - size + 1, size, np.uint32)
        for i in range(size):
            mixed = (mixed ^ points[i:len(points) - size + 1 + i]) * np.uint32(0x9E3779B1)
            mixed ^= mixed >> np.uint32(15)
        counts += np.bincount(mixed % np.uint32(buckets), minlength=buckets)
    return counts


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def fit_logistic(features: np.ndarray, targets: np.ndarray, steps: int = 300, rate: float = 0.5, decay: float = 1e-4) -> np.ndarray:
    """Weights of logistic models, one column per target column; features should be of about unit scale."""
    weights = np.zeros((features.shape[1], targets.shape[1]))
    moment, square = np.zeros_like(weights), np.zeros_like(weights)
    for step in range(1, steps + 1):
        slope = features.T @ (sigmoid(features @ weights) - targets) / len(features) + decay * weights
        moment, square = 0.9 * moment + 0.1 * slope, 0.99 * square + 0.01 * slope ** 2
        weights -= rate / step ** 0.5 * (moment / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-8)
    return weights
