"""Logistic curves for calibration."""

from __future__ import annotations

import numpy as np


def logistic_curve(x: np.ndarray, y: np.ndarray, shrink: float = 0.1, steps: int = 50) -> tuple[float, float]:
    """Intercept and slope of the probability of y = 1, by Newton's method with step halving."""
    x, w = np.column_stack([np.ones(len(x)), x]), np.zeros(2)

    def loss(w: np.ndarray) -> float:
        z = x @ w
        return float(np.logaddexp(0, z).sum() - (y * z).sum() + 0.5 * shrink * (w @ w))

    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve((x.T * (p * (1 - p))) @ x + shrink * np.eye(2), x.T @ (y - p) - shrink * w)
        while loss(w + step) > loss(w) and np.abs(step).max() > 1e-6:
            step = step / 2
        w = w + step
    return float(w[0]), float(w[1])
