"""Matérn correlation and the effective sample size of a block average."""

from __future__ import annotations

import math

import numpy as np

SQRT3 = math.sqrt(3.0)
SQRT5 = math.sqrt(5.0)


def matern(d: np.ndarray, length: float, smoothness: float, scaled: bool = True) -> np.ndarray:
    """Matérn correlation at distance ``d`` for smoothness 0.5, 1.5 or 2.5.

    With ``scaled`` the distance is multiplied by sqrt(2ν) (Rasmussen and Williams 2006).
    """
    r = np.abs(np.asarray(d, dtype=float)) / length
    if scaled:
        r = r * math.sqrt(2 * smoothness)
    if smoothness == 0.5:
        return np.exp(-r)
    if smoothness == 1.5:
        return (1 + r) * np.exp(-r)
    if smoothness == 2.5:
        return (1 + r + r * r / 3) * np.exp(-r)
    raise ValueError("smoothness must be 0.5, 1.5 or 2.5")


def effective_sample_size(a: int, length: float = 2.0, smoothness: float = 1.5, scaled: bool = True) -> float:
    """a⁴ / Σᵢⱼ Matérn(dᵢⱼ) over the cells of an a × a block (unit spacing)."""
    lags = np.arange(-(a - 1), a)
    dx, dy = np.meshgrid(lags, lags)
    counts = (a - np.abs(dx)) * (a - np.abs(dy))
    total = float(np.sum(counts * matern(np.hypot(dx, dy), length, smoothness, scaled)))
    return a ** 4 / total
