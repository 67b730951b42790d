"""Frontier weights satisfy the optimality conditions, also for singular covariance."""

import numpy as np
import pytest

from marketfold.operators.frontier import frontier
from marketfold.operators.optimizer import psd_clip


def gap(w, mu, cov, target):
    """How much lower the variance could be at most, by duality (0 at the optimum)."""
    g = 2 * cov @ w
    best = np.inf
    # the linear programme min g·v over the same weights is solved by one or two tickers
    for i in range(len(mu)):
        for j in range(len(mu)):
            if mu[i] >= target:
                best = min(best, g[i])
            elif mu[j] > target:
                t = (target - mu[i]) / (mu[j] - mu[i])
                best = min(best, (1 - t) * g[i] + t * g[j])
    return g @ w - best


@pytest.mark.parametrize("rank", ["full", "singular", "one", "indefinite"])
def test_points_are_optimal(rank):
    rng = np.random.default_rng(3)
    for k in (1, 2, 5, 12, 30):
        for _ in range(8):
            x = rng.normal(size=({"full": 250, "singular": max(1, k // 2), "one": 1, "indefinite": 40}[rank], k)) * 0.02
            cov = 252 * x.T @ x / len(x)
            if rank == "indefinite":
                noise = rng.normal(size=(k, k)) * cov.mean()
                cov = psd_clip(cov + noise + noise.T)
            mu = np.round(rng.normal(size=k) * 0.3, 1 if k < 12 else 6)  # with ties
            points = frontier(mu, cov, 21)
            assert len(points) == 21 and all(a[1] <= b[1] for a, b in zip(points, points[1:]))
            for i, (target, volatility, w) in enumerate(points):
                assert target == pytest.approx(mu.min() + (mu.max() - mu.min()) * i / 20)
                assert w.min() >= 0 and w.sum() == pytest.approx(1, abs=1e-9) and mu @ w >= target - 1e-7
                assert volatility == pytest.approx(np.sqrt(max(0.0, w @ cov @ w)), abs=1e-9)
                least = np.sqrt(max(0.0, w @ cov @ w - gap(w, mu, cov, target - 1e-9)))
                assert volatility - least <= max(1e-6, 1e-4 * volatility)
