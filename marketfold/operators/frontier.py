"""Efficient frontier per portfolio: the least volatility for each level of expected return.

For a target return r the weights solve a convex quadratic programme:

    minimise wᵀ C w     subject to  Σw = 1, w >= 0, mu·w >= r.

The solver keeps a set of constraints that hold exactly. It steps to the best point under them until
another constraint blocks the way and joins the set, or drops one whose multiplier has the wrong sign.
The frontier is followed from the highest return down, so each level starts at the weights of the one
above it, which are close. A portfolio is one group of at most ptf_size² rows.
"""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame

from marketfold.operators.optimizer import estimate_rows, matrices, psd_clip

# The solver runs in Python workers: ship this module's code with the task.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

FRONTIER = (
    "portfolio_id bigint, point int, target_return double, volatility double, "
    "weights array<struct<tickr:string,weight:double>>"
)
# Added to the diagonal (mean variance 1), so that a singular covariance has one solution.
RIDGE = 1e-13


def least_variance(cov: np.ndarray, mu: np.ndarray, target: float, w: np.ndarray) -> np.ndarray:
    """Weights of least variance with ``mu @ w >= target``, starting from weights ``w`` that reach it."""
    k = mu.size
    rows = np.vstack([np.ones(k), mu])
    at_zero, tight, seen = w <= 0, False, set()
    while True:
        free = np.flatnonzero(~at_zero)
        active = rows[: 1 + tight]
        n, m = free.size, len(active)
        system = np.zeros((n + m, n + m))
        system[:n, :n] = cov[np.ix_(free, free)]
        system[:n, n:], system[n:, :n] = -active[:, free].T, active[:, free]
        gradient = cov @ w
        solved = np.linalg.lstsq(system, np.concatenate([-gradient[free], np.zeros(m)]), rcond=None)[0]
        step = np.zeros(k)
        step[free] = solved[:n]
        if np.abs(step).max() > 1e-12:
            falls = np.flatnonzero((step < 0) & ~at_zero)
            room = np.append(w[falls] / -step[falls], np.inf)
            loss = -float(mu @ step)
            if not tight and loss > 1e-14:
                room[-1] = max(0.0, float(mu @ w) - target) / loss
            length, blocker = float(room.min()), int(room.argmin())
            w = np.maximum(w + min(1.0, length) * step, 0.0)
            if length < 1.0:
                if blocker == len(falls):
                    tight = True
                else:
                    at_zero[falls[blocker]], w[falls[blocker]] = True, 0.0
                continue
            gradient = cov @ w
        # Best under these constraints. Each set of them comes up once, unless only rounding is left.
        key = (at_zero.tobytes(), tight)
        price = np.where(at_zero, gradient - active.T @ solved[n:], 0.0)
        price = np.append(price, solved[n + 1] if tight else 0.0)
        wrong = np.flatnonzero(price < -1e-12)
        if not wrong.size or key in seen:
            return w / w.sum()
        seen.add(key)
        worst = int(wrong[price[wrong].argmin()])
        if worst == k:
            tight = False
        else:
            at_zero[worst] = False


def frontier(mu: np.ndarray, cov: np.ndarray, points: int) -> list[tuple[float, float, np.ndarray]]:
    """(target return, volatility, weights) from the least to the greatest expected return."""
    scale = float(np.diag(cov).mean()) or 1.0
    rounded = cov / scale + RIDGE * np.eye(mu.size)
    low, high = float(mu.min()), float(mu.max())
    w = np.zeros(mu.size)
    w[int(mu.argmax())] = 1.0
    out: list[tuple[float, float, np.ndarray]] = []
    for i in range(points - 1, -1, -1):
        target = low + (high - low) * i / (points - 1)
        found = least_variance(rounded, mu, target, w)
        volatility = float(np.sqrt(max(0.0, found @ cov @ found)))
        if out and volatility > out[-1][1]:  # by rounding only: what reaches more return serves here too
            volatility, found = out[-1][1:]
        w = found
        out.append((target, volatility, w))
    return out[::-1]


def _solve(pdf: pd.DataFrame, points: int) -> pd.DataFrame:
    tick, mu, cov = matrices(pdf)
    rows = []
    if tick and np.isfinite(mu).all() and np.isfinite(cov).all():
        for i, (target, volatility, w) in enumerate(frontier(mu, psd_clip(cov), points)):
            weights = [{"tickr": t, "weight": float(x)} for t, x in zip(tick, w)]
            rows.append((pdf["portfolio_id"].iloc[0], i, target, volatility, weights))
    return pd.DataFrame(rows, columns=["portfolio_id", "point", "target_return", "volatility", "weights"])


def efficient_frontier(selection: DataFrame, mu: DataFrame, cov: DataFrame, points: int = 21) -> DataFrame:
    """``points`` levels of expected return per portfolio, evenly spaced from its least to its greatest mu.

    Output: portfolio_id, point (from 0), target_return, volatility (annual) and weights (every
    selected ticker, in order). Negative eigenvalues of the covariance count as 0. A portfolio with a
    missing mu or covariance gives no rows.
    """
    rows = estimate_rows(selection, mu, cov)
    return rows.groupBy("portfolio_id").applyInPandas(lambda pdf: _solve(pdf, points), FRONTIER)
