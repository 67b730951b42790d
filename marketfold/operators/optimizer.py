"""Regularised maximum-Sharpe weights per portfolio.

For each portfolio, with expected returns mu and covariance Σ of its k selected
tickers, find long-only weights on the simplex that minimise

    -(mu·w - rf) / sqrt(wᵀ Σ w) + gamma * ‖w‖²     subject to  Σw = 1, 0 <= w <= 1.

Σ is symmetrised and its negative eigenvalues are set to 0 first (pairwise
covariance need not be positive semidefinite). The problem is small (k is the
portfolio size) but not convex in general. From several deterministic
starting points the solver runs spectral projected gradient descent to find
the support, then active-set Newton steps to converge on it
(equal weights, every single-asset corner, and seeded random points) and keeps
the best. Each portfolio is one group of an ``applyInPandas`` call; a group
holds k + k² rows, bounded by the portfolio size, and portfolios are solved in
parallel across tasks.

A portfolio fails (status 'failed', NULL weights) when any mu or covariance is
missing, a variance is 0, or no mu exceeds the risk-free rate.
"""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketfold.functions.numeric import clean_weight
from marketfold.operators.estimates import mean_and_covariance

RISK_FREE = 0.02

# The per-portfolio solver runs in Python workers: ship this module's code with
# the task so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
GAMMA = 1.0
# Runs of a portfolio that are solved together at most.
_RUNS = 12
# Matrix cells of the points that are polished together at most.
_CELLS = 1 << 19


def psd_clip(cov: np.ndarray) -> np.ndarray:
    """Symmetrise and set negative eigenvalues to 0."""
    s = (cov + cov.T) / 2.0
    vals, vecs = np.linalg.eigh(s)
    vals = np.clip(vals, 0.0, None)
    return (vecs * vals) @ vecs.T


def _gradient(w, mu, cov, rf, gamma):
    """Gradient of the objective at one point."""
    return _values(w[None], mu[None], cov[None], np.zeros(1, int), rf, gamma)[1][0]


def _project_rows(v: np.ndarray) -> np.ndarray:
    """Row-wise Euclidean projection onto the simplex."""
    k = v.shape[1]
    u = -np.sort(-v, axis=1)
    css = np.cumsum(u, axis=1) - 1.0
    ind = np.arange(1, k + 1)
    rho = np.sum(u - css / ind > 0, axis=1)
    theta = css[np.arange(v.shape[0]), rho - 1] / rho
    return np.maximum(v - theta[:, None], 0.0)


def _risks(w, cov, run):
    """Each row of ``w`` times the covariance of the problem that ``run`` (ascending) names."""
    out = np.empty_like(w)
    cut = np.searchsorted(run, np.arange(len(cov) + 1))
    for c, a, b in zip(cov, cut[:-1], cut[1:]):
        np.matmul(w[a:b], c, out=out[a:b])
    return out


def _values(w, mu, cov, run, rf, gamma):
    """Objective and gradient of each row in its own problem."""
    sw, own = _risks(w, cov, run), mu[run]
    var = np.einsum("ij,ij->i", w, sw)
    s = np.sqrt(np.where(var > 1e-300, var, 1.0))
    a = np.einsum("ij,ij->i", w, own) - rf
    f = np.where(var > 1e-300, -a / s + gamma * np.einsum("ij,ij->i", w, w), np.inf)
    return f, (a / s ** 3)[:, None] * sw - own / s[:, None] + 2.0 * gamma * w


def _descend_many(w, mu, cov, run, rf, gamma, max_iter=200, tol=1e-6, memory=10):
    """Spectral projected gradient run on many starting points of many problems at once (one per row).

    Points that have arrived are put aside, so a step costs only as much as the points that still move.
    """
    end, value = w.copy(), np.full(len(w), np.inf)
    f, g = _values(w, mu, cov, run, rf, gamma)
    at = np.flatnonzero(np.isfinite(f))
    w, f, g, run = w[at], f[at], g[at], run[at]
    lam, recent = np.ones(len(at)), np.tile(f[:, None], (1, memory))
    for it in range(max_iter):
        d = _project_rows(w - lam[:, None] * g) - w
        moving = np.max(np.abs(d), axis=1) >= tol * np.minimum(1.0, lam)
        if not moving.all():
            end[at[~moving]], value[at[~moving]] = w[~moving], f[~moving]
            at, w, f, g, run, lam, recent, d = (x[moving] for x in (at, w, f, g, run, lam, recent, d))
        if not len(at):
            break
        slope, ref = np.einsum("ij,ij->i", g, d), recent.max(axis=1)
        alpha, todo = np.ones(len(at)), np.arange(len(at))
        cand = w + d
        fc, gc = _values(cand, mu, cov, run, rf, gamma)
        for _ in range(40):
            todo = todo[~(fc[todo] <= ref[todo] + 1e-4 * alpha[todo] * slope[todo])]
            if not len(todo):
                break
            alpha[todo] *= 0.5
            cand[todo] = w[todo] + alpha[todo, None] * d[todo]
            fc[todo], gc[todo] = _values(cand[todo], mu, cov, run[todo], rf, gamma)
        sv, yv = cand - w, gc - g
        sy, ss = np.einsum("ij,ij->i", sv, yv), np.einsum("ij,ij->i", sv, sv)
        lam = np.where(sy > 0, np.clip(ss / np.where(sy > 0, sy, 1.0), 1e-10, 1e10), 1e10)
        w, f, g = cand, fc, gc
        recent[:, it % memory] = f
    end[at], value[at] = w, f
    return end, value


def _hessians(w, mu, cov, run, rf, gamma):
    u, own = _risks(w, cov, run), mu[run]
    s = np.sqrt(np.einsum("ij,ij->i", w, u))[:, None, None]
    a = (np.einsum("ij,ij->i", w, own) - rf)[:, None, None]
    cross = own[:, :, None] * u[:, None, :]
    h = (cross + cross.transpose(0, 2, 1) + a * cov[run]) / s ** 3
    h -= 3.0 * a / s ** 5 * u[:, :, None] * u[:, None, :]
    return h + 2.0 * gamma * np.eye(w.shape[1])


def _newton_steps(h, g, free, tol):
    """Newton steps of the free weights that keep their sum; curvature is added where a step would not descend."""
    m, k = g.shape
    d, shift, todo = np.zeros((m, k)), np.zeros(m), np.arange(m)
    grow = 1e-6 * (1.0 + np.max(np.abs(np.einsum("ijj->ij", h)) * free, axis=1))
    for _ in range(30):
        f = free[todo].astype(float)
        kkt = np.zeros((len(todo), k + 1, k + 1))
        kkt[:, :k, :k] = h[todo] * f[:, :, None] * f[:, None, :]
        kkt[:, range(k), range(k)] += np.where(free[todo], shift[todo, None], 1.0)
        kkt[:, :k, k] = kkt[:, k, :k] = f
        rhs = np.append(-g[todo] * f, np.zeros((len(todo), 1)), axis=1)
        try:
            d[todo] = np.linalg.solve(kkt, rhs[:, :, None])[:, :k, 0] * f
            good = (np.einsum("ij,ij->i", g[todo], d[todo]) < 0) | (np.max(np.abs(d[todo]), axis=1) < tol)
            todo = todo[~good]
        except np.linalg.LinAlgError:
            pass
        if not len(todo):
            break
        shift[todo] = np.maximum(4 * shift[todo], grow[todo])
    return d


def _polish(w, mu, cov, run, rf, gamma, max_iter=200, tol=1e-13):
    """Active-set Newton on the simplex face of each row's current support.

    Solves the equality-constrained Newton system on the free weights, keeps
    feasibility with a ratio test, frees the zero weight that most violates the
    optimality conditions, and stops at a KKT point. All rows move at once.
    """
    end, (value, _) = w.copy(), _values(w, mu, cov, run, rf, gamma)
    at = np.arange(len(w))
    for _ in range(max_iter):
        w, r = end[at], run[at]
        f, g = _values(w, mu, cov, r, rf, gamma)
        free = w > 0
        nu = np.sum(g * free, axis=1) / np.sum(free, axis=1)
        gap = np.where(free, np.inf, g - nu[:, None])
        j = np.argmin(gap, axis=1)
        free[range(len(at)), j] |= gap[range(len(at)), j] < -1e-10 * (1.0 + np.abs(nu))
        d = _newton_steps(_hessians(w, mu, cov, r, rf, gamma), g, free, tol)
        slope = np.einsum("ij,ij->i", g, d)
        moving = (np.max(np.abs(d), axis=1) >= tol) & (slope <= -1e-15 * (1.0 + np.abs(f)))
        at, w, r, f, d, slope = (x[moving] for x in (at, w, r, f, d, slope))
        if not len(at):
            break
        alpha = np.minimum(1.0, np.min(np.where(d < 0, -w / np.where(d < 0, d, -1.0), np.inf), axis=1))
        todo, better = np.flatnonzero(alpha > 1e-14), np.zeros(len(at), bool)
        while len(todo):
            cand = w[todo] + alpha[todo, None] * d[todo]
            cand[cand < 1e-15] = 0.0
            cand /= cand.sum(axis=1, keepdims=True)
            fc, _ = _values(cand, mu, cov, r[todo], rf, gamma)
            good = fc <= f[todo] + 1e-4 * alpha[todo] * slope[todo]
            end[at[todo[good]]], value[at[todo[good]]] = cand[good], fc[good]
            better[todo[good]] = True
            alpha[todo] *= 0.5
            todo = todo[~good & (alpha[todo] > 1e-14)]
        at = at[better]
    return end, value


def solve_runs(mu: np.ndarray, cov: np.ndarray, rf: float = RISK_FREE, gamma: float = GAMMA,
               n_random: int = 8, seed: int = 7) -> list[np.ndarray | None]:
    """Best weights of each problem over all its starting points; every ``cov`` must already be PSD.

    The problems (one row of ``mu`` and one matrix of ``cov`` each) have the same number of tickers.
    """
    n, k = mu.shape
    drawn = np.random.default_rng(seed).dirichlet(np.ones(k), n_random)
    starts = np.concatenate([np.full((1, k), 1.0 / k), np.eye(k), drawn])
    run = np.repeat(np.arange(n), len(starts))
    w, f = _descend_many(np.tile(starts, (n, 1)), mu, cov, run, rf, gamma)
    # Starts that reached the same point need only one Newton polish.
    points = np.where(np.isfinite(f)[:, None], np.column_stack([run, np.round(w, 5)]), -1.0)
    kept = np.sort(np.unique(points, axis=0, return_index=True)[1])
    kept = kept[np.isfinite(f[kept])]
    w, f, run = w[kept], f[kept], run[kept]
    # A row needs a k x k matrix, so only so many are polished together.
    for low in range(0, len(w), block := max(1, _CELLS // k ** 2)):
        some = slice(low, low + block)
        pw, pf = _polish(w[some], mu, cov, run[some], rf, gamma)
        better = pf <= f[some]
        w[some], f[some] = np.where(better[:, None], pw, w[some]), np.where(better, pf, f[some])
    own = [np.flatnonzero(run == i) for i in range(n)]
    return [w[rows[np.argmin(f[rows])]] if len(rows) else None for rows in own]


def solve_max_sharpe(mu: np.ndarray, cov: np.ndarray, rf: float = RISK_FREE, gamma: float = GAMMA) -> np.ndarray | None:
    """Best weights over several starting points; ``cov`` must already be PSD."""
    return solve_runs(mu[None], cov[None], rf, gamma)[0]


def matrices(pdf: pd.DataFrame) -> tuple[list[str], np.ndarray, np.ndarray]:
    """Tickers in order, expected returns and covariance of one portfolio's ``estimate_rows``; NaN where missing."""
    mus = pdf[pdf["kind"] == 0].sort_values("tickr_a")
    tick = list(mus["tickr_a"])
    k = len(tick)
    idx = {t: i for i, t in enumerate(tick)}
    mu = mus["value"].to_numpy(dtype=float, na_value=np.nan)
    cov = np.full((k, k), np.nan)
    for a, b, v in pdf.loc[pdf["kind"] == 1, ["tickr_a", "tickr_b", "value"]].itertuples(index=False):
        if a in idx and b in idx:
            cov[idx[a], idx[b]] = np.nan if v is None else float(v)
    return tick, mu, cov


def _solvable(mu: np.ndarray, cov: np.ndarray, rf: float) -> bool:
    """Whether all estimates are known, every variance is positive and some return exceeds the risk-free rate."""
    known = len(mu) > 0 and np.isfinite(mu).all() and np.isfinite(cov).all()
    return bool(known and (np.diag(cov) > 0).all() and (mu > rf).any())


def _solve_group(pdf: pd.DataFrame, rf: float, gamma: float) -> pd.DataFrame:
    pid = pdf["portfolio_id"].iloc[0]
    tick, mu, cov = matrices(pdf)
    k = len(tick)
    weights = [None] * k
    status = "failed"
    if _solvable(mu, cov, rf):
        w = solve_max_sharpe(mu, psd_clip(cov), rf, gamma)
        if w is not None:
            weights = [float(x) for x in w]
            status = "optimal"
    return pd.DataFrame(
        {"portfolio_id": [pid] * k, "tickr": tick, "raw_weight": weights, "status": [status] * k}
    )


def estimate_rows(selection: DataFrame, mu: DataFrame, cov: DataFrame) -> DataFrame:
    """Estimates of every selected ticker and pair, one portfolio's rows together, as a solver reads them."""
    m = selection.select("portfolio_id", "tickr").join(
        mu.select("portfolio_id", "tickr", "mu"), ["portfolio_id", "tickr"], "left"
    ).select(
        "portfolio_id", F.lit(0).alias("kind"), F.col("tickr").alias("tickr_a"),
        F.lit(None).cast("string").alias("tickr_b"), F.col("mu").alias("value"),
    )
    c = cov.select(
        "portfolio_id", F.lit(1).alias("kind"), "tickr_a", "tickr_b", F.col("cov").alias("value")
    )
    # Each group is CPU-bound Python work on a few rows: range-partition the
    # portfolios over a fixed number of partitions (an even share of portfolio ids
    # each) so adaptive execution does not merge them into one task.
    parts = int(selection.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return m.unionByName(c).repartitionByRange(parts, "portfolio_id")


def max_sharpe_weights(
    selection: DataFrame, mu: DataFrame, cov: DataFrame, risk_free: float = RISK_FREE,
    gamma: float = GAMMA,
) -> DataFrame:
    """Cleaned maximum-Sharpe weights for every selected ticker of every portfolio.

    ``selection`` gives the tickers (portfolio_id, tickr); ``mu`` and ``cov`` the
    estimates. Output: portfolio_id, tickr, raw_weight, weight (cleaned), status.
    """
    schema = "portfolio_id bigint, tickr string, raw_weight double, status string"
    solved = estimate_rows(selection, mu, cov).groupBy("portfolio_id").applyInPandas(
        lambda pdf: _solve_group(pdf, risk_free, gamma), schema
    )
    return solved.select(
        "portfolio_id", "tickr", "raw_weight", clean_weight("raw_weight").alias("weight"), "status"
    )


def _without_each_month(pdf: pd.DataFrame, rf: float, gamma: float) -> pd.DataFrame:
    """Span of one portfolio's weights over the runs that each leave out one month of its returns."""
    table = pdf.pivot(index="date", columns="tickr", values="ret").sort_index(axis=1)
    returns, month = table.to_numpy(float), np.array([d.year * 12 + d.month for d in table.index])
    months, solved = np.unique(month), []
    for low in range(0, len(months), _RUNS):
        runs = [mean_and_covariance(returns[month != m]) for m in months[low : low + _RUNS]]
        runs = [(mu, psd_clip(cov)) for mu, cov in runs if _solvable(mu, cov, rf)]
        if runs:
            found = solve_runs(np.array([mu for mu, _ in runs]), np.array([cov for _, cov in runs]), rf, gamma)
            solved += [w for w in found if w is not None]
    none = [None] * table.shape[1]
    return pd.DataFrame({
        "portfolio_id": pdf["portfolio_id"].iloc[0], "tickr": table.columns.to_numpy(),
        "min_weight": np.min(solved, axis=0) if solved else none, "max_weight": np.max(solved, axis=0) if solved else none,
        "n_runs": len(months), "n_failed": len(months) - len(solved),
    })


def weights_without_each_month(returns: DataFrame, risk_free: float = RISK_FREE, gamma: float = GAMMA) -> DataFrame:
    """Least and greatest cleaned weight of every ticker when any one month of returns is left out.

    Each portfolio's ``returns`` (portfolio_id, date, tickr, ret) go to one task once, which solves the runs of all
    months together. Output: portfolio_id, tickr, min_weight, max_weight, n_runs, n_failed.
    """
    schema = "portfolio_id bigint, tickr string, min_weight double, max_weight double, n_runs bigint, n_failed bigint"
    parts = int(returns.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = returns.select("portfolio_id", "date", "tickr", "ret").repartitionByRange(parts, "portfolio_id")
    spans = rows.groupBy("portfolio_id").applyInPandas(lambda pdf: _without_each_month(pdf, risk_free, gamma), schema)
    # Cleaning keeps the order of weights, so the ends of a span can be cleaned last.
    return spans.withColumns({c: clean_weight(c) for c in ("min_weight", "max_weight")})
