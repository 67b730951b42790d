import numpy as np
import pytest

from marketfold.operators.optimizer import (
    _gradient,
    max_sharpe_weights,
    psd_clip,
    solve_max_sharpe,
    solve_runs,
    weights_without_each_month,
)


def test_tangency_portfolio_without_regularisation():
    w = solve_max_sharpe(np.array([0.12, 0.08]), np.diag([0.04, 0.01]), 0.02, 0.0)
    assert w == pytest.approx([0.29412, 0.70588], abs=1e-5)


def test_regularised_weights():
    w = solve_max_sharpe(np.array([0.12, 0.08]), np.diag([0.04, 0.01]), 0.02, 1.0)
    assert w == pytest.approx([0.40639, 0.59361], abs=1e-5)


@pytest.mark.parametrize("seed", range(5))
def test_solution_satisfies_optimality_conditions(seed):
    rng = np.random.default_rng(seed)
    k = 8
    r = rng.normal(0.0005, 0.02, (120, k))
    mu = r.mean(0) * 252 + 0.05
    cov = psd_clip(np.cov(r.T) * 252)
    w = solve_max_sharpe(mu, cov, 0.02, 1.0)
    assert w.sum() == pytest.approx(1.0) and (w >= 0).all()
    g = _gradient(w, mu, cov, 0.02, 1.0)
    free = w > 1e-9
    nu = g[free].mean()
    assert np.max(np.abs(g[free] - nu)) < 1e-6
    if (~free).any():
        assert (g[~free] - nu).min() > -1e-6


def test_failed_portfolios_get_status_and_null_weights(spark):
    sel = spark.createDataFrame(
        [(1, "A"), (1, "B"), (2, "A"), (2, "B"), (3, "A"), (3, "B")], "portfolio_id bigint, tickr string"
    )
    mu = spark.createDataFrame(
        [(1, "A", 0.01), (1, "B", 0.015), (2, "A", 0.2), (2, "B", None), (3, "A", 0.3), (3, "B", 0.1)],
        "portfolio_id bigint, tickr string, mu double",
    )
    cov_rows = []
    for pid, var_b in ((1, 0.02), (2, 0.02), (3, 0.0)):
        cov_rows += [(pid, "A", "A", 0.04), (pid, "A", "B", 0.0), (pid, "B", "A", 0.0), (pid, "B", "B", var_b)]
    cov = spark.createDataFrame(cov_rows, "portfolio_id bigint, tickr_a string, tickr_b string, cov double")
    out = max_sharpe_weights(sel, mu, cov).collect()
    assert len(out) == 6
    for r in out:
        assert r["status"] == "failed" and r["weight"] is None


def test_runs_solved_together_equal_each_alone():
    rng = np.random.default_rng(3)
    r = rng.normal(0.001, 0.02, (4, 120, 6))
    r[1, 60, 2] += 99.0  # one impossible close makes a problem much harder
    mu = r.mean(axis=1) * 252 + 0.05
    cov = np.array([psd_clip(np.cov(x.T) * 252) for x in r])
    for w, m, c in zip(solve_runs(mu, cov), mu, cov):
        assert w == pytest.approx(solve_max_sharpe(m, c), abs=1e-7)


def test_returns_are_not_copied_for_every_month(spark):
    days = "portfolio_id bigint, date date, tickr string, ret double"
    rows = spark.range(0).selectExpr("id AS portfolio_id", "current_date() AS date", "'A' AS tickr", "0.1D AS ret").to(spark.createDataFrame([], days).schema)
    plan = weights_without_each_month(rows)._jdf.queryExecution().optimizedPlan().toString()
    assert "Join" not in plan and plan.count("FlatMapGroupsInPandas") == 1
