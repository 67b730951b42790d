"""Properties of the per-portfolio jobs that have no closed-form SQL."""

import os
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from marketfold.plans import backtest, market_data, portfolio
from marketfold.sources.tables import read_table


@pytest.fixture(scope="module")
def sf001(data_dir):
    return os.path.join(data_dir, "sf0.01")


def test_target_allocation_respects_budgets_and_status(spark, sf001):
    t = portfolio.target_allocation(spark, sf001).toPandas()
    specs = {r["portfolio_id"]: r["portfolio_value"] for r in
             spark.read.parquet(os.path.join(sf001, "portfolio_specs.parquet")).collect()}
    for pid, g in t.groupby("portfolio_id"):
        statuses = set(g["status"])
        assert len(statuses) == 1
        if statuses == {"optimal"}:
            spend = float((g["shares"] * g["price"]).sum())
            assert spend <= specs[pid] + 1e-6
            assert g["leftover"].iloc[0] == pytest.approx(specs[pid] - spend, abs=1e-6)
            assert g["weight"].sum() == pytest.approx(1.0, abs=1e-3)
            assert (g["weight"] >= 0).all()
        else:
            assert g["weight"].isna().all() and g["shares"].isna().all()


def _objective(x, t, p, budget):
    spend = sum(xi * pi for xi, pi in zip(x, p))
    return sum(abs(ti - xi * pi) for ti, xi, pi in zip(t, x, p)) + (budget - spend), spend


def test_equal_weight_allocation_has_no_better_neighbour(spark, sf001):
    inputs = portfolio.PortfolioInputs(spark, sf001)
    sel = inputs.selection().toPandas()
    shares = portfolio.equal_weight_shares(inputs).toPandas()
    for pid, g in sel.groupby("portfolio_id"):
        g = g.sort_values("tickr")
        budget = Fraction(str(g["portfolio_value"].iloc[0]))
        p = [Fraction(str(v)) if v > 0 else None for v in g["close"]]
        k = len(g)
        t = [budget / k] * k
        got = dict(zip(shares.loc[shares.portfolio_id == pid, "tickr"], shares.loc[shares.portfolio_id == pid, "shares"]))
        x = [int(got.get(tk, 0)) for tk in g["tickr"]]
        live = [i for i in range(k) if p[i] is not None]
        pp = [pi if pi is not None else Fraction(0) for pi in p]
        best, spend = _objective(x, t, pp, budget)
        assert spend <= budget
        moves = [(i, +1) for i in live] + [(i, -1) for i in live if x[i] > 0]
        moves += [((i, +1), (j, -1)) for i in live for j in live if i != j and x[j] > 0]
        for m in moves:
            y = list(x)
            for i, d in (m if isinstance(m[0], tuple) else (m,)):
                y[i] += d
            obj, s = _objective(y, t, pp, budget)
            if s <= budget:
                assert (obj, s) >= (best, spend), f"portfolio {pid}: {y} beats {x}"


def test_backtest_value_is_invested_plus_cash(spark, sf001):
    bt = backtest.rebalance_backtest(spark, sf001).toPandas()
    assert len(bt) > 0
    assert (bt["value"] - bt["invested"] - bt["cash"]).abs().max() < 1e-6
    assert (bt["date"] >= bt["rebalance_date"]).all()
    assert bt["date"].is_unique
    sessions = {r.date for r in spark.read.parquet(os.path.join(sf001, "market_calendar.parquet")).collect()}
    first = bt["date"].min()
    assert set(bt["date"]) == {d for d in sessions if d >= first and d.year == first.year}
    # a rebalance only exchanges shares for cash: its budget is the value of what was held
    assert (bt[bt["date"] == bt["rebalance_date"]]["period_return"].abs() < 1e-9).all()


def test_reinvested_backtest_follows_target_allocation(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    days = sorted(backtest.rebalance_backtest_reinvested(spark, root).collect())
    spec = read_table(spark, root, "portfolio_specs").where("portfolio_id = 1")
    closes = {}
    for r in market_data.bar_history(spark, root).where("close > 0").orderBy("date").collect():
        closes.setdefault(r.tickr, []).append((r.date, r.close))
    price = lambda t, day: [c for d, c in closes[t] if d <= day][-1]
    value, held, seen = spec.first().portfolio_value, {}, 0
    for d in days:
        worth = d.cash + sum(h.shares * price(h.tickr, d.date) for h in d.holdings)
        assert d.value == pytest.approx(worth)
        if d.rebalanced:
            seen += 1
            if held:  # trading on the day itself changes nothing
                value = cash + sum(n * price(t, d.date) for t, n in held.items())
            assert d.value == pytest.approx(value)
            if seen <= 3:
                one = spec.withColumns({"as_of": F.lit(d.date), "portfolio_value": F.lit(round(value, 4))})
                want = portfolio.target_allocation_from(portfolio.PortfolioInputs(spark, root, specs=one)).orderBy("tickr").collect()
                assert [(h.tickr, h.weight, h.shares) for h in d.holdings] == [(r.tickr, r.weight, r.shares) for r in want]
                assert d.cash == pytest.approx(want[0].leftover)
        held, cash = {h.tickr: h.shares for h in d.holdings}, d.cash
    assert seen > 3 and len(days) > 200
