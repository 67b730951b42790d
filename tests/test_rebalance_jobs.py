"""The jobs that end in orders, against the same rules applied row by row in plain Python."""

import datetime
import os

import pytest
from pyspark.sql import functions as F

from marketfold.plans import daily, portfolio, trading
from marketfold.sources.tables import read_table


@pytest.fixture(scope="module")
def world(spark, data_dir):
    """Folder, optimised targets by portfolio, following accounts, and their holdings."""
    root = os.path.join(data_dir, "sf0.001")
    targets = {}
    for r in portfolio.target_allocation(spark, root).where("status = 'optimal'").collect():
        targets.setdefault(r.portfolio_id, {})[r.tickr] = r.shares
    accounts = read_table(spark, root, "broker_accounts").where("not trading_blocked").collect()
    held = {}
    for r in read_table(spark, root, "holdings").collect():
        held.setdefault(r.account_id, {})[r.tickr] = int(r.qty)
    return root, targets, {a.account_id: a.portfolio_id for a in accounts if a.portfolio_id}, held


def expected_tickets(targets, follows, held):
    out = set()
    for account, p in follows.items():
        if p not in targets:
            continue
        own, want = held.get(account, {}), {t: n for t, n in targets[p].items() if n > 0}
        diff = {t: want[t] - own.get(t, 0) if t in want else -max(0, own[t]) for t in {*own, *want}}
        ordered = sorted((d > 0, t, abs(d)) for t, d in diff.items() if d)
        out |= {(account, i, t, "buy" if buy else "sell", n) for i, (buy, t, n) in enumerate(ordered, 1)}
    return out


FIELDS = ("account_id", "seq", "tickr", "side", "qty")


def test_rebalance_orders(spark, world):
    root, *rest = world
    want = expected_tickets(*rest)
    assert want
    assert {tuple(r) for r in trading.rebalance_orders(spark, root).select(*FIELDS).collect()} == want


def test_daily_run_rests_on_its_own_day(spark, world, tmp_path):
    root, _, follows, held = world
    day = datetime.date(2024, 6, 28)
    specs = read_table(spark, root, "portfolio_specs").withColumn("as_of", F.lit(day))
    targets = {}
    for r in portfolio.target_allocation_from(portfolio.PortfolioInputs(spark, root, specs=specs)).where("status = 'optimal'").collect():
        targets.setdefault(r.portfolio_id, {})[r.tickr] = r.shares
    want = expected_tickets(targets, follows, held)
    assert want
    for name in ("portfolio_specs", "universe_members", "holdings", "broker_accounts", "market_calendar"):
        os.symlink(f"{root}/{name}.parquet", tmp_path / f"{name}.parquet")
    earlier = read_table(spark, root, "bar_feed").where(F.col("t") < F.lit("2024-06-29"))
    earlier.write.parquet(str(tmp_path / "bar_feed.parquet"))
    for folder in (root, str(tmp_path)):  # later bars change nothing
        assert {tuple(r) for r in daily.daily_run(spark, folder, str(tmp_path / "out"), "2024-06-29").select(*FIELDS).collect()} == want


def test_account_targets_copy_the_portfolio_to_each_follower(spark, world):
    root, _, follows, _ = world
    rows = trading.account_targets(spark, root).collect()
    shares = {}
    for r in portfolio.equal_weight_shares(portfolio.PortfolioInputs(spark, root)).collect():
        shares.setdefault(r.portfolio_id, set()).add((r.tickr, r.shares))
    want = {(a, p, *s) for a, p in follows.items() for s in shares.get(p, ())}
    assert len(rows) == len(want) and {tuple(r) for r in rows} == want


def test_target_drift(spark, world):
    root, targets, follows, held = world
    rows = trading.target_drift(spark, root).collect()
    want = set()
    for account, p in follows.items():
        if p in targets:
            own = {t: n for t, n in held.get(account, {}).items() if n}
            want |= {(account, p, t, own.get(t, 0), targets[p].get(t, 0)) for t in {*own, *targets[p]}}
    assert len(rows) == len(want) and {tuple(r)[:5] for r in rows} == want
    for r in rows:
        if r.price is None:
            assert r.drift is None and r.holding_value is None
        else:
            assert r.drift == pytest.approx(r.holding_value - r.target_value, abs=1e-6)
