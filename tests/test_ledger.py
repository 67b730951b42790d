"""Sales matched with purchases, and the backdated run, against plain loops."""

import datetime as dt
import os
import random
from collections import defaultdict, deque

import pytest
from pyspark.sql import functions as F

from marketfold.operators import estimates, ledger, optimizer
from marketfold.operators import orders as ords
from marketfold.plans import accounting, daily, portfolio
from marketfold.sources.tables import read_table


def plain_gains(orders):
    """A queue of purchases per account and ticker."""
    lots, out = defaultdict(deque), []
    for o in sorted(orders, key=lambda o: (o.updated_at, o.order_id)):
        queue, left, lot = lots[o.account_id, o.tickr], o.filled_qty, 0
        if o.side == "buy" and left:
            queue.append([o.order_id, left, o.filled_avg_price])
        while o.side == "sell" and left:
            lot += 1
            n = min(left, queue[0][1]) if queue else left
            out.append((o.order_id, lot, queue[0][0] if queue else None, n, queue[0][2] if queue else None))
            left -= n
            if queue:
                queue[0][1] -= n
                if not queue[0][1]:
                    queue.popleft()
    return sorted(out)


def test_gains_equal_a_queue(spark, data_dir):
    rng = random.Random(1)
    made = [(i, rng.randint(1, 3), rng.choice("AB"), rng.choice(["buy", "sell"]), rng.randint(0, 9), rng.choice([1.5, 2.0, None]), dt.datetime(2024, 1, rng.randint(1, 28))) for i in range(600)]
    made = spark.createDataFrame(made, "order_id long, account_id long, tickr string, side string, filled_qty long, filled_avg_price double, updated_at timestamp")
    for orders in (made, made.limit(0), ords.current_orders(read_table(spark, os.path.join(data_dir, "odd"), "order_updates"))):
        got = ledger.realized_gains(orders).collect()
        assert sorted((r.sell_order_id, r.lot, r.buy_order_id, r.qty) for r in got) == [r[:4] for r in plain_gains(orders.collect())]
        cost = {(r[0], r[1]): r[3] * r[4] if r[4] is not None else None for r in plain_gains(orders.collect())}
        for r in got:
            assert r.cost == cost[r.sell_order_id, r.lot] or r.cost == pytest.approx(cost[r.sell_order_id, r.lot])


def test_backdated_run(spark, data_dir, tmp_path):
    root = os.path.join(data_dir, "sf0.001")
    day = dt.date(2024, 6, 28)
    got = {(r.account_id, r.tickr): tuple(r) for r in daily.daily_run_backdated(spark, root, str(tmp_path)).collect()}
    feed = read_table(spark, root, "bar_feed").where("to_date(from_utc_timestamp(to_utc_timestamp(fetched_at, current_timezone()), 'America/New_York')) <= '2024-06-28'")
    specs = read_table(spark, root, "portfolio_specs").withColumn("as_of", F.lit(day))
    inputs = portfolio.PortfolioInputs(spark, root, specs=specs, hist=daily.bars.bar_history(feed))
    targets = defaultdict(dict)
    for r in portfolio.target_allocation_from(inputs).where("status = 'optimal'").collect():
        targets[r.portfolio_id][r.tickr] = r.shares
    moved = ledger.fills(read_table(spark, root, "order_updates"))
    held = defaultdict(dict)
    for r in ledger.shares_on(ords.positions(read_table(spark, root, "holdings")), moved, [day]).collect():
        held[r.account_id][r.tickr] = r.shares
    want = {}
    for a in read_table(spark, root, "broker_accounts").where("not trading_blocked").collect():
        if a.portfolio_id in targets:
            for t in {*held[a.account_id], *targets[a.portfolio_id]}:
                have, aim = held[a.account_id].get(t, 0), targets[a.portfolio_id].get(t, 0)
                if have > aim or have < aim and aim > 0:
                    want[a.account_id, t] = (a.account_id, a.portfolio_id, t, have, aim, "sell" if have > aim else "buy", abs(have - aim))
    assert want and got == want


def test_weights_without_a_month(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    inputs = portfolio.PortfolioInputs(spark, root)
    spans, months = defaultdict(list), defaultdict(set)
    for p, m in inputs.returns().select("portfolio_id", F.month("date")).distinct().collect():
        months[p].add(m)
    for m in range(1, 13):
        left = inputs.returns().where(F.month("date") != m)
        w = optimizer.max_sharpe_weights(inputs.selection(), estimates.expected_returns(left), estimates.sample_covariance(left, inputs.selection()))
        for r in w.collect():
            if m in months[r.portfolio_id]:
                spans[r.portfolio_id, r.tickr].append(r.weight)
    rows = portfolio.weight_stability(spark, root).collect()
    assert len(rows) == len(spans)
    for r in rows:
        found = [w for w in spans[r.portfolio_id, r.tickr] if w is not None]
        assert r.n_runs == len(months[r.portfolio_id]) and r.n_failed == r.n_runs - len(found)
        assert r.min_weight == pytest.approx(min(found), abs=2e-5) and r.max_weight == pytest.approx(max(found), abs=2e-5)


def test_capped_orders_share_the_limit(spark, data_dir):
    rows = accounting.liquidity_capped_orders(spark, os.path.join(data_dir, "sf0.001"), percent=1)
    groups = rows.groupBy("tickr", "as_of").agg(F.sum("qty").alias("q"), F.sum("allowed_qty").alias("a"), F.max(F.col("allowed_qty") - F.col("qty")).alias("over"))
    assert all(g.a <= g.q and g.over <= 0 for g in groups.collect())


def test_no_task_ranks_all_orders_of_a_ticker(spark, data_dir):
    rows = accounting.liquidity_capped_orders(spark, os.path.join(data_dir, "sf0.001"))
    plan = rows._jdf.queryExecution().optimizedPlan().toString()
    ranks = [line for line in plan.splitlines() if "Window [row_number()" in line and "account_id" in line]
    assert ranks and all("block#" in line for line in ranks)
