"""Replay of rebalances in which every budget is what the shares before it are worth.

The target weights of all rebalances are known beforehand; only whole shares depend on the value
carried over. That last step is a walk over a portfolio's rebalances, a few rows for each.
"""

from __future__ import annotations

import sys
from decimal import Decimal

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame

from marketfold.operators.allocation import allocate

# The walk runs in Python workers: ship this module's code with the task.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

HOLDINGS = "portfolio_id bigint, rebalance_date date, tickr string, shares bigint, cash double, budget double"


def _exact(x: float) -> Decimal:
    return Decimal(repr(float(x)))


def walk(closes: pd.DataFrame, targets: pd.DataFrame) -> pd.DataFrame:
    """Holdings after each rebalance of one portfolio; see ``replay_rebalances``."""
    held: dict[str, int] = {}
    cash = _exact(closes["portfolio_value"].iloc[0])
    by_date = dict(list(targets.sort_values("tickr").groupby("rebalance_date")))
    rows = []
    for date, day in closes.groupby("rebalance_date", sort=True):
        known = day.dropna(subset=["tickr", "close"])
        close = dict(zip(known["tickr"], known["close"]))
        value = cash + sum((n * _exact(close[t]) for t, n in held.items()), Decimal(0))
        if date in by_date:
            goal = by_date[date]
            prices = [close.get(t, 0.0) for t in goal["tickr"]]
            shares, left = allocate(prices, [int(n) for n in goal["weight_num"]], int(goal["weight_den"].iloc[0]), float(value))
            held, cash = {t: int(n) for t, n in zip(goal["tickr"], shares) if n > 0}, _exact(left)
        for t, n in [*held.items(), *([] if held else [(None, 0)])]:
            rows.append((closes["portfolio_id"].iloc[0], date, t, n, float(cash), float(value)))
    return pd.DataFrame(rows, columns=["portfolio_id", "rebalance_date", "tickr", "shares", "cash", "budget"])


def replay_rebalances(closes: DataFrame, targets: DataFrame) -> DataFrame:
    """Shares, cash and budget after each rebalance date of each portfolio.

    ``closes`` (portfolio_id, rebalance_date, portfolio_value, tickr, close) has, for every rebalance
    date, the latest close of every ticker that the portfolio ever targets; a date without any has one
    row with a NULL ticker. ``targets`` (portfolio_id, rebalance_date, tickr, weight_num, weight_den)
    has the weights of the rebalances that succeeded.

    The first budget is ``portfolio_value``, each later one the value of shares and cash on its date.
    A date without targets keeps what is held. A portfolio without shares has one row with a NULL
    ticker and its cash.
    """
    targets = targets.toDF(*targets.columns)  # new column ids: `closes` often derives from `targets`
    return closes.groupBy("portfolio_id").cogroup(targets.groupBy("portfolio_id")).applyInPandas(walk, HOLDINGS)
