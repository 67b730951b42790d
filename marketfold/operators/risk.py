"""Risk of accounts: what their current holdings would have gained on every past day.

The day results of all accounts are the product of a sparse matrix (accounts by tickers, position
values) and a table of returns (tickers by days). It is computed in blocks: accounts are dealt out to
groups, and a group gets the returns of the tickers that it holds, each once. No row for a position and
a day is ever made, and returns are copied at most once per position. A large account is dealt out in
several pieces, whose day results are added up.
"""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketfold.operators.momentum import PERIODS_PER_YEAR

# The block product runs in Python workers: ship this module's code with the task.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Positions of one account that stay together, and positions whose days are multiplied at once.
PIECE = 20_000
SLICE = 4096

_PRODUCT = "account_id bigint, n_positions bigint, n_unpriced bigint, net_value double, days array<double>"


def ticker_returns(history: DataFrame) -> DataFrame:
    """Per ticker its last close, and its returns as pairs of day number (from 0) and return.

    Days are the distinct dates of the whole history after the first. A close is carried forward, so
    only the dates on which the ticker has a bar after its first one can have a return.
    """
    # One row per session of the history: a few hundred a year, so one ordered partition and a broadcast.
    dates = history.select("date").distinct()
    dates = dates.select("date", (F.row_number().over(Window.orderBy("date")) - 2).alias("day"))
    w = Window.partitionBy("tickr").orderBy("date")
    moved = history.select("tickr", "date", "close", (F.col("close") / F.lag("close").over(w) - 1).alias("ret"))
    moves = F.collect_list(F.when(F.col("ret").isNotNull(), F.struct("day", "ret")))
    return moved.join(F.broadcast(dates), "date").groupBy("tickr").agg(
        F.max_by("close", "date").alias("price"), moves.alias("moves")
    )


def _multiply(positions: pd.DataFrame, returns: pd.DataFrame) -> pd.DataFrame:
    """Day results of one group's accounts."""
    if positions.empty:
        return pd.DataFrame(columns=[c.split()[0] for c in _PRODUCT.split(", ")])
    n_days = int(positions["n_days"].iloc[0])
    table = np.zeros((len(returns) + 1, n_days))  # the last row is for tickers without a price
    for i, moves in enumerate(returns["moves"]):
        if len(moves):
            table[i, [m["day"] for m in moves]] = [m["ret"] for m in moves]
    positions = positions.sort_values("account_id", ignore_index=True)
    row = pd.Index(returns["tickr"]).get_indexer(positions["tickr"])
    price = np.append(returns["price"].to_numpy(float), 0.0)
    value = positions["qty"].to_numpy(float) * price[row]
    accounts, first = np.unique(positions["account_id"].to_numpy(), return_index=True)
    days = np.zeros((len(accounts), n_days))
    of = np.repeat(np.arange(len(accounts)), np.diff(np.append(first, len(positions))))
    for low in range(0, len(positions), SLICE):
        part = slice(low, low + SLICE)
        here, start = np.unique(of[part], return_index=True)
        days[here] += np.add.reduceat(value[part, None] * table[row[part]], start, axis=0)
    return pd.DataFrame({
        "account_id": accounts, "n_positions": np.diff(np.append(first, len(positions))),
        "n_unpriced": np.add.reduceat((row < 0).astype(np.int64), first), "net_value": np.add.reduceat(value, first), "days": list(days),
    })


def account_risk(positions: DataFrame, history: DataFrame) -> DataFrame:
    """One row per account with a position: volatility and one-day value at risk of what it holds now.

    ``positions`` has account_id, tickr and a signed qty; 0 is no position. Output: account_id,
    n_positions, n_unpriced (without any close; they add nothing), net_value, volatility (annual, NULL
    below two days) and var_95, the loss that is exceeded on one day in twenty (NULL without a day).
    """
    n_days = history.select(F.greatest(F.count_distinct("date") - 1, F.lit(0))).scalar()
    groups = int(positions.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    held = positions.where("qty != 0").select("account_id", "tickr", "qty")
    # A count per account, joined back on a key that adaptive execution splits when one account is very large.
    large = held.groupBy("account_id").count().where(F.col("count") > PIECE)
    pieces = F.ceil(F.coalesce("count", F.lit(1)) / PIECE)
    dealt = held.join(large, "account_id", "left").select(
        "account_id", "tickr", "qty", n_days.alias("n_days"),
        F.pmod(F.xxhash64("account_id", F.pmod(F.xxhash64("tickr"), pieces)), F.lit(groups)).alias("block"),
    )
    needed = dealt.select("block", "tickr").distinct().join(ticker_returns(history), "tickr")
    needed = needed.toDF(*needed.columns)  # new column ids, since it derives from `dealt`
    partial = dealt.groupBy("block").cogroup(needed.groupBy("block")).applyInPandas(_multiply, _PRODUCT)
    sums = [F.sum(c).alias(c) for c in ("n_positions", "n_unpriced", "net_value")]
    added = lambda total, piece: F.when(F.size(total) == 0, piece).otherwise(F.zip_with(total, piece, lambda a, b: a + b))
    days = F.aggregate(F.collect_list("days"), F.array().cast("array<double>"), added)
    total = partial.groupBy("account_id").agg(*sums, F.sort_array(days).alias("days"))
    n = F.size("days")
    mean = F.aggregate("days", F.lit(0.0), lambda s, x: s + x) / n
    squares = F.aggregate("days", F.lit(0.0), lambda s, x: s + (x - F.col("mean")) * (x - F.col("mean")))
    return total.withColumn("mean", F.when(n > 0, mean)).select(
        "account_id", "n_positions", "n_unpriced", "net_value",
        F.when(n > 1, F.sqrt(F.lit(float(PERIODS_PER_YEAR)) * squares / (n - 1))).alias("volatility"),
        F.when(n > 0, F.lit(0.0) - F.get("days", F.ceil(n / 20).cast("int") - 1)).alias("var_95"),
    )
