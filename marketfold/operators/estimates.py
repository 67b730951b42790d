"""Return and risk estimates of each portfolio's selected tickers.

Input is the selection S_p (portfolio_id, tickr, date = D_p) and the history.
Estimates use all stored history of the selected tickers up to D_p, not only
the momentum window. The date grid of a portfolio is the union of its own
tickers' dates; gaps are carried forward (a filled gap returns 0) and leading
gaps stay NULL.

Everything stays in long form keyed by portfolio: the grid and returns are
shuffled by (portfolio, ticker) for the time-ordered windows. The covariance is
a matrix product per portfolio and year; only the products of ticker pairs are
added up across years.
"""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketfold.operators.momentum import PERIODS_PER_YEAR
from marketfold.operators.spread import spread_join

# The matrix products run in Python workers: ship this module's code with the task.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_PRODUCTS = "portfolio_id bigint, tickr_a string, tickr_b string, n bigint, sum_a double, sum_b double, product double"


def universe_history(history: DataFrame, selection: DataFrame) -> DataFrame:
    """Every bar of each selected ticker dated on or before the portfolio's D_p.

    A ticker that very many portfolios select is dealt out over several tasks.
    """
    sel = selection.select("portfolio_id", "tickr", F.col("date").alias("_dp"))
    return (
        spread_join(history.select("tickr", "date", "close"), sel, "tickr")
        .where(F.col("date") <= F.col("_dp"))
        .select("portfolio_id", "date", "tickr", "close")
    )


def price_matrix(uhist: DataFrame) -> DataFrame:
    """Date-by-ticker summed closes per portfolio, in long form."""
    return uhist.groupBy("portfolio_id", "date", "tickr").agg(F.sum("close").alias("close"))


def pivot_matrix(long: DataFrame, tickers: list[str]) -> DataFrame:
    """Wide date x ticker matrix of one portfolio's long price matrix.

    ``tickers`` must be given: the column set of a wide table is part of its
    schema, so it is decided by the caller, not discovered from the data.
    """
    return long.groupBy("date").pivot("tickr", tickers).agg(F.sum("close")).orderBy("date")


def price_grid(uhist: DataFrame, selection: DataFrame) -> DataFrame:
    """Per portfolio: every grid date x selected ticker, with the last known close.

    Grid dates are the dates on which some selected ticker of that portfolio
    has a bar. The close is carried forward from the ticker's last earlier bar
    and is NULL before its first bar.
    """
    dates = uhist.select("portfolio_id", "date").distinct()
    tick = selection.select("portfolio_id", "tickr")
    grid = dates.join(tick, "portfolio_id")
    w = (
        Window.partitionBy("portfolio_id", "tickr")
        .orderBy("date")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        grid.join(uhist, ["portfolio_id", "date", "tickr"], "left")
        .select(
            "portfolio_id",
            "date",
            "tickr",
            F.last("close", ignorenulls=True).over(w).alias("close"),
        )
    )


def daily_returns(grid: DataFrame) -> DataFrame:
    """Simple one-period returns over the grid; the first grid date has no row.

    NULL when either close is NULL or the previous close is 0.
    """
    w = Window.partitionBy("portfolio_id", "tickr").orderBy("date")
    prev = F.lag("close").over(w)
    return (
        grid.select("portfolio_id", "date", "tickr", prev.alias("_prev"), F.col("close"),
                    F.row_number().over(w).alias("_i"))
        .where(F.col("_i") > 1)
        .select(
            "portfolio_id",
            "date",
            "tickr",
            F.when(F.col("_prev") != 0, F.col("close") / F.col("_prev") - F.lit(1.0)).alias("ret"),
        )
    )


def expected_returns(returns: DataFrame, compounding: bool = False, selection: DataFrame | None = None) -> DataFrame:
    """Annualised mean return per portfolio and ticker.

    With ``selection`` (portfolio_id, tickr) every selected ticker has a row, also
    one without any return (NULL, ``n_returns`` 0).

    ``mu = 252 * mean(ret)`` over the non-NULL returns (NULL when there are none).
    With ``compounding`` it is the geometric rate ``prod(1 + ret)^(252/n) - 1``.
    """
    n = F.count("ret")
    if compounding:
        growth = F.exp(F.sum(F.log1p("ret")) * F.lit(float(PERIODS_PER_YEAR)) / n) - F.lit(1.0)
        mu = F.when(n > 0, growth)
    else:
        mu = F.avg("ret") * F.lit(float(PERIODS_PER_YEAR))
    out = returns.groupBy("portfolio_id", "tickr").agg(mu.alias("mu"), n.alias("n_returns"))
    if selection is None:
        return out
    every = selection.select("portfolio_id", "tickr").join(out, ["portfolio_id", "tickr"], "left")
    return every.fillna(0, ["n_returns"])


def _products(x: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Counts, sums and centred products of every pair of columns over the rows where both are known.

    Sums are of the values less their column's mean, which comes last.
    """
    known = ~np.isnan(x)
    with np.errstate(invalid="ignore"):
        centre = np.where(known.any(axis=0), np.where(known, x, 0.0).sum(axis=0) / np.maximum(known.sum(axis=0), 1), 0.0)
    x = np.where(known, x - centre, 0.0)
    p = known.astype(float)
    n, sums = p.T @ p, x.T @ p  # sums[a, b]: values of a in the rows where b has one too
    return n, sums, x.T @ x - sums * sums.T / np.maximum(n, 1), centre


def mean_and_covariance(x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Annualised mean and pairwise-complete covariance of one portfolio's returns (dates by tickers); NaN where missing."""
    n, _, product, centre = _products(x)
    mu = np.where(np.diag(n) > 0, centre, np.nan) * PERIODS_PER_YEAR
    return mu, np.where(n > 1, product / np.maximum(n - 1, 1), np.nan) * PERIODS_PER_YEAR


def pair_products(returns: pd.DataFrame) -> pd.DataFrame:
    """Counts, sums and centred products of every ticker pair (a <= b) over the dates where both have a return."""
    table = returns.pivot(index="date", columns="tickr", values="ret").sort_index(axis=1)
    n, sums, product, centre = _products(table.to_numpy(float))
    a, b = np.triu_indices(len(centre))
    names = table.columns.to_numpy()
    return pd.DataFrame({
        "portfolio_id": returns["portfolio_id"].iloc[0], "tickr_a": names[a], "tickr_b": names[b], "n": n[a, b].astype(np.int64),
        "sum_a": sums[a, b] + n[a, b] * centre[a], "sum_b": sums[b, a] + n[a, b] * centre[b], "product": product[a, b],
    })


def sample_covariance(returns: DataFrame, selection: DataFrame | None = None) -> DataFrame:
    """Annualised pairwise-complete sample covariance for every ordered ticker pair.

    Each portfolio's returns of a year are one matrix, whose products give all pairs at
    once; per year and pair one row is added up. ``n_obs`` counts the dates where both
    returns exist; cov is NULL when n_obs < 2. With ``selection`` (portfolio_id, tickr)
    every ordered pair of selected tickers has a row, also one that shares no date.
    """
    parts = returns.withColumn("_year", F.year("date")).groupBy("portfolio_id", "_year").applyInPandas(pair_products, _PRODUCTS)
    n, a, b = F.sum("n"), F.sum("sum_a"), F.sum("sum_b")
    # Within a year products are centred on its own means; the rest is how the years' means differ.
    between = F.sum(F.when(F.col("n") > 0, F.col("sum_a") * F.col("sum_b") / F.col("n"))) - a * b / n
    between = F.when(F.count_if(F.col("n") > 0) > 1, between).otherwise(0.0)
    half = parts.groupBy("portfolio_id", "tickr_a", "tickr_b").agg(
        F.when(n > 1, (F.sum("product") + between) / (n - 1) * F.lit(float(PERIODS_PER_YEAR))).alias("cov"),
        n.alias("n_obs"),
    )
    if selection is not None:
        s = selection.select("portfolio_id", "tickr")
        pairs = s.withColumnRenamed("tickr", "tickr_a").join(s.withColumnRenamed("tickr", "tickr_b"), "portfolio_id")
        half = pairs.where("tickr_a <= tickr_b").join(half, ["portfolio_id", "tickr_a", "tickr_b"], "left").fillna(0, ["n_obs"])
    one, other = (F.struct(F.col(x).alias("a"), F.col(y).alias("b")) for x, y in (("tickr_a", "tickr_b"), ("tickr_b", "tickr_a")))
    ordered = F.when(F.col("tickr_a") == F.col("tickr_b"), F.array(one)).otherwise(F.array(one, other))
    return half.select("portfolio_id", F.explode(ordered).alias("_p"), "cov", "n_obs").select(
        "portfolio_id", F.col("_p.a").alias("tickr_a"), F.col("_p.b").alias("tickr_b"), "cov", "n_obs"
    )


def latest_prices(selection: DataFrame) -> DataFrame:
    """Close of each selected ticker on D_p (every selected ticker has a bar there)."""
    return selection.select("portfolio_id", "tickr", F.col("close").alias("price"))
