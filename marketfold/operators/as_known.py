"""Momentum as it was known on past days.

A bar has two dates: its session, and the day its values arrived. Each delivery holds from its arrival until
the next one of the same bar. For every ticker the deliveries are laid out once as a table of run days by
sessions; a run then reads its own row. So a run day costs one row per ticker, not a pass over the feed.
"""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketfold.functions.dates import exchange_date
from marketfold.operators.bars import has_all_prices
from marketfold.operators.momentum import PERIODS_PER_YEAR

# The scores are computed in Python workers: ship this module's code with the task.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_SCORES = "tickr string, run_date date, session date, momentum double"


def scores_as_known(versions: pd.DataFrame, runs: np.ndarray, sessions: np.ndarray, window: int, min_periods: int) -> pd.DataFrame:
    """One ticker's momentum for each run on whose session it had a complete bar by then.

    ``versions`` has date, arrived and close (NaN for an incomplete delivery), in order of arrival for each date.
    """
    dates, column = np.unique(versions["date"].to_numpy("datetime64[D]"), return_inverse=True)
    known = np.full((len(runs), len(dates)), np.nan)
    first = np.searchsorted(runs, versions["arrived"].to_numpy("datetime64[D]"))
    for run, at, close in zip(first.tolist(), column.tolist(), versions["close"].tolist()):
        known[run:, at] = close
    at = np.minimum(np.searchsorted(dates, sessions), len(dates) - 1)
    last = known[np.arange(len(runs)), at]
    asked = (dates[at] == sessions) & ~np.isnan(last)
    known, last = known[asked], last[asked]
    seen = ~np.isnan(known) & (dates <= sessions[asked][:, None])
    x = np.cumsum(seen[:, ::-1], axis=1)[:, ::-1]  # 1 for the newest row
    use = seen & (x <= window)
    n = use.sum(axis=1)
    good = (n >= min_periods) & (np.where(use, known, 1.0).min(axis=1, initial=1.0) > 0)
    with np.errstate(all="ignore"):
        # Logs relative to the last close: a constant frame is exactly 0.
        y = np.where(use, np.log(np.where(use, known, 1.0) / last[:, None]), 0.0)
        x = np.where(use, -x + (n[:, None] + 1) / 2, 0.0)
        y = np.where(use, y - (y.sum(axis=1) / n)[:, None], 0.0)
        xx, xy, yy = (x * x).sum(axis=1), (x * y).sum(axis=1), (y * y).sum(axis=1)
        fit = np.where(yy == 0, 0.0, xy * xy / (xx * yy))
        score = (np.exp(PERIODS_PER_YEAR * xy / xx) - 1) * 100 * fit
    score = [float(s) if ok and np.isfinite(s) else None for s, ok in zip(score, good)]
    return pd.DataFrame({"run_date": runs[asked], "session": sessions[asked], "momentum": pd.Series(score, dtype=object)})


def momentum_as_known(feed: DataFrame, runs: DataFrame, window: int = 20, min_periods: int = 10) -> DataFrame:
    """Momentum on each run's session of every ticker with a bar there, from the deliveries up to the run day.

    ``runs`` has run_date and session, one row per calendar day; it is collected, since a year has 366.
    Output: tickr, run_date, session, momentum. A ticker has one row per bar and delivery day in a group.
    """
    days = sorted((r["run_date"], r["session"]) for r in runs.collect())
    run_dates, sessions = (np.array([d[i] for d in days], dtype="datetime64[D]") for i in (0, 1))
    arrived = exchange_date("fetched_at")
    rows = feed.select("tickr", exchange_date("t").alias("date"), arrived.alias("arrived"), "fetched_at", F.when(has_all_prices(), F.col("close")).alias("close"))
    versions = rows.repartition("tickr").groupBy("tickr", "date", "arrived").agg(F.max_by("close", "fetched_at").alias("close"))

    def score(pdf: pd.DataFrame) -> pd.DataFrame:
        out = scores_as_known(pdf.sort_values(["date", "arrived"]), run_dates, sessions, window, min_periods)
        out.insert(0, "tickr", pdf["tickr"].iloc[0])
        return out

    return versions.groupBy("tickr").applyInPandas(score, _SCORES)
