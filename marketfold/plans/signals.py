"""Momentum jobs: per-bar scores, latest-date screens, daily ranks and research tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketfold.operators import momentum as mom
from marketfold.operators.as_known import momentum_as_known
from marketfold.operators.asof import asof_lookup
from marketfold.operators.bars import flag_suspect_closes
from marketfold.operators.calendar import month_end_sessions, session_of_each_day
from marketfold.plans.market_data import history, plausible_history
from marketfold.sources.tables import read_table


def rolling_regression(spark: SparkSession, root: str, window: int = 20, min_periods: int = 10) -> DataFrame:
    """Per bar: rows used, slope and fit of the trailing log-price regression."""
    h = history(spark, root).select("date", "tickr", "close")
    return mom.rolling_regression(h, window, min_periods)


def momentum_score(spark: SparkSession, root: str, window: int = 20, min_periods: int = 10) -> DataFrame:
    """Momentum of every bar on its own date."""
    h = history(spark, root).select("date", "tickr", "close")
    return mom.momentum_score(h, window, min_periods)


def latest_screen(h: DataFrame, windows: Sequence[tuple[int, int]], k: int) -> DataFrame:
    """Top-k tickers on the latest history date D for each (window, min_periods).

    Candidates are tickers with a bar on D: a ticker's newest bar is on D exactly
    when it is a candidate, so each candidate is scored from its own last rows.
    """
    newest = mom.latest_momentum(h, windows)
    # D is the newest of the tickers' newest dates: one row, taken from the
    # per-ticker result instead of a second pass over the history.
    d = newest.agg(F.max("date").alias("_D"))
    last = newest.join(F.broadcast(d), F.col("date") == F.col("_D"))
    scores = F.array(*[
        F.struct(F.lit(w).cast("int").alias("window"), F.lit(m).cast("int").alias("min_periods"),
                 F.col(f"momentum_{w}").alias("momentum"))
        for w, m in windows
    ])
    out = last.select("tickr", "date", F.inline(scores))
    return mom.top_k(out, ["window"], k)


def momentum_top10(spark: SparkSession, root: str, window: int = 20, min_periods: int = 10,
                   k: int = 10) -> DataFrame:
    """The ``k`` strongest tickers on the latest date of the whole history."""
    h = history(spark, root).select("date", "tickr", "close")
    return latest_screen(h, [(window, min_periods)], k).select("rank", "tickr", "date", "momentum")


def momentum_parameter_sweep(
    spark: SparkSession, root: str, windows: Sequence[int] = (10, 20, 60, 120, 250), k: int = 10
) -> DataFrame:
    """The latest-date top ten for each window length W (min_periods = W / 2)."""
    h = history(spark, root).select("date", "tickr", "close")
    grid = [(w, w // 2) for w in windows]
    return latest_screen(h, grid, k).select("window", "min_periods", "rank", "tickr", "momentum")


def momentum_rank_daily(spark: SparkSession, root: str, window: int = 20, min_periods: int = 10) -> DataFrame:
    """Every bar's momentum and its rank among all tickers with a bar that date."""
    h = history(spark, root).select("date", "tickr", "close")
    return mom.daily_ranks(mom.momentum_score(h, window, min_periods))


def momentum_quantiles(spark: SparkSession, root: str, window: int = 20, min_periods: int = 10) -> DataFrame:
    """Approximate deciles and median of each session's momentum scores."""
    h = history(spark, root).select("date", "tickr", "close")
    return mom.daily_quantiles(mom.momentum_score(h, window, min_periods))


def monthly_top_momentum(spark: SparkSession, root: str, year: int = 2024, k: int = 10,
                         window: int = 20, min_periods: int = 10) -> DataFrame:
    """Top ``k`` tickers on each month-end session of ``year``, without look-ahead.

    Only the month-end bars are scored, each from the rows dated on or before
    it, so later rows never reach an earlier screen. The month-end list has
    twelve rows and is broadcast.
    """
    h = history(spark, root).select("date", "tickr", "close")
    ends = month_end_sessions(read_table(spark, root, "market_calendar"), year)
    requests = h.join(F.broadcast(ends), F.col("date") == F.col("month_end")).select("tickr", "date")
    scored = mom.momentum_at(h, requests, window, min_periods).withColumnRenamed("date", "month_end")
    return mom.top_k(scored, ["month_end"], k).select("month_end", "rank", "tickr", "momentum")


def daily_picks_as_known(spark: SparkSession, root: str, year: int = 2024, k: int = 10,
                         window: int = 20, min_periods: int = 10) -> DataFrame:
    """The ``k`` picks of every calendar day of ``year``, from the deliveries that had arrived by then.

    ``final_rank`` is where the same ticker ranks on that session today; later deliveries change only that.
    """
    feed = read_table(spark, root, "bar_feed")
    runs = session_of_each_day(read_table(spark, root, "market_calendar"), year)
    picks = mom.top_k(momentum_as_known(feed, runs, window, min_periods), ["run_date"], k)
    final = momentum_rank_daily(spark, root, window, min_periods)
    final = final.select(F.col("date").alias("session"), "tickr", F.col("rank").alias("final_rank"))
    return picks.join(final, ["session", "tickr"], "left").select(
        "run_date", "session", "rank", "tickr", "momentum", "final_rank"
    )


def momentum_decile_returns(spark: SparkSession, root: str, ahead: int = 20, window: int = 20,
                            min_periods: int = 10) -> DataFrame:
    """Each session's tickers by score decile (10 is the strongest), with their return ``ahead`` rows later.

    Bars without a score or a later row are left out, and so are those where either close is suspect.
    """
    scored = mom.momentum_score(history(spark, root).select("date", "tickr", "close"), window, min_periods)
    later = Window.partitionBy("tickr").orderBy("date")
    bars = flag_suspect_closes(scored).withColumns({
        "later_close": F.lead("close", ahead).over(later), "later_reason": F.lead("reason", ahead).over(later),
    }).where("momentum IS NOT NULL AND later_close IS NOT NULL AND reason IS NULL AND later_reason IS NULL")
    # A date has one row per ticker, which bounds what one task orders.
    place = F.row_number().over(Window.partitionBy("date").orderBy("momentum", "tickr"))
    n = F.count("*").over(Window.partitionBy("date"))
    decile = F.floor((10 * place + n - 1) / n).cast("int")
    returns = bars.select("date", decile.alias("decile"), (F.col("later_close") / F.col("close") - 1).alias("ret"))
    return returns.groupBy("date", "decile").agg(
        F.count("*").alias("n_tickers"), F.avg("ret").alias("mean_return"), F.median("ret").alias("median_return")
    )


def momentum_walk_forward(spark: SparkSession, root: str, year: int = 2024, k: int = 10,
                          windows: Sequence[int] = (10, 20, 60, 120, 250)) -> DataFrame:
    """Each month-end's picks by every momentum window, what they earned by the next one, and the window to choose.

    The chosen window is the one whose picks earned most in the months before, so it never looks ahead.
    """
    closes = plausible_history(history(spark, root))
    # Twelve month-ends and a few windows: their order is worked out over a few dozen rows.
    ends = month_end_sessions(read_table(spark, root, "market_calendar"), year)
    ends = ends.select("month_end", F.lead("month_end").over(Window.orderBy("month_end")).alias("next_end"))
    scored = mom.momentum_on(closes, ends.select("month_end"), [(w, w // 2) for w in windows])
    scored = scored.join(F.broadcast(ends), F.col("date") == F.col("month_end"))
    each = F.explode(F.array(*(F.struct(F.lit(w).alias("window"), F.col(f"momentum_{w}").alias("momentum")) for w in windows)))
    scored = scored.select("tickr", "month_end", "next_end", "close", each.alias("_s")).select("*", "_s.*").drop("_s")
    picks = mom.top_k(scored.where("momentum IS NOT NULL"), ["month_end", "window"], k)
    later = asof_lookup(closes, picks.where("next_end IS NOT NULL"), ["tickr"], "date", "next_end", ["close"])
    later = later.select("tickr", "next_end", F.col("close").alias("next_close"))
    earned = picks.join(later, ["tickr", "next_end"], "left").groupBy("month_end", "window").agg(
        F.sort_array(F.collect_list(F.struct("rank", "tickr")))["tickr"].alias("tickers"),
        F.avg(F.col("next_close") / F.col("close") - 1).alias("next_return"),
    )
    before = Window.partitionBy("window").orderBy("month_end").rowsBetween(Window.unboundedPreceding, -1)
    earned = earned.withColumn("past_return", F.avg("next_return").over(before))
    best = F.row_number().over(Window.partitionBy("month_end").orderBy(F.desc_nulls_last("past_return"), "window"))
    return earned.withColumn("chosen", (best == 1) & F.col("past_return").isNotNull())
