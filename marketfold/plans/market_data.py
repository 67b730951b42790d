"""Jobs over the bar feed: validated history, audits, quarantine, exports.

Each job takes the session and the folder holding the input tables and
returns a DataFrame; jobs that also write tables take an output folder.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketfold.functions.dates import exchange_date, format_date
from marketfold.operators import bars
from marketfold.sources.sinks import (
    job_dir, merge_latest, new_output_dir, replace_table, require_fields, shared_dir, stored_table,
)
from marketfold.sources.tables import read_table


def history(spark: SparkSession, root: str) -> DataFrame:
    """The validated daily history of the feed in ``root``."""
    return bars.bar_history(read_table(spark, root, "bar_feed"))


def plausible_history(hist: DataFrame) -> DataFrame:
    """The history without suspect closes: date, tickr and close, the input of risk estimates."""
    return bars.flag_suspect_closes(hist.select("date", "tickr", "close")).where("reason IS NULL").drop("reason")


def bar_history(spark: SparkSession, root: str) -> DataFrame:
    """One current, complete bar per ticker and session over the whole feed."""
    return history(spark, root)


def history_scan(spark: SparkSession, root: str) -> DataFrame:
    """Date, ticker and close of the validated history: the input of every signal."""
    return history(spark, root).select("date", "tickr", "close")


def history_sorted(spark: SparkSession, root: str) -> DataFrame:
    """The date, ticker and close history ordered by date, then ticker."""
    return history_scan(spark, root).orderBy("date", "tickr")


def latest_date(spark: SparkSession, root: str) -> DataFrame:
    """The latest session date of the whole validated history (one row)."""
    return history(spark, root).agg(F.max("date").alias("date"))


def lookback_range(spark: SparkSession, root: str, as_of: str = "2024-12-31",
                   lookback_days: int = 30) -> DataFrame:
    """Validated bars dated from ``as_of - lookback_days`` to ``as_of`` (calendar days)."""
    h = bars.bar_history(bars.feed_window(read_table(spark, root, "bar_feed"), as_of, lookback_days))
    return bars.lookback_window(h, as_of, lookback_days).select(
        "date", "tickr", "open", "high", "low", "close"
    )


def latest_quotes(spark: SparkSession, root: str) -> DataFrame:
    """Bars on the latest date of the whole history.

    Only a ticker's newest bar can be on that date. These few rows are
    checkpointed, so the feed is read once and not again for the date.
    """
    shared_dir(spark)
    newest = bars.last_n_bars(history(spark, root), 1).checkpoint()
    return bars.latest_cross_section(newest).select("date", "tickr", "open", "high", "low", "close")


def last_n_bars(spark: SparkSession, root: str, n: int = 200) -> DataFrame:
    """The newest ``n`` bars of every ticker (the broker's per-request bar limit)."""
    h = history(spark, root)
    return bars.last_n_bars(h, n).select("date", "tickr", "open", "high", "low", "close")


def suspect_closes(spark: SparkSession, root: str) -> DataFrame:
    """Stored bars whose close can't be a real price: not positive, or a lone spike."""
    flagged = bars.flag_suspect_closes(history(spark, root))
    return flagged.where(F.col("reason").isNotNull()).select("tickr", "date", "close", "reason")


def bar_corrections(spark: SparkSession, root: str) -> DataFrame:
    """Bars delivered several times with different values: first and current close."""
    return bars.bar_corrections(read_table(spark, root, "bar_feed"))


def late_bars(spark: SparkSession, root: str, min_lag_days: int = 1) -> DataFrame:
    """Bars first delivered ``min_lag_days`` or more after their session."""
    return bars.late_bars(read_table(spark, root, "bar_feed"), min_lag_days)


def missing_sessions(spark: SparkSession, root: str) -> DataFrame:
    """Sessions inside each ticker's listing span with no delivery."""
    return bars.missing_sessions(
        read_table(spark, root, "bar_feed"), read_table(spark, root, "market_calendar")
    )


def bars_resample(spark: SparkSession, root: str, timeframe: str = "week") -> DataFrame:
    """Weekly (or monthly) bars per ticker from the validated daily history."""
    return bars.resample_bars(history(spark, root), timeframe)


def quotes_validate(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Bars whose current delivery misses a price; written to a quarantine table.

    Returns the quarantine as written.
    """
    out = out_dir or job_dir(spark, "quarantine", root)
    q = bars.quarantined_bars(read_table(spark, root, "bar_feed"))
    return spark.read.parquet(replace_table(q, os.path.join(out, "quarantine")))


def quotes_export(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """The history in the warehouse's six-field form with a 'YYYY-MM-DD' date.

    The write fails on any NULL field. Returns the export as written.
    """
    out = out_dir or job_dir(spark, "quotes-export", root)
    q = bars.to_quotes(history(spark, root)).withColumn("date", format_date("date"))
    q = require_fields(q, list(bars.QUOTE_FIELDS), "quotes_export")
    return spark.read.parquet(replace_table(q, os.path.join(out, "quotes_export")))


def bars_upsert(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Merge the feed into a stored bar table, one quarter of arrivals after the other; returns the table.

    A delivery replaces a stored bar if it was fetched later. With ``out_dir`` the table there is brought up to
    date from what was fetched since its newest delivery; without it a new table is built.
    """
    path = os.path.join(out_dir or new_output_dir(spark, "bars-upsert"), "bars")
    feed = read_table(spark, root, "bar_feed").withColumn("date", exchange_date("t"))
    stored = stored_table(spark, path)
    mark = stored.agg(F.max("fetched_at")).first()[0] if stored else None
    if mark:
        feed = feed.where(F.col("fetched_at") >= F.lit(mark))
    quarter = F.trunc(exchange_date("fetched_at"), "quarter")
    for (batch,) in feed.select(quarter.alias("quarter")).distinct().orderBy("quarter").collect():
        rows = feed.where(quarter == F.lit(batch)).select("date", "tickr", *bars.BAR_FIELDS, "request_id", "fetched_at")
        merge_latest(rows, path, ["tickr", "date"], "fetched_at", "date")
    return spark.read.parquet(path).select("date", "tickr", *bars.BAR_FIELDS, "request_id", "fetched_at")
