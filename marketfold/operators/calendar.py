"""Market calendar: session hours for every calendar day."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def market_hours(calendar: DataFrame, start=None, end=None) -> DataFrame:
    """One row per day from ``start`` to ``end``: is it a session, and its regular hours.

    Defaults span from 1 January of the calendar's first year to its last
    session. Closed days have NULL hours.
    """
    bounds = calendar.agg(
        (F.trunc(F.min("date"), "year") if start is None else F.lit(start).cast("date")).alias("s"),
        (F.max("date") if end is None else F.lit(end).cast("date")).alias("e"),
    )
    days = bounds.select(F.explode(F.sequence("s", "e")).alias("date"))
    cal = calendar.select("date", "open_time", "close_time", F.lit(True).alias("_s"))
    return days.join(F.broadcast(cal), "date", "left").select(
        "date",
        F.coalesce("_s", F.lit(False)).alias("is_session"),
        "open_time",
        "close_time",
    )


def month_end_sessions(calendar: DataFrame, year: int) -> DataFrame:
    """The last session of each month of ``year`` (column month_end)."""
    c = calendar.where(F.year("date") == year)
    return c.groupBy(F.trunc("date", "month")).agg(F.max("date").alias("month_end")).select("month_end")


def session_of_each_day(calendar: DataFrame, year: int) -> DataFrame:
    """Every calendar day of ``year`` from its first session on (run_date) with the latest session up to it."""
    first = F.greatest(F.min("date"), F.lit(f"{year}-01-01").cast("date"))
    days = calendar.where(F.year("date") == year).agg(F.explode(F.sequence(first, F.lit(f"{year}-12-31").cast("date"))).alias("run_date"))
    sessions = F.broadcast(calendar.select(F.col("date").alias("session")))
    return days.join(sessions, F.col("session") <= F.col("run_date")).groupBy("run_date").agg(F.max("session").alias("session"))
