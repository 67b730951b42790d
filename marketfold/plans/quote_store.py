"""A stored quote history that each run brings up to date from new deliveries only.

Beside the quotes lies a log with one row per run. It says how far the feed has been read and what the run
changed, so the next run starts where the last one ended. A run that was stopped before its log row was
written is simply done again: applying the same deliveries twice changes nothing.
"""

from __future__ import annotations

import datetime
import os
from zoneinfo import ZoneInfo

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketfold.functions.dates import EXCHANGE_TZ, exchange_date
from marketfold.operators.bars import PRICE_FIELDS, QUOTE_FIELDS, has_all_prices
from marketfold.sources.sinks import job_dir, new_output_dir, replace_partitions, replace_table, stored_table
from marketfold.sources.tables import read_table

LOG = (
    "month date, n_deliveries bigint, n_added bigint, n_changed bigint, n_removed bigint, n_sessions bigint, "
    "n_rows bigint, read_until timestamp"
)


def changed_quotes(deliveries: DataFrame, stored: DataFrame) -> DataFrame:
    """What new deliveries do to the stored quotes: one row per delivered bar.

    Columns: the quote fields, n_deliveries (exact repeats once) and change: 'added', 'changed', 'removed'
    (the newest delivery lacks a price) or NULL.
    """
    once = deliveries.withColumn("date", exchange_date("t")).dropDuplicates(["tickr", "t", "fetched_at"])
    newest = once.groupBy("tickr", "date").agg(
        *(F.max_by(c, "fetched_at").alias(c) for c in PRICE_FIELDS), F.count("*").alias("n_deliveries")
    )
    old = stored.select("tickr", "date", *(F.col(c).alias(f"old_{c}") for c in PRICE_FIELDS))
    same = F.lit(True)
    for c in PRICE_FIELDS:
        same = same & (F.col(c) == F.col(f"old_{c}"))
    known = F.col("old_close").isNotNull()
    change = F.when(has_all_prices(), F.when(~known, "added").when(~same, "changed")).when(known, "removed")
    return newest.join(old, ["tickr", "date"], "left").select(*QUOTE_FIELDS, "n_deliveries", change.alias("change"))


def update_quotes(spark: SparkSession, feed: DataFrame, path: str, month: datetime.date) -> None:
    """Apply the deliveries fetched in ``month`` (from its first day, New York time) to the quotes under ``path``.

    Rows up to the last run's mark are skipped. Only the sessions with a changed bar are rewritten.
    """
    quotes, log = os.path.join(path, "quotes"), os.path.join(path, "runs")
    start, end = (datetime.datetime(d.year, d.month, 1, tzinfo=ZoneInfo(EXCHANGE_TZ)) for d in (month, month + datetime.timedelta(31)))
    runs = stored_table(spark, log)
    last = runs.orderBy(F.desc("read_until")).first() if runs else None
    if last and last["month"] > month:
        return
    same_month = last and last["month"] == month
    arrived = F.col("fetched_at") > F.lit(last["read_until"]) if same_month else F.col("fetched_at") >= F.lit(start)
    new = feed.where(arrived & (F.col("fetched_at") < F.lit(end)))
    schema = feed.withColumn("date", exchange_date("t")).select(*QUOTE_FIELDS).schema
    stored = spark.read.schema(schema).parquet(quotes) if last else spark.createDataFrame([], schema)

    scratch = new_output_dir(spark, "quote-changes")
    changed_quotes(new, stored).write.parquet(scratch)
    changes = spark.read.parquet(scratch)
    count = lambda kind: F.count_if(F.col("change") == kind)
    session = F.when(F.col("change").isNotNull(), F.col("date"))
    done = changes.agg(
        F.coalesce(F.sum("n_deliveries"), F.lit(0)), count("added"), count("changed"), count("removed"), F.collect_set(session)
    ).first()
    if not done[0]:
        return
    sessions = done[4]
    if sessions or not last:
        applied = changes.where("change IS NOT NULL")
        rest = stored.where(F.col("date").isin(sessions)).join(applied.select("tickr", "date"), ["tickr", "date"], "left_anti")
        rows = rest.select(*QUOTE_FIELDS).unionByName(applied.where("change != 'removed'").select(*QUOTE_FIELDS))
        if last:
            replace_partitions(rows, quotes, "date", sessions)
        else:
            rows.repartition("date").write.partitionBy("date").mode("overwrite").parquet(quotes)
    mark = new.agg(F.max("fetched_at")).first()[0]
    n_rows = (last["n_rows"] if last else 0) + done[1] - done[3]
    row = spark.createDataFrame([(month, *done[:4], len(sessions), n_rows, mark)], LOG)
    row.coalesce(1).write.mode("append").parquet(log)


def quotes_incremental_refresh(spark: SparkSession, root: str, out_dir: str | None = None, resume: bool = False) -> DataFrame:
    """Bring a stored quote history up to date month by month; returns one row per run.

    Each run reads the deliveries fetched in its month. Without ``resume`` the first run replaces the old
    store; with it, runs go on where the log ends. ``<out_dir>/quotes`` holds the quotes, by date.
    """
    path = out_dir or job_dir(spark, "quote-store", root)
    feed = read_table(spark, root, "bar_feed")
    if not resume:
        replace_table(spark.createDataFrame([], LOG), os.path.join(path, "runs"))
    # A feed has twelve months a year.
    months = feed.select(F.trunc(exchange_date("fetched_at"), "month").alias("month")).distinct().orderBy("month").collect()
    for month, in months:
        update_quotes(spark, feed, path, month)
    return spark.read.schema(LOG).parquet(os.path.join(path, "runs")).drop("read_until")
