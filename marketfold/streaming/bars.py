"""Streaming ingestion of the bar feed.

``bar_feed_stream``: a streaming aggregation keyed by bar (tickr, session date) keeps the delivery with the
latest ``fetched_at`` in Spark's state store. Each micro-batch merges the bars it changed into the stored
current-bar table.

``momentum_latest_stream``: the state is one map per ticker, from month to its current bars. When bars of a
ticker arrive, its last bars leave the state, are scored, and replace the ticker's row in the stored
latest-momentum table. No stored bar is ever read again.

Late bars and corrections of any age apply, and repeats change nothing, so the result is the same for any
split of the stream into micro-batches. A restart goes on from the checkpoint; a batch that is written
again replaces its own rows.
"""

from __future__ import annotations

import os
import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

from marketfold.functions.dates import exchange_date
from marketfold.operators import bars
from marketfold.operators import momentum as mom
from marketfold.sources.sinks import merge_latest, new_output_dir, replace_table, stored_table
from marketfold.sources.tables import read_table_stream

# The state processor runs in Python workers: ship this module's code with the task.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

BAR_COLUMNS = ["date", "tickr", "open", "high", "low", "close", "volume", "fetched_at"]
# One stored bar: its day since 1970, close (NaN if a price is missing) and time of delivery.
_BAR = np.dtype([("day", "<i8"), ("fetched", "<i8"), ("close", "<f8")])
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def read_feed_stream(spark: SparkSession, root: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The bar_feed table of ``root`` as a streaming DataFrame."""
    return read_table_stream(spark, root, "bar_feed", max_files_per_trigger)


def current_bars(stream: DataFrame) -> DataFrame:
    """Stateful aggregation: the latest-fetched delivery of every bar seen so far."""
    d = stream.withColumn("date", exchange_date("t"))
    vals = [F.max_by(c, "fetched_at").alias(c) for c in bars.BAR_FIELDS]
    return d.groupBy("tickr", "date").agg(*vals, F.max("fetched_at").alias("fetched_at"))


def run_current_bars(spark: SparkSession, stream: DataFrame, out_dir: str) -> DataFrame:
    """Stream ``stream`` to completion into the current-bar table under ``out_dir``; returns the table."""
    path = os.path.join(out_dir, "current_bars")

    def upsert(batch: DataFrame, batch_id: int) -> None:
        merge_latest(batch.select(*BAR_COLUMNS), path, ["tickr", "date"], "fetched_at", "date")

    q = (
        current_bars(stream)
        .writeStream.outputMode("update")
        .foreachBatch(upsert)
        .option("checkpointLocation", os.path.join(out_dir, "checkpoint_bars"))
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()
    return spark.read.parquet(path).select(*BAR_COLUMNS)


def latest_deliveries(bars: np.ndarray) -> np.ndarray:
    """The bar that was fetched last of each day, by day."""
    bars = bars[np.lexsort((bars["fetched"], bars["day"]))]
    return bars[np.append(bars["day"][1:] != bars["day"][:-1], True)]


class LastBars(StatefulProcessor):
    """Keeps a ticker's current bars and emits its newest complete ones whenever some arrive.

    The state is read and written a month of bars at a time, since each access costs far more than a bar.
    """

    def __init__(self, window: int):
        self.window = window

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.bars = handle.getMapState("bars", "month int", "bars binary")

    def handleInputRows(self, key: tuple, rows: Iterator[pd.DataFrame], timerValues: object) -> Iterator[pd.DataFrame]:
        stored = {month: np.frombuffer(bars, _BAR) for (month,), (bars,) in self.bars.iterator()}
        for part in rows:
            new = np.empty(len(part), _BAR)
            for name in _BAR.names:
                new[name] = part[name]
            months = new["day"].astype("datetime64[D]").astype("datetime64[M]").astype(int)
            for month in np.unique(months).tolist():
                bars = latest_deliveries(np.append(stored.get(month, new[:0]), new[months == month]))
                self.bars.updateValue((month,), (bars.tobytes(),))
                stored[month] = bars
        bars = np.concatenate([stored[month] for month in sorted(stored)])
        last = bars[~np.isnan(bars["close"])][-self.window :]
        days, closes = (last["day"], last["close"]) if len(last) else ([None], [None])
        yield pd.DataFrame({"tickr": key[0], "day": pd.array(days, "Int64"), "close": pd.Series(closes, dtype="float64")})

    def close(self) -> None:
        pass


def last_bars(stream: DataFrame, window: int) -> DataFrame:
    """The newest ``window`` complete bars of each ticker that a micro-batch touches; one row of NULLs if it has none."""
    close = F.when(bars.has_all_prices(), F.col("close"))
    day, fetched = F.unix_date(exchange_date("t")).cast("bigint"), F.unix_micros("fetched_at")
    rows = stream.select("tickr", day.alias("day"), close.alias("close"), fetched.alias("fetched"))
    last = rows.groupBy("tickr").transformWithStateInPandas(
        LastBars(window), outputStructType="tickr string, day bigint, close double", outputMode="Update", timeMode="None"
    )
    return last.select("tickr", F.date_from_unix_date(F.col("day").cast("int")).alias("date"), "close")


def run_latest_momentum(spark: SparkSession, stream: DataFrame, out_dir: str, window: int = mom.DEFAULT_WINDOW,
                        min_periods: int = mom.DEFAULT_MIN_PERIODS) -> DataFrame:
    """Stream bars to completion and keep each ticker's latest score in a table; returns the table."""
    path = os.path.join(out_dir, "latest_momentum")

    def rescore(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        last = mom.latest_momentum(batch.where("date IS NOT NULL"), [(window, min_periods)])
        last = last.withColumnRenamed(f"momentum_{window}", "momentum")
        old = stored_table(spark, path)
        if old:  # one row per ticker
            last = old.join(batch.select("tickr").distinct(), "tickr", "left_anti").unionByName(last)
        replace_table(last, path)
        batch.unpersist()

    before = spark.conf.get("spark.sql.streaming.stateStore.providerClass")
    spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB)  # the store that keeps maps
    try:
        q = (
            last_bars(stream, window)
            .writeStream.outputMode("update")
            .foreachBatch(rescore)
            .option("checkpointLocation", os.path.join(out_dir, "checkpoint_momentum"))
            .trigger(availableNow=True)
            .start()
        )
    finally:
        spark.conf.set("spark.sql.streaming.stateStore.providerClass", before)
    q.awaitTermination()
    return spark.read.parquet(path)


def bar_feed_stream(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Ingest the feed as a stream; return the current-bar table after the whole feed."""
    return run_current_bars(spark, read_feed_stream(spark, root), out_dir or new_output_dir(spark, "bar-stream"))


def momentum_latest_stream(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Each ticker's latest date, close and momentum after the whole feed has streamed."""
    table = run_latest_momentum(spark, read_feed_stream(spark, root), out_dir or new_output_dir(spark, "momentum-stream"))
    return table.select("tickr", "date", "close", "momentum")
