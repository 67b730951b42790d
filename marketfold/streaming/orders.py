"""Streaming order state from the order event stream.

A streaming aggregation keyed by order id keeps the event with the latest ``event_at`` in the state store, so
late events of any age apply, an event older than the stored one is ignored and repeats change nothing. Each
micro-batch merges the orders it changed into the stored order table, so a batch that is written again after
a restart changes nothing.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketfold.sources.sinks import merge_latest, new_output_dir
from marketfold.sources.tables import read_table_stream

STATE_FIELDS = ("account_id", "status", "filled_qty", "filled_avg_price")


def read_order_stream(spark: SparkSession, root: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The order_updates table of ``root`` as a streaming DataFrame."""
    return read_table_stream(spark, root, "order_updates", max_files_per_trigger)


def current_order_state(stream: DataFrame) -> DataFrame:
    vals = [F.max_by(c, "event_at").alias(c) for c in STATE_FIELDS]
    return stream.groupBy("order_id").agg(*vals, F.max("event_at").alias("updated_at"))


def run_order_state(spark: SparkSession, stream: DataFrame, out_dir: str) -> DataFrame:
    """Stream events to completion into the order table under ``out_dir``; returns the table."""
    path = os.path.join(out_dir, "orders")

    def upsert(batch: DataFrame, batch_id: int) -> None:
        merge_latest(batch, path, ["order_id"], "updated_at", "updated_at")

    q = (
        current_order_state(stream)
        .writeStream.outputMode("update")
        .foreachBatch(upsert)
        .option("checkpointLocation", os.path.join(out_dir, "checkpoint_orders"))
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()
    return spark.read.parquet(path).select("order_id", *STATE_FIELDS, "updated_at")


def order_updates_stream(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Current order state after the whole event stream has been applied."""
    return run_order_state(spark, read_order_stream(spark, root), out_dir or new_output_dir(spark, "order-stream"))
