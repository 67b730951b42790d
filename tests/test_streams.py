"""Streams give the batch result for any split into micro-batches, also across a restart."""

import os
import tempfile

import pandas as pd
import pyarrow.parquet as pq

from marketfold.operators import bars
from marketfold.operators import momentum as mom
from marketfold.operators import orders as ords
from marketfold.sources.tables import SCHEMAS
from marketfold.streaming import bars as bar_streams
from marketfold.streaming import orders as order_streams

from compare import assert_same


def split_files(src: str, dst: str, order_col: str, parts: int, first: int = 0, last: int | None = None):
    """Write the table at ``src`` as ``parts`` files in ``order_col`` order (files first..last-1)."""
    t = pq.read_table(src).sort_by(order_col)
    n = t.num_rows
    last = parts if last is None else last
    os.makedirs(dst, exist_ok=True)
    for i in range(first, last):
        lo, hi = n * i // parts, n * (i + 1) // parts
        pq.write_table(t.slice(lo, hi - lo), os.path.join(dst, f"part-{i:03d}.parquet"))


def stream_of(spark, folder, name):
    return spark.readStream.schema(SCHEMAS[name]).option("maxFilesPerTrigger", 1).parquet(folder)


def test_bar_stream_equals_batch_across_restart(spark, data_dir):
    src = os.path.join(data_dir, "odd", "bar_feed.parquet")
    work = tempfile.mkdtemp(prefix="bar-stream-")
    feed_dir = os.path.join(work, "feed")
    out = os.path.join(work, "out")
    split_files(src, feed_dir, "fetched_at", 6, 0, 3)
    bar_streams.run_current_bars(spark, stream_of(spark, feed_dir, "bar_feed"), out)
    split_files(src, feed_dir, "fetched_at", 6, 3, 6)
    got = bar_streams.run_current_bars(spark, stream_of(spark, feed_dir, "bar_feed"), out)
    want = bars.current_deliveries(spark.read.parquet(src)).select(*bar_streams.BAR_COLUMNS)
    assert_same(got, want.toPandas(), "bar stream")


def test_latest_momentum_stream_equals_batch_across_restart(spark, data_dir):
    src = os.path.join(data_dir, "odd", "bar_feed.parquet")
    work = tempfile.mkdtemp(prefix="mom-stream-")
    feed_dir, out = os.path.join(work, "feed"), os.path.join(work, "out")
    split_files(src, feed_dir, "fetched_at", 5, 0, 2)
    bar_streams.run_latest_momentum(spark, stream_of(spark, feed_dir, "bar_feed"), out)
    split_files(src, feed_dir, "fetched_at", 5, 2, 5)
    table = bar_streams.run_latest_momentum(spark, stream_of(spark, feed_dir, "bar_feed"), out)
    got = table.select("tickr", "date", "close", "momentum")
    h = bars.bar_history(spark.read.parquet(src)).select("date", "tickr", "close")
    want = mom.latest_momentum(h).select("tickr", "date", "close", mom.F.col("momentum_20").alias("momentum"))
    assert_same(got, want.toPandas(), "momentum stream")


def test_order_stream_equals_batch_across_restart(spark, data_dir):
    src = os.path.join(data_dir, "odd", "order_updates.parquet")
    work = tempfile.mkdtemp(prefix="order-stream-")
    feed_dir = os.path.join(work, "events")
    split_files(src, feed_dir, "received_at", 5, 0, 3)
    out = os.path.join(work, "out")
    order_streams.run_order_state(spark, stream_of(spark, feed_dir, "order_updates"), out)
    split_files(src, feed_dir, "received_at", 5, 3, 5)
    table = order_streams.run_order_state(spark, stream_of(spark, feed_dir, "order_updates"), out)
    cols = ["order_id", "account_id", "status", "filled_qty", "filled_avg_price", "updated_at"]
    got = table.select(*cols)
    want = ords.current_orders(spark.read.parquet(src)).select(*cols)
    assert_same(got, want.toPandas(), "order stream")


def test_bars_are_stored_by_month():
    class Months(dict):
        writes = 0

        def iterator(self):
            return iter(list(self.items()))

        def updateValue(self, key, value):
            self.writes += 1
            self[key] = value

    state = bar_streams.LastBars(3)
    state.bars = Months()
    first = pd.DataFrame({"day": range(19723, 19783), "fetched": 1, "close": [float(i) for i in range(60)]})
    late = pd.DataFrame({"day": [19782, 19781, 19780], "fetched": [2, 0, 2], "close": [None, 7.0, 8.0]})
    list(state.handleInputRows(("A",), iter([first]), None))
    assert state.bars.writes == 2  # January and February
    (last,) = state.handleInputRows(("A",), iter([late]), None)
    assert last["day"].tolist() == [19779, 19780, 19781] and last["close"].tolist() == [56.0, 8.0, 58.0]
