import datetime as dt
import os
import subprocess
import sys
import tempfile

import duckdb
import pytest
from pyspark.sql import functions as F

from marketfold.plans import daily, market_data, quote_store, trading
from marketfold.sources.sinks import job_dir, merge_latest, replace_table, require_fields
from marketfold.sources.tables import SCHEMAS, read_table


def test_null_in_required_field_fails_the_write(spark):
    df = spark.createDataFrame([(dt.date(2024, 1, 2), "AAA", 1.0), (dt.date(2024, 1, 2), "BBB", None)],
                               "date date, tickr string, close double")
    path = os.path.join(tempfile.mkdtemp(prefix="sink-"), "t")
    with pytest.raises(Exception, match="required field close is NULL"):
        replace_table(require_fields(df, ["date", "tickr", "close"], "quotes"), path)


def test_second_write_replaces_the_first(spark, tmp_path):
    path = str(tmp_path / "t")
    replace_table(spark.range(10), path)
    replace_table(spark.read.parquet(path).where("id < 3"), path)  # from the table's own rows
    assert sorted(r.id for r in spark.read.parquet(path).collect()) == [0, 1, 2]
    assert duckdb.sql(f"SELECT count(*) FROM read_parquet('{path}/*.parquet')").fetchall() == [(3,)]


def test_a_failed_write_leaves_the_table_as_it_was(spark, tmp_path):
    path = str(tmp_path / "t")
    replace_table(spark.range(4), path)
    with pytest.raises(Exception, match="required field id is NULL"):
        replace_table(require_fields(spark.createDataFrame([(None,)], "id bigint"), ["id"], "t"), path)
    assert spark.read.parquet(path).count() == 4


ANOTHER_SESSION = """
import sys
from pyspark.sql import SparkSession
from marketfold.plans import trading
warehouse, checkpoints, root = sys.argv[1:]
spark = SparkSession.builder.master("local[2]").config(map={
    "spark.sql.warehouse.dir": warehouse, "spark.checkpoint.dir": checkpoints, "spark.sql.shuffle.partitions": "4",
    "spark.ui.enabled": "false"}).getOrCreate()
trading.order_tickets(spark, root)
"""


def test_another_session_replaces_the_same_table(spark, data_dir, tmp_path):
    root, warehouse = os.path.join(data_dir, "sf0.001"), spark.conf.get("spark.sql.warehouse.dir")
    path = os.path.join(job_dir(spark, "order-tickets", root), "order_tickets")
    replace_table(spark.range(5), path)
    package = os.path.dirname(os.path.dirname(daily.__file__))
    env = os.environ | {"PYTHONPATH": os.pathsep.join([os.path.dirname(package), os.environ.get("PYTHONPATH", "")])}
    subprocess.run([sys.executable, "-c", ANOTHER_SESSION, warehouse, str(tmp_path), root], check=True, env=env)
    stored = sorted(spark.read.parquet(path).collect())
    assert stored and stored == sorted(trading.order_tickets(spark, root).collect())


def test_refresh_twice_writes_the_same_tables(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    out = tempfile.mkdtemp(prefix="refresh-")
    first = daily.refresh_quotes(spark, root, out).collect()
    second = daily.refresh_quotes(spark, root, out).collect()
    assert sorted(first) == sorted(second)
    summary = {r["table_name"]: r for r in daily.load_summary(spark, root, out).collect()}
    assert summary["quotes_history"]["num_rows"] == len(first)
    assert summary["quotes_history"]["num_columns"] == 6


def test_merge_in_any_order(spark, tmp_path):
    path = str(tmp_path / "t")
    rows = lambda *r: spark.createDataFrame(r, "k int, v timestamp, x string")
    day = lambda month, day: dt.datetime(2024, month, day)
    late = rows((1, day(1, 3), "old"), (2, day(2, 9), "new"))
    merge_latest(late, path, ["k"], "v", "v")
    merge_latest(rows((1, day(2, 5), "a"), (2, day(1, 1), "b"), (2, day(2, 9), "equal")), path, ["k"], "v", "v")
    merge_latest(late, path, ["k"], "v", "v")
    merge_latest(late.limit(0), path, ["k"], "v", "v")
    # key 1 has left January, which is empty now
    assert sorted((r.k, r.x, r.month) for r in spark.read.parquet(path).collect()) == [(1, "a", "2024-02"), (2, "new", "2024-02")]


def first_part(spark, root, to, table, column, until):
    """A folder with the rows of one table that had arrived by a day."""
    read_table(spark, root, table).where(F.col(column) < until).write.mode("overwrite").parquet(os.path.join(to, f"{table}.parquet"))
    return to


def test_stored_tables_go_on_where_they_ended(spark, data_dir, tmp_path):
    root, half = os.path.join(data_dir, "odd"), str(tmp_path / "half")
    for job, table, column in ((market_data.bars_upsert, "bar_feed", "fetched_at"), (trading.order_state_merge, "order_updates", "received_at")):
        out = str(tmp_path / table)
        job(spark, first_part(spark, root, half, table, column, "2024-08-20"), out)
        again = sorted(job(spark, root, out).collect(), key=str)
        assert again == sorted(job(spark, root).collect(), key=str) == sorted(job(spark, root, out).collect(), key=str)


def test_quote_store_resumes_and_starts_afresh(spark, data_dir, tmp_path):
    root, out = os.path.join(data_dir, "odd"), str(tmp_path / "store")
    half = first_part(spark, root, str(tmp_path / "half"), "bar_feed", "fetched_at", "2024-08-20")
    store = lambda: sorted(map(tuple, spark.read.parquet(out + "/quotes").select("date", "tickr", "open", "high", "low", "close").collect()))
    quote_store.quotes_incremental_refresh(spark, half, out)
    assert store() == sorted(map(tuple, market_data.bar_history(spark, half).drop("volume", "fetched_at").collect()))
    runs = quote_store.quotes_incremental_refresh(spark, root, out, resume=True).collect()
    want = sorted(map(tuple, market_data.bar_history(spark, root).drop("volume", "fetched_at").collect()))
    assert store() == want
    assert sorted(quote_store.quotes_incremental_refresh(spark, root, out, resume=True).collect()) == sorted(runs)
    afresh = quote_store.quotes_incremental_refresh(spark, root, out).collect()
    assert store() == want and max(r.n_rows for r in afresh) == max(r.n_rows for r in runs)
    quote_store.quotes_incremental_refresh(spark, half, out)
    assert len(store()) < len(want)


def test_a_session_that_loses_all_its_bars(spark, tmp_path):
    at = lambda month, day: dt.datetime(2024, month, day, 12)
    feed = spark.createDataFrame(
        [("A", at(1, 3), 1.0, 1.0, 1.0, 1.0, 1, 1, at(1, 4)), ("A", at(1, 4), 1.0, 1.0, 1.0, 1.0, 1, 1, at(1, 5)),
         ("A", at(1, 3), 1.0, 1.0, 1.0, None, 1, 2, at(3, 1))], SCHEMAS["bar_feed"])
    feed.write.parquet(str(tmp_path / "bar_feed.parquet"))
    runs = sorted(map(tuple, quote_store.quotes_incremental_refresh(spark, str(tmp_path), str(tmp_path / "out")).collect()))
    assert [r[1:] for r in runs] == [(2, 2, 0, 0, 2, 2), (1, 0, 0, 1, 1, 1)]
    assert [str(r.date) for r in spark.read.parquet(str(tmp_path / "out/quotes")).collect()] == ["2024-01-04"]


def test_a_closed_day_takes_the_session_before_it(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    assert daily.last_session(spark, root, "2024-12-25") == "2024-12-24"
    assert daily.last_session(spark, root, "2024-12-24") == "2024-12-24"
