"""Typed readers for the input tables.

Every table is read with an explicit schema so that a file with a drifting or
missing column fails at the scan instead of deep inside a job, and so that
streaming reads (which cannot infer) share the same definition.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_S, _D, _L, _I, _B = T.StringType(), T.DoubleType(), T.LongType(), T.IntegerType(), T.BooleanType()
_TS, _DT = T.TimestampType(), T.DateType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SCHEMAS: dict[str, T.StructType] = {
    # Daily bars as the broker delivered them; one row per delivery.
    "bar_feed": _schema(
        ("tickr", _S), ("t", _TS), ("open", _D), ("high", _D), ("low", _D), ("close", _D),
        ("volume", _L), ("request_id", _L), ("fetched_at", _TS),
    ),
    "asset_list": _schema(
        ("tickr", _S), ("asset_id", _S), ("name", _S), ("exchange", _S), ("asset_class", _S),
        ("status", _S), ("tradable", _B), ("shortable", _B), ("marginable", _B),
        ("fractionable", _B),
    ),
    "broker_accounts": _schema(
        ("account_id", _L), ("account_number", _S), ("status", _S), ("currency", _S),
        ("cash", _D), ("buying_power", _D), ("portfolio_id", _L), ("trading_blocked", _B),
        ("account_blocked", _B), ("created_at", _TS),
    ),
    "portfolio_specs": _schema(
        ("portfolio_id", _L), ("name", _S), ("as_of", _DT), ("ptf_size", _I),
        ("portfolio_value", _D), ("exchanges", T.ArrayType(_S)), ("created_at", _TS),
    ),
    "universe_members": _schema(("portfolio_id", _L), ("tickr", _S), ("added_at", _TS)),
    "holdings": _schema(
        ("account_id", _L), ("tickr", _S), ("qty", _S), ("side", _S), ("market_value", _S),
        ("avg_entry_price", _S), ("snapshot_at", _TS),
    ),
    "order_updates": _schema(
        ("order_id", _L), ("client_order_id", _S), ("account_id", _L), ("tickr", _S),
        ("side", _S), ("order_type", _S), ("time_in_force", _S), ("qty", _L),
        ("limit_price", _D), ("stop_price", _D), ("status", _S), ("filled_qty", _L),
        ("filled_avg_price", _D), ("event_at", _TS), ("received_at", _TS),
    ),
    "market_calendar": _schema(
        ("date", _DT), ("open_time", _S), ("close_time", _S), ("session_open", _S),
        ("session_close", _S),
    ),
}

TABLES = tuple(SCHEMAS)


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` under folder ``root``."""
    return os.path.join(root, f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` from folder ``root`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))


def _is_directory(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getFileStatus(p).isDirectory()


def read_table_stream(spark: SparkSession, root: str, name: str,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Table ``name`` of ``root`` as a streaming DataFrame with its declared schema.

    A table stored as a folder of files streams its folder; a table stored as a
    single file streams its parent folder filtered to that file name.
    """
    r = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        r = r.option("maxFilesPerTrigger", max_files_per_trigger)
    path = table_path(root, name)
    if _is_directory(spark, path):
        return r.parquet(path)
    return r.option("pathGlobFilter", os.path.basename(path)).parquet(root)
