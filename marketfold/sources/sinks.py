"""Validated table sinks, replaced or brought up to date in place, and scratch locations.

A stored table is a plain Parquet folder at a place that never changes, so any program can read it. Rerunning
a job replaces its tables and never appends. Rows are complete before a table is touched: a job that fails
leaves it as it was.
"""

from __future__ import annotations

import hashlib
import os
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for lineage cuts and job outputs.

    This is the session's checkpoint folder (``spark.checkpoint.dir``). A session
    on a cluster must have one; on a single machine a folder under the SQL
    warehouse takes its place.
    """
    sc = spark.sparkContext
    path = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        if not sc.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        path = os.path.join(warehouse, "_marketfold_checkpoints")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(path)
    return path


def new_output_dir(spark: SparkSession, prefix: str) -> str:
    """A fresh, uniquely named folder under the shared folder for one job run."""
    return os.path.join(shared_dir(spark), f"{prefix}-{uuid.uuid4().hex[:12]}")


def job_dir(spark: SparkSession, job: str, root: str) -> str:
    """The folder under the SQL warehouse that a job on one input folder always writes to, in every session."""
    warehouse = spark.conf.get("spark.sql.warehouse.dir")
    return os.path.join(warehouse, "marketfold", f"{job}-{hashlib.sha256(root.encode()).hexdigest()[:12]}")


def require_fields(df: DataFrame, fields: list[str], table: str) -> DataFrame:
    """Fail the job if any of ``fields`` is NULL in any row; columns pass through.

    The check is part of the projection, so it runs inside the write and costs no
    extra pass over the data.
    """
    cols = []
    for name in df.columns:
        c = F.col(name)
        if name in fields:
            c = F.when(
                c.isNull(), F.raise_error(F.lit(f"{table}: required field {name} is NULL"))
            ).otherwise(c).alias(name)
        cols.append(c)
    return df.select(*cols)


def replace_table(df: DataFrame, path: str) -> str:
    """Make ``df`` the whole table at ``path``; returns the path.

    The rows are written to scratch first, so ``df`` may read the table itself, and a row that fails a
    check leaves the old table in place.
    """
    staged = new_output_dir(df.sparkSession, "staged")
    df.write.parquet(staged)
    df.sparkSession.read.schema(df.schema).parquet(staged).write.mode("overwrite").parquet(path)
    return path


def stored_table(spark: SparkSession, path: str) -> DataFrame | None:
    """The table at ``path``, or None before its first write."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as e:
        if e.getCondition() == "PATH_NOT_FOUND":
            return None
        raise


def replace_partitions(df: DataFrame, path: str, column: str, touched: list) -> None:
    """Make the rows of ``df`` the only ones that the table at ``path`` has for the ``touched`` values of ``column``.

    Other partitions aren't read or written. ``df`` may read the table itself, since it is written to scratch first.
    """
    spark = df.sparkSession
    staged = new_output_dir(spark, "staged")
    df.write.parquet(staged)
    rows = spark.read.schema(df.schema).parquet(staged)
    rows.repartition(column).write.partitionBy(column).option("partitionOverwriteMode", "dynamic").mode("overwrite").parquet(path)
    filled = {r[0] for r in rows.select(column).distinct().collect()}
    for value in set(touched) - filled:  # partitions that lost their last row
        rows.drop(column).limit(0).write.mode("overwrite").parquet(f"{path}/{column}={value}")


def merge_latest(rows: DataFrame, path: str, key: list[str], version: str, month_of: str) -> None:
    """Merge ``rows`` into the table at ``path``, which keeps the row with the greatest ``version`` per key.

    An equal or earlier version changes nothing, so rows may arrive in any order and more than once. The table is
    partitioned by the month of column ``month_of``; only the months of new rows, and those that hold earlier
    versions of them, are rewritten.
    """
    spark = rows.sparkSession
    scratch = new_output_dir(spark, "merge")
    rows.withColumn("month", F.date_format(month_of, "yyyy-MM")).write.parquet(scratch)
    new = spark.read.parquet(scratch)
    old = spark.read.schema(new.schema).parquet(path) if stored_table(spark, path) else new.limit(0)
    months = new.select("month")
    if month_of not in key:  # a row may have been in another month before
        months = months.union(old.join(new.select(*key).distinct(), key, "left_semi").select("month"))
    months = [r["month"] for r in months.distinct().collect()]
    both = old.where(F.col("month").isin(months)).withColumn("stored", F.lit(1)).unionByName(new.withColumn("stored", F.lit(0)))
    latest = both.groupBy(*key).agg(F.max_by(F.struct(*new.columns), F.struct(version, "stored")).alias("row"))
    if months:
        replace_partitions(latest.select("row.*"), path, "month", months)


def table_summary(spark: SparkSession, tables: dict[str, str]) -> DataFrame:
    """Row and column counts of written tables, read back from storage.

    ``tables`` maps a table name to its path. Counts come from the files as
    written, so they reflect what a reader of the table sees.
    """
    parts = []
    for name, path in tables.items():
        t = spark.read.parquet(path)
        parts.append(
            t.agg(F.count(F.lit(1)).alias("num_rows")).select(
                F.lit(name).alias("table_name"),
                F.col("num_rows").cast("bigint"),
                F.lit(len(t.columns)).cast("int").alias("num_columns"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
