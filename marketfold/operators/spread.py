"""Joins whose output for one key is too large for one task, though both inputs are small."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def spread_join(rows: DataFrame, requests: DataFrame, key: str, most: int = 1000) -> DataFrame:
    """Inner join of ``rows`` with ``requests`` on ``key``, with at most about ``most`` requests of a key in one task.

    Adaptive execution splits keys by the size of their input. Here a key's output is its rows times its
    requests, so requests are counted first: those of a frequent key are dealt into parts, and its rows are
    copied once per part. Other keys are joined as they are.
    """
    n = F.count("*")
    frequent = requests.groupBy(key).agg(F.ceil(n / most).alias("_parts"), n.alias("_n")).where(F.col("_n") > most).drop("_n")
    parts = F.coalesce("_parts", F.lit(1))
    dealt = requests.join(frequent, key, "left").withColumn("_part", F.pmod(F.xxhash64(*requests.columns), parts)).drop("_parts")
    copied = rows.join(frequent, key, "left").withColumn("_part", F.explode(F.sequence(F.lit(0).cast("bigint"), parts - 1))).drop("_parts")
    return copied.join(dealt, [key, "_part"]).drop("_part")
