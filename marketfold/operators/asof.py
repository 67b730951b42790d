"""As-of lookup: the latest fact at or before a requested time, per key.

Spark has no as-of join. A range join (fact.time <= request.time) would copy
every fact once per request of its key. Instead the requests are reduced to
distinct (key, time) pairs, unioned with the facts and swept in time order
per key with a running ``last(..., ignorenulls)``: one shuffle by key and
O(facts + requests) work, whatever the number of requests per key.

Callers join the result back to their (possibly skewed) request rows with an
equi-join on (key, time); that join is where adaptive skew handling applies.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def asof_lookup(
    facts: DataFrame,
    requests: DataFrame,
    key: Sequence[str],
    fact_time: str,
    request_time: str,
    values: Sequence[str],
) -> DataFrame:
    """For each distinct (key, request_time): ``fact_time`` and ``values`` of the latest fact.

    A fact whose time equals the request time counts. Requests with no earlier
    fact get NULLs. Output columns: key..., request_time, fact_time, values...
    """
    key = list(key)
    payload = F.struct(F.col(fact_time).alias(fact_time), *[F.col(v) for v in values])
    f = facts.select(*key, F.col(fact_time).alias("_t"), F.lit(0).alias("_kind"), payload.alias("_p"))
    r = (
        requests.select(*key, F.col(request_time).alias("_t"))
        .where(F.col("_t").isNotNull())
        .distinct()
        .select(*key, "_t", F.lit(1).alias("_kind"), F.lit(None).cast(payload_type(facts, fact_time, values)).alias("_p"))
    )
    w = Window.partitionBy(*key).orderBy("_t", "_kind").rowsBetween(Window.unboundedPreceding, 0)
    swept = f.unionByName(r).select(*key, "_t", "_kind", F.last("_p", ignorenulls=True).over(w).alias("_p"))
    return swept.where(F.col("_kind") == 1).select(
        *key,
        F.col("_t").alias(request_time),
        F.col(f"_p.{fact_time}").alias(fact_time),
        *[F.col(f"_p.{v}").alias(v) for v in values],
    )


def payload_type(facts: DataFrame, fact_time: str, values: Sequence[str]) -> str:
    fields = [fact_time, *values]
    return "struct<" + ",".join(f"`{n}`:{facts.schema[n].dataType.simpleString()}" for n in fields) + ">"
