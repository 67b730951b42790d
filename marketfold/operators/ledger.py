"""What fills did to accounts: shares and cash on past days, and the gain of every sale."""

from __future__ import annotations

import datetime
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketfold.functions.dates import exchange_date, exchange_local
from marketfold.operators.orders import distinct_events


def fills(events: DataFrame) -> DataFrame:
    """Changes of shares and money by each order event: account_id, tickr, event_at, shares, amount.

    Positive for buys, negative for sells. An event states an order's totals so far, so it adds the difference
    to the event before it; one with shares but without a price is ignored.
    """
    known = distinct_events(events).where("filled_qty = 0 OR filled_avg_price IS NOT NULL")
    total = F.when(F.col("filled_qty") > 0, F.col("filled_qty") * F.col("filled_avg_price")).otherwise(0.0)
    w = Window.partitionBy("order_id").orderBy("event_at")
    sign = F.when(F.col("side") == "buy", 1).otherwise(-1)
    change = lambda c: sign * (F.col(c) - F.lag(c, 1, 0).over(w))
    moved = known.withColumn("total", total).select("account_id", "tickr", "event_at", change("filled_qty").alias("shares"), change("total").alias("amount"))
    return moved.where("shares != 0 OR amount != 0")


def _by_end_of(day: datetime.date) -> Column:
    """Whether an event had happened at the midnight (exchange time) that ends a day."""
    return exchange_local("event_at") <= F.lit(day + datetime.timedelta(1)).cast("timestamp_ntz")


def shares_on(positions: DataFrame, moved: DataFrame, days: Sequence[datetime.date]) -> DataFrame:
    """Shares of each account and ticker at the end of each day, where there are any: account_id, tickr, day, shares.

    ``positions`` (account_id, tickr, qty, snapshot_at) counts at the account's latest snapshot, ``moved`` are its
    ``fills``. Fills lead from there back or on to each day. An account without positions has none after all fills.
    """
    snapshots = positions.groupBy("account_id").agg(F.max("snapshot_at").alias("snapshot_at"))
    # One row per account on the right; adaptive execution splits a large account's fills.
    rows = moved.join(snapshots, "account_id", "left").select("account_id", "tickr", "event_at", "shares", "snapshot_at")
    rows = rows.unionByName(positions.select("account_id", "tickr", F.col("qty").alias("held")), allowMissingColumns=True)
    before = F.col("snapshot_at").isNull() | (F.col("event_at") <= F.col("snapshot_at"))
    first = F.coalesce(F.sum("held"), F.lit(0)) - F.coalesce(F.sum(F.when(before, F.col("shares"))), F.lit(0))
    since = [F.coalesce(F.sum(F.when(_by_end_of(d), F.col("shares"))), F.lit(0)) for d in days]
    ends = F.array(*(F.struct(F.lit(d).alias("day"), (first + s).cast("bigint").alias("shares")) for d, s in zip(days, since)))
    return rows.groupBy("account_id", "tickr").agg(ends.alias("ends")).select("account_id", "tickr", F.inline("ends")).where("shares != 0")


def cash_on(accounts: DataFrame, moved: DataFrame, days: Sequence[datetime.date]) -> DataFrame:
    """Cash of every account at the end of each day, from its cash after all fills: account_id, day, cash."""
    later = [F.sum(F.when(~_by_end_of(d), F.col("amount"))).alias(f"later_{i}") for i, d in enumerate(days)]
    spent = moved.groupBy("account_id").agg(*later)
    ends = F.array(*(
        F.struct(F.lit(d).alias("day"), (F.col("cash") + F.coalesce(f"later_{i}", F.lit(0.0))).alias("cash")) for i, d in enumerate(days)
    ))
    return accounts.select("account_id", "cash").join(spent, "account_id", "left").select("account_id", F.inline(ends))


def realized_gains(orders: DataFrame) -> DataFrame:
    """Every sale with the purchases that it closes, first in, first out.

    ``orders`` are current orders. Within an account and ticker, a sale uses up the oldest shares bought before it
    that no earlier sale has used; what it doesn't find stays unmatched for good. One row per sale and purchase,
    and one for unmatched shares, numbered by ``lot``.

    Bought shares are laid end to end, and so are the matched shares of sales. Both run along the same line, so
    each stretch between two ends belongs to one purchase and one sale. No sale is compared with all purchases.
    """
    key = ["account_id", "tickr"]
    order = Window.partitionBy(*key).orderBy("updated_at", "order_id")
    so_far = order.rowsBetween(Window.unboundedPreceding, 0)
    buy = F.col("side") == "buy"
    trades = orders.where("filled_qty > 0").select(
        *key, "side", "filled_qty", "updated_at", "order_id",
        F.struct("order_id", exchange_date("updated_at").alias("day"), F.col("filled_avg_price").alias("price")).alias("trade"),
    )
    trades = trades.withColumn("net", F.sum(F.when(buy, F.col("filled_qty")).otherwise(-F.col("filled_qty"))).over(so_far))
    # Sales can't take more than there is: what was missing so far is how deep the running total has been below 0.
    trades = trades.withColumn("missing", F.greatest(F.lit(0), -F.min("net").over(so_far)))
    trades = trades.withColumn("unmatched", F.col("missing") - F.lag("missing", 1, 0).over(order))
    matched = F.when(~buy, F.col("filled_qty") - F.col("unmatched")).otherwise(0)
    trades = trades.withColumn("matched", matched)
    end = F.when(buy, F.sum(F.when(buy, F.col("filled_qty")).otherwise(0)).over(so_far)).otherwise(F.sum("matched").over(so_far))
    trades = trades.withColumn("end", end)

    ends = trades.where(buy | (F.col("matched") > 0)).groupBy(*key, "end").agg(
        F.max(F.when(buy, F.col("trade"))).alias("bought"), F.max(F.when(~buy, F.col("trade"))).alias("sold")
    )
    back = Window.partitionBy(*key).orderBy(F.desc("end"))  # from the far end, so the next end is the last one seen
    stretches = ends.select(
        *key, "end", (F.col("end") - F.lead("end", 1, 0).over(back)).alias("qty"),
        F.last("bought", ignorenulls=True).over(back).alias("bought"), F.last("sold", ignorenulls=True).over(back).alias("sold"),
    ).where("sold IS NOT NULL")
    rest = trades.where(~buy & (F.col("unmatched") > 0)).select(*key, F.col("unmatched").alias("qty"), F.col("trade").alias("sold"))
    rows = stretches.unionByName(rest, allowMissingColumns=True)
    lot = F.row_number().over(Window.partitionBy("sold.order_id").orderBy(F.asc_nulls_last("end")))
    proceeds, cost = F.col("qty") * F.col("sold.price"), F.col("qty") * F.col("bought.price")
    return rows.select(
        *key, F.col("sold.order_id").alias("sell_order_id"), lot.cast("int").alias("lot"), F.col("bought.order_id").alias("buy_order_id"),
        F.col("sold.day").alias("sold_on"), F.col("bought.day").alias("bought_on"), F.col("qty").cast("bigint").alias("qty"),
        proceeds.alias("proceeds"), cost.alias("cost"), (proceeds - cost).alias("gain"),
    )
