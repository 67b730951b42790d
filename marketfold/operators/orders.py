"""Order state from status events, and rebalance orders from holdings and targets.

Order events: every order has one to four status events with increasing
``event_at``; events may arrive late or twice. The current state of an order
is its event with the latest ``event_at``, whatever the arrival order.
Events are hash-partitioned by order id once; de-duplication and the per-order
reduction reuse that partitioning. Order ids are unique per order, so the hot
accounts and tickers of the event stream never concentrate in one task here.

Rebalance orders compare each account's holdings with its share targets on
(account_id, tickr), a key that is unique on both sides, through one full
outer join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketfold.functions.dates import exchange_date, exchange_local, hhmm_to_seconds, seconds_of_day
from marketfold.functions.numeric import text_to_double, text_to_long

ORDER_FIELDS = (
    "client_order_id", "account_id", "tickr", "side", "order_type", "time_in_force", "qty",
    "limit_price", "stop_price", "status", "filled_qty", "filled_avg_price",
)
# Statuses of orders that can still fill.
OPEN_STATUSES = ("pending_new", "new", "accepted", "partially_filled")


def distinct_events(events: DataFrame) -> DataFrame:
    """Events with exact repeats removed, partitioned by order id."""
    return events.repartition("order_id").dropDuplicates(["order_id", "event_at"])


def current_orders(events: DataFrame) -> DataFrame:
    """One row per order: fields of its latest event, submitted/updated times, event count."""
    d = distinct_events(events)
    vals = [F.max_by(c, "event_at").alias(c) for c in ORDER_FIELDS]
    return d.groupBy("order_id").agg(
        *vals,
        F.min("event_at").alias("submitted_at"),
        F.max("event_at").alias("updated_at"),
        F.count(F.lit(1)).cast("int").alias("n_events"),
    ).select("order_id", *ORDER_FIELDS, "submitted_at", "updated_at", "n_events")


def orders_by_status(current: DataFrame, status: str = "open") -> DataFrame:
    """Orders whose current status is open, closed (any other status) or all."""
    is_open = F.col("status").isin(*OPEN_STATUSES)
    if status == "all":
        return current
    if status == "open":
        return current.where(is_open)
    if status == "closed":
        return current.where(~is_open)
    raise ValueError(f"status must be 'open', 'closed' or 'all', not {status!r}")


def open_order_exposure(current: DataFrame) -> DataFrame:
    """Shares still working in open orders per account and ticker."""
    o = orders_by_status(current, "open")
    rem = F.col("qty") - F.col("filled_qty")
    return o.groupBy("account_id", "tickr").agg(
        F.count(F.lit(1)).cast("int").alias("n_open"),
        F.coalesce(F.sum(F.when(F.col("side") == "buy", rem)), F.lit(0)).cast("bigint").alias("open_buy_qty"),
        F.coalesce(F.sum(F.when(F.col("side") == "sell", rem)), F.lit(0)).cast("bigint").alias("open_sell_qty"),
    )


def fill_report(current: DataFrame) -> DataFrame:
    """Filled shares, notional and average price per trade date, ticker and side."""
    f = current.where(F.col("filled_qty") > 0).withColumn("trade_date", exchange_date("updated_at"))
    g = f.groupBy("trade_date", "tickr", "side").agg(
        F.count(F.lit(1)).alias("n_orders"),
        F.sum("filled_qty").cast("bigint").alias("filled_shares"),
        F.sum(F.col("filled_qty") * F.col("filled_avg_price")).alias("notional"),
    )
    return g.withColumn("avg_price", F.col("notional") / F.col("filled_shares"))


def event_lag(events: DataFrame, late_after_seconds: int = 3600) -> DataFrame:
    """Per arrival day: events, late events, largest lag and out-of-order events.

    An event is out of order when some event of the same order received
    strictly earlier has a later ``event_at``.
    """
    d = distinct_events(events)
    rec = F.unix_micros("received_at")
    lag_us = rec - F.unix_micros("event_at")
    earlier = (
        Window.partitionBy("order_id")
        .orderBy(F.unix_micros("received_at"))
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    seen_max = F.max(F.unix_micros("event_at")).over(earlier)
    x = d.select(
        exchange_date("received_at").alias("arrival_date"),
        lag_us.alias("_lag"),
        (F.unix_micros("event_at") < seen_max).alias("_ooo"),
    )
    return x.groupBy("arrival_date").agg(
        F.count(F.lit(1)).alias("n_events"),
        F.count(F.when(F.col("_lag") > late_after_seconds * 1_000_000, 1)).alias("n_late"),
        F.floor(F.max("_lag") / F.lit(1_000_000)).cast("bigint").alias("max_lag_seconds"),
        F.count(F.when(F.col("_ooo"), 1)).alias("n_out_of_order"),
    )


def submitted_while_open(events: DataFrame, calendar: DataFrame) -> DataFrame:
    """Whether each order's first event fell inside regular market hours (New York time).

    The calendar is a few hundred sessions per year, so it is broadcast.
    """
    first = distinct_events(events).groupBy("order_id").agg(F.min("event_at").alias("submitted_at"))
    local = exchange_local("submitted_at")
    f = first.select("order_id", "submitted_at", F.to_date(local).alias("_d"), seconds_of_day(local).alias("_s"))
    cal = F.broadcast(
        calendar.select(
            F.col("date").alias("_d"),
            hhmm_to_seconds("open_time").alias("_open"),
            hhmm_to_seconds("close_time").alias("_close"),
        )
    )
    j = f.join(cal, "_d", "left")
    is_open = F.coalesce((F.col("_s") >= F.col("_open")) & (F.col("_s") < F.col("_close")), F.lit(False))
    return j.select("order_id", "submitted_at", is_open.alias("is_open"))


# -- holdings and rebalance orders ------------------------------------------


def positions(holdings: DataFrame) -> DataFrame:
    """Typed holdings: one row per (account_id, tickr), qty as a signed integer."""
    return holdings.dropDuplicates(["account_id", "tickr"]).select(
        "account_id",
        "tickr",
        text_to_long("qty").alias("qty"),
        text_to_double("market_value").alias("market_value"),
        "snapshot_at",
    )


def order_diff(pos: DataFrame, targets: DataFrame, accounts: DataFrame) -> DataFrame:
    """Sell and buy quantities that move each account from its holdings to its targets.

    ``targets``: (account_id, tickr, target) with target > 0 only. ``accounts``:
    the accounts allowed to receive orders (account_id). Without a target a
    positive holding is sold and a short stays open; with one the difference is
    traded. One row per nonzero order, qty > 0.
    """
    acc = accounts.select("account_id")
    held = pos.select("account_id", "tickr", "qty").join(acc, "account_id", "left_semi")
    t = targets.select("account_id", "tickr", "target")
    j = held.join(t, ["account_id", "tickr"], "full")
    q = F.coalesce(F.col("qty"), F.lit(0))
    a = F.col("target")
    has_target = a.isNotNull()
    diff = F.when(has_target, a - q).otherwise(F.when(q > 0, -q).otherwise(F.lit(0)))
    out = j.select("account_id", "tickr", diff.alias("_d"))
    return out.where(F.col("_d") != 0).select(
        "account_id",
        "tickr",
        F.when(F.col("_d") < 0, F.lit("sell")).otherwise(F.lit("buy")).alias("side"),
        F.abs("_d").cast("bigint").alias("qty"),
    )


def order_tickets(orders: DataFrame, time_in_force: str = "gtc", limit_column: str | None = None) -> DataFrame:
    """Numbered order tickets per account: sells first, then buys, each by ticker.

    ``limit_column`` names the column of ``orders`` with limit prices. An order whose
    limit is NULL or not positive, or any order without that column, is a market order.

    An account has at most one order per ticker, so a numbering window holds at
    most as many rows as there are tradable symbols, however large the account
    or the order table; one window per account is enough.
    """
    w = Window.partitionBy("account_id").orderBy(
        F.when(F.col("side") == "sell", 0).otherwise(1), F.col("tickr")
    )
    limit = F.col(limit_column) if limit_column else F.lit(None).cast("double")
    limit = F.when(limit > 0, limit)
    return orders.select(
        "account_id",
        F.row_number().over(w).cast("int").alias("seq"),
        "tickr",
        "side",
        "qty",
        F.when(limit.isNotNull(), "limit").otherwise("market").alias("order_type"),
        F.lit(time_in_force).alias("time_in_force"),
        limit.alias("limit_price"),
    )


def execution_shortfall(filled: DataFrame) -> DataFrame:
    """What fills cost against the price they were decided on, per account and order type.

    ``filled``: orders with ``filled_qty`` > 0 and their decision ``price``. Orders without a
    price or a fill price count as unpriced and stay out of the sums. A positive cost means
    that buys paid more, or sells brought less, than planned.
    """
    ok = F.col("price").isNotNull() & F.col("filled_avg_price").isNotNull()
    worse = F.col("filled_avg_price") - F.col("price")
    cost = F.col("filled_qty") * F.when(F.col("side") == "buy", worse).otherwise(-worse)
    total = lambda c: F.coalesce(F.sum(F.when(ok, c)), F.lit(0.0))
    g = filled.groupBy("account_id", "order_type").agg(
        F.count(F.lit(1)).alias("n_orders"),
        F.count(F.when(~ok, 1)).alias("n_unpriced"),
        total(F.col("filled_qty") * F.col("price")).alias("decision_value"),
        total(cost).alias("cost"),
    )
    bps = F.when(F.col("decision_value") > 0, 10_000 * F.col("cost") / F.col("decision_value"))
    return g.withColumn("cost_bps", bps)


def budget_check(orders: DataFrame, accounts: DataFrame) -> DataFrame:
    """Buy and sell value of each account's orders against its buying power.

    ``orders`` carry the ``price`` they are valued at; without one an order counts as 0.
    """
    p = orders.withColumn("_v", F.col("qty") * F.coalesce("price", F.lit(0.0)))
    g = p.groupBy("account_id").agg(
        F.count(F.lit(1)).cast("int").alias("n_orders"),
        F.coalesce(F.sum(F.when(F.col("side") == "buy", F.col("_v"))), F.lit(0.0)).alias("buy_value"),
        F.coalesce(F.sum(F.when(F.col("side") == "sell", F.col("_v"))), F.lit(0.0)).alias("sell_value"),
    )
    j = g.join(accounts.select("account_id", "buying_power"), "account_id", "left")
    short = F.greatest(F.lit(0.0), F.col("buy_value") - F.col("sell_value") - F.col("buying_power"))
    return j.select(
        "account_id", "n_orders", "buy_value", "sell_value", "buying_power",
        short.alias("shortfall"), (short == 0).alias("ok"),
    )
