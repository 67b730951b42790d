"""Account and order jobs: holdings, gates, order state, rebalance orders and tickets."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketfold.operators import accounts as acc
from marketfold.operators import bars
from marketfold.operators import calendar as cal
from marketfold.operators import orders as ords
from marketfold.operators import risk, universe
from marketfold.functions.dates import exchange_date
from marketfold.operators.asof import asof_lookup
from marketfold.plans.market_data import history, plausible_history
from marketfold.plans.portfolio import PortfolioInputs, equal_weight_shares, target_allocation_from
from marketfold.sources.sinks import job_dir, merge_latest, new_output_dir, replace_table, shared_dir, stored_table
from marketfold.sources.tables import read_table


def positions_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """Typed current holdings per account."""
    return ords.positions(read_table(spark, root, "holdings"))


def account_gate(spark: SparkSession, root: str) -> DataFrame:
    """Accounts allowed to trade, with buying power and cash."""
    return acc.trading_accounts(read_table(spark, root, "broker_accounts"))


def account_exposure(spark: SparkSession, root: str) -> DataFrame:
    """Long and short market value per account next to cash and buying power."""
    return acc.exposure(
        read_table(spark, root, "broker_accounts"), ords.positions(read_table(spark, root, "holdings"))
    )


def account_risk(spark: SparkSession, root: str) -> DataFrame:
    """Volatility and one-day value at risk of each account's current holdings, from all past days."""
    shared_dir(spark)
    closes = plausible_history(history(spark, root)).checkpoint()
    return risk.account_risk(ords.positions(read_table(spark, root, "holdings")), closes)


def positions_marked(spark: SparkSession, root: str) -> DataFrame:
    """Holdings marked to the latest validated close on their snapshot date."""
    return acc.mark_to_market(ords.positions(read_table(spark, root, "holdings")), history(spark, root))


def account_targets(spark: SparkSession, root: str) -> DataFrame:
    """Equal-weight whole-share targets of each portfolio, copied to its following accounts."""
    shares = equal_weight_shares(PortfolioInputs(spark, root))
    out = acc.fan_out(shares.select("portfolio_id", "tickr", "shares"),
                      read_table(spark, root, "broker_accounts"))
    return out.select("account_id", "portfolio_id", "tickr", "shares")


def floor_div(num: F.Column, den: F.Column) -> F.Column:
    """Exact floor(num / den) for non-negative decimal amounts (den > 0).

    A double quotient can land just below an exact integer; the estimate is
    corrected with exact decimal products.
    """
    n = num.cast("decimal(38,6)")
    d = den.cast("decimal(38,6)")
    q = F.floor(num.cast("double") / den.cast("double")).cast("bigint")
    up = (q + 1).cast("decimal(38,0)") * d <= n
    down = q.cast("decimal(38,0)") * d > n
    return F.when(up, q + 1).when(down, q - 1).otherwise(q)


def equal_value_targets(hist: DataFrame, members: DataFrame, specs: DataFrame) -> DataFrame:
    """Per portfolio and member: floor(portfolio_value / M / c) shares.

    c is the member's latest history close dated on or before as_of, and M
    the number of members with c > 0. Members with no positive close, or with
    0 shares, get no target. Output: portfolio_id, tickr, target, price.
    """
    req = universe.clean_members(members).join(specs.select("portfolio_id", "as_of", "portfolio_value"), "portfolio_id")
    px = asof_lookup(hist.select("tickr", "date", "close"), req, ["tickr"], "date", "as_of", ["close"])
    priced = req.join(px.select("tickr", "as_of", "close"), ["tickr", "as_of"]).where(F.col("close") > 0)
    m = F.count(F.lit(1)).over(Window.partitionBy("portfolio_id"))
    t = priced.withColumn("_m", m).withColumn(
        "target", floor_div(F.col("portfolio_value"), F.col("_m") * F.col("close"))
    )
    return t.where(F.col("target") > 0).select("portfolio_id", "tickr", "target", F.col("close").alias("price"))


def stand_in_orders(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Orders of the equal-value rebalance, the accounts' targets, and the accounts."""
    hist = history(spark, root)
    members = read_table(spark, root, "universe_members")
    specs = read_table(spark, root, "portfolio_specs")
    accounts = read_table(spark, root, "broker_accounts")
    targets = equal_value_targets(hist, members, specs)
    follow = acc.following_accounts(accounts)
    account_t = acc.fan_out(targets, accounts)
    pos = ords.positions(read_table(spark, root, "holdings"))
    orders = ords.order_diff(pos, account_t.select("account_id", "tickr", "target"), follow)
    return orders, account_t, accounts


def _held_and_targets(spark: SparkSession, root: str):
    hist = history(spark, root)
    accounts = read_table(spark, root, "broker_accounts")
    targets = equal_value_targets(
        hist, read_table(spark, root, "universe_members"), read_table(spark, root, "portfolio_specs")
    )
    follow = acc.following_accounts(accounts)
    account_t = acc.fan_out(targets, accounts).select("account_id", "tickr", "target")
    held = ords.positions(read_table(spark, root, "holdings")).join(follow, "account_id", "left_semi")
    return held.select("account_id", "tickr", "qty"), account_t


def positions_vs_target(spark: SparkSession, root: str) -> DataFrame:
    """Every holding of a following account with its equal-value target (0 when none)."""
    held, t = _held_and_targets(spark, root)
    return held.join(t, ["account_id", "tickr"], "left").select(
        "account_id", "tickr", "qty", F.coalesce("target", F.lit(0)).cast("bigint").alias("target")
    )


def target_vs_positions(spark: SparkSession, root: str) -> DataFrame:
    """Every equal-value target of a following account with its holding (0 when none)."""
    held, t = _held_and_targets(spark, root)
    return t.join(held, ["account_id", "tickr"], "left").select(
        "account_id", "tickr", F.coalesce("qty", F.lit(0)).cast("bigint").alias("qty"), "target"
    )


def sell_orders(spark: SparkSession, root: str) -> DataFrame:
    """The sell half of the equal-value rebalance."""
    return stand_in_orders(spark, root)[0].where(F.col("side") == "sell")


def buy_orders(spark: SparkSession, root: str) -> DataFrame:
    """The buy half of the equal-value rebalance."""
    return stand_in_orders(spark, root)[0].where(F.col("side") == "buy")


def order_diff(spark: SparkSession, root: str) -> DataFrame:
    """Sell and buy quantities that move each following account to equal-value targets."""
    return stand_in_orders(spark, root)[0]


def orders_net_of_open(spark: SparkSession, root: str) -> DataFrame:
    """Equal-value rebalance orders less the shares already working in open orders.

    A buy is reduced by the account's open buy shares in the same ticker and a
    sell by its open sell shares; orders reduced to nothing are dropped, so a
    rebalance does not order the same shares twice. Columns: account_id, tickr,
    side, qty (the rebalance quantity), open_qty, net_qty.
    """
    orders = stand_in_orders(spark, root)[0]
    working = ords.open_order_exposure(ords.current_orders(read_table(spark, root, "order_updates")))
    j = orders.join(working, ["account_id", "tickr"], "left")
    open_qty = F.coalesce(
        F.when(F.col("side") == "buy", F.col("open_buy_qty")).otherwise(F.col("open_sell_qty")), F.lit(0)
    ).cast("bigint")
    net = F.greatest(F.col("qty") - open_qty, F.lit(0)).cast("bigint")
    return j.select("account_id", "tickr", "side", "qty", open_qty.alias("open_qty"), net.alias("net_qty")).where(
        F.col("net_qty") > 0
    )


def order_tickets(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Market, good-till-cancelled tickets of the equal-value rebalance, written to a table.

    Writing replaces the tickets table; nothing is sent anywhere else.
    """
    out = out_dir or job_dir(spark, "order-tickets", root)
    tickets = ords.order_tickets(stand_in_orders(spark, root)[0])
    return spark.read.parquet(replace_table(tickets, os.path.join(out, "order_tickets")))


def _with_prices(spark: SparkSession, root: str, orders: DataFrame, accounts: DataFrame) -> DataFrame:
    """Orders with ``price``: the latest close on or before their portfolio's as_of, or NULL."""
    specs = read_table(spark, root, "portfolio_specs")
    follow = acc.following_accounts(accounts).join(specs.select("portfolio_id", "as_of"), "portfolio_id")
    o = orders.join(follow.select("account_id", "as_of"), "account_id", "left")
    px = asof_lookup(history(spark, root).select("tickr", "date", "close"), o, ["tickr"], "date", "as_of", ["close"])
    return o.join(px.select("tickr", "as_of", F.col("close").alias("price")), ["tickr", "as_of"], "left")


def limit_order_tickets(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Tickets of the equal-value rebalance, limited to the close that sized them, written to a table.

    An order without a positive close is a market order.
    """
    out = out_dir or job_dir(spark, "limit-order-tickets", root)
    orders, _, accounts = stand_in_orders(spark, root)
    tickets = ords.order_tickets(_with_prices(spark, root, orders, accounts), limit_column="price")
    return spark.read.parquet(replace_table(tickets, os.path.join(out, "order_tickets")))


def order_budget_check(spark: SparkSession, root: str) -> DataFrame:
    """Buy and sell value of each account's rebalance orders against its buying power."""
    orders, _, accounts = stand_in_orders(spark, root)
    # Every order, also a sell of a ticker without a target, has its own price (0 when there is none).
    return ords.budget_check(_with_prices(spark, root, orders, accounts), accounts)


def execution_shortfall(spark: SparkSession, root: str) -> DataFrame:
    """What fills cost against the last plausible close before the order's day.

    The filled orders are checkpointed: both the price lookup and the sums read
    them, and the order events are the largest table.
    """
    shared_dir(spark)
    filled = ords.current_orders(read_table(spark, root, "order_updates")).where(F.col("filled_qty") > 0)
    filled = filled.select(
        "account_id", "order_type", "tickr", "side", "filled_qty", "filled_avg_price",
        F.date_sub(exchange_date("submitted_at"), 1).alias("day_before"),
    ).checkpoint()
    good = bars.flag_suspect_closes(history(spark, root)).where(F.col("reason").isNull())
    px = asof_lookup(good.select("tickr", "date", "close"), filled, ["tickr"], "date", "day_before", ["close"])
    px = px.select("tickr", "day_before", F.col("close").alias("price"))
    return ords.execution_shortfall(filled.join(px, ["tickr", "day_before"], "left"))


def current_orders(spark: SparkSession, root: str) -> DataFrame:
    """Current state of every order, rebuilt from its status events."""
    return ords.current_orders(read_table(spark, root, "order_updates"))


def orders_by_status(spark: SparkSession, root: str, status: str = "open") -> DataFrame:
    """Existing orders whose current status is open, closed or any."""
    cur = ords.current_orders(read_table(spark, root, "order_updates"))
    return ords.orders_by_status(cur, status).select(
        "order_id", "account_id", "tickr", "side", "qty", "status", "filled_qty"
    )


def open_order_exposure(spark: SparkSession, root: str) -> DataFrame:
    """Shares still working in open orders per account and ticker."""
    return ords.open_order_exposure(ords.current_orders(read_table(spark, root, "order_updates")))


def order_fill_report(spark: SparkSession, root: str) -> DataFrame:
    """Daily filled shares, notional and average price per ticker and side."""
    return ords.fill_report(ords.current_orders(read_table(spark, root, "order_updates")))


def order_event_lag(spark: SparkSession, root: str) -> DataFrame:
    """Per arrival day: late and out-of-order order events."""
    return ords.event_lag(read_table(spark, root, "order_updates"))


def market_open_flag(spark: SparkSession, root: str) -> DataFrame:
    """Whether each order was submitted during regular market hours."""
    return ords.submitted_while_open(
        read_table(spark, root, "order_updates"), read_table(spark, root, "market_calendar")
    )


def market_hours(spark: SparkSession, root: str) -> DataFrame:
    """Every calendar day with its session flag and regular hours."""
    return cal.market_hours(read_table(spark, root, "market_calendar"))


def order_state_merge(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Merge order events into a stored order table, one quarter of arrivals after the other; returns the table.

    An event replaces a stored order if it happened later, so a late event never undoes a newer one. With
    ``out_dir`` the table there is brought up to date from the latest arrival that it knows; without it a new
    table is built.
    """
    path = os.path.join(out_dir or new_output_dir(spark, "order-state"), "orders")
    events = read_table(spark, root, "order_updates").withColumnRenamed("event_at", "updated_at")
    stored = stored_table(spark, path)
    mark = stored.agg(F.max("received_at")).first()[0] if stored else None
    if mark:
        events = events.where(F.col("received_at") >= F.lit(mark))
    cols = ["order_id", "account_id", "tickr", "side", "qty", "status", "filled_qty", "filled_avg_price", "updated_at"]
    quarter = F.trunc(exchange_date("received_at"), "quarter")
    for (batch,) in events.select(quarter.alias("quarter")).distinct().orderBy("quarter").collect():
        rows = events.where(quarter == F.lit(batch)).select(*cols, "received_at")
        merge_latest(rows, path, ["order_id"], "updated_at", "updated_at")
    return spark.read.parquet(path).select(*cols)


def rebalance_orders_from(inputs: PortfolioInputs, holdings: DataFrame, accounts: DataFrame) -> DataFrame:
    """Order tickets moving every following account to its portfolio's optimised targets.

    Accounts of a failed portfolio get no orders: an empty target would
    otherwise sell everything.
    """
    targets = target_allocation_from(inputs)
    ok = targets.where(F.col("status") == "optimal")
    follow = acc.following_accounts(accounts).join(ok.select("portfolio_id").distinct(), "portfolio_id", "left_semi")
    account_t = acc.fan_out(
        ok.where(F.col("shares") > 0).select("portfolio_id", "tickr", F.col("shares").alias("target")), accounts
    )
    orders = ords.order_diff(ords.positions(holdings), account_t.select("account_id", "tickr", "target"), follow)
    return ords.order_tickets(orders)


def rebalance_orders(spark: SparkSession, root: str) -> DataFrame:
    """The whole job from holdings and optimised share targets to order tickets."""
    return rebalance_orders_from(
        PortfolioInputs(spark, root),
        read_table(spark, root, "holdings"),
        read_table(spark, root, "broker_accounts"),
    )


def target_drift(spark: SparkSession, root: str) -> DataFrame:
    """Each following account's holding values against its optimised target values.

    One row per account and ticker that it holds or that its portfolio selected; accounts of
    a portfolio without a solution have none. Values are at the latest close on or before the
    portfolio's as_of, and NULL without one. A large drift makes a rebalance worth its orders.
    """
    inputs = PortfolioInputs(spark, root)
    accounts = read_table(spark, root, "broker_accounts")
    # a few rows per portfolio that three joins read: solved once
    solved = target_allocation_from(inputs).where(F.col("status") == "optimal").checkpoint()
    follow = acc.following_accounts(accounts).join(
        inputs.specs.select("portfolio_id", "as_of").join(solved.select("portfolio_id").distinct(), "portfolio_id"), "portfolio_id"
    )
    targets = acc.fan_out(solved.select("portfolio_id", "tickr", F.col("shares").alias("target_shares")), accounts)
    held = ords.positions(read_table(spark, root, "holdings")).where(F.col("qty") != 0)
    both = held.select("account_id", "tickr", "qty").join(targets.drop("portfolio_id"), ["account_id", "tickr"], "full")
    both = both.join(follow, "account_id").fillna(0, ["qty", "target_shares"])
    px = asof_lookup(inputs.history.select("tickr", "date", "close"), both, ["tickr"], "date", "as_of", ["close"])
    priced = both.join(px.select("tickr", "as_of", F.col("close").alias("price")), ["tickr", "as_of"], "left")
    return priced.select(
        "account_id", "portfolio_id", "tickr", "qty", "target_shares", "price",
        (F.col("qty") * F.col("price")).alias("holding_value"),
        (F.col("target_shares") * F.col("price")).alias("target_value"),
        ((F.col("qty") - F.col("target_shares")) * F.col("price")).alias("drift"),
    )
