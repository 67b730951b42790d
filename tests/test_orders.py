from pyspark.sql import functions as F

from marketfold.functions.numeric import clean_weight
from marketfold.operators import orders as ords


def test_rebalance_rules(spark):
    # Holdings and targets of one made-up account.
    held = spark.createDataFrame(
        [(1, "A", 10), (1, "B", 5), (1, "C", 3), (1, "S", -4), (1, "N", -2)],
        "account_id bigint, tickr string, qty bigint",
    )
    targets = spark.createDataFrame(
        [(1, "A", 4), (1, "B", 5), (1, "D", 7), (1, "S", 2)], "account_id bigint, tickr string, target bigint"
    )
    accounts = spark.createDataFrame([(1,)], "account_id bigint")
    got = {(r["tickr"], r["side"], r["qty"]) for r in ords.order_diff(held, targets, accounts).collect()}
    assert got == {("A", "sell", 6), ("C", "sell", 3), ("D", "buy", 7), ("S", "buy", 6)}


def test_accounts_not_listed_get_no_orders(spark):
    held = spark.createDataFrame([(2, "A", 10)], "account_id bigint, tickr string, qty bigint")
    targets = spark.createDataFrame([], "account_id bigint, tickr string, target bigint")
    accounts = spark.createDataFrame([(1,)], "account_id bigint")
    assert ords.order_diff(held, targets, accounts).count() == 0


def test_applying_orders_then_diffing_again_gives_nothing(spark):
    held = spark.createDataFrame(
        [(1, "A", 10), (1, "B", -3), (2, "A", 1)], "account_id bigint, tickr string, qty bigint"
    )
    targets = spark.createDataFrame(
        [(1, "A", 4), (1, "C", 2), (2, "B", 9)], "account_id bigint, tickr string, target bigint"
    )
    accounts = spark.createDataFrame([(1,), (2,)], "account_id bigint")
    orders = ords.order_diff(held, targets, accounts)
    signed = orders.select("account_id", "tickr", F.when(F.col("side") == "buy", F.col("qty")).otherwise(-F.col("qty")).alias("d"))
    after = (
        held.join(signed, ["account_id", "tickr"], "full")
        .select("account_id", "tickr", (F.coalesce("qty", F.lit(0)) + F.coalesce("d", F.lit(0))).alias("qty"))
    )
    assert ords.order_diff(after, targets, accounts).count() == 0


def test_tickets_number_sells_before_buys(spark):
    orders = spark.createDataFrame(
        [(1, "Z", "sell", 1), (1, "A", "buy", 2), (1, "M", "sell", 3), (1, "B", "buy", 4)],
        "account_id bigint, tickr string, side string, qty bigint",
    )
    t = ords.order_tickets(orders).orderBy("seq").collect()
    assert [(r["seq"], r["tickr"]) for r in t] == [(1, "M"), (2, "Z"), (3, "A"), (4, "B")]
    assert {(r["order_type"], r["time_in_force"], r["limit_price"]) for r in t} == {("market", "gtc", None)}


def test_clean_weights_zeroes_and_rounds_half_even(spark):
    df = spark.createDataFrame([(0.00009,), (0.333333,), (0.666577,), (0.123455,)], "w double")
    got = [r[0] for r in df.select(clean_weight("w")).collect()]
    assert got == [0.0, 0.33333, 0.66658, 0.12346]


def test_current_order_ignores_repeats_and_arrival_order(spark):
    import datetime as dt

    t0 = dt.datetime(2024, 5, 1, 14, 0)
    cols = (
        "order_id bigint, client_order_id string, account_id bigint, tickr string, side string, "
        "order_type string, time_in_force string, qty bigint, limit_price double, stop_price double, "
        "status string, filled_qty bigint, filled_avg_price double, event_at timestamp, received_at timestamp"
    )
    base = (7, "c7", 1, "AAA", "buy", "market", "day", 10, None, None)
    ev = [
        base + ("new", 0, None, t0, t0),
        base + ("filled", 10, 5.0, t0 + dt.timedelta(minutes=5), t0 + dt.timedelta(days=1)),
        base + ("partially_filled", 4, 5.0, t0 + dt.timedelta(minutes=2), t0 + dt.timedelta(minutes=3)),
        base + ("partially_filled", 4, 5.0, t0 + dt.timedelta(minutes=2), t0 + dt.timedelta(minutes=3)),
    ]
    cur = ords.current_orders(spark.createDataFrame(ev, cols)).collect()
    assert len(cur) == 1
    r = cur[0]
    assert (r["status"], r["filled_qty"], r["n_events"]) == ("filled", 10, 3)
    assert r["submitted_at"] == t0


def test_strict_gate_refuses_a_blocked_account(spark):
    import pytest

    from marketfold.operators.accounts import trading_accounts

    acc = spark.createDataFrame(
        [(1, 10.0, 5.0, False), (2, 3.0, 1.0, True)],
        "account_id bigint, buying_power double, cash double, trading_blocked boolean",
    )
    assert [r["account_id"] for r in trading_accounts(acc).collect()] == [1]
    with pytest.raises(Exception, match="restricted from trading: 2"):
        trading_accounts(acc, strict=True).collect()
