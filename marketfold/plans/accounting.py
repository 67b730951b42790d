"""Jobs over accounts' fills: month-end statements, realised gains, and orders cut to a ticker's volume."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketfold.operators import ledger
from marketfold.operators import orders as ords
from marketfold.operators.asof import asof_lookup
from marketfold.operators.calendar import month_end_sessions
from marketfold.plans.market_data import history, plausible_history
from marketfold.plans.trading import stand_in_orders
from marketfold.sources.tables import read_table


def account_statements(spark: SparkSession, root: str, year: int = 2024) -> DataFrame:
    """Cash, holdings and value of every account at each month-end of ``year``.

    Worked back from today's cash and the latest snapshot of its holdings through its fills. Holdings are valued
    at the latest plausible close; ``n_unpriced`` tickers have none and add nothing.
    """
    days = sorted(r["month_end"] for r in month_end_sessions(read_table(spark, root, "market_calendar"), year).collect())
    moved = ledger.fills(read_table(spark, root, "order_updates"))
    held = ledger.shares_on(ords.positions(read_table(spark, root, "holdings")), moved, days)
    closes = plausible_history(history(spark, root))
    prices = asof_lookup(closes, held, ["tickr"], "date", "day", ["close"]).select("tickr", "day", "close")
    value = held.join(prices, ["tickr", "day"], "left").groupBy("account_id", "day").agg(
        F.sum(F.col("shares") * F.col("close")).alias("holdings_value"), F.count_if(F.col("close").isNull()).alias("n_unpriced")
    )
    cash = ledger.cash_on(read_table(spark, root, "broker_accounts"), moved, days)
    both = cash.join(value, ["account_id", "day"], "left").fillna(0, ["holdings_value", "n_unpriced"])
    return both.select(
        "account_id", F.col("day").alias("month_end"), "cash", "holdings_value",
        (F.col("cash") + F.col("holdings_value")).alias("value"), "n_unpriced",
    )


def realized_gains(spark: SparkSession, root: str) -> DataFrame:
    """Realised gain or loss of every sale, by the purchases that it closes."""
    return ledger.realized_gains(ords.current_orders(read_table(spark, root, "order_updates")))


def liquidity_capped_orders(spark: SparkSession, root: str, percent: int = 1, n_bars: int = 20) -> DataFrame:
    """Equal-value rebalance orders, cut to what each ticker's trading volume can absorb.

    All orders of a ticker on one day share ``percent`` % of its mean volume over the last ``n_bars`` bars.
    If they want more, each gets its part rounded down, and the shares left over go to those that lost the most.
    """
    orders, _, accounts = stand_in_orders(spark, root)
    days = read_table(spark, root, "portfolio_specs").select("portfolio_id", "as_of")
    orders = orders.join(accounts.select("account_id", "portfolio_id"), "account_id").join(days, "portfolio_id").drop("portfolio_id").checkpoint()

    recent = Window.partitionBy("tickr").orderBy("date").rowsBetween(1 - n_bars, 0)
    # Whole numbers throughout: percent % of the mean, rounded down.
    limit = F.floor(F.sum("volume").over(recent).cast("decimal(30,0)") * percent / (100 * F.count("volume").over(recent)))
    limits = history(spark, root).select("tickr", "date", limit.cast("bigint").alias("limit"))
    totals = orders.groupBy("tickr", "as_of").agg(F.sum("qty").alias("total"))
    limits = asof_lookup(limits, totals, ["tickr"], "date", "as_of", ["limit"]).select("tickr", "as_of", "limit")

    group = ["tickr", "as_of"]
    cut = orders.join(totals.join(limits, group, "left").fillna(0, ["limit"]), group)
    share = F.col("qty").cast("decimal(19,0)") * F.col("limit").cast("decimal(19,0)")
    cut = cut.withColumn("lost", (share % F.col("total")).cast("bigint"))
    cut = cut.withColumn("part", ((share - F.col("lost")) / F.col("total")).cast("bigint"))

    # Most accounts may trade one ticker on one day. So an order's place is the number of orders in the blocks before
    # its own, which are counted first, and its place within a block of the same loss and neighbouring accounts.
    cut = cut.withColumn("block", F.shiftright("account_id", 12))
    block = [*group, "lost", "block"]
    blocks = cut.groupBy(*block).agg(F.count("*").alias("n"), F.sum("part").alias("parts"))
    order = Window.partitionBy(*group).orderBy(F.desc("lost"), "block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.select(
        *block, F.coalesce(F.sum("n").over(order), F.lit(0)).alias("before"), F.sum("parts").over(Window.partitionBy(*group)).alias("given")
    )
    cut = cut.join(blocks, block)
    place = F.col("before") + F.row_number().over(Window.partitionBy(*block).orderBy("account_id"))
    extra = F.when(place <= F.col("limit") - F.col("given"), 1).otherwise(0)
    allowed = F.when(F.col("total") <= F.col("limit"), F.col("qty")).otherwise(F.col("part") + extra)
    return cut.select("account_id", "tickr", "side", "as_of", "qty", allowed.cast("bigint").alias("allowed_qty"))
