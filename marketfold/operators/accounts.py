"""Accounts: trading gate, exposure, target fan-out and marking holdings to market.

About 40% of accounts follow the default portfolio and the house account holds
thousands of positions. Joins on portfolio_id therefore meet one very large
key on the account side; the per-portfolio side is small (ptf_size rows per
portfolio), and adaptive execution either broadcasts it after measuring it or
splits the skewed account partitions. Aggregations per account combine
partial results map-side, so a large account is never gathered raw.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketfold.functions.dates import exchange_date
from marketfold.operators.asof import asof_lookup


def trading_accounts(accounts: DataFrame, strict: bool = False) -> DataFrame:
    """Accounts allowed to trade (trading_blocked false), with buying power and cash.

    With ``strict`` a blocked account fails the job instead of being left out,
    for runs that must trade every listed account or none.
    """
    if strict:
        blocked = F.col("trading_blocked")
        accounts = accounts.withColumn(
            "trading_blocked",
            F.when(blocked, F.raise_error(F.concat(F.lit("account is restricted from trading: "),
                                                   F.col("account_id").cast("string"))))
            .otherwise(blocked),
        )
    return accounts.where(~F.col("trading_blocked")).select("account_id", "buying_power", "cash")


def following_accounts(accounts: DataFrame) -> DataFrame:
    """Tradable accounts that follow a model portfolio: (account_id, portfolio_id)."""
    return accounts.where(~F.col("trading_blocked") & F.col("portfolio_id").isNotNull()).select(
        "account_id", "portfolio_id"
    )


def fan_out(per_portfolio: DataFrame, accounts: DataFrame, salts: int = 32) -> DataFrame:
    """Copy each portfolio's rows to every tradable account that follows it.

    A single portfolio may be followed by a large share of all accounts, so the
    join is salted: accounts are spread over ``salts`` buckets by account id and
    each portfolio row is copied once per bucket. The hot portfolio's accounts
    then meet its rows in ``salts`` tasks instead of one.
    """
    follow = following_accounts(accounts).withColumn(
        "_salt", F.pmod(F.xxhash64("account_id"), F.lit(salts))
    )
    rows = per_portfolio.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(salts - 1))))
    return follow.join(rows, ["portfolio_id", "_salt"]).drop("_salt")


def exposure(accounts: DataFrame, pos: DataFrame) -> DataFrame:
    """Long and short market value per account next to its cash and buying power.

    Every account appears, also without holdings; holdings of unknown accounts
    are ignored. NULL market values are skipped and counted in n_unvalued.
    """
    mv = F.col("market_value")
    g = pos.groupBy("account_id").agg(
        F.count(F.when(F.col("qty") != 0, 1)).alias("n_positions"),
        F.count(F.when(mv.isNull(), 1)).alias("n_unvalued"),
        F.sum(F.when(F.col("qty") > 0, mv)).alias("long_value"),
        F.sum(F.when(F.col("qty") < 0, mv)).alias("short_value"),
    )
    j = accounts.select("account_id", "cash", "buying_power").join(g, "account_id", "left")
    return j.select(
        "account_id",
        F.coalesce("n_positions", F.lit(0)).cast("int").alias("n_positions"),
        F.coalesce("n_unvalued", F.lit(0)).cast("int").alias("n_unvalued"),
        F.coalesce("long_value", F.lit(0.0)).alias("long_value"),
        F.coalesce("short_value", F.lit(0.0)).alias("short_value"),
        "cash",
        "buying_power",
    )


def mark_to_market(pos: DataFrame, history: DataFrame) -> DataFrame:
    """Value each holding at the latest history close on or before its snapshot date.

    The as-of lookup runs on distinct (tickr, snapshot date) pairs; the result
    is joined back to the holdings on that pair.
    """
    p = pos.withColumn("_snap", exchange_date("snapshot_at"))
    px = asof_lookup(
        history.select("tickr", "date", "close"), p, ["tickr"], "date", "_snap", ["close"]
    ).select("tickr", "_snap", F.col("close").alias("price"))
    j = p.join(px, ["tickr", "_snap"], "left")
    mark = F.col("qty") * F.col("price")
    return j.select(
        "account_id",
        "tickr",
        "qty",
        "price",
        mark.alias("mark_value"),
        F.col("market_value").alias("reported_value"),
        (mark - F.col("market_value")).alias("difference"),
    )
