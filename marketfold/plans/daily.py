"""The daily job: refresh the quote tables, compute targets, write rebalance orders.

``refresh_quotes`` turns the bar feed into the two stored quote tables:
``quotes_history`` (the trailing lookback window, at most ``limit`` bars per
ticker) and ``daily_quotes`` (its rows on ``as_of``). Bars whose current
delivery misses a price go to a quarantine table instead. Every table is
replaced on each run, and every stored field is checked non-NULL as part of
the write.
"""

from __future__ import annotations

import datetime
import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketfold.functions.dates import exchange_date
from marketfold.operators import bars, ledger
from marketfold.operators.accounts import fan_out, following_accounts
from marketfold.operators.orders import positions
from marketfold.plans.portfolio import PortfolioInputs, target_allocation_from
from marketfold.plans.trading import rebalance_orders_from
from marketfold.sources.sinks import job_dir, replace_table, require_fields, table_summary
from marketfold.sources.tables import read_table

DEFAULT_AS_OF = "2024-12-31"


@dataclass
class RefreshResult:
    quotes_history: str
    daily_quotes: str
    quarantine: str
    load_report: str


def last_session(spark: SparkSession, root: str, on: str) -> str:
    """The last session of the market calendar on or before a day; a closed day has no quotes."""
    day = (
        read_table(spark, root, "market_calendar").where(F.col("date") <= F.lit(on).cast("date"))
        .agg(F.max("date").cast("string")).first()[0]
    )
    if day is None:
        raise ValueError(f"the market calendar has no session on or before {on}")
    return day


def write_quotes(spark: SparkSession, feed: DataFrame, out_dir: str, as_of: str = DEFAULT_AS_OF,
                 lookback_days: int = 30, limit: int = 200) -> RefreshResult:
    """Write quotes_history, daily_quotes and the quarantine under ``out_dir``.

    The load report beside them holds the row and column counts of the two quote tables.
    Returns the paths of the tables.
    """
    cur = bars.current_deliveries(bars.feed_window(feed, as_of, lookback_days))
    hist = cur.where(bars.has_all_prices()).select("date", "tickr", "open", "high", "low", "close")
    window = bars.last_n_bars(bars.lookback_window(hist, as_of, lookback_days), limit)
    quotes = require_fields(bars.to_quotes(window), list(bars.QUOTE_FIELDS), "quotes_history")
    written = {"quotes_history": replace_table(quotes, os.path.join(out_dir, "quotes_history"))}
    stored = spark.read.parquet(written["quotes_history"])
    today = stored.where(F.col("date") == F.lit(as_of).cast("date"))
    today = require_fields(today, list(bars.QUOTE_FIELDS), "daily_quotes")
    written["daily_quotes"] = replace_table(today, os.path.join(out_dir, "daily_quotes"))
    report = replace_table(table_summary(spark, written), os.path.join(out_dir, "load_report"))
    quarantine = replace_table(bars.quarantined_bars(feed), os.path.join(out_dir, "quarantine"))
    return RefreshResult(**written, quarantine=quarantine, load_report=report)


def refresh_quotes(spark: SparkSession, root: str, out_dir: str | None = None,
                   as_of: str = DEFAULT_AS_OF, lookback_days: int = 30, limit: int = 200) -> DataFrame:
    """Run the refresh and return the new quotes_history as stored."""
    out = out_dir or job_dir(spark, "refresh-quotes", root)
    paths = write_quotes(spark, read_table(spark, root, "bar_feed"), out, as_of, lookback_days, limit)
    return spark.read.parquet(paths.quotes_history)


def load_summary(spark: SparkSession, root: str, out_dir: str | None = None,
                 as_of: str = DEFAULT_AS_OF, lookback_days: int = 30) -> DataFrame:
    """Row and column counts of the two quote tables, as the refresh reported them."""
    out = out_dir or job_dir(spark, "load-summary", root)
    paths = write_quotes(spark, read_table(spark, root, "bar_feed"), out, as_of, lookback_days)
    return spark.read.parquet(paths.load_report)


def daily_run(spark: SparkSession, root: str, out_dir: str | None = None,
              as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Gate accounts, refresh quotes, compute optimised targets and write order tickets, all for one day.

    Quotes are those of the last session on or before ``as_of``, and every portfolio is rebalanced on that
    session, so later bars change nothing. Blocked accounts never receive orders (the gate is applied inside
    the order step). Returns the tickets table as written.
    """
    out = out_dir or job_dir(spark, "daily-run", root)
    as_of = last_session(spark, root, as_of)
    write_quotes(spark, read_table(spark, root, "bar_feed"), out, as_of)
    specs = read_table(spark, root, "portfolio_specs").withColumn("as_of", F.lit(as_of).cast("date"))
    tickets = rebalance_orders_from(
        PortfolioInputs(spark, root, specs=specs),
        read_table(spark, root, "holdings"),
        read_table(spark, root, "broker_accounts"),
    )
    return spark.read.parquet(replace_table(tickets, os.path.join(out, "order_tickets")))


def daily_run_backdated(spark: SparkSession, root: str, out_dir: str | None = None, day: str = "2024-06-28") -> DataFrame:
    """What the daily run would have ordered on a past day, from the deliveries and holdings of that day.

    Only bars fetched by then count, so later deliveries change nothing, and holdings are worked back through
    the fills since. Accounts, universes and budgets are today's. Returns one row per account and ticker to
    trade, from an order table that a rerun replaces.
    """
    out = out_dir or job_dir(spark, "daily-run-backdated", root)
    on = F.lit(day).cast("date")
    known = bars.bar_history(read_table(spark, root, "bar_feed").where(exchange_date("fetched_at") <= on))
    specs = read_table(spark, root, "portfolio_specs").withColumn("as_of", on)
    targets = target_allocation_from(PortfolioInputs(spark, root, specs=specs, hist=known)).where("status = 'optimal'").checkpoint()
    accounts = read_table(spark, root, "broker_accounts")
    wanted = fan_out(targets.where("shares > 0").select("portfolio_id", "tickr", F.col("shares").alias("target")), accounts)

    moved = ledger.fills(read_table(spark, root, "order_updates"))
    held = ledger.shares_on(positions(read_table(spark, root, "holdings")), moved, [datetime.date.fromisoformat(day)])
    follow = following_accounts(accounts).join(targets.select("portfolio_id").distinct(), "portfolio_id", "left_semi")
    both = held.select("account_id", "tickr", F.col("shares").alias("held")).join(wanted.drop("portfolio_id"), ["account_id", "tickr"], "full")
    both = both.join(follow, "account_id").fillna(0, ["held", "target"])
    sell = F.col("held") > F.col("target")
    orders = both.where(sell | ((F.col("held") < F.col("target")) & (F.col("target") > 0))).select(
        "account_id", "portfolio_id", "tickr", "held", "target", F.when(sell, "sell").otherwise("buy").alias("side"),
        F.abs(F.col("held") - F.col("target")).alias("qty"),
    )
    return spark.read.parquet(replace_table(orders, os.path.join(out, "orders")))
