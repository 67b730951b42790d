"""Replay a model portfolio: rebalance at every month-end, hold, and value daily.

Every month-end session of the year becomes its own rebalance of the
portfolio (same universe and size, ``as_of`` = that session). Their weights
don't depend on each other, so all of them are solved as one multi-portfolio
job. Whole shares are then bought month by month with what the portfolio is
worth on that day, so gains and losses carry over. Between rebalances the
shares are held and valued each session at the latest validated close on or
before it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketfold.operators.allocation import cleaned_weight_targets
from marketfold.operators.asof import asof_lookup
from marketfold.operators.calendar import month_end_sessions
from marketfold.operators.replay import replay_rebalances
from marketfold.plans.market_data import history
from marketfold.plans.portfolio import PortfolioInputs
from marketfold.sources.sinks import shared_dir
from marketfold.sources.tables import read_table


def month_end_rebalances(spark: SparkSession, root: str, portfolio_id: int, year: int,
                         hist: DataFrame, closes: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Holdings after every month-end rebalance, the weights of those that succeeded, and each session's last rebalance.

    Holdings are as ``replay_rebalances`` returns them, valued at ``closes``. Sessions are (date, rebalance_date).
    """
    calendar = read_table(spark, root, "market_calendar")
    ends = month_end_sessions(calendar, year)
    spec = read_table(spark, root, "portfolio_specs").where(F.col("portfolio_id") == portfolio_id)
    # One rebalance per month end; its id is the month-end date as yyyymmdd.
    rid = F.date_format("month_end", "yyyyMMdd").cast("bigint")
    ends = ends.withColumn("portfolio_id", F.lit(portfolio_id).cast("bigint"))
    specs = spec.drop("as_of").join(F.broadcast(ends), "portfolio_id").select(
        rid.alias("rebalance_id"), "portfolio_id", F.col("month_end").alias("as_of"), "ptf_size",
        "portfolio_value", "exchanges",
    )
    members = (
        read_table(spark, root, "universe_members")
        .join(F.broadcast(specs.select("portfolio_id", "rebalance_id")), "portfolio_id")
        .select(F.col("rebalance_id").alias("portfolio_id"), "tickr", "added_at")
    )
    specs = specs.drop("portfolio_id").withColumnRenamed("rebalance_id", "portfolio_id")
    inputs = PortfolioInputs(spark, root, specs=specs, members=members, hist=hist)
    dates = specs.select(F.col("portfolio_id").alias("rebalance_id"), F.col("as_of").alias("rebalance_date"), "portfolio_value")
    dates = dates.withColumn("portfolio_id", F.lit(portfolio_id).cast("bigint"))
    # What has no price above 0 on its day can't be bought.
    targets = cleaned_weight_targets(inputs.weights(), inputs.selection()).withColumnRenamed("portfolio_id", "rebalance_id")
    targets = targets.withColumn("weight_num", F.when(F.col("price") > 0, F.col("weight_num")).otherwise(0))
    targets = targets.join(dates.select("rebalance_id", "portfolio_id", "rebalance_date"), "rebalance_id").select(
        "portfolio_id", "rebalance_date", "tickr", "weight_num", "weight_den"
    )
    # Every targeted ticker on every month-end: at most twelve selections on twelve dates.
    wanted = dates.drop("rebalance_id").join(targets.select("portfolio_id", "tickr").distinct(), "portfolio_id", "left")
    marks = asof_lookup(closes, wanted.where("tickr is not null"), ["tickr"], "date", "rebalance_date", ["close"])
    marks = wanted.join(marks.select("tickr", "rebalance_date", "close"), ["tickr", "rebalance_date"], "left")
    shared_dir(spark)
    held = replay_rebalances(marks, targets).drop("portfolio_id").checkpoint(eager=True)
    weights = inputs.weights().where("status = 'optimal'").join(
        specs.select("portfolio_id", F.col("as_of").alias("rebalance_date")), "portfolio_id"
    )
    sessions = calendar.where(F.year("date") == year).select("date")
    # Each session is valued with the latest rebalance on or before it.
    reb = specs.select(F.col("as_of").alias("rebalance_date"))
    # The session list is the calendar of one year (about 252 rows), so the
    # running maximum runs in a single ordered partition.
    # On a month-end the rebalance row sorts before the session row, so that
    # session is already valued with its own rebalance.
    w = Window.orderBy("date", "_kind").rowsBetween(Window.unboundedPreceding, 0)
    tagged = (
        sessions.select("date", F.lit(None).cast("date").alias("rebalance_date"), F.lit(1).alias("_kind"))
        .unionByName(reb.select(F.col("rebalance_date").alias("date"), "rebalance_date", F.lit(0).alias("_kind")))
        .select("date", "_kind", F.max("rebalance_date").over(w).alias("rebalance_date"))
        .where((F.col("_kind") == 1) & F.col("rebalance_date").isNotNull())
        .drop("_kind")
    )
    return held, weights.select("rebalance_date", "tickr", "weight"), tagged


def rebalance_backtest(spark: SparkSession, root: str, portfolio_id: int = 1, year: int = 2024) -> DataFrame:
    """Daily value of the month-end-rebalanced portfolio over ``year``.

    Output: date, rebalance_date, invested (Σ shares x close), cash (leftover),
    value, period_return (value / budget - 1 since that rebalance). Every session
    from the first month-end on has a row. A month-end whose weights can't be
    solved keeps the shares and cash held before.
    """
    hist = history(spark, root)
    closes = hist.select("tickr", "date", "close")
    held, _, tagged = month_end_rebalances(spark, root, portfolio_id, year, hist, closes)
    pos = tagged.join(held, "rebalance_date")
    px = asof_lookup(closes, pos.where("tickr is not null").select("tickr", F.col("date").alias("on")),
                     ["tickr"], "date", "on", ["close"])
    valued = pos.join(px.select("tickr", F.col("on").alias("date"), "close"), ["tickr", "date"], "left")
    per_day = valued.groupBy("date", "rebalance_date").agg(
        F.coalesce(F.sum(F.col("shares") * F.col("close")), F.lit(0.0)).alias("invested"),
        F.first("cash").alias("cash"),
        F.first("budget").alias("budget"),
    )
    return per_day.select(
        "date",
        "rebalance_date",
        "invested",
        "cash",
        (F.col("invested") + F.col("cash")).alias("value"),
        ((F.col("invested") + F.col("cash")) / F.col("budget") - F.lit(1.0)).alias("period_return"),
    )


def rebalance_backtest_reinvested(spark: SparkSession, root: str, portfolio_id: int = 1, year: int = 2024) -> DataFrame:
    """Daily cash, value and holdings when all that the portfolio is worth is put to work at every month-end.

    Output: date, rebalanced (a month-end whose weights could be solved), cash, value and holdings: every ticker
    selected at the last successful rebalance with its weight and shares. Prices are the latest closes above 0,
    so trading never changes the value.
    """
    hist = history(spark, root)
    closes = hist.where("close > 0").select("tickr", "date", "close")
    held, weights, sessions = month_end_rebalances(spark, root, portfolio_id, year, hist, closes)
    # At most twelve rebalances: which of them succeeded, and the last one that did.
    success = weights.select("rebalance_date").distinct().withColumn("success", F.col("rebalance_date"))
    so_far = Window.orderBy("rebalance_date").rowsBetween(Window.unboundedPreceding, 0)
    last = held.select("rebalance_date", "cash").distinct().join(success, "rebalance_date", "left")
    last = last.select("rebalance_date", "cash", F.last("success", ignorenulls=True).over(so_far).alias("success"))
    shares = held.where("tickr IS NOT NULL").select("rebalance_date", "tickr", "shares")
    listed = last.join(weights.withColumnRenamed("rebalance_date", "success"), "success", "left").join(shares, ["rebalance_date", "tickr"], "left")
    listed = sessions.join(listed.fillna(0, ["shares"]), "rebalance_date")
    wanted = listed.where("shares > 0").select("tickr", F.col("date").alias("on"))
    prices = asof_lookup(closes, wanted, ["tickr"], "date", "on", ["close"])
    valued = listed.join(prices.select("tickr", F.col("on").alias("date"), "close"), ["tickr", "date"], "left")
    holding = F.when(F.col("tickr").isNotNull(), F.struct("tickr", "weight", "shares"))
    return valued.groupBy("date").agg(
        F.coalesce(F.max(F.col("date") == F.col("success")), F.lit(False)).alias("rebalanced"), F.first("cash").alias("cash"),
        (F.first("cash") + F.coalesce(F.sum(F.col("shares") * F.col("close")), F.lit(0.0))).alias("value"),
        F.sort_array(F.collect_list(holding)).alias("holdings"),
    )
