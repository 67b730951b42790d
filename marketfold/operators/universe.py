"""Portfolio universes: cleaning, screening and per-portfolio rebalance selection.

Universes are typed by people, so symbols are trimmed (no-break space too),
upper-cased and counted once per portfolio before any lookup. A portfolio
rebalances on D_p, the latest history date on or before its ``as_of`` among
its members; the members with a bar on D_p are eligible, and the ``ptf_size``
eligible members with the strongest momentum on D_p are selected (S_p).

All selections are computed for every portfolio at once; nothing iterates
over portfolios on the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketfold.functions.symbols import clean_symbol
from marketfold.operators import momentum as mom
from marketfold.operators.asof import asof_lookup


def cleaned_entries(members: DataFrame) -> DataFrame:
    """Universe rows with the cleaned symbol; empty symbols dropped."""
    return members.withColumn("tickr", clean_symbol("tickr")).where(F.length("tickr") > 0)


def clean_members(members: DataFrame) -> DataFrame:
    """Distinct (portfolio_id, tickr) with cleaned symbols."""
    return cleaned_entries(members).select("portfolio_id", "tickr").distinct()


def universe_report(members: DataFrame, assets: DataFrame, feed: DataFrame) -> DataFrame:
    """Per portfolio and cleaned symbol: entries, first entry, and whether it is known.

    ``in_assets`` says the broker lists the symbol, ``has_bars`` that the feed
    has delivered any bar for it.
    """
    g = cleaned_entries(members).groupBy("portfolio_id", "tickr").agg(
        F.count(F.lit(1)).cast("int").alias("n_entries"),
        F.min("added_at").alias("first_added_at"),
    )
    known = assets.select("tickr", F.lit(True).alias("in_assets")).distinct()
    fed = feed.select("tickr").distinct().withColumn("has_bars", F.lit(True))
    return (
        g.join(known, "tickr", "left")
        .join(fed, "tickr", "left")
        .select(
            "portfolio_id",
            "tickr",
            "n_entries",
            "first_added_at",
            F.coalesce("in_assets", F.lit(False)).alias("in_assets"),
            F.coalesce("has_bars", F.lit(False)).alias("has_bars"),
        )
    )


def tradable_members(members: DataFrame, assets: DataFrame) -> DataFrame:
    """Per portfolio and cleaned member: is it a known asset, and is it tradable."""
    a = assets.select("tickr", F.lit(True).alias("known"), F.col("tradable").alias("_tradable"))
    return clean_members(members).join(a, "tickr", "left").select(
        "portfolio_id",
        "tickr",
        F.coalesce("known", F.lit(False)).alias("known"),
        F.coalesce(F.col("_tradable"), F.lit(False)).alias("tradable"),
    )


def screen_members(members: DataFrame, assets: DataFrame, specs: DataFrame) -> DataFrame:
    """Members a portfolio may hold: active, tradable, on an allowed exchange.

    A NULL exchange list allows every exchange; an empty list allows none.
    """
    a = assets.where((F.col("status") == "active") & F.col("tradable")).select("tickr", "exchange")
    s = specs.select("portfolio_id", "exchanges")
    allowed = F.col("exchanges").isNull() | F.array_contains("exchanges", F.col("exchange"))
    return (
        clean_members(members)
        .join(a, "tickr")
        .join(s, "portfolio_id")
        .where(allowed)
        .select("portfolio_id", "tickr", "exchange")
    )


def rebalance_dates(history: DataFrame, members: DataFrame, specs: DataFrame) -> DataFrame:
    """D_p per portfolio: the latest history date on or before ``as_of`` among its members.

    Columns: portfolio_id, as_of, rebalance_date. Portfolios whose members have
    no bar on or before ``as_of`` are absent. Uses an as-of lookup on the
    distinct (tickr, as_of) pairs, so the history is swept once.
    """
    req = clean_members(members).join(specs.select("portfolio_id", "as_of"), "portfolio_id")
    last = asof_lookup(history.select("tickr", "date"), req, ["tickr"], "date", "as_of", [])
    return (
        req.join(last, ["tickr", "as_of"])
        .groupBy("portfolio_id", "as_of")
        .agg(F.max("date").alias("rebalance_date"))
        .where(F.col("rebalance_date").isNotNull())
    )


def member_history(history: DataFrame, members: DataFrame) -> DataFrame:
    """History restricted to tickers that appear in some universe.

    The ticker filter commutes with every per-ticker window, so applying it
    first trims the scoring work to the bars that can be selected.
    """
    tick = clean_members(members).select("tickr").distinct()
    return history.join(tick, "tickr", "left_semi")


def eligible_scores(
    history: DataFrame,
    members: DataFrame,
    specs: DataFrame,
    window: int = mom.DEFAULT_WINDOW,
    min_periods: int = mom.DEFAULT_MIN_PERIODS,
) -> DataFrame:
    """Each portfolio's eligible members with their momentum and close on D_p.

    Columns: portfolio_id, tickr, date (= D_p), close, momentum, ptf_size,
    portfolio_value. Momentum on D_p only uses bars dated on or before D_p, so
    later rows never change it.
    """
    dp = rebalance_dates(history, members, specs)
    req = clean_members(members).join(dp, "portfolio_id").select(
        "portfolio_id", "tickr", F.col("rebalance_date").alias("date")
    )
    # Only the (member, D_p) bars are scored; members without a bar on D_p drop out.
    scored = mom.momentum_at(member_history(history, members), req, window, min_periods)
    return req.join(scored, ["tickr", "date"]).join(
        specs.select("portfolio_id", "ptf_size", "portfolio_value"), "portfolio_id"
    )


def select_top_k(eligible: DataFrame) -> DataFrame:
    """S_p: the ``ptf_size`` eligible members with the highest momentum (NULLs last)."""
    return mom.top_k(eligible, ["portfolio_id"], "ptf_size")


def readiness(
    history: DataFrame, members: DataFrame, specs: DataFrame, assets: DataFrame
) -> DataFrame:
    """Can each portfolio's universe fill ``ptf_size`` with tickers that have a bar on D_p?"""
    m = clean_members(members)
    known = assets.select("tickr", F.lit(True).alias("_known"))
    counts = (
        m.join(known, "tickr", "left")
        .groupBy("portfolio_id")
        .agg(
            F.count(F.lit(1)).cast("int").alias("n_members"),
            F.count(F.when(F.col("_known").isNull(), 1)).cast("int").alias("n_unknown"),
        )
    )
    dp = rebalance_dates(history, members, specs)
    elig = (
        m.join(dp, "portfolio_id")
        .join(
            history.select("tickr", F.col("date").alias("rebalance_date")),
            ["tickr", "rebalance_date"],
            "left_semi",
        )
        .groupBy("portfolio_id")
        .agg(F.count(F.lit(1)).cast("int").alias("n_eligible"))
    )
    out = (
        specs.select("portfolio_id", "as_of", "ptf_size")
        .join(counts, "portfolio_id", "left")
        .join(dp.select("portfolio_id", "rebalance_date"), "portfolio_id", "left")
        .join(elig, "portfolio_id", "left")
    )
    n_elig = F.coalesce("n_eligible", F.lit(0))
    return out.select(
        "portfolio_id",
        "as_of",
        "ptf_size",
        F.coalesce("n_members", F.lit(0)).cast("int").alias("n_members"),
        F.coalesce("n_unknown", F.lit(0)).cast("int").alias("n_unknown"),
        "rebalance_date",
        n_elig.cast("int").alias("n_eligible"),
        (n_elig >= F.col("ptf_size")).alias("ready"),
    )
