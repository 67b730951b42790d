"""Per-portfolio jobs: universes, selection, estimates, weights, shares.

All portfolios of ``portfolio_specs`` are processed together. The shared
stages are built once per job by :class:`PortfolioInputs`. The selection is
small (ptf_size rows per portfolio); the estimates, optimiser and allocation
that fan out from it belong to one query plan, so Spark reuses the shuffles of
the momentum scan instead of repeating them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketfold.functions.numeric import clean_weight
from marketfold.operators import allocation, bars, estimates, frontier, optimizer, universe
from marketfold.operators.spread import spread_join
from marketfold.plans.market_data import history, plausible_history
from marketfold.sources.sinks import shared_dir
from marketfold.sources.tables import read_table


class PortfolioInputs:
    """History, cleaned universes and specs of one folder, plus derived stages."""

    def __init__(self, spark: SparkSession, root: str, specs: DataFrame | None = None,
                 members: DataFrame | None = None, hist: DataFrame | None = None):
        self.spark = spark
        self.root = root
        self.history = hist if hist is not None else history(spark, root)
        self.members = members if members is not None else read_table(spark, root, "universe_members")
        self.specs = specs if specs is not None else read_table(spark, root, "portfolio_specs")
        self._selection = None
        self._weights = None
        self._returns = None

    def eligible(self) -> DataFrame:
        return universe.eligible_scores(self.history, self.members, self.specs)

    def selection(self) -> DataFrame:
        """S_p with date = D_p, close, momentum, rank, ptf_size, portfolio_value.

        The selection is at most ptf_size rows per portfolio and feeds every
        estimate, the optimiser and the allocation, so it is checkpointed once
        (into ``spark.checkpoint.dir``) instead of re-running the momentum scan
        in each branch.
        """
        if self._selection is None:
            shared_dir(self.spark)
            self._selection = universe.select_top_k(self.eligible()).checkpoint(eager=True)
        return self._selection

    def universe_history(self) -> DataFrame:
        return estimates.universe_history(self.history, self.selection())

    def grid(self) -> DataFrame:
        return estimates.price_grid(self.universe_history(), self.selection())

    def returns(self) -> DataFrame:
        """Daily returns of the grid; checkpointed once because mean, covariance and
        the optimiser all read them."""
        if self._returns is None:
            shared_dir(self.spark)
            self._returns = estimates.daily_returns(self.grid()).checkpoint(eager=True)
        return self._returns

    def weights(self) -> DataFrame:
        """Cleaned weights per selected ticker; solved once and checkpointed."""
        if self._weights is None:
            shared_dir(self.spark)
            r = self.returns()
            self._weights = optimizer.max_sharpe_weights(
                self.selection(), estimates.expected_returns(r), estimates.sample_covariance(r)
            ).checkpoint(eager=True)
        return self._weights


def momentum_asof(spark: SparkSession, root: str) -> DataFrame:
    """Each portfolio's eligible members scored on its rebalance date D_p."""
    e = PortfolioInputs(spark, root).eligible()
    return e.select("portfolio_id", "tickr", "date", "momentum")


def momentum_top_k(spark: SparkSession, root: str) -> DataFrame:
    """Per portfolio, its ptf_size strongest eligible members on D_p."""
    s = PortfolioInputs(spark, root).selection()
    return s.select("portfolio_id", "rank", "tickr", "date", "momentum")


def universe_history(spark: SparkSession, root: str) -> DataFrame:
    """All history up to D_p of each portfolio's selected tickers."""
    return PortfolioInputs(spark, root).universe_history()


def price_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Summed closes per portfolio, date and selected ticker (long form of the matrix)."""
    return estimates.price_matrix(PortfolioInputs(spark, root).universe_history())


def price_grid(spark: SparkSession, root: str) -> DataFrame:
    """Forward-filled date x ticker close grid of each portfolio."""
    return PortfolioInputs(spark, root).grid()


def daily_returns(spark: SparkSession, root: str) -> DataFrame:
    """One-period returns over each portfolio's grid."""
    return PortfolioInputs(spark, root).returns()


def expected_returns(spark: SparkSession, root: str) -> DataFrame:
    """Annualised mean return of each selected ticker per portfolio."""
    inputs = PortfolioInputs(spark, root)
    return estimates.expected_returns(inputs.returns(), selection=inputs.selection())


def sample_covariance(spark: SparkSession, root: str) -> DataFrame:
    """Annualised pairwise sample covariance of the selected tickers per portfolio."""
    inputs = PortfolioInputs(spark, root)
    return estimates.sample_covariance(inputs.returns(), inputs.selection())


def latest_prices(spark: SparkSession, root: str) -> DataFrame:
    """Close on D_p of each selected ticker."""
    return estimates.latest_prices(PortfolioInputs(spark, root).selection())


def max_sharpe_weights(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned regularised maximum-Sharpe weights per portfolio and selected ticker."""
    return PortfolioInputs(spark, root).weights().select("portfolio_id", "tickr", "weight", "status")


def efficient_frontier(spark: SparkSession, root: str, points: int = 21) -> DataFrame:
    """Least volatility of each portfolio's selected tickers for each level of expected return.

    One impossible close would decide a ticker's mean and variance, so suspect closes are left out of the estimates.
    """
    inputs = PortfolioInputs(spark, root)
    selection = inputs.selection()
    selected = inputs.history.join(selection.select("tickr").distinct(), "tickr", "left_semi")
    grid = estimates.price_grid(estimates.universe_history(plausible_history(selected), selection), selection)
    returns = estimates.daily_returns(grid).checkpoint()
    return frontier.efficient_frontier(
        selection, estimates.expected_returns(returns), estimates.sample_covariance(returns, selection), points
    )


def weight_stability(spark: SparkSession, root: str) -> DataFrame:
    """How far each optimised weight moves when any one month of returns is left out.

    Every portfolio is solved once per month of its returns. ``weight`` is the one from all returns;
    ``min_weight`` and ``max_weight`` span the runs that have a solution, ``n_failed`` counts the others.
    """
    inputs = PortfolioInputs(spark, root)
    span = optimizer.weights_without_each_month(inputs.returns())
    every = inputs.weights().select("portfolio_id", "tickr", "weight").join(span, ["portfolio_id", "tickr"], "left")
    return every.fillna(0, ["n_runs", "n_failed"])


def clean_weights(spark: SparkSession, root: str) -> DataFrame:
    """Weight cleaning applied to rank-based weights 2^-rank / Σ 2^-j per portfolio."""
    s = PortfolioInputs(spark, root).selection()
    raw = F.pow(F.lit(2.0), -F.col("rank")) / F.sum(F.pow(F.lit(2.0), -F.col("rank"))).over(
        Window.partitionBy("portfolio_id")
    )
    return s.select("portfolio_id", "tickr", raw.alias("raw_weight")).select(
        "portfolio_id", "tickr", "raw_weight", clean_weight("raw_weight").alias("weight")
    )


def equal_weight_shares(inputs: PortfolioInputs) -> DataFrame:
    """Whole shares for equal weights 1/k over each portfolio's selection."""
    return allocation.discrete_allocation(allocation.equal_weight_targets(inputs.selection()))


def discrete_allocation(spark: SparkSession, root: str) -> DataFrame:
    """Exact whole-share allocation of equal target weights within each budget."""
    return equal_weight_shares(PortfolioInputs(spark, root))


def target_allocation_from(inputs: PortfolioInputs) -> DataFrame:
    """Share targets per portfolio: selection -> estimates -> weights -> shares.

    Output: portfolio_id, tickr, weight, price, shares, leftover, status. Every
    selected ticker appears; a failed portfolio has status 'failed', NULL
    weights and no shares, so no order is derived from it.
    """
    sel = inputs.selection()
    w = inputs.weights()
    shares = allocation.discrete_allocation(allocation.cleaned_weight_targets(w, sel))
    left = shares.groupBy("portfolio_id").agg(F.first("leftover").alias("_left"))
    return (
        w.join(sel.select("portfolio_id", "tickr", F.col("close").alias("price"), "portfolio_value"),
               ["portfolio_id", "tickr"])
        .join(shares.select("portfolio_id", "tickr", "shares"), ["portfolio_id", "tickr"], "left")
        .join(left, "portfolio_id", "left")
        .select(
            "portfolio_id",
            "tickr",
            "weight",
            "price",
            F.when(F.col("status") == "optimal", F.coalesce("shares", F.lit(0))).cast("bigint").alias("shares"),
            F.when(F.col("status") == "optimal", F.coalesce("_left", F.col("portfolio_value"))).alias("leftover"),
            "status",
        )
    )


def target_allocation(spark: SparkSession, root: str) -> DataFrame:
    """The whole job from price history to optimised share targets per portfolio."""
    return target_allocation_from(PortfolioInputs(spark, root))


def universe_clean(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned universe symbols per portfolio with entry counts and known flags."""
    return universe.universe_report(
        read_table(spark, root, "universe_members"),
        read_table(spark, root, "asset_list"),
        read_table(spark, root, "bar_feed"),
    )


def universe_screen(spark: SparkSession, root: str) -> DataFrame:
    """Members each portfolio may hold: active, tradable, on an allowed exchange."""
    return universe.screen_members(
        read_table(spark, root, "universe_members"),
        read_table(spark, root, "asset_list"),
        read_table(spark, root, "portfolio_specs"),
    )


def tradable_lookup(spark: SparkSession, root: str) -> DataFrame:
    """Whether each cleaned universe member is a known, tradable asset."""
    return universe.tradable_members(
        read_table(spark, root, "universe_members"), read_table(spark, root, "asset_list")
    )


def portfolio_readiness(spark: SparkSession, root: str) -> DataFrame:
    """Whether each portfolio can fill ptf_size with members that have a bar on D_p."""
    i = PortfolioInputs(spark, root)
    return universe.readiness(i.history, i.members, i.specs, read_table(spark, root, "asset_list"))


def active_assets(spark: SparkSession, root: str, exchanges: list[str] | None = None) -> DataFrame:
    """Active assets, optionally only those listed on ``exchanges``."""
    a = read_table(spark, root, "asset_list").where(F.col("status") == "active")
    if exchanges is not None:
        a = a.where(F.col("exchange").isin(*exchanges))
    return a.select("tickr", "exchange", "tradable")


def bars_scan(spark: SparkSession, root: str, lookback_days: int = 30, limit: int = 200) -> DataFrame:
    """Each portfolio's universe bars over its trailing lookback, newest ``limit`` per ticker."""
    m = universe.clean_members(read_table(spark, root, "universe_members"))
    specs = read_table(spark, root, "portfolio_specs").select("portfolio_id", "as_of")
    req = m.join(specs, "portfolio_id")
    # The first and last as_of bound all lookback windows: as plain values they reach the scan.
    feed = read_table(spark, root, "bar_feed")
    first, last = specs.agg(F.min("as_of"), F.max("as_of")).first()
    if last:
        feed = bars.feed_window(feed, last, (last - first).days + lookback_days)
    j = spread_join(bars.bar_history(feed), req, "tickr")
    win = bars.lookback_window(j, F.col("as_of"), lookback_days)
    capped = bars.last_n_bars(win, limit, by=("portfolio_id", "tickr"))
    return capped.select("portfolio_id", "date", "tickr", "open", "high", "low", "close", "volume")

