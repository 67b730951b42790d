"""Every job of the library by name, for the command line and the test suite.

Each job is a function ``(spark, folder of input tables) -> DataFrame``. Jobs
that also write tables place them under ``spark.checkpoint.dir`` unless given
an explicit output folder.
"""

from __future__ import annotations

from marketfold.plans import accounting, backtest, daily, market_data, portfolio, quote_store, signals, trading
from marketfold.streaming import bars as bar_streams
from marketfold.streaming import orders as order_streams

JOBS = {
    # validated history and feed audits
    "bar_history": market_data.bar_history,
    "history_scan": market_data.history_scan,
    "history_sorted": market_data.history_sorted,
    "latest_date": market_data.latest_date,
    "lookback_range": market_data.lookback_range,
    "latest_quotes": market_data.latest_quotes,
    "last_n_bars": market_data.last_n_bars,
    "bar_corrections": market_data.bar_corrections,
    "suspect_closes": market_data.suspect_closes,
    "late_bars": market_data.late_bars,
    "missing_sessions": market_data.missing_sessions,
    "bars_resample": market_data.bars_resample,
    "quotes_validate": market_data.quotes_validate,
    "quotes_export": market_data.quotes_export,
    "bars_upsert": market_data.bars_upsert,
    "refresh_quotes": daily.refresh_quotes,
    "load_summary": daily.load_summary,
    "quotes_incremental_refresh": quote_store.quotes_incremental_refresh,
    "daily_run": daily.daily_run,
    "daily_run_backdated": daily.daily_run_backdated,
    # momentum signals
    "rolling_regression": signals.rolling_regression,
    "momentum_score": signals.momentum_score,
    "momentum_top10": signals.momentum_top10,
    "momentum_parameter_sweep": signals.momentum_parameter_sweep,
    "momentum_rank_daily": signals.momentum_rank_daily,
    "momentum_quantiles": signals.momentum_quantiles,
    "monthly_top_momentum": signals.monthly_top_momentum,
    "daily_picks_as_known": signals.daily_picks_as_known,
    "momentum_decile_returns": signals.momentum_decile_returns,
    "momentum_walk_forward": signals.momentum_walk_forward,
    # portfolios
    "momentum_asof": portfolio.momentum_asof,
    "momentum_top_k": portfolio.momentum_top_k,
    "universe_history": portfolio.universe_history,
    "price_matrix": portfolio.price_matrix,
    "price_grid": portfolio.price_grid,
    "daily_returns": portfolio.daily_returns,
    "expected_returns": portfolio.expected_returns,
    "sample_covariance": portfolio.sample_covariance,
    "latest_prices": portfolio.latest_prices,
    "max_sharpe_weights": portfolio.max_sharpe_weights,
    "weight_stability": portfolio.weight_stability,
    "efficient_frontier": portfolio.efficient_frontier,
    "clean_weights": portfolio.clean_weights,
    "discrete_allocation": portfolio.discrete_allocation,
    "target_allocation": portfolio.target_allocation,
    "universe_clean": portfolio.universe_clean,
    "universe_screen": portfolio.universe_screen,
    "tradable_lookup": portfolio.tradable_lookup,
    "portfolio_readiness": portfolio.portfolio_readiness,
    "active_assets": portfolio.active_assets,
    "bars_scan": portfolio.bars_scan,
    "rebalance_backtest": backtest.rebalance_backtest,
    "rebalance_backtest_reinvested": backtest.rebalance_backtest_reinvested,
    # accounts and orders
    "positions_snapshot": trading.positions_snapshot,
    "account_gate": trading.account_gate,
    "account_exposure": trading.account_exposure,
    "account_risk": trading.account_risk,
    "account_statements": accounting.account_statements,
    "realized_gains": accounting.realized_gains,
    "liquidity_capped_orders": accounting.liquidity_capped_orders,
    "positions_marked": trading.positions_marked,
    "account_targets": trading.account_targets,
    "order_diff": trading.order_diff,
    "positions_vs_target": trading.positions_vs_target,
    "target_vs_positions": trading.target_vs_positions,
    "sell_orders": trading.sell_orders,
    "buy_orders": trading.buy_orders,
    "order_tickets": trading.order_tickets,
    "limit_order_tickets": trading.limit_order_tickets,
    "execution_shortfall": trading.execution_shortfall,
    "target_drift": trading.target_drift,
    "orders_net_of_open": trading.orders_net_of_open,
    "order_budget_check": trading.order_budget_check,
    "rebalance_orders": trading.rebalance_orders,
    "current_orders": trading.current_orders,
    "orders_by_status": trading.orders_by_status,
    "open_order_exposure": trading.open_order_exposure,
    "order_fill_report": trading.order_fill_report,
    "order_event_lag": trading.order_event_lag,
    "market_open_flag": trading.market_open_flag,
    "market_hours": trading.market_hours,
    "order_state_merge": trading.order_state_merge,
    # streams
    "bar_feed_stream": bar_streams.bar_feed_stream,
    "momentum_latest_stream": bar_streams.momentum_latest_stream,
    "order_updates_stream": order_streams.order_updates_stream,
}
