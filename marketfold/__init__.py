"""marketfold: portfolio analytics on daily price bars, built on Spark DataFrames.

The package turns raw broker deliveries (bars, holdings, order events) into
validated price history, momentum signals, per-portfolio return and risk
estimates, maximum-Sharpe weights, whole-share allocations and rebalance order
tickets. Every step is a DataFrame transformation that runs over many tickers,
dates, portfolios and accounts at once.

Layout:
    functions/  column expressions (time zones, symbols, numeric guards)
    sources/    typed table readers, validated sinks, latest-wins tables
    operators/  DataFrame -> DataFrame building blocks
    plans/      jobs that read the tables of a folder and return a result
    streaming/  Structured Streaming versions of the incremental jobs
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
