"""Regression momentum.

Over a ticker's last n <= W history rows up to a date, regress y = ln(close)
on the row position x (rows, not calendar days), giving slope b and fit r².
The momentum score is ``(exp(b)^252 - 1) * 100 * r²``: the annualised growth
rate in percent, weighted by how well a straight line explains the log price.

Rules:
* NULL when n < min_periods or any close in the frame is <= 0;
* a constant frame has slope 0 and r² 0, so it scores 0;
* a score that is not a finite double is NULL (never NaN or infinite).

Shifting x changes neither b nor r², so one row number per ticker serves
every frame. Three evaluation paths share these rules:

* ``rolling_regression`` / ``momentum_score`` score every bar (one shuffle by
  ticker, and a time per bar that does not depend on W);
* ``latest_momentum`` scores only each ticker's newest bar up to a cut-off
  date from its last W rows (a group limit plus one hash aggregate);
* ``momentum_at`` scores only requested (ticker, date) bars, such as each
  portfolio's rebalance date, from the W positions ending at them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from marketfold.functions.numeric import finite_or_null

# Trading periods per year used to annualise the daily slope.
PERIODS_PER_YEAR = 252
DEFAULT_WINDOW = 20
DEFAULT_MIN_PERIODS = 10


def log_close(close: str | Column = "close") -> Column:
    """ln(close) for positive closes, NULL otherwise."""
    c = F.col(close) if isinstance(close, str) else close
    return F.when(c > 0, F.log(c))


def _fit(n: Column, n_pos: Column, cov_xy: Column, var_x: Column, var_y: Column, min_periods: int):
    ok = (n >= min_periods) & (n_pos == n)
    slope = F.when(ok, cov_xy / var_x)
    r2 = F.when(ok, F.when(var_y == 0, F.lit(0.0)).otherwise(cov_xy * cov_xy / (var_x * var_y)))
    return slope, r2


def score(slope: Column, r2: Column) -> Column:
    """Momentum score from a daily log slope and fit; NULL unless finite."""
    raw = (F.exp(F.lit(float(PERIODS_PER_YEAR)) * slope) - F.lit(1.0)) * F.lit(100.0) * r2
    return finite_or_null(raw)


def rolling_regression(
    history: DataFrame,
    window: int = DEFAULT_WINDOW,
    min_periods: int = DEFAULT_MIN_PERIODS,
    by: Sequence[str] = ("tickr",),
) -> DataFrame:
    """Per bar: rows used ``n``, ``slope`` and ``r2`` of the trailing regression.

    Adds columns n (int), slope, r2 to ``history``; the frame is the last
    ``window`` rows of the same ``by`` group ordered by date.

    Rows are cut into blocks of ``window``. A frame then is the end of one block
    and the start of the next, and both are running sums, so the time per bar
    does not grow with the window. Nothing is subtracted, so no digits are lost
    and a constant frame stays exactly constant.
    """
    order = Window.partitionBy(*by).orderBy("date")
    block = Window.partitionBy(*by, "_block")
    start = block.orderBy("_x").rowsBetween(Window.unboundedPreceding, 0)
    end = block.orderBy(F.desc("_x")).rowsBetween(Window.unboundedPreceding, 0)
    x, y = F.col("_x").cast("double"), F.col("_y")

    def sums(over: WindowSpec) -> Column:
        parts = {"n": F.count("*"), "pos": F.count(y), "mx": F.avg(x), "my": F.avg(y), "xx": F.var_pop(x), "yy": F.var_pop(y), "xy": F.covar_pop(x, y)}
        return F.struct("_moves", *(c.over(over).alias(k) for k, c in parts.items()))

    base = history.withColumn("_y", log_close()).withColumn("_x", F.row_number().over(order))
    base = base.withColumn("_block", F.floor((F.col("_x") - 1) / window))
    # How often the close has changed so far: means of equal closes may differ by rounding, this can't.
    base = base.withColumn("_moves", (F.col("_y") != F.lag("_y").over(order)).cast("int"))
    base = base.withColumn("_moves", F.coalesce(F.sum("_moves").over(order), F.lit(0)))
    base = base.withColumn("_end", sums(end)).withColumn("_a", sums(start))
    # The row that the frame begins with; a frame that fills its block has no other part.
    base = base.withColumn("_b", F.when(F.col("_x") % window != 0, F.lag("_end", window - 1).over(order)))
    here, before = (lambda c: F.col(f"_a.{c}")), (lambda c: F.coalesce(F.col(f"_b.{c}"), F.lit(0)))
    n = here("n") + before("n")

    def joined(c: str) -> Column:
        apart = (here(f"m{c[0]}") - before(f"m{c[0]}")) * (here(f"m{c[1]}") - before(f"m{c[1]}"))
        return (here("n") * here(c) + before("n") * before(c) + here("n") * before("n") / n * apart) / n

    flat = here("_moves") == F.col("_b._moves")
    fits = base.select(
        *history.columns, n.alias("_n"), (here("pos") + before("pos")).alias("_pos"), joined("xy").alias("_xy"), joined("xx").alias("_xx"),
        F.when(flat, 0.0).otherwise(joined("yy")).alias("_yy"),
    )
    slope, r2 = _fit(F.col("_n"), F.col("_pos"), F.col("_xy"), F.col("_xx"), F.col("_yy"), min_periods)
    return fits.select(*history.columns, F.col("_n").cast("int").alias("n"), slope.alias("slope"), r2.alias("r2"))


def momentum_score(
    history: DataFrame,
    window: int = DEFAULT_WINDOW,
    min_periods: int = DEFAULT_MIN_PERIODS,
    by: Sequence[str] = ("tickr",),
) -> DataFrame:
    """Adds ``momentum`` (the score of each bar on its own date) to ``history``."""
    reg = rolling_regression(history, window, min_periods, by)
    return reg.withColumn("momentum", score(F.col("slope"), F.col("r2"))).drop("n", "slope", "r2")


def latest_momentum(
    history: DataFrame,
    windows: Sequence[tuple[int, int]] = ((DEFAULT_WINDOW, DEFAULT_MIN_PERIODS),),
    by: Sequence[str] = ("tickr",),
) -> DataFrame:
    """Momentum of each group's newest bar, for one or more (window, min_periods).

    Keeps only the last max(window) rows per group (a window group limit), then
    computes every requested regression in a single aggregation with
    conditional inputs. Returns one row per group with ``date`` (the newest
    date), ``close`` and one ``momentum_<window>`` column per window.
    Filter ``history`` by date beforehand to score as of an earlier day.
    """
    widest = max(w for w, _ in windows)
    recent = history.withColumn(
        "_rn", F.row_number().over(Window.partitionBy(*by).orderBy(F.col("date").desc()))
    ).where(F.col("_rn") <= widest)
    return _score_last_rows(recent, windows, by)


def momentum_on(history: DataFrame, dates: DataFrame, windows: Sequence[tuple[int, int]]) -> DataFrame:
    """Momentum of every ticker with a bar on one of a few ``dates`` (one column), for each (window, min_periods).

    A ticker's bars meet its own requests where they lie, and one aggregation scores all windows, so only
    the history is shuffled, however many dates and windows there are. Columns are those of ``latest_momentum``.
    """
    order = Window.partitionBy("tickr").orderBy("date")
    bars = history.select("tickr", "date", "close", F.row_number().over(order).alias("_i"))
    at = bars.join(F.broadcast(dates.toDF("date")), "date", "left_semi").select("tickr", F.col("_i").alias("_last"))
    rows = bars.join(at.hint("merge"), "tickr").withColumn("_rn", F.col("_last") - F.col("_i") + 1)
    rows = rows.where(F.col("_rn").between(1, max(w for w, _ in windows)))
    return _score_last_rows(rows, windows, ("tickr", "_last")).drop("_last")


def _score_last_rows(recent: DataFrame, windows: Sequence[tuple[int, int]], by: Sequence[str]) -> DataFrame:
    """Scores of each group's newest bar; ``_rn`` numbers its bars from the newest."""
    recent = recent.withColumn("_x", -F.col("_rn").cast("double")).withColumn("_y", log_close())
    aggs = [F.max("date").alias("date"), F.max_by("close", "date").alias("close")]
    for w, _ in windows:
        inw = F.col("_rn") <= w
        x = F.when(inw, F.col("_x"))
        y = F.when(inw, F.col("_y"))
        aggs += [
            F.count(F.when(inw, F.lit(1))).alias(f"_n{w}"),
            F.count(y).alias(f"_np{w}"),
            F.covar_pop(x, y).alias(f"_c{w}"),
            F.var_pop(x).alias(f"_vx{w}"),
            F.var_pop(y).alias(f"_vy{w}"),
        ]
    g = recent.groupBy(*by).agg(*aggs)
    outs = []
    for w, m in windows:
        slope, r2 = _fit(
            F.col(f"_n{w}"), F.col(f"_np{w}"), F.col(f"_c{w}"), F.col(f"_vx{w}"), F.col(f"_vy{w}"), m
        )
        outs.append(score(slope, r2).alias(f"momentum_{w}"))
    return g.select(*by, "date", "close", *outs)


def momentum_at(
    history: DataFrame,
    requests: DataFrame,
    window: int = DEFAULT_WINDOW,
    min_periods: int = DEFAULT_MIN_PERIODS,
) -> DataFrame:
    """Momentum of the requested (tickr, date) bars only.

    Every history row gets its position in its ticker's series (one plain
    window, no frame aggregates). A request on a date where the ticker has a
    bar is expanded to the ``window`` positions ending at that bar and joined
    back on (tickr, position), so the work is one pass over the history plus
    ``window`` rows per request, however many bars a ticker has. Requests on a
    date without a bar return nothing. Output: tickr, date, close, momentum.
    """
    pos = history.select(
        "tickr",
        "date",
        "close",
        F.row_number().over(Window.partitionBy("tickr").orderBy("date")).alias("_i"),
    )
    req = requests.select("tickr", "date").distinct().join(pos, ["tickr", "date"])
    frame = req.select(
        "tickr",
        F.col("date").alias("_at"),
        F.explode(F.sequence(F.greatest(F.col("_i") - (window - 1), F.lit(1)), F.col("_i"))).alias("_i"),
    )
    rows = frame.join(pos.select("tickr", "_i", F.col("close").alias("_c")), ["tickr", "_i"])
    x = F.col("_i").cast("double")
    y = log_close("_c")
    g = rows.groupBy("tickr", "_at").agg(
        F.count(F.lit(1)).alias("_n"),
        F.count(y).alias("_np"),
        F.covar_pop(x, y).alias("_c"),
        F.var_pop(x).alias("_vx"),
        F.var_pop(y).alias("_vy"),
        F.max_by("_c", "_i").alias("close"),
    )
    slope, r2 = _fit(F.col("_n"), F.col("_np"), F.col("_c"), F.col("_vx"), F.col("_vy"), min_periods)
    return g.select("tickr", F.col("_at").alias("date"), "close", score(slope, r2).alias("momentum"))


def rank_by_momentum(df: DataFrame, by: Sequence[str], rank_col: str = "rank") -> Column:
    """Rank within ``by``: momentum descending, NULLs last, ties by ticker ascending."""
    w = Window.partitionBy(*by).orderBy(F.col("momentum").desc_nulls_last(), F.col("tickr").asc())
    return F.row_number().over(w).cast("int").alias(rank_col)


def top_k(df: DataFrame, by: Sequence[str], k) -> DataFrame:
    """Rows ranked 1..k per ``by`` group; ``k`` is an int or a column (per-group size)."""
    ranked = df.withColumn("rank", rank_by_momentum(df, by))
    bound = F.lit(k) if isinstance(k, int) else (F.col(k) if isinstance(k, str) else k)
    return ranked.where(F.col("rank") <= bound)


def daily_ranks(scored: DataFrame) -> DataFrame:
    """Cross-sectional rank of every bar among all tickers with a bar that date."""
    per_day = Window.partitionBy("date")
    return scored.select(
        "date",
        "tickr",
        "momentum",
        rank_by_momentum(scored, ["date"]),
        F.count(F.lit(1)).over(per_day).cast("int").alias("n_candidates"),
    )


def daily_quantiles(
    scored: DataFrame, probabilities: Sequence[float] = (0.1, 0.5, 0.9), accuracy: int = 10000
) -> DataFrame:
    """Approximate quantiles of the non-NULL scores of each date.

    ``percentile_approx`` keeps a mergeable sketch per date, so the aggregation
    combines partial results map-side and never gathers a day's scores in one
    place. Its rank error is at most n / accuracy.
    """
    s = scored.where(F.col("momentum").isNotNull())
    g = s.groupBy("date").agg(
        F.count(F.lit(1)).cast("int").alias("n_scored"),
        F.percentile_approx("momentum", list(probabilities), accuracy).alias("_q"),
    )
    names = [f"q{int(round(p * 100)):02d}" for p in probabilities]
    return g.select("date", "n_scored", *[F.col("_q")[i].alias(n) for i, n in enumerate(names)])
