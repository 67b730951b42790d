"""Daily bars: from raw broker deliveries to one validated bar per ticker and session.

A *bar* is (tickr, date) where date is the New York date of the bar start ``t``.
The broker may deliver a bar several times (backfills, corrections, exact
repeats); the delivery with the latest ``fetched_at`` is the broker's current
value. Everything downstream reads the *history*: the current delivery of each
bar, minus bars whose current delivery lacks a price.

Partitioning: deliveries are hash-partitioned by ticker once. The per-bar
reduction and every per-ticker window that follows (momentum, last-n, as-of)
reuse that partitioning, so the whole chain costs one shuffle of the feed.
Bars per ticker are bounded by the number of sessions, so this key cannot
concentrate a large share of the rows in one task.
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketfold.functions.dates import exchange_date

PRICE_FIELDS = ("open", "high", "low", "close")
BAR_FIELDS = ("open", "high", "low", "close", "volume")
# The six fields of a stored quote, in warehouse order.
QUOTE_FIELDS = ("date", "tickr", "open", "close", "high", "low")


def deliveries(feed: DataFrame) -> DataFrame:
    """Feed rows with their session ``date``, hash-partitioned by ticker."""
    return feed.withColumn("date", exchange_date("t")).repartition("tickr")


def feed_window(feed: DataFrame, as_of: str | datetime.date, lookback_days: int) -> DataFrame:
    """Feed rows that can belong to sessions from ``as_of - lookback_days`` to ``as_of``.

    A plain range on the bar start, a day wider at both ends than any time zone needs, which
    reaches the scan and skips files; ``lookback_window`` then cuts by session date.
    """
    day = F.lit(as_of).cast("date")
    first, end = F.date_sub(day, lookback_days + 1), F.date_add(day, 2)
    return feed.where((F.col("t") >= first.cast("timestamp")) & (F.col("t") < end.cast("timestamp")))


def current_deliveries(feed: DataFrame) -> DataFrame:
    """One row per bar: the values of its latest-fetched delivery, NULLs as delivered.

    Exact repeats share their ``fetched_at`` and values, so they collapse. The
    reduction is a hash aggregate (``max_by`` per field) on the ticker
    partitioning of ``deliveries``.
    """
    d = deliveries(feed)
    vals = [F.max_by(c, "fetched_at").alias(c) for c in (*BAR_FIELDS, "request_id")]
    return d.groupBy("tickr", "date").agg(*vals, F.max("fetched_at").alias("fetched_at"))


def has_all_prices(prefix: str = "") -> F.Column:
    cond = None
    for c in PRICE_FIELDS:
        e = F.col(prefix + c).isNotNull()
        cond = e if cond is None else cond & e
    return cond


def bar_history(feed: DataFrame) -> DataFrame:
    """The validated daily history: current bars with all four prices present.

    Columns: date, tickr, open, high, low, close, volume, fetched_at. Prices are
    copied unchanged; zero, negative and spiking closes are kept.
    """
    cur = current_deliveries(feed)
    return cur.where(has_all_prices()).select(
        "date", "tickr", "open", "high", "low", "close", "volume", "fetched_at"
    )


def quarantined_bars(feed: DataFrame) -> DataFrame:
    """Bars whose current delivery misses a price, with the missing field names.

    ``reason`` lists the NULL fields among open, high, low, close in that order,
    joined by ','. A bar that was incomplete once but whose latest delivery is
    complete is not listed; a NULL volume alone never quarantines.
    """
    cur = current_deliveries(feed)
    reason = F.concat_ws(",", *[F.when(F.col(c).isNull(), F.lit(c)) for c in PRICE_FIELDS])
    return cur.where(~has_all_prices()).select(
        "tickr", "date", "fetched_at", "request_id", reason.alias("reason")
    )


def bar_corrections(feed: DataFrame) -> DataFrame:
    """Bars delivered more than once with different values.

    Deliveries are the distinct ``fetched_at`` of a bar. A bar is listed when its
    deliveries disagree on any of open, high, low, close or volume, NULL being
    equal to NULL and different from any value. The test is done with min, max
    and non-null counts, so it needs no distinct aggregation.
    """
    d = deliveries(feed).dropDuplicates(["tickr", "date", "fetched_at"])
    differs = None
    aggs = [F.count(F.lit(1)).alias("n_deliveries")]
    for c in BAR_FIELDS:
        aggs += [
            F.min(c).alias(f"_min_{c}"),
            F.max(c).alias(f"_max_{c}"),
            F.count(c).alias(f"_cnt_{c}"),
        ]
    g = d.groupBy("tickr", "date").agg(
        *aggs,
        F.min("fetched_at").alias("first_fetched_at"),
        F.max("fetched_at").alias("last_fetched_at"),
        F.min_by("close", "fetched_at").alias("first_close"),
        F.max_by("close", "fetched_at").alias("last_close"),
    )
    for c in BAR_FIELDS:
        e = (F.col(f"_min_{c}") != F.col(f"_max_{c}")) | (
            (F.col(f"_cnt_{c}") > 0) & (F.col(f"_cnt_{c}") < F.col("n_deliveries"))
        )
        differs = e if differs is None else differs | e
    return g.where(differs).select(
        "tickr",
        "date",
        F.col("n_deliveries").cast("int"),
        "first_fetched_at",
        "last_fetched_at",
        "first_close",
        "last_close",
        (~F.col("first_close").eqNullSafe(F.col("last_close"))).alias("close_changed"),
    )


def late_bars(feed: DataFrame, min_lag_days: int = 1) -> DataFrame:
    """Bars whose first delivery came ``min_lag_days`` or more after their session.

    Only the first delivery counts: a later correction does not make a bar late.
    """
    g = deliveries(feed).groupBy("tickr", "date").agg(F.min("fetched_at").alias("first_fetched_at"))
    lag = F.datediff(exchange_date("first_fetched_at"), F.col("date"))
    return g.select("tickr", "date", "first_fetched_at", lag.cast("int").alias("lag_days")).where(
        F.col("lag_days") >= min_lag_days
    )


def missing_sessions(feed: DataFrame, calendar: DataFrame) -> DataFrame:
    """Sessions inside each ticker's listing span with no delivery at all.

    The span runs from the ticker's first to its last bar date (every delivery
    counts, whatever its prices). The calendar is one row per session, a few
    hundred rows a year, so it is broadcast into the span join.
    """
    d = deliveries(feed).select("tickr", "date")
    seen = d.distinct()
    spans = seen.groupBy("tickr").agg(F.min("date").alias("first"), F.max("date").alias("last"))
    sessions = F.broadcast(calendar.select(F.col("date").alias("session")))
    expected = spans.join(
        sessions, (sessions.session >= spans["first"]) & (sessions.session <= spans["last"])
    ).select("tickr", F.col("session").alias("date"))
    return expected.join(seen, ["tickr", "date"], "left_anti")


def last_n_bars(history: DataFrame, n: int = 200, by: tuple[str, ...] = ("tickr",)) -> DataFrame:
    """The ``n`` newest bars of each ticker (or of each ``by`` group).

    A literal bound lets Spark cut each group before the full sort.
    """
    w = Window.partitionBy(*by).orderBy(F.col("date").desc())
    return history.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= n).drop("_rn")


def latest_cross_section(history: DataFrame) -> DataFrame:
    """Bars dated on the latest date of the whole history."""
    latest = history.agg(F.max("date").alias("date"))
    return history.join(F.broadcast(latest), "date", "left_semi")


def resample_bars(history: DataFrame, timeframe: str = "week") -> DataFrame:
    """Roll daily bars up to weekly (Monday-start) or monthly bars per ticker.

    open is the first bar's open, close the last bar's close, high the max,
    low the min, volume the sum of non-NULL volumes (NULL if all are NULL).
    """
    unit = {"week": "week", "month": "month"}[timeframe]
    start = F.to_date(F.date_trunc(unit, F.col("date").cast("timestamp_ntz")))
    g = history.withColumn("week_start", start).groupBy("tickr", "week_start")
    return g.agg(
        F.min_by("open", "date").alias("open"),
        F.max("high").alias("high"),
        F.min("low").alias("low"),
        F.max_by("close", "date").alias("close"),
        F.sum("volume").alias("volume"),
        F.count(F.lit(1)).cast("int").alias("n_sessions"),
    )


def flag_suspect_closes(history: DataFrame, factor: float = 10.0) -> DataFrame:
    """Adds ``reason``: 'not_positive', 'spike', or NULL for a plausible close.

    A spike is at least ``factor`` times both reference closes, or at most that part of both. These
    are the positive closes just before and after it; at the start or end of a ticker's history, the
    two nearest on the other side. A jump that the next bar confirms is therefore no spike.
    """
    w = Window.partitionBy("tickr", F.col("close") > 0).orderBy("date")
    near = lambda back: F.lag("close", back).over(w)
    flagged = history.withColumn("_a", F.coalesce(near(1), near(-2))).withColumn("_b", F.coalesce(near(-1), near(2)))
    c, low, high = F.col("close"), F.least("_a", "_b"), F.greatest("_a", "_b")
    both = F.col("_a").isNotNull() & F.col("_b").isNotNull()
    spike = both & ((c >= factor * high) | (factor * c <= low))
    return flagged.withColumn("reason", F.when(c <= 0, "not_positive").when(spike, "spike")).drop("_a", "_b")


def lookback_window(history: DataFrame, as_of, lookback_days: int) -> DataFrame:
    """Bars dated from ``as_of - lookback_days`` to ``as_of`` (calendar days, inclusive).

    ``as_of`` is a date literal or a column (for per-portfolio dates).
    """
    a = F.lit(as_of).cast("date") if not isinstance(as_of, F.Column) else as_of
    return history.where((F.col("date") >= F.date_sub(a, lookback_days)) & (F.col("date") <= a))


def to_quotes(history: DataFrame) -> DataFrame:
    """The six stored quote fields, in warehouse order."""
    return history.select(*QUOTE_FIELDS)


def unpivot_bars(wide: DataFrame, time_col: str = "date", bars_col: str = "bars") -> DataFrame:
    """Wide barset (per time a map from ticker to a struct of bar fields) to one row per time and ticker.

    Cells with no bar (a NULL struct or a struct of NULL fields) are dropped, as a stacked barset has
    no row for them. The schema doesn't depend on the tickers.
    """
    fields = wide.schema[bars_col].dataType.valueType.names
    long = wide.select(time_col, F.explode(bars_col).alias("tickr", "bar"))
    return long.select(time_col, "tickr", "bar.*").dropna("all", subset=fields)
