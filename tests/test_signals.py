import datetime as dt
import math
import os

import pandas as pd
from pyspark.sql import functions as F

from marketfold.operators import momentum as mom
from marketfold.operators import universe
from marketfold.plans import signals


def test_quantiles_are_scores_within_the_rank_tolerance(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    q = signals.momentum_quantiles(spark, root).toPandas().set_index("date")
    scores = signals.momentum_score(spark, root).where(F.col("momentum").isNotNull()).toPandas()
    for d, g in scores.groupby("date"):
        vals = sorted(g["momentum"])
        n = len(vals)
        row = q.loc[d]
        assert row["n_scored"] == n
        for col, phi in (("q10", 0.1), ("q50", 0.5), ("q90", 0.9)):
            target = math.ceil(phi * n)
            ranks = [i + 1 for i, v in enumerate(vals) if v == row[col]]
            assert ranks, f"{d} {col} is not a score of that day"
            assert min(abs(r - target) for r in ranks) <= 0.01 * n + 1e-9


def test_ticker_without_bar_on_rebalance_date_is_not_eligible(spark):
    day = [dt.date(2024, 1, 1) + dt.timedelta(days=i) for i in range(30)]
    rows = []
    for i, d in enumerate(day):
        rows.append((d, "UP", 100.0 * math.exp(0.05 * i)))
        rows.append((d, "FLAT", 100.0 + (i % 2)))
        if i < 29:
            rows.append((d, "GONE", 100.0 * math.exp(0.2 * i)))
    hist = spark.createDataFrame(rows, "date date, tickr string, close double")
    members = spark.createDataFrame(
        [(1, " up", dt.datetime(2024, 1, 1)), (1, "FLAT", dt.datetime(2024, 1, 1)), (1, "gone ", dt.datetime(2024, 1, 1))],
        "portfolio_id bigint, tickr string, added_at timestamp",
    )
    specs = spark.createDataFrame(
        [(1, day[-1], 2, 1000.0)], "portfolio_id bigint, as_of date, ptf_size int, portfolio_value double"
    )
    elig = universe.eligible_scores(hist, members, specs)
    assert sorted(r["tickr"] for r in elig.collect()) == ["FLAT", "UP"]
    top = universe.select_top_k(elig).orderBy("rank").collect()
    assert [r["tickr"] for r in top] == ["UP", "FLAT"]
    assert {r["date"] for r in top} == {day[-1]}


def test_rows_after_as_of_change_nothing(spark):
    day = [dt.date(2024, 1, 1) + dt.timedelta(days=i) for i in range(40)]
    rows = [(d, t, 100.0 + k * i + (i % 3)) for i, d in enumerate(day) for k, t in ((1, "A"), (-1, "B"))]
    hist = spark.createDataFrame(rows, "date date, tickr string, close double")
    members = spark.createDataFrame([(1, "A", dt.datetime(2024, 1, 1)), (1, "B", dt.datetime(2024, 1, 1))],
                                    "portfolio_id bigint, tickr string, added_at timestamp")
    specs = spark.createDataFrame([(1, day[25], 2, 1000.0)], "portfolio_id bigint, as_of date, ptf_size int, portfolio_value double")
    full = universe.eligible_scores(hist, members, specs).select("tickr", "date", "momentum").toPandas()
    cut = universe.eligible_scores(hist.where(F.col("date") <= day[25]), members, specs).select("tickr", "date", "momentum").toPandas()
    pd.testing.assert_frame_equal(full.sort_values("tickr").reset_index(drop=True), cut.sort_values("tickr").reset_index(drop=True))


def test_rank_daily_has_no_gaps(spark):
    rows = [(dt.date(2024, 1, 2), t, m) for t, m in (("A", 1.0), ("B", None), ("C", 1.0), ("D", -2.0))]
    df = spark.createDataFrame(rows, "date date, tickr string, momentum double")
    got = {r["tickr"]: (r["rank"], r["n_candidates"]) for r in mom.daily_ranks(df).collect()}
    assert got == {"A": (1, 4), "C": (2, 4), "D": (3, 4), "B": (4, 4)}
