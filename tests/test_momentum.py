import datetime as dt
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from marketfold.operators import momentum as mom

SCHEMA = "date date, tickr string, close double"


def series(spark, closes, tickr="A", start=dt.date(2024, 1, 1)):
    rows = [(start + dt.timedelta(days=i), tickr, float(c)) for i, c in enumerate(closes)]
    return spark.createDataFrame(rows, SCHEMA)


def last_score(spark, closes, window=20, min_periods=10):
    df = mom.momentum_score(series(spark, closes), window, min_periods)
    return df.orderBy(F.col("date").desc()).first()["momentum"]


def test_exponential_growth_scores_annualised_rate(spark):
    closes = [100 * math.exp(0.001 * i) for i in range(30)]
    assert last_score(spark, closes) == pytest.approx(28.659604, abs=1e-6)


def test_exponential_decay_is_negative(spark):
    closes = [100 * math.exp(-0.001 * i) for i in range(30)]
    assert last_score(spark, closes) == pytest.approx(-22.275526, abs=1e-6)


def test_five_point_regression(spark):
    reg = mom.rolling_regression(series(spark, [100, 102, 101, 105, 107]), 5, 5)
    row = reg.orderBy(F.col("date").desc()).first()
    assert row["n"] == 5
    assert row["slope"] == pytest.approx(0.01643048, abs=1e-8)
    assert row["r2"] == pytest.approx(0.85044847, abs=1e-8)
    assert last_score(spark, [100, 102, 101, 105, 107], 5, 5) == pytest.approx(5258.585503, abs=1e-5)


def test_constant_closes_score_zero_with_zero_fit(spark):
    reg = mom.rolling_regression(series(spark, [50.0] * 12), 20, 10).orderBy(F.col("date").desc()).first()
    assert reg["slope"] == 0.0 and reg["r2"] == 0.0
    assert last_score(spark, [50.0] * 12) == 0.0


def test_too_few_rows_or_nonpositive_close_is_null(spark):
    assert last_score(spark, [100.0 + i for i in range(9)]) is None
    closes = [100.0 + i for i in range(15)]
    closes[7] = 0.0
    assert last_score(spark, closes) is None
    closes[7] = -3.0
    assert last_score(spark, closes) is None


def test_overflowing_score_is_null_not_infinite(spark):
    closes = [1000.0 ** i for i in range(12)]
    assert last_score(spark, closes) is None


def test_scaling_prices_leaves_scores_unchanged(spark):
    closes = [100 + 3 * math.sin(i) + i for i in range(40)]
    a = mom.momentum_score(series(spark, closes)).orderBy("date").collect()
    b = mom.momentum_score(series(spark, [7.5 * c for c in closes])).orderBy("date").collect()
    for x, y in zip(a, b):
        assert (x["momentum"] is None and y["momentum"] is None) or x["momentum"] == pytest.approx(y["momentum"], rel=1e-9)


def test_later_rows_do_not_change_earlier_scores(spark):
    closes = [100 + 2 * math.cos(i) + 0.5 * i for i in range(40)]
    full = {r["date"]: r["momentum"] for r in mom.momentum_score(series(spark, closes)).collect()}
    cut = {r["date"]: r["momentum"] for r in mom.momentum_score(series(spark, closes[:25])).collect()}
    for d, v in cut.items():
        assert full[d] == v


def test_latest_path_matches_per_bar_path(spark):
    df = series(spark, [100 + i + (i % 3) for i in range(30)], "A").unionByName(
        series(spark, [80 - 0.5 * i + (i % 4) for i in range(25)], "B")
    )
    per_bar = mom.momentum_score(df)
    last_dates = per_bar.groupBy("tickr").agg(F.max("date").alias("date"))
    want = {r["tickr"]: r["momentum"] for r in per_bar.join(last_dates, ["tickr", "date"]).collect()}
    got = {r["tickr"]: r["momentum_20"] for r in mom.latest_momentum(df).collect()}
    assert got.keys() == want.keys()
    for k in want:
        assert got[k] == pytest.approx(want[k], rel=1e-9)


def test_top_k_orders_nulls_last_and_ties_by_ticker(spark):
    rows = [("A", 5.0), ("B", 5.0), ("C", -1.0), ("D", None), ("E", None)]
    df = spark.createDataFrame(rows, "tickr string, momentum double").withColumn("g", F.lit(1))
    got = [r["tickr"] for r in mom.top_k(df, ["g"], 4).orderBy("rank").collect()]
    assert got == ["A", "B", "C", "D"]


def test_requested_dates_path_matches_per_bar_path(spark):
    df = series(spark, [100 + i + (i % 3) for i in range(30)], "A").unionByName(
        series(spark, [80 - 0.5 * i + (i % 4) for i in range(25)], "B")
    ).unionByName(series(spark, [50.0] * 5 + [0.0] + [50.0 + i for i in range(20)], "C"))
    per_bar = {(r["tickr"], r["date"]): r["momentum"] for r in mom.momentum_score(df).collect()}
    req = df.select("tickr", "date").unionByName(
        spark.createDataFrame([("A", dt.date(2030, 1, 1))], "tickr string, date date")
    )
    got = {(r["tickr"], r["date"]): r["momentum"] for r in mom.momentum_at(df, req).collect()}
    assert got.keys() == per_bar.keys()
    for k, v in per_bar.items():
        assert (v is None and got[k] is None) or got[k] == pytest.approx(v, rel=1e-9)


def test_rolling_regression_at_any_window(spark):
    rng = np.random.default_rng(5)
    closes = {"WALK": np.exp(np.cumsum(rng.normal(size=400) * 0.02)), "FLAT": np.full(300, 7.3), "HOLE": np.where(np.arange(90) == 40, 0.0, 5.0 + np.arange(90)), "ONE": [2.0]}
    rows = [(t, dt.date(2020, 1, 1) + dt.timedelta(i), float(c)) for t, v in closes.items() for i, c in enumerate(v)]
    hist = spark.createDataFrame(rows, "tickr string, date date, close double")
    for window in (3, 20, 250):
        got = {(r.tickr, r.date): r for r in mom.rolling_regression(hist, window, 2).collect()}
        assert len(got) == len(rows)
        for t, v in closes.items():
            for i in range(len(v)):
                frame = np.asarray(v[max(0, i + 1 - window) : i + 1])
                r = got[t, dt.date(2020, 1, 1) + dt.timedelta(i)]
                assert r.n == len(frame)
                if len(frame) < 2 or frame.min() <= 0:
                    assert r.slope is None and r.r2 is None
                elif t == "FLAT":
                    assert r.slope == pytest.approx(0, abs=1e-15) and r.r2 == 0
                else:
                    x, y = np.arange(len(frame)), np.log(frame)
                    assert r.slope == pytest.approx(np.polyfit(x, y, 1)[0], abs=1e-10)
                    assert r.r2 == pytest.approx(np.corrcoef(x, y)[0, 1] ** 2, abs=1e-8)


def test_many_windows_and_dates_shuffle_only_the_history(spark):
    day = dt.date(2024, 1, 1)
    rows = [(t, day + dt.timedelta(i), 10.0 + (i * k) % 7) for k, t in enumerate("ABC", 2) for i in range(40)]
    history = spark.createDataFrame(rows, "tickr string, date date, close double")
    dates = spark.createDataFrame([(day + dt.timedelta(i),) for i in (5, 20, 39)], "day date")
    got = mom.momentum_on(history, dates, [(10, 5), (20, 10)])
    plan = got._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") <= 2
    for w in (10, 20):
        want = mom.momentum_at(history, history.join(dates.toDF("date"), "date"), w, w // 2)
        want = sorted((r.tickr, r.date, r.momentum) for r in want.collect())
        have = sorted((r.tickr, r.date, r[f"momentum_{w}"]) for r in got.collect())
        assert [r[:2] for r in have] == [r[:2] for r in want] and len(have) == 9
        for a, b in zip(have, want):
            assert a[2] is b[2] is None or a[2] == pytest.approx(b[2], rel=1e-9)
