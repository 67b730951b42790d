import datetime as dt

import pytest

from marketfold.operators import estimates


def fixture_grid(spark):
    d = [dt.date(2024, 1, i) for i in (2, 3, 4, 5)]
    rows = [(1, d[0], "A", 100.0), (1, d[1], "A", 110.0), (1, d[2], "A", 99.0), (1, d[3], "A", 108.9),
            (1, d[0], "B", 50.0), (1, d[2], "B", 55.0), (1, d[3], "B", 55.0)]
    uh = spark.createDataFrame(rows, "portfolio_id bigint, date date, tickr string, close double")
    sel = spark.createDataFrame([(1, "A"), (1, "B")], "portfolio_id bigint, tickr string")
    return estimates.price_grid(uh, sel)


def test_forward_fill_and_returns(spark):
    r = estimates.daily_returns(fixture_grid(spark))
    got = {(x["tickr"], x["date"].day): x["ret"] for x in r.collect()}
    assert got[("A", 3)] == pytest.approx(0.1) and got[("A", 4)] == pytest.approx(-0.1)
    assert got[("A", 5)] == pytest.approx(0.1)
    assert got[("B", 3)] == 0.0 and got[("B", 4)] == pytest.approx(0.1) and got[("B", 5)] == 0.0


def test_mean_and_covariance(spark):
    r = estimates.daily_returns(fixture_grid(spark))
    mu = {x["tickr"]: x["mu"] for x in estimates.expected_returns(r).collect()}
    assert mu["A"] == pytest.approx(8.4) and mu["B"] == pytest.approx(8.4)
    cov = {(x["tickr_a"], x["tickr_b"]): x["cov"] for x in estimates.sample_covariance(r).collect()}
    assert cov[("A", "A")] == pytest.approx(3.36)
    assert cov[("B", "B")] == pytest.approx(0.84)
    assert cov[("A", "B")] == pytest.approx(-1.68) and cov[("B", "A")] == pytest.approx(-1.68)


def test_price_matrix_sums_repeated_closes(spark):
    uh = spark.createDataFrame([(1, dt.date(2024, 1, 2), "A", 10.0), (1, dt.date(2024, 1, 2), "A", 11.0)],
                               "portfolio_id bigint, date date, tickr string, close double")
    assert estimates.price_matrix(uh).first()["close"] == 21.0


def test_selected_tickers_without_returns_keep_their_rows(spark):
    d = dt.date(2024, 1, 2)
    uh = spark.createDataFrame([(1, d, "A", 10.0), (1, d, "B", 11.0)], "portfolio_id bigint, date date, tickr string, close double")
    sel = spark.createDataFrame([(1, "A"), (1, "B")], "portfolio_id bigint, tickr string")
    r = estimates.daily_returns(estimates.price_grid(uh, sel))
    assert sorted(map(tuple, estimates.expected_returns(r, selection=sel).collect())) == [(1, "A", None, 0), (1, "B", None, 0)]
    assert sorted(map(tuple, estimates.sample_covariance(r, sel).collect())) == [(1, a, b, None, 0) for a in "AB" for b in "AB"]
