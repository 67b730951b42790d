import datetime

from marketfold.operators.bars import unpivot_bars
from marketfold.operators.replay import replay_rebalances

DAYS = [datetime.date(2024, m, 28) for m in (1, 2, 3, 4)]


def test_budgets_carry_over_and_failed_rebalances_keep_the_shares(spark):
    prices = {"A": [10.0, 12.0, 6.0, 8.0], "B": [5.0, 5.0, 10.0, 20.0]}
    closes = [(1, d, 100.0, t, p[i]) for t, p in prices.items() for i, d in enumerate(DAYS)]
    closes.append((2, DAYS[0], 50.0, None, None))
    targets = [(1, DAYS[0], "A", 1, 1), (1, DAYS[1], "B", 1, 1), (1, DAYS[3], "A", 1, 2), (1, DAYS[3], "B", 1, 2)]
    got = replay_rebalances(
        spark.createDataFrame(closes, "portfolio_id bigint, rebalance_date date, portfolio_value double, tickr string, close double"),
        spark.createDataFrame(targets, "portfolio_id bigint, rebalance_date date, tickr string, weight_num bigint, weight_den bigint"),
    )
    assert sorted(map(tuple, got.where("portfolio_id = 1").collect())) == [
        (1, DAYS[0], "A", 10, 0.0, 100.0),
        (1, DAYS[1], "B", 24, 0.0, 120.0),
        (1, DAYS[2], "B", 24, 0.0, 240.0),  # no targets on this day
        (1, DAYS[3], "A", 30, 0.0, 480.0),
        (1, DAYS[3], "B", 12, 0.0, 480.0),
    ]
    assert [tuple(r) for r in got.where("portfolio_id = 2").collect()] == [(2, DAYS[0], None, 0, 50.0, 50.0)]


def test_unpivot_drops_cells_without_a_bar(spark):
    rows = [(DAYS[0], {"A": (1.0, 2.0), "B": None}), (DAYS[1], {"A": (None, None), "B": (None, 3.0)}), (DAYS[2], None)]
    wide = spark.createDataFrame(rows, "date date, bars map<string, struct<open: double, close: double>>")
    assert sorted(map(tuple, unpivot_bars(wide).collect())) == [(DAYS[0], "A", 1.0, 2.0), (DAYS[1], "B", None, 3.0)]
