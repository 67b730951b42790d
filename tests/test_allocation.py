import itertools
import random
import tracemalloc
from fractions import Fraction

import pytest

from marketfold.operators import allocation
from marketfold.operators.allocation import allocate, discrete_allocation


def brute_force(prices, nums, den, budget):
    T = Fraction(str(budget))
    P = [Fraction(str(p)) for p in prices]
    t = [Fraction(n, den) * T for n in nums]
    ranges = [range(0, int(t[i] / P[i]) + 2) if P[i] > 0 else range(1) for i in range(len(P))]
    best = None
    for x in itertools.product(*ranges):
        spend = sum(xi * pi for xi, pi in zip(x, P))
        if spend > T:
            continue
        cost = sum(abs(ti - xi * pi) for ti, xi, pi in zip(t, x, P)) + (T - spend)
        key = (cost, spend, x)
        if best is None or key < best:
            best = key
    return list(best[2]), float(T - best[1])


def test_exact_fit():
    assert allocate([50, 30, 20], [5, 3, 2], 10, 1000) == ([10, 10, 10], 0.0)


def test_optimum_can_sit_below_the_floor():
    assert allocate([600, 100], [1, 1], 2, 1000) == ([1, 4], 0.0)


def test_ties_go_to_the_lowest_spend():
    assert allocate([1200, 100], [1, 1], 2, 1000) == ([0, 5], 500.0)


def test_nonpositive_prices_get_no_shares():
    shares, left = allocate([0.0, -5.0, 10.0], [1, 1, 1], 3, 100)
    assert shares[:2] == [0, 0]
    assert shares[2] * 10 <= 100 and left == 100 - shares[2] * 10


@pytest.mark.parametrize("seed", range(6))
def test_matches_brute_force(seed):
    rng = random.Random(seed)
    for _ in range(40):
        k = rng.randint(1, 4)
        prices = [round(rng.uniform(1, 400), 2) if rng.random() > 0.1 else 0.0 for _ in range(k)]
        den = rng.choice([k, 100000, 7])
        if den == k:
            nums = [1] * k
        else:
            raw = [rng.random() for _ in range(k)]
            nums = [int(r / sum(raw) * den) for r in raw]
        budget = rng.choice([1000, 500, 2000, 123.45])
        got = allocate(prices, nums, den, budget)
        want = brute_force(prices, nums, den, budget)
        assert got[0] == want[0]
        assert got[1] == pytest.approx(want[1], abs=1e-9)


def test_spark_job_never_exceeds_budget(spark):
    rows = [
        (1, "AAA", 123.45, 1, 3, 1000.0),
        (1, "BBB", 17.2, 1, 3, 1000.0),
        (1, "CCC", 999.99, 1, 3, 1000.0),
        (2, "AAA", 50.0, 1, 2, 75.0),
        (2, "DDD", -1.0, 1, 2, 75.0),
    ]
    df = spark.createDataFrame(
        rows, "portfolio_id bigint, tickr string, price double, weight_num bigint, weight_den bigint, budget double"
    )
    out = discrete_allocation(df).collect()
    prices = {(r[0], r[1]): r[2] for r in rows}
    budgets = {r[0]: r[5] for r in rows}
    spent = {}
    for r in out:
        assert r["shares"] > 0
        spent[r["portfolio_id"]] = spent.get(r["portfolio_id"], 0) + r["shares"] * prices[(r["portfolio_id"], r["tickr"])]
    for pid, s in spent.items():
        assert s <= budgets[pid]
        for r in out:
            if r["portfolio_id"] == pid:
                assert r["leftover"] == pytest.approx(budgets[pid] - s)


def test_weights_above_one_stay_within_the_budget():
    """Rounded weights may sum to slightly more than 1; the result equals brute force."""
    import itertools
    import random

    rng = random.Random(3)
    cases = [([500010, 500010], [50001, 50001], 100000, 1000000)]
    for _ in range(60):
        prices = [rng.randint(5, 60) for _ in range(3)]
        cases.append((prices, [rng.randint(20, 60) for _ in range(3)], 100, rng.randint(60, 300)))
    for prices, num, den, budget in cases:
        shares, left = allocate([float(p) for p in prices], num, den, float(budget))
        target = [n * budget / den for n in num]

        def worth(x):
            return sum(min(a * p, t) for a, p, t in zip(x, prices, target))

        every = itertools.product(*(range(int(budget // p) + 1) for p in prices))
        best = max(worth(x) for x in every if sum(a * p for a, p in zip(x, prices)) <= budget)
        assert left == pytest.approx(budget - sum(a * p for a, p in zip(shares, prices))) and left >= 0
        assert worth(shares) == pytest.approx(best)


def test_memory_does_not_grow_with_prices_or_decimals():
    rng = random.Random(3)
    prices = [round(rng.lognormvariate(4, 1) * (100 if i % 7 == 0 else 1), 3) for i in range(30)]
    tracemalloc.start()
    shares, left = allocate(prices, [1] * 30, 30, 250000.0)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 100e6
    assert round(sum(s * p for s, p in zip(shares, prices)) + left, 3) == 250000.0


def test_a_dear_share_among_finely_priced_ones_takes_little_memory():
    prices = [0.6119, 14.16, 20.51, 26.53, 38.23, 50.08, 63.11, 76.88, 114.27, 7893.0]
    tracemalloc.start()
    shares, left = allocate(prices, [1] * 10, 10, 50000.0)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 100e6
    assert shares[-1] == 1 and left == 0
    assert sum(round(p * 10000) * s for p, s in zip(prices, shares)) == 500_000_000


def test_search_by_rounded_up_tickers_equals_brute_force(monkeypatch):
    monkeypatch.setattr(allocation, "_MANY", 1)
    used = []
    by_rounding = allocation._Knapsack.by_rounding
    monkeypatch.setattr(allocation._Knapsack, "by_rounding", lambda sack, most: used.append(by_rounding(sack, most)) or used[-1])
    rng = random.Random(11)
    for _ in range(150):
        prices = [float(rng.choice([rng.randint(2, 9), rng.randint(20, 90)])) for _ in range(rng.randint(2, 4))]
        budget = float(rng.randint(20, 120))
        want = brute_force(prices, [1] * len(prices), len(prices), budget)
        assert allocate(prices, [1] * len(prices), len(prices), budget) == (list(want[0]), pytest.approx(want[1]))
    assert len([u for u in used if u]) > 20
