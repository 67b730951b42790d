"""Whole-share allocation: shares closest to target weights within a budget.

With budget T, prices p and targets t = w * T, choose integers x >= 0 that
minimise Σ|t_i - x_i p_i| + (T - Σ x_i p_i) subject to Σ x_i p_i <= T. This is
the same as maximising Σ min(x_i p_i, t_i) under the budget. Ties go to the
lowest spend, then to the smallest share vector in ticker order.

Exact method. Start from the floor allocation f_i = floor(t_i / p_i), which
leaves L = T - Σ f_i p_i and misses a remainder r_i = t_i - f_i p_i per ticker.
An optimal x_i is either f_i + 1 (nothing missed, p_i more spent) or some
f_i - d (d p_i more missed, d p_i less spent), so the least total miss within
L is a knapsack over (spent, missed) pairs. Tickers are added one at a time.
Of the pairs reached so far only those stay that no other pair beats in both
values, and of these only those that can still end as well as an allocation
already known: the remaining tickers miss at least what they would if parts of
shares could be bought. A quick run over a few pairs finds that allocation.

A dear share that fits only if others are sold leaves too many pairs: almost
every amount can be sold. Such portfolios are solved by the tickers to round up
instead. Each of these exceeds its target by some excess, and the allocation
misses their excess and the cash left over, so few such sets can be best. Which
amounts the other tickers can give up is one bit per amount.

All amounts are integers: prices and budget in their smallest decimal unit,
misses scaled by the weight denominator, so comparisons are exact.

Per portfolio this runs in a pandas group (one portfolio = at most ptf_size
rows); portfolios are solved in parallel across tasks.
"""

from __future__ import annotations

from decimal import Decimal

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Pairs kept in the quick run that finds a first good allocation.
_FEW = 256
# Pairs after one ticker from which on amounts are kept as bits.
_MANY = 1 << 15
# Sets of tickers to round up that are compared at most.
_SETS = 1 << 16

# The per-portfolio solver runs in Python workers: ship this module's code with
# the task so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _decimals(x: float) -> int:
    exp = Decimal(repr(float(x))).normalize().as_tuple().exponent
    return max(0, -int(exp))


def _best_pairs(spent: np.ndarray, missed: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs that no other pair beats in both values, by rising ``spent`` and falling ``missed``."""
    order = np.lexsort((missed, spent))
    spent, missed = spent[order], missed[order]
    least = np.minimum.accumulate(missed)
    kept = np.append(True, missed[1:] < least[:-1])[: len(missed)]
    return spent[kept], missed[kept]


def _sums(parts: list[tuple[int, int]], most: int) -> np.ndarray:
    """Bits of the amounts up to ``most`` that shares make up, given prices and how many there are of each; lowest bit first."""
    bits, mask = 1, (1 << most + 1) - 1
    for price, n in parts:
        n, step = min(n, most // price), 1
        while n > 0:
            bits |= bits << min(step, n) * price & mask
            n, step = n - step, step * 2
    return np.frombuffer(bits.to_bytes(most // 8 + 1, "little"), np.uint8)


def _next_sum(sums: np.ndarray, amount: int, block: int = 4096) -> int | None:
    """The least amount in ``sums`` from ``amount`` on."""
    for low in range(amount // 8, len(sums), block):
        found = np.flatnonzero(np.unpackbits(sums[low : low + block], bitorder="little")) + low * 8
        at = np.searchsorted(found, amount)
        if at < len(found):
            return int(found[at])
    return None


class _Knapsack:
    """Least total miss of items with ``price``, ``floor`` shares and ``rest`` missed at the floor, within ``budget``."""

    def __init__(self, price: list[int], floor: list[int], rest: list[int], den: int, budget: int):
        self.price, self.floor, self.rest, self.den, self.budget = price, floor, rest, den, budget
        # What the first i items miss at least, by the budget left to them: the best use of each unit comes first.
        self.bounds = []
        for i in range(len(price) + 1):
            order = sorted(range(i), key=lambda j: -rest[j] / price[j])
            room = np.cumsum([0] + [price[j] for j in order], dtype=float)
            self.bounds.append((room, sum(rest[:i]) - np.cumsum([0] + [rest[j] for j in order], dtype=float)))

    def first_guess(self) -> int:
        """What one allocation within the budget misses: items rounded up while they fit, or sold while they don't."""
        left, missed = self.budget, sum(self.rest)
        for i in sorted(range(len(self.price)), key=lambda j: -self.rest[j] / self.price[j]):
            if left < 0:
                sold = min(self.floor[i], -(left // self.price[i]))
                left, missed = left + sold * self.price[i], missed + sold * self.price[i] * self.den
            elif self.price[i] <= left:
                left, missed = left - self.price[i], missed - self.rest[i]
        return missed

    def _promising(self, spent: np.ndarray, missed: np.ndarray, i: int, most: int, few: int | None):
        """The pairs that can end with at most ``most`` missed once the first ``i`` items are added."""
        left = self.budget - spent
        # An overspend must be sold again, at its full value.
        end = missed + np.maximum(-left, 0) * float(self.den) + np.interp(left, *self.bounds[i])
        good = end <= most * (1 + 1e-9) + 1
        if few and np.count_nonzero(good) > few:
            good = np.sort(np.argpartition(end, few)[:few])
        return spent[good], missed[good]

    def pairs(self, most: int, few: int | None = None, limit: int | None = None) -> list[tuple[np.ndarray, np.ndarray]] | None:
        """For every i, the (spent, missed) pairs of items i.. that matter; with ``few``, only so many of them.

        None if an item leaves more than ``limit``.
        """
        spent, missed = np.zeros(1, np.int64), np.zeros(1, np.int64)
        tables = [(spent, missed)]
        for i in range(len(self.price) - 1, -1, -1):
            p, loss = self.price[i], self.price[i] * self.den
            low, high = spent, missed + self.rest[i]
            # Sell 0 to `sold` shares, in steps that double.
            sold, done, step = min(self.floor[i], most // loss + 1), 0, 1
            while done < sold:
                d = min(step, sold - done)
                low, high = _best_pairs(np.append(low, low - d * p), np.append(high, high + d * loss))
                low, high = self._promising(low, high, i, most, few)
                if limit and len(low) > limit:
                    return None
                done, step = done + d, step * 2
            if self.rest[i]:
                low, high = np.append(low, spent + p), np.append(high, missed)
            spent, missed = self._promising(*_best_pairs(low, high), i, most, few)
            tables.append((spent, missed))
        return tables[::-1]

    def within(self, pairs: tuple[np.ndarray, np.ndarray]) -> int:
        """How many pairs fit the budget; the last of them misses least and, for that, spends least."""
        return int(np.searchsorted(pairs[0], self.budget, "right"))

    def by_pairs(self, most: int, limit: int | None = None) -> list[int] | None:
        """Shares of each item in the best allocation, found by pairs; None if an item leaves more than ``limit``."""
        tables = self.pairs(most, limit=limit)
        if tables is None:
            return None
        last = self.within(tables[0]) - 1
        if last < 0:
            raise ValueError("no whole-share allocation fits the budget")
        spend, miss = int(tables[0][0][last]), int(tables[0][1][last])
        shares = []
        for price, floor, rest, (spent, missed) in zip(self.price, self.floor, self.rest, tables[1:]):
            # Smallest share count first: every choice leaves a pair that the later items must reach exactly.
            sold = np.arange(min(floor, most // (price * self.den) + 1), -1, -1)
            left = np.append(spend + sold * price, spend - price)
            open_miss = np.append(miss - rest - sold * price * self.den, miss)
            at = np.minimum(np.searchsorted(spent, left), len(spent) - 1)
            fits = np.flatnonzero((spent[at] == left) & (missed[at] == open_miss))
            if not len(fits):
                raise AssertionError("allocation reconstruction failed")
            shares.append(floor - int(sold[fits[0]]) if fits[0] < len(sold) else floor + 1)
            spend, miss = int(left[fits[0]]), int(open_miss[fits[0]])
        return shares

    def _rounded_up(self, most: int, few: int | None = None) -> list[tuple[int, int, list[int]]] | None:
        """Sets of items to round up that can end with at most ``most`` beyond target or left over: excess, price, items.

        Of items that are alike the last ones go first, as ties want it. With ``few``, only so many sets; None if there
        are too many.
        """
        alike: dict[tuple[int, int, int], list[int]] = {}
        for i in range(len(self.price) - 1, -1, -1):
            if self.rest[i]:
                alike.setdefault((self.price[i], self.floor[i], self.rest[i]), []).append(i)
        kinds = sorted(alike.items(), reverse=True)
        sets = [(0, 0, [])]
        for k, ((price, _, rest), items) in enumerate(kinds):
            # Later kinds use each unit of cash at their least excess at best.
            later = sorted((p * self.den - r, p * len(same), (p * self.den - r) * len(same)) for (p, _, r), same in kinds[k + 1 :])
            later.sort(key=lambda x: x[2] / x[1])
            room = np.cumsum([0] + [x[1] for x in later], dtype=float)
            cost = np.cumsum([0] + [x[2] for x in later], dtype=float)
            grown = []
            for excess, spent, chosen in sets:
                for n in range(len(items) + 1):
                    grown.append((excess + n * (price * self.den - rest), spent + n * price, chosen + items[:n]))
            left = np.maximum(self.budget - np.array([g[1] for g in grown], float), 0)
            end = np.array([g[0] for g in grown], float) + np.interp(left, room, cost) + np.maximum(left - room[-1], 0) * self.den
            good = np.flatnonzero(end <= most * (1 + 1e-9) + 1)
            sets = [grown[i] for i in (good[np.argsort(end[good], kind="stable")[:few]] if few else good)]
            if len(sets) > _SETS:
                return None
        return sets

    def by_rounding(self, most: int) -> list[int] | None:
        """Shares of each item in the best allocation, found by the items to round up; None if too many sets of them can be best."""
        most += self.den * self.budget - sum(self.rest)
        for few in (_FEW, None):  # a few sets first, since the best of them rules out most others
            sets = self._rounded_up(most, few)
            if not sets:
                return None
            # An item of the set may be sold here too: that only misses more than to leave it at its floor.
            sums = _sums(list(zip(self.price, self.floor)), max(0, *(p - self.budget + (most - e) // self.den for e, p, _ in sets)))
            ends = []
            for excess, price, items in sets:
                sold = _next_sum(sums, max(0, price - self.budget))
                if sold is not None:
                    ends.append((excess + self.den * (self.budget - price + sold), price - sold, sold, items))
            most = min([most] + [e[0] for e in ends])
        best = min(e[:2] for e in ends)
        return min(self._sell(sold, items) for *end, sold, items in ends if tuple(end) == best)

    def _sell(self, amount: int, up: list[int]) -> list[int]:
        """The smallest share counts, first items first, that round ``up`` these items and sell ``amount`` of the others."""
        shares = [f + (i in up) for i, f in enumerate(self.floor)]
        for i, price in enumerate(self.price):
            if amount and i not in up:
                sums = _sums([(self.price[j], self.floor[j]) for j in range(i + 1, len(shares)) if j not in up], amount)
                left = amount - price * np.arange(min(self.floor[i], amount // price), -1, -1)
                first = int(np.flatnonzero(sums[left // 8] >> (left % 8).astype(np.uint8) & 1)[0])
                shares[i] -= (amount - int(left[first])) // price
                amount = int(left[first])
        return shares


def allocate(prices: list[float], weight_num: list[int], weight_den: int, budget: float):
    """Exact whole-share allocation.

    Weights are ``weight_num[i] / weight_den`` (exact rationals). Returns
    (shares, leftover). Tickers with a price <= 0 or a zero weight get 0 shares.
    """
    k = len(prices)
    scale_dec = max([_decimals(budget)] + [_decimals(p) for p in prices if p > 0] + [0])
    scale = 10 ** scale_dec
    B = int(Decimal(repr(float(budget))) * scale)
    P = [int(Decimal(repr(float(p))) * scale) if p > 0 else 0 for p in prices]
    den = int(weight_den)
    shares = [0] * k
    items = [i for i in range(k) if P[i] > 0 and weight_num[i] > 0]
    if not items or B <= 0:
        return shares, budget
    price = [P[i] for i in items]
    floor = [int(weight_num[i]) * B // (P[i] * den) for i in items]
    rest = [int(weight_num[i]) * B - f * P[i] * den for i, f in zip(items, floor)]
    sack = _Knapsack(price, floor, rest, den, B - sum(f * p for f, p in zip(floor, price)))

    most = sack.first_guess()
    quick = sack.pairs(most, _FEW)[0]
    if sack.within(quick):
        most = min(most, int(quick[1][sack.within(quick) - 1]))
    for i, n in zip(items, sack.by_pairs(most, _MANY) or sack.by_rounding(most) or sack.by_pairs(most)):
        shares[i] = n
    spent = sum(shares[i] * P[i] for i in range(k))
    if spent > B:
        raise ValueError("the allocation costs more than the budget")
    leftover = float(Decimal(B - spent) / Decimal(scale))
    return shares, leftover


def _allocate_group(pdf: pd.DataFrame) -> pd.DataFrame:
    pdf = pdf.sort_values("tickr")
    den = int(pdf["weight_den"].iloc[0])
    budget = float(pdf["budget"].iloc[0])
    prices = [float(p) if p is not None and not pd.isna(p) else 0.0 for p in pdf["price"]]
    nums = [int(n) if n is not None and not pd.isna(n) else 0 for n in pdf["weight_num"]]
    shares, leftover = allocate(prices, nums, den, budget)
    out = pd.DataFrame(
        {
            "portfolio_id": pdf["portfolio_id"].to_numpy(),
            "tickr": pdf["tickr"].to_numpy(),
            "shares": np.asarray(shares, dtype=np.int64),
            "leftover": leftover,
        }
    )
    return out[out["shares"] > 0]


def discrete_allocation(targets: DataFrame) -> DataFrame:
    """Whole shares per portfolio and ticker, with the portfolio's leftover cash.

    ``targets`` columns: portfolio_id, tickr, price, weight_num (bigint),
    weight_den (bigint, the same for a portfolio), budget. Only tickers with
    shares > 0 are returned.
    """
    schema = "portfolio_id bigint, tickr string, shares bigint, leftover double"
    cols = ["portfolio_id", "tickr", "price", "weight_num", "weight_den", "budget"]
    # CPU-bound groups of a few rows: range-partition portfolios over a fixed
    # number of partitions instead of letting adaptive execution merge them.
    parts = int(targets.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = targets.select(*cols).repartitionByRange(parts, "portfolio_id")
    return rows.groupBy("portfolio_id").applyInPandas(_allocate_group, schema)


def equal_weight_targets(selection: DataFrame) -> DataFrame:
    """Equal weights 1/k over each portfolio's k selected tickers, priced at D_p."""
    from pyspark.sql import Window

    k = F.count(F.lit(1)).over(Window.partitionBy("portfolio_id"))
    return selection.select(
        "portfolio_id",
        "tickr",
        F.col("close").alias("price"),
        F.lit(1).cast("bigint").alias("weight_num"),
        k.cast("bigint").alias("weight_den"),
        F.col("portfolio_value").alias("budget"),
    )


def cleaned_weight_targets(weights: DataFrame, selection: DataFrame, decimals: int = 5) -> DataFrame:
    """Targets from cleaned weights (at most ``decimals`` places), priced at D_p.

    Failed portfolios (NULL weights) produce no targets.
    """
    den = 10 ** decimals
    w = weights.where(F.col("status") == "optimal").select(
        "portfolio_id", "tickr", F.round(F.col("weight") * den).cast("bigint").alias("weight_num")
    )
    return w.join(
        selection.select("portfolio_id", "tickr", F.col("close").alias("price"),
                         F.col("portfolio_value").alias("budget")),
        ["portfolio_id", "tickr"],
    ).select(
        "portfolio_id", "tickr", "price", "weight_num", F.lit(den).cast("bigint").alias("weight_den"),
        "budget",
    )
