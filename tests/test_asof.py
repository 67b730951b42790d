import datetime as dt
import random

from marketfold.operators.asof import asof_lookup


def test_matches_brute_force(spark):
    rng = random.Random(3)
    base = dt.date(2024, 1, 1)
    facts = []
    for t in ("A", "B", "C"):
        days = sorted(rng.sample(range(60), 15))
        facts += [(t, base + dt.timedelta(days=d), float(rng.randint(1, 99)) if rng.random() > 0.2 else None)
                  for d in days]
    requests = [(rng.choice("ABCD"), base + dt.timedelta(days=rng.randint(-5, 70))) for _ in range(80)]
    requests += [("A", facts[0][1]), ("A", facts[0][1])]  # a request on a fact date, twice
    f = spark.createDataFrame(facts, "tickr string, date date, close double")
    r = spark.createDataFrame(requests, "tickr string, on date")
    got = {(x["tickr"], x["on"]): (x["date"], x["close"]) for x in asof_lookup(f, r, ["tickr"], "date", "on", ["close"]).collect()}
    assert len(got) == len(set(requests))
    for t, on in set(requests):
        before = [x for x in facts if x[0] == t and x[1] <= on]
        want = (max(before)[1], max(before)[2]) if before else (None, None)
        assert got[(t, on)] == want
