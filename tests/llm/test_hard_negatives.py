"""Mined negatives against all pairs, scored in plain integers."""

import math

import numpy as np
from pyspark.sql import functions as F

from marketfold.llm import hard_negatives
from marketfold.llm.hard_negatives import mine_hard_negatives


def plain(rows):
    good = {i: (label, [math.floor(256 * float(np.float32(x))) for x in v]) for i, v, label in rows
            if label is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)}
    out = []
    for a, (label, va) in good.items():
        if a % 5:
            continue
        scored = sorted((-sum(x * y for x, y in zip(va, v)), i) for i, (_, v) in good.items() if i != a and len(v) == len(va))
        for p, i in [s for s in scored if good[s[1]][0] == label][:5]:
            fits = [(n, j) for n, j in scored if good[j][0] != label and -50 * p <= -100 * n <= -95 * p][:3]
            out += [(a, i, rank, j, -p, -n) for rank, (n, j) in enumerate(fits, 1)]
    return sorted(out)


def test_negatives_equal_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(hard_negatives, "ROWS", 64)  # many blocks from few rows
    rng = np.random.default_rng(1)
    x = rng.normal(size=(12, 16)).repeat(25, axis=0) + rng.normal(size=(300, 16)) * 0.7
    x /= np.linalg.norm(x, axis=1)[:, None]
    vectors = [v.tolist() for v in x] + [x[0].tolist()] * 80 + [[0.0] * 16] * 3 + [None, [None] * 16, [float("nan")] * 16, [float("inf")] * 16, [], [1.0, 2.0], [1.0, 1.9]]
    vectors += [[3000.0] * 16, [2900.0] * 16, [2000.0] * 16]
    rows = [(i, v, None if i % 97 == 3 else int(rng.integers(4))) for i, v in enumerate(vectors)]
    df = spark.createDataFrame([(*r, 1, "x") for r in rows], "vec_id bigint, embedding array<float>, label int, id int, anchor string")
    want = plain(rows)
    assert len(want) > 500
    repeated = df.union(df.where("vec_id % 3 = 0")).repartition(6)
    assert sorted(map(tuple, mine_hard_negatives(repeated, F.col("vec_id") % 5 == 0).collect())) == want


def test_no_rows_no_anchors_and_one_label(spark):
    df = spark.createDataFrame([(i, [1.0, float(i)], 1) for i in range(12)], "vec_id bigint, embedding array<float>, label int")
    every = F.lit(True)
    assert mine_hard_negatives(df.limit(0), every).count() == 0
    assert mine_hard_negatives(df, F.lit(False)).count() == 0
    assert mine_hard_negatives(df, every).count() == 0
