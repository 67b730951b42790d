"""Near-duplicate documents and vectors against brute force."""

import random
import re

import numpy as np
from helpers import documents, words

from marketfold.llm.components import components, forest
from marketfold.llm.embeddings import near_duplicate_vectors
from marketfold.llm.ngram_join import near_duplicates
from marketfold.llm.scratch import Scratch


def shingles(text):
    w = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set()


def test_groups_equal_brute_force(spark):
    rng = random.Random(1)
    base, texts = words(rng, 120), [None, "", " \n ", "One two", "one  TWO", "three", "É é", "é É"]
    for _ in range(400):  # one family whose members link with some of the others only
        w = list(base)
        for i in rng.sample(range(120), rng.randint(0, 4)):
            w[i] = words(rng, 1)[0]
        texts.append(" ".join(w))
    texts += [" ".join(words(rng, 60)) for _ in range(20)] + [" ".join(base[:40] + words(rng, 60)) for _ in range(20)]
    texts += [texts[-1]] * 5 + [" ".join(words(rng, 30_000))] * 2
    sets = [shingles(t) for t in texts]
    links = []
    for i, a in enumerate(sets):
        for j in range(i):
            if a and sets[j] and 100 * (n := len(a & sets[j])) >= 80 * (len(a) + len(sets[j]) - n):
                links.append((i, j))
    roots = forest(links)
    got = near_duplicates(documents(spark, texts)).collect()
    assert sorted(map(tuple, got)) == [(i, len(s), roots.get(i, i)) for i, s in enumerate(sets)]


def test_empty_table_and_rows_without_id(spark):
    docs = documents(spark, ["a b", "a b"])
    assert near_duplicates(docs.limit(0)).count() == 0
    odd = docs.selectExpr("nullif(doc_id, 1) AS doc_id", "text").union(docs.select("doc_id", "text").limit(1))
    assert [tuple(r) for r in near_duplicates(odd).collect()] == [(0, 1, 0)]


def test_components_of_a_long_chain_and_a_star(spark):
    edges = [(i, i + 1) for i in range(300)] + [(1000, i) for i in range(1001, 1200)] + [(5, 5), (2000, 2001), (2001, 2000)]
    df = spark.createDataFrame(edges, "a bigint, b bigint").repartition(7)
    got = dict(map(tuple, components(df, Scratch(spark, "test")).collect()))
    assert got == {k: v for k, v in forest(edges).items() if k != v}


def test_vectors_equal_brute_force(spark):
    rng = np.random.default_rng(2)
    centre = rng.normal(size=(40, 24))
    x = np.repeat(centre, 12, axis=0) + rng.normal(size=(480, 24)) * np.repeat(rng.choice([0.1, 0.2, 0.3], 480), 24).reshape(480, 24)
    rows = [v.tolist() for v in x] + [x[0].tolist()] * 90 + [(x[1] * 3).tolist(), None, [], [0.0] * 24, [float("nan")] * 24, [None] + [1.0] * 23, [1.0, 2.0]]
    good = [i for i, v in enumerate(rows) if v and len(v) == 24 and all(a is not None and a == a for a in v) and any(v)]
    unit = np.array([rows[i] for i in good])
    unit /= np.linalg.norm(unit, axis=1)[:, None]
    near = unit @ unit.T >= 0.95
    np.fill_diagonal(near, False)
    roots = forest((good[i], good[j]) for i, j in np.argwhere(near).tolist())
    count = dict(zip(good, near.sum(axis=1).tolist()))
    want = [(i, count.get(i, 0), roots.get(i, i), roots.get(i, i) == i) for i in range(len(rows))]
    df = spark.createDataFrame([(i, v, 1) for i, v in enumerate(rows)], "vec_id bigint, embedding array<double>, bucket int")
    assert sorted(map(tuple, near_duplicate_vectors(df).collect())) == want
    assert near_duplicate_vectors(df.limit(0)).count() == 0
