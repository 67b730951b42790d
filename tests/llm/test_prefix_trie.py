"""The trie of conversation prefixes against plain dictionaries."""

import hashlib
import random
from collections import defaultdict

import numpy as np

from marketfold.llm import prefix_trie as trie
from marketfold.llm.parentheses import Parentheses, inside, least_inside

TURNS = "conv_id bigint, turn int, role string, text string, depth string, node int"


def plain(turns, ids=()):
    """Every prefix of every conversation, with its figures counted one by one."""
    convs = {i: [] for i in ids}
    for conv, turn, role, text in turns:
        if conv is not None:
            convs.setdefault(conv, []).append((turn is not None, turn or 0, role or "", text or ""))
    members, ends = defaultdict(list), defaultdict(list)
    for conv, rows in sorted(convs.items()):
        path = tuple(r[2:] for r in sorted(rows))
        ends[path].append(conv)
        for d in range(len(path) + 1):
            members[path[:d]].append(conv)
    children = defaultdict(int)
    for path in members:
        if path:
            children[path[:-1]] += 1
    leaves, saved = defaultdict(int), defaultdict(int)
    for path, own in members.items():
        for d in range(len(path) + 1):
            leaves[path[:d]] += not children[path]
            saved[path[:d]] += (len(own) - 1) * len(path[-1][1]) if path else 0
    return sorted(
        (own[0], len(p), members[p[:-1]][0] if p else -1, len(own), children[p], leaves[p], saved[p], hashlib.sha256(",".join(map(str, ends[p])).encode()).hexdigest())
        for p, own in members.items()
    )


def result(df):
    return sorted((r[0], r[1], -1 if r[2] is None else r[2], *r[3:]) for r in df.collect())


def made_up(rng, convs):
    """Conversations whose turns are made up for the test: a popular start, copies, and one that is very long."""
    rows = []
    for c in range(convs):
        start = [("user", "hello")] if rng.random() < 0.5 else []
        turns = start + [(rng.choice(["user", "assistant", None]), rng.choice(["a", "b", "é" * 30, None])) for _ in range(rng.randint(0, 5))]
        if rng.random() < 0.3:
            turns = [("user", "hello"), ("assistant", "hi, how can I help?")]
        if c == 7:
            turns = [("user", str(i)) for i in range(150)]
        rows += [(c, i if i else rng.choice([0, None]), *t) for i, t in enumerate(turns)]
    return rows + [(3, 1, "user", "twice"), (3, 1, "user", "twice"), (3, 1, "assistant", "twice"), (None, 1, "user", "nobody's")]


def test_nodes_equal_plain_dictionaries(spark):
    rows = made_up(random.Random(1), 500)
    df = spark.createDataFrame([(*r, "x", 1) for r in rows], TURNS)
    ids = spark.range(490, 520).toDF("conv_id")
    assert result(trie.prefix_trie(df, ids)) == plain(rows, range(490, 520))
    assert result(trie.prefix_trie(df.where("conv_id % 9 = 0"))) == plain([r for r in rows if r[0] is not None and r[0] % 9 == 0])
    assert trie.prefix_trie(df.limit(0)).count() == 0
    assert result(trie.prefix_trie(df.limit(0), ids)) == plain([], range(490, 520))


def test_shards_may_end_anywhere():
    rng = random.Random(2)
    rows = [[rng.randint(0, 2) for _ in range(rng.randint(0, 6))] for _ in range(200)]
    paths = sorted({b"".join(bytes([x] * 16) + x.to_bytes(4, "big") for x in r) for r in rows})
    whole, parts = trie._Shard(), []
    for i, p in enumerate(paths):
        whole.add(p, 1, i, str(i))
        if i % 7 == 0:
            parts.append(trie._Shard())
        parts[-1].add(p, 1, i, str(i))

    def merged(shards):
        import pandas as pd

        df = pd.concat([b.to_pandas() for s in shards for b in s.rows()])
        shared = df[df.node.notna()].groupby("node", as_index=False).agg(
            {"conv_id": "min", "depth": "min", "parent": "first", "chars": "min", "n_convs": "sum", "n_children": "sum", "n_leaves": "sum", "saved": "sum"}
        )
        shared["parent"] = shared["parent"].where(shared["parent"].notna(), None)
        both = pd.concat([df[df.node.isna()], trie._joined_spines(shared)])
        return sorted(map(tuple, both[["conv_id", "depth", "n_convs", "n_children", "n_leaves", "saved"]].to_numpy(np.int64).tolist()))

    assert merged([whole]) == merged(parts)


def test_parentheses_of_random_trees():
    rng = random.Random(3)
    for n in (1, 2, 3, 50, 400):
        parent = [-1]
        spine = [0]
        opens = [True]
        for i in range(1, n):
            up = rng.randrange(len(spine))
            opens += [False] * up + [True]
            spine = spine[: len(spine) - up]
            parent.append(spine[-1])
            spine.append(i)
        tree = Parentheses(np.array(opens + [False] * len(spine)))
        below = [{i} for i in range(n)]
        for i in range(n - 1, 0, -1):
            below[parent[i]] |= below[i]
        ends = tree.subtree_ends()
        assert ends.tolist() == [max(b) + 1 for b in below]
        values = np.array([rng.randint(0, 99) for _ in range(n)])
        assert inside(values, ends).tolist() == [sum(values[list(b)]) for b in below]
        assert least_inside(values, ends).tolist() == [min(values[list(b)]) for b in below]
        assert tree.leaf.tolist() == [len(b) == 1 for b in below]
