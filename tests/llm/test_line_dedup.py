"""Repeated lines against a plain reading of the rule."""

import random
import re
from collections import defaultdict

from helpers import documents, words

from marketfold.llm.line_dedup import drop_repeated_lines


def key(line):
    return re.sub("[A-Z]", lambda m: m[0].lower(), line.strip("\x20\x09\x0a\x0b\x0c\x0d"))


def plain(rows):
    holders = defaultdict(set)
    for i, (doc, text) in enumerate(rows):
        for line in (text or "").split("\n"):
            holders[key(line)].add((doc is not None, doc, i))
    out = []
    for doc, text in rows:
        lines = (text or "").split("\n")
        kept = [x for x in lines if len(key(x)) < 20 or len(holders[key(x)]) < 3 or max(holders[key(x)], key=lambda h: (h[0], h[1] or 0))[1] == doc]
        out.append((doc, "\n".join(kept), len(lines), len(lines) - len(kept)))
    return sorted(out, key=str)


def test_lines_equal_a_plain_reading(spark):
    rng = random.Random(1)
    pool = [" ".join(words(rng, n)) for n in (3, 4, 5, 6) for _ in range(12)] + ["É" * 20, "é" * 20, "x" * 19, "y" * 20, "", " "]
    texts = [None, "", "\n\n", "\r\n"]
    for _ in range(300):
        lines = [rng.choice(["", " ", "\t", "\x0b"]) + rng.choice([str.upper, str])(rng.choice(pool)) + rng.choice(["", "\r"]) for _ in range(rng.randint(0, 12))]
        texts.append("\n".join([*lines, *words(rng, 2), " ".join(words(rng, 6))]))
    texts += [texts[-1]] * 40 + ["\n".join([pool[20]] * 30_000 + ["the end"])]
    docs = documents(spark, texts)
    got = sorted(map(tuple, drop_repeated_lines(docs).collect()), key=str)
    assert got == plain(list(enumerate(texts)))
    assert any(row[3] for row in got)


def test_rows_without_id_repeated_ids_and_empty_tables(spark):
    a, b = "a line that many documents have", "another line that documents have"
    rows = [(None, a), (None, a), (None, a), (1, b), (1, b), (1, f"{a}\n{b}"), (0, b), (None, b)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    assert sorted(map(tuple, drop_repeated_lines(docs).collect()), key=str) == plain(rows)
    assert drop_repeated_lines(docs.limit(0)).count() == 0
