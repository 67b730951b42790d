"""Rows that the tests build, with odd ones among them."""

import random

DOCS = "doc_id bigint, text string, lang string, source string, n_chars bigint, n int, doc string, component_id string"


def words(rng: random.Random, n: int) -> list[str]:
    return ["".join(rng.choice("abcdefgh") for _ in range(4)) for _ in range(n)]


def documents(spark, texts: list, sources: list | None = None):
    """Documents with ids from 0; the last columns clash with names that operators use inside."""
    rows = [(i, t, "en", sources[i] if sources else "s", len(t or ""), 1, "x", None) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCS)
