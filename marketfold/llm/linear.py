"""Sparse linear classifiers on the terms of texts.

A text's terms are its words without case or punctuation, the first PREFIXES bytes of longer words
(so that inflected forms share a feature), and its runs of punctuation, all hashed to TERMS
features; a feature counts once however often it occurs. Models are fitted on a bounded sample
of labelled rows in memory and applied to all texts where they lie.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketfold.llm.words import NOT_ALPHANUMERIC, SPACE, slices, text_buffer, word_bounds, word_hashes

TERMS = 1 << 18
CHOSEN = 800
PREFIXES = (4, 6, 7)
_BETWEEN_PUNCTUATION = SPACE | ~NOT_ALPHANUMERIC


def terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(text number, feature) of every term of the texts, repeats included."""
    data, offsets = text_buffer(pc.utf8_lower(texts))
    rows, hashes = [], []
    for between in (NOT_ALPHANUMERIC, _BETWEEN_PUNCTUATION):
        start, end = word_bounds(data, offsets, between)
        row = np.repeat(np.arange(len(texts)), np.diff(np.searchsorted(start, offsets)))
        rows.append(row)
        hashes.append(word_hashes(data, start, end))
        for size in PREFIXES if between is NOT_ALPHANUMERIC else ():
            longer = end - start > size
            rows.append(row[longer])
            hashes.append(~word_hashes(data, start[longer], start[longer] + size))
    return np.concatenate(rows), (np.concatenate(hashes) >> np.uint64(64 - TERMS.bit_length() + 1)).astype(np.int64)


def term_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace the column `text` by `terms`, the distinct features of each text."""
    for part in (p for b in batches for p in slices(b, "text")):
        row, feature = terms(part.column("text"))
        both = np.unique(row * TERMS + feature)
        ends = np.searchsorted(both, np.arange(1, part.num_rows + 1) * TERMS)
        sets = [(both[a:b] % TERMS).astype("<i4").tobytes() for a, b in zip(np.append(0, ends[:-1]), ends)]
        at = part.schema.get_field_index("text")
        yield part.set_column(at, "terms", pa.array(sets, pa.binary()))


def sampled(rows: DataFrame, key: str, most: int, seed: int = 7) -> DataFrame:
    """The `most` rows whose hashed keys are smallest: the same ones in every run."""
    return rows.orderBy(F.xxhash64(F.lit(seed), key), key).limit(most)


def design(sets: list[np.ndarray], chosen: np.ndarray) -> np.ndarray:
    """One row per text, one column per chosen feature: 1 where the text has it."""
    place = np.full(TERMS, -1, np.int64)
    place[chosen] = np.arange(len(chosen))
    out = np.zeros((len(sets), len(chosen)), np.float32)
    for i, s in enumerate(sets):
        hit = place[s]
        out[i, hit[hit >= 0]] = 1
    return out


def telling_terms(sets: list[np.ndarray], y: np.ndarray, most: int = CHOSEN, least: int = 5) -> np.ndarray:
    """The features whose share among positives differs most surely from that among negatives."""
    count = [np.zeros(TERMS), np.zeros(TERMS)]
    for s, label in zip(sets, y):
        count[int(label)][s] += 1
    n = np.maximum(1, [np.sum(y == 0), np.sum(y == 1)])
    p = (count[0] + count[1]) / n.sum()
    z = np.abs(count[1] / n[1] - count[0] / n[0]) / np.sqrt(np.maximum(p * (1 - p), 1e-9) * (1 / n[0] + 1 / n[1]))
    z[count[0] + count[1] < least] = 0
    top = np.argsort(-z, kind="stable")[:most]
    return np.sort(top[z[top] > 0])


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


def fit(x: np.ndarray, y: np.ndarray, penalty: float = 5e-5, steps: int = 400, one_way: int = 0) -> tuple[np.ndarray, float]:
    """Weights and intercept of a logistic regression with an L1 penalty, by accelerated proximal steps.

    The first `one_way` columns can only speak for the positive class, never against it.
    """
    x1 = np.column_stack((x.astype(np.float32, copy=False), np.ones(len(x), np.float32)))
    top = np.ones(x1.shape[1], np.float32)
    for _ in range(20):  # largest curvature, by power iteration
        top = x1.T @ (x1 @ top) / len(y)
        size = np.linalg.norm(top)
        top /= size
    step = 4 / (1.05 * size)
    w = old = np.zeros(x1.shape[1], np.float32)
    for i in range(steps):
        ahead = w + np.float32(i / (i + 3)) * (w - old)
        new = ahead - step * (x1.T @ (sigmoid(x1 @ ahead) - y).astype(np.float32) / len(y))
        new[:-1] = np.sign(new[:-1]) * np.maximum(0, np.abs(new[:-1]) - step * penalty)
        new[:one_way] = np.maximum(0, new[:one_way])
        old, w = w, new
    return w[:-1], float(w[-1])


@dataclass
class TextModel:
    """A linear model on chosen terms, with more inputs behind them."""

    chosen: np.ndarray
    weights: np.ndarray
    intercept: float

    def score(self, row: np.ndarray, feature: np.ndarray, n: int, more: np.ndarray | None = None) -> np.ndarray:
        """Log-odds of n texts given their terms, and `more` input columns."""
        table = np.full(TERMS, -1, np.int32)
        table[self.chosen] = np.arange(len(self.chosen))
        hit = table[feature]
        keep = hit >= 0
        both = np.unique(row[keep] * len(self.chosen) + hit[keep]) if keep.any() else np.zeros(0, np.int64)
        out = self.intercept + np.bincount(both // max(1, len(self.chosen)), self.weights[both % max(1, len(self.chosen))], n)
        return out if more is None else out + more @ self.weights[len(self.chosen) :]


def fit_text(sets: list[np.ndarray], y: np.ndarray, more: np.ndarray | None = None, one_way: bool = False) -> TextModel:
    """Choose terms and fit a model on them and on `more` columns; see `fit` for `one_way`."""
    chosen = telling_terms(sets, y)
    x = design(sets, chosen)
    return TextModel(chosen, *fit(x if more is None else np.column_stack((x, more.astype(np.float32))), y, one_way=one_way * len(chosen)))


def score_sets(model: TextModel, sets: list[np.ndarray], more: np.ndarray | None = None) -> np.ndarray:
    """Log-odds of texts given as sets of terms."""
    row = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    return model.score(row, np.concatenate([*sets, np.zeros(0, np.int64)]).astype(np.int64), len(sets), more)

