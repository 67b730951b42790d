"""Document quality by co-training two classifiers that see different things.

One sees the text's terms, the other the page's metadata. In each round both are calibrated on labelled
rows that neither was trained on, and label documents without a label; what one is sure of, and has not
passed on before, becomes training data for the other, with as many of each class as among the known
labels. At last the calibrated log-odds are added, less the prior they share.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketfold.llm.linear import fit, fit_text, sampled, score_sets, sigmoid, term_sets, terms
from marketfold.llm.words import slices

HASHED = 64
ROUNDS = 4
SURE = 0.95
PER_ROUND = 500


def metadata(part: pa.RecordBatch | pa.Table, columns: list[str]) -> np.ndarray:
    """Numbers as log size and presence, all else as HASHED indicator columns for each column."""
    out = []
    for c in columns:
        values = part.column(c)
        if pa.types.is_integer(values.type) or pa.types.is_floating(values.type):
            x = np.nan_to_num(np.array(values.to_pylist(), dtype=float), nan=-1, posinf=-1, neginf=-1)
            size = np.log1p(np.maximum(0, x))
            out.append(np.column_stack((x < 0, size / 10, size**2 / 100)))
        else:
            hashed = [zlib.crc32(repr(v).encode()) % HASHED for v in values.to_pylist()]
            out.append(np.eye(HASHED)[hashed].reshape(-1, HASHED))
    return np.column_stack(out) if out else np.zeros((part.num_rows, 0))


def _calibrated(score: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Slope and intercept that turn scores into log-odds."""
    slope, intercept = fit(score[:, None] / 8, y, penalty=1e-3)
    return float(slope[0]) / 8, intercept


def co_train(sets: list[np.ndarray], meta: np.ndarray, y: np.ndarray, rounds: int = ROUNDS) -> tuple:
    """Both views' models and calibrations, and the prior's log-odds. In `y`, -1 means unlabelled."""
    known = np.flatnonzero(y >= 0)
    held, start = known[::4], np.setdiff1d(known, known[::4])
    labels = [dict(zip(start.tolist(), y[start].tolist())) for _ in range(2)]
    pool = np.flatnonzero(y < 0)
    for turn in range(rounds + 1):
        rows = [np.array(sorted(own), np.int64) for own in labels]
        values = [np.array([own[i] for i in r.tolist()]) for own, r in zip(labels, rows)]
        text = fit_text([sets[i] for i in rows[0]], values[0])
        page = fit(meta[rows[1]], values[1])
        scales = (
            _calibrated(np.clip(score_sets(text, [sets[i] for i in held]), -8, 8), y[held]),
            _calibrated(np.clip(meta[held] @ page[0] + page[1], -8, 8), y[held]),
        )
        if turn == rounds or not len(pool):
            break
        views = score_sets(text, [sets[i] for i in pool]), meta[pool] @ page[0] + page[1]
        for mine, other in ((0, 1), (1, 0)):
            # by the calibrated odds: a view that few labels taught is surer than it is right
            odds = views[mine] * scales[mine][0] + scales[mine][1]
            new = np.flatnonzero(~np.isin(pool, list(labels[other])))
            for label, share in ((0.0, 1 - y[known].mean()), (1.0, y[known].mean())):
                p = sigmoid(odds[new] if label else -odds[new])
                sure = np.argsort(odds[new] * (1 - 2 * label), kind="stable")[: int(PER_ROUND * share)]
                labels[other].update((i, label) for i in pool[new[sure[p[sure] >= SURE]]].tolist())
    p = np.clip(y[held].mean(), 0.001, 0.999)
    return text, page, scales, float(np.log(p / (1 - p)))


def score_quality(
    docs: DataFrame,
    labels: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "quality",
    metadata_columns: tuple[str, ...] = ("lang", "source", "n_chars"),
    sample: int = 4000,
    threshold: float = 0.5,
) -> DataFrame:
    """One row per document: id, p_text, p_metadata, their combination `quality`, and `keep`.

    `labels` has the id and a 0/1 label. Training sees at most `sample` labelled and as many
    unlabelled documents, picked by hashed id; every whole text is scored.

    - Null and empty texts, and nulls in metadata, are values like others. With fewer than 8
      labelled documents nothing can be learnt: all probabilities are 1 and every document is kept.
    - Repeated rows and null ids keep their rows. Other columns are ignored.
    """
    columns = [f"m{i}" for i in range(len(metadata_columns))]
    rows = docs.select(
        F.col(id_column).alias("id"), F.col(text_column).alias("text"), *(F.col(c).alias(m) for c, m in zip(metadata_columns, columns))
    )
    known = labels.select(F.col(id_column).alias("id"), F.col(label_column).cast("double").alias("y")).where("id is not null and y is not null")
    known = known.dropDuplicates(["id"])
    rest = rows.select("id").where("id is not null").distinct().join(known, "id", "left_anti").withColumn("y", F.lit(-1.0))
    chosen = sampled(known, "id", sample).union(sampled(rest, "id", sample))
    train = rows.join(F.broadcast(chosen), "id").select("id", "y", *columns, "text")  # at most 2 * sample rows are broadcast
    kind = "id bigint, y double, " + "".join(f"{c} {t}, " for c, t in train.select(*columns).dtypes) + "terms binary"
    found = train.mapInArrow(term_sets, kind).toArrow().sort_by("id")
    y = found.column("y").to_numpy()
    models = None
    if np.sum(y >= 0) >= 8:
        models = co_train([np.frombuffer(t, "<i4") for t in found.column("terms").to_pylist()], metadata(found, columns), y)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (p for b in batches for p in slices(b, "text")):
            p = np.ones((part.num_rows, 3))
            if models:
                text, page, scales, prior = models
                views = text.score(*terms(part.column("text")), part.num_rows), metadata(part, columns) @ page[0] + page[1]
                odds = [np.clip(v, -8, 8) * a + b for v, (a, b) in zip(views, scales)]
                p = sigmoid(np.column_stack((*odds, odds[0] + odds[1] - prior)))
            yield pa.RecordBatch.from_arrays(
                [part.column("id"), *map(pa.array, p.T), pa.array(p[:, 2] >= threshold)], ["id", "p_text", "p_metadata", "quality", "keep"]
            )

    out = rows.mapInArrow(run, f"id {dict(rows.dtypes)['id']}, p_text double, p_metadata double, quality double, keep boolean")
    return out.withColumnRenamed("id", id_column)
