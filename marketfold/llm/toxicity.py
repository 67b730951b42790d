"""Toxicity by a chain of classifiers.

The chain predicts one category after the other. Each link is a linear model on the text's terms and
on the log-odds that all earlier links gave; for training these come from models that haven't seen
the row (out of fold), so that a link learns how far it can trust the ones before it. A term can
only raise a category's odds: no amount of harmless text makes up for an insult.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketfold.llm.linear import TextModel, fit_text, sampled, score_sets, sigmoid, term_sets, terms
from marketfold.llm.words import slices

FOLDS = 3


def fit_chain(sets: list[np.ndarray], labels: np.ndarray, folds: int = FOLDS) -> list[TextModel]:
    """One model per column of `labels`; rows are dealt to folds in turn."""
    fold = np.arange(len(sets)) % folds
    earlier, chain = np.zeros((len(sets), 0)), []
    for y in labels.T:
        outside = np.zeros(len(sets))
        for k in range(folds):
            train, held = np.flatnonzero(fold != k), np.flatnonzero(fold == k)
            model = fit_text([sets[i] for i in train], y[train], earlier[train], one_way=True)
            outside[held] = score_sets(model, [sets[i] for i in held], earlier[held])
        chain.append(fit_text(sets, y, earlier, one_way=True))
        earlier = np.column_stack((earlier, np.clip(outside, -8, 8)))
    return chain


def score_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    categories: list[str],
    id_column: str = "doc_id",
    text_column: str = "text",
    sample: int = 6000,
    threshold: float = 0.5,
) -> DataFrame:
    """One row per document: id, p_<category> for each link of the chain, and `toxic`.

    `labels` has the id and one 0/1 column per category, in the chain's order; `toxic` says whether
    the last category's probability reaches `threshold`. The chain is trained on at most `sample`
    labelled documents, picked by hashed id, and applied to every whole text.

    - Null and empty texts get the chain's prior; so does every text if there are no labelled ones
      (then 0). Labelled rows with a null in a category aren't used for training.
    - Repeated rows and null ids keep their rows. Other columns are ignored.
    """
    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    known = labels.select(F.col(id_column).alias("id"), F.array(*(F.col(c).cast("double") for c in categories)).alias("y"))
    known = sampled(known.where(F.col("id").isNotNull() & ~F.exists("y", F.isnull)).dropDuplicates(["id"]), "id", sample)
    train = rows.join(F.broadcast(known), "id").select("id", "y", "text")  # at most `sample` rows are broadcast
    train = sorted(train.mapInArrow(term_sets, "id bigint, y array<double>, terms binary").collect())
    chain = []
    if train:
        chain = fit_chain([np.frombuffer(r.terms, "<i4") for r in train], np.array([r.y for r in train]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (p for b in batches for p in slices(b, "text")):
            n = part.num_rows
            found = terms(part.column("text"))
            scores = np.zeros((n, 0))
            for model in chain:
                scores = np.column_stack((scores, np.clip(model.score(*found, n, scores), -8, 8)))
            p = sigmoid(scores) if chain else np.zeros((n, len(categories)))
            yield pa.RecordBatch.from_arrays(
                [part.column("id"), *map(pa.array, p.T), pa.array(p[:, -1] >= threshold)], ["id", *names, "toxic"]
            )

    names = [f"p_{c}" for c in categories]
    kind = dict(rows.dtypes)["id"]
    out = rows.mapInArrow(run, f"id {kind}, " + "".join(f"`{c}` double, " for c in names) + "toxic boolean")
    return out.withColumnRenamed("id", id_column)
