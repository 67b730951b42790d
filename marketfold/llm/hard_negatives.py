"""Hard negatives for contrastive training: rows of another label that score just below a positive.

Vectors become matrices of whole numbers, in blocks. Every block of anchors meets every block of rows:

1. Each pair of blocks gives the anchors' best rows of their own label; the best of all are the positives.
2. The blocks meet again. Now each positive's window of scores is known, and a pair of blocks only gives
   the best rows of another label inside each window.
3. What is left is sorted in the shuffle by anchor, falling score and id. An iterator goes through it once:
   a positive opens its window, negatives fall into the open ones, and no anchor's rows are ever gathered.

Scores are sums of products of whole numbers, so they are exact and ties are real ties.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketfold.llm.scratch import Scratch, partitions

#: Rows of one block, and the largest component that counts (after scaling), so that scores fit 64 bits.
ROWS, LARGEST = 4096, 1 << 23

_BLOCK = "dims int, ids binary, labels binary, vectors binary, windows binary"
_FOUND = "anchor bigint, score bigint, id bigint"
_MINED = "anchor_id bigint, positive_id bigint, rank int, negative_id bigint, positive_score bigint, negative_score bigint"


def _block(scale: int, windows: int) -> Callable:
    """Gather rows (id, label, vector, scores of positives) into matrices, one block per vector length."""

    def flush(dims: int, parts: list) -> pa.RecordBatch:
        ids, labels, vectors, bounds = (np.concatenate(x) for x in zip(*parts))
        order = np.argsort(ids, kind="stable")
        row = [pa.array([dims], pa.int32()), *(pa.array([x[order].tobytes()], pa.binary()) for x in (ids, labels, vectors, bounds))]
        return pa.RecordBatch.from_arrays(row, ["dims", "ids", "labels", "vectors", "windows"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[int, list] = {}
        for batch in batches:
            vectors = batch.column("vector")
            lengths = np.diff(vectors.offsets.to_numpy())
            flat = np.floor(vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64) * scale)
            flat = np.clip(flat, -LARGEST, LARGEST).astype(np.float32)
            starts = np.cumsum(lengths) - lengths
            ids, labels = (batch.column(c).to_numpy(zero_copy_only=False).astype(np.int64) for c in ("id", "label"))
            bounds = np.full((len(ids), windows), np.iinfo(np.int64).min)
            for i, scores in enumerate(batch.column("positives").to_pylist() if windows else ()):
                bounds[i, : len(scores)] = scores
            for dims in np.unique(lengths).tolist():
                rows = np.flatnonzero(lengths == dims)
                matrix = flat[starts[rows][:, None] + np.arange(dims)]
                parts = held.setdefault(dims, [])
                parts.append((ids[rows], labels[rows], matrix, bounds[rows]))
                if sum(len(p[0]) for p in parts) >= ROWS:
                    yield flush(dims, held.pop(dims))
        for dims, parts in held.items():
            yield flush(dims, parts)

    return run


def _products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact inner products of all rows, in the fastest type that holds them."""
    most = float(np.abs(a).max(initial=0)) * float(np.abs(b).max(initial=0)) * a.shape[1]
    kind = np.float32 if most < 1 << 24 else np.float64 if most < 1 << 53 else np.int64
    return a.astype(kind) @ b.astype(kind).T


def _best(scores: np.ndarray, may: np.ndarray, k: int) -> np.ndarray:
    """Which k allowed columns of each row score best; ties go to the first columns."""
    if scores.dtype == np.int64:
        low = np.where(may, scores, np.iinfo(np.int64).min)
    else:
        low = np.where(may, scores, scores.dtype.type(-np.inf))
    if low.shape[1] > k:
        bound = np.partition(low, -k, axis=1)[:, -k][:, None]
        above, level = low > bound, low == bound
        may = may & (above | level & (np.cumsum(level, axis=1) <= k - above.sum(axis=1)[:, None]))
    return may


def _compare(keep: Callable) -> Callable:
    """Run `keep` on each pair of blocks; it says which pairs of rows are worth sending on."""

    def matrices(batch: pa.RecordBatch, i: int, side: str) -> tuple[np.ndarray, ...]:
        ids, labels, vectors = (batch.column(side + c)[i].as_buffer() for c in ("ids", "labels", "vectors"))
        ids = np.frombuffer(ids, np.int64)
        return ids, np.frombuffer(labels, np.int64), np.frombuffer(vectors, np.float32).reshape(len(ids), -1)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                (anchors, own, a), (ids, labels, b) = matrices(batch, i, "a_"), matrices(batch, i, "")
                windows = np.frombuffer(batch.column("a_windows")[i].as_buffer(), np.int64).reshape(len(anchors), -1)
                for at in range(0, len(anchors), 512):
                    part = slice(at, at + 512)
                    scores = _products(a[part], b)
                    same = own[part][:, None] == labels[None, :]
                    row, column = np.nonzero(keep(scores, same, anchors[part][:, None] != ids[None, :], windows[part]))
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(anchors[part][row]), pa.array(scores[row, column].astype(np.int64)), pa.array(ids[column])],
                        ["anchor", "score", "id"],
                    )

    return run


def _mine(negatives: int, low: int, high: int) -> Callable:
    """Go through rows sorted by anchor, falling score, positives first, and id; emit negatives of open windows."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        anchor, opened = None, []
        for batch in batches:
            out = []
            for of, score, negative, row in zip(*(batch.column(c).to_pylist() for c in ("anchor", "score", "negative", "id"))):
                if of != anchor:
                    anchor, opened = of, []
                if not negative:
                    opened.append([row, score, 0])
                    continue
                opened = [w for w in opened if w[2] < negatives and 100 * score >= low * w[1]]
                for w in opened:
                    if 100 * score <= high * w[1]:
                        w[2] += 1
                        out.append((anchor, w[0], w[2], row, w[1], score))
            names = ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"]
            types = [pa.int64(), pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out) if out else [()] * 6, types)], names)

    return run


def mine_hard_negatives(
    rows: DataFrame, anchors: Column, id_column: str = "vec_id", vector_column: str = "embedding", label_column: str = "label",
    positives: int = 5, negatives: int = 3, low: int = 50, high: int = 95, scale: int = 256,
) -> DataFrame:
    """Per anchor and positive: the best rows of another label that score `low` to `high` % of the positive.

    `anchors` is a condition on the columns of `rows`. A component x counts as floor(scale * x), a score is
    the inner product of two rows. An anchor's positives are the `positives` best other rows of its label, its
    negatives the `negatives` best rows inside the window; the smaller id goes first on ties. Returns anchor_id,
    positive_id, rank (from 1), negative_id, positive_score and negative_score. All rows are compared.

    - Rows without id, label or vector, and rows with a null or non-finite component, take no part.
    - Rows that repeat an id are one row; of different ones, the one with the largest label and vector counts.
    - Vectors of different lengths aren't compared. Scaled components count up to 8,388,608.
    - A positive that scores below 0 has no window. Extra columns may have any name.
    """
    spark = rows.sparkSession
    scratch, groups = Scratch(spark, "hard-negatives"), partitions(spark)
    sound = ~F.exists("vector", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    typed = rows.select(
        F.col(id_column).cast("bigint").alias("id"), F.col(label_column).cast("bigint").alias("label"),
        F.col(vector_column).alias("vector"), anchors.alias("anchor"),
    ).where("id is not null and label is not null and vector is not null")
    latest = F.max(F.struct("label", "vector", "anchor"))
    once = scratch.save(typed.where(sound).groupBy("id").agg(latest.alias("row")).select("id", "row.*"))

    def blocks(part: DataFrame, windows: int = 0) -> DataFrame:
        return part.select("id", "label", "vector", "positives").mapInArrow(_block(scale, windows), _BLOCK)

    none = F.array().cast("array<bigint>")
    # Every group of row blocks meets a copy of all anchor blocks; groups are as many as tasks, not as blocks.
    right = scratch.save(blocks(once.withColumn("positives", none)).withColumn("group", F.pmod(F.xxhash64("ids"), F.lit(groups))))

    def found(asked: DataFrame, windows: int, keep: Callable) -> DataFrame:
        left = blocks(asked, windows).withColumn("group", F.explode(F.sequence(F.lit(0), F.lit(groups - 1))))
        left = left.select("group", "dims", *(F.col(c).alias(f"a_{c}") for c in ("ids", "labels", "vectors", "windows")))
        return right.drop("windows").join(left, ["group", "dims"]).drop("group", "dims").mapInArrow(_compare(keep), _FOUND)

    asked = once.where("anchor")
    same = found(asked.withColumn("positives", none), 0, lambda scores, same, other, _: _best(scores, same & other, positives))
    order = Window.partitionBy("anchor").orderBy(F.desc("score"), "id")
    best = scratch.save(same.withColumn("place", F.row_number().over(order)).where(F.col("place") <= positives).drop("place"))

    def in_windows(scores: np.ndarray, same: np.ndarray, other: np.ndarray, windows: np.ndarray) -> np.ndarray:
        out = np.zeros(scores.shape, bool)
        for of in windows.T:
            of = np.where(of < 0, -1, of)[:, None]  # no positive, or one below 0: nothing fits
            out |= _best(scores, ~same & (of >= 0) & (scores >= -(-low * of // 100)) & (scores <= high * of // 100), negatives)
        return out

    windows = best.groupBy("anchor").agg(F.collect_set("score").alias("positives"))
    asked = asked.join(windows, F.col("id") == windows["anchor"]).select("id", "label", "vector", "positives")
    other = found(asked, positives, in_windows)
    both = best.withColumn("negative", F.lit(0)).union(other.withColumn("negative", F.lit(1)))
    ranked = both.repartition(groups, "anchor").sortWithinPartitions("anchor", F.desc("score"), "negative", "id")
    return ranked.mapInArrow(_mine(negatives, low, high), _MINED)
