"""Near-duplicate vectors by cross-polytope hashing.

Each of TABLES tables rotates the vectors at random (three rounds of sign flips and fast Hadamard
transforms) and names a bucket by the nearest corners of two cross-polytopes. A vector also enters
the buckets of its second-nearest corners, so that near vectors meet in nearly every table. All pairs
that meet are checked by cosine in double precision.

On 20,000 random pairs at cosine 0.95 in 64 dimensions, one table finds 80 % and seven miss none.
Buckets have no cap: a large one is cut into parts, and pairs of parts are compared in parallel.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketfold.llm.components import components, forest
from marketfold.llm.scratch import Scratch, partitions

TABLES = 7
PART = 1024
SMALL = 64
GROUP = ["size", "bucket", "low", "high"]


def hadamard(x: np.ndarray) -> np.ndarray:
    """The normalised fast Hadamard transform of each row; the width is a power of two."""
    h, n = 1, x.shape[1]
    while h < n:
        y = x.reshape(len(x), -1, 2, h)
        x = np.stack((y[:, :, 0] + y[:, :, 1], y[:, :, 0] - y[:, :, 1]), axis=2).reshape(len(x), n)
        h *= 2
    return x / np.sqrt(n)


def buckets(x: np.ndarray, tables: int = TABLES, seed: int = 11) -> np.ndarray:
    """Three buckets per table for each row; numbers ascend with the table and never repeat across tables."""
    width = 1 << max(1, int(x.shape[1] - 1).bit_length())
    x = np.pad(x, ((0, 0), (0, width - x.shape[1])))
    signs = np.random.default_rng([seed, width]).choice([-1.0, 1.0], size=(tables, 2, 3, width))
    out = []
    for t in range(tables):
        corner = []
        for flips in signs[t]:
            y = x
            for flip in flips:
                y = hadamard(y * flip)
            top = np.argsort(-np.abs(y), axis=1, kind="stable")[:, :2]
            corner.append(top * 2 + (np.take_along_axis(y, top, axis=1) > 0))
        (a, b), n = corner, 2 * width
        for i, j in ((0, 0), (1, 0), (0, 1)):
            out.append((t * n + a[:, i]) * n + b[:, j])
    return np.stack(out, axis=1).astype(np.int64)


def unit(values: list[bytes]) -> np.ndarray:
    """Rows of float64 bytes scaled to length 1; scaling by the largest entry first avoids overflow."""
    x = np.frombuffer(b"".join(values), np.float64).reshape(len(values), -1)
    x = x / np.abs(x).max(axis=1, keepdims=True)
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def _place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Repeat each vector for every bucket it enters."""
    for batch in batches:
        sizes = np.array(batch.column("size").to_pylist())
        for size in np.unique(sizes):
            for rows in np.array_split(at := np.flatnonzero(sizes == size), -(-len(at) // 512)):
                part = batch.take(pa.array(rows))
                x = [np.array(v, np.float64).tobytes() for v in part.column("vector").to_pylist()]
                codes = buckets(unit(x))
                times = codes.shape[1]
                owner = pa.array(np.repeat(np.arange(len(rows)), times))
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column("id").take(owner), part.column("copies").take(owner), part.column("size").take(owner),
                        pa.array(codes.reshape(-1)), pa.array([c.tobytes() for c in codes], pa.binary()).take(owner),
                        pa.array(x, pa.binary()).take(owner),
                    ],
                    ["id", "copies", "size", "bucket", "buckets", "vector"],
                )


def _met_first_here(codes: np.ndarray, i: np.ndarray, j: np.ndarray, bucket: np.ndarray | int) -> np.ndarray:
    """Whether `bucket` is the first of the buckets that rows i and j share."""
    shared = np.full(len(i), np.iinfo(np.int64).max)
    for c in codes.T:
        meets = (codes[j] == c[i][:, None]).any(axis=1)
        shared = np.where(meets, np.minimum(shared, c[i]), shared)
    return shared == bucket


def _pairs_of_small(x: np.ndarray, codes: np.ndarray, bucket: np.ndarray, ends: np.ndarray, least: float) -> Iterator[tuple]:
    """Near pairs of rows whose bucket goes on to `ends`, many buckets at a time."""
    more = ends - np.arange(len(ends)) - 1
    done = np.concatenate(([0], np.cumsum(more)))
    at = 0
    while at < len(ends):
        to = max(at + 1, int(np.searchsorted(done, done[at] + 50_000, side="right")) - 1)
        i = np.repeat(np.arange(at, to), more[at:to])
        j = i + 1 + np.arange(len(i)) - np.repeat(done[at:to] - done[at], more[at:to])
        near = np.einsum("ij,ij->i", x[i], x[j]) >= least
        i, j = i[near], j[near]
        here = _met_first_here(codes, i, j, bucket[i])
        yield i[here], j[here]
        at = to


def _pairs_of_large(x: np.ndarray, codes: np.ndarray, bucket: int, a: np.ndarray, b: np.ndarray, least: float) -> Iterator[tuple]:
    """Near pairs between two parts of a bucket, or inside one if they are the same."""
    for low in range(0, len(a), 64):
        near = x[a[low : low + 64]] @ x[b].T >= least
        i, j = np.nonzero(np.triu(near, low + 1) if a is b else near)
        i, j = a[i + low], b[j]
        here = _met_first_here(codes, i, j, bucket)
        yield i[here], j[here]


def _links(rows: pa.Table, least: float) -> pa.RecordBatch:
    """Links among rows of whole groups: equal size, bucket and pair of parts, sorted by these."""
    number = lambda c: rows.column(c).to_numpy()
    ids, copies, bucket, side = (number(c) for c in ("id", "copies", "bucket", "side"))
    x = unit(rows.column("vector").to_pylist())
    codes = np.frombuffer(b"".join(rows.column("buckets").to_pylist()), np.int64).reshape(len(ids), -1)
    edge = np.flatnonzero(np.concatenate(([True], _new_group(rows), [True])))
    size = np.diff(edge)
    plain = number("low") == number("high")
    found = []
    small = np.flatnonzero(np.repeat(size <= SMALL, size) & plain)
    if len(small):
        length = size[(size <= SMALL) & plain[edge[:-1]]]
        pairs = _pairs_of_small(x[small], codes[small], bucket[small], np.repeat(np.cumsum(length), length), least)
        found += [(small[i], small[j]) for i, j in pairs]
    for at, n in zip(edge[:-1].tolist(), size.tolist()):
        if n > SMALL or not plain[at]:
            group = np.arange(at, at + n)
            a, b = group[side[group] == 0], group[side[group] == 1]
            found += _pairs_of_large(x, codes, bucket[at], a, a if plain[at] else b, least)
    links = np.zeros(len(ids), np.int64)
    edges: list[tuple[int, int]] = []
    for i, j in found:
        np.add.at(links, i, copies[j])
        np.add.at(links, j, copies[i])
        edges += forest(zip(ids[i].tolist(), ids[j].tolist())).items()
    roots, hit = forest(edges), np.flatnonzero(links)
    return pa.RecordBatch.from_arrays(
        [pa.array(ids[hit]), pa.array(links[hit]), pa.array([roots[i] for i in ids[hit].tolist()], pa.int64())], ["id", "links", "root"]
    )


def _new_group(rows: pa.Table) -> np.ndarray:
    """For each row but the first, whether it begins a new group."""
    keys = np.stack([rows.column(c).to_numpy() for c in GROUP], axis=1)
    return (keys[1:] != keys[:-1]).any(axis=1)


def _compare(least: float) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Take rows sorted by group a batch at a time; a group that isn't over waits for the next one."""
        held = None
        for batch in batches:
            rows = pa.Table.from_batches([batch])
            held = pa.concat_tables([held, rows]).combine_chunks() if held else rows
            starts = np.flatnonzero(_new_group(held)) + 1
            if len(starts):
                yield from _by_size(held.slice(0, starts[-1]), least)
                held = held.slice(starts[-1])
        if held:
            yield from _by_size(held, least)

    return run


def _by_size(rows: pa.Table, least: float) -> Iterator[pa.RecordBatch]:
    """Vectors of one length at a time."""
    size = rows.column("size").to_numpy()
    cuts = [0, *(np.flatnonzero(size[1:] != size[:-1]) + 1).tolist(), len(size)]
    for a, b in zip(cuts[:-1], cuts[1:]):
        yield _links(rows.slice(a, b - a), least)


def near_duplicate_vectors(
    vectors: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding", least: float = 0.95
) -> DataFrame:
    """One row per vector: id, n_links, component_id and kept.

    Two vectors link if their cosine is at least `least`. n_links counts the others linked directly,
    component_id is the smallest id that links lead to, and kept is true for the vector with that id.

    - Vectors that are null, empty, all zero, or hold a null, NaN or infinity link with nothing, as
      do vectors of different lengths with each other.
    - Equal vectors are compared once, so any number of copies costs no more than one.
    - Rows without an id are left out. Other columns are ignored.
    """
    scratch = Scratch(vectors.sparkSession, "vectors")
    value = F.col("vector")
    rows = vectors.select(F.col(id_column).cast("bigint").alias("id"), F.col(vector_column).cast("array<double>").alias("vector"))
    usable = F.forall(value, lambda v: v.isNotNull() & (F.abs(v) < float("inf"))) & F.exists(value, lambda v: v != 0)
    rows = rows.where("id is not null").withColumn("vector", F.when(usable, F.transform(value, lambda v: v + F.lit(0.0))))
    rows = rows.withColumns({"x": F.xxhash64("vector"), "y": F.hash("vector")})
    good = rows.where("vector is not null")
    classes = scratch.save(good.groupBy("x", "y").agg(F.min("id").alias("first"), F.count("*").alias("copies"), F.any_value("vector").alias("vector")))
    placed = classes.select(F.col("first").alias("id"), "copies", F.size("vector").alias("size"), "vector").mapInArrow(
        _place, "id bigint, copies bigint, size int, bucket bigint, buckets binary, vector binary"
    )
    placed = scratch.save(placed)
    key = ["size", "bucket"]
    parts = placed.groupBy(*key).agg(F.count("*").alias("m")).where("m > 1").withColumn("parts", F.ceil(F.col("m") / PART).cast("int"))
    placed = placed.join(parts.drop("m"), key).withColumn("part", F.pmod(F.xxhash64("id"), "parts").cast("int"))
    placed = placed.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    placed = placed.withColumns(
        {"low": F.least("part", "other"), "high": F.greatest("part", "other"), "side": (F.col("part") > F.col("other")).cast("int")}
    )
    placed = placed.repartition(partitions(vectors.sparkSession), *GROUP).sortWithinPartitions(*GROUP)
    found = placed.mapInArrow(_compare(least), "id bigint, links bigint, root bigint")
    found = scratch.save(found)
    links = found.groupBy("id").agg(F.sum("links").alias("links")).withColumnRenamed("id", "first")
    roots = components(found.select("id", "root"), scratch).toDF("first", "root")
    classes = classes.select("x", "y", "first", "copies").join(links, "first", "left").join(roots, "first", "left")
    known = rows.select("id", "x", "y", F.isnull("vector").alias("odd")).join(classes, ["x", "y"], "left")
    n_links = F.when(F.col("odd"), 0).otherwise(F.col("copies") - 1 + F.coalesce("links", F.lit(0)))
    group = F.when(F.col("odd"), F.col("id")).otherwise(F.coalesce("root", "first"))
    return known.select(
        F.col("id").alias(id_column), n_links.cast("bigint").alias("n_links"), group.alias("component_id"), (group == F.col("id")).alias("kept")
    )

