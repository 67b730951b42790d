"""Near-duplicate documents by the Jaccard similarity of their word shingles, without loss.

The join is a product of the sparse document by n-gram matrix with its own transpose, done in
blocks of columns and rows:

1. Columns: every text's shingles are dealt out by hash range. Each block of columns keeps only the
   shingles that several documents have; all others can't add to any overlap.
2. A document of n shingles can only link if 80 % of them are shared, and then has to share one of
   its n - ceil(0.8 n) + 1 rarest shingles with its partner. Most documents end here.
3. Each rare shingle's documents are compared with the first of them. That joins most groups of
   copies with as many comparisons as documents.
4. Rows: documents that may still link, connected by rare shingles but not yet by links, are
   multiplied in blocks of rows. Overlap counts accumulate over columns; pairs below the bound that
   their two sizes set are discarded. No table of all pairs of a group is ever made.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketfold.llm.components import components, forest
from marketfold.llm.scratch import Scratch, partitions
from marketfold.llm.words import SHINGLE_WORDS, hashed_texts, shingle_sets, slices

ROWS = 256
COLUMNS = 8192
LOW_BITS = 48

_PACKED = "block int, docs binary, sizes binary, grams binary"
_SHARED = "doc bigint, n int, gram bigint, df int"


def _pack(blocks: int, k: int) -> Callable:
    """Map texts to rows of the incidence matrix, cut into blocks of columns."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in slices(whole, "text")):
            docs = batch.column("doc").to_numpy(zero_copy_only=False)
            sets = list(shingle_sets(*hashed_texts(batch.column("text")), k))
            sizes = np.array([len(s) for s in sets], dtype=np.int32)
            grams = np.concatenate(sets)
            block = ((grams >> np.uint64(32)) * np.uint64(blocks) >> np.uint64(32)).astype(np.int32)
            order = np.argsort(block.astype(np.uint16) if blocks < 1 << 16 else block, kind="stable")
            owner = np.repeat(np.arange(len(docs)), sizes)[order]
            low = grams[order].view(np.uint8).reshape(-1, 8)[:, : LOW_BITS // 8]
            ends = np.cumsum(np.bincount(block, minlength=blocks))
            rows = [(int(docs[0] % blocks), docs.tobytes(), sizes.tobytes(), None)]
            for b in np.flatnonzero(np.diff(ends, prepend=0)).tolist():
                at = slice(int(ends[b - 1]) if b else 0, int(ends[b]))
                own, counts = np.unique(owner[at], return_counts=True)
                rows.append((b, docs[own].tobytes(), counts.astype(np.int32).tobytes(), low[at].tobytes()))
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*rows), (pa.int32(), pa.binary(), pa.binary(), pa.binary()))],
                ["block", "docs", "sizes", "grams"],
            )

    return run


def _shared(docs: list[np.ndarray], grams: list[np.ndarray], block: int) -> pa.RecordBatch:
    """The entries of one block of columns whose shingle occurs in several documents."""
    doc, gram = np.concatenate(docs), np.concatenate(grams)
    order = np.argsort(gram)
    gram, doc = gram[order], doc[order]
    edge = np.flatnonzero(np.concatenate(([True], gram[1:] != gram[:-1], [True])))
    several = np.repeat(np.diff(edge) > 1, np.diff(edge))
    gram, doc = gram[several], doc[several]
    order = np.lexsort((doc, gram))
    gram, doc = gram[order], doc[order]
    if len(gram):  # an id that repeats counts once
        first = np.concatenate(([True], (gram[1:] != gram[:-1]) | (doc[1:] != doc[:-1])))
        gram, doc = gram[first], doc[first]
    edge = np.flatnonzero(np.concatenate((np.ones(min(1, len(gram)), bool), gram[1:] != gram[:-1], [True])))
    df = np.repeat(np.diff(edge), np.diff(edge))
    keep = df > 1
    gram = (gram[keep] | np.uint64(block << LOW_BITS)).view(np.int64)
    return pa.RecordBatch.from_arrays(
        [pa.array(doc[keep]), pa.nulls(len(gram), pa.int32()), pa.array(gram), pa.array(df[keep].astype(np.int32))],
        ["doc", "n", "gram", "df"],
    )


def _shared_columns(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Gather each block of columns (rows arrive sorted by block) and keep its shared entries."""
    at, docs, grams = None, [], []
    for batch in batches:
        for i, block in enumerate(batch.column("block").to_pylist()):
            ids, sizes, low = (batch.column(c)[i].as_buffer() for c in ("docs", "sizes", "grams"))
            ids, sizes = np.frombuffer(ids, np.int64), np.frombuffer(sizes, np.int32)
            if low is None:
                none = pa.nulls(len(ids), pa.int64())
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ids), pa.array(sizes), none, none.cast(pa.int32())], ["doc", "n", "gram", "df"]
                )
                continue
            if block != at and docs:
                yield _shared(docs, grams, at)
                docs, grams = [], []
            at = block
            wide = np.zeros((low.size * 8 // LOW_BITS, 8), np.uint8)
            wide[:, : LOW_BITS // 8] = np.frombuffer(low, np.uint8).reshape(len(wide), -1)
            docs.append(np.repeat(ids, sizes))
            grams.append(wide.reshape(-1).view(np.uint64))
    if docs:
        yield _shared(docs, grams, at)


def overlaps(a: list[np.ndarray], b: list[np.ndarray]) -> np.ndarray:
    """How many values each set of `a` has in common with each set of `b`, over blocks of columns."""
    columns = np.intersect1d(np.concatenate(a), np.concatenate(b))
    out = np.zeros((len(a), len(b)), np.float32)

    def entries(sets: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        row, value = np.repeat(np.arange(len(sets)), [len(s) for s in sets]), np.concatenate(sets)
        at = np.searchsorted(columns, value)
        hit = columns[np.minimum(at, len(columns) - 1)] == value
        return row[hit], at[hit]

    if len(columns):
        (row_a, at_a), (row_b, at_b) = entries(a), entries(b)
        for low in range(0, len(columns), COLUMNS):
            part = []
            for row, at, sets in ((row_a, at_a, a), (row_b, at_b, b)):
                here = (at >= low) & (at < low + COLUMNS)
                m = np.zeros((len(sets), min(COLUMNS, len(columns) - low)), np.float32)
                m[row[here], at[here] - low] = 1
                part.append(m)
            out += part[0] @ part[1].T
    return out


def _link_blocks(percent: int) -> Callable:
    """Links between two blocks of rows, or inside one; of links that say the same, one is enough."""

    def run(rows: pd.DataFrame) -> pd.DataFrame:
        a, b = rows[rows.side == 0], rows[rows.side == 1]
        inside = b.empty
        b = a if inside else b
        common = overlaps(list(a.grams), list(b.grams))
        total = a.n.to_numpy()[:, None] + b.n.to_numpy()[None, :] - common
        hits = 100 * common >= percent * total
        hits &= a.root.to_numpy()[:, None] != b.root.to_numpy()[None, :]
        i, j = np.nonzero(np.triu(hits, 1) if inside else hits)
        roots = forest(zip(a.doc.to_numpy()[i].tolist(), b.doc.to_numpy()[j].tolist()))
        links = [(x, r) for x, r in roots.items() if x != r]
        return pd.DataFrame(links, columns=["node", "root"], dtype="int64")

    return run


def _blocks_of_rows(members: DataFrame, width: int = ROWS) -> DataFrame:
    """Deal the members (family, root, doc, n, grams) of each family into pairs of row blocks.

    Documents already linked share blocks of their own, which are never compared with each other.
    """
    sizes = members.groupBy("family", "root").agg(F.count("*").alias("size"))
    small = sizes.where(F.col("size") < width // 2).groupBy("family").agg(F.sum("size").alias("rest"))
    sizes = sizes.join(small, "family", "left")
    alone = F.col("size") >= width // 2
    parts = F.ceil(F.when(alone, F.col("size")).otherwise(F.col("rest")) / width).cast("int")
    sizes = sizes.select("family", "root", F.when(alone, F.col("root")).alias("own"), parts.alias("parts"))
    # members of one linked group are spread by document, small groups stay whole
    key = F.when(F.col("own").isNotNull(), F.xxhash64("doc")).otherwise(F.xxhash64("root"))
    placed = members.join(sizes, ["family", "root"]).withColumn(
        "block", F.struct(F.coalesce("own", F.lit(-1)).alias("own"), F.pmod(key, F.col("parts")).alias("part"))
    )
    blocks = placed.select("family", "block").distinct()
    pairs = blocks.alias("a").join(blocks.alias("b"), "family").where(
        "a.block < b.block and (a.block.own != b.block.own or a.block.own = -1) or a.block = b.block and a.block.own = -1"
    ).select("family", F.col("a.block").alias("first"), F.col("b.block").alias("second"))
    ends = pairs.select(
        "family", "first", "second",
        F.explode(F.when(F.col("first") == F.col("second"), F.array(F.struct(F.lit(0).alias("side"), F.col("first").alias("block"))))
                  .otherwise(F.array(F.struct(F.lit(0).alias("side"), F.col("first").alias("block")),
                                     F.struct(F.lit(1).alias("side"), F.col("second").alias("block"))))).alias("end"),
    ).select("family", "first", "second", "end.side", "end.block")
    return placed.join(ends, ["family", "block"]).select("family", "first", "second", "side", "doc", "root", "n", "grams")


def near_duplicates(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", percent: int = 80, k: int = SHINGLE_WORDS
) -> DataFrame:
    """One row per document: id, n_shingles (distinct k-word shingles) and component_id.

    Two documents link when their shingle sets' intersection holds at least `percent` % of their
    union. component_id is the smallest id that links lead to, the document itself included; exact,
    whatever the order or partitioning of the rows.

    - A text shorter than k words has one shingle, the whole sequence. A null or empty text has none
      and links with nothing.
    - Rows without an id are left out. Rows that repeat an id are one document and give one row.
    - Other columns are ignored; their names may clash with any used here.
    """
    spark = docs.sparkSession
    scratch = Scratch(spark, "ngram-join")
    n_parts = partitions(spark)
    blocks = min(8 * n_parts, 1 << 15)
    texts = docs.select(F.col(id_column).cast("bigint").alias("doc"), F.col(text_column).alias("text")).where("doc is not null")
    packed = texts.mapInArrow(_pack(blocks, k), _PACKED)
    shared = packed.repartition(n_parts, "block").sortWithinPartitions("block").mapInArrow(_shared_columns, _SHARED)
    entry = F.when(F.col("gram").isNotNull(), F.struct("df", "gram"))
    rows = shared.groupBy("doc").agg(F.max("n").alias("n"), F.collect_list(entry).alias("e"))
    need = F.ceil(F.col("n") * percent / 100).cast("int")
    may = (F.size("e") >= need) & (F.col("n") > 0)
    rare = F.slice(F.sort_array("e"), 1, F.greatest(F.lit(0), F.size("e") - need + 1))["gram"]
    rows = scratch.save(
        rows.select(
            "doc", "n",
            F.when(may, F.sort_array(F.col("e")["gram"])).alias("grams"),
            F.when(may, rare).alias("rare"),
        )
    )

    # documents with equal sets count as the first of them from here on
    full = rows.where("grams is not null and size(grams) = n").select("doc", F.xxhash64("grams").alias("x"), F.hash("grams", "n").alias("y"))
    copies = scratch.save(
        full.join(full.groupBy("x", "y").agg(F.min("doc").alias("first")), ["x", "y"]).where("doc != first").select("doc", "first")
    )
    left = scratch.save(rows.where("grams is not null").join(copies, "doc", "left_anti"))

    rare = left.select("doc", F.explode("rare").alias("gram"))
    hubs = rare.groupBy("gram").agg(F.min("doc").alias("hub"), F.count("*").alias("m")).where("m > 1")
    pairs = rare.join(hubs, "gram").where("doc != hub").select("hub", "doc").distinct()
    sets = left.select("doc", "n", "grams")
    tried = pairs.join(sets, "doc").join(sets.toDF("hub", "hub_n", "hub_grams"), "hub")
    common = F.size(F.array_intersect("grams", "hub_grams"))
    linked = 100 * common >= percent * (F.col("n") + F.col("hub_n") - common)
    tried = scratch.save(tried.select("doc", "hub", linked.alias("linked")))
    links = tried.where("linked").select("doc", "hub")

    family = components(tried.select("doc", "hub"), scratch)
    known = components(links, scratch)
    members = family.union(family.select("root", "root").distinct()).toDF("doc", "family")
    members = members.join(known.toDF("doc", "root"), "doc", "left").withColumn("root", F.coalesce("root", "doc"))
    open_families = members.groupBy("family").agg(F.count("*").alias("m"), F.min("root").alias("low"), F.max("root").alias("high"))
    members = members.join(open_families.where("low < high and m > 2").select("family"), "family", "left_semi")
    members = scratch.save(members.join(sets, "doc"))
    more = _blocks_of_rows(members).groupBy("family", "first", "second").applyInPandas(_link_blocks(percent), "node bigint, root bigint")
    final = components(links.union(more), scratch)

    out = rows.select("doc", "n").join(copies, "doc", "left").withColumn("first", F.coalesce("first", "doc"))
    out = out.join(final.toDF("first", "root"), "first", "left")
    return out.select(
        F.col("doc").alias(id_column), F.col("n").cast("bigint").alias("n_shingles"), F.coalesce("root", "first").alias("component_id")
    )
