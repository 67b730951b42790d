"""The trie of conversation prefixes: what is shared, and how much text sharing it saves.

1. Each turn becomes a 20-byte entry: a hash of role and text, and the length of the text. A conversation's
   entries in order are its path. Conversations with equal paths are packed together.
2. Paths are sorted over the whole cluster, so a run of neighbours is a part of the trie in depth-first
   order. Each shard holds one run as balanced parentheses and reads from them where subtrees end, how many
   leaves they have, and what they save.
3. Only the first and the last path of a shard can go on in another one. These spines are few: they are
   added up over the shards and joined to one small tree.

A popular first turn is split over as many shards as its subtree needs. A shard ends after SHARD nodes,
however many rows its task has.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketfold.llm.parentheses import Parentheses, inside, least_inside
from marketfold.llm.scratch import Scratch, partitions, small_side

#: Bytes of a turn in a path, and of the text length at its end.
ENTRY, LENGTH = 20, 4
#: Nodes after which a shard ends.
SHARD = 1 << 20
NOBODY = np.iinfo(np.int64).max

_PATHS = "path binary, first bigint, members binary"
_NODE = (
    "conv_id bigint, depth bigint, parent_conv_id bigint, n_convs bigint, n_children bigint, n_leaves bigint, "
    "saved bigint, ends string"
)
_SHARD = f"{_NODE}, node binary, parent binary, chars bigint"


def _paths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Join the sorted entries of each conversation to its path; pack neighbours with equal paths."""

    def packed(done: list[tuple[int, bytes]]) -> pa.RecordBatch:
        groups: dict[bytes, list[int]] = {}
        for conv, path in done:
            groups.setdefault(path, []).append(conv)
        rows = [(path, ids[0], np.array(ids, np.int64).tobytes()) for path, ids in groups.items()]
        columns = zip(zip(*rows), (pa.binary(), pa.int64(), pa.binary()))
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in columns], ["path", "first", "members"])

    at, entries, done = None, [], []
    for batch in batches:
        for conv, entry in zip(batch.column("conv").to_pylist(), batch.column("entry").to_pylist()):
            if conv != at:
                if at is not None:
                    done.append((at, b"".join(entries)))
                at, entries = conv, []
            if entry is not None:
                entries.append(entry)
        if len(done) >= 20_000:
            yield packed(done)
            done = []
    if at is not None:
        yield packed([*done, (at, b"".join(entries))])


class _Shard:
    """A run of distinct paths in order, built up as parentheses."""

    def __init__(self):
        self.path, self.first = None, None
        self.opens, self.stack, self.depths, self.chars, self.parents = [np.ones(1, bool)], [0], [[0]], [[0]], [[-1]]
        self.ends_at, self.members, self.least, self.digests = [], [], [], []
        self.nodes = 1

    def add(self, path: bytes, members: int, least: int, digest: str) -> None:
        """Append the next path; all of its turns that the one before doesn't have are new nodes."""
        before, depth = self.path or b"", len(path) // ENTRY
        both = min(len(before), len(path))
        differ = np.flatnonzero(np.frombuffer(before, np.uint8, both) != np.frombuffer(path, np.uint8, both)) if both else []
        common = (int(differ[0]) if len(differ) else both) // ENTRY
        new = depth - common
        self.opens += [np.zeros(len(self.stack) - 1 - common, bool), np.ones(new, bool)]
        entries = np.frombuffer(path, np.uint8).reshape(-1, ENTRY)[common:, -LENGTH:]
        self.chars.append(np.ascontiguousarray(entries).view(">u4").ravel().astype(np.int64))
        self.depths.append(range(common + 1, depth + 1))
        fresh = range(self.nodes, self.nodes + new)
        self.parents.append([self.stack[common], *fresh[:-1]][:new])
        self.stack[common + 1 :] = fresh
        self.nodes += new
        self.ends_at.append(self.stack[-1])
        self.members.append(members)
        self.least.append(least)
        self.digests.append(digest)
        self.path = path
        if self.first is None:
            self.first, self.first_stack = path, list(self.stack)

    def rows(self) -> Iterator[pa.RecordBatch]:
        """All nodes; those on the shard's first or last path with their keys and what is known of them here."""
        self.opens.append(np.zeros(len(self.stack), bool))
        tree = Parentheses(np.concatenate(self.opens))
        until = tree.subtree_ends()
        depth, chars, parent = (np.concatenate([np.asarray(x, np.int64) for x in c]) for c in (self.depths, self.chars, self.parents))
        here, least = np.zeros(self.nodes, np.int64), np.full(self.nodes, NOBODY)
        here[self.ends_at], least[self.ends_at] = self.members, self.least
        conv, count = least_inside(least, until), inside(here, until)
        keys: dict[int, bytes] = {}
        for path, nodes in ((self.first, self.first_stack), (self.path, self.stack)):
            prefix = hashlib.blake2b(digest_size=16)
            for i, node in enumerate(nodes):
                prefix.update(path[(i - 1) * ENTRY : i * ENTRY] if i else b"")
                keys[node] = prefix.digest()
        inner = np.ones(self.nodes, bool)
        inner[list(keys)] = False
        ends = np.full(self.nodes, "", object)
        ends[self.ends_at] = self.digests
        under = parent[inner]
        columns = [
            conv, depth, conv[parent], count, np.bincount(under, minlength=self.nodes),
            inside(tree.leaf & inner, until), inside(np.where(inner, (count - 1) * chars, 0), until),
        ]
        node = np.full(self.nodes, None, object)
        node[list(keys)] = list(keys.values())
        above = np.where(parent >= 0, node[parent], None)
        for low in range(0, self.nodes, 50_000):
            part = slice(low, low + 50_000)
            arrays = [pa.array(c[part], pa.int64()) for c in columns]
            arrays += [pa.array(ends[part], pa.string()), pa.array(node[part], pa.binary()), pa.array(above[part], pa.binary()), pa.array(chars[part])]
            yield pa.RecordBatch.from_arrays(arrays, [c.split()[0] for c in _SHARD.split(", ")])


def _shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Turn packed paths, sorted by path and first member, into shards; equal paths are one."""
    shard, path, members, least, digest = _Shard(), None, 0, None, None
    for batch in batches:
        for i, key in enumerate(batch.column("path").to_pylist()):
            ids = np.frombuffer(batch.column("members")[i].as_buffer(), np.int64)
            text = ",".join(map(str, ids.tolist())).encode()
            if key == path:
                digest.update(b"," + text)
                members += len(ids)
                continue
            if path is not None:
                shard.add(path, members, least, digest.hexdigest())
                if shard.nodes >= SHARD:
                    yield from shard.rows()
                    shard = _Shard()
            path, members, least, digest = key, len(ids), int(ids[0]), hashlib.sha256(text)
    if path is not None:
        shard.add(path, members, least, digest.hexdigest())
        yield from shard.rows()


def _joined_spines(nodes: pd.DataFrame) -> pd.DataFrame:
    """Complete the nodes that several shards may share, from the deepest ones up to the root."""
    nodes = nodes.sort_values("depth", ignore_index=True)
    parent = pd.Index(nodes["node"]).get_indexer(nodes["parent"])
    children = nodes["n_children"].to_numpy(np.int64, copy=True)
    np.add.at(children, parent[parent >= 0], 1)
    # the shards' sums already hold all other nodes below, so only what spine nodes add themselves moves up
    leaves = (children == 0).astype(np.int64)
    saved = (nodes["n_convs"].to_numpy() - 1) * nodes["chars"].to_numpy()
    edge = np.flatnonzero(np.diff(nodes["depth"].to_numpy(), prepend=-1, append=-1))
    for low, high in zip(edge[-2:0:-1].tolist(), edge[:0:-1].tolist()):
        for total in (leaves, saved):
            np.add.at(total, parent[low:high], total[low:high])
    above = nodes["conv_id"].astype("Int64").take(np.maximum(parent, 0)).reset_index(drop=True).where(parent >= 0)
    return nodes.assign(parent_conv_id=above, n_children=children, n_leaves=nodes["n_leaves"] + leaves, saved=nodes["saved"] + saved)


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per distinct sequence of first turns (role, text), the root included.

    `turns` has conv_id, turn, role and text. Conversations that may have no turns can be named in
    `conversations` (conv_id). Returns, per node: conv_id (the smallest member, which with depth names the
    node), depth, parent_conv_id (null for the root), n_convs (conversations that start with it), n_children,
    n_leaves (nodes without children in its subtree, itself included), saved (characters that the subtree saves
    when each node's last text is stored once) and ends, a SHA-256 of the ids of the conversations that end
    here (in decimal, ascending, joined by commas).

    - Turns are ordered by `turn`, null first; equal numbers by role, then text. Repeated rows are turns too.
    - A null role or text is an empty one. Rows without conv_id are left out. No conversations, no rows.
    - A conversation's path, 20 bytes a turn, must fit into memory; its texts needn't.
    - Other columns are ignored.
    """
    scratch, tasks = Scratch(turns.sparkSession, "prefix-trie"), partitions(turns.sparkSession)
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    length = F.lpad(F.hex(F.length(text)), 2 * LENGTH, "0")
    digest = F.sha2(F.concat_ws(":", F.length(role), role, text), 256)
    entry = F.unhex(F.concat(F.substring(digest, 1, 2 * (ENTRY - LENGTH)), length))
    rows = turns.select(F.col("conv_id").cast("bigint").alias("conv"), "turn", role.alias("role"), text.alias("text"), entry.alias("entry"))
    if conversations is not None:
        named = conversations.select(F.col("conv_id").cast("bigint").alias("conv")).distinct()
        rows = rows.unionByName(named, allowMissingColumns=True)
    rows = rows.where("conv is not null").repartitionByRange(tasks, "conv")
    rows = rows.sortWithinPartitions("conv", "turn", "role", "text").select("conv", "entry")
    paths = scratch.save(rows.mapInArrow(_paths, _PATHS))
    ordered = paths.repartitionByRange(tasks, "path").sortWithinPartitions("path", "first")
    nodes = scratch.save(ordered.mapInArrow(_shards, _SHARD))

    shared = nodes.where("node is not null").groupBy("node").agg(
        *(F.min(c).alias(c) for c in ("conv_id", "depth", "parent", "chars")),
        *(F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved")), F.max("ends").alias("ends"),
    )
    columns = [c.split()[0] for c in _NODE.split(", ")]
    spines = scratch.save(shared.groupBy().applyInPandas(lambda n: _joined_spines(n)[[*columns, "node"]], f"{_NODE}, node binary"))
    inner = nodes.where("node is null")
    above = small_side(scratch, spines.select(F.col("node").alias("parent"), F.col("conv_id").alias("above")))
    joined = inner.where("parent is not null").join(above, "parent").withColumn("parent_conv_id", F.col("above"))
    out = spines.select(columns).union(inner.where("parent is null").select(columns)).union(joined.select(columns))
    nobody = F.sha2(F.lit("").cast("binary"), 256)
    return out.withColumn("ends", F.when(F.col("ends") == "", nobody).otherwise(F.col("ends")))
