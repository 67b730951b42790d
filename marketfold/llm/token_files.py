"""Token ids of documents in grammar-compressed files with random access.

A token file is a Parquet table with one row per shard, a run of documents in ascending id order:

- `shard`: ascends with the documents; `n_ids`: token ids in the shard
- `docs`: document ids (int64); `tokens`: ids per document (uint32)
- `symbols`: symbols per document (uint32), so that a document is found without decoding others
- `rules`: left and right symbol (uint32 pairs) of each nonterminal; nonterminal i is `base` + i
- `lengths`: how many ids each nonterminal expands to (uint32), to step to any position by addition
- `body`: all symbols, `width` bytes each

Rules come from Re-Pair: the most frequent adjacent pairs of a shard become new symbols, again and
again. No pair reaches over a document's end. Numbers are little-endian.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketfold.llm.scratch import partitions
from marketfold.llm.words import SPACE, slices, text_buffer, word_bounds, word_hashes

END = 2
SHARD_IDS = 1 << 20
PASSES = 6
PAIRS = 512
LEAST = 16
CACHED_WORDS = 1_000_000
MARK = "\x01"
LINE_WORDS = 100
SPREAD = np.uint64(0x9E3779B97F4A7C15)
#: ASCII letters, and ASCII characters that are neither letters nor white space.
LETTER = np.array([i < 128 and chr(i).isalpha() for i in range(256)])
SIGN = ~(LETTER | SPACE) & (np.arange(256) < 128)
NO_ID = -(1 << 63)

SHARD = "shard bigint, n_ids bigint, base int, width int, docs binary, tokens binary, symbols binary, rules binary, lengths binary, body binary"


def ragged(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The positions start, start + 1, ... of each run, one run after the other."""
    return np.repeat(starts - (np.cumsum(sizes) - sizes), sizes) + np.arange(sizes.sum())


class WordEncoder:
    """Encodes texts word by word and remembers words, without the signs behind them.

    For tokenizers that never join characters across white space, nor an ASCII letter with a sign or
    digit after it; the tests check this against whole texts.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.base = self.tokenizer.get_vocab_size()
        self.added = [t.content.encode() for t in self.tokenizer.get_added_tokens_decoder().values()]
        mark = self.tokenizer.encode(MARK, add_special_tokens=False).ids
        self.mark = mark[0] if len(mark) == 1 else None
        # Hashes of known words in order, each one's entry; of each entry the place and number of its ids, and when it was met last.
        self.word, self.ids, self.turn = np.zeros(0, np.uint64), np.zeros(0, np.uint32), 0
        self.entry, self.start, self.size, self.met = (np.zeros(0, np.int64) for _ in range(4))

    def _forget(self) -> None:
        """Keep the half of all words that were met last."""
        late = self.met[self.entry] >= np.partition(self.met, len(self.met) // 2)[len(self.met) // 2]
        order = self.entry[late]
        self.word, self.entry = self.word[late], np.arange(len(order))
        self.ids = self.ids[ragged(self.start[order], self.size[order])]
        self.size, self.met = self.size[order], self.met[order]
        self.start = np.cumsum(self.size) - self.size

    def _encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all words, and how many each has.

        Most words go to the tokenizer as lines of many, with a mark after each word: a call for every
        word costs twice as much. Without a mark of a single id, or with one inside a word, each goes alone.
        """
        if self.mark is None or any(MARK in w for w in words):
            found = [e.ids for e in self.tokenizer.encode_batch_fast(words, add_special_tokens=False)]
            return np.array([i for x in found for i in x], np.uint32), np.array([len(x) for x in found], np.int64)
        lines = [f" {MARK} ".join([*words[i : i + LINE_WORDS], ""]) for i in range(0, len(words), LINE_WORDS)]
        ids = np.concatenate([np.array(e.ids, np.uint32) for e in self.tokenizer.encode_batch_fast(lines, add_special_tokens=False)])
        marks = ids == self.mark
        return ids[~marks], np.diff(np.flatnonzero(marks), prepend=-1) - 1

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in order, and how many each text has."""
        data, offsets = text_buffer(texts)
        starts, ends = word_bounds(data, offsets)
        raw = data.tobytes()
        if not any(token in raw for token in self.added):
            cuts = np.flatnonzero(LETTER[data[:-1]] & SIGN[data[1:]]) + 1
            cuts = cuts[~np.isin(cuts, offsets)]
            starts, ends = np.sort(np.append(starts, cuts)), np.sort(np.append(ends, cuts))
        hashes = word_hashes(data, starts, ends)
        for token in self.added:  # these count only as spelt, while hashes ignore case
            at = raw.find(token)
            while at >= 0:
                hashes[np.searchsorted(starts, at, side="right") - 1] ^= np.uint64(1)
                at = raw.find(token, ends[np.searchsorted(starts, at, side="right") - 1])
        word, first, which = np.unique(hashes, return_index=True, return_inverse=True)
        if len(self.word) > CACHED_WORDS:
            self._forget()
        place = np.searchsorted(self.word, word)
        known = np.append(self.word, np.uint64(0))[place] == word
        known &= place < len(self.word)
        entry = np.append(self.entry, -1)[place]
        new = np.flatnonzero(~known)
        if len(new):
            at = first[new]
            ids, size = self._encode_words([raw[a:b].decode() for a, b in zip(starts[at].tolist(), ends[at].tolist())])
            entry[new] = np.arange(len(self.size), len(self.size) + len(new))
            self.word, self.entry = np.insert(self.word, place[new], word[new]), np.insert(self.entry, place[new], entry[new])
            self.start = np.append(self.start, len(self.ids) + np.cumsum(size) - size)
            self.size = np.append(self.size, size)
            self.ids = np.append(self.ids, ids)
            self.met = np.append(self.met, np.zeros(len(new), np.int64))
        self.turn += 1
        self.met[entry] = self.turn
        entry = entry[which]
        size = self.size[entry]
        total = np.concatenate(([0], np.cumsum(size)))
        return self.ids[ragged(self.start[entry], size)], np.diff(total[np.searchsorted(starts, offsets)])


#: One encoder per tokenizer file and worker process, so that the words of one task are known to the next.
_ENCODERS: dict[str, WordEncoder] = {}


def encoder_of(path: str) -> WordEncoder:
    if path not in _ENCODERS:
        _ENCODERS[path] = WordEncoder(path)
    return _ENCODERS[path]


def repair(ids: np.ndarray, base: int, passes: int = PASSES) -> tuple[np.ndarray, np.ndarray]:
    """Compress a sequence; returns its symbols and the rules, pairs of symbols.

    Each pass replaces the PAIRS most frequent pairs at once. Where occurrences overlap, every other
    one counts, from the left. A pair with the end of a document in it is never replaced.
    """
    rules = np.zeros((0, 2), np.uint32)
    # Where all symbols fit 16 bits, a pair fits 32, which sorts twice as fast.
    half = 16 if base + passes * PAIRS <= 1 << 16 else 32
    wide = np.uint32 if half == 16 else np.uint64
    half, spread, down = wide(half), wide(SPREAD >> np.uint64(64 - 2 * half) | np.uint64(1)), wide(2 * half - 16)
    seq = ids.astype(wide)
    for _ in range(passes):
        end = seq == END
        pair = seq[:-1] << half | seq[1:]
        pair[end[:-1] | end[1:]] = 0
        kinds, count = np.unique(pair, return_counts=True)
        count[kinds == 0] = 0
        often = np.flatnonzero(count >= LEAST)
        chosen = np.sort(kinds[often[np.argsort(-count[often], kind="stable")[:PAIRS]]])
        if not len(chosen):
            break
        maybe = np.zeros(1 << 16, bool)  # most pairs are ruled out by 16 hashed bits, before the search
        maybe[chosen * spread >> down] = True
        at = np.flatnonzero(maybe[pair * spread >> down])
        which = np.searchsorted(chosen, pair[at])
        same = chosen[np.minimum(which, len(chosen) - 1)] == pair[at]
        at, which = at[same], which[same]
        lead = np.concatenate(([True], at[1:] != at[:-1] + 1))
        rank = np.arange(len(at))
        every_other = (rank - np.maximum.accumulate(np.where(lead, rank, 0))) % 2 == 0
        at, which = at[every_other], which[every_other]
        seq[at] = which + (base + len(rules))
        seq = np.delete(seq, at + 1)
        rules = np.append(rules, np.stack((chosen >> half, chosen & ((wide(1) << half) - wide(1))), axis=1).astype(np.uint32), axis=0)
    return seq.astype(np.uint32), rules


def expansions(rules: np.ndarray, base: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For every symbol the start and length of its ids in a common array, and that array."""
    parts: list[np.ndarray] = []
    whole = lambda s: np.array([s], np.uint32) if s < base else parts[s - base]
    for left, right in rules.tolist():
        parts.append(np.concatenate((whole(left), whole(right))))
    size = np.concatenate((np.ones(base, np.int64), np.array([len(p) for p in parts], np.int64)))
    return np.cumsum(size) - size, size, np.concatenate([np.arange(base, dtype=np.uint32), *parts])


def _shard(docs: list, tokens: list, ids: list, base: int) -> tuple:
    docs, tokens = np.concatenate(docs), np.concatenate(tokens)
    symbols, rules = repair(np.concatenate(ids), base)
    _, size, _ = expansions(rules, base)
    ends = np.flatnonzero(symbols == END)
    if len(ends) != len(docs):  # the end's id is also an ordinary one here: count by expanded lengths
        ends = np.searchsorted(np.cumsum(size[symbols]), np.cumsum(tokens))
    width = 2 if base + len(rules) <= 1 << 16 else 4
    return (
        int(tokens.sum()), base, width, docs.astype("<i8").tobytes(), tokens.astype("<u4").tobytes(),
        np.diff(ends, prepend=-1).astype("<u4").tobytes(), rules.astype("<u4").tobytes(),
        size[base:].astype("<u4").tobytes(), symbols.astype(f"<u{width}").tobytes(),
    )


def _encode(tokenizer: str) -> Callable:
    types = [pa.int64(), pa.int64(), pa.int32(), pa.int32(), *[pa.binary()] * 6]
    names = [c.split()[0] for c in SHARD.split(", ")]

    def row(number: int, *shard: list) -> pa.RecordBatch:
        number += TaskContext.get().partitionId() << 32
        return pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip((number, *_shard(*shard)), types)], names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, done, docs, tokens, ids, held = None, 0, [], [], [], 0
        for part in (p for b in batches for p in slices(b, "text")):
            encoder = encoder or encoder_of(tokenizer)
            own, count = encoder.encode(part.column("text"))
            own = np.insert(own, np.cumsum(count), END)
            docs.append(part.column("doc").fill_null(NO_ID).to_numpy())
            tokens.append(count + 1)
            ids.append(own)
            held += len(own)
            if held >= SHARD_IDS:
                yield row(done, docs, tokens, ids, encoder.base)
                done += 1
                docs, tokens, ids, held = [], [], [], 0
        if docs:
            yield row(done, docs, tokens, ids, encoder.base)

    return run


def write_tokens(docs: DataFrame, path: str, tokenizer: str, id_column: str = "doc_id", text_column: str = "text") -> None:
    """Encode every whole text with the tokenizer file and write a token file to a new folder.

    A null text has only its end id; rows without a document id come first; rows that repeat an id
    are kept, in the order of their texts' hashes. Other columns are ignored.
    """
    rows = docs.select(F.col(id_column).cast("bigint").alias("doc"), F.col(text_column).alias("text"))
    rows = rows.repartitionByRange(partitions(docs.sparkSession), "doc", F.xxhash64("text"))
    rows.sortWithinPartitions("doc", F.xxhash64("text")).mapInArrow(_encode(tokenizer), SHARD).write.parquet(path)


def decoded(shard: dict) -> Iterator[tuple[int, np.ndarray]]:
    """(document id, token ids) of each document of one row of a token file."""
    rules = np.frombuffer(shard["rules"], "<u4").reshape(-1, 2)
    start, size, pool = expansions(rules, shard["base"])
    symbols = np.frombuffer(shard["body"], f"<u{shard['width']}")
    ids = pool[ragged(start[symbols], size[symbols])]
    at = np.concatenate(([0], np.cumsum(np.frombuffer(shard["tokens"], "<u4").astype(np.int64))))
    for doc, a, b in zip(np.frombuffer(shard["docs"], "<i8").tolist(), at[:-1].tolist(), at[1:].tolist()):
        yield doc, ids[a:b]


def document(shard: dict, i: int) -> np.ndarray:
    """The token ids of the i-th document of a shard; only its own symbols are expanded."""
    rules = np.frombuffer(shard["rules"], "<u4").reshape(-1, 2)
    start, size, pool = expansions(rules, shard["base"])
    at = np.concatenate(([0], np.cumsum(np.frombuffer(shard["symbols"], "<u4").astype(np.int64))))
    symbols = np.frombuffer(shard["body"], f"<u{shard['width']}")[at[i] : at[i + 1]]
    return pool[ragged(start[symbols], size[symbols])]


def _digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for i in range(batch.num_rows):
            shard = batch.slice(i, 1).to_pylist()[0]
            rows = [(d, len(x), zlib.crc32(x.astype("<u4").tobytes())) for d, x in decoded(shard)]
            docs, sizes, crcs = zip(*rows)
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array([shard["shard"]] * len(rows), pa.int64()), pa.array([None if d == NO_ID else d for d in docs], pa.int64()),
                    pa.array(np.cumsum(sizes) - sizes), pa.array(sizes, pa.int64()), pa.array(crcs, pa.int64()),
                ],
                ["shard", "doc_id", "start", "n_tokens", "ids_crc32"],
            )


def read_digests(spark: SparkSession, path: str) -> DataFrame:
    """Per document of a token file: doc_id, start (ids before it), n_tokens and the CRC-32 of its ids."""
    shards = spark.read.parquet(path)
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    starts = shards.select("shard", F.coalesce(F.sum("n_ids").over(before), F.lit(0)).alias("before"))
    kind = "shard bigint, doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint"
    out = shards.mapInArrow(_digest, kind).join(starts, "shard")
    return out.select("doc_id", (F.col("before") + F.col("start")).alias("start"), "n_tokens", "ids_crc32")
