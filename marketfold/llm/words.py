"""Words and word shingles of whole texts as 64-bit hashes, computed on Arrow buffers.

A word is a run of bytes other than space, tab, line feed, vertical tab, form feed and carriage
return, with A-Z lower-cased. A text of any length is read in slices, so memory stays bounded by a
few times SLICE besides the text itself.
"""

from __future__ import annotations

import ctypes
from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SHINGLE_WORDS = 5
SLICE = 1 << 19

_MULTIPLIER = 0x9E3779B97F4A7C15
_INVERSE = pow(_MULTIPLIER, -1, 1 << 64)
#: Bytes between words: white space; or any ASCII character that is neither a letter nor a digit.
SPACE, NOT_ALPHANUMERIC = np.zeros(256, dtype=bool), np.array([i < 128 and not chr(i).isalnum() for i in range(256)])
SPACE[[32, 9, 10, 11, 12, 13]] = True


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that all bits depend on all bits."""
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    x *= np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


_BYTE_VALUE = mix(np.arange(1, 257, dtype=np.uint64))
_BYTE_VALUE[65:91] = _BYTE_VALUE[97:123]


def _powers(base: int, n: int) -> np.ndarray:
    steps = np.full(n, base, dtype=np.uint64)
    steps[0] = 1
    return np.cumprod(steps, dtype=np.uint64)


_UP, _DOWN = _powers(_MULTIPLIER, 2 * SLICE), _powers(_INVERSE, 2 * SLICE)


def text_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string array and the offsets of its texts; a null is an empty text."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    if texts.null_count:
        texts = texts.fill_null("")
    large = pa.types.is_large_string(texts.type)
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64 if large else np.int32)
    offsets = offsets[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    data = texts.buffers()[2]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, dtype=np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def word_bounds(data: np.ndarray, offsets: np.ndarray, between: np.ndarray = SPACE) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of every word; no word crosses from one text into the next."""
    inside = ~between[data]
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~inside[:-1]
    last[:-1] &= ~inside[1:]
    full = offsets[:-1] < offsets[1:]
    first[offsets[:-1][full]] = inside[offsets[:-1][full]]
    last[offsets[1:][full] - 1] = inside[offsets[1:][full] - 1]
    return np.flatnonzero(first), np.flatnonzero(last) + 1


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each word, lower-cased."""
    out = np.empty(len(starts), dtype=np.uint64)
    at = 0
    while at < len(starts):
        base = starts[at]
        to = max(at + 1, int(np.searchsorted(ends, base + SLICE, side="right")))
        size = int(ends[to - 1] - base)
        up, down = (_UP, _DOWN) if size < len(_UP) else (_powers(_MULTIPLIER, size + 1), _powers(_INVERSE, size + 1))
        total = np.zeros(size + 1, dtype=np.uint64)
        np.cumsum(_BYTE_VALUE[data[base : base + size]] * up[:size], out=total[1:])
        s, e = starts[at:to] - base, ends[at:to] - base
        out[at:to] = mix((total[e] - total[s]) * down[s] + (e - s).astype(np.uint64))
        at = to
    return out


def hashed_texts(texts: pa.Array, between: np.ndarray = SPACE) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words of all texts in order, and the offsets at which each text's words begin."""
    data, offsets = text_buffer(texts)
    starts, ends = word_bounds(data, offsets, between)
    return word_hashes(data, starts, ends), np.searchsorted(starts, offsets)


def shingle_sets(words: np.ndarray, offsets: np.ndarray, k: int = SHINGLE_WORDS) -> Iterator[np.ndarray]:
    """The sorted distinct k-word shingles of each text; fewer than k words make one shingle, none an empty set."""
    total = np.zeros(max(0, len(words) - k + 1), dtype=np.uint64)
    for i in range(k):
        total = total * np.uint64(_MULTIPLIER) + words[i : i + len(total)]
    total = mix(total)
    for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
        if b - a >= k:
            s = np.sort(total[a : b - k + 1])
            yield s[np.concatenate(([True], s[1:] != s[:-1]))]
        elif b > a:
            short = b - a
            for w in words[a:b].tolist():
                short = (short * _INVERSE + w) % (1 << 64)
            yield mix(np.array([short], dtype=np.uint64))
        else:
            yield np.zeros(0, dtype=np.uint64)


def slices(batch: pa.RecordBatch, column: str, most: int = 2 * SLICE) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows whose texts hold about `most` bytes, one row at least."""
    _, offsets = text_buffer(batch.column(column))
    at = 0
    while at < batch.num_rows:
        to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + most, side="right")) - 1)
        yield batch.slice(at, to - at)
        at = to
    give_back()


def give_back() -> None:
    """Return freed memory to the system; a worker otherwise keeps the most it ever used."""
    pa.default_memory_pool().release_unused()
    if trim := getattr(ctypes.CDLL(None), "malloc_trim", None):
        trim(0)


def return_large_arrays(size: int = 1 << 22) -> None:
    """From now on, memory of arrays from `size` bytes on goes back to the system as soon as they are freed.

    glibc otherwise raises this bound with every large array, and Python workers that wait for their next task
    keep what the last one used.
    """
    if option := getattr(ctypes.CDLL(None), "mallopt", None):
        mmap_threshold, trim_threshold = -3, -1
        option(mmap_threshold, size)
        option(trim_threshold, size)


return_large_arrays()
