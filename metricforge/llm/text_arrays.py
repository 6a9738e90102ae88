"""Words and shingles of Arrow text columns as NumPy arrays.

A column of texts is one byte buffer plus offsets.  The helpers here cut that
buffer at ASCII white space (space, tab, line feed, vertical tab, form feed,
carriage return) for all texts at once.  Runs never cross from one text into
the next.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SPACE = np.zeros(256, bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True
#: Bytes that separate words when punctuation does not count: all ASCII but letters and digits.
NOT_ALNUM = np.ones(256, bool)
NOT_ALNUM[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = False

_POWERS = np.ones(1, np.uint64)
_BASE = np.uint64(0x9E3779B97F4A7C15)


def text_slices(batch: pa.RecordBatch, column: str, most_bytes: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """Cut a batch so that each part holds at most ``most_bytes`` of text, or one row."""
    lengths = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    total, first = np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)]), 0
    while first < batch.num_rows:
        last = max(first + 1, int(np.searchsorted(total, total[first] + most_bytes, "right")) - 1)
        yield batch.slice(first, last - first)
        first = last


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts and the n + 1 offsets between them; NULL is an empty text."""
    if column.null_count:
        column = pc.fill_null(column, "" if pa.types.is_string(column.type) else b"")
    column = column.cast(pa.large_binary())
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


@dataclass
class Runs:
    """Maximal runs of bytes outside a separator set.

    starts, ends: positions in the byte buffer.  first: index of the first run
    of each text, with the number of runs at the end.  data, offsets: the bytes
    of the runs alone, one after the other.
    """

    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray
    data: np.ndarray
    offsets: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def owner(self) -> np.ndarray:
        """The text that each run belongs to."""
        return np.repeat(np.arange(len(self.first) - 1), self.counts)

    def strings(self) -> pa.Array:
        return pa.Array.from_buffers(pa.large_binary(), len(self.starts),
                                     [None, pa.py_buffer(self.offsets), pa.py_buffer(self.data)])


def runs(data: np.ndarray, offsets: np.ndarray, separators: np.ndarray = SPACE) -> Runs:
    inside = ~separators[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    before = np.concatenate([[False], inside[:-1]]) if len(data) else inside
    after = np.concatenate([inside[1:], [False]]) if len(data) else inside
    starts = np.flatnonzero(inside & (~before | edge[:-1]))
    ends = np.flatnonzero(inside & (~after | edge[1:])) + 1
    return Runs(starts, ends, np.searchsorted(starts, offsets), data[inside],
                np.concatenate([[0], np.cumsum(ends - starts)]).astype(np.int64))


def mixed(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit numbers so that every bit depends on all others."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def powers(n: int) -> np.ndarray:
    """The first n powers of an odd 64-bit number."""
    global _POWERS
    if len(_POWERS) < n:
        with np.errstate(over="ignore"):
            _POWERS = np.cumprod(np.concatenate([[np.uint64(1)], np.full(max(n, 256) * 2, _BASE)]), dtype=np.uint64)
    return _POWERS[:n]


def run_hashes(r: Runs) -> np.ndarray:
    """A 64-bit hash of the bytes of each run."""
    if not len(r.starts):
        return np.zeros(0, np.uint64)
    lengths = r.ends - r.starts
    position = np.arange(len(r.data)) - np.repeat(r.offsets[:-1], lengths)
    terms = (r.data.astype(np.uint64) + np.uint64(1)) * powers(int(lengths.max()))[position]
    return mixed(np.add.reduceat(terms, r.offsets[:-1]))


def shingle_hashes(words: np.ndarray, first: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of ``size`` words in a row, and the index of each text's first one.

    A text of fewer words has one shingle of all its words; one without words has none.
    """
    counts = np.diff(first)
    n = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    out_first = np.concatenate([[0], np.cumsum(n)])
    at = np.repeat(first[:-1] - out_first[:-1], n) + np.arange(out_first[-1])
    end = np.repeat(first[1:], n)
    total = np.zeros(len(at), np.uint64)
    for i in range(size):
        inside = at + i < end
        word = words[np.minimum(at + i, len(words) - 1)] if len(words) else words
        total += np.where(inside, word, np.uint64(0)) * powers(size + 1)[i + 1]
    return mixed(total), out_first


def repeated(keys: np.ndarray) -> np.ndarray:
    """For each key, whether it occurs at least twice."""
    order = np.argsort(keys)
    same = keys[order][1:] == keys[order][:-1]
    out = np.zeros(len(keys), bool)
    out[order[1:][same]] = True
    out[order[:-1][same]] = True
    return out


def sums(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Sum of each text's slice of ``values``; 0 for an empty slice."""
    total = np.concatenate([[0], np.cumsum(values, dtype=np.float64 if values.dtype.kind == "f" else np.int64)])
    return total[first[1:]] - total[first[:-1]]
