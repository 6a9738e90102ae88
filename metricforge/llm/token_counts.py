"""Exact token counts without tokenizing every text as a whole.

Byte-pair encoding never merges across the cuts made here, so the tokens of a
text are the tokens of its pieces.  Most pieces recur: the lengths of frequent
ones come from a table that is broadcast, and each Python worker remembers the
others after the tokenizer has encoded them once.  No piece is shuffled.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metricforge.llm.text_arrays import SPACE, Runs, sums, text_bytes, text_slices

#: Rows that may be read, and pieces that may be kept, for the broadcast table.  It only saves work:
#: lengths of all other pieces come from the tokenizer itself.
FREQUENT_ROWS, FREQUENT_PIECES = 4_000, 1 << 16
#: Pieces that a worker remembers before it starts afresh.
REMEMBERED = 1_000_000

_LETTER = np.zeros(256, bool)
_LETTER[[*range(65, 91), *range(97, 123)]] = True
#: ASCII punctuation that ends a word for any pattern of the tokenizer.  An apostrophe may start a
#: contraction, and angle brackets and bars occur in the names of special tokens.
_MARK = np.zeros(256, bool)
_MARK[list(b'!"#$%&()*+,-./:;=?@[\\]^_`{}~')] = True


def pieces(data: np.ndarray, offsets: np.ndarray) -> Runs:
    """Cut texts before each run of white space and between ASCII letters and punctuation.

    A piece holds the white space before it, which belongs to its first token.
    After white space outside ASCII there is no cut, since patterns take both
    kinds as one run.
    """
    n = len(data)
    if not n:
        return Runs(*[np.zeros(0, np.int64)] * 2, np.zeros(len(offsets), np.int64), data, np.zeros(1, np.int64))
    space, letter, mark = SPACE[data], _LETTER[data], _MARK[data]
    cut = np.zeros(n, bool)
    cut[1:] = (space[1:] & ~space[:-1]) | (letter[1:] & mark[:-1]) | (mark[1:] & letter[:-1])
    after = np.flatnonzero(cut & space)
    wide = _ends_in_wide_space(data, after)
    cut[after[wide]] = False
    cut[offsets[:-1][np.diff(offsets) > 0]] = True
    starts = np.flatnonzero(cut)
    ends = np.append(starts[1:], n)
    return Runs(starts, ends, np.searchsorted(starts, offsets), data, np.append(starts, n))


def _ends_in_wide_space(data: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Whether the character before each position is white space outside ASCII."""
    a, b, c = (data[np.maximum(at - i, 0)].astype(np.int64) for i in (3, 2, 1))
    two, three = b << 8 | c, a << 16 | b << 8 | c
    return (np.isin(two, [0xC285, 0xC2A0]) | ((three >= 0xE28080) & (three <= 0xE2808A))
            | np.isin(three, [0xE19A80, 0xE280A8, 0xE280A9, 0xE280AF, 0xE2819F, 0xE38080]))


class Lengths:
    """Token counts of pieces: a table of frequent ones, then what this worker has seen."""

    def __init__(self, path: str, frequent: tuple[list[bytes], list[int]]):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.frequent = pa.array(frequent[0], pa.large_binary())
        self.lengths = np.append(np.array(frequent[1], np.int64), 0)
        self.seen: dict[bytes, int] = {}

    def of(self, distinct: pa.Array) -> np.ndarray:
        at = pc.fill_null(pc.index_in(distinct, self.frequent), -1).to_numpy(zero_copy_only=False)
        out, missing = self.lengths[at], np.flatnonzero(at < 0)
        if len(missing):
            wanted = distinct.take(pa.array(missing)).to_pylist()
            if len(self.seen) > REMEMBERED:
                self.seen = {}
            new = [p for p in wanted if p not in self.seen]
            for i in range(0, len(new), 10_000):
                part = new[i:i + 10_000]
                found = self.tokenizer.encode_batch_fast([p.decode() for p in part], add_special_tokens=False)
                self.seen.update(zip(part, map(len, found)))
            out[missing] = [self.seen[p] for p in wanted]
        return out


_WORKER: dict[tuple, Lengths] = {}


def count_tokens(column: pa.Array, lengths: Lengths) -> np.ndarray:
    """Tokens of each text of an Arrow column."""
    data, offsets = text_bytes(column)
    cut = pieces(data, offsets)
    coded = cut.strings().dictionary_encode()
    if not len(coded):
        return np.zeros(len(offsets) - 1, np.int64)
    return sums(lengths.of(coded.dictionary)[coded.indices.to_numpy()], cut.first)


def frequent_pieces(docs: DataFrame, path: str, text: str) -> tuple[list[bytes], list[int]]:
    """The most frequent pieces of at most ``FREQUENT_ROWS`` rows, with their lengths."""

    def tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, "_text"):
                found = pieces(*text_bytes(part.column(0))).strings().value_counts()
                yield pa.RecordBatch.from_arrays([found.field(0).cast(pa.binary()), found.field(1)], names=["piece", "n"])

    counted = docs.select(F.col(text).alias("_text")).limit(FREQUENT_ROWS).mapInArrow(tally, "piece binary, n long")
    top = counted.groupBy("piece").agg(F.sum("n").alias("n")).where("octet_length(piece) <= 64")
    found = [bytes(r.piece) for r in top.orderBy(F.desc("n"), "piece").limit(FREQUENT_PIECES).collect()]
    return found, Lengths(path, ([], [])).of(pa.array(found, pa.large_binary())).tolist()


def token_counts(docs: DataFrame, path: str, keep: list[str], text: str = "text") -> DataFrame:
    """Columns ``keep`` with ``n_bytes`` and ``n_tokens`` of each whole text (NULL: empty).

    ``path``: a file of the ``tokenizers`` library that every executor can
    read, for a byte-level or word-end BPE vocabulary.  Counts are those of the library
    without added tokens, truncation or padding.  Special tokens that stand in a
    text count as the library takes them by default.
    """
    frequent = docs.sparkSession.sparkContext.broadcast(frequent_pieces(docs, path, text))
    key = (path, frequent.id if hasattr(frequent, "id") else id(frequent))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if key not in _WORKER:
            _WORKER.clear()
            _WORKER[key] = Lengths(path, frequent.value)
        for batch in batches:
            for part in text_slices(batch, "_text", 8 << 20):
                texts = part.column("_text")
                sizes = pc.fill_null(pc.binary_length(texts), 0).cast(pa.int64())
                yield pa.RecordBatch.from_arrays(
                    [part.column(i) for i in range(len(keep))] + [sizes, pa.array(count_tokens(texts, _WORKER[key]))],
                    names=[*keep, "n_bytes", "n_tokens"])

    schema = docs.select(*keep).schema.add("n_bytes", "long").add("n_tokens", "long")
    return docs.select(*keep, F.col(text).alias("_text")).mapInArrow(count, schema)


def token_report(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a context of 1,024 tokens.

    The vocabulary is ``byte_bpe_50k.json`` in the folder ``TOKENIZER_DIR``.
    """
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return token_counts(docs, path, ["doc_id"]).withColumn("over_limit", F.col("n_tokens") > 1024)
