"""Token ids as compressed binary files, in document order.

Ids are written with a canonical Huffman code of at most 16 bits per id, built
from the counts of all ids.  Documents lie in packs; inside a pack, every
1,024th id has its bit offset noted, so that these blocks decode on their own
and a NumPy table lookup advances all of them at once.

A token folder holds two Parquet tables, written by Spark's own committer:
``packs`` (part, pack, doc_ids, n_tokens, blocks, bits) and ``code`` (id,
length).  ``part`` and ``pack`` number the packs in ascending document order.
"""

from __future__ import annotations

import os
import uuid
import zlib
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from metricforge.llm.storage import stored
from metricforge.llm.text_arrays import text_bytes, text_slices
from metricforge.llm.token_counts import pieces
from metricforge.session import checkpoint_root

LONGEST = 16
BLOCK = 1024
#: Bytes of pieces that a worker remembers before it starts afresh.
REMEMBERED_BYTES = 16 << 20
PACKS = "part int, pack int, doc_ids array<long>, n_tokens array<long>, blocks array<long>, bits binary"
_PLAIN = "^[a-zà-öø-ÿ]+$"


class Ids:
    """Token ids of text pieces, remembered by this worker in one flat array."""

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer
        from tokenizers.pre_tokenizers import ByteLevel

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        one = self._encode(["a", " a\n", "A"])
        #: the vocabulary drops white space and case, so pieces can be folded before the look-up
        self.folds = one[0] == one[1] == one[2]
        #: what the model knows Latin letters outside ASCII as
        level = ByteLevel(add_prefix_space=False, use_regex=False)
        self.symbols = {c: level.pre_tokenize_str(chr(c))[0][0] for c in range(0xE0, 0x100)}
        self.size = self.tokenizer.get_vocab_size()
        self._forget()

    def _encode(self, texts: list[str]) -> list[list[int]]:
        return [x.ids for x in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _forget(self) -> None:
        self.known = pa.array([], pa.large_string())
        self.flat, self.ends = np.zeros(0, np.uint32), np.zeros(1, np.int64)

    def _learn(self, new: pa.Array) -> None:
        """Encode pieces that are not known yet.  Words of Latin letters alone go to the model directly."""
        plain = pc.match_substring_regex(new, _PLAIN) if self.folds else pa.array(np.zeros(len(new), bool))
        other, tokenize = new.filter(pc.invert(plain)), self.tokenizer.model.tokenize
        words = [w if w.isascii() else w.translate(self.symbols) for w in new.filter(plain).to_pylist()]
        found = [[t.id for t in tokenize(w)] for w in words]
        for i in range(0, len(other), 10_000):
            found += self._encode(other[i:i + 10_000].to_pylist())
        self.known = pa.concat_arrays([self.known, new.filter(plain), other])
        self.flat = np.concatenate([self.flat, np.fromiter(chain.from_iterable(found), np.uint32)])
        self.ends = np.concatenate([self.ends, self.ends[-1] + np.cumsum(list(map(len, found)), dtype=np.int64)])

    def of(self, column: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts one after the other, each followed by ``end_id``, and their numbers."""
        cut = pieces(*text_bytes(column))
        coded = cut.strings().dictionary_encode()
        distinct = coded.dictionary.cast(pa.large_string())
        if self.folds:
            distinct = pc.ascii_trim_whitespace(pc.if_else(pc.match_substring(distinct, "<"), distinct, pc.ascii_lower(distinct)))
        if self.known.nbytes > REMEMBERED_BYTES:
            self._forget()
        at = pc.index_in(distinct, self.known)
        if at.null_count:
            self._learn(distinct.filter(at.is_null()).unique())
            at = pc.index_in(distinct, self.known)
        index = at.to_numpy(zero_copy_only=False)[coded.indices.to_numpy()].astype(np.int64)
        lengths = self.ends[index + 1] - self.ends[index]
        out = np.concatenate([[0], np.cumsum(lengths)])
        ids = self.flat.take(np.arange(out[-1]) + np.repeat(self.ends[index] - out[:-1], lengths), mode="clip")
        last = out[cut.first[1:]]
        return np.insert(ids, last, end_id), np.diff(np.concatenate([[0], last])) + 1


_IDS: dict[str, Ids] = {}


def worker_ids(path: str) -> Ids:
    if path not in _IDS:
        _IDS[path] = Ids(path)
    return _IDS[path]


def ordered_ids(docs: DataFrame, path: str, end_id: int) -> DataFrame:
    """Stored packs of raw ids in ascending ``_id`` order, so that every text is tokenized once."""

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, n = TaskContext.get().partitionId(), 0
        for batch in batches:
            for rows in text_slices(batch, "_text"):
                found, sizes = worker_ids(path).of(rows.column("_text"), end_id)
                narrow = worker_ids(path).size <= 1 << 16 and end_id < 1 << 16
                values = [part, n, rows.column("_id").to_pylist(), sizes, found.astype("<u2" if narrow else "<u4").tobytes()]
                yield pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(values, _RAW_TYPES)], names=_RAW_NAMES)
                n += 1

    ordered = docs.repartitionByRange(F.col("_id")).sortWithinPartitions("_id", "_text")
    return stored(ordered.mapInArrow(tokenize, "part int, pack int, doc_ids array<long>, n_tokens array<long>, ids binary"), "raw-ids")


def raw_ids(batch: pa.RecordBatch, row: int) -> tuple[np.ndarray, pa.Array]:
    """The ids and their numbers for one row of ``ordered_ids``."""
    sizes, raw = batch.column("n_tokens")[row], batch.column("ids")[row].as_py()
    total = pc.sum(sizes.values).as_py()
    return np.frombuffer(raw, "<u2" if len(raw) == 2 * total else "<u4"), sizes


def id_counts(packs: DataFrame) -> DataFrame:
    """How often each id occurs in all documents: columns id, n."""

    def tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(0, np.int64)
        for batch in batches:
            for row in range(batch.num_rows):
                found = np.bincount(raw_ids(batch, row)[0], minlength=len(total))
                found[:len(total)] += total
                total = found
        ids = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int32()), pa.array(total[ids])], names=["id", "n"])

    return packs.select("n_tokens", "ids").mapInArrow(tally, "id int, n long").groupBy("id").agg(F.sum("n").alias("n"))


def code_lengths(counts: np.ndarray, longest: int = LONGEST) -> np.ndarray:
    """Code lengths of at most ``longest`` bits with the least total size, by merging packages.

    ``counts``: of each symbol, all above 0.
    """
    n = len(counts)
    if n > 1 << longest:
        raise ValueError(f"{n} symbols need codes of more than {longest} bits")
    if n <= 1:
        return np.ones(n, np.int64)
    order = np.argsort(counts, kind="stable")
    leaves = counts[order].astype(np.int64)
    level, kinds = leaves, [np.ones(n, bool)]
    for _ in range(longest - 1):
        pairs = level[:len(level) // 2 * 2].reshape(-1, 2).sum(1)
        level = np.concatenate([leaves, pairs])
        by_size = np.argsort(level, kind="stable")
        level = level[by_size]
        kinds.append(by_size < n)
    out, take = np.zeros(n, np.int64), 2 * n - 2
    for leaf in reversed(kinds):
        taken = int(leaf[:take].sum())
        out[order[:taken]] += 1
        take = 2 * (take - taken)
    return out


class Code:
    """A canonical code: codes of one length ascend with the id, shorter ones come first."""

    def __init__(self, ids: np.ndarray, lengths: np.ndarray):
        order = np.lexsort([ids, lengths])
        ids, lengths = ids[order], lengths[order]
        steps = np.int64(1) << (LONGEST - lengths)
        first = np.concatenate([[0], np.cumsum(steps)])[:-1]
        size = int(ids.max()) + 1 if len(ids) else 0
        self.left = np.zeros(size, ">u2")
        self.length = np.zeros(size, np.int64)
        self.left[ids], self.length[ids] = first, lengths
        self.symbol = np.zeros(1 << LONGEST, np.uint32)
        self.step = np.zeros(1 << LONGEST, np.int64)
        self.symbol[:steps.sum()] = np.repeat(ids, steps)
        self.step[:steps.sum()] = np.repeat(lengths, steps)
        self.used = np.arange(LONGEST) < np.arange(LONGEST + 1)[:, None]

    def encode(self, ids: np.ndarray) -> tuple[np.ndarray, bytes]:
        """Bit offsets of the blocks, and the bits."""
        lengths = self.length[ids]
        ends = np.cumsum(lengths)
        blocks = (ends - lengths)[::BLOCK]
        bits = []
        for i in range(0, len(ids), 1 << 18):
            part = np.unpackbits(self.left[ids[i:i + (1 << 18)]].view(np.uint8)).reshape(-1, LONGEST)
            bits.append(part[self.used[lengths[i:i + (1 << 18)]]])
        return blocks, np.packbits(np.concatenate(bits)).tobytes() if bits else b""

    def decode(self, blocks: np.ndarray, bits: bytes, n: int) -> np.ndarray:
        """The n ids; one table look-up for each id of a block, for all blocks together."""
        data = np.frombuffer(bits + b"\0\0\0", np.uint8).astype(np.int32)
        window = data[:-2] << 16 | data[1:-1] << 8 | data[2:]
        out, at = np.zeros((BLOCK, len(blocks)), np.uint32), blocks.astype(np.int64).copy()
        for i in range(min(BLOCK, n)):
            live = len(blocks) if i < (n - 1) % BLOCK + 1 else len(blocks) - 1
            here = at[:live]
            found = window[here >> 3] >> (8 - (here & 7)) & 0xFFFF
            out[i, :live] = self.symbol[found]
            here += self.step[found]
        return out.T.reshape(-1)[:n]


def write_tokens(docs: DataFrame, folder: str, path: str, end_id: int, doc_id: str = "doc_id", text: str = "text") -> None:
    """Write the ids of every whole text (NULL: empty) in ascending ``doc_id`` order to a new folder.

    ``path``: a file of the ``tokenizers`` library that every executor can read.
    Each document ends with ``end_id``.  Rows that repeat an id are all written.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col(doc_id).cast("long").alias("_id"), F.col(text).alias("_text"))
    packs = ordered_ids(rows, path, end_id)
    counts = id_counts(packs).toPandas()  # at most one row for each id of the vocabulary
    ids, lengths = counts["id"].to_numpy(np.int64), code_lengths(counts["n"].to_numpy(np.int64))
    code = spark.sparkContext.broadcast((ids, lengths))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = Code(*code.value)
        for batch in batches:
            for row in range(batch.num_rows):
                found, _ = raw_ids(batch, row)
                blocks, bits = coder.encode(found)
                same = [batch.column(c).slice(row, 1) for c in _PACK_NAMES[:4]]
                yield pa.RecordBatch.from_arrays([*same, pa.array([blocks], _LONGS), pa.array([bits], pa.binary())], names=_PACK_NAMES)

    packs.mapInArrow(pack, PACKS).write.parquet(f"{folder}/packs")
    spark.createDataFrame(list(zip(ids.tolist(), lengths.tolist())), "id int, length int").coalesce(1).write.parquet(f"{folder}/code")


_LONGS = pa.list_(pa.int64())
_RAW_TYPES = [pa.int32(), pa.int32(), _LONGS, _LONGS, pa.binary()]
_RAW_NAMES = ["part", "pack", "doc_ids", "n_tokens", "ids"]
_PACK_NAMES = ["part", "pack", "doc_ids", "n_tokens", "blocks", "bits"]


def read_tokens(spark: SparkSession, folder: str, digest: bool = False) -> DataFrame:
    """One row per document of a token folder: doc_id, start, n_tokens and ids.

    ``start`` counts the ids of all documents before it.  With ``digest``, the
    unsigned crc32 of the ids as little-endian 32-bit numbers replaces them.
    """
    packs = spark.read.schema(PACKS).parquet(f"{folder}/packs")
    book = spark.read.parquet(f"{folder}/code").toPandas()
    code = spark.sparkContext.broadcast((book["id"].to_numpy(np.int64), book["length"].to_numpy(np.int64)))
    name, kind, arrow = ("ids_crc32", "long", pa.int64()) if digest else ("ids", "array<int>", pa.list_(pa.int32()))

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = Code(*code.value)
        for batch in batches:
            for part, pack, docs, sizes, blocks, bits in zip(*(batch.column(i) for i in range(6))):
                sizes = np.array(sizes.as_py(), np.int64)
                ends = np.cumsum(sizes)
                ids = coder.decode(np.array(blocks.as_py(), np.int64), bits.as_py(), int(ends[-1]))
                cut = [ids[a:b] for a, b in zip(ends - sizes, ends)]
                values = pa.array([zlib.crc32(x.astype("<u4")) for x in cut] if digest else cut, arrow)
                n = len(sizes)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([part.as_py()] * n, pa.int32()), pa.array([pack.as_py()] * n, pa.int32()),
                     pa.array(docs.as_py(), pa.int64()), pa.array(ends - sizes), pa.array(sizes), values],
                    names=["part", "pack", "doc_id", "_at", "n_tokens", name])

    docs = packs.mapInArrow(unpack, f"part int, pack int, doc_id long, _at long, n_tokens long, {name} {kind}")
    before = Window.rowsBetween(Window.unboundedPreceding, -1)
    held = packs.select("part", "pack", F.expr("aggregate(n_tokens, 0L, (a, x) -> a + x)").alias("n"))
    parts = held.groupBy("part").agg(F.sum("n").alias("n"))  # one row per file
    parts = parts.select("part", F.coalesce(F.sum("n").over(before.orderBy("part")), F.lit(0)).alias("_part_at"))
    inside = held.select("part", "pack", F.coalesce(F.sum("n").over(before.partitionBy("part").orderBy("pack")), F.lit(0)).alias("_pack_at"))
    starts = inside.join(parts, "part").select("part", "pack", (F.col("_part_at") + F.col("_pack_at")).alias("_from"))
    return docs.join(starts, ["part", "pack"]).select("doc_id", (F.col("_from") + F.col("_at")).alias("start"), "n_tokens", name)


def token_file_report(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents with the vocabulary ``word_bpe_49k.json`` of ``TOKENIZER_DIR`` and end id 1, and read the files back."""
    return written_report(spark.read.parquet(f"{folder}/documents.parquet"))


def written_report(docs: DataFrame) -> DataFrame:
    """``token_file_report`` for given documents."""
    out = f"{checkpoint_root(docs.sparkSession)}/llm/tokens-{uuid.uuid4().hex}"
    write_tokens(docs, out, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), 1)
    return read_tokens(docs.sparkSession, out, digest=True)
