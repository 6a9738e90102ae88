"""Find benchmark items inside training documents.

An item can only stand where a text has most of the item's five-word shingles.  Windows
that start at a known shingle, are as long as an item and have enough known ones get a 64-bit SimHash of
their words.  A window becomes a candidate when its fingerprint lies within ``RADIUS`` bits of an item's of that length.  An
index over eight blocks of 8 bits finds all of these: at most 20 wrong bits in
eight blocks leave one block with two at most.  The weighted similarity of
the shingles then decides.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metricforge.llm.text_arrays import NOT_ALNUM, run_hashes, runs, shingle_hashes, text_bytes, text_slices

SHINGLE, SIMILAR = 5, 0.8
#: A similarity of 0.8 leaves up to a ninth of the words changed, which moves a fingerprint by about 10 bits, and by over 20 in one of a thousand.
RADIUS, BLOCKS = 20, 8
#: Items, and bytes of their texts, searched for in one pass over the documents; more take more passes.
ITEMS_A_PASS, BYTES_A_PASS = 4096, 8 << 20
_NEAR = np.array([x for x in range(1 << 8) if x.bit_count() <= RADIUS // BLOCKS], np.uint8)


def running_votes(words: np.ndarray, longest: int) -> np.ndarray:
    """How many words so far have each of the 64 bits, as counters packed side by side in 64-bit numbers.

    The totals may run over into the next counter.  The difference of two totals is still
    exact while a window holds no more words than a counter can count.
    """
    kind = np.uint8 if longest < 1 << 8 else np.uint16 if longest < 1 << 16 else np.uint32
    bits = np.unpackbits(words.view(np.uint8)).astype(kind).view(np.uint64).reshape(len(words), -1)
    return np.concatenate([np.zeros((1, bits.shape[1]), np.uint64), np.cumsum(bits, axis=0, dtype=np.uint64)])


def fingerprints(votes: np.ndarray, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
    """SimHash of the words from ``begin`` to ``end`` of each window: a bit is set if over half of the words have it."""
    ones = (votes[end] - votes[begin]).view({8: np.uint8, 16: np.uint16, 32: np.uint32}[votes.shape[1]])
    return np.packbits(ones > (end - begin)[:, None] // 2, axis=1).view(np.uint64).ravel()


class Items:
    """Benchmark items, indexed by the blocks of their fingerprints."""

    def __init__(self, texts: list[str]):
        data, offsets = text_bytes(pa.array(texts, pa.string()))
        cut = runs(data, offsets, NOT_ALNUM)
        words = run_hashes(cut)
        shingles, first = shingle_hashes(words, cut.first, SHINGLE)
        found, _ = np.unique(np.stack([shingles, np.repeat(np.arange(len(texts)), np.diff(first)).astype(np.uint64)], 1), axis=0).T
        self.values, shared = np.unique(found, return_counts=True)
        #: a shingle that several items share says less about each of them
        self.weight = dict(zip(self.values.tolist(), (1 / shared).tolist()))
        self.known = np.zeros(1 << 22, bool)
        self.known[self.values & np.uint64(self.known.size - 1)] = True
        self.shingles = [self.weighed(shingles[a:b], 1.0) for a, b in zip(first, first[1:])]
        #: weight of a shingle that no item has, so that one edit counts alike for every item
        self.mean = [sum(s.values()) / max(1, n) for s, n in zip(self.shingles, np.diff(first))]
        self.groups, self.longest = [], int(cut.counts.max(initial=0))
        for size in np.unique(cut.counts[cut.counts >= SHINGLE]).tolist():
            members = np.flatnonzero(cut.counts == size)
            ends = np.array([size])
            prints = np.array([fingerprints(running_votes(words[a:a + size], size), ends - size, ends)[0] for a in cut.first[members]], np.uint64)
            tables = np.zeros((BLOCKS, 1 << 8), bool)
            for table, block in zip(tables, prints.view(np.uint8).reshape(-1, BLOCKS).T):
                table[(block[:, None] ^ _NEAR).ravel()] = True
            self.groups.append((size, members, prints, tables))

    def weighed(self, shingles: np.ndarray, other: float) -> dict[int, float]:
        out: dict[int, float] = {}
        for s in shingles.tolist():
            out[s] = out.get(s, 0.0) + self.weight.get(s, other)
        return out

    def find(self, column: pa.Array) -> dict[tuple[int, int], tuple[float, int]]:
        """Best similarity and its word position for each (text, item) at or above ``SIMILAR``."""
        data, offsets = text_bytes(column)
        cut = runs(data, offsets, NOT_ALNUM)
        words, out = run_hashes(cut), {}
        if not len(words) or not self.groups:
            return out
        shingles, first = shingle_hashes(words, cut.first, SHINGLE)
        hits = np.flatnonzero(self.known[shingles & np.uint64(self.known.size - 1)])
        place = np.minimum(np.searchsorted(self.values, shingles[hits]), len(self.values) - 1)
        hits = hits[self.values[place] == shingles[hits]]
        known = np.zeros(len(shingles) + 1, np.int64)
        known[hits + 1] = 1
        known, owner = np.cumsum(known), np.searchsorted(first, hits, "right") - 1
        likely = []
        for group, (size, *_) in enumerate(self.groups):
            # an occurrence has all its known shingles from the first of them on, or up to the text's end
            n = size - SHINGLE + 1
            begin = np.maximum(np.minimum(hits, first[owner + 1] - n), first[owner])
            stop = np.minimum(begin + n, first[owner + 1])
            # the similarity is at most n / (n + unknown), and at most the window's share of the item
            fits = (known[stop] - known[begin] >= stop - begin - n * (1 / SIMILAR - 1)) & (stop - begin >= SIMILAR * n)
            if fits.any():
                starts, at = np.unique(begin[fits], return_index=True)
                likely.append(np.stack([owner[fits][at], np.full(len(at), group), starts, stop[fits][at]]))
        likely = np.concatenate(likely, 1) if likely else np.zeros((4, 0), np.int64)
        for t in np.unique(likely[0]).tolist():
            own = likely[:, likely[0] == t]
            votes = running_votes(words[cut.first[t]:cut.first[t + 1]], self.longest)
            prints = fingerprints(votes, own[2] - first[t], np.minimum(own[3] - first[t] + SHINGLE - 1, len(votes) - 1))
            for group, a, b, seen in zip(*own[1:].tolist(), prints):
                _, members, wanted, tables = self.groups[group]
                if tables[np.arange(BLOCKS), np.array([seen]).view(np.uint8)].any():
                    for i in members[np.bitwise_count(wanted ^ seen) <= RADIUS].tolist():
                        alike = similarity(self.weighed(shingles[a:b], self.mean[i]), self.shingles[i])
                        if alike >= SIMILAR and alike > out.get((t, i), (0.0, 0))[0]:
                            out[t, i] = alike, int(a - first[t])
        return out


def similarity(a: dict[int, float], b: dict[int, float]) -> float:
    """Weighted Jaccard similarity of two sets of weighted shingles."""
    both = sum(min(w, b[s]) for s, w in a.items() if s in b)
    return both / (sum(a.values()) + sum(b.values()) - both)


def item_blocks(benchmark: DataFrame, item_id: str, text: str) -> Iterator[tuple[list[int], list[str]]]:
    """The items, lower-cased, in blocks of about ``ITEMS_A_PASS`` items and ``BYTES_A_PASS`` bytes at most."""
    items = benchmark.select(F.col(item_id).alias("i"), F.lower(F.col(text)).alias("t")).where("t is not null")
    n, size = items.agg(F.count("*"), F.coalesce(F.sum(F.octet_length("t")), F.lit(0))).first()
    blocks = max(-(-n // ITEMS_A_PASS), -(-size // BYTES_A_PASS))
    for b in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("i", "t"), F.lit(blocks)) == b).orderBy("i", "t").collect()
        yield [r.i for r in rows], [r.t for r in rows]


def find_leaks(docs: DataFrame, benchmark: DataFrame, doc_id: str = "doc_id", item_id: str = "item_id", text: str = "text") -> DataFrame:
    """One row for each document and benchmark item that it holds: doc_id, item_id, similarity, at_word.

    Case and ASCII punctuation do not count.  NULL texts hold nothing; items of fewer than
    five words are not searched for, since they occur by chance.  A repeated
    document or item gives a row each time; of equally similar places, at_word names the first.  Texts of any length are searched whole.  Without documents or
    items there is no row.
    """
    spark, rows = docs.sparkSession, docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.lower(F.col(text)).alias("_text"))
    schema = "doc_id long, item_id long, similarity double, at_word long"
    out = None
    for ids, texts in item_blocks(benchmark, item_id, text):
        items = spark.sparkContext.broadcast((ids, texts))

        def search(batches: Iterator[pa.RecordBatch], items=items) -> Iterator[pa.RecordBatch]:
            ids, texts = items.value
            index = Items(texts)
            for batch in batches:
                for part in text_slices(batch, "_text", 1 << 20):
                    found = sorted(index.find(part.column("_text")).items())
                    yield pa.RecordBatch.from_arrays([
                        part.column("doc_id").take(pa.array([d for (d, _), _ in found], pa.int64())),
                        pa.array([ids[i] for (_, i), _ in found], pa.int64()),
                        pa.array([s for _, (s, _) in found], pa.float64()),
                        pa.array([at for _, (_, at) in found], pa.int64())], names=["doc_id", "item_id", "similarity", "at_word"])

        found = rows.mapInArrow(search, schema)
        out = found if out is None else out.unionAll(found)
    return spark.createDataFrame([], schema) if out is None else out


def without_leaks(docs: DataFrame, benchmark: DataFrame, item_id: str = "item_id", text: str = "text") -> DataFrame:
    """The rows of ``docs`` that hold no benchmark item, all columns unchanged."""
    for _, texts in item_blocks(benchmark, item_id, text):
        items = docs.sparkSession.sparkContext.broadcast(texts)
        rows = docs.select(F.struct("*").alias("_row"), F.lower(F.col(text)).alias("_text"))

        def clean(batches: Iterator[pa.RecordBatch], items=items) -> Iterator[pa.RecordBatch]:
            index = Items(items.value)
            for batch in batches:
                for part in text_slices(batch, "_text", 1 << 20):
                    held = np.ones(part.num_rows, bool)
                    held[[d for d, _ in index.find(part.column("_text"))]] = False
                    yield part.select(["_row"]).filter(pa.array(held))

        docs = rows.mapInArrow(clean, rows.select("_row").schema).select("_row.*")
    return docs


def leak_report(spark: SparkSession, folder: str) -> DataFrame:
    """Every benchmark item found in ``documents``."""
    return find_leaks(spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/benchmark.parquet"))
