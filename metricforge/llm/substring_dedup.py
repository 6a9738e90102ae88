"""Remove byte strings that already stand in an earlier document.

Texts are compared by all their windows of ``WINDOW`` bytes, which are the
suffixes of the corpus cut at that depth.  They are sorted most significant
digits first, and only groups of equal digits go on to the next pass; what is
left after the last digit are exactly the repeated windows.

The first digit of a window is its anchor: the 20-byte gram in it with the least hash.
Equal windows have equal anchors, so one message for each anchor, not for each window, finds
the grams that several texts share.  Only windows around these are sorted by their bytes.
Which windows of a document go depends on their bytes and the document's
id alone, so answers are addressed by content, and repeated ids do no harm.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metricforge.llm.text_arrays import mixed, powers, text_bytes, text_slices

WINDOW, GRAM = 50, 20
_SPAN = WINDOW - GRAM + 1  # grams in a window, and the most windows that share an anchor
_SLICE = 2 << 20
#: Parts of a bucket that are sorted one at a time.
_PARTS = 8


class Anchors:
    """For each anchor of the texts of a column: its text, position and key, and the windows (first, last) that it stands for."""

    def __init__(self, column: pa.Array):
        self.data, self.offsets = text_bytes(column)
        n = len(self.data) - WINDOW + 1
        ends = np.repeat(self.offsets[1:], np.diff(self.offsets))
        starts = np.flatnonzero(np.arange(max(0, n)) + WINDOW <= ends[:max(0, n)])
        if not len(starts):
            self.text = self.at = self.first = self.last = np.zeros(0, np.int64)
            self.key = np.zeros(0, np.uint64)
            return
        grams = _gram_hashes(self.data)
        # the least of the upper 32 bits wins, and of equal ones the leftmost
        best, width = (grams & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(grams), dtype=np.uint64), 1
        while width < _SPAN:
            step = min(width, _SPAN - width)
            best = np.minimum(best[:-step], best[step:])
            width += step
        at = (best[starts] & np.uint64(0xFFFFFFFF)).astype(np.int64)
        text = np.searchsorted(self.offsets, starts, "right") - 1
        new = np.flatnonzero(np.concatenate([[True], (at[1:] != at[:-1]) | (text[1:] != text[:-1])]))
        self.text, self.at, self.first = text[new], at[new], starts[new]
        self.last = starts[np.append(new[1:], len(starts)) - 1]
        self.key = mixed(grams[self.at])

    def contexts(self, chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Bytes of all windows of the chosen anchors, one anchor after the other, and the lengths."""
        lengths = self.last[chosen] - self.first[chosen] + WINDOW
        begin = np.cumsum(lengths) - lengths
        return self.data[np.arange(lengths.sum()) + np.repeat(self.first[chosen] - begin, lengths)], lengths


def _gram_hashes(data: np.ndarray) -> np.ndarray:
    """Hash of the 20 bytes from each position on, by joining hashes of 1, 2, 4, 8 and 16 bytes."""
    four, whole, width = None, mixed(data.astype(np.uint64) + np.uint64(1)), 1
    while width < 16:
        whole = whole[:-width] * np.uint64(0x9E3779B97F4A7C15) + (whole[width:] ^ whole[width:] >> np.uint64(32))
        width *= 2
        four = whole if width == 4 else four
    return mixed(whole[:len(data) - GRAM + 1] * np.uint64(0x9E3779B97F4A7C15) + four[16:])


def context_hashes(data: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    begin = np.cumsum(lengths) - lengths
    place = np.arange(len(data)) - np.repeat(begin, lengths)
    return mixed(np.add.reduceat((data.astype(np.uint64) + np.uint64(1)) * powers(2 * WINDOW)[place], begin)) if len(lengths) else np.zeros(0, np.uint64)


def repeated_windows(windows: np.ndarray, docs: np.ndarray) -> np.ndarray:
    """Whether each window (a row of WINDOW bytes) also belongs to a document with a smaller id."""
    digits = np.zeros((len(windows), -(-WINDOW // 8) * 8), np.uint8)
    digits[:, :WINDOW] = windows
    digits = digits.view(np.uint64)
    left, group, out = np.arange(len(windows)), np.zeros(len(windows), np.int64), np.zeros(len(windows), bool)
    for digit in digits.T:
        values = digit[left]
        order = np.argsort(values)
        order = order[np.argsort(group[order], kind="stable")]
        left, values, group = left[order], values[order], group[order]
        new = np.concatenate([[True], (values[1:] != values[:-1]) | (group[1:] != group[:-1])])[:len(left)]
        group = np.cumsum(new) - 1
        several = np.bincount(group, minlength=1)[group] > 1 if len(group) else new
        left, group = left[several], group[several]
    if len(left):
        begin = np.flatnonzero(np.concatenate([[True], group[1:] != group[:-1]]))
        least = np.minimum.reduceat(docs[left], begin)
        out[left] = docs[left] > np.repeat(least, np.diff(np.append(begin, len(left))))
    return out


def _table(**columns) -> pa.RecordBatch:
    arrays = [v if isinstance(v, pa.Array) else pa.array(v) for v in columns.values()]
    return pa.RecordBatch.from_arrays(arrays, names=list(columns))


def _binaries(values: np.ndarray, ends: np.ndarray) -> pa.Array:
    """Consecutive parts of an array as binary values."""
    raw = np.ascontiguousarray(values).view(np.uint8)
    offsets = np.concatenate([[0], ends]).astype(np.int64) * values.itemsize
    return pa.Array.from_buffers(pa.large_binary(), len(ends), [None, pa.py_buffer(offsets), pa.py_buffer(raw)]).cast(pa.binary())


_ADDRESSED = "bucket int, ids binary, sizes binary, data binary"


def _split(keys: np.ndarray) -> np.ndarray:
    """Ends of the runs of equal keys."""
    return np.append(np.flatnonzero(keys[1:] != keys[:-1]) + 1, len(keys)) if len(keys) else np.zeros(0, np.int64)


def _addressed(ids: np.ndarray, values: np.ndarray, buckets: int) -> pa.RecordBatch:
    """Rows of 64-bit values for documents, packed into one message for each bucket of documents."""
    bucket = mixed(ids.view(np.uint64)) % np.uint64(buckets)
    order = np.lexsort([ids, bucket])
    ids, values, bucket = ids[order], values[order], bucket[order]
    ends, ids_ends = _split(bucket), _split(ids)
    runs = np.searchsorted(ids_ends, ends, "right")
    return _table(bucket=bucket[ends - 1].astype(np.int32), ids=_binaries(ids[ids_ends - 1], runs),
                  sizes=_binaries(np.diff(ids_ends, prepend=0), runs), data=_binaries(values.ravel(), ends * values.shape[1]))


def by_document(sent: DataFrame, buckets: int) -> DataFrame:
    """_id and parts: all values for a document in one binary value."""

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        got: list[list[np.ndarray]] = [[], [], []]
        for batch in batches:
            for column, kind, out in zip("ids sizes data".split(), (np.int64, np.int64, np.uint64), got):
                out += [np.frombuffer(v, kind) for v in batch.column(column).to_pylist()]
        if not got[0] or not sum(map(len, got[0])):
            return
        ids, sizes, values = map(np.concatenate, got)
        ids, values = np.repeat(ids, sizes), values.reshape(sizes.sum(), -1)
        order = np.argsort(ids, kind="stable")
        ends = _split(ids[order])
        yield _table(_id=ids[order][ends - 1], parts=_binaries(values[order].ravel(), ends * values.shape[1]))

    return sent.repartition(buckets, "bucket").mapInArrow(gather, "_id long, parts binary")


def shared_grams(rows: DataFrame, buckets: int) -> DataFrame:
    """doc_id and the keys of its anchors that other texts have too, in parts."""

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, "_text", _SLICE):
                a = Anchors(part.column("_text"))
                texts = np.array([int.from_bytes(hashlib.md5(t.as_buffer() or b"").digest()[:8], "little")
                                  for t in part.column("_text").cast(pa.binary())], np.uint64)
                bucket = (a.key >> np.uint64(32)) % np.uint64(buckets)
                order = np.argsort(bucket, kind="stable")
                used, begin = np.unique(bucket[order], return_index=True)
                ends = np.append(begin[1:], len(order)).astype(np.int64) if len(order) else begin
                text = a.text[order]
                # a text's id and hash stand once for all of its anchors in a bucket
                new = np.concatenate([[True], (text[1:] != text[:-1]) | (bucket[order][1:] != bucket[order][:-1])])[:len(order)]
                runs = np.cumsum(new)[ends - 1] if len(order) else ends
                sizes = np.diff(np.append(np.flatnonzero(new), len(order))).astype(np.uint32)
                ids = part.column("_id").to_numpy(zero_copy_only=False)
                yield _table(bucket=used.astype(np.int32), ids=_binaries(ids[text[new]], runs), texts=_binaries(texts[text[new]], runs),
                             sizes=_binaries(sizes, runs), grams=_binaries(a.key[order].astype(np.uint32), ends))

    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        got: list[list[np.ndarray]] = [[], [], []]
        for batch in batches:
            for b, i, t, s, g in zip(*(batch.column(c).to_pylist() for c in range(5))):
                sizes = np.frombuffer(s, np.uint32)
                got[0].append(np.frombuffer(g, np.uint32).astype(np.uint64) | np.uint64(b << 32))
                got[1].append(np.repeat(np.frombuffer(i, np.int64), sizes))
                got[2].append(np.repeat(np.frombuffer(t, np.uint64), sizes))
        if not got[0]:
            return
        grams, ids, texts = (np.concatenate(x) for x in got)
        order = np.argsort(grams)
        grams, ids, texts = grams[order], ids[order], texts[order]
        begin = np.flatnonzero(np.concatenate([[True], grams[1:] != grams[:-1]]))
        several = np.minimum.reduceat(texts, begin) != np.maximum.reduceat(texts, begin)
        several = np.repeat(several, np.diff(np.append(begin, len(grams))))
        grams, ids = grams[several], ids[several]
        yield _addressed(ids, grams[:, None], buckets)

    sent = rows.mapInArrow(send, "bucket int, ids binary, texts binary, sizes binary, grams binary")
    return by_document(sent.repartition(buckets, "bucket").mapInArrow(match, _ADDRESSED), buckets)


def earlier_windows(rows: DataFrame, buckets: int) -> DataFrame:
    """For texts (_id, _text, parts of shared keys): which windows around an anchor an earlier document has.

    The answer is a list of (hash of the anchor's windows, bit for each window) for each document.
    """

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, "_text", _SLICE):
                a, shared = Anchors(part.column("_text")), part.column("parts").to_pylist()
                keys = (a.key & np.uint64(0xFFFFFFFF)) | ((a.key >> np.uint64(32)) % np.uint64(buckets)) << np.uint64(32)
                begin = np.searchsorted(a.text, np.arange(part.num_rows + 1))
                chosen = [b + np.flatnonzero(np.isin(keys[b:e], np.frombuffer(s, np.uint64)))
                          for b, e, s in zip(begin, begin[1:], shared)]
                chosen = np.concatenate(chosen)
                bucket = (keys[chosen] >> np.uint64(32)) * np.uint64(_PARTS) + keys[chosen] % np.uint64(_PARTS)
                order = np.argsort(bucket, kind="stable")
                chosen, bucket = chosen[order], bucket[order]
                data, lengths = a.contexts(chosen)
                used, first = np.unique(bucket, return_index=True)
                ends = np.append(first[1:], len(chosen)) if len(chosen) else first
                ids = part.column("_id").to_numpy(zero_copy_only=False)[a.text[chosen]]
                total = np.concatenate([[0], np.cumsum(lengths)])
                yield _table(bucket=used.astype(np.int32), ids=_binaries(ids, ends), sizes=_binaries(lengths.astype(np.uint8), ends),
                             data=_binaries(data, total[ends]))

    def sort(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        by_bucket: dict[int, list[tuple[bytes, bytes, bytes]]] = {}
        for batch in batches:
            for b, *values in zip(*(batch.column(c).to_pylist() for c in range(4))):
                by_bucket.setdefault(b, []).append(tuple(values))
        answers = []
        for values in by_bucket.values():
            ids, lengths, data = (np.frombuffer(b"".join(v), t) for v, t in zip(zip(*values), (np.int64, np.uint8, np.uint8)))
            lengths = lengths.astype(np.int64)
            hashes = context_hashes(data, lengths)
            # the same windows in the same document need one answer, and in several documents one copy for the least
            order = np.lexsort([ids, hashes])
            begin = np.concatenate([[0], np.cumsum(lengths)])[:-1]
            new = np.flatnonzero(np.concatenate([[True], hashes[order][1:] != hashes[order][:-1]]))
            first, least = order[new], ids[order][new]
            n = lengths[first] - WINDOW + 1
            starts = np.repeat(begin[first] - (np.cumsum(n) - n), n) + np.arange(n.sum())
            found = repeated_windows(np.lib.stride_tricks.sliding_window_view(data, WINDOW)[starts], np.repeat(least, n))
            place = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
            masks = np.bincount(np.repeat(np.arange(len(n)), n), found * (1 << place), len(n)).astype(np.uint64)
            group = np.repeat(np.arange(len(new)), np.diff(np.append(new, len(order))))
            # a later document of the group loses all of these windows
            answer = np.where(ids[order] > least[group], (np.uint64(1) << n.astype(np.uint64))[group] - np.uint64(1), masks[group])
            use = np.flatnonzero(answer)
            answers.append((ids[order][use], np.stack([hashes[order][use], answer[use]], 1)))
        if answers:
            yield _addressed(*map(np.concatenate, zip(*answers)), buckets)

    sent = rows.mapInArrow(send, "bucket int, ids binary, sizes binary, data binary")
    return by_document(sent.repartition(buckets, "bucket").mapInArrow(sort, _ADDRESSED), buckets)


def remove_earlier(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """doc_id, n_bytes, n_removed, n_spans and kept (the remaining bytes) for every row.

    A byte goes if a 50-byte string over it also starts in a document with a smaller id.
    NULL texts are empty.  A NULL id comes after all others.  Rows with the same
    id do not count as earlier than each other.
    """
    spark = docs.sparkSession
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows = docs.select(F.coalesce(F.col(doc_id).cast("long"), F.lit((1 << 63) - 1)).alias("_id"), F.col(text).alias("_text"))
    digests = rows.where("octet_length(_text) >= 50").select("_id", F.unhex(F.md5("_text")).alias("digest"))
    least = digests.groupBy("digest").agg(F.min("_id").alias("least"))
    copies = digests.join(least, "digest").where("_id > least").groupBy("_id").agg(F.collect_set("digest").alias("copies"))
    texts = rows.repartition(F.col("_id"))  # shuffled once, read by both joins

    around = texts.join(shared_grams(rows, buckets).hint("merge"), "_id")
    answers = earlier_windows(around, buckets).hint("merge")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, "_text", _SLICE):
                yield _cut(part)

    schema = "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary"
    whole = texts.join(answers, "_id", "left").join(copies.hint("merge"), "_id", "left").select("_id", "_text", "parts", "copies")
    return whole.mapInArrow(cut, schema).withColumn("doc_id", F.when(F.col("doc_id") < F.lit((1 << 63) - 1), F.col("doc_id")))


def _cut(part: pa.RecordBatch) -> pa.RecordBatch:
    a = Anchors(part.column("_text"))
    answers, copies = part.column("parts").to_pylist(), part.column("copies").to_pylist()
    begin = np.searchsorted(a.text, np.arange(part.num_rows + 1))
    removed, spans, kept = [], [], []
    for i, (b, e) in enumerate(zip(begin, begin[1:])):
        text = a.data[a.offsets[i]:a.offsets[i + 1]]
        gone = np.zeros(len(text) + 1, bool)
        if copies[i] and hashlib.md5(text).digest() in copies[i]:
            gone[:-1] = True
        elif answers[i] and e > b:
            pairs = np.frombuffer(answers[i], np.uint64).reshape(-1, 2)
            pairs = pairs[np.argsort(pairs[:, 0])]
            hashes = context_hashes(*a.contexts(np.arange(b, e)))
            place = np.minimum(np.searchsorted(pairs[:, 0], hashes), len(pairs) - 1)
            masks = np.where(pairs[place, 0] == hashes, pairs[place, 1], np.uint64(0))
            bits = masks[:, None] >> np.arange(_SPAN, dtype=np.uint64) & np.uint64(1)
            anchor, offset = np.nonzero(bits)
            starts = a.first[b + anchor] + offset - a.offsets[i]
            change = np.bincount(starts, minlength=len(text) + 1) - np.bincount(starts + WINDOW, minlength=len(text) + 1)
            gone = np.cumsum(change) > 0
        removed.append(int(gone.sum()))
        spans.append(int((gone[1:] < gone[:-1]).sum()))
        kept.append(text[~gone[:-1]].tobytes())
    return _table(doc_id=part.column("_id"), n_bytes=np.diff(a.offsets), n_removed=pa.array(removed, pa.int64()),
                  n_spans=pa.array(spans, pa.int64()), kept=pa.array(kept, pa.binary()))


def repeated_text_report(spark: SparkSession, folder: str) -> DataFrame:
    """For every document the bytes removed, in how many spans, and a digest of what is left."""
    found = remove_earlier(spark.read.parquet(f"{folder}/documents.parquet"))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
