"""Score texts with a self-attention model and a word-frequency base line.

Every text is tokenized once, and its ids are stored.  Word and subword counts
come from all training documents.  The attention
weights are trained where the documents lie: in each round, every task
improves them on its share of the training documents, and the results are
averaged.  The rounds go through all training documents once; which class comes
next is counted over all rounds.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType

from metricforge.llm.attention import CLASSES, Attention, Parameters, id_classes, new_parameters, train, votes
from metricforge.llm.storage import stored
from metricforge.llm.text_arrays import run_hashes, runs, sums, text_bytes, text_slices
from metricforge.llm.token_output import worker_ids

#: Rounds of training, each on another part of the training documents.
ROUNDS, RATE = 3, 0.05
HEAD = ("query", "key", "lag")
NUMBERS = "chunk int, places binary, numbers binary"
#: Words whose counts are broadcast; the counts of all others are joined.
FREQUENT = 1 << 17
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_WORDS, _IDS, _TEXTS = 0, 1, 2


def word_hashes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hash of each word with A-Z in lower case, and the index of each text's first one."""
    data, offsets = text_bytes(column)
    cut = runs(_LOWER[data], offsets)
    return run_hashes(cut).view(np.int64), cut.first


def with_ids(rows: DataFrame, path: str, end_id: int) -> DataFrame:
    """``rows`` (with _text) as a stored table that also has _ids, the subword ids and the end of each text, two or four bytes each."""

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = worker_ids(path)
        for batch in batches:
            for part in text_slices(batch, "_text", 1 << 20):
                ids, sizes = coder.of(part.column("_text"), end_id)
                ids = ids.astype(id_type(coder.size))
                offsets = np.concatenate([[0], np.cumsum(sizes)]) * ids.itemsize
                packed = pa.Array.from_buffers(pa.large_binary(), len(sizes), [None, pa.py_buffer(offsets), pa.py_buffer(ids)])
                yield pa.RecordBatch.from_arrays([*part.columns, packed.cast(pa.binary())], names=[*part.schema.names, "_ids"])

    return stored(rows.mapInArrow(tokenize, rows.select("*").schema.add("_ids", "binary")), "text-ids")


def id_type(size: int) -> str:
    return "<u2" if size <= 1 << 16 else "<u4"


def read_ids(column: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The ids of a column of ``with_ids``, one text after the other, and their numbers."""
    data, offsets = text_bytes(column)
    ids = np.ascontiguousarray(data).view(id_type(size))
    return ids.astype(np.int64), np.diff(offsets) // ids.itemsize


def token_statistics(docs: DataFrame, size: int) -> DataFrame:
    """Stored table of kind, key, n: counts of words (by hash), of subword ids, and of the texts themselves."""

    def tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, texts = np.zeros(size, np.int64), 0
        for batch in batches:
            texts += batch.num_rows
            for part in text_slices(batch, "_text", 1 << 20):
                ids += np.bincount(read_ids(part.column("_ids"), size)[0], minlength=size)
                yield _counts(_WORDS, *np.unique(word_hashes(part.column("_text"))[0], return_counts=True))
        used = np.flatnonzero(ids)
        yield _counts(_IDS, used, ids[used])
        yield _counts(_TEXTS, np.zeros(1, np.int64), np.array([texts]))

    found = docs.select("_text", "_ids").mapInArrow(tally, "kind int, key long, n long")
    return stored(found.groupBy("kind", "key").agg(F.sum("n").alias("n")), "token-counts")


def _counts(kind: int, keys: np.ndarray, n: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(np.full(len(keys), kind, np.int32)), pa.array(keys), pa.array(n)], names=["kind", "key", "n"])


def sequences(ids: np.ndarray, sizes: np.ndarray, end_id: int) -> tuple[np.ndarray, np.ndarray]:
    """The id before each id, the end id at the start of a text, and the text of each."""
    given = np.roll(ids, 1)
    given[np.cumsum(sizes) - sizes] = end_id
    return given, np.repeat(np.arange(len(sizes)), sizes)


def packed_numbers(values: np.ndarray) -> pa.RecordBatch:
    """The numbers other than 0, in chunks of 65,536 places."""
    used = np.flatnonzero(values)
    chunks, begin = np.unique(used >> 16, return_index=True)
    places, kept = np.split(used.astype(np.uint16), begin[1:]), np.split(values[used].astype(np.float32), begin[1:])
    return pa.RecordBatch.from_arrays([pa.array(chunks.astype(np.int32)), pa.array([x.tobytes() for x in places[:len(chunks)]], pa.binary()),
                                       pa.array([x.tobytes() for x in kept[:len(chunks)]], pa.binary())], names=["chunk", "places", "numbers"])


def summed(packed: DataFrame, size: int) -> np.ndarray:
    """Sums over all rows of ``packed_numbers``, added up chunk by chunk in tasks."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            for chunk, places, numbers in zip(*(batch.column(i).to_pylist() for i in range(3))):
                totals.setdefault(chunk, np.zeros(1 << 16))[np.frombuffer(places, np.uint16)] += np.frombuffer(numbers, np.float32)
        yield pa.RecordBatch.from_arrays([pa.array(list(totals), pa.int32()), pa.array([t.tobytes() for t in totals.values()], pa.binary())],
                                         names=["chunk", "totals"])

    out = np.zeros(-(-size // (1 << 16)) << 16)
    for r in packed.repartition("chunk").mapInArrow(add, "chunk int, totals binary").toLocalIterator():
        out[r.chunk << 16:r.chunk + 1 << 16] = np.frombuffer(r.totals)
    return out[:size]


def fit(docs: DataFrame, counts: np.ndarray, end_id: int) -> Parameters:
    """Model from training documents (_row, _ids), starting from the counts of ids."""
    classes, size = id_classes(counts)[0], len(counts)
    class_counts = np.bincount(classes, counts, CLASSES)
    model = new_parameters(class_counts)
    head_size, credited = sum(model[k].size for k in HEAD), np.zeros((2, CLASSES, CLASSES))
    part_of = F.pmod(F.xxhash64("_row"), F.lit(ROUNDS))  # by row, so that copies of one text spread over all parts
    for i in range(ROUNDS):
        def improve(batches: Iterator[pa.RecordBatch], model=model) -> Iterator[pa.RecordBatch]:
            own, credit, n = model, 0, 0
            for batch in batches:
                for part in text_slices(batch, "_ids", 1 << 20):
                    ids, sizes = read_ids(part.column(0), size)
                    given, texts = sequences(ids, sizes, end_id)
                    head, found = train(own, classes[given], classes[ids], texts, RATE)
                    own, credit, n = own | head, credit + found, n + len(ids)
            if n:
                yield packed_numbers(np.concatenate([n * own[k].ravel() for k in HEAD] + [credit.ravel(), [n]]))

        total = summed(docs.where(part_of == i).select("_ids").mapInArrow(improve, NUMBERS), head_size + 2 * CLASSES ** 2 + 1)
        if total[-1]:
            ends = np.cumsum([model[k].size for k in HEAD])
            head = {k: (total[e - model[k].size:e] / total[-1]).reshape(model[k].shape) for k, e in zip(HEAD, ends)}
            credited += total[head_size:-1].reshape(2, CLASSES, CLASSES)
            model = head | votes(credited, class_counts)
    return model


def score_texts(docs: DataFrame, held_out: str, path: str, end_id: int, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score.

    ``held_out``: SQL condition for documents that nothing is learned from;
    where it is NULL the document is learned from.  Tokens are words in lower case and one end for
    each document.  base_score adds up the log10 of their smoothed frequencies; score is the log10
    probability of the subword ids and the end under the attention model.  NULL texts are empty.  Repeated rows are scored
    each, and count each.  Without training documents, all ids are equally likely.
    """
    spark, size = docs.sparkSession, worker_ids(path).size
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.coalesce(F.expr(held_out), F.lit(False)).alias("held_out"),
                       F.monotonically_increasing_id().alias("_row"), F.col(text).alias("_text"))
    rows = with_ids(rows, path, end_id)
    known = rows.where("not held_out")
    statistics = token_statistics(known, size)
    counts = np.zeros(size, np.int64)
    found = statistics.where(F.col("kind") == _IDS).toPandas()  # at most one row for each id of the vocabulary
    counts[found["key"]] = found["n"]
    words = statistics.where(F.col("kind") == _WORDS)
    total = words.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("n"), F.count("*").alias("distinct")).first()
    ends = statistics.where(F.col("kind") == _TEXTS).agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    n, smooth = total.n + ends, 0.5 * (total.distinct + (ends > 0) + 1)
    top = words.orderBy(F.desc("n"), "key").limit(FREQUENT).toPandas().sort_values("key")
    shared = spark.sparkContext.broadcast((top["key"].to_numpy(), top["n"].to_numpy(), counts, fit(known, counts, end_id)))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, times, counts, parameters = shared.value
        model, (classes, inside) = Attention(parameters), id_classes(counts)
        logs = np.log10((times + 0.5) / (n + smooth))
        for batch in batches:
            for part in text_slices(batch, "_text", 1 << 20):
                texts = part.column("_text")
                hashes, first = word_hashes(texts)
                distinct, at = np.unique(hashes, return_inverse=True)
                place = np.minimum(np.searchsorted(keys, distinct), max(0, len(keys) - 1))
                hit = keys[place] == distinct if len(keys) else np.zeros(len(distinct), bool)
                value = np.where(hit, logs[place], 0.0) if len(keys) else np.zeros(len(distinct))
                missed = np.flatnonzero(~hit[at])
                ids, sizes = read_ids(part.column("_ids"), size)
                given, owner = sequences(ids, sizes, end_id)
                chances = model.score(classes[given], classes[ids], owner) + inside[ids]
                columns = [part.column("_row"), part.column("doc_id"), part.column("held_out"), np.diff(first) + 1,
                           sums(hit[at], first) + (ends > 0), sums(value[at], first) + np.log10((ends + 0.5) / (n + smooth)),
                           np.bincount(owner, chances, len(sizes)) / np.log(10),
                           pa.ListArray.from_arrays(np.searchsorted(missed, first).astype(np.int32), hashes[missed])]
                yield pa.RecordBatch.from_arrays([c if isinstance(c, pa.Array) else pa.array(c) for c in columns], names=names)

    schema = rows.select("_row", "doc_id", "held_out").schema
    for c in ("n_tokens", "n_known"):
        schema = schema.add(c, "long")
    schema = schema.add("base_score", "double").add("score", "double").add("missed", ArrayType(LongType()))
    names = schema.names
    scored = stored(rows.mapInArrow(score, schema), "scores")
    rare = scored.select("_row", F.explode("missed").alias("key")).groupBy("_row", "key").agg(F.count("*").alias("times"))
    rare = rare.join(words.select("key", "n"), "key", "left")
    rest = rare.groupBy("_row").agg(
        F.sum(F.when(F.col("n") > 0, F.col("times")).otherwise(0)).alias("more"),
        F.sum(F.col("times") * F.log10((F.coalesce("n", F.lit(0)) + 0.5) / F.lit(float(n + smooth)))).alias("rest"))
    return scored.join(rest, "_row", "left").select(
        "doc_id", "held_out", "n_tokens", (F.col("n_known") + F.coalesce("more", F.lit(0))).alias("n_known"),
        F.lit(n).cast("long").alias("train_tokens"), (F.col("base_score") + F.coalesce("rest", F.lit(0.0))).alias("base_score"), "score")


def language_model_report(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document; one in five, by a checksum of its id, is held out from learning."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return score_texts(spark.read.parquet(f"{folder}/documents.parquet"), "crc32(cast(doc_id as string)) % 5 = 1", path, 49407)
