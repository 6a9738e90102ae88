"""Near-duplicate documents by consistent weighted sampling.

A document is its set of five-word shingles, weighted by how often the
document has them and less if very many documents do.  Weighted MinHash samples
agree between two documents as often as their weighted Jaccard similarity.
Documents that share a band of samples meet in a bucket.  There, each is
compared with a pivot, the document that lies in the fullest buckets: the
original among its copies.  That joins most copies at the price of a few comparisons each.

What the samples miss is searched by rare shingles: if those of two similar
documents are put in one order, rarest first, the first shingle that they share comes early in both.  So
all documents of different classes are compared if they share an early shingle, and no link is lost to chance.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from metricforge.llm.components import components
from metricforge.llm.storage import stored
from metricforge.llm.text_arrays import mixed, run_hashes, runs, shingle_hashes, text_bytes, text_slices

SHINGLE, SIMILAR = 5, 0.8
#: The greatest distance of two similar documents, with room for rounding.
APART = 1 - SIMILAR + 1e-6
#: Room for sums of weights that differ by their order.
ROUNDING = 1e-6
BANDS, ROWS = 14, 4
#: Members of another class that a document meets before it meets all that share an early shingle.
LIKELY = 4
#: Cells of the table of document frequencies, sent in chunks.
CELLS, CHUNK = 1 << 18, 1 << 12
#: A shingle in up to this share of documents has full weight.  The weight falls to LEAST for one in
#: all of them, and no lower, since the copies in a large group also make their shingles frequent.
RARE, LEAST = 1 / 256, 0.8


def weighted_shingles(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct shingles of each text, how often it has them, and the index of each text's first one."""
    data, offsets = text_bytes(column)
    cut = runs(data, offsets)
    shingles, first = shingle_hashes(run_hashes(cut), cut.first, SHINGLE)
    owner = np.repeat(np.arange(len(first) - 1), np.diff(first))
    order = np.argsort(shingles)
    order = order[np.argsort(owner[order], kind="stable")]
    shingles, owner = shingles[order], owner[order]
    new = np.flatnonzero(np.concatenate([[True], (shingles[1:] != shingles[:-1]) | (owner[1:] != owner[:-1])])[:len(order)])
    return shingles[new], np.diff(np.append(new, len(order))), np.searchsorted(owner[new], np.arange(len(first)))


def cell_counts(docs: DataFrame, text: str) -> tuple[np.ndarray, int]:
    """How often documents have a shingle in each cell of a table of fixed size, and the number of documents."""

    def tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, n = np.zeros(CELLS, np.int64), 0
        for batch in batches:
            for part in text_slices(batch, "_text", 1 << 20):
                total += np.bincount(weighted_shingles(part.column(0))[0] & np.uint64(CELLS - 1), minlength=CELLS)
                n += part.num_rows
        yield _chunks({i: total[i * CHUNK:(i + 1) * CHUNK] for i in range(CELLS // CHUNK)} if n else {}, n)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals, n = {}, 0
        for batch in batches:
            for chunk, docs, cells in zip(*(batch.column(i).to_pylist() for i in range(3))):
                totals[chunk] = totals.get(chunk, 0) + np.frombuffer(cells, np.int64)
                n += docs if chunk == 0 else 0
        yield _chunks(totals, n)

    schema = "chunk int, docs long, cells binary"
    counted = docs.select(F.col(text).alias("_text")).mapInArrow(tally, schema)
    rows = counted.repartition("chunk").mapInArrow(add, schema).collect()
    n = max(1, sum(r.docs for r in rows if r.chunk == 0))
    cells = np.zeros(CELLS)
    for r in rows:
        cells[r.chunk * CHUNK:(r.chunk + 1) * CHUNK] = np.frombuffer(r.cells, np.int64)
    return cells, n


def frequency_weights(cells: np.ndarray, n: int) -> np.ndarray:
    """Weight of the shingles that fall into each cell, by the share of all ``n`` documents that have one there.

    What rare shingles add to every cell is a fixed share too, and is taken off.
    """
    share = np.clip((cells - np.median(cells)) / n, RARE, 1)
    return (1 - (1 - LEAST) * np.log(share / RARE) / np.log(1 / RARE)).astype(np.float32)


def _chunks(cells: dict[int, np.ndarray], docs: int) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(list(cells), pa.int32()), pa.array([docs] * len(cells), pa.int64()),
                                       pa.array([c.tobytes() for c in cells.values()], pa.binary())], names=["chunk", "docs", "cells"])


class Sampler:
    """Improved consistent weighted sampling.

    For weight S, a shingle with its own random r, c ~ Gamma(2, 1) and b ~ U(0, 1)
    takes t = floor(ln S / r + b) and the value ln c - r (t - b + 1).  The least
    value is the sample.  It depends on the shingle and t alone, so two
    documents agree if their least values are equal.  r, c and b come from parts of
    a 64-bit hash of their own, so texts of any length differ in their least values.
    """

    def __init__(self, samples: int = BANDS * ROWS, seed: int = 1):
        random = np.random.default_rng(seed)
        self.r = random.gamma(2, 1, 1 << 16).astype(np.float32)
        self.log_c = np.log(random.gamma(2, 1, 1 << 16)).astype(np.float32)
        self.factors = random.integers(0, 1 << 63, samples, np.uint64) * np.uint64(2) + np.uint64(1)

    def samples(self, shingles: np.ndarray, weights: np.ndarray, first: np.ndarray) -> np.ndarray:
        """One row for each sample; columns are the texts, which must all have shingles."""
        other = np.flatnonzero(weights != 1)
        logs, out = np.log(weights[other]), np.zeros((len(self.factors), len(first) - 1), np.float32)
        for i, factor in enumerate(self.factors):
            hashes = shingles * factor
            r, log_c = self.r[hashes >> np.uint64(48)], self.log_c[(hashes >> np.uint64(32)).astype(np.uint16)]
            b = hashes.astype(np.uint32).astype(np.float32) * np.float32(2 ** -32)
            values = log_c - r * (1 - b)  # for weight 1, where t is 0
            r, b = r[other], b[other]
            values[other] = log_c[other] - r * (np.floor(logs / r + b) - b + 1)
            out[i] = np.minimum.reduceat(values, first[:-1])
        return out


def band_keys(docs: DataFrame, weights, text: str) -> DataFrame:
    """Columns _row and keys: one 64-bit key for each band, none for a text without words."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sampler = Sampler()
        for batch in batches:
            for part in text_slices(batch, "_text", 1 << 20):
                shingles, times, first = weighted_shingles(part.column("_text"))
                full = np.flatnonzero(np.diff(first))
                if not len(full):
                    continue
                weight = times.astype(np.float32) * weights.value[shingles & np.uint64(CELLS - 1)]
                found = sampler.samples(shingles, weight, np.append(first[full], first[-1]))
                found = found.view(np.uint32).astype(np.uint64).reshape(BANDS, ROWS, -1)
                keys = np.repeat(np.arange(BANDS, dtype=np.uint64)[:, None], len(full), 1)
                for i in range(ROWS):
                    keys = mixed(keys * np.uint64(0x9E3779B97F4A7C15) + found[:, i] + np.uint64(1))
                yield pa.RecordBatch.from_arrays([part.column("_row").take(pa.array(full)),
                                                  pa.array(list(keys.T.view(np.int64)), pa.list_(pa.int64()))], names=["_row", "keys"])

    return docs.select("_row", F.col(text).alias("_text")).mapInArrow(sign, "_row long, keys array<long>")


def distances(pairs: DataFrame, texts: DataFrame, weights) -> DataFrame:
    """``pairs`` (pivot, node) with distance, one minus the weighted similarity of their texts (node, _text)."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            apart = np.ones(batch.num_rows)
            for i in range(0, batch.num_rows, 64):
                part = batch.slice(i, 64)
                a, b = (weighted_shingles(part.column(c)) for c in ("_text", "_other"))
                for j in range(part.num_rows):
                    (x, v), (y, w) = (((s[0][s[2][j]:s[2][j + 1]]), s[1][s[2][j]:s[2][j + 1]]) for s in (a, b))
                    v, w = (n * weights.value[k & np.uint64(CELLS - 1)] for k, n in ((x, v), (y, w)))
                    _, p, q = np.intersect1d(x, y, assume_unique=True, return_indices=True)
                    both = np.minimum(v[p], w[q]).sum()
                    apart[i + j] = 1 - both / (v.sum() + w.sum() - both)
            yield pa.RecordBatch.from_arrays([batch.column("pivot"), batch.column("node"), pa.array(apart)], names=["pivot", "node", "distance"])

    other = texts.toDF("pivot", "_other")
    return (pairs.join(texts, "node").join(other, "pivot").select("pivot", "node", "_text", "_other")
            .mapInArrow(measure, "pivot long, node long, distance double"))


def early_shingles(texts: DataFrame, weights, counts) -> DataFrame:
    """Columns shingle, node, root, size and left for the shingles that two similar texts (node, root, _text) may share first.

    Shingles are ordered by ``counts``, how many documents have them, rarest first.  size is the weight of the whole text, and
    left that of a shingle and all after it: texts that share none before have no more in common.
    """

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, "_text", 1 << 20):
                shingles, times, first = weighted_shingles(part.column("_text"))
                cells = shingles & np.uint64(CELLS - 1)
                owner = np.repeat(np.arange(part.num_rows), np.diff(first))
                order = np.lexsort((shingles, counts.value[cells], owner))
                upto = np.concatenate([[0], np.cumsum((times * weights.value[cells].astype(float))[order])])
                size, left = (upto[first[1:]] - upto[first[:-1]])[owner], upto[first[1:]][owner] - upto[:-1]
                early = np.flatnonzero(left >= (1 - APART) * size - ROUNDING)
                of = pa.array(owner[early])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(shingles[order][early].view(np.int64)), part.column("node").take(of), part.column("root").take(of),
                     pa.array(size[early]), pa.array(left[early])], names=["shingle", "node", "root", "size", "left"])

    return texts.select("node", "root", "_text").mapInArrow(find, "shingle long, node long, root long, size double, left double")


def with_roots(pairs: DataFrame, labels: DataFrame) -> DataFrame:
    """``pairs`` (a, b) of different classes, with a_root and b_root."""
    for side in ("a", "b"):
        roots = labels.select(F.col("node").alias(side), F.col("root").alias("known"))
        pairs = pairs.join(roots, side, "left").withColumn(f"{side}_root", F.coalesce("known", side)).drop("known")
    return pairs.where("a_root != b_root")


def joined_classes(nodes: DataFrame, rows: DataFrame, labels: DataFrame, links: DataFrame | None, weights, counts) -> DataFrame:
    """``labels`` (node, root) of ``links`` (a, b) after adding every link between ``nodes`` of different classes.

    A text first meets the likeliest members of each other class, then all that are still in another class.
    """
    roots = nodes.select("node").join(labels, "node", "left").select(F.col("node").alias("_row"), F.coalesce("root", "node").alias("root"))
    texts = rows.join(stored(roots, "roots"), "_row").withColumnRenamed("_row", "node")
    one = Window.partitionBy("shingle")
    shared = early_shingles(texts, weights, counts).withColumns({"least": F.min("root").over(one), "most": F.max("root").over(one)})
    shared = stored(shared.where("least < most").drop("least", "most"), "shared-shingles")
    # the largest class of a shingle is met by the others, but not paired with itself
    main = shared.groupBy("shingle", "root").agg(F.count("*").alias("n")).groupBy("shingle").agg(F.max(F.struct("n", "root")).alias("m"))
    shared = shared.join(main.select("shingle", F.col("m.root").alias("main")), "shingle")
    a, b = (shared.select("shingle", "main", *[F.col(c).alias(f"{side}_{c}") for c in ("node", "root", "size", "left")]) for side in "ab")
    enough = (F.col("a_size") + F.col("b_size")) * ((1 - APART) / (2 - APART)) - ROUNDING
    pairs = a.where("a_root != main").drop("main").join(b, "shingle").where(
        (F.col("a_root") != F.col("b_root")) & (F.least("a_left", "b_left") >= enough)
        & ((F.col("b_root") == F.col("main")) | (F.col("a_node") < F.col("b_node"))))
    pairs = stored(pairs.groupBy(F.least("a_node", "b_node").alias("a"), F.greatest("a_node", "b_node").alias("b")).agg(
        F.count("*").alias("n")), "candidates")
    if pairs.isEmpty():
        return labels
    wanted = pairs.select(F.explode(F.array("a", "b")).alias("_row")).distinct()
    texts = stored(rows.join(wanted, "_row").select(F.col("_row").alias("node"), "_text"), "texts")
    for last in (False, True):
        pairs = with_roots(pairs, labels)
        rank = F.row_number().over(Window.partitionBy("a", "b_root").orderBy(F.desc("n"), "b"))
        pairs = stored(pairs.select("a", "b", "n", (F.lit(last) | (rank <= LIKELY)).alias("now")), "candidates")
        found = distances(pairs.where("now").select(F.col("a").alias("pivot"), F.col("b").alias("node")), texts, weights)
        near = stored(found.where(F.col("distance") <= APART).select(F.col("pivot").alias("a"), F.col("node").alias("b")), "late-links")
        if not near.isEmpty():
            links = near if links is None else links.unionAll(near)
            labels = components(links)
        pairs = pairs.where("not now").drop("now")
        if pairs.isEmpty():
            break
    return labels


def bucket_links(nodes: DataFrame, rows: DataFrame, weights) -> DataFrame:
    """Links (a, b) between the members and the pivot of each bucket: ``nodes`` has node and keys, ``rows`` the texts by _row."""
    members = nodes.select("node", F.posexplode("keys").alias("band", "key")).select("node", F.xxhash64("band", "key").alias("key"))
    sizes = members.groupBy("key").agg(F.count("*").alias("size")).where("size > 1")
    members = stored(members.join(sizes, "key"), "buckets")
    scores = stored(members.groupBy("node").agg(F.sum("size").alias("score")), "scores")
    # the same plan at every size: the table of wanted rows grows with the documents
    wanted = scores.select(F.col("node").alias("_row")).hint("merge")
    texts = stored(rows.join(wanted, "_row").select(F.col("_row").alias("node"), "_text"), "texts")
    pivots = members.join(scores, "node").groupBy("key").agg(F.max(F.struct("score", (-F.col("node")).alias("last"))).alias("p"))
    pairs = members.join(pivots.select("key", (-F.col("p.last")).alias("pivot")), "key").where("node != pivot")
    pairs = pairs.groupBy(F.least("pivot", "node").alias("a"), F.greatest("pivot", "node").alias("b")).agg(
        F.max(F.struct("pivot", "node")).alias("p"))
    found = distances(stored(pairs.select("p.*"), "pairs"), texts, weights)
    return stored(found.where(F.col("distance") <= APART).select(F.col("pivot").alias("a"), F.col("node").alias("b")), "near")


def duplicate_classes(rows: DataFrame, text: str = "text", exact: bool = False) -> DataFrame:
    """Columns _row and root for a stored table with a unique long ``_row``.

    Rows of one class are linked by equal texts or by similarities of 0.8 or
    more, directly or through others.  root is the class's least ``_row``.
    Texts without words (and NULL) are left out: they are copies of nothing.
    ``exact`` leaves out the buckets and compares all pairs of texts that share an early shingle.
    """
    rows = rows.select("_row", F.col(text).alias("_text"))
    context = rows.sparkSession.sparkContext
    cells, n = cell_counts(rows, "_text")
    weights, counts = context.broadcast(frequency_weights(cells, n)), context.broadcast(cells)
    digests = rows.select("_row", F.md5("_text").alias("digest"))
    signed = stored(band_keys(rows, weights, "_text").join(digests, "_row"), "band-keys")
    nodes = stored(signed.groupBy("digest").agg(F.min("_row").alias("node"), F.min_by("keys", "_row").alias("keys")), "nodes")
    links = None if exact else bucket_links(nodes, rows, weights)
    labels = rows.sparkSession.createDataFrame([], "node long, root long") if exact else components(links)
    labels = joined_classes(nodes, rows, labels, links, weights, counts)
    same = signed.select("_row", "digest").join(nodes.select("digest", "node"), "digest").select("_row", "node")
    return same.join(labels, "node", "left").select("_row", F.coalesce("root", "node").alias("root"))


def numbered(docs: DataFrame) -> DataFrame:
    """``docs`` in a stored table with a unique ``_row``, so that repeated ids do not matter."""
    return stored(docs.withColumn("_row", F.monotonically_increasing_id()), "rows")


def duplicate_report(spark: SparkSession, folder: str) -> DataFrame:
    """doc_id and class_id, the least doc_id of its near-duplicate class, for every document."""
    rows = numbered(spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text"))
    ids = rows.select("_row", "doc_id").join(duplicate_classes(rows), "_row", "left").withColumn("root", F.coalesce("root", "_row"))
    ids = stored(ids, "classes")
    least = ids.groupBy("root").agg(F.min("doc_id").alias("class_id"))
    return ids.join(least, "root").select("doc_id", "class_id")


def without_duplicates(docs: DataFrame, text: str = "text") -> DataFrame:
    """One row of each near-duplicate class, all columns unchanged; rows without words all stay."""
    rows = numbered(docs.select(F.struct("*").alias("_doc"), F.col(text).alias("_text")))
    copies = stored(duplicate_classes(rows, "_text").where("_row != root").select("_row"), "copies")
    return rows.join(copies, "_row", "left_anti").select("_doc.*")
