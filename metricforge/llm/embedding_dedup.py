"""Near-duplicate vectors by a pigeonhole join over subspaces.

Two unit vectors of cosine 0.9 have a squared distance of 0.2.  After a rotation,
their coordinates are split into blocks, and each block has a budget, its
share of 0.2.  A pair within 0.2 must be within budget in one block at
least, so joining each block by range finds every pair.  Candidates are then
verified on the whole vectors.

For each block, vectors are ordered by its leading coordinate and cut into chunks.
Two chunks are compared if their ranges of that coordinate come within reach.
The rotation follows the principal axes, dealt out in turn, so every block leads with a
wide one.  A task compares two chunks and returns one row for each linked vector, its
number of links and the least vector that it reaches there.  A large group
of near copies thus costs products of matrices, but no table of its pairs.

A pair may be within budget in several blocks.  It counts in the one where it
uses the least share.  That is decided on rotated coordinates rounded to
whole numbers, whose distances are exact in any task.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metricforge.llm.components import components
from metricforge.llm.ordering import positions
from metricforge.llm.storage import stored

SIMILAR = 0.9
BLOCKS = 4
#: Least number of vectors in a chunk, and how many of them are compared with such a chunk at a time.
CHUNK, STRIPE = 8192, 512
#: Chunks that a block is cut into while none has more than MOST components.  Every chunk is sent to all
#: within its reach, so what is sent grows with the number of chunks.
CHUNKS, MOST = 6, 1 << 22
#: Steps that a rotated coordinate of 1 is rounded to.  Sums of their products stay exact in 32-bit floats.
SCALE = 1024
#: Vectors whose principal axes give the rotation.  Any rotation finds the same pairs; this one skips more chunks.
SAMPLE = 4096


@dataclass
class Rotation:
    """basis: columns are the axes, block after block.  cuts: first column of each block and the end.  within: the greatest squared distance in a block, in steps."""

    basis: np.ndarray
    cuts: np.ndarray
    within: np.ndarray


def rotation_for(units: np.ndarray, similar: float) -> Rotation:
    values, axes = np.linalg.eigh(units.T @ units / len(units))
    by_size, blocks = np.argsort(-values), min(BLOCKS, len(values))
    dealt = [by_size[b::blocks] for b in range(blocks)]
    share = np.array([max(values[d].sum(), 1e-3) for d in dealt])
    sizes = np.array([len(d) for d in dealt])
    # rounding moves a vector by half the square root of a block's size at most; one step is for the products
    reach = SCALE * np.sqrt((2 - 2 * similar) * share / share.sum()) + np.sqrt(sizes) + 1
    return Rotation(axes[:, np.concatenate(dealt)], np.concatenate([[0], np.cumsum(sizes)]), reach ** 2)


def chunk_size(vectors: int, components: int) -> int:
    return max(1, min(max(CHUNK, -(-vectors // CHUNKS)), MOST // components))


def unit_rows(values: np.ndarray) -> np.ndarray:
    values = values.astype(np.float64)
    values /= np.abs(values).max(1, keepdims=True)
    return values / np.linalg.norm(values, axis=1, keepdims=True)


def packed(rows: np.ndarray) -> pa.Array:
    return pa.array([r.tobytes() for r in np.ascontiguousarray(rows)], pa.binary())


def joined_labels(labels: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Least index of each component after linking a with b; ``labels`` has those of the links before."""
    while True:
        x, y = labels[a], labels[b]
        if (x == y).all():
            return labels
        np.minimum.at(labels, np.maximum(x, y), np.minimum(x, y))
        while (labels[labels] != labels).any():
            labels = labels[labels]


def lifted(steps: np.ndarray, cuts: np.ndarray, left: bool) -> list[np.ndarray]:
    """For each block, rows whose products with those of the other side are minus the squared distances."""
    out = []
    for b in range(len(cuts) - 1):
        x = steps[:, cuts[b]:cuts[b + 1]].astype(np.float32)
        norm, one = (x ** 2).sum(1, keepdims=True), np.ones((len(x), 1), np.float32)
        out.append(np.hstack([2 * x, -norm, -one]) if left else np.hstack([x, one, norm]))
    return out


def links_between(first: tuple, second: tuple, same: bool, block: int, rotation: Rotation, similar: float) -> tuple[np.ndarray, np.ndarray]:
    """Number of links and least linked index of both chunks' vectors, for pairs that count in ``block``.

    A chunk is its unit vectors and their rotated steps.  If both are the ``same`` chunk, indexes run over one.
    """
    (u, p), (v, q) = first, second
    left, right = lifted(p, rotation.cuts, True), lifted(q, rotation.cuts, False)
    shift = 0 if same else len(u)
    counts, labels = np.zeros(shift + len(v), np.int64), np.arange(shift + len(v))
    stripe = max(1, min(STRIPE, STRIPE * CHUNK // max(1, len(v))))
    for start in range(0, len(u), stripe):
        near = left[block][start:start + stripe] @ right[block].T >= -rotation.within[block]
        i = np.flatnonzero(near.any(1)) + start
        j = np.flatnonzero(near.any(0))
        linked = near[np.ix_(i - start, j)] & (u[i] @ v[j].T >= similar)
        if same:
            linked &= i[:, None] < j
        i, j = (index[side] for index, side in zip((i, j), np.nonzero(linked)))
        for some in range(0, len(i), 1 << 20):
            a, b = i[some:some + (1 << 20)], j[some:some + (1 << 20)]
            used = np.stack([-np.einsum("nd,nd->n", left[k][a], right[k][b], dtype=np.float64) / w for k, w in enumerate(rotation.within)])
            here = used.argmin(0) == block
            a, b = a[here], b[here] + shift
            counts += np.bincount(a, minlength=len(counts)) + np.bincount(b, minlength=len(counts))
            labels = joined_labels(labels, a, b)
    return counts, labels


def valid_vectors(rows: DataFrame, vector: str) -> DataFrame:
    """_row and _vector of the vectors that can have links."""
    x = F.col(vector)
    finite = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf"))) & F.exists(x, lambda v: v != 0)
    found = rows.select("_row", x.alias("_vector")).where(finite)
    most = found.groupBy(F.size("_vector").alias("n")).count().orderBy(F.desc("count"), F.desc("n")).first()
    return found.where(F.size("_vector") == (most["n"] if most else 0))


def vector_links(rows: DataFrame, vector: str = "embedding", similar: float = SIMILAR) -> DataFrame:
    """Columns _row, n_links and root of the linked vectors of a stored table with a unique long ``_row``.

    root is the least _row that a vector reaches over links.  Vectors that are NULL, zero or have NULL or
    non-finite components have no links, nor have those of another length than most.
    Equal vectors are linked.
    """
    spark, vectors = rows.sparkSession, valid_vectors(rows, vector)
    sample = vectors.orderBy(F.xxhash64("_row")).limit(SAMPLE).select("_vector").toArrow().column(0).to_pylist()
    if not sample:
        return spark.createDataFrame([], "_row long, n_links long, root long")
    rotation = rotation_for(unit_rows(np.array(sample)), similar)
    kind = np.float32 if dict(vectors.dtypes)["_vector"] == "array<float>" else np.float64
    blocks = len(rotation.within)

    def rotate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                values = batch.column("_vector").flatten().to_numpy(zero_copy_only=False).reshape(batch.num_rows, -1).astype(kind)
                steps = np.rint(unit_rows(values) @ rotation.basis * SCALE).astype(np.int16)
                leads = pa.array(list(steps[:, rotation.cuts[:-1]].astype(np.int32)), pa.list_(pa.int32()))
                yield pa.RecordBatch.from_arrays([batch.column("_row"), packed(values), packed(steps), leads], names=["_row", "vector", "steps", "leads"])

    def pack(chunk: pa.Table) -> pa.Table:
        lead, join = chunk.column("lead").to_numpy(), lambda c: b"".join(chunk.column(c).to_pylist())
        return pa.table({"block": chunk.column("block")[:1], "chunk": chunk.column("chunk")[:1], "low": [lead.min()], "high": [lead.max()],
                         "ids": [chunk.column("_row").to_numpy().tobytes()], "vectors": [join("vector")], "steps": [join("steps")]})

    def compare(sides: pa.Table) -> pa.Table:
        chunks = {}
        for r in sides.to_pylist():
            ids = np.frombuffer(r["ids"], np.int64)
            chunks[r["chunk"]] = (ids, unit_rows(np.frombuffer(r["vectors"], kind).reshape(len(ids), -1)),
                                  np.frombuffer(r["steps"], np.int16).reshape(len(ids), -1))
        first, second, same = chunks[r["a"]], chunks[r["b"]], r["a"] == r["b"]
        counts, labels = links_between(first[1:], second[1:], same, r["block"], rotation, similar)
        ids, linked = first[0] if same else np.concatenate([first[0], second[0]]), np.flatnonzero(counts)
        return pa.table({"_row": ids[linked], "other": ids[labels[linked]], "n": counts[linked]})

    rotated = stored(vectors.mapInArrow(rotate, "_row long, vector binary, steps binary, leads array<int>"), "rotated")
    size = chunk_size(rotated.count(), len(rotation.basis))
    leads = positions(rotated.select("_row", F.posexplode("leads").alias("block", "lead")), ["block"], ["lead", "_row"])
    chunks = leads.select("_row", "block", "lead", F.expr(f"position div {size}").alias("chunk")).join(rotated.drop("leads"), "_row")
    chunks = stored(chunks.groupBy("block", "chunk").applyInArrow(
        pack, "block int, chunk long, low int, high int, ids binary, vectors binary, steps binary"), "chunks")
    reach = F.element_at(F.array(*[F.lit(float(w) ** 0.5) for w in rotation.within]), F.col("block") + 1)
    # chunks are numbered by their leading coordinate, so those within reach of one follow it without a gap
    lows = chunks.groupBy("block").agg(F.sort_array(F.collect_list("low")).alias("lows"))
    last = F.size(F.filter("lows", lambda low: low <= F.col("high") + reach)) - 1
    tiles = chunks.select("block", "chunk", "high").join(lows, "block").select(
        "block", F.col("chunk").alias("a"), F.explode(F.sequence(F.col("chunk"), last.cast("long"))).alias("b"))
    sides = tiles.withColumn("chunk", F.explode(F.array_distinct(F.array("a", "b")))).join(chunks.drop("low", "high"), ["block", "chunk"])
    found = stored(sides.groupBy("block", "a", "b").applyInArrow(compare, "_row long, other long, n long"), "vector-links")
    roots = components(found.where("_row != other").select(F.col("_row").alias("a"), F.col("other").alias("b")))
    links = found.groupBy("_row").agg(F.sum("n").alias("n_links"))
    return links.join(roots.withColumnRenamed("node", "_row"), "_row")


def embedding_report(spark: SparkSession, folder: str) -> DataFrame:
    """For every vector: its direct links, the least vec_id that it reaches over links, and whether that is itself."""
    rows = stored(spark.read.parquet(f"{folder}/embeddings.parquet").select("vec_id", "embedding")
                  .withColumn("_row", F.monotonically_increasing_id()), "vectors")
    found = stored(rows.select("_row", "vec_id").join(vector_links(rows), "_row", "left").withColumn("root", F.coalesce("root", "_row")), "vector-classes")
    least = found.groupBy("root").agg(F.min("vec_id").alias("component_id"))
    return found.join(least, "root").select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), "component_id",
                                            F.col("vec_id").eqNullSafe(F.col("component_id")).alias("kept"))
