"""Prefix trie of conversations: which beginnings they share, and what sharing them saves.

A conversation is the path of its turns.  Paths are dealt out by ranges of their
order, so that nearly every node of the trie, with all below it, lies in one
range.  Only the prefixes on which two neighbouring ranges meet do not.  They form a
skeleton, a small trie that every task gets.  A task builds the nodes of its
range from sorted paths and finishes all but those of the skeleton, for which
it returns partial sums.  Those are then added up and carried to the root.

Each turn takes 24 bytes of a path.  The skeleton has at most one path for each range;
a range has about 8 MB of paths, more only if one conversation alone has.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from metricforge.llm.storage import stored

#: A turn in a path: 16 bytes of its digest, then the length of its text.
STEP = 24
RANGE_BYTES = 8 << 20

EMPTY = hashlib.sha256(b"").hexdigest()
COLUMNS = "conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long"


@dataclass
class Skeleton:
    """A trie of path steps; node 0 is the root, and parents come before their children."""

    children: list[dict[bytes, int]] = field(default_factory=lambda: [{}])
    parents: list[int] = field(default_factory=lambda: [-1])
    depths: list[int] = field(default_factory=lambda: [0])
    sizes: list[int] = field(default_factory=lambda: [0])

    def add(self, path: bytes) -> None:
        node = 0
        for i in range(0, len(path), STEP):
            step = path[i:i + STEP]
            if step not in self.children[node]:
                self.children[node][step] = len(self.parents)
                self.parents.append(node)
                self.children.append({})
                self.depths.append(i // STEP + 1)
                self.sizes.append(text_size(step))
            node = self.children[node][step]


def text_size(step: bytes) -> int:
    return int.from_bytes(step[16:], "big")


def shared(a: bytes, b: bytes) -> int:
    """Bytes of the steps that both paths begin with."""
    end = min(len(a), len(b))
    if a[:end] == b[:end]:
        return end
    low, high = 0, end // STEP  # the first `low` steps are equal, the first `high` are not
    while high - low > 1:
        middle = (low + high) // 2
        if a[low * STEP:middle * STEP] == b[low * STEP:middle * STEP]:
            low = middle
        else:
            high = middle
    return low * STEP


def conversation_paths(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Columns conv_id and path.  ``conversations`` names those without turns as well."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    name = F.sha2(F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text), 256)
    step = F.concat(F.substring(name, 1, 32), F.lpad(F.hex(F.octet_length(text)), 16, "0"))
    steps = turns.select("conv_id", F.struct("turn", step.alias("step")).alias("at"))
    if conversations is not None:
        steps = steps.unionByName(conversations.select("conv_id"), allowMissingColumns=True)
    ordered = F.sort_array(F.collect_list("at"))
    return (steps.where("conv_id is not null").groupBy("conv_id").agg(ordered.alias("steps"))
            .select("conv_id", F.unhex(F.array_join("steps.step", "")).alias("path")))


def skeleton_of(ranges: DataFrame) -> Skeleton:
    """The prefixes on which the last path of a range and the first one of the next agree."""
    found, last = Skeleton(), None
    for r in ranges.groupBy("part").agg(F.min("path").alias("first"), F.max("path").alias("last")).orderBy("part").toLocalIterator():
        first = bytes(r["first"])
        if last is not None:
            found.add(first[:shared(last, first)])
        last = bytes(r["last"])
    return found


class Nodes:
    """The trie of one range, built from paths in order.  Children come after their parents."""

    def __init__(self, skeleton: Skeleton):
        self.skeleton = skeleton
        self.parent, self.depth, self.size, self.place, self.ends = [-1], [0], [0], [0], [[]]

    def build(self, paths: list[bytes], ids: list[int]) -> None:
        before, branch = b"", [0]  # the nodes from the root to the path before
        for path, conv in zip(paths, ids):
            same = shared(before, path)
            del branch[same // STEP + 1:]
            for i in range(same, len(path), STEP):
                step, place = path[i:i + STEP], self.place[branch[-1]]
                self.parent.append(branch[-1])
                self.depth.append(i // STEP + 1)
                self.size.append(text_size(step))
                self.place.append(-1 if place < 0 else self.skeleton.children[place].get(step, -1))
                self.ends.append([])
                branch.append(len(self.parent) - 1)
            self.ends[branch[-1]].append(conv)
            before = path

    def table(self, part: int) -> pa.Table:
        """One row for each node.  Sums of a skeleton node leave out the skeleton nodes below it."""
        n = len(self.parent)
        convs, least = [len(e) for e in self.ends], [e[0] if e else None for e in self.ends]
        children, leaves, saved = [0] * n, [0] * n, [0] * n
        for i in range(n - 1, 0, -1):
            if self.place[i] >= 0:
                continue
            up = self.parent[i]
            leaves[i] = leaves[i] or 1
            saved[i] += (convs[i] - 1) * self.size[i]
            convs[up] += convs[i]
            least[up] = least[i] if least[up] is None else min(least[up], least[i])
            children[up] += 1
            leaves[up] += leaves[i]
            saved[up] += saved[i]
        local = [p if p >= 0 else None for p in self.place]
        above = [self.place[p] if p >= 0 and self.place[i] < 0 and self.place[p] >= 0 else None for i, p in enumerate(self.parent)]
        hashes = [None if p is not None else id_digest(e) for p, e in zip(local, self.ends)]
        packed = [np.array(e, np.int64).tobytes() if p is not None and e else None for p, e in zip(local, self.ends)]
        return pa.table({
            "part": pa.array([part] * n, pa.int32()), "place": pa.array(local, pa.int32()), "above": pa.array(above, pa.int32()),
            "conv_id": pa.array(least, pa.int64()), "depth": pa.array(self.depth, pa.int64()),
            "parent_conv_id": pa.array([least[p] if p >= 0 else None for p in self.parent], pa.int64()),
            "n_convs": pa.array(convs, pa.int64()), "n_children": pa.array(children, pa.int64()), "n_leaves": pa.array(leaves, pa.int64()),
            "saved_tokens": pa.array(saved, pa.int64()), "ends_sha256": pa.array(hashes, pa.string()), "ends": pa.array(packed, pa.binary())})


def id_digest(ids: list[int]) -> str:
    return hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest() if ids else EMPTY


def digest_ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Digest of the ids of each skeleton node, whose rows come one after the other and in order of ids."""
    place, state = None, None

    def finished() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([place], pa.int32()), pa.array([state.hexdigest()])], names=["place", "ends_sha256"])

    for batch in batches:
        for at, ends in zip(batch.column("place").to_pylist(), batch.column("ends")):
            text = ",".join(map(str, np.frombuffer(ends.as_buffer(), np.int64).tolist()))
            if at == place:
                state.update(b",")
            else:
                if state is not None:
                    yield finished()
                place, state = at, hashlib.sha256()
            state.update(text.encode())
    if state is not None:
        yield finished()


def carried_up(sums: dict[int, list], skeleton: Skeleton) -> list[tuple]:
    """Rows of the skeleton's nodes from their own sums (least id, conversations, children, leaves, saved)."""
    for i in range(len(skeleton.parents) - 1, -1, -1):
        own = sums[i]
        own[3] = own[3] or 1
        own[4] += (own[1] - 1) * skeleton.sizes[i]
        if i:
            up = sums[skeleton.parents[i]]
            up[0] = own[0] if up[0] is None else min(up[0], own[0])
            up[1], up[2], up[3], up[4] = up[1] + own[1], up[2] + 1, up[3] + own[3], up[4] + own[4]
    return [(i, sums[i][0], skeleton.depths[i], sums[p][0] if p >= 0 else None, *sums[i][1:]) for i, p in enumerate(skeleton.parents)]


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row for each distinct beginning of a conversation, from the empty one on.

    ``turns`` has conv_id, turn, role and text; turns are ordered by turn, NULL first, those of one
    number by digest.  NULL as role or text is empty, rows without conv_id are left out, and
    repeated rows are turns of their own.  Without conversations there is no row.

    conv_id: the least id of the conversations that begin so; with depth, the number of turns, it
    names the node.  parent_conv_id: that of the node one turn shorter.  n_convs: the number of these conversations.
    n_children, n_leaves: nodes one turn longer, and nodes without such, in the node's
    subtree.  saved_tokens: bytes of text in the subtree that are not stored again if nodes are
    stored once.  ends_sha256: digest of the ids, ascending and joined by commas, of the
    conversations that end here.
    """
    spark = turns.sparkSession
    paths = stored(conversation_paths(turns, conversations), "paths")
    total = paths.agg(F.sum(F.length("path") + 8)).first()[0]
    if total is None:
        return spark.createDataFrame([], COLUMNS + ", ends_sha256 string")
    parts = max(int(spark.conf.get("spark.sql.shuffle.partitions")), total // RANGE_BYTES + 1)
    ranges = stored(paths.repartitionByRange(parts, "path", "conv_id").withColumn("part", F.spark_partition_id()), "path-ranges")
    skeleton = skeleton_of(ranges)
    sent = spark.sparkContext.broadcast(skeleton)

    def build(part: pa.Table) -> pa.Table:
        part = part.sort_by([("path", "ascending"), ("conv_id", "ascending")])
        nodes = Nodes(sent.value)
        nodes.build(part.column("path").to_pylist(), part.column("conv_id").to_pylist())
        return nodes.table(part.column("part")[0].as_py())

    nodes = stored(ranges.groupBy("part").applyInArrow(
        build, f"part int, place int, above int, {COLUMNS}, ends_sha256 string, ends binary"), "nodes")
    of_skeleton = nodes.where("place is not null")
    sums = of_skeleton.groupBy("place").agg(F.min("conv_id"), *[F.sum(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")])
    rows = carried_up({r[0]: list(r[1:]) for r in sums.toLocalIterator()}, skeleton)
    upper = spark.createDataFrame(rows, f"place int, {COLUMNS}")
    ends = (of_skeleton.where("ends is not null").select("place", "part", "ends").repartition("place")
            .sortWithinPartitions("place", "part").mapInArrow(digest_ends, "place int, ends_sha256 string"))
    names = [c.split()[0] for c in COLUMNS.split(", ")] + ["ends_sha256"]
    whole = upper.join(ends, "place", "left").withColumn("ends_sha256", F.coalesce("ends_sha256", F.lit(EMPTY))).select(*names)
    parents = upper.select(F.col("place").alias("above"), F.col("conv_id").alias("_parent"))
    lower = nodes.where("place is null").join(parents, "above", "left").withColumn("parent_conv_id", F.coalesce("_parent", "parent_conv_id"))
    return whole.unionByName(lower.select(*names))
