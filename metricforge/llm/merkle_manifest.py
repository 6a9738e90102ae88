"""Merkle manifest of a dataset, with a witness for every document.

The documents of a source are the leaves of a tree in which every three
neighbours have one parent; the roots of all sources form a last tree of that
kind.  The witness of a document is the path of its siblings' digests up to the
root: whoever has it can check the document without the rest of the dataset.

Witnesses grow while leaves are appended.  A new node starts with the siblings on
its left, the open part of its run, and each later sibling extends the witnesses
of those before it.  This goes on in many tasks at once, since appends are
aligned: every block of 3 ** 7 leaves is a subtree of its own, and the roots of the
blocks are appended to the next tree in the same way.
"""

from __future__ import annotations

import hashlib

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from metricforge.llm.ordering import positions
from metricforge.llm.storage import stored

#: Children of a node, and levels of a subtree that one task builds at once.
ARITY, LEVELS = 3, 7
BLOCK = ARITY ** LEVELS

PATH = "array<struct<before: string, after: string>>"
_STEPS = pa.list_(pa.struct([("before", pa.string()), ("after", pa.string())]))


def digest(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def record_digest(*values: Column) -> Column:
    """Digest of a record: each value's UTF-8 length, a colon and the value, or - for NULL."""
    texts = [v.cast("string") for v in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


class Appender:
    """A tree of ``levels`` levels that grows leaf by leaf, with the witness of every node in it."""

    def __init__(self, levels: int):
        self.levels = levels
        self.digests, self.before, self.after, self.parents = [], [], [], []
        self.runs = [[] for _ in range(levels + 1)]

    def append(self, value: str, level: int = 0) -> None:
        node, run = len(self.digests), self.runs[level]
        self.digests.append(value)
        self.before.append("".join(self.digests[i] for i in run))
        self.after.append("")
        self.parents.append(None)
        for sibling in run:
            self.after[sibling] += value
        run.append(node)
        if len(run) == ARITY and level < self.levels:
            self.complete(level)

    def complete(self, level: int) -> None:
        run, self.runs[level] = self.runs[level], []
        for node in run:
            self.parents[node] = len(self.digests)
        self.append(digest(*[self.digests[i] for i in run]), level + 1)

    def finish(self) -> str:
        """Complete the runs that are still open, even those of one node, and return the root."""
        for level in range(self.levels):
            if self.runs[level]:
                self.complete(level)
        return self.digests[self.runs[self.levels][0]]

    def witness(self, node: int) -> list[tuple[str, str]]:
        """Siblings on the left and on the right of the node, of its parent, and so on."""
        path = []
        while self.parents[node] is not None:
            path.append((self.before[node], self.after[node]))
            node = self.parents[node]
        return path


def grow_block(block: pa.Table) -> pa.Table:
    """Append one block's leaves by position; adds path and top, the digest of the block."""
    block = block.sort_by("position")
    size, levels = block.column("size")[0].as_py(), 0
    while levels < LEVELS and ARITY ** levels < size:
        levels += 1
    tree, leaves = Appender(levels), []
    for value in block.column("digest").to_pylist():
        leaves.append(len(tree.digests))
        tree.append(value)
    top = tree.finish()
    steps = [[{"before": b, "after": a} for b, a in tree.witness(leaf)] for leaf in leaves]
    return (block.select(["tree", "position", "size", "digest", "block"])
            .append_column("path", pa.array(steps, _STEPS)).append_column("top", pa.array([top] * len(leaves))))


def witnesses(nodes: DataFrame) -> DataFrame:
    """Columns tree, position, path and root for a table of tree, position, size (of the tree) and digest."""
    nodes = nodes.select("tree", "position", "size", "digest", F.expr(f"position div {BLOCK}").alias("block"))
    grown = stored(nodes.groupBy("tree", "block").applyInArrow(
        grow_block, f"tree long, position long, size long, digest string, block long, path {PATH}, top string"), "witnesses")
    if grown.where(F.col("size") > BLOCK).isEmpty():
        return grown.select("tree", "position", "path", F.col("top").alias("root"))
    tops = grown.groupBy("tree", "block").agg(F.first("top").alias("digest"), F.ceil(F.first("size") / BLOCK).alias("size"))
    above = witnesses(tops.withColumnRenamed("block", "position"))
    above = above.select("tree", F.col("position").alias("block"), F.col("path").alias("_above"), "root")
    return grown.join(above, ["tree", "block"]).select("tree", "position", F.concat("path", "_above").alias("path"), "root")


def manifest(leaves: DataFrame, key: str = "doc_id", source: str = "source", leaf: str = "leaf") -> DataFrame:
    """Add path, subroot and root to a table that has the digest of each document.

    Sources and, within them, documents are ordered by value, NULL first, and documents with one
    key by digest.  Repeated rows are leaves of their own.  A source of one document has
    that leaf as its subroot.  An empty table gives an empty manifest.  Other columns stay.
    """
    rows = leaves.select(F.struct("*").alias("_row"), F.col(source).alias("_source"), F.col(key).alias("_key"), F.col(leaf).alias("digest"))
    rows = positions(rows, ["_source"], ["_key", "digest"])
    sources = positions(rows.select("_source").distinct(), [], ["_source"])
    sources = stored(sources.select(F.col("_source").alias("_name"), F.col("position").alias("tree"), F.col("size").alias("sources")), "sources")
    rows = stored(rows.join(sources, F.col("_source").eqNullSafe(F.col("_name"))).drop("_source", "_name", "_key"), "leaves")
    within = stored(witnesses(rows).withColumnRenamed("root", "subroot"), "source-witnesses")
    subroots = within.groupBy("tree").agg(F.first("subroot").alias("digest"))
    subroots = subroots.join(sources, "tree").select(F.lit(0).cast("long").alias("tree"), F.col("tree").alias("position"),
                                                     F.col("sources").alias("size"), "digest")
    across = witnesses(subroots).select(F.col("position").alias("tree"), F.col("path").alias("_across"), "root")
    return (rows.select("_row", "tree", "position").join(within, ["tree", "position"]).join(across, "tree")
            .select("_row.*", F.concat("path", "_across").alias("path"), "subroot", "root"))


def folded(path: Column, leaf: Column) -> Column:
    """The root that a leaf and the siblings on its path lead to."""
    return F.aggregate(path, leaf, lambda node, step: F.sha2(F.concat(step["before"], node, step["after"]), 256))


def proof_digest(path: Column) -> Column:
    """Digest of all siblings on a path, level by level and from left to right."""
    return F.sha2(F.array_join(F.transform(path, lambda step: F.concat(step["before"], step["after"])), ""), 256)
