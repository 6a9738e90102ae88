"""Manifest and witnesses against a tree built level by level from small rows made up for the tests."""

import hashlib

from pyspark.sql import functions as F

from metricforge.llm.merkle_manifest import ARITY, BLOCK, folded, manifest, proof_digest, record_digest


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def root_of(level):
    while len(level) > 1:
        level = [digest(*level[i:i + ARITY]) for i in range(0, len(level), ARITY)]
    return level[0]


def leaves(spark, counts):
    """Counts of documents by source, with columns whose names the manifest uses itself."""
    rows = [(1000 * k + i, s, digest(str(s), str(i)), "x", -1) for k, (s, n) in enumerate(counts.items()) for i in range(n)]
    return spark.createDataFrame(rows, "doc_id long, source string, leaf string, digest string, position long").repartition(5)


def test_roots_and_witnesses(spark):
    counts = {None: 1, "": 2, "a": 3, "b": 4, "z": BLOCK + 1, "é": 30}
    found = manifest(leaves(spark, counts))
    assert found.columns == ["doc_id", "source", "leaf", "digest", "position", "path", "subroot", "root"]
    rows = found.withColumns({"again": folded(F.col("path"), F.col("leaf")), "forged": folded(F.col("path"), F.lit("0" * 64))}).collect()
    subroots = {s: root_of([digest(str(s), str(i)) for i in range(n)]) for s, n in counts.items()}
    root = root_of(list(subroots.values()))
    assert len(rows) == sum(counts.values()) and {(r.source, r.subroot) for r in rows} == set(subroots.items())
    assert all(r.root == r.again == root and r.forged != root for r in rows)
    # the lone leaf of NULL has the subroots of "" and "a" beside it, then the other half of the last level
    lone = next(r for r in rows if r.source is None)
    assert [tuple(s) for s in lone.path] == [("", subroots[""] + subroots["a"]), ("", digest(*list(subroots.values())[3:]))]


def test_repeated_rows_and_empty_table(spark):
    one = leaves(spark, {"a": 5})
    twice = manifest(one.unionAll(one)).collect()
    assert len(twice) == 10 and len({r.root for r in twice}) == 1
    assert manifest(one.limit(0)).count() == 0
    alone = manifest(one.limit(1)).select("leaf", "subroot", "root", proof_digest(F.col("path")).alias("proof")).first()
    assert alone.leaf == alone.subroot == alone.root and alone.proof == digest("")


def test_record_digest_tells_null_from_empty(spark):
    rows = spark.createDataFrame([(1, None), (1, ""), (1, "é\n"), (None, "-")], "a long, b string")
    found = [r[0] for r in rows.select(record_digest(F.col("a"), F.col("b"))).collect()]
    assert found == [digest("1:1-"), digest("1:10:"), digest("1:13:é\n"), digest("-1:-")]
