"""Vector links against a comparison of all pairs."""

import numpy as np
import pytest

from metricforge.llm import embedding_dedup
from metricforge.llm.embedding_dedup import embedding_report


def direct(vectors):
    """n_links, component_id and kept by id, from all pairs; ``vectors`` are valid or None."""
    ids = sorted(vectors)
    units = np.array([np.zeros(12) if vectors[i] is None else np.array(vectors[i]) / np.linalg.norm(vectors[i]) for i in ids])
    near = units @ units.T >= 0.9
    np.fill_diagonal(near, False)
    least = np.array(ids)
    for _ in ids:
        least = np.array([min([least[i], *least[near[i]]]) for i in range(len(ids))])
    return {i: (int(n), int(c), i == c) for i, n, c in zip(ids, near.sum(1), least)}


def written(spark, folder, rows, kind="float"):
    spark.createDataFrame(rows, f"vec_id long, embedding array<{kind}>, steps int").repartition(4).write.parquet(f"{folder}/embeddings.parquet")
    return {r.vec_id: tuple(r)[1:] for r in embedding_report(spark, folder).collect()}


@pytest.mark.parametrize("kind", ["float", "double"])
def test_links_equal_all_pairs(spark, tmp_path, monkeypatch, kind):
    monkeypatch.setattr(embedding_dedup, "CHUNK", 60)
    monkeypatch.setattr(embedding_dedup, "STRIPE", 16)
    r = np.random.default_rng(5)
    vectors = [r.normal(size=12) for _ in range(250)]
    walk = r.normal(size=12)
    for _ in range(60):  # a chain: neighbours are linked, its ends are not
        walk = walk + r.normal(size=12) * 0.12 * np.linalg.norm(walk)
        vectors.append(walk)
    vectors += [vectors[0] + r.normal(size=12) * 0.05 for _ in range(120)] + [vectors[1]] * 5 + [vectors[1] * 1000, vectors[1] * 1e-30]
    # values that 32-bit floats hold, so that both types have the same vectors
    vectors = dict(enumerate(np.array(vectors).astype(np.float32).astype(float).tolist()))
    odd = {900: None, 901: [0.0] * 12, 902: [None] + [1.0] * 11, 903: [float("nan")] + [1.0] * 11, 904: [float("inf")] + [1.0] * 11, 905: [], 906: [1.0]}
    found = written(spark, str(tmp_path), [(i, v, 1) for i, v in (vectors | odd).items()], kind)
    assert found == direct(vectors | dict.fromkeys(odd))


def test_no_vectors(spark, tmp_path):
    assert written(spark, str(tmp_path / "a"), []) == {}
    assert written(spark, str(tmp_path / "b"), [(1, None, 1), (2, [0.0], 1)]) == {1: (0, 1, True), 2: (0, 2, True)}


def test_repeated_rows_link_with_each_other(spark, tmp_path):
    spark.createDataFrame([(7, [1.0, 0.0])] * 3, "vec_id long, embedding array<double>").write.parquet(f"{tmp_path}/embeddings.parquet")
    assert [tuple(r) for r in embedding_report(spark, str(tmp_path)).collect()] == [(7, 2, 7, True)] * 3


def test_number_of_chunks_does_not_grow_with_the_table():
    """Each chunk is sent to all within its reach, so many small chunks would fill the disks."""
    assert [-(-n // embedding_dedup.chunk_size(n, 64)) for n in (1000, 50_000, 100_000, 390_000)] == [1, 6, 6, 6]
    assert embedding_dedup.chunk_size(10 ** 7, 1024) == 4096
