"""Source targets against a plain loop, and the mix on odd tables.  The texts are made up for the tests."""

import pytest

from metricforge.llm.mixing import mix_report, mixed_documents

SCHEMA = "doc_id long, text string, source string, size string, target int, key string"


def targets(sizes):
    """Share by weight; whatever exceeds twice a source's size goes to the others by weight, until nothing does."""
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: (3, 1, 2)[i % 3] for i, s in enumerate(names)}
    out, left = {}, 1.5 * sum(sizes.values())
    while True:
        free = sum(weight[s] for s in names if s not in out)
        full = [s for s in names if s not in out and left * weight[s] / free > 2 * sizes[s]]
        if not full:
            return out | {s: left * weight[s] / free for s in names if s not in out}
        for s in full:
            out[s] = 2 * sizes[s]
        left = 1.5 * sum(sizes.values()) - sum(out.values())


def report(spark, folder, rows):
    spark.createDataFrame([(i, t, s, "x", 1, "k") for i, (s, t) in enumerate(rows)], SCHEMA).write.parquet(f"{folder}/documents.parquet")
    return [r.asDict() for r in mix_report(spark, str(folder)).orderBy("doc_id").collect()]


@pytest.mark.parametrize("counts", [{"a": 900, "b": 400, "c": 60, "": 30, None: 300}, {"a": 5, "b": 900, "silent": 0}, {"only": 40}, {"silent": 0}])
def test_targets_and_taken_words(spark, tmp_path, counts):
    rows = [(s, "w " * (10 + i % 7)) for s, n in counts.items() for i in range(n)] + [(s, t) for s in counts for t in (None, "", " \n")]
    found = report(spark, tmp_path, rows)
    sizes = {s: sum(len((t or "").split()) for x, t in rows if x == s) for s in counts}
    want = targets(sizes)
    assert len(found) == len(rows)
    for r, (s, t) in zip(found, rows):
        assert r["size"] == len((t or "").split()) and r["source_size"] == sizes[s] and r["taken"] in (0, r["size"], 2 * r["size"])
        assert r["target"] == pytest.approx(want[s])
    for s in counts:
        assert abs(sum(r["taken"] for r, (x, _) in zip(found, rows) if x == s) - want[s]) <= 16 + 0.02 * want[s]


def test_no_documents(spark, tmp_path):
    assert report(spark, tmp_path, []) == []


def test_mix_does_not_depend_on_the_order_of_rows(spark):
    rows = [(i % 50, "w " * (i % 9), "abc"[i % 3], "x", 1, "k") for i in range(400)]
    first, second = ([tuple(r) for r in mixed_documents(spark.createDataFrame(r, SCHEMA).repartition(n)).collect()] for r, n in ((rows, 3), (rows[::-1], 5)))
    assert first == second and len(first) > 400
