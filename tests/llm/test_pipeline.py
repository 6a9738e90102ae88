"""All stages of the corpus pipeline on a small table.  The texts are made up for the test."""

import random

from pyspark.sql import functions as F

import corpus_pipeline
from metricforge.llm import near_duplicates


def prose(seed, n=90):
    r = random.Random(seed)
    return " ".join("".join(r.choice("abcdefgh") for _ in range(r.randint(2, 6))) for _ in range(n))


def test_copies_leaks_and_junk_go_and_clean_documents_stay(spark, tmp_path):
    leaked = prose(500, 50)
    texts = [prose(i) for i in range(40)] + [prose(0), prose(1) + " more", prose(60, 60) + " " + leaked, "too short", "", None]
    rows = [(i, t, "en" if i % 5 else None, "ab"[i % 2], len(t or "")) for i, t in enumerate(texts)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, leaked)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    found = {r.doc_id for r in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    assert not found & {42, 43, 44, 45}
    assert not {0, 40} <= found and not {1, 41} <= found and len(found) >= 30


def test_one_of_each_pair_stays_in_a_large_bucket(spark, tmp_path, monkeypatch):
    def bucket(docs, weights, text):
        return docs.select("_row", F.array(*[F.lit(b).cast("long") for b in range(near_duplicates.BANDS)]).alias("keys"))

    monkeypatch.setattr(near_duplicates, "band_keys", bucket)
    texts = [t for i in range(40) for t in (prose(i), prose(i) + " more")]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(1)
    left = [r.doc_id // 2 for r in corpus_pipeline.near_duplicates(spark, docs, str(tmp_path)).collect()]
    assert sorted(left) == list(range(40))
