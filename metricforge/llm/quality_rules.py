"""Quality rules whose limits follow each language and source.

A document is measured by counts over its words and lines.  For every
(language, source) group, mergeable quantile sketches of these measures give
the limits: a document goes when a measure lies far outside what is usual in
its own group.  Sketches are merged map-side first, so a source that holds a
third of all rows costs no more than a small one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metricforge.llm.storage import stored
from metricforge.llm.text_arrays import (SPACE, Runs, mixed, repeated, run_hashes, runs, shingle_hashes, sums,
                                          text_bytes, text_slices)

#: Measures of a document as SQL, and the least spread that counts as unusual.
MEASURES = {
    "symbols": ("n_symbols / n_words", 0.04),
    "repeats": ("n_repeat_words / n_words", 0.08),
    "lines": ("n_dup_lines / n_lines", 0.1),
    "length": ("word_chars / n_words", 0.6),
}
#: How many spreads above the median of its group a document may lie.
SPREADS = 5.0
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
EXTRA = ["n_lines"]
SYMBOLS = np.zeros(256, bool)
SYMBOLS[list(b"#*$%&|<>")] = True
_NEWLINE = np.zeros(256, bool)
_NEWLINE[10] = True


def count_text(column: pa.Array) -> dict[str, np.ndarray]:
    """The counts of ``COUNTS`` and the non-empty lines of each text of an Arrow column."""
    data, offsets = text_bytes(column)
    words, lines = runs(data, offsets), runs(data, offsets, _NEWLINE)
    code_points = (data & 0xC0) != 0x80
    hashes = run_hashes(words)
    triples, first = shingle_hashes(hashes, words.first, 3)
    owner = np.repeat(np.arange(len(offsets) - 1), np.diff(first)).astype(np.uint64)
    twice = np.flatnonzero(repeated(mixed(triples + mixed(owner + np.uint64(1)))))
    covered = np.zeros(len(hashes) + 2, bool)
    # a triple starts as many words after its text's first word as it has triples before it
    at = twice - first[owner[twice].astype(np.int64)] + words.first[owner[twice].astype(np.int64)]
    for i in range(3):
        covered[at + i] = True
    return {
        "n_words": words.counts,
        "word_chars": sums(code_points & ~SPACE[data], offsets),
        "n_symbols": sums(SYMBOLS[data], offsets),
        "n_dup_lines": _repeated_lines(data, lines),
        "n_repeat_words": sums(covered[:len(hashes)], words.first),
        "n_lines": lines.counts,
    }


def _repeated_lines(data: np.ndarray, lines: Runs) -> np.ndarray:
    """Lines with a word that are equal to an earlier line of their text."""
    n = len(lines.first) - 1
    if not len(lines.starts):
        return np.zeros(n, np.int64)
    has_word = np.add.reduceat(~SPACE[lines.data], lines.offsets[:-1]) > 0
    owner = lines.owner()[has_word]
    keys = np.stack([owner.astype(np.uint64), run_hashes(lines)[has_word]], 1)
    distinct = np.unique(keys, axis=0)[:, 0].astype(np.int64)
    return np.bincount(owner, minlength=n) - np.bincount(distinct, minlength=n)


def text_counts(docs: DataFrame, keep: list[str], text: str = "text") -> DataFrame:
    """Columns ``keep`` of ``docs`` with the counts of each whole text (NULL: no words)."""
    schema = docs.select(*keep).schema
    for c in COUNTS + EXTRA:
        schema = schema.add(c, "long")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, "_text", 1 << 20):
                found = count_text(part.column("_text"))
                columns = [part.column(i) for i in range(len(keep))]
                yield pa.RecordBatch.from_arrays(columns + [pa.array(found[c], pa.int64()) for c in COUNTS + EXTRA],
                                                 names=keep + COUNTS + EXTRA)

    return docs.select(*keep, F.col(text).alias("_text")).mapInArrow(count, schema)


def judge(counts: DataFrame) -> DataFrame:
    """Add ``base_failed`` and ``kept`` to a stored table of counts with ``_lang`` and ``_source``.

    ``base_failed``: fewer than 50 words, or over half of them in repeated
    triples.  ``kept``: not so, and each measure at most ``SPREADS`` spreads
    above the median of the document's group.  The spread is the distance from
    the median to the third quartile, or the measure's least spread if that is
    more.  NULL languages and sources form groups of their own.
    """
    measured = counts.where("n_words > 0").select("_lang", "_source", *[F.expr(e).alias(m) for m, (e, _) in MEASURES.items()])
    quartiles = measured.groupBy("_lang", "_source").agg(
        *[F.percentile_approx(m, [0.5, 0.75], 10_000).alias(m) for m in MEASURES])
    limits = stored(quartiles.select(
        F.col("_lang").alias("_l"), F.col("_source").alias("_s"),
        *[(F.col(m)[0] + SPREADS * F.greatest(F.col(m)[1] - F.col(m)[0], F.lit(least))).alias(f"_most_{m}")
          for m, (_, least) in MEASURES.items()]), "quality-limits")
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    usual = F.lit(True)
    for m, (e, _) in MEASURES.items():
        usual = usual & (F.expr(e) <= F.col(f"_most_{m}"))
    same = F.col("_lang").eqNullSafe(F.col("_l")) & F.col("_source").eqNullSafe(F.col("_s"))
    return (counts.join(limits, same, "left").withColumn("base_failed", failed)
            .withColumn("kept", F.when(failed, False).otherwise(usual))
            .drop("_l", "_s", *[f"_most_{m}" for m in MEASURES]))


def quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """One row per document: its counts, ``base_failed`` and ``kept``."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    docs = docs.select("doc_id", "text", F.col("lang").alias("_lang"), F.col("source").alias("_source"))
    counts = stored(text_counts(docs, ["doc_id", "_lang", "_source"]), "quality-counts")
    return judge(counts).select("doc_id", *COUNTS, "base_failed", "kept")


def keep_good(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` (with ``text``, ``lang`` and ``source``) that the rules keep, all columns unchanged.

    Texts that are NULL, empty or under 50 words go.
    """
    rows = docs.select(F.struct("*").alias("_row"), "text", F.col("lang").alias("_lang"), F.col("source").alias("_source"))
    counts = stored(text_counts(rows, ["_row", "_lang", "_source"]), "quality-rows")
    return judge(counts).where("kept").select("_row.*")
