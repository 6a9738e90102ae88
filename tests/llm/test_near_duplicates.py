"""Near-duplicate classes of a large group against a comparison of all pairs.  The texts are made up for the tests."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from metricforge.llm import near_duplicates
from metricforge.llm.near_duplicates import LEAST, RARE, duplicate_classes
from metricforge.llm.components import components

SCHEMA = "_row long, text string"


def edited(words, r, times):
    words = list(words)
    for _ in range(times):
        words[r.randrange(len(words))] = f"w{r.randrange(10 ** 6)}"
    return words


def similarities(texts):
    """Weighted similarity of all pairs; a shingle weighs less the more texts have it."""
    found = [{tuple(t[i:i + 5]) for i in range(len(t) - 4)} for t in texts]
    place = {s: i for i, s in enumerate(set().union(*found))}
    has = np.zeros((len(texts), len(place)), np.float32)
    for row, own in zip(has, found):
        row[[place[s] for s in own]] = 1
    weights = 1 - (1 - LEAST) * np.log(np.clip(has.mean(0), RARE, 1) / RARE) / np.log(1 / RARE)
    both, total = (has * weights) @ has.T, has @ weights
    return both / (total[:, None] + total - both)


def pairs(similar):
    return [(i, j) for i, j in np.argwhere(np.triu(similar, 1)).tolist()]


@pytest.mark.parametrize("exact", [False, True])
def test_copies_of_copies_in_a_large_group(spark, exact):
    """700 copies of one text with 1 to 8 edits, and edited copies of these copies: all meet in the same buckets."""
    r = random.Random(8)
    first = [f"v{i}" for i in range(170)]
    texts = [first]
    for _ in range(700 if not exact else 150):
        texts.append(edited(first if r.random() < 0.7 else r.choice(texts), r, r.randint(1, 8)))
    alike = similarities(texts)
    links = pairs(alike >= 0.81)
    found = {x._row: x.root for x in duplicate_classes(spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], SCHEMA), exact=exact).collect()}
    recall = sum(found[i] == found[j] for i, j in links) / len(links)
    assert recall >= (0.999 if exact else 0.97), recall
    # no class holds texts that only a chain of weaker similarities connects
    near = pairs(alike >= 0.79)
    loose = {x.node: x.root for x in components(spark.createDataFrame(near, "a long, b long")).collect()}
    assert all(loose.get(i, i) == loose.get(root, root) for i, root in found.items())


def test_pairs_in_a_large_bucket_are_linked(spark, monkeypatch):
    """50 pairs of similar texts share every band, so no split separates them and few of them are ever pivots."""
    def bucket(docs, weights, text):
        return docs.select("_row", F.array(*[F.lit(b).cast("long") for b in range(near_duplicates.BANDS)]).alias("keys"))

    monkeypatch.setattr(near_duplicates, "band_keys", bucket)
    r, texts = random.Random(3), []
    for i in range(50):
        words = [f"v{i}_{j}" for j in range(100)]
        texts += [words, edited(words, r, 1)]
    rows = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], SCHEMA)
    assert {x._row: x.root for x in duplicate_classes(rows).collect()} == {i: i // 2 * 2 for i in range(100)}


def test_similar_texts_without_a_common_bucket_are_linked(spark, monkeypatch):
    """Every text has buckets of its own, as two similar ones have now and then by chance."""
    def bucket(docs, weights, text):
        return docs.select("_row", F.array(*[F.col("_row") for _ in range(near_duplicates.BANDS)]).alias("keys"))

    monkeypatch.setattr(near_duplicates, "band_keys", bucket)
    r, texts = random.Random(4), []
    for i in range(30):
        words = [f"v{i}_{j}" for j in range(100)]
        texts += [words, edited(words, r, 1)]
    rows = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], SCHEMA)
    assert {x._row: x.root for x in duplicate_classes(rows).collect()} == {i: i // 2 * 2 for i in range(60)}
