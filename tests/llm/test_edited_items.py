"""Edited benchmark items against a comparison with every window.  The texts are made up for the tests."""

import collections
import random

import pyarrow as pa
import pytest

from metricforge.llm.decontamination import Items, leak_report


def prose(r, n):
    return [f"w{r.randrange(5000)}" for _ in range(n)]


def shingles(words):
    return collections.Counter(tuple(words[i:i + 5]) for i in range(len(words) - 4))


def best_similarity(text, item):
    """Highest similarity of the item with a window of its own length."""
    want, best = shingles(item), 0.0
    for i in range(max(1, len(text) - len(item) + 1)):
        both = (shingles(text[i:i + len(item)]) & want).total()
        best = max(best, both / (2 * (len(item) - 4) - both))
    return best


def edited(r, item):
    """Other words in one place or in several, or words left out."""
    out, kind = list(item), r.random()
    if kind < 0.5:
        n, at = r.randint(1, max(1, len(item) // 9)), r.randrange(len(item))
        out[at:at + n] = prose(r, len(out[at:at + n]))
    elif kind < 0.8:
        for _ in range(r.randint(1, max(1, len(item) // 45))):
            out[r.randrange(len(out))] = "other"
    else:
        del out[r.randrange(len(out))]
    return out


def test_edited_items_are_found_in_every_band_of_similarity():
    r = random.Random(4)
    items = [prose(r, r.randint(20, 200)) for _ in range(500)]
    texts = [prose(r, r.randint(0, 40)) + edited(r, item) + prose(r, r.randint(0, 40)) for item in items]
    found = Items([" ".join(i) for i in items]).find(pa.array([" ".join(t) for t in texts]))
    bands = collections.defaultdict(list)
    for i, (text, item) in enumerate(zip(texts, items)):
        alike = best_similarity(text, item)
        if alike >= 0.8:
            bands[min(int(alike * 20), 18)].append((i, i) in found)
        elif len(text) >= len(item):
            assert (i, i) not in found
    assert len(bands) >= 3 and all(len(b) > 20 for b in bands.values())
    assert all(sum(b) / len(b) >= 0.95 for b in bands.values()), {k: sum(b) / len(b) for k, b in bands.items()}


def test_an_edit_counts_alike_if_items_share_a_passage():
    r = random.Random(5)
    passage = prose(r, 90)
    items = [passage + prose(r, 10) for _ in range(12)]
    text = prose(r, 30) + items[3] + prose(r, 30)
    text[60] = "other"
    found = Items([" ".join(i) for i in items]).find(pa.array([" ".join(text)]))
    assert (0, 3) in found


@pytest.mark.parametrize("documents, items", [([], ["a b c d e f"]), (["a b c d e f"], []), (["x A, b c (d) e. F!", None, "", "a b c"] * 2, ["a b c d e f", None, "", "x"])])
def test_report_of_odd_tables(spark, tmp_path, documents, items):
    spark.createDataFrame([(i % 4, t, 1) for i, t in enumerate(documents)], "doc_id long, text string, at_word int").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([*enumerate(items)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    found = [tuple(r) for r in leak_report(spark, str(tmp_path)).collect()]
    assert found == ([(0, 0, 1.0, 1)] * 2 if len(documents) > 1 else [])
