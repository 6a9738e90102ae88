"""Corpus operators against direct computations on small texts made up for the tests."""

import collections
import hashlib
import os
import random
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from metricforge.llm import (attention, decontamination, html_extraction, language_model, mixing, near_duplicates, personal_data,
                             quality_rules, substring_dedup, token_counts, token_output)
from metricforge.llm.components import components

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, lang string, source string, n_words long, kept string"
ODD = ["", None, " ", "\n\n", "a", "x  \n a", "a\xa0 b 　\n c", "it's 'tis I'll.'s", "a <|endoftext|>b  <|EndOfText|>", "é ̣́a", "“x” … ‘y’",
       "a b c a b c", "12,3 4.5 !?", "日本 語。", "w" * 5000]


def words(seed, n):
    r = random.Random(seed)
    return [" ".join("".join(r.choice("abcdefgh") for _ in range(r.randint(1, 6))) for _ in range(40))[:8 * n] for _ in range(1)][0] if n < 40 else \
        " ".join("".join(r.choice("abcdefgh") for _ in range(r.randint(2, 6))) for _ in range(n))


def table(spark, texts, ids=None):
    """Documents with columns whose names the operators use themselves."""
    rows = [(i, t, "en" if k % 3 else None, "s" if k % 2 else None, -1, "x") for k, (i, t) in enumerate(zip(ids or range(len(texts)), texts))]
    return spark.createDataFrame(rows, SCHEMA)


def counted(text):
    found = WORD.findall(text or "")
    triples = collections.Counter(tuple(found[i:i + 3]) for i in range(len(found) - 2))
    covered = {i + j for i in range(len(found) - 2) if triples[tuple(found[i:i + 3])] > 1 for j in range(3)}
    lines = [x for x in (text or "").split("\n") if WORD.search(x)]
    return [len(found), sum(map(len, found)), sum((text or "").count(c) for c in "#*$%&|<>"), len(lines) - len(set(lines)), len(covered)]


def test_text_counts_match_a_direct_count():
    texts = ODD + [words(1, 80) + "\n" + words(2, 10) + "\n" + words(1, 80) + "\n" + words(2, 10), "# a | b"]
    found = quality_rules.count_text(pa.array(texts))
    assert [[int(found[c][i]) for c in quality_rules.COUNTS] for i in range(len(texts))] == [counted(t) for t in texts]


def test_quality_rules_keep_usual_documents_and_all_columns(spark):
    good = [words(i, 90) for i in range(30)]
    junk = [" ".join(f"{w}###" for w in words(99, 90).split()), "too short", " ".join(["again and again"] * 40)]
    docs = table(spark, good + junk + ODD)
    kept = quality_rules.keep_good(docs)
    assert kept.columns == docs.columns
    assert sorted(r.text for r in kept.collect()) == sorted(good)
    assert quality_rules.keep_good(docs.limit(0)).count() == 0


@pytest.mark.parametrize("file", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_token_counts_equal_the_library(file):
    path = os.path.join(os.environ["TOKENIZER_DIR"], file)
    library, texts = Tokenizer.from_file(path), ODD + [words(3, 200)]
    found = token_counts.count_tokens(pa.array(texts), token_counts.Lengths(path, ([], [])))
    assert found.tolist() == [len(library.encode(t or "", add_special_tokens=False)) for t in texts]


def test_ids_of_latin_words_equal_the_library():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    r, letters = random.Random(6), [chr(c) for c in [*range(65, 91), *range(97, 123), *range(0xC0, 0x180)]] + ["e\u0301", "'", "7", "日"]
    texts = ["".join(r.choice(letters if i % 2 else letters[26:52] + letters[84:116]) for _ in range(r.randint(1, 9))) for i in range(4000)]
    ids, sizes = token_output.Ids(path).of(pa.array(texts), 1)
    want = [x.ids + [1] for x in Tokenizer.from_file(path).encode_batch(texts, add_special_tokens=False)]
    assert sizes.tolist() == list(map(len, want)) and ids.tolist() == [i for x in want for i in x]


def test_code_lengths_are_bounded_and_optimal():
    even = token_output.code_lengths(np.full(8, 5))
    assert even.tolist() == [3] * 8
    steep = token_output.code_lengths(np.array([2 ** i for i in range(30)]))
    assert steep.max() == 16 and sum(2.0 ** -steep) == 1
    assert token_output.code_lengths(np.array([1, 1, 2, 4])).tolist() == [3, 3, 2, 1]


def test_token_files_round_trip(spark, tmp_path):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    library, texts = Tokenizer.from_file(path), ODD + [words(4, 3000)]
    ids = [*range(len(texts) - 1, 0, -1), 1]  # one id twice
    token_output.write_tokens(table(spark, texts, ids), str(tmp_path / "t"), path, 1)
    rows = sorted(token_output.read_tokens(spark, str(tmp_path / "t")).collect(), key=lambda r: r.start)
    want = sorted((i, library.encode(t or "", add_special_tokens=False).ids + [1]) for i, t in zip(ids, texts))
    assert [r.doc_id for r in rows] == sorted(ids)
    assert sorted((r.doc_id, list(r.ids)) for r in rows) == want
    assert [r.start for r in rows] == np.cumsum([0] + [r.n_tokens for r in rows])[:-1].tolist()


def test_leaks_are_found_and_clean_documents_stay(spark):
    items = [words(i, n) for i, n in ((10, 45), (11, 60), (12, 300))]
    benchmark = spark.createDataFrame([(i, t) for i, t in enumerate([*items, None, "", "two words"])], "item_id long, text string")
    edited = items[2].split()
    edited[150] = "changed"
    texts = [words(20, 80) + " " + items[0] + " " + words(21, 9), items[1].upper() + "!", words(22, 400) + "\n" + " ".join(edited), words(23, 500)] + ODD
    docs = table(spark, texts)
    assert {(r.doc_id, r.item_id) for r in decontamination.find_leaks(docs, benchmark).collect()} == {(0, 0), (1, 1), (2, 2)}
    clean = decontamination.without_leaks(docs, benchmark)
    assert clean.columns == docs.columns and {r.doc_id for r in clean.collect()} == set(range(3, len(texts)))
    assert decontamination.without_leaks(docs, benchmark.limit(0)).count() == len(texts)


def test_every_fingerprint_within_the_radius_is_a_candidate():
    r = np.random.default_rng(0)
    for p in r.integers(0, 1 << 63, 200, np.uint64):
        flipped = p
        for b in r.choice(64, decontamination.RADIUS, replace=False):
            flipped ^= np.uint64(1) << np.uint64(b)
        a, b = (np.array([x]).view(np.uint8) for x in (p, flipped))
        assert any((x ^ y) in decontamination._NEAR for x, y in zip(a, b))


def test_near_duplicates_share_a_class(spark):
    base = [words(i, 200) for i in range(6)]
    near = base[0].split()
    near[50] = near[51] = "changed"
    texts = base + [" ".join(near), base[1], base[1], *ODD]
    docs = table(spark, texts, [*range(len(texts) - 1), 0])
    kept = near_duplicates.without_duplicates(docs)
    left = [r.text for r in kept.collect()]
    assert kept.columns == docs.columns
    assert sum(t in (base[0], " ".join(near)) for t in left) == 1 and left.count(base[1]) == 1
    assert all(left.count(b) == 1 for b in base[2:]) and left.count("") == 1 and left.count(None) == 1
    assert near_duplicates.without_duplicates(docs.limit(0)).count() == 0


def test_all_pairs_of_a_bucket_are_decided(spark, monkeypatch):
    # each text is an edited copy of the one before, and all meet in the same buckets
    def bucket(docs, weights, text):
        return docs.select("_row", F.array(*[F.lit(b).cast("long") for b in range(near_duplicates.BANDS)]).alias("keys"))

    monkeypatch.setattr(near_duplicates, "band_keys", bucket)
    texts = []
    for start in (words(1, 200), words(2, 200)):
        copy = start.split()
        for i in range(6):
            copy[30 * i:30 * i + 12] = [f"changed{i}"] * 12
            texts.append(" ".join(copy))
    rows = spark.createDataFrame([*enumerate(texts), (12, words(3, 200))], "_row long, text string")
    found = {r._row: r.root for r in near_duplicates.duplicate_classes(rows).collect()}
    assert found == {i: i // 6 * 6 for i in range(13)}


def test_samples_agree_as_often_as_weighted_sets_overlap():
    r = np.random.default_rng(1)
    keys = r.integers(0, 1 << 63, 300, np.uint64)
    a, b = r.choice([1.0, 1.6, 2.0], 300), r.choice([1.0, 1.6, 2.0], 300)
    a[:40], b[260:] = 1e-9, 1e-9
    sampler, first = near_duplicates.Sampler(4000), np.array([0, 300])
    agree = (sampler.samples(keys, a.astype(np.float32), first) == sampler.samples(keys, b.astype(np.float32), first)).mean()
    assert abs(agree - np.minimum(a, b).sum() / np.maximum(a, b).sum()) < 0.03


def test_samples_of_long_texts_differ():
    keys = np.random.default_rng(2).integers(0, 1 << 63, 1_000_000, np.uint64)
    found = near_duplicates.Sampler().samples(keys, np.ones(len(keys), np.float32), np.array([0, 500_000, 1_000_000]))
    assert (found[:, 0] == found[:, 1]).mean() < 0.1


def test_components_follow_chains(spark):
    links = [(i + 1, i) for i in range(10, 30)] + [(40, 50), (50, 45)]
    found = {r.node: r.root for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {i: 10 for i in range(10, 31)} | {40: 40, 50: 40, 45: 40}


def test_mix_meets_its_targets(spark):
    rows = [(i, words(i, 45 + i % 20), s) for i, s in enumerate(["a"] * 300 + ["b"] * 200 + ["c"] * 30 + [None] * 100)]
    docs = spark.createDataFrame(rows + [(i, t, "a") for i, t in enumerate(ODD)], "doc_id long, text string, source string")
    sizes = docs.selectExpr("doc_id as key", "source", "text").withColumn("size", mixing.word_count("text")).drop("text")
    found = mixing.finish_times(sizes).toPandas()
    found["taken"] = found["size"] * found["copies"]
    by = found.groupby("source", dropna=False).agg(size=("size", "sum"), target=("target", "first"), taken=("taken", "sum"))
    assert abs(by["target"].sum() - 1.5 * by["size"].sum()) < 1e-6 * by["size"].sum()
    assert (by["target"] <= 2 * by["size"] + 1e-9).all() and (abs(by["taken"] / by["target"] - 1) < 0.05).all()
    assert set(found["copies"]) <= {0, 1, 2}
    assert mixing.mixed_documents(docs).columns == docs.columns
    assert mixing.mixed_documents(docs.limit(0)).count() == 0


PATTERNS = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


def fixed_spans(text):
    for kind, pattern in PATTERNS.items():
        for m in re.finditer(pattern, text or ""):
            digits = [int(c) for c in m[0] if c.isdigit()]
            check = sum(d if i % 2 == 0 else d * 2 - 9 * (d > 4) for i, d in enumerate(reversed(digits))) % 10
            if {"email": True, "ip": kind == "ip" and all(int(p) < 256 for p in m[0].split(".")),
                    "card": 14 <= len(digits) <= 19 and check == 0, "phone": 10 <= len(digits) <= 15}[kind]:
                yield kind, m.start(), m.end()


def test_fixed_patterns_and_contexts(spark):
    # addresses, numbers and access tokens here are made up
    secrets = [hashlib.sha1(bytes([i])).hexdigest() for i in range(12)]
    texts = ["a@b.c_d@e.f x@y@z.com.é @q.r", "1.2.3.4.5.6.7.8 999.1.1.1 001.02.3.255", "4111 1111-1111 1111 2 41111111111111111",
             "𝒳 4111111111111111", "+1 (22) 333-4444-55. +12+1234567890", "5" * 20000, "1-2-3-4-1.2.3.4-5555 5555 5555 4444",
             *[f'so token = "{s}" here' for s in secrets], *["Licence, version 2.0."] * 20, *ODD]
    rows, spans = personal_data.find_personal_data(table(spark, texts))
    ids = {r._row: r.doc_id for r in rows.collect()}
    found = collections.defaultdict(set)
    for s in spans.collect():
        found[ids[s._row]].add((s.kind, s.start, s.end))
    for i, t in enumerate(texts):
        assert {s for s in found[i] if s[0] != "identifier"} == set(fixed_spans(t)), t
        assert any(s[0] == "identifier" for s in found[i]) == ("token" in (t or ""))
    assert ("identifier", 12, 52) in found[7]


def test_attention_learns_and_is_a_distribution():
    r = np.random.default_rng(2)
    ids = np.cumsum(r.choice([1, 1, 1, 7], 6000)) % 50
    given, texts, counts = np.roll(ids, 1), np.repeat(np.arange(60), 100), np.bincount(ids, minlength=attention.CLASSES)
    start = attention.new_parameters(counts)
    head, credit = attention.train(start, given[:4000], ids[:4000], texts[:4000])
    learned = attention.Attention(head | attention.votes(credit, counts))
    assert learned.score(given[4000:], ids[4000:], texts[4000:]).mean() > attention.Attention(start).score(given[4000:], ids[4000:], texts[4000:]).mean() + 1
    chances = [np.exp(learned.score(given[:9], np.append(ids[:8], c), texts[:9]))[-1] for c in range(attention.CLASSES)]
    assert abs(sum(chances) - 1) < 1e-3


def test_next_classes_are_counted_over_all_documents(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    texts = [f"{a} {b} " * 40 for a, b in zip("abcdefghijklm", "nopqrstuvwxyz")]
    docs = language_model.with_ids(spark.createDataFrame([*enumerate(texts)], "_row long, _text string"), path, 49407)
    ids, sizes = language_model.worker_ids(path).of(pa.array(texts), 49407)
    counts = np.bincount(ids, minlength=language_model.worker_ids(path).size)
    model, classes = language_model.fit(docs, counts, 49407), attention.id_classes(counts)[0]
    given, owner = language_model.sequences(ids, sizes, 49407)
    chances = attention.Attention(model).score(classes[given], classes[ids], owner)
    assert (np.bincount(owner, chances) / sizes > -2).all()  # -3.4 for a text that nothing was counted from


def test_base_line_scores(spark):
    path, texts = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), [words(i % 7, 60).title() for i in range(20)] + ODD
    found = language_model.score_texts(table(spark, texts), "doc_id % 5 = 1", path, 49407).toPandas().set_index("doc_id")
    tokens = [WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), t or "")) + [None] for t in texts]
    counts = collections.Counter(w for i, t in enumerate(tokens) if i % 5 != 1 for w in t)
    n, v = sum(counts.values()), len(counts)
    for i, t in enumerate(tokens):
        assert found.n_tokens[i] == len(t) and found.n_known[i] == sum(counts[w] > 0 for w in t) and found.train_tokens[i] == n
        assert found.base_score[i] == pytest.approx(sum(np.log10((counts[w] + 0.5) / (n + 0.5 * (v + 1))) for w in t))
    assert (found.score < 0).all()


def test_main_text_of_pages(spark):
    # pages made up for the test
    def page(i, mark=True):
        body = f"<h1>Title {i}</h1><p>{words(i, 50)} <b>bo</b>ld &amp; more</p>\n<p>End.</p>"
        tag = ("<article>", "</article>") if mark else ("<div class=main>", "</div>")
        return (f"<html><head><title>no</title><script>var a='</p>'</script></head><body><nav><ul><li><a href=x>Home</a></li></ul></nav>"
                f"<div class=\"ad\">Buy this now please do</div>{tag[0]}{body}{tag[1]}<footer>&copy; all rights are reserved by us</footer></body></html>")

    pages = spark.createDataFrame([(i, page(i), "x") for i in range(30)] + [(30, None, "x"), (31, "", "x"), (32, "<p>", "x")], "page_id long, html string, u string")
    found = {r.page_id: r for r in html_extraction.extract(pages, ["page_id"]).collect()}
    for i in range(30):
        assert found[i].text == f"Title {i} {words(i, 50)} bold & more End." and found[i].n_chars == len(found[i].text)
    assert [found[i].text for i in (30, 31, 32)] == ["", "", ""]


def removed(rows):
    first = {}
    for i, t in rows:
        b = (t or "").encode()
        for k in range(len(b) - 49):
            first[b[k:k + 50]] = min(i, first.get(b[k:k + 50], i))
    for i, t in rows:
        b = (t or "").encode()
        gone = bytearray(len(b))
        for k in range(len(b) - 49):
            if first[b[k:k + 50]] < i:
                gone[k:k + 50] = b"\1" * 50
        yield i, sum(gone), bytes(x for x, g in zip(b, gone) if not g)


def test_repeated_strings_match_a_direct_search(spark):
    r, base = random.Random(5), [words(i, 70) for i in range(8)]
    rows = [(r.randint(0, 40), a[:r.randint(0, 300)] + b[r.randint(0, 300):]) for a, b in (r.choices(base, k=2) for _ in range(60))]
    rows += [(7, "x" * 300), (8, "x" * 120), (8, "ab" * 60), (9, "ab" * 70), (50, base[0]), (51, base[0])] + [(60 + i, t) for i, t in enumerate(ODD)]
    docs = table(spark, [t for _, t in rows], [i for i, _ in rows])
    found = [(x.doc_id, x.n_removed, bytes(x.kept)) for x in substring_dedup.remove_earlier(docs).collect()]
    assert sorted(found) == sorted(removed(rows))


def test_quality_counts_take_little_text_at_once(spark, monkeypatch):
    df = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    steps, run = [], type(df).mapInArrow
    monkeypatch.setattr(type(df), "mapInArrow", lambda self, f, schema: steps.append(f) or run(self, f, schema))
    quality_rules.text_counts(df, ["doc_id"])
    texts = ["word " * 120_000] * 4
    batch = pa.RecordBatch.from_arrays([pa.array(range(4)), pa.array(texts)], names=["doc_id", "_text"])
    parts = list(steps[0]([batch]))
    assert [part.num_rows for part in parts] == [1] * 4
    assert [n for part in parts for n in part.column("n_words").to_pylist()] == [120_000] * 4
