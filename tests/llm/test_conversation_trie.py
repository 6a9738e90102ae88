"""The prefix trie against a direct count.  All chat turns here are made up for the tests."""

import hashlib
import random

from metricforge.llm.conversation_trie import prefix_trie, shared

SCHEMA = "conv_id long, turn long, role string, text string, depth int, path string"


def direct(conversations):
    members, children, leaves, saved = {}, {}, {}, {}
    for conv, path in conversations.items():
        for d in range(len(path) + 1):
            members.setdefault(path[:d], []).append(conv)
            if d:
                children.setdefault(path[:d - 1], set()).add(path[:d])
    for p in sorted(members, key=len, reverse=True):
        below = children.get(p, ())
        leaves[p] = sum(leaves[q] for q in below) or 1
        saved[p] = sum(saved[q] for q in below) + ((len(members[p]) - 1) * len(p[-1][1].encode()) if p else 0)
    return {(min(m), len(p), min(members[p[:-1]]) if p else None, len(m), len(children.get(p, ())), leaves[p], saved[p],
             hashlib.sha256(",".join(str(c) for c in sorted(m) if len(conversations[c]) == len(p)).encode()).hexdigest())
            for p, m in members.items()}


def rows_of(conversations):
    rows = [(c, i - 1 if i else None, role or None, text or None, 7, "x") for c, path in conversations.items() for i, (role, text) in enumerate(path)]
    random.Random(1).shuffle(rows)
    return rows


def check(spark, conversations):
    found = prefix_trie(spark.createDataFrame(rows_of(conversations), SCHEMA), spark.createDataFrame([(c,) for c in conversations], "conv_id long"))
    rows = [tuple(r) for r in found.collect()]
    assert len(rows) == len(set(rows)) and set(rows) == direct(conversations)


def test_shared_beginnings_copies_and_long_conversations(spark):
    r = random.Random(3)
    turns = [("user", "hi"), ("assistant", "hello"), ("user", ""), ("", "é" * 3), ("user", "w " * 5000)]
    conversations = {c: tuple(r.choice(turns) for _ in range(r.randint(0, 5))) for c in range(300)}
    conversations |= {c: (turns[0], turns[1]) for c in range(1000, 1900)}  # one conversation, far more often than all others
    conversations |= {c: tuple(turns[i % 2] for i in range(700 + c % 3)) for c in range(2000, 2012)}
    check(spark, conversations)


def test_few_and_no_conversations(spark):
    check(spark, {5: (("user", "a"),)})
    check(spark, {5: (), 6: ()})
    empty = spark.createDataFrame([], SCHEMA)
    assert prefix_trie(empty).count() == 0 and prefix_trie(spark.createDataFrame([(None, 1, "user", "a", 1, "x")], SCHEMA)).count() == 0


def test_repeated_rows_and_equal_turns(spark):
    rows = [(1, 0, "user", "a", 1, "x")] * 2 + [(2, 0, "user", "a", 1, "x"), (2, 0, "user", "a", 1, "x"), (2, 1, "user", "b", 1, "x")]
    found = {(r.conv_id, r.depth): r.n_convs for r in prefix_trie(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert found == {(1, 0): 2, (1, 1): 2, (1, 2): 2, (2, 3): 1}


def test_shared_steps():
    a = bytes(range(240))
    assert shared(a, a) == 240 and shared(a, a[:120]) == 120 and shared(b"", a) == 0
    for at in range(240):
        b = bytearray(a)
        b[at] ^= 1
        assert shared(a, bytes(b)) == at // 24 * 24
