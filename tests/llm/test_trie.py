"""The conversation trie against a brute-force version."""

import hashlib
import random

import pytest

from carelake.llm import trie

TURNS = "conv_id long, turn long, role string, text string"


def brute_force(conversations):
    """Nodes by prefix, from {conv_id: [(role, text), ...]}."""
    members = {}
    for conv, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members.setdefault(tuple(turns[:depth]), []).append(conv)
    rows = set()
    for prefix, own in members.items():
        below = [p for p in members if p[:len(prefix)] == prefix]
        ends = ",".join(str(c) for c in sorted(c for c in own if len(conversations[c]) == len(prefix)))
        inner = {p[:-1] for p in members if p}
        rows.add((min(own), len(prefix), min(members[prefix[:-1]]) if prefix else None, len(own),
                  sum(len(p) == len(prefix) + 1 for p in below), sum(p not in inner for p in below),
                  sum((len(members[p]) - 1) * len(p[-1][1]) for p in below if p), hashlib.sha256(ends.encode()).hexdigest()))
    return rows


def made_up(seed, count):
    """Random short conversations that often start alike; one is very common."""
    draw = random.Random(seed)
    found = {}
    for conv in range(count):
        turns = [(draw.choice(["user", "bot"]), draw.choice(["", "a", "béé", "cc "])) for _ in range(draw.randint(0, 6))]
        if conv % 3 == 0:
            turns = [("user", "hello"), ("bot", "hi there")] * 3
        if conv % 3 == 1:
            turns = [("user", "hello"), ("bot", "hi there")] + turns
        found[conv * 7] = turns
    return found


@pytest.mark.parametrize("seed, count, partitions", [(1, 400, 8), (2, 60, 31), (3, 9, 5), (4, 1, 3), (5, 250, 1)])
def test_trie_matches_brute_force(spark, seed, count, partitions):
    conversations = made_up(seed, count)
    rows = [(c, n, *turn) for c, turns in conversations.items() for n, turn in enumerate(turns)]
    before = {k: spark.conf.get(k) for k in ("spark.sql.shuffle.partitions", "spark.sql.adaptive.enabled")}
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    spark.conf.set("spark.sql.adaptive.enabled", "false")  # keeps small partitions apart
    try:
        ids = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
        found = trie.nodes(spark.createDataFrame(rows, TURNS), ids).collect()
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    assert len(found) == len({tuple(r) for r in found})
    assert {tuple(r) for r in found} == brute_force(conversations)


def test_trie_of_odd_rows(spark):
    long_text = "word " * 200_000
    rows = [(1, 1, "user", "b", "x"), (1, None, None, None, "x"), (1, None, "", "", "x"), (2, 0, "", "", "x"),
            (2, 5, None, "", "x"), (2, 9, "user", "b", None), (None, 1, "user", "lost", "x"), (3, 1, "user", long_text, "x"),
            (3, 1, "user", long_text, "x")]
    turns = spark.createDataFrame(rows, TURNS + ", key string").withColumnRenamed("key", "path")
    found = {tuple(r) for r in trie.nodes(turns).collect()}
    same = [("", ""), ("", ""), ("user", "b")]
    assert found == brute_force({1: same, 2: same, 3: [("user", long_text)] * 2})
    assert trie.nodes(turns.limit(0)).count() == 0
