"""Line and document deduplication against brute-force versions."""

import itertools
import random

import pytest
import xxhash
from pyspark.sql import functions as F

import corpus_pipeline
from carelake.llm import lines, simhash
from carelake.llm.components import components

DOCS = "doc_id long, text string"


def edits(a, b):
    """Word edit distance by dynamic programming."""
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        above, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            above, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, above + (x != y))
    return row[-1]


def made_up_lines(seed):
    """Random lines, some of them copies with up to two changed words."""
    draw, out = random.Random(seed), []
    for _ in range(60):
        if out and draw.random() < 0.6:
            line = draw.choice(out).split()
            for _ in range(draw.randint(0, 2)):
                at, kind = draw.randrange(len(line)), draw.choice("ird")
                line[at:at + (kind != "i")] = [] if kind == "d" else [draw.choice("abcd")]
                line = line or ["a"]
        else:
            line = draw.choices("abcdefgh", k=draw.randint(3, 12))
        out.append(" ".join(line))
    return out


def test_lines_match_brute_force(spark):
    docs = [(i, "\n".join(made_up_lines(i)[:draw])) for i, draw in enumerate((60, 20, 35, 5))]
    found = {r["doc_id"]: r for r in lines.deduplicated(spark.createDataFrame(docs, DOCS)).collect()}
    seen = []
    for doc, text in docs:
        gone = []
        for place, line in enumerate(text.split("\n")):
            parts = line.split()
            if any(edits(parts, other) <= (min(len(parts), len(other)) >= 5) for other in seen):
                gone.append(place)
            seen.append(parts)
        assert found[doc]["removed"] == gone
        assert found[doc]["text"] == "\n".join(x for i, x in enumerate(text.split("\n")) if i not in gone)


def test_lines_of_odd_rows(spark):
    rows = [(1, None, "x"), (2, "", "x"), (None, "one two three four five", "x"), (3, "one two three four five", "x"),
            (4, "One  two three\tfour FIVE\nshort one", "x"), (5, "word " * 3000, "x"), (5, "word " * 3000, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, removed string")
    found = lines.deduplicated(docs)
    assert sorted(found.columns) == ["doc_id", "n_lines", "removed", "text"]
    texts = {(r["doc_id"], r["text"] and r["text"][:30]) for r in found.collect()}
    assert texts == {(1, None), (2, ""), (None, "one two three four five"), (3, "one two three four five"),
                     (4, "short one"), (5, ("word " * 6))}
    assert lines.deduplicated(docs.limit(0)).count() == 0


def test_copies_of_short_lines(spark):
    rows = [(1, "Read more\n\nalpha"), (2, "beta\n\nread  more\n \nRead it"), (3, "Read more")]
    found = lines.deduplicated(spark.createDataFrame(rows, DOCS))
    assert {r["doc_id"]: r["text"] for r in found.collect()} == {1: "Read more\n\nalpha", 2: "beta\n\n \nRead it", 3: ""}


def test_documents_of_short_lines_outlive_a_common_line(spark):
    common = "free to use under the same terms"
    glossary = "\n".join(f"term{i} meaning{i}" for i in range(60))
    rows = [(1, common), (2, f"{glossary}\n{common}"), (3, f"term1 meaning1\n \n{common}"), (4, " "), (5, None)]
    docs = spark.createDataFrame(rows, DOCS).withColumn("n_chars", F.length("text"))
    kept = {r["doc_id"]: r["text"] for r in corpus_pipeline.line_dedup(spark, docs, "").collect()}
    assert kept == {1: common, 2: glossary, 4: " ", 5: None}


def test_lines_of_documents_that_share_an_id(spark):
    common, own = "a line that both of them hold", "a line of its own in this place"
    rows = [(1, f"{common}\nx"), (2, f"{common}\nfirst"), (2, f"{own}\nsecond"), (2, f"{own}\nsecond")]
    found = lines.deduplicated(spark.createDataFrame(rows, DOCS))
    assert sorted(r["text"] for r in found.collect()) == sorted([f"{common}\nx", "first", *[f"{own}\nsecond"] * 2])


@pytest.mark.parametrize("seed", range(5))
def test_within_one_edit(seed):
    made = [x.encode().split() for x in made_up_lines(seed)]
    for a, b in itertools.product(made[:30], made[30:]):
        assert lines.within_one_edit(a, b) == (edits(a, b) <= 1)
        if edits(a, b) <= 1:
            assert set(lines.half_keys(a)) & set(lines.half_keys(b))


def plain_fingerprint(text):
    parts = (text or "").encode().lower().split()
    shingles = [b" ".join(parts[i:i + 3]) for i in range(max(1, len(parts) - 2))] if parts else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_fingerprints_of_odd_texts():
    for text in (None, "", " \n", "One", "one two", "A b c", "é É a " * 50, "x\xa0y z w", "a b c d e f g h " * 2000):
        assert simhash.fingerprint(text) & (1 << 64) - 1 == plain_fingerprint(text)


def test_every_five_positions_hold_one_set():
    for five in itertools.combinations(range(8), 5):
        assert sum(set(q) <= set(five) for q in simhash.POSITION_SETS) == 1


def test_close_pairs_match_brute_force(spark):
    draw, prints = random.Random(4), [0, -1]
    for _ in range(40):
        base = draw.getrandbits(64)
        for bits in (0, 1, 3, 4):
            value = base
            for bit in draw.sample(range(64), bits):
                value ^= 1 << bit
            prints.append(value - ((value >> 63) << 64))
    prints = sorted(set(prints))
    expected = {(a, b) for a, b in itertools.combinations(prints, 2) if bin((a ^ b) & (1 << 64) - 1).count("1") <= 3}
    found = simhash.close_pairs(spark.createDataFrame([(p,) for p in prints], "fingerprint long"))
    assert {(r["a"], r["b"]) for r in found.collect()} == expected and len(expected) > 80


def test_components_of_a_chain_a_star_and_a_ring(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 130)] + [(200, 201), (201, 202), (202, 200)]
    random.Random(1).shuffle(links)
    found = {r["node"]: r["root"] for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {n: (0 if n < 100 else 100 if n < 200 else 200) for link in links for n in link}


def test_near_duplicates_of_odd_rows(spark):
    rows = [(7, None), (3, ""), (5, "same words in both of them"), (9, "SAME words in both of them"),
            (9, "SAME words in both of them"), (4, "something else entirely here"), (None, "same words in both of them")]
    docs = spark.createDataFrame(rows, DOCS).withColumn("component_id", F.lit("clash"))
    found = {(r["doc_id"], r["component_id"]) for r in simhash.groups(docs).collect()}
    assert found == {(7, 3), (3, 3), (5, 5), (9, 5), (4, 4), (None, 5)}
    kept = simhash.first_of_each_group(docs)
    assert kept.columns == docs.columns
    assert {r["doc_id"] for r in kept.collect()} == {3, 4, 5, None}
    assert simhash.groups(docs.limit(0)).count() == 0


def test_only_copies_go_where_documents_share_an_id(spark):
    copied, other = "the same words in both of these", "a text of its own under a used id"
    rows = [(1, copied), (1, copied), (2, copied), (2, other), (3, "nothing like it at all here"), (3, None), (4, None)]
    kept = simhash.first_of_each_group(spark.createDataFrame(rows, DOCS), distance=0)
    assert sorted(map(tuple, kept.collect()), key=str) == sorted(
        [(1, copied), (2, other), (3, "nothing like it at all here"), (3, None)], key=str)


def test_lines_within_one_edit_share_a_variant():
    some = [list(parts) for n in range(1, 5) for parts in itertools.product((b"a", b"b"), repeat=n)]
    row, keys, roles = lines.variants(some)
    found = [{} for _ in some]
    for i, key, role in zip(row.tolist(), keys.tolist(), roles.tolist()):
        found[i].setdefault(lines.ROLES[role], set()).add(key)
    for (i, a), (j, b) in itertools.combinations(enumerate(some), 2):
        shared = any(found[i][x] & found[j][y] for x, y in (("hole", "hole"), ("whole", "less"), ("less", "whole")))
        assert shared == lines.within_one_edit(a, b)


def test_a_line_of_a_million_words_is_compared(spark):
    book = [f"w{i}" for i in range(1_000_000)]
    edited = book[:500_000] + ["x"] + book[500_001:]
    docs = spark.createDataFrame([(1, " ".join(book)), (2, " ".join(edited)), (3, " ".join(book[::-1]))], "doc_id long, text string")
    assert {r.doc_id: r.removed for r in lines.deduplicated(docs).select("doc_id", "removed").collect()} == {1: [], 2: [0], 3: []}
