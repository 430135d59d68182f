"""Recurring phrases against a brute-force version."""

import random
import re
from collections import Counter

import pytest

from carelake.llm import phrases

DOCS = "doc_id long, lang string, text string"


def brute_force(docs, least, most, longest=5):
    """Ranked phrases per language, from (lang, text) pairs."""
    counts, totals = {}, Counter()
    for lang, text in docs:
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\n-\r]", lower):
            words = re.findall("[^ \t]+", piece)
            totals[lang or "und"] += len(words)
            for size in range(1, longest + 1):
                for at in range(len(words) - size + 1):
                    counts.setdefault(lang or "und", Counter())[tuple(words[at:at + size])] += 1
    rows = []
    for lang, f in counts.items():
        found, n = [], totals[lang]
        frequent = {p: a for p, a in f.items() if a >= least}
        covered = {(p[i:i + size], a) for p, a in frequent.items() for size in range(2, len(p)) for i in range(len(p) - size + 1)}
        for p, a in frequent.items():
            if len(p) > 1 and (p, a) not in covered:
                score, cut = min((1000 * a * n // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
                found.append((-score, -a, " ".join(p).encode(), f[p[:cut]], f[p[cut:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(found)[:most], 1):
            rows.append((lang, rank, phrase.decode(), -a, left, right, n, -score))
    return sorted(rows)


def made_up(seed, count):
    """Texts of few words that share passages, with odd separators."""
    draw = random.Random(seed)
    passage = "the Quick brown fox jumps over the lazy dog"
    docs = []
    for n in range(count):
        words = draw.choices(["a", "b", "Été", "c-d", "\x1c", "ß", "the", "fox"], k=draw.randint(0, 40))
        text = "".join(w + draw.choice([" ", " ", " ", "\t ", ". ", "\r\n", "!", "  "]) for w in words)
        docs.append((draw.choice(["en", "de", None]), text + passage * (n % 3 == 0)))
    return docs


@pytest.mark.parametrize("seed, least, most", [(1, 5, 2000), (2, 20, 7)])
def test_phrases_match_brute_force(spark, seed, least, most):
    docs = [*made_up(seed, 300), ("en", None), (None, ""), ("fr", "once only")]
    rows = spark.createDataFrame([(i, *d) for i, d in enumerate(docs)], DOCS).repartition(7)
    found = phrases.collocations(rows, least=least, most=most)
    want = brute_force(docs, least, most)
    assert len(want) > 10 and sorted(map(tuple, found.collect())) == want


def test_small_bitmaps_change_nothing(spark):
    docs = made_up(3, 200)
    rows = spark.createDataFrame([(i, *d) for i, d in enumerate(docs)], DOCS)
    found = [sorted(map(str, phrases.frequent_phrases(rows, least=8, bits=bits).collect())) for bits in (1 << 15, 1 << 26)]
    assert found[0] == found[1]


def test_phrases_of_odd_tables(spark):
    docs = spark.createDataFrame([(1, "en", "x y " * 300_000, "p"), (1, "en", None, "p")], DOCS + ", phrase string")
    found = [tuple(r) for r in phrases.collocations(docs, longest=3).collect()]
    assert found == brute_force([("en", "x y " * 300_000)], 100, 10, longest=3)
    assert phrases.collocations(docs.limit(0)).count() == 0


def test_long_texts_are_split_between_pieces():
    text = "Aa b, cc " * 50
    parts = list(phrases._tokens(text, most=20))
    assert len(parts) > 5 and all(p[-1] == b"." for p in parts)
    whole = [w for p in parts for w in p if w != b"."]
    assert whole == text.lower().replace(",", " ").encode().split()


def test_relations_reach_python_a_few_at_a_time(spark, monkeypatch):
    """A task must not hold all relations of its input at once."""
    name, seen, stored = "spark.sql.execution.arrow.maxRecordsPerBatch", {}, phrases.stored

    def watched(df, label, *limits):
        seen[label] = int(spark.conf.get(name)), *limits
        return stored(df, label, *limits)

    monkeypatch.setattr(phrases, "stored", watched)
    before = spark.conf.get(name)
    phrases.frequent_phrases(spark.createDataFrame([(1, "en", "a b c " * 9)], DOCS), longest=3, least=5)
    assert all(seen[f"{step}-{size}"][0] <= 16 for step in ("frequent", "occurrences", "phrases") for size in (2, 3))
    assert all(seen[f"occurrences-{size}"][1] <= 16 for size in (1, 2, 3))
    assert spark.conf.get(name) == before
