"""Quality rules, languages, toxicity, page texts and evaluation leaks."""

import random
import time
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from carelake.llm import decontamination, html_text, language, quality, toxicity

SYLLABLES = {"xx": "ka lo mi tu ne", "yy": "ströv æsk ølm gryd fjæl", "zz": "qua zione gli eppo cchi"}


def prose(draw, lang, n):
    """Made-up text of an invented language."""
    parts = SYLLABLES[lang].split()
    return " ".join("".join(draw.choices(parts, k=draw.randint(1, 4))) for _ in range(n))


def plain_counts(text):
    """The documented counts, word by word."""
    parts = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    windows = Counter(zip(parts, parts[1:], parts[2:]))
    repeated = {i + k for i, w in enumerate(zip(parts, parts[1:], parts[2:])) if windows[w] > 1 for k in range(3)}
    own = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (len(parts), sum(map(len, parts)), sum(c in "#*$%&|<>" for c in text or ""), len(own) - len(set(own)), len(repeated))


def test_quality_counts_and_cutoffs(spark):
    draw = random.Random(2)
    clean = [prose(draw, "xx", 80) for _ in range(60)]
    odd = [None, "", " \n\t", "a b", "a b c", "a b c a b c", "x x x x x", "l one\nl one\n\nl  one\n \n", "a\x0bb\x0cc \x85 é\xa0z",
           "%$# " * 70, "w " * 40_000, "one two three four " * 30, clean[0]]
    junk = [re.sub(" ", "### $$$ ", prose(draw, "xx", 80)) for _ in range(5)]
    texts = clean + odd + junk
    docs = spark.createDataFrame([(i, t, "xx" if i % 5 else None, "s", 1) for i, t in enumerate(texts)],
                                 "doc_id long, text string, lang string, source string, kept int")
    found = {r["doc_id"]: r for r in quality.verdicts(docs).collect()}
    for i, text in enumerate(texts):
        assert tuple(found[i])[1:6] == plain_counts(text), repr((text or "")[:50])
        n, repeats = found[i]["n_words"], found[i]["n_repeat_words"]
        assert found[i]["base_failed"] == (n < 50 or 100 * repeats > 50 * n)
        assert found[i]["kept"] == (i < len(clean) or i == len(clean) + len(odd) - 1)
    kept = quality.accepted(docs)
    assert kept.columns == docs.columns and kept.count() == len(clean) + 1
    assert quality.verdicts(docs.limit(0)).count() == quality.accepted(docs.limit(0)).count() == 0


def test_small_sources_have_cutoffs_of_their_own(spark):
    draw = random.Random(8)
    rows = [("prose", prose(draw, "xx", 60)) for _ in range(600)]
    rows += [("tables", re.sub(" ", " |", prose(draw, "xx", 60))) for _ in range(100)]
    rows += [("prose", re.sub(" ", " |", prose(draw, "xx", 60))) for _ in range(5)]
    docs = spark.createDataFrame([(i, t, "xx", s) for i, (s, t) in enumerate(rows)],
                                 "doc_id long, text string, lang string, source string")
    assert {r["doc_id"] for r in quality.accepted(docs).collect()} == set(range(700))


def test_languages_of_held_out_texts(spark):
    draw = random.Random(3)
    rows = [(i, prose(draw, lang, draw.choice([8, 40, 300])), lang) for i, lang in enumerate(["xx", "yy", "zz"] * 60)]
    odd = [(900, None, "xx"), (901, "123 !?", "yy"), (902, prose(draw, "yy", 30_000), None), (902, prose(draw, "yy", 9), None)]
    docs = spark.createDataFrame(rows + odd, "doc_id long, text string, lang string")
    found = language.identified(docs, language.train(docs.where("doc_id < 90"))).collect()
    held_out = [r for r in found if 90 <= r["doc_id"] < 900]
    right = sum(r["lang_pred"] == ["xx", "yy", "zz"][r["doc_id"] % 3] for r in held_out)
    assert right >= 0.98 * len(held_out) and all(0 <= r["score"] <= 1 for r in found)
    assert [r["lang_pred"] for r in sorted(found, key=lambda r: r["doc_id"])[-4:]] == ["und", "und", "yy", "yy"]
    assert language.identified(docs.limit(1), language.train(docs.limit(0))).first()["lang_pred"] == "und"


def test_toxicity_of_held_out_texts(spark):
    # made up for the test: "vilkrug" and "snorbat" stand for insults
    draw, rows = random.Random(4), []
    for i in range(900):
        words = prose(draw, "xx", draw.choice([10, 60, 200])).split()
        for _ in range(3 * (i % 4 == 0)):
            words.insert(draw.randrange(len(words)), draw.choice(["vilkrug", "snorbat"]))
        rows.append((i, " ".join(words), int(i % 4 == 0)))
    docs = spark.createDataFrame([*rows, (1000, None, None), (1001, "", None)], "doc_id long, text string, toxic int")
    model = toxicity.train(docs.where("doc_id < 600"))
    found = {r["doc_id"]: r for r in toxicity.scored(docs, model).collect()}
    right = sum(found[i]["predicted"] == label for i, _, label in rows[600:])
    assert right >= 0.97 * 300 and found[1000]["score"] == found[1001]["score"] < 0.3
    assert toxicity.train(docs.limit(0)).score(["any"]).tolist() == [0.0]


def test_page_texts_of_unseen_pages(spark):
    draw, right = random.Random(12345), 0
    extractor = html_text.trained()
    for _ in range(100):
        source = html_text.training_page(draw)
        marked = [True, *("data-kept" in m[3] for m in html_text._TOKEN.finditer(source) if m[2] and not m[1]
                          and m[2].lower() not in html_text.INLINE | html_text.VOID | html_text.HIDDEN | {"html"})]
        right += extractor.texts([source.replace(" data-kept", "")]) == [html_text.Page(source).text(marked)]
    assert right >= 95
    pages = [(1, None), (2, ""), (3, "<p>a &lt;b&gt; <b>c</b>d &eacute;<br>e\n\n f<p>g"), (4, "a < b"), (4, "a < b"),
             (5, "<article>" + "<p>word</p>" * 20_000), (6, "<script>x</script><style>y"), (7, "<div " + "x" * 50_000)]
    found = html_text.main_texts(spark.createDataFrame(pages, "page_id long, html string").withColumn("url", F.lit("u")))
    texts = {r["page_id"]: r["text"] for r in found.collect()}
    assert [texts[i] for i in (1, 2, 3, 4, 6)] == ["", "", "a <b> cd é e f g", "a < b", ""]
    assert texts[5] == " ".join(["word"] * 20_000)


def page_text(source):
    page = html_text.Page(source)
    return page.text([True] * len(page.tags))


def test_quotes_open_values_only_after_an_equals_sign():
    assert page_text("<p title=it's>Hello you're here</p><p>too</p>") == "Hello you're here too"
    assert page_text("""<p title = "a > b" x='>' ">one</p>""") == "one"
    assert page_text('<p title="never closed>one</p>') == "one"
    assert page_text("a < b <i>c</i> <b") == "a < b c <b"


def test_broken_pages_take_linear_time():
    begin = time.process_time()
    for part in ("<b ", "<b>", "<!", "<p><div>", "</b>", "<li>", "<a x='", '<a x=">" ', "<!--", "<script"):
        html_text.Page(part * (1_000_000 // len(part)))
        assert time.process_time() - begin < 10, part
        begin = time.process_time()


def test_kept_blocks_have_kept_parents():
    draw = np.random.default_rng(1)
    for _ in range(50):
        parents = [-1, *(int(draw.integers(0, i)) for i in range(1, 9))]
        odds = draw.normal(0, 2, 9)
        best = max((sum(-np.logaddexp(0, -o if k else o) for o, k in zip(odds, kept)), kept)
                   for kept in (tuple(bool(n >> i & 1) for i in range(9)) for n in range(512))
                   if all(not kept[i] or kept[parents[i]] for i in range(1, 9)))
        assert tuple(html_text.Extractor.decode(parents, odds)) == best[1]


def plain_tiles(item, doc, least):
    """Greedy tiling by comparing every pair of places."""
    free_item, free_doc, total = [True] * len(item), [True] * len(doc), 0
    while True:
        best = (0, 0, 0)
        for i in range(len(item)):
            for j in range(len(doc)):
                n = 0
                while i + n < len(item) and j + n < len(doc) and item[i + n] == doc[j + n] and free_item[i + n] and free_doc[j + n]:
                    n += 1
                if n > best[0]:
                    best = (n, i, j)
        n, i, j = best
        if n < least:
            return total
        free_item[i:i + n] = free_doc[j:j + n] = [False] * n
        total += n


@pytest.mark.parametrize("seed", range(6))
def test_tiles_match_brute_force(seed):
    draw = np.random.default_rng(seed)
    item, noise = draw.integers(1, 200, 30), draw.integers(1, 200, 40)
    doc = np.concatenate([noise[:20], item[18:], noise[20:25], item[:12], noise[25:]])
    found = decontamination.tiles(item, doc, 3)
    assert sum(n for n, _, _ in found) == plain_tiles(item.tolist(), doc.tolist(), 3) >= 24
    assert all((item[i:i + n] == doc[j:j + n]).all() for n, i, j in found)


def test_leaks_with_small_item_ids(spark):
    docs = spark.createDataFrame([(1, "one two three four five six")], "doc_id int, text string")
    items = spark.createDataFrame([(7, "two three four five six")], "item_id int, text string")
    assert [tuple(r)[:2] for r in decontamination.leaks(docs, items).collect()] == [(1, 7)]


def test_long_texts_are_scored_in_pieces():
    draw = random.Random(3)
    texts = [" ".join(draw.choices(["awful", "nice", "day", "x1"], k=draw.randint(0, 400))) for _ in range(200)]
    for window in (1, 3):
        own = toxicity.Classifier(window).fit(texts, [int(t.count("awful") > 60) for t in texts])
        parts = [toxicity.letters(t) for t in [*texts, "", " ".join(texts)]]
        assert (own._features(parts) == own._features(parts, most=300)).all()


def test_leaks_in_any_order(spark):
    draw = random.Random(6)
    item = prose(draw, "xx", 40).split()
    around = prose(draw, "zz", 50)
    docs = [(1, f"{around} {' '.join(item)}, {around}"), (2, f"{around} {' '.join(item[20:])}. {around} {' '.join(item[:20]).upper()}"),
            (3, f"{around} {' '.join(item[:8])} {around}"), (4, None), (5, ""), (6, around), (6, around)]
    docs = spark.createDataFrame(docs, "doc_id long, text string").withColumn("item_id", F.lit("clash"))
    items = spark.createDataFrame([(10, " ".join(item)), (11, None), (12, "too short"), (13, " ".join(item))], "item_id long, text string")
    for block in (8_000_000, 10):
        found = {(r["doc_id"], r["item_id"]): r["coverage"] for r in decontamination.leaks(docs, items, block_chars=block).collect()}
        assert found == {(d, i): 1.0 for d in (1, 2) for i in (10, 13)}
    kept = decontamination.without_leaks(docs, items)
    assert kept.columns == docs.columns and sorted(r["doc_id"] for r in kept.collect()) == [3, 4, 5, 6, 6]
    assert decontamination.leaks(docs, items.limit(0)).count() == decontamination.leaks(docs.limit(0), items).count() == 0
