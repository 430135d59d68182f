"""Main text of web pages.

A page becomes a tree of its block elements. Gradient-boosted trees judge every
block by its tag, the words in its class and id, the density of text and links
below it, its depth and its siblings. The judgements are decoded over the tree,
so that nothing below a rejected block is kept. The model learns from pages
built here, whose parts are known.
"""

from __future__ import annotations

import html
import random
import re
from collections import Counter
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from carelake.llm.boosting import BoostedTrees

#: A quote opens a value only right after an equals sign.
_TOKEN = re.compile(
    r"""<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/>]*)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+)>|([^<]+|<)""", re.S)
_NAME = re.compile("/?[a-zA-Z]")
_ATTRIBUTE = re.compile(r"""(?:^|\s)(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)

#: Elements that stay part of the text around them.
INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q ruby rb rt s samp "
                   "small span strike strong sub sup time tt u var wbr".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements without text for readers; their content is skipped as it stands.
HIDDEN = frozenset("script style noscript template iframe svg math object select textarea title canvas audio video".split())
#: Elements that the start of one of the others closes.
CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
          "th": {"td", "th"}, "option": {"option"}}
#: Elements that no implied end reaches beyond.
SCOPES = frozenset("ul ol dl table body html".split())

KINDS = ["p", "h", "div", "section", "article", "main", "nav", "header", "footer", "aside", "form", "list", "li",
         "table", "body"]
_KIND = {k: i for i, k in enumerate(KINDS)} | {f"h{i}": 1 for i in range(1, 7)} | {
    "ul": KINDS.index("list"), "ol": KINDS.index("list"), "dl": KINDS.index("list"), "html": KINDS.index("body")}


class Page:
    """The block elements of a page in page order, each with its parent, and
    the pieces of text with the block they stand in."""

    def __init__(self, source: str):
        self.tags, self.marks, self.parents = ["html"], [""], [-1]
        self.owners: list[int] = []
        self.texts: list[str] = []
        self.linked: list[bool] = []
        names, nodes = ["html"], [0]  # open elements; an inline one keeps its block's node
        opened = Counter(names)
        self.parts: list[bool] = []  # whether white space goes before a piece
        links, broken, end = 0, True, len(source)
        at, match = 0, _TOKEN.match
        last = max(source.rfind(">"), source.rfind("<!--"))  # no tag starts after it
        while at < end:
            token = match(source, at) if at <= last else None
            if token is None or token[4] == "<" and _NAME.match(source, at + 1):
                # a tag that never ends is text, with all that follows
                at, text, closing, name = end, source[at:], "", None
            else:
                at, text, closing, name = token.end(), token[4], token[1], token[2]
            if text is not None:
                if broken or self.owners[-1] != nodes[-1] or self.linked[-1] != (links > 0):
                    self.owners.append(nodes[-1])
                    self.texts.append(text)
                    self.linked.append(links > 0)
                    self.parts.append(broken)
                else:
                    self.texts[-1] += text
                broken = False
                continue
            if name is None:
                continue
            name = name.lower()
            if closing:
                if opened[name] > (name == "html"):
                    while True:
                        ended = names.pop()
                        nodes.pop()
                        opened[ended] -= 1
                        links -= ended == "a"
                        broken = broken or ended not in INLINE
                        if ended == name:
                            break
                continue
            if name in HIDDEN:
                if not token[3].rstrip().endswith("/"):
                    close = re.compile(rf"</{re.escape(name)}\s*>", re.I).search(source, at)
                    at = close.end() if close else end
                continue
            if name in VOID:
                broken = broken or name in ("br", "hr")
                continue
            if name in INLINE:
                links += name == "a"
                names.append(name)
                opened[name] += 1
                nodes.append(nodes[-1])
                continue
            broken = True
            if name in ("html", "body") and opened[name]:
                continue
            closes = {x for x in CLOSES.get(name, ("p",)) if opened[x]}
            for i in range(len(names) - 1, 0, -1) if closes else ():
                if names[i] in closes:
                    links -= names[i:].count("a")
                    opened.subtract(names[i:])
                    del names[i:], nodes[i:]
                    break
                if names[i] in SCOPES:
                    break
            found = _ATTRIBUTE.findall(token[3]) if "=" in token[3] else ()
            self.tags.append(name)
            self.marks.append(" ".join(a or b or c for _, a, b, c in found).lower())
            self.parents.append(nodes[-1])
            names.append(name)
            opened[name] += 1
            nodes.append(len(self.tags) - 1)

    def text(self, kept: list[bool]) -> str:
        """The text of the kept blocks, with each run of white space as one
        space and one space between blocks."""
        out, before = [], None
        for owner, text, parted in zip(self.owners, self.texts, self.parts):
            if kept[owner]:
                out.append(" " if parted or before != owner else "")
                out.append(text)
                before = owner
            else:
                before = None
        return " ".join(html.unescape("".join(out)).split())


def _words(mark: str) -> list[str]:
    return re.findall(r"[a-z]{2,}", mark)


class Extractor:
    """Judges the blocks of pages and decodes the judgements."""

    def __init__(self, odds: dict[str, float], model: BoostedTrees | None = None):
        self.odds, self.model = odds, model
        self._mark = {"": (0.0, 0.0)}

    def _mark_odds(self, mark: str) -> tuple[float, float]:
        if mark not in self._mark:
            if len(self._mark) > 100_000:
                self._mark = {"": (0.0, 0.0)}
            known = [self.odds.get(w, 0.0) for w in _words(mark)]
            self._mark[mark] = (min(known, default=0.0), max(known, default=0.0))
        return self._mark[mark]

    def features(self, pages: list[Page]) -> np.ndarray:
        """One row per block of all pages, in order."""
        parents, marks, tags, owners, sizes, linked, stops = [], [], [], [], [], [], []
        for page in pages:
            first = len(parents)
            parents += [p + first if p >= 0 else first for p in page.parents]
            marks += page.marks
            tags += page.tags
            owners += [o + first for o in page.owners]
            sizes += map(len, page.texts)
            linked += page.linked
            stops += [t.count(".") + t.count(",") for t in page.texts]
        n, sizes = len(parents), np.array(sizes, float)
        own = np.bincount(owners, sizes, n) if owners else np.zeros(n)
        lengths = own.tolist()
        links = np.bincount(owners, sizes * np.array(linked, float), n).tolist() if owners else [0.0] * n
        ends = np.bincount(owners, stops, n).tolist() if owners else [0.0] * n
        below, depth, sibling, siblings = [1] * n, [0] * n, [0] * n, [0] * n
        judged = [self._mark_odds(m) for m in marks]
        worst, best = [m[0] for m in judged], [m[1] for m in judged]
        for i, p in enumerate(parents):
            if p != i:  # what stands on an ancestor counts for a block too
                depth[i], sibling[i] = depth[p] + 1, siblings[p]
                siblings[p] += 1
                worst[i], best[i] = min(worst[i], worst[p]), max(best[i], best[p])
        for i in range(n - 1, -1, -1):
            p = parents[i]
            if p != i:
                lengths[p] += lengths[i]
                links[p] += links[i]
                ends[p] += ends[i]
                below[p] += below[i]
        up = np.array(parents, np.int64)
        root = np.repeat(np.flatnonzero(up == np.arange(n)), [len(p.tags) for p in pages])
        lengths, below = np.array(lengths), np.array(below)
        kinds = np.array([_KIND.get(t, -1) for t in tags], np.int64)
        flags = np.eye(len(KINDS) + 1)[:, :-1][kinds]
        above = np.where((up == np.arange(n))[:, None], 0.0, flags[up])
        filled = np.maximum(lengths, 1)
        return np.column_stack([
            flags, above, judged, worst, best, depth, sibling, np.array(siblings)[up], np.log1p(lengths), np.log1p(own),
            links / filled, ends / filled, np.log1p(below), lengths / below, lengths / filled[root], lengths / filled[up]])

    @staticmethod
    def decode(parents: list[int], odds: np.ndarray) -> list[bool]:
        """The likeliest choice of blocks in which every kept block has a kept
        parent."""
        keep = (-np.logaddexp(0, -odds)).tolist()
        lost = (-np.logaddexp(0, odds)).tolist()  # the whole subtree goes
        for i in range(len(parents) - 1, 0, -1):
            lost[parents[i]] += lost[i]
            keep[parents[i]] += max(keep[i], lost[i])
        kept = [a > b for a, b in zip(keep, lost)]
        for i in range(1, len(parents)):
            kept[i] = kept[i] and kept[parents[i]]
        return kept

    def texts(self, sources: list[str | None]) -> list[str]:
        """The main text of each page; a null or empty page has none."""
        pages = [Page(s or "") for s in sources]
        odds = self.model.predict(self.features(pages)) if pages else np.zeros(0)
        out, at = [], 0
        for page in pages:
            out.append(page.text(self.decode(page.parents, odds[at:at + len(page.tags)])))
            at += len(page.tags)
        return out


#: Parts of pages: tags they come in, and words of their classes and ids.
MAIN = (["article", "main", "div", "section"], "article content post entry story main body text page single".split())
OTHERS = {
    "menu": (["nav", "ul", "div", "header"], "nav menu navbar navigation breadcrumb breadcrumbs topbar links tabs".split()),
    "header": (["header", "div"], "header masthead branding logo top".split()),
    "footer": (["footer", "div", "section"], "footer copyright legal bottom colophon imprint".split()),
    "sidebar": (["aside", "div", "section"], "sidebar aside related widget recommended popular trending rail more".split()),
    "notice": (["div", "section", "p", "aside"], "notice cookie cookies consent gdpr banner alert popup modal paywall".split()),
    "advert": (["div", "aside", "section", "p"], "ad ads advert advertisement sponsored sponsor promo promotion".split()),
    "form": (["form", "div"], "form newsletter subscribe signup login search share social".split()),
    "comments": (["section", "div", "ol", "ul"], "comments comment replies reply discussion respond disqus thread".split()),
}


def training_page(draw: random.Random) -> str:
    """A made-up page. ``data-kept`` marks the blocks of the main text."""

    def prose(least: int, most: int) -> str:
        words = ["".join(draw.choices("abcdefghilmnoprstu", k=draw.randint(2, 9))) for _ in range(draw.randint(least, most))]
        return " ".join(w + draw.choice([".", ",", "", "", "", "", ""]) for w in words) + "."

    def opened(tag: str, words: list[str], plain: float, kept: bool) -> str:
        mark = "" if draw.random() < plain else f' {draw.choice(["class", "id"])}="' + draw.choice(
            ["{}", "{}-box", "site-{}", "{} wide"]).format(draw.choice(words)) + '"'
        return f"<{tag}{mark}{' data-kept' * kept}>"

    def other(name: str) -> str:
        tags, words = OTHERS[name]
        tag = draw.choice(tags)
        links = "".join(f'<li><a href="/">{prose(1, 3)}</a></li>' for _ in range(draw.randint(2, 9)))
        inner = {"menu": links if tag in ("ul", "ol") else f"<ul>{links}</ul>",
                 "header": f"<h1>{prose(1, 4)}</h1><p>{prose(2, 6)}</p>",
                 "footer": f"{prose(2, 12)}" + draw.choice(["", f"<ul>{links}</ul>", f"<p>{prose(3, 10)}</p>"]),
                 "sidebar": draw.choice([f"<h3>{prose(1, 4)}</h3><ul>{links}</ul>", f"<h3>{prose(1, 4)}</h3><p>{prose(5, 40)}</p>"]),
                 "notice": draw.choice([prose(5, 30), f"<p>{prose(5, 30)}</p><button>{prose(1, 2)}</button>"]),
                 "advert": draw.choice([prose(3, 20), f"<p>{prose(3, 20)}</p>", f'<a href="/">{prose(3, 12)}</a>']),
                 "form": f"<label>{prose(1, 3)}</label><input><button>{prose(1, 2)}</button><p>{prose(3, 12)}</p>",
                 "comments": "".join((f"<li>{prose(4, 40)}</li>" if tag in ("ol", "ul") else
                                      f'<div class="comment"><p>{prose(4, 40)}</p></div>') for _ in range(draw.randint(1, 7)))}[name]
        if tag == "p":
            inner = prose(3, 20)
        plain = 0.0 if tag in ("div", "section", "p", "ul", "ol") else 0.6
        return opened(tag, words, plain, False) + inner + f"</{tag}>"

    blocks = [f"<h{draw.choice('112')} data-kept>{prose(2, 9)}</h1>"] * (draw.random() < 0.8)
    for _ in range(draw.choice([1, 2, 4, 8, 12, 20])):
        blocks.append(draw.choices([
            f"<p data-kept>{draw.choice(['', '<b>'])}{prose(1, 90)}</p>", f"<p data-kept>{prose(1, 4)}</p>",
            f"<h2 data-kept>{prose(1, 6)}</h2>", f"<blockquote data-kept>{prose(5, 30)}</blockquote>",
            "<ul data-kept>" + "".join(f"<li data-kept>{prose(2, 20)}</li>" for _ in range(draw.randint(1, 6))) + "</ul>",
            f"<div data-kept><p data-kept>{prose(5, 60)}</p></div>",
            f"<table data-kept><tr data-kept><td data-kept>{prose(1, 5)}</td><td data-kept>{prose(1, 5)}</td></tr></table>"],
            [12, 3, 2, 1, 1, 1, 1])[0])
    for name in draw.sample(list(OTHERS), k=draw.choice([0, 0, 1, 2])):
        blocks.insert(draw.randint(1, len(blocks)), other(name))
    tag = draw.choice(MAIN[0])
    main = opened(tag, MAIN[1], 0.5 if tag in ("article", "main") else 0.1, True) + "".join(blocks) + f"</{tag}>"
    around = [other(name) for name in draw.sample(list(OTHERS), k=draw.randint(1, 7))]
    around.insert(draw.randint(0, len(around)), main)
    inside = "".join(around)
    if draw.random() < 0.4:
        inside = f'<div{draw.choice(["", " id=wrapper", " class=container"])} data-kept>{inside}</div>'
    return f"<html data-kept><body data-kept>{inside}</body></html>"


@cache
def trained(pages: int = 400, seed: int = 7) -> Extractor:
    """The extractor fitted on ``pages`` made-up pages."""
    draw = random.Random(seed)
    sources = [training_page(draw) for _ in range(pages)]
    seen: dict[str, list[int]] = {}
    parsed, labels = [], []
    for source in sources:
        page = Page(source)
        kept = [True, *("data-kept" in m[3] for m in _TOKEN.finditer(source)
                        if m[2] and not m[1] and m[2].lower() not in INLINE | VOID | HIDDEN | {"html"})]
        for mark, label in zip(page.marks, kept):
            for word in set(_words(mark)):
                seen.setdefault(word, [0, 0])[label] += 1
        parsed.append(page)
        labels.append(kept)
    extractor = Extractor({w: float(np.log((b + 0.5) / (a + 0.5))) for w, (a, b) in seen.items()})
    x = extractor.features(parsed)
    extractor.model = BoostedTrees().fit(x, np.concatenate([np.array(k, float) for k in labels]))
    return extractor


def main_texts(pages: DataFrame) -> DataFrame:
    """(page_id, url, text, n_chars) for every row of ``pages``. A page without
    main text, an empty one and a null one have an empty text."""
    extractor = trained()

    def run(batches):
        for batch in batches:
            for lo in range(0, batch.num_rows, 500):
                part = batch.slice(lo, 500)
                texts = extractor.texts(part.column(2).to_pylist())
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), part.column(1), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())],
                    ["page_id", "url", "text", "n_chars"])

    key = pages.schema["page_id"].dataType.simpleString()
    return pages.select("page_id", "url", "html").mapInArrow(run, f"page_id {key}, url string, text string, n_chars long")
