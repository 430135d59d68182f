"""Finds evaluation items inside training documents by greedy string tiling.

Short runs of words shared by a document and an item are the seeds. For every
pair with a seed, the longest common runs are marked again and again, never
overlapping, until none of the least length is left. The part of the item that
the runs cover is the measure, so a passage is found in any order of its parts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
_ALNUM = bytes(c if c >= 128 or chr(c).isalnum() else 32 for c in range(256))


def words(text: str | None) -> list[bytes]:
    """Lower-case words without ASCII punctuation, as UTF-8."""
    return (text or "").lower().encode("utf-8", "replace").translate(_ALNUM).split()


def run_hashes(ids: np.ndarray, size: int) -> np.ndarray:
    """Karp-Rabin hashes of all runs of ``size`` ids, modulo 2 ** 64."""
    if len(ids) < size:
        return np.zeros(0, np.uint64)
    up, down = np.full(len(ids), _BASE), np.full(len(ids), _INVERSE)
    up[0] = down[0] = 1
    total = np.cumsum((ids.astype(np.uint64) + np.uint64(1)) * np.cumprod(down), dtype=np.uint64)
    runs = total[size - 1:].copy()
    runs[1:] -= total[:-size]
    return runs * np.cumprod(up)[:len(runs)]


def _matches(item: np.ndarray, doc: np.ndarray, free_item: np.ndarray, free_doc: np.ndarray,
             size: int) -> list[tuple[int, int, int]]:
    """Maximal unmarked common runs of at least ``size`` ids: (length, place in
    the item, place in the document)."""
    def open_runs(ids: np.ndarray, free: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        taken = np.concatenate([[0], np.cumsum(~free)])
        starts = np.flatnonzero(taken[size:] == taken[:-size]) if len(ids) >= size else np.zeros(0, np.int64)
        return starts, run_hashes(ids, size)[starts]

    a, a_hash = open_runs(item, free_item)
    b, b_hash = open_runs(doc, free_doc)
    order = np.argsort(a_hash, kind="stable")
    low, high = np.searchsorted(a_hash[order], b_hash, "left"), np.searchsorted(a_hash[order], b_hash, "right")
    found, done = [], set()
    for k in np.flatnonzero(high > low).tolist():
        for i in a[order[low[k]:high[k]]].tolist():
            j = int(b[k])
            if (i - 1, j - 1) in done:  # inside the run that began one id earlier
                done.add((i, j))
                continue
            n, most = 0, min(len(item) - i, len(doc) - j)
            while n < most and item[i + n] == doc[j + n] and free_item[i + n] and free_doc[j + n]:
                n += 1
            if n >= size:
                found.append((n, i, j))
                done.add((i, j))
    return found


def tiles(item: np.ndarray, doc: np.ndarray, least: int = 5) -> list[tuple[int, int, int]]:
    """Non-overlapping common runs, longest first: (length, place in the item,
    place in the document). Ties go to the earlier place."""
    free_item, free_doc = np.ones(len(item), bool), np.ones(len(doc), bool)
    found, size = [], max(least, len(item))
    while size >= least:
        open_matches = _matches(item, doc, free_item, free_doc, size)
        while open_matches:
            for n, i, j in sorted(open_matches, key=lambda m: (-m[0], m[1], m[2])):
                if free_item[i:i + n].all() and free_doc[j:j + n].all():
                    free_item[i:i + n] = free_doc[j:j + n] = False
                    found.append((n, i, j))
            open_matches = _matches(item, doc, free_item, free_doc, size)
        size = size // 2 if size > 2 * least else least if size > least else 0
    return found


class Items:
    """A block of evaluation items, with the hashes of their seeds."""

    def __init__(self, items: list[tuple[object, str | None]], least: int = 5):
        self.least, self.keys = least, [key for key, _ in items]
        parts = [words(text) for _, text in items]
        self.vocabulary = {w: i for i, w in enumerate(dict.fromkeys(w for p in parts for w in p), 1)}
        self.ids = [np.array([self.vocabulary[w] for w in p], np.int64) for p in parts]
        seeds = [np.unique(run_hashes(ids, least)) for ids in self.ids]
        own = np.repeat(np.arange(len(seeds)), [len(s) for s in seeds])
        flat = np.concatenate([np.zeros(0, np.uint64), *seeds])
        order = np.argsort(flat, kind="stable")
        self.seeds, self.owners = flat[order], own[order]

    def found_in(self, texts: list[str | None], threshold: float) -> Iterator[tuple[int, int, float, int]]:
        """(text, item, coverage, tiles) of the items covered by at least
        ``threshold``. All texts are searched for seeds at once."""
        known = self.vocabulary.get
        parts = [[known(w, 0) for w in words(text)] + [0] for text in texts]
        ends = np.cumsum([len(p) for p in parts])
        ids = np.array([i for p in parts for i in p], np.int64)
        strangers = np.concatenate([[0], np.cumsum(ids == 0)])
        starts = np.flatnonzero(strangers[self.least:] == strangers[:-self.least])
        hashes = np.zeros(len(starts), np.uint64)
        weight = np.uint64(1)
        for k in range(self.least):
            hashes += (ids[starts + k].astype(np.uint64) + np.uint64(1)) * weight
            weight = np.multiply(weight, _INVERSE, dtype=np.uint64)
        low, high = np.searchsorted(self.seeds, hashes, "left"), np.searchsorted(self.seeds, hashes, "right")
        pairs = {(doc, item) for doc, a, b in zip(
            np.searchsorted(ends, starts, "right")[high > low].tolist(), low[high > low].tolist(),
            high[high > low].tolist()) for item in self.owners[a:b].tolist()}
        for doc, item in sorted(pairs):
            marked = tiles(self.ids[item], np.array(parts[doc], np.int64), self.least)
            coverage = sum(n for n, _, _ in marked) / len(self.ids[item])
            if coverage >= threshold:
                yield doc, item, coverage, len(marked)


def _blocks(benchmark: DataFrame, most: int) -> Iterator[list[tuple[object, str | None]]]:
    block, size = [], 0
    for row in benchmark.select("item_id", "text").toLocalIterator():
        block.append((row[0], row[1]))
        size += len(row[1] or "")
        if size >= most:
            yield block
            block, size = [], 0
    yield block


def leaks(docs: DataFrame, benchmark: DataFrame, threshold: float = 0.5, least: int = 5,
          block_chars: int = 8_000_000) -> DataFrame:
    """(doc_id, item_id, coverage, tiles) for every document that holds at
    least ``threshold`` of an item in common runs of ``least`` words or more.

    Items go to the tasks in blocks of about ``block_chars`` characters, each
    compared with all documents; documents are not shuffled. Items with fewer
    than ``least`` words, and null texts on either side, match nothing.
    """
    key, item_key = (t.schema[c].dataType.simpleString() for t, c in ((docs, "doc_id"), (benchmark, "item_id")))
    kind = to_arrow_type(benchmark.schema["item_id"].dataType)
    schema = f"doc_id {key}, item_id {item_key}, coverage double, tiles int"
    found = None
    for block in _blocks(benchmark, block_chars):
        items = Items(block, least)

        def run(batches, items=items):
            for batch in batches:
                for lo in range(0, batch.num_rows, 1000):
                    part = batch.slice(lo, 1000)
                    rows = list(items.found_in(part.column(1).to_pylist(), threshold))
                    if rows:
                        yield pa.RecordBatch.from_arrays(
                            [part.column(0).take(pa.array([r[0] for r in rows])),
                             pa.array([items.keys[r[1]] for r in rows], kind),
                             pa.array([r[2] for r in rows]), pa.array([r[3] for r in rows], pa.int32())],
                            ["doc_id", "item_id", "coverage", "tiles"])

        part = docs.select("doc_id", "text").mapInArrow(run, schema)
        found = part if found is None else found.union(part)
    return found


def without_leaks(docs: DataFrame, benchmark: DataFrame, threshold: float = 0.5) -> DataFrame:
    """``docs`` without the documents that hold an evaluation item."""
    leaked = leaks(docs, benchmark, threshold).select(F.col("doc_id").alias("_leaked")).distinct()
    return docs.join(leaked, docs["doc_id"] == leaked["_leaked"], "left_anti")
