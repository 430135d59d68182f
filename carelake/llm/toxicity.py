"""Toxicity by compression distance.

Two zstandard dictionaries hold the words that tell toxic from ordinary
documents and the most frequent ordinary ones. Every window of a text is
compressed with both; windows that the toxic dictionary shortens by enough
bytes count as hits. A logistic model over the hits per byte threshold,
calibrated on documents that the dictionaries were not built from, turns them
into a probability.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelake.llm.compression import Dictionary, letters, sampled

#: Bytes that the toxic dictionary must save for a window to count.
THRESHOLDS = (2, 3, 4, 5, 6)


def _telling(words: list[set[bytes]], toxic: np.ndarray, least: float) -> tuple[list[bytes], list[bytes]]:
    """Words typical of toxic documents by the likelihood ratio of their
    document frequencies, weakest first, and the frequent ordinary words."""
    seen = [Counter(), Counter()]
    for own, label in zip(words, toxic.tolist()):
        seen[label].update(own)
    n = [max(1, len(toxic) - int(toxic.sum())), max(1, int(toxic.sum()))]

    def fit(k: int, of: int, p: float) -> float:
        return (k and k * math.log(p)) + (of - k and (of - k) * math.log(1 - p))

    gains = []
    for word, k in seen[1].items():
        other = seen[0][word]
        if k * n[0] > other * n[1]:
            p = (k + other) / (n[0] + n[1])
            gain = (fit(k, n[1], k / n[1]) + fit(other, n[0], other / n[0]) - fit(k, n[1], p) - fit(other, n[0], p))
            if gain > least:
                gains.append((gain, word))
    chosen = [word for _, word in sorted(gains)]
    skip = set(chosen)
    return chosen, [w for w, _ in sorted(seen[0].items(), key=lambda x: (-x[1], x[0])) if w not in skip]


def _cut(text: bytes, window: int, most: int) -> Iterator[bytes]:
    """The text's words in pieces of about ``most`` bytes and whole windows."""
    while len(text) > most:
        spaces = np.flatnonzero(np.frombuffer(text, np.uint8, most) == 32)
        whole = len(spaces) // window * window
        at = int(spaces[whole - 1]) if whole else text.find(b" ", most)
        if at < 0:
            break
        yield text[:at]
        text = text[at + 1:]
    yield text


class Classifier:
    """Scores of texts; fitted on texts with labels 0 or 1."""

    def __init__(self, window: int = 1, toxic_bytes: int = 8192, ordinary_bytes: int = 4096):
        self.window, self.toxic_bytes, self.ordinary_bytes = window, toxic_bytes, ordinary_bytes
        self.dictionaries: list[Dictionary] = []

    def fit(self, texts: list[str | None], labels: list[int], steps: int = 60) -> Classifier:
        toxic = np.array(labels, np.int64)
        if not len(toxic) or toxic.min() == toxic.max():
            self.constant = float(toxic.mean()) if len(toxic) else 0.0
            return self
        parts = [letters(x) for x in texts]
        # two in three documents fill the dictionaries, the others calibrate
        calibrate = np.arange(len(parts)) % 3 == 2
        words = [set(p.split()) for p, c in zip(parts, calibrate) if not c]
        telling, common = _telling(words, toxic[~calibrate], least=6.0)
        # zstandard refuses dictionaries under eight bytes
        fill = (b" " + b" ".join(telling))[-self.toxic_bytes:] + b" " * 8
        plain = (b" " + b" ".join(common[:2000]))[:self.ordinary_bytes] + b" " * 8
        self.dictionaries = [Dictionary(x, level=9, window=16) for x in (fill, plain)]
        x, y = self._features(parts)[calibrate], toxic[calibrate]
        self.mean, self.scale = x.mean(axis=0), x.std(axis=0) + 1e-6
        x = np.hstack([(x - self.mean) / self.scale, np.ones((len(x), 1))])
        self.weights = np.zeros(x.shape[1])
        ridge = np.eye(x.shape[1]) * 0.5
        ridge[-1, -1] = 1e-6
        for _ in range(steps):
            p = 1 / (1 + np.exp(-np.clip(x @ self.weights, -30, 30)))
            slope = x.T @ (p - y) + ridge @ self.weights
            step = np.linalg.solve((x * (p * (1 - p) + 1e-9)[:, None]).T @ x + ridge, slope)
            self.weights -= step / max(1.0, np.abs(step).max())
        return self

    def _features(self, parts: Iterable[bytes], most: int = 1 << 20) -> np.ndarray:
        """Compresses about ``most`` bytes at a time. A longer text is cut at
        the end of a window; its hits are added up."""
        found, own, block, size, doc = [], [], [], 0, -1

        def compressed() -> None:
            hits = np.zeros((doc + 1 - own[0], 1 + len(THRESHOLDS)), np.int64)
            np.add.at(hits, np.array(own) - own[0], self._hits(block))
            found.append((own[0], hits))
            own.clear()
            block.clear()

        for doc, part in enumerate(parts):
            for piece in _cut(part, self.window, most):
                own.append(doc)
                block.append(piece)
                size += len(piece)
                if size >= most:
                    compressed()
                    size = 0
        if own:
            compressed()
        total = np.zeros((doc + 1, 1 + len(THRESHOLDS)), np.int64)
        for first, hits in found:
            total[first:first + len(hits)] += hits
        rates = total[:, 1:] / np.sqrt(np.maximum(total[:, :1], 1))
        return np.log1p(np.hstack([total[:, 1:], rates]))

    def _hits(self, parts: list[bytes]) -> np.ndarray:
        """Per part, its windows and those that count at each threshold."""
        data = np.frombuffer(b" " + b"".join([p + b" " for p in parts]), np.uint8)
        lengths = np.fromiter(map(len, parts), np.int64, len(parts)) + 1
        ends = np.cumsum(lengths)
        spaces = np.flatnonzero(data == 32)
        first = np.searchsorted(spaces, ends - lengths)  # each part's leading space
        words = np.where(lengths > 1, np.searchsorted(spaces, ends) - first, 0)
        count = -(-words // self.window)
        own = np.repeat(np.arange(len(parts)), count)
        nth = np.arange(len(own)) - np.repeat(np.cumsum(count) - count, count)
        begin = first[own] + nth * self.window
        end = np.minimum(begin + self.window, first[own] + words[own])
        windows = np.stack([spaces[begin], spaces[end] - spaces[begin] + 1], axis=1)
        raw = data.tobytes()
        toxic, plain = (d.sizes(raw, windows) for d in self.dictionaries)
        return np.stack([count, *(np.bincount(own[plain - toxic >= t], minlength=len(parts)) for t in THRESHOLDS)], axis=1)

    def score(self, texts: list[str | None]) -> np.ndarray:
        """The probability of label 1 for each text."""
        if not self.dictionaries:
            return np.full(len(texts), self.constant)
        x = (self._features(map(letters, texts)) - self.mean) / self.scale
        return 1 / (1 + np.exp(-np.clip(x @ self.weights[:-1] + self.weights[-1], -30, 30)))


def train(docs: DataFrame, most: int = 3000, longest: int = 20_000) -> Classifier:
    """A classifier from ``docs`` (doc_id, text, toxic).

    About ``most`` documents per label of up to ``longest`` characters are
    gathered on the driver; both bounds only limit what is learned from.
    """
    rows = docs.where(F.col("toxic").isin(0, 1) & (F.length("text") <= longest))
    sample = sampled(rows.select("doc_id", "text", "toxic"), F.col("doc_id"), "toxic", most)
    sample.sort(key=lambda r: r["_place"])
    return Classifier().fit([r["text"] for r in sample], [r["toxic"] for r in sample])


def scored(docs: DataFrame, classifier: Classifier, cutoff: float = 0.3) -> DataFrame:
    """(doc_id, score, predicted) for every row of ``docs``. A null text is
    scored like an empty one."""

    def run(batches):
        for batch in batches:
            score = classifier.score(batch.column(1).to_pylist())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(score), pa.array((score >= cutoff).astype(np.int32))],
                ["doc_id", "score", "predicted"])

    key = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {key}, score double, predicted int")
