"""Language identification by compression.

Each language has a zstandard dictionary of raw text. A document is compressed
in short windows with every dictionary, and the language whose dictionary
leaves the fewest bytes is chosen. A narrow margin marks the choice as unsure.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelake.llm.compression import Dictionary, has_letter, letters, sampled

UNKNOWN = "und"


def train(docs: DataFrame, size: int = 16384, excerpt: int = 500) -> dict[str, bytes]:
    """Raw dictionary content per language of ``docs`` (doc_id, text, lang).

    ``size`` bytes per language are filled with excerpts of ``excerpt``
    characters from the middle of sampled documents; this bounds what the
    driver gathers, one count per language apart. The most frequent language
    comes first and wins ties.
    """
    known = docs.where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    middle = F.greatest(F.lit(1), F.floor((F.length("text") - excerpt) / 2) + 1).cast("int")
    rows = known.select("doc_id", "lang", F.col("text").substr(middle, F.lit(excerpt)).alias("text"))
    content: dict[str, list[bytes]] = {}
    for row in sampled(rows, F.col("doc_id"), "lang", most=max(8, 4 * size // excerpt)):
        content.setdefault(row["lang"], []).append(letters(row["text"]))
    return {lang: b" ".join(dict.fromkeys(parts))[:size] for lang, parts in content.items()}


class Identifier:
    """Languages of texts, from dictionary content per language."""

    def __init__(self, contents: dict[str, bytes], window: int = 1000):
        self.languages = list(contents)
        self.dictionaries = [Dictionary(contents[x], level=6, window=window) for x in self.languages]
        self.window = window

    def sizes(self, texts: list[str | None]) -> np.ndarray:
        """Compressed bytes per language (rows) and text (columns)."""
        parts = [letters(x) for x in texts]
        lengths = np.fromiter(map(len, parts), np.int64, len(parts))
        starts = np.cumsum(lengths) - lengths
        count = -(-lengths // self.window)
        own = np.repeat(np.arange(len(parts)), count)
        nth = np.arange(len(own)) - np.repeat(np.cumsum(count) - count, count)
        begin = starts[own] + nth * self.window
        windows = np.stack([begin, np.minimum(self.window, starts[own] + lengths[own] - begin)], axis=1)
        data = b"".join(parts)
        return np.array([np.bincount(own, d.sizes(data, windows), len(parts)) for d in self.dictionaries])

    def predict(self, texts: list[str | None]) -> tuple[list[str], np.ndarray, np.ndarray]:
        """Language, score (0 to 1) and margin in bytes of each text."""
        if not self.languages:
            return [UNKNOWN] * len(texts), np.zeros(len(texts)), np.zeros(len(texts))
        sizes = self.sizes(texts)
        best = sizes.argmin(axis=0)
        ordered = np.sort(sizes, axis=0)
        margin = ordered[1] - ordered[0] if len(ordered) > 1 else np.full(len(texts), 16.0)
        weights = np.exp2(-(sizes - ordered[0]) / 2)
        score = 1 / weights.sum(axis=0)
        lettered = np.array([has_letter(x) for x in texts], bool)
        names = [self.languages[b] if ok else UNKNOWN for b, ok in zip(best.tolist(), lettered.tolist())]
        return names, np.where(lettered, score, 0.0), np.where(lettered, margin, 0.0)


def identified(docs: DataFrame, contents: dict[str, bytes], least_margin: int = 4) -> DataFrame:
    """(doc_id, lang_pred, score, sure) for every row of ``docs``.

    A null text and one without letters are ``und`` with score 0. ``sure`` is
    false where the runner-up needs less than ``least_margin`` bytes more.
    """
    identifier = Identifier(contents)

    def run(batches):
        for batch in batches:
            names, score, margin = identifier.predict(batch.column(1).to_pylist())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(names, pa.string()), pa.array(score), pa.array(margin >= least_margin)],
                ["doc_id", "lang_pred", "score", "sure"])

    key = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        run, f"doc_id {key}, lang_pred string, score double, sure boolean")
