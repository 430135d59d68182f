"""Compressed sizes of many short byte windows against a fixed dictionary."""

from __future__ import annotations

import numpy as np
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_LETTERS = bytes(c if c >= 128 or chr(c).isalpha() else 32 for c in range(256))


def letters(text: str | None) -> bytes:
    """The text's words in lower case, without ASCII digits and punctuation,
    joined by single spaces, as UTF-8."""
    return b" ".join((text or "").lower().encode("utf-8", "replace").translate(_LETTERS).split())


def has_letter(text: str | None) -> bool:
    return any(c.isalpha() for c in text or "")


class Dictionary:
    """A zstandard compressor primed with raw content."""

    def __init__(self, content: bytes, level: int, window: int, **parameters: int):
        self.arguments = content, level, window, parameters
        settings = zstandard.ZstdCompressionParameters.from_level(
            level, source_size=window, dict_size=len(content), write_content_size=False, write_checksum=False,
            write_dict_id=False, format=zstandard.FORMAT_ZSTD1_MAGICLESS, **parameters)
        self.compressor = zstandard.ZstdCompressor(
            compression_params=settings,
            dict_data=zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT))

    def __reduce__(self):
        content, level, window, parameters = self.arguments
        return _dictionary, (content, level, window, parameters)

    def sizes(self, data: bytes, windows: np.ndarray) -> np.ndarray:
        """Compressed size of each window, given as (offset, length) rows."""
        if not len(windows):
            return np.zeros(0, np.int64)
        segments = zstandard.BufferWithSegments(data, np.ascontiguousarray(windows, np.uint64).tobytes())
        packed = self.compressor.multi_compress_to_buffer(segments, threads=1)
        return np.fromiter(map(len, packed), np.int64, len(packed))


def _dictionary(content: bytes, level: int, window: int, parameters: dict[str, int]) -> Dictionary:
    return Dictionary(content, level, window, **parameters)


def sampled(rows: DataFrame, key: Column, label: str, most: int) -> list:
    """About ``most`` rows of each label, at most twice as many, chosen by a
    hash of ``key``, the most frequent label first. The driver gets one count
    per label and these rows."""
    counts = {r[label]: r["n"] for r in rows.groupBy(label).agg(F.count(F.lit(1)).alias("n")).collect()}
    if not counts:
        return []
    place = F.pmod(F.xxhash64(key.cast("string")), F.lit(1 << 30))
    wanted = F.lit(False)
    found: dict = {value: [] for value in sorted(counts, key=lambda v: (-counts[v], v))}
    for value, n in counts.items():
        wanted = wanted | ((F.col(label) == value) & (place < min(1 << 30, (most << 30) // n)))
    chosen = rows.where(wanted).withColumn("_place", place)
    for row in sorted(chosen.toLocalIterator(), key=lambda r: (r["_place"], str(r[0]))):
        found[row[label]].append(row)
    return [row for group in found.values() for row in group[:2 * most]]
