"""Near-duplicate documents by SimHash fingerprints.

Fingerprints that differ in at most three of their 64 bits share at least five
of their eight bytes. An inverted index from byte positions and values to
fingerprints finds the candidates; shared bytes are counted per pair and pairs
under the guaranteed minimum are dropped before the exact comparison.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carelake.llm.common import stored
from carelake.llm.components import components

#: Sets of four byte positions of which every five positions hold exactly one.
#: Two fingerprints with five equal bytes therefore meet under one of the 14.
POSITION_SETS = [q for q in combinations(range(8), 4) if q[0] ^ q[1] ^ q[2] ^ q[3] == 0]

SHARED_BYTES = 5


def fingerprint(text: str | None, shingle: int = 3) -> int:
    """The signed 64-bit SimHash of the text's word shingles (A-Z lowered).

    A text with fewer words than a shingle has one shingle of all its words;
    a text without words (or null) has fingerprint 0.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    ends = np.cumsum(lengths + 1) - 1
    starts = ends - lengths
    n = min(shingle, len(words))
    digest = xxhash.xxh64_intdigest
    total, half = np.zeros(64, np.int64), len(words) - n + 1
    for lo in range(0, half, 1 << 16):
        hi = min(lo + (1 << 16), half)
        hashes = np.array([digest(joined[a:b], 42) for a, b in zip(
            starts[lo:hi].tolist(), ends[lo + n - 1:hi + n - 1].tolist())], np.uint64)
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        total += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * total > half, bitorder="little").view(np.int64)[0])


def fingerprints(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """(doc_id, text_hash, fingerprint) for every row of ``docs``;
    ``text_hash`` is Spark's xxhash64 of the text."""

    def run(batches):
        for batch in batches:
            values = [fingerprint(x.as_py(), shingle) for x in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(2), pa.array(values, pa.int64())],
                                             ["doc_id", "text_hash", "fingerprint"])

    key = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text", F.xxhash64("text")).mapInArrow(
        run, f"doc_id {key}, text_hash long, fingerprint long")


def _byte(value: Column, position: int) -> Column:
    return F.shiftrightunsigned(value, 8 * position).bitwiseAND(F.lit(255))


def close_pairs(prints: DataFrame, distance: int = 3) -> DataFrame:
    """Pairs (a, b) of distinct fingerprints at most ``distance`` bits apart.

    ``prints`` has one row per fingerprint. ``distance`` may be up to 3, for
    which five equal bytes are guaranteed.
    """
    if not 0 <= distance <= 8 - SHARED_BYTES:
        raise ValueError(f"distance must be between 0 and {8 - SHARED_BYTES}")
    f = F.col("fingerprint")

    def posting(positions: tuple[int, ...]) -> Column:
        mask = sum(255 << (8 * p) for p in positions)
        mask -= (mask >> 63) << 64
        return F.struct(F.lit(POSITION_SETS.index(positions)).alias("positions"),
                        f.bitwiseAND(F.lit(mask).cast("long")).alias("bytes"))

    index = prints.select(f, F.explode(F.array(*map(posting, POSITION_SETS))).alias("key"))
    index = index.select("key.positions", "key.bytes", f)
    a = index.withColumnRenamed("fingerprint", "a")
    b = index.withColumnRenamed("fingerprint", "b")
    differing = F.col("a").bitwiseXOR(F.col("b"))
    shared = sum(((_byte(differing, p) == 0).cast("int") for p in range(8)), F.lit(0))
    return (a.join(b, (a["positions"] == b["positions"]) & (a["bytes"] == b["bytes"]) & (F.col("a") < F.col("b")))
            .where(shared >= SHARED_BYTES)
            .where(F.bit_count(differing) <= distance)
            .select("a", "b").distinct())


def groups(docs: DataFrame, shingle: int = 3, distance: int = 3) -> DataFrame:
    """(doc_id, text_hash, fingerprint, root, component_id) for every row of ``docs``.

    ``component_id`` is the smallest doc_id among all documents that can be
    reached over links of at most ``distance`` bits, the document included;
    ``root`` is the group's smallest fingerprint, as groups may share an id.
    Copies share a fingerprint, so only distinct fingerprints are compared.
    """
    rows = stored(fingerprints(docs, shingle), "fingerprints")
    distinct = stored(rows.groupBy("fingerprint").agg(F.min("doc_id").alias("first")), "fingerprint-firsts")
    reached = components(close_pairs(distinct, distance))
    rooted = distinct.join(reached, distinct["fingerprint"] == reached["node"], "left").select(
        "fingerprint", "first", F.coalesce("root", "fingerprint").alias("root"))
    smallest = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    labels = stored(rooted.join(smallest, "root").select("fingerprint", "root", "component_id"), "fingerprint-groups")
    return rows.join(labels, "fingerprint").select(
        "doc_id", "text_hash", "fingerprint", "root", "component_id")


def first_of_each_group(docs: DataFrame, shingle: int = 3, distance: int = 3) -> DataFrame:
    """One row of each group of near-duplicates in ``docs``: that with the
    smallest doc_id. If several rows of a group have it, the text with the
    smallest hash stays, once. Rows without a doc_id have no place in that
    order and stay."""
    found = groups(docs, shingle, distance).where("doc_id is not null").groupBy("doc_id", "text_hash", "root", "component_id").agg(
        F.count(F.lit(1)).alias("_rows"))
    firsts = found.where("doc_id = component_id").groupBy("root").agg(F.min("text_hash").alias("first_hash"))
    judged = found.join(firsts, "root").select(
        F.col("doc_id").alias("_id"), F.col("text_hash").alias("_hash"), "_rows",
        ((F.col("doc_id") != F.col("component_id")) | (F.col("text_hash") != F.col("first_hash"))).alias("_later"))
    judged = stored(judged.where("_later or _rows > 1"), "later-copies")
    same = (docs["doc_id"] == judged["_id"]) & (F.xxhash64(docs["text"]) == judged["_hash"])
    repeated = judged.where("not _later")
    return docs.join(judged, same, "left_anti").union(
        docs.join(repeated, same).dropDuplicates(["_id", "_hash"]).select(docs.columns))
