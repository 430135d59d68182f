"""Removal of lines that repeat an earlier line, exactly or but for one word.

Copies are grouped by the hash of their words, whatever their length.

Every line that might have a near copy emits the hashes of its variants: the
line itself and the line without each of its words. Lines that share a variant
are neighbours. Only the earliest line of each variant is kept track of, so a
passage repeated a million times costs a million rows, not their pairs.
"""

from __future__ import annotations

from itertools import chain

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carelake.llm.common import stored

_hash = xxhash.xxh64_intdigest
ROLES = ["whole", "less", "hole"]
#: An odd number of 64 bits, whose powers tell a word's place, and its inverse.
_ODD = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))


def _signed(value: int) -> int:
    return value - ((value >> 63) << 64)


def words(line: str) -> list[bytes]:
    """The line's words with A-Z lowered, as UTF-8."""
    return line.encode("utf-8", "replace").lower().split()


def half_keys(parts: list[bytes]) -> list[int]:
    """Hashes of which two lines within one edit share at least one.

    An edit leaves the first or the second half of the shorter line untouched.
    A line takes part as the shorter one (its own length) or the longer one.
    """
    keys = []
    for n in (len(parts), len(parts) - 1):
        half = n // 2
        keys.append(_signed(_hash(b" ".join(parts[:half]), 2 * n)))
        keys.append(_signed(_hash(b" ".join(parts[len(parts) - n + half:]), 2 * n + 1)))
    return keys


def variants(lines: list[list[bytes]]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(line, hash, role) of the variants of lines given as words; a role is a
    place in ``ROLES``. Lines that share a ``hole`` differ in that one place; a
    ``whole`` line equals another one's ``less``.

    A line's hash is the sum of its words' hashes times powers of an odd number.
    So the hash without one word follows from running sums, and the time grows
    with the number of words only.
    """
    counts = np.array([len(parts) for parts in lines], np.int64)
    own = np.fromiter(map(_hash, chain.from_iterable(lines)), np.uint64, counts.sum())
    line, first = np.repeat(np.arange(len(lines)), counts), np.cumsum(counts) - counts
    place = np.arange(len(own)) - first[line]
    terms = own * np.cumprod(np.append(np.uint64(1), np.full(counts.max(initial=0), _ODD)))[place]
    sums = np.append(np.uint64(0), np.cumsum(terms))
    whole = sums[first + counts] - sums[first]
    before = sums[:-1] - sums[first][line]
    # what follows the missing word moves one place to the left
    less = before + (whole[line] - before - terms) * _INVERSE
    hole = (less ^ (place.astype(np.uint64) + np.uint64(1)) * _INVERSE) * _ODD
    return (np.concatenate([np.arange(len(lines)), line, line]), np.concatenate([whole, less, hole]).view(np.int64),
            np.repeat(np.arange(3), [len(lines), len(line), len(line)]))


def within_one_edit(a: list[bytes], b: list[bytes]) -> bool:
    """Whether one inserted, missing or replaced word at most sets them apart."""
    if abs(len(a) - len(b)) > 1:
        return False
    same = 0
    while same < min(len(a), len(b)) and a[same] == b[same]:
        same += 1
    if same == max(len(a), len(b)):
        return True
    return a[same + (len(a) >= len(b)):] == b[same + (len(b) >= len(a)):]


def _lines(docs: DataFrame, least_words: int) -> DataFrame:
    def run(batches):
        for batch in batches:
            rows, places, hashes, keys = [], [], [], []
            for row, text in enumerate(batch.column(2)):
                for place, line in enumerate((text.as_py() or "").split("\n")):
                    parts = words(line)
                    if parts:
                        rows.append(row)
                        places.append(place)
                        hashes.append(_signed(_hash(b" ".join(parts))))
                        keys.append(half_keys(parts) if len(parts) >= least_words else [])
            at = pa.array(rows, pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(at), batch.column(1).take(at), pa.array(places, pa.int32()),
                 pa.array(hashes, pa.int64()), pa.array(keys, pa.list_(pa.int64()))],
                ["doc_id", "version", "place", "hash", "keys"])

    key = docs.schema["doc_id"].dataType.simpleString()
    return docs.mapInArrow(run, f"doc_id {key}, version long, place int, hash long, keys array<long>")


def _texts(docs: DataFrame, near: DataFrame) -> DataFrame:
    """``near`` lines with their words, and a number that grows with their
    position. No other line is ever stored or shuffled as text."""
    def run(batches):
        for batch in batches:
            rows, places, hashes, lines = [], [], [], []
            for row, (text, wanted) in enumerate(zip(batch.column(2), batch.column(3).to_pylist())):
                text = text.as_py().split("\n")
                for line in wanted:
                    rows.append(row)
                    places.append(line["place"])
                    hashes.append(line["hash"])
                    lines.append(b" ".join(words(text[line["place"]])))
            at = pa.array(rows, pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(at), batch.column(1).take(at), pa.array(places, pa.int32()),
                 pa.array(hashes, pa.int64()), pa.array(lines, pa.binary())],
                ["doc_id", "version", "place", "hash", "line"])

    wanted = near.groupBy("first.doc_id", "first.version").agg(
        F.collect_list(F.struct("first.place", "hash")).alias("wanted"))
    key = docs.schema["doc_id"].dataType.simpleString()
    found = docs.join(wanted, ["doc_id", "version"]).select("doc_id", "version", "text", "wanted").mapInArrow(
        run, f"doc_id {key}, version long, place int, hash long, line binary")
    # repeated rows give a line more than once
    return found.dropDuplicates(["hash"]).orderBy("doc_id", "version", "place").select(
        "hash", F.monotonically_increasing_id().alias("number"), "line")


def _variants(lines: DataFrame, most_words: int = 100_000) -> DataFrame:
    def emitted(numbers, lines):
        row, keys, roles = variants(lines)
        return pa.RecordBatch.from_arrays([pa.array(numbers, pa.int64()).take(pa.array(row)), pa.array(keys),
                                           pa.array(ROLES).take(pa.array(roles))], ["number", "variant", "role"])

    def run(batches):
        for batch in batches:
            numbers, lines, held = [], [], 0
            for number, line in zip(batch.column(0).to_pylist(), batch.column(1)):
                numbers.append(number)
                lines.append(line.as_py().split())
                held += len(lines[-1])
                if held > most_words:
                    yield emitted(numbers, lines)
                    numbers, lines, held = [], [], 0
            if lines:
                yield emitted(numbers, lines)

    return lines.select("number", "line").mapInArrow(run, "number long, variant long, role string")


def _repeats(docs: DataFrame, least_words: int) -> DataFrame:
    """(doc_id, version, place) of the lines that an earlier one stands for."""
    lines = stored(_lines(docs, least_words), "lines")
    position = F.struct("doc_id", "version", "place")
    # copies first: from here on a line is one row, at its earliest position
    distinct = stored(lines.groupBy("hash").agg(
        F.min(position).alias("first"), F.min("keys").alias("keys"), F.count(F.lit(1)).alias("n")), "distinct-lines")
    keyed = distinct.select("hash", F.explode(F.array_distinct("keys")).alias("key"))
    shared = keyed.groupBy("key").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("key")
    # both lines of any pair are among these
    near = distinct.select("hash", "first").join(keyed.join(shared, "key", "left_semi").select("hash").distinct(), "hash")
    near = stored(_texts(docs, near), "near-lines")
    emitted = stored(_variants(near), "line-variants")

    def earliest(role: str) -> Column:
        return F.min(F.when(F.col("role") == role, F.col("number"))).alias(f"first_{role}")

    groups = emitted.groupBy("variant").agg(*map(earliest, ("whole", "less", "hole")), F.count(F.lit(1)).alias("n"))
    # each role's neighbours: lines with the same hole, or the other of whole and less
    partner = (F.when(F.col("role") == "hole", F.col("first_hole"))
               .when(F.col("role") == "whole", F.col("first_less")).otherwise(F.col("first_whole")))
    candidates = (emitted.join(groups.where("n > 1"), "variant").withColumn("partner", partner)
                  .where("partner < number").groupBy("number").agg(F.min("partner").alias("partner")))
    own = near.select("hash", "number", F.col("line").alias("own"))
    other = near.select(F.col("number").alias("partner"), F.col("line").alias("other"))

    def verify(batches):
        for batch in batches:
            keep = [within_one_edit(a.split(), b.split()) for a, b in zip(
                batch.column(1).to_pylist(), batch.column(2).to_pylist())]
            yield pa.RecordBatch.from_arrays([batch.column(0).filter(pa.array(keep, pa.bool_()))], ["hash"])

    edited = (candidates.join(own, "number").join(other, "partner").select("hash", "own", "other")
              .mapInArrow(verify, "hash long").withColumn("edited", F.lit(True)))
    marked = distinct.select("hash", "first", "n").join(edited, "hash", "left").where("edited or n > 1")
    return (lines.select("doc_id", "version", "place", "hash").join(marked, "hash")
            .where(F.col("edited") | (F.col("first") != position)).select("doc_id", "version", "place"))


def deduplicated(docs: DataFrame, least_words: int = 5) -> DataFrame:
    """``docs`` with repeated lines taken out of ``text``, plus ``n_lines`` and
    ``removed``, the places (from 0) of the lines that went.

    A line goes if an earlier one, by doc_id and place, equals it or differs in
    one word (inserted, missing or replaced; A-Z in any case). In a line of fewer
    than ``least_words`` words a word is too much, so only its copies go. Lines
    without a word stay. Rows without a doc_id or text are returned as they are.
    Rows that share doc_id and text count as one document; those that share only
    the doc_id are documents of their own, in the order of their texts' hashes.
    """
    version = F.xxhash64("text")
    repeats = _repeats(docs.where("doc_id is not null and text is not null").select(
        "doc_id", version.alias("version"), "text"), least_words)
    per_doc = repeats.groupBy(F.col("doc_id").alias("_doc_id"), F.col("version").alias("_version")).agg(
        F.sort_array(F.collect_set("place")).alias("removed"))
    joined = docs.drop("n_lines", "removed").join(
        per_doc, (F.col("doc_id") == F.col("_doc_id")) & (version == F.col("_version")), "left")
    # a column of its own, so that a text is split once
    split = joined.withColumn("_lines", F.split("text", "\n"))
    places = F.array_except(F.sequence(F.lit(0), F.size("_lines") - 1), F.col("removed"))
    kept = F.transform(places, lambda i: F.get("_lines", i))
    return (split.withColumn("n_lines", F.coalesce(F.size("_lines"), F.lit(0)))
            .withColumn("text", F.when(F.col("removed").isNull(), F.col("text")).otherwise(F.array_join(kept, "\n")))
            .withColumn("removed", F.coalesce("removed", F.array().cast("array<int>")))
            .drop("_doc_id", "_version", "_lines"))
