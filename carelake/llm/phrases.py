"""Phrases that recur, mined as relations of sorted word occurrences.

The occurrences of frequent words are stored in their order. A relation is
merged with itself at adjacent positions of a piece, which gives the phrases
that are one word longer; these are counted, and only occurrences of frequent
ones go into the next relation. No phrase is frequent unless its parts are, so
none is lost.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from itertools import groupby

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.broadcast import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from carelake.llm.common import stored

#: Pieces end at punctuation and line breaks.
_ENDS = bytes.maketrans(b",;:!?\n\v\f\r", b".........")

#: Odd factors that combine the two keys of words into those of phrases.
_FACTORS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F], np.uint64)

_BITS = 1 << 15  # per row of Spark's bitmap functions

#: Words per stored relation, and how many relations are counted as one run of
#: texts, so that a phrase they share is shuffled once.
_WORDS, _PER_RUN = 100_000, 8

#: Relations per file and per batch sent to Python. Rows are large, so these
#: bound the memory of a task whatever the size of its input.
_ROWS = 16

_RANGES = 10  # bits of a key that name its range


@contextmanager
def _few_rows_at_once(spark: SparkSession) -> Iterator[None]:
    """Queries run inside send ``_ROWS`` rows at a time to Python."""
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(name)
    spark.conf.set(name, str(_ROWS))
    try:
        yield
    finally:
        spark.conf.set(name, before)


def _tokens(text: str, most: int = 1 << 22) -> Iterator[list[bytes]]:
    """The words of a text with A-Z lowered, and b"." after each piece. Long
    texts are split between pieces."""
    data = text.encode("utf-8", "surrogatepass").lower().translate(_ENDS)
    lo = 0
    while lo < len(data):
        hi = data.find(b".", lo + most)
        hi = len(data) if hi < 0 else hi + 1
        yield (data[lo:hi] + b".").replace(b".", b" . ").split()
        lo = hi


def _chunks(batches: Iterable[pa.RecordBatch], most: int = 400_000) -> Iterator[tuple[str, list[bytes]]]:
    """Words of all texts per language, about ``most`` at a time."""
    held: dict[str, list[bytes]] = {}
    for batch in batches:
        for lang, text in zip(batch.column(0).to_pylist(), batch.column(1)):
            for words in _tokens(text.as_py() or ""):
                own = held.setdefault(lang, [])
                own += words
                if len(own) >= most:
                    yield lang, held.pop(lang)
        if sum(map(len, held.values())) > 4 * most:
            yield from held.items()
            held = {}
    yield from held.items()


def _word_counts(batches: Iterable[pa.RecordBatch], most: int = 300_000) -> Iterator[pa.RecordBatch]:
    """Counts per language and word; the null word counts them all."""
    seen: dict[str, Counter] = {}

    def flush() -> Iterator[pa.RecordBatch]:
        for lang, counts in seen.items():
            counts.pop(b".", None)
            words, n = list(counts), list(counts.values())
            yield pa.RecordBatch.from_arrays([pa.array([lang] * (len(n) + 1)), pa.array([*words, None], pa.binary()),
                                              pa.array([*n, sum(n)], pa.int64())], ["lang", "word", "n"])
        seen.clear()

    for lang, words in _chunks(batches):
        seen.setdefault(lang, Counter()).update(words)
        if sum(map(len, seen.values())) > most:
            yield from flush()
    yield from flush()


def word_keys(lang: str, words: list[bytes]) -> np.ndarray:
    """Two 64-bit keys per word, in two rows."""
    start = (lang + "\0").encode("utf-8", "surrogatepass")
    digests = b"".join([xxhash.xxh3_128_digest(start + w) for w in words])
    return np.frombuffer(digests, np.uint64).reshape(-1, 2).T


def _joined(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Keys of phrases from those of all their words but the last, and of it."""
    return (left + np.uint64(1)) * _FACTORS[:, None] + right


class Filter:
    """A bitmap of keys, of the same size for any number of them. It lets all
    of them pass and, the more there are, some others too."""

    def __init__(self, keys: DataFrame, bits: int):
        place = F.col("key").bitwiseAND(F.lit(bits - 1))
        blocks = keys.select(F.shiftright(place, 15).alias("block"), place.bitwiseAND(F.lit(_BITS - 1)).alias("bit")).groupBy(
            "block").agg(F.bitmap_construct_agg("bit").alias("bits"))
        self.last = np.uint64(bits - 1)
        self.bits = np.zeros((max(1, bits // _BITS), _BITS // 8), np.uint8)
        for row in blocks.collect():
            self.bits[row["block"]] = np.frombuffer(row["bits"], np.uint8)

    def passes(self, keys: np.ndarray) -> np.ndarray:
        place = (keys & self.last).astype(np.int64)
        return (self.bits.ravel()[place >> 3] >> (place & 7).astype(np.uint8) & 1).astype(bool)


def _planes(values: np.ndarray) -> bytes:
    """All first bytes, all second bytes and so on."""
    return np.ascontiguousarray(values).view(np.uint8).reshape(-1, values.itemsize).T.tobytes()


def _from_planes(column: list[bytes], kind: type) -> np.ndarray:
    size = np.dtype(kind).itemsize
    return np.concatenate([np.frombuffer(x, np.uint8).reshape(size, -1).T.copy().view(kind).ravel() for x in column])


def _sorted(*columns: np.ndarray) -> np.ndarray:
    """Rows of two columns so that equal ones are neighbours."""
    rows = np.stack(columns)[:, np.argsort(columns[0])]
    if ((rows[0, 1:] == rows[0, :-1]) & (rows[1, 1:] != rows[1, :-1])).any():  # two phrases share the first key
        rows = rows[:, np.lexsort(rows[::-1])]
    return rows


def _differ(*columns: np.ndarray) -> np.ndarray:
    """Whether a row differs from the one before."""
    return np.append(True, np.any([c[1:] != c[:-1] for c in columns], axis=0))[:len(columns[0])]


def _owned(key: np.ndarray, run: np.ndarray) -> np.ndarray:
    """A key for the phrase in this run of texts."""
    return key ^ (run.astype(np.uint64) * _FACTORS[1])


class Relation:
    """Occurrences in one run of texts of a language, sorted by position, with
    a gap between pieces: ``at`` has the positions and ``word`` the numbers of
    their words in ``words``; ``start`` marks where phrases of ``size`` words
    start, ``run`` is the number of the texts, which several relations share."""

    def __init__(self, lang: str, words: list[bytes], at: np.ndarray, word: np.ndarray, start: np.ndarray, size: int,
                 run: int):
        self.lang, self.words, self.at, self.word, self.start, self.size = lang, words, at, word, start, size
        self.run = run
        self.keys = word_keys(lang, words)

    def phrases(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Where phrases of ``size`` words start, and their keys."""
        begin = self.start
        if size > self.size:  # merge with the phrases that start one position later
            follows = begin[:-1] & begin[1:] & (self.at[1:] == self.at[:-1] + 1)
            begin = np.append(follows, False)
        rows = np.flatnonzero(begin)
        keys = self.keys[:, self.word[rows]]
        for n in range(1, size):
            keys = _joined(keys, self.keys[:, self.word[rows + n]])
        return rows, keys

    def kept(self, size: int, frequent: Filter) -> Relation:
        """Only occurrences within phrases of ``size`` words that pass."""
        rows, keys = self.phrases(size)
        rows = rows[frequent.passes(keys[0])]
        start, used = np.zeros(len(self.at), bool), np.zeros(len(self.at), bool)
        start[rows] = True
        for n in range(size):
            used[rows + n] = True
        codes, word = np.unique(self.word[used], return_inverse=True)
        return Relation(self.lang, [self.words[c] for c in codes], self.at[used], word.astype(np.int32), start[used], size,
                        self.run)

    def texts(self, owners: Filter) -> pa.RecordBatch:
        """The phrases that these texts own, with their keys."""
        rows, keys = self.phrases(self.size)
        own = owners.passes(_owned(keys[0], np.array(self.run)))
        rows, keys = rows[own], keys[:, own]
        once = np.unique(keys[0], return_index=True)[1]
        columns = [self.word[rows[once] + n].tolist() for n in range(self.size)]
        phrases = [b" ".join([self.words[w] for w in p]) for p in zip(*columns)]
        return pa.RecordBatch.from_arrays([pa.array([self.lang] * len(once), pa.string()), pa.array(phrases, pa.binary()),
                                           pa.array(keys[0, once].view(np.int64)),
                                           pa.array((keys[1, once] & np.uint64(0xFFFFFFFF)).astype(np.int64))],
                                          ["lang", "phrase", "key", "key2"])

    SCHEMA = "lang string, words binary, at binary, word binary, start binary, size int, run long"

    def row(self) -> pa.RecordBatch:
        columns = (b" ".join(self.words), _planes(np.diff(self.at, prepend=np.int32(0))), _planes(self.word),
                   _planes(self.start))
        return pa.RecordBatch.from_arrays(
            [pa.array([self.lang]), *(pa.array([x], pa.binary()) for x in columns), pa.array([self.size], pa.int32()),
             pa.array([self.run], pa.int64())], ["lang", "words", "at", "word", "start", "size", "run"])

    @staticmethod
    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[Relation]:
        for batch in batches:
            for i in range(batch.num_rows):
                lang, words, at, word, start, size, run = (c[i].as_py() for c in batch.columns)
                yield Relation(lang, words.split(b" "), np.cumsum(_from_planes([at], np.int32), dtype=np.int32),
                               _from_planes([word], np.int32), _from_planes([start], bool), size, run)


def _counts(relations: Iterable[Relation], size: int, run: int) -> pa.RecordBatch:
    """Phrases of ``size`` words and how often they occur in a run of texts, in
    one row per range of keys. Sorted keys compress well by planes of bytes."""
    keys = np.concatenate([r.phrases(size)[1] for r in relations], axis=1)
    keys = _sorted(keys[0], keys[1] & np.uint64(0xFFFFFFFF))
    edge = np.flatnonzero(_differ(*keys))
    n = np.diff(np.append(edge, keys.shape[1]))
    keys = keys[:, edge]
    bucket = (keys[0] >> np.uint64(64 - _RANGES)).astype(np.int32)
    cut = np.flatnonzero(_differ(bucket))
    columns = [[_planes(x[lo:hi]) for lo, hi in zip(cut, np.append(cut[1:], len(n)))]
               for x in (keys[0], keys[1].astype(np.uint32), n.astype(np.uint32))]
    return pa.RecordBatch.from_arrays([pa.array(bucket[cut]), pa.array([run] * len(cut), pa.int64()),
                                       *(pa.array(c, pa.binary()) for c in columns)], ["bucket", "run", "key", "key2", "n"])


def _words(batches: Iterable[pa.RecordBatch], frequent: Filter) -> Iterator[pa.RecordBatch]:
    """The relation of the words that pass."""
    task = TaskContext.get().partitionId()
    for run, (lang, tokens) in enumerate(_chunks(batches, _WORDS)):
        words = list(dict.fromkeys(tokens))
        number = dict(zip(words, range(len(words))))
        word = np.fromiter(map(number.__getitem__, tokens), np.int32, len(tokens))
        passes = frequent.passes(word_keys(lang, words)[0])
        passes[number[b"."]] = False
        at = np.flatnonzero(passes[word]).astype(np.int32)
        codes, word = np.unique(word[at], return_inverse=True)
        if len(at):
            yield Relation(lang, [words[c] for c in codes], at, word.astype(np.int32), np.ones(len(at), bool), 1,
                           (task << 36) + run // _PER_RUN).row()


def _summed(batches: Iterable[pa.RecordBatch], least: int) -> Iterator[pa.RecordBatch]:
    """Adds up the counts of each range of keys; its rows come one after the
    other. The first texts with a phrase own it."""
    held: list[dict] = []

    def found() -> pa.RecordBatch:
        key, key2, n = (_from_planes([r[name] for r in held], t) for name, t in (
            ("key", np.uint64), ("key2", np.uint32), ("n", np.uint32)))
        run = np.repeat([r["run"] for r in held], [len(r["key"]) // 8 for r in held])
        order = np.lexsort((run, key2, key))
        key, key2, n, run = key[order], key2[order], n[order].astype(np.int64), run[order]
        edge = np.flatnonzero(_differ(key, key2))
        total = np.add.reduceat(n, edge)
        edge, total = edge[total >= least], total[total >= least]
        return pa.RecordBatch.from_arrays([pa.array(key[edge].view(np.int64)), pa.array(key2[edge].astype(np.int64)),
                                           pa.array(total), pa.array(_owned(key[edge], run[edge]).view(np.int64))],
                                          ["key", "key2", "n", "owned"])

    for batch in batches:
        for row in batch.to_pylist():
            if held and row["bucket"] != held[0]["bucket"]:
                yield found()
                held.clear()
            held.append(row)
    if held:
        yield found()


def _frequent(relation: DataFrame, size: int, least: int) -> DataFrame:
    """Keys and counts of the phrases of ``size`` words that occur at least
    ``least`` times."""
    tasks = int(relation.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def run(batches):
        for number, relations in groupby(Relation.read(batches), lambda r: r.run):
            yield _counts(relations, size, number)

    parts = relation.mapInArrow(run, "bucket int, run long, key binary, key2 binary, n binary")
    return parts.repartition(tasks, "bucket").sortWithinPartitions("bucket").mapInArrow(
        lambda batches: _summed(batches, least), "key long, key2 long, n long, owned long")


def _next(relation: DataFrame, size: int, frequent: Broadcast) -> DataFrame:
    def run(batches):
        for r in Relation.read(batches):
            kept = r.kept(size, frequent.value)
            if len(kept.at):
                yield kept.row()

    return relation.mapInArrow(run, Relation.SCHEMA)


def _texts(relation: DataFrame, owners: Broadcast) -> DataFrame:
    def run(batches):
        for r in Relation.read(batches):
            yield r.texts(owners.value)

    return relation.mapInArrow(run, "lang string, phrase binary, key long, key2 long").dropDuplicates(["key", "key2"])


def frequent_phrases(docs: DataFrame, longest: int = 5, least: int = 100, bits: int = 1 << 26) -> DataFrame:
    """(lang, phrase, size, f): every word and phrase of up to ``longest``
    words that occurs at least ``least`` times in a language, with the number
    of its occurrences, overlaps included. The phrase that is null counts all
    words of the language.

    Words are runs of anything but blanks and tabs, with A-Z lowered; phrases
    do not cross .,;:!? or line breaks. A null language is ``und``, a null text
    is empty. ``bits`` (a power of two) sets the size of the bitmaps that tell
    tasks which phrases are frequent; too few cost time, not results.
    """
    rows = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text")
    spark = docs.sparkSession
    found = stored(rows.mapInArrow(_word_counts, "lang string, word binary, n long").groupBy("lang", "word").agg(
        F.sum("n").alias("f")).where((F.col("f") >= least) | F.col("word").isNull()), "frequent-words")

    def keys(batches):
        for batch in batches:
            own = [word_keys(lang, [w])[0, 0] for lang, w in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist())]
            yield pa.RecordBatch.from_arrays([pa.array(np.array(own, np.uint64).view(np.int64))], ["key"])

    filters = [spark.sparkContext.broadcast(
        Filter(found.where("word is not null").select("lang", "word").mapInArrow(keys, "key long"), bits))]
    relation = stored(rows.mapInArrow(lambda batches: _words(batches, filters[0].value), Relation.SCHEMA), "occurrences-1", _ROWS)
    every = found.select("lang", F.col("word").cast("string").alias("phrase"), F.lit(1).alias("size"), "f")
    for size in range(2, longest + 1):
        with _few_rows_at_once(spark):
            counts = stored(_frequent(relation, size, least), f"frequent-{size}")
            filters.append(spark.sparkContext.broadcast(Filter(counts, bits)))
            relation = stored(_next(relation, size, filters[-1]), f"occurrences-{size}", _ROWS)
            owners = spark.sparkContext.broadcast(Filter(counts.select(F.col("owned").alias("key")), bits))
            texts = stored(_texts(relation, owners).join(counts, ["key", "key2"]).select(
                "lang", F.col("phrase").cast("string"), F.lit(size).alias("size"), F.col("n").alias("f")), f"phrases-{size}")
        every = every.union(texts)
    return every


def collocations(docs: DataFrame, longest: int = 5, least: int = 100, share: int = 100, most: int = 2000) -> DataFrame:
    """Each language's ``most`` phrases of two or more words whose parts meet
    most often compared with chance: lang, rank, phrase, a, l, r, n, score.

    A phrase with ``a`` occurrences is cut into two parts with ``l`` and ``r``;
    its score is floor(1000 * a * n / (l * r)) for ``n`` words in the language,
    at the cut where it is lowest, the first of equal ones. Phrases inside a
    longer frequent one that has ``share`` percent of their occurrences or more
    are left out. Ties go to the more frequent phrase, then by its bytes.
    """
    every = stored(frequent_phrases(docs, longest, least), "frequent-phrases")
    words = F.split("phrase", " ")
    phrases = every.where("size > 1")

    def part(start, length):
        return F.array_join(F.slice(words, start, length), " ")

    inside = phrases.where("size > 2").select("lang", F.col("f").alias("longer"), F.explode(F.flatten(F.transform(
        F.sequence(F.lit(2), F.col("size") - 1), lambda length: F.transform(
            F.sequence(F.lit(1), F.col("size") - length + 1), lambda start: part(start, length))))).alias("phrase"))
    inside = inside.groupBy("lang", "phrase").agg(F.max("longer").alias("longer"))
    kept = phrases.join(inside, ["lang", "phrase"], "left").where(
        F.col("longer").isNull() | (100 * F.col("longer") < share * F.col("f")))
    cuts = kept.select("lang", "phrase", F.col("f").alias("a"), F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("cut"),
                       part(F.lit(1), F.col("cut")).alias("left"), part(F.col("cut") + 1, F.col("size")).alias("right"))
    left = every.select("lang", F.col("phrase").alias("left"), F.col("f").alias("l"))
    right = every.select("lang", F.col("phrase").alias("right"), F.col("f").alias("r"))
    total = every.where("phrase is null").select("lang", F.col("f").alias("n"))
    scored = cuts.join(left, ["lang", "left"]).join(right, ["lang", "right"]).join(total, "lang").withColumn("score", F.expr(
        "(cast(1000 * cast(a as decimal(18, 0)) as decimal(20, 0)) * cast(n as decimal(18, 0)))"
        " div (cast(l as decimal(18, 0)) * cast(r as decimal(18, 0)))"))
    lowest = scored.groupBy("lang", "phrase").agg(F.min(F.struct("score", "cut", "a", "l", "r", "n")).alias("best"))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return lowest.select("lang", "phrase", "best.*").withColumn("rank", F.row_number().over(order)).where(
        F.col("rank") <= most).select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
