"""Packing of documents into fixed-length training sequences with a steady mix.

Every source is a queue of its documents' tokens. Queues are served in rounds:
each round grants a queue its share of one sequence as credit, whole tokens are
taken and the unused fraction is carried on as deficit. Because the credit
after any number of rounds is a product, each document's place follows from its
queue position alone, so partitions work independently and deficits carry over
from sequence to sequence and partition to partition.
"""

from __future__ import annotations

import json
import os
import unicodedata
import zlib
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carelake.llm.common import stored

#: Credits are counted in this fraction of a token.
_FRACTION = 16


class WordEncoder:
    """Token ids of texts, as the tokenizer file at ``path`` gives them.

    Most words of a corpus come back again and again, so the ids of up to
    ``most_words`` words are remembered; new ones are encoded in batches. A
    text with a special token's name, a separator control character or a capital
    sigma goes through the full tokenizer.
    """

    #: The tokenizer's own split pattern.
    PIECES = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+")

    def __init__(self, path: str, most_words: int = 1_000_000):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer
        self.path, self.whole = path, None
        with open(path, encoding="utf-8") as file:
            plain = json.load(file)
        #: With these, a text's words can't be encoded one by one.
        self.special = [*(x["content"] for x in plain["added_tokens"]), *"\x1c\x1d\x1e\x1f\u03a3"]
        plain |= {"normalizer": None, "added_tokens": [], "pre_tokenizer": {
            "type": "Sequence", "pretokenizers": [{"type": "WhitespaceSplit"}, {
                "type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True, "use_regex": False}]}}
        self.words = Tokenizer.from_str(json.dumps(plain))
        vocabulary = plain["model"]["vocab"]
        self.ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self.ends_word[[i for token, i in vocabulary.items() if token.endswith("</w>")]] = True
        self.most_words, self.known = most_words, {}

    def _learn(self, chunks: list[str]) -> None:
        # chunks hold no white space, so they can be normalized together
        plain = unicodedata.normalize("NFC", "\n".join(chunks)).lower().split("\n")
        split = [(x,) if x.isalpha() else self.PIECES.findall(x) for x in plain]
        new = list(set(chain.from_iterable(split)).difference(self.known))
        lines = [" ".join(new[i:i + 200]) for i in range(0, len(new), 200)]
        for i, line in enumerate(self.words.encode_batch_fast(lines, add_special_tokens=False)):
            ids = np.array(line.ids, np.uint32)
            cuts = ((np.flatnonzero(self.ends_word[ids]) + 1) * 4).tolist()
            raw, words = ids.tobytes(), new[i * 200:i * 200 + 200]
            for word, a, b in zip(words, [0, *cuts], cuts, strict=False):
                self.known[word] = raw[a:b]
        ids_of = self.known.__getitem__
        self.known.update([(chunk, b"".join(map(ids_of, pieces))) for chunk, pieces in zip(chunks, split)
                           if len(pieces) != 1 or pieces[0] != chunk])

    def encode(self, text: str) -> bytes:
        """The ids as little-endian unsigned 32-bit integers."""
        if any(name in text for name in self.special):
            if self.whole is None:
                self.whole = type(self.words).from_file(self.path)
            return np.array(self.whole.encode(text, add_special_tokens=False).ids, "<u4").tobytes()
        chunks = text.split()
        if len(self.known) > self.most_words:
            self.known = {}
        if new := list(set(chunks).difference(self.known)):
            self._learn(new)
        return b"".join(map(self.known.__getitem__, chunks))


_encoders: dict[str, WordEncoder] = {}


def _encoder(path: str) -> WordEncoder:
    if path not in _encoders:
        _encoders[path] = WordEncoder(path)
    return _encoders[path]


def tokens(docs: DataFrame, tokenizer: str, end: int = 1) -> DataFrame:
    """Every document's token ids, closed with ``end``, and its place among
    the tokens that its task read of the same source.

    A null text is an empty one: its only token is ``end``.
    """

    def run(batches):
        encoder, task = _encoder(tokenizer), TaskContext.get().partitionId()
        close, read = np.array([end], "<u4").tobytes(), {}
        for batch in batches:
            starts, counts, ids = [], [], []
            for text, source in zip(batch.column(1), batch.column(2).to_pylist()):
                ids.append(encoder.encode(text.as_py() or "") + close)
                counts.append(len(ids[-1]) // 4)
                starts.append(read.get(source, 0))
                read[source] = starts[-1] + counts[-1]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(2), pa.array([task] * len(ids), pa.int32()), pa.array(starts, pa.int64()),
                 pa.array(counts, pa.int64()), pa.array(ids, pa.binary())],
                ["doc_id", "source", "task", "task_start", "doc_tokens", "ids"])

    key = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text", F.col("source").cast("string")).mapInArrow(
        run, f"doc_id {key}, source string, task int, task_start long, doc_tokens long, ids binary")


class Rounds:
    """Places of queue tokens when queues are served round by round.

    ``totals`` are the queues' token counts and ``shares`` the wanted parts of
    each sequence. A queue that runs dry leaves its part to the others.
    """

    def __init__(self, totals: list[int], shares: list[float] | None = None, length: int = 2048):
        everything = sum(totals)
        rounds = max(1, -(-everything // length))
        self.totals = np.array(totals, np.int64)
        self.length = length
        if shares is None:
            grants = [-(-(t << _FRACTION) // rounds) for t in totals]
        else:
            grants = [max(1, round(s / sum(shares) * length * (1 << _FRACTION))) for s in shares]
        self.grants = np.array(grants, np.int64)

    def taken(self, rounds: np.ndarray) -> np.ndarray:
        """Tokens taken from each queue (columns) after so many rounds (rows)."""
        dry = -(-(self.totals << _FRACTION) // np.maximum(self.grants, 1))
        return np.minimum(self.totals, (np.minimum(rounds[:, None], dry) * self.grants) >> _FRACTION)

    def pieces(self, queue: int, start: int, count: int) -> tuple[np.ndarray, np.ndarray]:
        """Where the tokens from ``start`` of a queue go: the first token of
        each piece (from 0) and its place in the packed stream."""
        first, last = ((-(-((j + 1) << _FRACTION) // int(self.grants[queue]))) - 1 for j in (start, start + count - 1))
        if last - first < count:
            rounds = np.arange(first, last + 1, dtype=np.int64)
        else:  # of a small source, whose tokens go to rounds far apart
            grant = int(self.grants[queue])
            rounds = np.array([-(-((j + 1) << _FRACTION) // grant) - 1 for j in range(start, start + count)], np.int64)
        before, after = self.taken(rounds), self.taken(rounds + 1)
        begins = np.maximum(before[:, queue], start)
        places = after[:, :queue].sum(axis=1) + before[:, queue + 1:].sum(axis=1) + begins
        lengths = np.minimum(after[:, queue], start + count) - begins
        begins, places = begins[lengths > 0] - start, places[lengths > 0]
        lengths = lengths[lengths > 0]
        # a piece ends where its sequence does
        crossed = (places + lengths - 1) // self.length - places // self.length
        if crossed.any():
            row = np.repeat(np.arange(len(places)), crossed + 1)
            nth = np.arange(len(row)) - np.repeat(np.cumsum(crossed + 1) - crossed - 1, crossed + 1)
            moved = np.where(nth > 0, (places[row] // self.length + nth) * self.length - places[row], 0)
            begins, places = begins[row] + moved, places[row] + moved
        # neighbours in one sequence are one piece
        joined = np.zeros(len(places), bool)
        joined[1:] = (np.diff(places) == np.diff(begins)) & (places[1:] % self.length != 0)
        return begins[~joined], places[~joined]


def packed(docs: DataFrame, tokenizer: str, length: int = 2048, end: int = 1,
           shares: dict[str | None, float] | None = None) -> DataFrame:
    """The pieces of all documents in sequences of ``length`` tokens.

    ``shares`` gives the wanted part of each source in every sequence; by
    default the part it has of the corpus, so that all queues end together.
    Every token lies in exactly one piece, and only the last sequence is
    shorter than ``length``. The driver holds one total per source.
    """
    rows = stored(tokens(docs, tokenizer, end), "tokens")
    per_task = rows.groupBy("source", "task").agg(F.sum("doc_tokens").alias("n"))
    before = Window.partitionBy("source").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    starts = stored(per_task.select(
        "source", "task", "n", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("queue_start")), "queue-starts")
    totals = {r["source"]: r["n"] for r in starts.groupBy("source").agg(F.sum("n").alias("n")).collect()}
    queues = sorted(totals, key=lambda s: (s is None, s))
    if not queues:
        queues, totals = [None], {None: 0}
    place = {s: i for i, s in enumerate(queues)}
    rounds = Rounds([totals[s] for s in queues], shares and [shares.get(s, 0.0) for s in queues], length)

    def run(batches):
        for batch in batches:
            out: dict[str, list] = {k: [] for k in ("row", "start", "length", "crc", "tokens", "place")}
            for i, (source, start, ids) in enumerate(zip(batch.column(1).to_pylist(), batch.column(2).to_pylist(),
                                                         batch.column(3))):
                ids = ids.as_buffer()
                view, count = memoryview(ids), ids.size // 4
                begins, places = rounds.pieces(place[source], start, count)
                ends = np.append(begins[1:], count)
                out["row"].append(np.full(len(begins), i))
                out["start"].append(begins)
                out["length"].append(ends - begins)
                out["place"].append(places)
                out["tokens"].append(np.full(len(begins), count))
                out["crc"].append(np.array([zlib.crc32(view[4 * a:4 * b]) for a, b in zip(
                    begins.tolist(), ends.tolist())], np.int64))
            if not out["row"]:
                continue
            col = {k: np.concatenate(v) for k, v in out.items()}
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(col["row"])), *[pa.array(x, pa.int64()) for x in (
                    col["start"], col["length"], col["crc"], col["tokens"], col["place"] // length,
                    col["place"] % length)]],
                ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"])

    key = docs.schema["doc_id"].dataType.simpleString()
    joined = rows.join(starts.select(F.col("source").alias("_source"), F.col("task").alias("_task"), "queue_start"),
                       F.col("source").eqNullSafe(F.col("_source")) & (F.col("task") == F.col("_task")))
    return joined.select("doc_id", "source", (F.col("queue_start") + F.col("task_start")).alias("start"), "ids").mapInArrow(
        run, f"doc_id {key}, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long")
