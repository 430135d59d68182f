"""Log-likelihood of documents under a gated recurrent language model.

The probability of a word is that of its class, given the words so far, times
that of the word within its class. A small gated recurrent network predicts the
classes; its state runs through a whole document. It is trained on all documents:
every task runs truncated backpropagation over its own, and the weights of all
tasks are averaged after each pass. Word counts within the classes cover the
complete corpus too and are joined with the documents' words.
"""

from __future__ import annotations

import heapq
from collections import Counter
from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelake.llm.common import stored

#: Stands for the end of a document among its words, none of which is empty.
END = b""


def words(text: str | None) -> list[bytes]:
    """The text's words with A-Z lowered, as UTF-8, and the end."""
    parts = (text or "").encode("utf-8", "replace").lower().split()
    parts.append(END)
    return parts


def word_counts(docs: DataFrame, most: int = 500_000) -> DataFrame:
    """(word, n) over all texts of ``docs``. Tasks add up what they read
    before the shuffle, at most ``most`` words at a time."""

    def run(batches):
        seen: Counter = Counter()

        def flush():
            return pa.RecordBatch.from_arrays([pa.array(seen.keys(), pa.binary()), pa.array(seen.values(), pa.int64())],
                                              ["word", "n"])

        for batch in batches:
            for text in batch.column(0):
                seen.update(words(text.as_py()))
                if len(seen) > most:
                    yield flush()
                    seen.clear()
        yield flush()

    return docs.select("text").mapInArrow(run, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))


class Classes:
    """Classes of words: one for each of the most frequent words, the others
    by their last two bytes before any punctuation; class 0 has the rest."""

    def __init__(self, single: list[bytes], endings: list[bytes]):
        self.single = {w: i for i, w in enumerate(single, 1)}
        self.endings = {w: i for i, w in enumerate(endings, len(single) + 1)}
        self.count = 1 + len(single) + len(endings)

    def of(self, word: bytes) -> int:
        return self.single.get(word) or self.endings.get(word.rstrip(b".,;:!?")[-2:], 0)


class Network:
    """A gated recurrent network over classes, in numpy.

    Arrays of the two gates and the new state start with an axis for these
    three, so that each is one block of memory.
    """

    def __init__(self, classes: int, hidden: int = 16, seed: int = 1):
        draw = np.random.default_rng(seed)
        self.hidden = hidden

        def drawn(*shape: int) -> np.ndarray:
            return draw.normal(0, 0.15, shape).astype(np.float32)

        def gated(rows: int) -> np.ndarray:
            return np.stack(np.split(drawn(rows, 3 * hidden), 3, axis=1))

        #: gate inputs per class read, recurrent weights, output weights with the bias as last row
        self.weights = [gated(classes), gated(hidden),
                        np.vstack([drawn(hidden, classes), np.zeros((1, classes), np.float32)])]

    def _step(self, inputs: np.ndarray, state: np.ndarray) -> tuple[np.ndarray, ...]:
        """The next state, and what its gradient needs. Works in place, as new
        arrays cost more time than the arithmetic."""
        g = state @ self.weights[1]
        gates = g[:2]
        gates += inputs[:2]
        np.exp(np.negative(gates, out=gates), out=gates)
        gates += 1
        np.reciprocal(gates, out=gates)
        new = gates[1] * g[2]
        new += inputs[2]
        np.tanh(new, out=new)
        after = state - new
        after *= gates[0]
        after += new
        return after, gates, new, g[2]

    def run(self, read: np.ndarray, fresh: np.ndarray, state: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """States before each step's output, and the last one. ``read`` has a
        row of classes per step; ``fresh`` marks the starts of documents."""
        states, inputs = np.empty((*read.shape, self.hidden), np.float32), self.weights[0].take(read, axis=1)
        for t in range(len(read)):
            if fresh[t].any():
                state = state * ~fresh[t][:, None]
            state = states[t] = self._step(inputs[:, t], state)[0]
        return states, state

    def _outputs(self, states: np.ndarray, targets: np.ndarray, rows: int = 512) -> Iterator[tuple]:
        """For some ``rows`` at a time, which fit into the processor's cache:
        their slice, their states with a one for the bias, the exponentials of
        their outputs, the sums of these, where those of the targets stand, and
        the targets' outputs."""
        flat = np.ones((targets.size, self.hidden + 1), np.float32)
        flat[:, :-1] = states.reshape(-1, self.hidden)
        ones, targets = np.ones(self.weights[2].shape[1], np.float32), targets.ravel()
        for lo in range(0, len(flat), rows):
            part = slice(lo, min(lo + rows, len(flat)))
            found = flat[part] @ self.weights[2]
            chosen = np.arange(len(found)), targets[part]
            wanted = found[chosen]
            np.exp(found, out=found)
            yield part, flat[part], found, found @ ones, chosen, wanted

    def log_probability(self, states: np.ndarray, targets: np.ndarray) -> np.ndarray:
        """Natural log-probability of each target class."""
        found = np.empty(targets.size, np.float32)
        for part, _, _, total, _, wanted in self._outputs(states, targets):
            found[part] = wanted - np.log(total)
        return found.reshape(targets.shape)

    def gradients(self, read: np.ndarray, fresh: np.ndarray, targets: np.ndarray,
                  state: np.ndarray) -> tuple[list[np.ndarray], np.ndarray]:
        """Of the mean loss in a window, per weight, and the last state. They
        stop at the start of the window; ``state`` is carried into it."""
        n, inputs, kept = self.hidden, self.weights[0].take(read, axis=1), np.float32(1) - fresh[..., None]
        before, states, new, g = np.empty((4, *read.shape, n), np.float32)
        gates = np.empty((2, *read.shape, n), np.float32)
        for t in range(len(read)):
            np.multiply(state, kept[t], out=before[t])
            state, gates[:, t], new[t], g[t] = self._step(inputs[:, t], before[t])
            states[t] = state
        d, output = np.empty((read.size, n), np.float32), np.zeros_like(self.weights[2])
        for part, flat, p, total, chosen, _ in self._outputs(states, targets):
            p[chosen] -= total
            scale = (1 / (total * np.float32(read.size)))[:, None]
            np.multiply(p @ self.weights[2][:-1].T, scale, out=d[part])
            output += (flat * scale).T @ p
        d = d.reshape(states.shape)
        # what a change of the state after a step says about the step's inputs
        z, r = gates
        by_new = (1 - z) * (1 - new * new)
        slopes = np.empty_like(inputs)
        np.multiply(before - new, z * (1 - z), out=slopes[0])
        np.multiply(by_new, r, out=slopes[2])
        np.multiply(slopes[2], g * (1 - r), out=slopes[1])
        back = self.weights[1].transpose(0, 2, 1).copy()
        for t in range(len(read) - 1, -1, -1):
            slopes[:, t] *= d[t]
            if t:
                later = (slopes[:, t] @ back).sum(axis=0)
                later += d[t] * z[t]
                later *= kept[t]
                d[t - 1] += later
        recurrent = before.reshape(-1, n).T @ slopes.reshape(3, -1, n)
        np.multiply(d, by_new, out=slopes[2])
        order = np.argsort(read, axis=None, kind="stable")
        classes, starts = np.unique(read.ravel()[order], return_index=True)
        by_class = np.zeros_like(self.weights[0])
        by_class[:, classes] = np.add.reduceat(slopes.reshape(3, -1, n).take(order, axis=1), starts, axis=1)
        return [by_class, recurrent, output], state

    def train(self, parts: Iterable[Lanes], rate: float, window: int = 16) -> int:
        """Truncated backpropagation through all documents of ``parts``, once.
        Returns how many words they have."""
        moments, done, seen = [(np.zeros_like(w), np.zeros_like(w)) for w in self.weights], 0, 0
        for lanes in parts:
            seen += int(lanes.filled.sum())
            state = np.zeros((lanes.read.shape[1], self.hidden), np.float32)
            for part in lanes.windows(window):
                read, fresh, targets = (x[part] for x in (lanes.read, lanes.fresh, lanes.targets))
                grads, state = self.gradients(read, fresh, targets, state[part[1]])
                done += 1
                for w, grad, (m, v) in zip(self.weights, grads, moments):  # Adam
                    m += 0.1 * (grad - m)
                    v += 0.01 * (grad * grad - v)
                    w -= (rate * (m / (1 - 0.9 ** done)) / (np.sqrt(v / (1 - 0.99 ** done)) + 1e-7)).astype(np.float32)
        return seen


class Lanes:
    """Documents laid end to end in parallel lanes, so that every step works
    on many of them. ``read`` is the class before ``targets``; a document starts
    with the end class of the one before it. Longer lanes come first, so those
    still ``open`` at a step are the first ones."""

    def __init__(self, docs: list[np.ndarray], end: int, lanes: int):
        sizes = np.array([len(d) for d in docs], np.int64)
        lanes = max(1, min(lanes, len(docs)))
        heap = [(0, lane) for lane in range(lanes)]
        place = np.zeros((len(docs), 2), np.int64)
        for k in np.argsort(-sizes, kind="stable").tolist():
            filled, lane = heap[0]
            place[k] = lane, filled
            heapq.heapreplace(heap, (filled + int(sizes[k]), lane))
        filled = np.zeros(lanes, np.int64)
        for size, lane in heap:
            filled[lane] = size
        order = np.argsort(-filled, kind="stable")
        place[:, 0] = np.argsort(order)[place[:, 0]]
        self.places, self.filled = place.tolist(), filled[order]
        shape = int(filled.max()), lanes
        self.targets = np.zeros(shape, np.int16)
        self.read = np.full(shape, end, np.int16)
        self.fresh = np.zeros(shape, bool)
        for doc, (lane, at) in zip(docs, self.places):
            self.targets[at:at + len(doc), lane] = doc
            self.read[at + 1:at + len(doc), lane] = doc[:-1]
            self.fresh[at, lane] = True

    def windows(self, size: int) -> Iterator[tuple[slice, slice]]:
        """Steps and the lanes open in them, which all run to the last step."""
        lo = 0
        while lo < len(self.read):
            lanes = int((self.filled > lo).sum())
            hi = min(lo + size, int(self.filled[lanes - 1]))
            yield slice(lo, hi), slice(0, lanes)
            lo = hi


class Model:
    """What tasks need to score documents: the network, the classes and the
    counts of the frequent words. Its size is bounded."""

    def __init__(self, classes: Classes, network: Network, known: dict[bytes, int], class_totals: np.ndarray,
                 tokens: int, types: int):
        self.classes, self.network, self.known = classes, network, known
        self.tokens, self.types = tokens, types
        self.end = classes.of(END)
        self.within = np.log10(class_totals)

    def score(self, texts: list[str | None], lanes: int = 512) -> dict[str, pa.Array]:
        """Per text: its tokens (n_tokens), how many of them are frequent
        words and their sum of log10(count + 1), the log10-probability of the
        classes less the size of each class, and the other words."""
        parts = [words(t) for t in texts]
        sizes = np.array([len(p) for p in parts], np.int64)
        flat = pa.array(chain.from_iterable(parts), pa.binary()).dictionary_encode()
        kinds, codes = flat.dictionary, flat.indices.to_numpy()
        listed = kinds.to_pylist()
        n = np.array([self.known.get(w, -1) for w in listed], np.int64)
        counted, rare = np.where(n < 0, 0.0, np.log10(np.maximum(n, 0) + 1))[codes], (n < 0)[codes]
        classes = np.array([self.classes.of(w) for w in listed], np.int16)[codes]
        begins = np.cumsum(sizes) - sizes
        docs = np.split(classes, begins[1:]) if len(texts) else []
        laid = Lanes(docs, self.end, lanes)
        found = np.zeros(laid.targets.shape, np.float32)
        state = np.zeros((laid.targets.shape[1], self.network.hidden), np.float32)
        for part in laid.windows(16):
            states, state = self.network.run(laid.read[part], laid.fresh[part], state[part[1]])
            found[part] = self.network.log_probability(states, laid.targets[part])
        chances = np.array([found[at:at + len(d), lane].sum(dtype=np.float64) for d, (lane, at) in zip(docs, laid.places)])
        others = np.add.reduceat(rare, begins, dtype=np.int64)
        return {"n_tokens": pa.array(sizes), "frequent": pa.array(sizes - others),
                "counted": pa.array(np.add.reduceat(counted, begins)),
                "classes": pa.array(chances / np.log(10) - np.add.reduceat(self.within[classes], begins)),
                "others": pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(others)), pa.int32()),
                                                   kinds.take(pa.array(codes[rare])))}


def _sequences(docs: DataFrame, classes: Classes) -> DataFrame:
    """The classes of each text's words, as 16-bit numbers."""
    def run(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array(
                (np.array([classes.of(w) for w in words(text.as_py())], np.int16).tobytes() for text in batch.column(0)),
                pa.binary())], ["classes"])

    return docs.select("text").mapInArrow(run, "classes binary")


def _laid(batches: Iterable[pa.RecordBatch], end: int, lanes: int = 256, most: int = 2_000_000) -> Iterator[Lanes]:
    """All sequences in lanes, about ``most`` words at a time."""
    docs, size = [], 0
    for batch in batches:
        for sequence in batch.column(0):
            docs.append(np.frombuffer(sequence.as_py(), np.int16))
            size += len(docs[-1])
            if size >= most:
                yield Lanes(docs, end, lanes)
                docs, size = [], 0
    if docs:
        yield Lanes(docs, end, lanes)


def fit(network: Network, sequences: DataFrame, end: int, rates: tuple[float, ...] = (0.02, 0.006)) -> None:
    """Trains ``network`` on all ``sequences``, one pass per rate.

    Every task starts a pass from the same weights and learns from its own
    documents. The new weights are the tasks' mean, by their numbers of words;
    the driver gets one row per weight.
    """
    for rate in rates:
        def run(batches, rate=rate):
            seen = network.train(_laid(batches, end), rate)  # the task's own copy
            if seen:
                flat = np.concatenate([w.ravel() for w in network.weights]).astype(np.float64)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(range(len(flat)), pa.int32()), pa.array(flat * seen), pa.array([seen] * len(flat), pa.int64())],
                    ["place", "weighted", "seen"])

        flat = np.concatenate([w.ravel() for w in network.weights])
        for row in sequences.mapInArrow(run, "place int, weighted double, seen long").groupBy("place").agg(
                (F.sum("weighted") / F.sum("seen")).alias("weight")).collect():
            flat[row["place"]] = row["weight"]
        ends = np.cumsum([w.size for w in network.weights])
        network.weights = [part.reshape(w.shape) for part, w in zip(np.split(flat, ends[:-1]), network.weights)]


def train(docs: DataFrame, counts: DataFrame, single: int = 32, endings: int = 80,
          most_known: int = 200_000) -> Model:
    """The model for training documents ``docs`` and their word ``counts``.

    The driver gets at most ``most_known`` frequent words with their counts,
    one row per class and one per weight of the network.
    """
    tokens, types = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count(F.lit(1))).first()
    # the lowest count of which so few words have as many or more
    least, above = 1 << 62, 0
    for row in counts.groupBy("n").agg(F.count(F.lit(1)).alias("words")).orderBy(F.desc("n")).toLocalIterator():
        above += row["words"]
        if above > most_known:
            break
        least = row["n"]
    known = {bytes(r["word"]): r["n"] for r in counts.where(F.col("n") >= least).toLocalIterator()}
    top = [w for w, _ in sorted(known.items(), key=lambda x: (-x[1], x[0])) if w != END][:single - 1]
    mass: Counter = Counter()
    for w, n in known.items():
        mass[w.rstrip(b".,;:!?")[-2:]] += n
    classes = Classes([END, *top], [e for e, _ in sorted(mass.items(), key=lambda x: (-x[1], x[0])) if e][:endings])

    def total(batches):
        for batch in batches:
            own = np.fromiter((classes.of(w) for w in batch.column(0).to_pylist()), np.int64, batch.num_rows)
            n = np.bincount(own, batch.column(1).to_numpy(), classes.count).astype(np.int64)
            kinds = np.bincount(own, minlength=classes.count)
            yield pa.RecordBatch.from_arrays([pa.array(range(classes.count), pa.int32()), pa.array(n + kinds)],
                                             ["class", "n"])

    totals = np.ones(classes.count)  # one more for a word never seen
    for row in counts.mapInArrow(total, "class int, n long").groupBy("class").agg(F.sum("n").alias("n")).collect():
        totals[row["class"]] += row["n"]
    network = Network(classes.count)
    # training starts from the classes' shares
    network.weights[2][-1] = np.log(totals / totals.sum())
    fit(network, stored(_sequences(docs, classes), "class-sequences"), classes.of(END))
    return Model(classes, network, known, totals, tokens, types)


def scored(docs: DataFrame, counts: DataFrame, model: Model) -> DataFrame:
    """For every row of ``docs``: doc_id, n_tokens, n_known, train_tokens,
    base_score (words drawn independently by their add-one counts) and score.

    Both scores are log10-probabilities of the whole text and its end. A null
    text is an empty one. Words that are not frequent meet their counts in a
    join, where none of them can be a hot key.
    """

    def run(batches):
        row, task = 0, TaskContext.get().partitionId()
        for batch in batches:
            for lo in range(0, batch.num_rows, 4000):
                part = batch.slice(lo, 4000)
                columns = model.score(part.column(1).to_pylist())
                rows = (np.int64(task) << 36) + np.arange(row, row + part.num_rows)
                row += part.num_rows
                yield pa.RecordBatch.from_arrays([pa.array(rows), part.column(0), *columns.values()],
                                                 ["row", "doc_id", *columns])

    key = docs.schema["doc_id"].dataType.simpleString()
    found = stored(docs.select("doc_id", "text").mapInArrow(
        run, f"row long, doc_id {key}, n_tokens long, frequent long, counted double, classes double, "
             "others array<binary>"), "recurrent-scores")
    rare = (found.select("row", F.explode("others").alias("word")).join(counts, "word").groupBy("row")
            .agg(F.count(F.lit(1)).alias("rare"), F.sum(F.log10(F.col("n") + 1)).alias("rare_counted")))
    counted = F.col("counted") + F.coalesce("rare_counted", F.lit(0.0))
    size = float(np.log10(model.tokens + model.types + 1))
    return found.drop("others").join(rare, "row", "left").select(
        "doc_id", "n_tokens", (F.col("frequent") + F.coalesce("rare", F.lit(0))).alias("n_known"),
        F.lit(model.tokens).cast("long").alias("train_tokens"), (counted - F.col("n_tokens") * size).alias("base_score"),
        (counted + F.col("classes")).alias("score"))
