"""Exact search for the vectors with the largest inner products.

Vectors are indexed by posting lists per dimension, cut into segments of equal
quantised impact. A block of queries reads the segments by descending impact
and adds up scores. After each impact, the length of what is still unread
bounds every vector's score; once few vectors can be among the best, those are
scored exactly and the remaining segments are skipped.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window


def _matrix(column: pa.ListArray, scale: float) -> tuple[np.ndarray, np.ndarray]:
    """The vectors times ``scale``, rounded down, and which rows hold only
    finite numbers. Shorter vectors are filled with zeros."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    flat, ends = column.flatten(), np.cumsum(np.append(0, column.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)))
    values = flat.to_numpy(zero_copy_only=False).astype(np.float64)  # null becomes nan
    rows = np.repeat(np.arange(len(column)), np.diff(ends))
    found = np.zeros((len(column), int(np.diff(ends).max(initial=0))))
    found[rows, np.arange(len(values)) - ends[rows]] = np.floor(values * scale)
    valid = np.isfinite(found).all(axis=1) & column.is_valid().to_numpy(zero_copy_only=False)
    return found, valid


def _widened(matrix: np.ndarray, width: int) -> np.ndarray:
    return np.pad(matrix, ((0, 0), (0, width - matrix.shape[1]))) if matrix.shape[1] < width else matrix


class Index:
    """Posting segments of a block of vectors, by descending impact.

    Impacts are components in whole steps; a segment has those of one power of
    two. As vectors are dense, so are postings: a segment is a matrix of
    impacts, zero where another segment has the component.
    """

    def __init__(self, vectors: np.ndarray):
        self.vectors = vectors
        # a quarter of the typical size of a component; the largest ones share an impact
        self.step = max(math.sqrt(float(np.square(vectors).mean())) / 4, 0.5) if vectors.size else 1.0
        impact = np.clip(np.rint(vectors / self.step), -63, 63)
        power = np.frexp(impact)[1]
        self.segments: list[np.ndarray] = []
        #: per segment, the length of each vector's part that is unread after it
        self.unread: list[np.ndarray] = []
        rest, error = np.square(vectors).sum(axis=1), np.square(vectors - impact * self.step)
        for value in range(int(power.max(initial=0)), 0, -1):
            at = power == value
            rest = rest + np.where(at, error - np.square(vectors), 0).sum(axis=1)
            self.segments.append(np.where(at, impact * self.step, 0).astype(np.float32))
            self.unread.append(np.sqrt(np.maximum(rest, 0)).astype(np.float32))

    def possible(self, queries: np.ndarray, own: np.ndarray, k: int, few: float = 0.02) -> tuple[np.ndarray, np.ndarray]:
        """Pairs (row, query) that include each query's ``k`` best rows other
        than its ``own`` (-1 if it has none here), ties included."""
        n, count = len(self.vectors), len(queries)
        if n <= k + 1:
            rows, columns = np.divmod(np.arange(n * count), count)
            return self._without(rows, columns, own)
        lengths = np.sqrt((queries * queries).sum(axis=1)).astype(np.float32)
        scores = np.zeros((n, count), np.float32)
        weights = np.ascontiguousarray(queries.T, np.float32)
        reached = None
        whole = float(np.square(self.vectors).sum())
        for segment, unread in zip(self.segments, self.unread):
            scores += segment @ weights
            if np.square(unread).sum() > whole / 8 and segment is not self.segments[-1]:
                continue  # too much is unread for a proof
            bound = unread[:, None] * lengths
            bound += 1e-4 * (lengths * np.abs(self.vectors).max() * math.sqrt(self.vectors.shape[1]) + 1)  # rounding
            best = np.ascontiguousarray(scores.T)
            best[np.flatnonzero(own >= 0), own[own >= 0]] = -np.inf
            best = np.argpartition(best, n - k, axis=1)[:, n - k:]
            # the exact scores of any k rows are a proven lower bound of the k best
            least = self.exact(queries, best.ravel(), np.repeat(np.arange(count), k)).reshape(count, k).min(axis=1)
            reached = scores + bound >= least.astype(np.float32)
            if reached.mean() <= few:
                break
        rows, columns = np.nonzero(reached) if reached is not None else np.divmod(np.arange(n * count), count)
        return self._without(rows, columns, own)

    @staticmethod
    def _without(rows: np.ndarray, columns: np.ndarray, own: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        keep = own[columns] != rows
        return rows[keep], columns[keep]

    def exact(self, queries: np.ndarray, rows: np.ndarray, columns: np.ndarray) -> np.ndarray:
        """Inner products of the pairs, as integers."""
        whole = np.abs(queries).max(initial=0) * np.abs(self.vectors).max(initial=0) * max(1, queries.shape[1]) < 2 ** 53
        a, b = (x if whole else x.astype(np.int64) for x in (self.vectors, queries))
        found = np.empty(len(rows), np.int64)
        for lo in range(0, len(rows), 1 << 16):
            part = slice(lo, lo + (1 << 16))
            found[part] = np.einsum("ij,ij->i", a[rows[part]], b[columns[part]])
        return found


class Best:
    """The ``k`` best (score, vec_id) of each query so far."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, k: int):
        self.ids, self.vectors, self.k = ids, vectors, k
        self.found = [np.zeros(0, np.int64)] * 3  # query number, score, vec_id

    def read(self, ids: np.ndarray, vectors: np.ndarray, together: int = 256) -> None:
        """Takes a block of candidates into account."""
        width = max(vectors.shape[1], self.vectors.shape[1])
        index, self.vectors = Index(_widened(vectors, width)), _widened(self.vectors, width)
        order = np.argsort(ids)
        at = order[np.minimum(np.searchsorted(ids, self.ids, sorter=order), len(ids) - 1)]
        own = np.where(ids[at] == self.ids, at, -1)
        parts = [self.found]
        for lo in range(0, len(self.ids), together):
            queries = self.vectors[lo:lo + together]
            rows, columns = index.possible(queries, own[lo:lo + together], self.k)
            parts.append([columns + lo, index.exact(queries, rows, columns), ids[rows]])
        query, score, vec = (np.concatenate(x) for x in zip(*parts))
        order = np.lexsort((vec, -score, query))
        query = query[order]
        rank = np.arange(len(query)) - np.searchsorted(query, query)
        order = order[rank < self.k]
        self.found = [query[rank < self.k], score[order], vec[order]]


def _searched(batches: Iterable[pa.RecordBatch], k: int, scale: float) -> Iterator[pa.RecordBatch]:
    """Best candidates per query and cell. Rows come sorted by cell, queries
    first, then by vec_id; of rows with one vec_id the first counts."""
    cell, best, queries, last = None, None, [], None

    def found() -> Iterator[pa.RecordBatch]:
        if best is not None:
            query, score, vec = best.found
            yield pa.RecordBatch.from_arrays([pa.array(best.ids[query]), pa.array(vec), pa.array(score)],
                                             ["query_id", "vec_id", "score"])

    for batch in batches:
        cells, kinds, ids = (batch.column(i).to_numpy(zero_copy_only=False) for i in range(3))
        vectors, valid = _matrix(batch.column(3), scale)
        edges = np.flatnonzero((np.diff(cells) != 0) | (np.diff(kinds) != 0)) + 1
        for lo, hi in zip([0, *edges], [*edges, len(ids)]):
            if cells[lo] != cell:
                yield from found()
                cell, best, queries, last = cells[lo], None, [], None
            own = ids[lo:hi]
            fresh = np.append(last != (kinds[lo], own[0]), own[1:] != own[:-1]) & valid[lo:hi]
            last = kinds[lo], own[-1]
            if not fresh.any():
                continue
            if not kinds[lo]:
                queries.append((own[fresh], vectors[lo:hi][fresh]))
                continue
            if queries:
                width = max(v.shape[1] for _, v in queries)
                best = Best(np.concatenate([i for i, _ in queries]), np.concatenate([_widened(v, width) for _, v in queries]), k)
                queries = []
            if best is not None:
                best.read(own[fresh], vectors[lo:hi][fresh])
    yield from found()


def nearest(vectors: DataFrame, is_query, k: int = 5, scale: float = 1.0, most_queries: int = 20_000,
            most_vectors: int = 1_000_000) -> DataFrame:
    """(query_id, rank, vec_id, score): for every row of ``vectors`` (vec_id,
    embedding) that satisfies ``is_query``, the ``k`` other rows with the
    largest inner products, ties to the smaller vec_id.

    Components are multiplied by ``scale`` and rounded down first; scores must
    fit into 64 bits. Vectors that are null or hold a null or non-finite number
    take no part, nor do rows without a vec_id. Shorter vectors are filled with
    zeros. Of rows with one vec_id, the smallest vector counts.

    Blocks of at most about ``most_queries`` queries meet parts of about
    ``most_vectors`` vectors, each pair in one task, which reads the vectors
    as a stream.
    """
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), "embedding", is_query.alias("asks")).where(
        "vec_id is not null")
    total, asking = rows.agg(F.count(F.lit(1)), F.count_if("asks")).first()
    blocks = max(1, math.ceil(asking / most_queries))
    tasks = int(vectors.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    parts = max(math.ceil(total / most_vectors), math.ceil(tasks / blocks))
    place = F.xxhash64("vec_id")
    block, part = F.pmod(place, F.lit(blocks)), F.pmod(F.shiftright(place, 32), F.lit(parts))

    def cells(kind: int, cell, count: int) -> DataFrame:
        other = F.explode(F.sequence(F.lit(0), F.lit(count - 1))).alias("other")
        return rows.where("asks" if kind == 0 else "true").select("*", other).select(
            cell.cast("int").alias("cell"), F.lit(kind).alias("kind"), "vec_id", "embedding")

    both = cells(0, block * parts + F.col("other"), parts).union(cells(1, F.col("other") * parts + part, blocks))
    found = both.repartition(blocks * parts, "cell").sortWithinPartitions("cell", "kind", "vec_id", "embedding").mapInArrow(
        lambda batches: _searched(batches, k, scale), "query_id long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
