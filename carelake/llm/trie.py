"""The prefix trie of conversations: which ones start with the same turns.

Conversations become sequences of turn codes, which are sorted and cut into
ranges. Every range builds a ternary search tree over its own numbering of the
codes. Nodes on the edges of a range may go on in the next one; their figures
are merged afterwards.
"""

from __future__ import annotations

import hashlib
from collections import deque
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from carelake.llm.common import stored

#: A turn's code: 16 bytes of a digest of role and text, 4 of the text's length.
WIDTH = 20

#: What a range returns: its nodes, and parts of the lists of conversations that
#: end at its first and last node (``piece``). ``key`` names a node across ranges.
_NODES = pa.schema([
    ("conv_id", pa.int64()), ("depth", pa.int64()), ("parent_conv_id", pa.int64()), ("n_convs", pa.int64()),
    ("n_children", pa.int64()), ("n_leaves", pa.int64()), ("saved_chars", pa.int64()), ("ends", pa.string()),
    ("length", pa.int64()), ("key", pa.binary()), ("parent_key", pa.binary()), ("shard", pa.int32()), ("side", pa.int32()),
    ("reach", pa.int64()), ("piece", pa.string())])

#: Sides of a range: on the way to its first sequence, to its last one, to both.
FIRST, LAST, BOTH = 1, 2, 3


def sequences(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """(conv_id, path) per conversation: the codes of its turns, one after the
    other, in the order of ``turn`` (null first; ties by role and text codes).

    ``turns`` has conv_id, turn, role and text; a null role or text is an empty
    one. Turns without a conv_id belong to no conversation. ``conversations``
    (conv_id) adds those that may have no turns. The codes of one conversation
    must fit into a task, its texts need not.
    """
    role, text = (F.coalesce(name, F.lit("")) for name in ("role", "text"))
    digest = F.sha2(F.concat(F.length(role).cast("string"), F.lit(":"), role, text), 256)
    code = F.concat(F.substring(digest, 1, 2 * (WIDTH - 4)), F.lpad(F.hex(F.length(text)), 8, "0"))
    found = turns.select(F.col("conv_id").cast("long"), F.struct("turn", code.alias("code")).alias("step"))
    if conversations is not None:
        found = found.unionByName(conversations.select(F.col("conv_id").cast("long")), allowMissingColumns=True)
    steps = F.sort_array(F.collect_list("step"))
    return found.where("conv_id is not null").groupBy("conv_id").agg(
        F.unhex(F.array_join(F.transform(steps, lambda s: s["code"]), "")).alias("path"))


class Tree:
    """A ternary search tree over sorted, distinct sequences of numbers. Nodes
    are numbered in the order of their creation, parents before children."""

    def __init__(self, paths: list[list[int]]):
        self.label, self.low, self.high, self.down, self.parent = [-1], [-1], [-1], [-1], [-1]
        self.end = [0] * len(paths)
        # medians first, so that siblings form a balanced search tree
        spans = deque([(0, len(paths))])
        while spans:
            lo, hi = spans.popleft()
            if lo < hi:
                middle = (lo + hi) // 2
                self.end[middle] = self._insert(paths[middle])
                spans.extend(((lo, middle), (middle + 1, hi)))

    def _insert(self, path: list[int]) -> int:
        label, node = self.label, 0
        for code in path:
            links, at = self.down, node
            while (below := links[at]) >= 0 and label[below] != code:
                links, at = (self.low if code < label[below] else self.high), below
            if below < 0:
                below = links[at] = len(label)
                for column, value in ((label, code), (self.low, -1), (self.high, -1), (self.down, -1), (self.parent, node)):
                    column.append(value)
            node = below
        return node

    def route(self, end: int) -> list[int]:
        """The nodes from the root to ``end``."""
        nodes = [end]
        while nodes[-1]:
            nodes.append(self.parent[nodes[-1]])
        return nodes[::-1]


def _runs(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[bytes, int, int, list[str]]]:
    """Equal neighbours of the sorted (path, conv_id) rows: the path, how many
    rows, the first conv_id and all of them as text, in parts."""
    path, count, first, parts = None, 0, 0, []
    for batch in batches:
        paths, ids = batch.column(0).to_pylist(), batch.column(1).to_pylist()
        lo = 0
        for at in range(1, len(paths) + 1):
            if at < len(paths) and paths[at] == paths[lo]:
                continue
            if paths[lo] != path:
                if path is not None:
                    yield path, count, first, parts
                path, count, first, parts = paths[lo], 0, ids[lo], []
            count += at - lo
            parts.append(",".join(map(str, ids[lo:at])))
            lo = at
    if path is not None:
        yield path, count, first, parts


def _sha(parts: Iterable[str]) -> str:
    digest = hashlib.sha256()
    for n, part in enumerate(parts):
        digest.update(("," * (n > 0) + part).encode())
    return digest.hexdigest()


def _shard(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The nodes of one range. Those on the way to its first and last sequence
    have a key, under which other ranges may hold more of the same node."""
    paths, counts, firsts, ends, edges, last = [], [], [], [], [], []
    for path, count, first, parts in _runs(batches):
        if len(paths) == 1:
            edges = [(0, last)]
        elif paths:
            ends[-1] = _sha(last)
        paths.append(path)
        counts.append(count)
        firsts.append(first)
        ends.append(None)
        last = parts
    if not paths:
        return
    edges.append((len(paths) - 1, last))
    kinds, numbers = np.unique(np.array([p[at:at + WIDTH] for p in paths for at in range(0, len(p), WIDTH)], f"S{WIDTH}"),
                               return_inverse=True)
    cuts, numbers = np.cumsum([0] + [len(p) // WIDTH for p in paths]).tolist(), numbers.tolist()
    tree = Tree([numbers[lo:hi] for lo, hi in zip(cuts, cuts[1:])])

    lengths = [int.from_bytes(k.ljust(WIDTH, b"\0")[-4:], "big") for k in kinds.tolist()]
    size, parent = len(tree.label), tree.parent
    length = [0] + [lengths[code] for code in tree.label[1:]]
    members, smallest, own_ends = [0] * size, [(1 << 63) - 1] * size, [None] * size
    for node, count, first, digest in zip(tree.end, counts, firsts, ends):
        members[node], smallest[node], own_ends[node] = count, first, digest
    depth, children, leaves, saved = ([0] * size for _ in range(4))
    for node in range(1, size):
        depth[node] = depth[parent[node]] + 1
    for node in range(size - 1, -1, -1):  # children before parents
        leaves[node] += not children[node]
        saved[node] += (members[node] - 1) * length[node]
        if node:
            up = parent[node]
            members[up] += members[node]
            smallest[up] = min(smallest[up], smallest[node])
            children[up] += 1
            leaves[up] += leaves[node]
            saved[up] += saved[node]

    keys, sides, reach, shard = [None] * size, [0] * size, [None] * size, TaskContext.get().partitionId()
    for side, k in ((FIRST, 0), (LAST, len(paths) - 1)):
        digest, total = hashlib.sha256(), 0
        for step, node in enumerate(tree.route(tree.end[k])):
            if step:
                digest.update(paths[k][(step - 1) * WIDTH:step * WIDTH])
            total += length[node]
            keys[node], reach[node] = digest.digest(), total
            sides[node] |= side
    above = parent[1:]
    columns = [smallest, depth, [None] + [smallest[p] for p in above], members, children, leaves, saved, own_ends, length,
               keys, [None] + [keys[p] for p in above], [shard] * size, sides, reach, [None] * size]
    for lo in range(0, size, 20_000):
        yield pa.RecordBatch.from_arrays([pa.array(c[lo:lo + 20_000], f.type) for c, f in zip(columns, _NODES)],
                                         schema=_NODES)
    for k, parts in edges:
        for n, piece in enumerate(parts):
            yield pa.RecordBatch.from_pylist(
                [{"key": keys[tree.end[k]], "shard": shard, "reach": n, "piece": piece}], schema=_NODES)


def _digests(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One digest per key over its pieces, which come in order."""
    key, digest = None, None

    def done() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([key], pa.binary()), pa.array([digest.hexdigest()])],
                                          ["end_key", "all_ends"])

    for batch in batches:
        for own, piece in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            if own == key:
                digest.update(b"," + piece.encode())
                continue
            if key is not None:
                yield done()
            key, digest = own, hashlib.sha256(piece.encode())
    if key is not None:
        yield done()


def _merged(edges: DataFrame) -> DataFrame:
    """One row per node on the edge of a range, from its rows of all ranges.

    Figures of ranges add up, but for nodes that an earlier range has too.
    These are the first steps to a range's first sequence, so what they count
    twice for a node above them is a difference of lengths along that way. A
    childless node is a leaf once, and only if no range has children of it.
    """
    nodes = edges.where("piece is null")
    shared = nodes.groupBy("key").agg(F.min("shard").alias("owner"), (F.sum("n_children") > 0).alias("inner"))
    nodes = nodes.join(shared, "key").withColumn("again", F.col("shard") > F.col("owner"))
    no_leaf = (F.col("n_children") == 0) & (F.col("again") | F.col("inner"))
    ranges = nodes.groupBy("shard").agg(
        F.max(F.when(F.col("again"), F.col("depth"))).alias("again_depth"),
        F.max(F.when(F.col("again"), F.col("reach"))).alias("again_reach"),
        *(F.count_if(no_leaf & (F.col("side") == side)).alias(f"no_leaf_{side}") for side in (FIRST, LAST, BOTH)))
    on_first, on_last = F.col("side") != LAST, F.col("side") != FIRST
    depth, again_depth = F.col("depth"), F.coalesce("again_depth", F.lit(-1))
    pieces = edges.where("piece is not null").repartition("key").sortWithinPartitions("key", "shard", "reach")
    return nodes.join(ranges, "shard").groupBy("key").agg(
        F.min("conv_id").alias("conv_id"), F.first("depth").alias("depth"), F.first("parent_key").alias("parent_key"),
        F.sum("n_convs").alias("n_convs"),
        F.sum(F.col("n_children") - (on_first & (depth < again_depth)).cast("int")).alias("n_children"),
        F.sum(F.col("n_leaves") - F.col(f"no_leaf_{BOTH}") - F.when(on_first, F.col(f"no_leaf_{FIRST}")).otherwise(0)
              - F.when(on_last, F.col(f"no_leaf_{LAST}")).otherwise(0)).alias("n_leaves"),
        F.sum(F.col("saved_chars") + F.when(on_first & (depth <= again_depth), F.col("again_reach") - F.col("reach")
                                            + F.col("length")).otherwise(0)).alias("saved_chars"),
        F.max("ends").alias("ends"),
    ).join(pieces.select("key", "piece").mapInArrow(_digests, "end_key binary, all_ends string"),
           F.col("key") == F.col("end_key"), "left").withColumn("ends", F.coalesce("all_ends", "ends"))


def nodes(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """The trie of all conversations in ``turns`` (conv_id, turn, role, text).

    A node stands for the turns that some conversations start with, the root
    for none. Columns: conv_id (the smallest member), depth, parent_conv_id
    (null for the root), n_convs (members), n_children, n_leaves (childless
    nodes below, or the node itself), saved_chars (characters saved below and
    at the node if each turn were stored once) and ends_sha256 (of the ids of
    members that have no further turn, ascending, joined by commas). Without
    conversations there is no node. See ``sequences`` for nulls and ties.
    """
    ordered = sequences(turns, conversations).select("path", "conv_id").repartitionByRange("path", "conv_id")
    schema = from_arrow_schema(_NODES)
    found = stored(ordered.sortWithinPartitions("path", "conv_id").mapInArrow(_shard, schema), "trie-ranges")
    edges = stored(_merged(found.where("key is not null")), "trie-edges")
    rows = found.where("key is null").unionByName(edges, allowMissingColumns=True)
    above = edges.select(F.col("key").alias("above"), F.col("conv_id").alias("above_id"))
    return rows.join(above, rows["parent_key"] == above["above"], "left").select(
        "conv_id", "depth", F.coalesce("above_id", "parent_conv_id").alias("parent_conv_id"), "n_convs", "n_children",
        "n_leaves", "saved_chars", F.coalesce("ends", F.sha2(F.lit(""), 256)).alias("ends_sha256"))
