"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelake.llm.common import stored


def _stars(links: DataFrame, larger: bool) -> DataFrame:
    """One half step: every node's larger (or smaller) neighbours are linked
    to the smallest node it sees."""
    if larger:
        both = links.select("a", "b").union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("b")).select("a", F.least("a", "b").alias("least"))
        moved = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    else:
        least = links.groupBy("a").agg(F.min("b").alias("least"))
        own = least.select("a", F.col("least").alias("b"))
        moved = links.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).union(own)
    return moved.where("a != b").distinct()


def components(links: DataFrame) -> DataFrame:
    """(node, root) for every node of ``links`` (a, b), both of one orderable
    type: ``root`` is the smallest node that can be reached.

    Alternates between linking larger and smaller neighbours to the smallest
    one, which flattens any component into a star in a number of rounds that
    grows with the logarithm of its size. Each round is stored, and only a
    count and a hash reach the driver. Nodes with many links are aggregated
    before the shuffle.
    """
    state = stored(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                   .where("a != b").distinct(), "links")
    seen = None
    while True:
        now = state.agg(F.count(F.lit(1)), F.expr("bit_xor(xxhash64(a, b))")).first()
        if now == seen or not now[0]:
            return state.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
                state.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())
        seen = now
        state = stored(_stars(_stars(state, larger=True), larger=False), "links")
