"""Relational operators used across the layers.

Design notes for large inputs:

* Deduplication and modes are aggregations with map-side partial combine, so
  a key holding a large share of the rows is reduced before the shuffle.
* Shares of a total use a window over already aggregated rows only, whose
  count is bounded by the number of groups, never by the number of events.
* Ordinals are computed per range bucket with offsets taken from per-bucket
  counts, so no window ever spans the whole table.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carelake.functions.columns import percent


def keep_smallest_per_key(df: DataFrame, keys: Sequence[str],
                          order: Sequence[str] | None = None) -> DataFrame:
    """One row per key: the smallest by ``order`` columns (all columns by
    default) compared left to right, NULL first.

    ``min`` over a struct is a deterministic total order, so the survivor does
    not depend on partitioning or row order. NULL keys form one group. Keys are
    equal within a group, so only the other columns are compared.
    """
    cols = list(order or df.columns)
    rest = [c for c in df.columns if c not in cols]
    compared = [c for c in cols + rest if c not in keys]
    if not compared:
        return df.distinct()
    return (df.groupBy(*[F.col(k) for k in keys])
            .agg(F.min(F.struct(*compared)).alias("_row"))
            .select(*[F.col(f"_row.{c}").alias(c) if c in compared else F.col(c) for c in df.columns]))


def smallest_lookup(ref: DataFrame, key: str, columns: Sequence[str]) -> DataFrame:
    """A lookup table reduced to one row per key (its smallest), so that a
    left join with it can never multiply rows."""
    return keep_smallest_per_key(ref.select(key, *columns), [key])


def lookup(df: DataFrame, ref: DataFrame, left_key: Column | str, right_key: str,
           columns: Sequence[str]) -> DataFrame:
    """Left join that adds ``columns`` of the smallest ``ref`` row whose
    ``right_key`` equals ``left_key``; the row count never changes."""
    small = smallest_lookup(ref, right_key, columns).withColumnRenamed(right_key, "_lookup_key")
    left = F.col(left_key) if isinstance(left_key, str) else left_key
    return df.join(small, left == F.col("_lookup_key"), "left").drop("_lookup_key")


def top_k(df: DataFrame, order: Sequence[Column], k: int) -> DataFrame:
    """The first k rows in a total order (planned as TakeOrderedAndProject)."""
    return df.orderBy(*order).limit(k)


def with_share(df: DataFrame, count_col: str, name: str, places: int = 2,
               partition_by: Sequence[str] = ()) -> DataFrame:
    """Adds ``count * 100 / total`` over aggregated rows (total per partition)."""
    w = Window.partitionBy(*partition_by) if partition_by else Window.partitionBy()
    return df.withColumn(name, percent(F.col(count_col), F.sum(count_col).over(w), places))


def most_frequent(df: DataFrame, keys: Sequence[str], value: str, weight: str | None = None,
                  name: str | None = None) -> DataFrame:
    """Most frequent ``value`` per key (optionally weighted by a count column).

    NULL is a candidate value; ties go to NULL first, then the smallest value.
    """
    counted = (df.groupBy(*keys, value).count() if weight is None
               else df.groupBy(*keys, value).agg(F.sum(weight).alias("count")))
    best = F.min(F.struct((-F.col("count")).alias("neg"), F.col(value).alias("v")))
    return counted.groupBy(*keys).agg(best.alias("_m")).select(
        *keys, F.col("_m.v").alias(name or value))


def with_surrogate_key(df: DataFrame, name: str, order: Sequence[str] | None = None) -> DataFrame:
    """Adds distinct 64-bit ids without any global sort or shuffle.

    Ids are the task partition number in the upper bits and the row's
    position inside the partition in the lower bits, so they are distinct in
    every evaluation. Sorting inside each partition by ``order`` makes them
    repeat across runs over the same input files and settings.
    """
    if order:
        df = df.sortWithinPartitions(*order)
    return df.select(F.monotonically_increasing_id().alias(name), *df.columns)


#: Rows that one task numbers when a table gets ordinals.
ROWS_PER_BUCKET = 1_000_000


def numbered(df: DataFrame, order: Sequence[str], name: str = "ordinal",
             buckets: int | None = None) -> tuple[DataFrame, int]:
    """Adds the 1-based position of each row in the total order ``order`` and
    returns it with the row count.

    The first order column (numeric) is cut into range buckets at approximate
    quantiles, one for each ``ROWS_PER_BUCKET`` rows by default. Rows are
    numbered inside their bucket and shifted by the number of rows of all lower
    buckets, which come from a small joined table. The numbering is exact
    whatever the boundaries are, because a bucket holds a contiguous range.
    """
    first = order[0]
    known = df.where(F.col(first).isNotNull())
    n = buckets or -(-known.count() // ROWS_PER_BUCKET)
    bounds = known.approxQuantile(first, [i / n for i in range(1, n)], 0.25 / n) if n > 1 else []
    splits = [-math.inf, *(sorted(set(bounds)) or [0.0]), math.inf]
    # NULL order values sort first, so they take a bucket of their own below 0.
    tagged = df.withColumn("_place", F.col(first).cast("double"))
    cut = Bucketizer(splits=splits, inputCol="_place", outputCol="_bucket", handleInvalid="keep")
    tagged = cut.transform(tagged).withColumn(
        "_bucket", F.when(F.col(first).isNull(), -1).otherwise(F.col("_bucket")).cast("int")).drop("_place")
    offsets, running = [], 0
    for row in tagged.groupBy("_bucket").count().orderBy("_bucket").collect():
        offsets.append((row["_bucket"], running))
        running += row["count"]
    shift = df.sparkSession.createDataFrame(offsets, "_lower int, _offset bigint")
    w = Window.partitionBy("_bucket").orderBy(*[F.col(c).asc_nulls_first() for c in order])
    place = F.row_number().over(w)
    out = (tagged.join(shift, F.col("_bucket") == F.col("_lower"))
           .withColumn(name, (F.col("_offset") + place).cast("bigint"))
           .drop("_bucket", "_lower", "_offset"))
    return out, running


def with_ordinal(df: DataFrame, order: Sequence[str], name: str = "ordinal",
                 buckets: int | None = None) -> DataFrame:
    """Adds the 1-based position of each row in the total order ``order``
    (see ``numbered``)."""
    return numbered(df, order, name, buckets)[0]


def positional_pairs(left: DataFrame, right: DataFrame, left_order: Sequence[str],
                     right_order: Sequence[str]) -> DataFrame:
    """Pairs the n-th row of ``left`` with the n-th row of ``right``.

    Both sides are numbered by their own order; unequal row counts raise.
    The pairing is an equi-join on the ordinal, so it is balanced whatever
    the data size.
    """
    lo, n_left = numbered(left, left_order, "_pos")
    ro, n_right = numbered(right, right_order, "_pos")
    if n_left != n_right:
        raise ValueError(f"positional pairing needs equal row counts, got {n_left} and {n_right}")
    return lo.join(ro, "_pos", "inner").drop("_pos")


def orphans(child: DataFrame, parent: DataFrame, child_key: str, parent_key: str) -> DataFrame:
    """Child rows with a non-NULL key absent from the parent (exact equality)."""
    keys = parent.select(F.col(parent_key).alias("_pk")).distinct()
    return (child.where(F.col(child_key).isNotNull())
            .join(keys, F.col(child_key) == F.col("_pk"), "left_anti"))


def union_all(frames: Iterable[DataFrame]) -> DataFrame:
    frames = list(frames)
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out
