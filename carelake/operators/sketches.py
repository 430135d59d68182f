"""Approximate aggregates for dashboards.

All of them are mergeable sketches evaluated with partial aggregation, so the
result does not depend on row order or partitioning beyond the sketch error,
and no group's raw values are collected in one place.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def approx_distinct(df: DataFrame, keys: Sequence[str], column: str, name: str,
                    rsd: float = 0.01) -> DataFrame:
    """Exact row count and HyperLogLog++ distinct estimate of ``column`` per key."""
    return df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"),
        F.approx_count_distinct(column, rsd).cast("double").alias(name))


def approx_quantiles(df: DataFrame, keys: Sequence[str], column: str,
                     quantiles: Sequence[float], names: Sequence[str],
                     accuracy: int = 10_000) -> DataFrame:
    """Exact row count and approximate quantiles per key.

    Each quantile is a value of the column whose rank is within ``1/accuracy``
    of the group's size from the exact rank.
    """
    q = F.percentile_approx(column, list(quantiles), accuracy)
    agg = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
    return agg.select(*keys, "n", *[F.col("_q")[i].alias(n) for i, n in enumerate(names)])


def heavy_hitters(df: DataFrame, column: str, support: float, name: str) -> DataFrame:
    """Values holding at least ``support`` of the non-NULL rows, with counts.

    The per-value counts come from a hash aggregation that combines map-side,
    so the shuffle carries one row per value and task; the table of values is
    small (a code list), which makes the exact count cheaper than a sketch.
    """
    counts = df.where(F.col(column).isNotNull()).groupBy(column).agg(
        F.count(F.lit(1)).cast("double").alias(name))
    total = F.sum(name).over(Window.partitionBy())
    return (counts.withColumn("_total", total).where(F.col(name) >= F.lit(support) * F.col("_total"))
            .drop("_total").orderBy(F.col(name).desc(), F.col(column).asc()))
