"""Keeps a raw table current from a log of changes in the source database.

A change carries its number, whether it deletes the row, and otherwise the whole
row after it. The stored table keeps the last change number of every key, also of
deleted ones, so changes may arrive late, repeatedly and in any order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.sources.sinks import publish, read_table


def start(table: DataFrame, path: str) -> None:
    """Stores a landed table as the state before change 1."""
    publish(table.select(F.lit(0).cast("long").alias("change"), F.lit(False).alias("deleted"), "*"), path)


def apply_changes(spark: SparkSession, path: str, batch: DataFrame, key: str) -> None:
    """Applies a batch (``change``, ``deleted`` and the table's columns) and
    replaces the stored table. A stored row changes only for a higher number.

    The batch is reduced to the last change of each key, so that a small batch
    is broadcast by the planner and unchanged rows are not shuffled for it.
    """
    stored = read_table(spark, path)
    row = F.struct(*stored.columns)
    last = batch.groupBy(F.col(key).alias("_key")).agg(F.max_by(row, "change").alias("_last"))
    kept = stored.join(last, F.col(key) == F.col("_key"), "left")
    newer = F.coalesce(F.col("_last.change") > F.col("change"), F.lit(False))
    kept = kept.select(F.when(newer, F.col("_last")).otherwise(row).alias("_row"))
    new = last.join(stored.select(F.col(key).alias("_key")), "_key", "left_anti").select(F.col("_last").alias("_row"))
    publish(kept.unionByName(new).select("_row.*"), path)


def current(spark: SparkSession, path: str) -> DataFrame:
    """The rows that are present after all changes so far."""
    return read_table(spark, path).where("NOT deleted").drop("change", "deleted")
