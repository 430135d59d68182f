"""Dated history of a table that arrives as full snapshots."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.sources import versions

FROM, UNTIL, CURRENT = "valide_du", "valide_au", "courant"


def started(snapshot: DataFrame, date: dt.date) -> DataFrame:
    """The history that begins with ``snapshot``: every row holds from ``date``."""
    return snapshot.withColumns({FROM: F.lit(date), UNTIL: F.lit(None).cast("date"), CURRENT: F.lit(True)})


def applied(history: DataFrame, snapshot: DataFrame, date: dt.date, key: Sequence[str]) -> DataFrame:
    """``history`` after the snapshot of ``date``.

    A row ends on ``date`` if any column differs in the snapshot (NULL equals
    NULL) or its key is missing there; changed and new rows start on it. Rows
    that ended before pass through. Keys are unique within a snapshot, and
    snapshots are applied in the order of their dates; the same one applied
    again changes nothing.
    """
    columns = snapshot.columns
    open_rows = history.where(CURRENT).select(F.struct(*columns).alias("old"), FROM, *[F.col(k).alias(f"_{k}") for k in key])
    arrived = snapshot.select(F.struct(*columns).alias("new"), *key)
    both = open_rows.join(arrived, [open_rows[f"_{k}"].eqNullSafe(arrived[k]) for k in key], "full_outer")
    same = F.col("old").eqNullSafe(F.col("new"))
    until = F.when(~same, F.lit(date))
    kept = F.when(F.col("old").isNotNull(), F.struct(F.col("old").alias("row"), F.col(FROM), until.alias(UNTIL)))
    fresh = F.when(F.col("new").isNotNull() & ~same,
                   F.struct(F.col("new").alias("row"), F.lit(date).alias(FROM), F.lit(None).cast("date").alias(UNTIL)))
    moved = both.select(F.explode(F.filter(F.array(kept, fresh), lambda r: r.isNotNull())).alias("r")).select(
        "r.row.*", f"r.{FROM}", f"r.{UNTIL}").withColumn(CURRENT, F.col(UNTIL).isNull())
    return history.where(~F.col(CURRENT)).select(moved.columns).union(moved)


def maintain(spark: SparkSession, path: str, snapshot: DataFrame, date: dt.date, key: Sequence[str]) -> DataFrame:
    """Applies a snapshot to the stored history at ``path`` and returns the new
    one. The history before it stays readable as an earlier version."""
    known = versions.versions(spark, path)
    after = applied(versions.read(spark, path), snapshot, date, key) if known else started(snapshot, date)
    versions.land(after, path)
    return versions.read(spark, path)
