"""Writers of layer tables.

Tables are replaced through a staging folder: the new version is written
beside the target, the old version is moved aside to
``<table>.previous-<token>``, and the new one is renamed into place. Readers
see either the old or the new table, never a partial one (on file systems
with atomic rename; object stores give no such guarantee). Previous versions
are kept for rollback; removing them is left to the storage retention policy.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from carelake.session import run_dir


def _fs(spark: SparkSession, path: str):
    jvm = spark._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def _rename(spark: SparkSession, src: str, dst: str) -> None:
    fs, s = _fs(spark, src)
    _, d = _fs(spark, dst)
    if not fs.rename(s, d):
        raise OSError(f"could not rename {src} to {dst}")


def computed_once(df: DataFrame, label: str) -> DataFrame:
    """``df`` written to the shared folder and read back, for tables that later
    steps use several times."""
    path = run_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_table(df: DataFrame, path: str, partition_by: Sequence[str] = (),
                mode: str = "overwrite", fmt: str = "parquet", files: int | None = None,
                rebalance: bool = True) -> None:
    """Plain write, optionally in directories per partition value.

    Rows are rebalanced on the partition columns first: adaptive execution
    then sizes the write tasks from the measured data, splitting a large
    partition value (one busy month) over several tasks and merging small
    ones, so each directory gets few, reasonably sized files and no task
    holds a whole period. ``files`` asks for that many evenly sized files
    instead (round-robin), for snapshots read by tools that expect it. Without
    ``rebalance`` rows are written where they are, which saves a shuffle when
    every task has few partition values and a fair share of the rows.
    """
    if files:
        writer_df = df.repartition(files)
    elif not rebalance:
        writer_df = df
    else:
        writer_df = df.hint("rebalance", *partition_by) if partition_by else df.hint("rebalance")
    writer = writer_df.write.mode(mode).format(fmt)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)


def publish(df: DataFrame, path: str, partition_by: Sequence[str] = (),
            fmt: str = "parquet", files: int | None = None, rebalance: bool = True) -> int:
    """Staged replace of the table at ``path``; returns the rows written,
    counted from the footers of the staged files."""
    spark = df.sparkSession
    token = uuid.uuid4().hex[:12]
    staging = f"{path.rstrip('/')}.staging-{token}"
    previous = f"{path.rstrip('/')}.previous-{token}"
    write_table(df, staging, partition_by, "overwrite", fmt, files, rebalance)
    rows = spark.read.format(fmt).schema(df.schema).load(staging).count()
    if rows == 0:
        # A write of no rows may leave no data file to read a schema from; an
        # unpartitioned empty file keeps the table readable and typed.
        empty = spark.createDataFrame([], df.schema).coalesce(1)
        empty.write.mode("overwrite").format(fmt).save(staging)
    replace_with(spark, staging, path, previous)
    return rows


def replace_with(spark: SparkSession, staging: str, path: str, previous: str) -> None:
    """Moves ``staging`` into place at ``path``; an existing table there is
    first moved aside to ``previous`` and kept."""
    had_previous = path_exists(spark, path)
    if had_previous:
        _rename(spark, path, previous)
    try:
        _rename(spark, staging, path)
    except Exception:
        if had_previous:
            _rename(spark, previous, path)
        raise


def read_table(spark: SparkSession, path: str, merge_schema: bool = False) -> DataFrame:
    """Reads a stored table, discovering its partition columns."""
    return spark.read.option("mergeSchema", merge_schema).parquet(path)
