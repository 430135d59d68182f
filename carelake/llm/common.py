"""Helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.session import run_dir

#: ASCII white space as a regular expression class; everything else is a word.
SPACE = r"[ \t-\r]"


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def stored(df: DataFrame, label: str, rows_per_file: int = 0) -> DataFrame:
    """``df`` written to the cluster's shared folder and read back.

    This cuts the lineage in a way that survives lost executors, and gives
    the planner the true size of the table, so that it broadcasts a small
    one and shuffles a large one. ``rows_per_file`` limits files of large rows,
    since Parquet gathers many rows before it looks at their size; 0 is no limit.
    """
    path = run_dir(df.sparkSession, label)
    df.write.option("compression", "zstd").option("maxRecordsPerFile", rows_per_file).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of ``value``, with ``value`` evaluated once per row however
    often ``body`` uses it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def remainder(doc_id: Column, folds: int) -> Column:
    """The fold of a document: crc32 of its id as text, modulo ``folds``."""
    return F.crc32(doc_id.cast("string").cast("binary")) % folds


def is_held_out(doc_id: Column, folds: int) -> Column:
    """Whether a document is kept for evaluation: its fold is 2. A document
    without an id is never learned from."""
    return F.coalesce(remainder(doc_id, folds) == 2, F.lit(True))
