"""Readers of the raw sources.

In production the eight operational tables come over JDBC and the four
extracts as CSV files; a folder of Parquet snapshots (one file or directory
per source, named after it) is read the same way. Every reader applies the
declared schema, so no inference pass runs and codes keep their leading zeros.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.sources import schemas


# Stands for a missing CSV value while it is read; no extract holds it.
MISSING = "\0missing\0"


def _conform(df: DataFrame, name: str) -> DataFrame:
    """The source with its declared columns first, in their declared types,
    and any others behind them.

    A missing declared column is an error, and so is a value that its declared
    type can't hold; the error names the column. No value is changed in silence.
    """
    schema = schemas.schema_of(name)
    present = {c.lower(): c for c in df.columns}
    missing = [f.name for f in schema.fields if f.name.lower() not in present]
    if missing:
        raise ValueError(f"source {name} lacks the columns {', '.join(missing)}")
    cols = []
    for f in schema.fields:
        value = F.col(f"`{present.pop(f.name.lower())}`")
        typed = value.try_cast(f.dataType)
        if df.select(value).schema[0].dataType != f.dataType:
            misfit = F.concat(F.lit(f"column {f.name} of {name} can't hold the value "), value.cast("string"))
            value = F.when(value.isNotNull() & typed.isNull(), F.raise_error(misfit)).otherwise(typed)
        cols.append(value.alias(f.name))
    return df.select(*cols, *[F.col(f"`{c}`") for c in present.values()])


def read_parquet_source(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One raw source stored as ``{root}/{name}.parquet``."""
    return _conform(spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet"), name)


def read_csv_source(spark: SparkSession, path: str, name: str, *, sep: str | None = None,
                    encoding: str = "UTF-8", mode: str = "PERMISSIVE") -> DataFrame:
    """A headered CSV extract read with its declared, all-text schema.

    No value is changed: quotes inside a value are doubled, values may span
    lines, and a quoted empty value is empty text while a missing one is NULL.
    As a line break may be part of a value, each file is read by one task;
    large extracts should come in several files.

    ``encoding="ISO-8859-1"`` reads Latin-1 extracts; ``mode="FAILFAST"``
    turns a malformed record into an error instead of a NULL row.
    """
    return (spark.read.schema(schemas.schema_of(name))
            .option("header", True)
            .option("sep", sep or schemas.CSV_SEPARATORS.get(name, ","))
            .option("encoding", encoding)
            .option("mode", mode)
            .option("multiLine", True)
            .option("quote", '"')
            .option("escape", '"')
            # What stands for a missing value must differ from empty text.
            .option("nullValue", MISSING)
            .option("emptyValue", "")
            # Padding is data here: the cleaning rules decide what to trim.
            .option("ignoreLeadingWhiteSpace", False)
            .option("ignoreTrailingWhiteSpace", False)
            .csv(path))


def read_jdbc_table(spark: SparkSession, url: str, table: str, name: str, *,
                    properties: dict | None = None, partition_column: str | None = None,
                    lower_bound: int | None = None, upper_bound: int | None = None,
                    num_partitions: int | None = None) -> DataFrame:
    """A database table read in parallel ranges of a numeric column when given."""
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    for k, v in (properties or {}).items():
        reader = reader.option(k, v)
    if partition_column is not None:
        reader = (reader.option("partitionColumn", partition_column)
                  .option("lowerBound", lower_bound).option("upperBound", upper_bound)
                  .option("numPartitions", num_partitions))
    return _conform(reader.load(), name)


def read_jdbc_query(spark: SparkSession, url: str, sql: str, *,
                    properties: dict | None = None) -> DataFrame:
    """The result of a query run inside the database."""
    reader = spark.read.format("jdbc").option("url", url).option("query", sql)
    for k, v in (properties or {}).items():
        reader = reader.option(k, v)
    return reader.load()


def csv_extract_loaders(spark: SparkSession, folder: str, *, encoding: str = "UTF-8",
                        mode: str = "PERMISSIVE") -> dict:
    """Loaders of the four file extracts stored as ``{folder}/{name}.csv``."""
    return {name: (lambda name=name: read_csv_source(
        spark, f"{folder.rstrip('/')}/{name}.csv", name, encoding=encoding, mode=mode))
        for name in schemas.FILE_SOURCES}


@dataclass
class RawSources:
    """The twelve raw sources of one landing, read lazily from a folder."""

    spark: SparkSession
    root: str
    _cache: dict = field(default_factory=dict, repr=False)

    def table(self, name: str) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = read_parquet_source(self.spark, self.root, name)
        return self._cache[name]

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in schemas.ALL_SOURCES:
            raise AttributeError(name)
        return self.table(name)
