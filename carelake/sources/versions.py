"""Tables that keep every version they ever had.

A version is a small record in ``{path}/_versions`` that names the folders
holding its rows. Folders and records are never changed, so earlier versions
stay readable, and restoring one copies nothing. The record with the highest
number is the current version; a writer that loses the race for a number fails
and leaves the table as it was.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Sequence
from dataclasses import asdict, dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from carelake.sources.sinks import _fs, write_table


@dataclass(frozen=True)
class Version:
    """One version of a table: how it came about and where its rows are."""

    version: int
    operation: str
    folders: tuple[str, ...]
    schemas: tuple[dict, ...]


def versions(spark: SparkSession, path: str) -> list[Version]:
    """All versions of the table at ``path``, the first one first."""
    fs, folder = _fs(spark, f"{path}/_versions")
    if not fs.exists(folder):
        return []
    found = []
    for status in fs.listStatus(folder):
        if not status.getPath().getName().endswith(".json"):
            continue
        stream = fs.open(status.getPath())
        try:
            record = json.loads(bytes(spark._jvm.org.apache.commons.io.IOUtils.toByteArray(stream)))
        finally:
            stream.close()
        found.append(Version(record["version"], record["operation"], tuple(record["folders"]), tuple(record["schemas"])))
    return sorted(found, key=lambda v: v.version)


def _record(spark: SparkSession, path: str, version: Version) -> Version:
    """Enters a version. The record is written aside and renamed, which fails
    if another writer has taken the number."""
    fs, staged = _fs(spark, f"{path}/_versions/.{uuid.uuid4().hex}")
    _, target = _fs(spark, f"{path}/_versions/{version.version:08d}.json")
    stream = fs.create(staged, False)
    try:
        stream.write(bytearray(json.dumps(asdict(version)).encode()))
    finally:
        stream.close()
    if fs.exists(target) or not fs.rename(staged, target):
        raise FileExistsError(f"version {version.version} of {path} exists already")
    return version


def land(df: DataFrame, path: str, append: bool = False, partition_by: Sequence[str] = ()) -> Version:
    """Writes ``df`` as a new version that replaces the current one, or adds
    its rows to it. Returns the version."""
    spark, before = df.sparkSession, versions(spark=df.sparkSession, path=path)
    folder = f"rows-{uuid.uuid4().hex}"
    write_table(df, f"{path}/{folder}", partition_by)
    kept = before[-1] if append and before else Version(0, "", (), ())
    return _record(spark, path, Version(
        before[-1].version + 1 if before else 1, "append" if append else "landing", (*kept.folders, folder),
        (*kept.schemas, json.loads(df.schema.json()))))


def read(spark: SparkSession, path: str, version: int | None = None) -> DataFrame:
    """The table as of ``version``, by default the current one. Columns that
    some of its rows lack are null there."""
    known = {v.version: v for v in versions(spark, path)}
    if not known or version is not None and version not in known:
        raise ValueError(f"{path} has no version {version or 1}")
    chosen = known[version if version is not None else max(known)]
    parts = []
    for folder, schema in zip(chosen.folders, chosen.schemas):
        typed = StructType.fromJson(schema)
        parts.append(spark.read.schema(typed).parquet(f"{path}/{folder}").select(*[f"`{c}`" for c in typed.fieldNames()]))
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)


def restore(spark: SparkSession, path: str, version: int) -> Version:
    """Makes the rows of an earlier version current again, as a new version."""
    known = versions(spark, path)
    chosen = next((v for v in known if v.version == version), None)
    if chosen is None:
        raise ValueError(f"{path} has no version {version}")
    return _record(spark, path, Version(known[-1].version + 1, "restore", chosen.folders, chosen.schemas))
