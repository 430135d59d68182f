"""Web archives (WARC 1.1) as a Spark data source.

Files are read in parallel, several small ones per task. Record types and
header columns compared with constants are tested on the headers, and a record
that fails them is skipped without decoding its payload. Records are written as
gzip members of their own that carry their size, so skipping is a seek; members
without it and uncompressed files can be read as well.
"""

from __future__ import annotations

import datetime as dt
import io
import json
import re
import struct
import uuid
import zlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import (
    DataSource,
    DataSourceArrowWriter,
    DataSourceReader,
    EqualTo,
    In,
    InputPartition,
    IsNotNull,
    StringStartsWith,
    WriterCommitMessage,
)
from pyspark.sql.types import StructType

from carelake.llm.common import stored
from carelake.session import run_dir

HEADERS = {
    "record_id": "WARC-Record-ID", "record_type": "WARC-Type", "target_uri": "WARC-Target-URI",
    "date": "WARC-Date", "payload_digest": "WARC-Payload-Digest", "refers_to": "WARC-Refers-To",
}
SCHEMA = ", ".join(f"{x} string" for x in HEADERS) + ", payload_length long, payload binary"
FILES = "_files"
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_END = b"\r\n\r\n"
_MEMBER = struct.Struct("<4sIBBH2sHQ")  # magic and flags, time, flags, system, extra field: length, SL, 8, size


def _filesystem(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(re.sub(r"^file:/+", "/", path))


def _headers(block: bytes) -> dict[str, str]:
    lines = block.decode("utf-8", "replace").split("\r\n")[1:]
    return {k.strip().lower(): v.strip() for k, _, v in (x.partition(":") for x in lines if x)}


def _record(row: dict, date: str) -> bytes:
    """One record as a gzip member. A revisit keeps the server's headers, with
    the length of the payload, but not the payload."""
    clean = {k: re.sub(r"[\r\n]", lambda m: f"%{ord(m[0]):02X}", v) for k, v in row.items() if isinstance(v, str)}
    payload = row["payload"] or b""
    http = (f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
            f"Content-Length: {len(payload)}\r\n\r\n").encode()
    block = http if row["record_type"] == "revisit" else http + payload
    lines = ["WARC/1.1", *(f"{name}: {clean[column]}" for column, name in HEADERS.items() if column in clean)]
    if "date" not in clean:
        lines.append(f"WARC-Date: {date}")
    if row["record_type"] == "revisit":
        lines.append(f"WARC-Profile: {_PROFILE}")
    lines += ["Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}", "", ""]
    whole = "\r\n".join(lines).encode() + block + _END
    squeeze = zlib.compressobj(3, zlib.DEFLATED, -15)
    body = squeeze.compress(whole) + squeeze.flush()
    size = _MEMBER.size + len(body) + 8
    return (_MEMBER.pack(b"\x1f\x8b\x08\x04", 0, 0, 255, 12, b"SL", 8, size) + body
            + struct.pack("<II", zlib.crc32(whole), len(whole) & 0xFFFFFFFF))


def _member(file: io.BufferedReader, start: int) -> tuple[int | None, Callable[[int | None], bytes], Callable[[], int]]:
    """Reads a gzip member's header. Returns its size if stated, a function
    that decodes at least so many bytes of it (None: all), and one that gives
    the position after it."""
    head = file.read(10)
    size, flags = None, head[3]
    if flags & 4:
        extra = file.read(struct.unpack("<H", file.read(2))[0])
        while len(extra) >= 4:
            (length,) = struct.unpack_from("<H", extra, 2)
            if extra[:2] == b"SL" and length == 8:
                (size,) = struct.unpack_from("<Q", extra, 4)
            extra = extra[4 + length:]
    for flag in (8, 16):
        while flags & flag and file.read(1) not in (b"\0", b""):
            pass
    if flags & 2:
        file.read(2)
    squeezed, text = zlib.decompressobj(-15), bytearray()

    def decode(n: int | None) -> bytes:
        while not squeezed.eof and (n is None or len(text) < n):
            more = squeezed.unconsumed_tail or file.read(1 << 13 if n else 1 << 17)
            if not more:
                raise EOFError(f"the record at byte {start} is cut off")
            text.extend(squeezed.decompress(more, 1 << 13 if n else 0))
        return bytes(text)

    def after() -> int:
        if size is not None:
            return start + size
        while not squeezed.eof:
            more = squeezed.unconsumed_tail or file.read(1 << 17)
            if not more:
                raise EOFError(f"the record at byte {start} is cut off")
            squeezed.decompress(more, 1 << 20)
        return file.tell() - len(squeezed.unused_data) + 8

    return size, decode, after


def records(file: io.BufferedReader, wanted: Callable[[dict[str, str]], bool],
            payloads: bool = True) -> Iterator[tuple[dict[str, str], int | None, bytes | None]]:
    """Headers, payload length and payload of the wanted records of a file."""
    while first := file.peek(2)[:2]:
        start = file.tell()
        if first == b"\x1f\x8b":
            _, decode, after = _member(file, start)
        else:
            def decode(n: int | None, start: int = start) -> bytes:
                file.seek(start)
                if n is not None:
                    return file.read(n)
                return file.read(head + 4 + length)

            def after() -> int:
                return start + head + 4 + length + 4
        reach = 1 << 12
        text = decode(reach)
        while (head := text.find(_END)) < 0:
            if len(text) < reach:
                raise EOFError(f"the record at byte {start} has no end of headers")
            reach *= 2
            text = decode(reach)
        headers = _headers(text[:head])
        length = int(headers["content-length"])
        if wanted(headers):
            http = headers.get("content-type", "").startswith("application/http")
            revisit = headers.get("warc-type") == "revisit"
            if payloads and not revisit or http and text.find(_END, head + 4) < 0:
                text = decode(None)
            block = text[head + 4:head + 4 + length]
            cut = block.find(_END) if http else -4
            size, payload = length - cut - 4, None
            if revisit:
                said = _headers(block[:max(cut, 0)]).get("content-length") if http else None
                size = int(said) if said else None
            elif payloads:
                payload = block[cut + 4:]
            yield headers, size, payload
        file.seek(after())


@dataclass
class Written(WriterCommitMessage):
    file: str
    records: int


class WarcWriter(DataSourceArrowWriter):
    """Each task writes one new file; only files of successful tasks are
    entered in a list, so retried tasks leave no copies. Every write adds its
    own list to the folder; one that overwrites names the lists it replaces."""

    def __init__(self, path: str, overwrite: bool = False):
        self.path, self.overwrite = path, overwrite
        self.date = dt.datetime.now(dt.timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(self, iterator: Iterator[pa.RecordBatch]) -> Written:
        system, folder = _filesystem(self.path)
        system.create_dir(folder, recursive=True)
        name, n = f"part-{TaskContext.get().partitionId():05d}-{uuid.uuid4().hex[:12]}.warc.gz", 0
        with system.open_output_stream(f"{folder}/{name}", compression=None) as out:
            for batch in iterator:
                for row in batch.to_pylist():
                    out.write(_record(row, self.date))
                    n += 1
        return Written(name, n)

    def commit(self, messages: list[Written | None]) -> None:
        system, folder = _filesystem(self.path)
        system.create_dir(folder, recursive=True)
        before = list(_lists(system, folder)) if self.overwrite else []
        with system.open_output_stream(f"{folder}/{FILES}-{uuid.uuid4().hex}", compression=None) as out:
            out.write(json.dumps({"files": [m.file for m in messages if m and m.records], "replaces": before}).encode())

    def abort(self, messages: list[Written | None]) -> None:
        system, folder = _filesystem(self.path)
        for message in messages:
            if message:
                system.delete_file(f"{folder}/{message.file}")


def _lists(system: fs.FileSystem, folder: str) -> dict[str, list[str]]:
    """The files of each write that no later one replaces."""
    found = {}
    for info in system.get_file_info(fs.FileSelector(folder)):
        if info.base_name.startswith(FILES):
            with system.open_input_stream(info.path, compression=None) as listed:
                found[info.base_name] = json.loads(listed.read())
    replaced = {name for own in found.values() for name in own["replaces"]}
    return {name: own["files"] for name, own in found.items() if name not in replaced}


@dataclass
class Files(InputPartition):
    paths: list[str]


class WarcReader(DataSourceReader):
    def __init__(self, path: str, schema: StructType, task_bytes: int):
        self.path, self.columns, self.task_bytes = path, schema.names, task_bytes
        self.tests: list[tuple[str, str, object]] = []

    def pushFilters(self, filters):
        for one in filters:
            kind = type(one).__name__
            column = one.attribute[0] if len(getattr(one, "attribute", ())) == 1 else None
            if column in HEADERS and isinstance(one, (EqualTo, In, IsNotNull, StringStartsWith)):
                self.tests.append((HEADERS[column].lower(), kind, getattr(one, "value", None)))
            else:
                yield one

    def partitions(self) -> list[Files]:
        system, folder = _filesystem(self.path)
        info = system.get_file_info(folder)
        if info.type == fs.FileType.File:
            return [Files([folder])]
        lists = _lists(system, folder)
        if lists:
            found = system.get_file_info([f"{folder}/{x}" for files in lists.values() for x in files])
        else:
            found = [x for x in system.get_file_info(fs.FileSelector(folder, recursive=True))
                     if re.search(r"\.warc(\.gz)?$", x.path)]
        groups, room = [], 0
        for x in sorted(found, key=lambda x: x.path):
            if not groups or room < x.size:
                groups.append(Files([]))
                room = self.task_bytes
            groups[-1].paths.append(x.path)
            room -= x.size
        return groups or [Files([])]

    def _wanted(self, headers: dict[str, str]) -> bool:
        for name, kind, value in self.tests:
            own = headers.get(name)
            if own is None or not {"EqualTo": lambda: own == value, "In": lambda: own in value,
                                   "IsNotNull": lambda: True,
                                   "StringStartsWith": lambda: own.startswith(value)}[kind]():
                return False
        return True

    def read(self, partition: Files) -> Iterator[pa.RecordBatch]:
        system, _ = _filesystem(self.path)
        kinds = {"payload": pa.binary(), "payload_length": pa.int64()}
        fields = pa.schema([(x, kinds.get(x, pa.string())) for x in self.columns])
        rows, size = [], 0
        for path in partition.paths:
            with io.BufferedReader(system.open_input_file(path), 1 << 18) as file:
                for headers, length, payload in records(file, self._wanted, "payload" in self.columns):
                    row = {c: headers.get(h.lower()) for c, h in HEADERS.items()}
                    rows.append(row | {"payload_length": length, "payload": payload})
                    size += 500 + len(payload or b"")
                    if size > 8 << 20:
                        yield pa.RecordBatch.from_pylist([{c: r[c] for c in self.columns} for r in rows], fields)
                        rows, size = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist([{c: r[c] for c in self.columns} for r in rows], fields)


class WarcSource(DataSource):
    """Format ``warc``. Name fewer columns in the schema to read less: without
    ``payload`` no payload is decoded. Option ``taskBytes`` groups files."""

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema: StructType) -> WarcReader:
        return WarcReader(self.options["path"], schema, int(self.options.get("taskBytes", 128 << 20)))

    def writer(self, schema: StructType, overwrite: bool) -> WarcWriter:
        return WarcWriter(self.options["path"], overwrite)


def register(spark: SparkSession) -> None:
    """Makes the format known to the session and turns on pushed filters."""
    spark.dataSource.register(WarcSource)
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")


def page_records(pages: DataFrame, least: int = 100) -> DataFrame:
    """Archive records of ``pages`` (page_id, url, html).

    Of pages with equal payloads of at least ``least`` bytes, the one with the
    smallest page_id is a response and the others revisit it. A null html is
    an empty payload; repeated rows of that smallest page are all responses.
    """
    whole = pages.select("page_id", "url", F.encode(F.coalesce("html", F.lit("")), "UTF-8").alias("payload"))
    whole = whole.withColumn("digest", F.sha2("payload", 256))
    firsts = stored(whole.where(F.octet_length("payload") >= least).groupBy("digest").agg(
        F.min("page_id").alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1")
        .select(F.col("digest").alias("_digest"), "first"), "first-pages")
    revisit = F.col("first").isNotNull() & (F.col("page_id") != F.col("first"))

    def name(column: str):
        return F.concat(F.lit("<urn:page:"), F.coalesce(F.col(column).cast("string"), F.lit("")), F.lit(">"))

    return whole.join(firsts, F.col("digest") == F.col("_digest"), "left").select(
        name("page_id").alias("record_id"), F.when(revisit, "revisit").otherwise("response").alias("record_type"),
        F.col("url").alias("target_uri"), F.concat(F.lit("sha256:"), "digest").alias("payload_digest"),
        F.when(revisit, name("first")).alias("refers_to"), "payload")


def archived(pages: DataFrame, path: str | None = None) -> DataFrame:
    """Writes ``pages`` as an archive and reads it back: one row per record."""
    spark = pages.sparkSession
    register(spark)
    path = path or run_dir(spark, "archive")
    page_records(pages).write.format("warc").mode("append").save(path)
    return spark.read.format("warc").load(path)


def page_number(column: str):
    """The page_id in a record's name."""
    return F.nullif(F.regexp_extract(F.col(column), r"^<urn:page:(.*)>$", 1), F.lit("")).cast("long")
