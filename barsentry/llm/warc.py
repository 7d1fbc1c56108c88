"""WARC archives as a Spark data source, and web pages as WARC records.

``spark.read.format("warc")`` reads archives of any origin, ``.warc`` or
``.warc.gz``. Files are planned into partitions by size. Of every record, the
WARC header is parsed first; filters on header columns are pushed down to that
point, so that an unwanted record is stepped over without decoding the rest.
Give the reader a schema without ``payload`` and it decodes no payload at all.

The writer compresses every record on its own and notes its compressed length in
the gzip header (the ``sl`` field of the WARC specification), which lets a reader
jump to the next record. A run becomes visible to readers as a whole, when all of
its files are complete.
"""

from __future__ import annotations

import base64
import json
import re
import struct
import uuid
import zlib
from collections.abc import Iterator
from dataclasses import dataclass, field
from datetime import datetime, timezone

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import (
    DataSource, DataSourceArrowWriter, DataSourceReader, EqualTo, Filter, In, InputPartition, IsNotNull,
    StringStartsWith, WriterCommitMessage,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from barsentry.llm.batches import bounded_batches, durable, rows_to_batches

# Columns that the WARC header holds, with the names of their fields.
HEADER_FIELDS = {
    "record_id": "warc-record-id", "record_type": "warc-type", "target_uri": "warc-target-uri", "record_date": "warc-date",
    "content_type": "content-type", "payload_digest": "warc-payload-digest", "refers_to": "warc-refers-to",
}
COLUMNS = ", ".join(f"{c} string" for c in HEADER_FIELDS) + ", headers map<string,string>, payload_bytes long, payload binary"

PARTITION_BYTES = 128 << 20
FILE_BYTES = 1 << 30
REVISIT_BYTES = 1000  # smaller payloads are stored again rather than referred to

_END = b"\r\n\r\n"
_COMMITTED = "_committed-"
_CONTROL = re.compile(r"[\x00-\x20\x7f]")


def _digest(stated: str | None) -> str | None:
    """A SHA-1 payload digest as bare lower-case hex, whichever way it is written; other digests as they are."""
    if not stated or not stated.lower().startswith("sha1:"):
        return stated
    value = stated[5:]
    return base64.b32decode(value.upper()).hex() if len(value) == 32 else value.lower()


class RecordStream:
    """The bytes of one archive file, with compressed records stepped over where their length is known."""

    def __init__(self, file: pa.NativeFile, compressed: bool, chunk: int = 1 << 18):
        self._file, self._compressed, self._chunk = file, compressed, chunk
        self._raw = b""  # read, not yet decompressed
        self._inflate = None
        self._end, self._left = 0, None  # of the member in progress: where it ends, and how much is still to come
        self._ready = b""

    def _open_member(self) -> bool:
        while len(self._raw) < 24 and (more := self._file.read(self._chunk)):
            self._raw += more
        if not self._raw:
            return False
        self._left = None
        if self._raw[:4] == b"\x1f\x8b\x08\x04" and self._raw[12:16] == b"sl\x08\x00":
            length, self._left = struct.unpack_from("<II", self._raw, 16)
            self._end = self._file.tell() - len(self._raw) + length
        self._inflate = zlib.decompressobj(31)
        return True

    def _more(self, wanted: int) -> bool:
        """Get further bytes ready, about as many as wanted; False at the end of the file."""
        if not self._compressed:
            part = self._file.read(max(wanted, self._chunk))
            self._ready += part
            return bool(part)
        while self._inflate or self._open_member():
            raw = self._raw or self._file.read(self._chunk)
            part = self._inflate.decompress(raw, max(wanted, 1 << 10))
            self._raw = self._inflate.unconsumed_tail
            if self._left is not None:
                self._left -= len(part)
            if self._inflate.eof:
                self._raw, self._inflate = self._inflate.unused_data, None
            elif not raw and not part:
                raise EOFError("the archive ends within a record")
            if part:
                self._ready += part
                return True
        return False

    def until(self, mark: bytes, limit: int | None = None) -> bytes | None:
        """The bytes up to and including ``mark``; None if it does not come (within ``limit`` bytes)."""
        start = 0
        while (at := self._ready.find(mark, start, limit)) < 0:
            start = max(0, len(self._ready) - len(mark) + 1)
            if limit is not None and len(self._ready) >= limit or not self._more(1 << 10):
                return None
        return self.take(at + len(mark))

    def take(self, count: int) -> bytes:
        parts = []
        while count > len(self._ready):
            parts.append(self._ready)
            count -= len(self._ready)
            self._ready = b""
            if not self._more(count):
                raise EOFError("the archive ends within a record")
        parts.append(self._ready[:count])
        self._ready = self._ready[count:]
        return b"".join(parts)

    def skip(self, count: int) -> None:
        """Step over the rest of a record."""
        beyond = count - len(self._ready)
        if beyond <= 0:
            self._ready = self._ready[count:]
        elif not self._compressed:
            self._ready = b""
            self._file.seek(min(self._file.tell() + beyond, self._file.size()))
        elif self._inflate and self._left == beyond:
            self._ready, self._inflate = b"", None
            ahead = self._end - (self._file.tell() - len(self._raw))
            if ahead <= len(self._raw):
                self._raw = self._raw[ahead:]
            else:
                self._raw = b""
                self._file.seek(self._end)
        else:
            while count > 0:
                step = min(count, self._chunk)
                self.take(step)
                count -= step


def _fields(lines: bytes) -> dict[str, str]:
    """Header fields after the first line, by lower-case name; continued lines are joined."""
    found: dict[str, str] = {}
    name = None
    for line in lines.decode("utf-8", "replace").split("\r\n")[1:]:
        if line[:1] in (" ", "\t") and name:
            found[name] += " " + line.strip()
        elif ":" in line:
            name, value = line.split(":", 1)
            name = name.strip().lower()
            found[name] = value.strip()
    return found


def read_records(stream: RecordStream, columns: list[str], wanted=lambda header: True) -> Iterator[tuple]:
    """The given columns of every record whose header is wanted."""
    with_payload = "payload" in columns
    while (lines := stream.until(_END)) is not None:
        lines = lines.lstrip()
        if not lines:
            continue
        headers = _fields(lines)
        length = int(headers.get("content-length", 0))
        row = {c: headers.get(f) for c, f in HEADER_FIELDS.items()}
        for c in ("record_id", "refers_to"):
            row[c] = row[c] and row[c].strip("<>")
        row["payload_digest"] = _digest(row["payload_digest"])
        if not wanted(row):
            stream.skip(length + len(_END))
            continue
        stated = None
        if (with_payload or "payload_bytes" in columns) and (headers.get("content-type") or "").startswith("application/http"):
            http = stream.until(_END, length)
            if http is not None:
                length -= len(http)
                stated = _fields(http).get("content-length")
        refers = row["record_type"] == "revisit" and stated and stated.isdigit()
        row |= {"headers": list(headers.items()), "payload_bytes": int(stated) if refers else length}
        if with_payload:
            row["payload"] = None if refers else stream.take(length)
            length = 0 if not refers else length
        stream.skip(length + len(_END))
        yield tuple(row[c] for c in columns)


def _record(kind: str, about: dict[str, str | None], content_type: str, block: bytes) -> bytes:
    """One record as a gzip member that states its compressed and its full length."""
    fields = {"WARC-Type": kind, **about, "Content-Type": content_type, "Content-Length": str(len(block))}
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    whole = "\r\n".join(["WARC/1.1", *lines]).encode() + _END + block + _END
    packer = zlib.compressobj(6, zlib.DEFLATED, -15)
    body = packer.compress(whole) + packer.flush()
    head, tail = b"\x1f\x8b\x08\x04\0\0\0\0\0\xff", struct.pack("<II", zlib.crc32(whole), len(whole) & 0xFFFFFFFF)
    length = len(head) + 14 + len(body) + len(tail)
    if max(length, len(whole)) >> 32:  # too long for the field; readers then decompress to get past it
        return head[:3] + b"\0" + head[4:] + body + tail
    return head + struct.pack("<H2sHII", 12, b"sl", 8, length, len(whole)) + body + tail


def _uri(text: str | None) -> str | None:
    """A value for a header line: spaces and control characters are percent-encoded."""
    return None if text is None else _CONTROL.sub(lambda m: f"%{ord(m[0]):02X}", text)


@dataclass
class Files(WriterCommitMessage):
    names: list[str] = field(default_factory=list)


class WarcWriter(DataSourceArrowWriter):
    """Each task writes files of its own; the commit then lists the files of all tasks."""

    def __init__(self, path: str, file_bytes: int):
        self._path, self._file_bytes = path, file_bytes
        self._date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(self, iterator: Iterator[pa.RecordBatch]) -> Files:
        store, root = fs.FileSystem.from_uri(self._path)
        written, out = Files(), None
        for batch in iterator:
            for row in batch.to_pylist():
                if out is None or out.tell() >= self._file_bytes:
                    if out is not None:
                        out.close()
                    store.create_dir(root, recursive=True)
                    written.names.append(f"{uuid.uuid4().hex}.warc.gz")
                    out = store.open_output_stream(f"{root}/{written.names[-1]}", compression=None)
                    about = {"WARC-Record-ID": f"<{uuid.uuid4().urn}>", "WARC-Date": self._date}
                    out.write(_record("warcinfo", about, "application/warc-fields", b"format: WARC File Format 1.1\r\n"))
                out.write(self._response(row))
        if out is not None:
            out.close()
        return written

    def _response(self, row: dict) -> bytes:
        payload = row["payload"] or b""
        http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {row['payload_bytes']}".encode() + _END
        about = {
            "WARC-Record-ID": f"<{_uri(row['record_id'])}>", "WARC-Date": self._date, "WARC-Target-URI": _uri(row["target_uri"]),
            "WARC-Payload-Digest": f"sha1:{base64.b32encode(bytes.fromhex(row['payload_digest'])).decode()}",
        }
        if row["record_type"] == "revisit":
            about |= {
                "WARC-Refers-To": f"<{_uri(row['refers_to'])}>", "WARC-Truncated": "length",
                "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
            }
        return _record(row["record_type"], about, "application/http; msgtype=response", http + payload)

    def commit(self, messages: list[Files | None]) -> None:
        store, root = fs.FileSystem.from_uri(self._path)
        names = [name for m in messages if m is not None for name in m.names]
        store.create_dir(root, recursive=True)
        with store.open_output_stream(f"{root}/{_COMMITTED}{uuid.uuid4().hex}") as out:
            out.write(json.dumps(names).encode())


@dataclass
class ArchiveFiles(InputPartition):
    paths: list[str]


class WarcReader(DataSourceReader):
    """Reads the columns of its schema from the records that pass the pushed filters."""

    def __init__(self, path: str, schema: StructType, partition_bytes: int):
        self._path, self._schema, self._partition_bytes = path, schema, partition_bytes
        self._filters: list[Filter] = []

    def pushFilters(self, filters: list[Filter]) -> Iterator[Filter]:
        for f in filters:
            on_header = getattr(f, "attribute", ("",))[0] in HEADER_FIELDS
            if on_header and isinstance(f, (EqualTo, In, IsNotNull, StringStartsWith)):
                self._filters.append(f)
            else:
                yield f

    def _wanted(self, header: dict) -> bool:
        for f in self._filters:
            value = header[f.attribute[0]]
            if value is None:
                return False
            if isinstance(f, EqualTo) and value != f.value or isinstance(f, In) and value not in f.value:
                return False
            if isinstance(f, StringStartsWith) and not value.startswith(f.value):
                return False
        return True

    def partitions(self) -> list[ArchiveFiles]:
        """Small files together, up to the wanted size; a larger file on its own."""
        store, root = fs.FileSystem.from_uri(self._path)
        if store.get_file_info(root).type == fs.FileType.File:
            return [ArchiveFiles([root])]
        found = {f.path: f for f in store.get_file_info(fs.FileSelector(root, recursive=True)) if f.is_file}
        commits = [p for p, f in found.items() if f.base_name.startswith(_COMMITTED)]
        complete = set()
        for path in commits:
            with store.open_input_stream(path, compression=None) as file:
                complete |= set(json.loads(file.read()))
        planned, room = [], 0
        for path, f in sorted(found.items()):
            if not path.endswith((".warc", ".warc.gz")) or commits and f.base_name not in complete:
                continue
            if not planned or f.size > room:
                planned.append(ArchiveFiles([]))
                room = self._partition_bytes
            planned[-1].paths.append(path)
            room -= f.size
        return planned or [ArchiveFiles([])]

    def read(self, partition: ArchiveFiles) -> Iterator[pa.RecordBatch]:
        store, _ = fs.FileSystem.from_uri(self._path)

        def rows():
            for path in partition.paths:
                with store.open_input_file(path) as file:
                    yield from read_records(RecordStream(file, path.endswith(".gz")), self._schema.names, self._wanted)

        return rows_to_batches(rows(), to_arrow_schema(self._schema))


class WarcSource(DataSource):
    """``format("warc")``. Options: ``path``, ``partition_bytes`` when reading, ``file_bytes`` when writing."""

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return COLUMNS

    def reader(self, schema: StructType) -> WarcReader:
        return WarcReader(self.options["path"], schema, int(self.options.get("partition_bytes", PARTITION_BYTES)))

    def writer(self, schema: StructType, overwrite: bool) -> WarcWriter:
        if overwrite:
            raise ValueError("archives are only ever added to; write to a new folder instead")
        return WarcWriter(self.options["path"], int(self.options.get("file_bytes", FILE_BYTES)))


def register(spark: SparkSession) -> None:
    """Make ``format("warc")`` known to a session and let it push filters down."""
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcSource)


def page_records(
    pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html",
    min_bytes: int = REVISIT_BYTES, prefix: str = "urn:page:",
) -> DataFrame:
    """One WARC record per page: a response, or a revisit of the response that holds the same payload.

    Of pages with equal payloads of ``min_bytes`` or more, the one with the largest
    id is the response. A null page counts as empty. Rows without an id never hold a
    payload for others unless all of its rows lack one; then each is a response.
    Rows that repeat an id and a payload are equal records.
    """
    payload = F.coalesce(F.col(html_col).cast("string"), F.lit("")).cast("binary")
    page = F.col(id_col).cast("long")
    large = durable(pages.select(page.alias("of"), F.sha1(payload).alias("digest"), F.octet_length(payload).alias("size")).filter(F.col("size") >= min_bytes).drop("size"))
    holders = large.groupBy("digest").agg(F.max("of").alias("holder"), F.count(F.lit(1)).alias("n")).filter("n > 1 and holder is not null")
    revisits = large.join(holders.drop("n"), "digest").filter(~F.col("of").eqNullSafe(F.col("holder"))).distinct()
    given = pages.select(page.alias("page"), F.col(url_col).cast("string").alias("target_uri"), payload.alias("payload"), F.sha1(payload).alias("payload_digest"))
    same = given["page"].eqNullSafe(revisits["of"]) & (given["payload_digest"] == revisits["digest"])
    named = lambda c: F.concat(F.lit(prefix), F.coalesce(F.col(c).cast("string"), F.lit("")))
    again = F.col("holder").isNotNull()
    return given.join(revisits, same, "left").select(
        named("page").alias("record_id"), F.when(again, "revisit").otherwise("response").alias("record_type"), "target_uri",
        F.when(~again, F.col("payload")).alias("payload"), F.octet_length("payload").cast("long").alias("payload_bytes"),
        "payload_digest", F.when(again, named("holder")).alias("refers_to"),
    )


def write_archives(records: DataFrame, path: str, file_bytes: int = FILE_BYTES) -> None:
    """Write records with the columns of ``page_records`` as archives into a folder."""
    register(records.sparkSession)
    bounded_batches(records).write.format("warc").mode("append").option("file_bytes", file_bytes).save(path)


def read_archives(spark: SparkSession, path: str, columns: str = COLUMNS) -> DataFrame:
    """The records of a file or folder; name only the columns needed, above all ``payload``."""
    register(spark)
    return spark.read.format("warc").schema(columns).load(path)
