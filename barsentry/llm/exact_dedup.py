"""Exact deduplication by Grace hashing.

Equal texts have equal hashes, so the texts are dealt out by hash. Each task
then splits its share into spill files, and those again, until the distinct
texts of a bucket fit an open-addressing table. The table compares complete
texts; a hash alone never makes two documents equal.

Before texts are dealt out, each task joins the copies it holds itself, so a
text that makes up much of the corpus travels once per task, not once per copy.
"""

from __future__ import annotations

import hashlib
import pickle
import tempfile
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barsentry.llm.batches import durable, id_and_text, rows_to_batches, utf8

WHITE_SPACE = b" \t\n\x0b\x0c\r"
BUCKET_BYTES = 96 << 20  # of distinct text that one table may hold
FANOUT = 16
NO_ID = np.iinfo(np.int64).max

_CHUNK = "digest binary, content binary, chunk long, ids array<long>, points array<long>"
_CHUNK_ARROW = pa.schema([
    ("digest", pa.binary()), ("content", pa.binary()), ("chunk", pa.int64()),
    ("ids", pa.list_(pa.int64())), ("points", pa.list_(pa.int64())),
])
_MEMBER = "digest binary, variant int, chunk long, ids array<long>, points array<long>"
_MEMBER_ARROW = pa.schema([
    ("digest", pa.binary()), ("variant", pa.int32()), ("chunk", pa.int64()),
    ("ids", pa.list_(pa.int64())), ("points", pa.list_(pa.int64())),
])


class ContentTable:
    """An open-addressing hash table from whole contents to small numbers."""

    def __init__(self, slots: int = 1024):
        self._slots = np.full(slots, -1, np.int64)
        self.digests: list[bytes] = []
        self.contents: list[bytes] = []
        self.variants: list[int] = []
        self.size = 0

    def find(self, digest: bytes, content: bytes) -> int:
        """The number of a content, which is added if it is new."""
        mask = len(self._slots) - 1
        at, same_digest = int.from_bytes(digest[-8:], "little") & mask, 0
        while (entry := int(self._slots[at])) >= 0:
            if self.digests[entry] == digest:
                if self.contents[entry] == content:
                    return entry
                same_digest += 1
            at = (at + 1) & mask
        self._slots[at] = len(self.contents)
        self.digests.append(digest)
        self.contents.append(content)
        self.variants.append(same_digest)
        self.size += len(content)
        if 2 * len(self.contents) > len(self._slots):
            self._grow()
        return len(self.contents) - 1

    def _grow(self) -> None:
        slots = np.full(2 * len(self._slots), -1, np.int64)
        mask = len(slots) - 1
        for entry, digest in enumerate(self.digests):
            at = int.from_bytes(digest[-8:], "little") & mask
            while slots[at] >= 0:
                at = (at + 1) & mask
            slots[at] = entry
        self._slots = slots


def _join_local_copies(batches: Iterable[pa.RecordBatch], limit: int) -> Iterator[tuple]:
    """Within one task, one row per distinct content with the ids and lengths of its copies."""
    chunk = TaskContext.get().partitionId() << 32
    table, ids, points = ContentTable(), [], []

    def flush():
        nonlocal table, ids, points, chunk
        for row in zip(table.digests, table.contents, ids, points, strict=True):
            yield row[0], row[1], chunk, row[2], row[3]
            chunk += 1
        table, ids, points = ContentTable(), [], []

    for batch in batches:
        lengths = batch["points"].to_pylist()
        for key, text, length in zip(batch["id"].to_pylist(), utf8(batch["text"]), lengths, strict=True):
            content = text.translate(None, WHITE_SPACE)
            entry = table.find(hashlib.sha256(content).digest(), content)
            if entry == len(ids):
                ids.append([])
                points.append([])
            ids[entry].append(key)
            points[entry].append(length)
        if table.size > limit:
            yield from flush()
    yield from flush()


@dataclass
class _Bucket:
    """Rows of one bucket: in memory while they fit, else in a spill file."""

    limit: int
    rows: list[tuple] = field(default_factory=list)
    size: int = 0
    file: object = None

    def add(self, row: tuple) -> None:
        self.rows.append(row)
        self.size += len(row[1]) + 200
        if self.size > self.limit:
            self.file = self.file or tempfile.TemporaryFile()
            self._write()

    def _write(self) -> None:
        for row in self.rows:
            pickle.dump(row, self.file, protocol=5)
        self.rows, self.size = [], 0

    def read(self) -> Iterator[tuple]:
        if self.file is not None:
            self._write()
            self.file.seek(0)
            while True:
                try:
                    yield pickle.load(self.file)
                except EOFError:
                    break
            self.file.close()
        yield from self.rows


def _number_contents(rows: Iterable[tuple], limit: int, level: int = 0) -> Iterator[tuple]:
    """Replace each row's content by the variant number that tells it from others with its digest.

    While the distinct contents fit the limit, rows are answered at once. From
    then on, rows with contents not yet in the table go to one of several spill
    files by another byte of their digest, and each file is handled likewise.
    """
    table, spilled = ContentTable(), None
    for row in rows:
        digest, content, *rest = row
        if spilled is not None and digest not in held:
            spilled[digest[level % len(digest)] % FANOUT].add(row)
            continue
        entry = table.find(digest, content)
        yield digest, table.variants[entry], *rest
        if spilled is None and table.size > limit:
            spilled = [_Bucket(limit // FANOUT) for _ in range(FANOUT)]
            held = set(table.digests)
    if spilled is not None:
        del table, held
        for bucket in spilled:
            yield from _number_contents(bucket.read(), limit, level + 1)


def deduplicate(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", bucket_bytes: int = BUCKET_BYTES
) -> DataFrame:
    """Find documents whose texts are equal once ASCII white space is deleted.

    Returns one row per input row: ``doc_id``, ``keep_id`` (the row that stays:
    the longest original text, then the smallest id), ``group_size``, ``kept``
    and ``text_sha256`` of the text without white space. Null texts count as
    empty, and all empty texts are equal. A null id ranks after every other id.
    If a row occurs more than once, exactly one of the repeats is kept.
    """
    texts = id_and_text(docs, id_col, text_col).withColumn("points", F.char_length("text").cast("long"))

    def local(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return rows_to_batches(_join_local_copies(batches, bucket_bytes), _CHUNK_ARROW)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for b in batches for row in zip(*(b[c].to_pylist() for c in _CHUNK_ARROW.names), strict=True))
        return rows_to_batches(_number_contents(rows, bucket_bytes), _MEMBER_ARROW)

    chunks = texts.mapInArrow(local, _CHUNK)
    members = durable(chunks.repartition("digest").mapInArrow(compare, _MEMBER))

    # One candidate for each chunk of copies, then the best of each class.
    ranked = F.array_min(F.transform(
        F.arrays_zip("ids", "points"),
        lambda x, i: F.struct((-x["points"]).alias("shorter"), F.coalesce(x["ids"], F.lit(NO_ID)).alias("id"), F.col("chunk").alias("chunk"), i.alias("at")),
    ))
    best = members.select("digest", "variant", ranked.alias("best"), F.size("ids").cast("long").alias("n"))
    classes = best.groupBy("digest", "variant").agg(F.min("best").alias("best"), F.sum("n").alias("group_size"))
    rows = members.join(classes, ["digest", "variant"]).select(
        "digest", "chunk", "best", "group_size", F.posexplode("ids").alias("at", "doc_id")
    )
    return rows.select(
        "doc_id",
        F.nullif(F.col("best.id"), F.lit(NO_ID)).alias("keep_id"),
        "group_size",
        ((F.col("chunk") == F.col("best.chunk")) & (F.col("at") == F.col("best.at"))).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )
