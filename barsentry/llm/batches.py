"""Helpers for operators that work on Arrow batches inside tasks."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barsentry.session import shared_dir

BATCH_ROWS = 2000
BATCH_BYTES = 16 << 20


def bounded_batches(df: DataFrame) -> DataFrame:
    """Limit the batches Spark hands to Python, so that long texts stay within a worker's memory."""
    conf = df.sparkSession.conf
    conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(BATCH_ROWS))
    conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES))
    return df


def id_and_text(df: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """The two columns an operator reads, as ``id`` (long) and ``text`` (null counts as empty)."""
    return bounded_batches(df).select(
        df[id_col].cast("long").alias("id"),
        F.coalesce(df[text_col].cast("string"), F.lit("")).alias("text"),
    )


def utf8(column: pa.Array) -> list[bytes]:
    """The values of a string column as UTF-8 bytes."""
    return column.cast(pa.binary()).to_pylist()


def rows_to_batches(
    rows: Iterable[tuple], schema: pa.Schema, size: int = BATCH_ROWS, max_bytes: int = BATCH_BYTES
) -> Iterator[pa.RecordBatch]:
    """Collect row tuples into record batches bounded in rows and in bytes of text."""
    held: list[tuple] = []
    weight = 0
    for row in rows:
        held.append(row)
        weight += sum(len(v) for v in row if isinstance(v, (str, bytes, list)))
        if len(held) >= size or weight >= max_bytes:
            yield _batch(held, schema)
            held, weight = [], 0
    if held:
        yield _batch(held, schema)


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    columns = zip(*rows, strict=True)
    arrays = [pa.array(c, type=f.type) for c, f in zip(columns, schema, strict=True)]
    return pa.RecordBatch.from_arrays(arrays, schema=schema)


def whole_keys(batches: Iterable[pa.RecordBatch], keys: tuple[str, ...], rows: int) -> Iterator[pa.Table]:
    """Sorted batches as tables of about ``rows`` rows that never part the rows of one key."""
    held: list[pa.RecordBatch] = []
    count = 0
    for batch in batches:
        held.append(batch)
        count += len(batch)
        if count >= rows:
            table = pa.Table.from_batches(held)
            same = np.ones(count, bool)
            for k in keys:
                values = table[k].to_numpy()
                same &= values == values[-1]
            cut = 0 if same.all() else int(np.flatnonzero(~same)[-1]) + 1
            if cut:
                yield table.slice(0, cut)
                held, count = table.slice(cut).combine_chunks().to_batches(), count - cut
    if count:
        yield pa.Table.from_batches(held)


def durable(df: DataFrame) -> DataFrame:
    """Compute a frame once into the cluster's shared checkpoint folder.

    Later steps read the stored rows, also after an executor is lost.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint()
