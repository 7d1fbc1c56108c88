"""Raw CSV feeds and digests of ingested files."""

from __future__ import annotations

import hashlib
import re
from typing import Iterator, Sequence

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from barsentry.functions.arith import nan_to_null
from barsentry.operators import series


def read_csv_feed(
    spark: SparkSession,
    paths: str | Sequence[str],
    schema: StructType,
    keep_file_line: bool = True,
    timestamp_format: str | None = None,
    src_parts: int = 3,
) -> DataFrame:
    """Read a folder of CSV files with headers into one typed table.

    Each file's own header says which column is which, so files may order their
    columns differently. Values are cast by name, and a value that does not
    parse fails the cast. A record is one line, and column names hold no commas.
    With ``keep_file_line`` each row carries its source file (relative to the
    feed) and its 1-based line number, the header being line 1. ``src_file`` is
    the last ``src_parts`` parts of the file path, such as ``spot/<symbol>/<trade_date>.csv``.
    """
    paths = [paths] if isinstance(paths, str) else list(paths)
    wanted = [f for f in schema.fields if f.name not in ("src_file", "line_no")]
    lines = spark.read.option("recursiveFileLookup", True).text(paths).select(
        "value", F.col("_metadata.file_path").alias("_path"), F.col("_metadata.file_block_start").alias("_split"),
        F.monotonically_increasing_id().alias("_mono"),
    ).withColumn(series.REP, F.lit(0))
    numbered = series.positioned(lines, ["_path"], {"_b0": F.col("_split")}, ["_mono"], pos_col="_idx")
    # Fields of a line by place. Lines of narrower files get as many empty fields as
    # their header lacks, so a line that does not fit its own header still fails.
    most = lines.filter("_split = 0").groupBy("_path").agg(F.min_by("value", "_mono").alias("_head"))
    most = most.withColumn("_commas", F.length(F.regexp_replace("_head", "[^,]", "")))
    width = most.agg(F.max("_commas")).first()[0] or 0
    places = ", ".join(f"c{i} string" for i in range(width + 1))
    padding = F.repeat(F.lit(","), F.lit(width) - F.col("_commas"))

    def fields(line: str) -> Column:
        parsed = F.from_csv(F.concat(line, padding), places, {"mode": "FAILFAST"})
        return F.array(*(parsed[f"c{i}"] for i in range(width + 1)))

    heads = most.select("_path", "_commas", F.transform(fields("_head"), F.trim).alias("_names"))
    raw = numbered.filter("_idx > 0 and value != ''").join(heads, "_path").withColumn("_fields", fields("value"))
    place = lambda name: F.array_position("_names", F.lit(name))
    missing = F.raise_error(F.concat(F.lit("no such column in "), F.col("_path")))
    named = lambda name: F.when(place(name) > 0, F.element_at("_fields", place(name).cast("int"))).otherwise(missing)
    cols = []
    for f in wanted:
        c = named(f.name)
        if f.dataType.typeName() == "timestamp" and timestamp_format:
            c = F.to_timestamp(c, timestamp_format)
        elif f.dataType.typeName() in ("long", "integer"):
            # Round a fractional text value instead of truncating it.
            c = F.round(c.cast("double")).cast(f.dataType)
        else:
            c = c.cast(f.dataType)
        if f.dataType.typeName() == "double":
            c = nan_to_null(c)
        cols.append(c.alias(f.name))
    if not keep_file_line:
        return raw.select(*cols)
    return raw.select(
        *cols,
        F.array_join(F.slice(F.split("_path", "/"), -src_parts, src_parts), "/").alias("src_file"),
        (F.col("_idx") + F.lit(1)).alias("line_no"),
    )


WHOLE_FILE_BYTES = 256 << 20
PIECE_BYTES = 8 << 20


def file_manifest(spark: SparkSession, paths: str | Sequence[str], whole_file_bytes: int = WHOLE_FILE_BYTES) -> DataFrame:
    """Base name and SHA-256 of every file under ``paths``, whatever its size.

    Files above ``whole_file_bytes`` are read piece by piece within a task, so
    no task ever holds a large file.
    """
    paths = [paths] if isinstance(paths, str) else list(paths)
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(paths)
    name = F.regexp_extract("path", r"([^/]+)$", 1).alias("file")
    small = files.filter(F.col("length") <= whole_file_bytes).select(name, F.sha2("content", 256).alias("sha256"))
    large = files.filter(F.col("length") > whole_file_bytes).select("path")
    return small.unionByName(large.mapInArrow(_piecewise_digests, "path string, sha256 string").select(name, "sha256"))


def _piecewise_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        digests = []
        for path in batch["path"].to_pylist():
            store, inner = fs.FileSystem.from_uri(re.sub(r"^file:/+", "file:///", path))
            digest = hashlib.sha256()
            with store.open_input_stream(inner) as stream:
                while piece := stream.read(PIECE_BYTES):
                    digest.update(piece)
            digests.append(digest.hexdigest())
        yield pa.RecordBatch.from_arrays([batch["path"], pa.array(digests, pa.string())], names=["path", "sha256"])
