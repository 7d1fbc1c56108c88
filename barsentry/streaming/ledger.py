"""Exactly-once output of micro-batches as a versioned, latest-wins table.

A streaming job writes what each micro-batch produces into tables of the
form ``<root>/<table>/batch=.../attempt=.../[trade_date=.../]part-*.parquet``
and then adds an empty file ``<root>/_commits/<batch>-<attempt>``. Readers
only see rows of committed attempts, so a batch that failed half-way is
invisible, and a replayed batch that was already committed is skipped: the
stream neither loses nor repeats rows across restarts. A row revised by a
later batch is written again with the later batch number, and readers take
the newest version of each key. Nothing is ever deleted.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from barsentry.session import on_file_system

VERSION = [StructField("batch", LongType()), StructField("attempt", StringType())]


class Ledger:
    """Versioned tables of one streaming job under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def commits(self) -> dict[int, str]:
        """The attempt that counts of every committed batch; read without a Spark job."""
        fs, log = on_file_system(self.spark, f"{self.root}/_commits")
        names = [s.getPath().getName() for s in fs.listStatus(log)] if fs.exists(log) else []
        return {int(batch): attempt for batch, attempt in (n.split("-") for n in names)}

    def is_committed(self, batch: int) -> bool:
        return batch in self.commits()

    def new_attempt(self) -> str:
        return uuid.uuid4().hex[:12]

    def write(self, table: str, df: DataFrame, batch: int, attempt: str, by_date: bool = False) -> None:
        out = df.write.partitionBy("trade_date") if by_date else df.write
        out.parquet(f"{self.root}/{table}/batch={batch}/attempt={attempt}")

    def commit(self, batch: int, attempt: str) -> None:
        fs, mark = on_file_system(self.spark, f"{self.root}/_commits/{batch}-{attempt}")
        fs.create(mark, False).close()

    def read(self, table: str, schema: StructType) -> DataFrame:
        """All committed rows of ``table`` (every version), with ``batch``."""
        full = StructType([*schema.fields, *VERSION])
        try:
            rows = self.spark.read.schema(full).parquet(f"{self.root}/{table}")
        except AnalysisException:  # table not written yet
            rows = self.spark.createDataFrame([], full)
        return rows.filter(F.col("attempt").isin(list(self.commits().values()))).select(*schema.names, "batch")

    def last(self, table: str, schema: StructType) -> DataFrame:
        """The rows that the newest committed batch wrote."""
        commits = self.commits()
        if not commits:
            return self.spark.createDataFrame([], schema)
        batch = max(commits)
        return self.spark.read.schema(schema).parquet(f"{self.root}/{table}/batch={batch}/attempt={commits[batch]}")

    def latest(self, table: str, schema: StructType, key: list[str]) -> DataFrame:
        """The newest committed version of each ``key``."""
        return newest(self.read(table, schema), key)


def newest(rows: DataFrame, key: list[str]) -> DataFrame:
    """Of the rows of each ``key``, those of the last batch that wrote any."""
    last = F.max("batch").over(Window.partitionBy(*key))
    return rows.withColumn("_newest", last).filter(F.col("batch") == F.col("_newest")).drop("_newest")
