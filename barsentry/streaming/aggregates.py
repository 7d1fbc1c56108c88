"""Streaming aggregations whose every update is kept.

Bars and request counts run in update mode: Spark's state store holds one buffer
per key, every micro-batch emits the keys it changed and the newest version wins.
Their state grows with the number of keys, not with the number of lines. Row
counts need no state, however many keys there are: each micro-batch adds the rows
it brought per key, and their sum is the count. No watermark is set because late
lines must still count. Both go to a :class:`~barsentry.streaming.ledger.Ledger`,
so a restarted stream neither loses nor repeats a batch.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from barsentry.functions.arith import is_true
from barsentry.operators.analytics import right_closed_label
from barsentry.sources.feeds import FEED_SCHEMAS, clean_floats
from barsentry.streaming.ledger import Ledger


def read_feed_stream(spark: SparkSession, source: str, table: str, files_per_batch: int = 1) -> DataFrame:
    """A feed table's files read as a stream, a few files per micro-batch."""
    raw = (
        spark.readStream.schema(FEED_SCHEMAS[table])
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(source)
    )
    return clean_floats(raw)


def _run(stream: DataFrame, mode: str, ledger: Ledger, table: str, of_batch: Callable, checkpoint: str) -> None:
    """Write what ``of_batch`` makes of every micro-batch to the ledger, to the end of the input."""

    def process(batch_df: DataFrame, batch: int) -> None:
        if ledger.is_committed(batch):
            return
        attempt = ledger.new_attempt()
        ledger.write(table, of_batch(batch_df), batch, attempt)
        ledger.commit(batch, attempt)

    query = (
        stream.writeStream.outputMode(mode)
        .foreachBatch(process)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def run_updates(
    spark: SparkSession, updates: DataFrame, key: list[str], root: str, checkpoint: str
) -> DataFrame:
    """Run an update-mode aggregation to the end of its input; newest row per key."""
    ledger = Ledger(spark, root)
    _run(updates, "update", ledger, "updates", lambda changed: changed, checkpoint)
    return ledger.latest("updates", updates.schema, key).drop("batch")


def run_counts(spark: SparkSession, rows: DataFrame, key: list[str], root: str, checkpoint: str) -> DataFrame:
    """Count a stream's rows per key to the end of its input."""
    ledger = Ledger(spark, root)

    def counted(new: DataFrame) -> DataFrame:
        return new.groupBy(*key).agg(F.count(F.lit(1)).alias("n"))

    _run(rows.select(*key), "append", ledger, "counts", counted, checkpoint)
    schema = StructType([*rows.select(*key).schema.fields, StructField("n", LongType())])
    return ledger.read("counts", schema).groupBy(*key).agg(F.sum("n").alias("n"))


def bar_resample_updates(bars: DataFrame) -> DataFrame:
    """Five-minute bars per source file as a streaming aggregation."""
    order = F.struct("timestamp", "line_no")
    b = bars.withColumn("bar_ts", right_closed_label(F.col("timestamp")))
    return b.groupBy("symbol", "src_file", "bar_ts").agg(
        F.min_by("open", F.when(F.col("open").isNotNull(), order)).alias("open"),
        F.max("high").alias("high"),
        F.min("low").alias("low"),
        F.max_by("close", F.when(F.col("close").isNotNull(), order)).alias("close"),
    )


def request_latency_updates(requests: DataFrame, slow_ms: float = 100.0) -> DataFrame:
    """Per endpoint and minute of arrival: requests, slow requests, worst latency."""
    g = requests.groupBy("endpoint", F.window("received_at", "1 minute").alias("w")).agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(is_true(F.col("latency_ms") > slow_ms)).alias("n_slow"),
        F.max("latency_ms").alias("max_ms"),
    )
    return g.select("endpoint", F.col("w.start").alias("window_start"), "n", "n_slow", "max_ms")
