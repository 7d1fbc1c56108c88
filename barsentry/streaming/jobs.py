"""Streaming jobs: a folder of feed files read as a stream, run to its end.

Each job takes the folder the feed files arrive in and a state folder of its
own (checkpoints and ledgers); running it again with the same state folder
continues where the last run stopped. A micro-batch reads ``files_per_batch``
files, the oldest first; validation needs each symbol's lines in arrival order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barsentry.operators.validation import FUTURES_KIND, SPOT_KIND
from barsentry.session import configure
from barsentry.sources.feeds import option_expiry
from barsentry.streaming import aggregates as ag
from barsentry.streaming.validation_stream import ValidationStream, run


def spot_validation(spark: SparkSession, source: str, state: str, files_per_batch: int = 1) -> ValidationStream:
    """Validate spot lines as they arrive; returns the validator holding the results."""
    configure(spark)
    v = ValidationStream(spark, SPOT_KIND, "spot_bars", f"{state}/ledger")
    run(spark, ag.read_feed_stream(spark, source, "spot_bars", files_per_batch), v, f"{state}/checkpoint")
    return v


def futures_validation(spark: SparkSession, source: str, state: str, files_per_batch: int = 1) -> ValidationStream:
    """Validate wide futures lines as they arrive."""
    configure(spark)
    v = ValidationStream(spark, FUTURES_KIND, "futures_bars", f"{state}/ledger")
    run(spark, ag.read_feed_stream(spark, source, "futures_bars", files_per_batch), v, f"{state}/checkpoint")
    return v


def bar_resample(spark: SparkSession, source: str, state: str, files_per_batch: int = 1) -> DataFrame:
    """Five-minute spot bars built as one-minute lines arrive."""
    configure(spark)
    updates = ag.bar_resample_updates(ag.read_feed_stream(spark, source, "spot_bars", files_per_batch))
    bars = ag.run_updates(spark, updates, ["src_file", "bar_ts"], f"{state}/ledger", f"{state}/checkpoint")
    return bars.dropna(subset=["open", "high", "low", "close"]).select(
        "symbol", "src_file", "bar_ts", "open", "high", "low", "close"
    )


def chain_completeness(spark: SparkSession, source: str, state: str, files_per_batch: int = 1) -> DataFrame:
    """Strike groups without exactly one call and one put, as snapshot lines arrive."""
    configure(spark)
    options = ag.read_feed_stream(spark, source, "option_quotes", files_per_batch)
    key = ["symbol", "timestamp", "expiry", "strike"]
    options = options.withColumn("expiry", option_expiry(F.col("src_file")))
    return ag.run_counts(spark, options, key, f"{state}/ledger", f"{state}/checkpoint").filter(F.col("n") != 2)


def request_latency(spark: SparkSession, source: str, state: str, files_per_batch: int = 1) -> DataFrame:
    """Per-minute request and slow-request counts per endpoint over the request log."""
    configure(spark)
    updates = ag.request_latency_updates(ag.read_feed_stream(spark, source, "lookup_requests", files_per_batch))
    key = ["endpoint", "window_start"]
    return ag.run_updates(spark, updates, key, f"{state}/ledger", f"{state}/checkpoint").select(
        "endpoint", "window_start", "n", "n_slow", "max_ms"
    )
