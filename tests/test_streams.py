"""Streams end with the results of the batch jobs, wherever their input is cut."""

from __future__ import annotations

import datetime as dt
import os
import random

import pytest
from pyspark.sql import functions as F

from barsentry.functions import decode_mask
from barsentry.operators import validation as val
from barsentry.sources.feeds import FUTURES_BARS, OPTION_QUOTES, SPOT_BARS
from barsentry.streaming import jobs
from barsentry.streaming.ledger import Ledger
from barsentry.streaming.validation_stream import ValidationStream


def _bars(schema, seed: int) -> list[tuple]:
    """Random bars of two symbols and three days: jumps, frozen prices, repeated times, copies and late lines."""
    rnd, rows = random.Random(seed), []
    for symbol in ("A", "B"):
        price = 100.0
        for day in range(3):
            open_at, name = dt.datetime(2025, 8, 20 + day, 9, 15), f"bars/{symbol}/2025-08-{20 + day}.csv"
            for line in range(12):
                price *= rnd.choice((1.0, 1.0, 1.0, 1.0, 1.02, 0.98))
                at = open_at + dt.timedelta(minutes=line - rnd.choice((0, 0, 0, 0, 1, 3)))
                if day and line == 0:
                    at = open_at - dt.timedelta(days=1) + dt.timedelta(minutes=4)
                row = {"symbol": symbol, "timestamp": at, "src_file": name, "line_no": line + 2}
                row |= {f.name: price if f.dataType.typeName() == "double" else 10 if "volume" in f.name else None for f in schema if f.name not in row}
                rows += [tuple(row[f.name] for f in schema)] * rnd.choice((1, 1, 1, 2))
    return rows


@pytest.mark.parametrize("kind, table, schema, batch_job", [
    (val.SPOT_KIND, "spot_bars", SPOT_BARS, val.validate_spot),
    (val.FUTURES_KIND, "futures_bars", FUTURES_BARS, val.validate_futures),
])
def test_validated_stream_equals_batch(spark, scratch_dir, kind, table, schema, batch_job):
    rows = _bars(schema, seed=5)
    stream = ValidationStream(spark, kind, table, scratch_dir)
    by_symbol = [[r for r in rows if r[0] == s] for s in ("A", "B")]
    for batch, (start, end) in enumerate(((0, 7), (7, 20), (20, 99))):
        stream.process(spark.createDataFrame([r for part in by_symbol for r in part[start:end]], schema), batch)
    want = batch_job(spark.createDataFrame(rows, schema)).rows
    got = stream.current_rows()
    assert sorted(map(str, got.collect())) == sorted(map(str, want.select(*got.columns).collect()))
    assert want.filter(F.col("anomaly_code").bitwiseAND(2) != 0).count() > 0
    findings = want.select("symbol", F.explode(decode_mask(F.col("anomaly_code"))).alias("anomaly_type"))
    counts = findings.groupBy("symbol", "anomaly_type").count()
    assert {tuple(r) for r in stream.current_counts().collect()} == {tuple(r) for r in counts.collect()}


def test_commits_are_read_without_a_spark_job(spark, scratch_dir):
    ledger = Ledger(spark, scratch_dir)
    spark.sparkContext.setJobGroup("commits", "reading and writing the log")
    ledger.commit(3, "a")
    assert ledger.is_committed(3) and not ledger.is_committed(4)
    assert not spark.sparkContext.statusTracker().getJobIdsForGroup("commits")


def test_chain_counts_keep_no_state(spark, scratch_dir):
    def arrive(number: int, sides: list[tuple[int, str]]):
        row = {"symbol": "A", "timestamp": dt.datetime(2025, 8, 21, 9, 15), "src_file": "chain/A/2025-08-21_2025-08-28.csv"}
        rows = [row | {"strike": strike, "side": side, "line_no": number * 10 + i} for i, (strike, side) in enumerate(sides)]
        values = [tuple(r.get(f.name) for f in OPTION_QUOTES) for r in rows]
        spark.createDataFrame(values, OPTION_QUOTES).coalesce(1).write.parquet(f"{scratch_dir}/in/{number}")

    def incomplete() -> set[tuple[int, int]]:
        found = jobs.chain_completeness(spark, f"{scratch_dir}/in/*", f"{scratch_dir}/state")
        return {(r["strike"], r["n"]) for r in found.collect()}

    arrive(0, [(100, "CE"), (100, "PE"), (110, "CE"), (120, "CE")])
    assert incomplete() == {(110, 1), (120, 1)}
    arrive(1, [(110, "PE"), (100, "PE")])
    assert incomplete() == {(100, 3), (120, 1)}
    assert not os.path.exists(f"{scratch_dir}/state/checkpoint/state")
