"""Running counts of findings equal the counts of the final rows, also after a restart."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from barsentry.functions import decode_mask
from barsentry.operators.validation import SPOT_KIND
from barsentry.sources.feeds import SPOT_BARS
from barsentry.streaming.validation_stream import ValidationStream


def test_a_flagged_last_row_counts_once(spark, scratch_dir):
    def day(date: dt.datetime, last_low: float):
        name = f"spot/X/{date:%Y-%m-%d}.csv"
        bars = [("X", date + dt.timedelta(minutes=i), 100.0, 101.0, 99.0, 100.0, 10, name, i + 2) for i in range(5)]
        end = ("X", date + dt.timedelta(minutes=5), 100.0, 101.0, last_low, 100.0, 10, name, 7)
        return spark.createDataFrame([*bars, end], SPOT_BARS)

    first, second = day(dt.datetime(2025, 8, 21, 9, 15), 102.0), day(dt.datetime(2025, 8, 22, 9, 15), 99.0)
    ValidationStream(spark, SPOT_KIND, "spot_bars", scratch_dir).process(first, 0)
    again = ValidationStream(spark, SPOT_KIND, "spot_bars", scratch_dir)
    again.process(second, 1)
    again.process(second, 1)
    final = again.current_rows().select("symbol", F.explode(decode_mask(F.col("anomaly_code"))).alias("anomaly_type"))
    want = {tuple(r) for r in final.groupBy("symbol", "anomaly_type").count().collect()}
    assert want and {tuple(r) for r in again.current_counts().collect()} == want
