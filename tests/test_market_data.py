"""Lookups for a symbol and one time or a list of times, and rows that a new delivery changes."""

from __future__ import annotations

from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from barsentry.plans import warehouse_jobs
from barsentry.plans.feedset import FeedSet


def test_restatements_lead_from_the_old_store_to_the_new(spark, sf001):
    changes = warehouse_jobs.delivery_restatements(spark, sf001).filter("dataset = 'spot'")
    full = FeedSet(spark, sf001)
    files = sorted({r[0] for r in full.spot_raw.select(F.substring_index("src_file", "/", -1)).distinct().collect()})
    old = FeedSet.from_frames(spark, {
        n: getattr(full, n).filter(F.substring_index("src_file", "/", -1) != files[-1]) for n in ("spot_raw", "futures_raw")
    } | {"options_raw": full.options_raw, "vix": full.vix})
    earlier = F.col("trade_date") < F.lit(files[-1][:10]).cast("date")
    before, after = ([str(r) for r in warehouse_jobs.st.spot_store(fs).filter(earlier).collect()] for fs in (old, full))
    columns = warehouse_jobs.st.SPOT_STORE.names
    for row in changes.collect():
        stored = str(spark.createDataFrame([tuple(row[c] for c in columns)], warehouse_jobs.st.SPOT_STORE).first())
        for _ in range(row["n"]):
            before.append(stored) if row["change"] == "added" else before.remove(stored)
    assert changes.count() > 0 and sorted(before) == sorted(after)
