"""Warehouse runs: reruns, removed partitions, empty stores, range checks."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from barsentry.plans import carried as ca
from barsentry.plans import stores as st
from barsentry.plans import warehouse as wh
from barsentry.plans.feedset import FeedSet


def _frames(fs: FeedSet, keep_day=None, empty_options=False):
    out = {}
    for name in ("spot_raw", "futures_raw", "options_raw", "vix", "flows"):
        df = getattr(fs, name)
        if keep_day is not None:
            col = F.col("date") if name == "flows" else F.to_date("timestamp")
            df = df.filter(keep_day(col))
        if empty_options and name == "options_raw":
            df = df.limit(0)
        out[name] = df
    return out


def _rows(df):
    return sorted(map(tuple, df.collect()))


def test_rerun_replaces_stores_and_drops_removed_dates(spark, sf0001, scratch_dir):
    root = f"{scratch_dir}/wh"
    full = FeedSet(spark, sf0001)
    wh.ingest(spark, FeedSet(spark, sf0001), root)
    first = _rows(wh.run_summary(spark, root))
    wh.ingest(spark, FeedSet(spark, sf0001), root)
    assert _rows(wh.run_summary(spark, root)) == first
    spot_first = _rows(wh.read_store(spark, root, "spot_store"))
    days = sorted(r[0] for r in full.spot_raw.select(F.to_date("timestamp")).distinct().collect())
    last = days[-1]
    wh.ingest(spark, FeedSet.from_frames(spark, _frames(full, keep_day=lambda c: c < F.lit(last))), root)
    spot = wh.read_store(spark, root, "spot_store")
    assert spot.filter(F.col("trade_date") == F.lit(last)).count() == 0
    assert spot.count() > 0 and spot.count() < len(spot_first)


def test_empty_store_stays_readable(spark, sf0001, scratch_dir):
    root = f"{scratch_dir}/wh"
    fs = FeedSet.from_frames(spark, _frames(FeedSet(spark, sf0001), empty_options=True))
    wh.ingest(spark, fs, root)
    opts = wh.read_store(spark, root, "options_store")
    assert opts.count() == 0
    assert "snapshot_id" in opts.columns
    assert wh.read_store(spark, root, "anomaly_report").count() > 0


def test_value_outside_storage_range_stops_before_writing(spark, sf0001, scratch_dir):
    root = f"{scratch_dir}/wh"
    frames = _frames(FeedSet(spark, sf0001))
    # A made-up negative volume on one row.
    first = frames["spot_raw"].limit(1).withColumn("volume", F.lit(-5).cast("long"))
    frames["spot_raw"] = frames["spot_raw"].unionByName(first)
    with pytest.raises(wh.StorageRangeError):
        wh.ingest(spark, FeedSet.from_frames(spark, frames), root)
    with pytest.raises(FileNotFoundError):
        wh.latest_commit(spark, root)


def test_added_dates_equal_a_full_rebuild(spark, sf001, scratch_dir):
    full = FeedSet(spark, sf001)
    days = sorted(r[0] for r in full.spot_raw.select(F.to_date("timestamp")).distinct().collect())
    inc_root, full_root = f"{scratch_dir}/inc", f"{scratch_dir}/full"
    until = lambda day: FeedSet.from_frames(spark, _frames(full, keep_day=lambda c: c < F.lit(day)))
    wh.ingest(spark, until(days[-3]), inc_root)
    first = wh.Stores(spark, inc_root)
    wh.add_trade_dates(spark, until(days[-2]), inc_root)
    # rows before the last committed date are not needed again
    late = _frames(full, keep_day=lambda c: c >= F.lit(days[-3]))
    late["flows"] = full.flows
    wh.add_trade_dates(spark, FeedSet.from_frames(spark, late), inc_root)
    wh.ingest(spark, FeedSet(spark, sf001), full_root)
    inc, whole = wh.Stores(spark, inc_root), wh.Stores(spark, full_root)
    for name in st.SPECS:
        if name != "file_manifest":
            a, b = inc[name], whole[name]
            assert a.count() > 0 or name.endswith("quarantine")
            assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0, name
    assert inc.commit.snapshots == whole.commit.snapshots and inc.commit.reopens == whole.commit.reopens
    for name in ca.SPECS:
        assert _rows(inc[name]) == _rows(whole[name]), name
    # untouched dates stay in the folders of the first run
    assert inc.commit.stores["spot_store"][0].base == first.commit.stores["spot_store"][0].base
    assert inc.commit.stores["spot_store"][0].before >= days[-4].isoformat()
