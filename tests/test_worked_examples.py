"""Worked examples of the rules, on small frames built here."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from barsentry.functions.flags import decode_mask
from barsentry.operators import crossmarket, validation
from barsentry.operators.series import SeriesLayout
from frames import flat_spot, futures, minute, options, spot

TINY = SeriesLayout(block_lines=2, chunk_rows=2, copy_group=2, singles=6)


def _rows(validated):
    out = validated.rows.orderBy("line_no").select("close", "anomaly_code").collect()
    return [r["close"] for r in out], [r["anomaly_code"] for r in out]


def _audit(validated):
    a = validated.audit.orderBy("line_no", "deleted_reason").collect()
    return [(r["line_no"] - 1, r["deleted_reason"], r["close"], r["anomaly_code"]) for r in a]


@pytest.mark.parametrize("layout", [SeriesLayout(), TINY])
@pytest.mark.parametrize(
    "closes_in, closes_out, masks, audit",
    [
        ([100, 100, 103, 100, 100], [100, 100, 100, 100, 100], [0, 0, 16384, 0, 0],
         [(3, "misplaced_filled", 103, 0)]),
        ([100, 100, 103, 103, 103], [100, 100, 101, 103, 103], [0, 0, 16, 0, 0],
         [(3, "spike_smoothed", 103, 0)]),
        ([100, 103, 100, 103, 103], [100, 100, 101, 103, 103], [0, 16384, 16400, 0, 0],
         [(2, "misplaced_filled", 103, 0), (3, "misplaced_filled", 100, 0), (3, "spike_smoothed", 103, 16384)]),
    ],
)
def test_repair_chain(spark, layout, closes_in, closes_out, masks, audit):
    v = validation.validate_spot(flat_spot(spark, [float(c) for c in closes_in]), layout=layout)
    closes, codes = _rows(v)
    assert [round(c, 9) for c in closes] == closes_out
    assert codes == masks
    assert _audit(v) == audit


def test_time_order_rules(spark):
    times = [minute(0), minute(1), minute(3), minute(2), minute(4), minute(4)]
    v = validation.validate_spot(spot(spark, [(t, 100.0, 100.0, 100.0, 100.0) for t in times]))
    assert _rows(v)[1] == [0, 0, 4, 1, 6, 2]


def test_stale_near_close(spark):
    bars = futures(spark, [(minute(i), 100.0, 100.5, 99.9, 100.0) for i in range(7)])
    codes = [r["anomaly_code"] for r in validation.validate_futures(bars).rows.orderBy("line_no").collect()]
    assert codes == [0, 0, 0, 0, 0, 64, 64]


def test_open_outside_range_only_flags_spot(spark):
    row = [(minute(0), 105.0, 100.5, 99.9, 100.0)]
    assert _rows(validation.validate_spot(spot(spark, row)))[1] == [8]
    fut = validation.validate_futures(futures(spark, row)).rows.collect()
    assert fut[0]["anomaly_code"] == 0
    opt = validation.validate_options(options(spark, [(minute(0), 24000, "CE", 105.0, 100.5, 99.9, 100.0)]))
    assert opt.collect()[0]["anomaly_code"] == 0


def test_decode_mask(spark):
    df = spark.createDataFrame([(10,), (0,), (None,), (128,)], "m int")
    got = [r[0] for r in df.select(decode_mask(F.col("m"))).collect()]
    assert got == [["duplicate_time", "ohlc_violation"], [], [], []]


def test_weighted_copies_match_single_rows(spark):
    closes = [100.0, 100.0, 103.0, 100.0, 100.0, 104.0, 100.0]
    base = flat_spot(spark, closes)
    # Line 4 arrives twenty times (made-up repeated delivery).
    many = base.unionByName(base.filter(F.col("line_no") == 4).crossJoin(spark.range(19)).drop("id"))
    weighted = validation.validate_spot(many, layout=SeriesLayout(copy_group=3, singles=6)).rows
    single = validation.validate_spot(many, layout=SeriesLayout(copy_group=1000, singles=1000)).rows
    cols = ["line_no", "open", "high", "low", "close", "anomaly_code"]
    assert sorted(map(tuple, weighted.select(*cols).collect())) == sorted(map(tuple, single.select(*cols).collect()))
    assert weighted.count() == 26


def test_dense_series_is_chunk_independent(spark):
    ids = spark.range(5000)
    price = (F.lit(100.0) + F.lit(3.0) * F.pmod(F.hash("id"), F.lit(3))).cast("double")
    df = ids.select(
        F.lit("S").alias("symbol"),
        F.timestamp_seconds(F.lit(1_700_000_000) + F.col("id") * 60).alias("timestamp"),
        price.alias("open"), price.alias("high"), price.alias("low"), price.alias("close"),
        F.lit(1).cast("long").alias("volume"), F.lit("spot/S/f.csv").alias("src_file"),
        (F.col("id") + 2).alias("line_no"),
    )
    whole = validation.validate_spot(df).rows
    chunked = validation.validate_spot(df, layout=SeriesLayout(block_lines=5, chunk_rows=7)).rows
    assert whole.exceptAll(chunked).count() == 0 and chunked.exceptAll(whole).count() == 0


def test_csv_columns_bind_by_header(spark, scratch_dir):
    from pyspark.sql.types import DoubleType, StructField, StructType

    from barsentry.sources.files import read_csv_feed

    folder = f"{scratch_dir}/feed"
    import os

    os.makedirs(f"{folder}/spot/X")
    with open(f"{folder}/spot/X/2025-08-22.csv", "w") as fh:
        fh.write("close,open\n1,2\n")
    schema = StructType([StructField("open", DoubleType()), StructField("close", DoubleType())])
    row = read_csv_feed(spark, folder, schema).collect()[0]
    assert (row["open"], row["close"], row["line_no"], row["src_file"]) == (2.0, 1.0, 2, "spot/X/2025-08-22.csv")


def test_spike_labels(spark):
    ts = [minute(i) for i in range(5)]
    s = spark.createDataFrame([("X", t, d) for t, d in zip(ts, [60.0, 60.0, 60.0, 60.0, 50.0])],
                              "symbol string, timestamp timestamp, delta_s double")
    f = spark.createDataFrame([("X", t, d) for t, d in zip(ts, [58.0, 2.0, 58.0, 2.0, 0.0])],
                              "symbol string, timestamp timestamp, delta_f double")
    o = spark.createDataFrame([("X", t, d) for t, d in zip(ts, [55.0, 3.0, 3.0, None, 0.0])],
                              "symbol string, timestamp timestamp, delta_o double")
    got = crossmarket.spike_classification(s, f, o).orderBy("timestamp").collect()
    assert [r["label"] for r in got] == ["real", "bad_spot", "uncertain", "uncertain"]


@pytest.mark.parametrize(
    "s, f, cp, e_sf, e_fo, e_so, blame",
    [
        (24000, 24021, 21, -0.682, 0.023, -0.658, None),
        (24100, 24021, 21, -100.772, 0.023, -100.637, "spot"),
        (24000, 24121, 21, 99.318, -99.866, -0.658, "futures"),
        (24000, 24021, 521, -0.682, 500.023, 499.342, "options"),
    ],
)
def test_parity_example(spark, s, f, cp, e_sf, e_fo, e_so, blame):
    t0 = dt.datetime(2025, 8, 22, 10, 15)
    spot_df = spark.createDataFrame([("X", t0, float(s))], "symbol string, timestamp timestamp, close double")
    fut_df = spark.createDataFrame(
        [("X", t0, float(f), dt.date(2025, 8, 28))],
        "symbol string, timestamp timestamp, near_month_close double, near_month_expiry date",
    )
    pairs = spark.createDataFrame(
        [("X", t0, dt.date(2025, 8, 28), 24000, float(100 + cp), 100.0)],
        "symbol string, timestamp timestamp, expiry date, strike bigint, close_ce double, close_pe double",
    )
    vix = spark.createDataFrame([(t0, 15.0)], "timestamp timestamp, vix_close double")
    r = crossmarket.parity_residuals(spot_df, fut_df, pairs, vix)
    row = r.collect()[0]
    assert math.isclose(row["t"], 0.0170377, abs_tol=1e-7)
    assert (row["t_sf"], row["t_opt"]) == (20.0, 50.0)
    assert (round(row["e_sf"], 3), round(row["e_fo"], 3), round(row["e_so"], 3)) == (e_sf, e_fo, e_so)
    assert row["e_so"] == pytest.approx(row["e_fo"] + row["e_sf"] * math.exp(-0.065 * row["t"]))
    assert row["blame_spot"] == (blame == "spot")
    assert row["blame_futures"] == (blame == "futures")
    assert (crossmarket.parity_options_outliers(r).count() == 1) == (blame == "options")
