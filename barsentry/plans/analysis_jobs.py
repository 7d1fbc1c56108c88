"""Analysis and audit jobs over a folder of feed tables.

Each job takes a Spark session and the folder of feed tables and returns a
lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barsentry.functions.arith import is_true
from barsentry.functions.flags import MISPLACED_FILLED, SPIKE_SMOOTHED, has_bit
from barsentry.operators import analytics as an
from barsentry.operators import audits as au
from barsentry.operators import crossmarket as cm
from barsentry.operators import series
from barsentry.plans import stores as st
from barsentry.plans.feedset import FeedSet

FUTURES_CLOSE = "15:30"


def ohlc_resample_5min(spark: SparkSession, folder: str) -> DataFrame:
    """Five-minute bars of each raw spot file, closed and labelled on the right."""
    return an.ohlc_resample(FeedSet(spark, folder).spot_raw)


def top_volatile_bars(spark: SparkSession, folder: str) -> DataFrame:
    """Per day file, the five five-minute bars with the largest absolute return."""
    return an.top_volatile_bars(an.ohlc_resample(FeedSet(spark, folder).spot_raw))


def return_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Absolute returns over 1, 2, 3 and 5 bars for every raw spot bar."""
    return an.return_matrix(FeedSet(spark, folder).spot_raw)


def return_spikes(spark: SparkSession, folder: str, threshold: float = 0.01) -> DataFrame:
    """Raw spot bars whose one-bar absolute return exceeds ``threshold``."""
    return an.return_spikes(an.return_matrix(FeedSet(spark, folder).spot_raw), threshold)


def threshold_breach_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Bars breaching each return threshold at each lookback, per symbol."""
    return an.threshold_breach_counts(an.return_matrix(FeedSet(spark, folder).spot_raw))


def repair_impact_returns(spark: SparkSession, folder: str) -> DataFrame:
    """Large moves before and after repair and rows changed, per symbol."""
    reps = FeedSet(spark, folder).spot_validated.reps.select(
        "symbol", "_in_close", "close", "anomaly_code", "src_file", "line_no", series.REP, series.WEIGHT
    )
    reps = series.with_position(reps, ["symbol"])
    d = an.moves_in_order(reps, "_in_close", "_before")
    d = an.moves_in_order(d, "close", "_after")
    w = F.col(series.WEIGHT)
    repaired = has_bit(F.col("anomaly_code"), SPIKE_SMOOTHED) | has_bit(F.col("anomaly_code"), MISPLACED_FILLED)
    return d.groupBy("symbol").agg(
        F.sum(w).cast("long").alias("rows"),
        F.sum(F.when(F.col("_before"), w).otherwise(0)).cast("long").alias("moves_before"),
        F.sum(F.when(F.col("_after"), w).otherwise(0)).cast("long").alias("moves_after"),
        F.sum(F.when(repaired, w).otherwise(0)).cast("long").alias("repaired"),
    )


def daily_flow_returns(spark: SparkSession, folder: str) -> DataFrame:
    """Daily flows beside each symbol's close-to-close return on repaired closes."""
    fs = FeedSet(spark, folder)
    return an.daily_flow_returns(fs.flows, an.day_closes(fs.spot_validated.reps))


def approx_feed_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Rows and approximate distinct bar times per feed and symbol."""
    fs = FeedSet(spark, folder)
    parts = [
        au.approx_feed_coverage(fs.spot_raw, "spot"),
        au.approx_feed_coverage(fs.futures_raw, "futures"),
        au.approx_feed_coverage(fs.options_raw, "options"),
    ]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def session_grid(spark: SparkSession, folder: str) -> DataFrame:
    """One row per minute of every trading session."""
    return au.session_grid(FeedSet(spark, folder).calendar)


def _missing(fs: FeedSet) -> DataFrame:
    grid = au.session_grid(fs.calendar)
    spot = au.missing_candles(grid, fs.spot_raw, "spot")
    fut = au.missing_candles(grid, fs.futures_raw, "futures", close_cutoff=FUTURES_CLOSE)
    return spot.unionByName(fut)


def missing_candles(spark: SparkSession, folder: str) -> DataFrame:
    """Session minutes with no spot or futures bar, per symbol."""
    return _missing(FeedSet(spark, folder))


def snapshot_alignment(spark: SparkSession, folder: str) -> DataFrame:
    """Option rows stamped off the five-minute grid."""
    return au.snapshot_alignment(FeedSet(spark, folder).options_raw)


def iv_sanity(spark: SparkSession, folder: str) -> DataFrame:
    """Implausible implied volatilities per symbol."""
    return au.iv_sanity(FeedSet(spark, folder).options_raw)


def frozen_bars(spark: SparkSession, folder: str) -> DataFrame:
    """Frozen bars per symbol in spot and near futures."""
    fs = FeedSet(spark, folder)
    return au.frozen_bars(fs.spot_raw, "spot").unionByName(
        au.frozen_bars(fs.futures_raw, "futures", "near_month_")
    )


def invalid_contracts(spark: SparkSession, folder: str) -> DataFrame:
    """Option rows naming no valid contract."""
    return au.invalid_contracts(FeedSet(spark, folder).options_raw)


def chain_completeness(spark: SparkSession, folder: str) -> DataFrame:
    """Strike groups of a snapshot without exactly two rows."""
    return au.chain_completeness(FeedSet(spark, folder).options_validated)


def _alignment(fs: FeedSet) -> DataFrame:
    return (
        au.raw_alignment_audit(fs.spot_raw, "spot")
        .unionByName(au.raw_alignment_audit(fs.futures_raw, "futures"))
        .unionByName(au.raw_alignment_audit(fs.options_raw, "options", count_duplicates=False))
    )


def raw_alignment_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Per raw file: line order, backward jumps and repeated times."""
    return _alignment(FeedSet(spark, folder))


def feed_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Rows and trading days per feed and symbol."""
    fs = FeedSet(spark, folder)
    return (
        au.feed_coverage(fs.spot_raw, "spot")
        .unionByName(au.feed_coverage(fs.futures_raw, "futures"))
        .unionByName(au.feed_coverage(fs.options_raw, "options"))
        .unionByName(au.feed_coverage(fs.vix, "vix", symbol=False))
    )


def _spot_moves(fs: FeedSet) -> DataFrame:
    m = an.return_matrix(fs.spot_raw, lookbacks=(1,))
    return m.groupBy("symbol").agg(F.count_if(is_true(F.col("ret_1b") > 0.01)).alias("moves_1pct"))


def _stale_counts(fs: FeedSet) -> DataFrame:
    s = au.stale_in_time_order(fs.futures_raw)
    return s.groupBy("symbol").agg(F.count_if("_stale").alias("stale_windows"))


def quality_summary(spark: SparkSession, folder: str) -> DataFrame:
    """The notebook's per-symbol quality counts for raw spot and futures bars."""
    fs = FeedSet(spark, folder)
    miss = _missing(fs).groupBy("feed", "symbol").agg(F.count(F.lit(1)).alias("missing_candles"))
    spot = fs.spot_raw.groupBy("symbol").agg(F.count_if(au.spot_quality_violation()).alias("ohlc_violations"))
    spot = spot.join(_spot_moves(fs), ["symbol"], "left").withColumn("feed", F.lit("spot"))
    spot = spot.join(miss, ["feed", "symbol"], "left").select(
        "symbol", "feed", F.coalesce("missing_candles", F.lit(0)).alias("missing_candles"), "ohlc_violations",
        "moves_1pct", F.lit(None).cast("long").alias("wide_spreads"), F.lit(None).cast("long").alias("stale_windows"),
    )
    fut = fs.futures_raw.groupBy("symbol").agg(F.count_if(au.wide_spread()).alias("wide_spreads"))
    fut = fut.join(_stale_counts(fs), ["symbol"], "left").withColumn("feed", F.lit("futures"))
    fut = fut.join(miss, ["feed", "symbol"], "left").select(
        "symbol", "feed", F.coalesce("missing_candles", F.lit(0)).alias("missing_candles"),
        F.lit(None).cast("long").alias("ohlc_violations"), F.lit(None).cast("long").alias("moves_1pct"),
        "wide_spreads", "stale_windows",
    )
    return spot.unionByName(fut)


def timestamp_sync(spark: SparkSession, folder: str) -> DataFrame:
    """Shared minutes of each symbol's spot and futures feeds."""
    fs = FeedSet(spark, folder)
    return au.timestamp_sync(fs.spot_raw, fs.futures_raw)


def raw_feed_audit(spark: SparkSession, folder: str) -> DataFrame:
    """One count per symbol, feed and check over the raw feeds, before repair."""
    fs = FeedSet(spark, folder)
    parts = []

    def long(df: DataFrame, feed: str, names: list[str]) -> DataFrame:
        entries = F.array(*[F.struct(F.lit(n).alias("check_name"), F.col(n).cast("long").alias("n")) for n in names])
        return df.select("symbol", F.lit(feed).alias("feed"), F.inline(entries))

    align = _alignment(fs).withColumn("symbol", F.regexp_extract("src_file", r"^[^/]+/([^/]+)/", 1))
    align = align.groupBy("feed", "symbol").agg(
        F.count_if(~F.col("is_sorted")).alias("unsorted_lines"),
        F.sum("backward_jumps").alias("backward_jumps"),
        F.sum("duplicates").alias("duplicates"),
    )
    miss = _missing(fs).groupBy("feed", "symbol").agg(F.count(F.lit(1)).alias("missing_candles"))
    basis = cm.basis_outliers(fs.basis_pairs).groupBy("symbol").agg(F.count(F.lit(1)).alias("basis_outliers"))
    intrinsic = cm.intrinsic_violations(fs.options_raw, fs.spot_raw).groupBy("symbol").agg(
        F.count(F.lit(1)).alias("intrinsic_violations")
    )
    chains = au.chain_completeness(fs.options_validated).groupBy("symbol").agg(
        F.count(F.lit(1)).alias("incomplete_chains")
    )

    def counted(df: DataFrame, feed: str, **checks: Column) -> DataFrame:
        """All plain counts of a feed in one pass, with its alignment and missing minutes."""
        cov = df.groupBy("symbol").agg(
            F.count(F.lit(1)).alias("rows"), F.count_distinct(F.to_date("timestamp")).alias("trading_days"),
            *[F.count_if(c).alias(n) for n, c in checks.items()],
        )
        a = align.filter(F.col("feed") == feed).drop("feed")
        m = miss.filter(F.col("feed") == feed).drop("feed")
        return cov.join(a, ["symbol"], "left").join(m, ["symbol"], "left")

    spot = counted(fs.spot_raw, "spot", ohlc_violations=au.spot_quality_violation(), frozen=au.frozen()).join(
        _spot_moves(fs).withColumnRenamed("moves_1pct", "spikes_1pct"), ["symbol"], "left"
    )
    parts.append(long(spot.fillna(0), "spot", [
        "rows", "trading_days", "missing_candles", "unsorted_lines", "backward_jumps", "duplicates",
        "ohlc_violations", "spikes_1pct", "frozen",
    ]))
    fut = (
        counted(
            fs.futures_raw, "futures", ohlc_violations=au.futures_quality_violation(), wide_spreads=au.wide_spread(),
            frozen=au.frozen("near_month_"),
        )
        .join(_stale_counts(fs), ["symbol"], "left").join(basis, ["symbol"], "left")
    )
    parts.append(long(fut.fillna(0), "futures", [
        "rows", "trading_days", "missing_candles", "unsorted_lines", "backward_jumps", "duplicates",
        "ohlc_violations", "wide_spreads", "stale_windows", "frozen", "basis_outliers",
    ]))
    opt = (
        counted(fs.options_raw, "options", misaligned=F.minute("timestamp") % 5 != 0, **au.iv_checks())
        .join(chains, ["symbol"], "left").join(intrinsic, ["symbol"], "left")
    )
    parts.append(long(opt.fillna(0), "options", [
        "rows", "trading_days", "unsorted_lines", "backward_jumps", "duplicates", "misaligned",
        "iv_zero", "iv_above_1", "iv_out_of_range", "incomplete_chains", "intrinsic_violations",
    ]))
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def daily_quality_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    """Rows, flagged rows and per-bit counts per symbol, day and table."""
    fs = FeedSet(spark, folder)
    return st.daily_quality_scorecard(fs.spot_final, fs.futures_final, fs.options_validated)


def symbol_anomaly_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """The twenty symbols with the largest share of flagged spot bars."""
    return st.symbol_anomaly_ranking(FeedSet(spark, folder).spot_final)


def first_spot_times(spark: SparkSession, folder: str, n: int = 100) -> DataFrame:
    """The first ``n`` distinct spot bar times per symbol.

    Ranking with a limit per symbol is planned as a group limit that each task
    applies before the shuffle, so a large symbol sends at most ``n`` rows per
    task.
    """
    times = FeedSet(spark, folder).spot_raw.select("symbol", "timestamp").distinct()
    w = Window.partitionBy("symbol").orderBy("timestamp")
    ranked = times.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= n)
    return ranked.select("symbol", F.col("rank").cast("int").alias("rank"), "timestamp")
