"""Feed audits: coverage, calendar gaps, file order and per-rule counts.

All of these read raw rows and summarise them per feed, symbol or file.
Summaries are plain aggregations, which Spark pre-aggregates on the map side,
so a hot symbol or file only costs one partial row per task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barsentry.functions.arith import is_true
from barsentry.operators import series
from barsentry.operators.validation import calendar_spread, ohlc_violation


def session_grid(calendar: DataFrame) -> DataFrame:
    """One row per whole minute of every trading session, both ends included."""
    cal = calendar.filter(
        is_true(F.col("is_trading_day"))
        & F.col("session_start").isNotNull()
        & F.col("session_end").isNotNull()
    )
    start = F.to_timestamp(F.concat_ws(" ", F.col("date").cast("string"), F.col("session_start")))
    end = F.to_timestamp(F.concat_ws(" ", F.col("date").cast("string"), F.col("session_end")))
    minutes = F.sequence(start, end, F.expr("INTERVAL 1 MINUTE"))
    return cal.select("date", F.explode(minutes).alias("minute_ts"))


def missing_candles(
    grid: DataFrame, bars: DataFrame, feed: str, close_cutoff: str | None = None
) -> DataFrame:
    """Session minutes at which a symbol of ``bars`` has no row.

    The expected set is every session minute for every symbol of the feed:
    distinct symbols are paired with the session days, whose minutes are then
    exploded. With
    ``close_cutoff`` (``HH:mm``) minutes at or after it are left out.
    """
    g = grid
    if close_cutoff is not None:
        g = g.filter(F.date_format("minute_ts", "HH:mm") < F.lit(close_cutoff))
    symbols = bars.select("symbol").distinct()
    days = g.groupBy("date").agg(F.collect_list("minute_ts").alias("minutes"))
    expected = symbols.crossJoin(days).select("symbol", F.explode("minutes").alias("minute_ts"))
    present = bars.select("symbol", F.col("timestamp").alias("minute_ts"))
    missing = expected.join(present, ["symbol", "minute_ts"], "left_anti")
    return missing.select(F.lit(feed).alias("feed"), "symbol", "minute_ts")


def snapshot_alignment(options: DataFrame) -> DataFrame:
    """Option rows whose minute is not a multiple of five; seconds are ignored."""
    return options.filter(F.minute("timestamp") % 5 != 0).select(
        "symbol", "timestamp", "strike", "side", "src_file", "line_no"
    )


def iv_checks() -> dict[str, Column]:
    iv = F.col("iv")
    return {
        "iv_zero": is_true(iv == 0),
        "iv_above_1": is_true(iv > 1.0),
        "iv_out_of_range": is_true((iv <= 0) | (iv > 1.5)),
    }


def iv_sanity(options: DataFrame) -> DataFrame:
    """Implausible implied volatilities per symbol."""
    return options.groupBy("symbol").agg(
        F.count(F.lit(1)).alias("rows"), *[F.count_if(c).alias(n) for n, c in iv_checks().items()]
    )


def frozen(prefix: str = "") -> Column:
    o, h, low, c = (F.col(f"{prefix}{p}") for p in ("open", "high", "low", "close"))
    return is_true((o == h) & (low == c))


def frozen_bars(bars: DataFrame, feed: str, prefix: str = "") -> DataFrame:
    """Count and share of bars with open = high and low = close, per symbol."""
    agg = bars.groupBy("symbol").agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(frozen(prefix)).alias("frozen")
    )
    return agg.select(
        F.lit(feed).alias("feed"), "symbol", "rows", "frozen",
        (F.col("frozen") / F.col("rows")).alias("share"),
    )


def invalid_contracts(options: DataFrame) -> DataFrame:
    """Option rows with a non-positive strike or a side other than CE or PE."""
    bad = is_true(F.col("strike") <= 0) | ~F.coalesce(F.col("side").isin("CE", "PE"), F.lit(False))
    return options.filter(bad).select("symbol", "timestamp", "strike", "side", "src_file", "line_no")


def chain_completeness(options: DataFrame) -> DataFrame:
    """Strike groups of a snapshot whose row count is not exactly two.

    ``options`` must carry ``expiry`` (see ``validate_options``).
    """
    g = options.groupBy("symbol", "timestamp", "expiry", "strike").agg(F.count(F.lit(1)).alias("n"))
    return g.filter(F.col("n") != 2)


def raw_alignment_audit(
    rows: DataFrame, feed: str, count_duplicates: bool = True,
    layout: series.SeriesLayout = series.DEFAULT_LAYOUT,
) -> DataFrame:
    """Per raw file: lines, time jumps back, whether sorted, repeated times.

    Each file is a series in line order, chunked so one large file never
    lands in a single task.
    """
    base = rows.select("src_file", "line_no", "timestamp")
    reps = series.collapse_copies(base, layout)
    d = series.chunk(series.with_position(reps, ["src_file"], layout=layout), 1, 0, layout)
    w = series.window(["src_file"])
    d = d.withColumn("_back", is_true(F.col("timestamp") < F.lag("timestamp").over(w)))
    d = series.core_rows(d)
    per_file = d.groupBy("src_file").agg(
        F.sum(series.WEIGHT).alias("lines"),
        F.sum(F.when(F.col("_back"), F.col(series.WEIGHT)).otherwise(0)).alias("backward_jumps"),
    )
    if count_duplicates:
        times = base.groupBy("src_file").agg(F.count_distinct("timestamp").alias("_times"))
        per_file = per_file.join(times, ["src_file"])
        dup = F.col("lines") - F.col("_times")
    else:
        dup = F.lit(0)
    return per_file.select(
        F.lit(feed).alias("feed"), "src_file", F.col("lines").cast("long").alias("lines"),
        (F.col("backward_jumps") == 0).alias("is_sorted"),
        F.col("backward_jumps").cast("long").alias("backward_jumps"), dup.cast("long").alias("duplicates"),
    )


def feed_coverage(rows: DataFrame, feed: str, symbol: bool = True) -> DataFrame:
    """Rows and distinct trading days per symbol of one feed."""
    sym = F.col("symbol") if symbol else F.lit(None).cast("string")
    return rows.groupBy(sym.alias("symbol")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct(F.to_date("timestamp")).alias("trading_days"),
    ).select(F.lit(feed).alias("feed"), "symbol", "rows", "trading_days")


def approx_feed_coverage(rows: DataFrame, feed: str, rsd: float = 0.01) -> DataFrame:
    """Rows and an approximate count of distinct bar times per symbol."""
    return rows.groupBy("symbol").agg(
        F.count(F.lit(1)).alias("rows"),
        F.approx_count_distinct("timestamp", rsd).cast("long").alias("approx_times"),
    ).select(F.lit(feed).alias("feed"), "symbol", "rows", "approx_times")


def timestamp_sync(spot: DataFrame, futures: DataFrame) -> DataFrame:
    """Distinct minutes per symbol in spot, in futures and in both."""
    s = spot.select("symbol", "timestamp").distinct().withColumn("_s", F.lit(1))
    f = futures.select("symbol", "timestamp").distinct().withColumn("_f", F.lit(1))
    j = s.join(f, ["symbol", "timestamp"], "full_outer")
    agg = j.groupBy("symbol").agg(
        F.count("_s").alias("spot_times"),
        F.count("_f").alias("futures_times"),
        F.count_if(F.col("_s").isNotNull() & F.col("_f").isNotNull()).alias("common"),
    )
    return agg.withColumn("difference", F.col("spot_times") - F.col("futures_times"))


def stale_in_time_order(
    futures: DataFrame, stale_rows: int = 5, layout: series.SeriesLayout = series.DEFAULT_LAYOUT,
) -> DataFrame:
    """Futures rows meeting the stale-close rule with rows in timestamp order.

    Each (symbol, date) is a chunked time-ordered series; returns the rows
    with a boolean ``_stale``.
    """
    cols = ["symbol", "timestamp", "near_month_close", "near_month_volume", "src_file", "line_no"]
    layout = series.looking_back(layout, stale_rows)
    reps = series.collapse_copies(futures.select(*cols), layout)
    reps = reps.withColumn("_date", F.to_date("timestamp"))
    keys = ["symbol", "_date"]
    d = series.chunk(series.with_time_position(reps, keys), stale_rows, 0, layout)
    w = series.window(keys)
    eq = is_true(F.col("near_month_close") == F.lag("near_month_close").over(w)) & is_true(
        F.col("near_month_volume") > 0
    )
    d = d.withColumn("_eq", eq.cast("int"))
    d = d.withColumn("_stale", is_true(F.sum("_eq").over(w.rowsBetween(-(stale_rows - 1), 0)) >= stale_rows))
    return series.expand_copies(series.core_rows(d).drop(series.POS, "_eq", "_date"))


def spot_quality_violation() -> Column:
    """The notebook's spot range rule, which also rejects a non-positive low."""
    return ohlc_violation(
        F.col("open"), F.col("high"), F.col("low"), F.col("close"), check_open=True, check_positive=True
    )


def futures_quality_violation() -> Column:
    return ohlc_violation(
        None, F.col("near_month_high"), F.col("near_month_low"), F.col("near_month_close"), check_open=False
    )


def wide_spread() -> Column:
    return calendar_spread(F.col("near_month_close"), F.col("mid_month_close"))
