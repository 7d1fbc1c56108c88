"""Series and feature tables for models and strategy tests, built from validated bars.

Where a symbol has several bars at one time, the last one to arrive counts.
Windows here run over small groups only: the symbols of one minute, the strikes
of one option chain, the minutes of one symbol's day, the contracts of one symbol.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barsentry.functions.arith import normal_cdf, normal_density
from barsentry.functions.flags import GAP_BEFORE
from barsentry.operators import series

ARRIVAL = ("src_file", "line_no", series.REP)


def last_at(reps: DataFrame, value: str, where: Column | None = None) -> DataFrame:
    """``value`` of each symbol's last collapsed row to arrive at each timestamp, even if null.

    With ``where`` only rows that meet it count.
    """
    order = F.struct(*ARRIVAL)
    return reps.groupBy("symbol", "timestamp").agg(
        F.max_by(value, order if where is None else F.when(where, order)).alias(value)
    )


def cross_section_features(spot_reps: DataFrame, futures_reps: DataFrame, vix: DataFrame, minutes: int = 5) -> DataFrame:
    """Return over ``minutes``, its rank among all symbols of the minute, futures basis and volatility index."""
    close = last_at(spot_reps, "close")
    later = F.col("timestamp") + F.make_dt_interval(mins=F.lit(minutes))
    before = close.select("symbol", later.alias("timestamp"), F.col("close").alias("_before"))
    index = vix.groupBy("timestamp").agg(F.max("vix_close").alias("vix_close"))
    rows = (
        close.join(before, ["symbol", "timestamp"], "left")
        .join(last_at(futures_reps, "near_month_close"), ["symbol", "timestamp"], "left")
        .join(index, ["timestamp"], "left")
        .withColumn("ret_5m", F.try_divide("close", "_before") - 1)
        .withColumn("basis", F.try_divide("near_month_close", "close") - 1)
    )
    minute = Window.partitionBy("timestamp")
    rank = F.rank().over(minute.orderBy(F.col("ret_5m").desc_nulls_last()))
    return rows.select(
        "timestamp", "symbol", "close", "ret_5m", "basis", "vix_close",
        F.count("ret_5m").over(minute).alias("ranked"), F.avg("ret_5m").over(minute).alias("market_ret"),
        F.when(F.col("ret_5m").isNotNull(), rank).cast("long").alias("ret_rank"),
    )


def continuous_futures(reps: DataFrame) -> DataFrame:
    """The near leg as one series per symbol, shifted so that contract rolls leave no jump.

    The roll gap of a contract is the next contract's close less its own on the
    last bar that has both. Each bar is shifted by the gaps of its own and all
    later contracts; if one is unknown, the shifted prices are null.
    """
    gap = F.col("mid_month_close") - F.col("near_month_close")
    last = F.when(gap.isNotNull(), F.struct("timestamp", *ARRIVAL))
    pairs = reps.groupBy("symbol", F.col("near_month_expiry").alias("expiry"), "mid_month_expiry").agg(F.max_by(gap, last).alias("gap"))
    contracts = pairs.select("symbol", "expiry").filter("expiry is not null").distinct()
    in_order = Window.partitionBy("symbol").orderBy("expiry")
    rolls = contracts.withColumn("mid_month_expiry", F.lead("expiry").over(in_order)).join(
        pairs, ["symbol", "expiry", "mid_month_expiry"], "left"
    )
    onwards = in_order.rowsBetween(0, Window.unboundedFollowing)
    unknown = F.count_if(F.col("mid_month_expiry").isNotNull() & F.col("gap").isNull()).over(onwards)
    shifts = rolls.select(
        "symbol", "expiry", F.when(unknown == 0, F.coalesce(F.sum("gap").over(onwards), F.lit(0.0))).alias("adjustment")
    )
    rows = reps.withColumn("expiry", F.col("near_month_expiry")).join(shifts, ["symbol", "expiry"], "left")
    prices = [(F.col(f"near_month_{p}") + F.col("adjustment")).alias(p) for p in ("open", "high", "low", "close")]
    volume = F.col("near_month_volume").alias("volume")
    return series.expand_copies(
        rows.select("symbol", "timestamp", "expiry", "adjustment", *prices, volume, series.REP, series.WEIGHT)
    )


def gap_filled(rows: DataFrame, reps: DataFrame, missing: DataFrame) -> DataFrame:
    """The bars in ``rows`` plus a marked one for each missing minute (``symbol, minute_ts``).

    An inserted bar repeats the latest close known by then on that day. Prices
    never come from another day or from later bars.
    """
    columns = ("symbol", "timestamp", "open", "high", "low", "close", "volume", "anomaly_code")
    known = last_at(reps, "close", F.col("close").isNotNull()).withColumn("inserted", F.lit(False))
    gaps = missing.select("symbol", F.col("minute_ts").alias("timestamp"), F.lit(None).cast("double").alias("close"), F.lit(True).alias("inserted"))
    day = Window.partitionBy("symbol", F.to_date("timestamp")).orderBy("timestamp")
    earlier = day.rowsBetween(Window.unboundedPreceding, -1)
    filled = known.unionByName(gaps).withColumn("close", F.last("close", ignorenulls=True).over(earlier)).filter("inserted")
    bars = filled.select(
        "symbol", "timestamp", *[F.col("close").alias(p) for p in ("open", "high", "low", "close")],
        F.lit(0).cast("long").alias("volume"), F.lit(GAP_BEFORE).alias("anomaly_code"), "inserted",
    )
    return rows.select(*columns, F.lit(False).alias("inserted")).unionByName(bars)


def option_chain_metrics(quotes: DataFrame, spot_reps: DataFrame) -> DataFrame:
    """Open interest, max-pain strike and at-the-money volatility per snapshot and expiry.

    Max pain is the strike at which option holders would be paid least. Running
    sums over the strikes give each strike's payout, so strikes are never paired.
    """
    chain = ["symbol", "timestamp", "expiry"]
    lines = quotes.filter("strike > 0 and side in ('CE', 'PE')").dropDuplicates(["src_file", "line_no"])
    oi = F.coalesce("oi", F.lit(0))
    strikes = lines.groupBy(*chain, "strike").agg(
        F.sum(F.when(F.col("side") == "CE", oi).otherwise(0)).alias("calls"),
        F.sum(F.when(F.col("side") == "PE", oi).otherwise(0)).alias("puts"),
        F.avg(F.when(F.col("iv") > 0, F.col("iv"))).alias("iv"),
    ).join(last_at(spot_reps, "close").withColumnRenamed("close", "spot_close"), ["symbol", "timestamp"], "left")
    strike = F.col("strike").cast("decimal(19,0)")
    both = (F.col("calls") + F.col("puts")).cast("decimal(19,0)")
    whole = Window.partitionBy(*chain)
    up_to = whole.orderBy("strike")
    # What all holders are paid at this strike, less a part that is the same at every strike.
    paid = strike * (F.sum(both).over(up_to) - F.sum("puts").over(whole)) - F.sum(both * strike).over(up_to)
    nearest = F.when(F.col("spot_close").isNotNull(), F.struct(F.abs(F.col("strike") - F.col("spot_close")), "strike"))
    return strikes.withColumn("paid", paid).groupBy(*chain).agg(
        F.sum("calls").alias("call_oi"), F.sum("puts").alias("put_oi"),
        F.try_divide(F.sum("puts"), F.sum("calls")).alias("put_call_ratio"),
        F.min_by("strike", F.struct("paid", "strike")).alias("max_pain"),
        F.max("spot_close").alias("spot_close"),
        F.min_by("strike", nearest).alias("atm_strike"), F.min_by("iv", nearest).alias("atm_iv"),
    )


@dataclass(frozen=True)
class Market:
    """Yearly rates and the time of day at which options expire."""

    interest: float = 0.065
    dividends: float = 0.012
    expiry_seconds: int = 15 * 3600 + 30 * 60


def option_greeks(quotes: DataFrame, spot_reps: DataFrame, market: Market = Market()) -> DataFrame:
    """Delta, gamma and vega of every option bar from its own implied volatility (Black-Scholes-Merton).

    They are null for an unknown side and where spot, strike, volatility or the
    time left is missing or not positive.
    """
    spot = last_at(spot_reps, "close").withColumnRenamed("close", "spot_close")
    end = F.unix_date("expiry").cast("long") * 86_400 + market.expiry_seconds
    years = (end - F.unix_micros("timestamp") / 1e6) / (365 * 86_400)
    rows = quotes.join(spot, ["symbol", "timestamp"], "left").withColumn("_t", years)
    sound = F.col("side").isin("CE", "PE") & (F.least("_t", "iv", "spot_close", F.col("strike").cast("double")) > 0)
    for name in ("_t", "iv", "spot_close", "strike"):
        sound = sound & F.col(name).isNotNull()
    s, k, v, t = (F.when(sound, F.col(c)) for c in ("spot_close", "strike", "iv", "_t"))
    rows = rows.withColumns({"_sd": v * F.sqrt(t), "_held": F.exp(-market.dividends * t)})
    drift = (market.interest - market.dividends + v * v / 2) * t
    rows = rows.withColumn("_d", F.try_divide(F.ln(s / k) + drift, F.col("_sd")))
    density = F.col("_held") * normal_density(F.col("_d"))
    put = F.when(F.col("side") == "PE", 1.0).otherwise(0.0)
    return rows.select(
        "symbol", "timestamp", "expiry", "strike", "side", "iv", "spot_close",
        (F.col("_held") * (normal_cdf(F.col("_d")) - put)).alias("delta"),
        F.try_divide(density, s * F.col("_sd")).alias("gamma"),
        (s * density * F.sqrt(t)).alias("vega"),
    )
