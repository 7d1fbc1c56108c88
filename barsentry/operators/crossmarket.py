"""Cross-market checks between spot, futures and options.

The three markets price the same underlying, so at any minute they must
agree up to carry costs and volatility-scaled noise:

- cost of carry: futures = spot x exp((r - q) t);
- put-call parity: call - put = (forward - strike) x exp(-r t).

When two markets agree and the third does not, the third is blamed. A
second model compares one-minute price changes: a large spot move that
neither futures nor the options' synthetic future confirms is a bad print.

All joins are equi-joins on (symbol, timestamp); repeated rows multiply, as
in any relational join. Spark picks broadcast or sort-merge from table sizes,
and adaptive execution splits skewed keys.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barsentry.functions import flags
from barsentry.functions.arith import is_true
from barsentry.operators import series


@dataclass(frozen=True)
class ParityRules:
    """Carry rates, tolerances and thresholds of the cross-market models."""

    rate: float = 0.065  # risk-free rate r
    dividend: float = 0.012  # dividend yield q
    expiry_time_seconds: int = 15 * 3600 + 30 * 60  # contracts expire at 15:30
    spot_futures_points: float = 20.0  # t_sf at a volatility index of 15
    options_points: float = 50.0  # t_opt at a volatility index of 15
    vix_base: float = 15.0
    big_move: float = 50.0  # |dS| above which a move is checked
    agree: float = 15.0  # two deltas agree within this many points


DEFAULT_PARITY = ParityRules()


def synthetic_futures(options: DataFrame) -> DataFrame:
    """Pair each call with each put of the same symbol, time, strike and expiry.

    ``options`` needs symbol, timestamp, strike, side, close and expiry.
    syn = close_ce - close_pe. Sides other than exactly CE and PE never pair.
    """
    keys = ["symbol", "timestamp", "strike", "expiry"]
    ce = options.filter(F.col("side") == "CE").select(*keys, F.col("close").alias("close_ce"))
    pe = options.filter(F.col("side") == "PE").select(*keys, F.col("close").alias("close_pe"))
    pairs = ce.join(pe, on=keys, how="inner")
    return pairs.select(
        "symbol", "timestamp", "expiry", "strike", "close_ce", "close_pe",
        (F.col("close_ce") - F.col("close_pe")).alias("syn"),
    )


def years_to_expiry(ts: Column, expiry: Column, rules: ParityRules = DEFAULT_PARITY) -> Column:
    """Seconds from ``ts`` to the expiry time on ``expiry``, in 365-day years."""
    expiry_s = F.unix_date(expiry).cast("double") * 86400.0 + rules.expiry_time_seconds
    now_s = F.unix_micros(ts).cast("double") / 1_000_000.0
    return (expiry_s - now_s) / (365.0 * 86400.0)


def parity_residuals(
    spot: DataFrame,
    futures: DataFrame,
    pairs: DataFrame,
    vix: DataFrame,
    rules: ParityRules = DEFAULT_PARITY,
) -> DataFrame:
    """Carry and parity errors at every aligned minute, with tolerances and blame.

    ``spot`` and ``futures`` are (repaired) bars, ``pairs`` comes from
    :func:`synthetic_futures` and ``vix`` has timestamp and vix_close.
    """
    s = spot.select("symbol", "timestamp", F.col("close").alias("spot_close"))
    f = futures.select("symbol", "timestamp", "near_month_close", "near_month_expiry")
    p = pairs.select("symbol", "timestamp", "expiry", "strike", "close_ce", "close_pe")
    v = vix.select("timestamp", "vix_close")
    j = s.join(f, ["symbol", "timestamp"]).join(p, ["symbol", "timestamp"]).join(v, ["timestamp"])
    t = years_to_expiry(F.col("timestamp"), F.col("near_month_expiry"), rules)
    j = j.withColumn("t", t)
    fwd = F.col("spot_close") * F.exp(F.lit(rules.rate - rules.dividend) * F.col("t"))
    disc = F.exp(F.lit(-rules.rate) * F.col("t"))
    syn = F.col("close_ce") - F.col("close_pe")
    j = j.select(
        "*",
        (F.col("near_month_close") - fwd).alias("e_sf"),
        (syn - (F.col("near_month_close") - F.col("strike")) * disc).alias("e_fo"),
        (syn - (fwd - F.col("strike")) * disc).alias("e_so"),
        (F.lit(rules.spot_futures_points) * F.col("vix_close") / rules.vix_base).alias("t_sf"),
        (F.lit(rules.options_points) * F.col("vix_close") / rules.vix_base).alias("t_opt"),
    )
    a_sf, a_fo, a_so = F.abs("e_sf"), F.abs("e_fo"), F.abs("e_so")
    t_sf, t_opt = F.col("t_sf"), F.col("t_opt")
    blame_spot = is_true((a_fo <= t_opt) & (a_sf > t_sf) & (a_so > t_opt))
    blame_futures = is_true((a_so <= t_opt) & (a_sf > t_sf) & (a_fo > t_opt))
    return j.select(
        "symbol", "timestamp", "expiry", "strike", "spot_close", "near_month_close",
        "close_ce", "close_pe", "vix_close", "t", "e_sf", "e_fo", "e_so", "t_sf", "t_opt",
        blame_spot.alias("blame_spot"), blame_futures.alias("blame_futures"),
    )


def parity_spot_futures_findings(residuals: DataFrame) -> DataFrame:
    """One finding per (market blamed, symbol, minute); one strike is enough."""
    vals = F.struct("spot_close", "near_month_close", "vix_close", "e_sf")
    blamed = F.array_compact(F.array(F.when(F.col("blame_spot"), "spot"), F.when(F.col("blame_futures"), "futures")))
    found = residuals.filter("blame_spot or blame_futures").withColumn("finding", F.explode(blamed))
    return found.groupBy("finding", "symbol", "timestamp").agg(F.min(vals).alias("v")).select(
        "finding", "symbol", "timestamp", F.col("v.spot_close").alias("close"), "v.near_month_close", "v.vix_close", "v.e_sf"
    )


def parity_options_outliers(residuals: DataFrame) -> DataFrame:
    """Strikes whose call-put prices break parity while spot and futures agree."""
    cond = is_true(
        (F.abs("e_sf") <= F.lit(0.1) * F.col("t_sf"))
        & (F.lit(0.2) * F.abs("e_so") > F.col("t_opt"))
        & (F.lit(0.14) * F.abs("e_fo") > F.col("t_opt"))
    )
    return residuals.filter(cond).select(
        "symbol", "timestamp", "expiry", "strike", "close_ce", "close_pe", "vix_close", "e_fo"
    )


def synthetic_delta_median(pairs: DataFrame) -> DataFrame:
    """Median change of the synthetic future across strikes, per snapshot.

    Each (symbol, strike, expiry) contract is its own time series; a contract
    lives only until its expiry, so each window partition stays small.
    """
    w = (
        Window.partitionBy("symbol", "strike", "expiry")
        .orderBy(F.col("timestamp"), F.col("close_ce").asc_nulls_first(), F.col("close_pe").asc_nulls_first())
    )
    d = pairs.withColumn("d", F.col("syn") - F.lag("syn").over(w))
    return d.groupBy("symbol", "timestamp").agg(F.median("d").alias("delta_o"))


def time_ordered_deltas(
    reps: DataFrame, price: str, keys: Sequence[str] = ("symbol",), out: str = "delta"
) -> DataFrame:
    """First difference of ``price`` per series in time order, ties by arrival.

    ``reps`` are collapsed validated rows (with copy index and weight); the
    series is chunked so that one symbol never lands in a single task.
    """
    keys = list(keys)
    df = series.chunk(series.with_time_position(reps, keys), 1, 0)
    w = series.window(keys)
    df = df.withColumn(out, F.col(price) - F.lag(price).over(w))
    return series.core_rows(df).drop(series.POS)


def spike_classification(
    spot_deltas: DataFrame, fut_deltas: DataFrame, delta_o: DataFrame,
    rules: ParityRules = DEFAULT_PARITY,
) -> DataFrame:
    """Label each large spot move real, bad_spot or uncertain.

    ``spot_deltas`` and ``fut_deltas`` hold symbol, timestamp and delta_s /
    delta_f per row; ``delta_o`` comes from :func:`synthetic_delta_median`.
    """
    s = spot_deltas.filter(F.abs("delta_s") > rules.big_move)
    j = s.join(fut_deltas, ["symbol", "timestamp"]).join(delta_o, ["symbol", "timestamp"])
    ds, df_, do = F.col("delta_s"), F.col("delta_f"), F.col("delta_o")
    agree = F.lit(rules.agree)
    real = is_true((F.abs(ds - df_) <= agree) & (F.abs(ds - do) <= agree))
    bad = is_true((F.abs(df_ - do) <= agree) & (F.abs(ds - df_) > agree) & (F.abs(ds - do) > agree))
    label = F.when(real, "real").when(bad, "bad_spot").otherwise("uncertain")
    return j.select("symbol", "timestamp", "delta_s", "delta_f", "delta_o", label.alias("label"))


def triangulation_flags(residuals: DataFrame, classified: DataFrame) -> DataFrame:
    """Per (symbol, minute): whether parity blames spot or futures, or deltas blame spot."""
    parity = residuals.groupBy("symbol", "timestamp").agg(
        F.bool_or("blame_spot").alias("parity_spot"),
        F.bool_or("blame_futures").alias("parity_futures"),
    )
    delta = (
        classified.filter(F.col("label") == "bad_spot")
        .select("symbol", "timestamp").distinct()
        .withColumn("delta_spot", F.lit(True))
    )
    j = parity.join(delta, ["symbol", "timestamp"], "full_outer")
    out = j.select(
        "symbol", "timestamp",
        F.coalesce("parity_spot", F.lit(False)).alias("parity_spot"),
        F.coalesce("parity_futures", F.lit(False)).alias("parity_futures"),
        F.coalesce("delta_spot", F.lit(False)).alias("delta_spot"),
    )
    return out.filter(F.col("parity_spot") | F.col("parity_futures") | F.col("delta_spot"))


def apply_spot_flags(rows: DataFrame, tri: DataFrame) -> DataFrame:
    """OR bits 256 and 2048 into every spot row of a flagged minute."""
    t = tri.filter(F.col("parity_spot") | F.col("delta_spot")).select(
        "symbol", "timestamp",
        flags.mask_of((F.col("parity_spot"), flags.PARITY_SPOT), (F.col("delta_spot"), flags.DELTA_SPOT)).alias("_tri"),
    )
    return _or_flags(rows, t)


def apply_futures_flags(rows: DataFrame, tri: DataFrame) -> DataFrame:
    """OR bit 512 into every futures row of a flagged minute."""
    t = tri.filter(F.col("parity_futures")).select(
        "symbol", "timestamp", F.lit(flags.PARITY_FUTURES).alias("_tri")
    )
    return _or_flags(rows, t)


def _or_flags(rows: DataFrame, t: DataFrame) -> DataFrame:
    cols = rows.columns
    j = rows.join(t, ["symbol", "timestamp"], "left")
    code = F.col("anomaly_code").bitwiseOR(F.coalesce(F.col("_tri"), F.lit(0))).cast("int")
    return j.select(*[code.alias(c) if c == "anomaly_code" else F.col(c) for c in cols])


def basis_pairs(spot: DataFrame, futures: DataFrame) -> DataFrame:
    """Every spot row joined to every futures row of the same symbol and minute."""
    s = spot.select("symbol", "timestamp", "close")
    f = futures.select("symbol", "timestamp", "near_month_close")
    j = s.join(f, ["symbol", "timestamp"])
    return j.withColumn("basis", F.col("near_month_close") - F.col("close"))


def basis_outliers(pairs: DataFrame, sigmas: float = 3.0) -> DataFrame:
    """Pairs whose |basis| exceeds the symbol's mean basis plus ``sigmas`` std."""
    stats = pairs.groupBy("symbol").agg(
        F.avg("basis").alias("_m"), F.stddev_samp("basis").alias("_s")
    )
    j = pairs.join(stats, ["symbol"])
    cond = is_true(F.abs("basis") > F.col("_m") + F.lit(sigmas) * F.col("_s"))
    return j.filter(cond).select("symbol", "timestamp", "close", "near_month_close", "basis")


def daily_basis_summary(pairs: DataFrame, sigmas: float = 3.0) -> DataFrame:
    """Per symbol and day: pairs, mean and std of the basis, and outlier count."""
    stats = pairs.groupBy("symbol").agg(
        F.avg("basis").alias("_m"), F.stddev_samp("basis").alias("_s")
    )
    j = pairs.join(stats, ["symbol"])
    out_flag = is_true(F.abs("basis") > F.col("_m") + F.lit(sigmas) * F.col("_s"))
    return j.groupBy("symbol", F.to_date("timestamp").alias("trade_date")).agg(
        F.count(F.lit(1)).alias("pairs"),
        F.avg("basis").alias("mean_basis"),
        F.stddev_samp("basis").alias("std_basis"),
        F.count_if(out_flag).alias("outliers"),
    )


def intrinsic_violations(options: DataFrame, spot: DataFrame, floor_share: float = 0.98) -> DataFrame:
    """Option bars priced below ``floor_share`` of intrinsic value against spot."""
    s = spot.select("symbol", "timestamp", F.col("close").alias("spot_close"))
    o = options.select("symbol", "timestamp", "strike", "side", "close")
    j = o.join(s, ["symbol", "timestamp"])
    k, sc = F.col("strike").cast("double"), F.col("spot_close")
    intrinsic = F.when(sc.isNull(), F.lit(None)).when(
        F.col("side") == "CE", F.greatest(sc - k, F.lit(0.0))
    ).otherwise(F.greatest(k - sc, F.lit(0.0)))
    j = j.withColumn("intrinsic", intrinsic)
    return j.filter(is_true(F.col("close") < F.lit(floor_share) * F.col("intrinsic"))).select(
        "symbol", "timestamp", "strike", "side", "close", "spot_close", "intrinsic"
    )


EXPORT_COLUMNS = [
    "finding", "symbol", "timestamp", "close", "near_month_close", "expiry", "strike", "close_ce",
    "close_pe", "vix_close", "e_sf", "e_fo",
]


def parity_findings(residuals: DataFrame) -> DataFrame:
    """All three parity finding lists in one table; absent columns are null."""
    sf = parity_spot_futures_findings(residuals)
    opt = parity_options_outliers(residuals).withColumn("finding", F.lit("options"))
    return sf.unionByName(opt, allowMissingColumns=True).select(*EXPORT_COLUMNS)


def export_findings(findings: DataFrame, folder: str) -> None:
    """Write each finding kind to its own CSV folder with a header line."""
    for kind in ("spot", "futures", "options"):
        part = findings.filter(F.col("finding") == kind)
        part.write.mode("errorifexists").option("header", True).csv(f"{folder}/{kind}")


def with_bit(rows: DataFrame, condition: Column, bit: int) -> DataFrame:
    """Set a bit of the anomaly code where a condition holds."""
    code = F.col("anomaly_code")
    return rows.withColumn("anomaly_code", F.when(condition, code.bitwiseOR(F.lit(bit))).otherwise(code).cast("int"))


def flag_strikes(options: DataFrame, found: DataFrame, also: Column, bit: int) -> DataFrame:
    """Set a bit on option rows whose symbol, time, expiry and strike occur in ``found``."""
    keys = ["symbol", "timestamp", "expiry", "strike"]
    hits = found.select(*(F.col(k).alias(f"_k_{k}") for k in keys)).distinct()
    same = [F.col(k).eqNullSafe(F.col(f"_k_{k}")) if k == "expiry" else F.col(k) == F.col(f"_k_{k}") for k in keys]
    marked = with_bit(options.join(hits, same, "left"), F.col("_k_symbol").isNotNull() & also, bit)
    return marked.select(*options.columns)
