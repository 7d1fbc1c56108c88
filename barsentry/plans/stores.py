"""Store layouts of the warehouse and the frames that fill them.

Main stores hold every validated row; anomaly stores (quarantine) hold the
flagged rows again, as repaired; deleted-value stores hold the prices that
repair replaced. Prices are validated in double and narrowed to FLOAT only
here, at the sink.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DateType,
    FloatType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from barsentry.functions.flags import (
    BACKWARD_TIME, DUPLICATE_TIME, GAP_BEFORE, MISPLACED_FILLED, OHLC_VIOLATION, REPORTED_BITS, SPIKE_SMOOTHED,
    STALE_PRICE, WIDE_CALENDAR_SPREAD, decode_mask,
)
from barsentry.operators import series
from barsentry.plans.feedset import FeedSet

UINT32_MAX = 4294967295


@dataclass(frozen=True)
class StoreSpec:
    name: str
    store: str  # main, anomaly, deleted, report or manifest
    dataset: str
    schema: StructType
    partition_by: tuple[str, ...] = ()
    sort_by: tuple[str, ...] = ()
    counted: bool = True  # listed in the run summary
    date_col: str | None = "trade_date"
    options: dict = field(default_factory=dict)


def _st(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(n, t, True) for n, t in fields])


SPOT_STORE = _st(
    ("symbol", StringType()), ("timestamp", TimestampType()), ("open", FloatType()),
    ("high", FloatType()), ("low", FloatType()), ("close", FloatType()), ("volume", LongType()),
    ("anomaly_code", IntegerType()), ("trade_date", DateType()),
)
FUTURES_STORE = _st(
    ("symbol", StringType()), ("timestamp", TimestampType()), ("contract_type", StringType()),
    ("expiry", DateType()), ("open", FloatType()), ("high", FloatType()), ("low", FloatType()),
    ("close", FloatType()), ("volume", LongType()), ("anomaly_code", IntegerType()),
    ("trade_date", DateType()),
)
OPTIONS_STORE = _st(
    ("symbol", StringType()), ("timestamp", TimestampType()), ("strike", LongType()),
    ("side", StringType()), ("open", FloatType()), ("high", FloatType()), ("low", FloatType()),
    ("close", FloatType()), ("volume", LongType()), ("oi", LongType()), ("iv", FloatType()),
    ("expiry", DateType()), ("anomaly_code", IntegerType()), ("snapshot_id", LongType()),
    ("trade_date", DateType()), ("expiry_str", StringType()),
)
VIX_STORE = _st(("timestamp", TimestampType()), ("vix_close", FloatType()), ("trade_date", DateType()))
FLOW_STORE = _st(
    ("date", DateType()), ("fii_net", FloatType()), ("dii_net", FloatType()), ("trade_date", DateType())
)
SPOT_DELETED = _st(*[(f.name, f.dataType) for f in SPOT_STORE.fields if f.name != "trade_date"],
                   ("deleted_reason", StringType()), ("trade_date", DateType()))
FUTURES_DELETED = _st(*[(f.name, f.dataType) for f in FUTURES_STORE.fields if f.name != "trade_date"],
                      ("deleted_reason", StringType()), ("trade_date", DateType()))
SNAPSHOTS = _st(("symbol", StringType()), ("timestamp", TimestampType()), ("trade_date", DateType()))
REPORT = _st(
    ("symbol", StringType()), ("timestamp", TimestampType()), ("source_table", StringType()),
    ("anomaly_type", StringType()), ("anomaly_code", IntegerType()),
)
MANIFEST = _st(("file", StringType()), ("sha256", StringType()))

SPECS: dict[str, StoreSpec] = {
    s.name: s
    for s in [
        StoreSpec("spot_store", "main", "spot", SPOT_STORE, ("trade_date",), ("timestamp",)),
        StoreSpec("futures_store", "main", "futures", FUTURES_STORE, ("contract_type", "trade_date"), ("timestamp",)),
        StoreSpec("options_store", "main", "options", OPTIONS_STORE, ("trade_date", "expiry_str"),
                  ("side", "timestamp", "strike")),
        StoreSpec("vix_store", "main", "vix", VIX_STORE, ("trade_date",), ("timestamp",)),
        StoreSpec("flow_store", "main", "fii_dii", FLOW_STORE),
        StoreSpec("spot_quarantine", "anomaly", "spot", SPOT_STORE, ("trade_date",), ("timestamp",)),
        StoreSpec("futures_quarantine", "anomaly", "futures", FUTURES_STORE, ("contract_type", "trade_date"),
                  ("timestamp",)),
        StoreSpec("options_quarantine", "anomaly", "options", OPTIONS_STORE, ("trade_date", "expiry_str"),
                  ("side", "timestamp", "strike")),
        StoreSpec("spot_repair_audit", "deleted", "spot", SPOT_DELETED, ("trade_date",), ("timestamp",)),
        StoreSpec("futures_repair_audit", "deleted", "futures", FUTURES_DELETED, ("contract_type", "trade_date"),
                  ("timestamp",)),
        StoreSpec("option_snapshots", "index", "options", SNAPSHOTS, ("trade_date",), ("symbol", "timestamp"), counted=False),
        StoreSpec("anomaly_report", "report", "all", REPORT, counted=False, date_col=None),
        StoreSpec("file_manifest", "manifest", "files", MANIFEST, counted=False, date_col=None),
    ]
}


def conform(df: DataFrame, schema: StructType) -> DataFrame:
    """Select the store's columns in order, narrowed to the store's types."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def spot_store(fs: FeedSet) -> DataFrame:
    df = fs.spot_final.withColumn("trade_date", F.to_date("timestamp"))
    return conform(df, SPOT_STORE)


def unpivot_futures(wide: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """One row per leg: 'near' and 'mid', both with the wide row's whole mask."""
    legs = []
    for leg, prefix in (("near", "near_month_"), ("mid", "mid_month_")):
        legs.append(
            F.struct(
                F.lit(leg).alias("contract_type"),
                F.col(f"{prefix}expiry").alias("expiry"),
                *[F.col(f"{prefix}{p}").alias(p) for p in ("open", "high", "low", "close", "volume")],
            )
        )
    long = wide.select("symbol", "timestamp", "anomaly_code", *extra, F.inline(F.array(*legs)))
    return long.withColumn("trade_date", F.to_date("timestamp"))


def futures_store(fs: FeedSet) -> DataFrame:
    return conform(unpivot_futures(fs.futures_final), FUTURES_STORE)


def snapshot_ids(options: DataFrame) -> DataFrame:
    """0-based dense rank of (trade_date, expiry, timestamp, symbol) over all rows.

    The distinct snapshot keys are numbered with block prefix sums, one block
    per (trade date, expiry), so no single task ranks the whole table.
    """
    keys = options.select(
        F.to_date("timestamp").alias("trade_date"), "expiry", "timestamp", "symbol"
    ).distinct()
    keys = keys.withColumn(series.REP, F.lit(0))
    ranked = series.positioned(
        keys, [], {"_b0": F.col("trade_date"), "_b1": F.col("expiry")}, ["timestamp", "symbol"],
        pos_col="snapshot_id", null_safe=True,
    )
    return ranked.drop(series.REP)


def feed_snapshot_ids(fs: FeedSet) -> DataFrame:
    """The snapshot numbering of a feed set's options, built once per feed set."""
    if "_snapshot_ids" not in fs.__dict__:
        ids = snapshot_ids(fs.options_validated)
        if fs.past is not None:
            ids = ids.withColumn("snapshot_id", F.col("snapshot_id") + F.lit(fs.past.snapshots))
        fs.__dict__["_snapshot_ids"] = ids
    return fs.__dict__["_snapshot_ids"]


def options_store(fs: FeedSet) -> DataFrame:
    o = fs.options_final.withColumn("trade_date", F.to_date("timestamp"))
    keys = ["trade_date", "expiry", "timestamp", "symbol"]
    ids = feed_snapshot_ids(fs).select(*[F.col(k).alias(f"_k_{k}") for k in keys], "snapshot_id")
    cond = [
        F.col(k).eqNullSafe(F.col(f"_k_{k}")) if k in ("trade_date", "expiry") else F.col(k) == F.col(f"_k_{k}")
        for k in keys
    ]
    j = o.join(ids, cond).drop(*[f"_k_{k}" for k in keys])
    j = j.withColumn("expiry_str", F.date_format("expiry", "yyyy-MM-dd"))
    return conform(j, OPTIONS_STORE)


def vix_store(fs: FeedSet) -> DataFrame:
    return conform(fs.vix.withColumn("trade_date", F.to_date("timestamp")), VIX_STORE)


def flow_store(fs: FeedSet) -> DataFrame:
    return conform(fs.flows.withColumn("trade_date", F.col("date")), FLOW_STORE)


def quarantine(store: DataFrame) -> DataFrame:
    return store.filter(F.col("anomaly_code") > 0)


def spot_repair_audit(fs: FeedSet) -> DataFrame:
    a = fs.spot_validated.audit.withColumn("trade_date", F.to_date("timestamp"))
    return conform(a, SPOT_DELETED)


def futures_repair_audit(fs: FeedSet) -> DataFrame:
    a = unpivot_futures(fs.futures_validated.audit, extra=("deleted_reason",))
    return conform(a, FUTURES_DELETED)


REPAIRS = MISPLACED_FILLED | SPIKE_SMOOTHED
# Findings of single-feed validation; the deleted values were stored with these.
FEED_BITS = BACKWARD_TIME | DUPLICATE_TIME | GAP_BEFORE | OHLC_VIOLATION | WIDE_CALENDAR_SPREAD | STALE_PRICE


def undo_repairs(store: DataFrame, deleted: DataFrame) -> DataFrame:
    """The rows of a spot or futures store with the prices they had before any repair.

    A row that was repaired twice gets back what the first repair deleted. Each
    repaired row has one such deleted row with the same time, volume and
    findings; rows that agree in all of these differ in their prices only, which
    the deleted rows bring along. So those rows replace the repaired ones.
    """
    mask = F.col("anomaly_code")
    same = [c for c in store.columns if c not in ("open", "high", "low", "close", "anomaly_code")]
    findings = mask.bitwiseAND(F.lit(FEED_BITS)).alias("_findings")
    cleared = mask.bitwiseAND(F.lit(~REPAIRS)).alias("anomaly_code")
    untouched = store.filter(mask.bitwiseAND(F.lit(REPAIRS)) == 0)
    repaired = store.filter(mask.bitwiseAND(F.lit(REPAIRS)) != 0).select(*same, findings, cleared).distinct()
    first = (F.col("deleted_reason") == "misplaced_filled") | (mask.bitwiseAND(F.lit(MISPLACED_FILLED)) == 0)
    given = deleted.filter(first).withColumn("_findings", findings).drop("anomaly_code", "deleted_reason")
    match = [given[c].eqNullSafe(repaired[c]) for c in [*same, "_findings"]]
    prices = given.join(repaired, match).select(*[given[c] for c in given.columns if c != "_findings"], repaired["anomaly_code"])
    return untouched.unionByName(prices)


def anomaly_report(spot: DataFrame, futures: DataFrame, options: DataFrame) -> DataFrame:
    """One row per flagged row and reported bit, across the three main stores.

    Both legs of a futures bar carry its mask; it is reported once.
    """
    parts = []
    bars = futures.filter(F.col("contract_type") == "near")
    for name, df in (("spot", spot), ("futures", bars), ("options", options)):
        flagged = df.filter(F.col("anomaly_code") > 0).select("symbol", "timestamp", "anomaly_code")
        parts.append(
            flagged.select(
                "symbol", "timestamp", F.lit(name).alias("source_table"),
                F.explode(decode_mask(F.col("anomaly_code"))).alias("anomaly_type"), "anomaly_code",
            )
        )
    out = parts[0].unionByName(parts[1]).unionByName(parts[2])
    return conform(out, REPORT)


def anomaly_counts(report: DataFrame) -> DataFrame:
    return report.groupBy("source_table").agg(F.count(F.lit(1)).alias("n"))


def daily_quality_scorecard(spot: DataFrame, futures_wide: DataFrame, options: DataFrame) -> DataFrame:
    """Per symbol, day and table: rows, flagged rows and a count per bit."""
    parts = []
    for name, df in (("spot", spot), ("futures", futures_wide), ("options", options)):
        m = F.col("anomaly_code")
        parts.append(
            df.groupBy("symbol", F.to_date("timestamp").alias("trade_date")).agg(
                F.count(F.lit(1)).alias("rows"),
                F.count_if(m > 0).alias("flagged"),
                *[F.count_if(m.bitwiseAND(bit) != 0).alias(label) for bit, label in REPORTED_BITS],
            ).withColumn("source_table", F.lit(name))
        )
    out = parts[0].unionByName(parts[1]).unionByName(parts[2])
    return out.select(
        "symbol", "trade_date", "source_table", "rows", "flagged", *[label for _, label in REPORTED_BITS]
    )


def symbol_anomaly_ranking(spot: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` symbols with the largest share of flagged spot bars."""
    per = spot.groupBy("symbol").agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(F.col("anomaly_code") > 0).alias("flagged")
    ).withColumn("share", F.col("flagged") / F.col("rows"))
    # A global top-k: each task keeps its own best k, then one task merges them.
    top = per.orderBy(F.col("share").desc(), F.col("symbol")).limit(k)
    w = Window.orderBy(F.col("share").desc(), F.col("symbol"))
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "symbol", "rows", "flagged", "share")


def storage_range_problems(fs: FeedSet) -> DataFrame:
    """Counts of values outside the storage types' ranges, in one pass per feed."""

    def out_of_range(c):
        return F.count_if((F.col(c) < 0) | (F.col(c) > UINT32_MAX))

    s = fs.spot_raw.agg(out_of_range("volume").alias("n"))
    f = fs.futures_raw.agg((out_of_range("near_month_volume") + out_of_range("mid_month_volume")).alias("n"))
    counts = out_of_range("volume") + out_of_range("oi") + F.count_if(F.col("strike") > UINT32_MAX)
    if not fs.option_rules.invalid_contracts:  # else such rows are stored with their finding
        counts += F.count_if(F.col("strike") < 0) + F.count_if(~F.coalesce(F.col("side").isin("CE", "PE"), F.lit(False)))
    o = fs.options_raw.agg(counts.alias("n"))
    return s.unionByName(f).unionByName(o).agg(F.sum("n").alias("bad"))


def store_frames(fs: FeedSet, manifest: DataFrame | None = None) -> dict[str, DataFrame]:
    """The stores of one run that are made from its feeds, as lazy frames by name.

    The quarantine stores and the report follow from the main stores (``QUARANTINED``, ``anomaly_report``).
    """
    frames = {
        "spot_store": spot_store(fs),
        "futures_store": futures_store(fs),
        "options_store": options_store(fs),
        "vix_store": vix_store(fs),
        "flow_store": flow_store(fs),
        "spot_repair_audit": spot_repair_audit(fs),
        "futures_repair_audit": futures_repair_audit(fs),
        "option_snapshots": feed_snapshot_ids(fs).select(*SNAPSHOTS.names).distinct(),
    }
    if manifest is not None:
        frames["file_manifest"] = manifest
    return frames


REPORTED = ("spot_store", "futures_store", "options_store")
QUARANTINED = dict(zip(("spot_quarantine", "futures_quarantine", "options_quarantine"), REPORTED, strict=True))
UNDATED = ("flow_store", "file_manifest")  # small, and written whole by every run
