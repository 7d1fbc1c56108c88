"""Warehouse jobs over a folder of feed tables.

``ingest_warehouse`` runs the whole ingestion into a fresh warehouse and
returns what it wrote. The store jobs (``spot_store`` and the rest) read the
published stores by name from this session's warehouse of the folder,
building it first when needed. Warehouses live under the cluster's shared
folder (``spark.checkpoint.dir``).
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barsentry.functions import flags
from barsentry.plans import stores as st
from barsentry.plans import warehouse as wh
from barsentry.plans.commits import files_mark
from barsentry.plans.feedset import FeedSet, OptionRules
from barsentry.session import new_run_id, shared_dir
from barsentry.sources.feeds import table_path
from barsentry.sources.files import file_manifest as manifest_of

INGESTED_TABLES = ("spot_bars", "futures_bars", "option_quotes", "vix_ticks", "flow_daily")

_OPEN: dict[tuple, wh.Stores] = {}
DEFAULT = OptionRules()


def warehouse_root(spark: SparkSession, folder: str, fresh: bool = False, rules: OptionRules = DEFAULT) -> str:
    """This session's warehouse folder for the feeds of ``folder``; option rules that are on have one of their own."""
    made_from = folder if rules == DEFAULT else f"{folder} {rules}"
    digest = hashlib.sha1(made_from.encode()).hexdigest()[:12]
    app = spark.sparkContext.applicationId
    suffix = f"-{new_run_id()}" if fresh else ""
    return f"{shared_dir(spark)}/warehouse/{app}/{digest}{suffix}"


def ingested_files(spark: SparkSession, folder: str) -> DataFrame:
    return manifest_of(spark, [table_path(folder, t) for t in INGESTED_TABLES])


def _key(spark: SparkSession, folder: str, rules: OptionRules = DEFAULT) -> tuple:
    """What a built warehouse depends on: the session, the folder, the state of its feeds and the rules."""
    state = files_mark(spark, [table_path(folder, t) for t in INGESTED_TABLES])
    return spark.sparkContext.applicationId, folder, state, rules


def build(spark: SparkSession, folder: str, root: str, rules: OptionRules = DEFAULT) -> str:
    fs = FeedSet(spark, folder, option_rules=rules)
    return wh.ingest(spark, fs, root, manifest=ingested_files(spark, folder))


def _opened(spark: SparkSession, folder: str, root: str, rules: OptionRules = DEFAULT) -> wh.Stores:
    """Make a warehouse this session's warehouse of the folder; with the default rules, its stores become views."""
    stores = wh.Stores(spark, root)
    if rules == DEFAULT:
        stores.register_views()
    _OPEN[_key(spark, folder, rules)] = stores
    return stores


def stores_of(spark: SparkSession, folder: str, rules: OptionRules = DEFAULT) -> wh.Stores:
    """The published stores of ``folder``, built once while its feeds stay the same.

    A job that reads several stores from the result sees one run. Opening them
    again takes file-system calls only, no Spark job.
    """
    stores = _OPEN.get(_key(spark, folder, rules))
    if stores is None:
        root = warehouse_root(spark, folder, rules=rules)
        build(spark, folder, root, rules)
        return _opened(spark, folder, root, rules)
    return stores if stores.current() else _opened(spark, folder, stores.root, rules)


def published(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return stores_of(spark, folder)[name]


def ingest_warehouse(spark: SparkSession, folder: str) -> DataFrame:
    """Run the whole ingestion into a new warehouse; rows written per store and day.

    The new warehouse becomes this session's warehouse of the folder, so
    later lookups read it by name.
    """
    root = warehouse_root(spark, folder, fresh=True)
    build(spark, folder, root)
    _opened(spark, folder, root)
    return wh.run_summary(spark, root)


def warehouse_rebuild(spark: SparkSession, folder: str) -> DataFrame:
    """Rerun the ingestion over an existing warehouse; the new run replaces every store."""
    root = stores_of(spark, folder).root
    build(spark, folder, root)
    _opened(spark, folder, root)
    return wh.run_summary(spark, root)


def spot_store(spark: SparkSession, folder: str) -> DataFrame:
    """The main spot store: validated, repaired and cross-checked bars."""
    return published(spark, folder, "spot_store")


def futures_store(spark: SparkSession, folder: str) -> DataFrame:
    """The main futures store, one row per leg."""
    return published(spark, folder, "futures_store")


def options_store(spark: SparkSession, folder: str) -> DataFrame:
    """The main options store with expiry and snapshot numbers."""
    return published(spark, folder, "options_store")


def vix_store(spark: SparkSession, folder: str) -> DataFrame:
    return published(spark, folder, "vix_store")


def flow_store(spark: SparkSession, folder: str) -> DataFrame:
    return published(spark, folder, "flow_store")


def spot_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    return published(spark, folder, "spot_quarantine")


def futures_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    return published(spark, folder, "futures_quarantine")


def options_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    return published(spark, folder, "options_quarantine")


def spot_repair_audit(spark: SparkSession, folder: str) -> DataFrame:
    return published(spark, folder, "spot_repair_audit")


def futures_repair_audit(spark: SparkSession, folder: str) -> DataFrame:
    return published(spark, folder, "futures_repair_audit")


def repair_undo(spark: SparkSession, folder: str) -> DataFrame:
    """The spot and futures stores with every repair reversed from the deleted-values stores."""
    stores = stores_of(spark, folder)
    spot = st.undo_repairs(stores["spot_store"], stores["spot_repair_audit"]).withColumns(
        {"dataset": F.lit("spot"), "contract_type": F.lit(None).cast("string"), "expiry": F.lit(None).cast("date")}
    )
    futures = st.undo_repairs(stores["futures_store"], stores["futures_repair_audit"]).withColumn("dataset", F.lit("futures"))
    columns = ["dataset", *[f.name for f in st.FUTURES_STORE.fields]]
    return spot.select(*columns).unionByName(futures.select(*columns))


def anomaly_report(spark: SparkSession, folder: str) -> DataFrame:
    """Every finding: one row per flagged row and set bit."""
    return published(spark, folder, "anomaly_report")


def anomaly_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Findings per source table, as logged after each run."""
    return st.anomaly_counts(published(spark, folder, "anomaly_report"))


def file_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Each ingested file with its SHA-256 digest."""
    return published(spark, folder, "file_manifest")


def delivery_restatements(spark: SparkSession, folder: str) -> DataFrame:
    """Stored spot and futures rows of earlier dates that the newest day's files change.

    The stores are made with and without those files; rows whose number of copies
    differs are listed, ``added`` or ``removed``.
    """
    after = FeedSet(spark, folder)
    day = F.regexp_extract("src_file", r"([^/]*?)(\.csv)?$", 1).try_cast("date")
    days = after.spot_raw.select(day.alias("day")).unionByName(after.futures_raw.select(day.alias("day")))
    newest = days.agg(F.max("day")).first()[0]
    older = ~day.eqNullSafe(F.lit(newest))
    before = FeedSet.from_frames(spark, {
        "spot_raw": after.spot_raw.filter(older), "futures_raw": after.futures_raw.filter(older),
        "options_raw": after.options_raw, "vix": after.vix,
    })
    columns = ["dataset", *st.FUTURES_STORE.names]
    out = None
    for fs, copies in ((after, 1), (before, -1)):
        wh.shared_inputs(fs)
        spot = st.spot_store(fs).withColumns({
            "dataset": F.lit("spot"), "contract_type": F.lit(None).cast("string"), "expiry": F.lit(None).cast("date"),
        })
        rows = spot.select(*columns).unionByName(st.futures_store(fs).withColumn("dataset", F.lit("futures")).select(*columns))
        rows = rows.filter(F.col("trade_date") < F.lit(newest)).withColumn("copies", F.lit(copies))
        out = rows if out is None else out.unionByName(rows)
    changed = out.groupBy(*columns).agg(F.sum("copies").alias("copies")).filter("copies != 0")
    change = F.when(F.col("copies") > 0, "added").otherwise("removed").alias("change")
    place = ["dataset", "symbol", "timestamp", "contract_type", "expiry"]
    return changed.select(change, *place, *[c for c in columns if c not in place], F.abs("copies").alias("n"))


def _flagged_options(spark: SparkSession, folder: str, bit: int, **rules: bool) -> DataFrame:
    """Rows with one bit from the quarantine of a warehouse that was ingested with the rule on."""
    stores = stores_of(spark, folder, OptionRules(**rules))
    return stores["options_quarantine"].filter(F.col("anomaly_code").bitwiseAND(F.lit(bit)) != 0)


def invalid_contract_flags(spark: SparkSession, folder: str) -> DataFrame:
    """Stored option rows that name no valid contract, with that rule switched on."""
    return _flagged_options(spark, folder, flags.INVALID_CONTRACT, invalid_contracts=True)


def incomplete_chain_flags(spark: SparkSession, folder: str) -> DataFrame:
    """Stored option rows of strikes without exactly one call and put row, with that rule switched on."""
    return _flagged_options(spark, folder, flags.INVALID_CONTRACT, incomplete_chains=True)


def parity_options_flags(spark: SparkSession, folder: str) -> DataFrame:
    """Stored option rows whose prices break parity while spot and futures agree, with that rule switched on."""
    return _flagged_options(spark, folder, flags.PARITY_OPTIONS, parity_outliers=True)
