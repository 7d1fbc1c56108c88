"""Publishing the warehouse: whole runs, reruns and added trade dates.

Layout under a warehouse root::

    runs/<run_id>/<store>/<partition dirs>/part-*.parquet
    _commits/<time>-<run_id>.json         the folders that make up each store after the run

A run writes every store into its own fresh folder; nothing of an earlier
run is touched. Only when every store is written does the run append its
commit. Readers take the latest one, so a half-written or failed run is never
visible, a rerun replaces every store as a whole, and a partition missing from
the new input disappears from the stores. Old run folders are left for the
operator's retention policy; this code never deletes anything.

A run also stores what the next trade dates need from the past (see
``carried``): the last rows of every series, the last prices of every live option
contract and the number of snapshots. ``add_trade_dates`` starts from that at the
last trade date, which is computed again because its last rows had no successor
yet. Earlier dates are neither read nor written; the commit refers to them where
they are.
"""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barsentry.plans import carried as ca
from barsentry.plans import stores as st
from barsentry.plans.commits import Commit, Part, latest_commit, latest_name, write_commit
from barsentry.plans.feedset import FeedSet
from barsentry.session import new_run_id, stored

WRITE_OPTIONS = {"compression": "zstd", "parquet.writer.version": "v2"}
WRITERS = 6  # stores written at once


class StorageRangeError(ValueError):
    """A value does not fit the storage type of its column."""


def write_store(df: DataFrame, spec: st.StoreSpec, path: str) -> None:
    """Write one store: partitioned, sorted within each file, zstd Parquet.

    Each partition goes to one task; adaptive execution splits those that are
    large and joins small ones, so files come out at a useful size.
    """
    out = st.conform(df, spec.schema)
    writer_cols = [*spec.partition_by, *spec.sort_by]
    if spec.partition_by:
        out = out.hint("rebalance", *spec.partition_by)
    if writer_cols:
        out = out.sortWithinPartitions(*writer_cols)
    w = out.write.mode("errorifexists").options(**WRITE_OPTIONS)
    if spec.partition_by:
        w = w.partitionBy(*spec.partition_by)
    w.parquet(path)


def _day(spec: st.StoreSpec) -> Column:
    """The trade date of a store's rows."""
    return F.col("trade_date") if "trade_date" in spec.schema.names else F.to_date("timestamp")


class Stores:
    """The stores of a warehouse as of one commit; all reads of a job that share it see the same run."""

    def __init__(self, spark: SparkSession, root: str):
        self._spark = spark
        self.root = root
        self.commit = latest_commit(spark, root)
        self._frames: dict[str, DataFrame] = {}

    def current(self) -> bool:
        """Whether no newer run was committed."""
        return latest_name(self._spark, self.root) == self.commit.name

    def __getitem__(self, name: str) -> DataFrame:
        """A store with its declared schema; its files are listed once."""
        if name not in self._frames:
            spec = st.SPECS.get(name) or ca.SPECS[name]
            out = None
            for part in self.commit.stores[name]:
                rows = self._spark.read.schema(spec.schema).parquet(part.base)
                if part.before:
                    rows = rows.filter(_day(spec) < F.lit(dt.date.fromisoformat(part.before)))
                out = rows if out is None else out.unionByName(rows)
            self._frames[name] = out.select(*spec.schema.names)
        return self._frames[name]

    def register_views(self) -> None:
        """Register every store as a temp view of its name."""
        for name in st.SPECS:
            if name in self.commit.stores:
                self[name].createOrReplaceTempView(name)


def read_store(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one store as of the latest commit."""
    return Stores(spark, root)[name]


def _range_problems(fs: FeedSet) -> int:
    return st.storage_range_problems(fs).collect()[0]["bad"] or 0


def _in_parallel(tasks: list, workers: int = WRITERS) -> list:
    """Run independent Spark actions from several driver threads at once.

    Their stages then share the cluster instead of queueing one job after
    another; errors surface when the results are gathered.
    """
    with ThreadPoolExecutor(max_workers=max(1, min(workers, len(tasks)))) as pool:
        futures = [pool.submit(t) for t in tasks]
        return [f.result() for f in futures]


def _spec(name: str) -> st.StoreSpec:
    return st.SPECS.get(name) or ca.SPECS[name]


def _write_run(spark: SparkSession, base: str, frames: dict[str, DataFrame], kept: dict[str, DataFrame] | None = None) -> dict[str, str]:
    """Write all stores of a run and return their folders.

    Quarantine stores and the report are filtered from the main stores just
    written, so each feed is computed once, whatever number of stores its rows go
    to. ``kept`` are further rows of main stores that the report must cover.
    """
    paths = {name: f"{base}/{name}" for name in [*frames, *st.QUARANTINED, "anomaly_report"]}
    _in_parallel([lambda n=n, d=d: write_store(d, _spec(n), paths[n]) for n, d in frames.items()])
    main = {n: spark.read.schema(_spec(n).schema).parquet(paths[n]) for n in st.REPORTED}
    derived = {name: st.quarantine(main[source]) for name, source in st.QUARANTINED.items()}
    covered = [main[n].unionByName(kept[n]) if kept and n in kept else main[n] for n in st.REPORTED]
    derived["anomaly_report"] = st.anomaly_report(*covered).coalesce(1)
    _in_parallel([lambda n=n, d=d: write_store(d, _spec(n), paths[n]) for n, d in derived.items()])
    return paths


def shared_inputs(fs: FeedSet) -> None:
    """Store what several stores or checks are made from, so that each is computed once.

    Option rows themselves are a narrow projection of the feed and are not stored
    again. The snapshot numbers and call-put pairs depend on options only, so they
    are computed while spot and futures are validated.
    """
    spot, fut, ids, pairs = _in_parallel([
        lambda: stored(fs.spot_validated.reps, **WRITE_OPTIONS),
        lambda: stored(fs.futures_validated.reps, **WRITE_OPTIONS),
        lambda: stored(st.feed_snapshot_ids(fs)),
        lambda: stored(fs.pairs, **WRITE_OPTIONS),
    ])
    fs.spot_validated.reps, fs.futures_validated.reps = spot, fut
    fs.__dict__["_snapshot_ids"] = ids
    fs.__dict__["pairs"] = pairs
    fs.__dict__["triangulation"] = stored(fs.triangulation)


def _prepare(fs: FeedSet) -> None:
    """Check storage ranges while the validated series are computed; nothing is written on failure."""
    checked, _ = _in_parallel([lambda: _range_problems(fs), lambda: shared_inputs(fs)])
    if checked:
        raise StorageRangeError(f"{checked} values do not fit their storage types; nothing was written")


def _reopening(fs: FeedSet) -> tuple[dt.date | None, int]:
    """The last trade date of the feeds, and how many option snapshots lie before it."""
    days = [v.reps.select(F.to_date("timestamp").alias("day")) for v in (fs.spot_validated, fs.futures_validated)]
    ids = st.feed_snapshot_ids(fs).select(F.col("trade_date").alias("day"), "snapshot_id")
    days = days[0].unionByName(days[1]).unionByName(ids, allowMissingColumns=True)
    by_day = days.groupBy("day").agg(F.max("snapshot_id").alias("last")).orderBy(F.col("day").desc()).collect()
    if not by_day:
        return None, fs.past.snapshots if fs.past else 0
    before = [r["last"] + 1 for r in by_day[1:] if r["last"] is not None]
    return by_day[0]["day"], max(before, default=fs.past.snapshots if fs.past else 0)


def ingest(
    spark: SparkSession,
    fs: FeedSet,
    root: str,
    manifest: DataFrame | None = None,
    run_id: str | None = None,
) -> str:
    """The whole ingestion run: validate, cross-check and publish every store.

    Raises :class:`StorageRangeError` before writing anything when a value does
    not fit its storage type. Returns the run id.
    """
    run_id = run_id or new_run_id()
    _prepare(fs)
    reopens, snapshots = _reopening(fs)
    paths = _write_run(spark, f"{root}/runs/{run_id}", st.store_frames(fs, manifest) | ca.frames(fs, reopens))
    stores = {name: [Part(path)] for name, path in paths.items()}
    write_commit(spark, root, Commit(run_id, stores, reopens and reopens.isoformat(), snapshots))
    return run_id


def run_summary(spark: SparkSession, root: str) -> DataFrame:
    """Rows per (store, dataset, trade_date) of the latest committed run, in one job."""
    stores = Stores(spark, root)
    out = None
    for name, spec in st.SPECS.items():
        if not spec.counted:
            continue
        part = stores[name].select(
            F.lit(spec.store).alias("store"), F.lit(spec.dataset).alias("dataset"), F.col(spec.date_col).alias("trade_date")
        )
        out = part if out is None else out.unionByName(part)
    return out.groupBy("store", "dataset", "trade_date").agg(F.count(F.lit(1)).alias("n"))


def _digest(df: DataFrame, spec: st.StoreSpec, day: dt.date) -> tuple:
    """Row count and an order-free hash sum of a store's rows of one trade date."""
    rows = st.conform(df, spec.schema).filter(_day(spec) == F.lit(day))
    return tuple(rows.agg(F.count(F.lit(1)), F.sum(F.xxhash64(*spec.schema.names).cast("decimal(38,0)"))).first())


def add_trade_dates(
    spark: SparkSession,
    fs: FeedSet,
    root: str,
    manifest: DataFrame | None = None,
    run_id: str | None = None,
) -> str:
    """Bring the committed stores up to date with newly arrived trade dates.

    Of the feeds ``fs``, only rows from the last committed trade date on are read;
    they may hold earlier ones. The stores then equal those of a full run over all
    rows. A store's partitions of the last committed date are replaced only if
    their rows changed, those of earlier dates stay as they are. Rows of earlier
    dates that arrive only now need a full run.
    """
    run_id = run_id or new_run_id()
    before = Stores(spark, root)
    if before.commit.reopens is None:
        return ingest(spark, fs, root, manifest, run_id)
    since = dt.date.fromisoformat(before.commit.reopens)
    fs = fs.from_date(since, ca.Past(since, before.commit.snapshots, {name: before[name] for name in ca.SPECS}))
    _prepare(fs)
    reopens, snapshots = _reopening(fs)
    frames = st.store_frames(fs, manifest)
    dated = [n for n in frames if n not in st.UNDATED]
    same = _in_parallel([lambda n=n: _digest(frames[n], _spec(n), since) == _digest(before[n], _spec(n), since) for n in dated])
    unchanged = {n for n, equal in zip(dated, same, strict=True) if equal}
    for name in unchanged:
        frames[name] = frames[name].filter(F.col("trade_date") > F.lit(since))
    kept = {n: before[n].filter(F.col("trade_date") == F.lit(since)) for n in unchanged}
    paths = _write_run(spark, f"{root}/runs/{run_id}", frames | ca.frames(fs, reopens), kept)

    stores = {name: [Part(path)] for name, path in paths.items()}
    for name in [*dated, *st.QUARANTINED, "anomaly_report"]:
        keeps = st.QUARANTINED.get(name, name) in unchanged
        end = since + dt.timedelta(days=1) if keeps else since
        stores[name] = [*(p.cut(end) for p in before.commit.stores[name]), *stores[name]]
    write_commit(spark, root, Commit(run_id, stores, reopens and reopens.isoformat(), snapshots))
    return run_id
