"""The commit log of a warehouse: which folders make up each store.

A commit is one small JSON file, written under a hidden name and then renamed, so
that readers see it as a whole or not at all. It names for every store the run
folders that hold its rows, each with the trade date from which a later run took
over. Reading or writing the log is file-system work; no Spark job runs.
"""

from __future__ import annotations

import datetime as dt
import json
import time
from dataclasses import asdict, dataclass, field

from pyspark.sql import SparkSession

from barsentry.session import on_file_system

LOG = "_commits"


@dataclass(frozen=True)
class Part:
    """A folder with rows of a store; from the date ``before`` on, its rows are superseded."""

    base: str
    before: str | None = None

    def cut(self, date: dt.date) -> "Part":
        earlier = min(filter(None, (self.before, date.isoformat())))
        return Part(self.base, earlier)


@dataclass(frozen=True)
class Commit:
    """``reopens`` is the last trade date of the run: the next run starts there, from the rows it carries over."""

    run_id: str
    stores: dict[str, list[Part]]
    reopens: str | None = None
    snapshots: int = 0  # option snapshots before that date
    name: str = field(default="", compare=False)


def write_commit(spark: SparkSession, root: str, commit: Commit) -> None:
    """Make a finished run the current state of the warehouse."""
    fs, log = on_file_system(spark, f"{root}/{LOG}")
    name = f"{int(time.time() * 1_000_000):017d}-{commit.run_id}.json"
    hidden, final = (log.suffix(f"/{prefix}{name}") for prefix in (".", ""))
    out = fs.create(hidden, False)
    record = asdict(commit)
    del record["name"]
    out.write(bytearray(json.dumps(record).encode()))
    out.close()
    if not fs.rename(hidden, final):
        raise OSError(f"could not commit {final}")


def latest_name(spark: SparkSession, root: str) -> str:
    """The newest commit's file name; raises ``FileNotFoundError`` if no run was ever committed."""
    fs, log = on_file_system(spark, f"{root}/{LOG}")
    names = [s.getPath().getName() for s in fs.listStatus(log)] if fs.exists(log) else []
    names = [n for n in names if n.endswith(".json") and not n.startswith(".")]
    if not names:
        raise FileNotFoundError(f"no committed warehouse run under {root}")
    return max(names)


def latest_commit(spark: SparkSession, root: str) -> Commit:
    name = latest_name(spark, root)
    fs, path = on_file_system(spark, f"{root}/{LOG}/{name}")
    stream = fs.open(path)
    record = json.loads(spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
    stream.close()
    stores = {store: [Part(**p) for p in parts] for store, parts in record.pop("stores").items()}
    return Commit(stores=stores, name=name, **record)


def files_mark(spark: SparkSession, paths: list[str]) -> str:
    """A text that changes when files are added, removed or rewritten directly under one of the paths."""
    marks = []
    for path in paths:
        fs, found = on_file_system(spark, path)
        total = fs.getContentSummary(found)
        entries = sorted((s.getPath().getName(), s.getLen(), s.getModificationTime()) for s in fs.listStatus(found))
        marks.append((total.getLength(), total.getFileCount(), entries))
    return json.dumps(marks)
