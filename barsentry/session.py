"""Session settings the engine relies on, and the shared work folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every job needs: exchange wall-clock times are read and written
# as UTC instants, and Parquet timestamps are stored as plain microseconds so
# that row-group statistics can skip data on time filters.
REQUIRED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
}

# Settings that help at scale but that a cluster owner may tune differently.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the settings the engine depends on to a running session."""
    for key, value in REQUIRED_CONF.items():
        spark.conf.set(key, value)
    for key, value in DEFAULT_CONF.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Jobs write intermediate tables and checkpoints there, never to a
    machine-local folder. The setting must be present.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every "
            "executor can reach"
        )
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(path)
    return path.rstrip("/")


def on_file_system(spark: SparkSession, path: str):
    """The Hadoop file system of a path and the path on it; using them starts no Spark job."""
    found = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return found.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), found


def new_run_id() -> str:
    """A fresh identifier for one run's output folder."""
    return uuid.uuid4().hex[:16]


def stored(df: DataFrame, **options: str) -> DataFrame:
    """Compute a frame once into a table in the shared folder and read it from there.

    Later steps read only the columns they need, also after an executor is lost.
    ``options`` are those of the Parquet writer.
    """
    path = f"{shared_dir(df.sparkSession)}/tables/{new_run_id()}"
    df.write.options(**options).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
