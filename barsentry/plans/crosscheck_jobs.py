"""Jobs over a folder of feed tables: validation and cross-market checks.

Each job takes a Spark session and the folder holding the feed tables and
returns a lazy DataFrame; nothing runs until the caller acts on it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barsentry.functions.flags import decode_mask
from barsentry.operators import crossmarket as cm
from barsentry.plans.feedset import FeedSet
from barsentry.session import new_run_id, shared_dir


def validate_spot(spark: SparkSession, folder: str) -> DataFrame:
    """Every spot bar with its anomaly mask, misplaced and spiking prices repaired."""
    return FeedSet(spark, folder).spot_validated.rows


def validate_futures(spark: SparkSession, folder: str) -> DataFrame:
    """Every wide futures bar with its anomaly mask, both legs repaired."""
    return FeedSet(spark, folder).futures_validated.rows


def validate_options(spark: SparkSession, folder: str) -> DataFrame:
    """Every option bar with its expiry and the range-check bit."""
    return FeedSet(spark, folder).options_validated


def validate_triangulation(spark: SparkSession, folder: str) -> DataFrame:
    """Minutes at which parity or the delta model blames spot or futures."""
    return FeedSet(spark, folder).triangulation


def synthetic_futures(spark: SparkSession, folder: str) -> DataFrame:
    """Each call paired with each put of its strike and expiry, with C - P."""
    return FeedSet(spark, folder).pairs


def parity_residuals(spark: SparkSession, folder: str) -> DataFrame:
    """Carry and parity errors at every aligned minute, with tolerances and blame."""
    return FeedSet(spark, folder).residuals


def parity_spot_futures_findings(spark: SparkSession, folder: str) -> DataFrame:
    """One finding per minute at which parity blames spot or futures."""
    return cm.parity_spot_futures_findings(FeedSet(spark, folder).residuals)


def parity_options_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Strikes whose call-put prices break parity while spot and futures agree."""
    return cm.parity_options_outliers(FeedSet(spark, folder).residuals)


def synthetic_delta_median(spark: SparkSession, folder: str) -> DataFrame:
    """Median change of the synthetic future across strikes per snapshot."""
    return FeedSet(spark, folder).delta_o


def spike_classification(spark: SparkSession, folder: str) -> DataFrame:
    """Large spot moves labelled real, bad_spot or uncertain."""
    return FeedSet(spark, folder).classified


def basis_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Minutes where the futures-spot basis is unusually large for the symbol."""
    return cm.basis_outliers(FeedSet(spark, folder).basis_pairs)


def daily_basis_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per symbol and day: size and spread of the basis and its outlier count."""
    return cm.daily_basis_summary(FeedSet(spark, folder).basis_pairs)


def intrinsic_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Option bars priced below 98% of intrinsic value against spot."""
    fs = FeedSet(spark, folder)
    return cm.intrinsic_violations(fs.options_raw, fs.spot_raw)


def parity_findings_export(spark: SparkSession, folder: str) -> DataFrame:
    """The three parity finding lists, also exported as CSV folders with headers.

    The folders are written under this run's export folder in the cluster's
    shared folder; the returned rows are the exported ones.
    """
    findings = cm.parity_findings(FeedSet(spark, folder).residuals).checkpoint()
    out = f"{shared_dir(spark)}/exports/{spark.sparkContext.applicationId}/{new_run_id()}"
    cm.export_findings(findings, out)
    return findings


def flagged_spot_bars(spark: SparkSession, folder: str) -> DataFrame:
    """Validated spot bars with any anomaly bit, with their labels as one text column."""
    rows = FeedSet(spark, folder).spot_validated.rows
    flagged = rows.filter(F.col("anomaly_code") > 0)
    return flagged.withColumn("anomalies", F.array_join(decode_mask(F.col("anomaly_code")), ","))
