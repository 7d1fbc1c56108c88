"""Approximate jobs stay within their promised error."""

from __future__ import annotations

from pyspark.sql import functions as F

from barsentry.plans import analysis_jobs
from barsentry.sources import feeds


def test_approx_feed_coverage_within_five_percent(spark, sf001):
    got = analysis_jobs.approx_feed_coverage(spark, sf001)
    exact = (
        feeds.spot_bars(spark, sf001).groupBy("symbol").agg(F.count_distinct("timestamp").alias("t"))
        .withColumn("feed", F.lit("spot"))
    )
    j = got.join(exact, ["feed", "symbol"])
    assert j.count() == exact.count()
    assert j.filter(F.abs(F.col("approx_times") - F.col("t")) > 0.05 * F.col("t")).count() == 0
