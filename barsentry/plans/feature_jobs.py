"""Feature tables and derived series over a folder of feed tables.

Each job takes a Spark session and the folder of feed tables and returns a
lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from barsentry.operators import audits as au
from barsentry.operators import features as ft
from barsentry.plans.feedset import FeedSet


def cross_section_features(spark: SparkSession, folder: str) -> DataFrame:
    """All underlyings compared at the same minute: return, rank, futures basis, volatility index."""
    fs = FeedSet(spark, folder)
    return ft.cross_section_features(fs.spot_validated.reps, fs.futures_validated.reps, fs.vix)


def continuous_futures(spark: SparkSession, folder: str) -> DataFrame:
    """One unbroken near-month series per underlying, without the jumps at contract rolls."""
    return ft.continuous_futures(FeedSet(spark, folder).futures_validated.reps)


def gap_filled_spot(spark: SparkSession, folder: str) -> DataFrame:
    """Validated spot bars plus a marked bar for every missing session minute."""
    fs = FeedSet(spark, folder)
    missing = au.missing_candles(au.session_grid(fs.calendar), fs.spot_raw, "spot")
    return ft.gap_filled(fs.spot_validated.rows, fs.spot_validated.reps, missing)


def option_chain_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Positioning and volatility per option-chain snapshot."""
    fs = FeedSet(spark, folder)
    return ft.option_chain_metrics(fs.options_validated, fs.spot_validated.reps)


def option_greeks(spark: SparkSession, folder: str) -> DataFrame:
    """Delta, gamma and vega of every option bar."""
    fs = FeedSet(spark, folder)
    return ft.option_greeks(fs.options_validated, fs.spot_validated.reps)
