"""Small hand-built feed frames for unit tests.

All values here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from barsentry.sources.feeds import FUTURES_BARS, OPTION_QUOTES, SPOT_BARS

DAY = dt.datetime(2025, 8, 22, 9, 15)


def minute(i: int, day: dt.datetime = DAY) -> dt.datetime:
    return day + dt.timedelta(minutes=i)


def spot(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Rows of (timestamp, open, high, low, close); one symbol, one file, lines from 2."""
    data = [
        ("ORBIT50", ts, o, h, low, c, 100, "spot/ORBIT50/2025-08-22.csv", i + 2)
        for i, (ts, o, h, low, c) in enumerate(rows)
    ]
    return spark.createDataFrame(data, SPOT_BARS)


def flat_spot(spark: SparkSession, closes: list[float]) -> DataFrame:
    """Consecutive minutes with open, high, low and close equal within each bar."""
    return spot(spark, [(minute(i), c, c, c, c) for i, c in enumerate(closes)])


def futures(spark: SparkSession, rows: list[tuple], volume: int = 10) -> DataFrame:
    """Rows of (timestamp, open, high, low, close) for the near leg; the mid leg copies it."""
    exp_n, exp_m = dt.date(2025, 8, 28), dt.date(2025, 9, 25)
    data = [
        ("ORBIT50", ts, exp_n, o, h, low, c, volume, exp_m, o, h, low, c, volume,
         "futures/ORBIT50/2025-08-22.csv", i + 2)
        for i, (ts, o, h, low, c) in enumerate(rows)
    ]
    return spark.createDataFrame(data, FUTURES_BARS)


def options(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Rows of (timestamp, strike, side, open, high, low, close)."""
    data = [
        ("ORBIT50", ts, k, side, o, h, low, c, 5, 100, 0.12,
         "options_chain/ORBIT50/b00/2025-08-22_2025-08-28.csv", i + 2)
        for i, (ts, k, side, o, h, low, c) in enumerate(rows)
    ]
    return spark.createDataFrame(data, OPTION_QUOTES)
