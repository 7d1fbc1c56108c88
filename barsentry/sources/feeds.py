"""Typed access to the raw feed tables.

Each feed is a Parquet table named after the feed inside a folder. Schemas
are declared, not inferred, and floating NaN is read as null so that every
rule sees one kind of missing value.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from barsentry.functions.arith import nan_to_null


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(n, t, True) for n, t in fields])


SPOT_BARS = _schema(
    ("symbol", StringType()),
    ("timestamp", TimestampType()),
    ("open", DoubleType()),
    ("high", DoubleType()),
    ("low", DoubleType()),
    ("close", DoubleType()),
    ("volume", LongType()),
    ("src_file", StringType()),
    ("line_no", LongType()),
)

FUTURES_BARS = _schema(
    ("symbol", StringType()),
    ("timestamp", TimestampType()),
    ("near_month_expiry", DateType()),
    ("near_month_open", DoubleType()),
    ("near_month_high", DoubleType()),
    ("near_month_low", DoubleType()),
    ("near_month_close", DoubleType()),
    ("near_month_volume", LongType()),
    ("mid_month_expiry", DateType()),
    ("mid_month_open", DoubleType()),
    ("mid_month_high", DoubleType()),
    ("mid_month_low", DoubleType()),
    ("mid_month_close", DoubleType()),
    ("mid_month_volume", LongType()),
    ("src_file", StringType()),
    ("line_no", LongType()),
)

OPTION_QUOTES = _schema(
    ("symbol", StringType()),
    ("timestamp", TimestampType()),
    ("strike", LongType()),
    ("side", StringType()),
    ("open", DoubleType()),
    ("high", DoubleType()),
    ("low", DoubleType()),
    ("close", DoubleType()),
    ("volume", LongType()),
    ("oi", LongType()),
    ("iv", DoubleType()),
    ("src_file", StringType()),
    ("line_no", LongType()),
)

VIX_TICKS = _schema(("timestamp", TimestampType()), ("vix_close", DoubleType()))

FLOW_DAILY = _schema(
    ("date", DateType()), ("fii_net", DoubleType()), ("dii_net", DoubleType())
)

TRADING_CALENDAR = _schema(
    ("date", DateType()),
    ("is_trading_day", BooleanType()),
    ("session_start", StringType()),
    ("session_end", StringType()),
)

LOOKUP_REQUESTS = _schema(
    ("req_id", LongType()),
    ("received_at", TimestampType()),
    ("endpoint", StringType()),
    ("symbol", StringType()),
    ("req_ts", TimestampType()),
    ("latency_ms", DoubleType()),
)

FEED_SCHEMAS = {
    "spot_bars": SPOT_BARS,
    "futures_bars": FUTURES_BARS,
    "option_quotes": OPTION_QUOTES,
    "vix_ticks": VIX_TICKS,
    "flow_daily": FLOW_DAILY,
    "trading_calendar": TRADING_CALENDAR,
    "lookup_requests": LOOKUP_REQUESTS,
}


def clean_floats(df: DataFrame) -> DataFrame:
    """Replace NaN by null in every floating column."""
    cols = []
    for f in df.schema.fields:
        if isinstance(f.dataType, DoubleType):
            cols.append(nan_to_null(F.col(f.name)).alias(f.name))
        else:
            cols.append(F.col(f.name))
    return df.select(*cols)


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_feed(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one feed table with its declared schema, NaN read as null."""
    schema = FEED_SCHEMAS[name]
    df = spark.read.schema(schema).parquet(table_path(folder, name))
    return clean_floats(df)


def spot_bars(spark: SparkSession, folder: str) -> DataFrame:
    return read_feed(spark, folder, "spot_bars")


def futures_bars(spark: SparkSession, folder: str) -> DataFrame:
    return read_feed(spark, folder, "futures_bars")


def option_quotes(spark: SparkSession, folder: str) -> DataFrame:
    return read_feed(spark, folder, "option_quotes")


def vix_ticks(spark: SparkSession, folder: str) -> DataFrame:
    return read_feed(spark, folder, "vix_ticks")


def flow_daily(spark: SparkSession, folder: str) -> DataFrame:
    return read_feed(spark, folder, "flow_daily")


def trading_calendar(spark: SparkSession, folder: str) -> DataFrame:
    return read_feed(spark, folder, "trading_calendar")


def lookup_requests(spark: SparkSession, folder: str) -> DataFrame:
    return read_feed(spark, folder, "lookup_requests")


def option_expiry(src_file) -> object:
    """``DATE`` expiry parsed from an option chain file path.

    The date after the first underscore of the base name, before ``.csv``.
    Plain string functions and a cast keep this cheap on every row.
    """
    base = F.substring_index(src_file, "/", -1)
    after = F.substr(base, F.instr(base, "_") + 1)
    stem = F.when(after.endswith(".csv"), F.substr(after, F.lit(1), F.length(after) - 4)).otherwise(after)
    return F.when(F.instr(base, "_") > 0, stem).try_cast("date")
