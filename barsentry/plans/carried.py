"""What the next trade dates need from the past, stored with every run.

Rules look back along a series: three rows in arrival order, one row in time
order, one price per option contract. A run keeps these few rows as of the
beginning of its last trade date, from which the next run starts. Their number
grows with the symbols and live contracts, not with the history.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, DoubleType, LongType, StringType, StructField, StructType, TimestampType

from barsentry.operators.series import REP, WEIGHT
from barsentry.operators.validation import LOOK_BACK
from barsentry.plans.stores import StoreSpec
from barsentry.sources.feeds import FUTURES_BARS, SPOT_BARS

ARRIVAL = ["src_file", "line_no", REP]
_COPIES = [StructField(REP, LongType()), StructField(WEIGHT, LongType())]
_PLACE = [StructField("symbol", StringType()), StructField("timestamp", TimestampType())]
CLOSES = StructType([
    StructField("dataset", StringType()), *_PLACE, StructField("close", DoubleType()),
    StructField("src_file", StringType()), StructField("line_no", LongType()), *_COPIES,
])
PAIRS = StructType([
    *_PLACE, StructField("expiry", DateType()), StructField("strike", LongType()),
    *(StructField(c, DoubleType()) for c in ("close_ce", "close_pe", "syn")),
])

SPECS = {
    name: StoreSpec(name, "carried", name, schema, counted=False)
    for name, schema in {
        "carried_spot": StructType([*SPOT_BARS.fields, *_COPIES]), "carried_futures": StructType([*FUTURES_BARS.fields, *_COPIES]),
        "carried_closes": CLOSES, "carried_pairs": PAIRS,
    }.items()
}


@dataclass(frozen=True)
class Past:
    """Rows carried over to the trade dates from ``since`` on, by store name."""

    since: dt.date
    snapshots: int
    frames: dict[str, DataFrame]

    def closes(self, dataset: str) -> DataFrame:
        return self.frames["carried_closes"].filter(F.col("dataset") == dataset).drop("dataset")


def _last(rows: DataFrame, keys: list[str], order: list[Column], count: int = 1) -> DataFrame:
    """The last rows per key; each task picks its own before the shuffle."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return rows.withColumn("_k", F.row_number().over(w)).filter(F.col("_k") <= count).drop("_k")


def frames(fs, until: dt.date | None) -> dict[str, DataFrame]:
    """What a validated feed set leaves for the trade dates from ``until`` on."""
    earlier = F.to_date("timestamp") < F.lit(until)
    past = fs.past.frames if fs.past else {}

    def of(name: str, rows: DataFrame) -> DataFrame:
        rows = rows.filter(earlier).select(*SPECS[name].schema.names)
        return rows.unionByName(past[name]) if past else rows

    out, closes = {}, None
    newest = [F.col(c).desc() for c in ARRIVAL]
    for dataset, validated, price in (("spot", fs.spot_validated, "close"), ("futures", fs.futures_validated, "near_month_close")):
        reps, name = validated.reps, f"carried_{dataset}"
        given = [F.col(f"_in_{c}" if f"_in_{c}" in reps.columns else c).alias(c) for c in ("timestamp", *SPECS[name].schema.names) if c != "timestamp"]
        out[name] = _last(of(name, reps.select("timestamp", *given)), ["symbol"], newest, LOOK_BACK)
        repaired = reps.select(F.lit(dataset).alias("dataset"), "symbol", "timestamp", F.col(price).alias("close"), *ARRIVAL, WEIGHT)
        closes = repaired if closes is None else closes.unionByName(repaired)
    out["carried_closes"] = _last(of("carried_closes", closes), ["dataset", "symbol"], [F.col("timestamp").desc(), *newest])
    live = F.col("expiry").isNull() | (F.col("expiry") >= F.lit(until))
    prices = [F.col(c).desc_nulls_last() for c in ("timestamp", "close_ce", "close_pe")]
    out["carried_pairs"] = _last(of("carried_pairs", fs.pairs).filter(live), ["symbol", "strike", "expiry"], prices)
    return out
