"""Validate and repair bar feeds continuously, with the batch result at the end.

Feed lines arrive as a stream, each symbol's lines in arrival order. Every
micro-batch is validated by the batch operators over the new lines plus a
small state carried between batches, as input prices:

- ``tail``: the last four rows of each symbol and those that the same-date rules
  need for the very last one. The repair chain looks at most three rows back and
  one ahead, so with this context the new rows get their final values and the
  previous last row, which waited for its successor, is revised;
- ``daytail``: the last rows of each (symbol, trade date), for the gap
  and stale-close rules, which look back along one date.

A new row whose time an earlier row has flags that one as well: it is looked up
among the rows of the dates that the batch touches and emitted again with bit 2.

Output rows go to a versioned ledger; the newest version of each row is the
current result, and once the stream has caught up it equals the batch
validation of the whole table. Every micro-batch also appends the change in
findings per (symbol, anomaly type), so running counts are a sum of deltas.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DateType, IntegerType, LongType, StringType, StructField, StructType

from barsentry.functions.flags import DUPLICATE_TIME, decode_mask
from barsentry.operators import series
from barsentry.operators.validation import DEFAULT_RULES, LOOK_BACK, FeedKind, RepairRules, repair_chain
from barsentry.session import stored
from barsentry.sources.feeds import FEED_SCHEMAS
from barsentry.streaming.ledger import Ledger, newest

SYMBOL_CONTEXT = LOOK_BACK + 1
ROW_KEY = ["src_file", "line_no", series.REP]
TIME = ["symbol", "timestamp"]


class ValidationStream:
    """State and per-batch logic of one validated feed."""

    def __init__(self, spark: SparkSession, kind: FeedKind, feed_table: str, root: str,
                 rules: RepairRules = DEFAULT_RULES, layout: series.SeriesLayout = series.DEFAULT_LAYOUT):
        self.spark = spark
        self.kind = kind
        self.rules = rules
        self.layout = series.looking_back(layout, rules.stale_rows)
        self.date_context = max(SYMBOL_CONTEXT, rules.stale_rows + 1)
        self.ledger = Ledger(spark, root)
        raw = FEED_SCHEMAS[feed_table]
        self.raw_cols = [c for c in kind.columns if c != "anomaly_code"]
        given = [raw[c] for c in self.raw_cols] + [StructField(series.REP, LongType()), StructField(series.WEIGHT, LongType())]
        code, day = StructField("anomaly_code", IntegerType()), StructField("trade_date", DateType())
        self.daytail_schema = StructType([*given, day])
        # The code of the row that waits for its successor, as it was counted, and whether its time is repeated.
        self.tail_schema = StructType([*given, day, code, StructField("_last", BooleanType()), StructField("_dup", BooleanType())])
        self.out_schema = StructType([*given, code, day])
        self.counts_schema = StructType(
            [StructField("symbol", StringType()), StructField("anomaly_type", StringType()),
             StructField("n", LongType())]
        )

    def process(self, batch_df: DataFrame, batch: int) -> None:
        """Validate one micro-batch and commit what it adds and revises.

        Every step is stored, so that the next one has a short plan: for small
        batches, planning takes longer than the work.
        """
        if self.ledger.is_committed(batch):
            return
        attempt = self.ledger.new_attempt()
        tail = self.ledger.last("tail", self.tail_schema)
        new = stored(self._arrived(batch_df, tail))
        dates = [r["trade_date"] for r in new.select("trade_date").distinct().collect()]
        touched = new.select("symbol").distinct()
        context = tail.join(touched, ["symbol"], "left_semi")
        rows = self._with_context(new, context, touched, dates)

        # Earlier rows whose time a new row repeats; the last ones are validated again in any case.
        on_dates = self.ledger.read("out", self.out_schema).filter(F.col("trade_date").isin(dates))
        met = newest(on_dates.join(new.select(*TIME).distinct(), TIME, "left_semi"), ROW_KEY).drop("batch")
        met = stored(met)
        held = met.select(*TIME, series.WEIGHT).unionByName(new.select(*TIME, series.WEIGHT))
        repeated = held.groupBy(*TIME).agg(F.sum(series.WEIGHT).alias("_n")).filter(F.col("_n") > 1)
        own = stored(rows.join(repeated, TIME, "left").withColumn("_dup", F.col("_dup") | F.col("_n").isNotNull()).drop("_n"))
        given = own.select(*self.raw_cols, series.REP, series.WEIGHT)
        chain = stored(repair_chain(given, own, ["symbol"], self.kind, self.rules, self.layout))

        fresh = chain.filter(F.col("_new") | F.col("_last"))
        again = met.filter(F.col("anomaly_code").bitwiseAND(F.lit(DUPLICATE_TIME)) == 0).join(
            context.filter("_last").select(*ROW_KEY), ROW_KEY, "left_anti"
        )
        code = F.col("anomaly_code").bitwiseOR(F.lit(DUPLICATE_TIME)).cast("int")
        emitted = fresh.select(*self.out_schema.names).unionByName(again.withColumn("anomaly_code", code))
        # New versions count, the versions they replace un-count.
        delta = self._labels(emitted, 1).unionByName(self._labels(context.filter("_last"), -1)).unionByName(self._labels(again, -1))
        delta = delta.groupBy("symbol", "anomaly_type").agg(F.sum("n").cast("long").alias("n"))

        by_day, last = self._tails(chain)
        waiting = tail.join(touched, ["symbol"], "left_anti")
        tables = [
            ("out", emitted, True), ("daytail", by_day, True), ("tail", last.unionByName(waiting), False), ("counts", delta, False),
        ]
        with ThreadPoolExecutor(len(tables)) as pool:
            list(pool.map(lambda t: self.ledger.write(t[0], t[1], batch, attempt, by_date=t[2]), tables))
        self.ledger.commit(batch, attempt)

    def _arrived(self, batch_df: DataFrame, tail: DataFrame) -> DataFrame:
        """The batch's lines with copies collapsed; a line whose copies straddle two batches continues their numbers."""
        new = series.collapse_copies(batch_df.select(*self.raw_cols), self.layout)
        offsets = tail.groupBy("src_file", "line_no").agg((F.max(series.REP) + 1).alias("_off"))
        number = F.col(series.REP) + F.coalesce(F.col("_off"), F.lit(0))
        new = new.join(offsets, ["src_file", "line_no"], "left").withColumn(series.REP, number).drop("_off")
        return new.withColumn("trade_date", F.to_date("timestamp"))

    def _with_context(self, new: DataFrame, context: DataFrame, touched: DataFrame, dates: list) -> DataFrame:
        """New rows with the earlier ones that decide their findings."""
        on_dates = self.ledger.read("daytail", self.daytail_schema).filter(F.col("trade_date").isin(dates))
        on_dates = newest(on_dates.join(touched, ["symbol"], "left_semi"), ["symbol", "trade_date"]).drop("batch")
        on_dates = on_dates.join(context.select(*ROW_KEY), ROW_KEY, "left_anti")
        no = F.lit(False)
        return (
            new.withColumns({"_new": F.lit(True), "_last": no, "_dup": no})
            .unionByName(context.drop("anomaly_code").withColumn("_new", no))
            .unionByName(on_dates.withColumns({"_new": no, "_last": no, "_dup": no}))
        )

    def _tails(self, chain: DataFrame) -> tuple[DataFrame, DataFrame]:
        """The rows that later batches look back to, with input prices: per (symbol, date), and per symbol.

        The row-number limit is applied per task before the shuffle, so each
        task sends at most that many rows per key.
        """
        newest_first = [F.col(c).desc() for c in ROW_KEY]
        of_day = Window.partitionBy("symbol", "trade_date")
        prices = {f"{leg}{p}": F.col(f"_in_{leg}{p}") for leg in self.kind.legs for p in ("open", "high", "low", "close")}
        rows = chain.withColumn("_k", F.row_number().over(of_day.orderBy(*newest_first)))
        rows = rows.filter(F.col("_k") <= self.date_context).withColumns(prices)
        by_day = rows.withColumn("_met", F.max("_new").over(of_day)).filter("_met")
        of_symbol = Window.partitionBy("symbol").orderBy(*newest_first)
        last = rows.withColumns({"_at": F.row_number().over(of_symbol), "_day": F.first("trade_date").over(of_symbol)})
        last = last.filter((F.col("_at") <= SYMBOL_CONTEXT) | (F.col("trade_date") == F.col("_day")))
        last = last.withColumn("_last", F.col("_at") == 1)
        return by_day.select(*self.daytail_schema.names), last.select(*self.tail_schema.names)

    @staticmethod
    def _labels(rows: DataFrame, sign: int) -> DataFrame:
        return rows.select(
            "symbol", F.explode(decode_mask(F.col("anomaly_code"))).alias("anomaly_type"),
            (F.col(series.WEIGHT) * sign).alias("n"),
        )

    # results ---------------------------------------------------------------
    def current_rows(self) -> DataFrame:
        """The validated rows as of the last committed batch, one per input row."""
        latest = self.ledger.latest("out", self.out_schema, ROW_KEY)
        latest = latest.drop("batch", "trade_date")
        return series.expand_copies(latest).select(*self.kind.columns)

    def current_counts(self) -> DataFrame:
        """Findings per (symbol, anomaly type) as of the last committed batch."""
        d = self.ledger.read("counts", self.counts_schema)
        agg = d.groupBy("symbol", "anomaly_type").agg(F.sum("n").cast("long").alias("n"))
        return agg.filter(F.col("n") > 0)


def run(
    spark: SparkSession,
    stream: DataFrame,
    validator: ValidationStream,
    checkpoint: str,
) -> None:
    """Process every available micro-batch of ``stream`` and stop."""
    query = (
        stream.writeStream.foreachBatch(validator.process)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
