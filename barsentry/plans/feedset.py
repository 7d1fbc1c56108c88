"""The feeds of one folder and the frames derived from them.

A ``FeedSet`` builds each derived frame once per job, so that a job using
validated spot bars twice refers to one plan; Spark then reuses its shuffles
instead of computing them twice. Nothing is collected.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barsentry.functions import flags
from barsentry.operators import crossmarket as cm
from barsentry.operators import validation as val
from barsentry.operators.audits import chain_completeness
from barsentry.operators.series import DEFAULT_LAYOUT, REP, WEIGHT, SeriesLayout, expand_copies
from barsentry.session import configure
from barsentry.sources import feeds


@dataclass(frozen=True)
class OptionRules:
    """Findings on option rows that are stored only when asked for."""

    invalid_contracts: bool = False
    incomplete_chains: bool = False
    parity_outliers: bool = False


class FeedSet:
    """Raw feeds of a folder plus their validated and cross-checked forms."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        layout: SeriesLayout = DEFAULT_LAYOUT,
        rules: val.RepairRules = val.DEFAULT_RULES,
        parity: cm.ParityRules = cm.DEFAULT_PARITY,
        option_rules: OptionRules = OptionRules(),
        past=None,
    ):
        self.spark = configure(spark)
        self.folder = folder
        self.layout = layout
        self.rules = rules
        self.parity = parity
        self.option_rules = option_rules
        self.past = past  # rows carried over from earlier trade dates (plans.carried.Past)

    @classmethod
    def from_frames(cls, spark: SparkSession, frames: dict[str, DataFrame], **kwargs) -> "FeedSet":
        """A feed set over given raw frames (keys as the attribute names, e.g. spot_raw)."""
        fs = cls(spark, "", **kwargs)
        fs.__dict__.update(frames)
        return fs

    def from_date(self, since, past) -> "FeedSet":
        """The feeds from a trade date on, with what is carried over from before it."""
        dated = {n: self._since(getattr(self, n), since) for n in ("spot_raw", "futures_raw", "options_raw", "vix")}
        return FeedSet.from_frames(
            self.spark, dated | {"flows": self.flows}, layout=self.layout, rules=self.rules, parity=self.parity,
            option_rules=self.option_rules, past=past,
        )

    @staticmethod
    def _since(rows: DataFrame, since) -> DataFrame:
        return rows.filter(F.col("timestamp") >= F.lit(since).cast("timestamp"))

    def _validated(self, validate, raw: DataFrame, name: str) -> val.Validated:
        if self.past is None:
            return validate(raw, rules=self.rules, layout=self.layout)
        out = validate(raw, rules=self.rules, layout=self.layout, earlier=self.past.frames[name])
        out.reps = self._since(out.reps, self.past.since)
        return out

    def _deltas(self, reps: DataFrame, dataset: str, out: str) -> DataFrame:
        """Changes of ``close`` in time order."""
        if self.past is not None:
            reps = reps.unionByName(self.past.closes(dataset))
        d = cm.time_ordered_deltas(reps, "close", out=out)
        if self.past is not None:
            d = self._since(d, self.past.since)
        return expand_copies(d).select("symbol", "timestamp", out)

    # raw feeds -----------------------------------------------------------
    @cached_property
    def spot_raw(self) -> DataFrame:
        return feeds.spot_bars(self.spark, self.folder)

    @cached_property
    def futures_raw(self) -> DataFrame:
        return feeds.futures_bars(self.spark, self.folder)

    @cached_property
    def options_raw(self) -> DataFrame:
        return feeds.option_quotes(self.spark, self.folder)

    @cached_property
    def vix(self) -> DataFrame:
        return feeds.vix_ticks(self.spark, self.folder)

    @cached_property
    def flows(self) -> DataFrame:
        return feeds.flow_daily(self.spark, self.folder)

    @cached_property
    def calendar(self) -> DataFrame:
        return feeds.trading_calendar(self.spark, self.folder)

    @cached_property
    def requests(self) -> DataFrame:
        return feeds.lookup_requests(self.spark, self.folder)

    # single-feed validation ------------------------------------------------
    @cached_property
    def spot_validated(self) -> val.Validated:
        return self._validated(val.validate_spot, self.spot_raw, "carried_spot")

    @cached_property
    def futures_validated(self) -> val.Validated:
        return self._validated(val.validate_futures, self.futures_raw, "carried_futures")

    @cached_property
    def options_validated(self) -> DataFrame:
        return val.validate_options(self.options_raw)

    # cross-market checks ------------------------------------------------------
    @cached_property
    def pairs(self) -> DataFrame:
        return cm.synthetic_futures(self.options_validated)

    @cached_property
    def residuals(self) -> DataFrame:
        return cm.parity_residuals(
            self.spot_validated.rows, self.futures_validated.rows, self.pairs, self.vix, self.parity
        )

    @cached_property
    def delta_o(self) -> DataFrame:
        if self.past is None:
            return cm.synthetic_delta_median(self.pairs)
        pairs = self.pairs.unionByName(self.past.frames["carried_pairs"])
        return self._since(cm.synthetic_delta_median(pairs), self.past.since)

    @cached_property
    def spot_deltas(self) -> DataFrame:
        reps = self.spot_validated.reps.select("symbol", "timestamp", "close", "src_file", "line_no", REP, WEIGHT)
        return self._deltas(reps, "spot", "delta_s")

    @cached_property
    def futures_deltas(self) -> DataFrame:
        close = F.col("near_month_close").alias("close")
        reps = self.futures_validated.reps.select("symbol", "timestamp", close, "src_file", "line_no", REP, WEIGHT)
        return self._deltas(reps, "futures", "delta_f")

    @cached_property
    def classified(self) -> DataFrame:
        return cm.spike_classification(self.spot_deltas, self.futures_deltas, self.delta_o, self.parity)

    @cached_property
    def triangulation(self) -> DataFrame:
        return cm.triangulation_flags(self.residuals, self.classified)

    @cached_property
    def spot_final(self) -> DataFrame:
        """Validated spot rows with the cross-market bits ORed in."""
        return cm.apply_spot_flags(self.spot_validated.rows, self.triangulation)

    @cached_property
    def futures_final(self) -> DataFrame:
        """Validated wide futures rows with the cross-market bit ORed in."""
        return cm.apply_futures_flags(self.futures_validated.rows, self.triangulation)

    @cached_property
    def options_final(self) -> DataFrame:
        """Validated option rows with the bits of the rules that are switched on."""
        rows, on = self.options_validated, self.option_rules
        if on.invalid_contracts:
            rows = cm.with_bit(rows, val.invalid_contract(F.col("strike"), F.col("side")), flags.INVALID_CONTRACT)
        if on.incomplete_chains:
            rows = cm.flag_strikes(rows, chain_completeness(self.options_validated), F.lit(True), flags.INVALID_CONTRACT)
        if on.parity_outliers:
            traded = F.col("side").isin("CE", "PE")
            rows = cm.flag_strikes(rows, cm.parity_options_outliers(self.residuals), traded, flags.PARITY_OPTIONS)
        return rows

    # raw-price analyses -----------------------------------------------------
    @cached_property
    def basis_pairs(self) -> DataFrame:
        return cm.basis_pairs(self.spot_raw, self.futures_raw)
