"""Single-feed validation and repair of spot, futures and option bars.

Spot and futures bars are validated as one series per symbol in arrival
order, across days. Every row is kept; rules OR bits into ``anomaly_code``:

- 1 ``backward_time``: earlier than the previous row to arrive.
- 2 ``duplicate_time``: another row of the symbol has the same timestamp.
- 4 ``gap_before``: more than 60 s after the previous row of the same date.
- 8 ``ohlc_violation``: low above high, or a price outside [low, high].
- 32 ``wide_calendar_spread`` (futures): near and next-month closes over 5% apart.
- 64 ``stale_price`` (futures): five same-date rows running with an unchanged
  near close while volume trades.

Then two repairs run in order, each keeping the replaced values in an audit:

- 16384 ``misplaced_filled``: a move over 1% that reverses by over 1% on the
  next row takes the previous row's input prices.
- 16 ``spike_smoothed``: on those values, a range or a move over 1% takes the
  mean of this row and up to two before.

Options get only the range rule; nothing is repaired.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from barsentry.functions import flags
from barsentry.functions.arith import ieee_div, is_true, seconds_between
from barsentry.operators import series
from barsentry.operators.series import DEFAULT_LAYOUT, SeriesLayout
from barsentry.sources.feeds import option_expiry

PRICES = ("open", "high", "low", "close")
SPOT_LEGS = ("",)
FUTURES_LEGS = ("near_month_", "mid_month_")


@dataclass(frozen=True)
class RepairRules:
    """Thresholds of the single-feed rules."""

    move: float = 0.01  # misplaced and spike return threshold
    range_: float = 0.01  # spike high-low range threshold
    gap_seconds: float = 60.0
    spread: float = 0.05  # calendar spread threshold
    stale_rows: int = 5


DEFAULT_RULES = RepairRules()
LOOK_BACK = 3  # rows before a row that decide its repair


@dataclass
class Validated:
    """Result of validating one feed.

    ``reps`` is the collapsed, repaired series (copies weighted); ``rows`` and
    ``audit`` expand it to one row per input row and per captured repair.
    Persist or checkpoint ``reps`` when both outputs are used.
    """

    reps: DataFrame
    columns: list[str]
    audit_columns: list[str]

    @property
    def rows(self) -> DataFrame:
        return series.expand_copies(self.reps.select(*self.columns, series.REP, series.WEIGHT))

    @property
    def audit(self) -> DataFrame:
        return _audit_rows(self.reps, self.audit_columns)


def ohlc_violation(
    o: Column | None, h: Column, low: Column, c: Column, check_open: bool = True,
    check_positive: bool = False,
) -> Column:
    """Low above high, or close (and open) outside [low, high]; nulls are false."""
    bad = is_true(low > h) | is_true(c < low) | is_true(c > h)
    if check_open and o is not None:
        bad = bad | is_true(o < low) | is_true(o > h)
    if check_positive:
        bad = bad | is_true(low <= 0)
    return bad


def calendar_spread(near_close: Column, mid_close: Column, threshold: float = 0.05) -> Column:
    """``|near - mid| / near > threshold``; false when near is 0 or null."""
    ratio = F.try_divide(F.abs(near_close - mid_close), near_close)
    return is_true(ratio > F.lit(threshold))


def _price_cols(legs: Sequence[str]) -> list[str]:
    return [f"{leg}{p}" for leg in legs for p in PRICES]


def _duplicate_times(reps: DataFrame, keys: list[str]) -> DataFrame:
    """Timestamps held by more than one row of a series (copies included)."""
    counts = reps.groupBy(*keys, "timestamp").agg(F.sum(series.WEIGHT).alias("_tn"))
    return counts.filter(F.col("_tn") > 1).select(*keys, "timestamp")


def _date_flags(df: DataFrame, w: WindowSpec, stale_leg: str | None, rules: RepairRules) -> DataFrame:
    """``_gap`` and ``_stale`` over a window of same-date rows in arrival order."""
    prev_ts = F.lag("timestamp").over(w)
    df = df.withColumn("_gap", is_true(seconds_between(F.col("timestamp"), prev_ts) > rules.gap_seconds))
    if stale_leg is not None:
        close = F.col(f"{stale_leg}close")
        unchanged = is_true(close == F.lag(close).over(w)) & is_true(F.col(f"{stale_leg}volume") > 0)
        df = df.withColumn("_eq", unchanged.cast("int"))
        run = F.sum("_eq").over(w.rowsBetween(-(rules.stale_rows - 1), 0))
        return df.withColumn("_stale", is_true(run >= rules.stale_rows)).drop("_eq")
    return df.withColumn("_stale", F.lit(False))


def with_duplicate_flags(flagged: DataFrame, reps: DataFrame, keys: list[str]) -> DataFrame:
    """Add ``_dup``: the row's timestamp is held by more than one row of its series.

    The null-safe join adds no filter on either side, so that both can read the
    same shuffled rows. Rows without a series or time still match nothing.
    """
    at = [*keys, "timestamp"]
    given = F.lit(True)
    for c in at:
        given = given & F.col(c).isNotNull()
    times = _duplicate_times(reps, keys).select(*[F.col(c).alias(f"_of_{c}") for c in at], F.when(given, True).alias("_dup"))
    met = flagged.join(times, [flagged[c].eqNullSafe(times[f"_of_{c}"]) for c in at], "left")
    return met.drop(*[f"_of_{c}" for c in at])


@dataclass(frozen=True)
class FeedKind:
    """How one bar feed is validated."""

    name: str
    columns: tuple[str, ...]
    legs: tuple[str, ...]
    test_leg: str
    check_open: bool
    stale_leg: str | None
    spread: bool


def _repair_chain(
    reps: DataFrame,
    keys: list[str],
    kind: "FeedKind",
    rules: RepairRules,
    layout: SeriesLayout,
) -> DataFrame:
    """Flag and repair one feed's collapsed series; adds audit helper columns.

    Full rows are shuffled three times: to collapse copies, to meet the repeated
    timestamps, and into blocks of lines.
    """
    return repair_chain(reps, with_duplicate_flags(reps, reps, keys), keys, kind, rules, layout)


def repair_chain(
    reps: DataFrame,
    own: DataFrame,
    keys: list[str],
    kind: "FeedKind",
    rules: RepairRules = DEFAULT_RULES,
    layout: SeriesLayout = DEFAULT_LAYOUT,
) -> DataFrame:
    """Flag and repair collapsed rows whose repeated times are known.

    ``own`` are the rows ``reps`` with ``_dup`` and any further columns, which
    are kept. Adds the input prices (``_in_*``), the step-one prices (``_mp_*``)
    and the masks before each repair.
    """
    blocks = series.line_blocks(reps, keys, own, rules.stale_rows, LOOK_BACK, f"{kind.test_leg}close", layout)
    at = [*keys, *series.BLOCK]
    role = F.col(series.ROLE)
    arrival = ["src_file", "line_no", series.REP]
    by_date = Window.partitionBy(*at, "_date", role == series.NEXT_TO).orderBy(*arrival)
    df = _date_flags(blocks, by_date, kind.stale_leg, rules).filter(role != series.SAME_DATE)
    df = _series_rules(df, Window.partitionBy(*at).orderBy(*arrival), kind, rules)
    return _with_masks(df.filter(role == series.OWN).drop(*series.BLOCK, "_date", series.ROLE))


def _series_rules(df: DataFrame, w: WindowSpec, kind: "FeedKind", rules: RepairRules) -> DataFrame:
    """The rules and repairs over a window that holds three rows before each row in question and one after."""
    legs, test_leg, check_open = kind.legs, kind.test_leg, kind.check_open
    extra_bits = []
    if kind.spread:
        spread = calendar_spread(F.col("near_month_close"), F.col("mid_month_close"), rules.spread)
        extra_bits.append((spread, flags.WIDE_CALENDAR_SPREAD))
    ohlc = None
    for leg in legs:
        o = F.col(f"{leg}open") if check_open else None
        bad = ohlc_violation(o, F.col(f"{leg}high"), F.col(f"{leg}low"), F.col(f"{leg}close"), check_open)
        ohlc = bad if ohlc is None else (ohlc | bad)

    base = [
        (F.col("timestamp") < F.lag("timestamp").over(w), flags.BACKWARD_TIME),
        (F.col("_dup"), flags.DUPLICATE_TIME),
        (F.col("_gap"), flags.GAP_BEFORE),
        (ohlc, flags.OHLC_VIOLATION),
    ] + extra_bits + [(F.col("_stale"), flags.STALE_PRICE)]
    df = df.withColumn("_m0", flags.mask_of(*base))

    c = F.col(f"{test_leg}close")
    r1 = ieee_div(c, F.lag(c).over(w)) - F.lit(1.0)
    r2 = ieee_div(F.lead(c).over(w) - c, c)
    m = F.lit(rules.move)
    misplaced = is_true((r1 > m) & (r2 < -m)) | is_true((r1 < -m) & (r2 > m))
    df = df.withColumn("_misplaced", misplaced)
    prices = _price_cols(legs)
    # All prices are replaced in one projection so none sees another's new value.
    df = df.select(
        *[F.col(x) for x in df.columns if x not in prices],
        *[F.col(p).alias(f"_in_{p}") for p in prices],
        *[
            F.when(F.col("_misplaced"), F.lag(p).over(w)).otherwise(F.col(p)).alias(p)
            for p in prices
        ],
    )

    h1, l1, c1 = (F.col(f"{test_leg}{p}") for p in ("high", "low", "close"))
    wide = F.when(l1 != 0, ieee_div(h1 - l1, l1) > F.lit(rules.range_))
    jump = F.abs(ieee_div(c1, F.lag(c1).over(w)) - F.lit(1.0)) > F.lit(rules.move)
    df = df.withColumn("_spike", is_true(wide) | is_true(jump))
    trailing = w.rowsBetween(-2, 0)
    df = df.select(
        *[F.col(x) for x in df.columns if x not in prices],
        *[F.col(p).alias(f"_mp_{p}") for p in prices],
        *[
            F.when(F.col("_spike"), F.avg(p).over(trailing)).otherwise(F.col(p)).alias(p)
            for p in prices
        ],
    )
    return df


def _with_masks(df: DataFrame) -> DataFrame:
    m1 = F.col("_m0").bitwiseOR(flags.bit_if(F.col("_misplaced"), flags.MISPLACED_FILLED))
    df = df.withColumn("_m1", m1.cast("int"))
    m2 = F.col("_m1").bitwiseOR(flags.bit_if(F.col("_spike"), flags.SPIKE_SMOOTHED))
    return df.withColumn("anomaly_code", m2.cast("int"))


def _audit_rows(reps: DataFrame, columns: list[str]) -> DataFrame:
    """Pre-repair captures: misplaced rows with input prices, spikes with step-one prices."""
    price_cols = set(_price_cols(("", *FUTURES_LEGS)))

    def capture(flag: str, prefix: str, mask: str, reason: str) -> DataFrame:
        sel = [F.col(f"{prefix}{c}").alias(c) if c in price_cols else F.col(c) for c in columns]
        return reps.filter(F.col(flag)).select(
            *sel,
            F.col(mask).alias("anomaly_code"),
            F.lit(reason).alias("deleted_reason"),
            series.REP,
            series.WEIGHT,
        )

    misplaced = capture("_misplaced", "_in_", "_m0", "misplaced_filled")
    spikes = capture("_spike", "_mp_", "_m1", "spike_smoothed")
    return series.expand_copies(misplaced.unionByName(spikes))


SPOT_COLUMNS = [
    "symbol", "timestamp", "open", "high", "low", "close", "volume", "src_file", "line_no",
    "anomaly_code",
]

FUTURES_COLUMNS = [
    "symbol", "timestamp",
    "near_month_expiry", "near_month_open", "near_month_high", "near_month_low",
    "near_month_close", "near_month_volume",
    "mid_month_expiry", "mid_month_open", "mid_month_high", "mid_month_low",
    "mid_month_close", "mid_month_volume",
    "src_file", "line_no", "anomaly_code",
]


SPOT_KIND = FeedKind("spot", tuple(SPOT_COLUMNS), SPOT_LEGS, "", True, None, False)
FUTURES_KIND = FeedKind(
    "futures", tuple(FUTURES_COLUMNS), FUTURES_LEGS, "near_month_", False, "near_month_", True
)


def validate_spot(
    bars: DataFrame,
    keys: Sequence[str] = ("symbol",),
    rules: RepairRules = DEFAULT_RULES,
    layout: SeriesLayout = DEFAULT_LAYOUT,
    earlier: DataFrame | None = None,
) -> Validated:
    """Flag and repair spot bars; one output row per input row.

    ``earlier`` are collapsed rows that arrived before; they are validated along.
    """
    keys = list(keys)
    cols = [c for c in SPOT_COLUMNS if c != "anomaly_code"]
    layout = series.looking_back(layout, rules.stale_rows)
    reps = series.collapse_copies(bars.select(*cols), layout)
    if earlier is not None:
        reps = reps.unionByName(earlier)
    out = _repair_chain(reps, keys, SPOT_KIND, rules, layout)
    return Validated(out, SPOT_COLUMNS, cols)


def validate_futures(
    bars: DataFrame,
    keys: Sequence[str] = ("symbol",),
    rules: RepairRules = DEFAULT_RULES,
    layout: SeriesLayout = DEFAULT_LAYOUT,
    earlier: DataFrame | None = None,
) -> Validated:
    """Flag and repair wide futures bars on the near leg; both legs are replaced.

    ``earlier`` are collapsed rows that arrived before; they are validated along.
    """
    keys = list(keys)
    cols = [c for c in FUTURES_COLUMNS if c != "anomaly_code"]
    layout = series.looking_back(layout, rules.stale_rows)
    reps = series.collapse_copies(bars.select(*cols), layout)
    if earlier is not None:
        reps = reps.unionByName(earlier)
    out = _repair_chain(reps, keys, FUTURES_KIND, rules, layout)
    return Validated(out, FUTURES_COLUMNS, cols)


OPTION_COLUMNS = [
    "symbol", "timestamp", "strike", "side", "open", "high", "low", "close", "volume", "oi",
    "iv", "expiry", "src_file", "line_no", "anomaly_code",
]


def invalid_contract(strike: Column, side: Column) -> Column:
    """A non-positive strike or a side other than exactly CE or PE."""
    return is_true(strike <= 0) | ~F.coalesce(side.isin("CE", "PE"), F.lit(False))


def validate_options(quotes: DataFrame, flag_invalid_contracts: bool = False) -> DataFrame:
    """Range check on option bars, with expiry taken from the chain file name.

    Bit 8 when low > high or close outside [low, high]. With
    ``flag_invalid_contracts`` also bit 128 for rows naming no valid contract.
    Rows are independent, so this is a single narrow projection.
    """
    bad = ohlc_violation(None, F.col("high"), F.col("low"), F.col("close"), check_open=False)
    bits = [(bad, flags.OHLC_VIOLATION)]
    if flag_invalid_contracts:
        bits.append((invalid_contract(F.col("strike"), F.col("side")), flags.INVALID_CONTRACT))
    out = quotes.withColumn("expiry", option_expiry(F.col("src_file")))
    out = out.withColumn("anomaly_code", flags.mask_of(*bits))
    return out.select(*OPTION_COLUMNS)
