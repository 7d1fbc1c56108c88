"""The anomaly bitmask carried by every spot, futures and option row.

Each rule sets one bit of an ``INT`` column ``anomaly_code``. Rows are never
dropped for being bad; consumers filter on the mask or decode it into labels.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Anomaly bits and their labels, in ascending bit order. The bit values are
# part of the stored data format, so they must never be renumbered.
BACKWARD_TIME = 1
DUPLICATE_TIME = 2
GAP_BEFORE = 4
OHLC_VIOLATION = 8
SPIKE_SMOOTHED = 16
WIDE_CALENDAR_SPREAD = 32
STALE_PRICE = 64
INVALID_CONTRACT = 128
PARITY_SPOT = 256
PARITY_FUTURES = 512
PARITY_OPTIONS = 1024
DELTA_SPOT = 2048
DELTA_FUTURES = 4096
DELTA_OPTIONS = 8192
MISPLACED_FILLED = 16384

ALL_BITS = [
    (BACKWARD_TIME, "backward_time"),
    (DUPLICATE_TIME, "duplicate_time"),
    (GAP_BEFORE, "gap_before"),
    (OHLC_VIOLATION, "ohlc_violation"),
    (SPIKE_SMOOTHED, "spike_smoothed"),
    (WIDE_CALENDAR_SPREAD, "wide_calendar_spread"),
    (STALE_PRICE, "stale_price"),
    (INVALID_CONTRACT, "invalid_contract"),
    (PARITY_SPOT, "parity_spot"),
    (PARITY_FUTURES, "parity_futures"),
    (PARITY_OPTIONS, "parity_options"),
    (DELTA_SPOT, "delta_spot"),
    (DELTA_FUTURES, "delta_futures"),
    (DELTA_OPTIONS, "delta_options"),
    (MISPLACED_FILLED, "misplaced_filled"),
]

# Bits that some rule sets by default. 128 and 1024 are opt-in rules, and
# 4096 and 8192 are declared without a rule, so they are not reported.
REPORTED_BITS = [
    (bit, name)
    for bit, name in ALL_BITS
    if bit not in (INVALID_CONTRACT, PARITY_OPTIONS, DELTA_FUTURES, DELTA_OPTIONS)
]


def bit_if(condition: Column, bit: int) -> Column:
    """``bit`` where ``condition`` is true, else 0; a null condition is false."""
    return F.when(condition, F.lit(bit)).otherwise(F.lit(0))


def mask_of(*flags: tuple[Column, int]) -> Column:
    """OR together ``(condition, bit)`` pairs into one INT mask."""
    out = F.lit(0)
    for condition, bit in flags:
        out = out.bitwiseOR(bit_if(condition, bit))
    return out.cast("int")


def has_bit(mask: Column, bit: int) -> Column:
    """True where ``mask`` has ``bit`` set; false for a null mask."""
    return F.coalesce(mask.bitwiseAND(F.lit(bit)) != 0, F.lit(False))


def _bits_literal(bits: list[tuple[int, str]]) -> Column:
    return F.array(
        *[F.struct(F.lit(b).alias("bit"), F.lit(n).alias("label")) for b, n in bits]
    )


def decode_mask(mask: Column, include_opt_in: bool = False) -> Column:
    """Labels of the set bits in ascending bit order, as ``ARRAY<STRING>``.

    A null or zero mask gives an empty array. Bits with no default rule are
    ignored unless ``include_opt_in`` is set.
    """
    bits = ALL_BITS if include_opt_in else REPORTED_BITS
    table = _bits_literal(bits)
    m = F.coalesce(mask, F.lit(0))
    chosen = F.filter(table, lambda e: m.bitwiseAND(e["bit"]) != 0)
    return F.transform(chosen, lambda e: e["label"])
