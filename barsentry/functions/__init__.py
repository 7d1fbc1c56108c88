"""Column-level building blocks: the anomaly mask and safe arithmetic."""

from barsentry.functions.arith import (
    ieee_div,
    is_true,
    nan_to_null,
    seconds_between,
)
from barsentry.functions.flags import (
    ALL_BITS,
    REPORTED_BITS,
    bit_if,
    decode_mask,
    has_bit,
    mask_of,
)

__all__ = [
    "ALL_BITS",
    "REPORTED_BITS",
    "bit_if",
    "decode_mask",
    "has_bit",
    "ieee_div",
    "is_true",
    "mask_of",
    "nan_to_null",
    "seconds_between",
]
