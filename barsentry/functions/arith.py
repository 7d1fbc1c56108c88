"""Null- and zero-safe arithmetic used by the price rules.

Spark runs in ANSI mode, where dividing by zero raises. The price rules want
IEEE behaviour instead: a move away from a zero price is an infinite return
(and so counts as a large move), while 0/0 is undefined (null).
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F


def ieee_div(num: Column, den: Column) -> Column:
    """``num / den`` in double; x/0 is signed infinity, 0/0 and nulls are null."""
    num = num.cast("double")
    den = den.cast("double")
    return (
        F.when(num.isNull() | den.isNull(), F.lit(None).cast("double"))
        .when(
            den == 0,
            F.when(num > 0, F.lit(float("inf")))
            .when(num < 0, F.lit(float("-inf")))
            .otherwise(F.lit(None)),
        )
        .otherwise(num / den)
    )


def is_true(condition: Column) -> Column:
    """Treat a null predicate as false."""
    return F.coalesce(condition, F.lit(False))


def nan_to_null(c: Column) -> Column:
    """Turn a floating NaN into null, so comparisons on it are false."""
    return F.when(F.isnan(c), F.lit(None)).otherwise(c)


def seconds_between(later: Column, earlier: Column) -> Column:
    """Exact seconds from ``earlier`` to ``later`` as a double."""
    return (F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(1_000_000.0)


def normal_density(x: Column) -> Column:
    """Density of the standard normal distribution."""
    return F.exp(-x * x / 2) / math.sqrt(2 * math.pi)


def normal_cdf(x: Column) -> Column:
    """The standard normal distribution, exact to 1e-7 (Abramowitz and Stegun, formula 26.2.17)."""
    k = 1 / (1 + 0.2316419 * F.abs(x))
    tail = F.lit(0.0)
    for b in (1.330274429, -1.821255978, 1.781477937, -0.356563782, 0.319381530):
        tail = (tail + b) * k
    tail = tail * normal_density(x)
    return F.when(x < 0, tail).otherwise(1 - tail)
