"""Arrival-ordered series that stay distributed, however large one series is.

Rules such as "earlier than the previous row to arrive" or "the mean of this
row and the two before it" need each series in arrival order (source file in
byte order, then line number). ``Window.partitionBy("symbol")`` would put a
whole symbol, which may be a third of all rows, into a single task. This module
keeps the work spread out:

1. ``collapse_copies``: exact copies of a line (same file and line number) are
   counted by a map-side pre-aggregated ``groupBy``. The first ``singles``
   copies stay as rows of weight 1; further copies become rows that each stand
   for up to ``copy_group`` identical copies. Window rules never look further
   back than ``singles`` rows, so they give every copy in a weighted row the
   same result as at row level.
2. ``with_position``: each remaining row gets a dense 0-based position in its
   series from prefix sums over fixed-size line blocks of each file. Only the
   block table (one row per block) is ordered per series.
3. ``chunk``: positions are cut into chunks of ``chunk_rows``; each chunk also
   receives copies of the ``before`` rows preceding it and the ``after`` rows
   following it, and the windows run per (series, chunk). Rows flagged
   ``_core`` are the chunk's own; the copies are dropped afterwards.
4. ``expand_copies``: weighted rows are exploded back to one row per copy.

Rules over arrival order alone need no positions. ``line_blocks`` keeps the lines
of a file together in blocks and sends each block only the few rows around it: the
last rows of every block are picked before any shuffle, and those small edges are
what is ordered per series. The full rows move once.
"""

from __future__ import annotations

from dataclasses import dataclass, replace
from typing import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

POS = "_pos"
CHUNK = "_chunk"
CORE = "_core"
REP = "_rep"
WEIGHT = "_w"


@dataclass(frozen=True)
class SeriesLayout:
    """Sizes that bound the work of one window partition.

    block_lines: lines of one file counted together when numbering rows.
    chunk_rows: rows of a series processed as one window partition.
    copy_group: most identical copies one weighted row stands for.
    singles: copies of a line kept as their own rows before weighting.
    """

    block_lines: int = 1 << 16
    chunk_rows: int = 1 << 16
    copy_group: int = 1 << 20
    singles: int = 6


DEFAULT_LAYOUT = SeriesLayout()


def looking_back(layout: SeriesLayout, rows: int) -> SeriesLayout:
    """The layout for window rules that look back ``rows`` rows: that many copies stay rows of their own."""
    return replace(layout, singles=max(layout.singles, rows))


def collapse_copies(df: DataFrame, layout: SeriesLayout = DEFAULT_LAYOUT) -> DataFrame:
    """Collapse exact copies into rows with a copy index ``_rep`` and weight ``_w``.

    Rows equal in every column are copies. The count is pre-aggregated on the
    map side, so a hot group of copies never travels as separate rows.
    """
    cols = df.columns
    counted = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("_n"))
    s, g = layout.singles, layout.copy_group
    n = F.col("_n")
    extra = F.greatest(n - F.lit(s), F.lit(0))
    last_rep = F.least(n, F.lit(s)) - F.lit(1) + F.ceil(extra / F.lit(g)).cast("long")
    reps = counted.withColumn(REP, F.explode(F.sequence(F.lit(0).cast("long"), last_rep)))
    weight = F.when(F.col(REP) < s, F.lit(1).cast("long")).otherwise(
        F.least(F.lit(g).cast("long"), n - F.lit(s) - (F.col(REP) - F.lit(s)) * F.lit(g))
    )
    return reps.withColumn(WEIGHT, weight).drop("_n")


def with_position(
    df: DataFrame,
    keys: Sequence[str],
    file_col: str = "src_file",
    line_col: str = "line_no",
    layout: SeriesLayout = DEFAULT_LAYOUT,
    pos_col: str = POS,
) -> DataFrame:
    """Add a dense 0-based position per series, in (file, line, copy) order."""
    blk = F.floor(F.col(line_col) / F.lit(layout.block_lines))
    return positioned(df, keys, {"_b0": F.col(file_col), "_b1": blk}, [line_col, REP], pos_col)


def with_time_position(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str = "timestamp",
    tie_cols: Sequence[str] = ("src_file", "line_no"),
    block_seconds: int = 3600,
    pos_col: str = POS,
) -> DataFrame:
    """Add a dense 0-based position per series in time order, ties by arrival."""
    blk = F.floor(F.unix_micros(F.col(time_col)) / F.lit(block_seconds * 1_000_000))
    return positioned(df, keys, {"_b0": blk}, [time_col, *tie_cols, REP], pos_col)


def positioned(
    df: DataFrame,
    keys: Sequence[str],
    blocks: dict[str, Column],
    order: Sequence[str],
    pos_col: str = POS,
    null_safe: bool = False,
) -> DataFrame:
    """Dense positions from prefix sums over ordered blocks.

    ``blocks`` maps helper names to block-key expressions whose lexicographic order
    agrees with ``order``, the total order of rows within a block. Only the
    small table of block counts is ordered per series; rows are numbered
    within their own block.

    Keys and block values must be non-null unless ``null_safe`` is set; plain
    equality lets the offset join reuse the partitioning of the numbering
    window instead of shuffling the rows again.
    """
    keys = list(keys)
    bnames = list(blocks)
    rows = df.select("*", *[e.alias(n) for n, e in blocks.items()])
    counts = rows.groupBy(*keys, *bnames).agg(F.count(F.lit(1)).alias("_bn"))
    earlier = (
        Window.partitionBy(*keys)
        .orderBy(*bnames)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    counts = counts.select(
        *keys, *bnames, F.coalesce(F.sum("_bn").over(earlier), F.lit(0)).alias("_boff")
    )
    in_block = Window.partitionBy(*keys, *bnames).orderBy(*order)
    rows = rows.withColumn("_rn", F.row_number().over(in_block))
    if null_safe:
        on = [rows[k].eqNullSafe(counts[k]) for k in keys + bnames]
        joined = rows.join(counts, on, "inner").select(*[rows[c] for c in rows.columns], counts["_boff"])
    else:
        joined = rows.join(counts, keys + bnames, "inner")
    out = joined.withColumn(pos_col, (F.col("_boff") + F.col("_rn") - F.lit(1)).cast("long"))
    return out.drop(*bnames, "_rn", "_boff")


def chunk(
    df: DataFrame,
    before: int,
    after: int,
    layout: SeriesLayout = DEFAULT_LAYOUT,
    pos_col: str = POS,
) -> DataFrame:
    """Assign chunks and copy the ``before``/``after`` neighbours into each chunk."""
    n = F.lit(layout.chunk_rows)
    pos = F.col(pos_col)
    home = F.floor(pos / n)
    lo = F.greatest(F.floor((pos - F.lit(after)) / n), F.lit(0))
    hi = F.floor((pos + F.lit(before)) / n)
    out = df.withColumn(CHUNK, F.explode(F.sequence(lo, hi)))
    return out.withColumn(CORE, F.col(CHUNK) == home)


def window(keys: Sequence[str], pos_col: str = POS) -> WindowSpec:
    """Window over one chunk of a series, in arrival order."""
    return Window.partitionBy(*keys, CHUNK).orderBy(pos_col)


def core_rows(df: DataFrame) -> DataFrame:
    """Keep each chunk's own rows and drop the chunk helper columns."""
    return df.filter(F.col(CORE)).drop(CHUNK, CORE)


BLOCK = ["_file", "_blk"]
ROLE = "_role"
OWN, SAME_DATE, NEXT_TO = 0, 1, 2  # a block's own rows, earlier ones of the same date, those right before and after


def line_blocks(
    df: DataFrame, keys: Sequence[str], own: DataFrame, same_date: int, before: int, next_value: str,
    layout: SeriesLayout = DEFAULT_LAYOUT,
) -> DataFrame:
    """Deal rows out in blocks of lines, each with copies of the neighbours that window rules look at.

    A block (columns ``BLOCK``) holds lines of one file of a series. To its own
    rows come, by ``ROLE``, the last ``same_date`` earlier rows of each of its
    dates, the ``before`` rows that arrived before it, and the row after it with
    no value but ``next_value``. ``df`` are collapsed rows; ``own`` are the same
    rows, or some of them, with any further columns.
    """
    order = ["src_file", "line_no", REP]
    homes = {
        "_file": F.col("src_file"), "_blk": F.floor(F.col("line_no") / F.lit(layout.block_lines)),
        "_date": F.to_date("timestamp"),
    }
    rows = df.withColumns(homes)
    latest = Window.partitionBy(*keys, *BLOCK, "_date").orderBy(*[F.col(c).desc() for c in order[1:]])
    edges = rows.withColumn("_k", F.row_number().over(latest)).filter(F.col("_k") <= max(same_date, before)).drop("_k")

    def earlier(series: list[str], count: int, role: int) -> DataFrame:
        w = Window.partitionBy(*series).orderBy(*order)
        opens = F.lag(F.struct(*BLOCK)).over(w).eqNullSafe(F.struct(*BLOCK))
        held = edges.withColumns({"_same": opens, "_held": F.collect_list(F.struct(*df.columns, "_date")).over(w.rowsBetween(-count, -1))})
        return held.filter(~F.col("_same")).select(*BLOCK, F.inline("_held"), F.lit(role).alias(ROLE))

    firsts = rows.groupBy(*keys, *BLOCK).agg(F.min_by(next_value, "line_no").alias(next_value), F.min("line_no").alias("line_no"))
    w = Window.partitionBy(*keys).orderBy(*BLOCK)
    after = firsts.select(
        *keys, F.col("_file").alias("src_file"), "line_no", F.lit(0).cast("long").alias(REP), next_value,
        *[F.lag(c).over(w).alias(c) for c in BLOCK], F.lit(NEXT_TO).alias(ROLE),
    ).filter(F.col("_file").isNotNull())
    whole = own.withColumns({**homes, ROLE: F.lit(OWN)})
    for part in (earlier([*keys, "_date"], same_date, SAME_DATE), earlier(list(keys), before, NEXT_TO), after):
        whole = whole.unionByName(part, allowMissingColumns=True)
    return whole.repartition(*keys, *BLOCK)


def expand_copies(df: DataFrame) -> DataFrame:
    """Explode weighted rows back to one row per copy and drop helpers."""
    out = df.withColumn("_copy", F.explode(F.sequence(F.lit(1).cast("long"), F.col(WEIGHT))))
    return out.drop("_copy", WEIGHT, REP)
