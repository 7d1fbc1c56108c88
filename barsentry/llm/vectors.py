"""Near-duplicate vectors by p-stable hashing.

A vector is scaled to length one and projected onto random directions. Each
projection is cut into steps; several steps together name a bucket. The more
vectors there are, the more steps name one, so that unrelated vectors seldom
meet, and the more tables of buckets there are, so that a pair at the wanted
cosine meets at least once with a probability of 0.995, closer pairs almost
surely. Vectors that meet are compared exactly. A large bucket is cut into
blocks, and each pair of blocks is compared on its own, so that no task has to
hold more than two blocks of it.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from math import ceil, erf, exp, log, pi, sqrt
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barsentry.llm.batches import bounded_batches, durable, whole_keys
from barsentry.llm.components import LocalComponents, connected_components
from barsentry.session import stored

MIN_COSINE = 0.9
MISSED = 0.005  # chance that a pair at the least cosine never meets
STRANGERS = 128  # unrelated vectors that a vector may meet in a table
STEP_WIDTH = 2.0
SEED = 42
BLOCK_ROWS = 1 << 14
TILE = 1024


class Hashing(NamedTuple):
    """How many tables of buckets there are, and how many steps name a bucket."""

    tables: int
    steps: int


def same_step(cosine: float) -> float:
    """The chance that two vectors of length one fall into the same step of a random projection."""
    wide = STEP_WIDTH / sqrt(2 - 2 * cosine)
    return erf(wide / sqrt(2)) - 2 / (sqrt(2 * pi) * wide) * (1 - exp(-wide * wide / 2))


def hashing_for(count: int, min_cosine: float = MIN_COSINE) -> Hashing:
    """The tables and steps for ``count`` vectors.

    Tables grow as a small power of the count (0.27 at a cosine of 0.9), and so
    do the comparisons of each vector.
    """
    steps = max(1, ceil(log(max(1, count / STRANGERS)) / -log(same_step(0))))
    met = same_step(min(min_cosine, 1 - 1e-9)) ** steps
    return Hashing(ceil(log(MISSED) / log(1 - met)), steps)


@lru_cache(maxsize=8)
def _directions(size: int, tables: int, steps: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    draw = np.random.default_rng([SEED, size, tables, steps])
    across = draw.normal(size=(size, tables * steps))
    shift = draw.uniform(0, STEP_WIDTH, tables * steps)
    return across, shift, draw.integers(1, 1 << 62, steps) | 1


def unit_vectors(rows: np.ndarray) -> np.ndarray:
    """Rows scaled to length one in double precision."""
    rows = rows.astype(np.float64)
    rows /= np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.sqrt(np.square(rows).sum(axis=1, keepdims=True))


def bucket_names(units: np.ndarray, hashing: Hashing) -> np.ndarray:
    """The bucket of each vector in each table."""
    tables, steps = hashing
    across, shift, mix = _directions(units.shape[1], tables, steps)
    cells = np.floor((units @ across + shift) / STEP_WIDTH).astype(np.int64)
    with np.errstate(over="ignore"):
        names = (cells.reshape(len(units), tables, steps) * mix).sum(axis=2)
    return (names ^ (names >> 32)).astype(np.int32)


def _bucket_links(table: pa.Table, min_cosine: float) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For whole pairs of blocks: nodes, how many vectors each newly links with, and a node it is connected to.

    A block paired with itself is compared within, two blocks only with each
    other; the rows of the first come first. A pair of vectors that shares several buckets counts in the first table only.
    """
    node, copies, number, size, one, two, block = (
        table[c].to_numpy() for c in ("node", "copies", "tbl", "size", "one", "two", "block")
    )
    # each row has the names of its buckets up to the one it is compared in
    names = table["names"].combine_chunks().flatten().to_numpy()
    named = np.r_[0, np.cumsum(number.astype(np.int64) + 1)]
    bucket = names[named[1:] - 1]
    offsets = np.r_[0, np.cumsum(size)]
    flat = table["embedding"].combine_chunks().flatten().to_numpy().astype(np.float64)
    flat /= np.repeat(np.maximum.reduceat(np.abs(flat), offsets[:-1]), size)
    flat /= np.repeat(np.sqrt(np.add.reduceat(np.square(flat), offsets[:-1])), size)
    new = (np.diff(number) != 0) | (np.diff(bucket) != 0) | (np.diff(size) != 0) | (np.diff(one) != 0) | (np.diff(two) != 0)
    edges = np.r_[0, np.flatnonzero(new) + 1, len(node)]
    for a, b in zip(edges[:-1], edges[1:], strict=True):
        if b - a < 2:
            continue
        units = flat[offsets[a] : offsets[b]].reshape(b - a, -1)
        earlier = names[named[a] : named[b]].reshape(b - a, -1)[:, :-1]
        links, groups = None, None
        within = one[a] == two[a]
        end = b - a if within else np.count_nonzero(block[a:b] == one[a])
        for i in range(0, end, TILE):
            for j in range(i if within else end, b - a, TILE):
                near = units[i : min(i + TILE, end)] @ units[j : j + TILE].T >= min_cosine
                if i == j and np.count_nonzero(near) <= len(near):
                    continue  # each vector is near itself only
                x, y = np.nonzero(near)
                x, y = x + i, y + j
                x, y = x[x < y], y[x < y]
                if len(x):
                    if groups is None:
                        links, groups = np.zeros(b - a, np.int64), LocalComponents(b - a)
                    groups.link(x, y)
                    first = ~(earlier[x] == earlier[y]).any(axis=1)
                    np.add.at(links, x[first], copies[a + y[first]])
                    np.add.at(links, y[first], copies[a + x[first]])
        if groups is None:
            continue
        some = np.flatnonzero((links > 0) | (groups.root != np.arange(b - a)))
        yield node[a + some], links[some], node[a + groups.root[some]]


def _named(distinct: DataFrame, hashing: Hashing) -> DataFrame:
    """Distinct vectors with their size and the names of their buckets."""

    def name(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = batch["embedding"]
            sizes = np.diff(vectors.offsets.to_numpy())
            flat, ends = vectors.flatten().to_numpy(), np.cumsum(sizes)
            names = np.zeros((len(batch), hashing.tables), np.int32)
            for size in np.unique(sizes):
                rows = np.flatnonzero(sizes == size)
                places = ends[rows, None] - size + np.arange(size)
                names[rows] = bucket_names(unit_vectors(flat[places]), hashing)
            arrays = [batch["node"], batch["copies"], vectors, pa.array(sizes.astype(np.int32)), pa.array(list(names), pa.list_(pa.int32()))]
            yield pa.RecordBatch.from_arrays(arrays, names=["node", "copies", "embedding", "size", "names"])

    kind = distinct.schema["embedding"].dataType.simpleString()
    return bounded_batches(distinct).select("node", "copies", "embedding").mapInArrow(
        name, f"node long, copies long, embedding {kind}, size int, names array<int>"
    )


def _dealt(named: DataFrame, block_rows: int) -> DataFrame:
    """One row for each pair of blocks that a vector has to be compared in: ``tbl, bucket, size, one, two, block``.

    Buckets of up to ``block_rows`` vectors are one block, paired with itself.
    """
    keys = ["tbl", "bucket", "size"]
    met = named.select("*", F.posexplode("names").alias("tbl", "bucket"))
    large = met.groupBy(keys).count().filter(F.col("count") > block_rows)
    # a stored table has a known size, by which Spark picks the way to join it
    blocks = stored(large.select(*keys, F.ceil(F.col("count") / block_rows).cast("int").alias("blocks")))
    dealt = met.join(blocks, keys, "left").withColumn("blocks", F.coalesce("blocks", F.lit(1)))
    dealt = dealt.withColumn("block", F.pmod(F.xxhash64("node"), "blocks").cast("int"))
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other")
    return dealt.select("node", "copies", "embedding", "names", *keys, "block", other).select(
        "node", "copies", "embedding", "size", F.slice("names", F.lit(1), F.col("tbl") + 1).alias("names"), "tbl", "bucket",
        F.least("block", "other").alias("one"), F.greatest("block", "other").alias("two"), "block",
    )


def _distinct_links(distinct: DataFrame, min_cosine: float, block_rows: int) -> DataFrame:
    """``node, links, other`` for distinct vectors with ``node``, ``copies`` and ``embedding``."""
    keys = ("tbl", "bucket", "size", "one", "two")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_keys(batches, keys, 2 * block_rows):
            for node, links, other in _bucket_links(table, min_cosine):
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in (node, links, other)], names=["node", "links", "other"])

    rows = _dealt(stored(_named(distinct, hashing_for(distinct.count(), min_cosine))), block_rows)
    return rows.repartition(*keys).sortWithinPartitions(*keys, "block").mapInArrow(compare, "node long, links long, other long")


def near_duplicates(
    vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", min_cosine: float = MIN_COSINE,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Link vectors with a cosine of at least ``min_cosine`` and group what is linked.

    Returns one row per input row: ``vec_id``, ``n_links`` (other vectors linked
    directly), ``component_id`` (the smallest id of the group) and ``kept`` (the
    row names its group). Vectors that are null, empty or zero, or that hold a
    null or non-finite component, link with nothing, and neither do vectors of
    different sizes. Repeated rows are copies of each other and keep their id;
    a null id is never the name of a group with other ids. The result does not
    depend on ``block_rows``, the size of the blocks that large buckets are cut into.
    """
    rows = vectors.select(vectors[id_col].cast("long").alias("vec_id"), vectors[vector_col].alias("embedding"))
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    usable = F.coalesce(finite & F.exists("embedding", lambda x: x != 0), F.lit(False))
    sound = rows.filter(usable)
    copies = sound.groupBy("embedding").agg(F.min("vec_id").alias("least_id"), F.count(F.lit(1)).alias("copies"))
    distinct = durable(copies.withColumn("node", F.monotonically_increasing_id()))
    found = durable(_distinct_links(distinct, min_cosine, block_rows))
    links = found.groupBy("node").agg(F.sum("links").alias("links"))
    roots = connected_components(found.select("node", "other"))
    grouped = distinct.join(links, "node", "left").join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    names = grouped.groupBy("root").agg(F.min("least_id").alias("component_id"))
    labels = grouped.join(names, "root").select(
        "embedding", "component_id", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links")
    )
    linked = sound.join(labels, "embedding").select("vec_id", "n_links", "component_id")
    alone = rows.filter(~usable).select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    return linked.unionByName(alone).withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))
