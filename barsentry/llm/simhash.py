"""Near-duplicate documents by SimHash fingerprints and pigeonhole blocks.

A fingerprint of 64 bits is cut into six blocks. Two fingerprints that differ in
at most three bits agree on at least three whole blocks, so every close pair
meets under one of the twenty choices of three blocks. Fingerprints that meet
are compared bit by bit. Equal fingerprints are joined first, and what a task
reports are the links that hold its groups together, never all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barsentry.llm.batches import durable, id_and_text, rows_to_batches, utf8, whole_keys
from barsentry.llm.components import LocalComponents, connected_components

SHINGLE_WORDS = 3
MAX_BITS = 3
SEED = 42
SPARE_BLOCKS = 3  # blocks beside those that differing bits can spoil
RUN_ROWS = 1 << 20  # rows of whole keys compared at a time

_BIT_CHUNK = 1 << 15


def fingerprint(text: bytes, words: int = SHINGLE_WORDS) -> int:
    """The SimHash of a text: a bit is set if over half of its shingles' hashes have it.

    Letters A-Z count as lower case and words end at ASCII white space. A text
    with fewer words is one shingle; one without words has fingerprint zero.
    """
    found = text.lower().split()
    if not found:
        return 0
    parts = zip(*(found[i:] for i in range(words)), strict=False) if len(found) >= words else [found]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(s, SEED) for s in map(b" ".join, parts)], dtype="<u8")
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), _BIT_CHUNK):
        some = hashes[at : at + _BIT_CHUNK]
        ones += np.unpackbits(some.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(hashes), bitorder="little").tobytes(), "little")


def fingerprints(docs: DataFrame, id_col: str, text_col: str, words: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id`` and ``bits``, the fingerprint as a signed long, of every row."""
    schema = pa.schema([("doc_id", pa.int64()), ("bits", pa.int64())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = np.array([fingerprint(t, words) for t in utf8(batch["text"])], dtype=np.uint64)
            yield pa.RecordBatch.from_arrays([batch["id"], pa.array(bits.view(np.int64))], schema=schema)

    return id_and_text(docs, id_col, text_col).mapInArrow(run, "doc_id long, bits long")


def block_masks(max_bits: int = MAX_BITS) -> list[int]:
    """For each choice of blocks that close fingerprints may agree on, a mask of their bits."""
    blocks = max_bits + SPARE_BLOCKS
    edges = [64 * i // blocks for i in range(blocks + 1)]
    masks = [((1 << b) - 1) ^ ((1 << a) - 1) for a, b in zip(edges, edges[1:], strict=False)]
    return [sum(some) for some in combinations(masks, SPARE_BLOCKS)]


def _close_links(choice: np.ndarray, key: np.ndarray, bits: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect all fingerprints within reach of each other, among rows sorted by key.

    Rows are compared with those 1, 2, 3 ... places further down under the same
    key. A key whose rows are all connected already needs no more comparisons.
    """
    nodes, number = np.unique(bits, return_inverse=True)
    groups = LocalComponents(len(nodes))
    new = np.r_[True, (choice[1:] != choice[:-1]) | (key[1:] != key[:-1])]
    starts = np.flatnonzero(new)
    ends = np.repeat(np.r_[starts[1:], len(bits)], np.diff(np.r_[starts, len(bits)]))
    run = np.cumsum(new) - 1
    rows, step = np.arange(len(bits)), 1
    while len(rows := rows[rows + step < ends[rows]]):
        near = np.bitwise_count(bits[rows] ^ bits[rows + step]) <= max_bits
        if near.any():
            groups.link(number[rows[near]], number[rows[near] + step])
            root = groups.root[number]
            whole = np.minimum.reduceat(root, starts) == np.maximum.reduceat(root, starts)
            rows = rows[~whole[run[rows]]]
        step += 1
    tied = np.flatnonzero(groups.root != np.arange(len(nodes)))
    return nodes[tied], nodes[groups.root[tied]]


def fingerprint_links(distinct: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links ``node, other`` that connect fingerprints (``bits``) at most ``max_bits`` apart."""
    signed = [int(np.uint64(m).astype(np.int64)) for m in block_masks(max_bits)]
    keys = F.array(*(F.col("bits").bitwiseAND(F.lit(m)) for m in signed))
    blocks = distinct.select("bits", F.posexplode(keys).alias("choice", "key"))
    schema = pa.schema([("node", pa.int64()), ("other", pa.int64())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_keys(batches, ("choice", "key"), RUN_ROWS):
            choice, key, bits = (table[c].to_numpy() for c in ("choice", "key", "bits"))
            node, other = _close_links(choice, key, bits.view(np.uint64), max_bits)
            yield from rows_to_batches(zip(node.view(np.int64).tolist(), other.view(np.int64).tolist(), strict=True), schema, size=50_000)

    dealt = blocks.repartition("choice", "key").sortWithinPartitions("choice", "key")
    return dealt.mapInArrow(run, "node long, other long")


def near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
    words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS,
) -> DataFrame:
    """Group documents whose fingerprints are linked, directly or through others.

    Returns one row per input row: ``doc_id``, ``fingerprint`` (16 hex digits)
    and ``component_id``, the smallest id of the group. Null texts count as
    empty and share fingerprint zero. Null ids are grouped but never name a
    group unless it has no other id. Repeated rows repeat.
    """
    prints = durable(fingerprints(docs, id_col, text_col, words))
    distinct = prints.groupBy("bits").agg(F.min("doc_id").alias("least_id"))
    roots = connected_components(fingerprint_links(distinct.select("bits"), max_bits))
    grouped = distinct.join(roots, distinct["bits"] == roots["node"], "left").select(
        "bits", "least_id", F.coalesce("root", "bits").alias("root")
    )
    names = grouped.groupBy("root").agg(F.min("least_id").alias("component_id"))
    labels = grouped.join(names, "root").select("bits", "component_id")
    return prints.join(labels, "bits").select("doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")
