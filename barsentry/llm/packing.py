"""Best-fit packing of tokenised documents into fixed-length training sequences.

Every partition packs its own documents by best-fit decreasing and works out,
with dual feasible functions, how few sequences any packing of them could need.
Where both numbers agree the packing is certified as the best one. Partitions
with a gap hand the documents of their unfilled sequences to each other, and
those are packed again. Only lengths take part in this; the token ids wait in
compressed form and join their places at the end.
"""

from __future__ import annotations

from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barsentry.llm.batches import bounded_batches, durable, id_and_text, rows_to_batches
from barsentry.llm.bpe import shipped_vocabulary, worker_encoder

SEQUENCE_TOKENS = 2048
SEPARATOR = 0
PIECES_PER_GROUP = 50_000
EXCHANGES = 3

_CODEC = "zstd"
_PIECES = "doc_id long, piece int, start long, length long, ids binary"
_PIECES_ARROW = pa.schema(
    [("doc_id", pa.int64()), ("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()), ("ids", pa.binary())]
)
_PLACED_ARROW = pa.schema([*_PIECES_ARROW, ("sequence_id", pa.int64()), ("offset", pa.int64())])


def lower_bound(lengths: np.ndarray, capacity: int) -> int:
    """The fewest sequences of ``capacity`` that could hold pieces of these lengths.

    A dual feasible function rescales lengths so that whatever fits into one
    sequence still adds up to at most one; the rescaled sum then bounds the
    count. Two families are tried: one rounds large pieces up to a whole
    sequence and drops small ones, the other rounds to multiples of 1/k.
    """
    if not len(lengths):
        return 0
    count = np.bincount(lengths, minlength=capacity + 1).astype(np.int64)
    size = np.arange(capacity + 1, dtype=np.int64)
    best = -(-int(count @ size) // capacity)
    # pieces over capacity - e count as full sequences, those under e as nothing
    ones, total = np.cumsum(count), np.cumsum(count * size)
    e = np.arange(1, capacity // 2 + 1)
    large = ones[-1] - ones[capacity - e]
    middle = total[capacity - e] - total[e - 1]
    best = max(best, int((large + -(-middle // capacity)).max()))
    for k in range(1, 21):
        scaled = size * (k + 1)
        share = np.where(scaled % capacity == 0, size * k, scaled // capacity * capacity)
        best = max(best, -(-int(count @ share) // (capacity * k)))
    return best


def best_fit_decreasing(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Sequence number and offset of each piece; the longest go first, each to the fullest sequence it fits."""
    order = np.argsort(-lengths, kind="stable")
    bins, offsets = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    with_room: list[list[int]] = [[] for _ in range(capacity + 1)]  # by free space
    rooms, used = 0, 0  # bit r of rooms: a sequence with r free tokens exists
    for at, length in zip(order.tolist(), lengths[order].tolist(), strict=True):
        fitting = rooms >> length
        if fitting:
            room = length + (fitting & -fitting).bit_length() - 1
            number = with_room[room].pop()
            if not with_room[room]:
                rooms &= ~(1 << room)
        else:
            room, number, used = capacity, used, used + 1
        bins[at], offsets[at] = number, capacity - room
        if left := room - length:
            with_room[left].append(number)
            rooms |= 1 << left
    return bins, offsets


def token_pieces(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
    vocabulary: str | None = None, capacity: int = SEQUENCE_TOKENS,
) -> DataFrame:
    """Tokenise each document, end it with the separator and cut what is longer than a sequence.

    Of a cut document all pieces but the first are full. The ids are compressed.
    """
    shipped = shipped_vocabulary(docs.sparkSession, vocabulary)
    end = array("I", [SEPARATOR]).tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = worker_encoder(shipped.value)

        def rows():
            for batch in batches:
                for key, text in zip(batch["id"].to_pylist(), batch["text"].to_pylist(), strict=True):
                    ids = encoder.encode(text) + end
                    total = len(ids) // 4
                    start, piece = 0, 0
                    while start < total:
                        length = (total - start) % capacity or capacity
                        part = pa.compress(ids[4 * start : 4 * (start + length)], codec=_CODEC, asbytes=True)
                        yield key, piece, start, length, part
                        start, piece = start + length, piece + 1

        return rows_to_batches(rows(), _PIECES_ARROW, size=20_000)

    return id_and_text(docs, id_col, text_col).mapInArrow(run, _PIECES)


def _with_ids(placed: DataFrame) -> DataFrame:
    """Placed pieces with their ids as plain bytes."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows():
            for batch in batches:
                for *about, length, ids, sequence, offset in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                    yield *about, length, pa.decompress(ids, 4 * length, codec=_CODEC, asbytes=True), sequence, offset

        return rows_to_batches(rows(), _PLACED_ARROW)

    return bounded_batches(placed).select(*_PLACED_ARROW.names).mapInArrow(run, f"{_PIECES}, sequence_id long, offset long")


def _packed(pieces: DataFrame, groups: int, seed: int, capacity: int) -> DataFrame:
    """Pack each group of pieces, given by number and length, on its own; adds group, bin, offset, fill, bins and bound."""
    columns = ["number", "length"]
    schema = "number long, length long, offset long, grp long, bin long, fill long, bins long, bound long"

    def pack(table: pa.Table) -> pa.Table:
        lengths = table["length"].to_numpy()
        bins, offsets = best_fit_decreasing(lengths, capacity)
        fill = np.bincount(bins, weights=lengths).astype(np.int64)
        same = lambda v: pa.array(np.full(len(lengths), v, np.int64))
        added = {
            "offset": pa.array(offsets), "grp": table["grp"].combine_chunks(), "bin": pa.array(bins),
            "fill": pa.array(fill[bins]), "bins": same(len(fill)), "bound": same(lower_bound(lengths, capacity)),
        }
        return pa.table({**{c: table[c] for c in columns}, **added})

    group = F.pmod(F.xxhash64("number", F.lit(seed)), F.lit(groups))
    return pieces.select(*columns, group.alias("grp")).groupBy("grp").applyInArrow(pack, schema)


def pack_documents(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", vocabulary: str | None = None,
    capacity: int = SEQUENCE_TOKENS, per_group: int = PIECES_PER_GROUP, exchanges: int = EXCHANGES,
) -> DataFrame:
    """Pack all documents into as few sequences of ``capacity`` tokens as the method finds.

    Returns one row per piece: ``doc_id``, ``piece``, ``start``, ``length``,
    ``ids`` (binary, little-endian unsigned 32-bit), ``sequence_id`` and
    ``offset``. The ids of a sequence's pieces, in the order of their offsets,
    are the sequence. An empty or null text is a
    document of one separator; a null id stays null; repeated rows are packed
    as often as they occur; an empty table gives an empty result.
    """
    pieces = durable(
        token_pieces(docs, id_col, text_col, vocabulary, capacity).withColumn("number", F.monotonically_increasing_id())
    )
    full = pieces.filter(F.col("length") == capacity).select(
        *_PIECES_ARROW.names, (F.col("number") * 2).alias("sequence_id"), F.lit(0).cast("long").alias("offset")
    )
    open_pieces = pieces.filter(F.col("length") < capacity)
    groups = max(1, -(-open_pieces.count() // per_group))
    placed: list[DataFrame] = []
    packed = durable(_packed(open_pieces, groups, 0, capacity))
    for turn in range(1, exchanges + 1):
        loose = (F.col("bins") > F.col("bound")) & (F.col("fill") < capacity)
        sums = _counts(packed.filter(loose))
        if sums["groups"] < 2:
            break
        again = durable(_packed(packed.filter(loose), max(1, -(-sums["pieces"] // per_group)), turn, capacity))
        if _counts(again)["sequences"] >= sums["sequences"]:
            break
        placed.append(_numbered(packed.filter(~loose), turn - 1, exchanges))
        packed = again
    places = _numbered(packed, len(placed), exchanges)
    for part in placed:
        places = places.unionByName(part)
    return _with_ids(full.unionByName(open_pieces.join(places, "number").select(*full.columns)))


def _counts(packed: DataFrame) -> dict[str, int]:
    """Pieces, groups and sequences of a packing, counted from one row per group."""
    by_group = packed.groupBy("grp").agg(F.count(F.lit(1)).alias("n"), F.sum((F.col("offset") == 0).cast("long")).alias("s"))
    row = by_group.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count(F.lit(1)), F.coalesce(F.sum("s"), F.lit(0))).first()
    return dict(zip(("pieces", "groups", "sequences"), row, strict=True))


def _numbered(packed: DataFrame, turn: int, exchanges: int) -> DataFrame:
    """Give the sequences of one packing numbers that no other packing uses."""
    number = (F.col("grp") * F.lit(1 << 22) + F.col("bin")) * F.lit(exchanges + 1) + F.lit(turn)
    return packed.select("number", (number * 2 + 1).alias("sequence_id"), "offset")
