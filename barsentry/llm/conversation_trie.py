"""The prefix trie of a corpus of conversations.

Conversations that begin with the same turns share the nodes of those turns.
Turns that occur once in the corpus can't be shared, so only the others get an
id. A conversation's shared beginning is laid out in positional turn-id columns,
and one ``ROLLUP`` over them aggregates all of its prefixes together. Longer
beginnings go on in further blocks of columns, keyed by the node at which the
block before ended. What follows a shared beginning is a single branch, whose
nodes are written out without any grouping.

Each node belongs to the smallest conversation that starts with it. A
conversation thus owns the nodes from some depth on, and what it says before
that depth is said by a smaller conversation already: those are the tokens that
a shared prefix saves.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barsentry.llm.batches import bounded_batches, durable, rows_to_batches

BLOCK_TURNS = 4
WORD = r"[^\x20\x09-\x0D]+"
NODE = ["depth", "k1", "k2"]  # a node's depth and the hash of the turns that lead to it

_START = -1  # the turn id of the textless start of every conversation
_IDS_JOINED = 12  # bits of a conversation id that vary within one joined part of a member list


def _hashes(position: Column, turn_id: Column) -> dict[str, Column]:
    """Two independent hashes of a turn at its place; those of a prefix are combined by XOR."""
    return {"k1": F.xxhash64(position, turn_id), "k2": F.xxhash64(turn_id, position, F.lit("second"))}


def _placed_turns(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """Shared beginnings turn by turn, and the last turn of every conversation.

    ``depth`` counts turns; depth 0 is the textless start. ``shared`` is the depth
    up to which all turns recur in the corpus, ``said`` the words so far.
    """
    turns = durable(turns)
    recurring = turns.groupBy("digest").agg(F.count(F.lit(1)).alias("n")).filter("n > 1")
    numbered = durable(recurring.select("digest", F.monotonically_increasing_id().alias("turn_id")))
    known = turns.join(numbered, "digest", "left").select("conv", F.lit(1).alias("kind"), "turn", "digest", "words", "turn_id")
    starts = turns.select("conv").unionByName(conversations.select("conv")).distinct().select(
        "conv", F.lit(0).alias("kind"), F.lit(None).cast(turns.schema["turn"].dataType).alias("turn"),
        F.lit(b"").alias("digest"), F.lit(0).alias("words"), F.lit(_START).cast("long").alias("turn_id"),
    )
    order = Window.partitionBy("conv").orderBy("kind", F.col("turn").asc_nulls_first(), "digest")
    placed = known.unionByName(starts).withColumns({
        "depth": F.row_number().over(order) - 1,
        "length": F.count(F.lit(1)).over(Window.partitionBy("conv")) - 1,
        "recurs": F.min(F.col("turn_id").isNotNull()).over(order),
        "said": F.sum("words").over(order),
    })
    placed = placed.withColumns(_hashes(F.col("depth"), F.col("turn_id")))
    placed = placed.withColumns({k: F.bit_xor(k).over(order) for k in ("k1", "k2")})
    placed = placed.withColumn("shared", F.sum(F.col("recurs").cast("int")).over(order) - 1)
    return placed.filter("recurs or depth = length").select(
        "conv", "depth", "length", "recurs", "shared", "turn_id", "words", "said", "k1", "k2"
    )


def _rolled_up(rows: DataFrame, **totals: str) -> DataFrame:
    """One row per node of the shared beginnings, with totals over the conversations that start with it.

    ``rows`` are placed turns that recur; totals are aggregates of columns which
    are the same in all rows of a conversation.
    """
    columns = [f"t{i}" for i in range(BLOCK_TURNS)]
    place = F.pmod("depth", F.lit(BLOCK_TURNS))
    carried = [c for c in rows.columns if c not in ("depth", "turn_id", "k1", "k2")]
    own = _hashes(F.col("depth"), F.col("turn_id"))
    before = [F.max(F.when(place == 0, F.col(k).bitwiseXOR(h))).alias(k) for k, h in own.items()]
    blocks = rows.groupBy("conv", F.floor(F.col("depth") / BLOCK_TURNS).alias("block")).agg(
        *before, *[F.max(F.when(place == i, F.col("turn_id"))).alias(c) for i, c in enumerate(columns)],
        *[F.first(c).alias(c) for c in carried if c != "conv"],
    )
    grouped = rows.sparkSession.sql(
        f"""SELECT block, k1 AS b1, k2 AS b2, {", ".join(columns)}, {BLOCK_TURNS} - bit_count(grouping_id()) AS turns,
                   {", ".join(f"{total} AS {name}" for name, total in totals.items())}
            FROM {{blocks}} GROUP BY block, k1, k2, ROLLUP({", ".join(columns)})""",
        blocks=blocks,
    )
    nodes = grouped.filter("turns > 0").filter(F.get(F.array(*columns), F.col("turns") - 1).isNotNull())
    nodes = nodes.withColumn("depth", (F.col("block") * BLOCK_TURNS + F.col("turns") - 1).cast("int"))
    keys = {"k1": F.col("b1"), "k2": F.col("b2")}
    for i, c in enumerate(columns):
        at = (F.col("block") * BLOCK_TURNS + i).cast("int")
        for k, h in _hashes(at, F.col(c)).items():
            keys[k] = keys[k].bitwiseXOR(F.when(F.col("turns") > i, h).otherwise(F.lit(0)))
    return nodes.withColumns(keys).select(*NODE, *totals)


def _member_digests(ends: DataFrame) -> DataFrame:
    """SHA-256 of the ascending, comma-joined ids of the conversations that end at each node.

    Ids are joined in parts first, so that the one task that hashes a node's list
    reads it as a stream of a few long strings.
    """
    part = F.shiftright("conv", _IDS_JOINED).alias("part")
    parts = ends.groupBy(*NODE, part).agg(F.array_join(F.array_sort(F.collect_list("conv")), ",").alias("ids"))
    schema = pa.schema([("depth", pa.int32()), ("k1", pa.int64()), ("k2", pa.int64()), ("ends_sha256", pa.string())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows():
            at, digest = None, None
            for batch in batches:
                for *node, ids in zip(*(batch[c].to_pylist() for c in (*NODE, "ids")), strict=True):
                    if node != at:
                        if at is not None:
                            yield *at, digest.hexdigest()
                        at, digest = node, hashlib.sha256(ids.encode())
                    else:
                        digest.update(b"," + ids.encode())
            if at is not None:
                yield *at, digest.hexdigest()

        return rows_to_batches(rows(), schema)

    ordered = bounded_batches(parts).repartition(*NODE).sortWithinPartitions(*NODE, "part")
    return ordered.select(*NODE, "ids").mapInArrow(run, "depth int, k1 long, k2 long, ends_sha256 string")


def conversation_trie(
    turns: DataFrame, conversations: DataFrame | None = None, id_col: str = "conv_id", turn_col: str = "turn",
    role_col: str = "role", text_col: str = "text",
) -> DataFrame:
    """One row per distinct sequence of first turns, the empty one included.

    Turns are compared by role and text, null counting as empty, and ordered by
    ``turn_col``, null first; turns that tie there are ordered by their content.
    Repeated rows are repeated turns. ``conversations`` may name further ids in
    ``id_col``, of conversations without turns. Rows without a conversation id
    belong to no conversation and are left out. No conversations give no rows.

    Returns ``conv_id`` (the smallest conversation that starts with the node),
    ``depth``, ``parent_conv_id``, ``n_convs``, ``n_children``, ``n_leaves``,
    ``saved_tokens`` (words of its subtree that need not be computed again) and
    ``ends_sha256`` (of the ids of conversations that end there).
    """
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in (role_col, text_col))
    content = F.sha2(F.concat(F.char_length(role).cast("string"), F.lit(":"), role, text), 256)
    given = turns.filter(F.col(id_col).isNotNull())
    conv = F.col(id_col).cast("long").alias("conv")
    said = given.select(
        conv, F.col(turn_col).alias("turn"), F.substring(F.unhex(content), 1, 16).alias("digest"),
        F.regexp_count(text, F.lit(WORD)).alias("words"),
    )
    others = given.limit(0) if conversations is None else conversations.filter(F.col(id_col).isNotNull())
    placed = durable(_placed_turns(said, others.select(conv)))

    # which nodes each conversation owns, and whether its last one is childless
    nodes = _rolled_up(placed.filter("recurs").select("conv", "depth", "turn_id", "k1", "k2", "length"),
                       owner="min(conv)", longest="max(length)")
    owned = nodes.groupBy(F.col("owner").alias("conv")).agg(
        F.min("depth").alias("first"), F.max((F.col("longest") == F.col("depth")).cast("int")).alias("childless")
    )
    branches = Window.partitionBy("conv")
    placed = placed.join(owned, "conv", "left").withColumns({
        "shared": F.max("shared").over(branches),
    })
    placed = placed.withColumns({
        "first": F.coalesce("first", F.col("shared") + 1),
        "leaf": F.when(F.col("length") > F.col("shared"), 1).otherwise(F.coalesce("childless", F.lit(0))),
    })
    repeated = F.coalesce(F.max(F.when(F.col("depth") == F.col("first") - 1, F.col("said"))).over(branches), F.lit(0))
    placed = durable(placed.withColumn("repeated", repeated).drop("childless"))

    recurring = placed.filter("recurs")
    nodes = durable(_rolled_up(
        recurring.select("conv", "depth", "turn_id", "k1", "k2", "leaf", "repeated"),
        conv="min(conv)", n_convs="count(1)", n_leaves="sum(leaf)", all_repeated="sum(repeated)",
    ))
    joining = recurring.filter("depth = first - 1 and length >= first")
    attached = joining.groupBy(*NODE).agg(F.count(F.lit(1)).alias("attached"))
    parents = durable(joining.join(nodes.select(*NODE, F.col("conv").alias("parent")), NODE).select(
        "conv", "first", "length", "shared", "parent"
    ))
    ends = _member_digests(recurring.filter("depth = length").select("conv", *NODE))

    nobody = F.sha2(F.lit(""), 256)
    before = F.col("said") - F.col("words")
    own_rows = recurring.filter("depth >= first").select("conv", "depth", "first", "length", "words", "said", "repeated")
    shared = (
        nodes.join(attached, NODE, "left").join(ends, NODE, "left").drop("k1", "k2")
        .join(own_rows, ["conv", "depth"])
        .join(parents.filter("first <= shared").select("conv", F.col("first").alias("depth"), "parent"), ["conv", "depth"], "left")
        .select(
            "conv", "depth", F.coalesce("parent", F.when(F.col("depth") > 0, F.col("conv"))).alias("parent"), "n_convs",
            (F.coalesce("attached", F.lit(0)) + (F.col("length") > F.col("depth")).cast("int")).alias("n_children"), "n_leaves",
            (F.col("all_repeated") - F.col("repeated") - (F.col("n_convs") - 1) * before).alias("saved"),
            F.coalesce("ends_sha256", nobody).alias("ends"),
        )
    )

    def single(rows: DataFrame, parent: str) -> DataFrame:
        """Nodes of one conversation only."""
        last = F.col("depth") == F.col("length")
        return rows.select(
            "conv", "depth", F.col(parent).alias("parent"), F.lit(1).alias("n_convs"), (~last).cast("int").alias("n_children"),
            F.lit(1).alias("n_leaves"), F.lit(0).alias("saved"),
            F.when(last, F.sha2(F.col("conv").cast("string"), 256)).otherwise(nobody).alias("ends"),
        )

    branching = single(parents.filter("first > shared").withColumn("depth", F.col("first")), "parent")
    start = F.greatest(F.col("shared"), F.col("first")) + 1
    rest = placed.filter("depth = length").withColumn("start", start).filter("start <= length")
    rest = single(rest.select("conv", "length", F.explode(F.sequence("start", "length")).alias("depth")), "conv")
    names = {
        "conv": "conv_id", "depth": "depth", "parent": "parent_conv_id", "n_convs": "n_convs", "n_children": "n_children",
        "n_leaves": "n_leaves", "saved": "saved_tokens",
    }
    whole = shared.unionByName(branching).unionByName(rest)
    return whole.select(*(F.col(c).cast("long").alias(n) for c, n in names.items()), F.col("ends").alias("ends_sha256"))
