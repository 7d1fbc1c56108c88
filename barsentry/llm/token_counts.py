"""Token counts that follow edits without encoding whole texts again.

Each document keeps a tree of token counts over short runs of pre-tokens. An
edit encodes only the runs it touches, with a neighbour where it comes close to
the boundary between them, and then updates the sums above those runs. The runs
can be stored as a table, so that edits of another day start from them.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterator
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barsentry.llm.batches import bounded_batches, id_and_text, rows_to_batches
from barsentry.llm.bpe import TextEncoder, shipped_vocabulary, worker_encoder

LEAF_CHARS = 512


class CountTree:
    """Token counts of one text: runs of whole pre-tokens as leaves, sums above them.

    ``leaves`` are the characters and tokens of each run, if they are known from before.
    """

    def __init__(
        self, text: str, encoder: TextEncoder, leaf_chars: int = LEAF_CHARS, leaves: list[tuple[int, int]] | None = None
    ):
        self._encoder, self.text, self._leaf_chars = encoder, text, leaf_chars
        self.encoded_chars = 0
        self._grow(self._runs(text) if leaves is None else leaves)

    @property
    def total(self) -> int:
        return self._sums[1]

    @property
    def leaves(self) -> list[tuple[int, int]]:
        """Characters and tokens of each run."""
        return [(n, self._sums[self._size + i]) for i, n in enumerate(self._chars)]

    def _runs(self, text: str) -> list[tuple[int, int]]:
        self.encoded_chars += len(text)
        cuts = [0, *_word_starts(text, self._leaf_chars), len(text)]
        return [(b - a, len(self._encoder.encode(text[a:b])) // 4) for a, b in zip(cuts, cuts[1:])]

    def _grow(self, leaves: list[tuple[int, int]]) -> None:
        self._chars = [chars for chars, _ in leaves]
        self._size = 1 << (len(leaves) - 1).bit_length()
        self._sums = [0] * self._size + [tokens for _, tokens in leaves] + [0] * (self._size - len(leaves))
        for i in range(self._size - 1, 0, -1):
            self._sums[i] = self._sums[2 * i] + self._sums[2 * i + 1]

    def _set(self, leaf: int, run: tuple[int, int]) -> None:
        self._chars[leaf], tokens = run
        at = self._size + leaf
        change = tokens - self._sums[at]
        while change and at:
            self._sums[at] += change
            at >>= 1

    def edit(self, edits: list[tuple[int, int, str]]) -> None:
        """Count anew after replacements ``start, end, text`` that are sorted and do not overlap.

        Places refer to the text before this call. Edits that touch the same
        leaves are encoded together.
        """
        starts = [0, *accumulate(self._chars)]
        regions: list[tuple[int, int, list]] = []
        for start, end, new in edits:
            # two characters on either side decide where a leaf may begin
            first, last = (bisect_right(starts, p, hi=len(self._chars)) - 1 for p in (max(0, start - 2), min(len(self.text), end + 2)))
            if regions and first <= regions[-1][1]:
                regions[-1] = (regions[-1][0], max(last, regions[-1][1]), [*regions[-1][2], (start, end, new)])
            else:
                regions.append((first, last, [(start, end, new)]))
        parts, done, grown = [], 0, []
        for first, last, inside in regions:
            at, changed = starts[first], []
            for start, end, new in inside:
                changed += [self.text[at:start], new]
                at = end
            changed = "".join([*changed, self.text[at : starts[last + 1]]])
            parts += [self.text[done : starts[first]], changed]
            done = starts[last + 1]
            runs, room = self._runs(changed), last + 1 - first
            if len(runs) > room:
                grown.append((first, last + 1, runs))
            else:
                for leaf, run in enumerate(runs + [(0, 0)] * (room - len(runs)), first):
                    self._set(leaf, run)
        self.text = "".join([*parts, self.text[done:]])
        if grown:
            leaves = self.leaves
            for first, end, runs in reversed(grown):
                leaves[first:end] = runs
            self._grow(leaves)


def _word_starts(text: str, step: int) -> Iterator[int]:
    """About every ``step`` characters, a space between two words; no pre-token spans it."""
    at = text.find(" ", step)
    while 0 < at < len(text) - 1:
        if text[at - 1].isspace() or text[at + 1].isspace():
            at = text.find(" ", at + 1)
        else:
            yield at
            at = text.find(" ", at + step)


def count_edited(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", edits_col: str = "edits", vocabulary: str | None = None
) -> DataFrame:
    """Count the tokens of each text before and after its edits.

    ``edits_col`` holds an array of structs with start, end and text, sorted and
    without overlap. Returns one row per input row: ``doc_id``,
    ``n_tokens_before``, ``n_tokens``, ``n_edits`` and ``reencoded_chars``, the
    characters encoded for the edits. Null texts count as empty, null edits as
    none; null ids stay null; repeated rows repeat. A special token counts as one.
    """
    shipped = shipped_vocabulary(docs.sparkSession, vocabulary)
    names = ("doc_id", "n_tokens_before", "n_tokens", "n_edits", "reencoded_chars")
    schema = pa.schema([(n, pa.int64()) for n in names])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = worker_encoder(shipped.value)

        def rows():
            for batch in batches:
                for key, text, edits in zip(*(batch[c].to_pylist() for c in ("id", "text", "edits")), strict=True):
                    tree = CountTree(text or "", encoder)
                    before, whole = tree.total, tree.encoded_chars
                    tree.edit([(e["start"], e["end"], e["text"]) for e in edits or ()])
                    yield key, before, tree.total, len(edits or ()), tree.encoded_chars - whole

        return rows_to_batches(rows(), schema)

    given = bounded_batches(docs).select(
        docs[id_col].cast("long").alias("id"), docs[text_col].alias("text"), docs[edits_col].alias("edits")
    )
    return given.mapInArrow(run, ", ".join(f"{n} long" for n in names))


_TREE = "doc_id long, text string, n_tokens long, leaves array<struct<chars:int,tokens:int>>"
_LEAVES = pa.list_(pa.struct([("chars", pa.int32()), ("tokens", pa.int32())]))
_TREE_FIELDS = [("doc_id", pa.int64()), ("text", pa.string()), ("n_tokens", pa.int64()), ("leaves", _LEAVES)]


def _tree_row(key: int | None, tree: CountTree) -> tuple:
    return key, tree.text, tree.total, [{"chars": c, "tokens": t} for c, t in tree.leaves]


def count_trees(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", vocabulary: str | None = None) -> DataFrame:
    """The count tree of each text, to be stored: ``doc_id``, ``text``, ``n_tokens`` and ``leaves``.

    Null texts count as empty; null ids stay null; repeated rows repeat.
    """
    shipped = shipped_vocabulary(docs.sparkSession, vocabulary)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = worker_encoder(shipped.value)
        rows = (row for batch in batches for row in zip(batch["id"].to_pylist(), batch["text"].to_pylist(), strict=True))
        return rows_to_batches((_tree_row(key, CountTree(text, encoder)) for key, text in rows), pa.schema(_TREE_FIELDS))

    return id_and_text(docs, id_col, text_col).mapInArrow(run, _TREE)


def edit_trees(trees: DataFrame, edits: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """Apply edits to stored trees; the result can be stored and edited again.

    ``edits`` has a row per replacement: ``doc_id``, ``start``, ``end`` and
    ``text`` (null deletes). Those of one document do not overlap. Returns all
    trees, with ``reencoded_chars``, the characters encoded for the edits.
    Edits of ids that no tree has are ignored; edits without an id apply to the
    trees without one.
    """
    shipped = shipped_vocabulary(trees.sparkSession, vocabulary)
    edit = F.struct("start", "end", F.coalesce("text", F.lit("")).alias("text"))
    wanted = edits.groupBy(F.col("doc_id").alias("edited_id")).agg(F.sort_array(F.collect_list(edit)).alias("edits"))
    joined = trees.join(wanted, trees["doc_id"].eqNullSafe(wanted["edited_id"]), "left")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = worker_encoder(shipped.value)

        def rows():
            for batch in batches:
                for key, text, leaves, changes in zip(*(batch[c].to_pylist() for c in ("doc_id", "text", "leaves", "edits")), strict=True):
                    tree = CountTree(text, encoder, leaves=[(leaf["chars"], leaf["tokens"]) for leaf in leaves])
                    tree.edit([(e["start"], e["end"], e["text"]) for e in changes or ()])
                    yield *_tree_row(key, tree), tree.encoded_chars

        return rows_to_batches(rows(), pa.schema([*_TREE_FIELDS, ("reencoded_chars", pa.int64())]))

    return bounded_batches(joined).select("doc_id", "text", "leaves", "edits").mapInArrow(run, f"{_TREE}, reencoded_chars long")
