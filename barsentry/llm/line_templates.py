"""Line deduplication by templates, as log parsers find them.

Lines are sorted into a tree of fixed depth: first by their number of words,
then by their leading words. Within a leaf, lines that agree on most words form
a template; the words in which they differ are its variable fields, as are
words with digits. A template that recurs across documents is boilerplate, if its
fixed words say something: where numbers or names make up the line, as in tables,
lists of quantities and code, the fields are the content and the line stays. The
lines of boilerplate are dropped from every document but the one with the smallest
id. Short lines can agree by chance and need several documents for that; a long
passage is a repeat as soon as a second document has it.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable, Iterator
from itertools import count, islice

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barsentry.llm.batches import bounded_batches, durable, id_and_text, rows_to_batches, utf8

LEADING_WORDS = 3
SIMILARITY = 0.8
MIN_DOCUMENTS = 5
FIXED_WORDS = 4  # with a letter, that boilerplate has at least
LONG_WORDS = 50  # a template of more words recurs from two documents on
HELD_BYTES = 64 << 20  # of distinct lines that a task joins before it passes them on

FIELD = b"<*>"
_DIGIT = re.compile(rb"[0-9]")
_DIGIT_WORD = re.compile(rb"(?<![^ ])[^ 0-9]*+[0-9][^ ]*")
_LETTER = re.compile(rb"[A-Za-z\x80-\xff]")


def says_something(words: list[bytes]) -> bool:
    """Whether enough fixed words have a letter."""
    telling = (w for w in words if w != FIELD and _LETTER.search(w))
    return next(islice(telling, FIXED_WORDS - 1, None), None) is not None


def parse_line(line: bytes) -> tuple[bytes, bytes, bytes] | None:
    """A line's leaf in the tree, its digest and its words with fields masked.

    Words with digits are fields, unless they are so many that they are what the
    line says; they then count by their value. None for lines with too few telling
    words to be boilerplate, blank ones included.
    """
    words = line.split()
    if len(words) < FIXED_WORDS:
        return None
    masked = b" ".join(words)
    if _DIGIT.search(line):
        with_fields, fields = _DIGIT_WORD.subn(FIELD, masked)
        if fields <= (1 - SIMILARITY) * len(words):
            masked = with_fields
            words = masked.split(b" ")
    if not says_something(words):
        return None
    leaf = b"%d %s" % (len(words), b" ".join(words[:LEADING_WORDS]))
    return hashlib.blake2b(leaf, digest_size=12).digest(), hashlib.blake2b(masked, digest_size=16).digest(), masked


def _gather(batches: Iterable[pa.RecordBatch], first: int) -> Iterator[tuple]:
    """Within a task, one row per distinct masked line with the ids of its documents.

    Documents without an id are numbered from ``first`` on and listed apart.
    """
    held: dict[bytes, tuple[bytes, bytes, list, list]] = {}
    unnamed = count(first)
    size = 0
    for batch in batches:
        for key, text in zip(batch["id"].to_pylist(), utf8(batch["text"]), strict=True):
            place, document = (2, key) if key is not None else (3, next(unnamed))
            for leaf, digest, masked in {p[1]: p for line in text.split(b"\n") if (p := parse_line(line))}.values():
                if digest not in held:
                    held[digest] = (leaf, masked, [], [])
                    size += len(masked) + 300
                held[digest][place].append(document)
        if size > HELD_BYTES:
            yield from ((leaf, digest, *rest) for digest, (leaf, *rest) in held.items())
            held, size = {}, 0
    yield from ((leaf, digest, *rest) for digest, (leaf, *rest) in held.items())


class Leaf:
    """The templates of one leaf. All of its lines have the same number of words.

    A line joins the first template that agrees with it on enough words. If it may
    differ in m words, cutting the words into m + 1 blocks leaves at least one block
    without a difference, so only templates that share a block are compared. The
    leading words are the same in the whole leaf and in no block. A leaf with few
    templates needs no blocks.
    """

    FEW = 16

    def __init__(self, similarity: float):
        self._similarity = similarity
        self._known: dict[bytes, int] = {}
        self._sharing: dict[tuple[int, bytes], list[int]] = {}
        self.templates: list[list[bytes]] = []

    def _blocks(self, words: list[bytes]) -> list[tuple[int, bytes]]:
        least = next(n for n in range(len(words) + 1) if n >= self._similarity * len(words))
        rest = words[LEADING_WORDS:]
        parts = len(words) - least + 1
        if parts > len(rest):
            return [(0, b"")]
        cuts = [len(rest) * i // parts for i in range(parts + 1)]
        return [(i, b" ".join(rest[cuts[i] : cuts[i + 1]])) for i in range(parts)]

    def _index(self, number: int, blocks: Iterable[tuple[int, bytes]]) -> None:
        for block in blocks:
            self._sharing.setdefault(block, []).append(number)

    def add(self, digest: bytes, masked: bytes) -> int:
        """The number of the template a line belongs to."""
        if digest in self._known:
            return self._known[digest]
        words = masked.split(b" ")
        if len(self.templates) < self.FEW:
            candidates, blocks = range(len(self.templates)), []
        else:
            if not self._sharing:
                for number, template in enumerate(self.templates):
                    self._index(number, self._blocks(template))
            blocks = self._blocks(words)
            candidates = sorted({n for b in blocks for n in self._sharing.get(b, ())})
        for number in candidates:
            template = self.templates[number]
            same = sum(a == b for a, b in zip(words, template, strict=True))
            if same >= self._similarity * len(words):
                joined = [a if a == b else FIELD for a, b in zip(words, template, strict=True)]
                if joined != template:
                    self.templates[number] = joined
                    if self._sharing:
                        self._index(number, set(self._blocks(joined)) - set(self._blocks(template)))
                break
        else:
            number = len(self.templates)
            self.templates.append(words)
            self._index(number, blocks)
        self._known[digest] = number
        return number

    def documents_needed(self, number: int, min_documents: int) -> int:
        """How many documents make a template recur; long ones with few variable fields need only two."""
        words = self.templates[number]
        long = len(words) > LONG_WORDS and words.count(FIELD) <= (1 - self._similarity) * len(words)
        return min(2, min_documents) if long else min_documents


def recurring_lines(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
    min_documents: int = MIN_DOCUMENTS, similarity: float = SIMILARITY,
) -> DataFrame:
    """``template, digest, ids``: the documents of each masked line of a recurring template."""
    gathered_schema = pa.schema([
        ("leaf", pa.binary()), ("digest", pa.binary()), ("masked", pa.binary()),
        ("ids", pa.list_(pa.int64())), ("unnamed", pa.list_(pa.int64())),
    ])
    schema = pa.schema([("template", pa.int64()), ("digest", pa.binary()), ("ids", pa.list_(pa.int64()))])

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return rows_to_batches(_gather(batches, TaskContext.get().partitionId() << 40), gathered_schema)

    def group(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows():
            leaf_at, tree, waiting, recurring = None, Leaf(similarity), {}, set()
            first = TaskContext.get().partitionId() << 40  # a number for every template of every task
            for batch in batches:
                for leaf, digest, masked, ids, unnamed in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                    if leaf != leaf_at:
                        first += len(tree.templates)
                        leaf_at, tree, waiting, recurring = leaf, Leaf(similarity), {}, set()
                    number = tree.add(digest, masked)
                    line = first + number, digest, ids
                    if number in recurring:
                        yield line
                        continue
                    if not says_something(tree.templates[number]):  # and never will, as words only turn into fields
                        waiting.pop(number, None)
                        continue
                    # a template's lines wait until enough documents have it
                    held, documents = waiting.setdefault(number, ([], set()))
                    held.append(line)
                    documents.update(ids, (("unnamed", n) for n in unnamed))
                    if len(documents) >= tree.documents_needed(number, min_documents):
                        recurring.add(number)
                        del waiting[number]
                        yield from held

        return rows_to_batches(rows(), schema)

    lines = id_and_text(docs, id_col, text_col).mapInArrow(gather, "leaf binary, digest binary, masked binary, ids array<long>, unnamed array<long>")
    sorted_lines = lines.repartition("leaf").sortWithinPartitions("leaf", "digest")
    return sorted_lines.mapInArrow(group, "template long, digest binary, ids array<long>")


def drop_recurring_lines(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
    min_documents: int = MIN_DOCUMENTS, similarity: float = SIMILARITY,
) -> DataFrame:
    """Drop lines whose template occurs in ``min_documents`` documents or more, long passages from two on.

    Returns one row per input row: ``doc_id``, ``text`` without those lines,
    ``n_lines`` and ``n_dropped``. The document with the smallest id keeps its
    lines, so nothing is lost from the corpus. Blank lines stay. Null texts
    count as empty. Rows with a null id count as documents but keep all lines;
    rows that share an id are one document.
    """
    found = durable(recurring_lines(docs, id_col, text_col, min_documents, similarity))
    firsts = found.groupBy("template").agg(F.min(F.array_min("ids")).alias("first"))
    drops = found.join(firsts, "template").select("first", "digest", F.explode("ids").alias("of"))
    by_doc = drops.filter("of != first").groupBy("of").agg(F.collect_set("digest").alias("drops"))
    texts = id_and_text(docs, id_col, text_col)
    given = bounded_batches(texts.join(by_doc, texts["id"] == by_doc["of"], "left").select("id", "text", "drops"))
    schema = pa.schema([("doc_id", pa.int64()), ("text", pa.string()), ("n_lines", pa.int64()), ("n_dropped", pa.int64())])

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows():
            for batch in batches:
                for key, text, drop in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                    lines = text.split("\n")
                    kept = lines
                    if drop:
                        gone = set(drop)
                        kept = [x for x in lines if not ((p := parse_line(x.encode())) and p[1] in gone)]
                    yield key, "\n".join(kept), len(lines), len(lines) - len(kept)

        return rows_to_batches(rows(), schema)

    return given.mapInArrow(clean, "doc_id long, text string, n_lines long, n_dropped long")
