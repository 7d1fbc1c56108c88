"""Alignment of two tokenizers: which of their tokens cover the same bytes.

Both tokenizers cut a text into tokens that cover it without gaps. Every token
points to the token farthest to the right that it overlaps, and following the
pointers leads to the last token of its group: the smallest stretch that both
tokenizers cover with whole tokens. Pointers are followed by doubling, for all
tokens of a batch at once.

Across the corpus, overlapping tokens count as linked ids, by documents. The
counts of common links go to every task; rare ones are joined in Spark.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barsentry.llm.batches import bounded_batches, durable, id_and_text, rows_to_batches
from barsentry.llm.bpe import StreamingEncoder, TextEncoder, shipped_vocabulary, vocabulary_file, worker_encoder

PIECE_VOCABULARY = "piece_bpe_32k.model"
SHARED_LINKS = 2_000_000  # link counts sent to every task, 24 bytes each
CHARACTERS = 1 << 20  # of text aligned at once, or one longer text
HELD_LINKS = 1 << 22  # that a task counts before it passes them on


class Tokenizers:
    """Both tokenizers, with the bytes of each token."""

    def __init__(self, definition: str, pieces: bytes):
        vocabulary = worker_encoder(definition).vocabulary
        self._first = StreamingEncoder(vocabulary)
        self._second = sentencepiece.SentencePieceProcessor(model_proto=pieces)
        self.first_bytes = [vocabulary.token_bytes.get(i, b"") for i in range(max(vocabulary.token_bytes) + 1)]
        self.second_bytes = [self._piece(i) for i in range(self._second.get_piece_size())]
        first, second = (list(map(str, range(len(b)))) for b in (self.first_bytes, self.second_bytes))
        # how each token is written within its group, and as the last of its kind there
        self.written = [t + end for names, ends in ((first, ",|"), (second, ",;")) for end in ends for t in names]

    def _piece(self, number: int) -> bytes:
        piece = self._second.id_to_piece(number)
        return bytes([int(piece[3:5], 16)]) if self._second.is_byte(number) else piece.replace("▁", " ").encode()

    def encode(self, texts: list[str]) -> list[tuple[np.ndarray, np.ndarray]]:
        """Ids of both tokenizers per text; none where they don't give back the text with a space before it."""
        found = []
        for text, second in zip(texts, self._second.encode(texts, num_threads=1), strict=True):
            whole = " " + text
            cuts = range(0, len(whole), TextEncoder.PART)
            ids = b"".join(self._first.feed(whole[at : at + TextEncoder.PART]) for at in cuts[:-1])
            first = np.frombuffer(ids + self._first.finish(whole[cuts[-1] :]), "<u4").astype(np.int64)
            data = whole.encode()
            same = text and all(
                b"".join(map(table.__getitem__, tokens)) == data
                for table, tokens in ((self.first_bytes, first.tolist()), (self.second_bytes, second))
            )
            found.append((first, np.array(second, np.int64)) if same else (first[:0], first[:0]))
        return found


@lru_cache(maxsize=1)
def _tokenizers(definition: str, pieces: bytes) -> Tokenizers:
    return Tokenizers(definition, pieces)


def groups_of(first_ends: np.ndarray, second_ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The group number of each token, from the ascending byte offsets at which tokens end.

    Tokens are ranked by their ends, a first one after a second one that ends with it.
    """
    covering = np.searchsorted(first_ends, second_ends, "left")
    first_rank = np.arange(len(first_ends)) + np.searchsorted(second_ends, first_ends, "right")
    second_rank = np.arange(len(second_ends)) + covering
    farthest = np.empty(len(first_ends) + len(second_ends), np.int64)
    farthest[first_rank] = np.maximum(first_rank, second_rank[np.searchsorted(second_ends, first_ends, "left")])
    farthest[second_rank] = first_rank[covering]
    while not np.array_equal(farthest, jumped := farthest[farthest]):
        farthest = jumped
    last = farthest == np.arange(len(farthest))
    number = (np.cumsum(last) - 1)[farthest]
    return number[first_rank], number[second_rank]


class Aligned:
    """Groups and links of several texts, laid end to end."""

    def __init__(self, tokenizers: Tokenizers, texts: list[str]):
        found = tokenizers.encode(texts)
        self.sizes = np.array([[len(a), len(b)] for a, b in found]).reshape(-1, 2)
        self.first, self.second = (np.concatenate([t[i] for t in found]) for i in (0, 1))
        lengths = [np.array(list(map(len, table)), np.int64) for table in (tokenizers.first_bytes, tokenizers.second_bytes)]
        ends = [np.cumsum(n[t]) for n, t in zip(lengths, (self.first, self.second), strict=True)]
        self._groups = groups_of(*ends)
        self._written = tokenizers.written
        self._ids = [len(tokenizers.first_bytes), len(tokenizers.second_bytes)]
        # every stretch between two neighbouring ends lies in one token of either kind: one link
        both = np.sort(np.concatenate(ends), kind="stable")
        stretches = both[np.diff(both, prepend=0) > 0]
        a, b = (np.searchsorted(e, stretches, "left") for e in ends)
        text_of = np.repeat(np.arange(len(texts)), self.sizes[:, 0])
        keys = text_of[a] * (self._ids[0] * self._ids[1]) + self.first[a] * self._ids[1] + self.second[b]
        distinct, self._times = np.unique(keys, return_counts=True)
        of, self._links = np.divmod(distinct, self._ids[0] * self._ids[1])
        self._bounds = np.searchsorted(of, np.arange(len(texts) + 1))

    def links(self, text: int) -> tuple[np.ndarray, np.ndarray]:
        """Distinct links of a text, as first id times the second vocabulary's size plus second id, and how often each occurs."""
        part = slice(*self._bounds[text : text + 2])
        return self._links[part], self._times[part]

    def groups(self) -> Iterator[tuple[int, str]]:
        """Per text the number of groups, and all groups written as ``a1,a2|b1;a3|b2``."""
        number = np.concatenate(self._groups)
        kind = np.repeat([0, 1], [len(self.first), len(self.second)])
        order = np.argsort(2 * number + kind, kind="stable")
        key = (2 * number + kind)[order]
        last = np.append(key[1:] != key[:-1], True)[: len(key)]
        base = np.where(kind == 0, 0, 2 * self._ids[0])[order]
        code = base + np.concatenate([self.first, self.second])[order] + last * np.array(self._ids)[kind[order]]
        closed = np.concatenate([[0], np.cumsum(last & (kind[order] == 1))])
        at = 0
        for size in self.sizes.sum(axis=1).tolist():
            text = "".join(map(self._written.__getitem__, code[at : at + size].tolist()))
            yield int(closed[at + size] - closed[at]), text[:-1]
            at += size


def _portions(ids: list, texts: list[str]) -> Iterator[tuple[list, list[str]]]:
    start, size = 0, 0
    for at, text in enumerate(texts):
        if at > start and size + len(text) > CHARACTERS:
            yield ids[start:at], texts[start:at]
            start, size = at, 0
        size += len(text)
    yield ids[start:], texts[start:]


_COUNTS = ["n_a", "n_b", "n_groups", "n_links"]
_ALIGNED = pa.schema([("doc_id", pa.int64()), *((c, pa.int64()) for c in _COUNTS), ("groups", pa.string()), ("links", pa.binary())])


def align(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", vocabulary: str | None = None,
    pieces: str | None = None, digest: bool = False,
) -> DataFrame:
    """Align the tokens of both tokenizers in every text.

    Returns one row per input row: ``doc_id``, the numbers of tokens (``n_a``,
    ``n_b``), of groups and of overlapping pairs, the ``groups`` as text (or their
    SHA-256 with ``digest``), and the distinct linked ids in ``links``, packed for
    ``link_totals``. Null and empty texts and those that a tokenizer can't give
    back have no tokens. A null id stays null; repeated rows repeat.
    """
    shipped = shipped_vocabulary(docs.sparkSession, vocabulary)
    with open(pieces or vocabulary_file(name=PIECE_VOCABULARY), "rb") as file:
        model = docs.sparkSession.sparkContext.broadcast(file.read())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizers = _tokenizers(shipped.value, model.value)

        def rows():
            for batch in batches:
                for ids, texts in _portions(batch["id"].to_pylist(), batch["text"].to_pylist()):
                    aligned = Aligned(tokenizers, texts)
                    for at, (key, (n_groups, groups)) in enumerate(zip(ids, aligned.groups(), strict=True)):
                        links, times = aligned.links(at)
                        if digest and groups:
                            groups = hashlib.sha256(groups.encode()).hexdigest()
                        yield key, *aligned.sizes[at].tolist(), n_groups, int(times.sum()), groups, _packed(links, times)

        return rows_to_batches(rows(), _ALIGNED)

    counts = ", ".join(f"{c} long" for c in _COUNTS)
    return id_and_text(docs, id_col, text_col).mapInArrow(run, f"doc_id long, {counts}, groups string, links binary")


def _packed(links: np.ndarray, times: np.ndarray) -> bytes:
    """Links as steps from one to the next, with their frequencies; compressed."""
    data = np.concatenate([np.diff(links, prepend=0), times]).astype("<u4").tobytes()
    return len(data).to_bytes(4, "little") + pa.compress(data, codec="zstd", asbytes=True)


def _unpacked(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Links, frequencies and the number of links of each row."""
    links, times, sizes = [np.empty(0, np.int64)], [np.empty(0, np.int64)], []
    for packed in column.to_pylist():
        data = pa.decompress(packed[4:], int.from_bytes(packed[:4], "little"), codec="zstd", asbytes=True)
        steps, often = np.frombuffer(data, "<u4").astype(np.int64).reshape(2, -1)
        links.append(np.cumsum(steps))
        times.append(often)
        sizes.append(len(steps))
    return np.concatenate(links), np.concatenate(times), np.array(sizes, np.int64)


def link_counts(aligned: DataFrame, second_ids: int) -> DataFrame:
    """In how many documents each ``link`` occurs, and whether it is among its first id's most frequent ones."""
    schema = pa.schema([("link", pa.int64()), ("docs", pa.int64())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, docs = np.empty(0, np.int64), np.empty(0, np.int64)
        for batch in batches:
            links, _, _ = _unpacked(batch["links"])
            distinct, place = np.unique(np.concatenate([known, links]), return_inverse=True)
            weights = np.concatenate([docs, np.ones(len(links), np.int64)])
            known, docs = distinct, np.bincount(place, weights, len(distinct)).astype(np.int64)
            if len(known) > HELD_LINKS:
                yield from _sliced(known, docs, schema)
                known, docs = known[:0], docs[:0]
        yield from _sliced(known, docs, schema)

    counts = bounded_batches(aligned.select("links")).mapInArrow(run, "link long, docs long")
    counts = durable(counts.groupBy("link").agg(F.sum("docs").alias("docs")).withColumn("first_id", F.floor(F.col("link") / second_ids)))
    highest = counts.groupBy("first_id").agg(F.max("docs").alias("most"))  # a row per token of the vocabulary
    return counts.join(F.broadcast(highest), "first_id").select("link", "docs", (F.col("docs") == F.col("most")).alias("best"))


def _sliced(links: np.ndarray, docs: np.ndarray, schema: pa.Schema, rows: int = 1 << 16) -> Iterator[pa.RecordBatch]:
    for at in range(0, len(links), rows):
        yield pa.RecordBatch.from_arrays([pa.array(links[at : at + rows]), pa.array(docs[at : at + rows])], schema=schema)


def _common(counts: DataFrame, limit: int) -> tuple[int, bool]:
    """From how many documents on at most ``limit`` links occur, and whether these are all links."""
    folds = counts.groupBy(F.floor(F.log2("docs")).alias("fold")).agg(F.count(F.lit(1)).alias("n")).collect()  # under 64 rows
    held, least = 0, 1 << 62
    for fold, n in sorted(map(tuple, folds), reverse=True):
        if held + n > limit:
            return least, False
        held, least = held + n, 1 << fold
    return least, True


def link_totals(aligned: DataFrame, counts: DataFrame, shared_links: int = SHARED_LINKS) -> DataFrame:
    """Add ``n_best`` and ``count_sum`` to aligned documents, over all of their overlapping pairs.

    ``aligned`` must be stored (see ``durable``); it is read once for the links
    that occur in many documents, whose counts every task gets, and the links that
    are missing there are joined with the other counts.
    """
    least, complete = _common(counts, shared_links)
    common = counts.filter(F.col("docs") >= least).toArrow().sort_by("link")  # at most shared_links rows
    table = aligned.sparkSession.sparkContext.broadcast(tuple(common[c].to_numpy() for c in ("link", "docs", "best")))
    kept = [c for c in aligned.columns if c != "links"]
    fields = [f for f in _ALIGNED if f.name in kept]
    schema = pa.schema([*fields, ("row", pa.int64()), ("n_best", pa.int64()), ("count_sum", pa.int64()), ("rare", pa.list_(pa.int64())), ("times", pa.list_(pa.int64()))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, docs, best = table.value
        for batch in batches:
            links, times, sizes = _unpacked(batch["links"])
            place = np.minimum(np.searchsorted(known, links), max(len(known) - 1, 0))
            hit = known[place] == links if len(known) else np.zeros(len(links), bool)
            total = np.zeros((2, len(links) + 1), np.int64)
            if len(known):
                total[:, 1:] = np.cumsum([hit * times * best[place], hit * times * docs[place]], axis=1)
            ends = np.concatenate([[0], np.cumsum(sizes)])
            missing = np.concatenate([[0], np.cumsum(~hit)])[ends]
            lists = [pa.ListArray.from_arrays(pa.array(missing.astype(np.int32)), pa.array(v[~hit])) for v in (links, times)]
            sums = [pa.array(np.diff(t[ends])) for t in total]
            yield pa.RecordBatch.from_arrays([*(batch[f.name] for f in fields), batch["row"], *sums, *lists], schema=schema)

    columns = ", ".join(f"{f.name} {'string' if f.type == pa.string() else 'long'}" for f in fields)
    rows = bounded_batches(aligned).select(*kept, "links", F.monotonically_increasing_id().alias("row")).mapInArrow(
        run, f"{columns}, row long, n_best long, count_sum long, rare array<long>, times array<long>"
    )
    if complete:
        return rows.select(*kept, "n_best", "count_sum")
    rows = durable(rows)
    rare = rows.select("row", F.explode(F.arrays_zip("rare", "times")).alias("of")).select("row", F.col("of.rare").alias("link"), "of.times")
    rare = rare.join(counts.filter(F.col("docs") < least), "link").groupBy("row").agg(
        F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("more_best"), F.sum(F.col("times") * F.col("docs")).alias("more_sum")
    )
    more = lambda total, added: (F.col(total) + F.coalesce(added, F.lit(0))).alias(total)
    return rows.join(rare, "row", "left").select(*kept, more("n_best", "more_best"), more("count_sum", "more_sum"))


def align_corpus(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", vocabulary: str | None = None,
    pieces: str | None = None, digest: bool = False, shared_links: int = SHARED_LINKS,
) -> DataFrame:
    """``align`` with corpus-wide totals per document.

    ``n_best`` counts the overlapping pairs whose ids are linked in as many
    documents as any link of the first id; ``count_sum`` adds up the documents of
    every pair's link.
    """
    processor = sentencepiece.SentencePieceProcessor(model_file=pieces or vocabulary_file(name=PIECE_VOCABULARY))
    aligned = durable(align(docs, id_col, text_col, vocabulary, pieces, digest))
    return link_totals(aligned, link_counts(aligned, processor.get_piece_size()), shared_links)
