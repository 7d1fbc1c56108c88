"""Byte-level BPE encoding and decoding in constant memory.

Encoding is a streaming transducer. From the merge list alone it computes how
far text to the right can still change a token (the *lookahead*): a token that
ends at least that many bytes before the end of what has been read is stable
and is emitted at once. Encoding therefore never needs a whole text, or even a
whole word, in its buffer. Decoding is a state machine from bytes to text that
holds at most one unfinished character.
"""

from __future__ import annotations

import codecs
import hashlib
import json
import os
from array import array
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache

import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame, SparkSession

from barsentry.llm.batches import id_and_text, rows_to_batches

DEFAULT_VOCABULARY = "byte_bpe_50k.json"

# How byte-level BPE cuts text into pre-tokens before merging.
PRE_TOKENS = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
_WORD_START = regex.compile(r"(?<=\S) (?=\S)")
_WIDE_SPACE = regex.compile(r" \s|\s ")
# What continues a pre-token whose last character is of the given kind.
_LETTERS = regex.compile(r"\p{L}+")
_NUMBERS = regex.compile(r"\p{N}+")
_SPACES = regex.compile(r"\s+")
_OTHERS = regex.compile(r"[^\s\p{L}\p{N}]+")

def vocabulary_file(folder: str | None = None, name: str = DEFAULT_VOCABULARY) -> str:
    """Path of a vocabulary file; the folder defaults to the one TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def _byte_characters() -> dict[str, int]:
    """The printable character that stands for each byte in a byte-level vocabulary."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in set(printable)]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(rest)}


class Vocabulary:
    """Tokens, merges and special tokens of a byte-level BPE vocabulary in JSON form."""

    def __init__(self, definition: str):
        spec = json.loads(definition)
        model, chars = spec["model"], _byte_characters()
        as_bytes = lambda token: bytes(map(chars.__getitem__, token))
        self.special = {t["content"]: t["id"] for t in spec.get("added_tokens", [])}
        self.token_bytes: dict[int, bytes] = {
            i: as_bytes(t) for t, i in model["vocab"].items() if t not in self.special
        }
        self.token_bytes |= {i: t.encode() for t, i in self.special.items()}
        self.byte_ids = [0] * 256
        for i, b in self.token_bytes.items():
            if len(b) == 1:
                self.byte_ids[b[0]] = i
        # (left id, right id) -> rank, and rank -> merged id
        self.ranks: dict[tuple[int, int], int] = {}
        self.merged: list[int] = []
        vocab = model["vocab"]
        for rank, merge in enumerate(model["merges"]):
            left, right = merge.split(" ") if isinstance(merge, str) else merge
            self.ranks[vocab[left], vocab[right]] = rank
            self.merged.append(vocab[left + right])
        self.lookahead = self._lookahead()
        self.longest = max(map(len, self.token_bytes.values()))
        ordinary = {b: i for i, b in self.token_bytes.items() if i not in self.special.values()}
        if self.merged != sorted(self.merged):
            raise ValueError("the vocabulary numbers its tokens in another order than its merges")
        self._words = tiktoken.Encoding(
            "words", pat_str=PRE_TOKENS.pattern, mergeable_ranks=ordinary, special_tokens={}
        )

    def _lookahead(self) -> int:
        """Bytes of right context after which a token can no longer change.

        Read more text, and a merge may now take the last common token ``u`` of
        the old and the new tokenisation; the boundary up to which both agree
        moves left by ``u``. It can move again only through a later merge whose
        right part begins with ``u``. The longest such chain bounds the distance.
        """
        first_part: dict[int, int] = {}
        reach: dict[int, int] = {}
        farthest = 0
        for (left, right), rank in self.ranks.items():
            chain, part = 0, right
            while part is not None:
                chain = max(chain, reach.get(part, 0))
                part = first_part.get(part)
            chain += len(self.token_bytes[left])
            reach[left] = max(reach.get(left, 0), chain)
            first_part.setdefault(self.merged[rank], left)
            farthest = max(farthest, chain)
        return farthest

    def encode_words(self, text: str) -> bytes:
        """Ids of text whose first and last pre-tokens are complete, by a compiled library."""
        return self._words.encode_to_numpy(text, disallowed_special=()).astype("<u4").tobytes()

    def merge(self, piece: bytes) -> list[int]:
        """Token ids of a short run of bytes, lowest-ranked merge first."""
        ids = [self.byte_ids[b] for b in piece]
        rank_of, never = self.ranks.get, len(self.merged)
        ranks = [rank_of(pair, never) for pair in zip(ids, ids[1:])]
        while ranks and (best := min(ranks)) < never:
            at = ranks.index(best)
            ids[at : at + 2] = [self.merged[best]]
            del ranks[at]
            if at:
                ranks[at - 1] = rank_of((ids[at - 1], ids[at]), never)
            if at < len(ranks):
                ranks[at] = rank_of((ids[at], ids[at + 1]), never)
        return ids


class PieceTransducer:
    """Encodes one pre-token that arrives in parts, emitting each token once it is stable."""

    def __init__(self, vocabulary: Vocabulary):
        self._v = vocabulary
        self._window = 2 * vocabulary.lookahead + vocabulary.longest
        self._held = b""

    def feed(self, part: bytes) -> Iterator[int]:
        """Tokens that no later byte can change."""
        for at in range(0, len(part), self._window):
            self._held += part[at : at + self._window]
            if len(self._held) > self._window:
                yield from self._stable()

    def _stable(self) -> Iterator[int]:
        safe, done = len(self._held) - self._v.lookahead, 0
        for token in self._v.merge(self._held):
            end = done + len(self._v.token_bytes[token])
            if end > safe:
                break
            yield token
            done = end
        self._held = self._held[done:]

    def finish(self) -> Iterator[int]:
        """The tokens of what is left; the transducer is then ready for another pre-token."""
        rest, self._held = self._held, b""
        yield from self._v.merge(rest)


class WordEncoder:
    """Encodes text by passing each pre-token through the transducer, once while its ids are remembered."""

    HELD = 1 << 19  # words and pre-tokens remembered at a time
    LONGEST = 64  # characters of a remembered one

    def __init__(self, vocabulary: Vocabulary):
        self._transducer = PieceTransducer(vocabulary)
        self._pieces = _Remembered(self._piece)
        self._words = _Remembered(lambda word: self._pre_tokens(" " + word))

    def __call__(self, text: str) -> bytes:
        """Ids of text whose first and last pre-tokens are complete."""
        # a single space between two other characters always begins a pre-token
        words = text.split(" ") if _WIDE_SPACE.search(text) is None else _WORD_START.split(text)
        return self._pre_tokens(words[0]) + b"".join(map(self._words.__getitem__, words[1:]))

    def _pre_tokens(self, text: str) -> bytes:
        return b"".join(map(self._pieces.__getitem__, PRE_TOKENS.findall(text)))

    def _piece(self, piece: str) -> bytes:
        return array("I", [*self._transducer.feed(piece.encode()), *self._transducer.finish()]).tobytes()


class _Remembered(dict):
    """Results of a function of text; all are forgotten when there are too many."""

    def __init__(self, function: Callable[[str], bytes]):
        super().__init__()
        self._function = function

    def __missing__(self, text: str) -> bytes:
        found = self._function(text)
        if len(text) <= WordEncoder.LONGEST:
            if len(self) >= WordEncoder.HELD:
                self.clear()
            self[text] = found
        return found


class StreamingEncoder:
    """Encodes text that arrives in parts of any size, holding a bounded buffer.

    Ids come as bytes, four for each token (little-endian, unsigned). Text up to
    the last space between two words can't change any more and is encoded at
    once by ``words``; a long stretch without one goes through the ``PieceTransducer``.
    Special tokens are not looked for here; ``TextEncoder`` cuts them out first.
    """

    MARGIN = 3  # characters that decide where a contraction or white space ends

    def __init__(self, vocabulary: Vocabulary, words: Callable[[str], bytes] | None = None):
        self._vocabulary = vocabulary
        self._words = words or vocabulary.encode_words
        self._piece = PieceTransducer(vocabulary)
        self._text = ""
        self._run: regex.Pattern | None = None  # what continues the pre-token in progress

    def feed(self, part: str) -> bytes:
        """Ids that no later text can change."""
        self._text += part
        return b"".join(self._advance(last=False))

    def finish(self, part: str = "") -> bytes:
        """Ids of all that is left; the encoder is then ready for another text."""
        self._text += part
        return b"".join(self._advance(last=True))

    def _advance(self, last: bool) -> Iterator[bytes]:
        if self._run is not None:
            yield self._continue_run(last)
        if self._run is None and last:
            yield self._words(self._text)
            self._text = ""
        elif self._run is None:
            if cut := _last_word_start(self._text):
                yield self._words(self._text[:cut])
                self._text = self._text[cut:]
            if len(self._text) > self._vocabulary.lookahead:
                yield self._long_piece()

    def _long_piece(self) -> bytes:
        """Pass the pre-tokens of a stretch without word starts on, leaving the last one open."""
        ids: list[int] = []
        while found := PRE_TOKENS.match(self._text):
            end = found.end()
            if end + self.MARGIN > len(self._text):
                if end > 2 * self.MARGIN:
                    end = len(self._text) - self.MARGIN
                    ids += self._piece.feed(self._text[:end].encode())
                    self._run = _kind(self._text[end - 1])
                    self._text = self._text[end:]
                break
            ids += self._piece.feed(found[0].encode())
            ids += self._piece.finish()
            self._text = self._text[end:]
        return array("I", ids).tobytes()

    def _continue_run(self, last: bool) -> bytes:
        more = self._run.match(self._text)
        end = more.end() if more else 0
        ended = last or end + self.MARGIN <= len(self._text)
        if not ended:
            end = max(0, min(end, len(self._text) - self.MARGIN))
        elif self._run is _SPACES and 0 < end < len(self._text):
            end -= 1  # the last space belongs to what follows
        ids = [*self._piece.feed(self._text[:end].encode())]
        self._text = self._text[end:]
        if ended:
            ids += self._piece.finish()
            self._run = None
        return array("I", ids).tobytes()


def _last_word_start(text: str) -> int:
    """Where the last space stands that has a word on either side; 0 if there is none."""
    at = text.rfind(" ", 1, len(text) - 1)
    while at > 0 and (text[at - 1].isspace() or text[at + 1].isspace()):
        at = text.rfind(" ", 1, at)
    return max(at, 0)


def _kind(char: str) -> regex.Pattern:
    return next(p for p in (_LETTERS, _NUMBERS, _SPACES, _OTHERS) if p.match(char))


class TextEncoder:
    """Encodes whole texts, special tokens included, part by part."""

    PART = 1 << 16  # characters

    def __init__(self, vocabulary: Vocabulary, words: Callable[[str], bytes] | None = None):
        self.vocabulary = vocabulary
        self._stream = StreamingEncoder(vocabulary, words)
        names = sorted(vocabulary.special, key=len, reverse=True)
        self._special = regex.compile("|".join(map(regex.escape, names))) if names else None

    def _plain(self, text: str) -> bytes:
        at, ids = 0, []
        while len(text) - at > self.PART:
            ids.append(self._stream.feed(text[at : at + self.PART]))
            at += self.PART
        return b"".join([*ids, self._stream.finish(text[at:])])

    def encode(self, text: str) -> bytes:
        """Ids as little-endian unsigned 32-bit numbers."""
        if self._special is None or not any(name in text for name in self.vocabulary.special):
            return self._plain(text)
        out, at = [], 0
        for found in self._special.finditer(text):
            out += [self._plain(text[at : found.start()]), array("I", [self.vocabulary.special[found[0]]]).tobytes()]
            at = found.end()
        return b"".join([*out, self._plain(text[at:])])


class StreamingDecoder:
    """Turns token ids into text step by step; bytes that are no UTF-8 become U+FFFD."""

    def __init__(self, vocabulary: Vocabulary):
        self._bytes = vocabulary.token_bytes
        self._state = codecs.getincrementaldecoder("utf-8")("replace")

    def feed(self, ids: Iterable[int]) -> str:
        return self._state.decode(b"".join(map(self._bytes.__getitem__, ids)))

    def finish(self) -> str:
        return self._state.decode(b"", final=True)


@lru_cache(maxsize=2)
def worker_encoder(definition: str) -> TextEncoder:
    """The encoder that a Python worker keeps between batches and tasks."""
    return TextEncoder(Vocabulary(definition))


@lru_cache(maxsize=2)
def worker_transducer(definition: str) -> TextEncoder:
    """As ``worker_encoder``, with every pre-token encoded by the transducer instead of a library."""
    vocabulary = Vocabulary(definition)
    return TextEncoder(vocabulary, WordEncoder(vocabulary))


def shipped_vocabulary(spark: SparkSession, path: str | None = None):
    """A broadcast of the vocabulary file (a few megabytes at any corpus size)."""
    with open(path or vocabulary_file(), encoding="utf-8") as file:
        return spark.sparkContext.broadcast(file.read())


DECODE_STEP = 1 << 16  # token ids decoded at a time


def encode_and_decode(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", vocabulary: str | None = None
) -> DataFrame:
    """Encode every whole text and decode it again.

    Returns one row per input row: ``doc_id``, ``n_tokens``, ``ids`` (binary,
    little-endian unsigned 32-bit) and ``decoded`` (string). A null text counts
    as empty and has no tokens; a null id stays null; repeated rows repeat.
    """
    return _per_text(
        docs, id_col, text_col, vocabulary, "doc_id long, n_tokens long, ids binary, decoded string",
        pa.schema([("doc_id", pa.int64()), ("n_tokens", pa.int64()), ("ids", pa.binary()), ("decoded", pa.string())]),
        lambda ids, parts: (len(ids) // 4, ids, "".join(parts)),
    )


def encoding_digests(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", vocabulary: str | None = None
) -> DataFrame:
    """As ``encode_and_decode``, but with SHA-256 digests of the ids and of the decoded text.

    The decoded text is hashed part by part and is never held as a whole.
    """

    def digests(ids: bytes, parts: Iterator[str]) -> tuple:
        text = hashlib.sha256()
        for part in parts:
            text.update(part.encode())
        return len(ids) // 4, hashlib.sha256(ids).hexdigest(), text.hexdigest()

    return _per_text(
        docs, id_col, text_col, vocabulary,
        "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string",
        pa.schema([("doc_id", pa.int64()), ("n_tokens", pa.int64()), ("ids_sha256", pa.string()), ("decoded_sha256", pa.string())]),
        digests,
    )


def _decoded(vocabulary: Vocabulary, ids: bytes) -> Iterator[str]:
    decoder, tokens = StreamingDecoder(vocabulary), memoryview(ids).cast("I")
    for at in range(0, len(tokens), DECODE_STEP):
        yield decoder.feed(tokens[at : at + DECODE_STEP])
    yield decoder.finish()


def _per_text(docs, id_col, text_col, vocabulary, returns, schema, result) -> DataFrame:
    shipped = shipped_vocabulary(docs.sparkSession, vocabulary)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = worker_transducer(shipped.value)

        def rows():
            for batch in batches:
                for key, text in zip(batch["id"].to_pylist(), batch["text"].to_pylist(), strict=True):
                    ids = encoder.encode(text)
                    yield key, *result(ids, _decoded(encoder.vocabulary, ids))

        return rows_to_batches(rows(), schema)

    return id_and_text(docs, id_col, text_col).mapInArrow(run, returns)
