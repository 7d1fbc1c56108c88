"""Personal data in texts: patterns propose, checksums confirm, nearby words decide.

A regular expression per kind proposes spans. Validators then confirm them: the
Luhn sum for card numbers, mod-97 for bank accounts, value ranges for network
addresses, digit counts for phone numbers. Kinds that also match harmless
numbers need a word nearby that says what the number is.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable, Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame

from barsentry.llm.batches import bounded_batches, id_and_text, rows_to_batches

CONTEXT_CHARS = 48
CONTEXT_BONUS = 0.4
NEEDED_SCORE = 0.6


class Span(NamedTuple):
    """A find: its kind, its code points from ``start`` up to ``end``, and how sure it is."""

    kind: str
    start: int
    end: int
    score: float


class Kind(NamedTuple):
    """What to look for. Kinds that are ``certain`` need no words nearby."""

    pattern: re.Pattern
    valid: Callable[[str], bool]
    score: float
    context: re.Pattern
    certain: bool = False


def _digits(text: str) -> list[int]:
    return [ord(c) - 48 for c in text if "0" <= c <= "9"]


def luhn(text: str) -> bool:
    """Whether the digits of a number pass the Luhn checksum."""
    digits = _digits(text)[::-1]
    return (sum(digits[::2]) + sum(2 * d - 9 * (d > 4) for d in digits[1::2])) % 10 == 0


def mod97(text: str) -> bool:
    """Whether an account number (IBAN) passes its mod-97 checksum."""
    plain = text.replace(" ", "").upper()
    return 15 <= len(plain) <= 34 and int("".join(str(int(c, 36)) for c in plain[4:] + plain[:4])) % 97 == 1


def _words(*words: str) -> re.Pattern:
    return re.compile(r"(?<![^\W_])(?:" + "|".join(words) + r")(?![^\W_])", re.IGNORECASE)


# Order matters: spans are listed kind by kind.
KINDS: dict[str, Kind] = {
    "email": Kind(
        re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+"),
        lambda s: True, 0.9, _words("e-?mail", "contact", "write"), certain=True,
    ),
    "ip": Kind(
        re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}"),
        lambda s: all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in s.split(".")),
        0.7, _words("ip", "address", "host", "server"), certain=True,
    ),
    "card": Kind(
        re.compile(r"[0-9](?:[ -]?[0-9])+"),
        lambda s: 16 <= len(_digits(s)) <= 19 and luhn(s), 0.8, _words("card", "visa", "mastercard", "credit"), certain=True,
    ),
    "phone": Kind(
        re.compile(r"\+[0-9][ ().0-9-]+[0-9]"),
        lambda s: 8 <= len(_digits(s)) <= 15, 0.7, _words("phone", "tel", "call", "fax", "mobile"), certain=True,
    ),
    "iban": Kind(
        re.compile(r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?![A-Za-z0-9])"),
        mod97, 0.8, _words("iban", "account", "bank"),
    ),
    "short_card": Kind(
        re.compile(r"(?<![0-9])3[47][0-9]{2}[ -]?[0-9]{6}[ -]?[0-9]{5}(?![0-9])"),
        luhn, 0.3, _words("card", "amex", "credit"),
    ),
    "national_id": Kind(
        re.compile(r"(?<![0-9-])(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)[0-9]{4}(?![0-9-])"),
        lambda s: True, 0.3, _words("ssn", "social security"),
    ),
}
BASE_KINDS = tuple(k for k, v in KINDS.items() if v.certain)
_DIGIT = re.compile("[0-9]")
_LOCAL_PART = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")


def _emails(text: str) -> Iterator[re.Match]:
    """Matches of the e-mail pattern, found from each @ outwards."""
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in _LOCAL_PART:
            start -= 1
        found = KINDS["email"].pattern.match(text, start)
        if found:
            yield found
        done = found.end() if found else at + 1
        at = text.find("@", done)


def find_spans(text: str) -> list[Span]:
    """All personal data in a text, by kind and then by place.

    Matches of one kind do not overlap. Finds of kinds that need words nearby
    are left out where they touch another find.
    """
    spans: list[Span] = []
    digits = _DIGIT.search(text) is not None
    covered = bytearray(len(text) if digits else 0)  # characters of the finds so far
    for name, kind in KINDS.items():
        if name == "email":
            matches = _emails(text)
        elif not digits or (name == "phone" and "+" not in text):
            continue
        else:
            matches = kind.pattern.finditer(text)
        for m in matches:
            if not kind.valid(m[0]):
                continue
            start, end = m.span()
            near = text[max(0, start - CONTEXT_CHARS) : start] + "\n" + text[end : end + CONTEXT_CHARS]
            score = min(1.0, kind.score + CONTEXT_BONUS * (kind.context.search(near) is not None))
            if kind.certain or (score >= NEEDED_SCORE and covered.find(1, start, end) < 0):
                spans.append(Span(name, start, end, score))
                if digits:
                    covered[start:end] = b"\1" * (end - start)
    return spans


def mask_edits(spans: list[Span]) -> list[tuple[int, int, str]]:
    """Replacements ``start, end, text`` that hide all spans; overlapping spans become one."""
    edits: list[tuple[int, int, str]] = []
    for s in sorted(spans, key=lambda s: (s.start, -s.end)):
        if edits and s.start < edits[-1][1]:
            edits[-1] = (edits[-1][0], max(edits[-1][1], s.end), edits[-1][2])
        else:
            edits.append((s.start, s.end, f"[{s.kind.upper()}]"))
    return edits


def apply_edits(text: str, edits: list[tuple[int, int, str]]) -> str:
    """The text after replacements that are sorted and do not overlap."""
    parts, at = [], 0
    for start, end, new in edits:
        parts += [text[at:start], new]
        at = end
    return "".join([*parts, text[at:]])


def listed(spans: list[Span]) -> str:
    """Spans as ``kind:start:end``, joined by commas."""
    return ",".join(f"{s.kind}:{s.start}:{s.end}" for s in spans)


def detect(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Find personal data in every whole text.

    Returns one row per input row: ``doc_id``, ``n_email``, ``n_ip``,
    ``n_card``, ``n_phone``, ``base_sha256`` (digest of the list of those four
    kinds) and ``spans`` (the list of all kinds). Null texts count as empty and
    hold nothing; null ids stay null; repeated rows repeat.
    """
    names = [f"n_{k}" for k in BASE_KINDS]
    schema = pa.schema(
        [("doc_id", pa.int64()), *((n, pa.int64()) for n in names), ("base_sha256", pa.string()), ("spans", pa.string())]
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows():
            for batch in batches:
                for key, text in zip(batch["id"].to_pylist(), batch["text"].to_pylist(), strict=True):
                    spans = find_spans(text)
                    base = [s for s in spans if s.kind in BASE_KINDS]
                    counts = [sum(s.kind == k for s in base) for k in BASE_KINDS]
                    yield key, *counts, hashlib.sha256(listed(base).encode()).hexdigest(), listed(spans)

        return rows_to_batches(rows(), schema)

    columns = ", ".join(f"{n} long" for n in names)
    return id_and_text(docs, id_col, text_col).mapInArrow(run, f"doc_id long, {columns}, base_sha256 string, spans string")


def _mapped_text(docs: DataFrame, text_col: str, change: Callable[[str], object], kind: pa.DataType, out: str, ddl: str) -> DataFrame:
    """Add or replace column ``out`` by a function of the text; all other columns stay as they are."""
    bounded_batches(docs)
    place = docs.columns.index(text_col)
    names = [c for c in docs.columns if c != out]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            new = pa.array([None if t is None else change(t) for t in batch.column(place).to_pylist()], type=kind)
            columns = [batch[c] for c in names] + [new]
            yield pa.RecordBatch.from_arrays(columns, names=[*names, out])

    fields = [f for f in docs.schema.fields if f.name != out]
    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in fields), f"`{out}` {ddl}"])
    return docs.mapInArrow(run, schema)


def mask(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """The same rows and columns, with personal data in the text replaced by its kind, as in ``[EMAIL]``.

    Null texts stay null.
    """
    masked = _mapped_text(docs, text_col, lambda t: apply_edits(t, mask_edits(find_spans(t))), pa.string(), text_col, "string")
    return masked.select(*docs.columns)


EDITS = "array<struct<start:int,end:int,text:string>>"


def with_mask_edits(docs: DataFrame, text_col: str = "text", out: str = "edits") -> DataFrame:
    """Add the replacements that would hide personal data, as an array of start, end and new text."""
    item = pa.struct([("start", pa.int32()), ("end", pa.int32()), ("text", pa.string())])
    as_rows = lambda t: [dict(zip(("start", "end", "text"), e, strict=True)) for e in mask_edits(find_spans(t))]
    return _mapped_text(docs, text_col, as_rows, pa.list_(item), out, EDITS)
