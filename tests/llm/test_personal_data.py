"""Personal data against plain patterns and plain overlap tests. All texts are made up for the tests."""

from __future__ import annotations

import random
import re
import time

from barsentry.llm import personal_data as pd

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def plain_valid(kind: str, found: str) -> bool:
    digits = [int(c) for c in found if c.isdigit()]
    if kind == "ip":
        return all(int(p) <= 255 for p in found.split("."))
    if kind == "card":
        doubled = [d if i % 2 == 0 else sum(divmod(2 * d, 10)) for i, d in enumerate(reversed(digits))]
        return 16 <= len(digits) <= 19 and sum(doubled) % 10 == 0
    return kind == "email" or 8 <= len(digits) <= 15


def test_base_finds_equal_the_plain_patterns():
    draw = random.Random(6)
    parts = ["a@b.c", "x.y@", "@", "-", ".", " ", "+", "(0)", "1.2.3.4", "300.1.1.1.1", "4111111111111111", "4111 1111-1111 1111",
             "+49 30 1234567", "12", "7", "é", "ssn 123-45-6789", "\n", "call"]
    found = 0
    for _ in range(3000):
        text = "".join(draw.choices(parts, k=draw.randint(1, 14)))
        want = [(k, m.start(), m.end()) for k, p in PLAIN.items() for m in re.finditer(p, text) if plain_valid(k, m[0])]
        spans = pd.find_spans(text)
        assert [(s.kind, s.start, s.end) for s in spans if s.kind in PLAIN] == want
        extra = [s for s in spans if s.kind not in PLAIN]
        assert not any(s is not o and s.start < o.end and o.start < s.end for s in extra for o in spans)
        found += len(want)
    assert found > 1000


def test_many_finds_in_one_text():
    start = time.perf_counter()
    assert len(pd.find_spans("ssn 123-45-6789 " * 20_000)) == 20_000
    assert time.perf_counter() - start < 5
