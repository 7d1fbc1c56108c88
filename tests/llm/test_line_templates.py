"""Lines dropped by their templates, against a version that compares every line with every template.

All texts are made up for the tests.
"""

from __future__ import annotations

import random
import time
from collections import defaultdict

from barsentry.llm import line_templates as lt


class PlainLeaf(lt.Leaf):
    """Looks at all templates in turn."""

    def add(self, digest, masked):
        words = masked.split(b" ")
        for number, template in enumerate(self.templates):
            same = [a if a == b else lt.FIELD for a, b in zip(words, template, strict=True)]
            if len(words) - same.count(lt.FIELD) + sum(a == b == lt.FIELD for a, b in zip(words, template, strict=True)) >= 0.8 * len(words):
                self.templates[number] = same
                return number
        self.templates.append(words)
        return len(self.templates) - 1


def plain_drops(docs: dict[int, str]) -> dict[int, str]:
    leaves = defaultdict(lambda: defaultdict(set))
    for doc, text in docs.items():
        for line in text.split("\n"):
            if parsed := lt.parse_line(line.encode()):
                leaves[parsed[0]][parsed[1:]].add(doc)
    gone = defaultdict(set)
    for lines in leaves.values():
        leaf, of = PlainLeaf(lt.SIMILARITY), defaultdict(list)
        for digest, masked in sorted(lines):
            of[leaf.add(digest, masked)].append((digest, lines[digest, masked]))
        for number, held in of.items():
            found = set().union(*(d for _, d in held))
            if len(found) >= leaf.documents_needed(number, lt.MIN_DOCUMENTS) and lt.says_something(leaf.templates[number]):
                for digest, where in held:
                    for doc in where - {min(found)}:
                        gone[doc].add(digest)
    keep = lambda doc, line: not ((p := lt.parse_line(line.encode())) and p[1] in gone[doc])
    return {doc: "\n".join(x for x in text.split("\n") if keep(doc, x)) for doc, text in docs.items()}


def test_equals_the_plain_version(documents):
    draw = random.Random(8)
    words = ["please", "read", "our", "terms", "before", "you", "post", "here", "again", "7", "2020-01-02", "=", "é"]
    frames = [[draw.choice(words[:9]) for _ in range(draw.randint(3, 12))] for _ in range(12)]

    def line():
        return " ".join(draw.choice(words) if draw.random() < 0.1 else w for w in draw.choice(frames))

    texts = {i: "\n".join(line() for _ in range(draw.randint(0, 6))) for i in range(150)}
    rows = lt.drop_recurring_lines(documents(list(texts.items()))).collect()
    got = {r["doc_id"]: r["text"] for r in rows}
    assert got == plain_drops(texts) and got != texts


def test_numbers_quantities_and_code_stay(documents):
    texts = [(i, f"{100 + i}\n{i}.50\n{2000 + i}\n{i} g\nx{i} = y{i} + {i}\n{i} {i + 1} {i + 2} {i + 3} total\nSign up for our weekly letter {i}") for i in range(8)]
    for row in lt.drop_recurring_lines(documents(texts)).collect():
        text = dict(texts)[row["doc_id"]]
        assert row["text"] == (text if row["doc_id"] == 0 else text.rsplit("\n", 1)[0])


def test_long_passages_of_numbers_are_compared_by_value(documents):
    passage = " ".join(f"item{i} costs {i}" for i in range(40))
    other = passage.replace("costs 3", "costs 9")
    rows = lt.drop_recurring_lines(documents([(1, f"a\n{passage}"), (2, f"b\n{passage}"), (3, other.replace("item", "thing"))])).collect()
    assert {r["doc_id"]: r["n_dropped"] for r in rows} == {1: 0, 2: 1, 3: 0}


def test_time_per_line_does_not_grow_with_the_leaf():
    def seconds(lines: int) -> float:
        draw, leaf = random.Random(1), lt.Leaf(lt.SIMILARITY)
        made = [b"the same start " + b" ".join(b"w%d" % draw.randrange(5000) for _ in range(9)) for _ in range(lines)]
        start = time.perf_counter()
        for number, words in enumerate(made):
            leaf.add(b"%d" % number, words)
        return time.perf_counter() - start

    assert seconds(16_000) < 16 * max(seconds(4_000), 0.02)


def test_empty_table(documents):
    assert lt.drop_recurring_lines(documents([]).limit(0)).count() == 0
