"""Aligned tokenizers against a plain version that compares every pair of tokens. All texts are made up for the tests."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from barsentry.llm import alignment, bpe


@pytest.fixture(scope="module")
def libraries():
    first = Tokenizer.from_file(bpe.vocabulary_file())
    first.encode_special_tokens = True
    return first, sentencepiece.SentencePieceProcessor(model_file=bpe.vocabulary_file(name=alignment.PIECE_VOCABULARY))


def plain(libraries, texts):
    """Spans, overlapping pairs and cuts by definition; then counts over all texts."""
    first, second = libraries
    table = bpe._byte_characters()
    docs = []
    for text in texts:
        whole = (" " + (text or "")).encode()
        a = [(i, bytes(table[c] for c in first.id_to_token(i))) for i in first.encode(" " + (text or ""), add_special_tokens=False).ids]
        b = []
        for i in second.encode(text or ""):
            piece = second.id_to_piece(i)
            b.append((i, bytes([int(piece[1:-1], 16)]) if second.is_byte(i) else piece.replace("▁", " ").encode()))
        if not text or b"".join(x for _, x in a) != whole or b"".join(x for _, x in b) != whole:
            docs.append(([], [], [], ""))
            continue
        spans = []
        for tokens in (a, b):
            at, found = 0, []
            for i, x in tokens:
                found.append((i, at, at + len(x)))
                at += len(x)
            spans.append(found)
        pairs = [(i, j) for i, s, e in spans[0] for j, t, f in spans[1] if s < f and t < e]
        cuts = sorted({e for _, _, e in spans[0]} & {e for _, _, e in spans[1]})
        groups, low = [], 0
        for cut in cuts:
            groups.append("|".join(",".join(str(i) for i, s, e in kind if low <= s and e <= cut) for kind in spans))
            low = cut
        docs.append((spans[0], spans[1], pairs, ";".join(groups)))
    counts = Counter(p for d in docs for p in set(d[2]))
    most: Counter = Counter()
    for (i, _), n in counts.items():
        most[i] = max(most[i], n)
    return [
        (len(a), len(b), len(groups.split(";")) if groups else 0, len(pairs), groups,
         sum(counts[p] == most[p[0]] for p in pairs), sum(counts[p] for p in pairs))
        for a, b, pairs, groups in docs
    ]


def some_texts():
    draw = random.Random(4)
    parts = ["a", "ing", " ", "  ", "\n", "é", "中", "1234", "...", "\t", "the ", "Straße ", "▁", "😀", "<|endoftext|>", "</s>", "unusual"]
    return [None, "", " ", "the the the", *("".join(draw.choices(parts, k=draw.randint(1, 30))) for _ in range(150))]


@pytest.mark.parametrize("shared_links", [0, 40, alignment.SHARED_LINKS])
def test_totals_equal_the_plain_version(spark, documents, libraries, shared_links):
    texts = some_texts()
    rows = alignment.align_corpus(documents(list(enumerate(texts))), shared_links=shared_links).collect()
    got = [tuple(r)[1:] for r in sorted(rows, key=lambda r: r["doc_id"])]
    assert got == plain(libraries, texts)


def test_groups_of_random_cuts():
    draw = np.random.default_rng(2)
    for _ in range(200):
        length = int(draw.integers(1, 60))
        ends = [np.append(np.flatnonzero(draw.random(length - 1) < share) + 1, length) for share in (0.5, 0.3)]
        joint = np.intersect1d(*ends)
        for found, e in zip(alignment.groups_of(*ends), ends, strict=True):
            assert found.tolist() == np.searchsorted(joint, e, "left").tolist()


def test_odd_rows(odd_documents, spark):
    rows = alignment.align_corpus(odd_documents).collect()
    assert len(rows) == odd_documents.count()
    assert sum(r["n_a"] == 0 for r in rows) == 3  # two null texts and an empty one
    assert alignment.align_corpus(odd_documents.limit(0)).count() == 0
