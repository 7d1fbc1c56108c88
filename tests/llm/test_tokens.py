"""Encoding, packing and counting tokens, compared with the tokenizers library."""

from __future__ import annotations

import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from barsentry.llm import bpe, packing, personal_data, token_counts


@pytest.fixture(scope="module")
def vocabulary():
    with open(bpe.vocabulary_file(), encoding="utf-8") as file:
        return bpe.Vocabulary(file.read())


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(bpe.vocabulary_file())


def ids(found: bytes) -> list[int]:
    return np.frombuffer(found, "<u4").tolist()


def random_texts(count: int, repeat: int = 1):
    draw = random.Random(5)
    parts = ["a", "ing", " ", "  ", "\n", "'s", "'", "'ll", "é", "中", "1", "...", "\t", "==", " ", "\r\n"]
    for _ in range(count):
        yield "".join(draw.choice(parts) * draw.choice([1, repeat]) for _ in range(draw.randint(0, 25)))


def test_streamed_ids_equal_the_library(vocabulary, library):
    draw, transducer = random.Random(7), bpe.WordEncoder(vocabulary)
    for text in [*random_texts(800), *random_texts(60, repeat=400)]:
        want = library.encode(text, add_special_tokens=False).ids
        assert ids(bpe.TextEncoder(vocabulary).encode(text)) == want
        assert ids(bpe.TextEncoder(vocabulary, transducer).encode(text)) == want
        stream, got, at = bpe.StreamingEncoder(vocabulary, transducer), [], 0
        while at < len(text):
            step = draw.randint(1, 300)
            got += ids(stream.feed(text[at : at + step]))
            at += step
            assert len(stream._text) < 4 * vocabulary.lookahead
        assert got + ids(stream.finish()) == want


def test_every_new_word_passes_the_transducer(vocabulary, monkeypatch):
    seen = []
    feed = bpe.PieceTransducer.feed
    monkeypatch.setattr(bpe.PieceTransducer, "feed", lambda self, part: seen.append(part) or feed(self, part))
    monkeypatch.setattr(bpe.WordEncoder, "HELD", 4)
    words = bpe.WordEncoder(vocabulary)
    first = words("one two, two one")
    assert seen == [b"one", b" two", b",", b" one"]
    words("a few more words to remember")
    assert words("one two, two one") == first == vocabulary.encode_words("one two, two one")


def test_decoding_of_any_ids(vocabulary, library):
    draw = random.Random(9)
    for _ in range(500):
        tokens = [draw.randrange(50257) for _ in range(10)]
        decoder = bpe.StreamingDecoder(vocabulary)
        assert "".join(decoder.feed([t]) for t in tokens) + decoder.finish() == library.decode(tokens, skip_special_tokens=False)


def test_round_trip_of_odd_rows(odd_documents, library):
    rows = bpe.encode_and_decode(odd_documents).collect()
    assert len(rows) == odd_documents.count()
    for row in rows:
        assert ids(row["ids"]) == library.encode(row["decoded"], add_special_tokens=False).ids
        assert row["n_tokens"] == len(row["ids"]) // 4
    assert sorted(r["decoded"] for r in rows) == sorted(r["text"] or "" for r in odd_documents.collect())
    assert bpe.encode_and_decode(odd_documents.limit(0)).count() == 0


def test_packing_covers_every_token_once(odd_documents, library):
    rows = packing.pack_documents(odd_documents).collect()
    places = {}
    for r in rows:
        places.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    for inside in places.values():
        end = 0
        for offset, length in sorted(inside):
            assert offset == end
            end += length
        assert end <= packing.SEQUENCE_TOKENS
    assert len(places) == packing.lower_bound(np.array([r["length"] for r in rows]), packing.SEQUENCE_TOKENS)
    tokens = library.encode("word " * 60_000, add_special_tokens=False).ids + [0]
    for r in rows:
        if r["doc_id"] == 8:
            assert ids(r["ids"]) == tokens[r["start"] : r["start"] + r["length"]]
    assert packing.pack_documents(odd_documents.limit(0)).count() == 0


def test_packed_sequences_hold_the_tokens_of_every_text(documents, library):
    texts = {i: f"story {i} " * (1 + i * 7 % 23) for i in range(60)}
    rows = packing.pack_documents(documents(list(texts.items())), capacity=32, per_group=10).collect()
    found = {}
    for r in sorted(rows, key=lambda r: (r["doc_id"], r["start"])):
        found.setdefault(r["doc_id"], []).extend(ids(r["ids"]))
    assert {i: library.decode(t[:-1]) for i, t in found.items()} == texts
    assert {t[-1] for t in found.values()} == {packing.SEPARATOR}


def test_partitions_with_gaps_exchange_documents(documents):
    docs = documents([(i, "a " * (3 + i % 7)) for i in range(120)])
    alone = packing.pack_documents(docs, capacity=16, per_group=6, exchanges=0)
    together = packing.pack_documents(docs, capacity=16, per_group=6)
    count = lambda df: df.select("sequence_id").distinct().count()
    assert count(together) <= count(alone) and together.count() == alone.count()


def test_bounds_never_exceed_a_packing():
    draw = np.random.default_rng(3)
    for _ in range(200):
        lengths = draw.integers(1, 20, draw.integers(1, 40))
        bins, offsets = packing.best_fit_decreasing(lengths, 20)
        assert packing.lower_bound(lengths, 20) <= bins.max() + 1
        assert np.bincount(bins, lengths).max() <= 20 and (offsets + lengths <= 20).all()


def test_counts_follow_edits(vocabulary):
    draw, encoder = random.Random(11), bpe.TextEncoder(vocabulary)
    for text in random_texts(1000):
        tree = token_counts.CountTree(text, encoder, leaf_chars=5)
        for _ in range(3):
            places = sorted(draw.sample(range(len(text) + 1), min(len(text) + 1, 4) // 2 * 2))
            new = ["", " ", "x", "'s\n", " q ", "one two three four", "<|endoftext|>"]
            edits = [(a, b, draw.choice(new)) for a, b in zip(places[::2], places[1::2])]
            tree.edit(edits)
            text = personal_data.apply_edits(text, edits)
            assert tree.text == text and tree.total == len(encoder.encode(text)) // 4
            tree = token_counts.CountTree(text, encoder, leaf_chars=5, leaves=tree.leaves)


def test_stored_trees_encode_only_what_an_edit_touches(documents, odd_documents, library):
    trees = token_counts.count_trees(documents([(1, "some words " * 5000), (2, "a <|endoftext|> b"), (None, None)]))
    for start, new in ((20_000, "other"), (40_000, None), (3, "")):
        edits = trees.sparkSession.createDataFrame([(1, start, start + 4, new), (99, 0, 1, "x")], "doc_id long, start int, end int, text string")
        trees = token_counts.edit_trees(trees.drop("reencoded_chars"), edits)
        rows = {r["doc_id"]: r for r in trees.collect()}
        assert len(rows) == 3 and 0 < rows[1]["reencoded_chars"] < 2000 and rows[2]["reencoded_chars"] == 0
        assert all(r["n_tokens"] == len(library.encode(r["text"], add_special_tokens=False).ids) for r in rows.values())
    assert token_counts.edit_trees(token_counts.count_trees(odd_documents), edits.limit(0)).count() == odd_documents.count()


def test_counts_of_odd_rows(odd_documents):
    rows = token_counts.count_edited(personal_data.with_mask_edits(odd_documents)).collect()
    assert len(rows) == odd_documents.count()
    assert all(r["n_tokens"] == r["n_tokens_before"] for r in rows)
