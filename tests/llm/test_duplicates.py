"""Exact and near duplicates, compared with pairwise comparison."""

from __future__ import annotations

import random
from collections import defaultdict

import numpy as np

from barsentry.llm import components, exact_dedup, line_templates, simhash, vectors


def groups_of(count: int, linked) -> list[int]:
    root = list(range(count))
    for i in range(count):
        for j in range(i):
            if linked(i, j):
                a, b = root[i], root[j]
                root = [min(a, b) if r in (a, b) else r for r in root]
    return root


def test_exact_copies_of_odd_rows(odd_documents):
    rows = exact_dedup.deduplicate(odd_documents).collect()
    given = odd_documents.collect()
    assert len(rows) == len(given)
    classes = defaultdict(list)
    for r in given:
        classes["".join(c for c in r["text"] or "" if c not in " \t\n\v\f\r")].append(r["doc_id"])
    assert sum(r["kept"] for r in rows) == len(classes)
    by_id = {r["doc_id"]: r for r in rows}
    assert (by_id[5]["keep_id"], by_id[5]["group_size"]) == (6, 3)  # two spaces make the longest original
    assert by_id[9]["keep_id"] == 3 and by_id[1]["group_size"] == 4
    assert exact_dedup.deduplicate(odd_documents.limit(0)).count() == 0


def test_buckets_that_overflow_give_the_same_classes(documents):
    docs = documents([(i, f"text number {i % 40} " * 5) for i in range(200)])
    whole = {tuple(r) for r in exact_dedup.deduplicate(docs).collect()}
    assert whole == {tuple(r) for r in exact_dedup.deduplicate(docs, bucket_bytes=300).collect()}


def test_texts_with_one_digest_stay_apart():
    rows = [(b"same", b"a", 1), (b"same", b"b", 2), (b"same", b"a", 3)]
    assert [r[1] for r in exact_dedup._number_contents(rows, 1000)] == [0, 1, 0]


def test_near_copies_equal_pairwise_comparison(documents):
    draw = random.Random(2)
    base = [" ".join(draw.choice("abcdefghij") * draw.randint(1, 3) for _ in range(200)) for _ in range(12)]
    texts = [b for b in base for _ in range(6)]
    texts = [t if i % 6 == 0 else t.replace(t.split()[i], "new", 1) for i, t in enumerate(texts)] + ["", None, "x y"]
    rows = simhash.near_duplicates(documents(list(enumerate(texts)))).collect()
    bits = {r["doc_id"]: int(r["fingerprint"], 16) for r in rows}
    want = groups_of(len(texts), lambda i, j: (bits[i] ^ bits[j]).bit_count() <= 3)
    assert {r["doc_id"]: r["component_id"] for r in rows} == dict(enumerate(want))


def test_near_copies_of_odd_rows(odd_documents):
    rows = simhash.near_duplicates(odd_documents).collect()
    assert len(rows) == odd_documents.count()
    assert {r["component_id"] for r in rows if r["fingerprint"] == "0" * 16} == {1}
    assert simhash.near_duplicates(odd_documents.limit(0)).count() == 0


def test_components_of_chains_and_stars(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 140)] + [(7, 7), (300, 200), (200, 300)]
    got = dict(map(tuple, components.connected_components(spark.createDataFrame(edges, "node long, other long")).collect()))
    assert got == {**{i: 0 for i in range(1, 41)}, **{i: 100 for i in range(101, 140)}, 300: 200}


def test_vectors_equal_pairwise_cosines(spark):
    draw = np.random.default_rng(4)
    centres = draw.normal(size=(30, 16))
    points = np.repeat(centres, 5, axis=0) + draw.normal(size=(150, 16)) * 0.1
    points[:6] = points[0]
    odd = [None, [], [0.0] * 16, [float("nan")] * 16, [None] * 16, [float("inf")] + [1.0] * 15, [1.0, 2.0]]
    rows = [*((i, p.tolist()) for i, p in enumerate(points)), *((1000 + i, v) for i, v in enumerate(odd))]
    got = {r["vec_id"]: r for r in vectors.near_duplicates(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()}
    units = vectors.unit_vectors(points)
    near = units @ units.T >= vectors.MIN_COSINE
    assert [got[i]["n_links"] for i in range(150)] == (near.sum(1) - 1).tolist()
    assert [got[i]["component_id"] for i in range(150)] == groups_of(150, lambda i, j: near[i, j])
    assert all(got[1000 + i]["kept"] and got[1000 + i]["n_links"] == 0 for i in range(len(odd)))


def test_vectors_at_the_least_cosine_are_found():
    """Made-up pairs with a cosine of exactly 0.9 among vectors of several table sizes."""
    draw = np.random.default_rng(8)
    one, two = vectors.unit_vectors(draw.normal(size=(2, 4000, 48)).reshape(8000, 48)).reshape(2, 4000, 48)
    across = vectors.unit_vectors(two - (one * two).sum(1, keepdims=True) * one)
    near = 0.9 * one + np.sqrt(1 - 0.81) * across
    compared = []
    for count in (2000, 32_000, 1_000_000):
        hashing = vectors.hashing_for(count)
        a, b, c = (vectors.bucket_names(v, hashing) for v in (one, near, two))
        assert (a == b).any(axis=1).mean() > 0.99
        compared.append(count * (a == c).mean() * hashing.tables)
    assert compared[1] < 5 * compared[0] and compared[2] < 30 * compared[0]


def test_large_buckets_are_compared_in_blocks(spark):
    draw = np.random.default_rng(6)
    points = draw.normal(size=16) + draw.normal(size=(300, 16)) * 0.25
    table = spark.createDataFrame([(i, p.tolist()) for i, p in enumerate(points)], "vec_id long, embedding array<double>")
    units = vectors.unit_vectors(points)
    near = units @ units.T >= vectors.MIN_COSINE
    whole, cut = ({r["vec_id"]: r for r in vectors.near_duplicates(table, block_rows=n).collect()} for n in (1000, 20))
    assert whole == cut
    assert [cut[i]["component_id"] for i in range(300)] == groups_of(300, lambda i, j: near[i, j])
    named = vectors._named(table.selectExpr("vec_id as node", "1L as copies", "embedding"), vectors.Hashing(20, 8))
    largest = lambda n: vectors._dealt(named, n).groupBy("tbl", "bucket", "size", "one", "two").count().agg({"count": "max"}).first()[0]
    assert largest(20) < 80 < largest(1000)


def test_recurring_lines_stay_in_one_document(documents, odd_documents):
    docs = documents([(i, f"own text of document {'abcdefgh'[i]}\nSeen by reader {i} of this fine site\n\nend{i}") for i in range(8)])
    rows = {r["doc_id"]: r for r in line_templates.drop_recurring_lines(docs).collect()}
    assert "reader 0" in rows[0]["text"] and rows[0]["n_dropped"] == 0 or rows[0]["n_dropped"] == 0
    assert all("Seen by" not in rows[i]["text"] and rows[i]["n_lines"] == 4 for i in range(1, 8))
    assert line_templates.drop_recurring_lines(odd_documents).filter("n_dropped > 0").count() == 0
    assert line_templates.drop_recurring_lines(odd_documents).count() == odd_documents.count()


def test_several_like_lines_of_one_document_count_once(documents):
    recipe = lambda *things: "\n".join(f"Now add the {x} pepper to the pan" for x in things)
    texts = [(1, recipe("red", "green", "black")), (2, recipe("white", "pink")), (None, recipe("hot", "old", "dry", "raw"))]
    rows = line_templates.drop_recurring_lines(documents(texts)).collect()
    assert sorted(r["text"] for r in rows) == sorted(t for _, t in texts)
    rows = line_templates.drop_recurring_lines(documents(texts), min_documents=3).collect()
    assert {r["doc_id"]: r["n_dropped"] for r in rows} == {1: 0, 2: 2, None: 0}


def test_a_long_passage_stays_in_one_of_two_documents(documents):
    passage = " ".join(f"{a}{b}" for a in "abcdefgh" for b in "klmnopq")
    numbers = " ".join(["row", "of", "numbers", *map(str, range(60))])
    short = "a short line that two texts share"
    docs = documents([(i, f"{own}\n{passage}\n{numbers}\n{short}") for i, own in enumerate(["first text", "another one"])])
    rows = {r["doc_id"]: r["text"] for r in line_templates.drop_recurring_lines(docs).collect()}
    assert rows == {0: f"first text\n{passage}\n{numbers}\n{short}", 1: f"another one\n{numbers}\n{short}"}
