"""Page text, quality and personal data. All pages and numbers are made up for the tests."""

from __future__ import annotations

import os
import random
import time

import corpus_pipeline
from barsentry.llm import page_text, personal_data, quality


def test_notice_that_all_stories_have_is_no_part_of_an_article():
    def read(*blocks: str):
        return page_text.read_source("h", f"<article>{''.join(f'<p>{b}</p>' for b in blocks)}</article>")

    notice, quote = "Prices may change", "A line that one story quotes from another"
    story = "The harbour opened a new pier on Monday, and the first ferry left before the band had played"
    page = read(story, quote, notice)
    one, *others = (
        read(text, *more, notice) for text, more in {
            "Rain fell over the hills for nine days": [quote], "The choir sang to a full house again": [],
            "A new bakery replaced the bank": [], "Nobody claimed the lost bicycle": [],
        }.items()
    )
    assert page_text.main_text(page, [one, others[0]], others[1:]).splitlines() == [story, quote]
    assert page_text.main_text(page, [one], others[:1]).splitlines() == [story, quote, notice]


def test_article_without_the_rest_of_the_page():
    page = """<html><head><title>T</title><script>var t="</p>";</script></head><body class="has-sidebar"><header>Site</header>
    <nav><ul><li>Home</ul></nav><div class="cookie-notice">Accept</div><article><h1>Head &amp; line</h1><p>One <b>two<br>
    three<p>Four<form>Search</form><section id=comments><p>First!</section><p>Five</article><footer>&copy;</footer>"""
    assert page_text.main_text(page_text.read_source("h", page)) == "Head & line\nOne two three\nFour\nFive"


def test_lines_shared_with_the_next_page_go(spark):
    frame = "<div>Welcome to this site</div><div>{}</div><div>All prices in cents</div>"
    texts = ["A long story about the first subject of all", "A longer tale with quite another subject", "The third and last of the stories that this site tells"]
    rows = [(i, f"http://h.example/a/{i}", frame.format(t)) for i, t in enumerate(texts)]
    rows += [(10, "http://h.example/b", "<p>copy of a page</p>"), (11, "http://h.example/b", "<p>copy of a page</p>")]
    rows += [(12, None, None), (None, "x", ""), (14, "http://i.example/", "<p>broken <b")]
    got = page_text.extract(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    by_id = {r["page_id"]: r["text"] for r in got}
    assert [by_id[i] for i in range(3)] == texts
    assert by_id[10] == by_id[11] == "copy of a page" and by_id[12] == by_id[None] == "" and by_id[14] == "broken"
    assert page_text.extract(spark.createDataFrame([], "page_id long, url string, html string")).count() == 0


def test_page_text_does_not_depend_on_the_number_of_ranges(spark):
    page = "<div>Site of {0}</div><div>{1}</div><div>Write to {0}</div>"
    story = lambda i: " ".join(f"w{i * j % 97}" for j in range(1, 20))
    rows = [(i, f"http://h{i % 3}.example/{i // 3}", page.format(i % 3, story(i))) for i in range(40)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    for parts in (1, 7, 40):
        assert {r["page_id"]: r["text"] for r in page_text.extract(pages, parts=parts).collect()} == {i: story(i) for i in range(40)}


def test_copies_between_pages_do_not_hide_the_frame(spark):
    """Made-up pages whose frame is in plain blocks, longer than the stories, and which occur up to nine times."""
    frame = "<div>Welcome to the gazette of the long river valley</div><div>{}</div><div>All rights of this site are kept</div>"
    stories = ["Snow fell on Monday", "A bridge opens soon", "Two cats won prizes", "Bread costs more now", "The choir sings tonight"]
    rows = [(10 * i + n, f"http://h.example/{i}/{n}", frame.format(t)) for i, t in enumerate(stories) for n in range(9 if i % 2 else 1)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    for parts in (1, 4, 23):
        assert {r["page_id"]: r["text"] for r in page_text.extract(pages, parts=parts).collect()} == {
            i: stories[i // 10] for i, _, _ in rows
        }


def test_an_edited_copy_keeps_its_story():
    story = [f"<p>Sentence {i} of a story about rivers and boats</p>" for i in range(9)]
    read = lambda lines: page_text.read_source("h", "".join(lines))
    edited = [*story[:4], "<p>Sentence 4 of a story about rivers and ships</p>", *story[5:]]
    assert page_text.main_text(read(story), [read(edited)], [read(story[:7])]).count("\n") == 8


def longest_common(a, b) -> int:
    row = [0] * (len(b) + 1)
    for x in a:
        left = 0
        for j, y in enumerate(b, 1):
            left, row[j] = row[j], left + 1 if x == y else max(row[j], row[j - 1])
    return row[-1]


def is_subsequence(part, whole) -> bool:
    rest = iter(whole)
    return all(x in rest for x in part)


def test_longest_common_lines(monkeypatch):
    assert page_text.common_lines([1, 2, 3, 4, 5], [2, 9, 4, 5, 1]) == {1, 3, 4}
    assert page_text.common_lines([], [1]) == set()
    draw = random.Random(3)
    for bits in (1 << 26, 20):
        monkeypatch.setattr(page_text, "ALIGNED_BITS", bits)
        for _ in range(400):
            a, b = ([draw.randrange(6) for _ in range(draw.randrange(30))] for _ in range(2))
            common = [a[i] for i in sorted(page_text.common_lines(a, b))]
            assert len(common) == longest_common(a, b) and is_subsequence(common, b)


def test_thousands_of_equal_lines_align_quickly():
    started = time.perf_counter()
    assert len(page_text.common_lines([1, 2] * 3000 + [3], [4, 2, 1] * 3000)) >= 5999
    assert time.perf_counter() - started < 5


def test_personal_data_kinds():
    text = "a.b@c.example 1.2.3.400 10.0.0.1, 4111 1111 1111 1111, 4111111111111112 +1 (555) 010-9999 IBAN GB82 WEST 1234 5698 7654 32"
    found = {s.kind: text[s.start : s.end] for s in personal_data.find_spans(text)}
    assert found == {
        "email": "a.b@c.example", "ip": "10.0.0.1", "card": "4111 1111 1111 1111", "phone": "+1 (555) 010-9999",
        "iban": "GB82 WEST 1234 5698 7654 32",
    }
    assert "10.0.0.1" not in personal_data.apply_edits(text, personal_data.mask_edits(personal_data.find_spans(text)))
    assert [s.kind for s in personal_data.find_spans("ssn 123-45-6789")] == ["national_id"]
    assert personal_data.find_spans("order 123-45-6789") == []


def test_personal_data_of_odd_rows(odd_documents):
    assert personal_data.detect(odd_documents).filter("spans = ''").count() == odd_documents.count()
    masked = personal_data.mask(odd_documents)
    assert masked.columns == odd_documents.columns
    assert sorted(map(str, masked.collect())) == sorted(map(str, odd_documents.collect()))


def test_quality_of_held_out_documents(spark):
    folder = os.environ["TEST_DATA_DIR"] + "/sf0.1"
    docs, labels = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("documents", "labels"))
    rows = quality.classify(docs, labels).filter("held_out").join(labels, "doc_id").select("predicted", "quality").collect()
    assert sum(r["predicted"] == r["quality"] for r in rows) > 0.98 * len(rows) > 500


def test_quality_of_odd_rows(spark, odd_documents):
    labels = spark.createDataFrame([(4, 1), (5, 0), (5, 1), (None, 1), (8, None)], "doc_id long, quality int")
    for known in (labels, labels.limit(0)):
        rows = quality.classify(odd_documents, known).collect()
        assert len(rows) == odd_documents.count() and all(0 <= r["score"] <= 1 for r in rows)
    assert {r["score"] for r in rows} == {0.5}


def test_pipeline_stages_take_odd_rows(spark, odd_documents, scratch_dir):
    spark.createDataFrame([(4, 1), (5, 1)], "doc_id long, quality int").write.parquet(f"{scratch_dir}/labels.parquet")
    for docs in (odd_documents, odd_documents.limit(0)):
        for _, stage in corpus_pipeline.STAGES[:-1]:
            assert stage(spark, docs, scratch_dir).columns == docs.columns
            stage(spark, docs, scratch_dir).collect()
    kept = corpus_pipeline.drop_exact_copies(spark, odd_documents, scratch_dir)
    assert kept.filter("doc_id = 10").count() == 1 and kept.filter("doc_id is null").count() == 0


def test_pipeline_runs_from_end_to_end(spark):
    packed = corpus_pipeline.run(spark, os.environ["TEST_DATA_DIR"] + "/sf0.001")
    assert packed.count() > 100 and packed.filter("offset + length > 2048").count() == 0
