"""WARC archives written and read back. All pages are made up for the tests."""

from __future__ import annotations

import gzip
import hashlib
import io
import os

import pyarrow as pa

from barsentry.llm import warc

PAGES = "page_id long, url string, html string, payload string, digest string"
LONG = "<p>é</p>" * 400


def pages(spark, rows):
    return spark.createDataFrame([(i, u, h, "other", None) for i, u, h in rows], PAGES)


ROWS = [
    (1, "http://a/1", LONG), (2, "http://a/2", LONG), (9, "http://a/ 9\r\nX: y", LONG), (3, None, None), (4, "http://a/4", ""),
    (5, "http://a/5", "short"), (6, "http://a/6", "short"), (7, "http://a/7", "WARC/1.1\r\n\r\n" * 100_000), (None, "http://a/n", LONG),
    (8, "http://a/8", "x" * 1000), (10, "http://a/10", "x" * 1000), (11, "http://a/11", "x" * 999), (12, "http://a/12", "x" * 999),
]


def test_round_trip(spark, scratch_dir):
    path = os.path.join(scratch_dir, "archives")
    warc.write_archives(warc.page_records(pages(spark, ROWS).repartition(3)), path, file_bytes=2000)
    found = warc.read_archives(spark, path).filter("record_type != 'warcinfo'").collect()
    by_id = {r["record_id"]: r for r in found}
    assert len(found) == len(ROWS)
    holder = {1: 9, 2: 9, None: 9, 8: 10}
    for page, url, html in ROWS:
        row = by_id[f"urn:page:{'' if page is None else page}"]
        payload = (html or "").encode()
        assert (row["payload_bytes"], row["payload_digest"]) == (len(payload), hashlib.sha1(payload).hexdigest())
        if page in holder:
            assert (row["record_type"], row["refers_to"], row["payload"]) == ("revisit", f"urn:page:{holder[page]}", None)
        else:
            assert (row["record_type"], row["refers_to"], bytes(row["payload"])) == ("response", None, payload)
        assert row["target_uri"] == (url and url.replace(" ", "%20").replace("\r\n", "%0D%0A"))


def test_files_of_unfinished_runs_are_not_read(spark, scratch_dir):
    path = os.path.join(scratch_dir, "archives")
    for _ in range(2):
        warc.write_archives(warc.page_records(pages(spark, ROWS)), path)
    with open(os.path.join(path, "stray.warc.gz"), "wb") as file:
        file.write(b"half a record")
    assert warc.read_archives(spark, path, "record_id string, record_type string").filter("record_type = 'revisit'").count() == 8
    empty = os.path.join(scratch_dir, "empty")
    warc.write_archives(warc.page_records(pages(spark, [])), empty)
    assert warc.read_archives(spark, empty).filter("record_type = 'response'").count() == 0


FOREIGN = (
    b"WARC/1.0\r\nWARC-Type: request\r\nContent-Type: application/http; msgtype=request\r\nContent-Length: 18\r\n\r\nGET / HTTP/1.1\r\n\r\n\r\n\r\n"
    b"WARC/1.0\r\nwarc-type: response\r\nWARC-Record-ID: <urn:x>\r\nWARC-Payload-Digest: sha1:DA39\r\n"
    b"Content-Type: application/http;\r\n msgtype=response\r\nContent-Length: 24\r\n\r\nHTTP/1.1 200 OK\r\n\r\nhello\r\n\r\n"
    b"WARC/1.0\r\nWARC-Type: resource\r\nContent-Type: text/plain\r\nContent-Length: 3\r\n\r\nabc\r\n\r\n"
)


def test_archives_of_other_writers(spark, scratch_dir):
    for name, data in (("a.warc", FOREIGN), ("b.warc.gz", gzip.compress(FOREIGN))):
        with open(os.path.join(scratch_dir, name), "wb") as file:
            file.write(data)
    rows = warc.read_archives(spark, scratch_dir).filter("record_type in ('response', 'resource')").collect()
    assert sorted((r["record_type"], bytes(r["payload"])) for r in rows) == [("resource", b"abc")] * 2 + [("response", b"hello")] * 2
    assert {r["headers"]["content-type"] for r in rows} == {"application/http; msgtype=response", "text/plain"}


def test_unwanted_records_are_not_decompressed():
    about = {"WARC-Record-ID": "<urn:1>"}
    big = warc._record("response", about, "text/plain", os.urandom(3 << 20))
    small = warc._record("resource", about, "text/plain", b"abc")

    class Counted(warc.RecordStream):
        decoded = 0

        def _more(self, wanted):
            before = len(self._ready)
            more = super()._more(wanted)
            self.decoded += len(self._ready) - before
            return more

    stream = Counted(pa.PythonFile(io.BytesIO((big + small) * 3), mode="r"), compressed=True)
    found = list(warc.read_records(stream, ["payload"], lambda header: header["record_type"] == "resource"))
    assert found == [(b"abc",)] * 3 and stream.decoded < 20_000


def test_header_filters_are_pushed_down(spark, scratch_dir):
    path = os.path.join(scratch_dir, "archives")
    warc.write_archives(warc.page_records(pages(spark, ROWS)), path)
    found = warc.read_archives(spark, path).filter("record_type = 'revisit' and target_uri like 'http://a/%' and payload_bytes > 2000")
    assert found.count() == 3
    plan = found._jdf.queryExecution().executedPlan().toString()
    filters = plan[plan.index("Filter"):].split("\n")[0]
    assert "payload_bytes" in filters and "record_type" not in filters
