"""Archives: what is written is read back. All pages are made up."""

from __future__ import annotations

import hashlib

from pyspark.sql import functions as F

from tiffin.llm.warc import read_records, write_archives
from tiffin.storage import run_folder

KIND = "page_id long, url string, html string, digest string, page string, kept int"


def test_round_trip(spark):
    big, small = "é" * 700, "<p>small</p>"
    pages = [(1, "http://a/1 x\n", big), (2, "http://a/2", big), (5, None, big), (3, "", small), (4, "http://a/4", small), (6, "u", None), (7, "u", ""), (8, "u", "a\r\n\r\nb" * 50_000), (None, "n", big), (9, "u", "z" * 1000), (9, "u", "z" * 1000)]
    rows = spark.createDataFrame([(*p, "x", "y", 0) for p in pages], KIND).repartition(3)
    index = write_archives(rows, run_folder(spark, "archives"))
    got = {(r.page, r.payload_bytes): r for r in read_records(index).collect()}
    assert index.count() == len(pages)
    for page, _, html in pages:
        body = (html or "").encode()
        r = got["" if page is None else str(page), len(body)] if page is not None else got[None, len(body)]
        assert r.digest == hashlib.sha1(body).hexdigest()
        if page in (1, 2):
            assert (r.record_type, r.refers_to, r.payload) == ("revisit", "5", None)
        else:
            assert (r.record_type, r.refers_to, bytes(r.payload)) == ("response", None, body)
    one = read_records(index.where(F.col("record_id") == "8")).collect()
    assert [bytes(r.payload).decode() for r in one] == ["a\r\n\r\nb" * 50_000]


def test_empty_table(spark):
    index = write_archives(spark.createDataFrame([], KIND), run_folder(spark, "archives"))
    assert read_records(index).collect() == []
