import base64
import gzip
import hashlib
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from shiftledger.llm import warc


def expected(pages):
    """Digest columns of each page, from a plain pass over all of them."""
    newest = {}
    for page_id, _, html in pages:
        newest[html or ""] = max(page_id, newest.get(html or "", page_id))
    for page_id, _, html in pages:
        payload, original = (html or "").encode(), newest[html or ""]
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        kind = ("response", None) if original == page_id else ("revisit", original)
        yield (page_id, len(payload), digest, *kind)


def test_pages_equal_a_plain_version(spark, data_root):
    for folder in ("odd", "sf0.01"):
        pages = spark.read.parquet(f"{data_root}/{folder}/pages.parquet").select("page_id", "url", "html").collect()
        found = [tuple(r) for r in warc.archived_pages(spark, f"{data_root}/{folder}").collect()]
        assert sorted(found, key=lambda r: r[0]) == sorted(expected(pages), key=lambda r: r[0])


@pytest.mark.parametrize(
    "url, key",
    [
        ("https://www.Example.org:8080/a/b?x=1#top", "org,example,www)/a/b?x=1"),
        ("http://user@example.org", "org,example)/"),
        ("//example.org?q", "org,example)?q"),
        ("no host", ")no host"),
        (None, ")/"),
    ],
)
def test_url_key(spark, url, key):
    assert spark.createDataFrame([(url,)], "url string").select(warc.url_key(F.col("url"))).first()[0] == key


@pytest.fixture
def rows():
    # made up for the test: one address captured more often than a block holds, line feeds, NULLs, clashing columns
    often = [(i, "http://a.example/x", f"page {i}", "p") for i in range(7000)]
    return often + [(8000, None, None, None), (8001, "http://b.example/\r\nWARC-Type: x", "\r\n\r\né", ""), (8002, "http://b.example/2", "", "q")]


def test_lookups_find_every_capture_of_a_key(spark, workdir, rows):
    df = spark.createDataFrame(rows, "page_id bigint, url string, html string, payload string")
    captures = warc.write_archives(df, workdir)
    parts = warc.write_index(captures, workdir)
    asked = [("example,a)/x",), ("example,a)/x",), ("example,b)/2",), ("example,c)/",), ("",), (None,)]
    found = warc.find_captures(parts, workdir, spark.createDataFrame(asked, "url_key string"))
    records = warc.read_records(found, workdir).collect()
    assert sorted(r.page_id for r in records) == [*range(7000), 8002]
    assert all(r.payload == f"page {r.page_id}" for r in records if r.page_id < 7000)
    every = {r.page_id: r for r in warc.read_records(captures, workdir).collect()}
    assert len(every) == len(rows)
    assert (every[8000].record_type, every[8000].refers_to, every[8000].url) == ("revisit", 8002, None)
    assert every[8001].payload == "\r\n\r\né"
    assert every[8001].url == "http://b.example/%0D%0AWARC-Type:%20x"


def test_archives_are_plain_gzip_files_and_damage_is_noticed(spark, workdir, rows):
    df = spark.createDataFrame(rows[:3], "page_id bigint, url string, html string, payload string").coalesce(1)
    captures = warc.write_archives(df, workdir)
    texts = [gzip.decompress(p.read_bytes()).decode() for p in Path(workdir).glob("*.warc.gz")]
    assert sum(t.count("WARC/1.1\r\nWARC-Type: response") for t in texts) == 3
    damaged = gzip.compress(gzip.decompress(warc.record("1", None, b"abc", None, "2020-01-01T00:00:00Z")).replace(b"abc", b"abd"))
    with pytest.raises(OSError, match="damaged"):
        warc.parse_record(damaged)
    assert warc.write_archives(df.limit(0), workdir).count() == 0
    assert warc.read_records(captures.limit(0), workdir).count() == 0


def test_small_payloads_are_never_revisits(spark, workdir):
    df = spark.createDataFrame([(1, "u", "ab"), (2, "u", "ab"), (3, "u", "abc"), (4, "u", "abc")], "page_id bigint, url string, html string")
    found = warc.read_records(warc.write_archives(df, workdir, least_bytes=3), workdir).collect()
    assert {r.page_id: r.refers_to for r in found} == {1: None, 2: None, 3: 4, 4: None}
