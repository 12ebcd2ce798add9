import hashlib
import zlib

import pytest

from record_bridge.llm import warc
from record_bridge.llm.warc import archived_pages, chunked, dechunked, parse_records, read_archive, warc_records, write_archive


def test_pages_come_back_exact(spark, tmp_path):
    long = "é\r\n\r\nWARC/1.1 " * 20_000
    rows = [(1, "http://a/x y", "<p>short</p>"), (2, None, None), (3, "http://a/b", long), (4, "u", "s" * 1000), (5, "u", "s" * 1000),
            (6, "u", "s" * 1000), (7, "u\r\nX: y", "t" * 999), (8, "u", "t" * 999), (-9, "u", "")]
    pages = spark.createDataFrame([(*r, 1) for r in rows], "page_id long, url string, html string, refers_to int")
    write_archive(pages, str(tmp_path / "archive"))
    got = {r.page_id: r for r in read_archive(spark, str(tmp_path / "archive")).collect()}
    assert len(got) == len(rows)
    for page, _, html in rows:
        if page in (4, 5):
            assert (got[page].record_type, got[page].refers_to, got[page].payload) == ("revisit", 6, None)
        else:
            assert (got[page].record_type, got[page].refers_to) == ("response", None)
            assert bytes(got[page].payload) == (html or "").encode()


def test_the_query_tells_every_page_by_size_and_digest(spark, tmp_path):
    # made-up pages: repeated rows with a payload of several segments, an id with two payloads, copies of a long page
    long, other = "é long page " * 9000, "another page " * 100
    rows = [(1, long), (1, long), (2, other), (2, "x"), (3, other), (4, None), (5, "y" * 999), (6, "y" * 999)]
    spark.createDataFrame([(i, "u", h) for i, h in rows], "page_id long, url string, html string").write.parquet(f"{tmp_path}/pages.parquet")
    got = archived_pages(spark, str(tmp_path))
    assert got.columns == ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"]
    sha = lambda h: hashlib.sha1((h or "").encode()).hexdigest()
    want = [(i, len((h or "").encode()), sha(h), "revisit" if (i, h) == (2, other) else "response", 3 if (i, h) == (2, other) else None) for i, h in rows]
    assert sorted(map(tuple, got.collect()), key=str) == sorted(want, key=str)


def test_each_record_is_a_gzip_member(spark, tmp_path):
    pages = spark.createDataFrame([(k, "u", "page " * k) for k in range(30)], "page_id long, url string, html string")
    write_archive(pages.coalesce(1), str(tmp_path / "archive"))
    data, records = b"".join(f.read_bytes() for f in (tmp_path / "archive").glob("part-*")), 0
    while data:
        member = zlib.decompressobj(31)
        (head, _), = parse_records(member.decompress(data))
        assert head["warc-type"] == "response"
        data, records = member.unused_data, records + 1
    assert records == 30


def test_empty_table_and_missing_id(spark, tmp_path):
    pages = spark.createDataFrame([(None, "u", "x")], "page_id long, url string, html string")
    write_archive(pages.limit(0), str(tmp_path / "none"))
    assert read_archive(spark, str(tmp_path / "none")).count() == 0
    with pytest.raises(Exception, match="no page_id"):
        write_archive(pages, str(tmp_path / "bad"))


def test_framing():
    for payload in (b"", b"a", b"\r\n0\r\n\r\n" * 5000):
        assert dechunked(chunked(payload)) == payload
    with pytest.raises(ValueError):
        dechunked(b"5\r\nabc\r\n0\r\n\r\n")


def test_segments_name_their_origin_and_total(monkeypatch):
    monkeypatch.setattr(warc, "SEGMENT_BYTES", 100)
    data = b"".join(r + warc.END for r in warc_records(7, "u", b"z" * 250, None, "1970-01-01T00:00:00Z"))
    heads, blocks = zip(*parse_records(data), strict=True)
    assert [h["warc-segment-number"] for h in heads] == [str(k) for k in range(1, len(heads) + 1)]
    assert int(heads[-1]["warc-segment-total-length"]) == sum(map(len, blocks))
    assert all(h["warc-segment-origin-id"] == heads[0]["warc-record-id"] for h in heads[1:])
    assert heads[0]["warc-payload-digest"] == "sha1:" + hashlib.sha1(b"z" * 250).hexdigest()
