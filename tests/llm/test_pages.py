from __future__ import annotations

import hashlib

import pytest
import zstandard

from patrolscope.llm import url_reputation, web_archives
from patrolscope.llm.storage import work_folder


def test_rules_and_url_parts(spark):
    urls = [
        ("https://Sub.Example.ORG/es/1?q#f", "sub.example.org", "/es/1", "example.org/es/", "block"),
        ("http://example.org/en/12", "example.org", "/en/12", "example.org/en/1", "block"),
        ("http://example.org/en/2", "example.org", "/en/2", "org/", "allow"),
        ("http://notexample.org/es/1", "notexample.org", "/es/1", "org/", "allow"),
        ("http://a.com/fr/x://y", "a.com", "/fr/x://y", "com/fr/", "allow"),
        ("http://a.org?x/", "a.org", "", None, "allow"),
        ("no scheme", "", "", None, "allow"),
        ("", "", "", None, "allow"),
        (None, "", "", None, "allow"),
    ]
    pages = spark.createDataFrame([(i, u[0], "clash", "clash") for i, u in enumerate(urls)], "page_id long, url string, host string, verdict string")
    got = {r.page_id: (r.host, r.path, r.rule) for r in url_reputation.judge_urls(pages).collect()}
    assert got == {i: u[1:4] for i, u in enumerate(urls)}
    assert url_reputation.judge_urls(pages.limit(0)).count() == 0


def test_reputation_is_shrunk_towards_the_domain(spark):
    outcomes = [(f"h{i}.bad.com", True) for i in range(40) for _ in range(5)] + [(f"h{i}.good.com", False) for i in range(40) for _ in range(5)]
    outcomes += [("new.bad.com", None), ("new.good.com", None), ("mixed.bad.com", False)]
    shares = {r.host: r for r in url_reputation.host_reputation(spark.createDataFrame(outcomes, "host string, blocked boolean")).collect()}
    assert shares["new.bad.com"].share > 0.9 > 0.1 > shares["new.good.com"].share
    assert shares["mixed.bad.com"].share < shares["new.bad.com"].share
    assert shares["h1.bad.com"].deviation < shares["new.bad.com"].deviation


def test_archives_round_trip(spark):
    page = "<p>" + "long page " * 200
    pages = spark.createDataFrame(
        [(1, "http://a/1", page), (2, "http://a/2\r\nX: y", page), (3, None, "short"), (4, "u", "short"), (5, "u", None), (None, "u", page), (7, "u", "ß" * 600)],
        "id long, url string, payload string",
    )
    rows = web_archives.with_revisits(pages.selectExpr("id", "url", "cast(payload as binary) payload"), "id", "payload")
    assert {(r.id, r.refers_to) for r in rows.collect()} == {(1, 2), (2, None), (3, None), (4, None), (5, None), (None, 2), (7, None)}
    folder = work_folder(spark, "archives")
    web_archives.write_archives(rows.selectExpr("concat('urn:', coalesce(cast(id as string), 'none')) record_id", "url", "payload", "concat('urn:', refers_to) refers_to"), folder)
    found = {r.record_id: r for r in web_archives.read_archives(spark, folder).collect()}
    assert len(found) == 7 and not any(r.problem for r in found.values())
    assert (found["urn:1"].record_type, found["urn:1"].refers_to, found["urn:1"].payload) == ("revisit", "urn:2", None)
    assert found["urn:1"].payload_bytes == found["urn:2"].payload_bytes == len(page)
    assert found["urn:1"].payload_digest == hashlib.sha1(page.encode()).hexdigest()
    assert bytes(found["urn:7"].payload).decode() == "ß" * 600
    assert found["urn:2"].url == "http://a/2%0D%0AX:%20y"


def test_dictionary_is_written_and_used(spark):
    import pyarrow as pa

    texts = [f"<html><body><h1>Invented page {i}</h1>{hashlib.sha256(str(i).encode()).hexdigest() * 300}</body>" for i in range(120)]
    batch = pa.RecordBatch.from_pydict({"a": [f"urn:{i}" for i in range(120)], "b": ["u"] * 120, "c": [t.encode() for t in texts], "d": pa.array([None] * 120, pa.string())})
    separator = web_archives.SEPARATOR.encode()
    archive = b"".join(frame.as_py() + separator for part in web_archives._archive("2020-01-01T00:00:00Z")(iter([batch])) for frame in part.column(0))
    assert archive[:4] == b"\x5d\x2a\x4d\x18"
    records = [web_archives.parse_record(data) for data in web_archives.read_frames(archive)]
    assert [r.payload.decode() for r in records] == texts
    with pytest.raises(ValueError):
        list(web_archives.read_frames(archive[:-20]))


@pytest.mark.parametrize(("pages", "repeats"), [(60, 1000), (3, 50_000)])
def test_archives_of_long_pages_have_a_dictionary(pages, repeats):
    import pyarrow as pa

    texts = [f"<h1>Invented page {i}</h1>" + hashlib.sha256(str(i).encode()).hexdigest() * repeats for i in range(pages)]
    batch = pa.RecordBatch.from_pydict({"a": [f"urn:{i}" for i in range(pages)], "b": ["u"] * pages, "c": [t.encode() for t in texts], "d": pa.array([None] * pages, pa.string())})
    archive = b"".join(frame.as_py() for part in web_archives._archive("2020-01-01T00:00:00Z")(iter([batch])) for frame in part.column(0))
    assert archive[:4] == b"\x5d\x2a\x4d\x18"
    assert [web_archives.parse_record(data).payload.decode() for data in web_archives.read_frames(archive)] == texts


def test_broken_records_are_told():
    good = web_archives.warc_record("urn:1", "u", b"payload", None, "2020-01-01T00:00:00Z")
    assert web_archives.parse_record(good).problem is None
    for broken in (good.replace(b"payload", b"Payload"), good.replace(b"WARC/1.1", b"HTTP/1.1"), good[:-6], good.replace(b"Content-Length", b"Other", 1), b""):
        assert web_archives.parse_record(broken).problem
    frames = zstandard.compress(good) + zstandard.compress(good)
    assert len(list(web_archives.read_frames(frames))) == 2
