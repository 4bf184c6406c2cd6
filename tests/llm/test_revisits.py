"""Tests for WARC parsing and revisit resolution. All records and URLs are synthetic."""

import gzip
import random
from datetime import datetime, timedelta

import pytest
from pyspark.sql.functions import col, lit

from feedgauge.llm.revisits import resolve_revisits
from feedgauge.llm.warc import canonical_url, parse_archives, read_archives
from tests.llm.corpora import mount_folder, to_sorted_tuples

REVISIT_PROFILE_PREFIX = "http://netpreserve.org/warc/1.1/revisit"
START = datetime(2025, 3, 9)
LAST_MODIFIED_HEADER = "Last-Modified: Wed, 01 Jan 2025 00:00:00 GMT"


def make_warc_record(
    record_type, record_id, url, minute, status, headers=(), payload=b"", fields=()
):
    block = "\r\n".join([f"HTTP/1.1 {status} X", *headers, "", ""]).encode() + payload
    date = "soon" if minute is None else f"{START + timedelta(minutes=minute):%FT%TZ}"
    lines = [
        "WARC/1.1",
        f"WARC-Type: {record_type}",
        f"WARC-Record-ID: {record_id}",
        f"WARC-Date: {date}",
    ]
    lines += [f"WARC-Target-URI: {url}"] * bool(url) + [
        *fields,
        f"content-length: {len(block)}",
    ]
    return "\r\n".join([*lines, "", ""]).encode() + block + b"\r\n\r\n"


def make_response_record(
    record_id, url, minute, *headers, status=200, payload=b"page", fields=()
):
    return make_warc_record(
        "response", record_id, url, minute, status, headers, payload, fields
    )


def make_revisit_record(
    record_id, url, minute, *headers, profile="server-not-modified", fields=()
):
    fields = [f"WARC-Profile: {REVISIT_PROFILE_PREFIX}/{profile}", *fields]
    return make_warc_record(
        "revisit", record_id, url, minute, 304, headers, fields=fields
    )


def parse_archive_bytes(spark, contents):
    return parse_archives(
        spark.createDataFrame([(c,) for c in contents], "content binary")
    )


@pytest.mark.parametrize("remote", [False, True])
def test_reads_plain_and_gzipped_archives_until_truncated_record(
    spark, tmp_path, remote
):
    payload = b"\x00\xff\r\n\r\nWARC/1.1\r\n" * 200_000
    first = make_response_record(
        "a", "http://a.test/", 0, "X-Long: one", "\ttwo", payload=payload
    )
    second = make_response_record("b", "http://b.test/", 1, payload=b"")
    (tmp_path / "plain.warc").write_bytes(first + second + first[:300])
    (tmp_path / "zipped.warc.gz").write_bytes(
        gzip.compress(first) + gzip.compress(second)
    )
    records_df = read_archives(
        *(mount_folder(spark, tmp_path) if remote else (spark, str(tmp_path)))
    )
    expected = [("a", [("X-Long", "one two")], payload), ("b", [], b"")]
    valid_rows = (
        records_df.filter("error is null")
        .select("record_id", "headers", "payload")
        .collect()
    )
    assert sorted(map(tuple, valid_rows)) == sorted(expected * 2)
    assert records_df.filter("error like '%cut off%'").count() == 1


def test_canonicalizes_url_variants(spark):
    expected = {
        " <HTTP://Example.TEST:80>": "http://example.test/",
        "https://a.test:443/A%2fb?z=1&utm_source=x&&a=%e9#top": "https://a.test/A%2Fb?a=%E9&z=1",
        "https://a.test:80/100%?utm_medium=x": "https://a.test:80/100%",
        "http://a.test?q": "http://a.test/?q",
        "http://a.test/%7eu/%41%40%5b%5A?%61=%26": "http://a.test/~u/A%40%5BZ?a=%26",
        "http://a.test/a/./b/%2e%2E/.c//d?e=/../": "http://a.test/a/.c//d?e=/../",
        "http://a.test/../a/b/..": "http://a.test/a/",
        "no url": None,
        None: None,
    }
    urls_df = spark.createDataFrame([(url,) for url in expected], "url string")
    assert dict(urls_df.select("url", canonical_url(col("url"))).collect()) == expected


def test_resolves_to_latest_prior_full_response(spark):
    choice = random.Random(0).choice
    captures = [
        (
            f"r{n:03}",
            choice([0, 0, choice(range(20))]),
            choice(range(0, 900, 15)),
            choice([200, 304, 206]),
        )
        for n in range(600)
    ]
    contents = [
        (
            make_revisit_record(record_id, f"HTTP://h{host}.test#x", minute)
            if status == 304
            else make_response_record(
                record_id,
                f"http://h{host}.test/",
                minute,
                status=status,
                payload=record_id.encode(),
            )
        )
        for record_id, host, minute, status in captures + captures[:50]
    ]
    expected = []
    for record_id, host, minute, status in captures + captures[:50]:
        prior_responses = [
            (m, n) for n, h, m, s in captures if h == host and m < minute and s == 200
        ]
        if status == 304:
            _, source_id = max(prior_responses, default=(0, None))
            expected.append((record_id, source_id, source_id and source_id.encode()))
    resolved_df = resolve_revisits(
        parse_archive_bytes(spark, contents).withColumns({"time": lit("extra")})
    )
    assert to_sorted_tuples(
        resolved_df, "record_id", "source_id", "payload"
    ) == to_sorted_tuples(expected)


def test_cache_validators_determine_outcome(spark):
    cases = [
        (['ETag: "1"'], ['etag: "1"'], "resolved"),
        (['ETag: "1"'], ['ETag: W/"1"'], "resolved"),
        (['ETag: W/"1"'], ['ETag: "1"'], "validator_mismatch"),
        (
            ['ETag: "1"', LAST_MODIFIED_HEADER],
            ['ETag: "2"', LAST_MODIFIED_HEADER],
            "validator_mismatch",
        ),
        (['ETag: "1"', LAST_MODIFIED_HEADER], [LAST_MODIFIED_HEADER], "resolved"),
        (
            [LAST_MODIFIED_HEADER],
            [LAST_MODIFIED_HEADER.replace("01 Jan", "02 Jan")],
            "validator_mismatch",
        ),
        (
            [LAST_MODIFIED_HEADER],
            ["Last-Modified: Wednesday, 01-Jan-25 00:00:00 GMT"],
            "resolved",
        ),
        (
            ["Last-Modified: Wed Jan  1 00:00:00 2025"],
            [LAST_MODIFIED_HEADER],
            "resolved",
        ),
        (
            ["Last-Modified: Wed Jan  1 00:00:01 2025"],
            [LAST_MODIFIED_HEADER],
            "validator_mismatch",
        ),
        (
            ["Last-Modified: Sunday, 13-Nov-94 08:49:37 GMT"],
            ["Last-Modified: Sun Nov 13 08:49:37 1994"],
            "resolved",
        ),
        ([LAST_MODIFIED_HEADER], ['ETag: "1"'], "unvalidated"),
        ([], [], "resolved"),
    ]
    contents = [None, b"", b"not an archive"]
    expected = {}
    for index, (response_headers, revisit_headers, outcome) in enumerate(cases):
        url = f"http://a.test/{index}"
        contents += [
            make_response_record("old", url, 0, *response_headers),
            make_revisit_record(url, url, 1, *revisit_headers),
        ]
        expected[url] = outcome
    contents += [
        make_response_record(
            "old",
            "http://b.test",
            0,
            LAST_MODIFIED_HEADER,
            fields=["WARC-Payload-Digest: sha1:A"],
        ),
        make_revisit_record(
            "digest",
            "http://b.test",
            1,
            LAST_MODIFIED_HEADER,
            fields=["WARC-Payload-Digest: sha1:B"],
        ),
        make_revisit_record(
            "other kind", "http://b.test", 1, profile="identical-payload-digest"
        ),
        make_revisit_record("undated", "http://b.test", None),
        make_response_record(
            "old", "http://c.test", 0, fields=["WARC-Truncated: length"]
        ),
        make_revisit_record("truncated", "http://c.test", 1),
        make_response_record(
            "old",
            "http://d.test",
            0,
            LAST_MODIFIED_HEADER,
            fields=[f"WARC-Payload-Digest: sha1:{'A' * 32}"],
        ),
        make_revisit_record(
            "hex",
            "http://d.test",
            1,
            LAST_MODIFIED_HEADER,
            fields=[f"WARC-Payload-Digest: sha1:{'0' * 40}"],
        ),
        make_response_record("old", None, 0),
        make_revisit_record("nowhere", None, 1),
    ]
    expected |= {"digest": "validator_mismatch", "hex": "resolved"}
    expected |= dict.fromkeys(
        ["undated", "truncated", "nowhere"], "no_earlier_response"
    )
    rows = resolve_revisits(parse_archive_bytes(spark, contents)).collect()
    assert {row.record_id: row.outcome for row in rows} == expected
    assert all((row.payload is not None) == (row.outcome == "resolved") for row in rows)


def test_only_permitted_headers_are_updated(spark):
    response_headers = [
        "Content-Length: 4",
        "Set-Cookie: a",
        "Set-Cookie: b",
        "X-Hop: old",
        "Server: s",
    ]
    revisit_headers = [
        "content-length: 0",
        "set-cookie: c",
        "Connection: te, X-Hop",
        "X-Hop: new",
        "Age: 1",
    ]
    url = "http://a.test"
    contents = [
        make_response_record("a", url, 0, *response_headers),
        make_revisit_record("b", url, 1, *revisit_headers),
    ]
    (row,) = resolve_revisits(parse_archive_bytes(spark, contents)).collect()
    expected_headers = [
        "Content-Length: 4",
        "X-Hop: old",
        "Server: s",
        "set-cookie: c",
        "Age: 1",
    ]
    assert (row.status, [": ".join(field) for field in row.headers]) == (
        200,
        expected_headers,
    )


def test_empty_input_returns_no_rows(spark):
    assert resolve_revisits(parse_archive_bytes(spark, [])).collect() == []
