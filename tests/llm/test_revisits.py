"""Test WARC revisit resolution on synthetic captures."""

import json
import random
import zlib
from datetime import datetime, timedelta

from statlens.llm import jobs
from statlens.llm.revisits import canonical_url, parse_records, resolve_revisits
from tests.llm.corpus import table, with_conflicting_columns
from tests.support import assert_rows, collect_rows

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/server-not-modified"
TAG = 'ETag: "v1"'
MODIFIED = "Last-Modified: Mon, 01 Jan 2024 00:00:00 GMT"


def record(record_id, url, offset_seconds, status, headers, payload=b"", fields=()):
    http = "\r\n".join([f"HTTP/1.1 {status} Text", *headers, "", ""]).encode() + payload
    date = (
        "never"
        if offset_seconds is None
        else f"{datetime(2024, 1, 1) + timedelta(seconds=offset_seconds):%FT%TZ}"
    )
    type_fields = (
        ["WARC-Type: revisit", f"WARC-Profile: {REVISIT_PROFILE}"]
        if status == 304
        else ["warc-type: response"]
    )
    common_fields = [
        f"WARC-Record-ID: {record_id}",
        f"WARC-Target-URI: {url}",
        f"WARC-Date: {date}",
        f"Content-Length: {len(http)}",
    ]
    return (
        "\r\n".join(
            ["WARC/1.1", *type_fields, *common_fields, *fields, "", ""]
        ).encode()
        + http
        + b"\r\n\r\n"
    )


def parse_raw_records(spark, records):
    return parse_records(
        with_conflicting_columns(
            table(spark, [[raw] for raw in records], "record binary")
        )
    )


def test_canonical_urls(spark):
    cases = {
        "<HTTP://me@Example.ORG:80?b=2&utm_source=x&a=1#top>": "http://example.org/?a=1&b=2",
        "https://example.org.:443/Path/?gclid=1": "https://example.org/Path/",
        "https://example.org:80/é?q=why?": "https://example.org:80/é?q=why?",
        "/relative": None,
        None: None,
    }
    assert_rows(
        table(spark, [[url] for url in cases], "url string").select(
            "url", canonical_url("url")
        ),
        cases.items(),
    )


def test_parsing_preserves_binary_payload_and_handles_malformed_records(spark):
    payload = bytes(range(256)) * 4000 + b"\r\n\r\nmore"
    raw = record("a", "http://x/é", 0, 200, ["Vary: one,\r\n  two"], payload)
    valid_row, *malformed_rows = parse_raw_records(
        spark, [raw, None, b"", b"\xff\r\n\r\njunk"]
    ).collect()
    assert (valid_row.url, valid_row.status, valid_row.payload) == (
        "http://x/é",
        200,
        payload,
    )
    assert list(map(tuple, valid_row.headers)) == [("Vary", "one, two")]
    assert [set(row) for row in malformed_rows] == [{None}] * 3
    truncated_records = [
        raw[:-99],
        record("b", "http://x", 0, 200, [], b"start", ["WARC-Truncated: length"]),
    ]
    assert_rows(
        parse_raw_records(spark, truncated_records).select("record_id", "payload"),
        [("a", None), ("b", None)],
    )


def test_outcome_depends_on_cache_validators(spark):
    digest = ["WARC-Payload-Digest: sha1:A"]
    other_digest = ["WARC-Payload-Digest: sha1:B"]
    cases = [
        ([TAG], [TAG], [], "resolved"),
        ([TAG], ['etag: W/"v1"'], [], "resolved"),
        (['ETag: W/"v1"'], [TAG], [], "mismatch"),
        ([TAG, MODIFIED], ['ETag: "v2"', MODIFIED], [], "mismatch"),
        ([TAG, MODIFIED], [MODIFIED], [], "resolved"),
        ([], [MODIFIED], [], "mismatch"),
        ([TAG], [], [], "unvalidated"),
        ([TAG], [], digest, "resolved"),
        ([TAG], [TAG], other_digest, "mismatch"),
    ]
    records = [
        None,
        record("undated", "http://x/0", None, 304, [TAG]),
        record("lost", "nowhere", 9, 304, [TAG]),
    ]
    records += [
        record("r", "nowhere", 0, 200, [TAG]),
        record("early", "http://x/0", 0, 304, [TAG]),
    ]
    expected = [
        ("undated", "unplaceable", None),
        ("lost", "unplaceable", None),
        ("early", "no_original", None),
    ]
    for n, (original_headers, revisit_headers, fields, outcome) in enumerate(cases):
        records += [
            record("r", f"http://x/{n}", 0, 200, original_headers, b"%d" % n, digest)
        ]
        records += [
            record(
                f"v{n}",
                f"HTTP://X:80/{n}#again",
                5,
                304,
                revisit_headers,
                fields=fields,
            )
        ]
        expected.append(
            (f"v{n}", outcome, b"%d" % n if outcome == "resolved" else None)
        )
    resolved_df = resolve_revisits(
        with_conflicting_columns(parse_raw_records(spark, records))
    )
    assert_rows(resolved_df.select("record_id", "outcome", "payload"), expected)


def test_only_permitted_headers_are_merged(spark):
    original_headers = [
        TAG,
        "Content-Length: 4",
        "Cache-Control: old",
        "Set-Cookie: a",
        "Server: one",
    ]
    revisit_headers = [
        TAG,
        "content-length: 0",
        "cache-control: new",
        "Set-Cookie: b",
        "Set-Cookie: c",
    ]
    revisit_headers += [
        "Connection: close, X-Hop",
        "X-Hop: 1",
        "Content-Encoding: gzip",
    ]
    records = [
        record("r", "http://x", 0, 200, original_headers, b"body"),
        record("v", "http://x", 1, 304, revisit_headers),
    ]
    merged = [
        f"{name}: {value}"
        for name, value in resolve_revisits(parse_raw_records(spark, records))
        .first()
        .headers
    ]
    assert merged == [
        "Content-Length: 4",
        "Server: one",
        TAG,
        "cache-control: new",
        "Set-Cookie: b",
        "Set-Cookie: c",
    ]


def test_resolves_to_latest_prior_full_response_with_url_skew_ties_and_duplicates(
    spark, either_size
):
    rng = random.Random(0)
    captures = [
        (
            f"id{n}",
            f"http://x/{rng.choice([0, 0, 0, n % 9])}",
            rng.randrange(60),
            rng.choice([200, 304, 304, 404]),
        )
        for n in range(400)
    ]
    captures += captures[:40]
    expected = []
    for record_id, url, ts, status in captures:
        candidates = [
            (other_ts, other_id)
            for other_id, other_url, other_ts, other_status in captures
            if (other_url, other_status) == (url, 200) and other_ts < ts
        ]
        if status == 304:
            expected.append(
                (record_id, max(candidates)[1], max(candidates)[1].encode())
                if candidates
                else (record_id, None, None)
            )
    records = [
        record(*capture, [TAG], capture[0].encode() * (capture[3] != 304))
        for capture in captures
    ]
    assert_rows(
        resolve_revisits(parse_raw_records(spark, records)).select(
            "record_id", "original_id", "payload"
        ),
        expected,
    )


def test_job_matches_nested_loop_join_with_many_versions_per_url(spark):
    rng, url_templates = random.Random(1), [
        "http://x/{}",
        "HTTP://X:80/{}#top",
        "http://x/{}?utm_source=feed",
    ]
    captures = [
        (f"id{n}", rng.choice([0, n % 20]), rng.randrange(900), rng.choice([200, 304]))
        for n in range(600)
    ]
    records, expected = [], []
    for record_id, page, ts, status in captures:
        # Each page changes every 100 seconds, and the ETag identifies the version at capture time.
        etag = f'"v{ts // 100}"'
        payload = record_id.encode() * (status == 200)
        records.append(
            record(
                record_id,
                rng.choice(url_templates).format(page),
                ts,
                status,
                [f"ETag: {etag}"],
                payload,
            )
        )
        candidates = [
            (other_ts, other_id)
            for other_id, other_page, other_ts, other_status in captures
            if (other_page, other_status) == (page, 200) and other_ts < ts
        ]
        original_ts, original_id = max(candidates, default=(None, None))
        if status == 304 and candidates and original_ts // 100 == ts // 100:
            headers = json.dumps(
                [{"name": "ETag", "value": etag}], separators=(",", ":")
            )
            expected.append(
                (
                    record_id,
                    original_id,
                    "resolved",
                    headers,
                    zlib.crc32(original_id.encode()),
                )
            )
        elif status == 304:
            expected.append(
                (
                    record_id,
                    original_id,
                    "mismatch" if candidates else "no_original",
                    None,
                    None,
                )
            )
    result_df = jobs.revisit_outcomes(
        table(spark, [[raw] for raw in records], "record binary")
    )
    assert_rows(
        result_df.select(
            "record_id", "original_id", "outcome", "headers", "payload_crc32"
        ),
        expected,
    )
    assert {row[2] for row in expected} == {"resolved", "mismatch", "no_original"}


def test_empty_table(spark):
    assert collect_rows(resolve_revisits(parse_raw_records(spark, []))) == []
