"""Test secret scanning against full-text regex matching. All credentials in this file are fake."""

import hashlib
import random
import re
import string
import tracemalloc
import zlib

import pytest

from statlens.llm import jobs, secret_scan
from statlens.llm.secret_scan import CHECKSUM_RULES, FORMAT_RULES, Rule, scan_secrets
from tests.llm.corpus import make_documents_df, table, with_conflicting_columns
from tests.support import assert_rows, physical_plan, records

REFERENCE_RULES = [
    (
        "assign",
        r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        12,
    ),
    ("access", r"AKIA[A-Z0-9]+", 0, 18),
    ("hex", r"[0-9a-f]+", 0, 16),
]


def brute_force(text):
    matches = [
        (match.start(), rule_index, kind, match.end())
        for rule_index, (kind, pattern, group, min_length) in enumerate(REFERENCE_RULES)
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return [(kind, start, end) for start, _, kind, end in sorted(matches)]


def spans(spark, texts, *rules):
    rows = (
        scan_secrets(make_documents_df(spark, texts), *rules)
        .orderBy("doc_id")
        .collect()
    )
    return [list(map(tuple, row.secrets)) for row in rows]


def encode_fixed_width(number, alphabet, width):
    return "".join(
        alphabet[number // len(alphabet) ** exponent % len(alphabet)]
        for exponent in reversed(range(width))
    )


def test_peak_memory_is_bounded_for_long_hex_string():
    text = b"0123456789abcdef" * (20 * 2**16)
    tracemalloc.start()
    actual = secret_scan._Scanner(FORMAT_RULES).spans(text)
    peak_bytes = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert actual == [("hex", 0, len(text))] and peak_bytes < 1.5 * len(text)


@pytest.mark.parametrize("stretch", [7, 2**16])
def test_matches_brute_force_on_random_secret_fragments(spark, monkeypatch, stretch):
    monkeypatch.setattr(secret_scan, "_STRETCH", stretch)
    fragments = [
        "token",
        "PassWord",
        "secre",
        "api_key",
        "apikey",
        "AKIA",
        "akia",
        "=",
        " : ",
        '"',
        "é",
        "😀",
        "K",
    ]
    fragments += ["ſecret", "0123456789abcdef", "abc", "ZZZZZZ9", " ", "\n"]
    rng = random.Random(0)
    texts = ["".join(rng.choices(fragments, k=40)) for _ in range(600)]
    texts += [
        "token=short token=secret: 0123456789abcdefXYZ",
        "x " * 400_000 + "f" * 70_000,
        "",
        None,
    ]
    expected = list(map(brute_force, texts))
    assert {kind for matches in expected for kind, *_ in matches} == {
        "assign",
        "access",
        "hex",
    }
    assert spans(spark, texts) == expected


def test_detects_only_tokens_with_valid_checksum(spark):
    body = "MadeUpForThisTest0123456789abc"
    checksum = encode_fixed_width(
        zlib.crc32(body.encode()),
        string.digits + string.ascii_uppercase + string.ascii_lowercase,
        6,
    )
    key_bytes = bytes.fromhex("0488ade4") + bytes(73) + b"\x01"
    key_bytes += hashlib.sha256(hashlib.sha256(key_bytes).digest()).digest()[:4]
    base58 = [
        char
        for char in string.digits + string.ascii_uppercase + string.ascii_lowercase
        if char not in "0OIl"
    ]
    valid_tokens = {
        "github_token": f"ghp_{body}{checksum}",
        "npm_token": f"npm_{body}{checksum}",
        "wallet_key": encode_fixed_width(int.from_bytes(key_bytes), base58, 111),
        # Encodes a 32-byte key in which every byte is 0x42.
        "age_key": "AGE-SECRET-KEY-1" + "GFPYYSJZ" * 6 + "GFPQ4EGAEX",
    }
    corrupted_tokens = [
        token[:-8] + ("Z" if token[-8] != "Z" else "Y") + token[-7:]
        for token in valid_tokens.values()
    ]
    actual = spans(
        spark,
        [f"é😀 {token}." for token in [*valid_tokens.values(), *corrupted_tokens]],
        CHECKSUM_RULES,
    )
    assert (
        actual
        == [[(kind, 3, 3 + len(token))] for kind, token in valid_tokens.items()]
        + [[]] * 4
    )


def test_preserves_edge_case_rows_and_input_columns(spark):
    docs_df = with_conflicting_columns(
        table(spark, [(None, "a" * 16), (1, None), (1, None)])
    ).selectExpr("*", "1 AS secrets")
    result_df = scan_secrets(docs_df)
    assert result_df.columns == docs_df.columns and "Exchange" not in physical_plan(
        result_df
    )
    assert_rows(
        result_df.selectExpr("doc_id", "size(secrets)"), [(None, 1), (1, 0), (1, 0)]
    )
    assert scan_secrets(table(spark, [])).collect() == []


def test_rejects_rule_without_keywords(spark):
    with pytest.raises(ValueError):
        scan_secrets(table(spark, []), [Rule("any", (), ".", bool)])


def test_job_on_sample_documents(spark, larger_sample_dir):
    expected = []
    for doc in records(larger_sample_dir, "documents"):
        matches = brute_force(doc["text"])
        serialized = ",".join(f"{kind}:{start}:{end}" for kind, start, end in matches)
        counts = [
            sum(span[0] == kind for span in matches) for kind, *_ in REFERENCE_RULES
        ]
        expected.append(
            (
                doc["doc_id"],
                *counts,
                hashlib.sha256(serialized.encode()).hexdigest(),
                serialized,
            )
        )
    assert_rows(jobs.secret_findings(spark, larger_sample_dir), expected)
