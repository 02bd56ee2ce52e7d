"""Detect credentials in text.

A single Aho-Corasick pass finds the keywords of all rules. Each rule's regular expression runs only at its keyword
hits, anchored at the hit. A token that embeds a checksum is reported only if the checksum is valid.
"""

from __future__ import annotations

import hashlib
import re
import string
import zlib
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame

from statlens.llm.words import apply_text_udf

_BASE62 = string.digits + string.ascii_uppercase + string.ascii_lowercase
_BASE58 = "123456789ABCDEFGHJKLMNPQRSTUVWXYZabcdefghijkmnopqrstuvwxyz"
# The alphabet and the generator of the Bech32 checksum (BIP 173).
_BECH32 = "qpzry9x8gf2tvdw0s3jn54khce6mua7l"
_BECH32_GENERATOR = (0x3B6A57B2, 0x26508E6D, 0x1EA119FA, 0x3D4233DD, 0x2A1462B3)

# Byte translation tables applied before the keyword search. The second lets hex runs match a keyword of zeros.
CASE_FOLD_TABLE = bytes(range(256)).lower()
HEX_TO_ZERO_TABLE = bytes.maketrans(b"123456789abcdef", b"0" * 15)

# Keyword hits are collected in chunks of this many characters, since a hex run has a hit at every position.
_STRETCH = 2**16
_SPANS_TYPE = pa.list_(
    pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})
)


def _decode_base_n(digits: str, alphabet: str) -> int:
    return reduce(
        lambda acc, digit: acc * len(alphabet) + alphabet.index(digit), digits, 0
    )


def _is_valid_crc32(match: re.Match) -> bool:
    return zlib.crc32(match["body"].encode()) == _decode_base_n(match["check"], _BASE62)


def _is_valid_base58check(match: re.Match) -> bool:
    decoded = _decode_base_n(match[0], _BASE58).to_bytes(82)
    return (
        hashlib.sha256(hashlib.sha256(decoded[:-4]).digest()).digest()[:4]
        == decoded[-4:]
    )


def _is_valid_bech32(match: re.Match) -> bool:
    prefix = match["prefix"].lower().encode()
    expanded_prefix = [
        *(byte >> 5 for byte in prefix),
        0,
        *(byte & 31 for byte in prefix),
    ]
    remainder = 1
    for value in [*expanded_prefix, *map(_BECH32.index, match["body"].lower())]:
        high_bits = remainder >> 25
        remainder = (remainder & 0x1FFFFFF) << 5 ^ value
        for bit, term in enumerate(_BECH32_GENERATOR):
            remainder ^= term * (high_bits >> bit & 1)
    return remainder == 1


@dataclass(frozen=True)
class Rule:
    """Detection rule for one kind of secret.

    Every match of ``pattern`` must begin with one of the ``keywords`` once the translation table ``view`` is applied.
    Non-ASCII characters are replaced with question marks before matching. A match rejected by ``accepts`` is dropped,
    and the search resumes after it.
    """

    kind: str
    keywords: tuple[str, ...]
    pattern: str
    accepts: Callable[[re.Match], bool]
    view: bytes = CASE_FOLD_TABLE


# Secrets detected by format and length alone.
FORMAT_RULES = (
    Rule(
        "assign",
        ("password", "passwd", "secret", "token", "apikey", "api_key"),
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        lambda match: len(match[2]) >= 12,
    ),
    Rule("access", ("akia",), r"AKIA[A-Z0-9]+", lambda match: len(match[0]) >= 18),
    Rule(
        "hex",
        ("0" * 16,),
        r"[0-9a-f]+",
        lambda match: len(match[0]) >= 16,
        HEX_TO_ZERO_TABLE,
    ),
)

# Published token formats that include a checksum.
CHECKSUM_RULES = (
    Rule(
        "github_token",
        ("ghp_", "gho_", "ghu_", "ghs_", "ghr_"),
        r"gh[pousr]_(?P<body>[0-9A-Za-z]{30})(?P<check>[0-9A-Za-z]{6})",
        _is_valid_crc32,
    ),
    Rule(
        "npm_token",
        ("npm_",),
        r"npm_(?P<body>[0-9A-Za-z]{30})(?P<check>[0-9A-Za-z]{6})",
        _is_valid_crc32,
    ),
    Rule(
        "age_key",
        ("age-secret-key-1",),
        rf"(?P<prefix>AGE-SECRET-KEY-)1(?P<body>[{_BECH32.upper()}]{{58}})",
        _is_valid_bech32,
    ),
    Rule(
        "wallet_key",
        ("xprv", "yprv", "zprv", "tprv"),
        rf"[xyzt]prv[{_BASE58}]{{107}}",
        _is_valid_base58check,
    ),
)


class _Scanner:
    """Scanner that compiles the rules once for reuse across texts."""

    def __init__(self, rules: Sequence[Rule]) -> None:
        self.rules = rules
        self.patterns = [re.compile(rule.pattern) for rule in rules]
        self.longest = max(
            (len(keyword) for rule in rules for keyword in rule.keywords), default=0
        )
        self.automata = {rule.view: ahocorasick.Automaton() for rule in rules}
        for rule_index, rule in enumerate(rules):
            automaton = self.automata[rule.view]
            for keyword in rule.keywords:
                automaton.add_word(
                    keyword, [*automaton.get(keyword, []), (len(keyword), rule_index)]
                )
        for automaton in self.automata.values():
            automaton.make_automaton()

    def _hits(
        self, ascii_bytes: bytes, start: int, resume_offsets: list[int]
    ) -> list[tuple[int, int]]:
        """Return the keyword hits that begin in one chunk, as sorted (position, rule index) pairs.

        A translation table is skipped if all of its rules have already matched through the end of the chunk.
        """
        end = start + _STRETCH
        active_tables = {
            rule.view
            for rule, offset in zip(self.rules, resume_offsets)
            if offset < end
        }
        return sorted(
            (start + last_pos + 1 - length, rule_index)
            for table in active_tables
            for last_pos, entries in self.automata[table].iter(
                ascii_bytes[start : end + self.longest].translate(table).decode()
            )
            for length, rule_index in entries
            if last_pos + 1 - length < _STRETCH
        )

    def spans(self, utf8: bytes) -> list[tuple[str, int, int]]:
        # Use one byte per code point so that offsets also apply to the original text.
        ascii_bytes = (
            utf8
            if utf8.isascii()
            else utf8.decode(errors="replace").encode("ascii", "replace")
        )
        text = ascii_bytes.decode("ascii")
        resume_offsets = [0] * len(self.rules)
        secret_spans = []
        for chunk_start in range(0, len(ascii_bytes), _STRETCH):
            for start, rule_index in self._hits(
                ascii_bytes, chunk_start, resume_offsets
            ):
                if start >= resume_offsets[rule_index] and (
                    match := self.patterns[rule_index].match(text, start)
                ):
                    resume_offsets[rule_index] = match.end()
                    if self.rules[rule_index].accepts(match):
                        secret_spans.append(
                            (self.rules[rule_index].kind, start, match.end())
                        )
        return secret_spans


def scan_secrets(
    docs: DataFrame,
    rules: Sequence[Rule] = FORMAT_RULES + CHECKSUM_RULES,
    *,
    text: str = "text",
) -> DataFrame:
    """Add a ``secrets`` column with the (kind, start, end) spans found in each full text, without a shuffle.

    Offsets are zero-based code point positions, and the end is exclusive. Matches of the same kind are leftmost and
    non-overlapping; matches of different kinds may overlap. Spans are sorted by start, then by rule order. A null or
    empty text yields an empty array. All rows are preserved, including duplicates, and empty input returns no rows.
    An existing ``secrets`` column is replaced.
    """
    if not all(rule.keywords and all(rule.keywords) for rule in rules):
        raise ValueError("every rule needs keywords, and none of them may be empty")

    def scan_batch(texts: list[bytes]) -> pa.Array:
        return pa.array(list(map(_Scanner(rules).spans, texts)), _SPANS_TYPE)

    return docs.withColumn(
        "secrets",
        apply_text_udf(
            scan_batch, "array<struct<kind: string, start: bigint, end: bigint>>", text
        ),
    )
