"""Unicode-aware regular expressions in Java syntax, and helpers for finding matches and their positions."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import (
    length,
    lit,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    size,
    split,
    struct,
    transform,
    when,
    zip_with,
)

from statlens.functions.arrays import cumulative_sums, bind_value
from statlens.functions.columns import ColumnLike, column

# Fragments for use inside character classes.
LETTER = r"\p{L}"
DIGIT = r"\p{Nd}"
SPACE = r"\p{IsWhite_Space}"
WORD_CHARACTER = r"\p{javaLetterOrDigit}_"

LETTERS = rf"{LETTER}+"
WORD = rf"[{WORD_CHARACTER}]+"
PUNCTUATION = rf"[^{WORD_CHARACTER}{SPACE}]+"
SENTENCE = rf"[{WORD_CHARACTER}](?s:.*?)(?:[.!?](?={SPACE})|\z)"
HASHTAG = rf"#[{LETTER}{DIGIT}]+"

_EMAIL_CHARACTER = rf"[{WORD_CHARACTER}.\-]"

# Patterns for extracting entities from messages, keyed by entity type.
ENTITY_PATTERNS = {
    "hashtag": HASHTAG,
    "mention": rf"@[{LETTER}{DIGIT}]+",
    "url": rf"https?://[^{SPACE}]+",
    "phone": rf"{DIGIT}{{3}}-{DIGIT}{{3}}-{DIGIT}{{4}}",
    # The lookbehind keeps the search linear: without it, every suffix of a long word would be tried.
    "email": rf"(?<!{_EMAIL_CHARACTER}){_EMAIL_CHARACTER}++@{_EMAIL_CHARACTER}+",
    "digit_pair": rf"{DIGIT}{{2}}",
}


def any_of(terms: Iterable[str]) -> str:
    """Build a regex that matches any of the given non-empty literal terms, preferring the longest."""

    def escape(text: str) -> str:
        return "".join(rf"\x{{{ord(character):x}}}" for character in text)

    terms = sorted(terms, key=len, reverse=True)
    # The lookahead rejects most positions without trying every term.
    lookahead = f"(?=[{escape(min(terms)[0])}-{escape(max(terms)[0])}])"
    return f"{lookahead}(?:{'|'.join(map(escape, terms))})"


def find_all(text: ColumnLike, pattern: str) -> Column:
    """Return all non-overlapping matches, from left to right."""
    return regexp_extract_all(column(text), lit(pattern), 0)


def count_matches(text: ColumnLike, pattern: str) -> Column:
    """Count the matches of a pattern."""
    return regexp_count(column(text), lit(pattern))


def remove_matches(text: ColumnLike, pattern: str) -> Column:
    """Remove all matches of a pattern from the text."""
    return regexp_replace(column(text), pattern, "")


def first_position(text: ColumnLike, pattern: str) -> Column:
    """Return the 1-based code point position of the first match, or null. ``regexp_instr`` would count an emoji twice."""
    text = column(text)
    return when(text.rlike(pattern), length(split(text, pattern, 2)[0]) + 1)


def find_match_spans(text: ColumnLike, pattern: str) -> Column:
    """Return all matches as ``(match_no, matched, start_pos, end_pos)`` structs, with 1-based code point positions."""
    text = column(text)

    def build_spans(matches: Column) -> Column:
        segment_lengths = zip_with(
            split(text, pattern),
            matches,
            lambda gap, match: length(gap) + length(match),
        )
        return bind_value(
            cumulative_sums(segment_lengths),
            lambda end_positions: transform(
                matches,
                lambda match, index: struct(
                    (index + 1).alias("match_no"),
                    match.alias("matched"),
                    (end_positions[index] - length(match) + 1).alias("start_pos"),
                    end_positions[index].alias("end_pos"),
                ),
            ),
        )

    return bind_value(
        find_all(text, pattern),
        lambda matches: when(size(matches) > 0, build_spans(matches)),
    )
