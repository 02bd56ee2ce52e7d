"""Test stripe counting and collocation mining against brute-force n-gram counts."""

import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import col, expr

from statlens.llm import stripes
from statlens.llm.collocations import cohesion_score, mine_collocations
from statlens.llm.exchange import FAN_OUT_CONF_KEY
from statlens.session import overridden
from tests.llm.corpus import prose, table, with_conflicting_columns, split_words
from tests.support import assert_rows, collect_rows

SCHEMA = "lang string, text string"
# Synthetic data: a few frequent words, fixed phrases, and rows that each cover one edge case.
ROWS = [
    (["en", "de", None][n % 3], " ".join(prose(n, 150, 40)).replace("ri ", "ri, "))
    for n in range(45)
]
ROWS += [("en", "New York City! in NEW\tyork city? Ärger ärger; los angeles")] * 7 + [
    ("en", "new york")
] * 7
ROWS += [
    ("und", "ha " * 3000),
    ("", "a b. a b\va b\fa b\ra b"),
    ("E n.\n", "x y\nx y:x y"),
    ("en", None),
    ("fr", ""),
]


def counted(rows, max_words):
    counts = defaultdict(Counter)
    for lang, text in rows:
        for segment in re.split(r"[.,;:!?\x0A-\x0D]", text or ""):
            words = split_words(segment)
            windows = [words[start:][:max_words] for start in range(len(words))]
            counts["und" if lang is None else lang].update(
                tuple(window[:n]) for window in windows for n in range(len(window) + 1)
            )
    return counts


def brute_force_collocations(rows, max_words, min_count, percent=50, top=None):
    for lang, ngram_counts in counted(rows, max_words).items():
        candidates = {
            " ".join(words): freq
            for words, freq in ngram_counts.items()
            if len(words) > 1 and freq >= min_count
        }
        ranked = []
        for phrase, freq in candidates.items():
            superphrase_counts = [
                count
                for other, count in candidates.items()
                if other != phrase and f" {phrase} " in f" {other} "
            ]
            if 100 * max(superphrase_counts, default=0) < percent * freq:
                words = tuple(phrase.split(" "))
                splits = [
                    (k, ngram_counts[words[:k]], ngram_counts[words[k:]])
                    for k in range(1, len(words))
                ]
                score, _, left, right = min(
                    (10**6 * freq * freq // (split[1] * split[2]), *split)
                    for split in splits
                )
                ranked.append((-score, -freq, phrase.encode(), left, right))
        for rank, (score, freq, phrase, left, right) in enumerate(
            sorted(ranked)[:top], start=1
        ):
            yield lang, rank, phrase.decode(), -freq, left, right, ngram_counts[
                ()
            ], -score


@pytest.mark.parametrize(
    "max_words, min_count, percent, top",
    [(3, 3, 50, None), (2, 1, 50, 7), (5, 2, 80, 1500)],
)
def test_collocations_match_brute_force(
    spark, either_size, max_words, min_count, percent, top
):
    result_df = mine_collocations(
        with_conflicting_columns(table(spark, ROWS, SCHEMA)),
        max_words,
        min_count,
        percent / 100,
        top,
    )
    assert_rows(
        result_df, brute_force_collocations(ROWS, max_words, min_count, percent, top)
    )


def test_drops_prefix_or_suffix_when_longer_phrase_covers_half_its_occurrences(spark):
    texts = (
        ["a b c"] * 3
        + ["a b"] * 3
        + ["b c"] * 4
        + ["x y z"] * 3
        + ["x y"] * 4
        + ["y z"] * 3
    )
    result_df = mine_collocations(
        table(spark, [("en", text) for text in texts], SCHEMA), min_count=3
    )
    assert {row.phrase for row in result_df.collect()} == {
        "a b c",
        "b c",
        "x y z",
        "x y",
    }


def test_counts_are_correct_with_split_stripes_and_multi_stage_shuffle(
    spark, monkeypatch
):
    monkeypatch.setattr(stripes, "_PROBED", 1.0)
    docs_df = table(spark, ROWS, SCHEMA).repartition(4)
    with overridden(spark, {FAN_OUT_CONF_KEY: 3}):
        stripes_df = stripes.count_stripes(
            docs_df, col("text"), expr("nvl(lang, 'und')"), 2, 3, portion_bytes=2000
        )
    totals = Counter()
    entries = []
    part_counts = Counter()
    for lang, prefix, total, word_counts in collect_rows(stripes_df):
        totals[lang, prefix] += total
        part_counts[lang, prefix] += 1
        entries += [
            (lang, f"{prefix} {word}".lstrip(" "), count) for word, count in word_counts
        ]
    frequent_ngrams = [
        (lang, " ".join(words), n)
        for lang, counts in counted(ROWS, 3).items()
        for words, n in counts.items()
        if n >= 3
    ]
    assert sorted(entries) == sorted(row for row in frequent_ngrams if row[1])
    assert all(
        totals[lang, prefix] == n
        for lang, prefix, n in frequent_ngrams
        if prefix.count(" ") < 2
    )
    assert part_counts["en", "ne"] > 1


@pytest.mark.parametrize("portion_bytes", [7, 300])
def test_preserves_phrases_across_chunk_boundaries(spark, portion_bytes):
    rows = [("en", " ".join(prose(0, 500, 6)).replace("so ", "so...\t")), ("en", None)]
    result_df = mine_collocations(
        table(spark, rows, SCHEMA), 4, 2, portion_bytes=portion_bytes
    )
    assert_rows(result_df, brute_force_collocations(rows, 4, 2))


def test_scores_are_exact_beyond_64_bits(spark):
    counts = [
        (10**15 - 1, 10**15, 10**15 - 1),
        (3 * 10**12, 9 * 10**12, 10**13 + 1),
        (7, 7, 7),
    ]
    scores_df = table(spark, counts, "a bigint, l bigint, r bigint").select(
        cohesion_score(*map(col, "alr"))
    )
    assert collect_rows(scores_df) == [
        (10**6 * freq * freq // (left * right),) for freq, left, right in counts
    ]


def test_returns_empty_result_without_candidates(spark):
    docs_df = table(spark, [(None, None), ("en", "..."), ("en", "once only")], SCHEMA)
    for result_df in (mine_collocations(docs_df), mine_collocations(docs_df.limit(0))):
        assert result_df.collect() == [] and result_df.columns == [
            "lang",
            "rank",
            "phrase",
            "a",
            "l",
            "r",
            "n",
            "score",
        ]
