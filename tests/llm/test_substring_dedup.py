"""Test substring deduplication against a brute-force reference that tracks every window seen."""

import random
import tracemalloc
import zlib
from itertools import groupby

import numpy as np
import pyarrow as pa
import pytest

from statlens.functions.columns import ColumnTypeError
from statlens.llm import substring_dedup
from statlens.llm.exchange import FAN_OUT_CONF_KEY, Exchange
from statlens.llm.seeds import iter_overlapping_chunks, winnow
from statlens.llm.substring_dedup import remove_repeats
from statlens.llm.words import CASE_SENSITIVE_TABLE, TokenizedTexts
from statlens.session import overridden
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    prose,
    table,
    with_conflicting_columns,
    split_words,
)
from tests.support import assert_rows, physical_plan


def brute_force_substring_dedup(rows, min_words):
    seen = set()
    for key, text in sorted(
        rows,
        key=lambda row: (row[0] is None, row[0], zlib.crc32((row[1] or "").encode())),
    ):
        words = split_words(text, lower=False)
        removed = [False] * len(words)
        for start in range(len(words) - min_words + 1):
            window = tuple(words[start : start + min_words])
            if window in seen:
                removed[start : start + min_words] = [True] * min_words
            seen.add(window)
        runs = [
            list(run)
            for is_removed, run in groupby(range(len(words)), removed.__getitem__)
            if is_removed
        ]
        remaining_words = [
            word for word, is_removed in zip(words, removed) if not is_removed
        ]
        yield key, remaining_words, len(words), sum(removed), [
            (run[0], len(run)) for run in runs
        ]


def outcome(deduped_df):
    rows = deduped_df.select(
        "doc_id", "text", "n_words", "n_removed", "repeats"
    ).collect()
    return [(key, split_words(text, lower=False), *stats) for key, text, *stats in rows]


def make_synthetic_rows():
    """Build documents with shared passages near the length threshold, near-duplicates and a boilerplate line."""
    rng = random.Random(1)
    passage = prose(1000, 120)
    boilerplate = prose(1001, 13)
    texts = []
    for n in range(90):
        unique = prose(n, 70)
        shared = passage[rng.randrange(80) :][: rng.choice([5, 19, 20, 21, 40])]
        texts.append(unique[:25] + shared + unique[25:50] + boilerplate + unique[50:])
    texts += [
        [word if rng.random() < 0.96 else "edit" for word in texts[0]]
        for _ in range(30)
    ]
    texts += [texts[1]] * 20 + [
        prose(7, 30) * 3,
        ["la"] * 300,
        ["la", "di"] * 40,
        [word.upper() for word in passage],
    ]
    keys = rng.sample(range(-500, 500), len(texts))
    return [
        (key, rng.choice([" ", "\n", " \t"]).join(text))
        for key, text in zip(keys, texts)
    ]


@pytest.mark.parametrize(
    "options",
    [
        {},
        {"anchor_words": 1, "block_bytes": 4000},
        {"anchor_words": 20},
        {"block_bytes": 2000, "crowd": 3},
    ],
)
def test_matches_brute_force(spark, options):
    rows = make_synthetic_rows()
    with overridden(spark, {FAN_OUT_CONF_KEY: 8}):
        assert_rows(
            outcome(remove_repeats(table(spark, rows), **options)),
            brute_force_substring_dedup(rows, 20),
        )


def test_two_word_vocabulary_where_every_anchor_is_a_hot_key(spark):
    rng = random.Random(2)
    rows = [(n, " ".join(rng.choices("ab", k=rng.randrange(120)))) for n in range(80)]
    assert_rows(
        outcome(remove_repeats(table(spark, rows), 14, 3, block_bytes=500, crowd=8)),
        brute_force_substring_dedup(rows, 14),
    )


def test_anchor_hash_collisions_cause_no_false_positives(spark, monkeypatch):
    def winnow_with_collisions(*args, original=winnow):
        anchors = original(*args)
        return anchors._replace(hashes=anchors.hashes % 5)

    monkeypatch.setattr(substring_dedup, "winnow", winnow_with_collisions)
    rows = make_synthetic_rows()
    assert_rows(
        outcome(remove_repeats(table(spark, rows))),
        brute_force_substring_dedup(rows, 20),
    )


def test_winnow_selects_one_anchor_per_window_at_expected_density():
    anchors = winnow(
        TokenizedTexts.of(
            [" ".join(prose(0, 5000)).encode(), b"too short"], CASE_SENSITIVE_TABLE
        ),
        20,
        8,
    )
    assert np.array_equal(np.cumsum(anchors.windows), [*anchors.firsts[1:], 4981])
    assert (anchors.firsts + anchors.windows - 1 <= anchors.places).all()
    assert (anchors.places <= anchors.firsts + 12).all()
    assert len(anchors.places) == pytest.approx(4981 / 7, rel=0.1)


@pytest.mark.parametrize("size", [1, 20, 37, 149, 1000])
def test_chunking_covers_each_window_once_and_preserves_its_anchor(size):
    def get_window_anchors(offset, words):
        anchors = winnow(words, 20, 8)
        return [
            (offset + start + n, anchor_hash)
            for anchor_hash, _, start, window_count in zip(*anchors)
            for n in range(window_count)
        ]

    words = TokenizedTexts.of(
        [" \n".join(prose(n, n)).encode() for n in (0, 45, 3, 0, 20, 82)],
        CASE_SENSITIVE_TABLE,
    )
    assert [
        entry
        for chunk in iter_overlapping_chunks(words, 20, size)
        for entry in get_window_anchors(*chunk)
    ] == get_window_anchors(0, words)


def test_removes_repeats_across_chunks_when_texts_exceed_block_size(spark):
    rng, passage = random.Random(3), prose(9, 400)
    segments = [
        prose(n, 30) + passage[rng.randrange(300) :][: rng.randrange(15, 60)]
        for n in range(120)
    ]
    rows = [
        (n, " ".join(word for segment in segments[n::3] for word in segment))
        for n in range(3)
    ] + [(3, "a " * 3000)]
    assert_rows(
        outcome(remove_repeats(table(spark, rows), block_bytes=800)),
        brute_force_substring_dedup(rows, 20),
    )


def test_peak_memory_per_word_is_bounded_when_every_window_has_its_own_anchor():
    word_count = 600_000
    stages = substring_dedup._DedupStages(
        20, 8, 512, Exchange(1, 8), words_at_once=2000
    )
    block = pa.table(
        {"key": [1], "tie": [0], "text": ["a " * word_count], "block": [0]}
    )
    tracemalloc.start()
    try:
        seeds = stages.sow(block, stages.answer(stages.ask(block)))
        peak_bytes = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert sum(seeds["windows"].to_pylist()) == word_count - 19
    assert peak_bytes < 50 * word_count


def test_preserves_whitespace_outside_repeats(spark):
    rows = [
        (1, "one two three"),
        (2, " é\tone  two three\n\nrest\n one two three "),
        (3, "one two\nthree"),
    ]
    deduped_df = remove_repeats(table(spark, rows), 3, 2).select("doc_id", "text")
    assert_rows(deduped_df, [rows[0], (2, " é\trest\n "), (3, "")])


def test_edge_case_rows_and_conflicting_columns(spark):
    text = " ".join(prose(1, 30))
    long_text = " ".join(prose(2, 150_000) * 2)
    rows = [
        (1, None),
        (None, ""),
        (2, " \n"),
        (None, text),
        (5, text),
        (5, text),
        (5, f"{text} more"),
        (9, long_text),
    ]
    docs_df = with_conflicting_columns(table(spark, rows)).selectExpr(
        "*", "0 AS N_words", "1 AS tie", "array(2) AS column_0"
    )
    deduped_df = remove_repeats(docs_df, block_bytes=100_000)
    assert deduped_df.columns == [
        "doc_id",
        "text",
        *CONFLICTING_COLUMNS,
        "tie",
        "column_0",
        "n_words",
        "n_removed",
        "repeats",
    ]
    assert_rows(outcome(deduped_df), brute_force_substring_dedup(rows, 20))
    blank_docs_df = deduped_df.where("n_words = 0").select(
        "text", "key", "tie", "column_0"
    )
    assert_rows(blank_docs_df, [(text, "key", 1, [2]) for text in (None, "", " \n")])
    assert remove_repeats(docs_df.limit(0)).collect() == []
    with pytest.raises(ColumnTypeError):
        remove_repeats(docs_df, key="text")


def test_texts_are_shuffled_once(spark, sample_dir):
    deduped_df = remove_repeats(spark.read.parquet(f"{sample_dir}/documents.parquet"))
    deduped_df.collect()
    assert (
        physical_plan(deduped_df).split("== Initial Plan ==")[0].count("ReusedExchange")
        == 2
    )
