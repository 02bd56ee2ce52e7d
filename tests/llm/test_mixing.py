"""Tests for per-source mixing targets and the resampling that meets them."""

import math
from collections import Counter, defaultdict

import pytest

from statlens.llm import jobs
from statlens.llm.mixing import mix_sources, plan_mix
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    table,
    with_conflicting_columns,
    split_words,
)
from tests.support import assert_rows, records, collect_rows

SOURCE_DOCUMENT_SCHEMA = "doc_id bigint, text string, source string"


def reference_mixing_targets(sizes, weight_cycle, budget, max_repeats):
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {
        source: weight_cycle[index % len(weight_cycle)]
        for index, source in enumerate(sorted_sources)
    }
    targets, remaining = {}, budget * sum(sizes.values())
    while capped_sources := [
        s
        for s in weights
        if remaining * weights[s] / sum(weights.values()) > max_repeats * sizes[s]
    ]:
        for source in capped_sources:
            targets[source] = float(max_repeats * sizes[source])
            remaining -= targets[source]
            del weights[source]
    return targets | {
        source: remaining * weight / sum(weights.values())
        for source, weight in weights.items()
    }


def test_redistributes_excess_until_no_source_exceeds_its_cap(spark, either_size):
    sizes = {"B": 10, "a": 100, "é": 50, None: 40, "z": 0}
    docs = table(
        spark,
        [(n, "w " * size, source) for n, (source, size) in enumerate(sizes.items())],
        SOURCE_DOCUMENT_SCHEMA,
    )
    # The sorted sources B, a, z, é and null get weights 3, 1, 2, 3, 1. All except a are capped,
    # so a receives the remainder of the 300-word budget.
    expected = [(0, 20.0), (1, 100.0), (2, 100.0), (3, 80.0), (4, 0.0)]
    assert_rows(plan_mix(docs, (3, 1, 2), 1.5, 2).select("doc_id", "target"), expected)


def test_copy_counts_are_floor_or_ceiling_of_rate_and_meet_target(spark):
    docs = table(
        spark,
        [(n, "one two", "hot" if n % 3 else f"s{n % 2}") for n in range(6000)],
        SOURCE_DOCUMENT_SCHEMA,
    )
    weights = {"hot": 0.2, "s0": 0.45}
    plan_df = plan_mix(docs, weights, 0.65)
    copies_by_rate = defaultdict(list)
    for row in plan_df.collect():
        copies_by_rate[round(row.rate, 9)].append(row.copies)
    assert {rate: set(copies) for rate, copies in copies_by_rate.items()} == {
        0.3: {0, 1},
        2.7: {2, 3},
        0: {0},
    }
    assert all(
        abs(sum(copies) / len(copies) - rate) < 0.05
        for rate, copies in copies_by_rate.items()
    )
    copy_counts = Counter(
        row.doc_id for row in mix_sources(docs.repartition(7), weights, 0.65).collect()
    )
    assert copy_counts == Counter(
        dict(collect_rows(plan_df.select("doc_id", "copies")))
    )
    assert copy_counts != Counter(
        row.doc_id for row in mix_sources(docs, weights, 0.65, seed=1).collect()
    )


def test_edge_case_rows_are_repeated_unchanged(spark):
    rows = [
        (None, "w " * 300_000, None),
        (1, None, None),
        (2, "", "a"),
        (3, "x y", "a"),
        (3, "x y", "a"),
    ]
    docs = with_conflicting_columns(
        table(spark, [*rows, (4, None, "wordless")], SOURCE_DOCUMENT_SCHEMA)
    )
    mixed_df = mix_sources(docs, [1], budget=9, max_repeats=2)
    assert mixed_df.columns == docs.columns
    assert_rows(mixed_df, [(*row, *CONFLICTING_COLUMNS) for row in rows * 2])


def test_empty_table_and_invalid_weights(spark):
    assert (
        mix_sources(table(spark, [], SOURCE_DOCUMENT_SCHEMA), (3, 1, 2)).collect() == []
    )
    with pytest.raises(ValueError):
        mix_sources(table(spark, [], SOURCE_DOCUMENT_SCHEMA), [-1])


def test_job_on_sample_documents(spark, larger_sample_dir):
    rows = records(larger_sample_dir, "documents")
    doc_stats = {
        doc["doc_id"]: (doc["source"], len(split_words(doc["text"]))) for doc in rows
    }
    sizes = Counter()
    sums_of_squares = Counter()
    sampled_sizes = Counter()
    for source, size in doc_stats.values():
        sizes[source] += size
        sums_of_squares[source] += size**2
    targets = reference_mixing_targets(sizes, (3, 1, 2), 1.5, 2)
    result_rows = collect_rows(jobs.source_mix(spark, larger_sample_dir))
    expected = [
        (doc_id, size, sizes[source], targets[source])
        for doc_id, (source, size) in doc_stats.items()
    ]
    assert_rows([row[:4] for row in result_rows], expected)
    for doc_id, size, _, _, sampled_words, _ in result_rows:
        assert sampled_words in (0, size, 2 * size)
        sampled_sizes[doc_stats[doc_id][0]] += sampled_words
    assert all(
        abs(sampled_sizes[source] - targets[source])
        <= 2 * math.sqrt(sums_of_squares[source])
        for source in sizes
    )


def test_shuffle_preserves_rows_and_separates_copies(spark):
    docs = with_conflicting_columns(
        table(
            spark, [(n, f"text {n}", "web") for n in range(500)], SOURCE_DOCUMENT_SCHEMA
        )
    )
    shuffled_ids = [
        row.doc_id for row in mix_sources(docs, [1], budget=2, shuffle=True).collect()
    ]
    assert sorted(shuffled_ids) == sorted(2 * list(range(500)))
    assert (
        sum(first == second for first, second in zip(shuffled_ids, shuffled_ids[1:]))
        < 5
    )
