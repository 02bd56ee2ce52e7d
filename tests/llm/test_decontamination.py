"""Test suffix-array matching against a brute-force comparison of all position pairs."""

import hashlib
import random
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from statlens.llm import decontamination, jobs
from statlens.llm.decontamination import (
    decontaminate,
    find_matches,
    longest_matches,
    suffix_array,
)
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    make_documents_df,
    prose,
    table,
    with_conflicting_columns,
    split_words,
)
from tests.support import assert_rows, physical_plan, records

ITEM_SCHEMA = "item_id bigint, text string"


def words(text):
    return split_words(text, pattern=r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def brute_force_contamination(text, items, window):
    doc_words, matches = words(text), []
    for item_id, item_words in (
        (item_id, words(item_text)) for item_id, item_text in set(items)
    ):
        for start in range(len(doc_words)):
            for item_start in range(len(item_words)):
                if (
                    start
                    and item_start
                    and doc_words[start - 1] == item_words[item_start - 1]
                ):
                    continue
                pairs = list(zip(doc_words[start:], item_words[item_start:]))
                length = next(
                    (n for n, (a, b) in enumerate(pairs) if a != b), len(pairs)
                )
                if length >= min(window, len(item_words)):
                    matches.append((start, length, item_id, item_start))
    covered_positions = {
        position
        for start, length, *_ in matches
        for position in range(start, start + length)
    }
    matches_by_item = [
        [match for match in matches if match[2] == item_id]
        for item_id in {match[2] for match in matches}
    ]
    longest = [
        (*min(item_matches, key=lambda match: (-match[1], match)), len(item_matches))
        for item_matches in matches_by_item
    ]
    return len(doc_words), len(covered_positions), sorted(longest)


@settings(deadline=None)
@given(st.lists(st.sampled_from([0, 1, 1, 1, 1, 2, 300]), max_size=80))
def test_suffixes_are_sorted_up_to_first_sentinel(token_ids):
    token_ids = [*token_ids, 0]
    order = suffix_array(np.array(token_ids)).tolist()
    suffixes = [token_ids[start : token_ids.index(0, start)] for start in order]
    assert (
        suffixes == sorted(suffixes)
        and sorted(order) == np.flatnonzero(token_ids).tolist()
    )


@pytest.mark.parametrize("limits", [{}, {"shard_bytes": 200, "block_bytes": 150}])
def test_finds_all_maximal_matches_regardless_of_shard_and_block_size(
    spark, limits, monkeypatch
):
    monkeypatch.setattr(
        decontamination, "_PAIRS_AT_ONCE", limits.get("shard_bytes", 2**19) // 10
    )
    rng = random.Random(0)

    def generate_text(length):
        return "".join(
            rng.choice(["a", "A", "b", "é"]) + rng.choice([" ", ", ", "_"])
            for _ in range(length)
        )

    items = [
        (n, generate_text(length)) for n, length in enumerate([2, 3, 4, 9, 20, 25])
    ]
    items += [items[3], (6, items[3][1]), (7, "a a a a a a a"), (8, "..."), (9, None)]
    texts = [generate_text(rng.randrange(30)) for _ in range(40)] + [
        "a " * 30,
        "É É É",
        "",
        None,
    ]
    results = find_matches(
        make_documents_df(spark, texts), table(spark, items, ITEM_SCHEMA), 4, **limits
    ).collect()
    assert {
        row.doc_id: (row.n_words, row.n_hit, list(map(tuple, row.matches)))
        for row in results
    } == {
        doc_id: brute_force_contamination(text, items, 4)
        for doc_id, text in enumerate(texts)
    }


def test_finds_longest_match_at_end_of_very_long_text(spark):
    item_words = [f"item{n}" for n in range(40)]
    texts = [
        " ".join(item_words[:12]),
        " ".join(prose(0, 200_000) + item_words[5:30]),
        " ".join(item_words[5:30]),
        " ".join(item_words[:9]),
    ]
    matches_df = find_matches(
        make_documents_df(spark, texts),
        table(spark, [("q", " ".join(item_words))], "item_id string, text string"),
    )
    assert_rows(longest_matches(matches_df), [("q", 3, 25, 1, 200_000, 5)])


def test_handles_long_common_prefixes_and_short_items_in_large_vocabulary(spark):
    common_words = [f"same{n}" for n in range(9)]
    items = [
        (n, " ".join([*common_words[:n], f"own{n}", *common_words[n:]]))
        for n in range(10)
    ]
    items += [
        (10, " ".join(common_words[:2])),
        (11, " ".join(common_words[:7])),
        (12, " ".join(f"w{n}" for n in range(5000))),
    ]
    texts = [text for _, text in items[:12:2]] + [" ".join(common_words), "w7 w8 w9"]
    results = (
        find_matches(make_documents_df(spark, texts), table(spark, items, ITEM_SCHEMA))
        .orderBy("doc_id")
        .collect()
    )
    expected = [brute_force_contamination(text, items[:12], 10) for text in texts]
    assert [
        (row.n_words, row.n_hit, list(map(tuple, row.matches))) for row in results
    ] == expected


def test_result_size_does_not_scale_with_occurrences_times_items(spark):
    items_df = table(spark, [(n, "yes") for n in range(200)], ITEM_SCHEMA)
    (result,) = find_matches(
        make_documents_df(spark, ["yes " * 20_000]), items_df
    ).collect()
    assert list(map(tuple, result.spans)) == [(0, 20_000)]
    assert list(map(tuple, result.matches)) == [
        (0, 1, n, 0, 20_000) for n in range(200)
    ]


def test_drops_contaminated_rows_and_preserves_edge_case_rows(spark):
    rows = [
        (1, "The Answer, is"),
        (1, "the answer"),
        (None, "so the answer is"),
        (None, None),
        (2, ""),
        (2, ""),
    ]
    docs_df = with_conflicting_columns(table(spark, rows))
    items_df = table(spark, [(None, "the answer is")], ITEM_SCHEMA)
    decontaminated_df = decontaminate(docs_df, with_conflicting_columns(items_df))
    assert (
        decontaminated_df.columns == docs_df.columns
        and "Exchange" not in physical_plan(decontaminated_df)
    )
    assert_rows(
        decontaminated_df,
        [(*row, *CONFLICTING_COLUMNS) for row in (rows[1], *rows[3:])],
    )
    assert decontaminate(docs_df, table(spark, [], ITEM_SCHEMA)).count() == len(rows)
    assert find_matches(table(spark, []), items_df).collect() == []


def test_benchmark_overlap_job_on_sample_documents(spark, larger_sample_dir):
    item_ids_by_ngram = defaultdict(set)
    for item in records(larger_sample_dir, "benchmark"):
        tokens = words(item["text"])
        for start in range(len(tokens) - 9):
            item_ids_by_ngram[tuple(tokens[start : start + 10])].add(
                str(item["item_id"])
            )
    expected = []
    for doc in records(larger_sample_dir, "documents"):
        tokens = words(doc["text"])
        covered_positions = set()
        matched_item_ids = set()
        for start in range(len(tokens)):
            if item_ids := item_ids_by_ngram.get(tuple(tokens[start : start + 10])):
                covered_positions.update(range(start, start + 10))
                matched_item_ids |= item_ids
        digest = hashlib.sha256(",".join(sorted(matched_item_ids)).encode()).hexdigest()
        expected.append(
            (
                doc["doc_id"],
                len(tokens),
                len(covered_positions),
                len(matched_item_ids),
                digest,
                bool(covered_positions),
            )
        )
    assert any(row[-1] for row in expected)
    assert_rows(
        jobs.benchmark_overlap(spark, larger_sample_dir).drop(
            "longest_match", "longest_match_start"
        ),
        expected,
    )
