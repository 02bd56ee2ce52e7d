"""Tests for the blocked Jaccard join against a brute-force all-pairs comparison."""

import random

import pytest

from statlens.llm import jobs
from statlens.llm.exchange import FAN_OUT_CONF_KEY
from statlens.llm.incidence import ShingleSets, count_shared_shingles
from statlens.llm.jaccard_join import drop_near_duplicates, jaccard_join
from statlens.llm.tiles import BlockingConfig, TiledProduct
from statlens.session import overridden
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    prose,
    table,
    with_conflicting_columns,
    split_words,
)
from tests.support import LARGE_TABLE_SETTINGS, assert_rows, records


def shingles(text, width):
    words = split_words(text)
    return {
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, bool(words)))
    }


def brute_force_jaccard_clusters(rows, width, threshold_percent):
    shingle_sets = [shingles(text, width) for _, text in rows]

    def is_linked(a, b):
        overlap = len(shingle_sets[a] & shingle_sets[b])
        return (
            a != b
            and overlap
            and 100 * overlap
            >= threshold_percent
            * (len(shingle_sets[a]) + len(shingle_sets[b]) - overlap)
        )

    adjacency = [
        {b for b in range(len(rows)) if is_linked(a, b)} for a in range(len(rows))
    ]
    for a, (doc_id, _) in enumerate(rows):
        visited, frontier = {a}, {a}
        while frontier := set().union(*[adjacency[b] for b in frontier]) - visited:
            visited |= frontier
        component_id = min(
            (rows[b][0] for b in visited if rows[b][0] is not None), default=None
        )
        yield doc_id, len(shingle_sets[a]), component_id, len(adjacency[a])


def make_mixed_corpus():
    """Build a corpus covering several similarity patterns.

    Includes a large near-duplicate cluster, a chain of overlapping texts, a shared passage,
    very short texts, exact duplicates, and edge cases such as nulls and duplicate IDs.
    """
    rng = random.Random(0)
    cluster_words = prose(1, 90)
    chain_words = prose(2, 200)
    texts = [
        " ".join(word if rng.random() > 0.015 else f"x{n}" for word in cluster_words)
        for n in range(70)
    ]
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 50, 5)]
    texts += [" ".join(prose(3, 60) + prose(100 + n, n)) for n in range(30)]
    texts += [" ".join(rng.choices("abC", k=rng.randrange(1, 14))) for _ in range(80)]
    texts += [texts[0].upper().replace("É", "é")] * 40 + ["", " \n", None, None]
    ids = rng.sample(range(-50, 1000), len(texts))
    return [
        *zip(ids, texts),
        (None, texts[75]),
        (None, "no id at all"),
        (ids[1], texts[1]),
        (ids[2], "id taken twice"),
    ]


def test_overlap_counts_match_set_intersections_for_dense_and_sparse_columns():
    texts = [
        " ".join(prose(0, 1500 * (n % 2)) + prose(n % 25 + 1, 30)) for n in range(100)
    ]
    left, right = (
        ShingleSets.of_texts([text.encode() for text in batch], 2)
        for batch in (texts[:45], texts[45:])
    )
    shingle_sets = [shingles(text, 2) for text in texts]
    assert count_shared_shingles(left, right).tolist() == [
        [len(a & b) for b in shingle_sets[45:]] for a in shingle_sets[:45]
    ]


@pytest.mark.parametrize("width, percent", [(3, 90), (2, 50)])
def test_components_and_link_counts_match_brute_force(spark, width, percent):
    rows = make_mixed_corpus()
    assert_rows(
        jaccard_join(
            with_conflicting_columns(table(spark, rows)), width, percent / 100
        ),
        brute_force_jaccard_clusters(rows, width, percent),
    )


def test_results_unchanged_by_small_blocks_multi_stage_shuffle_and_salted_joins(spark):
    rows = make_mixed_corpus()
    with overridden(spark, LARGE_TABLE_SETTINGS | {FAN_OUT_CONF_KEY: 3}):
        result_df = jaccard_join(
            table(spark, rows),
            blocking=BlockingConfig(entries=900, tile_rows=8, tile_entries=600),
        )
        assert_rows(result_df, brute_force_jaccard_clusters(rows, 5, 80))


def test_similarity_threshold_is_inclusive(spark):
    texts = [
        " ".join(f"{prefix}{n}" for n in range(length))
        for prefix, length in zip("aabb", [102, 92, 102, 91])
    ]
    expected = [(0, 100, 0, 1), (1, 90, 0, 1), (2, 100, 2, 0), (3, 89, 3, 0)]
    assert_rows(jaccard_join(table(spark, enumerate(texts)), 3, 0.9), expected)


def test_deduplication_keeps_one_unmodified_row_per_cluster(spark):
    long_words = prose(0, 150_000)
    short_text = " ".join(prose(1, 50))
    retained_rows = [
        (1, " ".join(long_words)),
        (3, " ".join(long_words[:100_000])),
        (5, short_text),
        (5, "other"),
    ]
    retained_rows += [(6, None), (6, None), (7, "")]
    duplicate_rows = [
        (2, " ".join(long_words[9:])),
        (5, short_text),
        (None, short_text),
        (8, short_text + " more"),
    ]
    docs = with_conflicting_columns(table(spark, retained_rows + duplicate_rows))
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert_rows(
        deduplicated_df, [(*row, *CONFLICTING_COLUMNS) for row in retained_rows]
    )


@pytest.fixture
def tile_counts(monkeypatch):
    """Record the number of off-diagonal tiles passed to each multiplication."""

    def multiply_spy(product, placed_df, tiles_df):
        counts.append(tiles_df.count())
        return original_multiply(product, placed_df, tiles_df)

    counts = []
    original_multiply = TiledProduct._multiplied
    monkeypatch.setattr(TiledProduct, "_multiplied", multiply_spy)
    return counts


def test_prunes_random_overlaps_when_no_shingle_is_rare(spark, tile_counts):
    rng = random.Random(0)
    texts = [" ".join(f"w{rng.randrange(130)}" for _ in range(300)) for _ in range(600)]
    result_df = jaccard_join(
        table(spark, enumerate(texts + [text + " more" for text in texts[:9]])), 2, 0.9
    )
    expected = [(doc_id, doc_id % 600) for doc_id in [*range(9), *range(600, 609)]]
    assert_rows(
        result_df.where("n_links > 0").select("doc_id", "component_id"), expected
    )
    assert sum(tile_counts) <= 20


def test_connecting_large_cluster_first_prunes_most_tiles_without_losing_links(
    spark, tile_counts
):
    base_words = prose(5, 120)
    texts = [" ".join([*base_words, f"end{n}"]) for n in range(240)]
    texts += [" ".join(base_words + prose(6, length)) for length in (20, 45, 70)] + [
        " ".join(base_words + prose(7, 45))
    ]
    rows = list(enumerate(texts))
    deduplicated_df = drop_near_duplicates(
        table(spark, rows), blocking=BlockingConfig(tile_rows=6, crowd_blocks=4)
    )
    assert_rows(
        deduplicated_df.select("doc_id"),
        {
            (component_id,)
            for _, _, component_id, _ in brute_force_jaccard_clusters(rows, 5, 80)
        },
    )
    assert len(tile_counts) == 2 and sum(tile_counts) < 40 * 39 / 2 / 4


@pytest.mark.parametrize("copies", [200, 800])
def test_tile_count_is_linear_in_cluster_size_without_link_counts(
    spark, tile_counts, copies
):
    rows = [(n, " ".join([*prose(5, 120), f"end{n}"])) for n in range(copies)]
    result_df = jaccard_join(
        table(spark, rows),
        3,
        0.9,
        count_links=False,
        blocking=BlockingConfig(tile_rows=10),
    )
    assert_rows(
        result_df.select("doc_id", "component_id"), [(n, 0) for n in range(copies)]
    )
    assert sum(tile_counts) <= copies / 10


def test_empty_table_and_invalid_threshold(spark):
    assert jaccard_join(table(spark, [])).collect() == []
    with pytest.raises(ValueError):
        jaccard_join(table(spark, []), threshold=0)


def test_job_on_sample_documents(spark, sample_dir):
    rows = [(doc["doc_id"], doc["text"]) for doc in records(sample_dir, "documents")]
    expected = list(brute_force_jaccard_clusters(rows, 3, 90))
    assert_rows(
        jobs.near_duplicate_classes(spark, sample_dir), [row[:3] for row in expected]
    )
    assert_rows(
        jobs.near_duplicate_classes(spark, sample_dir, count_links=True), expected
    )
