"""Test word hashing, sorting, record packing and connected components against pure-Python references."""

from collections import Counter

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from statlens.llm.arrays import HashIndex, bounded_slices, tally
from statlens.llm.components import connected_components, find_local_roots
from statlens.llm.exchange import pack_records, unpack_records, with_round_robin_key
from statlens.llm.words import LOWERCASE_TABLE, TokenizedTexts, rebatch_by_text_size
from tests.llm.corpus import table, split_words
from tests.support import assert_rows

UINT64_STRATEGY = st.one_of(
    st.integers(0, 3), st.integers(2**31 - 2, 2**32 + 1), st.integers(0, 2**64 - 1)
)
TUPLE_LIST_STRATEGY = st.lists(
    st.tuples(UINT64_STRATEGY, UINT64_STRATEGY, UINT64_STRATEGY, UINT64_STRATEGY),
    max_size=40,
)


def to_uint64_columns(tuples):
    return np.array(tuples, np.uint64).reshape(-1, 4).T


@settings(deadline=None)
@given(st.lists(st.text("aAbé\x00 \t\n\x1c", max_size=60), min_size=1, max_size=6))
def test_hashes_are_equal_iff_words_are_equal(texts):
    tokenized = TokenizedTexts.of([text.encode() for text in texts], LOWERCASE_TABLE)
    expected = [word for text in texts for word in split_words(text)]
    assert tokenized.counts.tolist() == [len(split_words(text)) for text in texts]
    hashes = tokenized.hashes().tolist()
    assert len(set(hashes)) == len(set(expected)) == len(set(zip(hashes, expected)))


def test_long_words_differing_in_suffix_or_chunk_order_do_not_collide():
    words = [
        b"x" * 5000 + b"a",
        b"x" * 5000 + b"b",
        b"12345678aaaaaaaabbbbbbbb",
        b"12345678bbbbbbbbaaaaaaaa",
    ]
    assert len(set(TokenizedTexts.of(words, LOWERCASE_TABLE).hashes())) == 4


@settings(deadline=None)
@given(TUPLE_LIST_STRATEGY)
def test_tally_counts_and_sorts(tuples):
    expected = [[*values, count] for values, count in sorted(Counter(tuples).items())]
    assert tally(to_uint64_columns(tuples)).T.tolist() == expected


@settings(deadline=None)
@given(st.lists(UINT64_STRATEGY, unique=True), st.lists(UINT64_STRATEGY))
def test_hash_index_lookup_handles_slot_collisions(keys, probes):
    positions = HashIndex(np.array(keys, np.uint64)).places(
        np.array(keys + probes, np.uint64)
    )
    assert positions.tolist() == [
        keys.index(value) if value in keys else -1 for value in keys + probes
    ]


@settings(deadline=None)
@given(TUPLE_LIST_STRATEGY, st.integers(0, 4), st.booleans())
def test_pack_records_round_trips_in_any_order(tuples, sorted_fields, ascending):
    records = to_uint64_columns(sorted(tuples) if ascending else tuples)
    assert np.array_equal(unpack_records(pack_records(records, sorted_fields)), records)


def test_bounded_slices_cover_all_items_and_isolate_oversized_items():
    slices = bounded_slices(np.array([1, 1, 9, 1, 1, 1]), 4, 2)
    assert list(slices) == [slice(0, 2), slice(2, 3), slice(3, 5), slice(5, 6)]


def test_rebatch_merges_small_batches_and_preserves_rows():
    batches = [
        pa.record_batch({"text": pa.array(texts, pa.string())})
        for texts in (["a"], [], [None, "b" * 9], ["c"])
    ]
    assert [
        batch["text"].to_pylist() for batch in rebatch_by_text_size(batches, 5)
    ] == [["a", None], ["b" * 9], ["c"]]


def test_round_robin_key_hashes_to_block_id(spark):
    blocks_df = spark.range(0, 2**31, 999_983).union(spark.range(100)).toDF("block")
    assert with_round_robin_key(blocks_df).where("hash(turn) != block").collect() == []


def test_local_roots_of_shuffled_chain_and_isolated_node():
    chain = np.random.default_rng(0).permutation(np.arange(1, 500))
    assert find_local_roots(500, chain[:-1], chain[1:]).tolist() == [0] + [1] * 499


def test_connected_components_of_chain_star_and_self_loop(spark):
    chain = np.random.default_rng(1).permutation(12).tolist()
    edges = [
        *zip(chain, chain[1:]),
        *[(200, leaf) for leaf in range(100, 130)],
        (300, 300),
        (chain[1], chain[0]),
    ]
    expected = [(node, 0) for node in range(1, 12)] + [
        (node, 100) for node in [*range(101, 130), 200]
    ]
    assert_rows(
        connected_components(table(spark, edges, "a bigint, b bigint")), expected
    )
