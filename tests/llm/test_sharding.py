"""Test min-cost flow against brute force and check that resharding is lossless."""

import random
import zlib
from collections import Counter, defaultdict
from itertools import permutations

import pytest

from statlens.llm import jobs
from statlens.llm.sharding import ShardLayout, plan_blocks, reshard
from statlens.llm.transfers import Arc, plan_min_cost_transfers, min_cost_flow
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    make_documents_df,
    table,
    with_conflicting_columns,
)
from tests.support import assert_rows, physical_plan, records, collect_rows


def shard_bytes(layout):
    """Return the size of each shard in bytes, asserting that its slots are contiguous from zero."""
    slots_by_shard = defaultdict(list)
    sizes = Counter()
    for shard, slot, text in collect_rows(
        layout.read().select("shard", "slot", "text")
    ):
        slots_by_shard[shard].append(slot)
        sizes[shard] += len((text or "").encode()) + 16
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    return sizes


@pytest.mark.parametrize("seed", range(20))
def test_min_cost_flow_solves_assignment_problems(seed):
    rng = random.Random(seed)
    costs = [[rng.randrange(6) for _ in range(5)] for _ in range(5)]
    arcs = [
        Arc(row, 5 + col, 1, costs[row][col]) for row in range(5) for col in range(5)
    ]
    arcs += [Arc("in", row, 1, 0) for row in range(5)] + [
        Arc(5 + col, "out", 1, 0) for col in range(5)
    ]
    flows = min_cost_flow(arcs, "in", "out")
    min_cost = min(
        sum(costs[row][col] for row, col in enumerate(assignment))
        for assignment in permutations(range(5))
    )
    assert (
        flows[25:] == [1] * 10
        and sum(flow * arc.cost for flow, arc in zip(flows, arcs)) == min_cost
    )


def test_transfers_move_only_surplus_and_prefer_same_zone():
    transfers = plan_min_cost_transfers(
        {0: 15, 1: 14, 2: 6, 7: 5}, [10] * 4, {0: "x", 3: "x", 1: "y", 2: "y"}
    )
    assert transfers == [
        (0, 0, 10),
        (0, 3, 5),
        (1, 1, 10),
        (1, 2, 4),
        (2, 2, 6),
        (7, 3, 5),
    ]
    with pytest.raises(ValueError):
        plan_min_cost_transfers({0: 11}, [10])


def test_adding_shard_moves_minimal_data_and_reuses_unchanged_files(
    spark, tmp_path, either_size
):
    rng = random.Random(0)
    texts = ["é" * rng.randrange(40) for _ in range(900)]
    initial_layout = reshard(
        ShardLayout.of(make_documents_df(spark, texts)),
        3,
        str(tmp_path / "three shards"),
    )
    sizes = shard_bytes(initial_layout)
    total_bytes = sizes.total()
    moved_bytes = sum(
        block.bytes
        for block in plan_blocks(initial_layout, 4)
        if block.source != block.target
    )
    assert abs(moved_bytes - total_bytes / 4) <= 96

    split_layout = reshard(
        initial_layout,
        [sizes[0], sizes[1], sizes[2] / 2, sizes[2] / 2],
        str(tmp_path / "b"),
    )
    assert [file for file in split_layout.files if file.shard < 2] == [
        file for file in initial_layout.files if file.shard < 2
    ]
    assert abs(shard_bytes(split_layout)[3] - total_bytes / 6) <= 96
    loaded_layout = ShardLayout.load(spark, str(tmp_path / "b"))
    assert loaded_layout.files == split_layout.files
    assert_rows(loaded_layout.read().drop("shard", "slot"), enumerate(texts))


def test_balances_duplicate_rows_and_preserves_all_columns(spark, tmp_path):
    rows = [(7, "the same")] * 300 + [(None, None), (1, "")] * 15
    docs_df = with_conflicting_columns(table(spark, rows))
    layout = reshard(ShardLayout.of(docs_df), 5, str(tmp_path))
    assert all(abs(size - 1536) <= 24 for size in shard_bytes(layout).values())
    assert_rows(
        layout.placed_rows().select("row.*"),
        [(*row, *CONFLICTING_COLUMNS) for row in rows],
    )
    assert layout.read().columns.count(
        "shard"
    ) == 1 and "hashpartitioning" not in physical_plan(layout.read())


def test_layout_reuses_parquet_files_and_materializes_filtered_input(spark, tmp_path):
    source_dir = tmp_path / "old 100%"
    make_documents_df(spark, ["a", "b", "c"]).coalesce(1).write.parquet(str(source_dir))
    source_df = spark.read.parquet(str(source_dir))
    (file,) = ShardLayout.of(source_df).files
    assert (
        file.rows == ShardLayout.of(source_df).read().count() == 3
        and file.path.split("/")[-3] == tmp_path.name
    )
    assert_rows(
        ShardLayout.of(source_df.where("doc_id > 0")).read(),
        [(1, "b", 0, 0), (2, "c", 0, 1)],
    )


def test_oversized_row_fewer_rows_than_shards_and_empty_input(spark, tmp_path):
    layout = reshard(
        ShardLayout.of(
            make_documents_df(spark, ["a", "x" * 2_000_000, "b"]).coalesce(1)
        ),
        40,
        str(tmp_path / "few"),
    )
    assert sum(shard_bytes(layout).values()) == 2_000_050 and set(
        shard_bytes(layout)
    ) <= set(range(40))
    empty_df = reshard(
        ShardLayout.of(table(spark, [])), 40, str(tmp_path / "none")
    ).read()
    assert (
        empty_df.columns == ["doc_id", "text", "shard", "slot"]
        and empty_df.collect() == []
    )


def test_job_on_sample_documents(spark, larger_sample_dir):
    assignments_df = jobs.shard_places(spark, larger_sample_dir)
    texts = {
        doc["doc_id"]: doc["text"].encode()
        for doc in records(larger_sample_dir, "documents")
    }
    expected = [
        (doc_id, len(text) + 16, zlib.crc32(text), "bytes", None)
        for doc_id, text in texts.items()
    ]
    assert_rows(assignments_df.drop("shard", "slot"), expected)
    sizes = dict(collect_rows(assignments_df.groupBy("shard").sum("size")))
    mean_shard_size = sum(sizes.values()) / 40
    max_row_size = max(row[1] for row in expected)
    assert set(sizes) == set(range(40)) and all(
        abs(size - mean_shard_size) <= max_row_size for size in sizes.values()
    )
