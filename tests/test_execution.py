"""Tests for physical execution: pushdown, partitioning, broadcast sizing, tree aggregation and checkpointing."""

from types import SimpleNamespace

import numpy as np
import pytest

from statlens.operators.correlation import correlation_matrix
from statlens.operators.joins import lookup_join
from statlens.operators.sizing import materialize
from statlens.plans import cleaning, sequences
from statlens.session import BROADCAST_BYTES, get_checkpoint_root, overridden
from tests.support import physical_plan


def test_predicate_pushdown_and_column_pruning(spark, sample_dir):
    plan = physical_plan(cleaning.tidy_drink_servings(spark, sample_dir))
    assert "PushedFilters: [In(country" in plan
    assert "cider_servings" not in plan and "Exchange" not in plan


@pytest.mark.parametrize("job", [sequences.running_delay, sequences.sort_flights])
def test_row_numbering_is_distributed_across_partitions(spark, larger_sample_dir, job):
    partition_sizes = job(spark, larger_sample_dir).rdd.glom().map(len).collect()
    assert max(partition_sizes) < 0.25 * sum(partition_sizes)


def test_broadcast_threshold_accounts_for_string_length(spark):
    short_text_df, long_text_df = (
        materialize(spark.range(10).selectExpr("id", f"repeat('x', {width}) AS text"))
        for width in (1, 999)
    )
    with overridden(
        spark, {BROADCAST_BYTES: 5000, "spark.sql.autoBroadcastJoinThreshold": -1}
    ):
        assert "BroadcastHashJoin Inner" in physical_plan(
            lookup_join(spark.range(99), short_text_df, "id")
        )
        assert "BroadcastHashJoin Inner" not in physical_plan(
            lookup_join(spark.range(99), long_text_df, "id")
        )


def test_partial_aggregates_merge_without_precision_loss(spark):
    df = spark.range(0, 1000, numPartitions=70).selectExpr(
        "1e9 + id AS x", "nullif(id * id % 101, 0) - id / 9 AS y"
    )
    x, y = np.array(df.dropna().collect()).T
    (actual,) = (
        correlation_matrix(df, ["x", "y"])
        .where("var_a < var_b")
        .select("n", "covariance", "r")
        .collect()
    )
    assert actual == pytest.approx(
        (len(x), np.cov(x, y)[0, 1], np.corrcoef(x, y)[0, 1]), rel=1e-8
    )


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_root(SimpleNamespace(sparkContext=context, conf={}))
