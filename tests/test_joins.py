"""Tests for joins below and above the broadcast threshold."""

import pytest
from pyspark.sql.functions import spark_partition_id

from statlens.operators.joins import null_safe_join, lookup_join, merge
from statlens.session import overridden
from tests.support import assert_rows, collect_rows


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_join_matches_null_safe_join(spark, either_size, how):
    df = spark.range(600).selectExpr(
        "if(id % 2 = 0, 0, nullif(id % 13, 5)) AS key", "id % 4 AS copy"
    )
    lookup_df = spark.range(14).selectExpr("nullif(id % 9, 5) AS key", "id AS entry")
    assert_rows(
        lookup_join(df, lookup_df, "key", how),
        collect_rows(null_safe_join(df, lookup_df, "key", how)),
    )


def test_lookup_join_spreads_skewed_key_across_partitions(spark, as_if_large):
    skewed_df = spark.range(0, 20_000, numPartitions=40).selectExpr(
        "if(id % 2 = 0, 0, id) AS key"
    )
    with overridden(
        spark,
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.adaptive.enabled": "false",
        },
    ):
        joined_df = lookup_join(
            skewed_df,
            spark.range(20_000).selectExpr("id AS key", "-id AS entry"),
            "key",
        )
        partition_sizes = [
            row["count"]
            for row in joined_df.withColumn("task", spark_partition_id())
            .groupBy("task")
            .count()
            .collect()
        ]
    assert sum(partition_sizes) == 20_000 and max(partition_sizes) < 0.3 * sum(
        partition_sizes
    )


@pytest.mark.parametrize("larger", ["left", "right"])
def test_merge_handles_different_key_names_column_collisions_and_null_keys(
    spark, larger
):
    left_df = spark.createDataFrame(
        list(zip(["a", "b", "b", "c", None], range(5))), "name string, no int"
    )
    right_df = spark.createDataFrame(
        list(zip(["a", "a", "b", None], range(4))), "surname string, no int"
    )
    matched_rows = [("a", 0, 0), ("a", 0, 1), ("b", 1, 2), ("b", 2, 2)]
    inner_join_df = merge(left_df, right_df, "name", "surname", larger=larger)
    assert inner_join_df.columns == ["name", "no_x", "no_y"]
    assert_rows(inner_join_df, [*matched_rows, (None, 4, 3)])
    left_join_df = merge(
        left_df,
        right_df,
        "name",
        "surname",
        keep_unmatched=True,
        match_nulls=False,
        larger=larger,
    )
    assert_rows(left_join_df, [*matched_rows, ("c", 3, None), (None, 4, None)])
