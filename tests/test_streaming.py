"""Tests for persisted streaming result tables across micro-batches, restarts and replays."""

import pytest
from pyspark.errors import StreamingQueryException

from statlens.plans import streams
from statlens.sources.tables import read_table
from statlens.streaming import summaries
from statlens.streaming.arrivals import replay
from statlens.streaming.result_table import ResultTable
from tests.support import assert_rows, collect_rows


def test_upsert_keeps_latest_ads_with_late_and_duplicate_crawls(
    spark, awkward_dir, tmp_path
):
    crawls_df = read_table(spark, awkward_dir, "raw_cars")
    input_dir = str(tmp_path / "arrivals")
    for batch_filter in ("day(crawled_at) = 28", "true"):
        crawls_df.where(batch_filter).write.mode("append").parquet(input_dir)
        actual_df = streams.upsert_car_ads(
            spark, awkward_dir, str(tmp_path / "out"), input_dir
        )
        expected_df = summaries.get_latest_records(
            crawls_df.where(batch_filter), "ad_id", "crawled_at", "crawl_id"
        )
        assert_rows(actual_df, collect_rows(expected_df.select(*actual_df.columns)))


def test_recovers_from_crash_after_write_without_data_loss_or_duplicates(
    spark, awkward_dir, tmp_path
):
    class CrashingResultTable(ResultTable):
        def upsert(self, updates_df, batch_id):
            super().upsert(updates_df, batch_id)
            if batch_id == 1:
                raise OSError("the machine went away")

    def compute_metrics(df):
        return summaries.classifier_monitor(
            df, "prediction_id", "truth", "prob", "model_name"
        )

    predictions_df = read_table(spark, awkward_dir, "class_predictions")
    source_dir = str(tmp_path / "replay")
    table_dir = str(tmp_path / "table")
    with pytest.raises(StreamingQueryException):
        CrashingResultTable(spark, table_dir, ["model_name"]).catch_up(
            compute_metrics(replay(predictions_df, source_dir))
        )
    assert_rows(
        ResultTable(spark, table_dir, ["model_name"]).catch_up(
            compute_metrics(replay(predictions_df, source_dir))
        ),
        collect_rows(compute_metrics(predictions_df)),
    )


def test_upsert_is_idempotent_across_compaction_and_replayed_batches(spark, tmp_path):
    table = ResultTable(spark, str(tmp_path), ["key"], compact_every=2)
    batches = {
        0: [("a", 1), (None, 2)],
        1: [("a", 3), ("b", 4)],
        2: [("b", None)],
        3: [(None, 5)],
    }
    latest_by_key = {}
    for batch_id in (0, 1, 2, 2, 3, 1):
        table.upsert(
            spark.createDataFrame(batches[batch_id], "key string, value int"), batch_id
        )
        latest_by_key |= {
            key: max(
                latest_by_key.get(key, (-1,)),
                (batch_id, value),
                key=lambda entry: entry[0],
            )
            for key, value in batches[batch_id]
        }
        assert_rows(
            table.read(), [(key, value) for key, (_, value) in latest_by_key.items()]
        )


def test_reads_skip_compacted_batches_and_unchanged_buckets_are_not_rewritten(
    spark, tmp_path
):
    table = ResultTable(spark, str(tmp_path), ["id"], compact_every=1, buckets=4)
    table.upsert(spark.range(40).selectExpr("id", "0 AS value"), 0)
    table.upsert(spark.range(1).selectExpr("id", "1 AS value"), 1)
    assert_rows(table.read(), [(key, int(key == 0)) for key in range(40)])
    assert sorted(path.split("/")[-3] for path in table.read().inputFiles()) == [
        "v000001"
    ] * 3 + ["v000002"]
