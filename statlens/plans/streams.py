"""Streaming jobs that incrementally update result tables.

Each job processes the files available in the ``arrivals`` directory and returns the table stored in ``output_dir``.
Rerunning with the same ``output_dir`` resumes from the last checkpoint. Without ``arrivals``, the job backfills the
table by replaying historical data in several micro-batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from statlens.functions.patterns import HASHTAG
from statlens.sources.outputs import Outputs
from statlens.sources.tables import SCHEMAS, read_table
from statlens.streaming import summaries
from statlens.streaming.arrivals import read_file_stream, replay
from statlens.streaming.result_table import ResultTable


def _replay_table(
    outputs: Outputs, data_dir: str, arrivals: str | None, table_name: str, *cols: str
) -> DataFrame:
    if arrivals is not None:
        return read_file_stream(outputs.spark, arrivals, SCHEMAS[table_name]).select(
            *cols
        )
    return replay(
        read_table(outputs.spark, data_dir, table_name).select(*cols),
        outputs.path(f"{table_name}_replay"),
    )


def stream_delay_profile(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    arrivals: str | None = None,
) -> DataFrame:
    """Maintain a daily profile of departure delays per carrier, including late-arriving records."""
    outputs = Outputs(spark, output_dir)
    keys = ["carrier", "dep_date"]
    flights = _replay_table(
        outputs, data_dir, arrivals, "flights", "carrier", "sched_dep", "dep_delay"
    )
    profile = summaries.running_profile(
        flights.withColumn("dep_date", col("sched_dep").cast("date")), "dep_delay", keys
    )
    return ResultTable(spark, outputs.path("delay_profile"), keys).catch_up(profile)


def stream_model_monitor(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    arrivals: str | None = None,
) -> DataFrame:
    """Maintain daily confusion matrix counts, accuracy and log loss per classifier."""
    outputs = Outputs(spark, output_dir)
    keys = ["model_name", "scored_date"]
    predictions = _replay_table(
        outputs,
        data_dir,
        arrivals,
        "class_predictions",
        "prediction_id",
        "model_name",
        "scored_at",
        "truth",
        "prob",
    )
    dated_predictions = predictions.withColumn(
        "scored_date", col("scored_at").cast("date")
    )
    metrics = summaries.classifier_monitor(
        dated_predictions, "prediction_id", "truth", "prob", keys
    )
    return ResultTable(spark, outputs.path("model_monitor"), keys).catch_up(metrics)


def stream_hashtag_counts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    arrivals: str | None = None,
) -> DataFrame:
    """Maintain daily hashtag counts, deduplicating redelivered posts."""
    outputs = Outputs(spark, output_dir)
    posts = _replay_table(
        outputs, data_dir, arrivals, "posts", "post_id", "posted_at", "body"
    )
    dated_posts = posts.withColumn("post_date", col("posted_at").cast("date"))
    counts = summaries.running_match_counts(
        dated_posts, "post_id", "body", HASHTAG, "post_date", "hashtag"
    )
    return ResultTable(
        spark, outputs.path("hashtag_counts"), ["post_date", "hashtag"]
    ).catch_up(counts)


def upsert_car_ads(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    arrivals: str | None = None,
) -> DataFrame:
    """Upsert the latest record for each advert. A late-arriving older crawl never overwrites a newer one."""
    outputs = Outputs(spark, output_dir)
    detail_cols = ["brand", "horsepower", "price_text"]
    crawls = _replay_table(
        outputs,
        data_dir,
        arrivals,
        "raw_cars",
        "ad_id",
        "crawl_id",
        "crawled_at",
        *detail_cols,
    )
    latest_crawls = summaries.get_latest_records(
        crawls, "ad_id", "crawled_at", "crawl_id"
    )
    adverts = latest_crawls.select(
        "ad_id", "crawl_id", "crawled_at", "first_crawled_at", *detail_cols
    )
    return ResultTable(spark, outputs.path("current_adverts"), ["ad_id"]).catch_up(
        adverts
    )
