"""What the model-fitting jobs share: the shoppers' features, and what to return when no model can be fitted."""

from __future__ import annotations

import functools
import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from statlens.functions.columns import is_finite
from statlens.models.base import NotEnoughData
from statlens.operators.reshape import create_local_df
from statlens.sources.tables import read_table

log = logging.getLogger(__name__)

BEHAVIOUR_FEATURES = ["x1", "x2"]


def read_scored_shoppers(
    spark: SparkSession, data_dir: str, condition: str = "true"
) -> DataFrame:
    """The shoppers who have both behaviour scores and meet a condition."""
    return (
        read_table(spark, data_dir, "shoppers")
        .where(is_finite(*BEHAVIOUR_FEATURES))
        .where(condition)
    )


def output_schema(schema: str) -> Callable[[Callable], Callable]:
    """Declare a job's columns. If the data does not determine its model, the job warns and returns no rows."""

    def declare(job: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
        @functools.wraps(job)
        def run(spark: SparkSession, *args, **kwargs) -> DataFrame:
            empty = create_local_df(spark, [], schema)
            try:
                return job(spark, *args, **kwargs).to(empty.schema)
            except NotEnoughData as reason:
                log.warning("%s has no result: %s", job.__name__, reason)
                return empty

        return run

    return declare
