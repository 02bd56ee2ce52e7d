"""Tests that results are unchanged when shuffle outputs are partially lost and recomputed, as after executor loss."""

import pytest

from statlens.llm.collocations import mine_collocations
from statlens.llm.exchange import FAN_OUT_CONF_KEY
from statlens.llm.merkle import build_manifest
from statlens.llm.stripes import count_stripes
from statlens.llm.substring_dedup import remove_repeats
from statlens.session import overridden
from statlens.sources.tables import read_table
from tests.support import assert_rows


def stripe_entries(docs):
    stripes_df = count_stripes(
        docs, docs["text"], docs["lang"], 2, min_count=2, portion_bytes=30_000
    )
    return stripes_df.selectExpr("group", "prefix", "total", "explode_outer(next)")


OPERATORS = {
    "stripes": stripe_entries,
    "collocations": lambda docs: mine_collocations(docs, min_count=3),
    "proofs": lambda docs: build_manifest(docs).proofs(),
    "repeats": lambda docs: remove_repeats(docs, block_bytes=30_000, crowd=2),
}


def drop_alternate_map_outputs(spark):
    """Unregister every second map output of each shuffle and return the number removed."""
    spark_env = spark.sparkContext._jsc.sc().env()
    tracker = spark_env.mapOutputTracker()
    block_manager_id = spark_env.blockManager().shuffleServerId()
    dropped_count = 0
    shuffle_statuses = tracker.shuffleStatuses().iterator()
    while shuffle_statuses.hasNext():
        status = shuffle_statuses.next()._2()
        dropped_count += status.numAvailableMapOutputs()
        for map_index in range(0, len(status.mapStatuses()), 2):
            status.removeMapOutput(map_index, block_manager_id)
        dropped_count -= status.numAvailableMapOutputs()
    tracker.incrementEpoch()
    return dropped_count


@pytest.mark.parametrize("name", OPERATORS)
def test_results_unchanged_after_partial_shuffle_loss(
    spark, sample_dir, as_if_large, name
):
    docs = read_table(spark, sample_dir, "documents")
    with overridden(spark, {FAN_OUT_CONF_KEY: 4}):
        result_df = OPERATORS[name](
            docs.union(docs.where("doc_id % 5 = 0")).repartition(4)
        )
    baseline_rows = result_df.collect()
    assert baseline_rows and drop_alternate_map_outputs(spark)
    assert_rows(result_df.collect(), baseline_rows)
    assert drop_alternate_map_outputs(spark), "nothing was computed again"
