"""End-to-end tests of the corpus pipeline on sample documents with injected test cases and edge-case rows."""

from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from statlens.llm.sharding import ShardLayout
from tests.llm.corpus import CONFLICTING_COLUMNS
from tests.support import records, collect_rows

STAGE_NAMES = [name for name, _ in corpus_pipeline.STAGES]


def write_inputs(input_dir, sample_dir, docs):
    schema = pq.read_schema(f"{sample_dir}/documents.parquet")
    schema = pa.schema(
        [*schema, *[(name, pa.string()) for name in CONFLICTING_COLUMNS]]
    )
    pq.write_table(pa.Table.from_pylist(docs, schema), input_dir / "documents.parquet")
    for name in ("labels", "benchmark"):
        pq.write_table(
            pq.read_table(f"{sample_dir}/{name}.parquet"), input_dir / f"{name}.parquet"
        )
    return schema.names


@pytest.fixture(scope="module")
def stages(spark, larger_sample_dir, tmp_path_factory):
    """Run the pipeline and return the input column names and the saved output of each stage."""
    docs = records(larger_sample_dir, "documents")
    high_quality_ids = {
        label["doc_id"]
        for label in records(larger_sample_dir, "labels")
        if label["quality"]
    }
    clean_texts = [
        " ".join(reversed(doc["text"].split()))
        for doc in docs
        if doc["doc_id"] in high_quality_ids and doc["n_chars"] > 2000
    ]
    benchmark_text = records(larger_sample_dir, "benchmark")[0]["text"]
    # Synthetic cases: a clean text, its duplicates, a benchmark leak, deliberately corrupted text and a very long text.
    injected_texts = [
        clean_texts[0],
        clean_texts[0],
        clean_texts[0] + " extra",
        clean_texts[1] + " " + benchmark_text,
    ]
    injected_texts += [
        clean_texts[2].replace(" ", "$$$ "),
        " ".join(clean_texts[3:]),
        None,
        "",
        " \n",
    ]
    docs += [
        {"doc_id": 10_000 + n, "text": text} for n, text in enumerate(injected_texts)
    ]
    docs += [{"doc_id": 10_000, "text": clean_texts[0]}, {"text": clean_texts[2]}]
    corpus_dir = tmp_path_factory.mktemp("corpus")
    columns = write_inputs(corpus_dir, larger_sample_dir, docs)
    corpus_pipeline.run(spark, str(corpus_dir), str(corpus_dir / "out"))
    *intermediate_paths, final_path = (
        str(corpus_dir / "out" / name) for name in STAGE_NAMES
    )
    return columns, [
        *map(spark.read.parquet, intermediate_paths),
        ShardLayout.load(spark, final_path).read(),
    ]


def count_injected_rows(df):
    return Counter(
        doc_id
        for (doc_id,) in collect_rows(
            df.selectExpr("doc_id - 10000").where("nvl(doc_id, 1e4) >= 1e4")
        )
    )


def test_each_filter_drops_only_expected_injected_rows(stages):
    _, (quality_df, deduplicated_df, decontaminated_df, _, _) = stages
    assert count_injected_rows(quality_df) == Counter([0, 0, 1, 2, 3, 5, None])
    assert count_injected_rows(deduplicated_df) == Counter([0, 3, 5, None])
    assert count_injected_rows(decontaminated_df) == Counter([0, 5, None])


def test_columns_are_preserved_and_shards_match_mixed_rows(stages):
    columns, (*filtered_dfs, mixed_df, sharded_df) = stages
    assert all(df.columns == columns for df in [*filtered_dfs, mixed_df])
    copy_counts = Counter(collect_rows(mixed_df.select("doc_id", "text")))
    assert max(copy_counts.values()) == 2 and set(copy_counts) <= set(
        collect_rows(filtered_dfs[-1].select("doc_id", "text"))
    )
    assert Counter(collect_rows(sharded_df.select("doc_id", "text"))) == copy_counts
    assert sharded_df.select("shard", "slot").distinct().count() == copy_counts.total()


def test_document_copies_are_spread_across_shards(stages):
    _, (*_, sharded_df) = stages
    total_counts, per_shard_counts = (
        Counter(collect_rows(sharded_df.select("doc_id", *shard_cols)))
        for shard_cols in ([], ["shard"])
    )
    assert list(per_shard_counts.values()).count(2) < 0.1 * list(
        total_counts.values()
    ).count(2)


def test_empty_corpus_produces_empty_output(spark, sample_dir, tmp_path):
    write_inputs(tmp_path, sample_dir, [])
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
