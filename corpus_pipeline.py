"""Turn raw documents into training shards: filter, deduplicate, decontaminate, mix and shard.

Every stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` holds the tables ``documents``, ``labels`` and
``benchmark``. All stages except the last preserve the input columns. Extra columns pass through regardless of their
names, and empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from statlens.llm.decontamination import decontaminate
from statlens.llm.jaccard_join import drop_near_duplicates
from statlens.llm.jobs import MIX, SHARDS, quality_model
from statlens.llm.mixing import mix_sources
from statlens.llm.sharding import ShardLayout, reshard
from statlens.session import new_scratch_path
from statlens.sources.tables import read_table


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that score below 0.5 on a quality classifier trained on the labelled documents in ``sf_dir``.

    Null, empty and blank texts are also dropped, since they have nothing to train on. Texts are scored without
    truncation, a score of exactly 0.5 passes, and duplicate rows are kept or dropped together. If there are no labels,
    every text with at least one word is kept.
    """
    return quality_model(spark, sf_dir).keep_good(docs.where(docs["text"].rlike(r"\S")))


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Cluster near-duplicates (Jaccard similarity >= 0.8 on five-word shingles) and keep the lowest id per cluster.

    Exact duplicates also form a cluster. Null ids sort last, and ties on id are broken by a hash of the text. Texts
    are compared without truncation. Null and empty texts never match and are kept.
    """
    return drop_near_duplicates(docs, width=5, threshold=0.8)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain ten consecutive words of a benchmark item, or an entire item if it is shorter.

    Texts are searched without truncation, and duplicate rows are kept or dropped together. Null and empty texts are kept.
    """
    return decontaminate(docs, read_table(spark, sf_dir, "benchmark"), window=10)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample the sources to 150% of the input word count, using each row at most twice, and shuffle the result.

    The shuffle keeps copies of a document apart. Null counts as its own source, and null and empty texts are sampled
    at their source's rate. Texts are never truncated, and duplicate rows get the same sampling decision.
    """
    return mix_sources(docs, **MIX, shuffle=True)


def deal_into_shards(
    spark: SparkSession, docs: DataFrame, sf_dir: str, folder: str | None = None
) -> DataFrame:
    """Write 40 shards of equal byte size to ``folder``, and return the rows with ``shard`` and ``slot`` columns.

    Existing columns with those names are overwritten. Every row gets its own slot, including duplicates and null or
    empty texts. A very long text is not split, so its shard may be larger than the others.
    """
    return reshard(
        ShardLayout.of(docs), SHARDS, folder or new_scratch_path(spark, "shards")
    ).read()


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("ngram_jaccard_join", keep_one_of_each_group),
    ("benchmark_decontamination", drop_contaminated),
    ("source_mixing", mix_to_weights),
    ("sharding", deal_into_shards),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on ``documents``. Each result is written to ``output_dir/<stage>`` and read back from there.

    The last stage writes its own output: the Parquet files it had to rewrite, and a manifest that also references the
    files reused unchanged from the previous stage. Open it with ``Layout.load``. If ``output_dir`` is not set, a new
    directory under ``spark.checkpoint.dir`` is used.
    """
    base_dir = output_dir or new_scratch_path(spark, "corpus")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    *upstream_stages, (last_name, last_stage) = STAGES
    for name, stage in upstream_stages:
        result = stage(spark, docs, sf_dir)
        result.write.parquet(f"{base_dir}/{name}")
        docs = spark.read.schema(result.schema).parquet(f"{base_dir}/{name}")
    return last_stage(spark, docs, sf_dir, f"{base_dir}/{last_name}")
