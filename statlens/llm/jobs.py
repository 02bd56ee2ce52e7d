"""Predefined jobs that apply one corpus operator to a whole table and return per-row results.

The jobs read ``documents`` (doc_id, text, lang, source, n_chars), ``benchmark`` (item_id, text), ``labels`` (doc_id,
quality) and ``pages`` (page_id, url, html) from ``data_dir``. If ``sql/<job>.sql`` exists, it contains the equivalent
query in DuckDB SQL.
"""

from __future__ import annotations

from importlib import resources

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, expr, sha2

from statlens.functions.columns import named_exprs
from statlens.llm.collocations import mine_collocations
from statlens.llm.decontamination import find_matches
from statlens.llm.html_extraction import extract_main_text
from statlens.llm.jaccard_join import jaccard_join
from statlens.llm.language_model import train_katz_model
from statlens.llm.lm_scoring import score_documents
from statlens.llm.merkle import Manifest, build_manifest
from statlens.llm.mixing import plan_mix
from statlens.llm.quality_classifier import QualityClassifier, fit_quality_classifier
from statlens.llm.quality_rules import apply_quality_rules
from statlens.llm.revisits import parse_records, resolve_revisits
from statlens.llm.secret_scan import FORMAT_RULES, scan_secrets
from statlens.llm.sharding import ShardLayout, reshard, row_size
from statlens.llm.substring_dedup import remove_repeats
from statlens.session import new_scratch_path
from statlens.sources.tables import read_table

MIX = {"weights": (3, 1, 2), "budget": 1.5, "max_repeats": 2}
SHARDS = 40


def equivalent_sql(job: str) -> str | None:
    """Return the DuckDB query equivalent to a job, or None if there is none."""
    sql_file = resources.files(__package__) / "sql" / f"{job}.sql"
    return sql_file.read_text(encoding="utf-8") if sql_file.is_file() else None


def _held_out(num_folds: int, fold: int) -> Column:
    """Test whether a row is in ``fold``, using the CRC-32 of doc_id as a string. Rows with a null id are in no fold."""
    return (crc32(col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret count per format rule, a digest of those spans, and all spans as kind:start:end."""

    def format_spans(spans_col: str) -> Column:
        return expr(
            f"array_join(transform({spans_col}, span -> concat_ws(':', span.kind, span.start, span.end)), ',')"
        )

    kinds = [rule.kind for rule in FORMAT_RULES]
    findings = scan_secrets(read_table(spark, data_dir, "documents"))
    return findings.withColumn(
        "base", F.filter("secrets", lambda span: span["kind"].isin(kinds))
    ).select(
        "doc_id",
        *named_exprs(
            **{
                f"n_{kind}": f"bigint(size(filter(base, span -> span.kind = '{kind}')))"
                for kind in kinds
            }
        ),
        sha2(format_spans("base"), 256).alias("base_sha256"),
        format_spans("secrets").alias("spans"),
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each document's ten-word benchmark matches: words covered, items matched and the longest match."""
    matches = find_matches(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
        window=10,
    )
    item_ids = expr(
        "sort_array(array_distinct(cast(matches.item_id AS array<string>)))"
    )
    return matches.withColumn("items", item_ids).select(
        "doc_id",
        "n_words",
        "n_hit",
        *named_exprs(
            n_items="bigint(size(items))",
            items_sha256="sha2(array_join(items, ','), 256)",
            contaminated="n_hit > 0",
            longest_match="coalesce(array_max(matches.length), 0)",
            longest_match_start="array_min(transform(matches, match -> struct(-match.length, match.start))).start",
        ),
    )


def quality_model(spark: SparkSession, data_dir: str) -> QualityClassifier:
    """Train the quality classifier on two thirds of the labels, holding out the rest for evaluation."""
    train_labels = read_table(spark, data_dir, "labels").where(~_held_out(3, 1))
    return fit_quality_classifier(
        read_table(spark, data_dir, "documents"), train_labels
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's holdout flag, quality score and predicted class."""
    scored = quality_model(spark, data_dir).score(
        read_table(spark, data_dir, "documents")
    )
    return scored.select(
        "doc_id",
        _held_out(3, 1).alias("held_out"),
        "score",
        *named_exprs(predicted="int(score >= 0.5)"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word count, its source's word count and target, and the words it adds to the mix."""
    mix_plan = plan_mix(read_table(spark, data_dir, "documents"), **MIX)
    return mix_plan.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        *named_exprs(taken="size * copies"),
        "copies",
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's main text and its length in code points."""
    extracted = extract_main_text(read_table(spark, data_dir, "pages"))
    return extracted.select(
        "page_id", "url", "text", *named_exprs(n_chars="bigint(length(text))")
    )


def rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics, whether it is too short or repetitive, and whether it is kept.

    The source column is used as the host.
    """
    rule_results = apply_quality_rules(
        read_table(spark, data_dir, "documents"), "source"
    )
    return rule_results.select(
        *[
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ],
        *named_exprs(
            base_failed="arrays_overlap(failed_rules, array('too_short', 'repeated_words'))"
        ),
        *["kept", "host", "host_failure_rate", "host_rejected"],
        *named_exprs(failed_rules="array_join(failed_rules, ',')"),
    )


def shard_places(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Reshard the document files into 40 shards of equal byte size and read back each document's shard and slot."""
    old_layout = ShardLayout.of(read_table(spark, data_dir, "documents"))
    new_layout = reshard(
        old_layout, SHARDS, output_dir or new_scratch_path(spark, "shards")
    )
    return new_layout.read().select(
        "doc_id",
        row_size("text").alias("size"),
        *named_exprs(text_crc32="crc32(coalesce(text, ''))", law="'bytes'"),
        "shard",
        "slot",
        *named_exprs(grown_shard="int(NULL)"),
    )


def near_duplicate_classes(
    spark: SparkSession, data_dir: str, count_links: bool = False
) -> DataFrame:
    """Return each document's near-duplicate component, using three-word shingles and a Jaccard threshold of 0.9.

    ``count_links`` adds each document's link count, at a cost quadratic in the size of a near-duplicate cluster.
    """
    return jaccard_join(
        read_table(spark, data_dir, "documents"),
        width=3,
        threshold=0.9,
        count_links=count_links,
    )


def language_model_scores(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, order: int = 3
) -> DataFrame:
    """Return each document's log10 probability under Katz and unigram models trained on six sevenths of the corpus."""
    docs = read_table(spark, data_dir, "documents")
    model = train_katz_model(
        docs.where(~_held_out(7, 2)),
        output_dir or new_scratch_path(spark, "katz"),
        order,
    )
    return score_documents(docs, model).select(
        "doc_id",
        _held_out(7, 2).alias("held_out"),
        "n_tokens",
        "n_known",
        *named_exprs(train_tokens=f"{model.tokens}L", base_score="unigram_score"),
        "score",
        "perplexity",
    )


def revisit_outcomes(records: DataFrame) -> DataFrame:
    """Return the outcome, merged headers and payload checksum of each not-modified revisit in raw WARC records."""
    return resolve_revisits(parse_records(records)).selectExpr(
        "* EXCEPT (headers, payload)",
        "to_json(headers) AS headers",
        "bigint(length(payload)) AS payload_bytes",
        "crc32(payload) AS payload_crc32",
    )


def top_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 2,000 two- or three-word collocations per language that occur at least ten times."""
    return mine_collocations(
        read_table(spark, data_dir, "documents"),
        3,
        min_count=10,
        subsumed_share=0.5,
        top=2000,
    )


def document_manifest(docs: DataFrame) -> Manifest:
    """Build a ternary Merkle manifest of the documents, with one subtree per source."""
    return build_manifest(
        docs, ["doc_id", "source", "lang", "n_chars", "text"], arity=3
    )


def copy_audit(docs: DataFrame, copy: DataFrame) -> DataFrame:
    """Return each document's manifest entry, a digest of its Merkle proof, and whether its row in ``copy`` verifies."""
    siblings_expr = (
        "array_join(transform(proof, step -> concat(step.before, step.after)), '')"
    )
    return (
        document_manifest(docs)
        .audit(copy)
        .select(
            "doc_id",
            "leaf",
            "subroot",
            "root",
            *named_exprs(proof_sha256=f"sha2({siblings_expr}, 256)"),
            "folded_root",
            "verified",
        )
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's count of words in previously seen 20-word spans, and a digest of the remaining words."""
    deduplicated = remove_repeats(
        read_table(spark, data_dir, "documents").select("doc_id", "text"), min_words=20
    )
    normalised_text_expr = (
        r"trim(regexp_replace(coalesce(text, ''), r'\s{2,}|[\t-\r]', ' '))"
    )
    return deduplicated.select(
        "doc_id",
        "n_words",
        "n_removed",
        *named_exprs(
            kept_sha256=f"sha2({normalised_text_expr}, 256)",
            n_repeats="bigint(size(repeats))",
        ),
    )
