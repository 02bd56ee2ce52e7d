"""Document quality rules and host-level filtering, implemented entirely with Spark's built-in functions.

A host's failure rate is unreliable when it has few documents. The rates are therefore shrunk towards a beta prior
estimated from all hosts, and a host's passing documents are rejected only if its rate is still high after shrinkage.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    expr,
    lit,
    lower,
    nullif,
    regexp_extract,
    regexp_replace,
    trim,
    when,
)

from statlens.functions.columns import ColumnLike, column, named_exprs
from statlens.operators.joins import lookup_join
from statlens.operators.sizing import checkpointed, materialize, with_totals

METRIC_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
]

# Maps each rule name to a SQL predicate over the metric columns that is true when a document fails the rule.
RULES = {
    "too_short": "n_words < 10",
    "repeated_words": "100 * n_repeat_words > 20 * n_words",
    "repeated_lines": "100 * n_dup_lines > 50 * n_lines",
    "symbols": "100 * n_symbols > 30 * n_words",
}

_WINDOW = 5
# Lower and upper bounds on the prior's strength, as an equivalent number of documents.
_PRIOR_STRENGTH = (2, 1_000_000)


def extract_host(address: ColumnLike) -> Column:
    """Extract the lowercase host of a URL or host name, without user, port, trailing dot or 'www.'; null if empty."""
    host = regexp_extract(
        trim(column(address)),
        r"^(?:(?:[\w+.-]+:)?//)?(?:[^/?#@]*@)?(\[[^\]]*\]|[^/?#:]*)",
        1,
    )
    return nullif(regexp_replace(lower(host), r"^www\.|\.$", ""), lit(""))


def _compute_text_metrics(df: DataFrame) -> DataFrame:
    """Replace the ``text`` column with the metric columns, without exploding it into rows.

    Each intermediate array is a separate column and is referenced more than once. Otherwise Catalyst would inline it
    into a lambda and recompute it for every element.
    """
    array_exprs = {
        "words": r"regexp_extract_all(text, r'[^\x20\x09-\x0D]+', 0)",
        "lines": r"filter(split(text, '\n'), line -> line RLIKE r'[^\x20\x09-\x0D]')",
        "windows": f"""if(size(words) < {_WINDOW}, array(),
            transform(sequence(1, size(words) - {_WINDOW - 1}), i -> concat_ws(' ', slice(words, i, {_WINDOW}))))""",
        # Sorting makes duplicate windows adjacent. Most texts have none, so check with a faster hash set first.
        "ranked": """if(size(array_distinct(windows)) = size(windows), array(),
            sort_array(transform(windows, (phrase, start) -> named_struct('phrase', phrase, 'start', start))))""",
        "starts": """sort_array(filter(ranked,
            (own, i) -> own.phrase = get(ranked, i - 1).phrase OR own.phrase = get(ranked, i + 1).phrase).start)""",
    }
    passthrough_cols = [name for name in df.columns if name != "text"]
    for name, sql in array_exprs.items():
        df = df.withColumn(name, expr(sql))
    newly_covered = (
        f"transform(starts, (start, i) -> least({_WINDOW}, start - get(starts, i - 1)))"
    )
    metrics = named_exprs(
        n_words="bigint(size(words))",
        word_chars="bigint(length(concat_ws('', words)))",
        n_symbols="bigint(octet_length(text) - octet_length(regexp_replace(text, '[#*$%&|<>]+', '')))",
        n_dup_lines="bigint(size(lines) - size(array_distinct(lines)))",
        n_repeat_words=f"aggregate({newly_covered}, 0L, (total, more) -> total + more)",
        n_lines="bigint(size(lines))",
    )
    return df.select(*passthrough_cols, *metrics)


def evaluate_hosts(host_counts: DataFrame, max_failure_rate: float = 0.5) -> DataFrame:
    """Compute (host, host_failure_rate, host_rejected) from (host, documents, failures).

    The prior mean is the corpus-wide failure rate. The prior strength is estimated from the overdispersion between
    hosts (beta-binomial method of moments). A host is rejected if its posterior mean exceeds ``max_failure_rate`` and
    is more than two posterior standard deviations above the prior mean.
    """
    corpus_stats = host_counts.agg(
        *named_exprs(
            mean="try_divide(sum(failures), sum(documents))",
            between="sum(pow(failures, 2) / documents) - try_divide(pow(sum(failures), 2), sum(documents))",
            freedom="count(*) - 1",
            leverage="sum(documents) - try_divide(sum(pow(documents, 2)), sum(documents))",
        )
    )
    min_strength, max_strength = _PRIOR_STRENGTH
    correlation = "try_divide(try_divide(between, mean * (1 - mean)) - freedom, leverage - freedom)"
    strength = f"greatest(1 / greatest({correlation}, 1 / {max_strength + 1}) - 1, {min_strength})"
    posterior_df = with_totals(
        host_counts, corpus_stats.select("mean", *named_exprs(strength=strength))
    ).select(
        "*", *named_exprs(rate="(failures + strength * mean) / (documents + strength)")
    )
    stddev = expr("sqrt(rate * (1 - rate) / (documents + strength + 1))")
    is_rejected = (col("rate") > max_failure_rate) & (
        col("rate") - 2 * stddev > col("mean")
    )
    return posterior_df.select(
        "host",
        col("rate").alias("host_failure_rate"),
        is_rejected.alias("host_rejected"),
    )


def apply_quality_rules(
    docs: DataFrame,
    address: str = "url",
    rules: Mapping[str, str] = RULES,
    max_failure_rate: float = 0.5,
    *,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Compute metrics over each full text, apply ``rules``, and evaluate the host in the ``address`` column.

    Words are runs of characters other than ASCII whitespace. Returns one row per input row, with these columns:

    * ``key`` and host;
    * n_words; word_chars, the code points in words; n_symbols, the characters in ``#*$%&|<>``; n_lines, the lines
      containing a word; n_dup_lines, those that duplicate an earlier line; n_repeat_words, the words in five-word
      windows that occur at least twice;
    * failed_rules, the names of the rules that the document fails;
    * host_failure_rate and host_rejected, as in :func:`evaluate_hosts`;
    * kept, which is true if the document fails no rule and its host is not rejected.

    All metrics are 0 for a null text. Documents without a host are evaluated on the rules alone and have a null rate.
    Duplicate rows are counted individually, other columns are ignored, and empty input returns no rows. The texts are
    read once and never shuffled.
    """
    input_df = docs.select(
        column(key).alias("key"),
        extract_host(column(address).cast("string")).alias("host"),
        coalesce(column(text).cast("string"), lit("")).alias("text"),
    )
    failed_rules = array(*[when(expr(sql), name) for name, sql in rules.items()]).cast(
        "array<string>"
    )
    evaluated_df = checkpointed(_compute_text_metrics(input_df)).withColumn(
        "failed_rules", array_compact(failed_rules)
    )
    count_exprs = named_exprs(
        documents="count(*)", failures="count_if(size(failed_rules) > 0)"
    )
    host_counts = materialize(
        evaluated_df.where("host IS NOT NULL").groupBy("host").agg(*count_exprs)
    )
    joined_df = lookup_join(
        evaluated_df, evaluate_hosts(host_counts.df, max_failure_rate), "host", "left"
    )
    return joined_df.fillna({"host_rejected": False}).select(
        col("key").alias(key),
        "host",
        *METRIC_COLUMNS,
        "failed_rules",
        "host_failure_rate",
        "host_rejected",
        *named_exprs(kept="size(failed_rules) = 0 AND NOT host_rejected"),
    )
