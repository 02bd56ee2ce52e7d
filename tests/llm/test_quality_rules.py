"""Test quality metrics against a pure Python reference and host verdicts against the beta-binomial formulas."""

import random
from collections import Counter

import numpy as np

from statlens.llm import jobs
from statlens.llm.quality_rules import (
    METRIC_COLUMNS,
    apply_quality_rules,
    extract_host,
    evaluate_hosts,
)
from tests.llm.corpus import prose, table, with_conflicting_columns, split_words
from tests.support import assert_rows, physical_plan, records

URL_DOCUMENT_SCHEMA = "doc_id bigint, text string, url string"


def reference_quality_metrics(text):
    words = split_words(text, lower=False)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    counts = Counter(ngrams)
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for offset in range(5)
    }
    symbol_count = sum(char in "#*$%&|<>" for char in text or "")
    return (
        len(words),
        sum(map(len, words)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(lines),
    )


def test_metrics_match_reference_on_random_edge_case_and_long_texts(spark):
    rng = random.Random(0)
    texts = [
        "".join(
            rng.choices(["a ", "a ", "a\n", "A\t", "😀#\r\n", " \n", "\xa0"], k=n % 60)
        )
        for n in range(300)
    ]
    texts += [
        None,
        "",
        "a a a a a",
        "a a a a a a",
        " ".join(prose(0, 100_000) + prose(0, 7)),
    ]
    rows = [(n % 100 or None, text, None) for n, text in enumerate(texts)]
    result_df = apply_quality_rules(
        with_conflicting_columns(table(spark, rows + rows[:2], URL_DOCUMENT_SCHEMA))
    )
    assert_rows(
        result_df.select("doc_id", *METRIC_COLUMNS),
        [
            (doc_id, *reference_quality_metrics(text))
            for doc_id, text, _ in rows + rows[:2]
        ],
    )


def test_failure_rates_use_method_of_moments_shrinkage(spark):
    documents = np.array([400, 50, 60, 2, 30, 80])
    failures = np.array([40, 4, 12, 2, 15, 6])
    mean = failures.sum() / documents.sum()
    total = documents.sum()
    dof = len(documents) - 1
    chi_square = (documents * (failures / documents - mean) ** 2).sum() / (
        mean * (1 - mean)
    )
    prior_strength = (total - (documents**2).sum() / total - dof) / (
        chi_square - dof
    ) - 1
    hosts_df = table(
        spark,
        zip("abcdef", documents, failures),
        "host string, documents bigint, failures bigint",
    )
    rates = (failures + prior_strength * mean) / (documents + prior_strength)
    assert_rows(
        evaluate_hosts(hosts_df, 0.25),
        zip("abcdef", rates, [False, False, False, False, True, False]),
    )


def test_drops_passing_documents_of_low_quality_host_but_not_of_small_host(
    spark, either_size
):
    passing_text, rows = " ".join(prose(0, 40)), []
    counts_by_url = {
        "https://big.example/": (200, 10),
        "spam.example": (3, 40),
        "tiny.example": (1, 2),
        None: (1, 9),
    }
    for url, (passing, failing) in (
        counts_by_url | {f"h{n}.example": (20, 1) for n in range(8)}
    ).items():
        rows += [(None, passing_text, url)] * passing + [(None, "short", url)] * failing
    kept_counts_df = (
        apply_quality_rules(table(spark, rows, URL_DOCUMENT_SCHEMA))
        .where("kept")
        .groupBy("host")
        .count()
    )
    expected = [
        ("big.example", 200),
        ("tiny.example", 1),
        (None, 1),
        *[(f"h{n}.example", 20) for n in range(8)],
    ]
    assert_rows(kept_counts_df, expected)


def test_single_host_and_empty_input(spark):
    single_host_df = table(
        spark,
        [(1, "short", "a"), (2, "short", "a"), (3, " ".join(prose(0, 40)), "a")],
        URL_DOCUMENT_SCHEMA,
    )
    assert_rows(
        apply_quality_rules(single_host_df).select("doc_id", "kept"),
        [(1, False), (2, False), (3, True)],
    )
    assert apply_quality_rules(table(spark, [], URL_DOCUMENT_SCHEMA)).collect() == []


def test_extract_host(spark):
    cases = {
        "HTTP://me@WWW.Example.org.:80/a?b": "example.org",
        "news": "news",
        "//[::1]:8/": "[::1]",
        "": None,
    }
    assert_rows(
        table(spark, [[url] for url in cases], "url string").select(
            "url", extract_host("url")
        ),
        cases.items(),
    )


def test_job_on_sample_documents(spark, larger_sample_dir):
    result_df = jobs.rule_verdicts(spark, larger_sample_dir)
    assert "Python" not in physical_plan(result_df)
    metrics = [
        (doc["doc_id"], *reference_quality_metrics(doc["text"])[:5])
        for doc in records(larger_sample_dir, "documents")
    ]
    expected = [(*row, row[1] < 10 or 100 * row[5] > 20 * row[1]) for row in metrics]
    assert_rows(result_df.select(result_df.columns[:7]), expected)
    verdicts = {row.doc_id: row for row in result_df.collect()}
    assert not any(row.kept and row.base_failed for row in verdicts.values())
    high_quality_rows = [
        verdicts[label["doc_id"]]
        for label in records(larger_sample_dir, "labels")
        if label["quality"]
    ]
    assert all(row.kept or row.base_failed for row in high_quality_rows)
