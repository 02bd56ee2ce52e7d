"""Tests for the k-nearest-neighbour quality classifier: exact scores, held-out accuracy and edge cases."""

import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from statlens.llm import jobs
from statlens.llm.quality_classifier import fit_quality_classifier, term_counts
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    make_documents_df,
    prose,
    table,
    with_conflicting_columns,
)
from tests.support import assert_rows, pairwise_auc, physical_plan, records

LABEL_SCHEMA = "doc_id bigint, quality int"


def made_up(number):
    """Generate clean prose for even numbers, and one of three kinds of corrupted text for odd numbers."""
    words = prose(number, 30 + number % 90)
    corrupted_variants = [
        [word.upper() + "!!" for word in words],
        words[:3] * 30,
        [word + "$$$" for word in words],
    ]
    return " ".join(corrupted_variants[number % 3] if number % 2 else words)


@pytest.fixture(scope="module")
def model(spark):
    labels_df = table(
        spark, [(number, 1 - number % 2) for number in range(200)], LABEL_SCHEMA
    )
    return fit_quality_classifier(
        make_documents_df(spark, map(made_up, range(200))),
        labels_df,
        max_examples=120,
        neighbours=5,
    )


def test_training_examples_are_capped_and_normalized(model):
    assert model.examples.shape == (120, 64) and np.allclose(
        np.linalg.norm(model.examples, axis=1), 1
    )


def test_scores_are_weighted_votes_of_exact_nearest_neighbours(spark, model):
    texts = [made_up(2 * n) + " " + made_up(2 * n + 1)[: 2 * n] for n in range(300)]
    expected = []
    for doc_id, text in enumerate(texts):
        similarities = model.examples @ model.embed(term_counts([text.encode()]))[0]
        nearest = np.argsort(-similarities)[:5]
        expected.append(
            (
                doc_id,
                float(
                    similarities[nearest]
                    @ model.labels[nearest]
                    / similarities[nearest].sum()
                ),
            )
        )
    assert any(0.1 < score < 0.9 for _, score in expected)
    assert_rows(
        model.score(make_documents_df(spark, texts)).select("doc_id", "score"), expected
    )


def plain_terms(text):
    """Count word, word-shape and repetition features without feature hashing."""
    words = text.encode().split()
    terms = Counter()
    seen_ngrams = set()
    for position, word in enumerate(words):
        shape = bytes([word[0], word[len(word) // 2], word[-1]])
        for pattern, replacement in [
            (rb"[A-Z]", b"A"),
            (rb"[a-z\x80-\xff]", b"a"),
            (rb"[0-9]", b"0"),
        ]:
            shape = re.sub(pattern, replacement, shape)
        ngram = tuple(words[max(position - 2, 0) : position + 1])
        terms.update(
            [
                word,
                (shape, min(len(word) // 2, 12)),
                "twice" if ngram[-2:] == (word, word) else ngram in seen_ngrams,
            ]
        )
        seen_ngrams.add(ngram)
    return terms


def test_scores_match_reference_classifier_with_exact_svd(spark):
    rng = random.Random(0)
    words = "the quick brown Fox JUMPS 42 über extraordinarily $$$ lazy dog. a".split()
    texts = [
        " ".join(rng.choices(rng.sample(words, 5), k=rng.randrange(3, 30)))
        for _ in range(60)
    ]
    counts_per_doc = list(map(plain_terms, texts))
    labels = np.arange(12) % 2
    terms = list(sum(counts_per_doc, Counter()))
    counts = np.array(
        [[doc_counts[term] for term in terms] for doc_counts in counts_per_doc]
    )
    tfidf = np.sqrt(counts) * (
        1 + np.log(13 / (1 + np.count_nonzero(counts[:12], axis=0)))
    )
    vectors = tfidf @ np.linalg.svd(tfidf[:12], full_matrices=False)[2].T
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    expected = []
    for doc_id, similarities in enumerate(vectors @ vectors[:12].T):
        nearest = np.argsort(-similarities)[:3]
        expected.append(
            (doc_id, np.average(labels[nearest], weights=similarities[nearest]))
        )
    docs = make_documents_df(spark, texts)
    model = fit_quality_classifier(
        docs, table(spark, enumerate(labels.tolist()), LABEL_SCHEMA), neighbours=3
    )
    assert_rows(model.score(docs).select("doc_id", "score"), expected, absolute=1e-4)


def test_filters_unseen_low_quality_rows_and_preserves_others(spark, model):
    long_low_quality_text = made_up(1000) + " " + " ".join([made_up(1001)] * 3000)
    retained_rows = [(None, made_up(number)) for number in range(1000, 1040, 2)] + [
        (1, None),
        (1, None),
        (2, " "),
    ]
    low_quality_rows = [(3, made_up(number)) for number in range(1001, 1040, 2)] + [
        (4, long_low_quality_text)
    ]
    docs = with_conflicting_columns(table(spark, retained_rows + low_quality_rows))
    filtered_df = model.keep_good(docs, least_score=0.3)
    assert filtered_df.columns == docs.columns and "Exchange" not in physical_plan(
        filtered_df
    )
    assert_rows(filtered_df, [(*row, *CONFLICTING_COLUMNS) for row in retained_rows])


def test_null_and_empty_texts_score_the_mean_label(spark, model):
    assert_rows(
        model.score(make_documents_df(spark, [None, ""])).select("score"),
        [(model.labels.mean(),)] * 2,
    )
    assert model.score(table(spark, [])).collect() == []


def test_handles_edge_case_labels_and_tied_neighbours(spark):
    docs = table(
        spark,
        [
            (1, "a b"),
            (1, "a b"),
            (2, "a b"),
            (3, None),
            (4, "c"),
            (5, "d"),
            (None, "e"),
        ],
    )
    labels_df = table(
        spark,
        [(1, 1), (2, 1), (2, 0), (3, 0), (4, None), (5, 7), (None, 0), (99, 0)],
        LABEL_SCHEMA,
    )
    model = fit_quality_classifier(docs, labels_df, neighbours=1)
    assert sorted(model.labels) == [0.5, 1.0]
    assert model.score(make_documents_df(spark, ["a b"])).first().score == 0.75


def test_scores_default_to_one_half_without_labels(spark):
    docs = make_documents_df(spark, ["some words", None])
    assert_rows(
        fit_quality_classifier(docs, table(spark, [], LABEL_SCHEMA))
        .score(docs)
        .select("score"),
        [(0.5,)] * 2,
    )


def test_job_is_accurate_on_held_out_labels(spark, larger_sample_dir):
    scored_by_id = {
        row.doc_id: row
        for row in jobs.quality_scores(spark, larger_sample_dir).collect()
    }
    assert len(scored_by_id) == len(records(larger_sample_dir, "documents"))
    assert all(
        row.held_out == (zlib.crc32(str(doc_id).encode()) % 3 == 1)
        for doc_id, row in scored_by_id.items()
    )
    labelled_rows = [
        (label["quality"], scored_by_id[label["doc_id"]])
        for label in records(larger_sample_dir, "labels")
    ]
    y_true, y_score, y_pred = np.array(
        [
            (label, row.score, row.predicted)
            for label, row in labelled_rows
            if row.held_out
        ]
    ).T
    assert (y_true == y_pred).mean() >= 0.98 and pairwise_auc(y_true, y_score) >= 0.98
