"""Tests for the distributed Katz backoff model against an in-memory reference implementation."""

import math
import zlib
from collections import Counter, defaultdict
from functools import cache

import numpy as np
import pytest

from statlens.llm import jobs, lm_scoring
from statlens.llm.exchange import FAN_OUT_CONF_KEY
from statlens.llm.katz import good_turing_discounts
from statlens.llm.language_model import KatzModel, train_katz_model
from statlens.llm.lm_scoring import score_documents
from statlens.session import overridden
from tests.llm.corpus import (
    make_documents_df,
    prose,
    table,
    with_conflicting_columns,
    split_words,
)
from tests.support import assert_rows, records, collect_rows

# Words never contain whitespace, so these sentinel tokens cannot collide with a real word.
START, END = " start", " end"


class ReferenceLanguageModel:
    def __init__(self, texts, order):
        self.order = order
        self.after = defaultdict(Counter)
        for text in texts:
            for *context, word in self.grams(text):
                for offset in range(order):
                    self.after[tuple(context[offset:])][word] += 1
        counts_of_counts = [Counter() for _ in range(order)]
        for context, counts in self.after.items():
            counts_of_counts[len(context)].update(counts.values())
        self.losses = [
            dict(
                enumerate(
                    good_turing_discounts([histogram[count] for count in range(7)])
                )
            )
            for histogram in counts_of_counts
        ]
        self.words = self.after[()]
        self.tokens = sum(self.words.values())
        self.distribution = cache(self.distribution)

    def grams(self, text):
        tokens = [START] * (self.order - 1) + split_words(text) + [END]
        return [
            tokens[start : start + self.order]
            for start in range(len(tokens) - self.order + 1)
        ]

    def distribution(self, context):
        """Return the probabilities of the words observed after a context, and the context's backoff weight."""
        counts = self.after[context]
        discounts = self.losses[len(context)]
        total = sum(counts.values()) + (
            not any(discounts.get(count) for count in counts.values())
        )
        observed_probs = {
            word: (count - discounts.get(count, 0)) / total
            for word, count in counts.items()
        }
        lower_order_mass = (
            sum(self.probability(context[1:], word) for word in observed_probs)
            if context
            else 0
        )
        return observed_probs, (1 - sum(observed_probs.values())) / (
            1 - lower_order_mass
        )

    def probability(self, context, word):
        observed_probs, backoff_weight = self.distribution(context)
        if word in observed_probs:
            return observed_probs[word]
        return backoff_weight * (
            self.probability(context[1:], word)
            if context
            else 1 / (len(self.words) + 1)
        )

    def row(self, text):
        ngrams = self.grams(text)
        score = sum(
            math.log10(self.probability(tuple(context), word))
            for *context, word in ngrams
        )
        counts = [self.words[word] for *_, word in ngrams]
        unigram_score = sum(
            math.log10((count + 1) / (self.tokens + len(self.words) + 1))
            for count in counts
        )
        return (
            len(ngrams),
            sum(map(bool, counts)),
            score,
            10 ** (-score / len(ngrams)),
            unigram_score,
        )


TRAINING_TEXTS = (
    [" ".join(prose(n, n)) for n in range(90)]
    + ["Always the same line"] * 60
    + ["", None]
)
SCORING_ROWS = [
    *enumerate(TRAINING_TEXTS[::7]),
    (None, "never seen words"),
    (None, None),
]
SCORING_ROWS += [(1, "ALWAYS the other"), (50, ""), (50, "")]


def test_good_turing_discounts_match_hand_computed_values():
    # With k = 2 the tail term is 3 * 10 / 100, and the discount ratios are (0.6 - 0.3) / 0.7 and (0.5 - 0.3) / 0.7.
    discounts = good_turing_discounts([0, 100, 30, 10])
    assert discounts == pytest.approx([0, 4 / 7, 10 / 7, 0])
    assert discounts @ [0, 100, 30, 10] == pytest.approx(100)
    assert good_turing_discounts([0, 100, 30, 10, 0, 9]) == pytest.approx(
        [*discounts, 0, 0]
    )
    assert good_turing_discounts([0, 3, 0, 0]).tolist() == [0, 0.5, 0, 0]


def test_reference_model_probabilities_sum_to_one_per_context():
    model = ReferenceLanguageModel(TRAINING_TEXTS, 3)
    for context in [
        (START, START),
        ("the", "same"),
        ("ne", "ne"),
        ("unseen", "ri"),
        ("unseen", "unseen"),
    ]:
        oov_mass = (len(model.words) + 1) * model.probability(context, "unseen")
        assert sum(
            model.probability(context, word) for word in model.words
        ) + oov_mass == pytest.approx(1)


def test_saved_model_probabilities_sum_to_one_over_all_texts(spark, tmp_path):
    texts = [" ".join(prose(n, n % 9, 25)) for n in range(120)]
    vocabulary = sorted({word for text in texts for word in text.split()})
    # The out-of-vocabulary word represents V + 1 words, where the vocabulary size V includes the end-of-text token.
    words = [*vocabulary, "unseen"]
    multiplicities = np.array([1] * len(vocabulary) + [len(vocabulary) + 2])
    probe_texts = [
        "",
        *words,
        *[f"{first} {second}" for first in words for second in words],
    ]
    scored_df = score_documents(
        make_documents_df(spark, probe_texts),
        train_katz_model(make_documents_df(spark, texts), str(tmp_path), 2),
    )
    probs = np.array([10**row.score for row in sorted(scored_df.collect())])
    empty_probs, one_word_probs, two_word_probs = np.split(probs, [1, len(words) + 1])
    # In a bigram model, appending word b after word a multiplies a text's probability by P("a b") / P("a").
    transition_matrix = (
        two_word_probs.reshape(len(words), -1)
        / one_word_probs[:, None]
        * multiplicities
    )
    non_empty_probs = (one_word_probs * multiplicities) @ np.linalg.inv(
        np.eye(len(words)) - transition_matrix
    )
    assert empty_probs[0] + non_empty_probs.sum() == pytest.approx(1, abs=1e-5)


@pytest.mark.parametrize("order", [1, 3])
def test_loaded_model_scores_match_reference(spark, tmp_path, order):
    train_katz_model(
        with_conflicting_columns(make_documents_df(spark, TRAINING_TEXTS)),
        str(tmp_path),
        order,
    )
    scored_df = score_documents(
        with_conflicting_columns(table(spark, SCORING_ROWS)),
        KatzModel.load(spark, str(tmp_path)),
    )
    reference_model = ReferenceLanguageModel(TRAINING_TEXTS, order)
    assert_rows(
        scored_df,
        [(doc_id, *reference_model.row(text)) for doc_id, text in SCORING_ROWS],
        rel=1e-6,
    )


def test_scores_unchanged_by_skew_handling_rare_words_and_multi_stage_shuffle(
    spark, tmp_path, monkeypatch
):
    captured_plans = []
    original_planner = lm_scoring._plan_lanes
    monkeypatch.setattr(
        lm_scoring,
        "_plan_lanes",
        lambda *args: captured_plans.append(original_planner(*args))
        or captured_plans[0],
    )
    rows = [(str(doc_id), text) for doc_id, text in SCORING_ROWS] + [
        ("long", " ".join(prose(7, 12_000)))
    ]
    rows += [(f"copy {n}", "hot only now " * 4) for n in range(600)]
    with overridden(spark, {FAN_OUT_CONF_KEY: 4}):
        model = train_katz_model(
            make_documents_df(spark, TRAINING_TEXTS),
            str(tmp_path),
            4,
            block_tokens=500,
            broadcast_entries=300,
        )
        scored_rows = collect_rows(
            score_documents(table(spark, rows, "doc_id string, text string"), model)
        )
    assert len(model.common_words) <= 300 < model.vocabulary and len(
        captured_plans[0].busy
    )
    assert all(len(level.hot_grams) and level.ways.max() > 1 for level in model.levels)
    reference_model = ReferenceLanguageModel(TRAINING_TEXTS, 4)
    assert_rows(
        scored_rows,
        [(doc_id, *reference_model.row(text)) for doc_id, text in rows],
        rel=1e-6,
    )


def test_empty_tables(spark, tmp_path):
    model = train_katz_model(table(spark, []), str(tmp_path), 2)
    assert_rows(
        score_documents(make_documents_df(spark, ["a b"]), model),
        [(0, 3, 0, 0.0, 1.0, 0.0)],
    )
    assert score_documents(table(spark, []), model).collect() == []


def test_job_on_sample_documents(spark, sample_dir):
    docs = [(doc["doc_id"], doc["text"]) for doc in records(sample_dir, "documents")]
    held_out = {doc_id: zlib.crc32(str(doc_id).encode()) % 7 == 2 for doc_id, _ in docs}
    model = ReferenceLanguageModel(
        [text for doc_id, text in docs if not held_out[doc_id]], 3
    )
    expected = []
    for doc_id, text in docs:
        token_count, in_vocab_count, score, perplexity, unigram_score = model.row(text)
        expected.append(
            (
                doc_id,
                held_out[doc_id],
                token_count,
                in_vocab_count,
                model.tokens,
                unigram_score,
                score,
                perplexity,
            )
        )
    assert_rows(jobs.language_model_scores(spark, sample_dir), expected, rel=1e-6)
    unigram_score, katz_score = np.sum([row[5:7] for row in expected if row[1]], axis=0)
    assert katz_score > unigram_score
