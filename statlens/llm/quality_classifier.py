"""Document quality scoring with a k-nearest-neighbours classifier.

Each text is converted to a TF-IDF vector of hashed terms, then reduced to a low-dimensional embedding by latent
semantic analysis (LSA). The embeddings of a bounded sample of labelled texts are broadcast. Documents are compared with
all of them in batches, so the neighbour search is exact and needs no shuffle.
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, col

from statlens.functions.columns import column
from statlens.functions.random import random_bits
from statlens.llm.arrays import (
    assign_buckets,
    hash_tuples,
    lengths_to_segment_ids,
    mix64,
)
from statlens.llm.tables import nest_input_columns
from statlens.llm.words import CASE_SENSITIVE_TABLE, TokenizedTexts, apply_text_udf

_WORD_TERMS = 3072
_FORM_TERMS = 1021
_ECHO_TERMS = 3
_NUM_TERMS = _WORD_TERMS + _FORM_TERMS + _ECHO_TERMS
_SPARSE_DTYPE = np.dtype([("term", "<u2"), ("count", "<u4")])
_BLOCK_ROWS = 256
_TIE_TOLERANCE = 1e-9

# Maps each byte to its character class: uppercase, lowercase or non-ASCII, or digit. Other bytes map to themselves.
_BYTE_CLASS = np.frombuffer(
    bytes.maketrans(
        (string.ascii_uppercase + string.ascii_lowercase + string.digits).encode()
        + bytes(range(128, 256)),
        b"A" * 26 + b"a" * 26 + b"0" * 10 + b"a" * 128,
    ),
    np.uint8,
).astype(np.uint64)


def term_counts(texts: list[bytes]) -> np.ndarray:
    """Return a matrix of hashed term counts with one row per text.

    Each word contributes three terms: the word itself; its shape (its length and the classes of its first, middle and
    last byte); and its repetition type (repeats the previous word, ends a trigram seen earlier in the text, or neither).
    """
    words = TokenizedTexts.of(texts, CASE_SENSITIVE_TABLE)
    hashes = words.hashes()
    text_ids = lengths_to_segment_ids(words.counts)
    word_shape = np.minimum(words.lengths // 2, 12).astype(np.uint64)
    for position in (0, words.lengths // 2, words.lengths - 1):
        word_shape = word_shape << 8 | _BYTE_CLASS[words.data[words.starts + position]]

    position = np.arange(len(text_ids)) - words.offsets[text_ids]
    lag1 = np.roll(hashes, 1) * (position >= 1)
    lag2 = np.roll(hashes, 2) * (position >= 2)
    trigram_seen = (
        pd.Series(
            hash_tuples([text_ids.view(np.uint64), lag2, lag1, hashes], len(text_ids))
        )
        .duplicated()
        .to_numpy()
    )
    repeat_type = np.where(hashes == lag1, 2, trigram_seen)

    terms = [
        assign_buckets(hashes, _WORD_TERMS),
        _WORD_TERMS + assign_buckets(mix64(word_shape), _FORM_TERMS),
        _NUM_TERMS - 1 - repeat_type,
    ]
    flat_indices = (text_ids * _NUM_TERMS + np.stack(terms)).ravel()
    return np.bincount(flat_indices, minlength=len(texts) * _NUM_TERMS).reshape(
        len(texts), _NUM_TERMS
    )


def _sparse_counts(texts: list[bytes]) -> pa.Array:
    sparse_rows = [
        np.rec.fromarrays([np.flatnonzero(row), row[row > 0]], _SPARSE_DTYPE)
        for row in term_counts(texts)
    ]
    return pa.array([row.tobytes() for row in sparse_rows], pa.binary())


def _iter_dense_blocks(sparse_rows: list[np.ndarray]) -> Iterator[np.ndarray]:
    for start in range(0, len(sparse_rows), _BLOCK_ROWS):
        block = np.zeros(
            (min(_BLOCK_ROWS, len(sparse_rows) - start), _NUM_TERMS), np.float32
        )
        for dense, sparse in zip(block, sparse_rows[start:]):
            dense[sparse["term"]] = sparse["count"]
        yield block


def _l2_normalize_rows(vectors: np.ndarray) -> np.ndarray:
    norms = np.linalg.norm(vectors, axis=1, keepdims=True)
    return vectors / np.where(norms > 0, norms, 1)


def _fit_lsa_projection(
    sparse_rows: list[np.ndarray], dimensions: int, seed: int
) -> np.ndarray:
    """Return the TF-IDF matrix's top right singular vectors, found by subspace iteration and scaled by IDF."""
    doc_freq = sum(
        (np.count_nonzero(block, axis=0) for block in _iter_dense_blocks(sparse_rows)),
        np.zeros(_NUM_TERMS),
    )
    idf = (1 + np.log((1 + len(sparse_rows)) / (1 + doc_freq))).astype(np.float32)
    basis = np.random.default_rng(seed).standard_normal(
        (_NUM_TERMS, dimensions + 8), np.float32
    )
    for _ in range(3):
        tfidf_blocks = (
            _l2_normalize_rows(np.sqrt(block) * idf)
            for block in _iter_dense_blocks(sparse_rows)
        )
        gram_product = sum(
            (block.T @ (block @ basis) for block in tfidf_blocks), np.zeros_like(basis)
        )
        basis, singular_values, _ = np.linalg.svd(gram_product, full_matrices=False)
    rank = min(
        dimensions, np.count_nonzero(singular_values > 1e-5 * singular_values[0])
    )
    return (idf[:, None] * basis[:, :rank]).astype(np.float64)


@dataclass(frozen=True)
class QualityClassifier:
    """A k-NN model over labelled LSA embeddings, bounded in size by the :func:`fit_quality_classifier` parameters."""

    projection: np.ndarray
    examples: np.ndarray
    labels: np.ndarray
    neighbours: int

    def embed(self, counts: np.ndarray) -> np.ndarray:
        """Project rows of term counts to unit-length embeddings. A text with no words maps to the zero vector."""
        return _l2_normalize_rows(np.sqrt(counts, dtype=np.float64) @ self.projection)

    def vote(self, vectors: np.ndarray) -> np.ndarray:
        """Return the cosine-weighted mean label of each vector's nearest neighbours, including ties for k-th place."""
        if not len(self.labels):
            return np.full(len(vectors), 0.5)
        similarities = vectors @ self.examples.T
        kth = max(len(self.labels) - self.neighbours, 0)
        thresholds = np.maximum(
            np.partition(similarities, kth, axis=1)[:, kth] - _TIE_TOLERANCE,
            _TIE_TOLERANCE,
        )
        row, neighbour = np.divmod(
            np.flatnonzero(similarities >= thresholds[:, None]), len(self.labels)
        )
        weights = np.bincount(row, similarities[row, neighbour], len(vectors))
        votes = np.bincount(
            row, similarities[row, neighbour] * self.labels[neighbour], len(vectors)
        )
        return np.divide(
            votes,
            weights,
            out=np.full(len(vectors), self.labels.mean()),
            where=weights > 0,
        ).round(9)

    def score(self, docs: DataFrame, text: str = "text") -> DataFrame:
        """Add a ``score`` column between 0 and 1 that depends only on the row's full text.

        A text with no similar example, such as a null or empty one, gets the mean example label, or 0.5 if there are
        no examples. All examples tied with the k-th neighbour are included. Every row is kept, including duplicates,
        and empty input returns no rows. An existing ``score`` column is overwritten.
        """
        model_broadcast = docs.sparkSession.sparkContext.broadcast(vars(self))

        def score_batch(texts: list[bytes]) -> pa.Array:
            model = QualityClassifier(**model_broadcast.value)
            return pa.array(model.vote(model.embed(term_counts(texts))))

        return docs.withColumn(
            "score", apply_text_udf(score_batch, "double", text, most_texts=_BLOCK_ROWS)
        )

    def keep_good(
        self, docs: DataFrame, least_score: float = 0.5, text: str = "text"
    ) -> DataFrame:
        """Filter to rows that score at least ``least_score``, leaving their columns unchanged."""
        return (
            self.score(nest_input_columns(docs, text=column(text)))
            .where(col("score") >= least_score)
            .select("row.*")
        )


def fit_quality_classifier(
    docs: DataFrame,
    labels: DataFrame,
    *,
    max_examples: int = 8192,
    dimensions: int = 64,
    neighbours: int = 15,
    key: str = "doc_id",
    text: str = "text",
    label: str = "quality",
    seed: int = 0,
) -> QualityClassifier:
    """Fit a classifier on the documents that have a ``label`` of 0 or 1 in ``labels``.

    At most ``max_examples`` documents are sampled by key hash, which bounds the data collected and broadcast regardless
    of table size. Null keys, other label values and texts with no words are ignored. Multiple labels for a key are
    averaged, and if a key has multiple texts, one is chosen deterministically.
    """
    if min(max_examples, dimensions, neighbours) < 1:
        raise ValueError("max_examples, dimensions and neighbours must be positive")
    texts = docs.select(column(key).alias("key"), column(text).alias("text"))
    key_labels = labels.select(
        column(key).alias("key"), column(label).try_cast("double").alias("label")
    )
    key_labels = (
        key_labels.where("label IN (0, 1)")
        .groupBy("key")
        .agg(avg("label").alias("label"))
    )
    matched_labels = key_labels.join(texts.select("key").distinct(), "key")
    sampled_labels = matched_labels.orderBy(
        random_bits(seed, "examples", "key"), "key"
    ).limit(max_examples)
    counts = apply_text_udf(
        _sparse_counts, "binary", "text", most_texts=_BLOCK_ROWS
    ).alias("counts")
    sample = texts.join(broadcast(sampled_labels), "key").select("key", "label", counts)
    sample = (
        sample.groupBy("key", "label")
        .agg(F.max("counts").alias("counts"))
        .where("length(counts) > 0")
    )
    sample = (
        sample.select("counts", "label")
        .toArrow()
        .sort_by([("counts", "ascending"), ("label", "ascending")])
    )

    sparse_rows = [
        np.frombuffer(counts, _SPARSE_DTYPE) for counts in sample["counts"].to_pylist()
    ]
    projection = _fit_lsa_projection(sparse_rows, dimensions, seed)
    embedder = QualityClassifier(
        projection, np.empty((0, projection.shape[1])), np.empty(0), neighbours
    )
    examples = np.vstack(
        [embedder.examples, *map(embedder.embed, _iter_dense_blocks(sparse_rows))]
    )
    return QualityClassifier(
        projection, examples, sample["label"].to_numpy(), neighbours
    )
