"""Numerical routines for a Katz backoff model, operating on one block of n-grams at a time.

An n-gram is stored as an array column of word codes: the context followed by the word. Each block of a table contains
distinct n-grams in ascending order, with their counts in the last row.

    P(word | context) = discounted count of the n-gram / count of the context     if the n-gram was seen
                      = backoff weight of the context * P(word | shorter context)  otherwise

The backoff weight redistributes exactly the discounted probability mass over the words not seen after the context.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd

from statlens.functions.hashing import mix64
from statlens.llm.arrays import (
    HashIndex,
    assign_buckets,
    hash_tuples,
    lengths_to_offsets,
    is_run_start,
)
from statlens.llm.words import LOWERCASE_TABLE, TokenizedTexts

START, END = 0, 2**64 - 1


def hash_ngrams(ngrams: np.ndarray) -> np.ndarray:
    """Return one hash per n-gram or context."""
    return hash_tuples(ngrams, ngrams.shape[1])


def extract_ngrams(
    texts: list[bytes], common_words: pd.Index, order: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the n-gram ending at each token, and each text's token count (its words plus an end-of-text token).

    Words are encoded by their hash. Common words use their 1-based rank instead, only because it packs into fewer bytes.
    """
    words = TokenizedTexts.of(texts, LOWERCASE_TABLE)
    codes = np.insert(words.hashes(), words.offsets[1:], END)
    token_counts = words.counts + 1
    if len(common_words):
        rank = (common_words.get_indexer(codes) + 1).view(np.uint64)
        codes = np.where(rank > 0, rank, codes)
    ngrams = np.empty((order, len(codes)), np.uint64)
    ngrams[-1] = codes
    for position in reversed(range(order - 1)):
        ngrams[position, 1:] = ngrams[position + 1, :-1]
        ngrams[position, lengths_to_offsets(token_counts)[:-1]] = START
    return ngrams, token_counts


def good_turing_discounts(count_of_counts: Sequence[int]) -> np.ndarray:
    """Return the amount to subtract from each count r, given ``count_of_counts[r]``, the number of n-grams seen r times.

    Counts up to k = len(count_of_counts) - 2 are discounted with Katz's formula, so the total discounted mass equals
    the mass of the singletons. If the counts of counts are too irregular for the formula, k is lowered. If no k works,
    singletons are discounted by 0.5.
    """
    count_of_counts, discounts = np.asarray(count_of_counts, float), np.zeros(
        len(count_of_counts)
    )
    for k in range(len(count_of_counts) - 2, 1, -1):
        if (
            count_of_counts[1 : k + 2].all()
            and (correction := (k + 1) * count_of_counts[k + 1] / count_of_counts[1])
            < 1
        ):
            count = np.arange(1, k + 1)
            discount_ratio = (
                (count + 1)
                * count_of_counts[count + 1]
                / (count * count_of_counts[count])
                - correction
            ) / (1 - correction)
            if ((discount_ratio > 0) & (discount_ratio < 1)).all():
                discounts[count] = count * (1 - discount_ratio)
                return discounts
    discounts[1] = 0.5
    return discounts


def compute_backoff_weights(
    total_count: np.ndarray, total_discount: np.ndarray, lower_order_mass: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the denominator and log10 backoff weight of each context.

    ``lower_order_mass`` is the probability that the shorter context assigns to the words seen after this one. A
    context with no discounted mass gets one extra count, so that no word has zero probability after it.
    """
    denominator = total_count + (total_discount == 0)
    leftover_mass = (total_discount + (total_discount == 0)) / denominator
    return denominator, np.log10(
        leftover_mass / np.maximum(1 - lower_order_mass, np.finfo(float).eps)
    )


def context_starts(table: np.ndarray) -> np.ndarray:
    """Return the index of each context's first n-gram in a block."""
    return np.flatnonzero(is_run_start(table[:-2]))


@dataclass(frozen=True)
class NgramLevel:
    """Partitioning metadata and statistics for one n-gram order, broadcast to every task.

    N-grams are partitioned into blocks by context. A hot context is salted by word across ``ways`` blocks, and its
    statistics are stored here. The counts of hot n-grams are also stored here, so their occurrences never need to be
    shuffled to a single block. For unigrams, all common words are hot and are indexed by rank.
    """

    blocks: int
    losses: np.ndarray
    hot_grams: pd.Index
    hot_counts: np.ndarray
    hot_contexts: pd.Index
    ways: np.ndarray
    denominators: np.ndarray
    backoffs: np.ndarray

    def block_of(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the block id of each n-gram, whether or not it was seen in training."""
        context_hashes = hash_ngrams(ngrams[:-1])
        is_salted = self.ways > 1
        block_ids = assign_buckets(context_hashes, self.blocks)
        positions = HashIndex(self.hot_contexts.to_numpy()[is_salted]).places(
            context_hashes
        )
        salted_indices = np.flatnonzero(positions >= 0)
        salt = assign_buckets(
            mix64(ngrams[-1, salted_indices]),
            self.ways[is_salted][positions[salted_indices]],
        )
        block_ids[salted_indices] = (block_ids[salted_indices] + salt) % self.blocks
        return block_ids

    def loss(self, counts: np.ndarray) -> np.ndarray:
        """Return the discount to subtract from each count."""
        return self.losses.take(counts.view(np.int64), mode="clip")

    def hot_count(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the count of each n-gram, or 0 if it is not hot."""
        if not len(self.hot_counts):
            return np.zeros(ngrams.shape[1], np.int64)
        if len(ngrams) == 1:
            positions = (
                np.where(ngrams[0] <= len(self.hot_counts), ngrams[0], 0).view(np.int64)
                - 1
            )
        else:
            positions = self.hot_grams.get_indexer(hash_ngrams(ngrams))
        return self.hot_counts[positions] * (positions >= 0)


class NgramLookup:
    """Looks up hot n-grams and, given a block's ``table`` and ``backoffs``, the n-grams in that block."""

    def __init__(
        self,
        level: NgramLevel,
        table: np.ndarray | None = None,
        backoffs: np.ndarray | None = None,
    ) -> None:
        self._level = level
        empty_index = HashIndex(np.zeros(0, np.uint64))
        self._grams = (
            empty_index if table is None else HashIndex(hash_ngrams(table[:-1]))
        )
        self._counts = (
            np.zeros(1, np.int64)
            if table is None
            else np.append(table[-1].view(np.int64), 0)
        )
        self._contexts = empty_index
        denominators = [level.denominators]
        weights = [level.backoffs]
        if backoffs is not None:
            starts = context_starts(table)
            self._contexts = HashIndex(hash_ngrams(table[:-2].take(starts, axis=1)))
            total_count, total_discount = (
                np.add.reduceat(values, starts)
                for values in (table[-1], level.loss(table[-1]))
            )
            denominators.append(total_count + (total_discount == 0))
            weights.append(backoffs)
        self._denominators = np.concatenate([*denominators, [1]])
        self._backoffs = np.concatenate([*weights, [0]])

    def count(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the training count of each n-gram."""
        counts = self._counts[self._grams.places(hash_ngrams(ngrams))]
        missing_indices = np.flatnonzero(counts == 0)
        counts[missing_indices] = self._level.hot_count(
            ngrams.take(missing_indices, axis=1)
        )
        return counts

    def chances(
        self, ngrams: np.ndarray, counts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each n-gram's discounted probability, given its count, and its context's log10 backoff weight.

        An unseen n-gram has probability 0, and an unseen context has weight 1 (0 in log10).
        """
        context_hashes = hash_ngrams(ngrams[:-1])
        hot_contexts = self._level.hot_contexts
        slots = hot_contexts.get_indexer(context_hashes)
        cold_indices = np.flatnonzero(slots < 0)
        positions = self._contexts.places(context_hashes[cold_indices])
        slots[cold_indices] = np.where(positions < 0, -1, len(hot_contexts) + positions)
        return (counts - self._level.loss(counts)) / self._denominators[
            slots
        ], self._backoffs[slots]
