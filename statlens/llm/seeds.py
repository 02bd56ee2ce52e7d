"""Anchor selection by winnowing and seed-and-extend matching, computed locally within a task.

A window is a run of ``min_words`` words. Its anchor is the n-gram of ``anchor_words`` words inside it with the minimum
hash (Schleimer, Wilkerson and Aiken, "Winnowing", SIGMOD 2003). Identical windows have the same anchor at the same
offset, so no duplicate is missed. Adjacent windows usually share an anchor, which keeps the number of anchors small.

A seed is one occurrence of an anchor, with the ``context`` text of the consecutive windows that selected it. A row
with the same schema and a null context is a finding: a run of ``windows`` duplicate windows beginning at ``start``,
all of which also occur earlier.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from statlens.llm.arrays import (
    hash_tuples,
    lengths_to_offsets,
    lengths_to_segment_ids,
    concat_ranges,
    segment_sums,
    is_run_start,
)
from statlens.llm.words import TokenizedTexts

SEED_SCHEMA = pa.schema(
    {
        "meeting": pa.int64(),  # join key: the anchor's hash, salted if the anchor is a hot key
        "salted": pa.bool_(),
        "key": pa.int64(),
        "tie": pa.int64(),
        "block": pa.int32(),
        "row": pa.int32(),
        "start": pa.int32(),  # word offset of the first window in the document
        "windows": pa.int32(),
        "anchor": pa.int32(),  # word offset of the anchor in the context
        "context": pa.binary(),
    }
)

_DOCUMENT_ORDER = [
    (name, "ascending") for name in ("key", "tie", "block", "row", "start")
]


class Anchors(NamedTuple):
    """Each anchor's hash and word position, plus the start position and count of the windows that selected it."""

    hashes: np.ndarray
    places: np.ndarray
    firsts: np.ndarray
    windows: np.ndarray


def iter_overlapping_chunks(
    words: TokenizedTexts, min_words: int, stride: int
) -> Iterator[tuple[int, TokenizedTexts]]:
    """Yield (word offset, chunk) every ``stride`` words. Chunks overlap so that each window lies in exactly one."""
    if (num_words := len(words.starts)) <= stride:
        yield 0, words
        return
    for offset in range(0, num_words, stride):
        end = min(offset + stride + min_words - 1, num_words)
        starts = words.starts[offset:end]
        lengths = words.lengths[offset:end]
        data = np.frombuffer(
            words.data[starts[0] : starts[-1] + lengths[-1]].tobytes() + b" " * 8,
            np.uint8,
        )
        yield offset, TokenizedTexts(
            data,
            starts - starts[0],
            lengths,
            np.clip(words.offsets, offset, end) - offset,
        )


def winnow(words: TokenizedTexts, min_words: int, anchor_words: int) -> Anchors:
    """Select the anchors of all windows in the texts. Hash ties within a window resolve to the leftmost n-gram."""
    word_hashes = words.hashes()
    num_ngrams = max(len(word_hashes) - anchor_words + 1, 0)
    ngram_hashes = hash_tuples(
        (word_hashes[shift : shift + num_ngrams] for shift in range(anchor_words)),
        num_ngrams,
    )
    # Pack the position into the low 32 bits so that the sliding minimum also gives the argmin.
    minima = ngram_hashes >> 32 << 32 | np.arange(num_ngrams, dtype=np.uint64)
    width = 1
    ngrams_per_window = min_words - anchor_words + 1
    while step := min(width, ngrams_per_window - width):
        minima = np.minimum(minima[:-step], minima[step:])
        width = width + step
    window_starts = concat_ranges(
        words.offsets[:-1], np.maximum(words.counts - min_words + 1, 0)
    )
    positions = (minima[window_starts] & 0xFFFFFFFF).view(np.int64)
    run_starts = np.flatnonzero(is_run_start(positions[None]))
    return Anchors(
        ngram_hashes[positions[run_starts]],
        positions[run_starts],
        window_starts[run_starts],
        np.diff(run_starts, append=len(window_starts)),
    )


def joined(words: pa.Array, starts: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """Join each run of words into a space-separated text."""
    runs = pa.LargeListArray.from_arrays(
        lengths_to_offsets(lengths), words.take(concat_ranges(starts, lengths))
    )
    return pc.binary_join(runs, pa.scalar(b" ", words.type))


def _extend_matches(
    group_ids: np.ndarray, word_ids: np.ndarray, positions: np.ndarray, steps: range
) -> np.ndarray:
    """Return each seed's match group id after each step. Seeds stay in the same group as long as their words match."""
    groups_by_step = [group_ids]
    for step in steps:
        groups_by_step.append(
            pd.factorize(
                groups_by_step[-1] * len(word_ids)
                + word_ids.take(positions + step, mode="clip")
            )[0]
        )
    return np.stack(groups_by_step)


@dataclass(frozen=True)
class SeedExtension:
    """Seeds in document order, with a flag per window marking whether it duplicates an earlier one in these seeds."""

    seeds: pa.Table
    contexts: pa.ListArray
    min_words: int
    seed: np.ndarray
    shift: np.ndarray
    repeated: np.ndarray

    @classmethod
    def of(cls, seeds: pa.Table, min_words: int) -> SeedExtension:
        """Extend the seeds that share a join key word by word, to the left and to the right.

        All seeds of an anchor are extended together and split into groups where they differ, so the cost scales with
        the number of seeds rather than the number of pairs. The anchor's own words are compared too, so hash
        collisions cannot cause false matches.
        """
        seeds = seeds.sort_by(_DOCUMENT_ORDER)
        contexts = pc.split_pattern(seeds["context"].combine_chunks(), " ")
        word_ids = contexts.values.dictionary_encode().indices.to_numpy()
        anchor_offsets = seeds["anchor"].to_numpy()
        window_counts = seeds["windows"].to_numpy()
        group_ids = pd.factorize(seeds["meeting"].to_numpy())[0]
        positions = contexts.offsets.to_numpy()[:-1] + anchor_offsets
        left_groups = _extend_matches(
            group_ids,
            word_ids,
            positions,
            range(-1, -1 - anchor_offsets.max(initial=0), -1),
        )
        right_groups = _extend_matches(group_ids, word_ids, positions, range(min_words))

        seed_ids = lengths_to_segment_ids(window_counts)
        shift = concat_ranges(0, window_counts)
        left_len = anchor_offsets[seed_ids] - shift
        match_keys = (left_len * len(seeds) + left_groups[left_len, seed_ids]) * len(
            seeds
        ) + right_groups[min_words - left_len, seed_ids]
        return cls(
            seeds,
            contexts,
            min_words,
            seed_ids,
            shift,
            pd.Series(match_keys).duplicated().to_numpy(),
        )

    def _from_windows(
        self, window_indices: np.ndarray, window_counts: np.ndarray, context: pa.Array
    ) -> pa.Table:
        """Build ``SEED_SCHEMA`` rows that start at the given windows."""
        rows = self.seeds.drop_columns("context").take(self.seed[window_indices])
        shift = self.shift[window_indices]
        shifted_columns = {
            "start": rows["start"].to_numpy() + shift,
            "anchor": rows["anchor"].to_numpy() - shift,
        }
        columns = dict(
            zip(rows.column_names, rows.columns),
            **shifted_columns,
            windows=window_counts,
            context=context,
        )
        return pa.table(columns).cast(SEED_SCHEMA)

    def findings(self) -> pa.Table:
        """Return one row per run of consecutive duplicate windows."""
        duplicates = np.flatnonzero(self.repeated)
        block, row, start = (
            self.seeds[name].to_numpy()[self.seed[duplicates]]
            for name in ("block", "row", "start")
        )
        run_starts = np.flatnonzero(
            is_run_start(
                np.stack(
                    [
                        block,
                        row,
                        start + self.shift[duplicates] - np.arange(len(duplicates)),
                    ]
                )
            )
        )
        return self._from_windows(
            duplicates[run_starts],
            np.diff(run_starts, append=len(duplicates)),
            pa.nulls(len(run_starts), pa.binary()),
        )

    def open_seeds(self) -> pa.Table:
        """Return the seeds with at least one window that is a first occurrence among these seeds."""
        return self.seeds.filter(
            segment_sums(
                ~self.repeated, lengths_to_offsets(self.seeds["windows"].to_numpy())
            )
            > 0
        )

    def open_windows(self) -> pa.Table:
        """Return each window of a salted seed that is a first occurrence among these seeds, as a separate seed."""
        window_indices = np.flatnonzero(
            ~self.repeated & self.seeds["salted"].to_numpy()[self.seed]
        )
        positions = (
            self.contexts.offsets.to_numpy()[self.seed[window_indices]]
            + self.shift[window_indices]
        )
        texts = joined(
            self.contexts.values,
            positions,
            np.full(len(window_indices), self.min_words),
        )
        rows = self._from_windows(window_indices, np.ones_like(window_indices), texts)
        return rows.set_column(
            SEED_SCHEMA.get_field_index("salted"),
            "salted",
            pa.array(np.zeros(len(rows), bool)),
        )
