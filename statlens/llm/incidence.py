"""Task-local operations on the sparse document-by-shingle matrix: building rows and multiplying two row blocks."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa

from statlens.functions.hashing import GOLDEN, mix64
from statlens.llm.arrays import (
    bounded_slices,
    lengths_to_offsets,
    lengths_to_segment_ids,
    concat_ranges,
    segment_sums,
    is_run_start,
)
from statlens.llm.words import LOWERCASE_TABLE, TokenizedTexts

# Dense multiplication is cheaper for columns that contribute to more than 1 / _DENSE_SHARE of the product's cells.
_DENSE_SHARE = 256
_PANEL_CELLS = 2**20


@dataclass(frozen=True)
class ShingleSets:
    """Sets of shingle hashes stored contiguously, each sorted in ascending order."""

    shingles: np.ndarray
    sizes: np.ndarray

    @classmethod
    def of_texts(cls, texts: list[bytes], shingle_size: int) -> ShingleSets:
        """Hash each text's distinct ``shingle_size``-word shingles. Shorter texts yield one shingle, empty texts none."""
        words = TokenizedTexts.of(texts, LOWERCASE_TABLE)
        padded_hashes = np.insert(
            words.hashes(), np.repeat(words.offsets[1:], shingle_size - 1), 0
        )
        rolling_hashes = np.zeros(len(padded_hashes) - shingle_size + 1, np.uint64)
        for position in range(shingle_size):
            rolling_hashes *= GOLDEN
            rolling_hashes += padded_hashes[position : position + len(rolling_hashes)]
        counts = np.maximum(words.counts - shingle_size + 1, words.counts > 0)
        shingles = mix64(
            rolling_hashes[
                concat_ranges(
                    words.offsets[:-1] + (shingle_size - 1) * np.arange(len(texts)),
                    counts,
                )
            ]
        )
        offsets = lengths_to_offsets(counts)
        for start, end in pairwise(offsets.tolist()):
            shingles[start:end].sort()
        is_first_occurrence = is_run_start(shingles[None])
        is_first_occurrence[offsets[:-1][counts > 0]] = True
        return cls(
            shingles[is_first_occurrence], segment_sums(is_first_occurrence, offsets)
        )

    @classmethod
    def of_bytes(cls, rows: Sequence[bytes]) -> ShingleSets:
        """Deserialize sets produced by :meth:`as_bytes`."""
        return cls(
            np.frombuffer(b"".join(rows), np.uint64),
            np.array([len(row) // 8 for row in rows]),
        )

    def as_bytes(self) -> pa.Array:
        """Serialize each set as one binary value."""
        return pa.array(
            [
                row.tobytes()
                for row in np.split(self.shingles, lengths_to_offsets(self.sizes)[1:-1])
            ],
            pa.binary(),
        )

    def ids(self) -> np.ndarray:
        """Return a signed 64-bit fingerprint of each set, with 0 for an empty set."""
        return mix64(segment_sums(self.shingles, lengths_to_offsets(self.sizes))).view(
            np.int64
        )


def _build_dense_panel(
    shingle_sets: ShingleSets,
    row_indices: np.ndarray,
    col_indices: np.ndarray,
    width: int,
) -> np.ndarray:
    """Build a dense matrix from the entries whose column index is in ``[0, width)``."""
    in_panel = (col_indices >= 0) & (col_indices < width)
    panel = np.zeros((len(shingle_sets.sizes), width), np.float32)
    panel[row_indices[in_panel], col_indices[in_panel]] = 1
    return panel


def count_shared_shingles(left: ShingleSets, right: ShingleSets) -> np.ndarray:
    """Count the shingles shared by each pair of sets, computed as the matrix product ``left @ right.T``."""
    shape = len(left.sizes), len(right.sizes)
    shingles, col_indices = np.unique(
        np.concatenate([left.shingles, right.shingles]), return_inverse=True
    )
    left_cols, right_cols = np.split(col_indices, [len(left.shingles)])
    left_rows = lengths_to_segment_ids(left.sizes)
    right_rows = lengths_to_segment_ids(right.sizes)
    right_counts = np.bincount(right_cols, minlength=len(shingles))
    pair_counts = np.bincount(left_cols, minlength=len(shingles)) * right_counts
    is_dense = pair_counts * _DENSE_SHARE > shape[0] * shape[1]
    product = np.zeros(shape, np.int64)

    dense_indices = np.where(is_dense, np.cumsum(is_dense) - 1, -1)
    num_dense_cols = np.count_nonzero(is_dense)
    max_width = _PANEL_CELLS // max(shape) + 1
    for start in range(0, num_dense_cols, max_width):
        width = min(max_width, num_dense_cols - start)
        left_panel = _build_dense_panel(
            left, left_rows, dense_indices[left_cols] - start, width
        )
        product += (
            left_panel
            @ _build_dense_panel(
                right, right_rows, dense_indices[right_cols] - start, width
            ).T
        ).astype(np.int64)

    match_counts = np.where(is_dense, 0, right_counts)[left_cols]
    if match_counts.any():
        right_rows_by_col = right_rows[np.argsort(right_cols)]
        col_offsets = lengths_to_offsets(right_counts)
        for chunk in bounded_slices(match_counts, 2**21):
            matched_rows = right_rows_by_col[
                concat_ranges(col_offsets[left_cols[chunk]], match_counts[chunk])
            ]
            flat_indices = (
                np.repeat(left_rows[chunk], match_counts[chunk]) * shape[1]
                + matched_rows
            )
            product += np.bincount(flat_indices, minlength=product.size).reshape(shape)
    return product
