"""Vectorized tokenization and word hashing, without a Python object per word.

Words are compared by 64-bit hashes of their bytes, so any two given words collide with a probability of about 5e-20.
The hashes are not designed to resist adversarial input.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from statlens.functions.columns import ColumnLike, column
from statlens.functions.hashing import GOLDEN, mix64
from statlens.llm.arrays import (
    bounded_slices,
    lengths_to_offsets,
    concat_ranges,
    segment_sums,
)

_SPACE = ord(" ")
_WHITE_SPACE = b" \t\n\v\f\r"
_STRING_BATCH_SIZE = 2**14
_LOW_BYTE_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)

# Byte translation tables for tokenization: any byte that maps to a space is a word delimiter.
CASE_SENSITIVE_TABLE = bytes.maketrans(_WHITE_SPACE, b" " * len(_WHITE_SPACE))
LOWERCASE_TABLE = CASE_SENSITIVE_TABLE.lower()
ALPHANUMERIC_TABLE = bytes(
    byte if byte > 127 or chr(byte).isalnum() else _SPACE for byte in range(256)
).lower()


@dataclass(frozen=True)
class TokenizedTexts:
    """The words of a batch of texts. Text ``i`` has the word indices ``offsets[i]:offsets[i + 1]``."""

    data: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: list[bytes], translation_table: bytes) -> TokenizedTexts:
        """Tokenize UTF-8 texts using a byte translation table."""
        # The padding lets the last word be read eight bytes at a time.
        data = np.frombuffer(
            b" ".join([b"", *texts, b" " * 8]).translate(translation_table), np.uint8
        )
        is_word_byte = data != _SPACE
        boundaries = np.flatnonzero(is_word_byte[1:] != is_word_byte[:-1])
        starts = boundaries[::2] + 1
        offsets = np.searchsorted(
            starts, lengths_to_offsets([len(text) + 1 for text in texts])
        )
        return cls(data, starts, boundaries[1::2] - boundaries[::2], offsets)

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    def strings(self) -> pa.Array:
        """Return the words as an Arrow binary array."""
        buffers = map(
            pa.py_buffer,
            [
                lengths_to_offsets(self.lengths),
                self.data.tobytes().translate(None, b" "),
            ],
        )
        return pa.Array.from_buffers(
            pa.large_binary(), len(self.starts), [None, *buffers]
        )

    def hashes(self) -> np.ndarray:
        """Return the 64-bit hash of each word."""
        hashes = mix64(
            self._octets(self.starts, self.lengths)
            + self.lengths.view(np.uint64) * GOLDEN
        )
        long_words = np.flatnonzero(self.lengths > 8)
        extra_chunks = (self.lengths[long_words] - 1) // 8
        word_idx = np.repeat(long_words, extra_chunks)
        byte_offsets = 8 * concat_ranges(1, extra_chunks)
        chunks = self._octets(
            self.starts[word_idx] + byte_offsets, self.lengths[word_idx] - byte_offsets
        )
        chunk_hashes = mix64(mix64(chunks) + byte_offsets.view(np.uint64) * GOLDEN)
        hashes[long_words] = mix64(
            hashes[long_words]
            + segment_sums(chunk_hashes, lengths_to_offsets(extra_chunks))
        )
        return hashes

    def _octets(self, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Read up to eight bytes from each start offset as a little-endian uint64."""
        windows = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=1)
        return windows[starts] & _LOW_BYTE_MASKS.take(lengths, mode="clip")


def hash_strings(strings: pa.LargeBinaryArray) -> np.ndarray:
    """Return the 64-bit hash of each string, without tokenizing it."""
    _, offsets_buffer, data = strings.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(strings) + 1, 8 * strings.offset
    )
    hashes = np.empty(len(strings), np.uint64)
    for start in range(0, len(strings), _STRING_BATCH_SIZE):
        batch_offsets = offsets[start : start + _STRING_BATCH_SIZE + 1]
        padded = np.frombuffer(
            data[batch_offsets[0] : batch_offsets[-1]].to_pybytes() + b" " * 8, np.uint8
        )
        words = TokenizedTexts(
            padded,
            batch_offsets[:-1] - batch_offsets[0],
            np.diff(batch_offsets),
            np.arange(len(batch_offsets)),
        )
        hashes[start : start + _STRING_BATCH_SIZE] = words.hashes()
    return hashes


def as_bytes(texts: pa.Array | pa.ChunkedArray) -> list[bytes]:
    """Return the UTF-8 bytes of each text, with nulls converted to empty bytes."""
    return texts.cast(pa.large_binary()).fill_null(b"").to_pylist()


def _byte_lengths(texts: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return pc.binary_length(texts).fill_null(0).to_numpy() + 1


def apply_text_udf(
    function: Callable[[list[bytes]], pa.Array],
    result_type: str,
    text: ColumnLike,
    max_bytes: int = 2**20,
    most_texts: int | None = None,
) -> Column:
    """Apply ``function`` as an Arrow UDF. It receives size-bounded batches of whole texts and returns one value each."""

    def apply(texts: pa.Array) -> pa.Array:
        slices = bounded_slices(_byte_lengths(texts), max_bytes, most_texts)
        return pa.concat_arrays(
            [function(as_bytes(texts[batch_slice])) for batch_slice in slices]
        )

    return arrow_udf(apply, result_type)(column(text).cast("string"))


def rebatch_by_text_size(
    batches: Iterable[pa.RecordBatch], max_bytes: int
) -> Iterator[pa.Table]:
    """Rebatch a partition's record batches into tables with about ``max_bytes`` in their ``text`` column."""
    pending = []
    for batch in batches:
        if batch.num_rows:
            table = pa.Table.from_batches([*pending, batch])
            *full_slices, last_slice = bounded_slices(
                _byte_lengths(table["text"]), max_bytes
            )
            yield from (table[batch_slice] for batch_slice in full_slices)
            pending = table[last_slice].to_batches()
    if pending:
        yield pa.Table.from_batches(pending)


def word_count(text: ColumnLike) -> Column:
    """Count the words delimited by ASCII whitespace, returning 0 for null."""
    return apply_text_udf(
        lambda texts: pa.array(TokenizedTexts.of(texts, CASE_SENSITIVE_TABLE).counts),
        "bigint",
        text,
    )
