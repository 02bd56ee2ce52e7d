"""NumPy helpers shared by the corpus operators: hashing, ragged ranges, and sort-based grouping."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np

from statlens.functions.hashing import GOLDEN, mix64


def hash_tuples(fields: Iterable[np.ndarray], num_tuples: int) -> np.ndarray:
    """Compute a 64-bit hash for each of ``num_tuples`` tuples, given as one array per field."""
    hashes = np.zeros(num_tuples, np.uint64)
    for field in fields:
        hashes += field
        hashes *= GOLDEN
    return mix64(hashes)


class HashIndex:
    """An index for looking up the positions of hashes in an array.

    Hashes are assigned to slots by their high bits. The few displaced by a collision fall back to binary search.
    """

    def __init__(self, hashes: np.ndarray) -> None:
        self._listed = hashes
        self._shift = min(62 - len(hashes).bit_length(), 48)
        slots = (hashes >> self._shift).view(np.int64)
        indices = np.arange(len(hashes), dtype=np.int32)
        self._holder = np.zeros(1 << 64 - self._shift, np.int32)
        self._contested = np.zeros(len(hashes), bool)
        self._holder[slots] = indices
        overflow = np.flatnonzero(self._holder[slots] != indices)
        self._contested[self._holder[slots[overflow]]] = True
        self._losers = overflow[stable_argsort(hashes[overflow])]

    def places(self, queries: np.ndarray) -> np.ndarray:
        """Return the index of each query hash, or -1 if it is not found."""
        if not len(self._listed):
            return np.full(len(queries), -1)
        indices = self._holder[(queries >> self._shift).view(np.int64)].astype(np.int64)
        is_miss = self._listed[indices] != queries
        if len(retry := np.flatnonzero(is_miss & self._contested[indices])):
            indices[retry] = self._losers.take(
                np.searchsorted(self._listed[self._losers], queries[retry]), mode="clip"
            )
            is_miss[retry] = self._listed[indices[retry]] != queries[retry]
        return np.where(is_miss, -1, indices)


def assign_buckets(hashes: np.ndarray, num_buckets: int | np.ndarray) -> np.ndarray:
    """Distribute hashes uniformly across ``num_buckets`` buckets using their low 32 bits."""
    return ((hashes & 0xFFFFFFFF) * np.uint64(num_buckets) >> 32).view(np.int64)


def lengths_to_offsets(lengths: np.ndarray | list[int]) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the end offset of the last one."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def lengths_to_segment_ids(lengths: np.ndarray) -> np.ndarray:
    """Return the segment id of each element, given the lengths of consecutive segments."""
    return np.repeat(np.arange(len(lengths)), lengths)


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the integer values in each segment. Empty segments sum to 0."""
    prefix_sums = np.cumsum(values)
    return np.diff(
        np.concatenate([np.zeros(1, prefix_sums.dtype), prefix_sums])[offsets]
    )


def is_run_start(fields: np.ndarray) -> np.ndarray:
    """Return whether each tuple differs from the previous one. ``fields`` has one row per field."""
    is_start = np.ones(fields.shape[1], bool)
    is_start[1:] = (fields[:, 1:] != fields[:, :-1]).any(axis=0)
    return is_start


class _SortKeys:
    """A reversible, order-preserving encoding of each tuple as a single integer key.

    Each field is packed into as few bits as it needs. Values wider than 31 bits are rank-encoded. If the key would
    exceed 64 bits, the prefix packed so far is rank-encoded as well.
    """

    def __init__(self, fields: np.ndarray) -> None:
        self.keys = fields[0]
        self._layout = []
        used_bits = 0
        for field in fields if len(fields) > 1 else ():
            codes = field.copy()
            wide_indices = np.flatnonzero(field >= 2**31)
            codes[wide_indices] = 0
            rank_offset = int(codes.max(initial=0)) + 1
            wide_values, ranks = np.unique(field[wide_indices], return_inverse=True)
            codes[wide_indices] = rank_offset + ranks
            bits = (rank_offset + len(wide_values)).bit_length()
            prefix_keys = None
            if used_bits + bits > 64:
                prefix_keys, ranks = np.unique(self.keys, return_inverse=True)
                self.keys = ranks.view(np.uint64)
                used_bits = len(prefix_keys).bit_length()
            if used_bits:
                self.keys <<= bits
                codes |= self.keys
            self.keys, used_bits = codes, used_bits + bits
            self._layout.append((bits, rank_offset, wide_values, prefix_keys))

    def fields(self, keys: np.ndarray) -> list[np.ndarray]:
        """Decode the given keys back into tuples, as one array per field."""
        fields = []
        for bits, rank_offset, wide_values, prefix_keys in reversed(self._layout):
            field = keys & (1 << bits) - 1
            wide_indices = np.flatnonzero(field >= rank_offset)
            field[wide_indices] = wide_values[field[wide_indices] - rank_offset]
            fields.insert(0, field)
            keys = keys >> bits if prefix_keys is None else prefix_keys[keys >> bits]
        return fields or [keys]


def stable_argsort(keys: np.ndarray) -> np.ndarray:
    """Return a stable argsort of non-negative 64-bit keys.

    NumPy's stable argsort is only fast for narrow keys. Its value sort is fast, so wider keys are packed together with
    their index and sorted by value.
    """
    key_bits = int(keys.max(initial=0)).bit_length()
    index_bits = len(keys).bit_length()
    if key_bits <= 16:
        return np.argsort(
            keys.astype(np.uint8 if key_bits <= 8 else np.uint16), kind="stable"
        )
    keys = keys.view(np.uint64)
    dropped_bits = max(key_bits + index_bits - 64, 0)
    packed = np.sort(
        keys >> dropped_bits << index_bits | np.arange(len(keys), dtype=np.uint64)
    )
    order = (packed & (1 << index_bits) - 1).view(np.int64)
    return order[np.argsort(keys[order], kind="stable")] if dropped_bits else order


def distinct_tuples(fields: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct tuples in ascending order and the index of each input tuple among them."""
    encoded = _SortKeys(fields)
    order = stable_argsort(encoded.keys)
    keys = encoded.keys[order]
    inverse = np.empty(len(order), np.int64)
    is_start = is_run_start(keys[None])
    inverse[order] = np.cumsum(is_start) - 1
    return np.stack(encoded.fields(keys.compress(is_start))), inverse


def tally(fields: np.ndarray, values: np.ndarray | None = None) -> np.ndarray:
    """Return the distinct tuples in ascending order, followed by their counts or their sums for each ``values`` row."""
    encoded = _SortKeys(fields)
    order = None if values is None else stable_argsort(encoded.keys)
    keys = np.sort(encoded.keys) if order is None else encoded.keys[order]
    starts = np.flatnonzero(is_run_start(keys[None]))
    offsets = np.append(starts, len(keys))
    sums = (
        [np.diff(offsets).view(np.uint64)]
        if order is None
        else [segment_sums(row[order], offsets) for row in values]
    )
    return np.stack([*encoded.fields(keys[starts]), *sums])


def bounded_slices(
    weights: np.ndarray, max_weight: int, max_items: int | None = None
) -> Iterator[slice]:
    """Yield consecutive slices that cover all items within the limits. An item over ``max_weight`` gets its own slice."""
    offsets = lengths_to_offsets(weights)
    start = 0
    while start < len(weights):
        stop = max(
            int(np.searchsorted(offsets, offsets[start] + max_weight, "right")) - 1,
            start + 1,
        )
        stop = min(stop, start + (max_items or len(weights)))
        yield slice(start, stop)
        start = stop
