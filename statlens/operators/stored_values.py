"""Out-of-core access to the sorted values of a group that does not fit in a task's memory.

Spark sorts the group's distinct values in parallel and writes them, with their counts, to the shared directory as
Parquet files (pages). A task reads pages on demand and caches two at a time. Elementwise results such as
``abs(v - m)`` or ``v[v > 0]`` are not held in memory either: they are evaluated lazily, chunk by chunk.
"""

from __future__ import annotations

import bisect
import inspect
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, replace
from functools import lru_cache, partial
from itertools import chain

import numpy as np
import pyarrow.parquet as pq
from numpy.lib.mixins import NDArrayOperatorsMixin

from statlens.sources.ranges import resolve_file_system

# Expressions with more operations than this are loaded into memory. Otherwise a loop could double the evaluation
# cost on every iteration.
_MAX_EXPRESSION_STEPS = 100
_NUM_PIVOTS = 4096
_NUMBERS = "bif"
_NUMBERS_AND_TIMES = "biufmM"
_ANY = "biufmMO"


@dataclass
class _ArraySource:
    """Backing data shared by an array and its slices.

    ``take`` returns the values at one or more indices, which must be in ascending or descending order.
    """

    size: int
    take: Callable[[np.ndarray], np.ndarray]
    at_once: int
    ascends: bool
    steps: int = 0  # number of operations that derive this array from the stored group

    def __post_init__(self) -> None:
        self.dtype = self.take(np.zeros(1, np.int64)).dtype
        self.loaded: np.ndarray | None = None


def _make_paged_reader(
    page_sizes: Sequence[int], take_from_page: Callable[[int, np.ndarray], np.ndarray]
) -> Callable[[np.ndarray], np.ndarray]:
    """Build a ``take`` function over pages, given a reader that accepts a page index and indices within that page."""
    page_offsets = np.cumsum([0, *page_sizes])

    def take(places: np.ndarray) -> np.ndarray:
        page_indices = np.searchsorted(page_offsets, places, "right") - 1
        run_starts = np.flatnonzero(np.diff(page_indices, prepend=-1))
        indices_by_page = zip(
            page_indices[run_starts], np.split(places, run_starts[1:])
        )
        return np.concatenate(
            [
                take_from_page(page_index, indices - page_offsets[page_index])
                for page_index, indices in indices_by_page
            ]
        )

    return take


def open_group_arrays(
    group_id: int,
    paths: Sequence[str],
    page_sizes: Sequence[int],
    column_names: Sequence[str],
    chunk_size: int,
    is_sorted: bool = True,
) -> list[LazyArray]:
    """Open the given columns of a group as lazy arrays.

    ``paths`` lists the (_group, columns, n) files that hold the group, and ``page_sizes`` its row count in each.
    ``is_sorted`` indicates whether the rows are sorted by the first column. Only the sort column is read-only; the
    others behave like derived arrays, since a caller may need to sort them in place.
    """

    @lru_cache(maxsize=2)
    def read_page(page_index: int) -> tuple[dict[str, np.ndarray], np.ndarray]:
        file_system, path = resolve_file_system(paths[page_index])
        with file_system.open_input_file(path) as file:
            group_filter = [("_group", "=", group_id)]
            runs = pq.read_table(
                file,
                columns=[*column_names, "n"],
                filters=group_filter,
                coerce_int96_timestamp_unit="us",
            )
        return {name: runs[name].to_numpy() for name in column_names}, np.cumsum(
            runs["n"].to_numpy()
        )

    def take_from_page(name: str, page_index: int, places: np.ndarray) -> np.ndarray:
        values, run_ends = read_page(page_index)
        return values[name][np.searchsorted(run_ends, places, "right")]

    def open_column(name: str) -> LazyArray:
        is_sort_column = is_sorted and name == column_names[0]
        take = _make_paged_reader(page_sizes, partial(take_from_page, name))
        return LazyArray(
            _ArraySource(
                sum(page_sizes),
                take,
                chunk_size,
                is_sort_column,
                steps=int(not is_sort_column),
            )
        )

    return list(map(open_column, column_names))


def own_copy(values: LazyArray | np.ndarray) -> LazyArray | np.ndarray:
    """Copy a group's column so that mutations do not affect other readers. Lazy arrays are not loaded."""
    return (
        LazyArray(replace(values._source))
        if isinstance(values, LazyArray)
        else values.copy()
    )


class LazyArray(NDArrayOperatorsMixin):
    """A one-dimensional array of a group's actual values, read from storage on demand.

    The following operations run in bounded memory and can be combined freely:

    * ``len``, iteration, slices, index lists and boolean masks;
    * arithmetic, comparisons, other NumPy ufuncs, where, clip, round, diff, flatnonzero and astype;
    * cumsum, and the ``accumulate`` method of add, minimum and maximum;
    * on two arrays, dot, cov, corrcoef and weighted average;
    * the basic forms of sum, mean, var, std, min, max, ptp, argmin, argmax, any, all, count_nonzero, median, quantile,
      percentile, histogram and unique, and of NaN-aware variants such as nanmean;
    * on values that are still sorted, sort and searchsorted.

    Any other operation loads the array into memory and falls back to NumPy. A group's sort column is read-only, and
    its short slices are regular ndarrays. All other arrays are writable, and writing to one loads it.
    """

    ndim = 1

    def __init__(self, source: _ArraySource, places: range | None = None) -> None:
        self._source = source
        self._places = places or range(source.size)
        self.size, self.shape, self.dtype, self.itemsize = (
            len(self),
            (len(self),),
            source.dtype,
            source.dtype.itemsize,
        )

    def _take(self, indices: np.ndarray) -> np.ndarray:
        """Return the original values at the given indices, ignoring any later writes to a loaded copy."""
        return self._source.take(self._places.start + self._places.step * indices)

    def _chunk(self, chunk_index: int) -> np.ndarray:
        start = chunk_index * self._source.at_once
        return self._take(
            np.arange(start, min(start + self._source.at_once, len(self)))
        )

    def _chunks(self) -> Iterator[np.ndarray]:
        return map(self._chunk, range(-(-len(self) // self._source.at_once)))

    def __len__(self) -> int:
        return len(self._places)

    def __bool__(self) -> bool:
        return bool(self[[0, -1][: len(self)]])

    def __iter__(self) -> Iterator:
        for index, value in enumerate(chain.from_iterable(self._chunks())):
            yield value if self._source.loaded is None else self[index]

    def __reversed__(self) -> Iterator:
        return iter(self[::-1])

    def __getitem__(self, index: object) -> object:
        if not _is_lazy(self):
            return np.asarray(self)[_load_if_lazy(index)]
        if isinstance(index, (int, np.integer)):
            return self._source.take(np.array([self._places[index]]))[0]
        if isinstance(index, slice):
            if not (source_indices := self._places[index]):
                return np.empty(0, self.dtype)
            view = LazyArray(self._source, source_indices)
            return (
                view
                if self._source.steps or len(view) > self._source.at_once
                else np.asarray(view)
            )
        if _is_lazy(index) and index.dtype == bool and len(index) == len(self):
            return _apply_mask(self, index)
        if (
            isinstance(index, (list, np.ndarray))
            and (indices := np.asarray(index)).dtype == np.int64
            and indices.size
        ):
            if indices.min() < -len(self) or indices.max() >= len(self):
                raise IndexError(f"an index is out of bounds for {len(self)} values")
            unique_indices, inverse = np.unique(
                indices % len(self), return_inverse=True
            )
            return self._take(unique_indices)[inverse.reshape(indices.shape)]
        return np.asarray(self)[_load_if_lazy(index)]

    def __setitem__(self, index: object, value: object) -> None:
        np.asarray(self)[_load_if_lazy(index)] = _load_if_lazy(value)

    def __array__(
        self, dtype: np.dtype | None = None, copy: bool | None = None
    ) -> np.ndarray:
        source = self._source
        if not source.steps:
            values = np.concatenate(list(self._chunks()), dtype=dtype, casting="unsafe")
            # Writes to a loaded slice would not propagate to the stored group, so make them fail instead.
            values.flags.writeable = bool(copy) or values.dtype != self.dtype
            return values
        if source.loaded is None:
            source.loaded = np.concatenate(list(LazyArray(source)._chunks()))
        view = source.loaded[self._places.start :: self._places.step][: len(self)]
        return view.astype(self.dtype if dtype is None else dtype, copy=bool(copy))

    def __copy__(self) -> LazyArray | np.ndarray:
        return _map_elementwise(np.copy, self)

    def __array_ufunc__(
        self, ufunc: np.ufunc, method: str, *inputs: object, **options: object
    ) -> object:
        if (
            method == "__call__"
            and ufunc.nout == 1
            and not ufunc.signature
            and not options
        ):
            return _map_elementwise(ufunc, *inputs)
        if (
            method == "accumulate"
            and ufunc in (np.add, np.minimum, np.maximum)
            and not options
        ):
            if _is_lazy(self) and self.dtype.kind in _NUMBERS_AND_TIMES:
                return _accumulate(ufunc, self)
        return getattr(ufunc, method)(
            *_load_if_lazy(inputs),
            **{name: _load_if_lazy(value) for name, value in options.items()},
        )

    def __array_function__(
        self, function: Callable, types: tuple, args: tuple, options: dict
    ) -> object:
        override, dtype_kinds = _NUMPY_OVERRIDES.get(function, (None, ""))
        if (
            args
            and _is_lazy(args[0])
            and args[0].dtype.kind in dtype_kinds
            and _accepts_arguments(override, args, options)
        ):
            if (result := override(*args, **options)) is not NotImplemented:
                return result
        return function(
            *_load_if_lazy(args),
            **{name: _load_if_lazy(value) for name, value in options.items()},
        )

    def __getattr__(self, name: str) -> object:
        if name.startswith("_") or not hasattr(np.ndarray, name):
            raise AttributeError(name)
        if name == "sort" and _is_sorted_ascending(self):
            return lambda *args, **options: None
        if name != "sort" and getattr(np, name, None) in _NUMPY_OVERRIDES:
            return partial(_clip if name == "clip" else getattr(np, name), self)
        return getattr(np.asarray(self), name)

    def astype(
        self, dtype: object, *args: object, **options: object
    ) -> LazyArray | np.ndarray:
        """Cast the values to another dtype. Strings are cast eagerly, since any one of them may not fit the dtype."""
        if args or options or self.dtype.kind not in _NUMBERS_AND_TIMES:
            return np.asarray(self).astype(dtype, *args, **options)
        return _map_elementwise(lambda chunk: chunk.astype(dtype), self)


def _is_lazy(argument: object) -> bool:
    return isinstance(argument, LazyArray) and argument._source.loaded is None


def _is_sorted_ascending(values: LazyArray) -> bool:
    return _is_lazy(values) and values._source.ascends and values._places.step > 0


def _load_if_lazy(argument: object) -> object:
    if type(argument) in (list, tuple):
        return type(argument)(map(_load_if_lazy, argument))
    return np.asarray(argument) if isinstance(argument, LazyArray) else argument


def _accepts_arguments(function: Callable, args: tuple, options: dict) -> bool:
    try:
        inspect.signature(function).bind(*args, **options)
    except TypeError:
        return False
    return True


def _map_elementwise(function: Callable, *operands: object) -> LazyArray | np.ndarray:
    """Lazily apply an elementwise function to scalars and equal-length lazy arrays. Otherwise evaluate it eagerly."""
    arrays = [
        operand
        for operand in operands
        if operand is not None and not np.isscalar(operand)
    ]
    error_state = np.geterr()

    def take(places: np.ndarray) -> np.ndarray:
        with np.errstate(**error_state):
            return function(
                *[
                    operand._take(places) if isinstance(operand, LazyArray) else operand
                    for operand in operands
                ]
            )

    if (
        all(map(_is_lazy, arrays))
        and len(set(map(len, arrays))) == 1
        and "raise" not in error_state.values()
    ):
        steps = 1 + sum(array._source.steps for array in arrays)
        source = replace(
            arrays[0]._source,
            size=len(arrays[0]),
            take=take,
            ascends=False,
            steps=steps,
        )
        if steps <= _MAX_EXPRESSION_STEPS and source.dtype.kind in _NUMBERS_AND_TIMES:
            return LazyArray(source)
    return function(*_load_if_lazy(operands))


def _apply_mask(values: LazyArray, mask: LazyArray) -> LazyArray | np.ndarray:
    """Filter by a boolean mask, using one pass to count the matches per chunk. A short result is a regular ndarray."""
    match_counts = [int(np.count_nonzero(chunk)) for chunk in mask._chunks()]
    filter_chunk = lru_cache(maxsize=1)(
        lambda chunk_index: values._chunk(chunk_index)[mask._chunk(chunk_index)]
    )
    size = sum(match_counts)
    take = _make_paged_reader(
        match_counts, lambda chunk_index, places: filter_chunk(chunk_index)[places]
    )
    if size <= values._source.at_once:
        return take(np.arange(size)) if size else np.empty(0, values.dtype)
    steps = 1 + values._source.steps + mask._source.steps
    return LazyArray(
        replace(
            values._source,
            size=size,
            take=take,
            ascends=_is_sorted_ascending(values),
            steps=steps,
        )
    )


def _clip(
    values: LazyArray,
    min: object = None,
    max: object = None,
    *args: object,
    **options: object,
) -> object:
    if args or options:
        return np.clip(values, min, max, *args, **options)
    return _map_elementwise(np.clip, values, min, max)


def _where(mask: LazyArray, *choices: object) -> object:
    return _map_elementwise(np.where, mask, *choices) if choices else NotImplemented


def _accumulate(ufunc: np.ufunc, values: LazyArray) -> LazyArray:
    """Return a cumulative sum, minimum or maximum, using one pass to compute the carry into each chunk."""

    @lru_cache(maxsize=1)
    def accumulate_chunk(chunk_index: int) -> np.ndarray:
        return ufunc.accumulate(
            np.concatenate([carries[chunk_index], values._chunk(chunk_index)])
        )[len(carries[chunk_index]) :]

    carries = [np.empty(0, values.dtype)]
    chunk_sizes = []
    for chunk_index, _ in enumerate(range(0, len(values), values._source.at_once)):
        chunk_sizes.append(len(accumulate_chunk(chunk_index)))
        carries.append(accumulate_chunk(chunk_index)[[-1]])
    take = _make_paged_reader(
        chunk_sizes, lambda chunk_index, places: accumulate_chunk(chunk_index)[places]
    )
    steps = 1 + values._source.steps
    return LazyArray(
        replace(values._source, size=len(values), take=take, ascends=False, steps=steps)
    )


def _nonzero_indices(values: LazyArray) -> LazyArray | np.ndarray:
    indices = LazyArray(
        replace(values._source, size=len(values), take=np.copy, ascends=True, steps=1)
    )
    return indices[values != 0]


def _is_compatible_array(other: object, values: LazyArray) -> bool:
    return _is_lazy(other) and other.dtype.kind in "if" and len(other) == len(values)


def _dot(values: LazyArray, other: object) -> object:
    return (
        (values * other).sum()
        if _is_compatible_array(other, values)
        else NotImplemented
    )


def _average(values: LazyArray, *, weights: object = None) -> object:
    if weights is None:
        return _mean(values)
    if not _is_compatible_array(weights, values):
        return NotImplemented
    if not (total_weight := (weights * 1.0).sum()):
        raise ZeroDivisionError("the weights sum to zero")
    return (values * (weights * 1.0)).sum() / total_weight


def _cov(values: LazyArray, y: object, *, ddof: int = 1) -> object:
    if not _is_compatible_array(y, values) or ddof not in (0, 1):
        return NotImplemented
    centred = [(array - _mean(array)) for array in (values, y)]
    if not all(map(_is_lazy, centred)):
        return NotImplemented
    chunk_pairs = map(np.stack, zip(*[array._chunks() for array in centred]))
    return sum(pair @ pair.T for pair in chunk_pairs) / (len(values) - ddof)


def _corrcoef(values: LazyArray, y: object) -> object:
    if (covariance := _cov(values, y)) is NotImplemented:
        return NotImplemented
    stddevs = np.sqrt(np.diag(covariance))
    return np.clip(covariance / stddevs[:, None] / stddevs, -1, 1)


def _apply_skipping_nan(
    plain: Callable, values: LazyArray, *args: object, **options: object
) -> object:
    if not _accepts_arguments(_NUMPY_OVERRIDES[plain][0], (values, *args), options):
        return NotImplemented
    non_nan_values = values if values._source.ascends else values[~np.isnan(values)]
    return (
        plain(non_nan_values, *args, **options)
        if len(non_nan_values)
        else NotImplemented
    )


def _sort(values: LazyArray) -> object:
    if values._source.steps:
        if not _is_sorted_ascending(values):
            return NotImplemented
        return LazyArray(replace(values._source, size=len(values), take=values._take))
    return values if _is_sorted_ascending(values) else values[::-1]


def _searchsorted(values: LazyArray, v: object, side: str = "left") -> object:
    search = {"left": bisect.bisect_left, "right": bisect.bisect_right}.get(side)
    return (
        np.int64(search(values, v))
        if search and _is_sorted_ascending(values) and np.isscalar(v) and v == v
        else NotImplemented
    )


def _make_chunked_reducer(
    reduce_chunk: Callable, combine: Callable | None = None
) -> Callable[[LazyArray], object]:
    return lambda values: (combine or reduce_chunk)(
        np.array([reduce_chunk(chunk) for chunk in values._chunks()])
    )


def _arg_extremum(choose: Callable, values: LazyArray) -> np.int64:
    offsets, extrema = zip(
        *[(offset := choose(chunk), chunk[[offset]]) for chunk in values._chunks()]
    )
    chunk_index = choose(np.concatenate(extrema))
    return chunk_index * values._source.at_once + offsets[chunk_index]


def _extremum(choose: Callable, values: LazyArray) -> object:
    if values._source.ascends:
        endpoints = values[[0, -1]]
        return endpoints[choose(endpoints)]
    return values[_arg_extremum(choose, values)]


def _mean(values: LazyArray) -> float | np.timedelta64:
    if values.dtype.kind == "m":
        return values.sum() / len(values)
    return np.sum([chunk.sum(dtype=float) for chunk in values._chunks()]) / len(values)


def _variance(values: LazyArray, *, ddof: int = 0) -> float:
    mean = _mean(values)
    return np.sum([np.square(chunk - mean).sum() for chunk in values._chunks()]) / max(
        len(values) - ddof, 0
    )


def _select_kth(values: LazyArray | np.ndarray, rank: int) -> object:
    """Return the value at a zero-based rank using multi-pivot quickselect, recursing into one bucket per step."""
    if not _is_lazy(values):
        return np.partition(values, rank)[rank]
    if values._source.ascends:
        return values[rank if _is_sorted_ascending(values) else -1 - rank]
    pivots = np.unique(
        values[
            np.linspace(
                0,
                len(values) - 1,
                min(_NUM_PIVOTS, values._source.at_once),
                dtype=np.int64,
            )
        ]
    )
    # Odd buckets hold values equal to a pivot; even buckets hold values between adjacent pivots.
    buckets = _map_elementwise(
        lambda chunk: pivots.searchsorted(chunk) + pivots.searchsorted(chunk, "right"),
        values,
    )
    bucket_ids, bucket_sizes = np.unique(buckets, return_counts=True)
    target_index = np.searchsorted(bucket_sizes.cumsum(), rank, "right")
    if bucket_ids[target_index] % 2:
        return pivots[bucket_ids[target_index] // 2]
    return _select_kth(
        values[buckets == bucket_ids[target_index]],
        rank - bucket_sizes[:target_index].sum(),
    )


def _has_nan(values: LazyArray) -> bool:
    return not values._source.ascends and np.isnan(values).any()


def _median(values: LazyArray) -> float:
    middle_ranks = {(len(values) - 1) // 2, len(values) // 2}
    return (
        values.max()
        if _has_nan(values)
        else np.mean([_select_kth(values, rank) for rank in middle_ranks])
    )


def _quantile(values: LazyArray, q: float | Sequence[float]) -> float | np.ndarray:
    has_nan = _has_nan(values)

    def interpolate_quantile(probability: float) -> float:
        if not 0 <= probability <= 1:
            raise ValueError("quantiles must lie between 0 and 1")
        lower_rank, fraction = divmod(probability * (len(values) - 1), 1)
        adjacent_ranks = range(len(values))[int(lower_rank) : int(lower_rank) + 2]
        return (
            np.nan
            if has_nan
            else np.quantile(
                [_select_kth(values, rank) for rank in adjacent_ranks], fraction
            )
        )

    return np.vectorize(interpolate_quantile, [float])(q)[()]


def _histogram(
    values: LazyArray, bins: object = 10, range: tuple[float, float] | None = None
) -> object:
    if isinstance(bins, str):
        return NotImplemented
    edges = np.histogram_bin_edges([values.min(), values.max()], bins, range)
    return sum(np.histogram(chunk, edges)[0] for chunk in values._chunks()), edges


def _unique(values: LazyArray, *, return_counts: bool = False) -> object:
    """Return the distinct values, optionally with their counts.

    Partial counts are merged whenever they double in size, so memory scales with the number of distinct values.
    """

    def merge_counts(
        partial_counts: list[tuple[np.ndarray, np.ndarray]],
    ) -> tuple[np.ndarray, np.ndarray]:
        keys, counts = map(np.concatenate, zip(*partial_counts))
        unique_keys, inverse = np.unique(keys, return_inverse=True)
        return unique_keys, np.bincount(inverse, counts).astype(np.int64)

    partial_counts = []
    for chunk in values._chunks():
        partial_counts.append(np.unique(chunk, return_counts=True))
        if sum(len(counts) for _, counts in partial_counts) > 2 * len(
            partial_counts[0][1]
        ):
            partial_counts = [merge_counts(partial_counts)]
    return (
        merge_counts(partial_counts)
        if return_counts
        else merge_counts(partial_counts)[0]
    )


# Maps NumPy functions to their bounded-memory implementations and supported dtype kinds. A call falls back to NumPy
# if it does not match the override's signature or the override returns NotImplemented.
_NUMPY_OVERRIDES = {
    np.sort: (_sort, _ANY),
    np.searchsorted: (_searchsorted, _ANY),
    np.where: (_where, "b"),
    np.clip: (
        lambda values, a_min, a_max: _map_elementwise(np.clip, values, a_min, a_max),
        _NUMBERS,
    ),
    np.round: (
        lambda values, decimals=0: _map_elementwise(np.round, values, decimals),
        _NUMBERS,
    ),
    np.diff: (lambda values: values[1:] - values[:-1], "ifmM"),
    np.cumsum: (partial(_accumulate, np.add), _NUMBERS),
    np.flatnonzero: (_nonzero_indices, _NUMBERS),
    np.dot: (_dot, _NUMBERS),
    np.average: (_average, _NUMBERS),
    np.cov: (_cov, "if"),
    np.corrcoef: (_corrcoef, "if"),
    np.min: (partial(_extremum, np.argmin), _ANY),
    np.max: (partial(_extremum, np.argmax), _ANY),
    np.ptp: (lambda values: values.max() - values.min(), "ifmM"),
    np.argmin: (partial(_arg_extremum, np.argmin), _ANY),
    np.argmax: (partial(_arg_extremum, np.argmax), _ANY),
    np.any: (_make_chunked_reducer(np.any), _NUMBERS),
    np.all: (_make_chunked_reducer(np.all), _NUMBERS),
    np.count_nonzero: (_make_chunked_reducer(np.count_nonzero, np.sum), _NUMBERS),
    np.sum: (_make_chunked_reducer(np.sum), "bifm"),
    np.mean: (_mean, "bifm"),
    np.var: (_variance, _NUMBERS),
    np.std: (lambda values, *, ddof=0: np.sqrt(_variance(values, ddof=ddof)), _NUMBERS),
    np.median: (_median, "ifm"),
    np.quantile: (_quantile, "if"),
    np.percentile: (lambda values, q: _quantile(values, np.divide(q, 100)), "if"),
    np.histogram: (_histogram, "if"),
    np.unique: (_unique, _ANY),
    **{
        getattr(np, f"nan{name}"): (
            partial(_apply_skipping_nan, getattr(np, name)),
            "if",
        )
        for name in (
            "sum",
            "mean",
            "var",
            "std",
            "min",
            "max",
            "median",
            "quantile",
            "percentile",
        )
    },
}
