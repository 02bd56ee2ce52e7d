"""List operations on array columns. As in Python, indices are 0-based and negative indices count from the end."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_max,
    array_position,
    array_size,
    call_function,
    coalesce,
    concat,
    get,
    greatest,
    least,
    lit,
    log2,
    nullifzero,
    sequence,
    sort_array,
    struct,
    transform,
    try_element_at,
    try_mod,
    when,
    zip_with,
)

from statlens.functions.columns import ColumnLike, column


def bind_value(value: ColumnLike, func: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``func``. Inside a lambda, Spark would re-evaluate it per element."""
    return transform(F.array(column(value)), lambda bound: func(bound))[0]


def item(array: ColumnLike, position: int) -> Column:
    """Return the element at ``position``, or null if it is out of bounds."""
    return try_element_at(
        column(array), lit(position + 1 if position >= 0 else position)
    )


def lookup_by_position(constants: Sequence, position: ColumnLike) -> Column:
    """Return the constant at a 1-based position, or null. ``element_at`` would return the last for a null position."""
    return get(lit(list(constants)), column(position) - 1)


def slice_bounds(
    length: Column, start: int | None, stop: int | None
) -> tuple[Column, Column]:
    """Convert Python's ``start:stop`` to the 1-based start and the length that Spark's functions expect."""

    def to_offset(position: int) -> Column:
        return (
            least(lit(position), length)
            if position >= 0
            else greatest(length + position, lit(0))
        )

    start_offset = to_offset(start or 0)
    return start_offset + 1, greatest(
        (length if stop is None else to_offset(stop)) - start_offset, lit(0)
    )


def slice_array(
    array: ColumnLike, start: int | None = None, stop: int | None = None, step: int = 1
) -> Column:
    """Return ``array[start:stop:step]``. The step must be positive."""
    if step < 1:
        raise ValueError("step must be positive; reverse the array to walk backwards")
    array = column(array)
    if start is not None or stop is not None:
        array = F.slice(array, *slice_bounds(array_size(array), start, stop))
    return array if step == 1 else F.filter(array, lambda _, index: index % step == 0)


def count_occurrences(array: ColumnLike, value: Column) -> Column:
    """Count the elements equal to ``value``."""
    return array_size(F.filter(column(array), lambda element: element == value))


def index_of(array: ColumnLike, value: Column) -> Column:
    """Return the index of the first occurrence of ``value``, or null if it is not found."""
    return (nullifzero(array_position(column(array), value)) - 1).cast("int")


def argmax(array: ColumnLike) -> Column:
    """Return the index of the largest element. Ties resolve to the lowest index."""
    return index_of(array, array_max(column(array)))


def remove_first(array: ColumnLike, value: Column) -> Column:
    """Remove only the first occurrence of a value; ``array_remove`` would drop them all."""
    return bind_value(
        index_of(array, value),
        lambda match_index: F.filter(
            column(array), lambda _, index: ~index.eqNullSafe(match_index)
        ),
    )


def insert_at(array: ColumnLike, position: int, value: Column) -> Column:
    """Insert a value before ``position``. Past the end this appends, whereas ``array_insert`` would pad with nulls."""
    return bind_value(
        array,
        lambda a: concat(
            slice_array(a, None, position), F.array(value), slice_array(a, position)
        ),
    )


def sorted_by(array: ColumnLike, keys: ColumnLike) -> Column:
    """Sort an array by an array of keys of the same length. The sort is stable and null keys come last."""
    entries = transform(
        zip_with(
            column(keys),
            column(array),
            lambda key, value: struct(key.alias("key"), value.alias("value")),
        ),
        lambda pair, index: struct(
            pair["key"].isNull(), pair["key"], index, pair["value"].alias("value")
        ),
    )
    return sort_array(entries)["value"]


def zip_with_recycling(
    array: ColumnLike, shorter: ColumnLike, combine: Callable[[Column, Column], Column]
) -> Column:
    """Combine two arrays element-wise, cycling through the second as often as needed."""
    shorter = column(shorter)
    return transform(
        column(array),
        lambda element, index: combine(
            element, get(shorter, try_mod(index, array_size(shorter)))
        ),
    )


def differences(array: ColumnLike) -> Column:
    """Return the differences between consecutive elements."""
    return zip_with(
        slice_array(array, 1),
        slice_array(array, None, -1),
        lambda current, previous: current - previous,
    )


def total(
    array: ColumnLike, func: Callable[[Column], Column] = lambda element: element
) -> Column:
    """Return the sum of ``func(element)`` as a double, or 0 for an empty array."""
    return aggregate(column(array), lit(0.0), lambda acc, element: acc + func(element))


def cumulative_sums(array: ColumnLike) -> Column:
    """Return the prefix sums of a numeric array, using log2(length) doubling passes rather than one per element."""

    def add_shifted(sums: Column, power: Column) -> Column:
        offset = call_function("shiftleft", lit(1), power)
        return transform(
            sums,
            lambda value, index: value + coalesce(get(sums, index - offset), lit(0)),
        )

    def scan(values: Column) -> Column:
        max_power = log2(greatest(array_size(values), lit(1))).cast("int")
        return aggregate(sequence(lit(0), max_power), values, add_shifted)

    return bind_value(array, scan)


def count_below(sorted_array: Column, value: Column, max_length: int) -> Column:
    """Count the elements below ``value`` by binary search in an ascending array of at most ``max_length`` elements."""

    def advance(position: Column, stride: Column) -> Column:
        return when(
            try_element_at(sorted_array, position + stride) < value, position + stride
        ).otherwise(position)

    strides = [1 << power for power in reversed(range(max(max_length, 1).bit_length()))]
    return aggregate(lit(strides), lit(0), advance)
