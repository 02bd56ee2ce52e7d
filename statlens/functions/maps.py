"""Dictionary operations on map columns. Duplicate keys keep the last value, whereas Spark would raise an error."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    create_map,
    get,
    lit,
    map_concat,
    map_entries,
    map_filter,
    map_from_entries,
    sort_array,
    struct,
    transform,
    try_element_at,
)

from statlens.functions.arrays import sorted_by, bind_value
from statlens.functions.columns import ColumnLike, column


def to_map(entries: ColumnLike, key: str, value: str) -> Column:
    """Build a map, sorted by key, from two fields of an array of structs. Entries with a null key or value are skipped."""

    def build_map(ordered: Column) -> Column:
        deduplicated = F.filter(
            ordered,
            lambda entry, index: ~entry[key].eqNullSafe(get(ordered, index + 1)[key]),
        )
        return map_from_entries(
            transform(deduplicated, lambda entry: struct(entry[key], entry[value]))
        )

    non_null_entries = F.filter(
        column(entries), lambda entry: entry[key].isNotNull() & entry[value].isNotNull()
    )
    return bind_value(
        bind_value(non_null_entries, lambda bound: sorted_by(bound, bound[key])),
        build_map,
    )


def get_or_default(mapping: ColumnLike, key: Column, default: object) -> Column:
    """Return the value for ``key``, or ``default`` if it is missing or null."""
    return coalesce(try_element_at(column(mapping), key), lit(default))


def remove_key(mapping: ColumnLike, key: Column) -> Column:
    """Remove a key if it is present."""
    return map_filter(column(mapping), lambda entry_key, _: ~entry_key.eqNullSafe(key))


def put_entry(mapping: ColumnLike, key: Column, value: Column) -> Column:
    """Insert or overwrite a key."""
    return map_concat(remove_key(mapping, key), create_map(key, value))


def items_by_value(mapping: ColumnLike) -> Column:
    """Return the entries as ``(value, key)`` structs, sorted ascending by value and then by key."""
    entries = map_entries(column(mapping))
    return sort_array(
        transform(
            entries, lambda e: struct(e["value"].alias("value"), e["key"].alias("key"))
        )
    )
