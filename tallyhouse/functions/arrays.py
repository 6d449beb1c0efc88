"""Helpers for array columns. They use sorting to avoid all-pairs comparisons."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def or_empty(items: Column | str) -> Column:
    return F.coalesce(items, F.array())


def drop_nulls(items: Column | str) -> Column:
    """Return the non-null elements, or an empty array if the input is null."""
    return F.array_compact(or_empty(items))


def find_duplicates(values: Column) -> Column:
    """Return the distinct non-null values that occur more than once."""
    duplicates = _map_sorted_pairs(
        drop_nulls(values), lambda value, next_value: F.when(value == next_value, value)
    )
    return F.array_distinct(duplicates)


def lookup_by_key(items: Column | str, keys: Column | str, key: Column) -> Column:
    """Return the first item whose entry in the parallel array ``keys`` equals ``key``, or null."""
    return F.get(items, F.array_position(keys, key).cast("int") - 1)


def last_per_key(items: Column | str, key: str) -> Column:
    """Deduplicate a struct array by the field ``key``, keeping the last and dropping null keys."""
    indexed = F.transform(
        F.filter(items, lambda item: item[key].isNotNull()),
        lambda item, index: F.struct(
            item[key].alias("key"), index.alias("at"), item.alias("item")
        ),
    )
    return _map_sorted_pairs(
        indexed,
        lambda entry, next_entry: F.when(
            ~entry["key"].eqNullSafe(next_entry["key"]), entry["item"]
        ),
    )


def _map_sorted_pairs(
    items: Column, func: Callable[[Column, Column], Column]
) -> Column:
    """Sort the array, apply ``func`` to each element and its successor, and drop null results."""
    # Bind the sorted array to a lambda variable via a one-element array, so it is computed once.
    mapped = F.transform(
        F.array(F.sort_array(items)),
        lambda ordered: F.zip_with(
            ordered, F.slice(ordered, 2, F.array_size(ordered)), func
        ),
    )
    return F.array_compact(mapped[0])
