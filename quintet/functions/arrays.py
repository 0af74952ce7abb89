"""Helpers for array column expressions."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    get,
    lit,
    sort_array,
    struct,
    transform,
    when,
)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once per row instead of once per array element inside a lambda."""
    return get(transform(array(value), body), 0)


def item_counts(items: Column) -> Column:
    """Count each distinct item in an array, returning ``(item, n)`` structs in ascending item order.

    Sorting and run-length encoding is cheap for long arrays and avoids the shuffle of an explode and group-by.
    """

    def run_length_encode(ordered: Column) -> Column:
        run_ends = array_compact(
            transform(
                ordered, lambda item, i: when(~item.eqNullSafe(get(ordered, i + 1)), i)
            )
        )
        return let(
            run_ends,
            lambda ends: transform(
                ends, lambda end, i: encode_run(ordered, get(ends, i - 1), end)
            ),
        )

    def encode_run(ordered: Column, previous_end: Column, end: Column) -> Column:
        return struct(
            get(ordered, end).alias("item"),
            (end - coalesce(previous_end, lit(-1))).alias("n"),
        )

    return let(sort_array(items), run_length_encode)
