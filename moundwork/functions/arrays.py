"""Per-row array searches that avoid exploding and shuffling the elements."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Up to this many keys, a linear scan per lookup key is faster than sorting.
LINEAR_SCAN_LIMIT = 512


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` once regardless of how often `func` references it."""
    return F.get(F.transform(F.array(value), lambda bound: func(bound)), 0)


def first_where(items: Column | str, predicate: Callable[[Column], Column]) -> Column:
    """Return the first item matching the predicate, or null if none matches."""
    return F.get(F.filter(items, predicate), 0)


def bisect_right(sorted_items: Column, size: int, value: Column) -> Column:
    """Count the items <= `value` in a sorted array of length `size` using binary search."""
    steps = F.lit([2**bit for bit in reversed(range(size.bit_length()))])

    def search(items: Column, target: Column) -> Column:
        def advance(index: Column, step: Column) -> Column:
            return F.when(
                F.get(items, index + step - 1) <= target, index + step
            ).otherwise(index)

        return F.aggregate(steps, F.lit(0), advance)

    return bind(
        sorted_items, lambda items: bind(value, lambda target: search(items, target))
    )


def lookup_values(lookup_keys: Column, keys: Column, values: Column) -> Column:
    """Map each lookup key to the value at its first position in `keys`, or null if absent. Keys must not be null."""
    arrays = F.struct(
        lookup_keys.alias("wanted"), keys.alias("keys"), values.alias("values")
    )

    def look_up(inputs: Column) -> Column:
        scanned = F.transform(
            inputs["wanted"],
            lambda key: F.array_position(inputs["keys"], key).cast("int") - 1,
        )
        positions = F.when(
            F.size(inputs["keys"]) <= LINEAR_SCAN_LIMIT, scanned
        ).otherwise(_first_positions_by_sort(inputs["wanted"], inputs["keys"]))
        return F.transform(
            positions, lambda position: F.get(inputs["values"], position)
        )

    return bind(arrays, look_up)


def _first_positions_by_sort(lookup_keys: Column, keys: Column) -> Column:
    """Return each lookup key's first 0-based position in `concat(keys, lookup_keys)`, in O(n log n).

    Sort (key, index) pairs so that equal keys form a run starting with the lowest index. Pair each member's index
    with that lowest index, then sort those pairs to restore the original order.
    """
    indexed = F.transform(
        F.concat(keys, lookup_keys),
        lambda key, index: F.struct(key.alias("key"), index.alias("at")),
    )

    def find_first_positions(entries: Column) -> Column:
        bounds = F.filter(
            F.sequence(F.lit(0), F.size(entries)),
            lambda index: ~F.get(entries, index)["key"].eqNullSafe(
                F.get(entries, index - 1)["key"]
            ),
        )

        def build_index_pairs(start: Column, end: Column) -> Column:
            members = F.slice(entries, start + 1, F.coalesce(end, start) - start)
            return F.transform(
                members,
                lambda member: F.array(member["at"], F.get(entries, start)["at"]),
            )

        runs = bind(
            bounds,
            lambda starts: F.zip_with(
                starts, F.slice(starts, 2, F.size(starts)), build_index_pairs
            ),
        )
        return F.transform(F.sort_array(F.flatten(runs)), lambda pair: pair[1])

    return F.slice(
        bind(F.sort_array(indexed), find_first_positions),
        F.size(keys) + 1,
        F.size(lookup_keys),
    )
