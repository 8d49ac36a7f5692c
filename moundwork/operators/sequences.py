"""Skew-resistant running aggregates and as-of joins.

A window partitioned by key sorts all rows of a hot key in one task. This module samples boundaries that
split hot keys into slices of roughly equal size, regardless of how their rows are distributed in time. Each
slice is aggregated, the partial aggregates are accumulated per key, and each slice is then seeded with the
aggregate of the preceding slices. Sampling only affects partitioning, never the result.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from moundwork.functions.arrays import bisect_right
from moundwork.operators.frames import compute_once, shuffle_partitions, union_by_name

MIN_ROWS_PER_SLICE = 5_000
SLICES_PER_PARTITION = 4
UNSLICED = -1

_SAMPLED_ROWS_PER_SLICE = 8
_PRECISE_TIMESTAMP_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}


class HotKeySlices:
    """Slice boundaries for a DataFrame's hot keys. The DataFrame is read twice, so it should be materialised."""

    def __init__(self, df: DataFrame, keys: Sequence[str], order_by: Sequence[str]):
        self._frame = df
        self._key = F.xxhash64(*keys)
        self._point = F.struct(self._key.alias("_key"), *order_by)
        row_count = df.count()
        max_boundaries = SLICES_PER_PARTITION * shuffle_partitions(df)
        rows_per_slice = max(MIN_ROWS_PER_SLICE, row_count / max_boundaries)
        sampled = df.select(self._point.alias("point")).sample(
            min(1.0, _SAMPLED_ROWS_PER_SLICE / rows_per_slice)
        )
        self._point_type = sampled.schema["point"].dataType
        row_number = F.row_number().over(
            Window.partitionBy("point._key").orderBy("point")
        )
        boundaries = sampled.withColumn("place", row_number).filter(
            F.col("place") % _SAMPLED_ROWS_PER_SLICE == 0
        )
        # The sample size limits the collected rows to roughly `max_boundaries`.
        serialised = boundaries.select(
            "point._key", F.to_json("point", _PRECISE_TIMESTAMP_OPTIONS)
        )
        self._cuts = serialised.collect() if row_count > rows_per_slice else []

    def __bool__(self) -> bool:
        return bool(self._cuts)

    def assign(self, output_col: str) -> DataFrame:
        """Add a slice number that is non-decreasing in each key's sort order, or UNSLICED for keys without boundaries."""
        if not self:
            return self._frame.withColumn(output_col, F.lit(UNSLICED))
        hot_keys, points = zip(*self._cuts)
        boundaries = F.sort_array(
            F.from_json(
                F.lit(f"[{','.join(points)}]"),
                ArrayType(self._point_type),
                _PRECISE_TIMESTAMP_OPTIONS,
            )
        )
        slice_id = F.when(
            self._key.isin(*set(hot_keys)),
            bisect_right(boundaries, len(points), self._point),
        ).otherwise(UNSLICED)
        return compute_once(self._frame, **{output_col: slice_id})


class RunningAggregate(NamedTuple):
    """An input expression and an aggregate function that can merge its own partial results: sum, min or max."""

    aggregate: Callable[[str], Column]
    value: Column


def with_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    **measures: RunningAggregate,
) -> DataFrame:
    """Add each measure, aggregated over the key's preceding rows in `order_by` order; null for the key's first row.

    `df` is read several times, so it should be materialised.
    """
    values = {name: measure.value for name, measure in measures.items()}
    aggregates = {name: measure.aggregate(name) for name, measure in measures.items()}

    def aggregate_preceding(
        input_df: DataFrame, partition_cols: Sequence[str], order_cols: Sequence[str]
    ) -> DataFrame:
        window = (
            Window.partitionBy(*partition_cols)
            .orderBy(*order_cols)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        return input_df.withColumns(
            {name: aggregate.over(window) for name, aggregate in aggregates.items()}
        )

    slices = HotKeySlices(df, keys, order_by)
    if not slices:
        return aggregate_preceding(df.withColumns(values), keys, order_by)
    sliced = slices.assign("_slice").withColumns(values)
    partial_aggregates = (
        sliced.filter(F.col("_slice") != UNSLICED)
        .groupBy(*keys, "_slice")
        .agg(*(aggregate.alias(name) for name, aggregate in aggregates.items()))
    )
    seed_rows = aggregate_preceding(partial_aggregates, keys, ["_slice"]).withColumn(
        "_is_row", F.lit(False)
    )
    seeded = union_by_name([sliced.withColumn("_is_row", F.lit(True)), seed_rows])
    return (
        aggregate_preceding(seeded, [*keys, "_slice"], ["_is_row", *order_by])
        .filter("_is_row")
        .drop("_slice", "_is_row")
    )


def as_of_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    left_order: Sequence[str],
    right_order: Sequence[str],
) -> DataFrame:
    """Join each left row to the latest right row with the same key at or before its time; unmatched rows get nulls.

    Each ordering is a time column followed by a tie-breaking id column. The DataFrames must share no column
    names other than the join keys. Both should be materialised.
    """

    def with_sort_keys(
        df: DataFrame, order_cols: Sequence[str], is_left: bool
    ) -> DataFrame:
        time_col, tiebreak_col = order_cols
        return df.withColumns(
            {
                "_time": F.col(time_col),
                "_is_probe": F.lit(is_left),
                "_tie": F.col(tiebreak_col),
            }
        )

    order_by = ["_time", "_is_probe", "_tie"]
    right_struct = F.struct(
        *right_order,
        *(name for name in right.columns if name not in (*keys, *right_order)),
    )
    right_events = with_sort_keys(right, right_order, is_left=False).select(
        *keys, *order_by, right_struct.alias("_fact")
    )
    events = union_by_name(
        [with_sort_keys(left, left_order, is_left=True), right_events]
    )
    matched = with_running_aggregates(
        events, keys, order_by, _fact=RunningAggregate(F.max, F.col("_fact"))
    )
    return matched.filter("_is_probe").select(*left.columns, "_fact.*")
