"""Fetch a small set of wide rows, such as full pages, by preselected keys."""

from __future__ import annotations

import operator
from bisect import bisect
from datetime import date, datetime, time
from functools import reduce
from itertools import groupby, pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moundwork.functions.times import local_time
from moundwork.operators import joins
from moundwork.sources.scratch import materialise

SMALL_KEY_SET_LIMIT = 20_000

_MAX_DATE_RANGES = 64


def filter_by_keys(
    df: DataFrame, keys: DataFrame, id_col: str, timestamp_col: str
) -> DataFrame:
    """Return the rows of `df` whose `id_col` appears in `keys`, which must also include each row's `timestamp_col`.

    The scan is pruned to the dates of those timestamps, and the rows are never sorted. Up to `SMALL_KEY_SET_LIMIT`
    keys are collected to the driver, which avoids materialising them.
    """
    keys = keys.select(id_col, F.col(timestamp_col).cast("date").alias("day")).dropna()
    first_keys = keys.limit(SMALL_KEY_SET_LIMIT + 1).toArrow()
    if len(first_keys) <= SMALL_KEY_SET_LIMIT:
        keys, dates = (
            F.broadcast(df.sparkSession.createDataFrame(first_keys)),
            first_keys["day"].unique().to_pylist(),
        )
    else:
        keys = materialise(keys.distinct())
        key_count, dates = keys.agg(F.count("*"), F.collect_set("day")).first()
        keys = (
            F.broadcast(keys)
            if key_count <= joins.MAX_BROADCAST_ROWS
            else keys.hint("shuffle_hash")
        )
    ranges = (
        map(datetime.combine, bounds, (time.min, time.max))
        for bounds in _covering_date_ranges(sorted(dates))
    )
    date_filters = (
        F.col(timestamp_col).between(*map(local_time, bounds)) for bounds in ranges
    )
    return df.filter(reduce(operator.or_, date_filters, F.lit(False))).join(
        keys, id_col, "left_semi"
    )


def _covering_date_ranges(dates: list[date]) -> list[tuple[date, date]]:
    """Return a bounded number of ranges covering the sorted dates, split at the largest gaps."""
    gaps = sorted(
        (later - earlier, later)
        for earlier, later in pairwise(dates)
        if (later - earlier).days > 1
    )
    range_starts = sorted(later for _, later in gaps[-_MAX_DATE_RANGES:])
    groups = (
        list(group)
        for _, group in groupby(dates, key=lambda day: bisect(range_starts, day))
    )
    return [(group[0], group[-1]) for group in groups]
