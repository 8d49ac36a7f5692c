"""Exact medians and top-N rows, without collecting an entire column or group in one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from moundwork.operators.frames import unpivot_columns, alias_columns
from moundwork.sources.scratch import materialise

FEW_VALUES = 200_000


def top_n_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], count: int
) -> DataFrame:
    """Return the first `count` rows per key, with a one-based row number in `place`.

    Spark applies the window group limit within each task before the shuffle, so large groups aren't shuffled in full.
    """
    ranked_df = df.withColumn(
        "place", F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    )
    return ranked_df.filter(F.col("place") <= count)


def exact_medians(df: DataFrame, columns: Sequence[str]) -> dict[str, float | None]:
    """Return each column's median (the mean of the middle two for an even count), or None if it has no values.

    Spark's exact percentile holds every distinct value in one task, so it is used only when cardinality is low.
    """
    counts_df = (
        unpivot_columns(df, columns)
        .filter(F.col("value").isNotNull())
        .groupBy("variable", "value")
        .count()
    )
    aggregations = alias_columns(
        median=F.percentile("value", 0.5, F.col("count")), distinct=F.count("*")
    )
    median_rows = (
        counts_df.limit(FEW_VALUES + 1).groupBy("variable").agg(*aggregations).collect()
    )
    if sum(row.distinct for row in median_rows) > FEW_VALUES:
        median_rows = _medians_by_range(counts_df).collect()
    return dict.fromkeys(columns) | {row.variable: row.median for row in median_rows}


def _medians_by_range(tallies: DataFrame) -> DataFrame:
    """Compute medians by range-partitioning the value counts and searching only partitions with a median rank."""
    df = materialise(
        tallies.repartitionByRange("variable", "value").withColumn(
            "range", F.spark_partition_id()
        )
    )
    window = Window.partitionBy("variable")
    size = F.col("size")
    count = F.col("count")
    n = F.col("n")

    def contains_median(offset: Column, row_count: Column) -> Column:
        return (offset <= F.floor(n / 2)) & (offset + row_count >= F.ceil(n / 2))

    ranges_df = (
        df.groupBy("variable", "range")
        .agg(F.sum(count).alias("size"))
        .withColumns(
            {
                "below": F.sum(size).over(window.orderBy("range")) - size,
                "n": F.sum(size).over(window),
            }
        )
        .filter(contains_median(F.col("below"), size))
    )
    rank_offset = (
        F.col("below")
        + F.sum(count).over(Window.partitionBy("variable", "range").orderBy("value"))
        - count
    )
    # Safe to broadcast: `ranges_df` has at most two rows per variable.
    candidates_df = df.join(F.broadcast(ranges_df), ["variable", "range"]).withColumn(
        "before", rank_offset
    )
    middle_values_df = candidates_df.filter(contains_median(F.col("before"), count))
    return middle_values_df.groupBy("variable").agg(
        (F.min("value") / 2 + F.max("value") / 2).alias("median")
    )
