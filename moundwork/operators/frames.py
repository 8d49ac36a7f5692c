"""General-purpose DataFrame helpers for building query plans."""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROWS_PER_TASK = 400_000

_MIN_ROWS_PER_TASK = 20_000
_SMALL_SPLIT_BYTES = 2 * 1024**2


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def estimate_task_count(df: DataFrame) -> int:
    """Count the rows and return the number of tasks needed for at most about `ROWS_PER_TASK` rows each.

    Spark sizes tasks by compressed bytes or by a fixed setting, neither of which bounds their memory usage.
    """
    row_count = df.count()
    cores = df.sparkSession.sparkContext.defaultParallelism
    return max(
        2,
        min(cores, row_count // _MIN_ROWS_PER_TASK),
        math.ceil(row_count / ROWS_PER_TASK),
    )


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition to one partition per core if the input is too small for Spark to split that finely.

    A small file of highly compressed text can still be expensive to parse. Larger inputs are returned unchanged.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    # Use plan statistics, because getting the partition count would execute the DataFrame's shuffles.
    estimated_bytes = int(
        str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
    )
    return df.repartition(cores) if estimated_bytes < cores * _SMALL_SPLIT_BYTES else df


def compute_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns so that each is evaluated only once per row.

    Spark inlines an ordinary column's expression into the filters and lambdas that reference it. Generator
    output is never inlined, so the columns are wrapped in a single-row generator.
    """
    return df.select("*", F.inline(F.array(F.struct(*alias_columns(**columns)))))


def alias_columns(**columns: Column) -> list[Column]:
    """Alias each column to its keyword argument name."""
    return [column.alias(name) for name, column in columns.items()]


def unpivot_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Unpivot `columns` into (variable, value) rows."""
    return df.unpivot([], list(columns), "variable", "value")


def summarise_columns(
    df: DataFrame,
    columns: Sequence[str],
    *aggregations: Column,
    beside: Sequence[str] = (),
) -> DataFrame:
    """Unpivot numeric columns and aggregate `value`, returning one row per `variable` even for empty input.

    Each variable gets one placeholder row with a null value, so the aggregations must ignore nulls. They may
    also reference the columns in `beside`, which are null in that row.
    """
    numeric_df = df.select(*beside, *(F.col(name).cast("double") for name in columns))
    unpivoted_df = numeric_df.unpivot(list(beside), list(columns), "variable", "value")
    placeholders_df = df.sparkSession.range(0, 1, 1, 1).select(
        F.explode(F.lit(list(columns))).alias("variable")
    )
    return (
        union_by_name([unpivoted_df, placeholders_df])
        .groupBy("variable")
        .agg(*aggregations)
    )
