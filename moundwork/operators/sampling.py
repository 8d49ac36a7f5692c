"""Deterministic sampling that depends only on the data and a seed, not on partitioning, row order or retries."""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moundwork.operators.frames import shuffle_partitions

_BITS_PER_PASS = 12
_COPIES_PER_CHUNK = 1_000
_SINGLE_PARTITION_ROWS = 1_500
_MAX_ROWS_PER_PARTITION = 250_000


def with_random_key(df: DataFrame, seed: int) -> DataFrame:
    """Add `lot`, a uniformly distributed 64-bit random key. Duplicate rows each get their own key."""
    columns = df.columns
    counts_df = df.groupBy(*columns).agg(F.count("*").alias("_copies"))
    # Explode heavily duplicated rows in chunks to spread the work across tasks.
    chunks_df = counts_df.withColumn(
        "_first", F.explode(F.sequence(F.lit(1), "_copies", F.lit(_COPIES_PER_CHUNK)))
    )
    chunks_df = chunks_df.repartition(shuffle_partitions(df), *columns, "_first")
    chunk_end = F.least(F.col("_first") + (_COPIES_PER_CHUNK - 1), "_copies")
    exploded_df = chunks_df.withColumn(
        "_copy", F.explode(F.sequence("_first", chunk_end))
    )
    # xxhash64 skips nulls, so also hash a null indicator for each column.
    random_key = F.xxhash64(
        F.lit(seed), "_copy", *columns, *(F.isnull(name) for name in columns)
    )
    return exploded_df.select(*columns, random_key.alias("lot"))


def fraction_to_count(row_count: int, fraction: float) -> int:
    """Return `fraction` of `row_count`, rounded up, without floating-point error."""
    return math.ceil(Fraction(str(fraction)) * row_count)


def flag_lowest_random_keys(df: DataFrame, count: int, flag_col: str) -> DataFrame:
    """Add the boolean column `flag_col`, true for exactly the `count` rows with the lowest random keys (`lot`)."""
    return df.withColumn(flag_col, _is_among_lowest(df, count))


def with_folds(df: DataFrame, n_folds: int) -> DataFrame:
    """Add a zero-based `fold` column, assigned by random key (`lot`). Fold sizes differ by at most one."""
    row_count = df.count()
    past_cutoffs = (
        ~_is_among_lowest(df, math.ceil(Fraction(row_count * fold, n_folds)))
        for fold in range(1, n_folds)
    )
    return df.withColumn(
        "fold", sum((flag.cast("int") for flag in past_cutoffs), F.lit(0))
    )


def _is_among_lowest(df: DataFrame, count: int) -> Column:
    return F.col("lot") <= _random_key_at_rank(df, count) if count else F.lit(False)


def _random_key_at_rank(
    df: DataFrame, rank: int, shift: int = 64 - _BITS_PER_PASS
) -> int:
    """Find the key at `rank` by radix selection, avoiding a sort. Each pass narrows the search to a longer prefix."""
    prefix = F.shiftright("lot", shift)
    for bucket, bucket_size, max_key in sorted(
        df.groupBy(prefix).agg(F.count("*"), F.max("lot")).collect()
    ):
        if rank < bucket_size and shift > 0:
            return _random_key_at_rank(
                df.filter(prefix == bucket), rank, max(0, shift - _BITS_PER_PASS)
            )
        if rank <= bucket_size:
            return max_key
        rank -= bucket_size
    raise ValueError("More rows were asked for than there are.")


def sample_rows(df: DataFrame, count: int, seed: int) -> DataFrame:
    """Sample `count` rows, rehashing the random key (`lot`) so that the sample is independent of key order."""
    return df.orderBy(F.xxhash64(F.lit(seed), "lot")).limit(count)


def repartition_deterministically(df: DataFrame, key: str, row_count: int) -> DataFrame:
    """Repartition and sort by a unique key so that the layout is identical on every cluster.

    Spark ML seeds its sampling per partition, so a fit is reproducible only if the partitioning is. Each partition
    also sends a full set of statistics per pass, so the partition count grows slowly until the size limit is reached.
    """
    partitions = math.ceil(
        max(
            row_count / _MAX_ROWS_PER_PARTITION,
            math.sqrt(row_count / _SINGLE_PARTITION_ROWS),
            1,
        )
    )
    return df.repartition(partitions, key).sortWithinPartitions(key)
