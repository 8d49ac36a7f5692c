"""Null-safe joins that handle data skew by salting hot keys."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moundwork.operators.frames import shuffle_partitions, union_by_name

ROWS_PER_SALT = 50_000
MAX_BROADCAST_ROWS = 1_000_000

# Any key ranked below this limit by frequency holds under 0.01% of the rows, and is left to
# adaptive query execution.
_MAX_HOT_KEYS = 10_000
_SAMPLED_ROWS_PER_SALT = 50


def left_join(left: DataFrame, *right_dfs: DataFrame, on: Sequence[str]) -> DataFrame:
    """Null-safe left join with each of `right_dfs` in order, keeping the first of any same-named columns.

    A key that is skewed in any input is salted across several tasks. Detecting hot keys takes one extra pass
    over the key columns, and all the joins share one shuffle of `left`.
    """
    sides = {"left": left} | {
        f"right{index}": right for index, right in enumerate(right_dfs)
    }
    return _salted_left_join(sides, on, may_be_hot=sides)


def lookup_join(
    rows: DataFrame,
    table: DataFrame,
    on: Sequence[str],
    keys_from: DataFrame | None = None,
) -> DataFrame:
    """Like `left_join`, but `table` has one row per key and is therefore excluded from hot key detection.

    If `rows` is expensive to compute, pass a DataFrame with the same hot keys as `keys_from` to scan that instead.
    """
    keys_df = rows if keys_from is None else keys_from
    return _salted_left_join(
        {"left": rows, "right": table}, on, may_be_hot={"left": keys_df}
    )


def broadcast_if_small(narrow_df: DataFrame, row_count: int) -> DataFrame:
    """Add a broadcast hint if `row_count` is within the limit. Assumes only a few fixed-width columns."""
    return F.broadcast(narrow_df) if row_count <= MAX_BROADCAST_ROWS else narrow_df


class ReusableLookupJoin:
    """Context manager for repeatedly joining the same materialised rows to narrow tables that are unique on `key`.

    If there are too many keys to broadcast, the rows are salted, shuffled and sorted once and then persisted,
    so that each join shuffles only the lookup table. Joins are null-safe.
    """

    def __init__(self, rows: DataFrame, key: str, key_count: int):
        self._key = key
        self._rows = rows.withColumn("_key", F.struct(key))
        self._hot = None
        if key_count > MAX_BROADCAST_ROWS:
            self._hot = _find_hot_keys({"left": rows}, [key])
            self._rows = (
                self._salted(rows, "left")
                .repartition("_key")
                .sortWithinPartitions("_key")
                .persist()
            )

    def join(self, table: DataFrame) -> DataFrame:
        if self._hot is None:
            lookup_df = F.broadcast(table.withColumn("_key", F.struct(self._key)))
        else:
            lookup_df = self._salted(table, "right").hint("merge")
        return self._rows.join(lookup_df.drop(self._key), "_key").drop("_key")

    def _salted(self, rows: DataFrame, side: str) -> DataFrame:
        salted_df = _with_salts(rows, side, ["left"], self._hot, [self._key])
        return salted_df.withColumn("_key", F.struct(self._key, "_left_salt")).drop(
            "_left_salt", "_left_salts"
        )

    def __enter__(self) -> ReusableLookupJoin:
        return self

    def __exit__(self, *_) -> None:
        self._rows.unpersist()


def _salted_left_join(
    sides: Mapping[str, DataFrame],
    keys: Sequence[str],
    may_be_hot: Mapping[str, DataFrame],
) -> DataFrame:
    """Left join, spreading each side's hot key rows over its own salts and replicating them to the other sides'."""
    typed_keys = {
        name: F.col(name).cast(sides["left"].schema[name].dataType) for name in keys
    }
    sides = {side: df.withColumns(typed_keys) for side, df in sides.items()}
    hot_keys = _find_hot_keys(
        {side: df.withColumns(typed_keys) for side, df in may_be_hot.items()}, keys
    )
    salted_sides = [
        side
        for side in may_be_hot
        if any(count > 1 for count in hot_keys[f"_{side}_salts"].to_pylist())
    ]
    if salted_sides:
        sides = {
            side: _with_salts(df, side, salted_sides, hot_keys, keys)
            for side, df in sides.items()
        }

    salt_cols = [f"_{side}_salt" for side in salted_sides]
    salted_keys = [*keys, *salt_cols]
    joined = sides.pop("left")
    for side, right in sides.items():
        if side in salted_sides:
            # Force a sort-merge join: replicas compress so well that Spark may broadcast them, defeating the salting.
            joined = _null_safe_left_join(
                joined,
                right.withColumn("_found", F.lit(True)).hint("merge"),
                salted_keys,
            )
            # A row replicated for this side is guaranteed to have a match, so its unmatched replicas can be dropped.
            joined = joined.filter(
                (F.col(f"_{side}_salts") == 1) | F.col("_found")
            ).drop("_found")
        else:
            joined = _null_safe_left_join(joined, right, salted_keys)
    return joined.drop(*salt_cols, *(f"_{side}_salts" for side in may_be_hot))


def _null_safe_left_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> DataFrame:
    key_aliases = {name: f"_partner_{name}" for name in keys}
    renamed_right = right.withColumnsRenamed(key_aliases).drop(*left.columns)
    conditions = [
        F.col(name).eqNullSafe(F.col(alias)) for name, alias in key_aliases.items()
    ]
    return left.join(renamed_right, conditions, "left").drop(*key_aliases.values())


def _find_hot_keys(sides: Mapping[str, DataFrame], keys: Sequence[str]) -> pa.Table:
    """Return the most frequent keys and their salt count for each side.

    The counts are estimated from a sample. They affect only partitioning, never the join result.
    """
    fraction = min(1.0, _SAMPLED_ROWS_PER_SALT / ROWS_PER_SALT)
    # Unlike `sample`, this filter is applied before the keys are computed.
    sampled_df = union_by_name(
        df.filter(F.rand() < fraction).select(*keys, F.lit(side).alias("_side"))
        for side, df in sides.items()
    )
    max_salts = F.lit(4 * shuffle_partitions(sampled_df))
    estimates = {
        f"_{side}_salts": F.count_if(F.col("_side") == side) / fraction / ROWS_PER_SALT
        for side in sides
    }
    estimates_df = sampled_df.groupBy(*keys).agg(
        *(estimate.alias(name) for name, estimate in estimates.items())
    )
    skew = F.array_max(F.array(*estimates))
    hot_keys_df = (
        estimates_df.filter(skew > 1).orderBy(skew.desc()).limit(_MAX_HOT_KEYS)
    )
    salt_counts = {
        name: F.least(F.greatest(F.ceil(name), F.lit(1)), max_salts).cast("int")
        for name in estimates
    }
    return hot_keys_df.withColumns(salt_counts).toArrow()


def _with_salts(
    rows: DataFrame,
    own_side: str,
    sides: Sequence[str],
    hot_keys: pa.Table,
    keys: Sequence[str],
) -> DataFrame:
    # Unlike a random number, a hash is stable across task retries. The partition ID distinguishes
    # duplicate rows.
    row_hash = F.hash(
        *(name for name, dtype in rows.dtypes if "map<" not in dtype),
        F.spark_partition_id(),
    )
    # Safe to broadcast: `hot_keys` has at most _MAX_HOT_KEYS rows.
    rows = _null_safe_left_join(
        rows, F.broadcast(rows.sparkSession.createDataFrame(hot_keys)), keys
    )
    for side in sides:
        salt_count = F.coalesce(f"_{side}_salts", F.lit(1))
        salt = (
            F.pmod(row_hash, salt_count)
            if side == own_side
            else F.explode(F.sequence(F.lit(0), salt_count - 1))
        )
        rows = rows.withColumns({f"_{side}_salts": salt_count, f"_{side}_salt": salt})
    return rows
