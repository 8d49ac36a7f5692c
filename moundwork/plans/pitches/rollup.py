"""Aggregate the pitch feed into one profile per pitcher, including duplicate and correction rows.

The feed is first reduced to partial aggregates (tallies) in a single scan without a sort. Each pitcher has one row per
game date, with sums and the first non-null throwing hand, and one row per value of each label column, with a count.
Partial aggregates can be merged across loads and fully determine a profile, so batch and incremental rollups share code.
"""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from moundwork.functions.names import placeholder_name
from moundwork.functions.numbers import total
from moundwork.functions.times import local_time
from moundwork.operators.columns import nans_to_null, existing_columns, require_columns
from moundwork.operators.frames import alias_columns
from moundwork.sources.stored import DEFAULT_BUCKETS, PartitionLayout, Load, StoredTable

# Categorical columns whose mode is reported, mapped to the default used when all values are null.
LABEL_DEFAULTS = {"pitch_name": "Unknown", "zone": 0, "stand": "R"}

# Aggregate functions for merging partial results. Measures not listed here are summed.
_MERGE_AGGREGATES = {"max_speed": F.max, "first_hand": F.min}


def build_pitcher_profiles(feed_df: DataFrame, start: date, end: date) -> DataFrame:
    """Build profiles for games from `start` to `end` inclusive, omitting measures whose source column is missing."""
    return _finalise_profiles(
        _compute_partial_aggregates(
            feed_df.filter(F.col("game_date").between(str(start), str(end)))
        )
    )


class RollupStore:
    """Incremental store of the partial aggregates from all loads.

    Each load writes only its own aggregates. Per-date aggregates are partitioned by day, month or year. Label counts
    don't grow over time, so they are hash-bucketed by pitcher.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        period: str = "day",
        buckets: int = DEFAULT_BUCKETS,
    ):
        layout = PartitionLayout.by_period("game_date", period).otherwise(
            PartitionLayout.by_hash("pitcher", buckets=buckets)
        )
        self.table = StoredTable(spark, path, layout, combine=_add_up)

    def merge(self, feed_df: DataFrame, load_id: Load) -> None:
        """Append one load without reading earlier ones. Loads that were already applied are skipped."""
        self.table.append(_compute_partial_aggregates(feed_df), load_id)

    def profiles(self) -> DataFrame:
        return _finalise_profiles(self.table.read())


def _compute_partial_aggregates(feed_df: DataFrame) -> DataFrame:
    require_columns(feed_df, ["pitcher", "pitch_type", "game_date"], "pitch feed")
    valid_df = nans_to_null(feed_df).filter(
        F.col("pitcher").isNotNull() & F.col("pitch_type").isNotNull()
    )
    speed_col = "release_speed"
    spin_col = "release_spin_rate"
    optional_aggs = {
        speed_col: {
            "speed_sum": F.sum(speed_col),
            "speed_count": F.count(speed_col),
            "max_speed": F.max(speed_col),
        },
        spin_col: {"spin_sum": F.sum(spin_col), "spin_count": F.count(spin_col)},
        "balls": {"balls": F.sum("balls")},
        "strikes": {"strikes": F.sum("strikes")},
    }
    aggs = {"uses": F.count("*"), "pitches": F.count("game_date")}
    for name in existing_columns(valid_df, optional_aggs):
        aggs |= optional_aggs[name]
    game_cols = existing_columns(valid_df, ["game_date", "game_id", "p_throws"])
    label_cols = existing_columns(valid_df, LABEL_DEFAULTS)
    game_exprs = {
        name: F.col(name)
        for name in [*game_cols, *existing_columns(valid_df, optional_aggs)]
    }
    if "p_throws" in game_cols:
        game_exprs["place"] = _pitch_order_key(valid_df)
        first_pitch = F.struct(
            *game_cols[:-1], F.min("place").alias("place"), "p_throws"
        )
        aggs["first_hand"] = F.when(F.col("p_throws").isNotNull(), first_pitch)

    # Explode each row into one for its game and one per label. Unlike grouping sets, only the game row carries measures.
    projections = [game_exprs, *({label: F.col(label)} for label in label_cols)]
    masked_cols = {
        name: F.when(F.col("kind") == i, expr)
        for i, exprs in enumerate(projections)
        for name, expr in exprs.items()
    }
    exploded_df = valid_df.withColumn(
        "kind", F.explode(F.lit(list(range(len(projections)))))
    ).withColumns(masked_cols)
    return _add_up(
        exploded_df.groupBy("pitcher", *game_cols, *label_cols)
        .agg(*alias_columns(**aggs))
        .drop("game_id", "p_throws")
    )


def _pitch_order_key(df: DataFrame) -> Column:
    """Encode at-bat, pitch number and load time as one numeric sort key. Using min on a struct would require a sort."""
    at_bat, pitch = (
        F.col(name) if name in df.columns else F.lit(0)
        for name in ("at_bat_number", "pitch_number")
    )
    order_key = at_bat.cast("long") * 2**32 + (pitch.cast("long") + 2**31)
    if "loaded_at" not in df.columns:
        return order_key
    load_seconds = (F.col("loaded_at") - local_time(datetime.min)).cast("decimal(18,6)")
    return (order_key.cast("decimal(19,0)") * 10**12).cast(
        "decimal(31,0)"
    ) + load_seconds


def _add_up(tallies: DataFrame) -> DataFrame:
    group_keys = existing_columns(tallies, ["pitcher", "game_date", *LABEL_DEFAULTS])
    aggs = [
        _MERGE_AGGREGATES.get(name, F.sum)(name).alias(name)
        for name in tallies.columns
        if name not in group_keys
    ]
    return tallies.groupBy(*group_keys).agg(*aggs)


def _most_frequent(label_col: str) -> Column:
    """Return the mode of a label column, breaking ties by the lowest value."""
    sort_key = F.when(F.col(label_col).isNotNull(), F.struct(-F.col("uses"), label_col))
    return F.coalesce(
        F.min(sort_key)[label_col], F.lit(LABEL_DEFAULTS[label_col])
    ).alias(f"top_{label_col}")


def _finalise_profiles(tallies: DataFrame) -> DataFrame:
    optional_aggs = {
        "speed_sum": F.try_divide(F.sum("speed_sum"), F.sum("speed_count")).alias(
            "mean_speed"
        ),
        "max_speed": F.max("max_speed").alias("max_speed"),
        "spin_sum": F.try_divide(F.sum("spin_sum"), F.sum("spin_count")).alias(
            "mean_spin"
        ),
        "pitch_name": _most_frequent("pitch_name"),
        "zone": _most_frequent("zone"),
        "first_hand": F.min("first_hand")["p_throws"].alias("p_throws"),
        "stand": _most_frequent("stand"),
        "balls": total("balls").alias("balls"),
        "strikes": total("strikes").alias("strikes"),
    }
    return tallies.groupBy(F.col("pitcher").alias("pitcher_id")).agg(
        placeholder_name(F.col("pitcher")).alias("pitcher_name"),
        F.sum("pitches").alias("total_pitches"),
        F.count("game_date").alias("games_pitched"),
        *(optional_aggs[name] for name in existing_columns(tallies, optional_aggs)),
    )
