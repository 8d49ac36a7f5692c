"""Season-level pitch arsenal metrics, computed from deduplicated pitches with a non-null pitcher and pitch type."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from moundwork.operators.frames import alias_columns
from moundwork.plans.pitches.feed import (
    repartition_by_at_bat,
    deduplicate_pitches,
    with_flags,
)
from moundwork.plans.pitches.register import build_name_id_lookup


def _get_classified_pitches(feed: DataFrame) -> DataFrame:
    pitches = deduplicate_pitches(with_flags(feed)).filter(
        F.col("pitcher").isNotNull() & F.col("is_typed")
    )
    return pitches.withColumn("season", F.year("game_date"))


def compute_pitch_mix(feed: DataFrame) -> DataFrame:
    """Compute usage, speed and spin per pitcher, season and pitch type, with the previous season's mean speed."""
    pitch_mix = (
        _get_classified_pitches(repartition_by_at_bat(feed))
        .groupBy("pitcher", "season", "pitch_type")
        .agg(
            *alias_columns(
                pitches=F.count("*"),
                to_left=F.count_if(F.col("stand") == "L"),
                to_right=F.count_if(F.col("stand") == "R"),
                mean_speed=F.avg("release_speed"),
                mean_spin=F.avg("release_spin_rate"),
            )
        )
        # Each pitcher now has only one row per pitch type and season, and both windows reuse this shuffle.
        .repartition("pitcher")
    )
    prev_season_window = (
        Window.partitionBy("pitcher", "pitch_type")
        .orderBy("season")
        .rangeBetween(-1, -1)
    )
    return pitch_mix.select(
        "pitcher",
        "season",
        "pitch_type",
        "pitches",
        (
            F.col("pitches")
            / F.sum("pitches").over(Window.partitionBy("pitcher", "season"))
        ).alias("usage_share"),
        "to_left",
        "to_right",
        "mean_speed",
        "mean_spin",
        F.max("mean_speed").over(prev_season_window).alias("prev_mean_speed"),
    )


def with_tracking(
    season_totals: DataFrame, feed: DataFrame, register: DataFrame
) -> DataFrame:
    """Enrich season totals with that season's speed and spin, for names that map to exactly one register id."""
    tracking_stats = (
        _get_classified_pitches(feed)
        .groupBy("pitcher", "season")
        .agg(
            *alias_columns(
                total_pitches=F.count("*"),
                games_pitched=F.count_distinct("game_date"),
                mean_speed=F.avg("release_speed"),
                max_speed=F.max("release_speed"),
                mean_spin=F.avg("release_spin_rate"),
            )
        )
    )
    id_lookup = build_name_id_lookup(register)
    # Join on name rather than id to avoid skew: rows with a null id would all hash to the same partition.
    tracking_by_name = tracking_stats.join(
        id_lookup.select("name", "pitcher"), "pitcher"
    ).drop("pitcher")
    return (
        season_totals.select("name", "season", "strikeouts_per_game")
        .join(id_lookup, "name", "left")
        .join(tracking_by_name, ["name", "season"], "left")
        .fillna(0, ["register_matches", "total_pitches", "games_pitched"])
    )
