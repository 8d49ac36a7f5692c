"""Entry points for the pitch feed jobs, which read their input tables from a data directory."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from moundwork.plans.pitches import arsenal, games, monitoring, ratings, rollup, styles
from moundwork.plans.pitches.feed import PitchStore
from moundwork.plans.seasons.queries import pitcher_season_totals
from moundwork.sources.scratch import new_scratch_path
from moundwork.sources.tables import split_into_loads, read_table


def _load_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "pitch_events")


def pitcher_pitch_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one profile per pitcher for April 2024 to September 2025."""
    return rollup.build_pitcher_profiles(
        _load_feed(spark, data_dir), date(2024, 4, 1), date(2025, 9, 30)
    )


def pitch_rollup_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one profile per pitcher incrementally from three loads of the feed."""
    store = rollup.RollupStore(spark, new_scratch_path(spark, "rollup"), period="year")
    for load_id, batch in split_into_loads(
        _load_feed(spark, data_dir),
        "loaded_at",
        datetime(2025, 1, 1),
        datetime(2025, 7, 3),
    ):
        store.merge(batch, load_id)
    return store.profiles()


def pitch_feed_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert two loads of the feed into a stored table and return the latest version of each pitch."""
    store = PitchStore(spark, new_scratch_path(spark, "pitches"), period="month")
    for load_id, batch in split_into_loads(
        _load_feed(spark, data_dir), "loaded_at", datetime(2025, 7, 3)
    ):
        store.merge(batch, load_id)
    return store.read()


def pitcher_game_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pitches, batters faced, strikeouts and walks per pitcher and game."""
    game_lines = games.aggregate_game_lines(_load_feed(spark, data_dir))
    return games.with_register_names(
        game_lines, read_table(spark, data_dir, "player_register")
    )


def pitcher_recent_form(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each pitcher's recent form and rest days before each game."""
    return games.compute_recent_form(
        games.aggregate_game_lines(_load_feed(spark, data_dir))
    )


def pitch_mix_by_season(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute usage, speed and spin per pitcher, season and pitch type."""
    return arsenal.compute_pitch_mix(_load_feed(spark, data_dir))


def season_stats_with_tracking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich season statistics with speed and spin from the pitch feed."""
    register = read_table(spark, data_dir, "player_register")
    return arsenal.with_tracking(
        pitcher_season_totals(spark, data_dir), _load_feed(spark, data_dir), register
    )


def approx_speed_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate release speed quantiles per season and pitch type."""
    return monitoring.estimate_speed_quantiles(_load_feed(spark, data_dir))


def approx_feed_distincts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct pitchers, games pitched and matchups per month and overall."""
    return monitoring.estimate_distinct_counts(_load_feed(spark, data_dir))


def heavy_pitchers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pitcher ids that account for more than 0.5% of a month's rows."""
    return monitoring.find_heavy_hitter_ids(_load_feed(spark, data_dir))


def feed_delivery_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count late-arriving, duplicate and corrected pitches per month."""
    return monitoring.compute_delivery_metrics(_load_feed(spark, data_dir))


def similar_pitchers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each pitcher's five nearest neighbours by speed and spin."""
    return styles.find_similar_pitchers(pitcher_pitch_rollup(spark, data_dir))


def pitcher_style_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster pitchers into six styles by speed and spin."""
    return styles.cluster_pitcher_styles(pitcher_pitch_rollup(spark, data_dir))


def opponent_adjusted_strikeout_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each pitcher's strikeout rate, adjusted for the batters faced."""
    return ratings.compute_adjusted_strikeout_rates(_load_feed(spark, data_dir))
