"""Season jobs that run against the tables in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moundwork.plans.seasons import identity, matching, totals
from moundwork.plans.seasons.folder import TrainingFolder, season_file_name
from moundwork.plans.seasons.sources import standardise_advanced, standardise_basic
from moundwork.plans.seasons.training import count_rows_per_season, build_training_rows
from moundwork.sources.scratch import materialise, new_scratch_path
from moundwork.sources.tables import read_table, read_tables


def _load_basic(spark: SparkSession, data_dir: str) -> DataFrame:
    return standardise_basic(read_table(spark, data_dir, "season_basic"))


def _load_advanced(spark: SparkSession, data_dir: str) -> DataFrame:
    return standardise_advanced(read_table(spark, data_dir, "season_advanced"))


def season_training_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the training tables for 2021 to 2025 as CSV and read them back."""
    folder = TrainingFolder(spark, new_scratch_path(spark, "training"))
    folder.build(*read_tables(spark, data_dir, "season_basic", "season_advanced"))
    return folder.read()


def season_training_rerun(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a training folder for 2021 to 2024, rerun it for 2024 to 2026, and return its control totals."""
    folder = TrainingFolder(spark, new_scratch_path(spark, "training"))
    raw_basic_df, raw_advanced_df = read_tables(
        spark, data_dir, "season_basic", "season_advanced"
    )
    folder.build(raw_basic_df, raw_advanced_df, range(2021, 2025), run_name="first")
    folder.build(raw_basic_df, raw_advanced_df, range(2024, 2027), run_name="second")
    return folder.summary()


def training_season_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows per season that a build for 2021 to 2025 would write."""
    return count_rows_per_season(
        build_training_rows(
            *read_tables(spark, data_dir, "season_basic", "season_advanced")
        )
    )


def clean_player_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw player name with the cleaned form used as its join key."""
    return identity.count_raw_spellings(
        *read_tables(
            spark, data_dir, "season_basic", "season_advanced", "player_register"
        )
    )


def pitcher_id_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each name's six-digit ID and the number of names sharing it."""
    return identity.count_id_collisions(_load_basic(spark, data_dir))


def name_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the name spellings in both sources by the pitcher they likely refer to."""
    return identity.resolve_name_identities(
        _load_basic(spark, data_dir), _load_advanced(spark, data_dir)
    )


def season_join_without_team(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join advanced stats to basic rows on name and season only."""
    return matching.join_by_name_and_season(
        _load_basic(spark, data_dir), _load_advanced(spark, data_dir)
    )


def previous_season_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ERA and WHIP for 2021, 2023 and 2025 alongside the previous season's values."""
    return matching.compare_to_previous_season(
        _load_basic(spark, data_dir), (2021, 2023, 2025)
    )


def season_join_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the unmatched rows and fan-out per season from joining the two sources."""
    return matching.audit_join(
        _load_basic(spark, data_dir), _load_advanced(spark, data_dir)
    )


def season_team_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise records, pitchers and strikeouts per team, per season and overall."""
    return totals.team_summary(_load_basic(spark, data_dir))


def pitcher_season_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each pitcher's season totals across all teams, with cumulative career strikeouts."""
    return totals.aggregate_season_totals(_load_basic(spark, data_dir))


def season_strikeout_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each season's top ten pitchers by strikeouts per game."""
    return totals.rank_strikeout_leaders(pitcher_season_totals(spark, data_dir))
