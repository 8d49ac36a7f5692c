"""Build the training tables: basic rows enriched with advanced stats, previous-season stats and derived rates."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moundwork.functions.numbers import guarded_ratio, per_nine_innings
from moundwork.operators.columns import existing_columns, require_columns
from moundwork.operators.frames import union_by_name
from moundwork.plans.seasons.matching import (
    previous_seasons,
    join_advanced_and_previous_stats,
)
from moundwork.plans.seasons.sources import standardise_advanced, standardise_basic

DEFAULT_SEASONS = (2021, 2022, 2023, 2024, 2025)
DEFAULT_YEARS_EXPERIENCE = 18.0

# Maps each derived rate to its formula and input columns.
DERIVED_RATES = {
    "strikeout_rate": (guarded_ratio, "strikeouts", "innings_pitched"),
    "walk_rate": (guarded_ratio, "walks", "innings_pitched"),
    "k_bb_ratio": (guarded_ratio, "strikeouts", "walks"),
    "hits_per_9": (per_nine_innings, "hits_allowed", "innings_pitched"),
    "runs_per_9": (per_nine_innings, "runs_allowed", "innings_pitched"),
}


def build_training_rows(
    raw_basic_df: DataFrame,
    raw_advanced_df: DataFrame | None,
    seasons: Collection[int] = DEFAULT_SEASONS,
) -> DataFrame:
    """Build the training rows for the given seasons.

    Missing stats are filled with 0. They stay null only when their source has no rows for the entire season,
    which includes the previous-season stats of the earliest season. `years_experience` is season
    minus age, so it is effectively a birth year.
    """
    basic_df = standardise_basic(raw_basic_df)
    require_columns(basic_df, ["age", "era", "whip"], "basic source")
    empty_df = basic_df.select("name", "season").limit(0)
    advanced_df = (
        empty_df if raw_advanced_df is None else standardise_advanced(raw_advanced_df)
    )
    joined_df = join_advanced_and_previous_stats(basic_df, advanced_df, seasons)
    filled_df = _with_derived_columns(joined_df).fillna(0).fillna("0")

    basic_seasons, advanced_seasons = _collect_available_seasons(basic_df, advanced_df)
    has_advanced = F.col("season").isin(advanced_seasons)
    has_previous = (F.col("season") - 1).isin(
        list(set(basic_seasons) & set(previous_seasons(seasons)))
    )
    availability = {
        name: has_advanced for name in joined_df.drop(*basic_df.columns).columns
    }
    availability |= {"prev_era": has_previous, "prev_whip": has_previous}
    return filled_df.withColumns(
        {
            name: F.when(condition, F.col(name))
            for name, condition in availability.items()
        }
    )


def count_rows_per_season(df: DataFrame) -> DataFrame:
    return df.groupBy("season").agg(F.count("*").alias("row_count"))


def _collect_available_seasons(*source_dfs: DataFrame) -> list[list[int]]:
    seasons_df = union_by_name(
        df.select(F.col("season").alias(f"in_{i}")) for i, df in enumerate(source_dfs)
    )
    return list(seasons_df.agg(*map(F.collect_set, seasons_df.columns)).first())


def _with_derived_columns(df: DataFrame) -> DataFrame:
    rates = {
        name: formula(*map(F.col, input_cols))
        for name, (formula, *input_cols) in DERIVED_RATES.items()
        if existing_columns(df, input_cols) == input_cols
    }
    experience = F.coalesce(
        F.col("season") - F.col("age"), F.lit(DEFAULT_YEARS_EXPERIENCE)
    )
    return df.withColumns(
        {**rates, "season_year": F.col("season"), "years_experience": experience}
    )
