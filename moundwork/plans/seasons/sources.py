"""Standardise the two season sources: apply canonical column names, clean player names and convert NaN to null."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moundwork.functions.names import clean_name, name_id
from moundwork.operators.columns import (
    SourceColumn,
    require_columns,
    select_known_columns,
)

SEASON = SourceColumn("season", "int")

# Schema of the basic source, with the header aliases used in its files.
BASIC_COLUMNS = (
    SourceColumn("name", "string"),
    SourceColumn("team", "string", ("tm",)),
    SourceColumn("age", "double"),
    SourceColumn("wins", "int", ("w",)),
    SourceColumn("losses", "int", ("l",)),
    SourceColumn("era", "double"),
    SourceColumn("games", "int", ("g",)),
    SourceColumn("games_started", "int", ("gs",)),
    SourceColumn("saves", "int", ("sv",)),
    SourceColumn("innings_pitched", "double", ("ip",)),
    SourceColumn("hits_allowed", "int", ("h",)),
    SourceColumn("runs_allowed", "int", ("r",)),
    SourceColumn("earned_runs", "int", ("er",)),
    SourceColumn("home_runs_allowed", "int", ("hr",)),
    SourceColumn("walks", "int", ("bb",)),
    SourceColumn("strikeouts", "int", ("so",)),
    SourceColumn("whip", "double"),
    SourceColumn("hits_per_9", "double", ("h9", "h/9")),
    SourceColumn("hr_per_9", "double", ("hr9", "hr/9")),
    SourceColumn("bb_per_9", "double", ("bb9", "bb/9")),
    SourceColumn("k_per_9", "double", ("so9", "so/9")),
)

# Schema of the advanced source, with the header aliases used in its files and the column names in its table.
ADVANCED_COLUMNS = (
    SourceColumn("name", "string"),
    SourceColumn("team", "string"),
    SourceColumn("era", "double"),
    SourceColumn("fip", "double"),
    SourceColumn("xfip", "double"),
    SourceColumn("whip", "double"),
    SourceColumn("k_per_9", "double", ("k/9",), "k_9"),
    SourceColumn("bb_per_9", "double", ("bb/9",), "bb_9"),
    SourceColumn("hr_per_9", "double", ("hr/9",), "hr_9"),
    SourceColumn("k_percent", "double", ("k%",), "k_pct"),
    SourceColumn("bb_percent", "double", ("bb%",), "bb_pct"),
    SourceColumn("hr_percent", "double", ("hr%",), "hr_pct"),
    SourceColumn("babip", "double"),
    SourceColumn("lob_percent", "double", ("lob%",), "lob_pct"),
    SourceColumn("gb_percent", "double", ("gb%",), "gb_pct"),
    SourceColumn("fb_percent", "double", ("fb%",), "fb_pct"),
    SourceColumn("hr_fb_ratio", "double", ("hr/fb",), "hr_fb"),
)

# False on advanced rows from a file without a team column.
HAS_TEAM = SourceColumn("has_team", "boolean")


def select_basic_stats(raw_df: DataFrame) -> DataFrame:
    """Select the known basic source columns under their canonical names, leaving player names unchanged."""
    return select_known_columns(raw_df, (*BASIC_COLUMNS, SEASON))


def standardise_basic(raw_df: DataFrame) -> DataFrame:
    """Standardise the basic source and add `pitcher_id`. Missing columns are not added."""
    stats_df = select_basic_stats(raw_df)
    require_columns(stats_df, ["name", "season"], "basic source")
    return with_pitcher_id(with_clean_names(stats_df))


def standardise_advanced(raw_df: DataFrame) -> DataFrame:
    """Standardise the advanced source. Missing columns are not added."""
    stats_df = select_known_columns(raw_df, (*ADVANCED_COLUMNS, SEASON, HAS_TEAM))
    require_columns(stats_df, ["name", "season"], "advanced source")
    return with_clean_names(stats_df)


def with_clean_names(df: DataFrame) -> DataFrame:
    return df.withColumn("name", clean_name("name"))


def with_pitcher_id(df: DataFrame) -> DataFrame:
    return df.withColumn("pitcher_id", name_id(F.col("name")))
