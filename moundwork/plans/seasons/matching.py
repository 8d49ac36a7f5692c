"""Join basic rows to advanced and previous-season stats. All inputs must be standardised.

Null teams match each other, as do empty names. Duplicate join keys cause fan-out, which `audit_join` measures.
"""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moundwork.functions.numbers import total
from moundwork.operators.columns import existing_columns
from moundwork.operators.frames import alias_columns, union_by_name
from moundwork.operators.joins import left_join


def join_advanced_and_previous_stats(
    basic_df: DataFrame, advanced_df: DataFrame, seasons: Collection[int]
) -> DataFrame:
    """Enrich the basic rows for `seasons` with advanced-only columns and previous-season stats.

    The join keys are name, season and team. Team is ignored if either source lacks that column, and for advanced
    rows where `has_team` is false.
    """
    join_keys = existing_columns(basic_df, ["name", "season", "team"])
    in_seasons = F.col("season").isin(list(seasons))
    filtered_df = basic_df.filter(in_seasons)
    return left_join(
        filtered_df,
        _align_team_keys(advanced_df.filter(in_seasons), filtered_df),
        _get_previous_season_stats(basic_df, seasons),
        on=join_keys,
    )


def _align_team_keys(advanced_df: DataFrame, basic_df: DataFrame) -> DataFrame:
    """Return the advanced rows, replicating those without team data for each of the pitcher's teams in `basic_df`."""
    if "team" not in basic_df.columns:
        return advanced_df.drop("team", "has_team")

    def replicate_per_team(df: DataFrame) -> DataFrame:
        teams_df = basic_df.select(
            "name", "season", "team", F.lit(True).alias("has_played")
        ).distinct()
        return (
            left_join(df.drop("team"), teams_df, on=["name", "season"])
            .filter("has_played")
            .drop("has_played")
        )

    if "team" not in advanced_df.columns:
        return replicate_per_team(advanced_df).drop("has_team")
    if "has_team" not in advanced_df.columns:
        return advanced_df
    lacks_team = F.col("has_team").eqNullSafe(False)
    return (
        advanced_df.filter(~lacks_team)
        .unionByName(replicate_per_team(advanced_df.filter(lacks_team)))
        .drop("has_team")
    )


def _get_previous_season_stats(
    basic_df: DataFrame, seasons: Collection[int]
) -> DataFrame:
    """Return ERA and WHIP as `prev_era` and `prev_whip`, keyed by the following season."""
    lagged_cols = alias_columns(
        season=F.col("season") + 1, prev_era=F.col("era"), prev_whip=F.col("whip")
    )
    previous_df = basic_df.filter(F.col("season").isin(previous_seasons(seasons)))
    return previous_df.select(
        *existing_columns(basic_df, ["name", "team"]), *lagged_cols
    )


def previous_seasons(seasons: Collection[int]) -> list[int]:
    """Return the predecessor of every season but the earliest, whether or not that predecessor is in `seasons`."""
    return [season - 1 for season in seasons if season > min(seasons)]


def compare_to_previous_season(
    basic_df: DataFrame, seasons: Collection[int]
) -> DataFrame:
    """Return ERA and WHIP for the given seasons alongside those of the immediately preceding season."""
    current_df = basic_df.filter(F.col("season").isin(list(seasons))).select(
        "season", "name", "team", "era", "whip"
    )
    previous_df = _get_previous_season_stats(basic_df, seasons).select(
        F.lit(True).alias("has_previous"), "*"
    )
    return left_join(current_df, previous_df, on=["name", "season", "team"]).fillna(
        {"has_previous": False}
    )


def join_by_name_and_season(basic_df: DataFrame, advanced_df: DataFrame) -> DataFrame:
    """Left join basic rows to advanced rows on name and season, ignoring team, and add the match count."""
    join_keys = ["name", "season"]
    advanced_stats_df = advanced_df.select(
        *join_keys, "fip", "xfip", "k_percent", "bb_percent"
    )
    match_counts_df = advanced_stats_df.groupBy(*join_keys).agg(
        F.count("*").alias("match_count")
    )
    basic_stats_df = basic_df.select("season", "name", "team", "era", "whip")
    return left_join(
        basic_stats_df, advanced_stats_df, match_counts_df, on=join_keys
    ).fillna({"match_count": 0})


def audit_join(basic_df: DataFrame, advanced_df: DataFrame) -> DataFrame:
    """Report matched, unmatched and fan-out rows per season, using key counts instead of running the join."""
    join_keys = ["season", "name", "team"]
    sources = {"basic": basic_df, "advanced": advanced_df}
    tagged_df = union_by_name(
        df.select(*join_keys, F.lit(1).alias(name)) for name, df in sources.items()
    )
    basic_count = F.col("basic")
    advanced_count = F.col("advanced")
    key_counts_df = tagged_df.groupBy(*join_keys).agg(
        *alias_columns(basic=F.count(basic_count), advanced=F.count(advanced_count))
    )
    name_counts_df = key_counts_df.groupBy("season", "name").agg(
        *alias_columns(
            basic=F.sum(basic_count),
            advanced=F.sum(advanced_count),
            matched=total(F.when(advanced_count > 0, basic_count)),
            added=total(F.when(advanced_count > 0, basic_count * (advanced_count - 1))),
            unused=total(F.when(basic_count == 0, advanced_count)),
        )
    )
    return name_counts_df.groupBy("season").agg(
        *alias_columns(
            basic_rows=F.sum(basic_count),
            advanced_rows=F.sum(advanced_count),
            matched_rows=F.sum("matched"),
            other_team_rows=total(
                F.when(advanced_count > 0, basic_count - F.col("matched"))
            ),
            unmatched_rows=total(F.when(advanced_count == 0, basic_count)),
            added_rows=F.sum("added"),
            unused_advanced_rows=F.sum("unused"),
            blank_name_rows=total(F.when(F.col("name") == "", basic_count)),
        )
    )
