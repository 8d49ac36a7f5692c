"""Aggregate the standardised basic source by team and by pitcher."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from moundwork.functions.numbers import innings_to_outs, total
from moundwork.operators.frames import alias_columns, union_by_name
from moundwork.operators.ranks import top_n_per_key

MAX_INNINGS = 10_000


def team_summary(basic_df: DataFrame) -> DataFrame:
    """Summarise records, distinct pitchers and strikeouts per team and season, per season, and overall.

    Strikeouts and games are summed only over rows where both are non-null.
    """
    is_complete = F.col("strikeouts").isNotNull() & F.col("games").isNotNull()
    pitcher_totals_df = basic_df.groupBy("season", "team", "name").agg(
        *alias_columns(
            records=F.count("*"),
            strikeouts=F.sum(F.when(is_complete, F.col("strikeouts"))),
            games=F.sum(F.when(is_complete, F.col("games"))),
        )
    )
    aggs = alias_columns(
        records=total("records"),
        pitchers=F.count_distinct(F.nullif("name", F.lit(""))),
        strikeouts=total("strikeouts"),
        games=total("games"),
        strikeouts_per_game=F.try_divide(F.sum("strikeouts"), F.sum("games")),
    )
    # Unlike a rollup, this produces the grand total row even for empty input.
    levels = {"team": ["season", "team"], "season": ["season"], "all": []}
    return union_by_name(
        pitcher_totals_df.groupBy(*keys)
        .agg(*aggs)
        .select(F.lit(level).alias("level"), "*")
        for level, keys in levels.items()
    )


def aggregate_season_totals(basic_df: DataFrame) -> DataFrame:
    """Aggregate to one row per named pitcher and season across all teams, with innings converted to outs.

    Rows for the same team are deduplicated by keeping the one with the most games, then outs, and so on. Null stats are 0.
    """
    innings = F.col("innings_pitched")
    stat_cols = ["games", "outs", "strikeouts", "earned_runs", "hits_allowed", "walks"]
    deduplicated_df = (
        basic_df.withColumn(
            "outs", innings_to_outs(F.when(innings.between(0, MAX_INNINGS), innings))
        )
        .fillna(0, stat_cols)
        .groupBy("name", "season", "team")
        # A filter directly on the name would be pushed down to the scan and clean every name a second time.
        .agg(F.max(F.when(F.col("name") != "", F.struct(*stat_cols))).alias("fullest"))
        .filter(F.col("fullest").isNotNull())
        .select("name", "season", "fullest.*")
    )
    total_outs = F.sum("outs")
    totals_df = deduplicated_df.groupBy("name", "season").agg(
        *alias_columns(
            teams=F.count("*").cast("int"),
            games=F.sum("games"),
            outs=total_outs,
            strikeouts=F.sum("strikeouts"),
            era=F.try_divide(27 * F.sum("earned_runs"), total_outs),
            whip=F.try_divide(3 * (F.sum("hits_allowed") + F.sum("walks")), total_outs),
            strikeouts_per_game=F.try_divide(F.sum("strikeouts"), F.sum("games")),
        )
    )
    career_window = Window.partitionBy("name").orderBy("season")
    return totals_df.withColumn(
        "career_strikeouts", F.sum("strikeouts").over(career_window)
    )


def rank_strikeout_leaders(
    totals_df: DataFrame, top_n: int = 10, min_games: int = 10
) -> DataFrame:
    """Return each season's top pitchers by strikeouts per game, given the output of `aggregate_season_totals`."""
    sort_order = [F.desc("strikeouts_per_game"), F.desc("strikeouts"), "name"]
    leaders_df = top_n_per_key(
        totals_df.filter(F.col("games") >= min_games), ["season"], sort_order, top_n
    )
    return leaders_df.select(
        "season", "place", "name", "games", "strikeouts", "strikeouts_per_game"
    )
