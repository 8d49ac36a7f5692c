"""Validate the boards' pitcher pairings against the pitch feed.

A board pairs its pitchers by list position alone, so one missing or duplicate row shifts every subsequent pair.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moundwork.functions.names import clean_name
from moundwork.operators.frames import alias_columns
from moundwork.operators.joins import lookup_join
from moundwork.plans.boards import display
from moundwork.plans.pages.layout import is_real_name
from moundwork.plans.pitches.register import build_name_id_lookup
from moundwork.sources.scratch import materialise

_SIDES = ("away", "home")


def audit_pairs(
    snapshots: DataFrame, register: DataFrame, game_lines: DataFrame
) -> DataFrame:
    """Return each game of each valid snapshot with both pitcher ids and a status based on the feed for the snapshot date.

    The first matching status applies: 'unknown_pitcher' (a name has no id, or several), 'same_pitcher', 'confirmed'
    (with the lowest shared `game_id`), 'untracked' (neither pitched), 'one_sided' (only one did), otherwise 'mispaired'.
    """
    game_cols = ["snapshot_id", "game_no", "board_id", "away_pitcher", "home_pitcher"]
    board_games = display.games(
        snapshots, F.col("snapshot_time").cast("date").alias("game_date")
    )
    board_games = materialise(board_games.select(*game_cols, "game_date"))
    # Many snapshots list the same pitcher on the same date, so deduplicate to resolve each name and date once.
    pitcher_dates = board_games.select(
        F.explode(F.array("away_pitcher", "home_pitcher")).alias("listed"), "game_date"
    ).distinct()
    id_lookup = build_name_id_lookup(register).filter(
        is_real_name(F.col("name")) & F.col("pitcher").isNotNull()
    )
    resolved = materialise(
        lookup_join(
            materialise(pitcher_dates.withColumn("name", clean_name("listed"))),
            id_lookup,
            ["name"],
        ).dropna()
    )
    daily_games = game_lines.groupBy("pitcher", "game_date").agg(
        F.collect_list("game_id").alias("games")
    )
    resolved = materialise(lookup_join(resolved, daily_games, ["pitcher", "game_date"]))

    pairs = board_games
    for side in _SIDES:
        renames = {
            "listed": f"{side}_pitcher",
            "pitcher": f"{side}_id",
            "games": f"{side}_games",
        }
        side_lookup = resolved.select(*renames, "game_date").toDF(
            *renames.values(), "game_date"
        )
        pairs = lookup_join(
            pairs, side_lookup, [f"{side}_pitcher", "game_date"], keys_from=board_games
        )
    shared_game_id = F.array_min(F.array_intersect("away_games", "home_games"))
    away_untracked, home_untracked = (
        F.col(f"{side}_games").isNull() for side in _SIDES
    )
    status = (
        F.when(F.col("away_id").isNull() | F.col("home_id").isNull(), "unknown_pitcher")
        .when(F.col("away_id") == F.col("home_id"), "same_pitcher")
        .when(shared_game_id.isNotNull(), "confirmed")
        .when(away_untracked & home_untracked, "untracked")
        .when(away_untracked | home_untracked, "one_sided")
        .otherwise("mispaired")
    )
    audit_cols = alias_columns(
        status=status, game_id=F.when(status == "confirmed", shared_game_id)
    )
    return pairs.select(*game_cols, "away_id", "home_id", *audit_cols)
