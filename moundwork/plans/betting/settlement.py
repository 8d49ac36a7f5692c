"""Linking the boards' pitchers to the tracking feed, and settling their lines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moundwork.functions.names import clean_name
from moundwork.functions.numbers import label_comparison
from moundwork.operators.frames import compute_once, alias_columns
from moundwork.operators.joins import lookup_join
from moundwork.operators.ranks import top_n_per_key
from moundwork.operators.spellings import fuzzy_join
from moundwork.plans.pages.layout import is_real_name
from moundwork.plans.pitches.register import build_name_id_lookup, register_names
from moundwork.sources.scratch import materialise


def settle_lines(lines: DataFrame, register: DataFrame, games: DataFrame) -> DataFrame:
    """Add `pitcher_id`, the pitcher's first `game_id` of the day, its `strikeouts`, and the `result`.

    That is 'over', 'under' or 'push'; or 'unknown_pitcher' unless exactly one register row has the name;
    or 'no_game'.
    """
    ids = (
        build_name_id_lookup(register)
        .select("name", F.col("pitcher").alias("pitcher_id"))
        .dropna()
    )
    first_games = games.groupBy(
        *alias_columns(pitcher_id=F.col("pitcher"), line_date=F.col("game_date"))
    ).agg(
        *alias_columns(
            game_id=F.min("game_id"), strikeouts=F.min_by("strikeouts", "game_id")
        )
    )
    # Joining by name rather than id keeps all the lines without an id from meeting in one task.
    games_by_name = first_games.join(ids, "pitcher_id").drop("pitcher_id")
    joined = lookup_join(lines, ids, on=["name"]).join(
        games_by_name, ["name", "line_date"], "left"
    )
    result = (
        F.when(F.col("pitcher_id").isNull(), "unknown_pitcher")
        .when(F.col("game_id").isNull(), "no_game")
        .otherwise(
            label_comparison(
                F.col("strikeouts"), F.col("closing_line"), "over", "under", "push"
            )
        )
    )
    return joined.select(
        *lines.columns, "pitcher_id", "game_id", "strikeouts", result.alias("result")
    )


def match_board_names(
    snapshots: DataFrame, register: DataFrame, max_edits: int = 2
) -> DataFrame:
    """Each listed name with its closest register row within `max_edits`, comparing clean lower-case names.

    `tied_candidates` counts the rows at that distance, of which the one with the lowest id is given.
    """
    listed = snapshots.select(F.explode("all_pitchers").alias("board_name")).distinct()
    real = compute_once(listed, name=clean_name("board_name")).filter(
        is_real_name(F.col("name"))
    )
    board_names = materialise(real.select("board_name", F.lower("name").alias("text")))
    known = materialise(
        register_names(register)
        .groupBy(F.lower("name").alias("text"))
        .agg(
            *alias_columns(rows=F.count("*"), lowest=F.min(F.struct("pitcher", "name")))
        )
    )

    # Nothing beats an exact match, so only the other names are searched for.
    wanted = board_names.select("text").distinct()
    exact = wanted.join(known, "text").withColumn("distance", F.lit(0))
    misspelt = materialise(wanted.join(known, "text", "left_anti"))
    near = (
        fuzzy_join(misspelt, known.select("text"), max_edits)
        .join(known, F.col("right_text") == F.col("text"))
        .groupBy(F.col("left_text").alias("text"), "distance")
        .agg(*alias_columns(rows=F.sum("rows"), lowest=F.min("lowest")))
    )
    best = exact.unionByName(
        top_n_per_key(near, ["text"], ["distance"], 1).drop("place")
    )
    return board_names.join(best, "text", "left").select(
        "board_name",
        "lowest.pitcher",
        F.col("lowest.name").alias("register_name"),
        "distance",
        F.coalesce("rows", F.lit(0)).alias("tied_candidates"),
    )
