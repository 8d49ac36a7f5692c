"""Per-game pitching lines and rolling pre-game form metrics."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from moundwork.functions.names import clean_name, placeholder_name
from moundwork.operators.frames import alias_columns
from moundwork.operators.joins import lookup_join
from moundwork.operators.sequences import HotKeySlices
from moundwork.plans.pitches.feed import deduplicate_pitches, with_flags
from moundwork.sources.scratch import materialise


def aggregate_game_lines(feed: DataFrame, **extra_aggs: Column) -> DataFrame:
    """Aggregate deduplicated pitches to one row per pitcher and game, including any `extra_aggs`."""
    pitches = deduplicate_pitches(with_flags(feed)).filter(F.col("pitcher").isNotNull())
    return pitches.groupBy("pitcher", "game_id").agg(
        *alias_columns(
            game_date=F.min("game_date"),
            pitches=F.count("*"),
            batters_faced=F.count_distinct("at_bat_number"),
            strikeouts=F.count_if("is_strikeout"),
            walks=F.count_if("is_walk"),
            mean_speed=F.avg("release_speed"),
            max_speed=F.max("release_speed"),
            **extra_aggs,
        )
    )


def with_register_names(games: DataFrame, register: DataFrame) -> DataFrame:
    """Add the pitcher's cleaned name to each game line, falling back to a placeholder if the register has none."""
    name_lookup = register.select("pitcher", clean_name("name").alias("name"))
    name = F.when(F.col("name") != "", F.col("name")).otherwise(
        placeholder_name(F.col("pitcher"))
    )
    leading_cols = ["pitcher", "game_id", "game_date"]
    metric_cols = [column for column in games.columns if column not in leading_cols]
    return lookup_join(materialise(games), name_lookup, on=["pitcher"]).select(
        *leading_cols, name.alias("name"), *metric_cols
    )


def compute_recent_form(games: DataFrame, lookback_games: int = 5) -> DataFrame:
    """Compute pre-game strikeout metrics over the previous `lookback_games` games and season to date, plus rest days.

    One pitcher id can be a hot key, so no window spans all of a pitcher's games. Games are ordered within
    slices of a season, and each slice carries a fixed-size summary forward to the next.
    """
    games = materialise(
        games.select("pitcher", "game_id", "game_date", "strikeouts", "batters_faced")
    )
    order_cols = ["game_date", "game_id"]
    slice_keys = ["pitcher", "season", "slice"]
    slice_window = Window.partitionBy(*slice_keys).orderBy(*order_cols)
    game_stats = F.struct("game_date", "strikeouts", "batters_faced")
    sliced = (
        HotKeySlices(games, ["pitcher"], order_cols)
        .assign("slice")
        .withColumn("season", F.year("game_date"))
    )
    with_slice_stats = sliced.withColumns(
        {
            "own_recent": F.collect_list(game_stats).over(
                slice_window.rowsBetween(-lookback_games, -1)
            ),
            "own_games": F.row_number().over(slice_window),
            "own_strikeouts": F.sum("strikeouts").over(slice_window),
            "ends_stretch": F.lead("game_id").over(slice_window).isNull(),
        }
    )

    def take_last_games(history: Column) -> Column:
        return F.slice(
            history,
            F.greatest(F.size(history) - lookback_games + 1, F.lit(1)),
            lookback_games,
        )

    prev_slices_window = (
        Window.partitionBy("pitcher")
        .orderBy("season", "slice")
        .rowsBetween(-lookback_games, -1)
    )
    season_window = Window.partitionBy("pitcher", "season").orderBy("slice")
    prev_slice_stats = with_slice_stats.filter("ends_stretch").select(
        *slice_keys,
        *alias_columns(
            earlier_recent=F.flatten(
                F.collect_list(F.array_append("own_recent", game_stats)).over(
                    prev_slices_window
                )
            ),
            earlier_games=F.sum("own_games").over(season_window) - F.col("own_games"),
            earlier_strikeouts=F.sum("own_strikeouts").over(season_window)
            - F.col("own_strikeouts"),
        ),
    )

    def sum_recent(metric: str) -> Column:
        return F.aggregate(
            F.col("recent")[metric],
            F.lit(0).cast("bigint"),
            lambda acc, value: acc + value,
        )

    season_strikeouts = (
        F.col("earlier_strikeouts") + F.col("own_strikeouts") - F.col("strikeouts")
    )
    season_games = F.col("earlier_games") + F.col("own_games") - 1
    recent_history = take_last_games(F.concat("earlier_recent", "own_recent"))
    form_metrics = alias_columns(
        recent_games=F.size("recent"),
        recent_strikeouts_per_game=F.try_divide(
            sum_recent("strikeouts"), F.size("recent")
        ),
        recent_strikeout_rate=F.try_divide(
            sum_recent("strikeouts"), sum_recent("batters_faced")
        ),
        season_strikeouts_per_game=F.try_divide(season_strikeouts, season_games),
        rest_days=F.datediff("game_date", F.array_max("recent.game_date")),
    )
    joined = with_slice_stats.join(prev_slice_stats, slice_keys).withColumn(
        "recent", recent_history
    )
    return joined.select("pitcher", "game_id", "game_date", "strikeouts", *form_metrics)
