"""Enrich closing lines with pre-game data: past season statistics and model predictions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moundwork.functions.names import clean_name
from moundwork.functions.numbers import label_comparison
from moundwork.operators.frames import alias_columns
from moundwork.operators.joins import lookup_join
from moundwork.operators.ranks import top_n_per_key
from moundwork.plans.boards.lines import get_closing_lines
from moundwork.plans.model.forest import StrikeoutModel
from moundwork.plans.model.samples import FEATURES
from moundwork.sources.scratch import materialise
from moundwork.sources.snapshots import parse_snapshots

LINE_COLUMNS = ("board_id", "line_date", "pitcher", "closing_line")


def get_closing_lines_with_names(snapshot_files: DataFrame) -> DataFrame:
    """Return every closing line with the pitcher's cleaned `name`, the join key to other sources."""
    # No need to deduplicate or validate: duplicates can't change the latest line, and invalid snapshots have no lines.
    return materialise(
        get_closing_lines(parse_snapshots(snapshot_files)).withColumn(
            "name", clean_name("pitcher")
        )
    )


def with_past_seasons(
    lines: DataFrame, season_totals: DataFrame, *stat_cols: str
) -> DataFrame:
    """Add `past_seasons`, an array of `season` and `stat_cols` for the pitcher's seasons before the line's year."""
    careers = season_totals.groupBy("name").agg(
        F.collect_list(F.struct("season", *stat_cols)).alias("past_seasons")
    )
    past_seasons = F.filter(
        "past_seasons", lambda stats: stats["season"] < F.year("line_date")
    )
    return lookup_join(lines, careers, on=["name"]).withColumn(
        "past_seasons", past_seasons
    )


def compare_to_last_season(lines: DataFrame, season_totals: DataFrame) -> DataFrame:
    """Join each line to the pitcher's latest completed season and label whether that season leans over or under."""
    joined = with_past_seasons(
        lines, season_totals, "era", "whip", "strikeouts_per_game"
    )
    lean = label_comparison(
        F.col("last.strikeouts_per_game"),
        F.col("closing_line"),
        "over",
        "under",
        "even",
    )
    return (
        joined.withColumn("last", F.array_max("past_seasons"))
        .select(
            *LINE_COLUMNS, "last.*", F.coalesce(lean, F.lit("unknown")).alias("lean")
        )
        .withColumnRenamed("season", "stats_season")
    )


def compute_model_edges(
    lines: DataFrame, samples: DataFrame, model: StrikeoutModel
) -> DataFrame:
    """Add the prediction, edge and pick to each line, using the pitcher's previous-year stint with the most games."""
    stints = samples.select(
        clean_name("name").alias("name"), "season", "games", *model.features
    )
    primary_stints = top_n_per_key(
        stints.filter(F.col("name") != ""),
        ["name", "season"],
        [F.desc("games"), *model.features],
        1,
    )
    joined = lookup_join(
        lines.withColumn("season", F.year("line_date") - 1),
        model.predict(primary_stints),
        on=["name", "season"],
    )
    pick = label_comparison(
        F.col("predicted"), F.col("closing_line"), "over", "under", "none"
    )
    return joined.select(
        *lines.columns,
        *model.features,
        "predicted",
        *alias_columns(
            edge=F.col("predicted") - F.col("closing_line"),
            pick=F.coalesce(pick, F.lit("none")),
        ),
    )


def with_null_edges(lines: DataFrame) -> DataFrame:
    """Add placeholders for the `compute_model_edges` columns, for when there are no samples to train a model on."""
    null_cols = {
        name: F.lit(None).cast("double") for name in (*FEATURES, "predicted", "edge")
    }
    return lines.withColumns({**null_cols, "pick": F.lit("none")})
