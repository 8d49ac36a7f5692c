"""Entry points for the betting jobs, which run on a directory of tables."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moundwork.errors import NoSamplesError
from moundwork.functions.names import clean_name
from moundwork.operators.frames import shuffle_partitions
from moundwork.plans.betting import (
    forecast,
    outlook,
    over_model,
    pairing,
    review,
    settlement,
)
from moundwork.plans.boards.lines import compute_daily_movement
from moundwork.plans.model.forest import DEFAULT_SETTINGS, Settings
from moundwork.plans.model.training import train
from moundwork.plans.pages.quotes import get_closing_quotes, extract_main_quotes
from moundwork.plans.pitches.feed import repartition_by_at_bat
from moundwork.plans.pitches.games import aggregate_game_lines
from moundwork.plans.seasons.queries import pitcher_season_totals
from moundwork.plans.seasons.sources import select_basic_stats
from moundwork.sources.scratch import materialise, new_scratch_path
from moundwork.sources.snapshots import parse_snapshots, valid_snapshots
from moundwork.sources.tables import read_table, read_tables


def _load_closing_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return outlook.get_closing_lines_with_names(
        read_table(spark, data_dir, "prop_snapshots")
    )


def _load_and_settle(spark: SparkSession, data_dir: str, lines: DataFrame) -> DataFrame:
    register, feed = read_tables(spark, data_dir, "player_register", "pitch_events")
    return settlement.settle_lines(lines, register, aggregate_game_lines(feed))


def _train_and_compute_edges(
    lines: DataFrame, season_stats: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    try:
        training_run = train(select_basic_stats(season_stats), settings)
    except NoSamplesError:
        return outlook.with_null_edges(lines)
    return outlook.compute_model_edges(lines, training_run.samples, training_run.model)


def board_season_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare every closing line with the pitcher's latest completed season."""
    return outlook.compare_to_last_season(
        _load_closing_lines(spark, data_dir), pitcher_season_totals(spark, data_dir)
    )


def model_line_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every closing line with the model's prediction and the side it favours."""
    return _train_and_compute_edges(
        _load_closing_lines(spark, data_dir),
        read_table(spark, data_dir, "season_basic"),
    ).drop("name")


def line_settlement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Settle every closing line against the pitcher's actual strikeouts that day."""
    return _load_and_settle(spark, data_dir, _load_closing_lines(spark, data_dir)).drop(
        "name"
    )


def model_pick_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the picks of a model trained on all pre-2025 samples against the lines from 2025 on."""
    training_seasons = read_table(spark, data_dir, "season_basic").filter(
        F.col("season") < 2025
    )
    lines = _load_closing_lines(spark, data_dir).filter(F.year("line_date") >= 2025)
    picks = materialise(
        _train_and_compute_edges(lines, training_seasons, Settings(test_share=0))
    )
    return review.summarise_pick_results(_load_and_settle(spark, data_dir, picks))


def line_move_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate whether intraday moves brought the lines closer to the actual strikeouts."""
    movements = compute_daily_movement(
        valid_snapshots(read_table(spark, data_dir, "prop_snapshots"))
    )
    lines = materialise(movements.withColumn("name", clean_name("pitcher")))
    return review.summarise_line_moves(_load_and_settle(spark, data_dir, lines))


def closing_odds_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the probabilities implied by the boards' closing odds with the observed over rate."""
    quotes = get_closing_quotes(
        extract_main_quotes(read_table(spark, data_dir, "prop_pages"))
    )
    lines = materialise(
        quotes.withColumnsRenamed({"quote_date": "line_date", "line": "closing_line"})
    )
    return review.compute_odds_calibration(_load_and_settle(spark, data_dir, lines))


def board_name_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fuzzy-match the bookmakers' pitcher names to the register, allowing for small typos."""
    snapshot_files, register = read_tables(
        spark, data_dir, "prop_snapshots", "player_register"
    )
    return settlement.match_board_names(parse_snapshots(snapshot_files), register)


def over_probability_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the over probability for each settled line from July 2025 on, training on the earlier lines."""
    register, feed = read_tables(spark, data_dir, "player_register", "pitch_events")
    games = materialise(
        aggregate_game_lines(feed).select(
            "pitcher", "game_id", "game_date", "strikeouts"
        )
    )
    settled = settlement.settle_lines(
        _load_closing_lines(spark, data_dir), register, games
    )
    return over_model.predict_over_probabilities(
        settled, games, pitcher_season_totals(spark, data_dir), date(2025, 7, 1)
    )


def game_strikeout_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each pitcher's strikeouts in each game from July 2025 on, using only data from before the game date."""
    feed, register = read_tables(spark, data_dir, "pitch_events", "player_register")
    season_totals = pitcher_season_totals(spark, data_dir)
    output_dir = new_scratch_path(spark, "forecast")
    return forecast.forecast_strikeouts(
        feed, register, season_totals, date(2025, 7, 1), output_dir
    )


def board_pairing_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether the two pitchers listed for each board game appeared in the same game that day."""
    snapshot_files, register, feed = read_tables(
        spark, data_dir, "prop_snapshots", "player_register", "pitch_events"
    )
    # The partial and final hash aggregates both hold a task's pitches in memory at once, so halve the partition size.
    games = aggregate_game_lines(
        repartition_by_at_bat(feed, tasks=2 * shuffle_partitions(feed))
    )
    return pairing.audit_pairs(valid_snapshots(snapshot_files), register, games)
