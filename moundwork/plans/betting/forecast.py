"""Forecast a pitcher's strikeouts in a single game using only data available before the game date."""

from __future__ import annotations

import json
import logging
from datetime import date

from pyspark.ml import Pipeline
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from moundwork.functions.numbers import finite_or_null
from moundwork.operators.frames import alias_columns
from moundwork.operators.joins import lookup_join
from moundwork.plans.betting.outlook import with_past_seasons
from moundwork.plans.model.evaluation import regression_metrics
from moundwork.plans.pitches.games import aggregate_game_lines
from moundwork.plans.pitches.register import register_names
from moundwork.sources.filesystem import Folder
from moundwork.sources.scratch import materialise

log = logging.getLogger(__name__)

# The number of games at which a pitcher's own mean gets a shrinkage weight of 0.5.
_SHRINKAGE_PRIOR_GAMES = 4
_RECENT_DAYS = 5
_MAX_REST_DAYS = 10
# Values outside these ranges are source data errors and would badly distort a linear model.
_VALID_RANGES = {"speed": (50, 110), "spin": (500, 4_000), "season_mean": (0, 15)}
_RIDGE_PENALTY = 0.01


def forecast_strikeouts(
    feed: DataFrame,
    register: DataFrame,
    season_totals: DataFrame,
    cutoff: date,
    output_dir: str,
) -> DataFrame:
    """Forecast strikeouts for every game line from `cutoff` on, using a ridge regression trained on all earlier ones.

    `baseline` is the pitcher's mean over `prior_games` on earlier dates, falling back to the training mean, then 0.
    It is used as the forecast if there are no training games. The `model`, which stores its feature order, and
    the error metrics in `report.json` are written to `output_dir`, which should be a new directory.
    """
    games = materialise(
        aggregate_game_lines(feed, mean_spin=F.avg("release_spin_rate")).drop(
            "walks", "max_speed"
        )
    )
    features = _build_point_in_time_features(games, register, season_totals)
    dataset = games.select("pitcher", "game_id", "game_date", "strikeouts")
    dataset = materialise(lookup_join(dataset, features, ["pitcher", "game_date"]))
    training = dataset.filter(F.col("game_date") < cutoff)
    holdout = dataset.filter(F.col("game_date") >= cutoff)
    training_mean = training.agg(F.avg("strikeouts")).first()[0]
    holdout = holdout.withColumn(
        "baseline", F.coalesce("own_mean", F.lit(training_mean or 0.0))
    )

    if training_mean is None:
        holdout = holdout.withColumn("prediction", F.col("baseline"))
    else:
        feature_cols = [name for name in features.columns if name.startswith("input_")]
        estimator = LinearRegression(
            labelCol="strikeouts", regParam=_RIDGE_PENALTY, solver="normal"
        )
        model = Pipeline(
            stages=[
                VectorAssembler(inputCols=feature_cols, outputCol="features"),
                estimator,
            ]
        ).fit(training)
        model.save(f"{output_dir}/model")
        holdout = model.transform(holdout)
    predicted = F.bround(F.greatest("prediction", F.lit(0.0)), 2).alias("predicted")
    forecasts = holdout.select(
        "pitcher",
        "game_id",
        "game_date",
        "strikeouts",
        "prior_games",
        "baseline",
        predicted,
    )

    metrics = (
        forecasts.agg(
            *alias_columns(
                **regression_metrics(F.col("strikeouts"), F.col("predicted"))
            )
        )
        .first()
        .asDict()
    )
    Folder(feed.sparkSession, output_dir).create_text(
        "report.json", json.dumps(metrics, indent=2)
    )
    log.info("Errors of the forecast: %s", metrics)
    return forecasts


def _build_point_in_time_features(
    games: DataFrame, register: DataFrame, season_totals: DataFrame
) -> DataFrame:
    """Build the features for each pitcher and date. Windows run over one row per date, which bounds partition size."""
    sums = {name: F.sum(name) for name in ("strikeouts", "pitches", "batters_faced")}
    means = {
        name: F.avg(finite_or_null(F.col(f"mean_{name}"))) for name in ("speed", "spin")
    }
    daily_stats = games.groupBy("pitcher", "game_date").agg(
        *alias_columns(games=F.count("*"), **sums, **means)
    )
    pitcher_window = Window.partitionBy("pitcher").orderBy("game_date")
    prior_window, recent_window = (
        pitcher_window.rowsBetween(start, -1)
        for start in (Window.unboundedPreceding, -_RECENT_DAYS)
    )

    def average_per_game(name: str, window: Window) -> Column:
        return F.sum(name).over(window) / F.sum("games").over(window)

    history_cols = alias_columns(
        prior_games=F.coalesce(F.sum("games").over(prior_window), F.lit(0)),
        own_mean=average_per_game("strikeouts", prior_window),
        recent_mean=average_per_game("strikeouts", recent_window),
        pitches=average_per_game("pitches", prior_window),
        recent_pitches=average_per_game("pitches", recent_window),
        batters=average_per_game("batters_faced", prior_window),
        speed=F.avg("speed").over(prior_window),
        spin=F.avg("spin").over(prior_window),
        rest=F.least(
            F.datediff("game_date", F.lag("game_date").over(pitcher_window)),
            F.lit(_MAX_REST_DAYS),
        ),
    )
    history = daily_stats.select(
        "pitcher", "game_date", F.col("game_date").alias("line_date"), *history_cols
    )
    history = materialise(history.join(register_names(register), "pitcher", "left"))
    prior_stats = with_past_seasons(history, season_totals, "strikeouts_per_game")
    prior_stats = prior_stats.withColumn(
        "season_mean", F.array_max("past_seasons")["strikeouts_per_game"]
    )
    validated_cols = {
        name: F.when(F.col(name).between(*bounds), F.col(name))
        for name, bounds in _VALID_RANGES.items()
    }
    prior_stats = prior_stats.withColumns(validated_cols)

    # Impute missing features with 0 and add indicator columns so the model can tell which are missing.
    shrinkage_weight = F.col("prior_games") / (
        F.col("prior_games") + _SHRINKAGE_PRIOR_GAMES
    )
    features = {
        name: F.col(name)
        for name in ("pitches", "recent_pitches", "batters", "rest", *_VALID_RANGES)
    }
    features |= {
        f"has_{name}": F.col(name).isNotNull().cast("int")
        for name in ("own_mean", *_VALID_RANGES)
    }
    features |= {
        f"trusted_{name}": shrinkage_weight * F.col(name)
        for name in ("own_mean", "recent_mean", "batters", "season_mean")
    }
    features |= {
        "trust": shrinkage_weight,
        "trust_with_season": shrinkage_weight * features["has_season_mean"],
    }
    imputed_cols = (
        F.coalesce(value, F.lit(0.0)).alias(f"input_{name}")
        for name, value in features.items()
    )
    return prior_stats.select(
        "pitcher", "game_date", "prior_games", "own_mean", *imputed_cols
    )
