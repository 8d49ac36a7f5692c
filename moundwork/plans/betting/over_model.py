"""Model the probability that a pitcher goes over the closing line, trained on lines settled before a cutoff date."""

from __future__ import annotations

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from moundwork.operators.frames import alias_columns
from moundwork.operators.sampling import repartition_deterministically, with_random_key
from moundwork.plans.betting.outlook import LINE_COLUMNS, with_past_seasons
from moundwork.sources.scratch import materialise

FEATURES = ("tracked_gap", "season_gap", "closing_line")

# Smooth a pitcher's record with this many pseudo-games at the line, so small samples shrink towards it.
PRIOR_GAMES = 3.0
# The weight of a past season relative to the one after it.
SEASON_DECAY = 0.6
# The L2 penalty, expressed as a row count, so regularisation weakens as the training set grows.
L2_PENALTY_ROWS = 5.0
_MIN_PROBABILITY = 1e-6


def predict_over_probabilities(
    settled: DataFrame, games: DataFrame, season_totals: DataFrame, cutoff: date
) -> DataFrame:
    """Predict `over_probability` by logistic regression for the lines from `cutoff` on that settled over or under.

    `base_rate` is the smoothed over rate before `cutoff`, and is the fallback prediction unless the training
    set contains both classes. Features only use data available before each line's date.
    """
    labelled = settled.filter(F.col("result").isin("over", "under")).withColumn(
        "went_over", F.col("result") == "over"
    )
    dataset = materialise(_with_features(materialise(labelled), games, season_totals))
    is_training = F.col("line_date") < F.lit(cutoff)
    row_count, over_count = (
        dataset.filter(is_training).agg(F.count("*"), F.count_if("went_over")).first()
    )
    base_rate = (over_count + 1) / (row_count + 2)
    probability = (
        _fit_over_probability(dataset.filter(is_training), row_count)
        if 0 < over_count < row_count
        else F.lit(base_rate)
    )
    return dataset.filter(~is_training).select(
        *LINE_COLUMNS,
        "went_over",
        *alias_columns(base_rate=F.lit(base_rate), over_probability=probability),
    )


def _with_features(
    lines: DataFrame, games: DataFrame, season_totals: DataFrame
) -> DataFrame:
    """Add the standardised gaps between the line and the pitcher's strikeouts in prior tracked games and seasons."""
    prior_window = (
        Window.partitionBy("pitcher_id")
        .orderBy("line_date")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    tracked_totals = (
        games.groupBy(
            *alias_columns(pitcher_id=F.col("pitcher"), line_date=F.col("game_date"))
        )
        .agg(
            *alias_columns(
                tracked_games=F.count("*"), tracked_strikeouts=F.sum("strikeouts")
            )
        )
        .withColumns(
            {
                name: F.sum(name).over(prior_window)
                for name in ("tracked_games", "tracked_strikeouts")
            }
        )
    )

    def sum_with_decay(stat_col: str) -> Column:
        def add_season(acc: Column, stats: Column) -> Column:
            return acc + stats[stat_col] * F.pow(
                F.lit(SEASON_DECAY), F.year("line_date") - stats["season"] - 1
            )

        return F.aggregate("past_seasons", F.lit(0.0), add_season)

    joined = with_past_seasons(lines, season_totals, "strikeouts", "games").join(
        tracked_totals, ["pitcher_id", "line_date"], "left"
    )
    return joined.select(
        *LINE_COLUMNS,
        "went_over",
        _standardised_gap(F.col("tracked_strikeouts"), F.col("tracked_games")).alias(
            "tracked_gap"
        ),
        _standardised_gap(sum_with_decay("strikeouts"), sum_with_decay("games")).alias(
            "season_gap"
        ),
    )


def _standardised_gap(strikeouts: Column, games: Column) -> Column:
    """Return smoothed strikeouts per game above the line, in approximate Poisson standard deviations; 0 without games."""
    line = F.col("closing_line")
    smoothed_gap = F.try_divide(strikeouts - games * line, games + PRIOR_GAMES)
    return F.coalesce(smoothed_gap / F.sqrt(line + 1), F.lit(0.0))


def _fit_over_probability(training: DataFrame, row_count: int) -> Column:
    repartitioned = repartition_deterministically(
        with_random_key(training.select(*FEATURES, "went_over"), seed=0),
        "lot",
        row_count,
    )
    vectors = VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(
        repartitioned
    )
    estimator = LogisticRegression(regParam=L2_PENALTY_ROWS / row_count)
    model = estimator.fit(
        vectors.withColumn("label", F.col("went_over").cast("double"))
    )
    weights = dict(zip(FEATURES, model.coefficients.toArray().tolist()))
    log_odds = model.intercept + sum(
        weight * F.col(name) for name, weight in weights.items()
    )
    probability = 1 / (1 + F.exp(-log_odds))
    return F.least(
        F.greatest(probability, F.lit(_MIN_PROBABILITY)), F.lit(1 - _MIN_PROBABILITY)
    )
