"""Model query entry points that read their input tables from a data directory."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from moundwork.errors import NoSamplesError
from moundwork.plans.model import evaluation, samples, scoring, training
from moundwork.plans.model.forest import DEFAULT_SETTINGS
from moundwork.plans.seasons.folder import TrainingFolder
from moundwork.plans.seasons.queries import pitcher_season_totals
from moundwork.plans.seasons.sources import select_basic_stats
from moundwork.plans.seasons.training import build_training_rows
from moundwork.sources.scratch import new_scratch_path
from moundwork.sources.tables import read_table, read_tables


def _load_season_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return select_basic_stats(read_table(spark, data_dir, "season_basic"))


def _empty_samples(spark: SparkSession, further_columns: str) -> DataFrame:
    base_schema = "season int, raw_name string, team string, age double, era double, whip double, target double"
    return spark.createDataFrame([], f"{base_schema}, {further_columns}")


def _sample_columns(run: training.TrainingRun) -> list[Column | str]:
    return [
        "season",
        F.col("name").alias("raw_name"),
        "team",
        *run.model.features,
        "target",
    ]


def model_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build model samples from the season rows, imputing infinite feature values with the median."""
    return samples.build_season_samples(read_table(spark, data_dir, "season_basic"))


def model_feature_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count, mean, median and range of each feature and of the target."""
    return samples.compute_feature_statistics(_load_season_rows(spark, data_dir))


def approx_feature_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the approximate median of each feature in a single pass."""
    return samples.estimate_medians(_load_season_rows(spark, data_dir))


def feature_target_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each basic stat's missing-value count and correlation with strikeouts per game."""
    return samples.screen_features(read_table(spark, data_dir, "season_basic"))


def carry_forward_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute error metrics for the naive baseline, which predicts the previous season's strikeouts per game."""
    return evaluation.evaluate_naive_baseline(pitcher_season_totals(spark, data_dir))


def seasons_to_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write training files from the raw sources, train on them and return a prediction for every training row."""
    basic_df, advanced_df = read_tables(
        spark, data_dir, "season_basic", "season_advanced"
    )
    folder = TrainingFolder(spark, new_scratch_path(spark, "training"))
    try:
        return training.build_and_train(
            basic_df, advanced_df, folder, new_scratch_path(spark, "model")
        ).predictions()
    except NoSamplesError:
        column_renames = {"raw_name": "name", "target": "actual"}
        return _empty_samples(
            spark, "held_out boolean, predicted double"
        ).withColumnsRenamed(column_renames)


def model_holdout_residuals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sample's prediction, absolute error and train/test split."""
    season_df = _load_season_rows(spark, data_dir)
    if samples.filter_usable_rows(season_df).isEmpty():
        return _empty_samples(spark, "split string, predicted double, abs_error double")
    run = training.train(season_df)
    return evaluation.compute_residuals(run.model, run.samples).select(
        *_sample_columns(run), "split", "predicted", "abs_error"
    )


def model_feature_importances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the model's features by importance."""
    return training.train(_load_season_rows(spark, data_dir)).importances()


def sample_pitcher_demo(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one random pitcher record with its predicted and actual strikeouts per game."""
    season_df = _load_season_rows(spark, data_dir)
    if samples.filter_usable_rows(season_df).isEmpty():
        return _empty_samples(
            spark,
            "predicted double, difference double, sample_count bigint, target_mean double",
        )
    run = training.train(season_df)
    prediction_df = evaluation.predict_random_sample(
        run.model, run.samples, DEFAULT_SETTINGS.seed
    )
    return prediction_df.select(
        *_sample_columns(run), "predicted", "difference", "sample_count", "target_mean"
    )


def score_inputs_resolve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve user-entered values into model inputs and record the source of each."""
    means = scoring.compute_feature_means(model_samples(spark, data_dir))
    return scoring.resolve_inputs(
        read_table(spark, data_dir, "score_requests").drop("submitted_at"), means
    )


def score_input_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, per month, the user-entered values that are missing, invalid or outside the training range."""
    return scoring.compute_input_drift(
        read_table(spark, data_dir, "score_requests"), model_samples(spark, data_dir)
    )


def score_requests_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a model, then use it to score every request."""
    model = training.train(
        _load_season_rows(spark, data_dir), model_path=new_scratch_path(spark, "model")
    ).model
    predictions_df = scoring.score(read_table(spark, data_dir, "score_requests"), model)
    return predictions_df.select("score_id", *model.features, "predicted")


def model_cross_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cross-validation errors for random forests of depth 4, 7 and 10."""
    return evaluation.cross_validate(model_samples(spark, data_dir))


def model_season_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest each season with a model trained on the preceding seasons."""
    return evaluation.backtest(model_samples(spark, data_dir))


def model_wide_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the three-feature model with one that also uses advanced and previous-season stats."""
    basic_df, advanced_df = read_tables(
        spark, data_dir, "season_basic", "season_advanced"
    )
    return evaluation.compare_feature_sets(build_training_rows(basic_df, advanced_df))
