"""Model evaluation: holdout metrics, cross-validation, backtesting and naive baselines."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from dataclasses import replace
from itertools import product

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from moundwork.operators.frames import alias_columns, union_by_name
from moundwork.operators.sampling import sample_rows, with_folds, with_random_key
from moundwork.plans.model.forest import (
    DEFAULT_SETTINGS,
    Settings,
    StrikeoutModel,
    assign_holdout_split,
)
from moundwork.plans.model.samples import (
    FEATURES,
    get_available_features,
    compute_finite_medians,
    impute,
    with_target,
)
from moundwork.sources.scratch import materialise, temporary_tables

WORKLOAD_FEATURES = ("games_started", "walk_rate", "hits_per_9", "runs_per_9")
ADVANCED_FEATURES = ("fip", "xfip", "babip", "gb_percent")
FEATURE_SETS = {
    "basic": FEATURES,
    "wide": (
        *FEATURES,
        *WORKLOAD_FEATURES,
        *ADVANCED_FEATURES,
        "prev_era",
        "prev_whip",
    ),
}
TOP_FEATURES = 5

# A single fit leaves the executors idle between passes, so several run concurrently.
_MAX_CONCURRENT_FITS = 3

_BACKTEST_SCHEMA = """
    season int, train_count bigint, test_count bigint, baseline_rmse double, mae double, rmse double, r2 double
"""


def regression_metrics(actual: Column, estimate: Column) -> dict[str, Column]:
    """Return aggregate expressions for mae, mse, rmse and r2. r2 is null if all actual values are equal."""
    error = actual - estimate
    mse = F.avg(error * error)
    r2 = F.when(F.min(actual) < F.max(actual), 1 - F.try_divide(mse, F.var_pop(actual)))
    return {"mae": F.avg(F.abs(error)), "mse": mse, "rmse": F.sqrt(mse), "r2": r2}


def holdout_report(model: StrikeoutModel, samples: DataFrame) -> DataFrame:
    """Return one row of holdout metrics, including the baseline RMSE of always predicting the training mean."""
    is_holdout = F.col("held_out")
    actual = F.when(is_holdout, F.col("target"))
    metrics = regression_metrics(actual, F.col("estimate"))
    bias = F.avg(actual) - F.avg(F.when(~is_holdout, F.col("target")))
    return union_by_name(
        [model.predict(samples.filter(is_holdout)), samples.filter(~is_holdout)]
    ).agg(
        *alias_columns(
            features=F.lit(",".join(model.features)),
            sample_count=F.count("*"),
            train_count=F.count_if(~is_holdout),
            test_count=F.count_if(is_holdout),
            target_mean=F.avg("target"),
            mae=metrics["mae"],
            rmse=metrics["rmse"],
            r2=metrics["r2"],
            baseline_rmse=F.sqrt(F.var_pop(actual) + bias * bias),
        )
    )


def compute_residuals(model: StrikeoutModel, samples: DataFrame) -> DataFrame:
    """Add the `split` ('train' or 'test'), prediction and absolute error to each sample."""
    split = F.when(F.col("held_out"), "test").otherwise("train")
    abs_error = F.abs(F.col("predicted") - F.col("target"))
    return model.predict(samples).withColumns({"split": split, "abs_error": abs_error})


def predict_random_sample(
    model: StrikeoutModel, samples: DataFrame, seed: int
) -> DataFrame:
    """Score one random sample, adding its absolute error (`difference`) and the overall sample count and target mean."""
    sample_count, target_mean = samples.agg(F.count("*"), F.avg("target")).first()
    return model.predict(sample_rows(samples, 1, seed)).withColumns(
        {
            "difference": F.abs(F.col("predicted") - F.col("target")),
            "sample_count": F.lit(sample_count).cast("bigint"),
            "target_mean": F.lit(target_mean).cast("double"),
        }
    )


def importance_report(model: StrikeoutModel, samples: DataFrame) -> DataFrame:
    """Return the top features by importance, with their rank (`place`) and the sample count."""
    ranked_features = [
        F.struct(
            *alias_columns(
                feature=F.lit(feature), place=F.lit(rank), importance=F.lit(importance)
            )
        )
        for rank, (feature, importance) in enumerate(
            model.importances()[:TOP_FEATURES], start=1
        )
    ]
    return samples.agg(F.count("*").alias("sample_count")).select(
        F.inline(F.array(*ranked_features)), "sample_count"
    )


def evaluate_naive_baseline(totals: DataFrame) -> DataFrame:
    """Compute per-season metrics for a baseline that predicts each pitcher's previous-season strikeouts per game."""
    previous_season_window = (
        Window.partitionBy("name").orderBy("season").rangeBetween(-1, -1)
    )
    actual = F.col("strikeouts_per_game")
    pairs = totals.select(
        "season", actual, F.max(actual).over(previous_season_window).alias("estimate")
    ).dropna()
    return pairs.groupBy("season").agg(
        *alias_columns(
            pairs=F.count("*"), **regression_metrics(actual, F.col("estimate"))
        )
    )


def _run_trials(
    spark: SparkSession, trial_fn: Callable[..., DataFrame], param_grid: Iterable
) -> DataFrame:
    """Run the trials concurrently and union the results, materialising each immediately so its model can be freed."""

    def run_trial(params) -> DataFrame:
        return materialise(trial_fn(params))

    with ThreadPoolExecutor(_MAX_CONCURRENT_FITS) as pool:
        futures = [
            pool.submit(
                copy_context().run, inheritable_thread_target(spark)(run_trial), params
            )
            for params in param_grid
        ]
        return union_by_name(future.result() for future in futures)


def cross_validate(
    samples: DataFrame,
    depths: Sequence[int] = (4, 7, 10),
    folds: int = 3,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Run k-fold cross-validation and return the out-of-fold metrics for each tree depth."""
    features = get_available_features(samples)
    samples_with_folds = with_folds(
        materialise(with_random_key(samples, settings.seed)), folds
    )

    def predict_fold(params: tuple[int, int]) -> DataFrame:
        depth, fold = params
        split = samples_with_folds.withColumn("held_out", F.col("fold") == fold)
        model = StrikeoutModel.fit(split, features, replace(settings, max_depth=depth))
        return model.predict(split.filter("held_out")).select(
            F.lit(depth).alias("max_depth"), "target", "estimate"
        )

    metrics = regression_metrics(F.col("target"), F.col("estimate"))
    aggregates = alias_columns(
        sample_count=F.count("*"),
        target_stddev=F.stddev_pop("target"),
        mae=metrics["mae"],
        rmse=metrics["rmse"],
    )
    with temporary_tables() as retain:
        predictions = _run_trials(
            samples.sparkSession,
            predict_fold,
            product(sorted(depths, reverse=True), range(folds)),
        )
        scores = retain(predictions.groupBy("max_depth").agg(*aggregates))
    best = scores.orderBy("rmse", "max_depth").first()
    return scores.withColumn("is_best", F.col("max_depth") == best.max_depth)


def backtest(samples: DataFrame, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Evaluate each season after the first using a forest trained on all earlier seasons."""
    spark = samples.sparkSession
    features = get_available_features(samples)
    keyed_samples = materialise(with_random_key(samples, settings.seed))
    seasons = sorted(
        row.season for row in keyed_samples.select("season").distinct().collect()
    )
    empty_report = spark.createDataFrame([], _BACKTEST_SCHEMA)

    def evaluate_season(season: int) -> DataFrame:
        split = keyed_samples.filter(F.col("season") <= season).withColumn(
            "held_out", F.col("season") == season
        )
        report = holdout_report(StrikeoutModel.fit(split, features, settings), split)
        return report.withColumn("season", F.lit(season)).select(*empty_report.columns)

    return (
        _run_trials(spark, evaluate_season, reversed(seasons[1:]))
        if len(seasons) > 1
        else empty_report
    )


def compare_feature_sets(
    training_rows: DataFrame,
    feature_sets: Mapping[str, Sequence[str]] = FEATURE_SETS,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Train one forest per feature set using the same holdout split, and return its metrics and top features."""
    all_features = list(
        dict.fromkeys(name for features in feature_sets.values() for name in features)
    )
    samples = materialise(with_target(training_rows).select(*all_features, "target"))
    split = assign_holdout_split(
        impute(samples, compute_finite_medians(samples, all_features)), settings
    )

    def evaluate_feature_set(name: str) -> DataFrame:
        model = StrikeoutModel.fit(split, feature_sets[name], settings)
        top_features = [feature for feature, _ in model.importances()[:TOP_FEATURES]]
        report = holdout_report(model, split).select(
            "train_count", "test_count", "mae", "rmse", "r2"
        )
        metadata_columns = alias_columns(
            feature_set=F.lit(name), feature_count=F.lit(len(model.features))
        )
        return report.select(
            *metadata_columns, "*", F.lit(top_features).alias("top_features")
        )

    return _run_trials(training_rows.sparkSession, evaluate_feature_set, feature_sets)
