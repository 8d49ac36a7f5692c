"""Test the histogram-based forest for large datasets against Spark ML and an exhaustive split search."""

import json
from unittest.mock import patch

import numpy as np
import pytest
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import functions as F

from moundwork.operators import forests
from moundwork.plans.model import evaluation, forest, training
from moundwork.plans.model.forest import Settings, StrikeoutModel, assign_holdout_split
from tests.support import assert_rows_equal

SETTINGS = Settings(trees=10, max_depth=5)
FEATURE_SETS = [("age", "era", "whip"), ("age", "era", "whip", "fip", "saves")]


@pytest.fixture(scope="module")
def samples(spark):
    cardinalities = {"age": 20, "era": 900, "whip": 300, "fip": 500, "noise": 1000}
    uniform_columns = {
        name: F.pmod(F.xxhash64("id", F.lit(name)), F.lit(cardinality)) / cardinality
        for name, cardinality in cardinalities.items()
    }
    features_df = spark.range(70_000).withColumns(
        uniform_columns | {"saves": F.lit(None).cast("double")}
    )
    return assign_holdout_split(
        features_df.withColumn(
            "target", F.expr("4 * era * era + 2 * age * whip + fip + noise")
        )
    )


@pytest.fixture(scope="module", params=FEATURE_SETS, ids=len)
def model(request, samples):
    with patch.object(
        RandomForestRegressor,
        "fit",
        side_effect=AssertionError("Every row is cached for every tree."),
    ):
        return StrikeoutModel.fit(samples, request.param, SETTINGS)


def test_histogram_forest_matches_spark_ml_accuracy(samples, model):
    with patch.object(forest, "FEW_SAMPLES", samples.count()):
        spark_ml_model = StrikeoutModel.fit(samples, model.features, SETTINGS)
    actual, expected = (
        evaluation.holdout_report(fitted_model, samples).first()
        for fitted_model in (model, spark_ml_model)
    )
    assert actual.rmse == pytest.approx(expected.rmse, rel=0.02)
    assert dict(model.importances()) == pytest.approx(
        dict(spark_ml_model.importances()), abs=0.01
    )


def test_forest_is_independent_of_block_size_and_partitioning(samples, model):
    with patch.object(forests, "ROWS_PER_BLOCK", 20_000):
        refitted_model = StrikeoutModel.fit(
            samples.repartition(3), model.features, SETTINGS
        )
    assert refitted_model.forest.thresholds == model.forest.thresholds
    np.testing.assert_equal(refitted_model.forest.trees, model.forest.trees)


def test_save_and_load_preserves_predictions(spark, tmp_path, model):
    model.save(spark, str(tmp_path))
    loaded_model = StrikeoutModel.load(spark, str(tmp_path))
    features_df = spark.createDataFrame(
        [(0.5, 0.9), (None, np.nan), (np.inf, -3.0)], "age double, era double"
    )
    assert_rows_equal(
        loaded_model.predict(features_df).drop("era"),
        model.predict(features_df).drop("era"),
        tolerance=0,
    )
    assert loaded_model.importances() == model.importances()


def test_tree_splits_match_exhaustive_search():
    rng = np.random.default_rng(1)
    bins = rng.integers(0, forests.BINS, (400, 2), np.uint8)
    weights = rng.integers(1, 4, 400).astype(float)
    targets = rng.normal(size=400)

    def weighted_mean(mask):
        return np.average(targets[mask], weights=weights[mask])

    def weighted_squared_error(split):
        return sum(
            (weights[mask] * (targets[mask] - weighted_mean(mask)) ** 2).sum()
            for mask in split
        )

    def predict_by_exhaustive_search(mask, depth):
        splits = [
            (mask & (column <= threshold), mask & (column > threshold))
            for column in bins.T
            for threshold in set(column[mask])
        ]
        splits = [split for split in splits if split[1].any()]
        if not depth or not splits:
            return mask * weighted_mean(mask)
        return sum(
            predict_by_exhaustive_search(child_mask, depth - 1)
            for child_mask in min(splits, key=weighted_squared_error)
        )

    tree = forests.Tree.root(2)
    for _ in range(4):
        tree = tree.deepened(tree.histogram(bins, weights, weights * targets))
    assert tree.values[tree.leaves(bins)] == pytest.approx(
        predict_by_exhaustive_search(np.full(400, True), 4)
    )


def test_holdout_report_scores_only_holdout_samples(samples, model):
    with patch.object(
        StrikeoutModel, "predict", side_effect=model.predict
    ) as predict_spy:
        report = evaluation.holdout_report(model, samples).first()
    assert (report.train_count, report.test_count) == (56_000, 14_000)
    assert predict_spy.call_args.args[0].count() == 14_000


def test_large_training_run_publishes_model_and_report(spark, tmp_path, samples):
    training_df = samples.selectExpr(
        "age", "era", "whip", "int(target * 10) strikeouts", "10 games"
    )
    run = training.train(training_df, SETTINGS).publish(str(tmp_path))
    (report,) = (
        json.loads(path.read_text()) for path in tmp_path.glob("*/report.json")
    )
    assert report["quality"][0]["rmse"] < report["quality"][0]["baseline_rmse"] / 2
    loaded_model = StrikeoutModel.load(spark, str(tmp_path))
    assert isinstance(loaded_model.forest, forests.BinnedForest)
    np.testing.assert_equal(loaded_model.forest.trees, run.model.forest.trees)
