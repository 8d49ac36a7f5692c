"""Training, scoring and persistence for the random forest that predicts strikeouts per game."""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import RandomForestRegressionModel, RandomForestRegressor
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from moundwork.errors import ModelNotTrainedError, NoDataError, NoSamplesError
from moundwork.functions.numbers import nan_to_null
from moundwork.operators.forests import MAX_DEPTH, BinnedForest
from moundwork.operators.sampling import (
    repartition_deterministically,
    flag_lowest_random_keys,
    fraction_to_count,
    with_random_key,
)
from moundwork.sources.filesystem import CommitLog
from moundwork.sources.scratch import materialise

# Targets are quantised to multiples of this power of two. Their floating-point sums are then exact in any
# order, so task completion order can't affect tie-breaking between equally good splits.
_TARGET_STEP = 2.0**-12

# Training sets up to this size use Spark ML's random forest. Larger ones use `BinnedForest`.
FEW_SAMPLES = 50_000


@dataclass(frozen=True)
class Settings:
    """Random forest hyperparameters and train/test split settings."""

    trees: int = 100
    max_depth: int = 10
    seed: int = 42
    test_share: float = 0.2

    def __post_init__(self):
        if not 0 <= self.test_share < 1:
            raise ValueError(
                f"test_share must be at least 0 and below 1, not {self.test_share}."
            )


DEFAULT_SETTINGS = Settings()


def assign_holdout_split(
    samples: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Add a random key (`lot`) and flag a random `test_share` of the samples, rounded up, as `held_out`."""
    keyed_samples = materialise(with_random_key(samples, settings.seed))
    return flag_lowest_random_keys(
        keyed_samples,
        fraction_to_count(keyed_samples.count(), settings.test_share),
        "held_out",
    )


@dataclass(frozen=True)
class StrikeoutModel:
    """A fitted forest with its ordered feature names and the feature means over all samples."""

    forest: RandomForestRegressionModel | BinnedForest
    features: tuple[str, ...]
    means: dict[str, float | None]

    @classmethod
    def fit(
        cls,
        samples: DataFrame,
        features: Sequence[str],
        settings: Settings = DEFAULT_SETTINGS,
    ) -> StrikeoutModel:
        """Fit `target` on the samples that aren't `held_out`. Requires the columns added by `assign_holdout_split`."""
        counts = (F.count("*"), F.count_if(~F.col("held_out")))
        sample_count, train_count, *means = samples.agg(
            *counts, *map(F.avg, features)
        ).first()
        if not sample_count:
            raise NoSamplesError("There are no samples to train on.")
        if not train_count:
            raise NoDataError(
                "There are no samples to train on once the test share is held out."
            )
        quantised_target = F.round(F.col("target") / _TARGET_STEP) * _TARGET_STEP
        train_samples = samples.filter(~F.col("held_out")).select(
            "lot", *features, quantised_target.alias("target")
        )
        if train_count > FEW_SAMPLES and 1 <= settings.max_depth <= MAX_DEPTH:
            assembled = train_samples.select(
                "lot",
                F.array(*_feature_columns(train_samples, features)).alias("inputs"),
                "target",
            )
            forest = BinnedForest.fit(
                assembled,
                train_count,
                settings.trees,
                settings.max_depth,
                settings.seed,
            )
            return cls(forest, tuple(features), dict(zip(features, means)))
        regressor = RandomForestRegressor(
            featuresCol="_features",
            labelCol="target",
            predictionCol="estimate",
            numTrees=settings.trees,
            maxDepth=settings.max_depth,
            seed=settings.seed,
            featureSubsetStrategy="all",
            cacheNodeIds=True,
        )
        forest = regressor.fit(
            _with_feature_vector(
                repartition_deterministically(train_samples, "lot", train_count),
                features,
            )
        )
        return cls(forest, tuple(features), dict(zip(features, means)))

    def predict(self, rows: DataFrame) -> DataFrame:
        """Add the raw prediction as `estimate` and, rounded half to even at two decimals, as `predicted`.

        Null or missing features are treated as 0. Other columns pass through and don't affect the prediction.
        """
        if isinstance(self.forest, BinnedForest):
            predictions = rows.withColumn(
                "estimate",
                self.forest.estimate(F.array(*_feature_columns(rows, self.features))),
            )
        else:
            predictions = self.forest.transform(
                _with_feature_vector(rows, self.features)
            ).drop("_features")
        return predictions.withColumn("predicted", F.bround("estimate", 2))

    def importances(self) -> list[tuple[str, float]]:
        """Return each feature's importance (its share of the impurity reduction), in descending order."""
        is_binned = isinstance(self.forest, BinnedForest)
        scores = (
            self.forest.importances()
            if is_binned
            else self.forest.featureImportances.toArray().tolist()
        )
        return sorted(zip(self.features, scores), key=lambda pair: (-pair[1], pair[0]))

    def save(self, spark: SparkSession, path: str) -> str:
        """Publish the model under `path` and return its directory. Readers see the previous model until the commit."""
        commit_log = CommitLog(spark, path)
        model_dir = f"forest-{uuid.uuid4().hex[:12]}"
        metadata = {"forest": model_dir, "features": self.features, "means": self.means}
        if isinstance(self.forest, BinnedForest):
            self.forest.save(spark, f"{path}/{model_dir}")
            metadata["binned"] = True
        else:
            self.forest.save(f"{path}/{model_dir}")
        commit_log.publish(metadata, after=commit_log.latest())
        return f"{path}/{model_dir}"

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> StrikeoutModel:
        metadata = CommitLog(spark, path).latest()
        if not metadata or "forest" not in metadata:
            raise ModelNotTrainedError(
                f"There is no trained model in {path}; train and save one first."
            )
        model_dir = f"{path}/{metadata['forest']}"
        forest = (
            BinnedForest.load(spark, model_dir)
            if metadata.get("binned")
            else RandomForestRegressionModel.load(model_dir)
        )
        return cls(forest, tuple(metadata["features"]), metadata["means"])


def _feature_columns(rows: DataFrame, features: Sequence[str]) -> list[Column]:
    available_columns = {
        name: nan_to_null(F.col(name).cast("double"))
        for name in features
        if name in rows.columns
    }
    return [
        F.coalesce(available_columns.get(name, F.lit(None)), F.lit(0.0))
        for name in features
    ]


def _with_feature_vector(rows: DataFrame, features: Sequence[str]) -> DataFrame:
    inputs = {
        f"_input_{name}": column
        for name, column in zip(features, _feature_columns(rows, features))
    }
    assembler = VectorAssembler(inputCols=list(inputs), outputCol="_features")
    return assembler.transform(rows.withColumns(inputs)).drop(*inputs)
