"""Train, evaluate and optionally save a model from files or tables."""

from __future__ import annotations

import json
import logging
from collections.abc import Collection
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import cached_property

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame

from moundwork.operators.columns import SourceColumn, existing_columns
from moundwork.plans.model import evaluation
from moundwork.plans.model.forest import (
    DEFAULT_SETTINGS,
    Settings,
    StrikeoutModel,
    assign_holdout_split,
)
from moundwork.plans.model.samples import (
    FEATURES,
    get_available_features,
    compute_feature_statistics,
    prepare_samples,
)
from moundwork.plans.seasons.files import load_training_files, training_headers
from moundwork.plans.seasons.folder import TrainingFolder
from moundwork.plans.seasons.training import DEFAULT_SEASONS
from moundwork.sources.csv_files import CsvFiles
from moundwork.sources.filesystem import Folder
from moundwork.sources.scratch import materialise

log = logging.getLogger(__name__)

_MODEL_INPUTS = (*FEATURES, "strikeouts", "games")
_SAMPLE_ID_COLUMNS = ("season", "name", "team")


@dataclass(frozen=True)
class TrainingRun:
    """A fitted model, its input rows, and the prepared samples with their train/test split."""

    model: StrikeoutModel
    rows: DataFrame
    samples: DataFrame

    @cached_property
    def quality(self) -> DataFrame:
        """A single row of sample counts and holdout error metrics."""
        return materialise(evaluation.holdout_report(self.model, self.samples))

    def predictions(self) -> DataFrame:
        """Return every sample with its `actual` and `predicted` strikeouts per game and its `held_out` flag."""
        sample_columns = [
            *existing_columns(self.samples, _SAMPLE_ID_COLUMNS),
            *self.model.features,
        ]
        scored_df = self.model.predict(self.samples).withColumnRenamed(
            "target", "actual"
        )
        return scored_df.select(*sample_columns, "actual", "held_out", "predicted")

    def statistics(self) -> DataFrame:
        return compute_feature_statistics(self.rows)

    def importances(self) -> DataFrame:
        return evaluation.importance_report(self.model, self.samples)

    def publish(self, model_path: str) -> TrainingRun:
        """Save the model along with a `report.json` of feature statistics, importances and holdout metrics."""
        spark = self.rows.sparkSession
        sections = {
            "statistics": self.statistics,
            "importances": self.importances,
            "quality": lambda: self.quality,
        }
        collect_section = inheritable_thread_target(spark)(
            lambda build_df: [row.asDict() for row in build_df().collect()]
        )
        with ThreadPoolExecutor(len(sections)) as pool:
            results = pool.map(collect_section, sections.values())
            model_dir = self.model.save(spark, model_path)
            report = dict(zip(sections, results))
        Folder(spark, model_dir).create_text(
            "report.json", json.dumps(report, indent=2)
        )
        for row in sum(report.values(), []):
            log.info("%s", ", ".join(f"{name} {value}" for name, value in row.items()))
        return self


def train(
    df: DataFrame, settings: Settings = DEFAULT_SETTINGS, model_path: str | None = None
) -> TrainingRun:
    """Fit a model on rows with strikeouts, games and at least one feature; save it if `model_path` is set."""
    df = df.select(*existing_columns(df, [*_SAMPLE_ID_COLUMNS, *_MODEL_INPUTS]))
    samples = assign_holdout_split(prepare_samples(df), settings)
    run = TrainingRun(
        StrikeoutModel.fit(samples, get_available_features(df), settings), df, samples
    )
    if model_path:
        run.model.save(df.sparkSession, model_path)
    return run


def train_from_files(
    files: CsvFiles, model_path: str, settings: Settings = DEFAULT_SETTINGS
) -> TrainingRun:
    """Train and publish a model from all `pitcher_training_data_*.csv` files, using the features present in any of them."""
    columns = [
        SourceColumn(name, "double") for name in training_headers(files, _MODEL_INPUTS)
    ]
    return train(materialise(load_training_files(files, columns)), settings).publish(
        model_path
    )


def train_from_folder(
    folder: TrainingFolder, model_path: str, settings: Settings = DEFAULT_SETTINGS
) -> TrainingRun:
    """Train and publish a model from an existing training folder, without rebuilding it."""
    df = folder.read()
    df = materialise(
        df.select(*existing_columns(df, [*_SAMPLE_ID_COLUMNS, *_MODEL_INPUTS]))
    )
    return train(df, settings).publish(model_path)


def build_and_train(
    basic_df: DataFrame,
    advanced_df: DataFrame | None,
    folder: TrainingFolder,
    model_path: str,
    seasons: Collection[int] = DEFAULT_SEASONS,
    settings: Settings = DEFAULT_SETTINGS,
) -> TrainingRun:
    """Write the training tables, then train and publish a model from them."""
    folder.build(basic_df, advanced_df, seasons)
    return train_from_folder(folder, model_path, settings)
