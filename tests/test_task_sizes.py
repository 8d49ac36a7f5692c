"""Test that per-task work stays bounded as the input grows."""

from datetime import date
from unittest.mock import patch

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter

from moundwork.operators import frames
from moundwork.plans.pitches.feed import PitchStore
from moundwork.plans.pitches.monitoring import compute_delivery_metrics
from moundwork.plans.seasons import folder
from moundwork.sources.stored import Load
from moundwork.streaming.pitches import DailyPitchTotals
from tests import builders
from tests.support import assert_rows_equal

NUM_GAMES = 600


@pytest.fixture
def feed(spark):
    with patch.object(frames, "ROWS_PER_TASK", 50):
        yield builders.pitches(
            spark,
            *({"game_id": game_id, "pitch_number": 1} for game_id in range(NUM_GAMES)),
        )


def test_large_pitch_batch_is_split_across_tasks(spark, tmp_path, feed):
    job = DailyPitchTotals(spark, str(tmp_path), buckets=1)
    job.merge(job.prepare(feed.union(feed)), Load("stream", 0))
    assert (
        max(
            pq.read_metadata(file).num_rows
            for file in (tmp_path / "pitches").rglob("*.parquet")
        )
        <= 50
    )
    assert_rows_equal(job.result().select("pitches"), [(NUM_GAMES,)])


@pytest.mark.parametrize("single_files", [False, True])
def test_season_with_join_fanout_is_split_into_bounded_files(
    spark, tmp_path, single_files
):
    blank_name_rows = (
        {"season": season, "name": "", "era": n % 2 + 1.0}
        for season in (2023, 2024)
        for n in range(20)
    )
    training_folder = folder.TrainingFolder(spark, str(tmp_path), single_files)
    with patch.object(folder, "ROWS_PER_FILE", 50):
        assert training_folder.build(
            builders.make_basic_stats_df(spark, *blank_name_rows), None, [2023, 2024]
        ) == {2023: 20, 2024: 400}
    row_counts = [
        len(file.read_text().splitlines()) - 1
        for file in tmp_path.rglob("*.csv")
        if file.is_file()
    ]
    assert (
        max(row_counts) == (400 if single_files else 50)
        and (tmp_path / folder.season_file_name(2023)).is_file()
    )
    assert_rows_equal(
        training_folder.summary(), [(2023, 20, 20, 0, 1400), (2024, 400, 0, 0, 28_000)]
    )


def test_delivery_metrics_scale_partitions_with_input_before_aggregating(feed):
    metrics_df = compute_delivery_metrics(feed.union(feed))
    first_shuffle = (
        metrics_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .rpartition("Exchange")[2]
    )
    assert ", 24)" in first_shuffle.splitlines()[0] and "Aggregate" not in first_shuffle
    assert_rows_equal(metrics_df, [("2025-06", NUM_GAMES, NUM_GAMES, 0, NUM_GAMES, 30)])


def test_merge_shuffles_once_when_game_changes_partition(spark, tmp_path, feed):
    store = PitchStore(spark, str(tmp_path), "month")
    corrected_date = date(2025, 4, 1)
    store.merge(feed)
    with patch.object(
        DataFrameWriter, "save", autospec=True, side_effect=DataFrameWriter.save
    ) as save_spy:
        store.merge(
            builders.pitches(
                spark,
                {
                    "game_id": 500,
                    "game_date": corrected_date,
                    "loaded_at": builders.minutes_after_noon(1),
                },
            )
        )
    plan = (
        save_spy.call_args.args[0]._df._jdf.queryExecution().executedPlan().toString()
    )
    assert plan.count(" Exchange ") == 1
    expected = [
        (game_id, corrected_date if game_id == 500 else date(2025, 6, 1), builders.NOON)
        for game_id in range(NUM_GAMES)
    ]
    assert_rows_equal(
        store.read().select("game_id", "game_date", "first_loaded_at"), expected
    )
