import json
import math
from statistics import fmean, pstdev

import pytest

from moundwork.errors import MissingColumnsError, NoDataError
from moundwork.plans.betting.queries import model_line_edges
from moundwork.plans.model import evaluation, queries, samples, scoring, training
from moundwork.plans.model.forest import Settings
from moundwork.plans.seasons.sources import select_basic_stats
from moundwork.sources.tables import read_table
from moundwork.statements import statement
from moundwork.streaming.queries import stream_score_requests
from tests.builders import NOON, make_basic_stats_df
from tests.support import (
    assert_rows_equal,
    reference_normalize_name,
    run_sql,
    session_settings,
)

SMALL_FOREST = Settings(trees=10, max_depth=5)


def rmse(errors):
    return math.sqrt(fmean(error**2 for error in errors))


def get_expected_rows(data_dir, name):
    return run_sql(data_dir, statement(name)).fetchall()


@pytest.fixture(scope="module")
def run(spark, medium_data):
    return training.train(
        select_basic_stats(read_table(spark, medium_data, "season_basic"))
    )


def collect_predictions(spark, model, features):
    rows = model.predict(
        spark.createDataFrame(
            list(set(features)), "age double, era double, whip double"
        )
    ).collect()
    return {(row.age, row.era, row.whip): row.predicted for row in rows}


def test_samples_drop_null_features_and_impute_infinite_values_with_median(spark):
    rows = [
        {"era": 1.0},
        {"era": 2.0},
        {"era": -math.inf},
        {"era": math.nan},
        {"era": 50.0, "g": 0},
        {"era": 50.0, "so": None},
    ]
    assert_rows_equal(
        samples.build_season_samples(make_basic_stats_df(spark, *rows)).select(
            "era", "imputed"
        ),
        [(1.0, False), (2.0, False), (1.5, True)],
    )


def test_samples_use_available_feature_columns(spark):
    source_df = make_basic_stats_df(spark, {"age": None})
    assert samples.build_season_samples(source_df.drop("age")).count() == 1
    with pytest.raises(MissingColumnsError):
        samples.build_season_samples(source_df.drop("age", "era", "whip"))


def test_feature_statistics_handle_empty_and_constant_input(spark):
    empty_df = select_basic_stats(make_basic_stats_df(spark))
    assert_rows_equal(
        samples.compute_feature_statistics(empty_df),
        [(name, 0, 0, *[None] * 4) for name in ("age", "era", "whip", "target")],
    )
    constant_df = make_basic_stats_df(
        spark,
        {"so": 1, "era": 0.1},
        {"so": 2, "era": 0.1},
        {"so": 4, "era": 0.1},
        {"era": math.inf},
        {"era": None},
    )
    assert_rows_equal(
        samples.screen_features(constant_df, ["era"]), [("era", 1, 1, 3, None)]
    )
    with pytest.raises(NoDataError):
        training.train(empty_df)


def test_demo_and_residuals_are_empty_without_samples(spark, tmp_path):
    make_basic_stats_df(spark, {"g": 0}).write.parquet(
        str(tmp_path / "season_basic.parquet")
    )
    assert queries.sample_pitcher_demo(spark, str(tmp_path)).isEmpty()
    assert queries.model_holdout_residuals(spark, str(tmp_path)).isEmpty()


def test_approx_medians_are_within_rank_error_bound(spark, data_dir):
    rows = queries.approx_feature_medians(spark, data_dir).collect()
    assert sorted(row.feature for row in rows) == ["age", "era", "whip"]
    for row in rows:
        values = [
            v
            for (v,) in run_sql(
                data_dir,
                f"SELECT {row.feature} FROM ({statement('usable_season_rows')})",
            ).fetchall()
        ]
        finite = [value for value in values if math.isfinite(value)]
        assert (row.finite_count, row.infinite_count) == (
            len(finite),
            len(values) - len(finite),
        )
        assert (
            sum(value < row.median_estimate for value in finite)
            <= 0.501 * len(finite) + 1
        )
        assert (
            sum(value <= row.median_estimate for value in finite)
            >= 0.499 * len(finite) - 1
        )


def test_quality_report_matches_holdout_metrics(run):
    rows = run.model.predict(run.samples).collect()
    test_rows = [row for row in rows if row.held_out]
    train_mean = fmean(row.target for row in rows if not row.held_out)
    errors = [row.target - row.estimate for row in test_rows]
    counts = (len(rows), len(rows) - len(test_rows), math.ceil(len(rows) / 5))
    r2 = 1 - (rmse(errors) / pstdev(row.target for row in test_rows)) ** 2
    metrics = (
        fmean(map(abs, errors)),
        rmse(errors),
        r2,
        rmse(row.target - train_mean for row in test_rows),
    )
    assert_rows_equal(
        run.quality,
        [("age,era,whip", *counts, fmean(row.target for row in rows), *metrics)],
    )
    assert metrics[1] < metrics[3]


def test_training_is_independent_of_partitioning(spark, small_data):
    stats_df = select_basic_stats(read_table(spark, small_data, "season_basic"))
    expected = training.train(stats_df, SMALL_FOREST).predictions().collect()
    with session_settings(spark, {"spark.sql.shuffle.partitions": "3"}):
        assert_rows_equal(
            training.train(stats_df.repartition(5), SMALL_FOREST).predictions(),
            expected,
            tolerance=0,
        )


def test_holdout_residuals(spark, medium_data, run):
    rows = queries.model_holdout_residuals(spark, medium_data).collect()
    assert_rows_equal(
        [row[:7] for row in rows],
        [
            (*row[:3], *row[4:8])
            for row in get_expected_rows(medium_data, "model_samples")
        ],
    )
    assert sum(row.split == "test" for row in rows) == math.ceil(len(rows) / 5)
    predictions = collect_predictions(spark, run.model, [row[3:6] for row in rows])
    assert all(
        row.predicted == predictions[row[3:6]] == round(row.predicted, 2)
        for row in rows
    )
    assert all(row.abs_error == abs(row.predicted - row.target) for row in rows)


def test_feature_importances(spark, small_data):
    rows = (
        queries.model_feature_importances(spark, small_data).orderBy("place").collect()
    )
    assert [row.place for row in rows] == [1, 2, 3] and {
        row.feature for row in rows
    } == {"age", "era", "whip"}
    assert rows[0].importance >= rows[1].importance >= rows[2].importance >= 0
    assert sum(row.importance for row in rows) == pytest.approx(1)
    assert rows[0].sample_count == len(get_expected_rows(small_data, "model_samples"))


def test_demo_scores_one_existing_sample(spark, medium_data, run):
    (row,) = queries.sample_pitcher_demo(spark, medium_data).collect()
    all_samples = [
        (*sample[:3], *sample[4:8])
        for sample in get_expected_rows(medium_data, "model_samples")
    ]
    assert row[:7] in all_samples
    assert (row.sample_count, row.target_mean) == (
        len(all_samples),
        pytest.approx(fmean(sample[-1] for sample in all_samples)),
    )
    rerun_row = evaluation.predict_random_sample(
        run.model, run.samples, seed=42
    ).first()
    assert (rerun_row.name, rerun_row.predicted, rerun_row.difference) == (
        row.raw_name,
        row.predicted,
        abs(row.predicted - row.target),
    )


def test_batch_and_streaming_scores_match_model_predictions(spark, medium_data, run):
    batch_rows = queries.score_requests_batch(spark, medium_data).collect()
    inputs = get_expected_rows(medium_data, "score_inputs_resolve")
    assert_rows_equal([row[:4] for row in batch_rows], [row[:4] for row in inputs])
    predictions = collect_predictions(
        spark, run.model, [row[1:4] for row in batch_rows]
    )
    assert all(row.predicted == predictions[row[1:4]] for row in batch_rows)
    streamed_df = stream_score_requests(spark, medium_data)
    assert_rows_equal(streamed_df.drop("submitted_at", "defaulted_fields"), batch_rows)
    assert_rows_equal(
        streamed_df.select("score_id", "defaulted_fields"),
        [(row[0], 3 - row.count("given")) for row in inputs],
    )


def test_line_edges_use_prior_season_stint_with_most_games(spark, medium_data, run):
    top_stint_features = {}
    for season, name, _, _, *features, _, _ in sorted(
        get_expected_rows(medium_data, "model_samples"), key=lambda s: (-s[3], *s[4:7])
    ):
        if reference_normalize_name(name):
            top_stint_features.setdefault(
                (season, reference_normalize_name(name)), tuple(features)
            )
    predictions = collect_predictions(spark, run.model, top_stint_features.values())
    expected = []
    for board_id, day, pitcher, _, line, *_ in get_expected_rows(
        medium_data, "daily_line_movement"
    ):
        edge_fields = (None,) * 5 + ("none",)
        if features := top_stint_features.get(
            (day.year - 1, reference_normalize_name(pitcher))
        ):
            edge = predictions[features] - line
            edge_fields = (
                *features,
                predictions[features],
                edge,
                "over" if edge > 0 else "under" if edge < 0 else "none",
            )
        expected.append((board_id, day, pitcher, line, *edge_fields))
    assert_rows_equal(model_line_edges(spark, medium_data), expected)


def test_input_drift_counts_only_provided_values_as_out_of_range(spark):
    training_df = spark.createDataFrame([(20.0,), (40.0,)], "age double")
    request_rows = [
        (NOON, age) for age in ("20", "40", "19.5", "41", "4e9", None, "", "old")
    ]
    requests_df = spark.createDataFrame(
        request_rows, "submitted_at timestamp_ntz, age string"
    )
    assert_rows_equal(
        scoring.compute_input_drift(requests_df, training_df),
        [("2025-07", "age", 8, 3, 1, 2)],
    )


def test_seasons_to_predictions(spark, medium_data):
    sql = f"""SELECT season, name, team, age, if(isinf(era), median(era) FILTER (isfinite(era)) OVER (), era),
            if(isinf(whip), median(whip) FILTER (isfinite(whip)) OVER (), whip), strikeouts / games
        FROM ({statement('season_training_build')}) WHERE games <> 0"""
    rows = queries.seasons_to_predictions(spark, medium_data).collect()
    assert_rows_equal([row[:7] for row in rows], run_sql(medium_data, sql).fetchall())
    test_rows = [row for row in rows if row.held_out]
    train_mean = fmean(row.actual for row in rows if not row.held_out)
    assert len(test_rows) == math.ceil(len(rows) / 5)
    assert rmse(row.actual - row.predicted for row in test_rows) < rmse(
        row.actual - train_mean for row in test_rows
    )


def test_cross_validation_predicts_each_sample_once(spark, medium_data):
    targets = [row[7] for row in get_expected_rows(medium_data, "model_samples")]
    rows = queries.model_cross_validation(spark, medium_data).orderBy("rmse").collect()
    assert_rows_equal(
        [row[:3] for row in rows],
        [(depth, len(targets), pstdev(targets)) for depth in (4, 7, 10)],
    )
    assert [row.is_best for row in rows] == [True, False, False]
    assert 0 < rows[0].mae <= rows[0].rmse < rows[0].target_stddev


def test_backtest_trains_only_on_prior_seasons(spark, medium_data):
    season_targets = [
        (row[0], row[7]) for row in get_expected_rows(medium_data, "model_samples")
    ]
    expected = []
    for test_season in sorted({season for season, _ in season_targets})[1:]:
        train_targets = [
            target for season, target in season_targets if season < test_season
        ]
        train_mean = fmean(train_targets)
        errors = [
            target - train_mean
            for season, target in season_targets
            if season == test_season
        ]
        expected.append((test_season, len(train_targets), len(errors), rmse(errors)))
    rows = queries.model_season_backtest(spark, medium_data).collect()
    assert_rows_equal([row[:4] for row in rows], expected)
    assert all(0 < row.mae <= row.rmse < row.baseline_rmse for row in rows)


def test_wide_feature_set_has_lower_rmse_than_basic(spark, medium_data):
    basic, wide = (
        queries.model_wide_features(spark, medium_data).orderBy("feature_set").collect()
    )
    sample_count = sum(
        row[6] != 0 for row in get_expected_rows(medium_data, "season_training_build")
    )
    split_sizes = (
        sample_count - math.ceil(sample_count / 5),
        math.ceil(sample_count / 5),
    )
    assert (basic[:4], wide[:4]) == (
        ("basic", 3, *split_sizes),
        ("wide", 13, *split_sizes),
    )
    assert wide.rmse < basic.rmse
    assert (len(basic.top_features), len(wide.top_features)) == (3, 5)
