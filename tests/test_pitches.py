import math
from bisect import bisect_left, bisect_right
from datetime import date, datetime

import numpy as np
import pytest

from moundwork.plans.pitches import games, monitoring, queries, rollup, styles
from moundwork.plans.pitches.feed import PitchStore, deduplicate_pitches
from moundwork.sources.stored import Load
from moundwork.sources.tables import read_table
from moundwork.statements import statement
from tests.builders import NOON, minutes_after_noon, pitches
from tests.support import Stop, assert_rows_equal, run_sql, fail_at_commit

JUNE_1 = date(2025, 6, 1)
JUNE_2 = date(2025, 6, 2)
JULY_1 = date(2025, 7, 1)


def compute_standardised_profiles(data_dir):
    result = run_sql(
        data_dir,
        f"SELECT pitcher_id, mean_speed, max_speed, mean_spin FROM ({statement('pitcher_pitch_rollup')})",
    )
    complete_rows = sorted(row for row in result.fetchall() if None not in row)
    values = np.array([row[1:] for row in complete_rows])
    return [row[0] for row in complete_rows], (
        values - values.mean(axis=0)
    ) / values.std(axis=0)


def test_rollup_breaks_ties_applies_defaults_and_uses_first_handedness(spark):
    pitches_df = pitches(
        spark,
        {"pitch_name": "Slider", "zone": 9, "release_speed": math.nan, "balls": 1},
        {
            "pitch_name": "Curve",
            "zone": 10,
            "release_speed": 90.0,
            "p_throws": "R",
            "stand": "L",
        },
        {"release_speed": 80.0, "p_throws": "L", "game_date": JUNE_2, "balls": 2},
        {"pitcher": 8},
        {"pitcher": None},
        {"pitch_type": None},
        {"game_date": JULY_1},
    )
    assert_rows_equal(
        rollup.build_pitcher_profiles(pitches_df, JUNE_1, JUNE_2),
        [
            (7, "Pitcher_7", 3, 2, 85.0, 90.0, None, "Curve", 9, "R", "L", 3, 0),
            (8, "Pitcher_8", 1, 1, None, None, None, "Unknown", 0, None, "R", 0, 0),
        ],
    )


def test_rollup_handles_missing_optional_columns_and_empty_date_range(spark):
    pitches_df = pitches(spark, {"zone": 3}).select(
        "pitcher", "pitch_type", "game_date", "zone"
    )
    profiles_df = rollup.build_pitcher_profiles(pitches_df, JUNE_1, JUNE_1)
    assert profiles_df.columns == [
        "pitcher_id",
        "pitcher_name",
        "total_pitches",
        "games_pitched",
        "top_zone",
    ]
    assert_rows_equal(profiles_df, [(7, "Pitcher_7", 1, 1, 3)])
    assert rollup.build_pitcher_profiles(pitches_df, JULY_1, JUNE_1).isEmpty()


def test_incremental_rollup_resumes_idempotently_after_failure(
    spark, small_data, tmp_path
):
    pitches_df = read_table(spark, small_data, "pitch_events")
    load_filters = {
        "early": "at_bat_number < 20",
        "none": "false",
        "late": "at_bat_number >= 20",
    }

    def merge_all_loads():
        for name, condition in load_filters.items():
            rollup.RollupStore(spark, str(tmp_path)).merge(
                pitches_df.filter(condition), Load(name)
            )

    with fail_at_commit(3), pytest.raises(Stop):
        merge_all_loads()
    merge_all_loads()
    merge_all_loads()
    assert_rows_equal(
        rollup.RollupStore(spark, str(tmp_path)).profiles(),
        rollup.build_pitcher_profiles(pitches_df, date.min, date.max),
    )


def test_rollup_merge_does_not_rewrite_other_date_partitions(spark, tmp_path):
    store = rollup.RollupStore(spark, str(tmp_path))
    store.merge(
        pitches(spark, {"game_date": JUNE_2, "zone": 4, "p_throws": "R"}),
        Load("on time"),
    )
    partition_before = store.table.folders()["2025-06-02"]
    store.merge(pitches(spark, {"zone": 9, "p_throws": "L"}, {"zone": 9}), Load("late"))
    assert store.table.folders()["2025-06-02"] == partition_before
    assert_rows_equal(
        store.profiles().select(
            "total_pitches", "games_pitched", "top_zone", "p_throws"
        ),
        [(3, 2, 9, "L")],
    )


def test_delivery_metrics_distinguish_duplicates_corrections_and_late_arrivals(spark):
    on_time = {"loaded_at": datetime(2025, 6, 3, 23)}
    next_day = {"loaded_at": datetime(2025, 6, 4)}
    pitches_df = pitches(spark, on_time, on_time, next_day).union(
        pitches(spark, on_time, {"loaded_at": NOON})
    )
    assert_rows_equal(
        monitoring.compute_delivery_metrics(pitches_df), [("2025-06", 3, 2, 1, 1, 30)]
    )


@pytest.mark.parametrize("order", [(0, 1), (1, 0, 1)])
def test_upsert_replaces_entire_row_across_date_partitions(spark, tmp_path, order):
    initial_df = pitches(
        spark, {"release_speed": 99.0}, {"game_id": 2, "game_date": JUNE_2}
    )
    loads = [
        initial_df,
        pitches(
            spark,
            {
                "game_date": JULY_1,
                "pitcher": None,
                "release_speed": math.nan,
                "loaded_at": minutes_after_noon(5),
            },
        ),
    ]
    store = PitchStore(spark, str(tmp_path))
    for index in order:
        store.merge(loads[index])
    assert_rows_equal(store.read(), deduplicate_pitches(loads[0].union(loads[1])))
    july_df = store.read(JULY_1, JULY_1)
    assert_rows_equal(
        july_df.select("pitcher", "release_speed", "first_loaded_at"),
        [(None, None, NOON)],
    )
    assert all("2025-07-01" in file for file in july_df.inputFiles())


def test_recent_form_handles_same_day_games_and_season_boundaries(spark):
    game_dates = [date(2024, 9, 30)] * 7 + [date(2025, 4, 1)] + [date(2025, 4, 3)] * 2
    game_lines_df = spark.createDataFrame(
        [
            (7, index, game_date, index, 20)
            for index, game_date in enumerate(game_dates)
        ],
        "pitcher long, game_id long, game_date date, strikeouts long, batters_faced long",
    )
    recent_form_df = (
        games.compute_recent_form(game_lines_df)
        .filter("game_id IN (0, 2, 7, 9)")
        .drop("pitcher", "game_date", "strikeouts")
    )
    assert_rows_equal(
        recent_form_df,
        [
            (0, 0, None, None, None, None),
            (2, 2, 0.5, 0.025, 0.5, 0),
            (7, 5, 4.0, 0.2, None, 183),
            (9, 5, 6.0, 0.3, 7.5, 0),
        ],
    )


def test_approx_speed_quantiles_are_within_rank_error_bound(spark, data_dir):
    sql = """SELECT year(game_date), pitch_type, list(release_speed ORDER BY release_speed) FROM pitch_events
        WHERE pitch_type IS NOT NULL AND isfinite(release_speed) GROUP BY ALL"""
    speeds = {
        (season, pitch_type): values
        for season, pitch_type, values in run_sql(data_dir, sql).fetchall()
    }
    rows = queries.approx_speed_quantiles(spark, data_dir).collect()
    assert {(row.season, row.pitch_type): row.pitches for row in rows} == {
        key: len(v) for key, v in speeds.items()
    }
    for row in rows:
        values = speeds[row.season, row.pitch_type]
        for name, quantile in monitoring.SPEED_QUANTILES.items():
            assert bisect_left(values, row[name]) <= (quantile + 0.01) * len(values) + 1
            assert (
                bisect_right(values, row[name]) >= (quantile - 0.01) * len(values) - 1
            )


def test_approx_distinct_counts_are_within_tolerance_and_ignore_duplicates_and_order(
    spark, data_dir
):
    sql = """SELECT coalesce(month, 'all'), count(*), count(DISTINCT pitcher), count(DISTINCT (pitcher, game_date)),
            count(DISTINCT (pitcher, batter)) FILTER (batter IS NOT NULL)
        FROM (SELECT *, strftime(game_date, '%Y-%m') AS month FROM pitch_events)
        WHERE pitcher IS NOT NULL AND pitch_type IS NOT NULL GROUP BY ROLLUP (month)"""
    estimates_df = queries.approx_feed_distincts(spark, data_dir)
    for actual, expected in zip(
        sorted(estimates_df.collect()),
        sorted(run_sql(data_dir, sql).fetchall()),
        strict=True,
    ):
        assert actual[:2] == expected[:2]
        assert actual[2:] == pytest.approx(expected[2:], rel=0.05, abs=2)
    pitches_df = read_table(spark, data_dir, "pitch_events")
    assert_rows_equal(
        monitoring.estimate_distinct_counts(
            pitches_df.union(pitches_df).repartition(5)
        ).drop("row_count"),
        estimates_df.drop("row_count"),
    )


def test_similar_pitchers_match_brute_force_nearest_neighbours(spark, data_dir):
    pitcher_ids, points = compute_standardised_profiles(data_dir)
    expected = []
    for pitcher_id, point in zip(pitcher_ids, points):
        candidates = sorted(
            (distance, neighbour_id)
            for distance, neighbour_id in zip(
                np.linalg.norm(points - point, axis=1).tolist(), pitcher_ids
            )
            if neighbour_id != pitcher_id
        )
        expected += [
            (pitcher_id, rank, neighbour_id, distance)
            for rank, (distance, neighbour_id) in enumerate(candidates[:5], start=1)
        ]
    assert_rows_equal(queries.similar_pitchers(spark, data_dir), expected)


def test_style_clusters_are_compact_ordered_by_speed_and_deterministic(spark, data_dir):
    pitcher_ids, points = compute_standardised_profiles(data_dir)
    clusters_df = queries.pitcher_style_clusters(spark, data_dir)
    assert_rows_equal(
        clusters_df.drop("style", "distance"),
        [
            (pitcher_id, *point)
            for pitcher_id, point in zip(pitcher_ids, points.tolist())
        ],
    )
    rows = clusters_df.collect()
    assert sum(row.distance**2 for row in rows) <= 0.4 * (points**2).sum()
    mean_speeds = [
        np.mean([row.z_speed for row in rows if row.style == style])
        for style in range(1, 7)
    ]
    assert mean_speeds == sorted(mean_speeds)
    assert_rows_equal(queries.pitcher_style_clusters(spark, data_dir), rows)


def test_identical_profiles_form_single_cluster(spark):
    profiles_df = spark.createDataFrame(
        [(n, 90.1, 95.3, 2000.7) for n in range(3)]
        + [(3, math.inf, 1.0, 1.0), (4, None, 1.0, 1.0)],
        "pitcher_id long, mean_speed double, max_speed double, mean_spin double",
    )
    assert_rows_equal(
        styles.cluster_pitcher_styles(profiles_df),
        [(n, 0.0, 0.0, 0.0, 1, 0.0) for n in range(3)],
    )


def test_adjusted_rates_match_closed_form_ridge_solution(spark, data_dir):
    sql = f"""SELECT pitcher, batter, outcome = 'strikeout' FROM ({statement('pitch_feed_upsert')})
        WHERE pitcher IS NOT NULL AND batter IS NOT NULL AND outcome IS NOT NULL"""
    pitcher, batter, is_strikeout = np.array(run_sql(data_dir, sql).fetchall()).T
    design = np.hstack(
        [pitcher[:, None] == np.unique(pitcher), batter[:, None] == np.unique(batter)]
    ).astype(float)
    mean_rate = is_strikeout.mean()
    solution = np.linalg.solve(
        design.T @ design + 50 * np.eye(design.shape[1]),
        design.T @ (is_strikeout - mean_rate),
    )
    expected = [
        (
            int(key),
            int((pitcher == key).sum()),
            float(is_strikeout[pitcher == key].mean()),
            float(mean_rate + effect),
        )
        for key, effect in zip(np.unique(pitcher), solution)
    ]
    assert_rows_equal(
        queries.opponent_adjusted_strikeout_rate(spark, data_dir),
        expected,
        tolerance=1e-9,
    )


def test_pitch_mix_shuffles_unaggregated_rows_once_and_prunes_columns(
    spark, small_data
):
    plan = (
        queries.pitch_mix_by_season(spark, small_data)
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    downstream_plan, _, first_shuffle = plan.rpartition("Exchange")
    assert (
        "Aggregate" not in first_shuffle
        and "hashpartitioning(game_id" not in downstream_plan
    )
    assert "batter" not in plan and "outcome" not in plan
