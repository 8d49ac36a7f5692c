import math
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from moundwork.errors import MissingColumnsError
from moundwork.operators import joins
from moundwork.plans.seasons import identity, matching, totals
from moundwork.plans.seasons.folder import TrainingFolder
from moundwork.plans.seasons.sources import standardise_advanced, standardise_basic
from moundwork.plans.seasons.training import build_training_rows
from tests.builders import make_advanced_stats_df, make_basic_stats_df
from tests.support import (
    Stop,
    assert_rows_equal,
    fail_first_task_attempts,
    fail_at_rename,
)


def test_missing_values_default_to_zero_unless_whole_season_is_missing(spark):
    seasons = [
        {"season": season, "era": float(season)} for season in (2020, 2021, 2022, 2024)
    ]
    new_pitcher = {
        "season": 2022,
        "name": "Bo Ball",
        "tm": None,
        "age": None,
        "era": math.nan,
    }
    training_df = build_training_rows(
        make_basic_stats_df(spark, *seasons, new_pitcher),
        make_advanced_stats_df(spark, {"season": 2022}),
    )
    assert_rows_equal(
        training_df.select(
            "season", "name", "team", "era", "fip", "prev_era", "years_experience"
        ),
        [
            (2021, "Ann Arm", "AAA", 2021.0, None, None, 1996.0),
            (2022, "Ann Arm", "AAA", 2022.0, 3.5, 2021.0, 1997.0),
            (2022, "Bo Ball", "0", 0.0, 0.0, 0.0, 18.0),
            (2024, "Ann Arm", "AAA", 2024.0, None, None, 1999.0),
        ],
    )


def test_rates_with_zero_innings_and_walks(spark):
    training_df = build_training_rows(
        make_basic_stats_df(spark, {"ip": 0.0, "bb": 0, "so": 2, "h": 3, "r": 0}),
        make_advanced_stats_df(spark),
    )
    rates_df = training_df.select(
        "strikeout_rate", "walk_rate", "k_bb_ratio", "hits_per_9", "runs_per_9"
    )
    assert_rows_equal(rates_df, [(2.0, 0.0, 2.0, math.inf, 0.0)])


def test_rate_is_omitted_when_input_columns_are_missing(spark):
    columns = build_training_rows(
        make_basic_stats_df(spark, {}).drop("bb", "r"),
        make_advanced_stats_df(spark, {}),
    ).columns
    assert {"strikeout_rate", "hits_per_9"} <= set(columns)
    assert not {"walk_rate", "k_bb_ratio", "runs_per_9"} & set(columns)


def test_join_key_excludes_team_when_advanced_source_lacks_it(spark):
    basic_df = make_basic_stats_df(spark, {"season": 2023}, {"season": 2024})
    advanced_df = make_advanced_stats_df(
        spark, {"season": 2023, "team": None}, {"season": 2024, "team": None}
    )
    no_team_2023_df = advanced_df.withColumn("has_team", F.col("season") != 2023)
    for source_df, expected_fips in [
        (advanced_df, [0.0, 0.0]),
        (advanced_df.drop("team"), [3.5, 3.5]),
        (no_team_2023_df, [3.5, 0.0]),
    ]:
        assert_rows_equal(
            build_training_rows(basic_df, source_df).select("season", "fip"),
            zip([2023, 2024], expected_fips),
        )


def test_build_succeeds_without_advanced_source(spark):
    training_df = build_training_rows(make_basic_stats_df(spark, {}), None)
    assert "fip" not in training_df.columns
    assert_rows_equal(training_df.select("name", "k_bb_ratio"), [("Ann Arm", 7.0)])


def test_nothing_is_written_when_a_required_column_is_missing(spark, tmp_path):
    with pytest.raises(MissingColumnsError, match="age, whip"):
        TrainingFolder(spark, str(tmp_path)).build(
            make_basic_stats_df(spark, {}).drop("whip", "age"),
            make_advanced_stats_df(spark),
        )
    assert not list(tmp_path.iterdir())


def test_training_folder_round_trip_is_lossless(spark, tmp_path):
    edge_case_teams = [' a,"b" ', "two\nlines", "\\", "", "#", "NULL"]
    basic_df = make_basic_stats_df(
        spark,
        {"season": 2023, "name": None, "era": -math.inf},
        *({"tm": team, "ip": 0.0} for team in edge_case_teams)
    )
    folder = TrainingFolder(spark, str(tmp_path))
    assert folder.build(
        basic_df, make_advanced_stats_df(spark, {}), [2023, 2024, 2025]
    ) == {2023: 1, 2024: 6}
    assert_rows_equal(
        folder.read(),
        build_training_rows(
            basic_df, make_advanced_stats_df(spark, {}), [2023, 2024, 2025]
        ),
        tolerance=0,
    )
    header, line = (
        (tmp_path / "pitcher_training_data_2023.csv").read_text().splitlines()
    )
    assert header.startswith("name,team,age,era,") and ",-inf," in line


def test_task_retries_do_not_duplicate_or_double_count_rows(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(joins, "ROWS_PER_SALT", 2)
    basic_df = make_basic_stats_df(spark, {"season": 2023}, *[{}] * 30)
    advanced_df = make_advanced_stats_df(spark, {})
    folder = TrainingFolder(spark, str(tmp_path))
    assert folder.build(
        fail_first_task_attempts(basic_df), fail_first_task_attempts(advanced_df)
    ) == {2023: 1, 2024: 30}
    assert_rows_equal(folder.read(), build_training_rows(basic_df, advanced_df))


@pytest.mark.parametrize("commit", [1, 2])
def test_interrupted_rerun_resumes_without_rewriting_committed_seasons(
    spark, tmp_path, commit
):
    def make_source_df(strikeouts, seasons):
        return make_basic_stats_df(
            spark, *({"season": season, "so": strikeouts} for season in seasons)
        )

    folder = TrainingFolder(spark, str(tmp_path))
    folder.build(
        make_source_df(1, range(2021, 2025)),
        make_advanced_stats_df(spark),
        range(2021, 2025),
    )
    rerun_args = (
        make_source_df(2, range(2021, 2024)),
        make_advanced_stats_df(spark),
        range(2022, 2025),
        "rerun",
    )
    with fail_at_rename(commit), pytest.raises(Stop):
        folder.build(*rerun_args)
    assert_rows_equal(
        folder.read().select("season", "strikeouts"),
        [(2021, 1), (2022, commit), (2023, 1), (2024, 1)],
    )
    mtime_after_failure = Path(folder.season_paths()[2022]).stat().st_mtime_ns

    assert folder.build(*rerun_args) == {2022: 1, 2023: 1}
    assert (
        Path(folder.season_paths()[2022]).stat().st_mtime_ns == mtime_after_failure
    ) == (commit == 2)
    assert_rows_equal(
        folder.summary(),
        [
            (2021, 1, 1, 0, 1),
            (2022, 1, 1, 0, 2),
            (2023, 1, 0, 0, 2),
            (2024, 1, 0, 0, 1),
        ],
    )


def test_missing_previous_season_does_not_fall_back_to_older_season(spark):
    basic_df = standardise_basic(
        make_basic_stats_df(
            spark,
            *(
                {"season": season, "era": float(season)}
                for season in (2020, 2021, 2022, 2023, 2025)
            )
        )
    )
    result_df = matching.compare_to_previous_season(
        basic_df, [2021, 2023, 2025]
    ).select("season", "has_previous", "prev_era")
    assert_rows_equal(
        result_df, [(2021, False, None), (2023, True, 2022.0), (2025, False, None)]
    )


def test_season_totals_count_each_team_once_and_innings_in_thirds(spark):
    stint = {"g": 2, "ip": 4.2, "so": 6, "er": 1, "h": 3, "bb": None}
    basic_df = make_basic_stats_df(
        spark,
        stint,
        stint,
        stint | {"g": 1},
        stint | {"tm": None, "ip": 4.1},
        {"name": " "},
    )
    assert_rows_equal(
        totals.aggregate_season_totals(standardise_basic(basic_df)),
        [("Ann Arm", 2024, 2, 4, 27, 12, 2.0, 2 / 3, 3.0, 12)],
    )


def test_empty_source_returns_grand_total_row(spark):
    assert_rows_equal(
        totals.team_summary(standardise_basic(make_basic_stats_df(spark))),
        [("all", None, None, 0, 0, 0, 0, None)],
    )


def test_name_variants_are_grouped_transitively_by_shared_team(spark):
    stints = [
        ("Arm", "A"),
        ("Arms", "A"),
        ("ARMS", "B"),
        ("Aim", "C"),
        ("Aid", None),
        ("Aim", None),
    ]
    identities_df = identity.resolve_name_identities(
        standardise_basic(
            make_basic_stats_df(
                spark, *({"name": name, "tm": team} for name, team in stints)
            )
        ),
        standardise_advanced(
            make_advanced_stats_df(spark, {"name": "Alms", "team": "B"})
        ),
    )
    assert_rows_equal(
        identities_df,
        [
            ("arm", "arms", 1, 3),
            ("arms", "arms", 2, 3),
            ("alms", "arms", 1, 3),
            ("aim", "aim", 2, 1),
            ("aid", "aid", 1, 1),
        ],
    )
