"""Test query edge cases on small tables with hand-calculated expected results."""

import math
from datetime import date

import pytest

from moundwork.catalog import QUERIES
from tests.builders import (
    NOON,
    make_advanced_stats_df,
    minutes_after_noon,
    make_basic_stats_df,
    make_cache_json,
    pitches,
    make_requests_df,
    snapshots,
)
from tests.support import assert_rows_equal, write_tables

DAY = NOON.date()


@pytest.fixture
def query(spark, tmp_path):
    return lambda name, **tables: QUERIES[name](spark, write_tables(tmp_path, **tables))


def make_pitcher_register_df(spark, *rows):
    return spark.createDataFrame(list(rows), "pitcher bigint, name string")


def test_request_cache_lookup(spark, query):
    snapshots_df = snapshots(
        spark,
        {"json_text": make_cache_json(minutes_after_noon(-500), {})},
        {"json_text": make_cache_json(NOON, {})},
        {"json_text": "{", "received_at": minutes_after_noon(70)},
        {
            "json_text": make_cache_json(minutes_after_noon(100), {}),
            "received_at": minutes_after_noon(80),
        },
    )
    request_rows = [
        {"requested_at": minutes_after_noon(minute)}
        for minute in (-1, 0, 59.5, 60, 70, 90)
    ]
    requests_df = make_requests_df(
        spark,
        *request_rows,
        {"requested_at": NOON, "request_id": 2},
        {"requested_at": NOON, "route": "/x"},
    )
    assert_rows_equal(
        query(
            "request_cache_lookup",
            board_requests=requests_df,
            prop_snapshots=snapshots_df,
        ).drop("board_id"),
        [
            (1, None, "missing", None),
            (2, 2, "fresh", 0.0),
            (3, 2, "fresh", 3570.0),
            (4, 2, "stale", 3600.0),
            (5, 3, "invalid", None),
            (6, 4, "fresh", -600.0),
        ],
    )


def test_pitcher_card_views(spark, query):
    lines = {"Ann": "4.5", "TBD": "1.5", "Bo": "Not Available", "Unlisted": "2.5"}
    snapshots_df = snapshots(
        spark,
        {"json_text": make_cache_json(NOON, lines, ["Ann", "Ann", "TBD", "Bo", "Cy"])},
    )
    request_rows = [
        {"requested_at": minutes_after_noon(minute)} for minute in (5, 20, 60)
    ]
    requests_df = make_requests_df(
        spark, *request_rows, {"requested_at": minutes_after_noon(5), "request_id": 1}
    )
    card_views_df = query(
        "pitcher_card_views", board_requests=requests_df, prop_snapshots=snapshots_df
    )
    assert_rows_equal(
        card_views_df,
        [(1, DAY, "Ann", "4.5", 2, minutes_after_noon(5), minutes_after_noon(20))],
    )


def test_daily_line_movement(spark, query):
    history = [
        (10, "5"),
        (0, "4.5"),
        (10, "5.0"),
        (20, "OFF"),
        (30, "6.5"),
        (30, "3.5"),
        (720, "7.5"),
    ]
    payloads = (
        make_cache_json(minutes_after_noon(minute), {"Ann": line, "TBD": "1", "": "2"})
        for minute, line in history
    )
    snapshots_df = snapshots(spark, *({"json_text": payload} for payload in payloads))
    assert_rows_equal(
        query(
            "daily_line_movement", prop_snapshots=snapshots_df.union(snapshots_df)
        ).drop("board_id", "pitcher"),
        [
            (DAY, 4.5, 3.5, 3.5, 6.5, minutes_after_noon(30), 5, 3),
            (date(2025, 7, 2), 7.5, 7.5, 7.5, 7.5, minutes_after_noon(720), 1, 0),
        ],
    )


def test_snapshot_validation(spark, query):
    populated_payload = make_cache_json(
        NOON, {"Ann": "4.5", "ann": "OFF", "Cy": "1"}, ["Ann", "Ann", "Bo", ""]
    )
    payloads = [populated_payload, make_cache_json(NOON, {}), None]
    snapshots_df = snapshots(spark, *({"json_text": payload} for payload in payloads))
    assert_rows_equal(
        query(
            "snapshot_validation", prop_snapshots=snapshots_df.union(snapshots_df)
        ).drop("board_id"),
        [
            (1, "valid", NOON, 4, 3, 2),
            (2, "valid", NOON, 0, 0, 0),
            (3, "bad_json", None, None, None, None),
        ],
    )


def test_season_joins_and_counts(spark, query):
    tables = {
        "season_basic": make_basic_stats_df(
            spark,
            {"tm": None},
            {"tm": "BBB"},
            {"name": "Bo", "era": math.nan},
            {"name": None},
        ),
        "season_advanced": make_advanced_stats_df(
            spark,
            {"team": None},
            {"name": "Ánn  Arm", "team": None, "fip": 4.0},
            {"name": " "},
            {"season": 2019},
        ),
    }
    tables["season_advanced"] = tables["season_advanced"].selectExpr(
        "*", "fip xfip", "fip k_pct", "fip bb_pct"
    )
    assert_rows_equal(
        query("season_join_audit", **tables),
        [(2024, 4, 3, 2, 1, 1, 1, 0, 1), (2019, 0, 1, 0, 0, 0, 0, 1, 0)],
    )
    assert_rows_equal(
        query("season_join_without_team").select(
            "name", "team", "era", "fip", "match_count"
        ),
        [("Ann Arm", team, 3.0, fip, 2) for team in (None, "BBB") for fip in (3.5, 4.0)]
        + [("Bo", "AAA", None, None, 0), ("", "AAA", 3.0, 3.5, 1)],
    )
    assert_rows_equal(query("training_season_counts"), [(2024, 5)])


def test_season_strikeout_leaders(spark, query):
    top_pitchers = [
        ("ann", 10, 90),
        ("Bo", 10, 90),
        ("Cy", 20, 180),
        ("Short", 9, 900),
        ("Bo", 10, 90),
    ]
    rows = [
        {"name": name, "g": games, "so": strikeouts}
        for name, games, strikeouts in top_pitchers
    ]
    rows += [{"name": f"Arm {letter}", "so": 10} for letter in "ABCDEFGH"]
    leaders_df = query(
        "season_strikeout_leaders", season_basic=make_basic_stats_df(spark, *rows)
    ).select("place", "name")
    assert_rows_equal(
        leaders_df,
        enumerate(
            ["Cy", "Bo", "ann", *(f"Arm {letter}" for letter in "ABCDEFG")], start=1
        ),
    )


def test_pitcher_id_collisions(spark, query):
    rows = [{"name": f"Arm {i}"} for i in range(3_000)] + [
        {"name": "Árm 1", "season": 2020},
        {"name": None},
    ]
    rows_by_name = {
        row.name: row
        for row in query(
            "pitcher_id_collisions", season_basic=make_basic_stats_df(spark, *rows)
        ).collect()
    }
    ids = [row.pitcher_id for row in rows_by_name.values()]
    assert rows_by_name["Arm 1"][3:] == (2, 2020, 2024) and rows_by_name[""][3:] == (
        1,
        2024,
        2024,
    )
    assert 2_980 < len(set(ids)) < len(ids) == 3_001
    assert all(
        row.names_with_id == ids.count(row.pitcher_id) for row in rows_by_name.values()
    )


def test_carry_forward_metrics(spark, query):
    strikeouts_by_pitcher = {
        "Ann": {2021: 40, 2022: 50, 2023: 80},
        "Bo": {2021: 100, 2022: 70, 2024: 10},
    }
    rows = (
        {"name": name, "season": season, "so": so}
        for name in strikeouts_by_pitcher
        for season, so in strikeouts_by_pitcher[name].items()
    )
    assert_rows_equal(
        query("carry_forward_metrics", season_basic=make_basic_stats_df(spark, *rows)),
        [(2022, 2, 2.0, 5.0, math.sqrt(5), -4.0), (2023, 1, 3.0, 9.0, 3.0, None)],
    )


def test_pitch_mix_by_season(spark, query):
    pitches_df = pitches(
        spark,
        {"release_speed": 90.0, "stand": "L"},
        {"release_speed": math.nan, "stand": "R"},
        {"release_speed": 10.0},
        {
            "pitch_number": 3,
            "loaded_at": minutes_after_noon(1),
            "pitch_type": "SL",
            "release_speed": 80.0,
        },
        {"pitch_type": None},
        {"game_date": date(2024, 6, 1), "release_speed": 95.0},
        {"game_date": date(2023, 6, 1), "release_speed": 85.0, "pitch_type": "SL"},
    )
    assert_rows_equal(
        query("pitch_mix_by_season", pitch_events=pitches_df).drop(
            "pitcher", "mean_spin"
        ),
        [
            (2025, "FF", 2, 2 / 3, 1, 1, 90.0, 95.0),
            (2025, "SL", 1, 1 / 3, 0, 0, 80.0, None),
            (2024, "FF", 1, 1.0, 0, 0, 95.0, None),
            (2023, "SL", 1, 1.0, 0, 0, 85.0, None),
        ],
    )


def test_season_stats_with_tracking(spark, query):
    pitch_rows = [
        {"release_speed": 90.0},
        {"release_speed": 94.0, "game_id": 2},
        {"pitch_type": None},
        {"pitcher": 8},
    ]
    tables = {
        "season_basic": make_basic_stats_df(
            spark,
            {},
            {"season": 2025},
            {"season": 2025, "name": "Twin"},
            {"name": "ann arm"},
        ),
        "player_register": make_pitcher_register_df(
            spark, (7, "Ánn Arm"), (8, "Twin"), (9, "Twin ")
        ),
        "pitch_events": pitches(spark, *pitch_rows),
    }
    assert_rows_equal(
        query("season_stats_with_tracking", **tables).drop(
            "strikeouts_per_game", "mean_spin"
        ),
        [
            ("Ann Arm", 2024, 1, 7, 0, 0, None, None),
            ("Ann Arm", 2025, 1, 7, 2, 1, 92.0, 94.0),
            ("Twin", 2025, 2, None, 0, 0, None, None),
            ("ann arm", 2024, 0, None, 0, 0, None, None),
        ],
    )


def test_heavy_pitchers(spark, query):
    rows = (
        [{"pitcher": 1}] * 991
        + [{"pitcher": 2}] * 6
        + [{"pitcher": 3}] * 3
        + [{"pitcher": None}] * 500
    )
    null_type_rows = [{"pitcher": 3, "pitch_type": None}] * 9
    pitches_df = pitches(
        spark, *rows, *null_type_rows, {"pitcher": 3, "game_date": date(2025, 7, 1)}
    )
    expected = [
        ("2025-06", 1, 991, 1000),
        ("2025-06", 2, 6, 1000),
        ("2025-07", 3, 1, 1),
    ]
    assert_rows_equal(query("heavy_pitchers", pitch_events=pitches_df), expected)


def test_pitcher_game_log(spark, query):
    pitches_df = pitches(
        spark,
        {"outcome": "strikeout", "release_speed": 90.0},
        {
            "at_bat_number": 2,
            "outcome": "walk",
            "pitch_type": None,
            "game_date": date(2025, 6, 2),
        },
        {"pitcher": 8, "outcome": "Strikeout"},
        {"pitcher": 9},
        {"pitcher": None},
    )
    june_1 = date(2025, 6, 1)
    register_df = make_pitcher_register_df(spark, (7, " Ánn "), (8, "ø"))
    assert_rows_equal(
        query("pitcher_game_log", pitch_events=pitches_df, player_register=register_df),
        [
            (7, 1, june_1, "Ann", 2, 2, 1, 1, 90.0, 90.0),
            (8, 1, june_1, "Pitcher_8", 1, 1, 0, 0, None, None),
            (9, 1, june_1, "Pitcher_9", 1, 1, 0, 0, None, None),
        ],
    )


def test_first_throwing_hand_is_selected_by_full_sort_key(spark, query):
    rows_by_pitcher = {
        1: [
            {"game_id": 2, "p_throws": "L"},
            {"game_id": 1, "at_bat_number": 9, "p_throws": "R"},
            {"game_id": 0},
        ],
        2: [
            {"at_bat_number": 2, "pitch_number": -5, "p_throws": "L"},
            {"pitch_number": 2**31 - 1, "p_throws": "R"},
        ],
        3: [
            {
                "pitch_number": 1,
                "loaded_at": minutes_after_noon(n / 6e7),
                "p_throws": hand,
            }
            for n, hand in enumerate("RLR")
        ],
        4: [
            {"at_bat_number": 2**31 - 1, "p_throws": "L"},
            {"at_bat_number": -(2**31), "p_throws": "R"},
        ],
    }
    pitches_df = pitches(
        spark,
        *(
            {"pitcher": pitcher} | row
            for pitcher, rows in rows_by_pitcher.items()
            for row in rows
        ),
    )
    handedness_df = query("pitcher_pitch_rollup", pitch_events=pitches_df).select(
        "pitcher_id", "games_pitched", "p_throws"
    )
    assert_rows_equal(handedness_df, [(pitcher, 1, "R") for pitcher in rows_by_pitcher])
