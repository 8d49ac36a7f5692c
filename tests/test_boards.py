import json
import random
from datetime import datetime, timedelta

import pytest

from moundwork.plans.boards import display, lines, queries
from moundwork.plans.boards.history import LineHistory
from moundwork.plans.boards.refresh import BoardCaches
from moundwork.sources.snapshots import valid_snapshots
from moundwork.statements import statement
from tests import plain_pages
from tests.builders import (
    NOON,
    minutes_after_noon,
    make_cache_json,
    make_cell_html,
    make_page_html,
    make_pages_df,
    make_requests_df,
    row,
    snapshots,
)
from tests.plain_pages import ROW_SELECTORS
from tests.support import (
    Stop,
    assert_rows_equal,
    run_sql,
    fail_at_commit,
    read_table_rows,
)


def replay_log(requests, max_age=timedelta(hours=1)):
    """Replay a request log in time order and return the cache refreshes it triggers."""
    refreshes, latest_by_board = [], {}
    for requested_at, request_id, board_id, route in sorted(
        {
            (r["requested_at"], r["request_id"], r["board_id"], r["route"])
            for r in requests
        }
    ):
        last_refresh = latest_by_board.get(board_id)
        if route == "/" and last_refresh and requested_at - last_refresh[2] < max_age:
            last_refresh[4] += 1
        elif route in ("/", "/refresh-data"):
            latest_by_board[board_id] = [
                request_id,
                board_id,
                requested_at,
                "manual" if route != "/" else "expired" if last_refresh else "cold",
                0,
            ]
            refreshes.append(latest_by_board[board_id])
    return refreshes


def test_props_refresh(spark, data_dir):
    expected = [
        (p["page_id"], p["board_id"], *plain_pages.build_refresh_row(p, ROW_SELECTORS))
        for p in plain_pages.pages(data_dir)
    ]
    assert_rows_equal(queries.props_refresh(spark, data_dir), expected)


def test_pitcher_board(spark, data_dir):
    now, boards = datetime(2025, 7, 1, 18), {}
    for page in sorted(
        plain_pages.pages(data_dir), key=lambda p: (p["fetched_at"], p["page_id"])
    ):
        if page["fetched_at"] <= now:
            boards[page["board_id"]] = (
                "page",
                *plain_pages.extract_snapshot(page, ROW_SELECTORS),
            )
    sql = f"""SELECT DISTINCT ON (board_id) board_id, snapshot_time, listed, props
        FROM ({statement('parsed_snapshots')})
        WHERE received_at <= '{now}' ORDER BY received_at DESC, snapshot_id DESC"""
    for board_id, snapshot_time, names, props in run_sql(data_dir, sql).fetchall():
        if snapshot_time and now - snapshot_time < timedelta(hours=1):
            boards[board_id] = ("cache", names, json.loads(props))
    expected = []
    for board_id, (source, names, props) in boards.items():
        pitchers_with_props = [
            (n, name)
            for n, name in enumerate(names)
            if name != "TBD" and props.get(name) not in (None, "Not Available")
        ]
        header = (
            (len(names) + 1) // 2,
            len(pitchers_with_props),
            "Tuesday, July 01, 2025",
        )
        expected += [
            (
                board_id,
                n // 2 + 1,
                ["away", "home"][n % 2],
                source,
                name,
                f"K O/U: {props[name]}",
                *header,
            )
            for n, name in pitchers_with_props
        ]
    assert_rows_equal(queries.pitcher_board(spark, data_dir), expected)


def test_cache_refresh_times(spark, data_dir):
    assert_rows_equal(
        queries.cache_refresh_times(spark, data_dir),
        replay_log(read_table_rows(data_dir, "board_requests")),
    )


def test_refresh_stores_latest_page_per_board_as_json(spark, tmp_path):
    html = make_page_html(
        row("Ann", make_cell_html("O", "4.5")),
        row("Bo", make_cell_html("U", "2.5")),
        row("Ann", make_cell_html("O", ""), make_cell_html("O", "5.5")),
        row("Ann"),
    )
    caches = BoardCaches(spark, str(tmp_path))
    summary_df = caches.refresh(
        make_pages_df(spark, {"html": html}, {"html": html, "board_id": 2})
    )
    assert_rows_equal(
        summary_df.filter("page_id = 1"),
        [(1, 1, NOON, ["Ann", "Bo", "Ann", "Ann"], ["5.5", None, "5.5", "5.5"], 4, 1)],
    )

    caches.refresh(
        make_pages_df(
            spark,
            {"page_id": 3, "fetched_at": minutes_after_noon(-1)},
            {"page_id": 4, "board_id": 2, "fetched_at": minutes_after_noon(1)},
        )
    )
    assert {
        snapshot.board_id: json.loads(snapshot.json_text)
        for snapshot in caches.as_snapshot_files().collect()
    } == {
        1: {
            "timestamp": "2025-07-01T12:00:00.000000",
            "data": {
                "strikeout_props": {"Ann": "5.5"},
                "all_pitchers": ["Ann", "Bo", "Ann", "Ann"],
            },
        },
        2: {
            "timestamp": "2025-07-01T12:01:00.000000",
            "data": {"strikeout_props": {}, "all_pitchers": []},
        },
    }
    assert caches.archive.read().count() == 4


def test_boards_fall_back_to_pages_only_when_cache_is_stale(spark, tmp_path):
    snapshots_df = snapshots(
        spark,
        {
            "board_id": 1,
            "json_text": make_cache_json(minutes_after_noon(1), {"Ann": "1.5"}),
        },
        {"board_id": 2, "json_text": make_cache_json(NOON, {"Ann": "1.5"})},
        {
            "board_id": 3,
            "json_text": make_cache_json(minutes_after_noon(30), {"Ann": "1.5"}),
        },
        {"board_id": 3, "json_text": "{"},
        {"board_id": 5, "json_text": None},
    )
    pages_df = make_pages_df(
        spark,
        *(
            {
                "board_id": board_id,
                "html": make_page_html(row("Bo", make_cell_html("O", "2.5"))),
            }
            for board_id in (1, 2, 3, 4)
        ),
    )
    caches = BoardCaches(spark, str(tmp_path))

    def serve_at(now, **options):
        return display.serve_boards(
            snapshots_df, pages_df, caches, now, **options
        ).select("board_id", "source", "pitcher")

    assert_rows_equal(
        serve_at(minutes_after_noon(60)),
        [(1, "cache", "Ann"), *((board_id, "page", "Bo") for board_id in (2, 3, 4))],
    )
    assert_rows_equal(
        caches.as_snapshot_files().select("board_id", "received_at"),
        [(board_id, minutes_after_noon(60)) for board_id in (2, 3, 4)],
    )
    assert_rows_equal(
        serve_at(minutes_after_noon(150), max_age=timedelta(hours=2)),
        [(1, "page", "Bo"), *((board_id, "cache", "Bo") for board_id in (2, 3, 4))],
    )


def test_odd_pitcher_count_pads_last_game_with_placeholder(spark):
    snapshots_df = valid_snapshots(
        snapshots(
            spark,
            {
                "json_text": make_cache_json(
                    NOON, {f"Arm {n}": f"{n}.5" for n in range(1, 18)}
                )
            },
        )
    )
    assert_rows_equal(
        display.build_board_headers(snapshots_df),
        [(1, 1, 9, 17, 9, 8, False, "Tuesday, July 01, 2025")],
    )
    assert_rows_equal(
        display.games(snapshots_df).filter("game_no IN (1, 9)"),
        [
            (1, 1, 1, "Arm 1", "Arm 2", "1.5", "2.5", "TBD", "TBD", "TBD"),
            (1, 9, 1, "Arm 17", "TBD", "17.5", "Not Available", "TBD", "TBD", "TBD"),
        ],
    )


def test_placeholder_opponent_is_looked_up_but_gets_no_card(spark):
    snapshots_df = valid_snapshots(
        snapshots(
            spark,
            {
                "json_text": make_cache_json(
                    NOON, {"TBD": "3.5", "Bo": "Not Available"}, ["TBD", "Bo", "bo"]
                )
            },
        )
    )
    matchups_df = display.games(snapshots_df).select(
        "away_strikeouts", "home_strikeouts"
    )
    assert_rows_equal(matchups_df, [("3.5", "Not Available"), ("Not Available", "3.5")])
    assert display.build_board_headers(snapshots_df).first().pitchers_with_props == 0


def test_line_change_detection_resets_daily(spark):
    props_by_minute = {
        0: {"Ann": "4.5", "Bo": "2.5"},
        200: {"Ann": "5.5", "Cy": "OFF"},
        201: {},
        2000: {"Di": "1.5"},
    }
    snapshots_df = snapshots(
        spark,
        *(
            {"json_text": make_cache_json(minutes_after_noon(minute), props)}
            for minute, props in props_by_minute.items()
        ),
    )
    assert_rows_equal(
        lines.detect_line_changes(valid_snapshots(snapshots_df)).drop("board_id"),
        [
            (2, "Ann", 1, "moved", "4.5", "5.5"),
            (2, "Bo", 1, "removed", "2.5", None),
            (2, "Cy", 1, "added", None, "OFF"),
            (3, "Ann", 2, "removed", "5.5", None),
            (3, "Cy", 2, "removed", "OFF", None),
        ],
    )


@pytest.mark.parametrize("commit", [1, 2])
def test_late_snapshot_splits_version_when_retried_after_commit_failure(
    spark, tmp_path, commit
):
    minutes_per_day = 24 * 60
    history = LineHistory(spark, str(tmp_path), buckets=1)
    history.merge(
        snapshots(
            spark,
            *(
                {
                    "json_text": make_cache_json(
                        minutes_after_noon(n * minutes_per_day),
                        {"Ann": "4.5", "Bo": "2.5"},
                    )
                }
                for n in range(3)
            ),
        )
    )
    late_df = snapshots(
        spark,
        {
            "snapshot_id": 9,
            "json_text": make_cache_json(
                minutes_after_noon(minutes_per_day + 5), {"Ann": "OFF"}
            ),
        },
    )
    with fail_at_commit(commit), pytest.raises(Stop):
        history.merge(late_df)
    history.merge(late_df)
    history.merge(late_df)
    assert_rows_equal(
        history.read().drop("board_id"),
        [
            ("Ann", 1, "4.5", NOON, minutes_after_noon(minutes_per_day + 5), 2),
            (
                "Ann",
                2,
                "OFF",
                minutes_after_noon(minutes_per_day + 5),
                minutes_after_noon(2 * minutes_per_day),
                1,
            ),
            ("Ann", 3, "4.5", minutes_after_noon(2 * minutes_per_day), None, 1),
            ("Bo", 1, "2.5", NOON, None, 3),
        ],
    )
