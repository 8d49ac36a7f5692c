"""Test the exported training tables and cache files as external consumers read them."""

import csv
import json
from collections import Counter
from unittest.mock import patch

import pytest

from moundwork.plans.boards import queries as board_queries
from moundwork.plans.boards import refresh
from moundwork.plans.model.training import train_from_files
from moundwork.plans.seasons.folder import TrainingFolder
from moundwork.statements import statement
from tests import plain_pages
from tests.builders import (
    NOON,
    minutes_after_noon,
    make_basic_stats_df,
    make_cache_json,
    make_cell_html,
    make_page_html,
    make_pages_df,
    make_requests_df,
    row,
    snapshots,
)
from tests.support import (
    Stop,
    assert_rows_equal,
    run_sql,
    fail_at_rename,
    read_table_rows,
)


def read_strikeout_counts(path):
    records = (
        record
        for file in path.rglob("*.csv")
        if file.is_file()
        for record in csv.DictReader(file.open())
    )
    return Counter(
        (int(record["season"]), int(record["strikeouts"])) for record in records
    )


def read_file_contents(path):
    return {
        str(file.relative_to(path)): file.read_bytes()
        for file in path.rglob("*")
        if file.is_file()
    }


@pytest.mark.parametrize("single_files", [False, True])
def test_cached_rows_are_reused_only_for_same_build_and_unpersisted_on_failure(
    spark, tmp_path, single_files
):
    folder = TrainingFolder(spark, str(tmp_path / "training"), single_files)
    source_df = make_basic_stats_df(
        spark, {"season": 2023}, *[{"name": None, "tm": None, "so": None}] * 2
    )
    persisted_before = set(spark.sparkContext._jsc.getPersistentRDDs())
    with pytest.raises(Stop), folder.reusing_rows():
        assert folder.build(source_df, None, [2024]) == {2024: 2}
        assert folder.build(source_df, None, [2023, 2024]) == {2023: 1, 2024: 2}
        assert folder.build(make_basic_stats_df(spark, {}), None, [2024]) == {2024: 1}
        assert folder.build(source_df, None, [2024]) == {2024: 2}
        with fail_at_rename(1):
            folder.build(source_df, None, [2024])
    assert read_strikeout_counts(tmp_path / "training") == {(2023, 70): 1, (2024, 0): 2}
    assert set(spark.sparkContext._jsc.getPersistentRDDs()) <= persisted_before


def test_incremental_refresh_parses_and_archives_only_new_pages(spark, tmp_path):
    pages_df = make_pages_df(
        spark,
        *(
            {
                "html": make_page_html(row("Ann", make_cell_html("O", f"{n}.5"))),
                "fetched_at": minutes_after_noon(n),
            }
            for n in range(3)
        ),
    )
    parsed_page_ids = []
    original_page_snapshots = refresh.page_snapshots

    def spy_page_snapshots(df):
        parsed_page_ids.append(sorted(page.page_id for page in df.collect()))
        return original_page_snapshots(df)

    caches = refresh.BoardCaches(spark, str(tmp_path))
    with patch.object(refresh, "page_snapshots", spy_page_snapshots):
        caches.refresh(pages_df.filter("page_id < 3"))
        caches.refresh(pages_df)
        contents_before = read_file_contents(tmp_path)
        summary_df = caches.refresh(pages_df)
    assert (
        parsed_page_ids == [[1, 2], [3], []]
        and read_file_contents(tmp_path) == contents_before
        and caches.archive.read().count() == 3
    )
    assert_rows_equal(
        summary_df.select("page_id", "snapshot_time", "lines"),
        [(n + 1, minutes_after_noon(n), [f"{n}.5"]) for n in range(3)],
    )


def test_manual_refresh_updates_only_requested_board_and_ignores_stale_requests(
    spark, tmp_path
):
    html = make_page_html(row("Zoë", make_cell_html("O", "4.5")))
    pages_df = make_pages_df(
        spark,
        {"html": html},
        {"html": html, "board_id": 2},
        {"http_status": 500, "fetched_at": minutes_after_noon(30)},
    )
    initial_requests_df = make_requests_df(
        spark,
        {"requested_at": NOON},
        {"requested_at": minutes_after_noon(1), "board_id": 2},
    )
    caches = refresh.BoardCaches(spark, str(tmp_path))
    caches.answer(initial_requests_df, pages_df)
    response = caches.answer(
        make_requests_df(
            spark, {"request_id": 9, "requested_at": minutes_after_noon(40)}
        ),
        pages_df,
    ).first()
    assert (response.page_id, response.message) == (
        3,
        "Data refreshed successfully. Found 0 pitchers and 0 strikeout props.",
    )

    contents_before = read_file_contents(tmp_path)
    caches.answer(initial_requests_df, pages_df)
    assert read_file_contents(tmp_path) == contents_before
    exported_df = refresh.read_exported_caches(spark, caches.files).drop("file_path")
    assert_rows_equal(
        exported_df,
        [
            (1, minutes_after_noon(40), [], []),
            (2, minutes_after_noon(1), ["Zoë"], [("Zoë", "4.5")]),
        ],
    )


def test_interrupted_export_leaves_complete_files_in_web_app_format(spark, tmp_path):
    def make_snapshots_df(minute, lines):
        records = (
            {
                "board_id": board_id,
                "json_text": make_cache_json(minutes_after_noon(minute), lines),
            }
            for board_id in (1, 2)
        )
        return snapshots(
            spark, *records, {"json_text": "{", "received_at": minutes_after_noon(99)}
        )

    refresh.export_caches(make_snapshots_df(0, {}), str(tmp_path))
    with fail_at_rename(2), pytest.raises(Stop):
        refresh.export_caches(make_snapshots_df(5, {"Zoë": "4.5"}), str(tmp_path))
    contents = read_file_contents(tmp_path)
    assert sorted(contents) == ["1/strikeout_props.json", "2/strikeout_props.json"]
    assert [
        json.loads(text)["data"]["all_pitchers"] for _, text in sorted(contents.items())
    ] == [["Zoë"], []]
    text = contents["1/strikeout_props.json"].decode("ascii")
    assert text == json.dumps(json.loads(text), indent=2) + "\n"


def test_exported_caches_match_latest_valid_snapshot_per_board(spark, data_dir):
    valid_ids = run_sql(
        data_dir, f"SELECT list(snapshot_id) FROM ({statement('valid_snapshots')})"
    ).fetchone()[0]
    valid_records = [
        record
        for record in read_table_rows(data_dir, "prop_snapshots")
        if record["snapshot_id"] in valid_ids
    ]
    valid_records.sort(
        key=lambda record: (record["received_at"], record["snapshot_id"])
    )
    latest_by_board = {
        record["board_id"]: json.loads(record["json_text"])["data"]
        for record in valid_records
    }
    assert_rows_equal(
        board_queries.board_cache_export(spark, data_dir).drop("snapshot_time"),
        [
            (
                board_id,
                f"{board_id}/strikeout_props.json",
                data["all_pitchers"],
                sorted(data["strikeout_props"].items()),
            )
            for board_id, data in latest_by_board.items()
        ],
    )


def test_manual_refresh_uses_latest_page_as_of_request_time(spark, data_dir):
    pages = sorted(
        plain_pages.pages(data_dir),
        key=lambda page: (page["fetched_at"], page["page_id"]),
    )
    refresh_requests = (
        request
        for request in read_table_rows(data_dir, "board_requests")
        if request["route"] == "/refresh-data"
    )
    distinct_requests = sorted(
        {
            (request["requested_at"], request["request_id"], request["board_id"])
            for request in refresh_requests
        }
    )
    latest_request_ids = {
        board_id: request_id for _, request_id, board_id in distinct_requests
    }
    expected = []
    for requested_at, request_id, board_id in distinct_requests:
        prior_pages = [
            page
            for page in pages
            if page["board_id"] == board_id and page["fetched_at"] <= requested_at
        ]
        page_id = prior_pages[-1]["page_id"] if prior_pages else None
        content = (
            plain_pages.build_refresh_row(prior_pages[-1], plain_pages.ROW_SELECTORS)[
                1:
            ]
            if prior_pages
            else ([], [], 0, 0)
        )
        expected.append(
            (
                request_id,
                board_id,
                page_id,
                requested_at,
                *content,
                latest_request_ids[board_id] == request_id,
            )
        )
    assert_rows_equal(
        board_queries.board_manual_refresh(spark, data_dir).drop("message"), expected
    )
