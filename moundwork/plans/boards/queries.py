"""Entry points for the board jobs, which read their input tables from a data directory."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moundwork.functions.times import local_time
from moundwork.plans.boards import display, lines, traffic
from moundwork.plans.boards.history import LineHistory
from moundwork.plans.boards.refresh import (
    BoardCaches,
    export_caches,
    read_exported_caches,
)
from moundwork.sources.scratch import new_scratch_path
from moundwork.sources.snapshots import parse_snapshots, valid_snapshots
from moundwork.sources.tables import split_into_loads, read_table, read_tables


def _load_valid_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    return valid_snapshots(read_table(spark, data_dir, "prop_snapshots"))


def props_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the board caches and return the pitchers and lines found on each page."""
    caches = BoardCaches(spark, new_scratch_path(spark, "caches"), period="year")
    return caches.refresh(read_table(spark, data_dir, "prop_pages"))


def board_manual_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the cache files of manually refreshed boards and return the response to each request."""
    requests, pages = read_tables(spark, data_dir, "board_requests", "prop_pages")
    caches = BoardCaches(spark, new_scratch_path(spark, "caches"), period="year")
    return caches.answer(
        requests.filter(F.col("route") == traffic.REFRESH_ROUTE), pages
    )


def board_cache_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export each board's cache file as of 3 July 2025, re-export from all snapshots, and read the files back."""
    snapshot_files = read_table(spark, data_dir, "prop_snapshots")
    export_dir = new_scratch_path(spark, "cache-files")
    export_caches(
        snapshot_files.filter(F.col("received_at") < local_time(datetime(2025, 7, 3))),
        export_dir,
    )
    export_caches(snapshot_files, export_dir)
    return read_exported_caches(spark, export_dir)


def pitcher_board(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each board's pitcher cards as of 18:00 on 1 July 2025."""
    snapshot_files, pages = read_tables(spark, data_dir, "prop_snapshots", "prop_pages")
    caches = BoardCaches(spark, new_scratch_path(spark, "caches"))
    return display.serve_boards(
        snapshot_files, pages, caches, now=datetime(2025, 7, 1, 18)
    )


def board_games(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the games in each snapshot with both pitchers' lines."""
    return display.games(_load_valid_snapshots(spark, data_dir))


def board_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the board header for each snapshot."""
    return display.build_board_headers(
        parse_snapshots(read_table(spark, data_dir, "prop_snapshots"))
    )


def snapshot_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the failure reason for each invalid cache file and summary counts for each valid one."""
    return lines.validation_report(read_table(spark, data_dir, "prop_snapshots"))


def daily_line_movement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each line's opening and closing values, range and move count per board and day."""
    return lines.compute_daily_movement(_load_valid_snapshots(spark, data_dir))


def snapshot_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lines that each snapshot added, removed or moved."""
    return lines.detect_line_changes(_load_valid_snapshots(spark, data_dir))


def line_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the line history in two incremental loads: snapshots received before July 2025, then the rest."""
    history = LineHistory(
        spark, new_scratch_path(spark, "line-history"), period="month"
    )
    for _, batch in split_into_loads(
        read_table(spark, data_dir, "prop_snapshots"),
        "received_at",
        datetime(2025, 7, 1),
    ):
        history.merge(batch)
    return history.read()


def request_cache_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cached snapshot and its freshness status at the time of each view."""
    return traffic.classify_cache_lookups(
        *read_tables(spark, data_dir, "board_requests", "prop_snapshots")
    )


def pitcher_card_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how often each pitcher's line was served from the cache, per board and day."""
    return traffic.count_card_views(
        *read_tables(spark, data_dir, "board_requests", "prop_snapshots")
    )


def cache_refresh_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the requests that trigger a scrape and the number of cached views each scrape serves."""
    return traffic.find_refresh_triggers(read_table(spark, data_dir, "board_requests"))
