"""Test that streaming job results are unaffected by batching, duplicate input and restarts after a failure."""

import math
import random
from collections import defaultdict
from datetime import date

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from moundwork.errors import ModelNotTrainedError
from moundwork.plans.model import scoring, training
from moundwork.plans.model.forest import Settings
from moundwork.plans.seasons.sources import select_basic_stats
from moundwork.sources.tables import read_table, stream_table
from moundwork.statements import statement
from moundwork.streaming import queries
from moundwork.streaming.freshness import FreshPeriods, RequestFreshness
from moundwork.streaming.lines import LatestLines, LineAlerts
from moundwork.streaming.pages import NewestPageCache, ScrapeHealth
from moundwork.streaming.pitches import DailyPitchTotals
from moundwork.streaming.scoring import RequestScoring
from tests import builders, plain_pages
from tests.builders import NOON, minutes_after_noon, make_cache_json
from tests.plain_pages import ROW_SELECTORS
from tests.support import assert_rows_equal, run_sql, fail_at_commit

NUM_BATCHES = 3


def run_in_batches(
    spark, make_job, data_dir, tables, input_dir, stop_commit=None, sort_keys=None
):
    """Feed the tables to the job in batches, in random or `sort_keys` order, restarting it after each batch."""
    for batch_id in range(NUM_BATCHES):
        for name in tables:
            table = pq.read_table(f"{data_dir}/{name}.parquet")
            shuffled_indices = random.Random(1).sample(range(len(table)), len(table))
            table = (
                table.sort_by(sort_keys) if sort_keys else table.take(shuffled_indices)
            )
            batch_size = math.ceil(len(table) / NUM_BATCHES)
            num_duplicates = (
                0
                if name in ("prop_pages", "score_requests")
                else min(batch_id * batch_size, 20)
            )
            table_dir = input_dir / f"{name}.parquet"
            table_dir.mkdir(parents=True, exist_ok=True)
            pq.write_table(
                table.slice(
                    batch_id * batch_size - num_duplicates, batch_size + num_duplicates
                ),
                table_dir / f"{batch_id}.parquet",
            )
        streams = [stream_table(spark, str(input_dir), name) for name in tables]
        if batch_id == 1 and stop_commit:
            with fail_at_commit(stop_commit), pytest.raises(
                StreamingQueryException, match="Stop"
            ):
                make_job().catch_up(*streams)
        result_df = make_job().catch_up(*streams)
    return result_df


def process_batch(spark, job, input_dir, **tables):
    for name, df in tables.items():
        df.write.mode("append").parquet(f"{input_dir}/{name}.parquet")
    return job.catch_up(*(stream_table(spark, str(input_dir), name) for name in tables))


def reference_page_cache(data_dir):
    cache_by_board, last_nonempty_page_ids = {}, {}
    for page in sorted(
        plain_pages.pages(data_dir),
        key=lambda page: (page["fetched_at"], page["page_id"]),
    ):
        cache_by_board[page["board_id"]] = (
            page["page_id"],
            *plain_pages.build_refresh_row(page, ROW_SELECTORS),
        )
        if cache_by_board[page["board_id"]][-1]:
            last_nonempty_page_ids[page["board_id"]] = page["page_id"]
    return [
        (board_id, *cache, last_nonempty_page_ids.get(board_id))
        for board_id, cache in cache_by_board.items()
    ]


def reference_scrape_health(data_dir):
    counts_by_hour = defaultdict(lambda: [0] * 6)
    for page in plain_pages.pages(data_dir):
        counts = counts_by_hour[
            page["fetched_at"].replace(minute=0, second=0, microsecond=0)
        ]
        counts[0] += 1
        if plain_pages.is_fetched(page):
            selector, rows = plain_pages.select_rows_with_fallback(page, ROW_SELECTORS)
            counts[2 if selector == ROW_SELECTORS[0] else 3 if selector else 4] += 1
            counts[5] += len(rows)
        else:
            counts[1] += 1
    return [(hour, *counts) for hour, counts in counts_by_hour.items()]


@pytest.mark.parametrize(
    "job, tables, name, stop_commit",
    [
        (LatestLines, ["prop_snapshots"], "stream_latest_lines", 1),
        (FreshPeriods, ["prop_snapshots"], "stream_fresh_periods", 2),
        (
            RequestFreshness,
            ["board_requests", "prop_snapshots"],
            "stream_request_freshness",
            2,
        ),
        (DailyPitchTotals, ["pitch_events"], "stream_daily_pitch_totals", 2),
    ],
)
def test_results_are_independent_of_arrival_order_and_restarts(
    spark, medium_data, tmp_path, job, tables, name, stop_commit
):
    result_df = run_in_batches(
        spark,
        lambda: job(spark, tmp_path / "job"),
        medium_data,
        tables,
        tmp_path / "in",
        stop_commit,
    )
    assert_rows_equal(result_df, run_sql(medium_data, statement(name)).fetchall())


@pytest.mark.parametrize("stop_commit", [1, 2])
def test_alerts_are_emitted_exactly_once(spark, medium_data, tmp_path, stop_commit):
    sort_keys = [("received_at", "ascending"), ("snapshot_id", "ascending")]
    result_df = run_in_batches(
        spark,
        lambda: LineAlerts(spark, tmp_path / "job"),
        medium_data,
        ["prop_snapshots"],
        tmp_path / "in",
        stop_commit,
        sort_keys,
    )
    assert_rows_equal(
        result_df, run_sql(medium_data, statement("stream_line_alerts")).fetchall()
    )


def test_page_streams(spark, data_dir):
    assert_rows_equal(
        queries.stream_board_cache(spark, data_dir), reference_page_cache(data_dir)
    )
    assert_rows_equal(
        queries.stream_scrape_health(spark, data_dir), reference_scrape_health(data_dir)
    )


def test_late_page_does_not_overwrite_newer_page(spark, medium_data, tmp_path):
    result_df = run_in_batches(
        spark,
        lambda: NewestPageCache(spark, tmp_path / "job"),
        medium_data,
        ["prop_pages"],
        tmp_path / "in",
        1,
    )
    assert_rows_equal(result_df, reference_page_cache(medium_data))


def test_pages_are_counted_and_quarantined_exactly_once(spark, medium_data, tmp_path):
    job = ScrapeHealth(spark, tmp_path / "job")
    assert_rows_equal(
        run_in_batches(
            spark, lambda: job, medium_data, ["prop_pages"], tmp_path / "in", 2
        ),
        reference_scrape_health(medium_data),
    )
    pages_without_rows = [
        page
        for page in plain_pages.read_fetched_pages(medium_data)
        if not page["tree"].select("tr")
    ]
    assert_rows_equal(
        job.quarantine.read().select("page_id", "html"),
        [(page["page_id"], page["html"]) for page in pages_without_rows],
    )


def test_requests_are_scored_exactly_once_with_saved_model(spark, small_data, tmp_path):
    def make_job():
        return RequestScoring(spark, tmp_path / "job", str(tmp_path / "model"))

    with pytest.raises(ModelNotTrainedError):
        make_job()
    training_df = select_basic_stats(read_table(spark, small_data, "season_basic"))
    model = training.train(
        training_df, Settings(trees=10, max_depth=5), str(tmp_path / "model")
    ).model
    scored_df = run_in_batches(
        spark, make_job, small_data, ["score_requests"], tmp_path / "in"
    )
    assert_rows_equal(
        scored_df,
        scoring.score(read_table(spark, small_data, "score_requests"), model).select(
            scored_df.columns
        ),
    )


def test_late_snapshot_merges_two_freshness_periods(spark, tmp_path):
    def make_snapshots_df(*minutes):
        return builders.snapshots(
            spark,
            *(
                {
                    "snapshot_id": n,
                    "json_text": make_cache_json(minutes_after_noon(n), {}),
                }
                for n in minutes
            ),
        )

    job = FreshPeriods(spark, tmp_path / "job")
    assert_rows_equal(
        process_batch(spark, job, tmp_path, prop_snapshots=make_snapshots_df(0, 120)),
        [
            (1, NOON, minutes_after_noon(60), 1),
            (1, minutes_after_noon(120), minutes_after_noon(180), 1),
        ],
    )
    assert_rows_equal(
        process_batch(spark, job, tmp_path, prop_snapshots=make_snapshots_df(60, 120)),
        [(1, NOON, minutes_after_noon(180), 3)],
    )


def test_late_snapshot_updates_requests_after_midnight(spark, tmp_path):
    job = RequestFreshness(spark, tmp_path / "job")
    requests_df = builders.make_requests_df(
        spark,
        *(
            {"requested_at": minutes_after_noon(minute)}
            for minute in (709, 710, 769, 770, 900)
        ),
    )
    process_batch(
        spark,
        job,
        tmp_path,
        board_requests=requests_df,
        prop_snapshots=builders.snapshots(spark),
    )
    late_snapshot_df = builders.snapshots(
        spark, {"json_text": make_cache_json(minutes_after_noon(710), {})}
    )
    result_df = process_batch(
        spark,
        job,
        tmp_path,
        board_requests=builders.make_requests_df(spark),
        prop_snapshots=late_snapshot_df,
    )
    assert_rows_equal(
        result_df.select("request_id", "newest_snapshot_id"),
        [(1, None), (2, 1), (3, 1), (4, None), (5, None)],
    )


def test_corrections_can_lower_max_speed_and_remove_daily_total(spark, tmp_path):
    job = DailyPitchTotals(spark, tmp_path / "job")
    other_day = date(2025, 5, 1)
    process_batch(
        spark,
        job,
        tmp_path,
        pitch_events=builders.pitches(
            spark, {"release_speed": 120.0}, {"game_date": other_day}
        ),
    )
    corrections_df = builders.pitches(
        spark,
        {"release_speed": 90.0, "loaded_at": minutes_after_noon(1)},
        {"pitch_type": None, "loaded_at": minutes_after_noon(1)},
    )
    assert_rows_equal(
        process_batch(spark, job, tmp_path, pitch_events=corrections_df),
        [(7, date(2025, 6, 1), 2, 1, 0, 90.0, 90.0)],
    )
