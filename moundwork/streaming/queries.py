"""Queries that run each streaming job from scratch over all available data in a directory of tables.

Backfilling whole seasons touches every day at once, so these runs partition their tables by month.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from moundwork.plans.model.training import train
from moundwork.plans.seasons.sources import select_basic_stats
from moundwork.sources.scratch import new_scratch_path
from moundwork.sources.tables import read_table, stream_table
from moundwork.streaming.freshness import FreshPeriods, RequestFreshness
from moundwork.streaming.lines import LatestLines, LineAlerts
from moundwork.streaming.pages import NewestPageCache, ScrapeHealth
from moundwork.streaming.pitches import DailyPitchTotals
from moundwork.streaming.scoring import RequestScoring


def stream_latest_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each pitcher's latest line per board."""
    job = LatestLines(spark, new_scratch_path(spark, "latest-lines"))
    return job.catch_up(stream_table(spark, data_dir, "prop_snapshots"))


def stream_line_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an alert for every line changed by an incoming snapshot."""
    job = LineAlerts(spark, new_scratch_path(spark, "line-alerts"), period="month")
    return job.catch_up(stream_table(spark, data_dir, "prop_snapshots"))


def stream_fresh_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the continuous periods in which each board had data less than an hour old."""
    job = FreshPeriods(spark, new_scratch_path(spark, "fresh-periods"), period="month")
    return job.catch_up(stream_table(spark, data_dir, "prop_snapshots"))


def stream_request_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each board view with the count and latest ID of the snapshots under an hour old at request time."""
    job = RequestFreshness(
        spark, new_scratch_path(spark, "request-freshness"), period="month"
    )
    return job.catch_up(
        *(
            stream_table(spark, data_dir, table)
            for table in ("board_requests", "prop_snapshots")
        )
    )


def stream_board_cache(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each board's cache as of its latest page."""
    job = NewestPageCache(spark, new_scratch_path(spark, "board-cache"))
    return job.catch_up(stream_table(spark, data_dir, "prop_pages"))


def stream_scrape_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly counts of crawled pages that failed, needed a fallback selector, or had no rows."""
    job = ScrapeHealth(spark, new_scratch_path(spark, "scrape-health"), period="month")
    return job.catch_up(stream_table(spark, data_dir, "prop_pages"))


def stream_daily_pitch_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each pitcher's daily pitches, strikeouts and speed after deduplicating and applying corrections."""
    job = DailyPitchTotals(spark, new_scratch_path(spark, "daily-pitch-totals"))
    return job.catch_up(stream_table(spark, data_dir, "pitch_events"))


def stream_score_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a model, then use it to score every user-submitted request."""
    model_path = new_scratch_path(spark, "model")
    train(
        select_basic_stats(read_table(spark, data_dir, "season_basic")),
        model_path=model_path,
    )
    job = RequestScoring(spark, new_scratch_path(spark, "request-scoring"), model_path)
    return job.catch_up(stream_table(spark, data_dir, "score_requests"))
