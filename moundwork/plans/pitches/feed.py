"""Deduplicate and store the pitch feed, resolving duplicates and corrections by the latest `loaded_at`."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moundwork.functions.times import PERIOD_WIDTHS
from moundwork.operators.columns import nans_to_null
from moundwork.operators.frames import estimate_task_count, alias_columns
from moundwork.sources.scratch import materialise, temporary_tables
from moundwork.sources.stored import PartitionLayout, Load, StoredTable

PITCH_KEY = ("game_id", "at_bat_number", "pitch_number")
_GAME_SCHEMA = "game_id bigint, game_date date"


def deduplicate_pitches(feed: DataFrame, *partition_cols: str) -> DataFrame:
    """Return the latest record for each pitch, with NaN replaced by null.

    Spark prunes aggregates that aren't used downstream, and avoids a sort if the remaining ones are numeric
    or boolean; see `with_flags`. If the feed is already partitioned by additional columns that are constant
    within a pitch, pass them as `partition_cols` to avoid a shuffle.
    """
    group_keys = [*partition_cols, *PITCH_KEY]
    # Rows with the same pitch key and `loaded_at` are exact duplicates, so ties can't mix values across versions.
    latest_values = (
        F.max_by(name, "loaded_at").alias(name)
        for name in feed.drop(*group_keys).columns
    )
    return (
        nans_to_null(feed)
        .groupBy(*group_keys)
        .agg(*latest_values, F.min("loaded_at").alias("first_loaded_at"))
    )


def repartition_by_at_bat(feed: DataFrame, tasks: int | None = None) -> DataFrame:
    """Repartition by at-bat so that `deduplicate_pitches` needs no additional shuffle.

    Duplicates are rare, so map-side aggregation removes few rows and adds a copy of `loaded_at` per column. Raw rows
    are narrower and compress well within an at-bat. A high-volume game or pitcher still spans many partitions.
    `tasks` sets the number of partitions; if omitted, Spark chooses it.
    """
    at_bat_key = ("game_id", "at_bat_number")
    return (
        feed.repartition(tasks, *at_bat_key) if tasks else feed.repartition(*at_bat_key)
    )


def with_flags(feed: DataFrame) -> DataFrame:
    """Add `is_strikeout`, `is_walk` and `is_typed`. The first two are null when `outcome` is null."""
    outcome = F.col("outcome")
    return feed.withColumns(
        {
            "is_strikeout": outcome == "strikeout",
            "is_walk": outcome == "walk",
            "is_typed": F.col("pitch_type").isNotNull(),
        }
    )


class PitchStore:
    """Table of the latest version of each pitch, partitioned by the day, month or year of the game.

    A correction can change a pitch's date, so `games` tracks every date ever recorded for each game.
    """

    def __init__(self, spark: SparkSession, path: str, period: str = "day"):
        self._period = period
        self.table = StoredTable(
            spark,
            f"{path}/pitches",
            PartitionLayout.by_period("game_date", period),
            rebalance=False,
        )
        self.games = StoredTable(
            spark,
            f"{path}/games",
            PartitionLayout.by_hash("game_id", buckets=1),
            _GAME_SCHEMA,
        )

    @temporary_tables()
    def merge(self, feed: DataFrame, load_id: Load | None = None) -> None:
        """Upsert pitches, rewriting only the partitions of the affected games.

        Loads may overlap, be replayed or arrive out of order. Each merge is atomic.
        """
        if self.table.has_applied(load_id):
            return
        pitches = nans_to_null(feed).withColumn("first_loaded_at", F.col("loaded_at"))
        game_dates = materialise(feed.select("game_id", "game_date").distinct())
        new_dates, affected_partitions = game_dates, set()
        if self.table.version:
            existing_dates = self.games.read_keys(game_dates.select("game_id"))
            new_dates = game_dates.subtract(existing_dates)
            game_dates = game_dates.union(existing_dates)
            affected_partitions = self.table.layout.parts_of(game_dates)
            pitches = self.table.read(affected_partitions).unionByName(
                pitches, allowMissingColumns=True
            )
        # Write the dates first: if the merge then fails, the extra entries are harmless.
        self.games.append(new_dates)
        # No columns can be pruned here, so a single `max_by` over a struct is cheaper than one per column.
        latest_row = F.max_by(
            F.struct(*pitches.drop(*PITCH_KEY, "first_loaded_at").columns), "loaded_at"
        )
        versions = _repartition_by_first_date(pitches, game_dates).groupBy(
            "_first_date", *PITCH_KEY
        )
        merged = versions.agg(
            *alias_columns(latest=latest_row, first_loaded_at=F.min("first_loaded_at"))
        )
        self.table.replace(
            merged.select(*PITCH_KEY, "latest.*", "first_loaded_at"),
            load_id,
            affected_partitions,
        )

    def read(self, start: date = date.min, end: date = date.max) -> DataFrame:
        """Read the pitches from `start` to `end` inclusive, pruning partitions outside that range."""
        start_period, end_period = (
            day.isoformat()[: PERIOD_WIDTHS[self._period]] for day in (start, end)
        )
        pitches = self.table.read(
            period
            for period in self.table.folders()
            if start_period <= period <= end_period
        )
        return pitches.filter(
            F.col("game_date").between(start.isoformat(), end.isoformat())
        )


def _repartition_by_first_date(pitches: DataFrame, game_dates: DataFrame) -> DataFrame:
    """Range-partition whole games into bounded-size partitions by `_first_date`, their earliest date in `game_dates`.

    This single shuffle co-locates all versions of a pitch and leaves each task with few table partitions to write.
    """
    dates_by_game = game_dates.distinct().groupBy(F.col("game_id").alias("_moved_game"))
    date_stats = dates_by_game.agg(
        *alias_columns(_first_date=F.min("game_date"), date_count=F.count("*"))
    )
    multi_date_games = materialise(
        date_stats.filter(F.col("date_count") > 1).drop("date_count")
    )
    with_first_date = pitches.join(
        multi_date_games, F.col("game_id").eqNullSafe(F.col("_moved_game")), "left"
    ).drop("_moved_game")
    with_first_date = with_first_date.withColumn(
        "_first_date", F.coalesce("_first_date", "game_date")
    )
    return with_first_date.repartitionByRange(
        estimate_task_count(pitches), "_first_date", "game_id"
    )
