"""Streaming jobs that process the live pitch feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moundwork.operators.frames import estimate_task_count, alias_columns
from moundwork.plans.pitches.feed import PITCH_KEY, deduplicate_pitches, with_flags
from moundwork.sources.scratch import materialise
from moundwork.sources.stored import (
    DEFAULT_BUCKETS,
    PartitionLayout,
    Load,
    StoredTable,
    keep_latest_by,
)
from moundwork.streaming.job import MergingJob

_COUNT_COLUMNS = ("pitches", "typed_pitches", "strikeouts")


class DailyPitchTotals(MergingJob):
    """Aggregate pitches, strikeouts and speed per pitcher and day, using the latest version of each pitch.

    A correction can lower a maximum or reassign a pitch to another pitcher or day, which running totals cannot
    handle. A pitch's game never changes, so the job stores the current pitches, recomputes only the games in
    each batch, and upserts their totals.
    """

    SCHEMA = """
        game_id bigint, revision int, totals array<struct<
            pitcher: bigint, game_date: date, pitches: bigint, typed_pitches: bigint, strikeouts: bigint,
            speed_sum: double, speed_count: bigint, max_speed: double
        >>
    """

    def __init__(
        self, spark: SparkSession, folder: str, buckets: int = DEFAULT_BUCKETS
    ):
        super().__init__(spark, folder)
        game_layout = PartitionLayout.by_hash("game_id", buckets=buckets)
        keep_latest = keep_latest_by(["game_id"], "revision")
        self.pitches = StoredTable(
            spark,
            f"{folder}/pitches",
            game_layout,
            combine=self._current,
            rebalance=False,
        )
        self.totals = StoredTable(
            spark, f"{folder}/totals", game_layout, self.SCHEMA, combine=keep_latest
        )

    def prepare(self, feed: DataFrame) -> DataFrame:
        required_columns = [
            "game_date",
            "pitcher",
            "is_typed",
            "is_strikeout",
            "release_speed",
            "loaded_at",
        ]
        return with_flags(feed).select(*PITCH_KEY, *required_columns)

    def _current(self, pitches: DataFrame) -> DataFrame:
        """Deduplicate pitches. Duplicates are rare, so repartition first into bounded-size tasks that each write their own files."""
        bucketed_df = pitches.withColumn("bucket", self.pitches.layout.part)
        repartitioned_df = bucketed_df.repartitionByRange(
            estimate_task_count(pitches), "bucket", "game_id"
        )
        return deduplicate_pitches(repartitioned_df, "bucket").drop(
            "bucket", "first_loaded_at"
        )

    def merge(self, batch_df: DataFrame, load_id: Load) -> None:
        self.pitches.append(self._current(batch_df), load_id)
        pitches = self.pitches.read_keys(
            materialise(batch_df.select("game_id").distinct())
        )
        pitch_aggregates = alias_columns(
            pitches=F.count("*"),
            typed_pitches=F.count_if("is_typed"),
            strikeouts=F.count_if("is_strikeout"),
            speed_sum=F.sum("release_speed"),
            speed_count=F.count("release_speed"),
            max_speed=F.max("release_speed"),
        )
        pitcher_game_totals = pitches.groupBy("game_id", "pitcher", "game_date").agg(
            *pitch_aggregates
        )
        game_aggregates = alias_columns(
            revision=F.lit(load_id.number),
            totals=F.collect_list(F.struct(*pitcher_game_totals.columns[1:])),
        )
        self.totals.append(
            pitcher_game_totals.groupBy("game_id").agg(*game_aggregates), load_id
        )

    def result(self) -> DataFrame:
        pitcher_game_totals = (
            self.totals.read()
            .select(F.inline("totals"))
            .filter(F.col("pitcher").isNotNull())
        )
        speed_aggregates = alias_columns(
            mean_speed=F.try_divide(F.sum("speed_sum"), F.sum("speed_count")),
            max_speed=F.max("max_speed"),
        )
        return pitcher_game_totals.groupBy("pitcher", "game_date").agg(
            *(F.sum(name).alias(name) for name in _COUNT_COLUMNS), *speed_aggregates
        )
