"""Streaming jobs that process snapshot files. Invalid snapshots are skipped."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moundwork.operators.frames import alias_columns, union_by_name
from moundwork.operators.sequences import RunningAggregate, with_running_aggregates
from moundwork.plans.boards.lines import (
    DAILY_KEYS,
    get_numeric_observations,
    explode_line_observations,
)
from moundwork.sources.scratch import materialise
from moundwork.sources.snapshots import parse_snapshots
from moundwork.sources.stored import (
    DEFAULT_BUCKETS,
    PartitionLayout,
    Load,
    StoredTable,
    keep_latest_by,
    matching,
)
from moundwork.streaming.job import MergingJob


class LatestLines(MergingJob):
    """Maintain the latest line per board and pitcher by snapshot time, regardless of arrival order."""

    SCHEMA = """
        board_id bigint, pitcher string, line string,
        snapshot_id bigint, snapshot_time timestamp_ntz, first_seen timestamp_ntz
    """

    def __init__(
        self, spark: SparkSession, folder: str, buckets: int = DEFAULT_BUCKETS
    ):
        super().__init__(spark, folder)
        lines_layout = PartitionLayout.by_hash("board_id", "pitcher", buckets=buckets)
        self.lines = StoredTable(
            spark, f"{folder}/lines", lines_layout, self.SCHEMA, combine=self._latest
        )

    def prepare(self, snapshot_files: DataFrame) -> DataFrame:
        return explode_line_observations(parse_snapshots(snapshot_files)).withColumn(
            "first_seen", F.col("snapshot_time")
        )

    def merge(self, batch_df: DataFrame, load_id: Load) -> None:
        self.lines.append(self._latest(batch_df), load_id)

    @staticmethod
    def _latest(df: DataFrame) -> DataFrame:
        latest = F.max_by(
            F.struct("line", "snapshot_id", "snapshot_time"),
            F.struct("snapshot_time", "snapshot_id"),
        )
        grouped_df = df.groupBy("board_id", "pitcher").agg(
            *alias_columns(latest=latest, first_seen=F.min("first_seen"))
        )
        return grouped_df.select("board_id", "pitcher", "latest.*", "first_seen")

    def result(self) -> DataFrame:
        return self.lines.read()


class LineAlerts(MergingJob):
    """Emit an alert whenever an incoming snapshot changes a pitcher's line within a day.

    An observation is accepted only if its snapshot is newer than all earlier arrivals, so late and duplicate
    observations raise no alerts. Batches must be in arrival order; rows within a batch may be in any order.
    """

    ARRIVAL_ORDER = ("received_at", "snapshot_id")
    ACCEPTED_SCHEMA = "board_id bigint, line_date date, pitcher string, snapshot_time timestamp_ntz, line double"
    SCHEMA = """
        snapshot_id bigint, pitcher string, board_id bigint, moved_at timestamp_ntz, old_line double, new_line double
    """

    def __init__(self, spark: SparkSession, folder: str, period: str = "day"):
        super().__init__(spark, folder)
        accepted_layout = PartitionLayout.by_period("line_date", period)
        keep_latest = keep_latest_by(DAILY_KEYS, "snapshot_time")
        self.accepted = StoredTable(
            spark,
            f"{folder}/accepted",
            accepted_layout,
            self.ACCEPTED_SCHEMA,
            combine=keep_latest,
        )
        self.alerts = StoredTable(
            spark,
            f"{folder}/alerts",
            PartitionLayout.by_period("moved_at", period),
            self.SCHEMA,
        )

    def prepare(self, snapshot_files: DataFrame) -> DataFrame:
        observations = get_numeric_observations(parse_snapshots(snapshot_files))
        return observations.select(
            *DAILY_KEYS, "snapshot_time", "line", *self.ARRIVAL_ORDER
        )

    def merge(self, batch_df: DataFrame, load_id: Load) -> None:
        deduplicated_df = materialise(batch_df.distinct())
        partitions = self.accepted.layout.parts_of(deduplicated_df)
        keys = deduplicated_df.select(*DAILY_KEYS).distinct()
        stored_df = self.accepted.read(partitions, only=matching(keys))
        observations = union_by_name([stored_df, deduplicated_df])
        # Accept the latest observation, breaking ties by earliest arrival. Stored observations have a null
        # arrival time, so they sort before the current batch.
        age = F.col("line_date").cast("timestamp_ntz") - F.col("snapshot_time")
        sort_key = F.struct(
            age.alias("age"), *self.ARRIVAL_ORDER, "snapshot_time", "line"
        )
        with_previous_df = with_running_aggregates(
            observations,
            DAILY_KEYS,
            self.ARRIVAL_ORDER,
            before=RunningAggregate(F.min, sort_key),
        )
        is_line_change = (F.col("snapshot_time") > F.col("before.snapshot_time")) & (
            F.col("line") != F.col("before.line")
        )
        line_changes = with_previous_df.filter(is_line_change).select(
            "snapshot_id",
            "pitcher",
            "board_id",
            *alias_columns(
                moved_at=F.col("snapshot_time"),
                old_line=F.col("before.line"),
                new_line=F.col("line"),
            ),
        )
        accepted_df = observations.groupBy(*DAILY_KEYS).agg(
            F.min(sort_key).alias("last")
        )
        # Write alerts first: once the accepted lines are stored, a replayed batch would raise no alerts.
        self.alerts.append(line_changes, load_id)
        self.accepted.append(
            accepted_df.select(*DAILY_KEYS, "last.snapshot_time", "last.line"), load_id
        )

    def result(self) -> DataFrame:
        return self.alerts.read()
