"""Streaming jobs that track when each board had data less than an hour old, based on snapshot event time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from moundwork.functions.times import HOUR, hour_start
from moundwork.operators.frames import alias_columns, union_by_name
from moundwork.plans.boards.traffic import (
    REQUEST_COLUMNS,
    filter_board_views,
    count_fresh_snapshots,
)
from moundwork.sources.scratch import materialise
from moundwork.sources.snapshots import VALID, parse_snapshots
from moundwork.sources.stored import (
    PartitionLayout,
    Load,
    StoredTable,
    keep_latest_by,
    matching,
)
from moundwork.streaming.job import MergingJob

_TIME_COLUMNS = ("snapshot_id", "board_id", "snapshot_time")


def _get_valid_snapshot_times(snapshot_files: DataFrame) -> DataFrame:
    return (
        parse_snapshots(snapshot_files)
        .filter(F.col("status") == VALID)
        .select(*_TIME_COLUMNS)
    )


class _SnapshotTimeStore(StoredTable):
    """Store the timestamps of all valid snapshots processed so far, one row per snapshot."""

    def __init__(self, spark: SparkSession, path: str, period: str):
        schema = "snapshot_id bigint, board_id bigint, snapshot_time timestamp_ntz"
        super().__init__(
            spark, path, PartitionLayout.by_period("snapshot_time", period), schema
        )

    def unseen(self, snapshot_times: DataFrame) -> DataFrame:
        """Return the rows that are not stored yet. `snapshot_times` must be deduplicated and materialised."""
        return snapshot_times.join(
            self.read(self.layout.parts_of(snapshot_times)), "snapshot_id", "left_anti"
        )


class FreshPeriods(MergingJob):
    """Track each board's continuous periods of fresh data. A late snapshot may merge two periods into one.

    Snapshots in the same clock hour always belong to the same period, so the job stores one span per board and
    hour and derives the periods by merging overlapping or adjacent spans.
    """

    SCHEMA = "board_id bigint, period_start timestamp_ntz, period_end timestamp_ntz, snapshots bigint"

    def __init__(self, spark: SparkSession, folder: str, period: str = "day"):
        super().__init__(spark, folder)
        self.seen = _SnapshotTimeStore(spark, f"{folder}/snapshots", period)
        spans_layout = PartitionLayout.by_period("period_start", period)
        self.spans = StoredTable(
            spark, f"{folder}/spans", spans_layout, self.SCHEMA, combine=self._by_hour
        )

    def prepare(self, snapshot_files: DataFrame) -> DataFrame:
        return _get_valid_snapshot_times(snapshot_files)

    def merge(self, batch_df: DataFrame, load_id: Load) -> None:
        new_snapshots = self.seen.unseen(materialise(batch_df.distinct()))
        snapshot_time = F.col("snapshot_time")
        span_columns = alias_columns(
            period_start=snapshot_time,
            period_end=snapshot_time + F.lit(HOUR),
            snapshots=F.lit(1),
        )
        # Write spans first: once the snapshots are marked as seen, a replayed batch would add no spans.
        self.spans.append(
            self._by_hour(new_snapshots.select("board_id", *span_columns)), load_id
        )
        self.seen.append(new_snapshots, load_id)

    def result(self) -> DataFrame:
        board_window = Window.partitionBy("board_id").orderBy("period_start")
        follows_gap = F.col("period_start") > F.lag("period_end").over(board_window)
        return self._join_spans(
            self.spans.read(), F.count_if(follows_gap).over(board_window)
        )

    @classmethod
    def _by_hour(cls, spans: DataFrame) -> DataFrame:
        return cls._join_spans(spans, hour_start(F.col("period_start")))

    @staticmethod
    def _join_spans(spans: DataFrame, group_key: Column) -> DataFrame:
        aggregates = alias_columns(
            period_start=F.min("period_start"),
            period_end=F.max("period_end"),
            snapshots=F.sum("snapshots"),
        )
        return (
            spans.withColumn("group", group_key)
            .groupBy("board_id", "group")
            .agg(*aggregates)
            .drop("group")
        )


class RequestFreshness(MergingJob):
    """For each board view, count the snapshots under an hour old at request time and identify the latest one.

    A snapshot that arrives days late updates its board's results for the hours in which it was fresh. Counts never
    decrease, so a view's current result is the row with the highest snapshot count.
    """

    SCHEMA = """
        request_id bigint, board_id bigint, requested_at timestamp_ntz,
        fresh_snapshots bigint, newest_snapshot_id bigint
    """

    def __init__(self, spark: SparkSession, folder: str, period: str = "day"):
        super().__init__(spark, folder)
        self.seen = _SnapshotTimeStore(spark, f"{folder}/snapshots", period)
        answers_layout = PartitionLayout.by_period("requested_at", period)
        keep_highest_count = keep_latest_by(["request_id"], "fresh_snapshots")
        self.answers = StoredTable(
            spark,
            f"{folder}/answers",
            answers_layout,
            self.SCHEMA,
            combine=keep_highest_count,
        )

    def prepare(self, requests: DataFrame, snapshot_files: DataFrame) -> DataFrame:
        return union_by_name(
            [filter_board_views(requests), _get_valid_snapshot_times(snapshot_files)]
        )

    def merge(self, batch_df: DataFrame, load_id: Load) -> None:
        deduplicated_df = materialise(batch_df.distinct())
        snapshot_times = deduplicated_df.filter(
            F.col("snapshot_id").isNotNull()
        ).select(*_TIME_COLUMNS)
        self.seen.append(self.seen.unseen(snapshot_times), load_id)

        snapshot_time = F.col("snapshot_time")
        requested_at = F.col("requested_at")
        affected_views = _filter_by_board_hours(
            self.answers,
            "requested_at",
            snapshot_times,
            snapshot_time,
            snapshot_time + F.lit(HOUR),
        )
        new_views = deduplicated_df.filter(F.col("request_id").isNotNull())
        views = materialise(
            affected_views.select(*REQUEST_COLUMNS)
            .union(new_views.select(*REQUEST_COLUMNS))
            .distinct()
        )
        candidate_snapshots = materialise(
            _filter_by_board_hours(
                self.seen,
                "snapshot_time",
                views,
                requested_at,
                requested_at - F.lit(HOUR),
            )
        )
        self.answers.append(count_fresh_snapshots(views, candidate_snapshots), load_id)

    def result(self) -> DataFrame:
        return self.answers.read()


def _filter_by_board_hours(
    table: StoredTable, time_column: str, lookup_df: DataFrame, *timestamps: Column
) -> DataFrame:
    """Read the rows whose `time_column` shares a clock hour with any of the same board's `timestamps` in `lookup_df`."""
    board_hours = lookup_df.select(
        "board_id", F.explode(F.array(*map(hour_start, timestamps))).alias(time_column)
    )
    row_filter = matching(
        board_hours.withColumnRenamed(time_column, "hour").distinct(),
        hour=hour_start(F.col(time_column)),
    )
    return table.read(
        table.layout.parts_of(board_hours) if table.version else (), only=row_filter
    )
