"""SCD Type 2 history of each pitcher's line on each board.

A version is a maximal run of consecutive observations with the same line text, valid until the next version starts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from moundwork.operators.frames import alias_columns
from moundwork.operators.joins import lookup_join
from moundwork.operators.sequences import HotKeySlices
from moundwork.plans.boards.lines import SNAPSHOT_ORDER, explode_line_observations
from moundwork.sources.scratch import materialise, temporary_tables
from moundwork.sources.snapshots import valid_snapshots
from moundwork.sources.stored import (
    DEFAULT_BUCKETS,
    PartitionLayout,
    StoredTable,
    keep_latest_by,
    matching,
)

KEYS = ["board_id", "pitcher"]
SNAPSHOT_SCHEMA = """
    snapshot_id bigint, board_id bigint, snapshot_time timestamp_ntz, props array<struct<pitcher: string, line: string>>
"""
VERSION_SCHEMA = """
    board_id bigint, pitcher string, version_no int, line string,
    valid_from timestamp_ntz, valid_to timestamp_ntz, sightings bigint, opened_by bigint, revision int
"""

# Identifies a slice of one line's observations that is small enough for a single task.
_SLICE_KEYS = [*KEYS, "slice"]


class LineHistory:
    """Stored line history, plus the snapshots needed to revise it when late-arriving data splits a version.

    Each load recomputes only the lines it has observations for, starting from the version in effect before each
    line's first new observation. New observations never reduce the number of versions, so upserting by version
    number replaces everything that changed.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        period: str = "day",
        buckets: int = DEFAULT_BUCKETS,
    ):
        hash_layout = PartitionLayout.by_hash(*KEYS, buckets=buckets)
        keep_latest = keep_latest_by([*KEYS, "version_no"], "revision")
        time_layout = PartitionLayout.by_period("snapshot_time", period)
        self.snapshots = StoredTable(
            spark, f"{path}/snapshots", time_layout, SNAPSHOT_SCHEMA
        )
        self.versions = StoredTable(
            spark, f"{path}/versions", hash_layout, VERSION_SCHEMA, combine=keep_latest
        )

    @temporary_tables()
    def merge(self, snapshot_files: DataFrame) -> None:
        """Merge a batch of snapshots into the history. Idempotent, so an interrupted merge can be rerun."""
        incoming = materialise(
            valid_snapshots(snapshot_files).drop("received_at", "all_pitchers")
        )
        existing = self.snapshots.read(self.snapshots.layout.parts_of(incoming))
        self.snapshots.append(incoming.join(existing, "snapshot_id", "left_anti"))
        revised = _merge_runs_into_versions(
            _compute_line_runs(
                materialise(
                    self._sightings_since(materialise(self._restarts(incoming)))
                )
            )
        )
        self.versions.append(
            revised.withColumn("revision", F.lit(self.versions.version))
        )

    def _restarts(self, incoming: DataFrame) -> DataFrame:
        """For each line in the batch, return the observation to recompute from and the number of prior versions."""
        first_new_times = (
            explode_line_observations(incoming)
            .groupBy(*KEYS)
            .agg(F.min("snapshot_time").alias("first_new"))
        )
        stored_versions = self.versions.read_keys(first_new_times.select(*KEYS))
        prior_versions = lookup_join(stored_versions, first_new_times, KEYS).filter(
            F.col("valid_from") < F.col("first_new")
        )
        latest_prior = prior_versions.groupBy(*KEYS).agg(
            F.max(F.struct("version_no", "valid_from", "opened_by")).alias("last")
        )
        start_columns = alias_columns(
            snapshot_time=F.coalesce("last.valid_from", "first_new"),
            snapshot_id=F.col("last.opened_by"),
            versions_before=F.coalesce(F.col("last.version_no") - 1, F.lit(0)),
        )
        return first_new_times.join(latest_prior, KEYS, "left").select(
            *KEYS, *start_columns
        )

    def _sightings_since(self, restart_points: DataFrame) -> DataFrame:
        first_period = min(self.snapshots.layout.parts_of(restart_points), default=None)
        periods = [
            period
            for period in self.snapshots.folders()
            if first_period and period >= first_period
        ]
        observations = explode_line_observations(
            self.snapshots.read(
                periods, only=matching(restart_points.select("board_id").distinct())
            )
        )
        lower_bounds = restart_points.select(
            *KEYS, "versions_before", F.struct(*SNAPSHOT_ORDER).alias("start")
        )
        in_range = lookup_join(observations, lower_bounds, KEYS).filter(
            F.struct(*SNAPSHOT_ORDER) >= F.col("start")
        )
        return in_range.select(*KEYS, *SNAPSHOT_ORDER, "line", "versions_before")

    def read(self) -> DataFrame:
        return self.versions.read().drop("opened_by", "revision")


def _compute_line_runs(observations: DataFrame) -> DataFrame:
    """Group consecutive equal lines within each slice into runs, numbered from 1."""
    slice_window = Window.partitionBy(*_SLICE_KEYS).orderBy(*SNAPSHOT_ORDER)
    is_change = ~F.col("line").eqNullSafe(F.lag("line").over(slice_window))
    return (
        HotKeySlices(observations, KEYS, SNAPSHOT_ORDER)
        .assign("slice")
        .withColumn("run_no", F.count_if(is_change).over(slice_window))
        .groupBy(*_SLICE_KEYS, "run_no", "line", "versions_before")
        .agg(
            *alias_columns(
                opening=F.min(F.struct(*SNAPSHOT_ORDER)), sightings=F.count("*")
            )
        )
    )


def _merge_runs_into_versions(runs: DataFrame) -> DataFrame:
    """Assign version numbers to each line's runs, merging runs that span slice boundaries."""
    key_window = Window.partitionBy(*KEYS).orderBy("slice")
    continues_run = (
        F.col("first_line").eqNullSafe(F.lag("last_line").over(key_window)).cast("int")
    )
    offsets = (
        runs.groupBy(*_SLICE_KEYS)
        .agg(
            *alias_columns(
                runs=F.count("*"),
                first_line=F.min_by("line", "run_no"),
                last_line=F.max_by("line", "run_no"),
            )
        )
        .select(
            *_SLICE_KEYS,
            (
                F.sum(F.col("runs") - continues_run).over(key_window) - F.col("runs")
            ).alias("offset"),
        )
    )
    # Each run contributes to its own version and supplies `valid_to` for the previous version.
    is_own_version = F.col("back") == 0
    version_no = (
        F.col("versions_before") + F.col("offset") + F.col("run_no") - F.col("back")
    )
    first_observation = F.min(F.when(is_own_version, F.col("opening")))
    return (
        runs.join(offsets, _SLICE_KEYS)
        .withColumn("back", F.explode(F.lit([0, 1])))
        .groupBy(*KEYS, version_no.cast("int").alias("version_no"))
        .agg(
            *alias_columns(
                line=F.min(F.when(is_own_version, F.col("line"))),
                valid_from=first_observation["snapshot_time"],
                valid_to=F.min(F.when(~is_own_version, F.col("opening.snapshot_time"))),
                sightings=F.sum(F.when(is_own_version, F.col("sightings"))),
                opened_by=first_observation["snapshot_id"],
            )
        )
        .filter(F.col("sightings").isNotNull())
    )
