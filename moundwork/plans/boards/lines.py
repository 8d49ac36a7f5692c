"""Snapshot validation and intraday line movement."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moundwork.functions.odds import parse_betting_line
from moundwork.operators.frames import compute_once, alias_columns
from moundwork.operators.sequences import RunningAggregate, with_running_aggregates
from moundwork.plans.boards.refresh import lookup_pitcher_lines
from moundwork.plans.pages.layout import is_real_name
from moundwork.sources.scratch import materialise
from moundwork.sources.snapshots import parse_snapshots

SNAPSHOT_ORDER = ("snapshot_time", "snapshot_id")
DAILY_KEYS = ("board_id", "line_date", "pitcher")


def validation_report(snapshot_files: DataFrame) -> DataFrame:
    """Return each snapshot's validation status and, if valid, its timestamp and pitcher and prop counts."""
    report = parse_snapshots(snapshot_files).select(
        "snapshot_id",
        "board_id",
        "status",
        "snapshot_time",
        F.array_size("all_pitchers").alias("pitchers_count"),
        F.array_size("props").alias("props_count"),
        F.array_size(F.array_except("props.pitcher", "all_pitchers")).alias(
            "unlisted_count"
        ),
    )
    # Duplicate snapshots produce identical rows, so deduplicate last to shuffle only the summary columns.
    return report.distinct()


def explode_line_observations(snapshots: DataFrame) -> DataFrame:
    """Explode parsed snapshots into one row per `pitcher` and `line`, with `line_date`. Includes unlisted pitchers."""
    with_date = snapshots.withColumn("line_date", F.col("snapshot_time").cast("date"))
    return with_date.select("*", F.inline("props")).drop("props", "all_pitchers")


def get_numeric_observations(snapshots: DataFrame) -> DataFrame:
    """Return line observations with `line` parsed as a number, dropping non-numeric lines."""
    return (
        explode_line_observations(snapshots)
        .withColumn("line", parse_betting_line(F.col("line")))
        .filter(F.col("line").isNotNull())
    )


def _get_daily_observations(snapshots: DataFrame) -> DataFrame:
    observations = get_numeric_observations(snapshots).filter(
        is_real_name(F.col("pitcher"))
    )
    return observations.select(*DAILY_KEYS, *SNAPSHOT_ORDER, "line")


def compute_daily_movement(snapshots: DataFrame) -> DataFrame:
    """Compute the opening, closing, low and high lines and the move count per board, day and named pitcher."""
    observation = F.struct(*SNAPSHOT_ORDER, "line")
    daily_observations = materialise(_get_daily_observations(snapshots))
    return (
        with_running_aggregates(
            daily_observations,
            DAILY_KEYS,
            SNAPSHOT_ORDER,
            before=RunningAggregate(F.max, observation),
        )
        .groupBy(*DAILY_KEYS)
        .agg(
            *alias_columns(
                opening_line=F.min(observation)["line"],
                closing_line=F.max(observation)["line"],
                low_line=F.min("line"),
                high_line=F.max("line"),
                closed_at=F.max("snapshot_time"),
                sightings=F.count("*"),
                moves=F.count_if(F.col("line") != F.col("before.line")),
            )
        )
    )


def get_closing_lines(snapshots: DataFrame) -> DataFrame:
    """Compute only the `closing_line` of `compute_daily_movement`, allowing partial aggregation before the shuffle."""
    closing_line = F.max_by("line", F.struct(*SNAPSHOT_ORDER))
    return (
        _get_daily_observations(snapshots)
        .groupBy(*DAILY_KEYS)
        .agg(closing_line.alias("closing_line"))
    )


def detect_line_changes(snapshots: DataFrame) -> DataFrame:
    """Return the lines each valid snapshot 'added', 'removed' or 'moved' since the board's previous one that day."""
    snapshot_props = materialise(
        snapshots.select("snapshot_id", "board_id", "snapshot_time", "props")
    )
    with_previous = with_running_aggregates(
        snapshot_props.withColumn("day", F.col("snapshot_time").cast("date")),
        ["board_id", "day"],
        SNAPSHOT_ORDER,
        previous=RunningAggregate(F.max, F.struct(*SNAPSHOT_ORDER, "props")),
    ).filter(F.col("previous").isNotNull())
    with_pitcher_union = with_previous.withColumn(
        "pitcher", F.array_union("props.pitcher", "previous.props.pitcher")
    )
    with_lines = compute_once(
        with_pitcher_union,
        old_line=lookup_pitcher_lines(F.col("pitcher"), F.col("previous.props")),
        new_line=lookup_pitcher_lines(F.col("pitcher"), F.col("props")),
    )

    def has_line_changed(entry: Column) -> Column:
        return ~entry["old_line"].eqNullSafe(entry["new_line"])

    changes = with_lines.withColumn(
        "previous_snapshot_id", F.col("previous.snapshot_id")
    ).select(
        "snapshot_id",
        "board_id",
        "previous_snapshot_id",
        F.inline(
            F.filter(F.arrays_zip("pitcher", "old_line", "new_line"), has_line_changed)
        ),
    )
    change_kind = (
        F.when(F.col("old_line").isNull(), "added")
        .when(F.col("new_line").isNull(), "removed")
        .otherwise("moved")
    )
    return changes.select(
        "snapshot_id",
        "pitcher",
        "board_id",
        "previous_snapshot_id",
        change_kind.alias("change_kind"),
        "old_line",
        "new_line",
    )
