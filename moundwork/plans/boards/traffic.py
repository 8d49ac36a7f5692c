"""Analysis of the board request log against the one-hour cache TTL."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moundwork.functions.times import HOUR, is_fresh, seconds_between
from moundwork.operators.frames import alias_columns, union_by_name
from moundwork.operators.graphs import find_reachable_nodes
from moundwork.operators.sequences import (
    RunningAggregate,
    as_of_join,
    with_running_aggregates,
)
from moundwork.plans.boards.display import pitcher_cards
from moundwork.sources.scratch import materialise
from moundwork.sources.snapshots import parse_distinct_snapshots

VIEW_ROUTE = "/"
REFRESH_ROUTE = "/refresh-data"
REQUEST_COLUMNS = ("request_id", "board_id", "requested_at")


def filter_board_views(requests: DataFrame) -> DataFrame:
    """Filter requests to board views. Duplicates (rows with the same `request_id`) are not removed."""
    return requests.filter(F.col("route") == VIEW_ROUTE).select(*REQUEST_COLUMNS)


def _with_latest_snapshot(requests: DataFrame, snapshots: DataFrame) -> DataFrame:
    """As-of join each distinct view to the latest snapshot its board had received, valid or not."""
    snapshot_metadata = snapshots.select(
        "board_id", "received_at", "snapshot_id", "snapshot_time"
    )
    views = materialise(filter_board_views(requests).distinct())
    return as_of_join(
        views,
        snapshot_metadata,
        ["board_id"],
        ["requested_at", "request_id"],
        ["received_at", "snapshot_id"],
    )


def classify_cache_lookups(
    requests: DataFrame, snapshot_files: DataFrame, max_age: timedelta = HOUR
) -> DataFrame:
    """Match each view to its cache file and classify the lookup as 'missing', 'invalid', 'fresh' or 'stale'."""
    snapshots = materialise(
        parse_distinct_snapshots(snapshot_files).drop("all_pitchers", "props")
    )
    snapshot_time = F.col("snapshot_time")
    requested_at = F.col("requested_at")
    status = (
        F.when(F.col("snapshot_id").isNull(), "missing")
        .when(snapshot_time.isNull(), "invalid")
        .when(is_fresh(snapshot_time, requested_at, max_age), "fresh")
        .otherwise("stale")
    )
    return _with_latest_snapshot(requests, snapshots).select(
        "request_id",
        "board_id",
        "snapshot_id",
        *alias_columns(
            status=status, age_seconds=seconds_between(snapshot_time, requested_at)
        ),
    )


def count_card_views(
    requests: DataFrame, snapshot_files: DataFrame, max_age: timedelta = HOUR
) -> DataFrame:
    """Count the views that showed each pitcher's line from a fresh cache, per board and day."""
    snapshots = materialise(parse_distinct_snapshots(snapshot_files))
    # Pre-aggregate views per snapshot, so a popular snapshot is joined to its cards once rather than per view.
    view_counts = (
        _with_latest_snapshot(requests, snapshots)
        .filter(is_fresh(F.col("snapshot_time"), F.col("requested_at"), max_age))
        .groupBy(
            "snapshot_id",
            "board_id",
            F.col("requested_at").cast("date").alias("view_date"),
        )
        .agg(
            *alias_columns(
                views=F.count("*"),
                first=F.min("requested_at"),
                last=F.max("requested_at"),
            )
        )
    )
    with_distinct_pitchers = snapshots.withColumn(
        "all_pitchers", F.array_distinct("all_pitchers")
    )
    return (
        view_counts.join(
            with_distinct_pitchers.select("snapshot_id", F.inline(pitcher_cards())),
            "snapshot_id",
        )
        .groupBy("board_id", "view_date", "pitcher", "line")
        .agg(
            *alias_columns(
                view_count=F.sum("views"),
                first_shown=F.min("first"),
                last_shown=F.max("last"),
            )
        )
    )


def count_fresh_snapshots(views: DataFrame, snapshots: DataFrame) -> DataFrame:
    """For each view, count the snapshots under an hour old and identify the latest of them.

    Each snapshot emits a +1 event at its timestamp and a -1 event an hour later, so a running sum per board
    gives the count for every view without a range join. Both inputs must be deduplicated, and
    should be materialised.
    """
    snapshot_time = F.col("snapshot_time")
    delta = F.col("change")
    snapshot_events = snapshots.withColumn("change", F.explode(F.lit([1, -1])))
    events = union_by_name(
        [
            views.withColumn("at", F.col("requested_at")),
            snapshot_events.withColumn(
                "at",
                F.when(delta > 0, snapshot_time).otherwise(snapshot_time + F.lit(HOUR)),
            ),
        ]
    )
    # Snapshot events have a null request_id, so they sort before views with the same timestamp.
    running_counts = with_running_aggregates(
        events,
        ["board_id"],
        ["at", "request_id", "snapshot_id"],
        fresh=RunningAggregate(F.sum, delta),
        newest=RunningAggregate(F.max, F.struct("snapshot_time", "snapshot_id")),
    )
    return running_counts.filter(F.col("request_id").isNotNull()).select(
        *REQUEST_COLUMNS,
        F.coalesce("fresh", F.lit(0)).alias("fresh_snapshots"),
        F.when(F.col("fresh") > 0, F.col("newest.snapshot_id")).alias(
            "newest_snapshot_id"
        ),
    )


def find_refresh_triggers(requests: DataFrame, max_age: timedelta = HOUR) -> DataFrame:
    """Find the requests that trigger a scrape, with the reason ('manual', 'cold' or 'expired') and cached view count.

    Whether a view triggers a refresh depends on the previous refresh. To avoid scanning each board's log
    sequentially, this builds a graph linking each request to the one that would trigger the next refresh if
    it triggered one itself. The refreshes are the nodes reachable from requests that refresh unconditionally.
    """
    if max_age <= timedelta(0):
        raise ValueError("max_age must be positive.")
    indexed_requests = materialise(_index_requests(requests, max_age))

    def build_node_id(position_column: str) -> Column:
        return F.struct("board_id", F.col(position_column).alias("position"))

    has_manual_before_expiry = F.col("manuals_at_expiry") > F.col("manuals")
    has_no_recent_request = ~F.coalesce(
        is_fresh(F.col("previous_at"), F.col("requested_at"), max_age), F.lit(False)
    )
    nodes = indexed_requests.withColumn("node", build_node_id("position"))
    seed_nodes = nodes.filter(F.col("is_manual") | has_no_recent_request).select("node")
    edges = nodes.filter(~has_manual_before_expiry).select(
        "node", build_node_id("position_at_expiry").alias("successor")
    )
    refreshes = nodes.join(find_reachable_nodes(seed_nodes, edges), "node", "left_semi")

    # There is at most one refresh per cache TTL between two manual refreshes, so this join key isn't skewed.
    next_manual_refreshes = indexed_requests.filter("is_manual").select(
        "board_id",
        *alias_columns(manuals=F.col("manuals") - 1, next_manual=F.col("position")),
    )
    reason = (
        F.when(F.col("is_manual"), "manual")
        .when(F.col("position") == 0, "cold")
        .otherwise("expired")
    )
    cached_views = F.least("position_at_expiry", "next_manual") - F.col("position") - 1
    return refreshes.join(
        next_manual_refreshes, ["board_id", "manuals"], "left"
    ).select(
        "request_id",
        "board_id",
        *alias_columns(
            refreshed_at=F.col("requested_at"), reason=reason, cached_views=cached_views
        ),
    )


def _index_requests(requests: DataFrame, max_age: timedelta) -> DataFrame:
    """Return each distinct view or manual refresh with the board's log position at request time and at expiry.

    `position` counts the preceding requests; `manuals` counts manual refreshes up to and including the request.
    """
    cache_requests = requests.filter(F.col("route").isin(VIEW_ROUTE, REFRESH_ROUTE))
    cache_requests = materialise(
        cache_requests.select(
            *REQUEST_COLUMNS, (F.col("route") == REFRESH_ROUTE).alias("is_manual")
        ).distinct()
    )
    is_request = F.col("is_request")
    requested_at = F.col("requested_at")
    # Expiry events sort before requests with the same timestamp, for which the cache is already stale.
    events = cache_requests.withColumn(
        "is_request", F.explode(F.lit([False, True]))
    ).withColumn(
        "at", F.when(is_request, requested_at).otherwise(requested_at + F.lit(max_age))
    )
    running_counts = with_running_aggregates(
        events,
        ["board_id"],
        ["at", "is_request", "request_id"],
        requests=RunningAggregate(F.sum, is_request.cast("bigint")),
        manuals=RunningAggregate(
            F.sum, (is_request & F.col("is_manual")).cast("bigint")
        ),
        previous_at=RunningAggregate(F.max, F.when(is_request, requested_at)),
    ).fillna(0, ["requests", "manuals"])
    return running_counts.groupBy(*cache_requests.columns).agg(
        *alias_columns(
            position=F.min("requests"),
            position_at_expiry=F.max("requests"),
            manuals=F.min("manuals") + F.col("is_manual").cast("int"),
            manuals_at_expiry=F.max("manuals"),
            previous_at=F.max(F.when(is_request, F.col("previous_at"))),
        )
    )
