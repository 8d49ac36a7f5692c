"""Board refresh: parse pages into snapshots and cache the latest snapshot for each board."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from moundwork.functions.arrays import first_where, lookup_values
from moundwork.functions.times import format_iso_time, parse_iso_time
from moundwork.operators.frames import compute_once, alias_columns, union_by_name
from moundwork.operators.joins import lookup_join
from moundwork.operators.selection import filter_by_keys
from moundwork.operators.sequences import as_of_join
from moundwork.plans.pages import layout
from moundwork.sources.saved_files import (
    CACHE_FILE,
    read_snapshot_files,
    write_cache_files,
)
from moundwork.sources.scratch import materialise
from moundwork.sources.snapshots import (
    DATA_SCHEMA,
    VALID,
    envelope_columns,
    parse_snapshots,
)
from moundwork.sources.stored import (
    DEFAULT_BUCKETS,
    PartitionLayout,
    StoredTable,
    keep_latest_by,
    matching,
)

_FILE_SCHEMA = f"board_id bigint, page_id bigint, timestamp string, data {DATA_SCHEMA}"
_PAGE_KEYS = ["page_id", "board_id", "fetched_at"]
_RESPONSE_TEMPLATE = (
    "Data refreshed successfully. Found %d pitchers and %d strikeout props."
)


def page_snapshots(pages: DataFrame, *keep: str) -> DataFrame:
    """Parse each page into a snapshot timestamped with its fetch time. A page with no rows gives an empty snapshot.

    Names are kept verbatim, including duplicates. A pitcher's line is the first over in their last row that has one.
    """

    def parse_row(row: Column) -> Column:
        options = layout.betting_options(row, ["label", "line"])
        over_option = first_where(
            options,
            lambda option: (option["label"] == layout.OVER) & (option["line"] != ""),
        )
        return F.struct(
            *alias_columns(pitcher=layout.NAME.read(row), line=over_option["line"])
        )

    page_records = layout.extract_page_records(
        pages,
        [*_PAGE_KEYS, *keep],
        layout.ROW_SELECTORS,
        parse_row,
        reads_attributes=False,
    )
    reversed_offers = F.reverse(
        F.filter(
            "records", lambda row: (row["pitcher"] != "") & row["line"].isNotNull()
        )
    )
    pitchers = F.array_distinct(F.reverse("offers.pitcher"))
    lines = lookup_values(pitchers, F.col("offers.pitcher"), F.col("offers.line"))
    props = F.zip_with(
        pitchers,
        lines,
        lambda pitcher, line: F.struct(*alias_columns(pitcher=pitcher, line=line)),
    )
    return compute_once(page_records, offers=reversed_offers).select(
        "page_id",
        "board_id",
        *alias_columns(
            snapshot_time=F.col("fetched_at"),
            all_pitchers=F.array_compact("records.pitcher"),
            props=props,
        ),
        "selector_used",
        *keep,
    )


def lookup_pitcher_lines(pitchers: Column, props: Column) -> Column:
    """Look up each pitcher's line in `props` by exact name, returning null where there is no match."""
    return lookup_values(pitchers, props["pitcher"], props["line"])


def refresh_summary(snapshots: DataFrame, *keep: str) -> DataFrame:
    """Summarise the output of `page_snapshots`: listed pitchers, their lines, and pitcher and prop counts."""
    return snapshots.select(
        "page_id",
        "board_id",
        "snapshot_time",
        "all_pitchers",
        lookup_pitcher_lines(F.col("all_pitchers"), F.col("props")).alias("lines"),
        F.size("all_pitchers").alias("pitchers_count"),
        F.size("props").alias("strikeout_props_count"),
        *keep,
    )


class BoardCaches:
    """JSON Lines snapshot store: `archive` holds every snapshot and `current` holds the latest per board.

    `export` writes the current snapshots to the `files` directory as one plain file per board.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        period: str = "day",
        buckets: int = DEFAULT_BUCKETS,
    ):
        time_layout = PartitionLayout.by_period("timestamp", period)
        hash_layout = PartitionLayout.by_hash("board_id", buckets=buckets)
        self._newest = keep_latest_by(["board_id"], "timestamp", "page_id")
        self.archive = StoredTable(
            spark, f"{path}/archive", time_layout, _FILE_SCHEMA, file_format="json"
        )
        self.current = StoredTable(
            spark, f"{path}/current", hash_layout, _FILE_SCHEMA, self._newest, "json"
        )
        self.files = f"{path}/files"

    def refresh(self, pages: DataFrame) -> DataFrame:
        """Store a snapshot for each page not yet archived, and return the `refresh_summary` of all the pages."""
        archived, parsed = self._snapshots_of(pages)
        self.save(parsed)
        return refresh_summary(union_by_name([archived, parsed]))

    def answer(self, requests: DataFrame, pages: DataFrame) -> DataFrame:
        """Refresh a board for each distinct request (request_id, board_id, requested_at) and respond with the counts.

        Each request uses the board's latest page as of the request time, even if the fetch failed; with no page, the
        snapshot is empty. Only matched pages are read. Snapshots are timestamped with the request time, and the snapshot
        for a board's latest request, flagged `is_cache`, becomes its cache file.
        """
        distinct_requests = materialise(
            requests.select("request_id", "board_id", "requested_at").distinct()
        )
        request_order = ["requested_at", "request_id"]
        matched = as_of_join(
            distinct_requests,
            pages.select(*_PAGE_KEYS),
            ["board_id"],
            request_order,
            ["fetched_at", "page_id"],
        )
        latest_requests = distinct_requests.groupBy("board_id").agg(
            F.max(F.struct(*request_order))["request_id"].alias("last_request")
        )
        matched = materialise(
            lookup_join(
                matched, latest_requests, ["board_id"], keys_from=distinct_requests
            )
        )
        archived, parsed = self._snapshots_of(
            filter_by_keys(pages, matched, "page_id", "fetched_at")
        )
        enriched = lookup_join(
            matched,
            union_by_name([archived, parsed]).select(
                "page_id", "all_pitchers", "props"
            ),
            ["page_id"],
        )
        filled_arrays = {
            name: F.coalesce(name, F.array()) for name in ("all_pitchers", "props")
        }
        snapshots = materialise(
            enriched.withColumns(filled_arrays).withColumnRenamed(
                "requested_at", "snapshot_time"
            )
        )
        self.save(snapshots.dropDuplicates(["board_id", "snapshot_time"]))
        self.export(latest_requests.select("board_id"))

        summary = refresh_summary(snapshots, "request_id", "last_request")
        message = F.format_string(
            _RESPONSE_TEMPLATE, "pitchers_count", "strikeout_props_count"
        )
        responses = summary.withColumns(
            {
                "message": message,
                "is_cache": F.col("request_id") == F.col("last_request"),
            }
        )
        id_columns = ["request_id", "board_id", "page_id"]
        return responses.select(
            *id_columns, *responses.drop(*id_columns, "last_request").columns
        )

    def save(self, snapshots: DataFrame) -> None:
        """Store materialised snapshots, skipping any already stored. An older snapshot never replaces a newer cache."""
        records = snapshots.select("board_id", "page_id", *envelope_columns())
        if self.archive.version:
            dedup_key = F.struct("board_id", "page_id", "timestamp").alias("identity")
            existing_keys = self.archive.read(
                self.archive.layout.parts_of(records)
            ).select(dedup_key)
            records = materialise(
                records.select("*", dedup_key)
                .join(existing_keys, "identity", "left_anti")
                .drop("identity")
            )
            if records.isEmpty():
                return
        # Update the caches first: once the snapshots are archived, a retry is a no-op.
        self.current.append(self._newest(records))
        self.archive.append(records)

    def export(self, boards: DataFrame | None = None) -> None:
        """Write the current caches to `files`, for all boards or only the given `board_id`s."""
        write_cache_files(
            _as_snapshots(self.current.read(only=boards and matching(boards))),
            self.files,
        )

    def _snapshots_of(self, pages: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return (archived, new) snapshots for the pages. Only pages not yet archived are parsed and materialised."""
        if not self.archive.version:
            return _as_snapshots(self.archive.read()), materialise(
                page_snapshots(pages)
            )
        page_keys = pages.select(
            "page_id",
            "fetched_at",
            format_iso_time(F.col("fetched_at")).alias("timestamp"),
        )
        archived = self.archive.read(
            self.archive.layout.parts_of(page_keys),
            only=matching(page_keys.drop("fetched_at")),
        )
        new_keys = page_keys.join(archived.select("page_id"), "page_id", "left_anti")
        return _as_snapshots(archived), materialise(
            page_snapshots(filter_by_keys(pages, new_keys, "page_id", "fetched_at"))
        )

    def as_snapshot_files(self) -> DataFrame:
        """Return the current caches in the snapshot table's schema."""
        return self.current.read().select(
            F.col("page_id").alias("snapshot_id"),
            "board_id",
            parse_iso_time(F.col("timestamp")).alias("received_at"),
            F.to_json(F.struct("timestamp", "data")).alias("json_text"),
        )


def export_caches(snapshot_files: DataFrame, folder: str) -> None:
    """Restore each board's cache file from its most recently received valid snapshot, even if stale or empty."""
    valid_snapshots = parse_snapshots(snapshot_files).filter(F.col("status") == VALID)
    keys = valid_snapshots.select("board_id", "received_at", "snapshot_id")
    latest_keys = materialise(
        keep_latest_by(["board_id"], "received_at", "snapshot_id")(keys)
    )
    latest_files = filter_by_keys(
        snapshot_files, latest_keys, "snapshot_id", "received_at"
    ).distinct()
    write_cache_files(parse_snapshots(latest_files), folder)


def read_exported_caches(spark: SparkSession, folder: str) -> DataFrame:
    """Read each board's cache file from `folder`, with its lines sorted by pitcher name."""
    columns = alias_columns(
        file_path=F.concat_ws("/", "board_id", F.lit(CACHE_FILE)),
        snapshot_time=F.col("snapshot_time"),
        all_pitchers=F.col("all_pitchers"),
        strikeout_props=F.sort_array("props").cast(
            "array<struct<name: string, line: string>>"
        ),
    )
    return parse_snapshots(read_snapshot_files(spark, folder)).select(
        "board_id", *columns
    )


def _as_snapshots(files: DataFrame) -> DataFrame:
    props = F.map_entries("data.strikeout_props").cast(
        "array<struct<pitcher: string, line: string>>"
    )
    columns = alias_columns(
        snapshot_time=parse_iso_time(F.col("timestamp")),
        all_pitchers=F.col("data.all_pitchers"),
    )
    return files.select("page_id", "board_id", *columns, props.alias("props"))
