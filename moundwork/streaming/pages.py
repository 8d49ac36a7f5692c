"""Streaming jobs that process crawled pages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moundwork.functions.times import hour_start
from moundwork.operators.frames import alias_columns
from moundwork.plans.boards.refresh import page_snapshots, refresh_summary
from moundwork.plans.pages import layout
from moundwork.sources.scratch import materialise
from moundwork.sources.stored import DEFAULT_BUCKETS, PartitionLayout, Load, StoredTable
from moundwork.streaming.job import MergingJob


class NewestPageCache(MergingJob):
    """Cache the most recently fetched page for each board, even if that page failed or has no rows.

    `last_filled_page_id` identifies the latest page that contained lines.
    """

    SCHEMA = """
        board_id bigint, page_id bigint, snapshot_time timestamp_ntz, all_pitchers array<string>, lines array<string>,
        pitchers_count int, strikeout_props_count int, last_filled_page_id bigint, last_filled_at timestamp_ntz
    """

    def __init__(
        self, spark: SparkSession, folder: str, buckets: int = DEFAULT_BUCKETS
    ):
        super().__init__(spark, folder)
        caches_layout = PartitionLayout.by_hash("board_id", buckets=buckets)
        self.caches = StoredTable(
            spark, f"{folder}/caches", caches_layout, self.SCHEMA, combine=self._newest
        )

    def merge(self, batch_df: DataFrame, load_id: Load) -> None:
        has_lines = F.col("strikeout_props_count") > 0
        snapshots = refresh_summary(page_snapshots(batch_df)).withColumns(
            {
                "last_filled_page_id": F.when(has_lines, F.col("page_id")),
                "last_filled_at": F.when(has_lines, F.col("snapshot_time")),
            }
        )
        self.caches.append(self._newest(snapshots), load_id)

    @staticmethod
    def _newest(df: DataFrame) -> DataFrame:
        last_filled_columns = ["last_filled_at", "last_filled_page_id"]
        page_struct = F.struct(
            *(
                name
                for name in df.columns
                if name not in ("board_id", *last_filled_columns)
            )
        )
        latest_page = F.max_by(page_struct, F.struct("snapshot_time", "page_id"))
        grouped_df = df.groupBy("board_id").agg(
            *alias_columns(
                newest=latest_page, filled=F.max(F.struct(*last_filled_columns))
            )
        )
        return grouped_df.select(
            "board_id",
            "newest.*",
            "filled.last_filled_page_id",
            "filled.last_filled_at",
        )

    def result(self) -> DataFrame:
        return self.caches.read().drop("last_filled_at")


class ScrapeHealth(MergingJob):
    """Count the pages per clock hour that failed, matched the primary selector, needed a fallback, or had no rows.

    The HTML of fetched pages without rows is stored in `quarantine`.
    """

    SCHEMA = """
        hour_start timestamp_ntz, page_count bigint, failed_pages bigint, primary_pages bigint,
        fallback_pages bigint, rowless_pages bigint, rows_found bigint
    """
    QUARANTINE_SCHEMA = (
        "page_id bigint, url string, fetched_at timestamp_ntz, html string"
    )
    KINDS = ("failed", "primary", "fallback", "rowless")

    def __init__(self, spark: SparkSession, folder: str, period: str = "day"):
        super().__init__(spark, folder)
        quarantine_layout = PartitionLayout.by_period("fetched_at", period)
        hours_layout = PartitionLayout.by_period("hour_start", "year")
        self.hours = StoredTable(
            spark, f"{folder}/hours", hours_layout, self.SCHEMA, combine=self._add_up
        )
        self.quarantine = StoredTable(
            spark, f"{folder}/quarantine", quarantine_layout, self.QUARANTINE_SCHEMA
        )

    def merge(self, batch_df: DataFrame, load_id: Load) -> None:
        page_columns = ["page_id", "url", "fetched_at", "html"]
        cleaned_df = batch_df.withColumn(
            "html", F.when(layout.is_fetched(), F.col("html"))
        )
        parsed_df = layout.extract_page_records(
            cleaned_df,
            page_columns,
            layout.ROW_SELECTORS,
            lambda row: row["element_no"],
            reads_attributes=False,
        )
        selector_rank = F.col("selector_rank")
        outcome = (
            F.when(F.col("html").isNull(), "failed")
            .when(selector_rank == 1, "primary")
            .when(selector_rank > 1, "fallback")
            .otherwise("rowless")
        )
        pages = materialise(
            parsed_df.withColumns(
                {"kind": outcome, "html": F.when(outcome == "rowless", F.col("html"))}
            )
        )

        self.quarantine.append(
            pages.filter(F.col("kind") == "rowless").select(*page_columns), load_id
        )
        outcome_counts = {
            f"{name}_pages": F.count_if(F.col("kind") == name) for name in self.KINDS
        }
        hourly_counts = pages.groupBy(
            hour_start(F.col("fetched_at")).alias("hour_start")
        ).agg(
            *alias_columns(
                page_count=F.count("*"),
                **outcome_counts,
                rows_found=F.sum(F.size("records")),
            )
        )
        self.hours.append(hourly_counts, load_id)

    @staticmethod
    def _add_up(hourly_counts: DataFrame) -> DataFrame:
        count_columns = hourly_counts.drop("hour_start").columns
        return hourly_counts.groupBy("hour_start").agg(
            *(F.sum(name).alias(name) for name in count_columns)
        )

    def result(self) -> DataFrame:
        return self.hours.read()
