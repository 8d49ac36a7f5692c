"""Classify crawled pages by failure reason and quarantine the invalid ones."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moundwork.operators.frames import union_by_name
from moundwork.operators.sequences import RunningAggregate, with_running_aggregates
from moundwork.plans.boards.refresh import page_snapshots
from moundwork.sources.scratch import materialise
from moundwork.sources.stored import PartitionLayout, StoredTable

OK = "ok"
_REPLACEMENT_CHARACTER = "\ufffd"


class Quarantine(StoredTable):
    """Deduplicated table of pages that produced no usable rows, with their failure reason and HTML."""

    SCHEMA = "source string, page_id bigint, fetched_at timestamp_ntz, status string, html string"

    def __init__(self, spark: SparkSession, path: str, period: str = "day"):
        super().__init__(
            spark, path, PartitionLayout.by_period("fetched_at", period), self.SCHEMA
        )

    def add(self, pages: DataFrame) -> None:
        """Append the pages that aren't already stored. `pages` must be materialised."""
        existing = self.read(self.layout.parts_of(pages))
        self.append(
            pages.join(existing, ["source", "page_id"], "left_anti").select(
                *existing.columns
            )
        )


def triage(crawls: Mapping[str, DataFrame], quarantine: Quarantine) -> DataFrame:
    """Return one row per page of the named crawls, with the data a refresh extracts and the first matching status.

    'http_error' and 'no_response' are failed fetches, and 'cut' is a truncated document. 'no_rows', 'no_names' and
    'no_lines' identify the extraction step that failed, and 'garbled' means a name has an encoding error. Pages that
    aren't 'ok' are added to `quarantine`. `last_ok_page_id` is the previous 'ok' page of the same crawl and board.
    """
    fetch_status = (
        F.when(F.col("http_status") >= 400, "http_error")
        .when(F.col("http_status").isNull() | F.col("html").isNull(), "no_response")
        .when(~F.col("html").rlike("(?i)</html>"), "cut")
    )
    pages = union_by_name(
        crawl.withColumn("source", F.lit(name)) for name, crawl in crawls.items()
    )
    snapshots = page_snapshots(
        pages.withColumn("arrival", fetch_status), "source", "arrival", "html"
    )
    content_status = (
        F.when(F.col("selector_used").isNull(), "no_rows")
        .when(F.size("all_pitchers") == 0, "no_names")
        .when(
            F.exists(
                "all_pitchers", lambda name: name.contains(_REPLACEMENT_CHARACTER)
            ),
            "garbled",
        )
        .when(F.size("props") == 0, "no_lines")
        .otherwise(OK)
    )
    status = F.coalesce("arrival", content_status)
    counts = {
        "pitchers_count": F.size("all_pitchers"),
        "strikeout_props_count": F.size("props"),
    }
    classified = snapshots.withColumns(
        {"status": status, "html": F.when(status != OK, F.col("html")), **counts}
    )
    classified = materialise(
        classified.drop("props").withColumnRenamed("snapshot_time", "fetched_at")
    )
    quarantine.add(classified.filter(F.col("status") != OK))

    order_cols = ["fetched_at", "page_id"]
    last_ok = RunningAggregate(
        F.max, F.when(F.col("status") == OK, F.struct(*order_cols))
    )
    with_last_ok = with_running_aggregates(
        classified.drop("html"), ["source", "board_id"], order_cols, last_ok=last_ok
    )
    output_cols = ["source", "page_id", "board_id", "status", "all_pitchers", *counts]
    return with_last_ok.select(
        *output_cols, F.col("last_ok.page_id").alias("last_ok_page_id")
    )
