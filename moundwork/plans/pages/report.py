"""Build scrape reports containing each page's players and betting options as nested records."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from moundwork.errors import NoDataError
from moundwork.functions import markup
from moundwork.functions.times import format_timestamp
from moundwork.operators.frames import compute_once, alias_columns
from moundwork.plans.pages import layout
from moundwork.sources.html import parse_pages
from moundwork.sources.scratch import materialise

# Synthetic row in the expected markup. Its parsed record is saved alongside the reports to illustrate their format.
SAMPLE_ROW = """
<tr>
  <th>
    <img class="sportsbook-player-image" src="https://images.example/1.png">
    <span class="sportsbook-row-name">Sam Sample</span>
    <div class="player-stats">
      <div class="player-stats__digit" style="transform: translateY(-100%);">6</div>
      <div class="player-stats__digit" style="transform: translateY(0%);">7</div>
    </div>
  </th>
  <td>
    <div class="sportsbook-outcome-cell">
      <div class="sportsbook-outcome-cell__body" aria-label="O 5.5">
        <span class="sportsbook-outcome-cell__label">O</span>
        <span class="sportsbook-outcome-cell__line">5.5</span>
        <span class="sportsbook-odds">&minus;120</span>
      </div>
    </div>
  </td>
</tr>
"""


def row_record(row: Column) -> Column:
    """Return struct(player, betting_options) for a table row. All values remain strings, exactly as displayed."""
    player_fields = alias_columns(
        player_name=layout.NAME.read(row),
        player_image=layout.IMAGE.read(row),
        total=layout.counter_total(row),
    )
    return F.struct(
        *alias_columns(
            player=F.struct(*player_fields), betting_options=layout.betting_options(row)
        )
    )


def parse_row_snippets(snippets: DataFrame) -> DataFrame:
    """Replace `html` with a `record` parsed from its first table row, or null if it has none."""
    passthrough_cols = [name for name in snippets.columns if name != "html"]
    return parse_pages(snippets, passthrough_cols).select(
        *passthrough_cols, markup.extract_first("tr", None, row_record).alias("record")
    )


def write_reports(
    pages: DataFrame, output_dir: str, sample_row: str = SAMPLE_ROW
) -> DataFrame:
    """Write the reports to a new directory and return them.

    `sample` contains the parsed `sample_row`, `reports` contains one JSON line per fetched page with rows, and
    `quarantine` contains the HTML of fetched pages without rows. Failed fetches are skipped.
    """
    _write_sample(pages.sparkSession, sample_row, f"{output_dir}/sample")
    passthrough_cols = ["page_id", "url", "fetched_at", "html"]
    scraped = layout.extract_page_records(
        pages.filter(layout.is_fetched()),
        passthrough_cols,
        layout.REPORT_SELECTORS,
        row_record,
    )
    has_rows = F.col("selector_used").isNotNull()
    scraped = materialise(scraped.withColumn("html", F.when(~has_rows, F.col("html"))))
    scraped.filter(~has_rows).select(*passthrough_cols).write.parquet(
        f"{output_dir}/quarantine"
    )

    def add_row_index(record: Column, position: Column) -> Column:
        fields = alias_columns(
            player=record["player"], betting_options=record["betting_options"]
        )
        return F.struct((position + 1).alias("row_index"), *fields)

    reports = scraped.filter(has_rows).select(
        "page_id",
        "url",
        format_timestamp(F.col("fetched_at")).alias("timestamp"),
        F.size("records").alias("total_rows"),
        "selector_used",
        F.transform("records", add_row_index).alias("rows"),
    )
    reports.write.json(f"{output_dir}/reports")
    return reports


def _write_sample(spark: SparkSession, sample_row: str, path: str) -> None:
    parsed = parse_row_snippets(spark.range(1).select(F.lit(sample_row).alias("html")))
    parsed.select(F.inline(F.array_compact(F.array("record")))).write.json(path)
    if spark.read.text(path).isEmpty():
        raise NoDataError("The sample holds no table row.")


def flatten_reports(reports: DataFrame) -> DataFrame:
    """Flatten the reports to one row per scraped table row."""
    page_cols = [
        "url",
        F.col("timestamp").alias("report_time"),
        "selector_used",
        "total_rows",
    ]
    return reports.select("*", F.inline("rows")).select(
        "page_id", "row_index", *page_cols, "player.*", "betting_options"
    )


def dump_tables(pages: DataFrame, rows_per_table: int = 3) -> DataFrame:
    """Return the cell text of each table's first rows, for fetched pages that produce no report.

    An empty table has `row_no` 0. A page without tables has both `table_no` and `row_no` 0.
    """

    def extract_cell_texts(row: Column) -> Column:
        return F.transform(
            F.filter(
                markup.descendants(row), lambda cell: cell["tag"].isin("td", "th")
            ),
            markup.text,
        )

    def extract_first_rows(table: Column) -> Column:
        return F.transform(
            F.slice(markup.select("tr", table), 1, rows_per_table), extract_cell_texts
        )

    parsed = parse_pages(
        pages.filter(layout.is_fetched()), ["page_id"], markup.SEARCH_FIELDS
    )
    unmatched_pages = parsed.filter(
        markup.first_matching_selector(layout.REPORT_SELECTORS)["rank"].isNull()
    )
    tables = compute_once(
        unmatched_pages, tables=F.transform(markup.select("table"), extract_first_rows)
    )
    return (
        tables.select("page_id", "tables", F.size("tables").alias("table_count"))
        .select(
            "page_id",
            "table_count",
            F.posexplode_outer("tables").alias("table", "rows"),
        )
        .select(
            "page_id",
            "table_count",
            "table",
            F.posexplode_outer("rows").alias("row", "cells"),
        )
        .select(
            "page_id",
            F.coalesce(F.col("table") + 1, F.lit(0)).alias("table_no"),
            F.coalesce(F.col("row") + 1, F.lit(0)).alias("row_no"),
            "table_count",
            F.coalesce("cells", F.array()).alias("cell_texts"),
        )
    )


def extract_custom_records(
    pages: DataFrame, selectors: Sequence[str], fields: Mapping[str, markup.Field]
) -> DataFrame:
    """Extract `fields` from the rows of any site, using the first of `selectors` that matches at least one row."""

    def build_record(row: Column) -> Column:
        return F.struct(
            *(field.read(row).alias(name) for name, field in fields.items())
        )

    rows = layout.explode_records(
        layout.extract_page_records(pages, ["page_id"], selectors, build_record)
    )
    return rows.select("page_id", "row_index", "selector_used", "total_rows", *fields)
