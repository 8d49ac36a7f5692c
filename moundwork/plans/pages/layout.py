"""CSS selectors and extraction helpers for the pitcher rows on a betting page."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moundwork.functions import markup
from moundwork.functions.arrays import bind
from moundwork.functions.markup import Field
from moundwork.operators.frames import compute_once, alias_columns
from moundwork.sources.html import parse_pages

# Pitcher row selectors in priority order. Reports exclude the last one, which matches any table row.
ROW_SELECTORS = (
    "table.sportsbook-table tbody tr",
    ".sportsbook-table tbody tr",
    "table tbody tr",
    ".two-way-list-8 table tbody tr",
    "tr.sportsbook-table__row",
    "tr",
)
REPORT_SELECTORS = ROW_SELECTORS[:-1]

# The markup inside a row.
NAME = Field("span.sportsbook-row-name")
IMAGE = Field("img.sportsbook-player-image", "src")
COUNTER = "div.player-stats"
COUNTER_DIGIT = "div.player-stats__digit"
VISIBLE_DIGIT_STYLE = "translateY(0%)"
CELL = "div.sportsbook-outcome-cell"
CELL_FIELDS = {
    "label": Field("span.sportsbook-outcome-cell__label"),
    "line": Field("span.sportsbook-outcome-cell__line"),
    "odds": Field("span.sportsbook-odds"),
    "aria_label": Field("div.sportsbook-outcome-cell__body", "aria-label"),
}
OVER, UNDER = "O", "U"

# Placeholder that a board shows for a pitcher, team or time that isn't decided yet.
TBD_NAME = "TBD"


def is_fetched() -> Column:
    """Check whether a page was fetched with non-null HTML and a non-error HTTP status. Never returns null."""
    return (
        F.col("http_status").isNotNull()
        & (F.col("http_status") < 400)
        & F.col("html").isNotNull()
    )


def is_real_name(name: Column) -> Column:
    return ~name.isin("", TBD_NAME)


def extract_page_records(
    pages: DataFrame,
    keep_columns: Sequence[str],
    selectors: Sequence[str],
    extract_record: Callable[[Column], Column],
    reads_attributes: bool = True,
    inner_selectors: Sequence[str] = (),
) -> DataFrame:
    """Return one row per page, with `records` built by applying `extract_record` to the first matching selector's rows.

    If no selector matches, `selector_rank` and `selector_used` are null and `records` is empty. To skip irrelevant
    elements during the search, pass every selector that `extract_record` uses as `inner_selectors`.
    """
    fields = (
        [*markup.SEARCH_FIELDS, "attributes"]
        if reads_attributes
        else markup.SEARCH_FIELDS
    )
    selector_filter = [*selectors, *inner_selectors] if inner_selectors else []
    matched_df = compute_once(
        parse_pages(pages, keep_columns, fields, selector_filter),
        choice=markup.first_matching_selector(selectors),
    )
    extracted_df = compute_once(
        matched_df, records=F.transform("choice.rows", lambda row: extract_record(row))
    )
    selector_columns = alias_columns(
        selector_rank=F.col("choice.rank"), selector_used=F.col("choice.selector")
    )
    return extracted_df.select(*keep_columns, *selector_columns, "records")


def explode_records(pages: DataFrame) -> DataFrame:
    """Explode the `records` array into one row per struct, with its fields, `total_rows` and a 1-based `row_index`."""
    page_columns = [name for name in pages.columns if name != "records"]
    with_totals_df = pages.withColumn("total_rows", F.size("records"))
    exploded_df = with_totals_df.select(
        *page_columns, "total_rows", F.posexplode("records").alias("position", "record")
    )
    return exploded_df.select(
        *page_columns,
        "total_rows",
        (F.col("position") + 1).alias("row_index"),
        "record.*",
    )


def counter_total(row: Column) -> Column:
    """Concatenate the visible digits of the row's rolling counter, or return null if there are none."""

    def is_visible(digit: Column) -> Column:
        return markup.attribute(digit, "style").contains(VISIBLE_DIGIT_STYLE)

    def extract_visible_digits(counter: Column) -> Column:
        digits = F.filter(markup.select(COUNTER_DIGIT, counter), is_visible)
        return bind(
            F.transform(digits, markup.text),
            lambda texts: F.when(F.size(texts) > 0, F.array_join(texts, "")),
        )

    return markup.extract_first(COUNTER, row, extract_visible_digits)


def betting_options(row: Column, fields: Iterable[str] = tuple(CELL_FIELDS)) -> Column:
    """Extract `fields` as text from the row's outcome cells, dropping cells where all of them are null."""
    fields = list(fields)
    cells = F.transform(
        markup.select(CELL, row),
        lambda cell: F.struct(
            *(CELL_FIELDS[name].read(cell).alias(name) for name in fields)
        ),
    )
    return F.filter(
        cells, lambda cell: F.coalesce(*(cell[name] for name in fields)).isNotNull()
    )
