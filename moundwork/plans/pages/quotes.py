"""Extract betting lines, odds and strikeout counters from scraped pages."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from moundwork.functions.arrays import first_where
from moundwork.functions.names import clean_name
from moundwork.functions.odds import (
    parse_american_odds,
    implied_probability,
    parse_betting_line,
)
from moundwork.operators.frames import compute_once, alias_columns
from moundwork.plans.pages import layout

COUNTER_PATTERN = r"\A[0-9]{1,9}\z"


def _extract_report_rows(
    pages: DataFrame, **extractors: Callable[[Column], Column]
) -> DataFrame:
    """Extract the same rows as the scrape report, with only `player_name` and the requested fields."""

    def build_record(row: Column) -> Column:
        fields = {name: extract(row) for name, extract in extractors.items()}
        return F.struct(*alias_columns(player_name=layout.NAME.read(row), **fields))

    passthrough_cols = ["page_id", "board_id", "fetched_at"]
    records = layout.extract_page_records(
        pages.filter(layout.is_fetched()),
        passthrough_cols,
        layout.REPORT_SELECTORS,
        build_record,
    )
    return layout.explode_records(records)


def _parse_betting_options(row: Column) -> Column:
    def parse_option(option: Column) -> Column:
        numeric_fields = alias_columns(
            line=parse_betting_line(option["line"]),
            odds=parse_american_odds(option["odds"]),
        )
        return F.struct(option["label"].alias("label"), *numeric_fields)

    return F.transform(layout.betting_options(row), parse_option)


def extract_outcome_odds(pages: DataFrame) -> DataFrame:
    """Return each betting option's line, odds and implied probability. Unparseable values become null."""
    rows = _extract_report_rows(pages, options=_parse_betting_options)
    options = rows.select("*", F.posexplode("options").alias("position", "option"))
    return options.select(
        "page_id",
        "row_index",
        (F.col("position") + 1).alias("option_no"),
        "player_name",
        "option.*",
        implied_probability(F.col("option.odds")).alias("implied_probability"),
    )


def extract_main_quotes(pages: DataFrame) -> DataFrame:
    """Return each named pitcher's main line per page: the first over, paired with the under on the same line.

    Duplicate names on a page are resolved by keeping the last row. `overround` is the sum of both implied
    probabilities, and `fair_over_probability` is the over's implied probability divided by `overround`.
    """
    rows = _extract_report_rows(pages, options=_parse_betting_options).filter(
        F.col("player_name") != ""
    )
    over = first_where(
        "options",
        lambda option: (option["label"] == layout.OVER) & option["line"].isNotNull(),
    )
    under = first_where(
        "options",
        lambda option: (option["label"] == layout.UNDER)
        & (option["line"] == F.col("over.line")),
    )
    quote = F.struct(
        *alias_columns(
            line=F.col("over.line"),
            over_odds=F.col("over.odds"),
            under_odds=under["odds"],
        )
    )
    group_keys = ["page_id", "player_name", "board_id", "fetched_at"]
    quotes = (
        compute_once(rows, over=over)
        .filter(F.col("over").isNotNull())
        .groupBy(*group_keys)
        .agg(F.max_by(quote, "row_index").alias("quote"))
        .select(*group_keys, "quote.*")
    )
    over_probability = implied_probability(F.col("over_odds"))
    overround = over_probability + implied_probability(F.col("under_odds"))
    return quotes.withColumns(
        {"overround": overround, "fair_over_probability": over_probability / overround}
    )


def get_closing_quotes(quotes: DataFrame) -> DataFrame:
    """Return the latest `extract_main_quotes` row per board, `quote_date` and cleaned `name`, for real pitchers only."""
    quote = F.struct("line", "over_odds", "under_odds", "fair_over_probability")
    return (
        compute_once(quotes, name=clean_name("player_name"))
        .filter(layout.is_real_name(F.col("name")))
        .groupBy(
            "board_id", F.col("fetched_at").cast("date").alias("quote_date"), "name"
        )
        .agg(
            F.max_by(quote, F.struct("fetched_at", "page_id", "player_name")).alias(
                "quote"
            )
        )
        .select("board_id", "quote_date", "name", "quote.*")
    )


def get_best_odds(quotes: DataFrame) -> DataFrame:
    """Return the best closing over and under odds across boards for each day, cleaned name and line."""

    def get_best_board(odds_col: str) -> Column:
        return F.min_by(
            "board_id",
            F.when(F.col(odds_col).isNotNull(), F.struct(-F.col(odds_col), "board_id")),
        )

    return (
        get_closing_quotes(quotes)
        .groupBy("quote_date", "name", "line")
        .agg(
            *alias_columns(
                boards=F.count("*"),
                best_over_odds=F.max("over_odds"),
                best_over_board=get_best_board("over_odds"),
                best_under_odds=F.max("under_odds"),
                best_under_board=get_best_board("under_odds"),
                mean_fair_over=F.avg("fair_over_probability"),
            )
        )
    )


def build_counter_history(pages: DataFrame) -> DataFrame:
    """Return the latest season strikeout total per board, pitcher and day, and its change since the previous fetch date."""
    rows = _extract_report_rows(pages, total=layout.counter_total)
    daily_totals = (
        rows.filter(
            F.col("total").rlike(COUNTER_PATTERN)
            & layout.is_real_name(F.col("player_name"))
        )
        .groupBy(
            "board_id",
            "player_name",
            F.col("fetched_at").cast("date").alias("fetch_date"),
        )
        .agg(
            F.max_by(
                F.col("total").try_cast("int"),
                F.struct("fetched_at", "page_id", "row_index"),
            ).alias("total"),
            F.count("*").alias("sightings"),
        )
    )
    history_window = Window.partitionBy("board_id", "player_name").orderBy("fetch_date")
    return daily_totals.withColumns(
        {
            "previous_date": F.lag("fetch_date").over(history_window),
            "gain": F.col("total") - F.lag("total").over(history_window),
        }
    )
