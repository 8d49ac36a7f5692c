"""Page query entry points that read their input tables from a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from moundwork.functions.markup import Field
from moundwork.operators.frames import union_by_name
from moundwork.plans.pages import discovery, quotes, report, structure, triage
from moundwork.sources.scratch import materialise, new_scratch_path
from moundwork.sources.tables import read_optional_table, read_table

# Surname substrings expected on any page that lists pitchers.
EXPECTED_NAMES = ("Quorv", "Zélm", "Drath", "Ulv")


def _pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "prop_pages")


def scrape_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one JSON report per page and return the player and betting options of every row."""
    return report.flatten_reports(
        report.write_reports(
            _pages(spark, data_dir), new_scratch_path(spark, "reports")
        )
    )


def fallback_table_dump(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first three rows of every table on pages that produced no report."""
    return report.dump_tables(_pages(spark, data_dir))


def custom_selector_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the text and first link from the table rows, menu items or paragraphs of generic web pages."""
    fields = {
        "row_text": Field(),
        "link_text": Field("a"),
        "link_href": Field("a", "href"),
    }
    return report.extract_custom_records(
        read_table(spark, data_dir, "pages"),
        ["table tbody tr", "nav ul li", "p"],
        fields,
    )


def page_structure_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the elements on each page that look like names, labels and numbers."""
    return structure.profile_pages(
        _pages(spark, data_dir),
        EXPECTED_NAMES,
        new_scratch_path(spark, "profiled-html"),
    )


def page_profile_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first few elements of each profile category on every page."""
    return structure.get_profile_samples(_pages(spark, data_dir), EXPECTED_NAMES)


def page_relevant_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first ten CSS class tokens on each page that appear related to pitchers or odds."""
    return structure.find_relevant_classes(_pages(spark, data_dir))


def class_token_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each CSS class token's coverage of the crawl and when it was first and last seen."""
    return structure.summarise_class_tokens(_pages(spark, data_dir))


def page_selector_choice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report, per page, the rows matched by each selector and which selector is chosen."""
    return structure.evaluate_row_selectors(_pages(spark, data_dir))


def html_element_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten every page into one row per HTML element."""
    return structure.explode_elements(_pages(spark, data_dir))


def selector_discovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propose row, name, line and odds selectors for unreported pages and any redesigned pages."""
    pages = _pages(spark, data_dir)
    pages = materialise(discovery.parse_default_layout(pages, pages.columns))
    examples = materialise(discovery.extract_known_values(pages))
    target_pages = [
        materialise(discovery.filter_unreported_pages(pages)),
        read_optional_table(spark, data_dir, "redesigned_pages"),
    ]
    target_pages = union_by_name(
        discovery.with_layout(crawl, examples)
        for crawl in target_pages
        if crawl is not None
    )
    return discovery.propose_selectors(target_pages, examples)


def redesigned_pages_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract names, lines and odds from the redesigned pages using selectors inferred for each layout."""
    recovery_store = discovery.RecoveryStore(
        spark, new_scratch_path(spark, "recovery"), period="year"
    )
    return recovery_store.recover(
        read_table(spark, data_dir, "redesigned_pages"), _pages(spark, data_dir)
    )


def crawl_failure_triage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page of both crawls by failure reason, if any, and quarantine the failed pages."""
    crawls = {
        name: read_table(spark, data_dir, name)
        for name in ("prop_pages", "redesigned_pages")
    }
    return triage.triage(
        crawls,
        triage.Quarantine(spark, new_scratch_path(spark, "quarantine"), period="year"),
    )


def page_outcome_odds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the line, American odds and implied probability of every betting option."""
    return quotes.extract_outcome_odds(_pages(spark, data_dir))


def page_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each pitcher's main line per page, with the implied probability net of the bookmaker's margin."""
    return quotes.extract_main_quotes(_pages(spark, data_dir))


def best_closing_odds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the best over and under odds among the boards' closing quotes for each day."""
    return quotes.get_best_odds(page_quotes(spark, data_dir))


def pitcher_counter_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily history of each pitcher's strikeout counter."""
    return quotes.build_counter_history(_pages(spark, data_dir))
