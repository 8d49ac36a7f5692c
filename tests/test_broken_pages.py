"""Test that a corrupt page does not affect other pages, using synthetic corrupt data."""

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from moundwork.plans.boards.refresh import BoardCaches
from moundwork.plans.pages import report, structure, triage
from moundwork.sources import html
from moundwork.sources.tables import stream_table
from moundwork.streaming.pages import NewestPageCache, ScrapeHealth
from tests.builders import make_cell_html, make_page_html, make_pages_df, row
from tests.support import assert_rows_equal

TRUNCATED_UTF8_HEX = "3C703E50C3"
OVERSIZED_CHAR_REFERENCE = "&#" + "9" * 5_000 + ";"
ZERO_PADDED_CHAR_REFERENCE = "&#" + "0" * 5_000 + "66;"


@pytest.fixture
def crawl(spark, tmp_path):
    html_texts = [
        make_page_html(row("Ann", make_cell_html("O", "4.5"))) + "</HTML>",
        None,
        make_page_html(
            row(
                f"{ZERO_PADDED_CHAR_REFERENCE}o<i title='{OVERSIZED_CHAR_REFERENCE}'>{OVERSIZED_CHAR_REFERENCE}</i>"
            )
        )
        + "</html>",
    ]
    pages_df = make_pages_df(
        spark,
        *(
            {"board_id": board_id, "html": text}
            for board_id, text in enumerate(html_texts, start=1)
        ),
    )
    pages_df = pages_df.withColumn(
        "html", F.coalesce("html", F.unhex(F.lit(TRUNCATED_UTF8_HEX)).cast("string"))
    )
    pages_df.coalesce(1).write.parquet(str(tmp_path / "prop_pages.parquet"))
    return spark.read.parquet(str(tmp_path / "prop_pages.parquet"))


def test_batch_jobs_tolerate_corrupt_pages(spark, crawl, tmp_path):
    reports_df = report.flatten_reports(
        report.write_reports(crawl, str(tmp_path / "reports"))
    )
    assert_rows_equal(
        reports_df.select("page_id", "player_name", "betting_options.line"),
        [(1, "Ann", ["4.5"]), (3, "Bo�", [])],
    )
    refreshed_df = BoardCaches(spark, str(tmp_path / "caches")).refresh(crawl)
    assert_rows_equal(
        refreshed_df.select("page_id", "lines"), [(1, ["4.5"]), (2, []), (3, [None])]
    )
    profiles_df = structure.profile_pages(crawl, ["Ann"], str(tmp_path / "profiles"))
    assert_rows_equal(
        profiles_df.select("page_id", "name_elements"), [(1, 1), (2, 0), (3, 0)]
    )


def test_streaming_jobs_tolerate_corrupt_pages(spark, crawl, tmp_path):
    stream_df = stream_table(spark, str(tmp_path), "prop_pages")
    caches_df = NewestPageCache(spark, tmp_path / "caches").catch_up(stream_df)
    assert_rows_equal(
        caches_df.select("board_id", "lines"), [(1, ["4.5"]), (2, []), (3, [None])]
    )
    health_df = ScrapeHealth(spark, tmp_path / "health").catch_up(stream_df)
    assert_rows_equal(
        health_df.select("page_count", "primary_pages", "rowless_pages"), [(3, 2, 1)]
    )


def test_quarantine_is_idempotent_and_preserves_raw_html(spark, crawl, tmp_path):
    for _ in range(2):
        quarantine = triage.Quarantine(spark, str(tmp_path / "quarantine"))
        statuses_df = triage.triage({"crawl": crawl}, quarantine).select(
            "page_id", "status"
        )
        assert_rows_equal(statuses_df, [(1, "ok"), (2, "cut"), (3, "garbled")])
    quarantined_df = quarantine.read().select(
        "status", F.hex("html") == TRUNCATED_UTF8_HEX
    )
    assert_rows_equal(quarantined_df, [("cut", True), ("garbled", False)])


def test_unparseable_page_has_no_elements(monkeypatch):
    def failing_unescape(text):
        raise ValueError("A failure made up for the test.")

    monkeypatch.setattr(html, "unescape", failing_unescape)
    elements, text_fragments = html._parse_pages(
        ["<p>one", "<p>&amp;", "<b>two"], pa.struct({"tag": pa.string()})
    )
    assert elements.to_pylist() == [
        [{"tag": "p"}],
        [],
        [{"tag": "b"}],
    ] and text_fragments.to_pylist() == [["one"], [], ["two"]]
