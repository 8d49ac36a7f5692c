"""Test the cost of parsing, tag matching and searching crawled pages, using synthetic markup."""

from random import Random
from unittest.mock import patch

import numpy as np

from moundwork.plans.pages import discovery, layout, queries
from moundwork.sources import html
from tests.builders import make_cell_html, make_page_html, make_pages_df, row
from tests.support import assert_rows_equal, write_tables

KNOWN_PAGE = make_page_html(row("Ann", make_cell_html("O", "4.5", "-110")))
REDESIGNED_PAGE = "<li><h3>Ann</h3><b>4.5</b><i>-110</i></li>"


def test_discovery_parses_known_layout_once(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        prop_pages=make_pages_df(
            spark, {"html": KNOWN_PAGE}, {"html": REDESIGNED_PAGE}
        ),
    )
    with patch.object(layout, "parse_pages", wraps=html.parse_pages) as parse_spy:
        selectors_df = queries.selector_discovery(spark, data_dir).select(
            "field", "selector"
        )
    assert parse_spy.call_count == 1
    assert_rows_equal(
        selectors_df, [("row", "li"), ("name", "h3"), ("line", "b"), ("odds", "i")]
    )


def test_standalone_row_yields_known_name_but_no_report(spark):
    pages_df = make_pages_df(
        spark,
        *(
            {"html": text}
            for text in (KNOWN_PAGE, row("Bo"), make_page_html("<tr></tr>"), "", None)
        )
    )
    assert_rows_equal(
        discovery.filter_unreported_pages(pages_df),
        pages_df.filter("page_id IN (2, 3, 4)"),
    )
    assert_rows_equal(
        discovery.extract_known_values(pages_df).filter("field = 'name'"),
        [("name", "Ann", 1), ("name", "Bo", 1)],
    )


def test_depth_based_and_stack_based_tag_matching_agree():
    rng = Random(1)
    for _ in range(3000):
        tag_codes = [1, *rng.choices([-3, -2, 0, 2, 3], k=rng.randrange(20)), -1] * 2
        np.testing.assert_equal(
            html._match_tags(np.array(tag_codes)), html._match_by_stack(tag_codes)
        )


def test_parse_pages_prunes_elements_not_referenced_by_selectors(spark):
    pages_df = make_pages_df(
        spark,
        {
            "html": "<ul><li><p><b class='x y'>1</b><b class=y>2</b></p></li><i class=z></i></ul>"
        },
    )
    parsed_df = html.parse_pages(
        pages_df, [], ["tag", "element_no", "descendants"], only=["LI b.x", ".z"]
    )
    assert_rows_equal(
        parsed_df.first().elements, [("li", 1, 1), ("b", 2, 0), ("i", 3, 0)]
    )
