import json
import random

import pytest

from moundwork.errors import NoDataError
from moundwork.functions.markup import Field, select
from moundwork.plans.pages import quotes, report, structure
from moundwork.sources.html import parse_pages
from tests import plain_pages
from tests.builders import make_cell_html, make_page_html, make_pages_df, row
from tests.support import assert_rows_equal


def read_json_lines(directory):
    return [
        json.loads(line)
        for file in directory.glob("*.json")
        for line in file.read_text().splitlines()
    ]


def test_parse_pages_matches_reference_parser_on_random_malformed_html(spark):
    # Synthetic fragments that combine into deliberately malformed HTML.
    fragments = [
        *(
            "<div>",
            "</div>",
            "<P>",
            "</p >",
            "<span class='a  b a'>",
            "</SPAN>",
            "<tr CLASS=a>",
            "</tr>",
            "</never>",
        ),
        *(
            '<a title="x > y" href=/to/ class="&#98;">',
            "<br>",
            "</br>",
            "<img src='x'/>",
            "<div/>",
            "<input disabled>",
        ),
        *(
            "<!-- <div> -->",
            "<script>if (a < b) '<div>';</script>",
            "<STYLE media='>'>p > a {}</STYLE>",
        ),
        *(" ", "\n", "text", "&nbsp;x&amp;y ", "&minus;1", "é😀", "a > b"),
    ]
    rng = random.Random(1)
    documents = [
        None,
        "",
        *("".join(rng.choices(fragments, k=rng.randrange(40))) for _ in range(400)),
    ]
    parsed_pages = (
        parse_pages(
            make_pages_df(spark, *({"html": html} for html in documents)), ["page_id"]
        )
        .orderBy("page_id")
        .collect()
    )
    for html, (_, elements, text_segments) in zip(documents, parsed_pages, strict=True):
        actual = [
            (
                e.tag,
                e.classes,
                e.attributes.get("href"),
                e.depth,
                e.descendants,
                e.own_text,
                e.sole_text,
            )
            + ("".join(text_segments[e.first_piece - 1 :][: e.piece_count]),)
            for e in elements
        ]
        expected = [
            (
                n.tag,
                n.classes,
                n.attributes.get("href"),
                len(n.ancestors()),
                len(list(n.inside())),
                n.own_text,
                n.sole_text,
                n.text,
            )
            for n in plain_pages.parse_html(html).inside()
        ]
        assert actual == expected, html


def test_explode_elements_handles_truncated_and_deeply_nested_html(spark):
    truncated_pages = [
        "<p>a < b<div class='x",
        "<p>a < b<!-- <div>",
        "<p>a < b</p",
        "<p>a < b<script><div>",
    ]
    elements_df = structure.explode_elements(
        make_pages_df(
            spark,
            *(
                {"html": html}
                for html in [*truncated_pages, "<i>" * 30_000 + "</b>" * 30_000]
            ),
        )
    )
    assert_rows_equal(
        elements_df.filter("page_id <= 4").select("tag", "own_text"),
        [("p", "a < b")] * 4 + [("script", "")],
    )
    assert tuple(elements_df.selectExpr("max(depth)", "max(descendants)").first()) == (
        29_999,
        29_999,
    )


def test_selectors_match_whole_class_names_at_any_depth_without_duplicates(spark):
    html = "<ul class='menu-x'><li>no</li></ul><ul class='a menu'><li>1<ul class=menu><li><a>2</a></li></ul></li></ul>"
    fields = {"text": Field(), "href": Field("a", "href"), "list": Field("UL", "class")}
    records_df = report.extract_custom_records(
        make_pages_df(spark, {"html": html}, {"html": None}),
        ["ul.Menu li", "ul.menu li", "li"],
        fields,
    )
    assert_rows_equal(
        records_df,
        [
            (1, 1, "ul.menu li", 2, "12", "", "menu"),
            (1, 2, "ul.menu li", 2, "2", "", None),
        ],
    )


@pytest.mark.parametrize("selector", ["", "ul > li", "a[href]", "p..x", "#top"])
def test_unsupported_selectors_raise_value_error(spark, selector):
    with pytest.raises(ValueError, match="Unsupported selector"):
        select(selector)


def test_report_job_writes_sample_reports_and_quarantine(spark, tmp_path):
    pages_df = make_pages_df(
        spark,
        {
            "html": make_page_html(
                row("Ann", make_cell_html("O", "4.5", "−140")), "<tr></tr>"
            )
        },
        {"html": "<p>No markets</p>"},
        {"html": make_page_html(row("Bo")), "http_status": 500},
        {"html": make_page_html(row("Cy")), "http_status": None},
        {"html": None},
    )
    report.write_reports(pages_df, str(tmp_path))
    assert read_json_lines(tmp_path / "sample") == [
        {
            "player": {
                "player_name": "Sam Sample",
                "player_image": "https://images.example/1.png",
                "total": "7",
            },
            "betting_options": [
                {"label": "O", "line": "5.5", "odds": "−120", "aria_label": "O 5.5"}
            ],
        }
    ]
    assert read_json_lines(tmp_path / "reports") == [
        {
            "page_id": 1,
            "url": "https://book.example/arms",
            "timestamp": "2025-07-01 12:00:00",
            "total_rows": 2,
            "selector_used": "table.sportsbook-table tbody tr",
            "rows": [
                {
                    "row_index": 1,
                    "player": {"player_name": "Ann"},
                    "betting_options": [{"label": "O", "line": "4.5", "odds": "−140"}],
                },
                {"row_index": 2, "player": {}, "betting_options": []},
            ],
        }
    ]
    assert_rows_equal(
        spark.read.parquet(str(tmp_path / "quarantine")).select("page_id", "html"),
        [(2, "<p>No markets</p>")],
    )


def test_report_job_fails_fast_when_sample_has_no_row(spark, tmp_path):
    with pytest.raises(NoDataError):
        report.write_reports(
            make_pages_df(spark), str(tmp_path), sample_row="<p>nothing</p>"
        )
    assert not (tmp_path / "reports").exists()


def test_profile_pages_counts_wrapper_elements_and_saves_html(spark, tmp_path):
    html = "<div><span class='PlayerTag'>Ann OVER 4.5 K</span></div><a>Ann</a>"
    html += "<div>Ann <b>x</b></div><div><!--Ann--></div>"
    profile_df = structure.profile_pages(
        make_pages_df(spark, {"html": html}, {"html": html, "http_status": 404}),
        ["Ann"],
        str(tmp_path / "html"),
    )
    assert_rows_equal(profile_df, [(1, 3, 2, 2, 2, 1, 1)])
    assert_rows_equal(
        spark.read.parquet(str(tmp_path / "html")).select("page_id", "html"),
        [(1, html)],
    )


def test_main_quote_pairs_first_over_in_last_quoted_row_with_matching_under(spark):
    cells = [
        make_cell_html("U", "6.5", "-300"),
        make_cell_html("U", "5.50", "-150"),
        make_cell_html("O", "OFF"),
        make_cell_html("O", "5.5", "EVEN"),
        make_cell_html("O", "6.5"),
    ]
    pages_df = make_pages_df(
        spark,
        {
            "html": make_page_html(
                row("Ann", make_cell_html("O", "1.5")),
                row("Ann", *cells),
                row("Ann"),
                row("", *cells),
            )
        },
    )
    assert_rows_equal(
        quotes.extract_main_quotes(pages_df).drop("page_id", "board_id", "fetched_at"),
        [("Ann", 5.5, 100, -150, 1.1, 0.5 / 1.1)],
    )
