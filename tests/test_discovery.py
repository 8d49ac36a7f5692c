"""Test selector discovery on small redesigned sites with synthetic markup."""

from pyspark.sql import functions as F

from moundwork.functions.markup import Field
from moundwork.plans.pages import discovery, report
from tests.builders import make_cell_html, make_page_html, make_pages_df, row
from tests.support import assert_rows_equal

OFFERS = [
    (f"Arm {letter}", f"{n % 4 + 3}.5", f"-1{n}5")
    for n, letter in enumerate("ABCDEFGH")
]
KNOWN_PAGE = make_page_html(
    *(row(name, make_cell_html("O", line, odds)) for name, line, odds in OFFERS)
)

# Three layouts for the same host. The first two reuse the same CSS classes for different fields.
ROW_TEMPLATES = {
    "shared classes": "<div class='txt card'><span class='txt who {once}'>{0}</span><span class='txt rank'>9</span>"
    "<span class='txt total'>{1}</span><span class='txt price'>{2}</span></div>",
    "swapped classes": "<div class='txt who'><span class='txt price'>{0}</span><span class='txt card'>{1}</span>"
    "<span class='css-0a1 txt'>{2}</span></div>",
    "few classes": "<li><h3 class=x91>{0}</h3><p class=total-2><b>{1}</b><u>K</u></p><b>new</b><i>{2}</i></li>",
}


def make_redesigned_pages_df(spark):
    def render_page(template, generated_class):
        rows = "".join(
            template.format(*offer, once=generated_class) for offer in OFFERS
        )
        return f"<h1>Arm A</h1><span class='txt rating'>4.5</span><ul>{rows}</ul>"

    pages = [
        {"url": name, "html": render_page(template, f"made{n}")}
        for name, template in ROW_TEMPLATES.items()
        for n in range(2)
    ]
    pages += [
        {"url": "few classes", "html": "<p>Closed</p>"},
        {"url": "few classes", "html": None},
    ]
    return make_pages_df(spark, *pages).withColumns(
        {"site": F.lit("new.example"), "site_version": F.col("url")}
    )


def test_proposed_selectors_extract_records_from_each_layout(spark):
    pages_df = make_redesigned_pages_df(spark)
    known_values_df = discovery.extract_known_values(
        make_pages_df(spark, {"html": KNOWN_PAGE})
    )
    best_selectors = discovery.get_best_selectors(
        discovery.propose_selectors(pages_df, known_values_df)
    ).collect()
    assert sorted(selectors[1:] for selectors in best_selectors) == [
        ("few classes", "li", "h3.x91", "p.total-2 b", "i"),
        ("shared classes", "div.card", "span.who", "span.total", "span.price"),
        ("swapped classes", "div.txt", "span.price", "span.card", "span.css-0a1"),
    ]
    for selectors in best_selectors:
        fields = {name: Field(selectors[name]) for name in discovery.FIELDS}
        records_df = report.extract_custom_records(
            pages_df.filter(F.col("url") == selectors.site_version),
            [selectors.row],
            fields,
        )
        assert_rows_equal(records_df.select(*fields), OFFERS * 2)


def test_layout_is_inferred_from_markup_when_site_version_is_missing(spark):
    known_values_df = discovery.extract_known_values(
        make_pages_df(spark, {"html": KNOWN_PAGE})
    )
    layouts_df = discovery.with_layout(
        make_redesigned_pages_df(spark).drop("site_version"), known_values_df
    )
    expected_versions = [
        "span.who, span.price",
        "span.price, span.css-0a1",
        "h3.x91, i",
        "",
    ]
    assert_rows_equal(
        layouts_df.select("page_id", "site_version"),
        [(i + 1, expected_versions[i // 2]) for i in range(8)],
    )


def test_recovery_can_restart_from_stored_selectors(spark, tmp_path):
    pages_df = make_redesigned_pages_df(spark)
    known_pages_df = make_pages_df(
        spark, {"html": KNOWN_PAGE.replace("Arm H", "Arm Z")}
    )
    expected = [
        (name, name != "Arm H", [line], [odds]) for name, line, odds in OFFERS
    ] * 6
    for learn_selectors in (True, False):
        store = discovery.RecoveryStore(spark, str(tmp_path))
        recovered_df = store.recover(pages_df, known_pages_df, learn_selectors)
        assert_rows_equal(
            recovered_df.select("player_name", "known_name", "lines", "odds"), expected
        )
    assert store.selectors.version == 1 and store.rows.read().count() == 6
    assert_rows_equal(
        store.quarantine.read().select("page_id", "html"), [(7, "<p>Closed</p>")]
    )
