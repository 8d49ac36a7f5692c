"""Profile HTML structure to diagnose layout changes that break parsing."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moundwork.functions import markup
from moundwork.functions.text import contains_any, has_digit
from moundwork.operators.frames import compute_once, alias_columns
from moundwork.plans.pages import layout
from moundwork.sources.html import parse_pages

# Lowercase keywords used to heuristically classify element text and CSS classes.
STRIKEOUT_WORDS = ("strikeout", "k", "so")
OVER_UNDER_WORDS = ("over", "under", "o/u")
RELEVANT_CLASS_WORDS = ("pitcher", "strikeout", "prop", "odds", "player", "name")

SAMPLE_LENGTH = 50
MAX_NUMERIC_SAMPLE_LENGTH = 19


class _Category(NamedTuple):
    """Rule matching elements with a tag in `tags` whose `sole_text` passes `test`. `samples` caps samples per page."""

    tags: tuple[str, ...]
    test: Callable[[Column], Column]
    samples: int

    def matches(self) -> Column:
        return F.filter(
            "labelled",
            lambda element: element["tag"].isin(*self.tags)
            & self.test(element["sole_text"]),
        )


def _build_categories(player_names: Sequence[str]) -> dict[str, _Category]:
    container_tags = ("div", "span")
    return {
        "name": _Category(
            (*container_tags, "a"), lambda text: contains_any(text, player_names), 5
        ),
        "strikeout": _Category(
            container_tags, lambda text: contains_any(F.lower(text), STRIKEOUT_WORDS), 5
        ),
        "over_under": _Category(
            container_tags,
            lambda text: contains_any(F.lower(text), OVER_UNDER_WORDS),
            5,
        ),
        "numeric": _Category(
            container_tags, lambda text: text.contains(".") & has_digit(text), 10
        ),
    }


def _with_labelled_elements(pages: DataFrame, *extra_fields: str) -> DataFrame:
    parsed = parse_pages(
        pages.filter(layout.is_fetched()),
        ["page_id"],
        ["tag", "sole_text", *extra_fields],
    )
    return compute_once(
        parsed,
        labelled=F.filter("elements", lambda element: element["sole_text"].isNotNull()),
    )


def _distinct_tokens() -> Column:
    return F.array_distinct(F.flatten("elements.classes"))


def _is_relevant(token: Column) -> Column:
    return contains_any(F.lower(token), RELEVANT_CLASS_WORDS)


def profile_pages(
    pages: DataFrame, player_names: Sequence[str], html_path: str | None = None
) -> DataFrame:
    """Count the elements on each fetched page that match `player_names`, a strikeout or over/under label, or a number.

    If `html_path` is set, also write the fetched pages' HTML to that new directory for inspection.
    """
    if html_path:
        pages.filter(layout.is_fetched()).select(
            "page_id", "url", "fetched_at", "html"
        ).write.parquet(html_path)
    counts = {
        f"{name}_elements": F.size(category.matches())
        for name, category in _build_categories(player_names).items()
    }
    counts |= {
        "class_tokens": F.size("tokens"),
        "relevant_classes": F.size(F.filter("tokens", _is_relevant)),
    }
    parsed = _with_labelled_elements(pages, "classes").withColumn(
        "tokens", _distinct_tokens()
    )
    return parsed.select("page_id", *alias_columns(**counts))


def find_relevant_classes(pages: DataFrame, limit: int = 10) -> DataFrame:
    """Return each fetched page's first `limit` class tokens that match pitcher or odds keywords, in document order."""
    tokens = F.slice(F.filter(_distinct_tokens(), _is_relevant), 1, limit)
    parsed = parse_pages(pages.filter(layout.is_fetched()), ["page_id"], ["classes"])
    exploded = parsed.select("page_id", F.posexplode(tokens).alias("class_no", "token"))
    return exploded.withColumn("class_no", F.col("class_no") + 1)


def get_profile_samples(pages: DataFrame, player_names: Sequence[str]) -> DataFrame:
    """Return the first few matching elements for each `profile_pages` category, excluding long numeric matches."""

    def build_category_samples(name: str, category: _Category) -> Column:
        def build_sample(element: Column, position: Column) -> Column:
            text = F.substring(markup.text(element), 1, SAMPLE_LENGTH)
            return F.struct(
                *alias_columns(
                    category=F.lit(name),
                    match_no=position + 1,
                    tag=element["tag"],
                    sample_text=text,
                )
            )

        return F.transform(
            F.slice(category.matches(), 1, category.samples), build_sample
        )

    all_samples = F.concat(
        *(
            build_category_samples(name, category)
            for name, category in _build_categories(player_names).items()
        )
    )
    rows = _with_labelled_elements(pages, "first_piece", "piece_count").select(
        "page_id", F.inline(all_samples)
    )
    return rows.filter(
        (F.col("category") != "numeric")
        | (F.length("sample_text") <= MAX_NUMERIC_SAMPLE_LENGTH)
    )


def summarise_class_tokens(pages: DataFrame) -> DataFrame:
    """Return element, page and board counts and first/last seen times for each class token on the fetched pages."""
    page_cols = ["page_id", "board_id", "fetched_at"]
    tokens = F.flatten(
        F.transform("elements.classes", lambda classes: F.array_distinct(classes))
    )
    # Emit each token once per element that uses it, then once more per page, so one explode yields both counts.
    element_and_page_tokens = F.concat("tokens", F.array_distinct("tokens"))
    exploded = (
        compute_once(
            parse_pages(pages.filter(layout.is_fetched()), page_cols, ["classes"]),
            tokens=tokens,
        )
        .withColumn("carriers", F.size("tokens"))
        .select(
            *page_cols,
            "carriers",
            F.posexplode(element_and_page_tokens).alias("position", "token"),
        )
    )
    board_stats = exploded.groupBy("token", "board_id").agg(
        *alias_columns(
            elements=F.count_if(F.col("position") < F.col("carriers")),
            pages=F.count_if(F.col("position") >= F.col("carriers")),
            first_seen=F.min("fetched_at"),
            last_seen=F.max("fetched_at"),
        )
    )
    return board_stats.groupBy("token").agg(
        *alias_columns(
            element_count=F.sum("elements"),
            page_count=F.sum("pages"),
            board_count=F.count("*"),
            first_seen=F.min("first_seen"),
            last_seen=F.max("last_seen"),
            relevant=_is_relevant(F.col("token")),
        )
    )


def evaluate_row_selectors(pages: DataFrame) -> DataFrame:
    """Return each page's row count per selector, its first matching selector, and that selector's named row count."""
    parsed = parse_pages(pages, ["page_id", "board_id"], markup.SEARCH_FIELDS)
    with_selector = compute_once(
        parsed, choice=markup.first_matching_selector(layout.ROW_SELECTORS)
    )
    return with_selector.select(
        "page_id",
        "board_id",
        *alias_columns(
            match_counts=F.array(
                *(F.size(markup.select(selector)) for selector in layout.ROW_SELECTORS)
            ),
            selector_rank=F.col("choice.rank"),
            selector_used=F.col("choice.selector"),
            total_rows=F.size("choice.rows"),
            named_rows=F.size(
                F.filter("choice.rows", lambda row: layout.NAME.read(row).isNotNull())
            ),
        ),
    )


def explode_elements(pages: DataFrame) -> DataFrame:
    """Return one row per element per page. An element's descendants are the next `descendants` rows by `element_no`."""
    fields = [
        "element_no",
        "parent_no",
        "depth",
        "tag",
        "classes",
        "own_text",
        "descendants",
    ]
    return parse_pages(pages, ["page_id"], fields).select(
        "page_id", F.inline("elements")
    )
