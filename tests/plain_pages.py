"""Naive reference implementations of the page jobs, using trees built with the standard library's HTML parser."""

from __future__ import annotations

import re
import re
from functools import cache
from html.parser import HTMLParser

from tests.support import read_table_rows

VOID_ELEMENTS = {
    "area",
    "base",
    "br",
    "col",
    "embed",
    "hr",
    "img",
    "input",
    "link",
    "meta",
    "param",
    "source",
    "track",
    "wbr",
}
COMMENT = object()

# Pitcher row selectors in priority order. Duplicated on purpose so tests catch an incorrect selector in the library.
ROW_SELECTORS = (
    "table.sportsbook-table tbody tr",
    ".sportsbook-table tbody tr",
    "table tbody tr",
    ".two-way-list-8 table tbody tr",
    "tr.sportsbook-table__row",
    "tr",
)
REPORT_SELECTORS = ROW_SELECTORS[:5]


class Node:
    def __init__(self, tag, attributes=(), parent=None):
        self.tag = tag
        self.parent = parent
        self.children = []
        self.attributes = {name: value or "" for name, value in attributes}
        self.classes = self.attributes.get("class", "").split()

    def inside(self):
        for child in self.children:
            if isinstance(child, Node):
                yield child
                yield from child.inside()

    def ancestors(self):
        return (
            [self.parent, *self.parent.ancestors()]
            if self.parent and self.parent.tag
            else []
        )

    def fits(self, selector_parts):
        tag, *classes = selector_parts[-1].split(".")
        if tag not in ("", self.tag) or not set(classes) <= set(self.classes):
            return False
        return len(selector_parts) == 1 or any(
            ancestor.fits(selector_parts[:-1]) for ancestor in self.ancestors()
        )

    def select(self, selector):
        return [node for node in self.inside() if node.fits(selector.split())]

    def value(self, selector, attribute=None):
        for node in self.select(selector):
            return node.attributes.get(attribute, "") if attribute else node.text
        return None

    @property
    def text(self):
        return "".join(
            c.text if isinstance(c, Node) else c.strip()
            for c in self.children
            if c is not COMMENT
        )

    @property
    def own_text(self):
        return "".join(
            child.strip() for child in self.children if isinstance(child, str)
        )

    @property
    def sole_text(self):
        if len(self.children) != 1 or self.children[0] is COMMENT:
            return None
        return (
            self.children[0]
            if isinstance(self.children[0], str)
            else self.children[0].sole_text
        )


class _TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__()
        self.root = self.current = Node("")

    def handle_starttag(self, tag, attrs):
        node = Node(tag, attrs, self.current)
        self.current.children.append(node)
        if tag not in VOID_ELEMENTS:
            self.current = node

    def handle_endtag(self, tag):
        for node in [self.current, *self.current.ancestors()]:
            if node.tag == tag:
                self.current = node.parent
                return

    def handle_data(self, data):
        if self.current.tag not in ("script", "style"):
            self.current.children.append(data)

    def handle_comment(self, data):
        self.current.children.append(COMMENT)


def parse_html(html: str | None) -> Node:
    builder = _TreeBuilder()
    builder.feed(re.sub("&#0*[1-9][0-9]{7,}", "&#0", html or ""))
    builder.close()
    return builder.root


@cache
def pages(data_dir: str, table: str = "prop_pages") -> list[dict]:
    return [
        {**page, "tree": parse_html(page["html"])}
        for page in read_table_rows(data_dir, table)
    ]


def is_fetched(page: dict) -> bool:
    return (
        page["html"] is not None
        and page["http_status"] is not None
        and page["http_status"] < 400
    )


def read_fetched_pages(data_dir: str) -> list[dict]:
    return [page for page in pages(data_dir) if is_fetched(page)]


def select_rows_with_fallback(page: dict, selectors) -> tuple[str | None, list[Node]]:
    matches = ((selector, page["tree"].select(selector)) for selector in selectors)
    return next(((selector, rows) for selector, rows in matches if rows), (None, []))


def name(row: Node) -> str | None:
    return row.value("span.sportsbook-row-name")


def total(row: Node) -> str | None:
    digits = [
        digit
        for counter in row.select("div.player-stats")[:1]
        for digit in counter.select("div.player-stats__digit")
    ]
    visible_digits = [
        digit.text
        for digit in digits
        if "translateY(0%)" in digit.attributes.get("style", "")
    ]
    return "".join(visible_digits) if visible_digits else None


def extract_options(row: Node) -> list[tuple]:
    cells = [
        (
            cell.value("span.sportsbook-outcome-cell__label"),
            cell.value("span.sportsbook-outcome-cell__line"),
            cell.value("span.sportsbook-odds"),
            cell.value("div.sportsbook-outcome-cell__body", "aria-label"),
        )
        for cell in row.select("div.sportsbook-outcome-cell")
    ]
    return [cell for cell in cells if cell != (None,) * 4]


def parse_typed_options(row: Node) -> list[tuple]:
    def parse_american_odds(text):
        if text == "EVEN":
            return 100
        if re.fullmatch("[-+−][0-9]{3,6}", text or "") and int(text[1:]) >= 100:
            return int(text[1:]) * (1 if text[0] == "+" else -1)
        return None

    return [
        (
            label,
            float(line) if re.fullmatch(r"[0-9]+(\.[0-9]+)?", line or "") else None,
            parse_american_odds(odds),
        )
        for label, line, odds, _ in extract_options(row)
    ]


def probability(odds: int | None) -> float | None:
    if odds is None:
        return None
    return 100 / (odds + 100) if odds > 0 else -odds / (100 - odds)


def extract_snapshot(page: dict, selectors) -> tuple[list[str], dict[str, str]]:
    """Return the page's pitcher names and a mapping from pitcher name to over line."""
    rows = select_rows_with_fallback(page, selectors)[1]
    lines = {
        name(row): line
        for row in rows
        if name(row)
        for label, line, *_ in reversed(extract_options(row))
        if label == "O" and line
    }
    return [name(row) for row in rows if name(row) is not None], lines


def build_refresh_row(page: dict, selectors) -> tuple:
    names, lines = extract_snapshot(page, selectors)
    return (
        page["fetched_at"],
        names,
        [lines.get(pitcher_name) for pitcher_name in names],
        len(names),
        len(lines),
    )
