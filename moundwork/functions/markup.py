"""HTML element selection and text extraction on the output of `sources.html.parse_pages`.

All expressions operate on a single page's row, so extraction requires no shuffle.

A selector is a sequence of steps such as `table.prices tbody tr`. Each step specifies a tag, classes or both,
and matches descendants of the previous step at any depth.
"""

from __future__ import annotations

import operator
import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from moundwork.functions.arrays import bind

# Element fields required for selection and text extraction. Reading attributes also requires "attributes".
SEARCH_FIELDS = (
    "tag",
    "classes",
    "element_no",
    "descendants",
    "first_piece",
    "piece_count",
)

_SELECTOR_STEP_PATTERN = re.compile(r"[\w-]*(?:\.[\w-]+)*")


def _filter_by_step(elements: Column, step: str) -> Column:
    tag, *classes = step.split(".")

    def matches(element: Column) -> Column:
        conditions = [element["tag"] == tag.lower()] if tag else []
        return reduce(
            operator.and_,
            conditions
            + [F.array_contains(element["classes"], name) for name in classes],
        )

    return F.filter(elements, matches)


def descendants(element: Column) -> Column:
    return F.slice("elements", element["element_no"] + 1, element["descendants"])


def _select_descendants(
    ancestors: Column, filter_func: Callable[[Column], Column]
) -> Column:
    positions = F.transform(
        ancestors, lambda ancestor: filter_func(descendants(ancestor))["element_no"]
    )
    return F.transform(
        F.array_distinct(F.flatten(positions)),
        lambda position: F.get("elements", position - 1),
    )


def _matching_descendants(ancestors: Column, step: str) -> Column:
    return _select_descendants(
        ancestors, lambda elements: _filter_by_step(elements, step)
    )


def select(selector: str, root: Column | None = None) -> Column:
    """Return distinct matching elements in document order. If `root` is given, every step must match below it."""
    steps = selector.split()
    if not steps or not all(_SELECTOR_STEP_PATTERN.fullmatch(step) for step in steps):
        raise ValueError(
            f"Unsupported selector {selector!r}: use tags and classes, separated by spaces."
        )
    scope = F.col("elements") if root is None else descendants(root)
    return reduce(_matching_descendants, steps[1:], _filter_by_step(scope, steps[0]))


def select_dynamic(selector: Column, root: Column | None = None) -> Column:
    """Like `select`, but with a per-row selector column. A null selector matches nothing.

    Only descendants of `root` are returned, but the selector's first step may match `root` itself.
    """

    def apply_step(elements: Column, step: Column) -> Column:
        def matches(element: Column, parts: Column) -> Column:
            missing_classes = F.array_except(
                F.slice(parts, 2, F.size(parts)), element["classes"]
            )
            return ((parts[0] == "") | (element["tag"] == F.lower(parts[0]))) & (
                F.size(missing_classes) == 0
            )

        return bind(
            F.split(step, r"\."),
            lambda parts: F.filter(elements, lambda element: matches(element, parts)),
        )

    def match_descendants(ancestors: Column, step: Column) -> Column:
        return _select_descendants(
            ancestors, lambda elements: apply_step(elements, step)
        )

    scope = (
        F.col("elements") if root is None else F.array_prepend(descendants(root), root)
    )
    steps = F.coalesce(F.split(selector, " "), F.array())
    matched = F.aggregate(
        F.slice(steps, 2, F.size(steps)),
        apply_step(scope, F.get(steps, 0)),
        match_descendants,
    )
    return (
        matched
        if root is None
        else F.filter(
            matched, lambda element: element["element_no"] > root["element_no"]
        )
    )


def first_matching_selector(selectors: Sequence[str]) -> Column:
    """Return struct(rank, selector, rows) for the first matching selector, or (null, null, []) if none matches."""

    def build_result(rank: int | None, selector: str | None, rows: Column) -> Column:
        return F.struct(
            F.lit(rank).alias("rank"),
            F.lit(selector).alias("selector"),
            rows.alias("rows"),
        )

    def try_selector(rank: int, selector: str) -> Column:
        return bind(
            select(selector),
            lambda rows: F.when(F.size(rows) > 0, build_result(rank, selector, rows)),
        )

    candidates = [
        try_selector(rank, selector) for rank, selector in enumerate(selectors, start=1)
    ]
    return F.coalesce(*candidates, build_result(None, None, F.slice("elements", 1, 0)))


def text(element: Column) -> Column:
    """Concatenate the element's whitespace-stripped text nodes without a separator."""
    return F.array_join(
        F.slice("pieces", element["first_piece"], element["piece_count"]), ""
    )


def attribute(element: Column, name: str) -> Column:
    """Return the attribute's value, or '' if it is missing."""
    if name.lower() == "class":
        return F.array_join(element["classes"], " ")
    return F.coalesce(
        F.try_element_at(element["attributes"], F.lit(name.lower())), F.lit("")
    )


def extract_first(
    selector: str, root: Column | None, extractor: Callable[[Column], Column]
) -> Column:
    """Apply `extractor` to the first matching element, or return null if none matches."""
    return F.get(
        F.transform(
            F.slice(select(selector, root), 1, 1), lambda element: extractor(element)
        ),
        0,
    )


@dataclass(frozen=True)
class Field:
    """A record field, extracted from the text or an attribute of the first descendant matching `selector`.

    Without a selector, the value is read from the element itself. The value is null if nothing matches.
    """

    selector: str | None = None
    attribute: str | None = None

    def read(self, element: Column) -> Column:
        return (
            extract_first(self.selector, element, self._value)
            if self.selector
            else self._value(element)
        )

    def _value(self, element: Column) -> Column:
        return attribute(element, self.attribute) if self.attribute else text(element)
