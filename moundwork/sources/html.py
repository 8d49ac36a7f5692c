"""Parse HTML pages into arrays of elements, which `functions.markup` queries with Spark expressions.

Matching end tags to start tags requires a stack, so this step runs in Python on Arrow batches.

Elements nest as written; no implicit tags are inserted. An end tag closes the nearest open element with the same
name and all of its descendants, and is ignored if there is none. Elements still open at the end of the page are
closed there. Comments and the content of script and style tags produce neither elements nor text.

A malformed page cannot fail a job or affect other pages. Invalid UTF-8 bytes and invalid character references become
U+FFFD. A page that still fails to parse has no elements, so jobs reject it like any other page that yields no rows.
"""

from __future__ import annotations

import re
import sys
from collections.abc import Iterator, Sequence
from html import unescape
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_type

from moundwork.operators.frames import repartition_if_small

# Pickle this module by value so that executors don't need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

ELEMENT_FIELDS = {
    "tag": pa.string(),
    "classes": pa.list_(pa.string()),
    "attributes": pa.map_(pa.string(), pa.string()),
    # 1-based position in document order. An element's descendants are the next `descendants` elements.
    "element_no": pa.int32(),
    "descendants": pa.int32(),
    "parent_no": pa.int32(),
    "depth": pa.int32(),
    # The slice of the page's text fragments (`pieces`) contained in the element.
    "first_piece": pa.int32(),
    "piece_count": pa.int32(),
    # The element's direct text fragments, concatenated.
    "own_text": pa.string(),
    # The unstripped text of its only child, following any chain of single-child elements.
    "sole_text": pa.string(),
}

# Opt-in fields. They can be derived from the others, but are much cheaper to compute here.
DERIVED_FIELDS = {
    # `tag.class` for each class (or `parent.class tag` for each parent class if it has none), plus the bare tag.
    "selectors": pa.list_(pa.string()),
    # True if the element has no direct text fragments.
    "wraps": pa.bool_(),
    # All contained text fragments, concatenated. Null if `wraps` is true, unless there is exactly one fragment.
    "leaf_text": pa.string(),
}

# The elements that HTML defines as having no content.
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)

_REST_OF_TAG = r"""[^>=]*+(?:=\s*+(?:"[^"]*+"?|'[^']*+'?)?+[^>=]*+)*+"""
_RAW_TEXT = "|".join(
    rf"{tag}(?=[\s/>]){_REST_OF_TAG}>.*?(?=</{tag}[\s/>]|\Z)"
    for tag in ("script", "style")
)
_MARKUP = re.compile(
    rf"(<(?:/[^>]*+>?|(?i:{_RAW_TEXT})|[a-zA-Z]{_REST_OF_TAG}>?|!--.*?(?:-->|\Z)|[!?][^>]*+>?))",
    re.DOTALL,
)
_START_TAG = re.compile(rf"<([a-zA-Z][^\s/>]*+)({_REST_OF_TAG})>")
_END_TAG = re.compile(r"</([a-zA-Z][^\s/>]*+)[^>]*+>")
_ATTRIBUTE = re.compile(r"""([^\s/=]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_LONG_DECIMAL_REFERENCE = re.compile(r"&#([0-9]{9,})")

# Sentinel tags for an unnamed root element around each page. Real markup always starts with '<'.
_PAGE_START, _PAGE_END = "(", ")"
_PAGES_PER_BATCH = 64


def parse_pages(
    pages: DataFrame,
    keep: Sequence[str],
    fields: Sequence[str] = tuple(ELEMENT_FIELDS),
    only: Sequence[str] = (),
) -> DataFrame:
    """Return one row per page with the `keep` columns and two arrays parsed from `html` (empty if it is null).

    `elements` holds the requested `fields` of each element, in document order. `pieces` holds the text fragments
    between tags, stripped of whitespace. If given, `only` must list every selector that will be queried; elements
    that match none of their steps are pruned. `parent_no`, `depth` and `sole_text` require all elements.
    """
    keep = list(keep)
    struct = pa.struct(
        {name: (ELEMENT_FIELDS | DERIVED_FIELDS)[name] for name in fields}
    )
    filters = [step.split(".") for step in set(" ".join(only).split())]
    schema = pages.select(*keep).schema
    schema.add("elements", from_arrow_type(pa.list_(struct))).add(
        "pieces", from_arrow_type(pa.list_(pa.string()))
    )

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, _PAGES_PER_BATCH):
                chunk = batch.slice(start, _PAGES_PER_BATCH)
                html_bytes = (
                    chunk.column("html")
                    .cast(pa.large_binary())
                    .fill_null(b"")
                    .to_pylist()
                )
                arrays = _parse_pages(
                    [html.decode(errors="replace") for html in html_bytes],
                    struct,
                    filters,
                )
                yield pa.record_batch(
                    [*chunk.select(keep).columns, *arrays], names=schema.names
                )

    return repartition_if_small(
        pages.select(*dict.fromkeys([*keep, "html"]))
    ).mapInArrow(parse_batches, schema)


def _parse_pages(
    pages: Sequence[str], struct: pa.StructType, filters: Sequence[list[str]] = ()
) -> list[pa.Array]:
    """Parse the pages as one batch, falling back to one page at a time on failure."""
    try:
        return _PageBatch(pages).only(filters).columns(struct)
    except (ValueError, OverflowError, IndexError):
        if len(pages) == 1:
            return _PageBatch([""]).columns(struct)
        return [
            pa.concat_arrays(column)
            for column in zip(
                *(_parse_pages([html], struct, filters) for html in pages)
            )
        ]


def _decode_references(text: str) -> str:
    """Decode HTML character references, truncating decimal ones to eight significant digits.

    Python refuses to parse integers with thousands of digits, and eight digits already exceed the Unicode range.
    """
    if "&" not in text:
        return text
    return unescape(
        _LONG_DECIMAL_REFERENCE.sub(
            lambda match: f"&#0{match[1].lstrip('0')[:8]}", text
        )
    )


class _MarkupToken(NamedTuple):
    """A parsed tag or comment. `nesting` is 1 if it opens an element, -1 if it closes one, and 0 otherwise."""

    nesting: int
    tag: str = ""
    attributes: dict[str, str] | None = None
    classes: list[str] | None = None
    is_element: bool = False
    is_comment: bool = False


def _parse_markup(text: str) -> _MarkupToken:
    if end_tag := _END_TAG.match(text):
        return _MarkupToken(-1, end_tag[1].lower())
    if start_tag := _START_TAG.match(text):
        tag, rest = start_tag[1].lower(), start_tag[2]
        attributes = {
            name.lower(): _decode_references("".join(value))
            for name, *value in _ATTRIBUTE.findall(rest)
        }
        is_empty = tag in VOID_TAGS or _ATTRIBUTE.sub("_", rest).endswith("/")
        return _MarkupToken(
            0 if is_empty else 1,
            tag,
            attributes,
            attributes.pop("class", "").split(),
            is_element=True,
        )
    return _MarkupToken(
        {_PAGE_START: 1, _PAGE_END: -1}.get(text, 0),
        is_comment=text.startswith(("<!", "<?")),
    )


def _match_tags(tag_codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return, for each token, the index of its parent's start tag and the index of the token that closes it.

    A tag code is n for a start tag, -n for an end tag of the same name, and 0 for any other token. Well-formed
    subtrees are matched by depth alone, so only the remaining tokens need stack-based matching.
    """
    count = len(tag_codes)
    nesting = np.sign(tag_codes)
    tokens = np.arange(count)
    depths = np.cumsum(nesting, dtype=np.int64) - nesting
    sort_keys = depths * count + tokens
    parent_keys = np.sort(sort_keys[nesting > 0] + count)
    parent_depths, parents = np.divmod(
        parent_keys[np.searchsorted(parent_keys, sort_keys) - 1], count
    )
    is_match = (
        (nesting < 0)
        & (parent_depths == depths)
        & (parents < tokens)
        & (tag_codes[parents] == -tag_codes)
    )
    cum_mismatches = np.cumsum((nesting < 0) & ~is_match)
    is_end = is_match & (cum_mismatches == cum_mismatches[parents])
    ends = tokens.copy()
    ends[parents[is_end]] = tokens[is_end]
    is_start = ends > tokens

    pending = np.flatnonzero(
        np.cumsum(is_start) - is_start == np.cumsum(is_end) - is_end
    )
    stack_parents, stack_ends = _match_by_stack(
        np.where(is_start, 0, tag_codes)[pending].tolist()
    )
    parents[pending], ends[pending] = pending[stack_parents], np.maximum(
        ends[pending], pending[stack_ends]
    )
    return parents, ends


def _match_by_stack(tag_codes: list[int]) -> tuple[np.ndarray, np.ndarray]:
    parents, ends = [], list(range(len(tag_codes)))
    stack = [0]
    open_counts = [0] * (max(map(abs, tag_codes)) + 1)
    for token, code in enumerate(tag_codes):
        parents.append(stack[-1])
        if code > 0:
            stack.append(token)
            open_counts[code] += 1
        elif open_counts[-code]:
            closed_code = 0
            while closed_code != -code:
                start = stack.pop()
                ends[start], closed_code = token, tag_codes[start]
                open_counts[closed_code] -= 1
    return np.array(parents), np.array(ends)


def _candidate_selectors(element: _MarkupToken, parent: _MarkupToken) -> list[str]:
    class_selectors = [
        f"{element.tag}.{name}" for name in dict.fromkeys(element.classes)
    ]
    descendant_selectors = (
        f"{parent.tag}.{name} {element.tag}"
        for name in dict.fromkeys(parent.classes or ())
    )
    return [*(class_selectors or descendant_selectors), element.tag]


def _factorise(texts: list[str]) -> tuple[list[str], np.ndarray]:
    """Dictionary-encode `texts` into distinct values and indices. Markup is repetitive, so cardinality is low."""
    encoded = pa.array(texts, pa.large_string()).dictionary_encode()
    return encoded.dictionary.to_pylist(), encoded.indices.to_numpy()


class _PageBatch:
    """A batch of pages as a single token sequence. A token is a tag or comment plus the text preceding it."""

    def __init__(self, pages: Sequence[str]):
        parts, page_starts = [], []
        for html in pages:
            page_starts.append(len(parts) // 2)
            parts += ["", _PAGE_START, *_MARKUP.split(html), _PAGE_END]
        self.page_starts = np.array(page_starts)

        texts, self.text_ids = _factorise(parts[::2])
        self.texts = [_decode_references(text) for text in texts]
        stripped = [text.strip() for text in self.texts]
        self.has_text = np.array([text != "" for text in texts])[self.text_ids]
        self.has_piece = np.array([text != "" for text in stripped])[self.text_ids]
        self.pieces = pa.array(stripped).take(self.text_ids[self.has_piece])

        raw_markup, self.markup_ids = _factorise(parts[1::2])
        self.markup = [_parse_markup(text) for text in raw_markup]
        _, tag_ids = _factorise([markup.tag for markup in self.markup])
        self.parents, ends = _match_tags(
            self._per_token("nesting") * (tag_ids[self.markup_ids] + 1)
        )
        self.is_element = self._per_token("is_element")
        self.starts = np.flatnonzero(self.is_element)
        self.ends = ends[self.starts]

    def only(self, filters: Sequence[list[str]]) -> _PageBatch:
        """Keep the elements that match any filter, or all elements if there are no filters.

        Each filter is a tag name ('' for any tag) followed by the required classes.
        """

        def matches_any_filter(markup: _MarkupToken) -> bool:
            required_classes = (
                step[1:]
                for step in filters
                if not step[0] or step[0].lower() == markup.tag
            )
            return markup.is_element and any(
                map(set(markup.classes).issuperset, required_classes)
            )

        if filters:
            self.is_element = np.array(list(map(matches_any_filter, self.markup)))[
                self.markup_ids
            ]
            mask = self.is_element[self.starts]
            self.starts, self.ends = self.starts[mask], self.ends[mask]
        return self

    def columns(self, struct: pa.StructType) -> list[pa.Array]:
        """Build the `elements` and `pieces` columns, with one list per page."""
        starts, ends = self.starts, self.ends
        roots = self.page_starts[np.searchsorted(self.page_starts, starts) - 1]
        cum_elements = np.cumsum(self.is_element)
        cum_pieces = np.cumsum(self.has_piece)
        field_builders = {
            "tag": lambda: self._per_element("tag"),
            "classes": lambda: self._per_element("classes"),
            "attributes": lambda: self._per_element("attributes"),
            "element_no": lambda: cum_elements[starts] - cum_elements[roots],
            "descendants": lambda: cum_elements[ends] - cum_elements[starts],
            "parent_no": lambda: np.ma.masked_equal(
                cum_elements[self.parents[starts]] - cum_elements[roots], 0
            ),
            "depth": lambda: np.arange(len(starts))
            - np.searchsorted(np.sort(ends), starts),
            "first_piece": lambda: cum_pieces[starts] - cum_pieces[roots] + 1,
            "piece_count": lambda: cum_pieces[ends] - cum_pieces[starts],
            "own_text": self._own_texts,
            "sole_text": self._sole_texts,
            "selectors": self._selectors,
            "wraps": self._wraps,
            "leaf_text": lambda: self._leaf_texts(cum_pieces[starts], cum_pieces[ends]),
        }
        fields = [
            pa.array(field_builders[field.name](), field.type) for field in struct
        ]
        page_bounds = np.append(self.page_starts, -1)
        return [
            pa.ListArray.from_arrays(
                cum_elements[page_bounds],
                pa.StructArray.from_arrays(fields, type=struct),
            ),
            pa.ListArray.from_arrays(cum_pieces[page_bounds], self.pieces),
        ]

    def _per_token(self, name: str) -> np.ndarray:
        return np.array([getattr(markup, name) for markup in self.markup])[
            self.markup_ids
        ]

    def _per_element(self, name: str) -> pa.Array:
        values = pa.array(
            [getattr(markup, name) for markup in self.markup], ELEMENT_FIELDS[name]
        )
        return values.take(self.markup_ids[self.starts])

    def _selectors(self) -> pa.Array:
        count = len(self.markup)
        element_ids = self.markup_ids[self.starts].astype(np.int64)
        has_class = np.array([bool(markup.classes) for markup in self.markup])[
            element_ids
        ]
        parent_ids = np.where(has_class, 0, self.markup_ids[self.parents[self.starts]])
        keys, key_ids = np.unique(element_ids * count + parent_ids, return_inverse=True)
        values = [
            _candidate_selectors(self.markup[key // count], self.markup[key % count])
            for key in keys.tolist()
        ]
        return pa.array(values, DERIVED_FIELDS["selectors"]).take(key_ids)

    def _wraps(self) -> np.ndarray:
        return (
            np.bincount(self.parents[self.has_piece], minlength=len(self.parents))[
                self.starts
            ]
            == 0
        )

    def _leaf_texts(self, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
        counts = np.where(self._wraps() & (ends - starts != 1), 0, ends - starts)
        offsets = np.append(0, np.cumsum(counts))
        pieces = self.pieces.take(
            np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], counts)
        )
        return pc.binary_join(
            pa.ListArray.from_arrays(offsets, pieces, mask=pa.array(counts == 0)), ""
        )

    def _own_texts(self) -> pa.Array:
        parents = self.parents[self.has_piece]
        offsets = np.append(
            0, np.cumsum(np.bincount(parents, minlength=len(self.parents)))
        )
        pieces_by_parent = pa.ListArray.from_arrays(
            offsets, self.pieces.take(np.argsort(parents, kind="stable"))
        )
        return pc.binary_join(pieces_by_parent.take(self.starts), "")

    def _sole_texts(self) -> pa.Array:
        """Return each element's text if it and all its descendants have exactly one child, otherwise null."""
        nodes_per_token = (
            self.has_text.astype(int) + self.is_element + self._per_token("is_comment")
        )
        child_counts = np.bincount(
            self.parents, nodes_per_token, minlength=len(self.parents)
        )
        cum_chain_breaks = np.cumsum(self.is_element & (child_counts != 1))
        cum_texts = np.cumsum(self.has_text)
        is_chain = cum_chain_breaks[self.ends] == cum_chain_breaks[self.starts - 1]
        contains_text = cum_texts[self.ends] > cum_texts[self.starts]
        text_indices = pa.array(
            cum_texts[self.starts], mask=~(is_chain & contains_text)
        )
        return pa.array(self.texts).take(
            pa.array(self.text_ids[self.has_text]).take(text_indices)
        )
