"""Scan a corpus for license notices.

A template's word bigrams are used as seeds. Only text windows with enough seed hits are aligned with the template, so
the scan takes one pass over the words, and incidental matches scattered across a long text never add up to a notice.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moundwork.llm.arrays import mix64
from moundwork.llm.frames import prepare_for_arrow_udf, make_text_udf
from moundwork.llm.licenses.alignment import align
from moundwork.llm.licenses.templates import TEMPLATES, Template
from moundwork.llm.words import NON_ALPHANUMERIC, TokenisedTexts, byte_mask

# Maximum length of a notice relative to its template, allowing for names, years and list numbers.
_MAX_SPAN_RATIO = 1.3
_UTF8_CONTINUATION = bytes(range(0x80, 0xC0))
_NOTICE_ARROW_TYPE = pa.struct(
    {
        "license": pa.string(),
        "coverage": pa.float64(),
        "start": pa.int64(),
        "end": pa.int64(),
    }
)
_NOTICES_SCHEMA = (
    "array<struct<license: string, coverage: double, start: long, end: long>>"
)


def scan_licenses(
    docs: DataFrame, templates: Sequence[Template] = TEMPLATES, coverage: float = 0.8
) -> DataFrame:
    """Return each row's doc_id, its `notices` in text order and their distinct `licenses`, sorted.

    Each notice has a license, a coverage (the fraction of template words aligned, at least `coverage`) and start and
    end offsets in code points, end exclusive. Matching ignores case and punctuation. Overlapping notices are resolved
    by most aligned words, then highest coverage, then template order.
    Null and empty texts produce empty arrays. Every input row is preserved, including duplicates and null ids.
    """
    notices = make_text_udf(_Scanner(templates, coverage).notices, _NOTICES_SCHEMA)(
        "text"
    )
    scanned = prepare_for_arrow_udf(docs.select("doc_id", "text")).select(
        "doc_id", notices.alias("notices")
    )
    return scanned.withColumn(
        "licenses", F.sort_array(F.array_distinct(F.col("notices.license")))
    )


class _Match(NamedTuple):
    aligned: int
    coverage: float
    license: str
    first_word: int
    last_word: int


def _bigram_hashes(hashes: np.ndarray) -> np.ndarray:
    return mix64(hashes[:-1]) + hashes[1:]


class _CompiledTemplate:
    """A template's word hashes, seeds and match thresholds."""

    def __init__(self, template: Template, coverage: float):
        words, keywords = (
            TokenisedTexts(pa.array([text]), NON_ALPHANUMERIC).hashes()
            for text in template[1:]
        )
        if len(words) < 2:
            raise ValueError(
                f"A template of {template.license} has fewer than two words."
            )
        self.license = template.license
        self.words = words.tolist()
        self.keys = set(keywords.tolist())
        self.seeds = _bigram_hashes(words)
        self.least_aligned = math.ceil(coverage * len(words) - 1e-9)
        self.longest = math.ceil(_MAX_SPAN_RATIO * len(words))
        # Each deleted or inserted word breaks at most one bigram of aligned words.
        max_edits = len(words) + self.longest - 2 * self.least_aligned
        self.least_seeds = max(1, self.least_aligned - 1 - max_edits)

    def matches(
        self, words: TokenisedTexts, hashes: np.ndarray, seed_positions: np.ndarray
    ) -> Iterator[_Match]:
        """Yield matches by aligning each window that has enough seed hits, resuming after the end of each match."""
        seed_counts = np.searchsorted(
            seed_positions, seed_positions + self.longest
        ) - np.arange(len(seed_positions))
        lookback = len(self.words) - self.least_aligned
        next_start = 0
        for position in seed_positions[seed_counts >= self.least_seeds].tolist():
            if position < next_start:
                continue
            text_index = np.searchsorted(words.bounds, position, "right") - 1
            start = max(position - lookback, words.bounds[text_index], next_start)
            pairs = align(
                hashes[
                    start : min(position + self.longest, words.bounds[text_index + 1])
                ].tolist(),
                self.words,
            )
            if len(pairs) >= self.least_aligned and self.keys <= {
                self.words[i] for _, i in pairs
            }:
                next_start = start + pairs[-1][0] + 1
                yield _Match(
                    len(pairs),
                    len(pairs) / len(self.words),
                    self.license,
                    start + pairs[0][0],
                    next_start - 1,
                )


class _Scanner:
    def __init__(self, templates: Sequence[Template], coverage: float):
        self._patterns = [
            _CompiledTemplate(template, coverage) for template in templates
        ]
        self._seeds = np.unique(
            np.concatenate([pattern.seeds for pattern in self._patterns])
        )
        self._owns_seed = [
            np.isin(self._seeds, pattern.seeds) for pattern in self._patterns
        ]

    def notices(self, texts: pa.Array) -> pa.Array:
        words = TokenisedTexts(texts, NON_ALPHANUMERIC)
        continuations = np.flatnonzero(byte_mask(words.data, _UTF8_CONTINUATION))
        notices_by_text: list[list[tuple]] = [[] for _ in range(len(texts))]
        for match in sorted(
            self._best_matches(words), key=lambda match: match.first_word
        ):
            text_index = np.searchsorted(words.bounds, match.first_word, "right") - 1
            byte_offsets = np.array(
                [
                    words.text_bounds[text_index],
                    words.starts[match.first_word],
                    words.ends[match.last_word],
                ]
            )
            text_start, start, end = (
                byte_offsets - np.searchsorted(continuations, byte_offsets)
            ).tolist()
            notices_by_text[text_index].append(
                (match.license, match.coverage, start - text_start, end - text_start)
            )
        return pa.array(notices_by_text, pa.list_(_NOTICE_ARROW_TYPE))

    def _best_matches(self, words: TokenisedTexts) -> Iterator[_Match]:
        hashes = words.hashes()
        seed_ids = (
            pc.index_in(_bigram_hashes(hashes), pa.array(self._seeds))
            .fill_null(-1)
            .to_numpy()
        )
        seed_positions = np.flatnonzero(seed_ids >= 0)
        matches = [
            match
            for pattern, seed_mask in zip(self._patterns, self._owns_seed)
            for match in pattern.matches(
                words, hashes, seed_positions[seed_mask[seed_ids[seed_positions]]]
            )
        ]
        is_covered = np.zeros(len(hashes), bool)
        for match in sorted(
            matches, key=lambda match: (-match.aligned, -match.coverage)
        ):
            span_mask = is_covered[match.first_word : match.last_word + 1]
            if not span_mask.any():
                span_mask[:] = True
                yield match
