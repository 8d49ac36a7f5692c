"""Line-level deduplication: remove line sequences seen earlier in the corpus, such as menus, footers and quotations."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moundwork.llm.frames import (
    total_span_length,
    join_metadata,
    merge_spans,
    deduplicate_by_id,
)
from moundwork.operators.frames import compute_once, alias_columns, repartition_if_small
from moundwork.operators.joins import lookup_join
from moundwork.sources.scratch import materialise, temporary_tables

_TRIM_CHARACTERS = " \t\v\f\r"
# Use two 64-bit hashes, since a single hash would collide across trillions of windows.
_WINDOW_KEY = ["high", "low"]


def deduplicate_lines(docs: DataFrame, window: int = 3) -> DataFrame:
    """Remove duplicate windows of consecutive lines, keeping the first occurrence by doc_id and then position.

    Texts are split on line feeds, and lines are trimmed for comparison. Blank lines are skipped when building windows
    and removed only if they fall inside a removed window. Windows overlap, may repeat within a document, and are all
    evaluated against the original input. Null texts and texts with fewer than `window` lines are unchanged.

    Returns one row per document: doc_id, text (deduplicated), n_lines (0 for an empty or null text), n_removed,
    removed (ranges of removed lines, zero-based, end exclusive) and original (the full input row).
    For duplicate ids, the row with the greatest text is used; rows with a null id are dropped.
    """
    if window < 1:
        raise ValueError("A window needs at least one line.")
    docs = deduplicate_by_id(docs)
    with temporary_tables() as persist:
        removed_spans = persist(
            merge_spans(
                _find_duplicate_windows(materialise(_hash_line_windows(docs, window)))
            )
        )

    joined = join_metadata(
        docs.select("doc_id", F.struct("*").alias("original")), removed_spans, "left"
    )
    text = F.col("original.text")
    spans = F.coalesce("spans", F.array())
    lines = F.split(text, "\n")
    retained_lines = F.filter(
        lines,
        lambda _, line_number: F.coalesce(F.get("stays", line_number), F.lit(True)),
    )
    columns = alias_columns(
        text=F.when(F.col("spans").isNull(), text).otherwise(
            F.array_join(retained_lines, "\n")
        ),
        n_lines=F.when(text != "", F.size(lines)).otherwise(0).cast("long"),
        n_removed=total_span_length(spans),
        removed=spans,
    )
    return compute_once(joined, stays=_outside_spans_mask(spans)).select(
        "doc_id", *columns, "original"
    )


def _hash_line_windows(docs: DataFrame, window: int) -> DataFrame:
    """Return one row per sliding window, with its doc_id, hashes and line range."""

    def hash_line(line: Column, line_number: Column) -> Column:
        hashes = {name: F.xxhash64(F.lit(name), line) for name in _WINDOW_KEY}
        return F.when(
            line != "", F.struct(*alias_columns(number=line_number, **hashes))
        )

    trimmed = F.transform(
        F.split("text", "\n"), lambda line: F.btrim(line, F.lit(_TRIM_CHARACTERS))
    )
    hashed = compute_once(
        repartition_if_small(docs.select("doc_id", "text")),
        lines=F.array_compact(F.transform(trimmed, hash_line)),
    )
    starts = F.when(
        F.size("lines") >= window, F.sequence(F.lit(0), F.size("lines") - window)
    )
    window_lines = [F.col("lines")[F.col("first") + offset] for offset in range(window)]
    hashes = {
        name: F.xxhash64(*(line[name] for line in window_lines)) for name in _WINDOW_KEY
    }
    exploded = hashed.select("doc_id", "lines", F.explode(starts).alias("first"))
    return exploded.select(
        "doc_id",
        *alias_columns(
            **hashes,
            start=window_lines[0]["number"],
            end=window_lines[-1]["number"] + 1,
        ),
    )


def _find_duplicate_windows(windows: DataFrame) -> DataFrame:
    position = F.struct("doc_id", "start")
    counts = windows.groupBy(*_WINDOW_KEY).agg(
        *alias_columns(earliest=F.min(position), occurrences=F.count("*"))
    )
    duplicates = counts.filter(F.col("occurrences") > 1)
    return lookup_join(windows, duplicates, _WINDOW_KEY).filter(
        position > F.col("earliest")
    )


def _outside_spans_mask(spans: Column) -> Column:
    """Build a boolean mask, up to the end of the last span, that is true for positions outside all spans."""

    def build_mask_segment(span: Column, index: Column) -> Column:
        gap = span["start"] - F.coalesce(F.get(spans, index - 1)["end"], F.lit(0))
        return F.concat(
            F.array_repeat(F.lit(True), gap),
            F.array_repeat(F.lit(False), span["end"] - span["start"]),
        )

    return F.flatten(F.transform(spans, build_mask_segment))
