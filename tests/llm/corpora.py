"""Small synthetic test corpora and pure-Python reference implementations of the operators."""

from __future__ import annotations

import hashlib
import re
from collections import Counter, defaultdict
from collections.abc import Iterable, Sequence
from itertools import combinations
from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import read_table_rows

TextsById = dict[int, str | None]

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "count row label spans start end bucket tile size score kept component term shard original stays draw unwanted "
    "high low number name before family kind statistics notices cells digest copies"
).split()


def generate_text(seed: int, n_words: int, vocabulary: int = 5_000) -> str:
    rng = Random(seed)
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(n_words))


def replace_random_words(text: str, seed: int, n_edits: int) -> str:
    """Replace `n_edits` randomly chosen words in the text with new ones."""
    words = text.split()
    for index in Random(seed).sample(range(len(words)), n_edits):
        words[index] = f"edit{seed}x{index}"
    return " ".join(words)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: F.lit("extra") for name in CONFLICTING_COLUMN_NAMES})


def documents(
    spark: SparkSession, texts: TextsById | Sequence[str | None]
) -> DataFrame:
    rows = list(texts.items() if isinstance(texts, dict) else enumerate(texts))
    return with_conflicting_columns(
        spark.createDataFrame(rows, "doc_id long, text string").coalesce(3)
    )


LONG_TEXT = "\n".join(generate_text(seed, 30) for seed in range(1_000, 7_000))
# The text per ID that document comparison operators must resolve from `make_edge_case_documents_df`.
EDGE_CASE_TEXTS: TextsById = {
    -5: None,
    1: "",
    2: " \n\t",
    3: LONG_TEXT,
    4: LONG_TEXT,
    5: "twice",
    6: "b wins",
    2**40: "é😀\0",
}


def make_edge_case_documents_df(spark: SparkSession) -> DataFrame:
    """Build documents with null, blank and very long texts, a duplicate row, a duplicate ID, a null ID and conflicting columns."""
    rows = [
        *EDGE_CASE_TEXTS.items(),
        (5, "twice"),
        (6, "a loses"),
        (6, None),
        (None, "no id"),
    ]
    return with_conflicting_columns(
        spark.createDataFrame(rows, "doc_id long, text string").coalesce(3)
    )


def read_document_texts(data_dir: str) -> TextsById:
    return {
        row["doc_id"]: row["text"] for row in read_table_rows(data_dir, "documents")
    }


def sha256(value: str | bytes) -> str:
    return hashlib.sha256(
        value.encode() if isinstance(value, str) else value
    ).hexdigest()


def reference_connected_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    parent = {node: node for node in nodes}

    def find_root(node: int) -> int:
        while parent[node] != node:
            node = parent[node]
        return node

    for edge in edges:
        min_root, max_root = sorted(map(find_root, edge))
        parent[max_root] = min_root
    return {node: find_root(node) for node in parent}


def reference_line_dedup(texts: TextsById) -> list[tuple]:
    seen, rows = set(), []
    for doc_id, text in sorted(texts.items()):
        lines, removed_indices = text.split("\n") if text else [], set()
        non_blank_lines = [
            (index, line.strip(" \t\v\f\r"))
            for index, line in enumerate(lines)
            if line.strip(" \t\v\f\r")
        ]
        for window in zip(non_blank_lines, non_blank_lines[1:], non_blank_lines[2:]):
            indices, content = zip(*window)
            if content in seen:
                removed_indices.update(range(indices[0], indices[-1] + 1))
            seen.add(content)
        deduplicated_text = (
            "\n".join(
                line for index, line in enumerate(lines) if index not in removed_indices
            )
            if text
            else text
        )
        rows.append((doc_id, deduplicated_text, len(lines), len(removed_indices)))
    return rows


def reference_substring_dedup(texts: TextsById, length: int) -> list[tuple]:
    encoded = {doc_id: (text or "").encode() for doc_id, text in texts.items()}
    counts = Counter(
        data[start : start + length]
        for data in encoded.values()
        for start in range(len(data) - length + 1)
    )
    rows = []
    for doc_id, data in encoded.items():
        duplicate_mask = bytearray(len(data))
        for start in range(len(data) - length + 1):
            if counts[data[start : start + length]] > 1:
                duplicate_mask[start : start + length] = b"\1" * length
        spans = [match.span() for match in re.finditer(b"\1+", duplicate_mask)]
        rows.append(
            (
                doc_id,
                len(data),
                sum(duplicate_mask),
                spans,
                bytes(
                    byte
                    for byte, is_duplicate in zip(data, duplicate_mask)
                    if not is_duplicate
                ),
            )
        )
    return rows


def reference_tokenize(text: str | None) -> list[str]:
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )


def reference_contamination(texts: TextsById, items: Iterable[tuple]) -> list[tuple]:
    """Return (doc_id, n_words, n_hit, item_ids, contaminated) for each document, based on 13-gram overlap."""
    item_ids_by_ngram = defaultdict(set)
    for item_id, text in items:
        words = reference_tokenize(text)
        for start in range(max(len(words) - 12, 1) if words else 0):
            item_ids_by_ngram[tuple(words[start : start + 13])].add(item_id)
    rows = []
    ngram_lengths = set(map(len, item_ids_by_ngram))
    for doc_id, text in texts.items():
        words = reference_tokenize(text)
        matched_positions = set()
        matched_item_ids = set()
        for length in ngram_lengths:
            for start in range(len(words) - length + 1):
                if (ngram := tuple(words[start : start + length])) in item_ids_by_ngram:
                    matched_positions.update(range(start, start + length))
                    matched_item_ids |= item_ids_by_ngram[ngram]
        rows.append(
            (
                doc_id,
                len(words),
                len(matched_positions),
                sorted(matched_item_ids - {None}),
                bool(matched_positions) and 20 * len(matched_positions) >= len(words),
            )
        )
    return rows


def reference_near_dedup(texts: TextsById, shingle_size: int) -> list[tuple]:
    shingles = {}
    for doc_id, text in texts.items():
        words = (text or "").encode().lower().split()
        shingles[doc_id] = {
            b" ".join(words[start : start + shingle_size])
            for start in range(max(len(words) - shingle_size + 1, 1))
            if words
        }

    def is_near_duplicate(left: set, right: set) -> bool:
        min_size, max_size = sorted((len(left), len(right)))
        return (
            min_size > 0
            and 5 * min_size >= 4 * max_size
            and 9 * len(left & right) >= 4 * (min_size + max_size)
        )

    component_ids = reference_connected_components(
        shingles,
        (
            pair
            for pair in combinations(shingles, 2)
            if is_near_duplicate(*map(shingles.get, pair))
        ),
    )
    return [
        (
            doc_id,
            len(shingles[doc_id]),
            component_ids[doc_id],
            component_ids[doc_id] == doc_id,
        )
        for doc_id in shingles
    ]
