from collections import Counter
from random import Random

import numpy as np
import pytest

from moundwork.llm import queries
from moundwork.llm.substring_dedup import remove_repeated_substrings
from moundwork.llm.suffix_buckets import find_repeated_windows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    make_edge_case_documents_df,
    reference_substring_dedup,
    generate_text,
    sha256,
    read_document_texts,
)
from tests.support import assert_rows_equal


@pytest.mark.parametrize("length", [16, 17, 23, 24, 45, 100])
def test_find_repeated_windows_matches_brute_force(length):
    rng = Random(length)
    base = rng.randbytes(3 * length)
    segments = []
    anchors = []
    for _ in range(40):
        variant = bytearray(base)
        start = rng.randrange(length)
        for _ in range(12):
            variant[rng.randrange(len(base))] = rng.choice([0, 1])
        segments.append(bytes(variant[start : start + length + rng.randrange(length)]))
        anchors.append(length - start)
    groups = np.arange(len(segments)) % 2
    windows = {
        (i, offset): (groups[i], segment[offset : offset + length])
        for i, segment in enumerate(segments)
        for offset in range(len(segment) - length + 1)
    }
    counts = Counter(windows.values())
    actual = list(
        zip(*find_repeated_windows(segments, groups, np.array(anchors), length))
    )
    assert actual == [
        position for position, window in windows.items() if counts[window] > 1
    ]


def test_repeats_must_meet_minimum_length_without_crossing_documents(spark):
    exact_length = generate_text(1, 200)[:400]
    too_short = generate_text(2, 200)[:399]
    split_text = generate_text(3, 200)[:500]
    texts = [
        f"<{exact_length}>",
        f"[{exact_length}]",
        f"<{too_short}>",
        f"[{too_short}]",
        split_text[:250],
        split_text[250:],
        split_text,
        "z" * 401,
    ]
    result_df = remove_repeated_substrings(
        documents(spark, [*texts, "y" * 400])
    ).filter("n_removed > 0")
    expected = [
        (0, 402, 400, [(1, 401)], b"<>"),
        (1, 402, 400, [(1, 401)], b"[]"),
        (7, 401, 401, [(0, 401)], b""),
    ]
    assert_rows_equal(result_df, expected)


def test_handles_edge_cases_and_empty_input(spark):
    assert_rows_equal(
        remove_repeated_substrings(make_edge_case_documents_df(spark), length=50),
        reference_substring_dedup(EDGE_CASE_TEXTS, 50),
    )
    assert_rows_equal(remove_repeated_substrings(documents(spark, [])), [])


def test_query_matches_reference(spark, small_data):
    reference_rows = reference_substring_dedup(read_document_texts(small_data), 400)
    expected = [
        (*fields, len(spans), sha256(deduped_text))
        for *fields, spans, deduped_text in reference_rows
    ]
    assert_rows_equal(queries.repeated_substrings(spark, small_data), expected)
