from random import Random

import pytest

from moundwork.llm import queries
from moundwork.llm.decontamination import find_contamination
from moundwork.sources.scratch import materialise
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    make_edge_case_documents_df,
    reference_contamination,
    generate_text,
    sha256,
    read_document_texts,
)
from tests.support import assert_rows_equal, read_table_rows

COLUMNS = ["doc_id", "n_words", "n_hit", "item_ids", "contaminated"]


def make_benchmark_df(spark, items):
    return spark.createDataFrame(items, "item_id long, text string")


def find_minimal_phrase_spans(words, phrase, slop):
    def contains_phrase(start, end):
        remaining_words = iter(words[start:end])
        return all(term in remaining_words for term in phrase)

    return [
        (start, end)
        for start in range(len(words))
        for end in range(
            start + len(phrase), min(start + len(phrase) + slop, len(words)) + 1
        )
        if contains_phrase(start, end)
        and not contains_phrase(start + 1, end)
        and not contains_phrase(start, end - 1)
    ]


def test_applies_13_gram_and_five_percent_overlap_thresholds(spark):
    item_words = [f"q{index}" for index in range(20)]
    full_ngram = "-".join(item_words[2:15]).upper()
    partial_ngram = " ".join(item_words[:12])
    texts = [
        f"{full_ngram} {generate_text(1, 247)}",
        f"{full_ngram} {generate_text(1, 248)}",
        partial_ngram,
        " ".join(item_words[12:]),
        "a Short, item!",
    ]
    result_df = find_contamination(
        documents(spark, texts),
        make_benchmark_df(spark, [(7, " ".join(item_words)), (8, "short item")]),
    )
    expected = [
        (0, 260, 13, [7], True),
        (1, 261, 13, [7], False),
        (2, 12, 0, [], False),
        (3, 8, 0, [], False),
    ]
    assert_rows_equal(result_df.select(COLUMNS), [*expected, (4, 3, 2, [8], True)])


def test_handles_edge_case_rows_and_empty_tables(spark):
    items = [
        (1, None),
        (2, "..."),
        (None, "twice"),
        (3, generate_text(6_999, 30)),
        (3, generate_text(6_999, 30)),
        (3, "b wins"),
    ]
    result_df = find_contamination(
        make_edge_case_documents_df(spark), make_benchmark_df(spark, items)
    )
    assert_rows_equal(
        result_df.select(COLUMNS), reference_contamination(EDGE_CASE_TEXTS, items)
    )
    assert_rows_equal(
        find_contamination(documents(spark, []), make_benchmark_df(spark, items)), []
    )
    empty_benchmark_result_df = find_contamination(
        documents(spark, ["two words"]), make_benchmark_df(spark, [])
    )
    assert_rows_equal(empty_benchmark_result_df.select(COLUMNS), [(0, 2, 0, [], False)])


def test_query_matches_reference_implementation(spark, data_dir):
    items = [
        (row["item_id"], row["text"]) for row in read_table_rows(data_dir, "benchmark")
    ]
    expected = [
        (
            *leading_fields,
            len(item_ids),
            sha256(",".join(sorted(map(str, item_ids)))),
            contaminated,
        )
        for *leading_fields, item_ids, contaminated in reference_contamination(
            read_document_texts(data_dir), items
        )
    ]
    assert any(row[-1] for row in expected)
    assert_rows_equal(queries.benchmark_contamination(spark, data_dir), expected)
