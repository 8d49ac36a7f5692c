from random import Random

from moundwork.llm import queries
from moundwork.llm.line_dedup import deduplicate_lines
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    make_edge_case_documents_df,
    reference_line_dedup,
    read_document_texts,
)
from tests.support import assert_rows_equal

COLUMNS = ["doc_id", "text", "n_lines", "n_removed"]


def test_removes_later_duplicate_windows_and_merges_overlaps(spark):
    texts = [
        "a\nb\nc\nd",
        "x\n a \r\nb\n\nc\nd\n\ny",
        "a\nb\nz\nc\nd",
        "p\nq\nr\n-\np\nq\nr",
        "b\nc\nd",
        "a\nb",
    ]
    assert_rows_equal(
        deduplicate_lines(documents(spark, texts)).select("doc_id", "text", "removed"),
        [
            (0, "a\nb\nc\nd", []),
            (1, "x\n\ny", [(1, 6)]),
            (2, "a\nb\nz\nc\nd", []),
            (3, "p\nq\nr\n-", [(4, 7)]),
            (4, "", [(0, 3)]),
            (5, "a\nb", []),
        ],
    )


def test_handles_edge_cases_and_empty_input(spark):
    assert_rows_equal(
        deduplicate_lines(make_edge_case_documents_df(spark)).select(COLUMNS),
        reference_line_dedup(EDGE_CASE_TEXTS),
    )
    assert_rows_equal(deduplicate_lines(documents(spark, [])), [])


def test_query_matches_reference(spark, data_dir):
    assert_rows_equal(
        queries.deduplicated_lines(spark, data_dir),
        reference_line_dedup(read_document_texts(data_dir)),
    )
