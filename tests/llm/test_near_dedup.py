from moundwork.llm import queries
from moundwork.llm.near_dedup import find_near_duplicates
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    make_edge_case_documents_df,
    reference_near_dedup,
    generate_text,
    read_document_texts,
)
from tests.support import assert_rows_equal, fail_first_task_attempts


def test_jaccard_threshold_is_inclusive_and_clustering_is_transitive(spark):
    words = generate_text(1, 104, vocabulary=10**9).split()
    texts = [" ".join(words[:count]) for count in (104, 84, 68, 55)] + [
        "Few  WORDS",
        "few\twords",
        "few",
        "É",
        "é",
    ]
    result_df = find_near_duplicates(documents(spark, texts)).select(
        "doc_id", "n_shingles", "component_id"
    )
    expected_prefix_rows = [(0, 100, 0), (1, 80, 0), (2, 64, 0), (3, 51, 3)]
    assert_rows_equal(
        result_df,
        [*expected_prefix_rows, (4, 1, 4), (5, 1, 4), (6, 1, 6), (7, 1, 7), (8, 1, 8)],
    )


def test_handles_edge_cases_task_retries_and_empty_input(spark):
    assert_rows_equal(
        find_near_duplicates(
            fail_first_task_attempts(make_edge_case_documents_df(spark))
        ),
        reference_near_dedup(EDGE_CASE_TEXTS, 5),
    )
    assert_rows_equal(find_near_duplicates(documents(spark, [])), [])


def test_query_matches_brute_force_reference(spark, data_dir):
    assert_rows_equal(
        queries.near_duplicate_documents(spark, data_dir),
        reference_near_dedup(read_document_texts(data_dir), 4),
    )
