from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from moundwork.sources.scratch import materialise
from tests.llm import corpora
from tests.support import assert_rows_equal, read_table_rows


def texts_of(frame):
    return dict(frame.select("doc_id", "text").collect())


def test_each_stage_processes_previous_stage_output(spark, medium_data):
    stage_dfs = [spark.read.parquet(f"{medium_data}/documents.parquet")]
    for _, stage in corpus_pipeline.STAGES:
        stage_dfs.append(materialise(stage(spark, stage_dfs[-1], medium_data)))
    assert all(df.dtypes == stage_dfs[0].dtypes for df in stage_dfs[:-1])
    assert stage_dfs[2].filter(F.length("text") != F.col("n_chars")).isEmpty()
    raw, non_toxic, line_deduped, near_deduped, decontaminated = map(
        texts_of, stage_dfs[:-1]
    )
    assert (
        len(raw)
        > len(non_toxic)
        > len(line_deduped)
        > len(near_deduped)
        > len(decontaminated)
    )

    outcomes = Counter(
        (row["toxic"], row["doc_id"] in non_toxic)
        for row in read_table_rows(medium_data, "labels")
    )
    assert (
        outcomes[1, True] <= 0.05 * outcomes[1, False]
        and outcomes[0, False] <= 0.01 * outcomes[0, True]
    )
    assert line_deduped == {
        doc_id: text
        for doc_id, text, *_ in corpora.reference_line_dedup(non_toxic)
        if text.strip()
    }
    assert near_deduped == {
        doc_id: line_deduped[doc_id]
        for doc_id, *_, is_canonical in corpora.reference_near_dedup(line_deduped, 5)
        if is_canonical
    }
    benchmark_items = [
        (row["item_id"], row["text"])
        for row in read_table_rows(medium_data, "benchmark")
    ]
    assert decontaminated == {
        doc_id: near_deduped[doc_id]
        for doc_id, *_, is_contaminated in corpora.reference_contamination(
            near_deduped, benchmark_items
        )
        if not is_contaminated
    }

    segments = stage_dfs[-1].collect()
    for segment in segments:
        assert (
            segment.text.split()
            == decontaminated[segment.doc_id].split()[segment.first_word :][
                : segment.n_words
            ]
        )
    total_words = sum(len(text.split()) for text in decontaminated.values())
    assert sum(segment.n_words for segment in segments) == pytest.approx(
        total_words, abs=10
    )
    assert_rows_equal(corpus_pipeline.run(spark, medium_data), segments)


@pytest.mark.parametrize(
    "name, kept",
    [
        ("toxicity", [-5, 1, 2, 3, 4, 5, 5, 6, 6, 6, 2**40, None]),
        ("line_dedup", [-5, 1, 2, 3, 5, 6, 2**40]),
        ("minhash_near_dedup", [-5, 1, 2, 3, 5, 6, 2**40]),
        ("benchmark_decontamination", [-5, 1, 2, 3, 4, 5, 6, 2**40]),
    ],
)
def test_filters_handle_edge_cases_and_empty_input(spark, small_data, name, kept):
    stage = dict(corpus_pipeline.STAGES)[name]
    docs_df = corpora.make_edge_case_documents_df(spark).withColumn(
        "n_chars", F.lit(None).cast("long")
    )
    result_df = stage(spark, docs_df, small_data)
    assert result_df.dtypes == docs_df.dtypes and Counter(
        row.doc_id for row in result_df.collect()
    ) == Counter(kept)
    assert stage(spark, docs_df.limit(0), small_data).isEmpty()


def test_mixing_handles_edge_cases_and_empty_input(spark, small_data):
    docs_df = corpora.make_edge_case_documents_df(spark).withColumn(
        "source", F.lit(None).cast("string")
    )
    word_counts = Counter(
        word
        for row in corpus_pipeline.mix(spark, docs_df, small_data).collect()
        for word in row.text.split()
    )
    assert word_counts == Counter(
        word
        for text in corpora.EDGE_CASE_TEXTS.values()
        for word in (text or "").split()
    )
    assert corpus_pipeline.mix(spark, docs_df.limit(0), small_data).isEmpty()
