"""Tests for the toxicity and quality classifiers. The abusive and low-quality texts in this file are synthetic."""

import zlib
from random import Random

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from moundwork.llm import queries
from moundwork.llm.quality import STATISTICS, document_statistics, train_quality_model
from moundwork.llm.toxicity.classifier import train_toxicity_model
from moundwork.llm.toxicity.label_model import fit_label_model
from moundwork.llm.toxicity.voters import LEXICONS, PATTERNS, LabellingFunctions
from tests.llm.corpora import (
    LONG_TEXT,
    documents,
    make_edge_case_documents_df,
    generate_text,
)
from tests.support import assert_rows_equal, read_table_rows

QUERIES = {
    "toxic": (queries.toxicity_scores, 0.3),
    "quality": (queries.quality_scores, 0.7),
}
EDGE_CASE_LABELS = [
    (None, 1),
    (1, None),
    (2, 7),
    (3, 0),
    (3, 0),
    (5, 0),
    (5, 1),
    (99, 1),
]


def labels(spark, rows):
    return spark.createDataFrame(list(rows), "doc_id long, label int")


def is_held_out(doc_id):
    return zlib.crc32(str(doc_id).encode()) % 4 == 2


def test_labelling_functions_match_their_lexicons_and_patterns():
    labelling_functions = LabellingFunctions(LEXICONS, PATTERNS)
    texts = [
        "“IDIOTS”, morons!",
        f"stupid stupid {generate_text(1, 500)}",
        "Shut up, sh*t, drop dead",
        "a clownfish",
        None,
    ]
    vote_masks = labelling_functions.ballots(pa.array(texts))
    assert [
        [name for bit, name in enumerate(labelling_functions.names) if mask >> bit & 1]
        for mask in vote_masks
    ] == [
        ["name_calling_lenient", "name_calling_strict"],
        ["contempt_lenient"],
        ["personal_attack", "threat", "masked_profanity"],
        [],
        [],
    ]


def test_label_model_recovers_accuracies_and_correlation_without_labels():
    rng = np.random.default_rng(0)
    true_labels = rng.random(50_000) < 0.2
    vote_rates = np.where(
        true_labels[:, None], [0.8, 0.7, 0.9, 0.6, 0.5], [0.02, 0.05, 0.1, 0.01, 0.2]
    )
    votes = rng.random(vote_rates.shape) < vote_rates
    votes = np.column_stack(
        [votes, votes[:, 4] ^ (rng.random(len(true_labels)) < 0.02)]
    )
    vote_masks, counts = np.unique(votes @ (1 << np.arange(6)), return_counts=True)
    model = fit_label_model(
        vote_masks, counts, np.full(len(vote_masks), np.nan), voters=6
    )
    assert model.prior == pytest.approx(0.2, abs=0.01)
    assert model.accuracies == pytest.approx(
        [true_labels[column].mean() for column in votes.T], abs=0.03
    )
    assert model.parents[5] == 4 or model.parents[4] == 5
    correlated_posterior, independent_posterior = model.posterior(
        np.array([0b110000, 0b000011])
    )
    assert (
        correlated_posterior < 0.05
        and independent_posterior < 0.9 < 2 * independent_posterior
    )


def test_classifier_learns_out_of_lexicon_abuse_from_unlabelled_text(spark):
    rng = Random(0)
    known_terms = ["blarg", "snerk", "grolt"]
    clean = [generate_text(seed, 80) for seed in range(300)]
    labelled = [
        f"{generate_text(seed, 80)} {' '.join(rng.sample(known_terms, 2))}"
        for seed in range(300, 320)
    ]
    unlabelled = [
        " ".join(
            [generate_text(seed, 300), *rng.sample(known_terms, 2), *["zwimp"] * 5]
        )
        for seed in range(320, 380)
    ]
    labels_df = labels(
        spark, ((doc_id, int(doc_id >= 300)) for doc_id in range(200, 320))
    )
    model = train_toxicity_model(
        documents(spark, clean + labelled + unlabelled), labels_df
    )
    unseen_texts = pa.array(
        ["zwimp and zwimps", LONG_TEXT + " blarg snerk" * 2_000, LONG_TEXT, "", None]
    )
    assert model.voters.ballots(unseen_texts)[0] == 0
    assert (model.probability(unseen_texts) > 0.5).tolist() == [
        True,
        True,
        False,
        False,
        False,
    ]


@pytest.mark.parametrize("given", [EDGE_CASE_LABELS, []])
def test_scores_all_edge_case_rows(spark, given):
    docs = make_edge_case_documents_df(spark)
    statistics = document_statistics(docs)
    toxicity_scores = docs.select(
        train_toxicity_model(docs, labels(spark, given)).score()
    ).collect()
    quality_scores = statistics.select(
        train_quality_model(statistics, labels(spark, given)).score()
    ).collect()
    assert len(toxicity_scores) == len(quality_scores) == docs.count()
    # No labelling function matches, so each score is close to the fraction of toxic labels.
    assert all(
        score == pytest.approx(0.5 if given else 0, abs=0.15)
        for (score,) in toxicity_scores
    )
    assert all(
        0 <= score <= 1 if given else score == 0.5 for (score,) in quality_scores
    )


def test_handles_empty_tables_and_invalid_utf8(spark):
    docs = documents(spark, [])
    labels_df = labels(spark, EDGE_CASE_LABELS)
    model = train_toxicity_model(docs, labels_df)
    statistics = document_statistics(docs)
    assert docs.select(model.score()).collect() == []
    assert (
        statistics.select(train_quality_model(statistics, labels_df).score()).collect()
        == []
    )
    assert (
        spark.range(1)
        .select(model.score(F.unhex(F.lit("61C3")).cast("string")))
        .first()[0]
        < 0.3
    )


def test_qda_matches_reference_formula_and_separates_concentric_classes(spark):
    rng = np.random.default_rng(1)
    n_features = len(STATISTICS)
    class_samples = [
        rng.normal(0, 3, (150, n_features)),
        rng.normal(0, 0.7, (450, n_features)),
    ]
    features = np.concatenate(class_samples)
    true_labels = np.repeat([0, 1], [150, 450])
    statistics = spark.createDataFrame(
        list(enumerate(features.tolist())), "doc_id long, statistics array<double>"
    )
    model = train_quality_model(
        statistics,
        labels(spark, enumerate(true_labels.tolist())),
        pooling=0.2,
        shrinkage=0.3,
    )

    class_covariances = [np.cov(samples.T, bias=True) for samples in class_samples]
    joint_likelihoods = []
    for samples, covariance in zip(class_samples, class_covariances):
        covariance = 0.8 * covariance + 0.2 * (
            0.25 * class_covariances[0] + 0.75 * class_covariances[1]
        )
        covariance = 0.7 * covariance + np.diag(0.3 * np.diag(covariance) + 1e-4)
        centred = features - samples.mean(axis=0)
        squared_distances = np.einsum(
            "ni,ij,nj->n", centred, np.linalg.inv(covariance), centred
        )
        joint_likelihoods.append(
            (len(samples) + 1)
            * np.exp(-squared_distances / 2)
            / np.sqrt(np.linalg.det(covariance))
        )
    scores = np.array(
        [
            score
            for _, score in sorted(statistics.select("doc_id", model.score()).collect())
        ]
    )
    assert scores == pytest.approx(
        joint_likelihoods[1] / sum(joint_likelihoods), abs=1e-9
    )
    assert ((scores > 0.5) == true_labels).mean() > 0.98


@pytest.mark.parametrize("column", QUERIES)
def test_held_out_accuracy(spark, data_root, column):
    (query, threshold), data_dir = QUERIES[column], str(data_root / "sf0.1")
    labels_by_id = {row["doc_id"]: row for row in read_table_rows(data_dir, "labels")}
    rows = query(spark, data_dir).collect()
    assert all(
        row.held_out == is_held_out(row.doc_id)
        and row.predicted == (row.score >= threshold)
        for row in rows
    )
    held_out_pairs = [
        (row.predicted, labels_by_id[row.doc_id])
        for row in rows
        if row.held_out and row.doc_id in labels_by_id
    ]
    assert (
        np.mean(
            [predicted == label_row[column] for predicted, label_row in held_out_pairs]
        )
        > 0.99
    )
    # Some low-quality documents are labelled toxic but no longer contain abusive words, so exclude them from recall.
    recall_pairs = [
        (predicted, label_row[column])
        for predicted, label_row in held_out_pairs
        if label_row["quality"] or not label_row["toxic"]
    ]
    for label in (0, 1):
        assert (
            np.mean(
                [
                    predicted == label
                    for predicted, true_label in recall_pairs
                    if true_label == label
                ]
            )
            > 0.98
        )


@pytest.mark.parametrize("column", QUERIES)
def test_held_out_labels_and_metadata_do_not_affect_scores(
    spark, small_data, tmp_path, column
):
    original_labels = read_table_rows(small_data, "labels")
    flipped_labels = [
        {**row, column: 1 - row[column]} if is_held_out(row["doc_id"]) else row
        for row in original_labels
    ]
    pq.write_table(pa.Table.from_pylist(flipped_labels), tmp_path / "labels.parquet")
    docs_without_metadata = pq.read_table(
        f"{small_data}/documents.parquet", columns=["doc_id", "text"]
    )
    pq.write_table(docs_without_metadata, tmp_path / "documents.parquet")
    query, _ = QUERIES[column]
    assert_rows_equal(
        query(spark, str(tmp_path)), query(spark, small_data), tolerance=1e-6
    )
