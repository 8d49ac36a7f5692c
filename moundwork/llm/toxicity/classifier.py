"""A linear toxicity classifier trained on the label model's posteriors, so it can learn from unlabelled text."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moundwork.llm.arrays import to_numpy_columns, sigmoid
from moundwork.llm.frames import (
    binary_labels,
    bounded_sample,
    prepare_for_arrow_udf,
    make_text_udf,
)
from moundwork.llm.toxicity.label_model import LabelModel, fit_label_model
from moundwork.llm.toxicity.terms import Terms, TermTable, select_informative_terms
from moundwork.llm.toxicity.voters import (
    LEXICONS,
    PATTERNS,
    LabellingFunctions,
    mine_lexicons,
)
from moundwork.llm.words import WHITESPACE, TokenisedTexts
from moundwork.operators.frames import union_by_name
from moundwork.sources.scratch import materialise, temporary_tables

_COORDINATE_DESCENT_ITERATIONS = 30
_L1_PENALTY = 0.3
_L2_PENALTY = 0.1
# Term density is occurrences per 200 words, smoothed by adding 100 words to each text's length and capped at 3.
_DENSITY_WORDS = 200
_ADDED_WORDS = 100
_HIGHEST_DENSITY = 3
# Scale counts down so that regularisation favours density when both features fit equally well.
_COUNT_SCALE = 2 / 3
# Prior weights for terms in the supplied lexicons, so that they contribute even if absent from the sample.
_LEXICON_PRIOR = (2.0, 3.0)
_DEDUP_SHINGLE_WORDS = 5


@dataclass(frozen=True)
class ToxicityModel:
    """Per-term density and count weights, with the labelling functions and label model used to train them."""

    weights: dict[str, tuple[float, float]]
    intercept: float
    voters: LabellingFunctions
    label_model: LabelModel

    def probability(self, texts: pa.Array) -> np.ndarray:
        terms = Terms(texts)
        weights = np.reshape(list(self.weights.values()), (-1, 2))
        text_idx, term_idx, counts = terms.occurrences(list(self.weights))
        contributions = (
            weights[term_idx].T * _compute_features(counts, terms.word_counts[text_idx])
        ).sum(axis=0)
        return sigmoid(
            self.intercept + np.bincount(text_idx, contributions, len(texts))
        )

    def score(self, text: Column | str = "text") -> Column:
        """Return the probability that a text is toxic. Null and empty texts score like any text with no model terms."""
        return make_text_udf(lambda texts: pa.array(self.probability(texts)), "double")(
            F.make_valid_utf8(text)
        )


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    lexicons: Mapping[str, Sequence[str]] = LEXICONS,
    patterns: Mapping[str, str] = PATTERNS,
    sample_size: int = 15_000,
    max_terms: int = 2_000,
    seed: int = 0,
) -> ToxicityModel:
    """Train a toxicity model from `docs` and a small, possibly empty, set of `labels` (doc_id, label 0 or 1).

    1. Mine lexicons from the labelled documents. These and the supplied lexicons and patterns form the labelling
       functions.
    2. Apply the labelling functions to every document, and fit the label model to the counts of their vote patterns.
    3. Fit logistic regression on the `max_terms` most informative terms, using the known label as the target where
       there is one and the posterior otherwise.

    Steps 1 and 3 use a sample: at most `sample_size` labelled documents, plus as many from the whole corpus for step 3.
    Rows with a null id are used only in step 2. Null labels and labels of missing documents are ignored, and a
    document with conflicting labels is treated as toxic.
    """
    texts = docs.select("doc_id", F.make_valid_utf8("text").alias("text"))
    with temporary_tables():
        sample = prepare_for_arrow_udf(
            materialise(
                _build_training_sample(texts, binary_labels(labels), sample_size, seed)
            )
        )
        labelled = sample.filter(F.col("label").isNotNull())
        lfs = LabellingFunctions(
            {
                **lexicons,
                **mine_lexicons(select_informative_terms(labelled, max_terms)),
            },
            patterns,
        )

        vote_mask = make_text_udf(lambda chunk: pa.array(lfs.ballots(chunk)), "long")(
            "text"
        )
        votes = union_by_name([prepare_for_arrow_udf(texts), labelled]).select(
            vote_mask.alias("ballot"), "label"
        )
        vote_counts = (
            votes.groupBy("ballot", "label")
            .count()
            .toArrow()
            .sort_by("label")
            .sort_by("ballot")
        )
        label_model = fit_label_model(
            *to_numpy_columns(vote_counts, "ballot", "count", "label"), len(lfs.names)
        )

        posterior = make_text_udf(
            lambda chunk: pa.array(label_model.posterior(lfs.ballots(chunk))), "double"
        )
        lexicon_terms = sorted(
            {term for lexicon in lexicons.values() for term in lexicon}
        )
        relabelled = materialise(
            sample.withColumn("label", F.coalesce("label", posterior("text")))
        )
        table = select_informative_terms(relabelled, max_terms, lexicon_terms)
    weights, intercept = _fit_logistic(
        table, np.outer(np.isin(table.terms, lexicon_terms), _LEXICON_PRIOR)
    )
    nonzero_weights = {
        term: tuple(pair)
        for term, pair in zip(table.terms, weights.tolist())
        if any(pair)
    }
    return ToxicityModel(nonzero_weights, intercept, lfs, label_model)


def _build_training_sample(
    texts: DataFrame, labels: DataFrame, size: int, seed: int
) -> DataFrame:
    """Sample documents with any labels. Drop near-duplicates, which would make all their words look informative."""
    ids = union_by_name(
        bounded_sample(df, "doc_id", size, seed)
        for df in (labels, texts.select("doc_id"))
    )
    # Safe to broadcast: there are at most 2 * `size` ids.
    sampled = texts.join(
        F.broadcast(ids.groupBy("doc_id").agg(F.max("label").alias("label"))), "doc_id"
    )
    clusters = sampled.withColumn(
        "family", make_text_udf(_min_shingle_hash, "long")("text")
    ).groupBy("family")
    member = F.struct(
        F.col("label").isNotNull().alias("is_labelled"), "text", "label", "doc_id"
    )
    return clusters.agg(F.max(member).alias("member")).select(
        "member.doc_id", "member.text", "member.label"
    )


def _min_shingle_hash(texts: pa.Array) -> pa.Array:
    hashes, counts = TokenisedTexts(texts, WHITESPACE).shingles(_DEDUP_SHINGLE_WORDS)
    min_hashes = np.full(len(texts), np.iinfo(np.int64).max)
    np.minimum.at(
        min_hashes, np.repeat(np.arange(len(texts)), counts), hashes.view(np.int64)
    )
    return pa.array(min_hashes)


def _compute_features(counts: np.ndarray, word_counts: np.ndarray) -> np.ndarray:
    """Compute density (for terms that are harmless in occasional use) and log count (for those that never are)."""
    density = np.minimum(
        _DENSITY_WORDS * counts / (word_counts + _ADDED_WORDS), _HIGHEST_DENSITY
    )
    return np.stack([density, _COUNT_SCALE * np.log1p(counts)])


def _fit_logistic(table: TermTable, priors: np.ndarray) -> tuple[np.ndarray, float]:
    """Fit logistic regression to soft labels by coordinate descent, with non-negative term weights.

    An L2 penalty shrinks the weights towards their `priors`, and an L1 penalty keeps most zero-prior weights at zero.
    """
    weights, intercept, margins = (
        np.zeros_like(priors),
        0.0,
        np.zeros(len(table.labels)),
    )
    features = [
        _compute_features(counts, table.word_counts[rows])
        for rows, counts in zip(table.rows, table.counts)
    ]

    def newton_step(
        rows: np.ndarray | slice,
        values: np.ndarray | float,
        weight: float,
        prior: float,
    ) -> float:
        predicted = sigmoid(margins[rows])
        penalty = _L2_PENALTY * (weight - prior) + (0 if prior else _L1_PENALTY)
        gradient = np.sum(values * (predicted - table.labels[rows])) + penalty
        hessian = np.sum(values * values * predicted * (1 - predicted)) + _L2_PENALTY
        return min(max(-gradient / hessian, -1.0), 1.0)

    for _ in range(_COORDINATE_DESCENT_ITERATIONS):
        step = newton_step(slice(None), 1.0, intercept, 0.0)
        intercept += step
        margins += step
        for (term_idx, feature_idx), weight in np.ndenumerate(weights):
            rows, values = table.rows[term_idx], features[term_idx][feature_idx]
            step = max(
                newton_step(rows, values, weight, priors[term_idx, feature_idx]),
                -weight,
            )
            weights[term_idx, feature_idx] += step
            margins[rows] += step * values
    return weights, float(intercept)
