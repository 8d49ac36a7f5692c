"""Document quality scoring using regularised quadratic discriminant analysis (QDA) on text statistics.

Good prose occupies a narrow region of the feature space, and low-quality text deviates from it in many directions. A
linear decision boundary cannot enclose such a region, but one Gaussian per class can (Friedman, "Regularized
Discriminant Analysis", 1989).
"""

from __future__ import annotations

import string
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moundwork.llm.arrays import (
    list_array_to_matrix,
    mark_run_starts,
    to_numpy_columns,
    matrix_to_list_array,
    run_lengths,
    sigmoid,
)
from moundwork.llm.frames import (
    binary_labels,
    prepare_for_arrow_udf,
    deduplicate_by_id,
    make_text_udf,
)
from moundwork.llm.words import WHITESPACE, TokenisedTexts, byte_mask

# Ratio features (byte-level, then word-level) and their approximate values in plain prose.
_PROSE_PRIOR_RATIOS = {
    "capitals": 0.02,
    "digits": 0.01,
    "punctuation": 0.03,
    "symbols": 0.005,
    "short_words": 0.35,
    "repeated_words": 0.2,
    "stuttered_words": 0.01,
    "commonest_word": 0.06,
}
STATISTICS = ("words", "bytes_per_word", "words_per_line", *_PROSE_PRIOR_RATIOS)

_PUNCTUATION = b".,;:?'\"()-"
_BYTE_CLASSES = {
    "capitals": string.ascii_uppercase.encode(),
    "digits": string.digits.encode(),
    "punctuation": _PUNCTUATION,
    "symbols": string.punctuation.encode().translate(None, _PUNCTUATION),
}
# Pseudocounts that smooth the ratios towards the prose priors, so that short texts do not produce extreme values.
_SMOOTHING_WORDS = 20
_SMOOTHING_BYTES = 130
_MIN_VARIANCE = 1e-4
_WORD_HASH_BITS = 44


@dataclass(frozen=True)
class ClassDensity:
    """A Gaussian stored as its mean and the precomputed inverse Cholesky factor of its covariance."""

    mean: np.ndarray
    inverse_factor: np.ndarray

    def log_density(self, features: np.ndarray) -> np.ndarray:
        """Return the log density, up to an additive constant that depends only on the dimension."""
        squared_distance = np.square(
            (features - self.mean) @ self.inverse_factor.T
        ).sum(axis=1)
        return np.log(np.diag(self.inverse_factor)).sum() - squared_distance / 2


@dataclass(frozen=True)
class QualityModel:
    prior_log_odds: float
    poor: ClassDensity
    good: ClassDensity

    def probability(self, features: np.ndarray) -> np.ndarray:
        return sigmoid(
            self.prior_log_odds
            + self.good.log_density(features)
            - self.poor.log_density(features)
        )

    def score(self, statistics: Column | str = "statistics") -> Column:
        """Return the probability of good quality, given the feature column from `document_statistics`."""
        return F.arrow_udf(
            lambda batch: pa.array(self.probability(list_array_to_matrix(batch))),
            "double",
        )(statistics)


def document_statistics(docs: DataFrame) -> DataFrame:
    """Return each row's doc_id and `statistics`: an array of the `STATISTICS` features, made roughly Gaussian.

    Counts and lengths use a log transform, ratios a square root. All values are finite, even for null and empty texts.
    """
    statistics = make_text_udf(
        lambda texts: matrix_to_list_array(_compute_text_statistics(texts)),
        "array<double>",
    )("text")
    return prepare_for_arrow_udf(docs.select("doc_id", "text")).select(
        "doc_id", statistics.alias("statistics")
    )


def train_quality_model(
    statistics: DataFrame,
    labels: DataFrame,
    pooling: float = 0.05,
    shrinkage: float = 0.1,
) -> QualityModel:
    """Fit the model on documents labelled 0 or 1 in `labels` (doc_id, label), collecting only moments to the driver.

    Each class covariance is shrunk towards the pooled covariance with weight `pooling`, and then towards its own
    diagonal with weight `shrinkage`. Documents are deduplicated by id. If either class is empty, the model returns a
    constant score: the fraction of good documents, smoothed so that it is 0.5 with no training data.
    """
    labelled = deduplicate_by_id(
        statistics.select("doc_id", "statistics"), content="statistics"
    )
    labelled = labelled.join(binary_labels(labels), "doc_id").select(
        "label", "statistics"
    )
    sums = (
        labelled.mapInArrow(_compute_moments, "cell long, total double")
        .groupBy("cell")
        .sum("total")
    )
    moments = np.zeros((2, len(STATISTICS) + 1, len(STATISTICS) + 1))
    for cell, total in sums.collect():
        moments.flat[cell] = total

    counts = moments[:, 0, 0]
    prior_log_odds = float(np.log((counts[1] + 1) / (counts[0] + 1)))
    if not counts.all():
        standard_normal = ClassDensity(
            np.zeros(len(STATISTICS)), np.eye(len(STATISTICS))
        )
        return QualityModel(prior_log_odds, standard_normal, standard_normal)

    means = moments[:, 0, 1:] / counts[:, None]
    scatter_matrices = moments[:, 1:, 1:] - np.einsum(
        "c,ci,cj->cij", counts, means, means
    )
    pooled_covariance = scatter_matrices.sum(axis=0) / counts.sum()

    def fit_density(label: int) -> ClassDensity:
        blended = (1 - pooling) * scatter_matrices[label] / counts[
            label
        ] + pooling * pooled_covariance
        covariance = (1 - shrinkage) * blended + np.diag(
            shrinkage * np.diag(blended) + _MIN_VARIANCE
        )
        return ClassDensity(means[label], np.linalg.inv(np.linalg.cholesky(covariance)))

    return QualityModel(prior_log_odds, fit_density(0), fit_density(1))


def _compute_moments(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sum the outer products of (1, statistics) per class, giving the count, sums and cross products in one matrix."""
    for batch in batches:
        (labels,) = to_numpy_columns(batch, "label")
        design_matrix = np.column_stack(
            [np.ones(len(labels)), list_array_to_matrix(batch["statistics"])]
        )
        totals = np.ravel(
            [x.T @ x for x in (design_matrix[labels == 0], design_matrix[labels == 1])]
        )
        yield pa.record_batch({"cell": np.arange(len(totals)), "total": totals})


def _compute_text_statistics(texts: pa.Array) -> np.ndarray:
    words = TokenisedTexts(texts, WHITESPACE)
    text_idx = words.texts()

    def count_bytes(byte_class: bytes) -> np.ndarray:
        return np.diff(
            np.searchsorted(
                np.flatnonzero(byte_mask(words.data, byte_class)), words.text_bounds
            )
        )

    def count_words(mask: np.ndarray) -> np.ndarray:
        return np.bincount(text_idx[mask], minlength=len(texts))

    # Pack the text index into the high bits so that a global sort keeps words grouped by text.
    word_keys = text_idx.astype(np.uint64) << _WORD_HASH_BITS | words.hashes() >> (
        64 - _WORD_HASH_BITS
    )
    is_run_start = mark_run_starts(np.sort(word_keys))
    max_word_frequency = np.zeros(len(texts), np.int64)
    np.maximum.at(max_word_frequency, text_idx[is_run_start], run_lengths(is_run_start))
    word_counts = {
        "short_words": count_words(words.ends - words.starts <= 3),
        "repeated_words": count_words(~is_run_start),
        "stuttered_words": count_words(~mark_run_starts(word_keys)),
        "commonest_word": max_word_frequency,
    }

    n_words = words.counts + _SMOOTHING_WORDS
    n_bytes = np.diff(words.text_bounds) + _SMOOTHING_BYTES
    ratio_inputs = {
        name: (count_bytes(byte_class), _SMOOTHING_BYTES, n_bytes)
        for name, byte_class in _BYTE_CLASSES.items()
    }
    ratio_inputs |= {
        name: (count, _SMOOTHING_WORDS, n_words) for name, count in word_counts.items()
    }
    features = {
        "words": np.log(n_words),
        "bytes_per_word": np.log(n_bytes / n_words),
        "words_per_line": np.log(n_words / count_bytes(b"\n")),
    }
    for name, (count, pseudocount, total) in ratio_inputs.items():
        features[name] = np.sqrt(
            (count + pseudocount * _PROSE_PRIOR_RATIOS[name]) / total
        )
    return np.column_stack([features[name] for name in STATISTICS])
