"""Term extraction and selection for toxicity scoring. Terms are whole words, and stems that match inflected forms."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moundwork.llm.arrays import (
    run_offsets,
    to_numpy_columns,
    enumerate_runs,
    to_list_array,
)
from moundwork.llm.frames import make_text_udf
from moundwork.llm.words import NON_ALPHANUMERIC, TokenisedTexts, text_chunks

STEM_LENGTHS = range(3, 11)
STEM_MARKER = "+"
# A term is informative if it is in multiple toxic documents, and toxic documents have over this share of its uses.
MIN_PRECISION = 0.6

# Cap on per-document term frequency, since further occurrences add no information about a term.
_MAX_TERM_FREQUENCY = 8
_TYPOGRAPHIC_MARKS = "“”„‘’«»…–—¡¿ "
_COUNT_CHUNK_BYTES = 2**20


def stem_length(term: str) -> int:
    """Return the length of a stem without its marker, or 0 for a whole word."""
    return len(term) - 1 if term.endswith(STEM_MARKER) else 0


class Terms:
    """The terms in a batch of texts. The word 'Idiots' yields 'idiots' and the stems 'idi+', 'idio+' and 'idiot+'."""

    def __init__(self, texts: pa.Array):
        tokens = TokenisedTexts(texts, NON_ALPHANUMERIC)
        encoded = tokens.strings().dictionary_encode()
        self.word_counts = tokens.counts
        self._texts = tokens.texts()
        self._codes = encoded.indices.to_numpy()
        words = pc.utf8_trim(pc.utf8_lower(encoded.dictionary), _TYPOGRAPHIC_MARKS)
        lengths = pc.utf8_length(words).to_numpy()
        terms = [words]
        codes = [np.arange(len(words))]
        for length in STEM_LENGTHS:
            codes.append(np.flatnonzero(lengths > length))
            stems = pc.utf8_slice_codeunits(words.take(codes[-1]), 0, length)
            terms.append(pc.binary_join_element_wise(stems, STEM_MARKER, ""))
        self._terms = pa.concat_arrays(terms)
        self._term_codes = np.concatenate(codes)

    def distinct(self) -> pa.Array:
        return self._terms.unique()

    def occurrences(
        self, vocabulary: pa.Array | Sequence[str]
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return sorted (text index, term index, count) arrays for `vocabulary`, which must have no duplicates."""
        vocab_idx = (
            pc.index_in(self._terms, pa.array(vocabulary, pa.string()))
            .fill_null(-1)
            .to_numpy()
        )
        matched = np.flatnonzero(vocab_idx >= 0)
        terms_by_code = vocab_idx[
            matched[np.argsort(self._term_codes[matched], kind="stable")]
        ]
        counts_by_code = np.bincount(
            self._term_codes[matched], minlength=len(self._terms)
        )
        word_idx, position = enumerate_runs(counts_by_code[self._codes])
        term_idx = terms_by_code[
            run_offsets(counts_by_code)[self._codes[word_idx]] + position
        ]
        pairs, counts = np.unique(
            self._texts[word_idx] << 32 | term_idx, return_counts=True
        )
        return pairs >> 32, pairs & 0xFFFFFFFF, counts


@dataclass(frozen=True)
class TermTable:
    """A sample's most informative terms in rank order, each with the rows that contain it and its count in each."""

    labels: np.ndarray
    word_counts: np.ndarray
    terms: list[str]
    rows: list[np.ndarray]
    counts: list[np.ndarray]


def select_informative_terms(
    sample: DataFrame, max_terms: int, required_terms: Iterable[str] = ()
) -> TermTable:
    """Select `required_terms` and the top terms of a bounded (doc_id, text, label) sample. Labels are probabilities."""
    stats = sample.mapInArrow(
        _count_terms, "term string, documents double, surplus double, share double"
    )
    totals = stats.groupBy("term").agg(
        *(F.round(F.sum(name), 6).alias(name) for name in stats.columns[1:])
    )
    informative = totals.filter((F.col("documents") > 1.5) & (F.col("surplus") > 0))
    top_rows = informative.orderBy(F.desc("share"), "term").limit(max_terms).collect()
    terms = list(dict.fromkeys([*(row.term for row in top_rows), *required_terms]))

    def find_terms(texts: pa.Array) -> pa.Array:
        extracted = Terms(texts)
        text_idx, term_idx, term_freq = extracted.occurrences(terms)
        hits = pa.StructArray.from_arrays([term_idx, term_freq], ["term", "count"])
        hits_by_text = to_list_array(hits, np.bincount(text_idx, minlength=len(texts)))
        return pa.StructArray.from_arrays(
            [hits_by_text, extracted.word_counts], ["hits", "n_words"]
        )

    content = make_text_udf(
        find_terms,
        "struct<hits: array<struct<term: long, count: long>>, n_words: long>",
    )("text")
    table = (
        sample.withColumn("content", content)
        .select("doc_id", "label", "content.*")
        .toArrow()
        .sort_by("doc_id")
    )
    doc_hits = table["hits"].combine_chunks()
    term_idx, term_freq = (
        doc_hits.flatten().field(name).to_numpy() for name in ("term", "count")
    )
    order = np.argsort(term_idx, kind="stable")
    splits = np.searchsorted(term_idx[order], np.arange(1, len(terms)))
    rows = np.split(doc_hits.value_parent_indices().to_numpy()[order], splits)
    counts = np.split(term_freq[order], splits)
    return TermTable(
        *to_numpy_columns(table, "label", "n_words"),
        terms,
        rows[: len(terms)],
        counts[: len(terms)],
    )


def _count_terms(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield partial per-term statistics for each chunk.

    `documents` counts the toxic documents containing the term, `surplus` its toxic occurrences beyond those required
    by MIN_PRECISION, and `share` sums its relative frequency over toxic documents.
    """
    for chunk in text_chunks(batches, _COUNT_CHUNK_BYTES):
        terms = Terms(chunk["text"])
        vocabulary = terms.distinct()
        text_idx, term_idx, counts = terms.occurrences(vocabulary)
        toxic_prob = chunk["label"].to_numpy()[text_idx]
        capped_counts = np.minimum(counts, _MAX_TERM_FREQUENCY)
        share = toxic_prob * capped_counts / terms.word_counts[text_idx]
        weights = {
            "documents": toxic_prob,
            "surplus": (toxic_prob - MIN_PRECISION) * capped_counts,
            "share": share,
        }
        if len(vocabulary):
            yield pa.record_batch(
                {"term": vocabulary}
                | {
                    name: np.bincount(term_idx, values)
                    for name, values in weights.items()
                }
            )
