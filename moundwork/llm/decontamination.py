"""Benchmark decontamination: detect documents that overlap a benchmark to keep test data out of the training set."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moundwork.llm.frames import total_span_length, merge_spans
from moundwork.llm.phrase_index import build_index, document_lengths, search, tokenise
from moundwork.operators.frames import alias_columns
from moundwork.operators.joins import lookup_join
from moundwork.sources.scratch import materialise, temporary_tables


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, **options: int
) -> DataFrame:
    """Run `find_contamination_in_index` on a temporary index of `docs`, which is dropped afterwards."""
    with temporary_tables() as persist:
        return persist(
            find_contamination_in_index(
                materialise(build_index(docs)), benchmark, **options
            )
        )


def find_contamination_in_index(
    index: DataFrame,
    benchmark: DataFrame,
    window: int = 13,
    slop: int = 0,
    percent: int = 5,
) -> DataFrame:
    """Measure the n-gram overlap between each indexed document and `benchmark` (item_id, text).

    Each item is split into n-grams of `window` words; a shorter item forms a single n-gram. A document word is a hit
    if it falls within any n-gram match. `slop` is the number of extra words allowed within a match.

    Returns one row per document: doc_id, n_words, n_hit, spans (ranges of hits, end exclusive), item_ids (distinct
    matched items, sorted) and contaminated (there are hits, and they cover at least `percent` percent of the words).
    Null and empty texts have no words in either input. Duplicate items count once, and items with a null id still
    produce hits.
    """
    with temporary_tables() as persist:
        ngrams = materialise(_build_ngrams(benchmark, window))
        matches = materialise(search(index, ngrams, slop))
        item_matches = lookup_join(
            matches, ngrams.select("phrase_id", "item_id"), ["phrase_id"]
        )
        hits = merge_spans(
            item_matches, F.sort_array(F.collect_set("item_id")).alias("item_ids")
        )
        spans = F.coalesce("spans", F.array())
        columns = alias_columns(
            n_hit=total_span_length(spans),
            spans=spans,
            item_ids=F.coalesce("item_ids", F.array()),
        )
        doc_stats = (
            document_lengths(index)
            .join(hits, "doc_id", "left")
            .select("doc_id", "n_words", *columns)
        )
        is_contaminated = (F.col("n_hit") > 0) & (
            100 * F.col("n_hit") >= percent * F.col("n_words")
        )
        return persist(doc_stats.withColumn("contaminated", is_contaminated))


def _build_ngrams(benchmark: DataFrame, window: int) -> DataFrame:
    """Return each item's distinct n-grams. Their ids are non-deterministic, so the result must be materialised."""
    items = benchmark.select("item_id", tokenise("text").alias("words"))
    starts = F.when(
        F.size("words") > 0,
        F.sequence(F.lit(1), F.greatest(F.size("words") - window + 1, F.lit(1))),
    )
    exploded = items.select("item_id", "words", F.explode(starts).alias("first"))
    ngrams = exploded.select(
        "item_id", F.slice("words", F.col("first"), window).alias("terms")
    ).distinct()
    return ngrams.withColumn("phrase_id", F.monotonically_increasing_id())
