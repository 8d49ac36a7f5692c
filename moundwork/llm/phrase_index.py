"""A positional inverted index with exact phrase and proximity search.

The index is partitioned by document: each shard holds the postings of a few megabytes of text. Building it therefore
needs no shuffle, and the posting list of even the most frequent term is spread across all shards.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moundwork.llm.arrays import (
    run_offsets,
    to_numpy_columns,
    enumerate_runs,
    to_list_array,
    chunk_slices,
)
from moundwork.llm.frames import document_texts, prepare_for_arrow_udf, make_text_udf
from moundwork.llm.words import NON_ALPHANUMERIC, TokenisedTexts, text_chunks
from moundwork.operators.frames import alias_columns
from moundwork.operators.joins import broadcast_if_small, left_join, lookup_join
from moundwork.sources.scratch import materialise

PHRASES_PER_TASK = 200_000

_CANDIDATE_BATCH_SIZE = 2**19
_INDEX_SCHEMA = "shard long, term string, frequency int, positions array<int>, doc_ids array<long>, lengths array<int>"
_MATCH_SCHEMA = pa.schema(
    {name: pa.int64() for name in ("doc_id", "phrase_id", "start", "end")}
)


def tokenise(text: Column | str) -> Column:
    """Tokenise text as the index does: split on ASCII whitespace and punctuation, and lowercase A-Z."""

    def tokenise_batch(texts: pa.Array) -> pa.Array:
        words = TokenisedTexts(texts, NON_ALPHANUMERIC)
        return to_list_array(words.strings(), words.counts)

    return make_text_udf(tokenise_batch, "array<string>")(text)


def build_index(docs: DataFrame, shard_bytes: int = 2**23) -> DataFrame:
    """Build the inverted index of `docs`, to be stored as a table and then searched.

    Each row holds the `frequency` and `positions` of a `term` in a `shard`. Positions are word offsets across all of
    the shard's documents. One extra row per shard has a null term and lists their `doc_ids` and `lengths` in words.
    Null texts have no words. Duplicate ids are resolved by keeping the greatest text; rows with a null id are
    dropped.
    """
    return prepare_for_arrow_udf(document_texts(docs)).mapInArrow(
        partial(_index_shards, shard_bytes=shard_bytes), _INDEX_SCHEMA
    )


def document_lengths(index: DataFrame) -> DataFrame:
    """Return (doc_id, n_words) for every indexed document."""
    exploded = index.filter(F.col("term").isNull()).select(
        F.inline(F.arrays_zip("doc_ids", "lengths"))
    )
    return exploded.select(
        *alias_columns(doc_id=F.col("doc_ids"), n_words=F.col("lengths").cast("long"))
    )


def search(index: DataFrame, phrases: DataFrame, slop: int = 0) -> DataFrame:
    """Return every match of `phrases` (phrase_id, terms) as (doc_id, phrase_id, start, end).

    Offsets are in words, end exclusive. A match has the phrase's terms in order, with at most `slop` intervening words
    in total, and contains no shorter match. Each phrase is routed only to the shards that contain its rarest term. That
    term's positions are intersected with those of the other terms in ascending frequency order, each shifted by its
    offset in the phrase. Phrase ids must be unique; an empty phrase matches nothing.
    """
    terms = materialise(
        phrases.select("phrase_id", F.posexplode("terms").alias("offset", "term"))
    )
    n_terms = terms.count()
    # Hashes are fixed-width, so their count bounds the broadcast size. A collision only keeps an unneeded posting list.
    term_hashes = broadcast_if_small(
        terms.select(F.xxhash64("term").alias("wanted")).distinct(), n_terms
    )
    posting_lists = index.filter(F.col("term").isNotNull()).join(
        term_hashes, F.xxhash64("term") == F.col("wanted"), "left_semi"
    )
    term_shards = materialise(posting_lists.select("term", "shard", "frequency"))

    n_blocks = phrases.count() // PHRASES_PER_TASK + 1
    plans = materialise(_order_terms_by_rarity(terms, term_shards))
    routed = left_join(plans, term_shards.select("term", "shard"), on=["term"])
    routed = routed.withColumn("block", F.pmod(F.hash("phrase_id"), F.lit(n_blocks)))
    shards = posting_lists.union(index.filter(F.col("term").isNull()))
    shards = shards.withColumn(
        "block", F.explode(F.sequence(F.lit(0), F.lit(n_blocks - 1)))
    )

    def search_shard(shard: pa.Table, shard_phrases: pa.Table) -> pa.Table:
        return pa.Table.from_batches(
            _search_shard(shard, shard_phrases, slop) if len(shard_phrases) else [],
            _MATCH_SCHEMA,
        )

    cogrouped = shards.groupBy("shard", "block").cogroup(
        routed.groupBy("shard", "block")
    )
    return cogrouped.applyInArrow(
        search_shard, "doc_id long, phrase_id long, start long, end long"
    )


def _order_terms_by_rarity(terms: DataFrame, term_shards: DataFrame) -> DataFrame:
    """Return `terms`, their `offsets` (rarest first) and the rarest `term` for phrases whose terms are all indexed."""
    frequencies = term_shards.groupBy("term").agg(F.sum("frequency").alias("frequency"))
    columns = alias_columns(
        terms=F.sort_array(F.collect_list(F.struct("offset", "term")))["term"],
        offsets=F.sort_array(F.collect_list(F.struct("frequency", "offset")))["offset"],
        may_occur=F.count("frequency") == F.count("*"),
    )
    plans = lookup_join(terms, frequencies, ["term"]).groupBy("phrase_id").agg(*columns)
    return (
        plans.filter("may_occur")
        .withColumn("term", F.col("terms")[F.col("offsets")[0]])
        .drop("may_occur")
    )


def _index_shards(
    batches: Iterable[pa.RecordBatch], shard_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Yield one batch per shard. The shard id is its first doc_id, and the last row lists its documents."""
    for chunk in text_chunks(batches, shard_bytes):
        words, (doc_ids,) = TokenisedTexts(
            chunk["text"], NON_ALPHANUMERIC
        ), to_numpy_columns(chunk, "doc_id")
        encoded = words.strings().dictionary_encode()
        term_ids = encoded.indices.to_numpy()
        n_rows = len(encoded.dictionary) + 1
        positions = np.sort(
            term_ids.astype(np.int64) << 32 | np.arange(len(term_ids))
        ).astype(np.int32)
        frequencies = np.bincount(term_ids, minlength=n_rows)
        doc_list_sizes = len(chunk) * (np.arange(n_rows) == n_rows - 1)
        yield pa.record_batch(
            {
                "shard": np.full(n_rows, doc_ids[0]),
                "term": pa.concat_arrays(
                    [encoded.dictionary, pa.nulls(1, pa.string())]
                ),
                "frequency": frequencies.astype(np.int32),
                "positions": to_list_array(positions, frequencies),
                "doc_ids": to_list_array(doc_ids, doc_list_sizes),
                "lengths": to_list_array(words.counts.astype(np.int32), doc_list_sizes),
            }
        )


class _Postings:
    """A shard's posting lists packed into one sorted array of (term, position) keys, plus the query phrases' terms."""

    def __init__(self, posting_lists: pa.Table, phrases: pa.Table):
        (self._frequencies,) = to_numpy_columns(posting_lists, "frequency")
        positions = pc.list_flatten(posting_lists["positions"]).to_numpy()
        keys = (
            np.repeat(np.arange(len(posting_lists)) << 32, self._frequencies)
            + positions
        )
        self._keys = np.concatenate(([-(2**62)], keys, [2**62]))
        self._list_starts = run_offsets(self._frequencies) + 1
        self.lengths = pc.list_value_length(phrases["terms"]).to_numpy()
        self._phrase_starts = run_offsets(self.lengths)[:-1]
        # Terms missing from the shard get a sentinel id that matches no posting list.
        term_ids = pc.index_in(
            pc.list_flatten(phrases["terms"]), posting_lists["term"]
        ).fill_null(len(posting_lists))
        self._terms = term_ids.to_numpy().astype(np.int64)
        self._offsets = pc.list_flatten(phrases["offsets"]).to_numpy()

    def candidates(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield (phrase index, position) for every occurrence of each phrase's rarest term, in bounded batches."""
        rarest_terms = self._terms[
            self._phrase_starts + self._offsets[self._phrase_starts]
        ]
        for chunk in chunk_slices(
            self._frequencies[rarest_terms], _CANDIDATE_BATCH_SIZE
        ):
            phrase_idx, posting_idx = enumerate_runs(
                self._frequencies[rarest_terms[chunk]]
            )
            phrase_idx += chunk.start
            yield phrase_idx, self._keys[
                self._list_starts[rarest_terms[phrase_idx]] + posting_idx
            ] & 0xFFFFFFFF

    def offset(self, phrase_idx: np.ndarray, rank: int) -> np.ndarray:
        """Return the offset of each phrase's `rank`-th rarest term, or of its most frequent one if out of range."""
        return self._offsets[
            self._phrase_starts[phrase_idx]
            + np.minimum(rank, self.lengths[phrase_idx] - 1)
        ]

    def nearest(
        self,
        phrase_idx: np.ndarray,
        offset: np.ndarray,
        position: np.ndarray,
        direction: int,
    ) -> np.ndarray:
        """Return each term's nearest position in `direction` from `position` (inclusive), or an out-of-range value."""
        term_prefix = self._terms[self._phrase_starts[phrase_idx] + offset] << 32
        key_idx = np.searchsorted(
            self._keys, term_prefix + position, "left" if direction > 0 else "right"
        )
        return self._keys[key_idx - (direction < 0)] - term_prefix

    def walk(
        self,
        phrase_idx: np.ndarray,
        offset: np.ndarray,
        position: np.ndarray,
        direction: int,
    ) -> np.ndarray:
        """Greedily match each phrase's remaining terms in `direction`. Return the final position, or -1 on failure."""
        offset = offset + direction
        position = position.copy()
        while (
            active := np.flatnonzero(
                (offset >= 0) & (offset < self.lengths[phrase_idx]) & (position >= 0)
            )
        ).size:
            next_position = self.nearest(
                phrase_idx[active],
                offset[active],
                position[active] + direction,
                direction,
            )
            position[active] = np.where(
                (next_position >= 0) & (next_position < 2**31), next_position, -1
            )
            offset += direction
        return position


def _search_shard(
    shard: pa.Table, phrases: pa.Table, slop: int
) -> Iterator[pa.RecordBatch]:
    doc_ids, lengths = (
        pc.list_flatten(shard[name]).to_numpy() for name in ("doc_ids", "lengths")
    )
    postings = _Postings(shard, phrases)
    doc_starts = run_offsets(lengths)
    for phrase_idx, position in postings.candidates():
        start = position - postings.offset(phrase_idx, 0)
        for rank in range(1, postings.lengths.max()):
            offset = postings.offset(phrase_idx, rank)
            within_slop = (
                postings.nearest(phrase_idx, offset, start + offset - slop, 1)
                <= start + offset + slop
            )
            phrase_idx = phrase_idx[within_slop]
            start = start[within_slop]
        last = start + postings.lengths[phrase_idx] - 1
        if slop:
            phrase_idx, start, last = _shortest_ordered_spans(
                postings, phrase_idx, start
            )
        doc_idx = np.searchsorted(doc_starts, start, "right") - 1
        is_match = (
            (start >= 0)
            & (last < doc_starts[doc_idx + 1])
            & (last - start < postings.lengths[phrase_idx] + slop)
        )
        doc_idx, doc_offset = doc_idx[is_match], doc_starts[doc_idx[is_match]]
        phrase_ids = phrases["phrase_id"].to_numpy()[phrase_idx[is_match]]
        yield pa.record_batch(
            [
                doc_ids[doc_idx],
                phrase_ids,
                start[is_match] - doc_offset,
                last[is_match] + 1 - doc_offset,
            ],
            _MATCH_SCHEMA,
        )


def _shortest_ordered_spans(
    postings: _Postings, phrase_idx: np.ndarray, start: np.ndarray
) -> np.ndarray:
    """Return the distinct minimal spans (phrase index, first, last) around the candidates with all terms in order."""
    rarest_offset = postings.offset(phrase_idx, 0)
    first = postings.walk(phrase_idx, rarest_offset, start + rarest_offset, -1)
    last = postings.walk(phrase_idx, np.zeros_like(rarest_offset), first, 1)
    first = postings.walk(phrase_idx, postings.lengths[phrase_idx] - 1, last, -1)
    return np.unique([phrase_idx, first, last], axis=1)
