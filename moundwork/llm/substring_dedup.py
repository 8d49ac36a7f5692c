"""Exact substring deduplication: remove long repeated byte strings from a corpus using bucketed suffix sorting.

A window is the first `length` bytes of a suffix. Shuffling one row per window would cost many times the corpus size, so
windows are bucketed by their anchor, or minimiser: the q-gram with the lowest hash in the window (Roberts et al.,
"Reducing storage requirements for biological sequence comparison", 2004). Equal windows have equal anchors. Most
adjacent windows also share an anchor, and are shuffled together as one segment. Then:

- a segment that is alone in its bucket contains no repeat, so its bytes are never fetched;
- identical segments are counted and deduplicated before their bytes are shuffled;
- the segments in a bucket are suffix-sorted by bucket-pointer refinement, which finds equal windows exactly;
- a bucket too large for one task is recursively split using longer q-grams, up to the full window length.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moundwork.llm.arrays import (
    mark_run_starts,
    to_numpy_columns,
    run_lengths,
    chunk_slices,
    rebatch_by_group,
)
from moundwork.llm.frames import (
    total_span_length,
    document_texts,
    prepare_for_arrow_udf,
    join_metadata,
    merge_spans,
)
from moundwork.llm.suffix_buckets import GRAM_BYTES, find_repeated_windows
from moundwork.llm.words import concat_text_bytes, text_chunks
from moundwork.operators.frames import alias_columns
from moundwork.operators.joins import lookup_join
from moundwork.sources.scratch import (
    materialise,
    release_shuffles,
    materialise_and_release,
    temporary_tables,
)

_WINDOW_BATCH_SIZE = 2**17
_SEGMENT_BATCH_SIZE = 500
_NARROWING_FACTOR = 16
_HASH_MULTIPLIER = 0x9E3779B1

# A text is the part of a document that begins at byte offset `origin`. A segment is the byte range from `start` to
# `end` of a text, and `anchor` is the offset of its anchor within the segment.
_TEXT_KEY = ["doc_id", "origin"]
_SEGMENT_SCHEMA = (
    "bucket long, digest long, doc_id long, origin long, start int, end int, anchor int"
)
_SEGMENT_TEXT_SCHEMA = (
    "bucket long, members long, anchor int, doc_id long, origin long, text binary"
)


def remove_repeated_substrings(
    docs: DataFrame, length: int = 400, max_bucket_size: int = 2_000
) -> DataFrame:
    """Remove every byte covered by a `length`-byte substring that also occurs elsewhere in the corpus.

    All occurrences are removed, including the first. They may overlap or be in the same document, but never cross a
    document boundary. `max_bucket_size` caps the segments one task sorts per bucket; it does not affect the result.

    Returns one row per document: doc_id, n_bytes, n_removed, removed (the maximal removed spans of UTF-8 bytes, end
    exclusive) and kept (the remaining bytes, as binary, since a span may split a character). Null text is treated as
    empty. Duplicate ids resolve to the row with the greatest text; rows with a null id are dropped.
    """
    if length < 2 * GRAM_BYTES:
        raise ValueError(f"Repeats must be at least {2 * GRAM_BYTES} bytes long.")
    texts = document_texts(docs).withColumn(
        "text", F.coalesce("text", F.lit("")).cast("binary")
    )
    with temporary_tables() as keep:
        eligible = texts.filter(F.length("text") >= length).withColumn(
            "origin", F.lit(0).cast("long")
        )
        removed = keep(
            merge_spans(
                _find_repeated_spans(eligible, length, 2 * length // 3, max_bucket_size)
            )
        )
    release_shuffles(docs.sparkSession)

    spans = F.coalesce("spans", F.array())
    # Only send a text to the Python worker if it has spans to remove.
    cleaned = F.arrow_udf(_remove_spans, "binary")(
        F.when(F.col("spans").isNotNull(), F.col("text")), "spans"
    )
    columns = alias_columns(
        n_bytes=F.length("text").cast("long"),
        n_removed=total_span_length(spans),
        removed=spans,
    )
    return join_metadata(texts, removed, "left").select(
        "doc_id", *columns, F.coalesce(cleaned, "text").alias("kept")
    )


def _find_repeated_spans(
    texts: DataFrame, length: int, choices: int, max_bucket_size: int
) -> DataFrame:
    """Return (doc_id, start, end) spans covering the repeated windows. Each window has `choices` candidate anchors."""
    segments = materialise(
        prepare_for_arrow_udf(texts).mapInArrow(
            partial(_split_into_segments, length=length, choices=choices),
            _SEGMENT_SCHEMA,
        )
    )
    shared_buckets = segments.groupBy("bucket").count().filter(F.col("count") > 1)
    segments = materialise_and_release(
        segments,
        lookup_join(segments, shared_buckets, ["bucket"])
        .filter(F.col("count").isNotNull())
        .drop("count"),
    )
    release_shuffles(texts.sparkSession)

    location = F.struct(*_TEXT_KEY, "start", "end", "anchor")
    distinct_segments = materialise(
        segments.groupBy("bucket", "digest").agg(
            *alias_columns(copies=F.count("*"), place=F.min(location))
        )
    )
    duplicates = lookup_join(
        segments, distinct_segments.drop("place"), ["bucket", "digest"]
    ).filter(F.col("copies") > 1)
    repeats = duplicates.select(
        "doc_id",
        *((F.col("origin") + F.col(name)).alias(name) for name in ("start", "end")),
    )

    colliding = materialise(_find_colliding_segments(texts, distinct_segments))
    release_shuffles(texts.sparkSession)
    is_oversized = (F.col("members") > max_bucket_size) & F.lit(choices > 1)
    buckets = (
        colliding.filter(~is_oversized)
        .repartition("bucket")
        .sortWithinPartitions("bucket")
    )
    refined = buckets.mapInArrow(
        partial(_refine_buckets, length=length), "doc_id long, start long, end long"
    )
    repeats = repeats.union(refined)
    oversized = colliding.filter(is_oversized).select(*_TEXT_KEY, "text")
    if oversized.isEmpty():
        return repeats
    return repeats.union(
        _find_repeated_spans(
            oversized, length, max(choices // _NARROWING_FACTOR, 1), max_bucket_size
        )
    )


def _find_colliding_segments(
    texts: DataFrame, distinct_segments: DataFrame
) -> DataFrame:
    """Fetch the bytes of segments that share a bucket with a different segment."""
    sizes = (
        distinct_segments.groupBy("bucket")
        .agg(F.count("*").alias("members"))
        .filter(F.col("members") > 1)
    )
    colliding = lookup_join(
        distinct_segments.select("bucket", "place.*"), sizes, ["bucket"]
    ).filter(F.col("members").isNotNull())
    segment = F.struct("bucket", "members", "anchor", "start", "end")
    segments_by_text = colliding.groupBy(*_TEXT_KEY).agg(
        F.collect_list(segment).alias("pieces")
    )
    return join_metadata(texts, segments_by_text, "inner", _TEXT_KEY).mapInArrow(
        _fetch_segments, _SEGMENT_TEXT_SCHEMA
    )


def _split_into_segments(
    batches: Iterable[pa.RecordBatch], length: int, choices: int
) -> Iterator[pa.RecordBatch]:
    gram_size = length - choices + 1
    for chunk in text_chunks(batches, _WINDOW_BATCH_SIZE):
        data, bounds = concat_text_bytes(chunk["text"])
        for base in range(0, len(data) - length + 1, _WINDOW_BATCH_SIZE):
            block = data[base : base + _WINDOW_BATCH_SIZE + length - 1]
            anchors = _minimiser_positions(_gram_hashes(block, gram_size), choices)
            text_idx, starts, ends = _find_anchor_runs(anchors, bounds - base, length)
            offsets = base - bounds[text_idx]
            positions = {
                "start": starts + offsets,
                "end": ends + offsets,
                "anchor": anchors[starts] - starts,
            }
            yield pa.record_batch(
                {
                    "bucket": _compute_digests(
                        block, anchors[starts], anchors[starts] + gram_size
                    ),
                    "digest": _compute_digests(block, starts, ends),
                    **{name: chunk[name].take(text_idx) for name in _TEXT_KEY},
                    **{
                        name: values.astype(np.int32)
                        for name, values in positions.items()
                    },
                }
            )


def _gram_hashes(data: bytes, gram_size: int) -> np.ndarray:
    """Compute a 32-bit hash of the `gram_size` bytes at each position by repeatedly doubling the hashed width."""
    hashes = np.frombuffer(data, np.uint8).astype(np.uint32)
    width = 1
    while width < gram_size:
        step = min(width, gram_size - width)
        prefix_hashes = hashes[:-step] * _HASH_MULTIPLIER
        hashes = (prefix_hashes ^ (prefix_hashes >> 15)) + hashes[step:]
        width = width + step
    return hashes


def _minimiser_positions(hashes: np.ndarray, choices: int) -> np.ndarray:
    """Return the position of the minimum in each sliding window of `choices` hashes."""
    minima = hashes.astype(np.uint64) << 32 | np.arange(len(hashes), dtype=np.uint64)
    width = 1
    while width < choices:
        step = min(width, choices - width)
        minima = np.minimum(minima[:-step], minima[step:])
        width = width + step
    return (minima & 0xFFFFFFFF).view(np.int64)


def _find_anchor_runs(
    anchors: np.ndarray, bounds: np.ndarray, length: int
) -> tuple[np.ndarray, ...]:
    """Return the text index, start and end of each run of windows that share an anchor within one text."""
    is_run_start = mark_run_starts(anchors)
    is_run_start[bounds[(bounds >= 0) & (bounds < len(anchors))]] = True
    starts = np.flatnonzero(is_run_start)
    text_idx = np.searchsorted(bounds, starts, "right") - 1
    ends = np.minimum(
        starts + run_lengths(is_run_start) + length - 1, bounds[text_idx + 1]
    )
    has_full_window = ends - starts >= length
    return text_idx[has_full_window], starts[has_full_window], ends[has_full_window]


def _compute_digests(data: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    digests = [
        xxhash.xxh3_64_intdigest(data[start:end])
        for start, end in zip(starts.tolist(), ends.tolist())
    ]
    return np.array(digests, np.uint64).view(np.int64)


def _fetch_segments(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in text_chunks(batches):
        segments = pa.RecordBatch.from_struct_array(chunk["pieces"].flatten())
        text_idx = np.repeat(np.arange(len(chunk)), chunk["pieces"].value_lengths())
        texts, (starts, ends) = chunk["text"].to_pylist(), to_numpy_columns(
            segments, "start", "end"
        )
        doc_ids, origins = to_numpy_columns(chunk, *_TEXT_KEY)
        spans = zip(text_idx.tolist(), starts.tolist(), ends.tolist())
        yield pa.record_batch(
            {
                **{name: segments[name] for name in ("bucket", "members", "anchor")},
                "doc_id": doc_ids[text_idx],
                "origin": origins[text_idx] + starts,
                "text": pa.array(
                    [texts[i][start:end] for i, start, end in spans], pa.binary()
                ),
            }
        )


def _refine_buckets(
    batches: Iterable[pa.RecordBatch], length: int
) -> Iterator[pa.RecordBatch]:
    chunks = (
        batch[part]
        for batch in batches
        for part in chunk_slices(np.ones(len(batch), int), _SEGMENT_BATCH_SIZE)
    )
    for segments in rebatch_by_group(chunks, "bucket"):
        buckets, anchors, doc_ids, origins = to_numpy_columns(
            segments, "bucket", "anchor", *_TEXT_KEY
        )
        segment_idx, offsets = find_repeated_windows(
            segments["text"].to_pylist(), buckets, anchors, length
        )
        is_run_start = mark_run_starts(segment_idx, offsets - np.arange(len(offsets)))
        starts = origins[segment_idx[is_run_start]] + offsets[is_run_start]
        ends = starts + run_lengths(is_run_start) + length - 1
        yield pa.record_batch(
            {"doc_id": doc_ids[segment_idx[is_run_start]], "start": starts, "end": ends}
        )


def _remove_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    def remove_from_text(text: bytes, text_spans: list[dict]) -> bytes:
        starts = [0, *(span["end"] for span in text_spans)]
        ends = [*(span["start"] for span in text_spans), len(text)]
        return b"".join(text[start:end] for start, end in zip(starts, ends))

    rows = zip(texts.to_pylist(), spans.to_pylist())
    return pa.array(
        [
            remove_from_text(text, text_spans) if text_spans else None
            for text, text_spans in rows
        ],
        pa.binary(),
    )
