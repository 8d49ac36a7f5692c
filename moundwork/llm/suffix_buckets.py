"""Bucket-pointer refinement (Schürmann and Stoye, 2007), truncated at the minimum repeat length.

Suffixes are first bucketed by their leading bytes, and each has a pointer that identifies its bucket. A bucket is
refined by sorting its suffixes on the pointers at a later offset. Pointers are updated in place, so each step builds
on the earlier ones and can double the compared prefix length. Suffixes in singleton buckets are never sorted again.
"""

from __future__ import annotations

import numpy as np

from moundwork.llm.arrays import (
    run_offsets,
    mark_run_starts,
    enumerate_runs,
    run_lengths,
)

GRAM_BYTES = 8


def find_repeated_windows(
    segments: list[bytes], groups: np.ndarray, anchors: np.ndarray, length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted (segment index, offset) of each `length`-byte window that repeats within a group of segments.

    Equal windows must be at the same offset from their segments' `anchors`. Segments can then be aligned so that only
    every eighth suffix needs sorting: a window is a prefix of such a suffix plus eight surrounding bytes.
    """
    left_pad = -anchors % GRAM_BYTES
    sizes = np.fromiter(map(len, segments), np.int64, len(segments))
    n_grams = (left_pad + sizes) // GRAM_BYTES + 1
    padding = zip(
        segments, left_pad.tolist(), (GRAM_BYTES * n_grams - left_pad).tolist()
    )
    grams = np.frombuffer(
        b"".join(bytes(pad) + segment.ljust(size) for segment, pad, size in padding),
        "<u8",
    )
    segment_idx, gram_idx = enumerate_runs(n_grams)
    offsets = GRAM_BYTES * gram_idx - left_pad[segment_idx]
    remaining = sizes[segment_idx] - offsets

    depth = length // GRAM_BYTES - 1
    pointers, suffixes = _sort_suffixes(
        grams,
        groups[segment_idx],
        np.where(offsets >= 0, remaining // GRAM_BYTES, 0),
        depth,
    )

    matches = []
    for head in range(GRAM_BYTES):
        candidates = suffixes[
            (offsets[suffixes] >= head) & (remaining[suffixes] >= length - head)
        ]
        context_keys = _context_bytes(
            grams, candidates, head, depth, length - head - GRAM_BYTES * depth
        )
        order, is_run_start = _sort_rows(pointers[candidates], *context_keys)
        matches.append(
            GRAM_BYTES * candidates[order[_is_non_singleton(is_run_start)]] - head
        )
    starts = np.sort(np.concatenate(matches))
    match_segments = segment_idx[starts // GRAM_BYTES]
    return (
        match_segments,
        starts
        - GRAM_BYTES * run_offsets(n_grams)[match_segments]
        - left_pad[match_segments],
    )


def _sort_suffixes(
    grams: np.ndarray, groups: np.ndarray, suffix_lengths: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the bucket pointers after comparing `depth` grams, and the suffixes that still share a bucket.

    A pointer is the index of the bucket's first suffix in the suffix array. `suffix_lengths` is measured in grams.
    """
    pointers = np.full(len(grams), -1)
    suffixes = np.flatnonzero(suffix_lengths > 0)
    order, is_run_start = _sort_rows(groups[suffixes], grams[suffixes].byteswap())
    suffixes = suffixes[order]
    pointers[suffixes] = _run_start_indices(is_run_start)
    suffixes = suffixes[_is_non_singleton(is_run_start)]
    sorted_depth = 1

    while sorted_depth < depth:
        step = min(sorted_depth, depth - sorted_depth)
        sorted_depth += step
        suffixes = suffixes[suffix_lengths[suffixes] >= sorted_depth]
        # The suffixes are already ordered by bucket, so sorting only reorders them within each bucket.
        buckets = pointers[suffixes]
        order, is_run_start = _sort_rows(
            buckets * len(grams) + pointers[suffixes + step]
        )
        suffixes = suffixes[order]
        pointers[suffixes] = (
            buckets
            + _run_start_indices(is_run_start)
            - _run_start_indices(mark_run_starts(buckets))
        )
        suffixes = suffixes[_is_non_singleton(is_run_start)]
    return pointers, suffixes


def _context_bytes(
    grams: np.ndarray, suffixes: np.ndarray, head: int, depth: int, tail: int
) -> list[np.ndarray]:
    """Return integer keys for the `head` bytes before each suffix and the `tail` bytes after its first `depth` grams."""
    keys = [grams[suffixes - 1] >> 8 * (GRAM_BYTES - head)] if head else []
    for i, remaining in enumerate(range(tail, 0, -GRAM_BYTES)):
        keys.append(grams[suffixes + depth + i] << 8 * max(GRAM_BYTES - remaining, 0))
    return keys


def _sort_rows(*keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices that sort rows by `keys`, and a mask of the sorted rows that start a run of equal keys."""
    order = np.lexsort(keys[::-1])
    return order, mark_run_starts(*(key[order] for key in keys))


def _run_start_indices(is_run_start: np.ndarray) -> np.ndarray:
    return np.repeat(np.flatnonzero(is_run_start), run_lengths(is_run_start))


def _is_non_singleton(is_run_start: np.ndarray) -> np.ndarray:
    return ~(is_run_start & np.roll(is_run_start, -1))
