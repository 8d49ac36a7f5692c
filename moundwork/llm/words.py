"""Vectorised word tokenisation over the UTF-8 bytes of a batch of texts."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from moundwork.llm.arrays import (
    run_offsets,
    mark_run_starts,
    enumerate_runs,
    mix64,
    chunk_slices,
)

WHITESPACE = b" \t\n\v\f\r"
# Every ASCII character other than a letter or a digit.
NON_ALPHANUMERIC = bytes(code for code in range(128) if not chr(code).isalnum())

# Intermediate arrays take tens of bytes per byte of text, so texts are processed in chunks of about this size.
CHUNK_BYTES = 2**19

_ROW_OVERHEAD_BYTES = 16
_GOLDEN_RATIO = 0x9E3779B97F4A7C15


def byte_sizes(texts: pa.Array) -> np.ndarray:
    """Return each text's byte length plus per-row overhead, for sizing chunks."""
    return (
        pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64)
        + _ROW_OVERHEAD_BYTES
    )


def text_chunks(
    batches: Iterable[pa.RecordBatch], chunk_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into chunks whose `text` column holds about `chunk_bytes` bytes."""
    for batch in batches:
        for part in chunk_slices(byte_sizes(batch["text"]), chunk_bytes):
            yield batch[part]


def concat_text_bytes(
    texts: pa.Array, terminator: bytes = b""
) -> tuple[bytes, np.ndarray]:
    """Concatenate texts, each followed by `terminator`, and return the bytes and text offsets. Nulls count as empty."""
    terminated = pc.binary_join_element_wise(
        texts.cast(pa.binary()).fill_null(b""), b"", terminator
    )
    bounds = run_offsets(pc.binary_length(terminated).to_numpy())
    return terminated.buffers()[2][: bounds[-1]].to_pybytes(), bounds


def byte_mask(data: bytes, byte_set: bytes) -> np.ndarray:
    return np.frombuffer(
        data.translate(bytes(code in byte_set for code in range(256))), bool
    )


class TokenisedTexts:
    """A batch of texts split into words: maximal runs of bytes not in `separators`, which must include the line feed.

    Words are indexed across the whole batch. Word i is `data[starts[i]:ends[i]]`, and text t has the words from
    `bounds[t]` up to `bounds[t + 1]`. Hashes and strings are computed with A-Z lowercased.
    """

    def __init__(self, texts: pa.Array, separators: bytes):
        self._separators = separators
        self.data, self.text_bounds = concat_text_bytes(texts, b"\n")
        edges = np.flatnonzero(np.diff(byte_mask(self.data, separators), prepend=True))
        self.starts = edges[0::2].copy()
        self.ends = edges[1::2].copy()
        self.bounds = np.searchsorted(self.starts, self.text_bounds)
        self.counts = np.diff(self.bounds)

    def texts(self) -> np.ndarray:
        """Return the index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def strings(self) -> pa.StringArray:
        word_bytes = self.data.lower().translate(None, self._separators)
        bounds = run_offsets(self.ends - self.starts).astype(np.int32)
        return pa.StringArray.from_buffers(
            len(self.starts), pa.py_buffer(bounds), pa.py_buffer(word_bytes)
        )

    def hashes(self) -> np.ndarray:
        """Compute a 64-bit hash of each word, reading eight bytes at a time."""
        uint64_view = np.ndarray(
            len(self.data), "<u8", self.data.lower() + bytes(8), strides=1
        )

        def read_blocks(positions: np.ndarray, remaining: np.ndarray) -> np.ndarray:
            return uint64_view[positions] << (8 * np.maximum(8 - remaining, 0)).astype(
                np.uint64
            )

        lengths = self.ends - self.starts
        hashes = (
            mix64(read_blocks(self.starts, lengths))
            + lengths.astype(np.uint64) * _GOLDEN_RATIO
        )
        long_words = np.flatnonzero(lengths > 8)
        run_idx, block_idx = enumerate_runs((lengths[long_words] - 1) // 8)
        word_idx = long_words[run_idx]
        offsets = 8 * block_idx + 8
        block_hashes = mix64(
            read_blocks(self.starts[word_idx] + offsets, lengths[word_idx] - offsets)
        )
        np.add.at(
            hashes,
            word_idx,
            mix64(block_hashes + offsets.astype(np.uint64) * _GOLDEN_RATIO),
        )
        return hashes

    def shingles(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the hashes of each text's `width`-word shingles in order, and the shingle count per text.

        A text with at least one but fewer than `width` words yields a single shingle of all its words.
        """
        counts = np.where(self.counts > 0, np.maximum(self.counts - width + 1, 1), 0)
        # Zero-pad after each text so that a short text's shingle does not extend into the next text.
        padded = np.insert(self.hashes(), np.repeat(self.bounds[1:], width), 0)
        hashes = padded[: len(padded) - width]
        for step in range(1, width):
            hashes = mix64(hashes) + padded[step : len(padded) - width + step]
        text_idx, position = enumerate_runs(counts)
        return (
            mix64(hashes[self.bounds[text_idx] + width * text_idx + position]),
            counts,
        )

    def shingle_sets(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Like `shingles`, but with each text's hashes sorted and deduplicated."""
        hashes, counts = self.shingles(width)
        bounds = run_offsets(counts).tolist()
        for start, end in zip(bounds, bounds[1:]):
            hashes[start:end].sort()
        text_idx = np.repeat(np.arange(len(counts)), counts)
        is_run_start = mark_run_starts(text_idx, hashes)
        return hashes[is_run_start], np.bincount(
            text_idx[is_run_start], minlength=len(counts)
        )
