"""Mix data sources by target weight into shuffled, equally sized shards.

Each source's documents are concatenated in a seeded order, repeated if necessary, and split into blocks up to the
source's target. A splitting tree assigns the blocks to shards. Every source therefore contributes exactly its target,
no word is repeated until all of its source's words have been used once, and no global sort is needed.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from fractions import Fraction
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moundwork.errors import SetupError
from moundwork.llm.arrays import to_numpy_columns
from moundwork.llm.frames import (
    document_texts,
    prepare_for_arrow_udf,
    join_metadata,
    deduplicate_by_id,
    make_text_udf,
)
from moundwork.llm.splitting_tree import SplittingTree
from moundwork.llm.words import WHITESPACE, TokenisedTexts, text_chunks
from moundwork.operators.frames import shuffle_partitions
from moundwork.operators.sequences import RunningAggregate, with_running_aggregates
from moundwork.sources.scratch import materialise, temporary_tables

MAX_SOURCES = 100_000

Source = str | None
Weights = Mapping[Source, float] | Callable[[Sequence[Source]], Sequence[float]]

_SEGMENT_COLUMNS = ["shard", "position", "offset", "repeat", "first_word", "n_words"]


class Mix(NamedTuple):
    """The result of `mix_sources`.

    `documents` has one row per document: doc_id, source, size, source_size, target (for its source) and taken (words
    sampled, including repeats). `pieces` has one row per segment, a contiguous range of a document's words in a block:
    doc_id, source, first_word, n_words, repeat (zero-based), shard, position (of the block in the shard) and offset
    (within the block).
    """

    documents: DataFrame
    pieces: DataFrame


def mix_sources(
    docs: DataFrame,
    weights: Weights,
    share: float = 1.0,
    most_repeats: int = 3,
    block_words: int = 1_024,
    shard_blocks: int = 512,
    seed: int = 0,
) -> Mix:
    """Plan a mix of `docs` (doc_id, text, source) with `share` times their word count, in proportion to `weights`.

    `weights` is either a mapping from source to weight (missing sources default to 0) or a function from all sources
    (sorted by code point, null last) to their weights. Each source is capped at `most_repeats` epochs, and any
    shortfall is redistributed to the others. Up to `MAX_SOURCES` sources of any size are supported. The result is
    deterministic for the same rows and seed.

    Words are split on ASCII whitespace. Null and blank texts have size 0 and are never sampled. Null is treated as a
    regular source. For duplicate ids, the row with the greatest text is used; rows with a null id are dropped.
    """
    docs = deduplicate_by_id(
        docs.select(
            F.col("doc_id").cast("long"), "text", F.col("source").cast("string")
        )
    )
    word_count = make_text_udf(
        lambda texts: pa.array(TokenisedTexts(texts, WHITESPACE).counts), "long"
    )("text")
    with temporary_tables() as persist:
        doc_sizes = materialise(
            prepare_for_arrow_udf(docs).select(
                "doc_id", "source", word_count.alias("size")
            )
        )
        sources = _build_source_table(doc_sizes, weights, share, most_repeats)
        # Safe to broadcast: there are at most MAX_SOURCES rows.
        source_lookup = F.broadcast(docs.sparkSession.createDataFrame(sources))

        def join_sources(df: DataFrame) -> DataFrame:
            return df.join(
                source_lookup, F.col("source").cast("binary").eqNullSafe(F.col("name"))
            )

        with_sort_key = doc_sizes.filter(F.col("size") > 0).withColumn(
            "draw", F.xxhash64("doc_id", F.lit(seed))
        )
        doc_offsets = with_running_aggregates(
            with_sort_key,
            ["source"],
            ["draw", "doc_id"],
            before=RunningAggregate(F.sum, F.col("size")),
        )
        tree = SplittingTree(
            -(-sources["quota"].to_numpy() // block_words), shard_blocks, seed
        )
        segments = _split_into_blocks(join_sources(doc_offsets), block_words).join(
            _assign_blocks_to_shards(doc_sizes, tree), ["number", "block"]
        )
        segments = persist(segments.select("doc_id", "source", *_SEGMENT_COLUMNS))

        sampled_counts = segments.groupBy("doc_id").agg(F.sum("n_words").alias("taken"))
        documents = (
            join_sources(doc_sizes)
            .join(sampled_counts, "doc_id", "left")
            .fillna(0, "taken")
        )
        return Mix(
            persist(
                documents.select(
                    "doc_id", "source", "size", "source_size", "target", "taken"
                )
            ),
            segments,
        )


def attach_segment_text(docs: DataFrame, segments: DataFrame) -> DataFrame:
    """Add the text to each segment of a mix of `docs`. Each shard is in a single partition, sorted in word order."""
    doc_segments = segments.groupBy("doc_id", "source").agg(
        F.collect_list(F.struct(*_SEGMENT_COLUMNS)).alias("pieces")
    )
    schema = ", ".join(
        [
            "doc_id long",
            "source string",
            *(f"{name} long" for name in _SEGMENT_COLUMNS),
            "text string",
        ]
    )
    with_text = join_metadata(document_texts(docs), doc_segments, "inner").mapInArrow(
        _slice_texts, schema
    )
    return with_text.repartition("shard").sortWithinPartitions(
        "shard", "position", "offset"
    )


def capped_targets(
    sizes: Sequence[int], weights: Sequence[float], total: Fraction, cap: int
) -> list[Fraction]:
    """Allocate `total` by weight, capping each source at `cap` times its size and redistributing excess by weight."""
    if any(weight < 0 for weight in weights):
        raise ValueError("Weights must not be negative.")
    source_weights = {
        source: Fraction(weight) for source, weight in enumerate(weights) if weight
    }
    targets = [Fraction(0)] * len(sizes)
    remaining_weight = sum(source_weights.values())
    # Sources with the lowest size-to-weight ratio reach their caps first.
    for source in sorted(
        source_weights, key=lambda source: sizes[source] / source_weights[source]
    ):
        targets[source] = min(
            Fraction(cap * sizes[source]),
            total * source_weights[source] / remaining_weight,
        )
        total = total - targets[source]
        remaining_weight = remaining_weight - source_weights[source]
    return targets


def _build_source_table(
    doc_sizes: DataFrame, weights: Weights, share: float, most_repeats: int
) -> pa.Table:
    """Return each source's number, name (as bytes, which sort in code point order), size, target and word quota."""
    totals = doc_sizes.groupBy(F.col("source").cast("binary").alias("name")).agg(
        F.sum("size").alias("source_size")
    )
    sources = totals.orderBy(F.asc_nulls_last("name")).limit(MAX_SOURCES + 1).toArrow()
    if len(sources) > MAX_SOURCES:
        raise SetupError(
            f"There are more than {MAX_SOURCES} sources; group them into the classes to be weighted."
        )
    names = [
        None if name is None else name.decode(errors="replace")
        for name in sources["name"].to_pylist()
    ]
    sizes = sources["source_size"].to_pylist()
    source_weights = (
        weights(names)
        if callable(weights)
        else [weights.get(name, 0) for name in names]
    )
    targets = capped_targets(
        sizes, source_weights, Fraction(share) * sum(sizes), most_repeats
    )
    return (
        sources.append_column("number", pa.array(range(len(sources)), pa.int64()))
        .append_column("target", pa.array(map(float, targets), pa.float64()))
        .append_column("quota", pa.array(map(round, targets), pa.int64()))
    )


def _split_into_blocks(doc_offsets: DataFrame, block_words: int) -> DataFrame:
    """Return one row per document, epoch and overlapping block, up to the source's quota."""
    doc_offset = F.coalesce("before", F.lit(0))
    quota = F.col("quota")
    last_repeat = F.call_function(
        "div", quota - 1 - doc_offset, F.nullif(F.col("source_size"), F.lit(0))
    )
    repeats = doc_offsets.withColumn(
        "repeat",
        F.explode(F.when(doc_offset < quota, F.sequence(F.lit(0), last_repeat))),
    )
    start = doc_offset + F.col("repeat") * F.col("source_size")
    end = F.least(start + F.col("size"), quota)
    first_block, last_block = (
        F.call_function("div", offset, F.lit(block_words))
        for offset in (start, end - 1)
    )
    block_start = F.col("block") * block_words
    seg_start = F.greatest(start, block_start)
    seg_end = F.least(end, block_start + block_words)
    columns = {
        "offset": seg_start - block_start,
        "first_word": seg_start - start,
        "n_words": seg_end - seg_start,
    }
    return repeats.withColumn(
        "block", F.explode(F.sequence(first_block, last_block))
    ).withColumns(columns)


def _assign_blocks_to_shards(df: DataFrame, tree: SplittingTree) -> DataFrame:
    """Return the shard and position for each (source number, block) pair."""
    shards = df.sparkSession.range(
        tree.shards, numPartitions=max(1, min(tree.shards, shuffle_partitions(df)))
    )
    assignments = shards.mapInArrow(
        partial(_generate_shard_assignments, tree=tree),
        "shard long, position long, number long, block long",
    )
    # Without the hint, Spark would estimate the output size from the shard ids alone and broadcast it.
    return assignments.hint("shuffle_hash")


def _generate_shard_assignments(
    batches: Iterable[pa.RecordBatch], tree: SplittingTree
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for shard in batch["id"].to_pylist():
            source_ids, block_ids = tree.blocks(shard)
            shard_columns = {
                "shard": np.full(len(block_ids), shard),
                "position": np.arange(len(block_ids)),
            }
            yield pa.record_batch(
                {**shard_columns, "number": source_ids, "block": block_ids}
            )


def _slice_texts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in text_chunks(batches):
        words, segments = TokenisedTexts(
            chunk["text"], WHITESPACE
        ), pa.RecordBatch.from_struct_array(chunk["pieces"].flatten())
        doc_indices = np.repeat(np.arange(len(chunk)), chunk["pieces"].value_lengths())
        first_word, n_words = to_numpy_columns(segments, "first_word", "n_words")
        start_indices = words.bounds[doc_indices] + first_word
        byte_ranges = zip(
            words.starts[start_indices].tolist(),
            words.ends[start_indices + n_words - 1].tolist(),
        )
        texts = pa.array(
            [words.data[start:end] for start, end in byte_ranges], pa.binary()
        ).view(pa.string())
        doc_columns = {
            name: chunk[name].take(doc_indices) for name in ("doc_id", "source")
        }
        yield pa.record_batch(
            {
                **doc_columns,
                **{name: segments[name] for name in _SEGMENT_COLUMNS},
                "text": texts,
            }
        )
