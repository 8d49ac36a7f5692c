"""Near-duplicate document clustering by MinHash LSH with tensored banding (Andoni and Indyk, 2006; Christiani, 2019).

Each document gets 20 half keys of 3 minhashes each, and every pair of half keys is the bucket key of one hash table.
This yields 190 tables of 6 minhashes from 60 minhashes instead of 1,140. The false negative rate is 1 in 70,000 at a
Jaccard similarity of 0.8, and 1 in 5 million at 0.85.

Bucket collisions only generate candidates; every edge is verified against the full shingle sets. Buckets are never
expanded into all pairs. Instead, buckets with the same minimum doc_id (the hub) are merged into one star, so a document
is shuffled to a few stars rather than 190 buckets. Each member is first compared with its hub, which resolves duplicate
clusters of any size in linear time. If a star still spans several components, the members outside its largest component
are then compared with all members.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moundwork.llm.arrays import (
    run_offsets,
    mark_run_starts,
    to_numpy_columns,
    matrix_to_list_array,
    mix64,
    rebatch_by_group,
)
from moundwork.llm.frames import document_texts, prepare_for_arrow_udf, join_metadata
from moundwork.llm.tiles import into_tiles, propagate_min_labels, intersection_sizes
from moundwork.llm.words import WHITESPACE, TokenisedTexts, text_chunks
from moundwork.operators.frames import alias_columns
from moundwork.operators.graphs import connected_components
from moundwork.operators.joins import lookup_join
from moundwork.sources.scratch import materialise, release_shuffles, temporary_tables

# Approximate size of each side of a tile; a single long text may exceed it. Short texts are given a minimum weight.
TILE_BYTES = 2**20
_MIN_ROW_WEIGHT = 2**11

_DIGEST_COLUMNS = ["high", "low"]
_SKETCH_SCHEMA = "doc_id long, n_shingles long, high long, low long, halves array<long>"


@dataclass(frozen=True)
class SimilarityConfig:
    """Near duplicates have a Jaccard similarity of at least `percent` over shingles of `shingle_words` words."""

    shingle_words: int = 5
    percent: int = 80
    half_keys: int = 20
    hashes_per_half: int = 3

    def shingle_sets(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        return TokenisedTexts(texts, WHITESPACE).shingle_sets(self.shingle_words)

    def is_reached(self, overlap: np.ndarray, summed_sizes: np.ndarray) -> np.ndarray:
        return 100 * overlap >= self.percent * (summed_sizes - overlap)


def find_near_duplicates(
    docs: DataFrame, likeness: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Cluster near duplicates and return one row per document: doc_id, n_shingles, component_id and kept.

    component_id is the minimum doc_id in the connected component, and kept is true for that document.

    Texts are tokenised on ASCII whitespace, with A-Z lowercased. A text shorter than the shingle size yields a single
    shingle. Null and blank texts have no shingles and match nothing. Duplicate ids are resolved by keeping the greatest
    text; rows with a null id are dropped.
    """
    texts = document_texts(docs)
    with temporary_tables() as keep:
        sketches = materialise(
            prepare_for_arrow_udf(texts).mapInArrow(
                partial(_compute_sketches, likeness=likeness), _SKETCH_SCHEMA
            )
        )
        by_digest = sketches.filter(F.col("n_shingles") > 0).groupBy(
            *_DIGEST_COLUMNS, "halves"
        )
        unique_sketches = materialise(by_digest.agg(F.min("doc_id").alias("doc_id")))
        doc_hubs = _find_bucket_hubs(unique_sketches)
        release_shuffles(docs.sparkSession)
        weight = F.least(
            F.greatest(F.octet_length("text"), F.lit(_MIN_ROW_WEIGHT)),
            F.lit(TILE_BYTES),
        )
        candidates = materialise(
            join_metadata(texts, doc_hubs, "inner").withColumn("weight", weight)
        )
        release_shuffles(docs.sparkSession)

        members = candidates.select("doc_id", "weight", F.explode("hubs").alias("hub"))
        hub_components = connected_components(
            _find_similarity_edges(
                _build_hub_probe_tiles(members), candidates, likeness
            )
        )
        unmerged_tiles = _build_unmerged_probe_tiles(
            _with_component(members, hub_components)
        )
        merged_components = connected_components(
            _find_similarity_edges(unmerged_tiles, candidates, likeness)
        )
        remapped = lookup_join(
            hub_components, merged_components.toDF("component", "merged"), ["component"]
        )
        components = merged_components.union(
            remapped.select("node", F.coalesce("merged", "component"))
        )

        digest_components = _with_component(unique_sketches, components).select(
            *_DIGEST_COLUMNS, "component"
        )
        labelled = lookup_join(
            sketches.drop("halves"), digest_components, _DIGEST_COLUMNS
        )
        component = F.coalesce("component", "doc_id")
        columns = alias_columns(
            component_id=component, kept=component == F.col("doc_id")
        )
        return keep(labelled.select("doc_id", "n_shingles", *columns))


def _find_bucket_hubs(sketches: DataFrame) -> DataFrame:
    """Return each document that has a bucket collision, with `hubs`: the minimum doc_ids of its shared buckets."""
    with temporary_tables() as keep:
        half_keys = sketches.select("doc_id", F.explode("halves").alias("half"))
        # A half key unique to one document cannot cause a collision. Pruning these skips bucketing for most documents.
        with_counts = lookup_join(
            half_keys,
            half_keys.groupBy("half").count().filter(F.col("count") > 1),
            ["half"],
        )
        shared_halves = (
            with_counts.filter(F.col("count") > 1)
            .groupBy("doc_id")
            .agg(F.sort_array(F.collect_list("half")).alias("all"))
        )
        first_halves = shared_halves.select(
            "doc_id", "all", F.posexplode("all").alias("place", "first")
        )
        remaining_halves = F.slice("all", F.col("place") + 2, F.size("all"))
        pairs = first_halves.select(
            "doc_id", "first", F.explode(remaining_halves).alias("second")
        )
        bucket_keys = materialise(
            pairs.select(F.xxhash64("first", "second").alias("bucket"), "doc_id")
        )

        buckets = (
            bucket_keys.groupBy("bucket")
            .agg(*alias_columns(hub=F.min("doc_id"), size=F.count("*")))
            .filter(F.col("size") > 1)
        )
        with_hubs = lookup_join(bucket_keys, buckets.drop("size"), ["bucket"]).filter(
            F.col("hub").isNotNull()
        )
        return keep(with_hubs.groupBy("doc_id").agg(F.collect_set("hub").alias("hubs")))


def _with_component(df: DataFrame, components: DataFrame) -> DataFrame:
    joined = df.join(components.withColumnRenamed("node", "doc_id"), "doc_id", "left")
    return joined.withColumn("component", F.coalesce("component", "doc_id"))


def _build_tiles(members: DataFrame, sizes: DataFrame, is_probe: Column) -> DataFrame:
    with_sizes = lookup_join(
        members, sizes.filter(F.col("probes") > 0), ["hub"]
    ).filter(F.col("probes").isNotNull())
    return into_tiles(
        with_sizes, "doc_id", is_probe, F.col("probes"), F.col("members"), TILE_BYTES
    )


def _build_hub_probe_tiles(members: DataFrame) -> DataFrame:
    sizes = members.groupBy("hub").agg(
        *alias_columns(probes=F.lit(1), members=F.sum("weight"))
    )
    return _build_tiles(
        members.withColumn("component", F.col("doc_id")),
        sizes,
        F.col("doc_id") == F.col("hub"),
    )


def _build_unmerged_probe_tiles(members: DataFrame) -> DataFrame:
    """Build tiles whose probes are the members outside each star's largest component. Skip single-component stars."""
    members = materialise(members)
    component_weights = members.groupBy("hub", "component").agg(
        F.sum("weight").alias("weight")
    )
    largest = F.max(F.struct("weight", "component"))
    sizes = alias_columns(
        probes=F.sum("weight") - largest["weight"],
        members=F.sum("weight"),
        largest=largest["component"],
    )
    return _build_tiles(
        members,
        component_weights.groupBy("hub").agg(*sizes),
        F.col("component") != F.col("largest"),
    )


def _find_similarity_edges(
    tiles: DataFrame, candidates: DataFrame, likeness: SimilarityConfig
) -> DataFrame:
    """Return edges connecting the components of all similar probe-member pairs, at most one per tile row."""
    assignments = tiles.select(
        "hub", "tile", "doc_id", "component", "as_probe", "as_member"
    )
    with_text = join_metadata(
        candidates.select("doc_id", "text"), assignments, "inner"
    ).repartition("hub", "tile")
    verify = partial(_verify_tiles, likeness=likeness)
    return with_text.sortWithinPartitions("hub", "tile", "component").mapInArrow(
        verify, "node long, lower long"
    )


def _compute_sketches(
    batches: Iterable[pa.RecordBatch], likeness: SimilarityConfig
) -> Iterator[pa.RecordBatch]:
    """Compute each document's shingle count, a 128-bit digest of its shingle set, and its half keys."""
    seeds = mix64(
        np.arange(1, likeness.half_keys * likeness.hashes_per_half + 1, dtype=np.uint64)
    )
    masks = seeds.astype(np.uint32)
    multipliers = (seeds >> 32).astype(np.uint32) | 1
    for chunk in text_chunks(batches):
        shingles, sizes = likeness.shingle_sets(chunk["text"])
        non_empty = np.flatnonzero(sizes)
        starts, shingles32 = run_offsets(sizes)[non_empty], shingles.astype(np.uint32)
        digests = np.zeros((len(_DIGEST_COLUMNS), len(chunk)), np.uint64)
        digests[:, non_empty] = [
            np.add.reduceat(values, starts) for values in (shingles, mix64(shingles))
        ]

        minhashes = np.zeros((len(seeds), len(chunk)), np.uint64)
        for row, mask, multiplier in zip(minhashes, masks, multipliers):
            row[non_empty] = np.minimum.reduceat(
                (shingles32 ^ mask) * multiplier, starts
            )
        half_keys = seeds[: likeness.half_keys, None]
        for part in np.split(minhashes, likeness.hashes_per_half):
            half_keys = mix64(half_keys + part)
        columns = {
            **dict(zip(_DIGEST_COLUMNS, digests.view(np.int64))),
            "halves": matrix_to_list_array(half_keys.view(np.int64).T),
        }
        yield pa.record_batch(
            {"doc_id": chunk["doc_id"], "n_shingles": sizes, **columns}
        )


def _verify_tiles(
    batches: Iterable[pa.RecordBatch], likeness: SimilarityConfig
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_group(text_chunks(batches), "hub", "tile"):
        shingles, sizes = likeness.shingle_sets(batch["text"])
        shingle_sets = np.split(shingles, np.cumsum(sizes))
        components, is_probe, is_member = to_numpy_columns(
            batch, "component", "as_probe", "as_member"
        )
        min_components = components.copy()
        for tile in np.split(
            np.arange(len(batch)),
            np.flatnonzero(mark_run_starts(*to_numpy_columns(batch, "hub", "tile")))[
                1:
            ],
        ):
            probes, members = tile[is_probe[tile]], tile[is_member[tile]]
            if probes.size and members.size:
                overlap = intersection_sizes(
                    [shingle_sets[row] for row in probes],
                    [shingle_sets[row] for row in members],
                )
                is_similar = likeness.is_reached(
                    overlap, sizes[probes, None] + sizes[members]
                )
                min_labels = propagate_min_labels(
                    is_similar, probes - tile[0], members - tile[0], len(tile)
                )
                min_components[tile] = components[tile[min_labels]]
        yield pa.record_batch({"node": components, "lower": min_components}).filter(
            components != min_components
        )
