"""Semantic deduplication of embeddings by cosine similarity, based on Abbas et al., "SemDeDup" (2023).

Spherical k-means partitions the unit sphere into cells, and vectors are compared only within a cell. Each vector has a
primary cell. Vectors near a boundary are also replicated to neighbouring cells, so that similar pairs on opposite sides
of the boundary are still compared.

A large cluster of near-duplicates attracts a centroid to its centre. The vectors within half the threshold angle of
their centroid form the cell's core. By the triangle inequality they are all pairwise linked, so those links are counted
without computing dot products, and the cluster takes linear rather than quadratic time.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moundwork.llm.arrays import (
    list_array_to_matrix,
    to_numpy_columns,
    to_list_array,
    chunk_slices,
)
from moundwork.llm.frames import (
    bounded_sample,
    prepare_for_arrow_udf,
    deduplicate_by_id,
)
from moundwork.llm.tiles import into_tiles, propagate_min_labels
from moundwork.operators.frames import alias_columns
from moundwork.operators.graphs import connected_components
from moundwork.operators.joins import broadcast_if_small, lookup_join
from moundwork.sources.scratch import materialise, temporary_tables

_K_MEANS_ITERATIONS = 10
_SAMPLES_PER_CELL = 16
_DOT_PRODUCT_BATCH_SIZE = 2**21
# Well above the rounding error of a cosine, so that a core never links a pair that a dot product would reject.
_CORE_MARGIN = 1e-9
_DIGEST_COLUMNS = ["high", "low"]
_CELL_KEY = ["dimension", "cell"]
_LINK_STATS_SCHEMA = "vec_id long, n_links long, lowest long"


def deduplicate_embeddings(
    vectors: DataFrame,
    threshold: float = 0.95,
    deviations: float = 3.5,
    sample_size: int = 65_536,
    tile_side: int = 1_500,
    seed: int = 0,
) -> DataFrame:
    """Link `vectors` (vec_id, embedding) whose cosine similarity, in double precision, is at least `threshold`.

    Returns one row per vector: vec_id, n_links (number of other vectors linked directly), component_id (the minimum id
    in its connected component) and kept (whether vec_id equals component_id). Vectors that are null, empty or zero, or
    contain null or non-finite values, have no links. Vectors of different dimensions are never linked. For duplicate
    ids, the row with the greatest embedding is used; rows with a null id are dropped.

    Centroids are fitted on at most `sample_size` vectors. The number of cells is about the square root of the row
    count, capped at a sixteenth of the sample. A link is missed only if its vectors differ across a cell boundary by
    more than `deviations` standard deviations of a random direction: by default 1 in 4,000 pairs at the threshold, and
    none with `math.inf`. Cells of any size are compared in tiles of about `tile_side` squared dot products.
    """
    vectors = deduplicate_by_id(
        vectors.select(F.col("vec_id").cast("long"), "embedding"), "vec_id", "embedding"
    )
    with temporary_tables() as persist:
        valid = vectors.filter(_is_valid_embedding("embedding"))
        valid = valid.withColumns(
            {name: F.xxhash64(F.lit(name), "embedding") for name in _DIGEST_COLUMNS}
        )
        aggregates = alias_columns(
            vec_id=F.min("vec_id"), copies=F.count("*"), embedding=F.first("embedding")
        )
        distinct = materialise(valid.groupBy(*_DIGEST_COLUMNS).agg(*aggregates))
        assigner = _build_cell_assigner(
            distinct, threshold, deviations, sample_size, seed
        )
        assigned = prepare_for_arrow_udf(distinct.drop(*_DIGEST_COLUMNS)).withColumn(
            "place", assigner("embedding")
        )
        assigned = materialise(
            assigned.select("vec_id", "copies", "embedding", "place.*")
        )
        link_stats = materialise(_compare_in_cells(assigned, threshold, tile_side))

        components = connected_components(
            link_stats.select("vec_id", "lowest")
        ).withColumnRenamed("node", "vec_id")
        link_counts = link_stats.groupBy("vec_id").agg(
            F.sum("n_links").alias("n_links")
        )
        n_links = F.coalesce("n_links", F.lit(0))
        component = F.coalesce("component", "vec_id")
        results = distinct.join(link_counts, "vec_id", "left").join(
            components, "vec_id", "left"
        )
        results = results.select(
            *_DIGEST_COLUMNS,
            *alias_columns(n_links=n_links + F.col("copies") - 1, component=component),
        )
        vector_results = lookup_join(
            valid.select("vec_id", *_DIGEST_COLUMNS), results, _DIGEST_COLUMNS
        )
        columns = alias_columns(
            n_links=n_links, component_id=component, kept=component == F.col("vec_id")
        )
        return persist(
            vectors.select("vec_id")
            .join(vector_results, "vec_id", "left")
            .select("vec_id", *columns)
        )


def spherical_k_means(points: np.ndarray, cells: int, threshold: float) -> np.ndarray:
    """Fit unit centroids to unit `points` given in random order. Initial centroids that would link to earlier ones are
    dropped, so that a large cluster of near-duplicates gets one cell instead of being replicated across many.
    """
    centroids = points[:cells]
    centroids = centroids[
        ~np.tril(centroids @ centroids.T >= threshold, -1).any(axis=1)
    ]
    chunks = list(
        chunk_slices(np.full(len(points), len(centroids)), _DOT_PRODUCT_BATCH_SIZE)
    )
    for _ in range(_K_MEANS_ITERATIONS):
        sums = np.zeros_like(centroids)
        for chunk in chunks:
            np.add.at(sums, (points[chunk] @ centroids.T).argmax(axis=1), points[chunk])
        centroids = _normalise_rows(
            np.where(sums.any(axis=1, keepdims=True), sums, centroids)
        )
    return centroids


def _is_valid_embedding(embedding: str) -> Column:
    is_finite = F.forall(embedding, lambda value: F.abs(value) < math.inf)
    return is_finite & F.exists(embedding, lambda value: value != 0)


def _normalise_rows(matrix: np.ndarray) -> np.ndarray:
    scaled = matrix / np.abs(matrix).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def _build_cell_assigner(
    distinct: DataFrame,
    threshold: float,
    deviations: float,
    sample_size: int,
    seed: int,
):
    """Build a column function that returns an embedding's `cells` (primary first) and `is_central` (near its centroid).

    Embeddings whose dimension is not the sample's most common one are assigned to a single cell with no centroid.
    """
    sample = (
        bounded_sample(distinct, "vec_id", sample_size, seed)
        .select("embedding")
        .toArrow()["embedding"]
    )
    if not len(sample):
        return lambda _: F.struct(
            *alias_columns(cells=F.array(F.lit(0)), is_central=F.lit(False))
        )
    dimension = pc.mode(pc.list_value_length(sample))[0]["mode"].as_py()
    points = _normalise_rows(
        list_array_to_matrix(
            sample.filter(pc.equal(pc.list_value_length(sample), dimension))
        )
    )
    n_cells = max(
        1, min(math.isqrt(distinct.count()), len(points) // _SAMPLES_PER_CELL)
    )
    # Safe to broadcast: the number of centroids is bounded by the sample size.
    centroids = distinct.sparkSession.sparkContext.broadcast(
        spherical_k_means(points, n_cells, threshold)
    )
    # Linked unit vectors are at most one chord length apart, so one of them is within half that distance of the
    # boundary between their primary cells. Projected onto one direction, the chord scales as 1 / sqrt(dimension).
    margin = (
        math.sqrt(max(2 - 2 * threshold, 0))
        / 2
        * min(1, deviations / math.sqrt(dimension))
    )
    core_threshold = math.sqrt(max(1 + threshold, 0) / 2) + _CORE_MARGIN

    def assign_batch(embeddings: pa.Array) -> pa.Array:
        matches_dimension = embeddings.value_lengths().to_numpy() == dimension
        matching = embeddings.filter(matches_dimension)
        chunks = chunk_slices(
            np.full(len(matching), len(centroids.value) + dimension),
            _DOT_PRODUCT_BATCH_SIZE,
        )
        assignments = [
            _assign_cells(
                _normalise_rows(list_array_to_matrix(matching[chunk])),
                centroids.value,
                margin,
                core_threshold,
            )
            for chunk in chunks
        ]
        fallback = pa.array(
            [([0], False)],
            pa.struct({"cells": pa.list_(pa.int32()), "is_central": pa.bool_()}),
        )
        return pa.concat_arrays([fallback, *assignments]).take(
            np.cumsum(matches_dimension) * matches_dimension
        )

    return F.arrow_udf(assign_batch, "struct<cells: array<int>, is_central: boolean>")


def _assign_cells(
    points: np.ndarray, centroids: np.ndarray, margin: float, core_threshold: float
) -> pa.Array:
    """Assign points to their primary cell, then to cells with a boundary within `margin`, and flag central points."""
    similarity = points @ centroids.T
    primary = similarity.argmax(axis=1)
    centroid_distances = np.sqrt(
        np.maximum(2 - 2 * centroids[primary] @ centroids.T, 0)
    )
    point, cell = np.nonzero(
        similarity.max(axis=1, keepdims=True) - similarity
        <= margin * centroid_distances + 1e-12
    )
    cells = to_list_array(
        cell[np.lexsort((cell != primary[point], point))].astype(np.int32),
        np.bincount(point),
    )
    return pa.StructArray.from_arrays(
        [cells, similarity.max(axis=1) >= core_threshold], ["cells", "is_central"]
    )


def _compare_in_cells(
    assigned: DataFrame, threshold: float, tile_side: int
) -> DataFrame:
    """Compute link statistics for all cells. Core vectors probe the rest of their cell in separate tiles."""
    assignments = _explode_cell_assignments(assigned, tile_side)
    core_size = F.col("core")
    in_core = F.col("in_core")
    core_stats = assignments.filter(in_core).select(
        "vec_id", F.col("core_copies") - F.col("copies"), "core_lowest"
    )

    is_core_pass = F.col("core_probes")
    n_probes = F.when(is_core_pass, core_size).otherwise(F.col("residents") - core_size)
    n_members = F.col("members") - F.when(is_core_pass, core_size).otherwise(0)
    passes = assignments.withColumn(
        "core_probes", F.explode(F.lit([False, True]))
    ).filter((n_probes > 0) & (n_members > 0))
    is_probe = F.col("is_home") & (in_core == is_core_pass)
    is_member = ~(in_core & is_core_pass)
    tiles = into_tiles(
        passes, "vec_id", is_probe, n_probes, n_members, tile_side, is_member
    )
    key = [*_CELL_KEY, "core_probes"]
    tiles = tiles.select(
        *key, "tile", "vec_id", "copies", "embedding", "cells", "as_probe", "as_member"
    )
    tile_stats = tiles.groupBy(*key, "tile").applyInArrow(
        lambda tile: _compare_tile(tile, threshold), _LINK_STATS_SCHEMA
    )
    return tile_stats.union(core_stats)


def _explode_cell_assignments(assigned: DataFrame, tile_side: int) -> DataFrame:
    """Return one row per vector and cell, with cell counts. Cores that fit in one tile aren't worth separating."""
    assignments = assigned.withColumn("dimension", F.size("embedding")).withColumn(
        "cell", F.explode("cells")
    )
    is_primary = F.col("cell") == F.col("cells")[0]
    is_central = is_primary & F.col("is_central")
    aggregates = alias_columns(
        residents=F.count_if(is_primary),
        members=F.count("*"),
        core=F.when(
            F.count_if(is_central) > tile_side, F.count_if(is_central)
        ).otherwise(0),
        core_copies=F.sum(F.when(is_central, F.col("copies"))),
        core_lowest=F.min(F.when(is_central, F.col("vec_id"))),
    )
    cell_stats = materialise(
        assignments.groupBy(*_CELL_KEY)
        .agg(*aggregates)
        .filter((F.col("residents") > 0) & (F.col("members") > 1))
    )
    with_stats = assignments.join(
        broadcast_if_small(cell_stats, cell_stats.count()), _CELL_KEY
    )
    return with_stats.withColumns(
        {"is_home": is_primary, "in_core": is_central & (F.col("core") > 0)}
    )


def _compare_tile(tile: pa.Table, threshold: float) -> pa.Table:
    """Return each linked vector's link count and minimum reachable id in the tile. Pairs are never shuffled."""
    tile = tile.sort_by("vec_id")
    ids, copies, cell, as_probe, as_member = to_numpy_columns(
        tile, "vec_id", "copies", "cell", "as_probe", "as_member"
    )
    probes = np.flatnonzero(as_probe)
    members = np.flatnonzero(as_member)
    points = _normalise_rows(list_array_to_matrix(tile["embedding"]))
    is_linked = (points[probes] @ points[members].T >= threshold) & (
        probes[:, None] != members
    )

    # Vectors replicated to each other's primary cells are compared twice; count the pair in the lower-numbered cell.
    cells = tile["cells"].combine_chunks()
    primary_cells = pc.list_element(cells, 0).to_numpy()[members]
    unique_cells, cell_indices = np.unique(cells.flatten(), return_inverse=True)
    in_cell = np.zeros((len(ids), len(unique_cells)), bool)
    in_cell[cells.value_parent_indices(), cell_indices] = True
    is_counted = is_linked & ~(
        (primary_cells < cell[0])
        & in_cell[probes][:, np.searchsorted(unique_cells, primary_cells)]
    )

    # Vectors that share this primary cell are compared in both directions, but a replica is never a probe.
    n_links = np.zeros(len(ids), np.int64)
    n_links[probes] += is_counted @ copies[members]
    n_links[members] += copies[probes] @ is_counted * (primary_cells != cell[0])
    min_ids = ids[propagate_min_labels(is_linked, probes, members, len(ids))]
    return pa.table({"vec_id": ids, "n_links": n_links, "lowest": min_ids}).filter(
        (n_links > 0) | (min_ids != ids)
    )
