"""Pairwise comparison of a group's rows in bounded-size tiles, without shuffling the pairs."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moundwork.llm.arrays import run_offsets, enumerate_runs, chunk_slices

_MATRIX_CELLS_PER_BATCH = 2**20
# Approximate per-pair speedup of matrix multiplication over enumerating the pairs.
_MATMUL_SPEEDUP = 200


def into_tiles(
    df: DataFrame,
    id_col: str,
    is_probe: Column,
    probe_count: Column,
    member_count: Column,
    side: int,
    is_member: Column | bool = True,
) -> DataFrame:
    """Replicate each group's rows into tiles so that every (probe, member) pair appears in exactly one tile.

    A row may be a probe, a member or both; `probe_count` and `member_count` are the group's counts or total weights.
    Adds `tile`, plus `as_probe` and `as_member` for the row's roles in that tile. A tile holds at most about `side` per
    role, so a group of any size is distributed over as many tasks as its comparisons require.
    """
    height, width = (
        F.greatest(F.ceil(count / side), F.lit(1))
        for count in (probe_count, member_count)
    )
    tile_row = F.when(is_probe, F.pmod(F.xxhash64(id_col, F.lit("row")), height))
    tile_column = F.when(
        F.lit(is_member), F.pmod(F.xxhash64(id_col, F.lit("column")), width)
    )
    member_tiles = F.coalesce(
        F.sequence(tile_column, height * width - 1, width), F.array()
    )
    probe_tiles = F.coalesce(
        F.sequence(tile_row * width, tile_row * width + width - 1), F.array()
    )
    tile = F.col("tile")
    roles = {
        "as_probe": tile_row.eqNullSafe(F.floor(tile / width)),
        "as_member": tile_column.eqNullSafe(tile % width),
    }
    return df.withColumn(
        "tile", F.explode(F.array_union(member_tiles, probe_tiles))
    ).withColumns(roles)


def intersection_sizes(left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
    """Return the intersection size of every pair of left and right sets.

    Values that are frequent on both sides are counted by matrix multiplication, and the rest by enumerating pairs.
    """
    values, codes = np.unique(np.concatenate([*left, *right]), return_inverse=True)
    sizes = [[len(members) for members in side] for side in (left, right)]
    codes = np.split(codes, [sum(sizes[0])])
    counts = [np.bincount(side_codes, minlength=len(values)) for side_codes in codes]
    postings = [
        np.repeat(np.arange(len(side_sizes)), side_sizes)[np.argsort(side_codes)]
        for side_sizes, side_codes in zip(sizes, codes)
    ]
    starts = [run_offsets(side_counts) for side_counts in counts]
    pair_counts = counts[0] * counts[1]
    overlaps = np.zeros((len(left), len(right)), np.int64)

    def build_incidence(side: int, value_codes: np.ndarray) -> np.ndarray:
        matrix = np.zeros((overlaps.shape[side], len(value_codes)), np.float32)
        column, position = enumerate_runs(counts[side][value_codes])
        matrix[postings[side][starts[side][value_codes[column]] + position], column] = 1
        return matrix

    is_common = pair_counts * _MATMUL_SPEEDUP >= overlaps.size
    common = np.flatnonzero(is_common)
    rare = np.flatnonzero(~is_common & (pair_counts > 0))
    for part in chunk_slices(
        np.full(len(common), sum(overlaps.shape)), _MATRIX_CELLS_PER_BATCH
    ):
        overlaps += (
            build_incidence(0, common[part]) @ build_incidence(1, common[part]).T
        ).astype(np.int64)
    for part in chunk_slices(pair_counts[rare], _MATRIX_CELLS_PER_BATCH):
        run_idx, position = enumerate_runs(pair_counts[rare[part]])
        value_idx = rare[part][run_idx]
        row, column = np.divmod(position, counts[1][value_idx])
        np.add.at(
            overlaps,
            (
                postings[0][starts[0][value_idx] + row],
                postings[1][starts[1][value_idx] + column],
            ),
            1,
        )
    return overlaps


def propagate_min_labels(
    adjacency: np.ndarray, rows: np.ndarray, columns: np.ndarray, n_nodes: int
) -> np.ndarray:
    """Find the connected components of an adjacency matrix block by min-label propagation and pointer jumping."""
    row_has_edge = adjacency.any(axis=1)
    column_has_edge = adjacency.any(axis=0)
    adjacency = adjacency[row_has_edge][:, column_has_edge]
    rows = rows[row_has_edge]
    columns = columns[column_has_edge]
    labels = np.arange(n_nodes)
    while True:
        new_labels = labels.copy()
        for nodes, neighbours, edges in (
            (rows, columns, adjacency),
            (columns, rows, adjacency.T),
        ):
            neighbour_min = np.where(edges, labels[neighbours], n_nodes).min(
                axis=1, initial=n_nodes
            )
            np.minimum.at(
                new_labels,
                np.concatenate([nodes, labels[nodes]]),
                np.tile(neighbour_min, 2),
            )
        if np.array_equal(new_labels[new_labels], labels):
            return labels
        labels = new_labels[new_labels]
