"""Distributed, histogram-based random forest regression for large datasets.

The algorithm follows Spark ML: a Poisson bootstrap per tree, 32 quantile bins per feature, and at each node the split
that most reduces squared error across all features. However, Spark ML caches a weight and a node for every row and
tree, and processes them one at a time. Here each row stores only its bins, its target and a random key from which the
per-tree weights are derived. Tasks compute histograms over blocks of rows, and the histograms are shuffled by tree.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from random import Random
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from moundwork.operators.sampling import sample_rows

# Pickle this module by value so that executors don't need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

BINS = 32
# Trees are stored as complete binary trees, so their size doubles with each level.
MAX_DEPTH = 12
ROWS_PER_BLOCK = 400_000

# Maximum number of features for which a joint histogram over all bin combinations is feasible.
_MAX_FEATURES_FOR_CELLS = 3
# Sample size for computing bin thresholds, as in Spark ML. Training still uses all rows.
_THRESHOLD_SAMPLE_ROWS = 10_000
_MIN_TILES_PER_BLOCK = 4
_WEIGHT_BITS = 16
_TREE_SCHEMA = (
    "tree long, splits array<long>, values array<double>, gains array<double>"
)


class Tree(NamedTuple):
    """An array-backed regression tree. Node 1 is the root, and node n has children 2n and 2n + 1.

    A split is encoded as feature * BINS + the last bin that goes left; a node with no gain sends all bins left.
    `values` holds the leaf predictions, and `gains` the total reduction in squared error per feature.
    """

    splits: np.ndarray
    values: np.ndarray
    gains: np.ndarray

    @classmethod
    def root(cls, feature_count: int) -> Tree:
        return cls(np.zeros(1, np.int64), np.zeros(1), np.zeros(feature_count))

    def leaves(self, bins: np.ndarray) -> np.ndarray:
        """Return the zero-based leaf index for each row of `bins`."""
        features = self.splits // BINS
        split_bins = (self.splits % BINS).astype(np.uint8)
        row_offsets = np.arange(0, bins.size, bins.shape[1])
        nodes = np.ones(len(bins), np.int64)
        for _ in range(len(self.splits).bit_length() - 1):
            goes_right = bins.take(
                features.take(nodes) + row_offsets
            ) > split_bins.take(nodes)
            nodes += nodes
            nodes += goes_right
        return nodes - len(self.splits)

    def histogram(
        self, bins: np.ndarray, weights: np.ndarray, sums: np.ndarray
    ) -> np.ndarray:
        """Sum the row weights and weighted targets by feature, leaf and bin."""
        offsets = self.leaves(bins) * BINS
        return np.array(
            [
                _build_histogram(offsets + col, weights, sums, len(self.values) * BINS)
                for col in bins.T
            ]
        )

    def deepened(self, histogram: np.ndarray) -> Tree:
        """Return the tree with each leaf split for maximum gain, given the histogram over all rows."""
        leaf_count = len(self.values)
        feature_count = len(self.gains)
        left = (
            histogram.reshape(feature_count, 2, leaf_count, BINS)
            .cumsum(-1)
            .transpose(1, 2, 0, 3)
        )
        weights, sums = np.stack([left, left[..., -1:] - left], 1).reshape(
            2, 2, leaf_count, -1
        )
        means = sums / np.maximum(weights, 1)
        gains = (
            weights.prod(0) / np.maximum(weights.sum(0), 1) * (means[0] - means[1]) ** 2
        )
        best = np.where(gains.max(1) > 0, gains.argmax(1), BINS - 1)
        new_gains = np.bincount(best // BINS, gains.max(1), feature_count)
        return Tree(
            np.append(self.splits, best),
            means[:, np.arange(leaf_count), best].T.ravel(),
            self.gains + new_gains,
        )


@dataclass(frozen=True)
class BinnedForest:
    """A fitted random forest and its per-feature bin thresholds."""

    thresholds: list[list[float]]
    trees: list[Tree]

    @classmethod
    def fit(
        cls, rows: DataFrame, row_count: int, trees: int, depth: int, seed: int
    ) -> BinnedForest:
        """Fit a forest that predicts `target` from `inputs`, an array of non-null doubles.

        `rows` must have a `lot` column; see `with_random_key`. If the target sums are exact, the result is
        independent of partitioning and cluster size.
        """
        if not 1 <= depth <= MAX_DEPTH:
            raise ValueError(f"The depth must be from 1 to {MAX_DEPTH}, not {depth}.")
        sample = (
            sample_rows(rows, _THRESHOLD_SAMPLE_ROWS, seed)
            .toArrow()["inputs"]
            .combine_chunks()
        )
        thresholds = [
            _compute_bin_thresholds(values) for values in _to_matrix(sample).T
        ]
        tiles = _Tiles(rows, row_count, thresholds, trees, seed)
        grow = (
            _grow_from_cells
            if len(thresholds) <= _MAX_FEATURES_FOR_CELLS
            else _grow_by_levels
        )
        return cls(thresholds, grow(tiles, len(thresholds), depth))

    def estimate(self, features: Column) -> Column:
        """Return the mean prediction across all trees."""
        thresholds, trees = self.thresholds, self.trees

        def predict_batch(values: pa.Array) -> pa.Array:
            bins = _bin_features(values, thresholds)
            return pa.array(
                sum(tree.values.take(tree.leaves(bins)) for tree in trees) / len(trees)
            )

        return F.arrow_udf(predict_batch, "double")(features)

    def importances(self) -> list[float]:
        """Return each feature's normalised gain, averaged over the trees with non-zero gain."""
        scores = sum(tree.gains / (tree.gains.sum() or 1) for tree in self.trees)
        return (scores / (scores.sum() or 1)).tolist()

    def save(self, spark: SparkSession, path: str) -> None:
        columns = {
            "thresholds": pa.array([self.thresholds], pa.list_(pa.list_(pa.float64())))
        }
        columns |= {
            name: [list(arrays)] for name, arrays in zip(Tree._fields, zip(*self.trees))
        }
        spark.createDataFrame(pa.table(columns)).write.parquet(f"{path}/trees")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> BinnedForest:
        thresholds, *fields = spark.read.parquet(f"{path}/trees").first()
        return cls(
            thresholds, [Tree(*map(np.array, arrays)) for arrays in zip(*fields)]
        )


class _Tiles:
    """Binned rows in blocks of bounded size. Each task processes one tile: a block and a subset of the trees."""

    def __init__(
        self,
        rows: DataFrame,
        row_count: int,
        thresholds: Sequence[list[float]],
        trees: int,
        seed: int,
    ):
        def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            parts = [
                (
                    _bin_features(batch["inputs"], thresholds),
                    batch["lot"],
                    batch["target"],
                )
                for batch in batches
            ]
            if parts:
                buffers = [[np.concatenate(arrays).tobytes()] for arrays in zip(*parts)]
                yield pa.record_batch(buffers, ["bins", "lots", "targets"])

        n_blocks = math.ceil(row_count / ROWS_PER_BLOCK)
        cores = rows.sparkSession.sparkContext.defaultParallelism
        n_groups = min(trees, max(_MIN_TILES_PER_BLOCK, cores // n_blocks))
        packed_df = rows.repartition(n_blocks, "lot").mapInArrow(
            pack, "bins binary, lots binary, targets binary"
        )
        blocks_df = packed_df.withColumn("block", F.spark_partition_id())
        tiles_df = blocks_df.withColumn(
            "share", F.explode(F.lit(list(range(n_groups))))
        )
        tiles_df = tiles_df.withColumn(
            "trees", F.sequence("share", F.lit(trees - 1), F.lit(n_groups))
        )
        self.frame = tiles_df.repartitionById(
            n_blocks * n_groups, F.col("block") * n_groups + F.col("share")
        )
        self.tree_count = trees
        self._seed = seed
        self._reducers = min(trees, n_blocks * n_groups)

    def grow(
        self,
        histogram_fn: Callable[..., np.ndarray],
        tree_fn: Callable[[int, np.ndarray], Tree],
    ) -> list[Tree]:
        """In one pass, sum `histogram_fn(tree_id, bins, weights, sums)` over blocks and apply `tree_fn` per tree."""
        rng = Random(self._seed)
        multipliers = [
            np.uint64(rng.getrandbits(64) | 1) for _ in range(self.tree_count)
        ]

        def compute_histograms(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            quantiles = _poisson_quantiles()
            for tile in (tile for batch in batches for tile in batch.to_pylist()):
                random_keys = np.frombuffer(tile["lots"], np.uint64)
                targets = np.frombuffer(tile["targets"])
                bins = np.frombuffer(tile["bins"], np.uint8).reshape(
                    len(random_keys), -1
                )
                for tree_id in tile["trees"]:
                    draws = quantiles.take(
                        (
                            (random_keys * multipliers[tree_id]) >> (64 - _WEIGHT_BITS)
                        ).view(np.int64)
                    )
                    in_bag = np.flatnonzero(draws > 0)
                    weights = draws.take(in_bag).astype(float)
                    histogram = histogram_fn(
                        tree_id,
                        bins.take(in_bag, 0),
                        weights,
                        weights * targets.take(in_bag),
                    )
                    yield pa.record_batch(
                        [[tree_id], [histogram.tobytes()]], ["tree", "tally"]
                    )

        def build_trees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            totals = {}
            for batch in batches:
                for tree_id, histogram in zip(
                    batch["tree"].to_pylist(), batch["tally"]
                ):
                    totals[tree_id] = totals.get(tree_id, 0) + np.frombuffer(
                        histogram.as_buffer()
                    )
            for tree_id, total in totals.items():
                yield pa.RecordBatch.from_pylist(
                    [{"tree": tree_id, **tree_fn(tree_id, total)._asdict()}]
                )

        histograms_df = self.frame.mapInArrow(
            compute_histograms, "tree long, tally binary"
        )
        partitioned_df = histograms_df.repartitionById(
            self._reducers, F.col("tree").cast("int")
        )
        tree_rows = partitioned_df.mapInArrow(build_trees, _TREE_SCHEMA).collect()
        return [Tree(*map(np.array, arrays)) for _, *arrays in sorted(tree_rows)]


def _grow_from_cells(tiles: _Tiles, feature_count: int, depth: int) -> list[Tree]:
    """Grow each tree in one pass from a fixed-size joint histogram, as rows with identical bins share a leaf."""
    shape = (BINS,) * feature_count

    def build_joint_histogram(
        _: int, bins: np.ndarray, weights: np.ndarray, sums: np.ndarray
    ) -> np.ndarray:
        return _build_histogram(
            np.ravel_multi_index(bins.T, shape), weights, sums, math.prod(shape)
        )

    def build_tree(_: int, histogram: np.ndarray) -> Tree:
        weights, sums = histogram.reshape(2, -1)
        cells = np.flatnonzero(weights)
        tree = Tree.root(feature_count)
        bins = np.column_stack(np.unravel_index(cells, shape)).astype(np.uint8)
        for _ in range(depth):
            tree = tree.deepened(tree.histogram(bins, weights[cells], sums[cells]))
        return tree

    return tiles.grow(build_joint_histogram, build_tree)


def _grow_by_levels(tiles: _Tiles, feature_count: int, depth: int) -> list[Tree]:
    """Grow all trees one level per pass. Only the trees are collected to the driver, never their histograms."""

    def add_level(trees: list[Tree]) -> list[Tree]:
        return tiles.grow(
            lambda i, *sample: trees[i].histogram(*sample),
            lambda i, total: trees[i].deepened(total),
        )

    forest = [Tree.root(feature_count)] * tiles.tree_count
    tiles.frame.persist()
    try:
        for _ in range(depth):
            forest = add_level(forest)
    finally:
        tiles.frame.unpersist()
    return forest


def _build_histogram(
    indices: np.ndarray, weights: np.ndarray, sums: np.ndarray, size: int
) -> np.ndarray:
    return np.array(
        [np.bincount(indices, weights, size), np.bincount(indices, sums, size)], float
    )


def _poisson_quantiles() -> np.ndarray:
    """Return evenly spaced Poisson(1) quantiles, used as a lookup table for bootstrap weights."""
    cdf = np.cumsum([1 / math.e / math.factorial(k) for k in range(_WEIGHT_BITS)])
    return np.searchsorted(
        cdf, (np.arange(2**_WEIGHT_BITS) + 0.5) / 2**_WEIGHT_BITS
    ).astype(np.uint8)


def _compute_bin_thresholds(values: np.ndarray) -> list[float]:
    """Return midpoints between adjacent distinct values, keeping those nearest the quantiles if there are too many."""
    distinct, counts = np.unique(values, return_counts=True)
    midpoints = distinct[:-1] / 2 + distinct[1:] / 2
    if len(midpoints) < BINS:
        return midpoints.tolist()
    target_ranks = np.arange(1, BINS) * len(values) / BINS
    return midpoints[
        np.unique(np.abs(counts.cumsum()[:-1, None] - target_ranks).argmin(0))
    ].tolist()


def _to_matrix(features: pa.Array) -> np.ndarray:
    return features.flatten().to_numpy().reshape(len(features), -1)


def _bin_features(features: pa.Array, thresholds: Sequence[list[float]]) -> np.ndarray:
    return np.column_stack(
        list(map(np.searchsorted, thresholds, _to_matrix(features).T))
    ).astype(np.uint8)
