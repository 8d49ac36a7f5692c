"""Exact k-nearest-neighbour search for low-dimensional data.

A point's neighbours along a space-filling curve give an upper bound on its search radius. A join on grid
cells of about that size then finds all points within the radius. Dense regions get small cells and sparse
regions get large ones, so the number of comparisons stays linear in the number of points.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from moundwork.operators.frames import alias_columns
from moundwork.operators.joins import left_join, lookup_join
from moundwork.operators.ranks import top_n_per_key
from moundwork.sources.scratch import materialise

_POINTS_PER_CURVE_SEGMENT = 200_000
_CURVE_WINDOW_PER_NEIGHBOUR = 4
_GRID_LEVELS = 48
# Grid levels that search at most this many cells are prefiltered to the points in those cells.
_SMALL_GRID_MAX_CELLS = 10_000


def nearest_neighbours(
    df: DataFrame, key: str, coordinates: Sequence[str], k: int
) -> DataFrame:
    """Return (key, place, neighbour, distance) for each point's `k` nearest neighbours, excluding itself.

    Ties are broken by lowest key. Keys must be unique and coordinates finite.
    """
    points = materialise(
        df.select(F.col(key).alias("id"), F.array(*coordinates).alias("position"))
    )
    # Points at the same position (a site) share one search. Ties are broken by lowest key, so only the first k
    # per site can be neighbours; keep one extra because a point is excluded from its own results.
    candidates = materialise(top_n_per_key(points, ["position"], ["id"], k + 1))
    nearest = _nearest_peers_per_site(candidates, len(coordinates), k + 1)
    others = F.slice(
        F.filter("closest", lambda candidate: candidate["neighbour"] != F.col("id")),
        1,
        k,
    )
    pairs = lookup_join(points, nearest, on=["position"]).select(
        "id", F.posexplode(others).alias("index", "peer")
    )
    return pairs.select(
        F.col("id").alias(key),
        (F.col("index") + 1).alias("place"),
        "peer.neighbour",
        "peer.distance",
    )


def euclidean_distance(first: Column, second: Column, n_dims: int) -> Column:
    deltas = [first[axis] - second[axis] for axis in range(n_dims)]
    return F.sqrt(sum(delta * delta for delta in deltas))


def _nearest_peers_per_site(points: DataFrame, n_dims: int, k: int) -> DataFrame:
    """Return (position, closest) with each site's `k` nearest points by distance, including those at the site."""
    size, low, high = points.agg(
        F.count("*"), F.min(F.array_min("position")), F.max(F.array_max("position"))
    ).first()
    low, extent = low or 0.0, (high - low if size else 0.0) or 1.0
    # Fall back to a radius that covers the whole space when there are too few points to compute a bound.
    radius = (
        F.coalesce("bound", F.lit(extent * n_dims)) * (1 + 1e-9)
        + extent / 2**_GRID_LEVELS
    )
    bounded_df = _with_curve_bound(points, n_dims, k, size, low, extent).filter(
        F.col("place") == 1
    )
    search_cols = alias_columns(
        site=F.col("id"), radius=radius, level=F.ceil(F.log2(radius))
    )
    sites = materialise(bounded_df.select("position", *search_cols))
    level_counts = dict(sites.groupBy("level").count().collect())

    def to_cell_index(coordinate: Column) -> Column:
        return F.floor((coordinate - low) / F.pow(F.lit(2.0), "level"))

    queries = sites
    grid = points.select(
        F.col("id").alias("neighbour"),
        F.col("position").alias("other"),
        F.explode(F.lit(list(level_counts)).cast("array<bigint>")).alias("level"),
    )
    cell_cols = [f"cell_{axis}" for axis in range(n_dims)]
    for axis, name in enumerate(cell_cols):
        centre = F.col("position")[axis]
        cell_range = F.sequence(
            to_cell_index(centre - F.col("radius")),
            to_cell_index(centre + F.col("radius")),
        )
        queries = queries.withColumn(name, F.explode(cell_range))
        grid = grid.withColumn(name, to_cell_index(F.col("other")[axis]))

    is_sparse = F.col("level").isin(
        [
            level
            for level, n in level_counts.items()
            if n * 3**n_dims <= _SMALL_GRID_MAX_CELLS
        ]
    )
    queried_cells = F.broadcast(queries.filter(is_sparse).select("level", *cell_cols))
    grid = grid.filter(~is_sparse).unionByName(
        grid.join(queried_cells, ["level", *cell_cols], "left_semi")
    )
    # An outlier's cell may contain most of the points. The join salts it, and each task emits only its local top k.
    distance = euclidean_distance(F.col("position"), F.col("other"), n_dims)
    candidates = left_join(queries, grid, on=["level", *cell_cols]).withColumn(
        "distance", distance
    )
    within_radius = candidates.filter(F.col("distance") <= F.col("radius"))
    nearest = top_n_per_key(within_radius, ["site"], ["distance", "neighbour"], k)
    sorted_neighbours = F.sort_array(F.collect_list(F.struct("distance", "neighbour")))
    return (
        nearest.groupBy("site", "position")
        .agg(sorted_neighbours.alias("closest"))
        .drop("site")
    )


def _with_curve_bound(
    points: DataFrame, n_dims: int, k: int, size: int, low: float, extent: float
) -> DataFrame:
    """Add `bound`, the distance to the `k`-th nearest point within a window along the Z-order curve."""
    bits = min(30, 62 // n_dims)
    quantised_coords = [
        F.floor((F.col("position")[axis] - low) / extent * (2**bits - 1))
        for axis in range(n_dims)
    ]

    def interleave_bits(acc: Column, bit: Column) -> Column:
        for coord in quantised_coords:
            acc = acc * 2 + F.getbit(coord, bit)
        return acc

    z_index = F.aggregate(
        F.sequence(F.lit(bits - 1), F.lit(0)), F.lit(0).cast("bigint"), interleave_bits
    )
    n_partitions = max(1, math.ceil(size / _POINTS_PER_CURVE_SEGMENT))
    partitioned_df = points.withColumn("curve", z_index).repartitionByRange(
        n_partitions, "curve", "position"
    )
    half_width = _CURVE_WINDOW_PER_NEIGHBOUR * k
    window = (
        Window.partitionBy("stretch")
        .orderBy("curve", "position")
        .rowsBetween(-half_width, half_width)
    )
    windowed_df = partitioned_df.withColumn(
        "stretch", F.spark_partition_id()
    ).withColumn("nearby", F.collect_list("position").over(window))
    distances = F.transform(
        "nearby", lambda other: euclidean_distance(F.col("position"), other, n_dims)
    )
    return windowed_df.withColumn("bound", F.get(F.sort_array(distances), k - 1))
