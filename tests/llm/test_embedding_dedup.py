import math
from unittest.mock import patch

import numpy as np
from pyspark.sql import functions as F

from moundwork.llm import embedding_dedup, queries
from moundwork.llm.embedding_dedup import deduplicate_embeddings
from moundwork.llm.tiles import into_tiles
from tests.llm.corpora import reference_connected_components, with_conflicting_columns
from tests.support import assert_rows_equal, read_table_rows


def make_embeddings_df(spark, rows):
    return with_conflicting_columns(
        spark.createDataFrame(list(rows), "vec_id long, embedding array<double>")
    )


def generate_clustered_vectors(dimension, centres, noise):
    """Generate 1,500 vectors around random cluster centres, with a third of them in the first cluster."""
    rng = np.random.default_rng(dimension)
    cluster_ids = rng.integers(centres, size=1_500) * (np.arange(1_500) % 3 > 0)
    return rng.normal(size=(centres, dimension))[cluster_ids] + noise * rng.normal(
        size=(1_500, dimension)
    )


def reference_embedding_dedup(vectors):
    ids = list(vectors)
    matrix = np.array(list(vectors.values()), float)
    unit_vectors = matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
    adjacency = (unit_vectors @ unit_vectors.T >= 0.95) & ~np.eye(len(ids), dtype=bool)
    component_ids = reference_connected_components(
        ids, ((ids[i], ids[j]) for i, j in np.argwhere(np.triu(adjacency)))
    )
    return [
        (vec_id, int(n_links), component_ids[vec_id], component_ids[vec_id] == vec_id)
        for vec_id, n_links in zip(ids, adjacency.sum(axis=1))
    ]


def test_default_settings_have_high_recall_near_threshold(spark):
    vectors = dict(
        enumerate(
            generate_clustered_vectors(dimension=64, centres=300, noise=0.22).tolist()
        )
    )
    rows = deduplicate_embeddings(make_embeddings_df(spark, vectors.items())).collect()
    actual = np.array([row.n_links for row in sorted(rows)])
    expected = np.array(
        [n_links for _, n_links, *_ in reference_embedding_dedup(vectors)]
    )
    in_small_cluster = np.arange(len(expected)) % 3 > 0
    assert (actual <= expected).all() and expected[in_small_cluster].sum() > 1_000
    assert (
        actual[in_small_cluster].sum() >= 0.995 * expected[in_small_cluster].sum()
        and actual.sum() >= 0.995 * expected.sum()
    )


def test_large_cluster_has_exact_link_counts_without_all_pairs_comparison(spark):
    rng = np.random.default_rng(0)
    # A dense cluster, border vectors that match only part of it, and unrelated vectors.
    noise = np.repeat([0.3, 0.02, 10.0], [40, 1_200, 200])[:, None]
    vectors = (1 + noise * rng.normal(size=(len(noise), 16))).tolist()
    vectors = dict(enumerate(vectors + vectors[30:50] * 2))
    comparison_counts = []

    def into_tiles_spy(*args):
        tiles_df = into_tiles(*args)
        pair_counts_df = tiles_df.groupBy("cell", "core_probes", "tile").agg(
            F.count_if("as_probe") * F.count_if("as_member")
        )
        comparison_counts.extend(row[-1] for row in pair_counts_df.collect())
        return tiles_df

    with patch.object(embedding_dedup, "into_tiles", into_tiles_spy):
        result_df = deduplicate_embeddings(
            make_embeddings_df(spark, vectors.items()),
            deviations=math.inf,
            tile_side=100,
        )
    assert_rows_equal(result_df, reference_embedding_dedup(vectors))
    assert sum(comparison_counts) < 1_200**2 / 8


def test_handles_edge_cases_and_empty_input(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None, 0.0],
        [math.nan, 1.0],
        [math.inf, 0.0],
    ] * 2
    valid_vector_rows = [
        (20, [1.0, 0.0]),
        (20, [1.0, 0.0]),
        (21, [1e300, 1e298]),
        (22, [1.0, 0.0, 0.0]),
        (23, [2.0, 0.0, 0.0]),
    ]
    valid_vector_rows += [
        (24, [-1.0, 0.0]),
        (25, [-1.0, 0.0]),
        (25, [1e-300, 0.0]),
        (None, [1.0, 0.0]),
    ]
    rows = [*enumerate(invalid_vectors), *valid_vector_rows]
    expected = [
        (20, 2, 20, True),
        (21, 2, 20, False),
        (22, 1, 22, True),
        (23, 1, 22, False),
        (24, 0, 24, True),
    ]
    expected += [
        (25, 2, 20, False),
        *((vec_id, 0, vec_id, True) for vec_id in range(len(invalid_vectors))),
    ]
    assert_rows_equal(deduplicate_embeddings(make_embeddings_df(spark, rows)), expected)
    assert_rows_equal(deduplicate_embeddings(make_embeddings_df(spark, [])), [])


def test_query_matches_brute_force_reference(spark, medium_data):
    vectors = {
        row["vec_id"]: row["embedding"]
        for row in read_table_rows(medium_data, "embeddings")
    }
    assert_rows_equal(
        queries.embedding_duplicates(spark, medium_data),
        reference_embedding_dedup(vectors),
    )
