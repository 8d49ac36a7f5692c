"""Compare the generic operators with brute-force results on random data with skewed keys, ties and duplicates."""

import math
import random
import statistics
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from moundwork.errors import MissingColumnsError
from moundwork.operators import (
    columns,
    effects,
    frames,
    graphs,
    joins,
    neighbours,
    ranks,
    sampling,
    sequences,
    spellings,
)
from moundwork.operators.columns import SourceColumn
from tests.builders import minutes_after_noon
from tests.support import assert_rows_equal


def edit_distance(source: str, target: str) -> int:
    costs = list(range(len(target) + 1))
    for row, source_char in enumerate(source, start=1):
        prev_costs, costs = costs, [row]
        for column, target_char in enumerate(target):
            costs.append(
                min(
                    costs[-1] + 1,
                    prev_costs[column + 1] + 1,
                    prev_costs[column] + (source_char != target_char),
                )
            )
    return costs[-1]


def reference_connected_components(edges) -> dict[int, int]:
    components = {}
    for src, dst in edges:
        merged = components.get(src, {src}) | components.get(dst, {dst})
        components.update(dict.fromkeys(merged, merged))
    return {
        node: min(component)
        for node, component in components.items()
        if node != min(component)
    }


def generate_misspelt_texts(rng: random.Random) -> list[str]:
    """Generate groups of similar strings, above and below the length at which fuzzy matching switches strategy."""
    alphabet, texts = "abcdefgh é\\]", set()
    for length in [0, 1, 2, 5, 12, 30, 31, 32, 33, 34, 35, 64, 70]:
        base = rng.choices(alphabet, k=length)
        for _ in range(12):
            chars = list(base)
            for _ in range(rng.randrange(4)):
                position = rng.choice(
                    [0, len(chars), 31, 32, rng.randrange(len(chars) + 1)]
                )
                chars[position : position + rng.randrange(2)] = rng.choices(
                    alphabet, k=rng.randrange(2)
                )
            texts.add("".join(chars))
    return sorted(texts)


def test_select_known_columns_handles_aliases_and_missing_columns(spark):
    column_specs = [
        SourceColumn("team", "string", ("tm",)),
        SourceColumn("wins", "int", ("w",)),
        SourceColumn("saves", "int"),
    ]
    column_specs.append(SourceColumn("hits_per_9", "double", ("h9", "h/9")))
    rows = [("AAA", "BBB", "5.0", math.nan, 8.5, 1), ("CCC", None, "--", 7.0, 8.5, 2)]
    selected_df = columns.select_known_columns(
        spark.createDataFrame(rows, ["Tm", "TM", "W", "H9", "H/9", "Days Off"]),
        column_specs,
    )
    assert selected_df.columns == ["team", "wins", "hits_per_9"]
    assert_rows_equal(selected_df, [("AAA", 5, 8.5), ("CCC", None, 7.0)])
    with pytest.raises(MissingColumnsError, match="saves"):
        columns.require_columns(selected_df, ["team", "saves"], "source")


@pytest.mark.parametrize("rows_per_salt", [2, 20, joins.ROWS_PER_SALT])
def test_left_join_is_null_safe_and_fans_out_duplicate_keys(
    spark, monkeypatch, rows_per_salt
):
    monkeypatch.setattr(joins, "ROWS_PER_SALT", rows_per_salt)
    rng = random.Random(1)
    left = [(None, 1, "copy")] * 200 + [
        (rng.choice(["a", "b", "", None]), rng.randrange(9), str(n)) for n in range(400)
    ]
    right = [(None, 1, "x", -1), ("a", 2, "x", -2)] * 50
    right += [
        (rng.choice(["a", "", None]), rng.randrange(9), "x", n) for n in range(30)
    ]
    joined_df = joins.left_join(
        spark.createDataFrame(left, "team string, season int, note string"),
        spark.createDataFrame(
            right, "team string, season bigint, note string, extra int"
        ),
        on=["team", "season"],
    )
    assert_rows_equal(
        joined_df,
        [
            (*row, extra)
            for row in left
            for extra in [r[3] for r in right if r[:2] == row[:2]] or [None]
        ],
    )


def test_left_join_handles_two_right_sides_with_distinct_and_shared_skewed_keys(spark):
    rng = random.Random(11)
    left = [
        (key, n) for n, key in enumerate(rng.choices([1, 1, 1, 2, 3, 4, None], k=60))
    ]
    first_right = [(key, n) for n, key in enumerate([1] * 9 + [2] * 7 + [3, 5])]
    second_right = [(key, n) for n, key in enumerate([1] * 6 + [None] * 8 + [2])]
    dfs = (
        spark.createDataFrame(rows, f"key int, {name} int")
        for name, rows in zip("abc", (left, first_right, second_right))
    )

    def find_matches(rows, key):
        return [value for row_key, value in rows if row_key == key] or [None]

    expected = [
        (key, a, b, c)
        for key, a in left
        for b in find_matches(first_right, key)
        for c in find_matches(second_right, key)
    ]
    assert_rows_equal(joins.left_join(*dfs, on=["key"]), expected)


def test_repartition_if_small_is_lazy_and_only_repartitions_small_inputs(spark):
    large_df = (
        spark.range(10**12)
        .groupBy(F.raise_error(F.lit("evaluated")).cast("long"), "id")
        .count()
    )
    assert frames.repartition_if_small(large_df) is large_df
    parallelism = spark.sparkContext.defaultParallelism
    assert (
        get_max_partition_size(
            frames.repartition_if_small(spark.range(10 * parallelism, numPartitions=1))
        )
        == 10
    )


def get_max_partition_size(df) -> int:
    return max(
        Counter(
            row.task for row in df.withColumn("task", F.spark_partition_id()).collect()
        ).values()
    )


def test_running_aggregates_handle_key_hash_collisions(spark):
    is_even = F.col("id") % 2 == 0
    df = spark.range(600).withColumns(
        {"a": F.when(is_even, 1), "b": F.when(~is_even, 1)}
    )
    assert df.select(F.xxhash64("a", "b")).distinct().count() == 1
    result_df = sequences.with_running_aggregates(
        df, ["a", "b"], ["id"], before=sequences.RunningAggregate(F.sum, F.lit(1))
    )
    assert_rows_equal(
        result_df.select("id", "before"), [(n, n // 2 or None) for n in range(600)]
    )


def test_running_aggregates_include_only_preceding_rows(spark):
    rng = random.Random(2)
    rows = [
        (
            rng.choice([1, 1, 1, 2, 3]),
            minutes_after_noon(rng.randrange(-30, 30) * 20),
            n,
            rng.choice([None, 1, 5]),
        )
        for n in range(300)
    ]
    result_df = sequences.with_running_aggregates(
        spark.createDataFrame(rows, "key int, time timestamp_ntz, id int, value int"),
        ["key"],
        ["time", "id"],
        total=sequences.RunningAggregate(F.sum, F.col("value")),
        highest_id=sequences.RunningAggregate(F.max, F.col("id")),
    )
    expected = []
    for row in rows:
        preceding = [
            other for other in rows if other[0] == row[0] and other[1:3] < row[1:3]
        ]
        expected.append(
            (
                *row,
                sum(r[3] or 0 for r in preceding) or None,
                max((r[2] for r in preceding), default=None),
            )
        )
    assert_rows_equal(result_df, expected)


def test_as_of_join(spark):
    rng = random.Random(3)
    probes = [
        (rng.randrange(4), minutes_after_noon(rng.randrange(100) * 30), n)
        for n in range(300)
    ]
    facts = [
        (
            rng.randrange(3),
            minutes_after_noon(rng.randrange(10, 40) * 60),
            n,
            rng.choice([None, "x"]),
        )
        for n in range(60)
    ]
    joined_df = sequences.as_of_join(
        spark.createDataFrame(probes, "key int, asked timestamp_ntz, probe int"),
        spark.createDataFrame(
            facts, "key int, known timestamp_ntz, fact int, note string"
        ),
        ["key"],
        ["asked", "probe"],
        ["known", "fact"],
    )
    latest_facts = [
        max((f[1:] for f in facts if f[0] == key and f[1] <= time), default=(None,) * 3)
        for key, time, _ in probes
    ]
    assert_rows_equal(
        joined_df, [(*probe, *fact) for probe, fact in zip(probes, latest_facts)]
    )


def test_find_reachable_nodes_traverses_long_paths(spark):
    rng = random.Random(4)
    successors = {
        node: node + rng.randrange(1, 9)
        for node in range(1500)
        if node not in range(900, 910)
    }
    expected = set()
    for node in (0, 3, 1200, 5000):
        while node is not None:
            expected.add(node)
            node = successors.get(node)
    start_nodes_df = spark.createDataFrame([(0,), (3,), (1200,), (5000,)], "node int")
    edges_df = spark.createDataFrame(successors.items(), "node int, successor int")
    assert_rows_equal(
        graphs.find_reachable_nodes(start_nodes_df, edges_df),
        [(node,) for node in expected],
    )


def test_connected_components_on_path_star_and_random_graphs(spark):
    rng = random.Random(5)
    path_nodes = rng.sample(range(300), 300)
    edges = [
        *zip(path_nodes, path_nodes[1:]),
        *((999, node) for node in range(500, 700)),
        (2000, 2000),
        (2001, 2002),
        (2002, 2001),
    ]
    edges += [
        (rng.randrange(1000, 1200), rng.randrange(1000, 1200)) for _ in range(120)
    ]
    assert_rows_equal(
        graphs.connected_components(spark.createDataFrame(edges, "a long, b long")),
        reference_connected_components(edges).items(),
    )


@pytest.mark.parametrize("few_values", [0, 1500, ranks.FEW_VALUES])
def test_exact_medians(spark, monkeypatch, few_values):
    monkeypatch.setattr(ranks, "FEW_VALUES", few_values)
    rng = random.Random(6)
    rows = [
        (
            rng.random(),
            rng.choice([1.0, 1.0, rng.random() * 3]),
            rng.random() if n else None,
            None,
        )
        for n in range(1000)
    ]
    medians = ranks.exact_medians(
        spark.createDataFrame(rows, "a double, b double, c double, d double"),
        list("abcd"),
    )
    expected = [
        statistics.median(row[index] for row in rows if row[index] is not None)
        for index in range(3)
    ]
    assert list(medians.values()) == [*expected, None]


def test_random_keys_give_exact_splits_and_are_independent_of_partitioning(spark):
    df = spark.createDataFrame(
        [("copy", None)] * 2500 + [(None, "copy")] + [(str(n), "") for n in range(500)],
        "a string, b string",
    )
    keyed_df = sampling.with_random_key(df, seed=1)
    assert keyed_df.select("lot").distinct().count() == 3001
    assert_rows_equal(keyed_df, sampling.with_random_key(df.repartition(3), seed=1))
    assert keyed_df.intersect(sampling.with_random_key(df, seed=2)).isEmpty()

    sampled_rows = (
        sampling.flag_lowest_random_keys(
            keyed_df, sampling.fraction_to_count(3001, 0.2), "chosen"
        )
        .filter("chosen")
        .collect()
    )
    assert len(sampled_rows) == 601
    assert 460 < sum(row.a == "copy" for row in sampled_rows) < 540
    assert_rows_equal(
        sampling.with_folds(keyed_df, 3).groupBy("fold").count(),
        [(0, 1001), (1, 1000), (2, 1000)],
    )


def test_fraction_to_count_handles_floating_point_error():
    cases = [(15, 0.2), (16, 0.2), (100, 0.07), (0, 0.2)]
    assert [
        sampling.fraction_to_count(count, fraction) for count, fraction in cases
    ] == [3, 4, 7, 0]


@pytest.mark.parametrize("max_edits", [1, 2])
def test_fuzzy_join_finds_all_pairs_within_edit_distance(spark, max_edits):
    texts = generate_misspelt_texts(random.Random(7))
    texts_df = spark.createDataFrame([(text,) for text in texts], "text string")
    pair_distances = [
        (a, b, edit_distance(a, b))
        for a in texts
        for b in texts
        if abs(len(a) - len(b)) <= max_edits
    ]
    assert_rows_equal(
        spellings.fuzzy_join(texts_df, texts_df, max_edits),
        [pair for pair in pair_distances if pair[2] <= max_edits],
    )


def test_one_edit_edges_yield_same_components_as_pairwise_comparison(spark):
    rng = random.Random(8)
    texts = generate_misspelt_texts(rng)
    rows = [
        (node, text, team)
        for node, text in enumerate(texts)
        for team in rng.sample("AB", rng.randint(1, 2))
    ]
    edges_df = spellings.one_edit_edges(
        spark.createDataFrame(rows, "node long, text string, team string"), ["team"]
    )
    candidate_pairs = [
        (a, b)
        for a in rows
        for b in rows
        if a[2] == b[2] and abs(len(a[1]) - len(b[1])) <= 1
    ]
    reference_edges = [
        (a[0], b[0]) for a, b in candidate_pairs if edit_distance(a[1], b[1]) == 1
    ]
    assert reference_connected_components(
        edges_df.collect()
    ) == reference_connected_components(reference_edges)


@pytest.mark.parametrize("size", [0, 1, 4, 600])
def test_nearest_neighbours_are_exact(spark, size):
    rng = random.Random(9)
    point_generators = [
        lambda: (1.0, 1.0, 1.0),
        lambda: tuple(rng.gauss(0, 1) for _ in range(3)),
        lambda: tuple(rng.gauss(3, 1e-7) for _ in range(3)),
        lambda: (float(rng.randrange(4)), float(rng.randrange(4)), 0.0),
    ]
    points = [
        (-500.0, 80.0, 0.0),
        *(rng.choice(point_generators)() for _ in range(size)),
    ][:size]
    points_df = spark.createDataFrame(
        [(key, *point) for key, point in enumerate(points)],
        "key long, x double, y double, z double",
    )
    expected = []
    for key, point in enumerate(points):
        candidates = [
            (math.sqrt(sum((a - b) ** 2 for a, b in zip(point, other))), n)
            for n, other in enumerate(points)
            if n != key
        ]
        expected += [
            (key, rank, other, distance)
            for rank, (distance, other) in enumerate(sorted(candidates)[:5], start=1)
        ]
    assert_rows_equal(
        neighbours.nearest_neighbours(points_df, "key", ["x", "y", "z"], 5), expected
    )


def test_subject_effects_match_closed_form_ridge_solution(spark):
    rng = random.Random(10)
    observations = [
        (rng.choice([0, rng.randrange(12)]), rng.randrange(9), rng.gauss(0.3, 1))
        for _ in range(900)
    ]
    design = np.zeros((len(observations), 21))
    for row, (subject, opponent, _) in enumerate(observations):
        design[row, [subject, 12 + opponent]] = 1
    solution = np.linalg.solve(
        design.T @ design + 2 * np.eye(21),
        design.T @ [value for *_, value in observations],
    )
    matchups_df = (
        spark.createDataFrame(observations, "subject long, opponent long, value double")
        .groupBy("subject", "opponent")
        .agg(F.count("*").alias("weight"), F.sum("value").alias("excess"))
    )
    assert_rows_equal(
        effects.estimate_subject_effects(matchups_df, penalty=2.0),
        enumerate(solution[:12].tolist()),
        tolerance=1e-9,
    )
