import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from moundwork.llm.arrays import chunk_slices, rebatch_by_group
from moundwork.llm.frames import bounded_sample, merge_spans, deduplicate_by_id
from moundwork.llm.tiles import into_tiles, intersection_sizes
from moundwork.llm.words import NON_ALPHANUMERIC, WHITESPACE, TokenisedTexts
from tests.llm.corpora import reference_tokenize
from tests.support import assert_rows_equal

TEXTS = st.lists(
    st.none()
    | st.text("aAbé\0 \n.", max_size=60)
    | st.text("ab", min_size=7, max_size=40),
    min_size=1,
)


@settings(deadline=None, database=None)
@given(TEXTS)
def test_tokens_match_reference(texts):
    tokens = TokenisedTexts(
        pa.array(["skipped", *texts], pa.string())[1:], NON_ALPHANUMERIC
    )
    assert tokens.counts.tolist() == [len(reference_tokenize(text)) for text in texts]
    assert tokens.strings().to_pylist() == [
        token for text in texts for token in reference_tokenize(text)
    ]


@settings(deadline=None, database=None)
@given(TEXTS, st.integers(1, 4))
def test_shingle_hashes_match_iff_shingles_are_equal(texts, width):
    hashes, _ = TokenisedTexts(pa.array(texts, pa.string()), WHITESPACE).shingles(width)
    token_lists = [(text or "").encode().lower().split() for text in texts]
    shingles = [
        tuple(tokens[i : i + width])
        for tokens in token_lists
        if tokens
        for i in range(max(len(tokens) - width + 1, 1))
    ]
    assert (
        len(set(zip(shingles, hashes, strict=True)))
        == len(set(shingles))
        == len(set(hashes))
    )


def test_chunks_respect_size_limit_except_for_single_oversized_items():
    assert list(chunk_slices(np.array([2, 3, 9, 1, 4, 1]), 5)) == [
        slice(0, 2),
        slice(2, 3),
        slice(3, 5),
        slice(5, 6),
    ]


def test_groups_are_never_split_between_batches():
    batches = [
        pa.record_batch({"key": keys}) for keys in ([1, 1], [1, 2], [2], [2, 3, 4])
    ]
    assert [batch["key"].to_pylist() for batch in rebatch_by_group(batches, "key")] == [
        [1, 1, 1],
        [2, 2, 2, 3],
        [4],
    ]


def test_merges_nested_overlapping_and_adjacent_spans(spark):
    rows = [
        (1, 0, 10),
        (1, 2, 3),
        (1, 10, 12),
        (1, 13, 15),
        (1, 13, 15),
        (1, 14, 20),
        (2, 5, 6),
    ]
    merged_df = merge_spans(
        spark.createDataFrame(rows, "doc_id long, start long, end long")
    )
    assert_rows_equal(merged_df, [(1, [(0, 12), (13, 20)]), (2, [(5, 6)])])


def test_deduplicate_by_id_breaks_ties_on_remaining_columns(spark):
    rows = [
        (1, "same", "a", {"k": 1}),
        (1, "same", "b", {"k": 2}),
        (1, None, "z", None),
        (None, "x", "y", None),
    ]
    df = spark.createDataFrame(
        rows, "doc_id long, text string, `odd.name` string, notes map<string, long>"
    )
    assert_rows_equal(deduplicate_by_id(df), [rows[1]])


def test_bounded_sample_is_independent_of_partitioning(spark):
    first, second = (
        bounded_sample(spark.range(0, 5_000, 1, n_partitions), "id", 50, 3).collect()
        for n_partitions in (1, 7)
    )
    assert first == second and len(first) == 50


def test_tiles_are_bounded_and_cover_each_probe_member_pair_once(spark):
    tile_rows = into_tiles(
        spark.range(300), "id", F.col("id") < 100, F.lit(100), F.lit(300), side=30
    ).collect()
    pairs = [
        (probe.id, member.id)
        for probe in tile_rows
        for member in tile_rows
        if probe.as_probe and member.as_member and probe.tile == member.tile
    ]
    assert len(pairs) == len(set(pairs)) == 100 * 300
    assert np.bincount([row.tile for row in tile_rows]).max() < 90


def test_intersection_sizes_count_both_frequent_and_rare_values():
    rng = np.random.default_rng(0)
    sets = [np.unique(rng.zipf(1.2, rng.integers(1, 200)) % 5_000) for _ in range(130)]
    expected = [
        [len(np.intersect1d(left, right)) for right in sets[50:]] for left in sets[:60]
    ]
    assert intersection_sizes(sets[:60], sets[50:]).tolist() == expected
