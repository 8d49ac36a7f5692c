import math
from collections import Counter, defaultdict
from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql import functions as F

from moundwork.llm import queries
from moundwork.llm.mixing import capped_targets, mix_sources, attach_segment_text
from moundwork.llm.splitting_tree import SplittingTree, multivariate_hypergeometric
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, make_edge_case_documents_df
from tests.support import assert_rows_equal, read_table_rows


def test_samples_follow_hypergeometric_distribution():
    rng = np.random.default_rng(1)
    counts = np.array([5, 0, 3, 2])
    trials = 10_000
    observed = Counter(
        tuple(multivariate_hypergeometric(counts, 4, rng)) for _ in range(trials)
    )
    for outcome, frequency in observed.items():
        assert frequency / trials == pytest.approx(
            math.prod(map(math.comb, counts, outcome)) / math.comb(10, 4), abs=0.015
        )


def test_each_block_is_assigned_to_exactly_one_shard():
    tree = SplittingTree(np.array([700, 0, 1, 233, 70]), shard_blocks=100, seed=2)
    shards = [list(zip(*tree.blocks(shard))) for shard in range(tree.shards)]
    assert [len(shard) for shard in shards] == [100] * 10 + [4]
    assert sorted(sum(shards, [])) == [
        (source, block) for source in range(5) for block in range(tree.quotas[source])
    ]
    assert all(
        50 < sum(source == 0 for source, _ in shard) < 90 for shard in shards[:10]
    )
    assert max(block for _, block in shards[0]) > 500


def test_adjacent_shard_ranges_are_contiguous_with_billions_of_blocks():
    tree = SplittingTree(np.array([10**10, 3 * 10**9, 17]), shard_blocks=512, seed=0)
    (offsets, counts), (next_offsets, _) = tree.share(12_345_678), tree.share(
        12_345_679
    )
    assert counts.sum() == 512 and (offsets + counts == next_offsets).all()


def test_redistributes_shortfall_from_capped_sources():
    assert capped_targets([1, 9, 90, 0], [2, 1, 1, 3], Fraction(100), 3) == [
        3,
        27,
        70,
        0,
    ]
    assert capped_targets([10, 10], [1, 0], Fraction(100), 3) == [30, 0]


def test_handles_edge_cases_and_empty_input(spark):
    null_source = F.lit(None).cast("string")
    mix = mix_sources(
        make_edge_case_documents_df(spark).withColumn("source", null_source),
        queries.rotating_weights,
    )
    doc_sizes = {
        doc_id: len((text or "").split()) for doc_id, text in EDGE_CASE_TEXTS.items()
    }
    assert_rows_equal(
        mix.documents.select("doc_id", "size", "taken"),
        [(doc_id, size, size) for doc_id, size in doc_sizes.items()],
    )
    empty_df = documents(spark, []).withColumn("source", null_source)
    mix = mix_sources(empty_df, queries.rotating_weights)
    assert (
        mix.documents.isEmpty() and attach_segment_text(empty_df, mix.pieces).isEmpty()
    )


def test_query_meets_targets_from_iterative_redistribution(spark, data_dir):
    docs_by_id = {row["doc_id"]: row for row in read_table_rows(data_dir, "documents")}
    source_sizes = Counter()
    doc_sizes = {
        doc_id: len((row["text"] or "").encode().split())
        for doc_id, row in docs_by_id.items()
    }
    for doc_id, row in docs_by_id.items():
        source_sizes[row["source"]] += doc_sizes[doc_id]
    weights = {
        source: 1 + i % 3
        for i, source in enumerate(
            sorted(source_sizes, key=lambda source: (source is None, source))
        )
    }
    capped = {}
    for _ in weights:
        words_per_weight = (source_sizes.total() - sum(capped.values())) / sum(
            weights[source] for source in weights.keys() - capped
        )
        capped |= {
            source: 3.0 * source_sizes[source]
            for source in weights
            if words_per_weight * weights[source] > 3 * source_sizes[source]
        }

    rows = queries.source_mix(spark, data_dir).collect()
    sampled_words = defaultdict(int)
    assert sorted(row.doc_id for row in rows) == sorted(docs_by_id)
    for row in rows:
        source = docs_by_id[row.doc_id]["source"]
        assert (row["size"], row.source_size) == (
            doc_sizes[row.doc_id],
            source_sizes[source],
        ) and row.taken <= 3 * row["size"]
        assert row.target == pytest.approx(
            capped.get(source, words_per_weight * weights[source])
        )
        sampled_words[source, row.target] += row.taken
    assert all(
        abs(n_words - target) <= 0.5 for (_, target), n_words in sampled_words.items()
    )
