"""Test how job costs scale with state size, key skew and iteration count."""

from pathlib import Path
from random import Random

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from moundwork.operators import effects, graphs
from moundwork.plans.boards.history import LineHistory
from moundwork.plans.pitches.rollup import RollupStore
from moundwork.sources.scratch import materialise
from moundwork.sources.stored import PartitionLayout, Load, StoredTable, keep_latest_by
from moundwork.streaming.freshness import RequestFreshness
from moundwork.streaming.lines import LatestLines, LineAlerts
from moundwork.streaming.pages import NewestPageCache
from moundwork.streaming.pitches import DailyPitchTotals
from tests import builders
from tests.builders import minutes_after_noon, make_cache_json
from tests.support import assert_rows_equal

NUM_KEYS = 300


def snapshots(spark, keys, minute):
    def make_snapshot_row(key):
        return {
            "snapshot_id": minute * NUM_KEYS + key,
            "board_id": key,
            "json_text": make_cache_json(minutes_after_noon(minute), lines),
        }

    lines = {"Ann": f"{minute}.5"}
    return [builders.snapshots(spark, *map(make_snapshot_row, keys))]


def views_and_snapshots(spark, keys, minute):
    page_views = (
        {
            "request_id": minute * NUM_KEYS + key,
            "board_id": key,
            "requested_at": minutes_after_noon(30),
        }
        for key in keys
    )
    return [
        builders.make_requests_df(spark, *page_views),
        *snapshots(spark, keys, minute),
    ]


def pages(spark, keys, minute):
    return [
        builders.make_pages_df(
            spark,
            *(
                {
                    "board_id": key,
                    "fetched_at": minutes_after_noon(minute),
                    "html": "<p>",
                }
                for key in keys
            ),
        )
    ]


def pitches(spark, keys, minute):
    return [
        builders.pitches(
            spark,
            *(
                {
                    "game_id": key,
                    "pitcher": key,
                    "loaded_at": minutes_after_noon(minute),
                }
                for key in keys
            ),
        )
    ]


def as_batch(job, inputs, number):
    job.merge(job.prepare(*inputs), Load("stream", number))


@pytest.mark.parametrize(
    "job, inputs, merge",
    [
        (LatestLines, snapshots, as_batch),
        (LineAlerts, snapshots, as_batch),
        (NewestPageCache, pages, as_batch),
        (DailyPitchTotals, pitches, as_batch),
        (RequestFreshness, views_and_snapshots, as_batch),
        (LineHistory, snapshots, lambda job, inputs, number: job.merge(*inputs)),
        (
            RollupStore,
            pitches,
            lambda job, inputs, number: job.merge(*inputs, Load("feed", number)),
        ),
    ],
)
def test_single_key_load_writes_few_rows_regardless_of_state_size(
    spark, tmp_path, job, inputs, merge
):
    def count_rows_on_disk():
        return sum(
            pq.read_metadata(file).num_rows for file in tmp_path.rglob("*.parquet")
        )

    merge(job(spark, str(tmp_path)), inputs(spark, range(NUM_KEYS), 0), 0)
    initial_count = count_rows_on_disk()
    merge(job(spark, str(tmp_path)), inputs(spark, [7], 1), 1)
    assert initial_count >= NUM_KEYS and 0 < count_rows_on_disk() - initial_count <= 3


def test_read_keys_prunes_partitions_and_pushes_down_range_filter(spark, tmp_path):
    table = StoredTable(
        spark,
        tmp_path,
        PartitionLayout.by_hash("id"),
        "id long, load int",
        combine=keep_latest_by(["id"], "load"),
    )
    keys_df = spark.range(7, 8)
    assert_rows_equal(table.read_keys(keys_df), [])
    for load_number in range(2):
        table.append(spark.range(NUM_KEYS).withColumn("load", F.lit(load_number)))
    result_df = table.read_keys(keys_df)
    assert_rows_equal(result_df, [(7, 1)])
    assert len({Path(file).parent.name for file in result_df.inputFiles()}) == 1
    assert (
        "GreaterThanOrEqual(id,7), LessThanOrEqual(id,7)"
        in result_df._jdf.queryExecution().executedPlan().toString()
    )
    assert_rows_equal(table.read_keys(keys_df.limit(0)), [])


def test_iterative_operators_clean_up_intermediate_tables(spark):
    def count_scratch_tables():
        return len(list(Path(spark.conf.get("spark.checkpoint.dir")).glob("*/table-*")))

    edges_df = spark.range(40).select(
        F.col("id").alias("node"), (F.col("id") + 1).alias("successor")
    )
    matchups_df = spark.range(12).selectExpr(
        "id % 4 subject", "id % 5 opponent", "id + 1 weight", "sin(id) excess"
    )
    initial_count = count_scratch_tables()
    assert graphs.connected_components(edges_df).count() == 40
    assert (
        graphs.find_reachable_nodes(spark.range(1).toDF("node"), edges_df).count() == 41
    )
    assert effects.estimate_subject_effects(matchups_df, penalty=1.0).count() == 4
    assert count_scratch_tables() == initial_count + 3
