"""Check the physical plan of every DataFrame that a query writes or returns for scalability problems."""

import re
from datetime import date
from pathlib import Path
from unittest.mock import patch

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter

from moundwork.catalog import QUERIES
from moundwork.plans.pitches.rollup import build_pitcher_profiles
from moundwork.sources.tables import read_table
from tests.support import run_checks_concurrently

EMPTY_INPUT_ROW_COUNTS = {
    "approx_feature_medians": 3,
    "approx_feed_distincts": 1,
    "feature_target_correlations": 17,
    "model_feature_stats": 4,
    "season_team_summary": 1,
}


def get_physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def check_plan(df):
    plan = get_physical_plan(df)
    assert not re.search(
        "CartesianProduct|BroadcastNestedLoopJoin|BatchEvalPython", plan
    )
    assert not re.search(r"Sort .*\n.*Exchange SinglePartition", plan)


def with_plan_check(write_method):
    def check_and_write(writer, *args, **kwargs):
        check_plan(writer._df)
        return write_method(writer, *args, **kwargs)

    return check_and_write


class TestPlans:
    @pytest.fixture(scope="class")
    @classmethod
    def outcomes(cls, spark, small_data, selected_names):
        patched_methods = {
            method: with_plan_check(getattr(DataFrameWriter, method))
            for method in ("save", "parquet", "json")
        }
        with patch.multiple(DataFrameWriter, **patched_methods):
            return run_checks_concurrently(
                lambda name: check_plan(QUERIES[name](spark, small_data)),
                selected_names,
            )

    @pytest.mark.parametrize("name", QUERIES)
    def test_plan_avoids_cross_joins_row_udfs_and_single_partition_sorts(
        self, outcomes, name
    ):
        outcomes[name].result()


def test_rollup_pushes_down_date_filter_and_prunes_columns(spark, small_data):
    pitches_df = read_table(spark, small_data, "pitch_events")
    plan = get_physical_plan(
        build_pitcher_profiles(pitches_df, date(2025, 4, 1), date(2025, 5, 1))
    )
    scans = [line for line in plan.splitlines() if "FileScan" in line]
    assert len(scans) == 1 and "GreaterThanOrEqual(game_date,2025-04-01)" in scans[0]
    assert not re.search("batter|outcome", plan)
    before_first_shuffle = plan.rpartition("Exchange")[2]
    assert (
        "HashAggregate" in before_first_shuffle and "Sort" not in before_first_shuffle
    )
