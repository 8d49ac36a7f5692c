import csv
import io
import json
import random
from datetime import datetime
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

from moundwork.errors import NoDataError, SetupError
from moundwork.sources import scratch, stored
from moundwork.sources.filesystem import CommitLog
from moundwork.sources.snapshots import parse_snapshots
from moundwork.sources.stored import PartitionLayout, Load, StoredTable
from tests import builders
from tests.support import Stop, assert_rows_equal, fail_at_commit


def test_scratch_tables_are_written_to_checkpoint_dir(spark):
    (file,) = scratch.materialise(spark.range(1, numPartitions=1)).inputFiles()
    assert spark.conf.get("spark.checkpoint.dir") in file


def test_cleanup_removes_only_temporary_tables(spark):
    def get_first_input_file(df):
        return Path(urlparse(df.inputFiles()[0]).path)

    persistent_file = get_first_input_file(scratch.materialise(spark.range(1)))
    with scratch.temporary_tables():
        temp_file = get_first_input_file(scratch.materialise(spark.range(1)))
        assert temp_file.exists()
    assert persistent_file.exists() and not temp_file.exists()


def test_cluster_without_checkpoint_dir_raises():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(SetupError, match="spark.checkpoint.dir"):
        scratch.get_checkpoint_dir(cluster_session)


class TestStoredTable:
    @pytest.fixture
    def table(self, spark, tmp_path):
        return StoredTable(
            spark, str(tmp_path), PartitionLayout("year", F.col("year").cast("string"))
        )

    @pytest.fixture
    def rows(self, spark):
        return lambda *rows: spark.createDataFrame(
            list(rows), "year int, amount bigint"
        )

    def test_read_before_first_write_requires_schema(self, spark, table):
        with pytest.raises(NoDataError):
            table.read()
        assert (
            StoredTable(spark, table.path, table.layout, "year int").read().collect()
            == []
        )

    def test_replaces_only_written_or_specified_partitions(self, table, rows):
        table.replace(rows((1, 10), (2, 20), (3, 30)))
        original_folders = table.folders()
        table.replace(rows((2, 21)), parts=["3"])
        assert_rows_equal(table.read(), [(1, 10), (2, 21)])
        assert_rows_equal(table.read(["2", "9"]), [(2, 21)])
        assert table.folders()["1"] == original_folders["1"]
        assert (
            stored.list_superseded_folders(table.spark, table.path)
            == original_folders["2"] + original_folders["3"]
        )

    def test_append_is_idempotent_per_load_id_after_failed_commit(self, table, rows):
        def sum_by_year(df):
            return df.groupBy("year").agg(F.sum("amount").alias("amount"))

        table = StoredTable(table.spark, table.path, table.layout, combine=sum_by_year)
        table.append(rows((1, 1), (2, 1)), Load("feed", 0))
        with fail_at_commit(1), pytest.raises(Stop):
            table.append(rows((1, 5)), Load("feed", 1))
        assert_rows_equal(table.read(), [(1, 1), (2, 1)])
        for batch_id in (1, 1, 0):
            table.append(rows((1, 5)), Load("feed", batch_id))
        assert_rows_equal(table.read(), [(1, 6), (2, 1)])

    def test_removes_only_its_own_superseded_writes(
        self, spark, table, rows, monkeypatch
    ):
        monkeypatch.setattr(stored, "GRACE_SECONDS", 0)
        StoredTable(spark, table.path, table.layout).replace(rows((1, 0)))
        folders = table.folders()["1"]
        for amount in (1, 2, 3):
            table.replace(rows((1, amount)))
            folders += table.folders()["1"]
        assert [Path(folder).exists() for folder in folders] == [
            True,
            False,
            True,
            True,
        ]

    def test_compacts_partition_appends_after_failed_commit(
        self, table, rows, monkeypatch
    ):
        monkeypatch.setattr(stored, "MOST_WRITES_PER_PART", 2)
        table.append(rows((1, 1), (2, 1)))
        table.append(rows((1, 1)))
        with fail_at_commit(1), pytest.raises(Stop):
            table.append(rows((1, 3), (2, 3)))
        table.append(rows((1, 3), (2, 3)))
        assert {
            partition: len(folders) for partition, folders in table.folders().items()
        } == {"1": 1, "2": 2}
        assert_rows_equal(table.read(), [(1, 1), (1, 1), (1, 3), (2, 1), (2, 3)])

    def test_compaction_skips_write_larger_than_the_rest(
        self, table, rows, monkeypatch
    ):
        monkeypatch.setattr(stored, "MOST_WRITES_PER_PART", 3)
        table.append(rows(*((1, amount) for amount in range(5_000))))
        (large_folder,) = table.folders()["1"]
        for _ in range(5):
            table.append(rows((1, -1)))
        assert large_folder in table.folders()["1"] and len(table.folders()["1"]) <= 3
        assert table.read().count() == 5_005

    def test_added_column_is_null_for_earlier_writes(self, table, rows):
        table.append(rows((1, 1)).drop("amount"))
        table.append(rows((1, 2)))
        assert_rows_equal(table.read(), [(1, None), (1, 2)])

    def test_rejects_mismatched_partition_layout(self, spark, table, rows):
        table.append(rows((1, 1)))
        with pytest.raises(SetupError, match="divided by year"):
            StoredTable(spark, table.path, PartitionLayout.by_hash("year")).read()


def test_conflicting_commit_from_second_writer_fails(spark, tmp_path):
    log = CommitLog(spark, str(tmp_path))
    log.publish({"writer": "first"}, after=None)
    with pytest.raises(SetupError, match="another job"):
        log.publish({"writer": "second"}, after=None)
    assert log.latest()["writer"] == "first"


def test_existing_and_new_readers_find_latest_commit(spark, tmp_path):
    writer = CommitLog(spark, str(tmp_path))
    reader = CommitLog(spark, str(tmp_path))
    for commit_number in range(1, 41):
        writer.publish({"number": commit_number}, after=writer.latest())
        assert CommitLog(spark, str(tmp_path)).latest()["number"] == commit_number
        if commit_number % 13 == 0:
            assert reader.latest()["number"] == commit_number


def test_snapshot_statuses(spark):
    # Synthetic cache files, deliberately corrupted for this test.
    def make_json(timestamp="2025-07-01T12:00:00", **overrides):
        return json.dumps(
            {
                "timestamp": timestamp,
                "data": {"strikeout_props": {}, "all_pitchers": []} | overrides,
            }
        )

    payloads_by_status = {
        "valid": [
            make_json(),
            f" \n{make_json()}\n",
            make_json(extra=[1, {}]),
            '{"timestamp": 5, ' + make_json()[1:],
        ],
        "bad_json": [
            *(
                None,
                "",
                "[]",
                "null",
                '"text"',
                f"[{make_json()}]",
                make_json()[:-1],
                make_json().replace('"', "'"),
            ),
            *(make_json() + suffix for suffix in ("x", "{}", ",1", "]", ",1]")),
        ],
        "no_timestamp": [
            "{}",
            make_json(None),
            make_json().replace("timestamp", "Timestamp"),
        ],
        "bad_timestamp": [
            make_json(timestamp)
            for timestamp in (
                1751371200,
                "now",
                "2025-07-01T12:00:00+00:00",
                "2025-06-31T12:00:00",
                {},
            )
        ],
        "bad_data": [
            '{"timestamp": "2025-07-01T12:00:00"}',
            make_json()[:-1] + ', "data": null}',
            make_json().replace("all_pitchers", "ALL_PITCHERS"),
            *(
                make_json(strikeout_props=props)
                for props in (None, [], "{}", {"A": 4.5}, {"A": None}, {"A": ["4.5"]})
            ),
            *(
                make_json(all_pitchers=names)
                for names in (None, {}, "A", ["A", 1], ["A", None], [["A"]])
            ),
        ],
    }
    cases = [
        (status, payload)
        for status, payloads in payloads_by_status.items()
        for payload in payloads
    ]
    parsed_rows = parse_snapshots(
        builders.snapshots(spark, *({"json_text": payload} for _, payload in cases))
    ).collect()
    assert [
        (row.status, payload) for row, (_, payload) in zip(parsed_rows, cases)
    ] == cases
    assert all((row.props is None) == (row.status != "valid") for row in parsed_rows)


def test_duplicate_json_key_keeps_last_value(spark):
    payload = builders.make_cache_json(
        builders.NOON, {"Zoë": "4.5", "Zoe": "5.5"}, ["Zoë", "Zoë"]
    ).replace('"Zoe"', '"Zoë"')
    parsed_df = parse_snapshots(builders.snapshots(spark, {"json_text": payload}))
    assert_rows_equal(
        parsed_df.select("snapshot_time", "all_pitchers", "props"),
        [(datetime(2025, 7, 1, 12), ["Zoë"] * 2, [("Zoë", "5.5")])],
    )
