"""Test helpers for comparing results and reading input tables without Spark."""

from __future__ import annotations

import math
import re
import unicodedata
from collections.abc import Callable, Iterable
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from itertools import count
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow.parquet as pq
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from moundwork.sources.filesystem import CommitLog, Folder


def read_table_rows(data_dir: str, table: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def reference_normalize_name(name: str | None) -> str:
    """Normalize a name using only the standard library."""
    text = re.sub(
        r"\\xc3\\x(a1|a9|ad|b3|ba|b1|a7)",
        lambda match: bytes.fromhex("c3" + match[1]).decode(),
        name or "",
    )
    return " ".join(
        unicodedata.normalize("NFKD", text).encode("ascii", "ignore").decode().split()
    )


def run_sql(data_dir: str, sql: str) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        files = path / "*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{files}'")
    return connection.execute(sql)


def _lists_to_tuples(value):
    if isinstance(value, dict):
        value = list(value.values())
    return (
        tuple(map(_lists_to_tuples, value))
        if isinstance(value, (list, tuple))
        else value
    )


def _row_sort_key(row: tuple) -> tuple:
    """Build a sort key with non-float values first, so rounding error can only reorder otherwise equal rows."""
    exact_values = [value for value in row if not isinstance(value, float)]
    return repr(exact_values), [
        f"{value + 0.0:.6g}" if isinstance(value, float) else "" for value in row
    ]


def _values_match(actual, expected, tolerance: float) -> bool:
    if isinstance(actual, tuple) and isinstance(expected, tuple):
        return len(actual) == len(expected) and all(
            _values_match(a, e, tolerance) for a, e in zip(actual, expected)
        )
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=tolerance, abs_tol=tolerance)
    return type(actual) is type(expected) and actual == expected


def assert_rows_equal(
    actual: DataFrame | Iterable,
    expected: DataFrame | Iterable,
    tolerance: float = 1e-10,
) -> None:
    """Assert that both inputs have the same rows, value types and duplicate counts, ignoring row order."""
    actual_rows, expected_rows = (
        sorted(
            map(
                _lists_to_tuples,
                rows.collect() if isinstance(rows, DataFrame) else rows,
            ),
            key=_row_sort_key,
        )
        for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert _values_match(
            actual_row, expected_row, tolerance
        ), f"\n   found {actual_row}\nexpected {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"found {len(actual_rows)} rows, expected {len(expected_rows)}"


@contextmanager
def session_settings(spark: SparkSession, settings: dict[str, str]):
    original_settings = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_settings.items():
            spark.conf.set(name, value)


def run_checks_concurrently(
    check: Callable[[str], None], names: Iterable[str]
) -> dict[str, Future]:
    """Run `check` for each name and return the completed futures, keyed by name.

    Checks run concurrently because a single query on small tables would leave most cores idle.
    """
    with ThreadPoolExecutor(max_workers=4) as pool:
        return {name: pool.submit(check, name) for name in names}


def fail_first_task_attempts(df: DataFrame) -> DataFrame:
    """Return the rows unchanged, but force a retry by failing each task at the end of its first attempt."""

    def yield_batches_then_fail(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("A failure made up for the test.")

    return df.mapInArrow(yield_batches_then_fail, df.schema)


class Stop(Exception):
    """Raised to simulate a job being killed."""


def fail_at_commit(commit_number: int):
    """Return a context manager that fails the given commit (1-based) after writing its files, before publishing."""
    return _fail_at_call(CommitLog, "publish", commit_number)


def fail_at_rename(rename_number: int):
    """Return a context manager that fails a job before its `rename_number`-th plain file is moved to its final path."""
    return _fail_at_call(Folder, "move_in", rename_number)


def _fail_at_call(target_class: type, method_name: str, call_number: int):
    original = getattr(target_class, method_name)
    call_counter = count(1)

    def call_or_fail(*args, **kwargs):
        if next(call_counter) == call_number:
            raise Stop
        return original(*args, **kwargs)

    return patch.object(target_class, method_name, call_or_fail)


def write_tables(path: Path, **tables: DataFrame) -> str:
    for name, df in tables.items():
        pq.write_table(df.toArrow(), path / f"{name}.parquet")
    return str(path)
