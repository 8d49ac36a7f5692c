"""Partitioned output tables with atomic, idempotent writes.

Overwriting partitions in place loses rows if a job that reads and rewrites the same table fails midway.
Instead, every write goes to a new directory and is committed atomically together with its load ID,
so a replayed load is applied only once.

Keyed tables use merge-on-read: an upsert appends the changed rows, and rows with the same key are merged at read time.
The cost of a load therefore scales with its own size rather than the size of the table.
"""

from __future__ import annotations

import json
import time
from collections import defaultdict
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from moundwork.errors import NoDataError, SetupError
from moundwork.functions.times import format_period
from moundwork.operators.frames import union_by_name
from moundwork.operators.ranks import top_n_per_key
from moundwork.sources.filesystem import CommitLog, Folder, WorkFolder

DEFAULT_BUCKETS = 16

# Once a partition has this many writes, the small ones are compacted so that streams don't accumulate small files.
MOST_WRITES_PER_PART = 50

# How long superseded files are retained, so that in-flight reads can finish.
GRACE_SECONDS = 6 * 3600

Transform = Callable[[DataFrame], DataFrame]
# Maps each write that holds a partition's rows to its schema index.
Writes = Mapping[str, int]


class Load(NamedTuple):
    """Identifies an input batch by name, plus an increasing sequence number if several batches share the name."""

    name: str
    number: int = 0


@dataclass(frozen=True)
class PartitionLayout:
    """A table's partitioning and sort order within partitions. Partitions are the unit of reads and rewrites."""

    name: str
    part: Column
    order: tuple[str, ...] = ()

    @classmethod
    def by_period(cls, column: str, period: str) -> PartitionLayout:
        return cls(
            f"{period} of {column}", format_period(F.col(column), period), (column,)
        )

    @classmethod
    def by_hash(cls, *columns: str, buckets: int = DEFAULT_BUCKETS) -> PartitionLayout:
        part = F.pmod(F.xxhash64(*columns), F.lit(buckets)).cast("string")
        return cls(f"{buckets} buckets of {', '.join(columns)}", part, columns)

    def otherwise(self, other: PartitionLayout) -> PartitionLayout:
        """Return a layout that falls back to `other` for rows whose partition value is null."""
        return PartitionLayout(
            f"{self.name}, else {other.name}",
            F.coalesce(self.part, other.part),
            self.order + other.order,
        )

    def parts_of(self, rows: DataFrame) -> set[str]:
        """Collect the distinct partition values of `rows`, bounded by the number of buckets or calendar periods."""
        return {
            row.part
            for row in rows.select(self.part.alias("part")).distinct().collect()
        }


class StoredTable:
    """A directory of data files with a commit log that tracks the active ones. Supports one writer at a time.

    `schema` allows the table to be read as empty before the first write. `combine` merges rows into one per key and
    must be associative and commutative; all rows for a key must be in the same partition.
    A long-running writer deletes its own superseded writes, but never files from earlier runs.
    Pass `rebalance=False` to avoid a shuffle when each task already holds only a few table partitions.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        layout: PartitionLayout,
        schema: str | None = None,
        combine: Transform | None = None,
        file_format: str = "parquet",
        rebalance: bool = True,
    ):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self.layout = layout
        self._schema = schema
        self._combine = combine or (lambda rows: rows)
        self._format = file_format
        self._rebalance = rebalance
        self._log = CommitLog(spark, self.path)
        self._own_writes: dict[WorkFolder, float | None] = {}

    def _state(self) -> dict:
        """Return the latest commit, whose `parts` entry maps each partition to its writes."""
        state = self._log.latest()
        if state is None:
            return {
                "version": 0,
                "layout": self.layout.name,
                "parts": {},
                "schemas": [],
                "loads": {},
            }
        if state["layout"] != self.layout.name:
            raise SetupError(
                f"{self.path} is divided by {state['layout']}, not by {self.layout.name}."
            )
        return state

    @property
    def version(self) -> int:
        """The number of committed writes."""
        return self._state()["version"]

    def has_applied(self, load_id: Load | None) -> bool:
        return (
            load_id is not None
            and self._state()["loads"].get(load_id.name, -1) >= load_id.number
        )

    def folders(self) -> dict[str, list[str]]:
        """Return the directories that hold each partition's active files."""
        return _get_partition_folders(self.path, self._state())

    def read(
        self, parts: Iterable[str] | None = None, only: Transform | None = None
    ) -> DataFrame:
        """Read the current rows of the given partitions (default: all). Columns missing from a write are null.

        `only` is a key filter that is applied before rows are merged.
        """
        committed = self._state()["parts"]
        writes = (
            committed
            if parts is None
            else {part: committed[part] for part in parts if part in committed}
        )
        rows = self._read_writes(writes)
        rows = only(rows) if only else rows
        return (
            self._combine(rows)
            if any(len(part_writes) > 1 for part_writes in writes.values())
            else rows
        )

    def read_keys(self, keys_df: DataFrame) -> DataFrame:
        """Read the current rows that match a row of `keys_df`, which must include the layout's columns.

        Only the keys' partitions are scanned. Files are sorted, so a key range filter lets Parquet skip most data.
        """
        if not self.version:
            return self.read()
        sort_key = F.col(self.layout.order[0])
        parts, low, high = keys_df.agg(
            F.collect_set(self.layout.part), F.min(sort_key), F.max(sort_key)
        ).first()
        return self.read(
            parts,
            only=lambda rows: matching(keys_df)(
                rows.filter(sort_key.between(low, high))
            ),
        )

    def append(self, rows: DataFrame, load_id: Load | None = None) -> None:
        """Append `rows`, which must be unique by key, unless `load_id` has already been applied."""
        if self.has_applied(load_id):
            return
        committed = self._state()["parts"]
        parts_to_compact = (
            part
            for part, writes in committed.items()
            if len(writes) >= MOST_WRITES_PER_PART
        )
        writes_to_compact = {
            part: self._small_writes(part, committed[part]) for part in parts_to_compact
        }
        if writes_to_compact:
            rows = self._combine(
                union_by_name([rows, self._read_writes(writes_to_compact)])
            )
        self._write(rows, load_id, dropped=lambda _: writes_to_compact)

    def replace(
        self, rows: DataFrame, load_id: Load | None = None, parts: Iterable[str] = ()
    ) -> None:
        """Overwrite the partitions present in `rows` and those listed in `parts`, which may end up empty."""
        if not self.has_applied(load_id):
            committed = self._state()["parts"]
            self._write(
                rows,
                load_id,
                dropped=lambda written: {
                    p: committed.get(p, {}) for p in {*written, *parts}
                },
            )

    def _small_writes(self, part: str, writes: Writes) -> Writes:
        """Select writes to compact, skipping any larger than all smaller ones combined to limit write amplification."""
        folder = Folder(self.spark, self.path)
        sizes = sorted((folder.size(f"{write}/part={part}"), write) for write in writes)
        while len(sizes) > 2 and sizes[-1][0] > sum(size for size, _ in sizes[:-1]):
            sizes.pop()
        return {write: writes[write] for _, write in sizes}

    def _read_writes(self, writes: Mapping[str, Writes]) -> DataFrame:
        state = self._state()
        folders_by_schema = defaultdict(list)
        for part in sorted(writes):
            for write, schema_idx in writes[part].items():
                folders_by_schema[state["schemas"][schema_idx]].append(
                    f"{self.path}/{write}/part={part}"
                )
        if not folders_by_schema:
            return self._empty(state)
        return union_by_name(
            self.spark.read.load(folders, self._format, _parse_schema(schema))
            for schema, folders in folders_by_schema.items()
        )

    def _write(
        self,
        rows: DataFrame,
        load_id: Load | None,
        dropped: Callable[[set[str]], Mapping[str, Writes]],
    ) -> None:
        """Write and commit `rows`. `dropped` takes the written partitions and returns the writes to supersede."""
        state = self._state()
        folder = WorkFolder(self.spark, self.path, f"write-{state['version'] + 1:06d}")
        written_parts = self._write_files(rows, folder)
        schemas = list(dict.fromkeys([*state["schemas"], rows.schema.json()]))
        removed = dropped(written_parts)
        parts = defaultdict(
            dict,
            {
                part: {folder.name: schemas.index(rows.schema.json())}
                for part in written_parts
            },
        )
        for part, writes in state["parts"].items():
            parts[part] = {
                write: i
                for write, i in writes.items()
                if write not in removed.get(part, ())
            } | parts[part]
        commit = {
            "layout": self.layout.name,
            "parts": {part: writes for part, writes in parts.items() if writes},
            "schemas": schemas,
            "loads": (
                {**state["loads"], load_id.name: load_id.number}
                if load_id
                else state["loads"]
            ),
        }
        self._log.publish(commit, after=state)
        self._own_writes[folder] = None
        self._retire_own_writes(
            in_use={write for writes in parts.values() for write in writes}
        )

    def _retire_own_writes(self, in_use: set[str]) -> None:
        """Record when each of this writer's writes was superseded, and delete it after the grace period."""
        now = time.monotonic()
        for folder, unused_since in list(self._own_writes.items()):
            if unused_since is None:
                self._own_writes[folder] = None if folder.name in in_use else now
            elif now - unused_since >= GRACE_SECONDS:
                folder.discard()
                del self._own_writes[folder]

    def _write_files(self, rows: DataFrame, folder: Folder) -> set[str]:
        output_df = rows.withColumn("part", self.layout.part)
        if self._rebalance:
            # Rebalancing coalesces a small partition into one file and splits a large one across tasks.
            output_df = output_df.hint("rebalance", "part")
        output_df = output_df.sortWithinPartitions("part", *self.layout.order)
        output_df.write.save(folder.path, self._format, partitionBy="part")
        return {
            name.removeprefix("part=")
            for name in folder.names()
            if name.startswith("part=")
        }

    def _empty(self, state: dict) -> DataFrame:
        schemas = state["schemas"]
        if not schemas and not self._schema:
            raise NoDataError(f"Nothing has been written to {self.path}.")
        return self.spark.createDataFrame(
            [], _parse_schema(schemas[-1]) if schemas else self._schema
        ).limit(0)


def keep_latest_by(keys: Sequence[str], *order_by: str) -> Transform:
    """Return a `combine` transform that deduplicates by `keys`, keeping the row with the highest `order_by` values."""
    return lambda rows: top_n_per_key(
        rows, keys, [F.desc(name) for name in order_by], 1
    ).drop("place")


def matching(keys_df: DataFrame, **derived_cols: Column) -> Transform:
    """Return an `only` filter that semi-joins on all columns of `keys_df`. `derived_cols` adds computed join keys."""
    return (
        lambda rows: rows.withColumns(derived_cols)
        .join(keys_df, keys_df.columns, "left_semi")
        .select(*rows.columns)
    )


def list_superseded_folders(spark: SparkSession, path: str) -> list[str]:
    """List directories left by superseded partitions and aborted writes, for use by a retention policy.

    `path` is either a table or a directory containing a job's tables.
    """
    root = Folder(spark, path)
    state = CommitLog(spark, root.path).latest()
    if state is None:
        table_names = (name for name in root.names() if root.has(f"{name}/_commits"))
        return [
            folder
            for name in table_names
            for folder in list_superseded_folders(spark, f"{root.path}/{name}")
        ]
    active_folders = {
        folder
        for folders in _get_partition_folders(root.path, state).values()
        for folder in folders
    }
    writes = [
        f"{root.path}/{name}" for name in root.names() if name.startswith("write-")
    ]
    candidates = (
        f"{write}/{name}" for write in writes for name in Folder(spark, write).names()
    )
    return [
        folder
        for folder in candidates
        if folder not in active_folders and not folder.endswith("/_SUCCESS")
    ]


def _get_partition_folders(path: str, state: dict) -> dict[str, list[str]]:
    return {
        part: [f"{path}/{write}/part={part}" for write in writes]
        for part, writes in state["parts"].items()
    }


def _parse_schema(text: str) -> StructType:
    return StructType.fromJson(json.loads(text))
