"""Read and write the training tables as plain CSV, under fixed names so that any tool can read them."""

from __future__ import annotations

import logging
import math
import re
from collections import defaultdict
from collections.abc import Collection, Iterator
from contextlib import contextmanager
from urllib.parse import quote

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from moundwork.errors import NoDataError
from moundwork.functions.numbers import format_stat, is_infinite
from moundwork.operators.frames import shuffle_partitions, union_by_name
from moundwork.plans.seasons.sources import ADVANCED_COLUMNS, BASIC_COLUMNS, SEASON
from moundwork.plans.seasons.training import (
    DEFAULT_SEASONS,
    count_rows_per_season,
    build_training_rows,
)
from moundwork.sources.filesystem import Folder, WorkFolder

log = logging.getLogger(__name__)

# Fields may contain line breaks, so files are not splittable and each is read by a single task.
ROWS_PER_FILE = 100_000

_SEASON_FILE_PATTERN = re.compile(r"pitcher_training_data_(-?[0-9]+)\.csv")
# Training table columns not listed here are doubles.
_COLUMN_TYPES = {
    column.name: column.type for column in (*BASIC_COLUMNS, *ADVANCED_COLUMNS, SEASON)
}
_COLUMN_TYPES |= {"pitcher_id": "bigint", "season_year": "int"}
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "multiLine": True,
    "positiveInf": "inf",
    "negativeInf": "-inf",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def season_file_name(season: int) -> str:
    return f"pitcher_training_data_{season}.csv"


class TrainingFolder:
    """A directory that stores each season as `pitcher_training_data_SEASON.csv`. Other files are left untouched.

    A season is a single file if one task can write it and it has at most `ROWS_PER_FILE` rows. Otherwise it is a
    directory of part files, each with a header.
    `single_files` forces one file per season regardless of size, so the largest season determines the write time.
    """

    def __init__(self, spark: SparkSession, path: str, single_files: bool = False):
        self._spark = spark
        self._folder = Folder(spark, path)
        self._single_files = single_files
        self._no_rows: DataFrame | None = None
        self._kept: dict[tuple, DataFrame] | None = None
        self.path = self._folder.path

    @contextmanager
    def reusing_rows(self) -> Iterator[None]:
        """Cache training rows within this context, so builds with the same DataFrames and seasons only repeat the write.

        The rows are persisted to executor disk until the context exits. Spark recomputes any lost partitions.
        """
        outer_cache, self._kept = self._kept, {}
        try:
            yield
        finally:
            cache, self._kept = self._kept, outer_cache
            for cached_df in cache.values():
                cached_df.unpersist()

    def build(
        self,
        raw_basic_df: DataFrame,
        raw_advanced_df: DataFrame | None,
        seasons: Collection[int] = DEFAULT_SEASONS,
        run_name: str | None = None,
    ) -> dict[int, int]:
        """Overwrite each requested season that has basic rows, and return the stored row count for each.

        Each season is staged under a hidden name and then renamed, so it never contains partial or mixed run output.
        A named run writes a success marker for each completed season and skips those seasons on restart.
        """
        completed = {
            season
            for season in seasons
            if run_name and self._folder.has(_success_marker_path(run_name, season))
        }
        pending = sorted(set(seasons) - completed)
        training_df = self._rows_to_write(
            raw_basic_df, raw_advanced_df, seasons, pending
        )
        self._no_rows, row_counts = training_df.limit(0), {}
        if completed:
            log.warning(
                "Skipping the seasons that the run %s has finished: %s.",
                run_name,
                sorted(completed),
            )
            row_counts |= count_rows_per_season(self.read(completed)).collect()
        if pending:
            row_counts |= self._replace(training_df, pending, run_name)
        for season in sorted(set(seasons) - set(row_counts)):
            log.warning("Season %d has no basic rows and is left as it is.", season)
        for season, count in sorted(row_counts.items()):
            log.info(
                "Season %d has %d rows in %s/%s.",
                season,
                count,
                self.path,
                season_file_name(season),
            )
        return dict(sorted(row_counts.items()))

    def _rows_to_write(
        self,
        raw_basic_df: DataFrame,
        raw_advanced_df: DataFrame | None,
        seasons: Collection[int],
        pending: list[int],
    ) -> DataFrame:
        """Return the training rows for the `pending` seasons, repartitioned for writing."""
        cache_key = (
            raw_basic_df,
            raw_advanced_df,
            frozenset(seasons),
            frozenset(pending),
        )
        if self._kept is not None and cache_key in self._kept:
            return self._kept[cache_key]
        training_df = build_training_rows(
            raw_basic_df, raw_advanced_df, seasons
        ).filter(F.col("season").isin(pending))
        training_df = (
            training_df.repartition("season")
            if self._single_files
            else _repartition_by_output_file(training_df)
        )
        if self._kept is not None:
            self._kept[cache_key] = training_df.persist(StorageLevel.DISK_ONLY)
        return training_df

    def _replace(
        self, rows: DataFrame, seasons: list[int], run_name: str | None
    ) -> dict[int, int]:
        formatted_cols = {
            name: format_stat(F.col(name))
            for name, dtype in rows.dtypes
            if dtype == "double"
        }
        max_records = 0 if self._single_files else ROWS_PER_FILE
        rows, observation = (
            rows.withColumns(formatted_cols | {"part": F.col("season")}),
            Observation(),
        )
        rows = rows.observe(
            observation,
            *(
                F.count_if(F.col("season") == season).alias(str(season))
                for season in seasons
            ),
        )
        with WorkFolder(self._spark, self.path, "_draft") as staging_dir:
            rows.write.save(
                staging_dir.path,
                "csv",
                partitionBy="part",
                maxRecordsPerFile=max_records,
                **_CSV_OPTIONS,
            )
            staged_seasons = [
                season for season in seasons if staging_dir.has(f"part={season}")
            ]
            for season in staged_seasons:
                self._publish(
                    Folder(self._spark, f"{staging_dir.path}/part={season}"),
                    season_file_name(season),
                )
                if run_name:
                    self._folder.create_text(_success_marker_path(run_name, season), "")
        return {season: observation.get[str(season)] for season in staged_seasons}

    def _publish(self, staging_dir: Folder, name: str) -> None:
        """Move staged output into place. Directory swaps aren't atomic, so they first move the old version to a retained backup."""
        part_files = _list_csv_files(staging_dir)
        if self._folder.has(name) and not (
            len(part_files) == 1 and self._folder.has_file(name)
        ):
            backup_dir = WorkFolder(self._spark, f"{self.path}.replaced", "version")
            backup_dir.move_in(f"{self.path}/{name}", name)
            log.warning("The earlier %s is kept in %s.", name, backup_dir.path)
        self._folder.move_in(
            (
                f"{staging_dir.path}/{part_files[0]}"
                if len(part_files) == 1
                else staging_dir.path
            ),
            name,
        )

    def season_paths(self) -> dict[int, str]:
        """Return the file or directory path for each season."""
        matches = filter(
            None, map(_SEASON_FILE_PATTERN.fullmatch, self._folder.names())
        )
        return dict(
            sorted((int(match[1]), f"{self.path}/{match[0]}") for match in matches)
        )

    def read(self, seasons: Collection[int] | None = None) -> DataFrame:
        """Read the rows as built, keeping null, 0 and infinity distinct. Columns missing from a season are null."""
        paths_by_header = defaultdict(list)
        for season, path in self.season_paths().items():
            if seasons is None or season in seasons:
                paths_by_header[self._header(season_file_name(season))].append(path)
        if not paths_by_header:
            if self._no_rows is None:
                raise NoDataError(f"There are no training tables in {self.path}.")
            return self._no_rows
        dfs = (
            self._spark.read.load(paths, "csv", _schema(header), **_CSV_OPTIONS)
            for header, paths in paths_by_header.items()
        )
        # String columns are never null in training rows, so an empty field is an empty string.
        return union_by_name(df.fillna("") for df in dfs)

    def _header(self, name: str) -> str:
        if not self._folder.has_file(name):
            name += "/" + _list_csv_files(Folder(self._spark, f"{self.path}/{name}"))[0]
        return self._folder.first_line(name)

    def summary(self) -> DataFrame:
        """Return control totals for each stored season."""
        return (
            self.read()
            .groupBy("season")
            .agg(
                F.count("*").alias("row_count"),
                F.count_if(F.col("prev_era").isNull()).alias("null_prev_era_rows"),
                F.count_if(is_infinite(F.col("era"))).alias("infinite_era_rows"),
                F.sum("strikeouts").alias("strikeouts"),
            )
        )


def _repartition_by_output_file(rows: DataFrame) -> DataFrame:
    """Hash each season's rows into one bucket per output file, and rebalance the buckets across tasks.

    Rows are counted first because duplicate join keys can fan out a few source rows into most of a season.
    """
    file_counts = {
        season: math.ceil(count / ROWS_PER_FILE)
        for season, count in count_rows_per_season(rows).collect()
    }
    num_buckets = F.coalesce(
        *(
            F.when(F.col("season") == season, count)
            for season, count in file_counts.items()
        ),
        F.lit(1),
    )
    bucketed_df = rows.withColumn(
        "_file", F.pmod(F.xxhash64(*rows.columns), num_buckets)
    )
    return bucketed_df.hint(
        "rebalance",
        max(sum(file_counts.values()), shuffle_partitions(rows)),
        "season",
        "_file",
    ).drop("_file")


def _success_marker_path(run_name: str, season: int) -> str:
    return f"_finished/{quote(run_name, safe='')}-{season}"


def _list_csv_files(folder: Folder) -> list[str]:
    return [name for name in folder.names() if name.endswith(".csv")]


def _schema(header: str) -> str:
    return ", ".join(
        f"`{name}` {_COLUMN_TYPES.get(name, 'double')}" for name in header.split(",")
    )
