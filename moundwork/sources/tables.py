"""Readers for the input tables, each a Parquet file or directory named `<table>.parquet` in the data directory."""

from __future__ import annotations

from collections.abc import Iterator
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moundwork.errors import NoDataError
from moundwork.functions.times import local_time
from moundwork.sources.filesystem import Folder
from moundwork.sources.stored import Load

# Schemas of the tables that can be read as streams. Batch jobs infer the schema from the files.
STREAM_SCHEMAS = {
    "pitch_events": """
        game_id bigint, game_date date, at_bat_number int, pitch_number int, pitcher bigint, batter bigint,
        pitch_type string, pitch_name string, release_speed double, release_spin_rate double, zone int,
        p_throws string, stand string, balls int, strikes int, outcome string, loaded_at timestamp_ntz
    """,
    "prop_pages": "page_id bigint, board_id bigint, url string, fetched_at timestamp_ntz, http_status int, html string",
    "prop_snapshots": "snapshot_id bigint, board_id bigint, received_at timestamp_ntz, json_text string",
    "board_requests": "request_id bigint, board_id bigint, requested_at timestamp_ntz, route string",
    "score_requests": "score_id bigint, submitted_at timestamp_ntz, age string, era string, whip string",
}


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    df = read_optional_table(spark, data_dir, table_name)
    if df is None:
        raise NoDataError(f"There is no table {table_name} in {data_dir}.")
    return df


def read_optional_table(
    spark: SparkSession, data_dir: str, table_name: str
) -> DataFrame | None:
    file_name = f"{table_name}.parquet"
    return (
        spark.read.parquet(f"{data_dir}/{file_name}")
        if Folder(spark, data_dir).has(file_name)
        else None
    )


def read_tables(
    spark: SparkSession, data_dir: str, *table_names: str
) -> list[DataFrame]:
    return [read_table(spark, data_dir, table_name) for table_name in table_names]


def split_into_loads(
    df: DataFrame, arrival_col: str, *cutoffs: datetime
) -> Iterator[tuple[Load, DataFrame]]:
    """Split `df` into consecutive loads that end before each of the ascending `cutoffs`, plus one for the remainder."""
    for number, cutoff in enumerate(cutoffs):
        yield Load(arrival_col, number), df.filter(
            F.col(arrival_col) < local_time(cutoff)
        )
        df = df.filter(F.col(arrival_col) >= local_time(cutoff))
    yield Load(arrival_col, len(cutoffs)), df


def stream_table(
    spark: SparkSession,
    data_dir: str,
    table_name: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Read the table as a file stream with its declared schema, oldest files first."""
    reader = spark.readStream.schema(STREAM_SCHEMAS[table_name])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    file_name = f"{table_name}.parquet"
    if Folder(spark, data_dir).has_file(file_name):
        # The file stream source requires a directory or a glob, so express a single file as a glob.
        file_name = f"{{{file_name}}}"
    return reader.parquet(f"{data_dir}/{file_name}")
