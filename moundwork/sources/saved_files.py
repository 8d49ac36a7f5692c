"""Read saved pages and cache files into the input table schemas, and write snapshots back as cache files.

A file's ID is a hash of its path and modification time. The modification time, in the session time zone, is used
as its fetched or received timestamp.
"""

from __future__ import annotations

import json

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moundwork.operators.frames import alias_columns
from moundwork.sources.filesystem import Folder, WorkFolder
from moundwork.sources.snapshots import envelope_columns

CACHE_FILE = "strikeout_props.json"


def read_page_files(spark: SparkSession, input_dir: str, board_id: int) -> DataFrame:
    """Recursively read the *.html files in `input_dir` as `prop_pages` rows for one board."""
    files_df = _read_text_files(spark, input_dir, "*.html", board_id).withColumn(
        "http_status", F.lit(200)
    )
    pages_df = files_df.withColumnsRenamed(
        {"id": "page_id", "path": "url", "time": "fetched_at", "text": "html"}
    )
    return pages_df.select(
        "page_id", "board_id", "url", "fetched_at", "http_status", "html"
    )


def read_snapshot_files(
    spark: SparkSession, input_dir: str, board_id: int | None = None
) -> DataFrame:
    """Recursively read the *.json files in `input_dir` as `prop_snapshots` rows.

    If `board_id` is omitted, it is inferred from each file's parent directory name. Files whose directory name is
    not a valid ID are skipped.
    """
    files_df = _read_text_files(spark, input_dir, "*.json", board_id).drop("path")
    return files_df.withColumnsRenamed(
        {"id": "snapshot_id", "time": "received_at", "text": "json_text"}
    )


def write_cache_files(snapshots_df: DataFrame, output_dir: str) -> None:
    """Make each row's snapshot the file `BOARD_ID/strikeout_props.json`, in the form that the web application reads.

    There must be one row per board. Tasks write the files under hidden names, and each then takes its place in one
    step. The files of other boards stay as they are.
    """

    def indent_json(texts):
        return pa.array(
            [json.dumps(json.loads(text), indent=2) for text in texts.to_pylist()],
            pa.string(),
        )

    text = F.arrow_udf(indent_json, "string")(F.to_json(F.struct(*envelope_columns())))
    spark = snapshots_df.sparkSession
    target = Folder(snapshots_df.sparkSession, output_dir)
    with WorkFolder(spark, target.path, "_draft") as staging:
        snapshots_df.select("board_id", text.alias("text")).write.save(
            staging.path, "text", partitionBy="board_id"
        )
        for file in staging.find("board_id=*/part-*"):
            target.move_in(
                file, f"{file.split('/')[-2].removeprefix('board_id=')}/{CACHE_FILE}"
            )


def _read_text_files(
    spark: SparkSession, input_dir: str, pattern: str, board_id: int | None
) -> DataFrame:
    files_df = spark.read.load(
        str(input_dir), "binaryFile", pathGlobFilter=pattern, recursiveFileLookup=True
    )
    board_id_col = (
        F.split_part("path", F.lit("/"), F.lit(-2))
        if board_id is None
        else F.lit(board_id)
    )
    return files_df.filter(board_id_col.try_cast("bigint").isNotNull()).select(
        *alias_columns(
            id=F.xxhash64("path", "modificationTime"),
            board_id=board_id_col.try_cast("bigint"),
            path=F.col("path"),
            time=F.col("modificationTime").cast("timestamp_ntz"),
            text=F.make_valid_utf8(F.col("content").cast("string")),
        )
    )
