"""Builders for small test input tables. All names and values are synthetic."""

from __future__ import annotations

import json
from datetime import date, datetime, timedelta

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from moundwork.sources.tables import STREAM_SCHEMAS

NOON = datetime(2025, 7, 1, 12)
BASIC_SCHEMA = """
    season int, name string, tm string, age double, era double, g int, ip double,
    h int, r int, er int, bb int, so int, whip double
"""
ADVANCED_SCHEMA = "season int, name string, team string, era double, fip double"


def minutes_after_noon(minutes: float) -> datetime:
    return NOON + timedelta(minutes=minutes)


def frame(spark: SparkSession, schema: str, rows: list[dict]) -> DataFrame:
    struct_type = StructType.fromDDL(schema)
    return spark.createDataFrame(
        pa.Table.from_pylist(rows, to_arrow_schema(struct_type)), struct_type
    )


def make_basic_stats_df(spark: SparkSession, *rows: dict) -> DataFrame:
    defaults = dict(
        season=2024,
        name="Ann Arm",
        tm="AAA",
        age=25.0,
        era=3.0,
        g=10,
        ip=60.0,
        h=50,
        r=24,
        er=20,
        bb=10,
        so=70,
        whip=1.0,
    )
    return frame(spark, BASIC_SCHEMA, [defaults | row for row in rows])


def make_advanced_stats_df(spark: SparkSession, *rows: dict) -> DataFrame:
    defaults = dict(season=2024, name="Ann Arm", team="AAA", era=9.9, fip=3.5)
    return frame(spark, ADVANCED_SCHEMA, [defaults | row for row in rows])


def pitches(spark: SparkSession, *rows: dict) -> DataFrame:
    defaults = dict(
        game_id=1,
        game_date=date(2025, 6, 1),
        at_bat_number=1,
        pitcher=7,
        batter=1,
        pitch_type="FF",
        loaded_at=NOON,
    )
    numbered_rows = [
        defaults | {"pitch_number": pitch_number} | row
        for pitch_number, row in enumerate(rows, start=1)
    ]
    return frame(spark, STREAM_SCHEMAS["pitch_events"], numbered_rows)


def make_cell_html(label: str, line: str, odds: str = "+100") -> str:
    return (
        f'<td><div class="sportsbook-outcome-cell"><span class="sportsbook-outcome-cell__label">{label}</span>'
        f'<span class="sportsbook-outcome-cell__line">{line}</span>'
        f'<span class="sportsbook-odds">{odds}</span></div></td>'
    )


def row(name: str, *cells: str) -> str:
    return f'<tr><th><span class="sportsbook-row-name">{name}</span></th>{"".join(cells)}</tr>'


def make_page_html(*rows: str) -> str:
    return f'<table class="sportsbook-table"><tbody>{"".join(rows)}</tbody></table>'


def make_pages_df(spark: SparkSession, *rows: dict) -> DataFrame:
    defaults = dict(
        board_id=1, url="https://book.example/arms", fetched_at=NOON, http_status=200
    )
    return frame(
        spark,
        STREAM_SCHEMAS["prop_pages"],
        [defaults | {"page_id": n} | row for n, row in enumerate(rows, start=1)],
    )


def make_cache_json(
    timestamp: datetime, lines: dict[str, str], pitcher_names: list[str] | None = None
) -> str:
    data = {
        "strikeout_props": lines,
        "all_pitchers": list(lines) if pitcher_names is None else pitcher_names,
    }
    return json.dumps({"timestamp": timestamp.isoformat(), "data": data}, indent=2)


def snapshots(spark: SparkSession, *rows: dict) -> DataFrame:
    numbered_rows = [
        dict(snapshot_id=n, board_id=1, received_at=NOON) | row
        for n, row in enumerate(rows, start=1)
    ]
    return frame(spark, STREAM_SCHEMAS["prop_snapshots"], numbered_rows)


def make_requests_df(spark: SparkSession, *rows: dict) -> DataFrame:
    numbered_rows = [
        dict(request_id=n, board_id=1, route="/") | row
        for n, row in enumerate(rows, start=1)
    ]
    return frame(spark, STREAM_SCHEMAS["board_requests"], numbered_rows)
