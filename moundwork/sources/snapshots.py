"""Parse and serialise a board's JSON cache file:

    {"timestamp": "2025-07-01T18:00:00", "data": {"strikeout_props": {name: line}, "all_pitchers": [name]}}

In a DataFrame, a snapshot has three columns: `snapshot_time`, `all_pitchers` (away, home, away ...) and
`props`, an array of (pitcher, line) that is unique by pitcher.
"""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moundwork.functions.times import format_iso_time, parse_iso_time
from moundwork.operators.frames import compute_once, alias_columns

log = logging.getLogger(__name__)

VALID = "valid"
DATA_SCHEMA = (
    "struct<strikeout_props: map<string, string>, all_pitchers: array<string>>"
)

_ALLOW_DUPLICATE_KEYS_CONF = "spark.sql.variant.allowDuplicateKeys"
# Any JSON value can be cast to a string, so 4.5 and "4.5" would look the same. Only strings can be cast to binary.
_STRICT_SCHEMA = """
    struct<timestamp: string, data: struct<strikeout_props: map<string, binary>, all_pitchers: array<binary>>>
"""


def parse_snapshots(raw_df: DataFrame) -> DataFrame:
    """Replace `json_text` with `status` and the snapshot columns, which are null unless the status is 'valid'.

    The error statuses, in order of precedence, are 'bad_json', 'no_timestamp', 'bad_timestamp' and 'bad_data'.
    Duplicate JSON keys resolve to the last value. This requires spark.sql.variant.allowDuplicateKeys, which is
    enabled on the session if necessary.
    """
    if raw_df.sparkSession.conf.get(_ALLOW_DUPLICATE_KEYS_CONF) != "true":
        log.warning(
            "Switching on %s, which reading snapshots needs.",
            _ALLOW_DUPLICATE_KEYS_CONF,
        )
        raw_df.sparkSession.conf.set(_ALLOW_DUPLICATE_KEYS_CONF, "true")
    other_cols = [name for name in raw_df.columns if name != "json_text"]
    parsed_df = _with_envelope(raw_df)
    snapshot_time = parse_iso_time(F.col("_envelope.timestamp"))
    props = F.col("_envelope.data.strikeout_props")
    pitchers = F.col("_envelope.data.all_pitchers")
    status = (
        F.when(F.col("_envelope").isNull(), "bad_json")
        .when(F.col("_envelope.timestamp").isNull(), "no_timestamp")
        .when(snapshot_time.isNull(), "bad_timestamp")
        .when(
            F.forall(
                F.concat(F.map_values(props), pitchers), lambda text: text.isNotNull()
            ),
            VALID,
        )
        .otherwise("bad_data")
    )
    fields = {
        "snapshot_time": snapshot_time,
        "all_pitchers": pitchers.cast("array<string>"),
        "props": F.map_entries(props).cast(
            "array<struct<pitcher: string, line: string>>"
        ),
    }
    return compute_once(parsed_df, status=status).select(
        *other_cols,
        "status",
        *(
            F.when(F.col("status") == VALID, value).alias(name)
            for name, value in fields.items()
        ),
    )


def _with_envelope(raw_df: DataFrame) -> DataFrame:
    """Add `_envelope`, which is null unless `json_text` is exactly one object. Fields of the wrong type are null.

    Spark's JSON parser ignores trailing content after the first value. To detect it, the text is wrapped in an array
    with its checksum appended as a sentinel, which is the second element only if the text is exactly one value.
    """
    checksum = F.xxhash64("json_text").cast("string")
    json_array = F.try_parse_json(
        F.concat(
            F.lit("["), "json_text", F.lit(',{"timestamp":'), checksum, F.lit("}]")
        )
    )
    parsed_df = compute_once(
        raw_df, _items=F.try_variant_get(json_array, "$", f"array<{_STRICT_SCHEMA}>")
    )
    return parsed_df.withColumn(
        "_envelope",
        F.when(F.get("_items", 1)["timestamp"] == checksum, F.get("_items", 0)),
    )


def parse_distinct_snapshots(raw_df: DataFrame) -> DataFrame:
    """Parse snapshots and deduplicate by `snapshot_id`. Rows with the same ID are assumed to be identical."""
    return parse_snapshots(raw_df).dropDuplicates(["snapshot_id"])


def valid_snapshots(raw_df: DataFrame) -> DataFrame:
    """Parse snapshots, drop invalid ones and deduplicate by `snapshot_id`."""
    return (
        parse_snapshots(raw_df)
        .filter(F.col("status") == VALID)
        .drop("status")
        .dropDuplicates(["snapshot_id"])
    )


def envelope_columns() -> list[Column]:
    """Build `timestamp` and `data` from the snapshot columns for JSON serialisation."""
    data = F.struct(
        *alias_columns(
            strikeout_props=F.map_from_entries("props"),
            all_pitchers=F.col("all_pitchers"),
        )
    )
    return alias_columns(timestamp=format_iso_time(F.col("snapshot_time")), data=data)
