"""Player register lookups that map the feed's ids to the names used by all other sources."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moundwork.functions.names import clean_name
from moundwork.operators.frames import compute_once, alias_columns


def register_names(register: DataFrame) -> DataFrame:
    """Return (pitcher, name) with cleaned names, dropping rows whose name is null or empty after cleaning."""
    cleaned = compute_once(
        register.select("pitcher", F.col("name").alias("raw_name")),
        name=clean_name("raw_name"),
    )
    return cleaned.filter(F.col("name") != "").drop("raw_name")


def build_name_id_lookup(register: DataFrame) -> DataFrame:
    """Map each cleaned name to its `register_matches` count and `pitcher` id. The id is null for ambiguous names."""
    match_count = F.count("*")
    return (
        register_names(register)
        .groupBy("name")
        .agg(
            *alias_columns(
                register_matches=match_count,
                pitcher=F.when(match_count == 1, F.min("pitcher")),
            )
        )
    )
