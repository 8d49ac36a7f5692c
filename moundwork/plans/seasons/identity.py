"""Entity resolution for pitchers: raw name spellings, collisions of name-derived IDs, and fuzzy name matching."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from moundwork.functions.names import clean_name
from moundwork.operators.frames import (
    alias_columns,
    repartition_if_small,
    union_by_name,
)
from moundwork.operators.graphs import connected_components
from moundwork.operators.joins import lookup_join
from moundwork.operators.spellings import one_edit_edges
from moundwork.plans.seasons.sources import with_pitcher_id
from moundwork.sources.scratch import materialise


def count_raw_spellings(*source_dfs: DataFrame) -> DataFrame:
    """Return each distinct raw `name` across the sources, with its cleaned form and row count."""
    names_df = union_by_name(
        df.select(F.coalesce("name", F.lit("")).alias("raw_name")) for df in source_dfs
    )
    return names_df.groupBy("raw_name").agg(
        *alias_columns(clean_name=clean_name("raw_name"), row_count=F.count("*"))
    )


def count_id_collisions(basic_df: DataFrame) -> DataFrame:
    """Return each name in the standardised basic source with its ID and the number of names sharing that ID."""
    names_df = basic_df.groupBy("name").agg(
        *alias_columns(
            row_count=F.count("*"),
            first_season=F.min("season"),
            last_season=F.max("season"),
        )
    )
    # IDs are hashes of distinct names, so the window partitions are not skewed.
    names_per_id = F.count("*").over(Window.partitionBy("pitcher_id"))
    return with_pitcher_id(names_df).select(
        "name",
        "pitcher_id",
        names_per_id.alias("names_with_id"),
        "row_count",
        "first_season",
        "last_season",
    )


def resolve_name_identities(*source_dfs: DataFrame) -> DataFrame:
    """Group lower-cased names from standardised sources that likely refer to the same pitcher.

    Two spellings share an edge if their edit distance is 1 and they have a team in common. Each connected
    component is a group, and its most frequent spelling is the canonical one.
    """
    names_df = union_by_name(
        df.select(F.lower("name").alias("spelling"), "team") for df in source_dfs
    )
    non_empty_count = F.count_if(F.col("spelling") != "").alias("count")
    team_counts_df = materialise(
        names_df.groupBy("spelling", "team")
        .agg(non_empty_count)
        .filter(F.col("count") > 0)
    )
    spelling_counts_df = team_counts_df.groupBy("spelling").agg(
        F.sum("count").alias("row_count")
    )
    nodes_df = materialise(
        spelling_counts_df.withColumn("node", F.monotonically_increasing_id())
    )

    team_nodes_df = repartition_if_small(
        team_counts_df.filter(F.col("team").isNotNull())
    ).join(nodes_df, "spelling")
    edges_df = one_edit_edges(
        team_nodes_df.select("node", "team", F.col("spelling").alias("text")), ["team"]
    )
    members_df = nodes_df.join(
        connected_components(edges_df), "node", "left"
    ).withColumn("component", F.coalesce("component", "node"))
    most_frequent = F.min_by("spelling", F.struct(-F.col("row_count"), "spelling"))
    groups_df = members_df.groupBy("component").agg(
        *alias_columns(canonical=most_frequent, group_size=F.count("*"))
    )
    return lookup_join(members_df, groups_df, on=["component"]).select(
        "spelling", "canonical", "row_count", "group_size"
    )
