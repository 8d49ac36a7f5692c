"""Strikeout rates adjusted for opponent strength."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moundwork.operators.effects import estimate_subject_effects
from moundwork.operators.frames import alias_columns
from moundwork.plans.pitches.feed import deduplicate_pitches, with_flags
from moundwork.sources.scratch import materialise


def compute_adjusted_strikeout_rates(
    feed: DataFrame, penalty: float = 50.0
) -> DataFrame:
    """Compute each pitcher's strikeout rate per at-bat, both raw and adjusted to an average batter.

    Pitcher and batter effects are estimated jointly. `penalty` is the regularisation strength: it shrinks each
    rating towards the overall rate with the weight of that many average at-bats.
    """
    at_bats = deduplicate_pitches(with_flags(feed)).dropna(
        subset=["pitcher", "batter", "is_strikeout"]
    )
    matchups = materialise(
        at_bats.groupBy(
            *alias_columns(subject=F.col("pitcher"), opponent=F.col("batter"))
        ).agg(
            *alias_columns(weight=F.count("*"), strikeouts=F.count_if("is_strikeout"))
        )
    )
    strikeout_rate = F.sum("strikeouts") / F.sum("weight")
    overall_rate = matchups.agg(strikeout_rate).first()[0] or 0.0
    effects = estimate_subject_effects(
        matchups.withColumn(
            "excess", F.col("strikeouts") - overall_rate * F.col("weight")
        ),
        penalty,
    )
    raw_rates = matchups.groupBy("subject").agg(
        *alias_columns(batters_faced=F.sum("weight"), raw_rate=strikeout_rate)
    )
    adjusted_rates = raw_rates.join(effects, "subject").withColumn(
        "adjusted_rate", overall_rate + F.col("effect")
    )
    return adjusted_rates.withColumnRenamed("subject", "pitcher").drop("effect")
