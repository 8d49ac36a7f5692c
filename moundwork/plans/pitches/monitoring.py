"""Single-pass data quality metrics for the raw feed, including duplicates and corrections."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moundwork.functions.numbers import is_finite, total
from moundwork.functions.times import format_period
from moundwork.operators.frames import estimate_task_count, alias_columns
from moundwork.plans.pitches.feed import PITCH_KEY

SPEED_QUANTILES = {"p05": 0.05, "p50": 0.5, "p95": 0.95}

# 2^14 HyperLogLog registers give a standard error of 0.8%.
_SKETCH_BITS = 14


def _get_rows_with_pitcher(feed: DataFrame) -> DataFrame:
    rows = feed.filter(F.col("pitcher").isNotNull() & F.col("pitch_type").isNotNull())
    return rows.withColumn("month", F.trunc("game_date", "month"))


def estimate_speed_quantiles(
    feed: DataFrame, relative_error: float = 0.001
) -> DataFrame:
    """Estimate release speed quantiles per season and pitch type."""
    rows = feed.filter(
        F.col("pitch_type").isNotNull() & is_finite(F.col("release_speed"))
    )
    quantiles = F.percentile_approx(
        "release_speed", list(SPEED_QUANTILES.values()), round(1 / relative_error)
    )
    return rows.groupBy(F.year("game_date").alias("season"), "pitch_type").agg(
        F.count("*").alias("pitches"),
        *(quantiles[index].alias(name) for index, name in enumerate(SPEED_QUANTILES)),
    )


def estimate_distinct_counts(feed: DataFrame) -> DataFrame:
    """Estimate distinct pitchers, pitcher days and pitcher-batter matchups per month and overall (period 'all')."""
    sketch_inputs = {
        "pitchers": F.col("pitcher"),
        "games_pitched": F.xxhash64("pitcher", "game_date"),
        "matchups": F.when(
            F.col("batter").isNotNull(), F.xxhash64("pitcher", "batter")
        ),
    }
    sketches = [
        F.hll_sketch_agg(value, _SKETCH_BITS).alias(name)
        for name, value in sketch_inputs.items()
    ]
    monthly = (
        _get_rows_with_pitcher(feed)
        .groupBy("month")
        .agg(F.count("*").alias("row_count"), *sketches)
    )
    overall = monthly.agg(
        *alias_columns(
            row_count=total("row_count"),
            **{name: F.hll_union_agg(name) for name in sketch_inputs},
        )
    )
    # An unmerged sketch's estimate depends on input order. Union it with itself to make the estimate deterministic.
    estimates = {
        name: F.coalesce(F.hll_sketch_estimate(F.hll_union(name, name)), F.lit(0))
        for name in sketch_inputs
    }
    period = F.coalesce(format_period(F.col("month"), "month"), F.lit("all"))
    combined = monthly.unionByName(overall, allowMissingColumns=True)
    return combined.select(
        period.alias("period"), "row_count", *alias_columns(**estimates)
    )


def compute_delivery_metrics(
    feed: DataFrame, late_threshold_days: int = 2
) -> DataFrame:
    """Compute duplicate, correction and late-arrival metrics per month, using each pitch's current game date.

    A pitch is late if it first arrived more than `late_threshold_days` after the game, and corrected if it has
    multiple load timestamps. `days_to_settle` is the maximum delay until a pitch's final version, which indicates
    how far back a load can change totals.
    """
    first_loaded_at = F.col("first_loaded_at")
    last_loaded_at = F.col("loaded_at")
    # Duplicates are rare, so map-side aggregation would hold a whole input split in memory for little benefit.
    repartitioned = feed.repartition(estimate_task_count(feed), "game_id")
    pitches = repartitioned.groupBy(*PITCH_KEY).agg(
        *alias_columns(
            game_date=F.max_by("game_date", "loaded_at"),
            deliveries=F.count("*"),
            first_loaded_at=F.min("loaded_at"),
            loaded_at=F.max("loaded_at"),
        )
    )
    return pitches.groupBy(
        format_period(F.col("game_date"), "month").alias("period")
    ).agg(
        *alias_columns(
            pitches=F.count("*"),
            surplus_rows=F.sum("deliveries") - F.count("*"),
            corrected_pitches=F.count_if(last_loaded_at > first_loaded_at),
            late_pitches=F.count_if(
                F.datediff(first_loaded_at.cast("date"), "game_date")
                > late_threshold_days
            ),
            days_to_settle=F.max(F.datediff(last_loaded_at.cast("date"), "game_date")),
        )
    )


def find_heavy_hitter_ids(feed: DataFrame, min_share: float = 0.005) -> DataFrame:
    """Return the pitcher ids that account for more than `min_share` of a month's rows.

    Map-side aggregation reduces each task's rows to one count per pitcher, so exact counts cost no more than a sketch.
    """
    pitcher_counts = (
        _get_rows_with_pitcher(feed)
        .groupBy("month", "pitcher")
        .agg(F.count("*").alias("estimated_pitches"))
    )
    monthly_totals = pitcher_counts.groupBy(F.col("month").alias("counted")).agg(
        F.sum("estimated_pitches").alias("period_rows")
    )
    # `monthly_totals` has one row per calendar month, so it is small enough to broadcast.
    joined = pitcher_counts.join(
        F.broadcast(monthly_totals), F.col("month").eqNullSafe(F.col("counted"))
    )
    return joined.filter(
        F.col("estimated_pitches") > min_share * F.col("period_rows")
    ).select(
        format_period(F.col("month"), "month").alias("period"),
        "pitcher",
        "estimated_pitches",
        "period_rows",
    )
