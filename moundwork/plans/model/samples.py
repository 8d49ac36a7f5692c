"""Prepare model training samples from season rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moundwork.errors import MissingColumnsError
from moundwork.functions.numbers import finite_or_null, is_finite, is_infinite
from moundwork.operators.columns import nans_to_null, existing_columns, require_columns
from moundwork.operators.frames import alias_columns, summarise_columns
from moundwork.operators.ranks import exact_medians
from moundwork.plans.seasons.sources import select_basic_stats

FEATURES = ("age", "era", "whip")

# Candidate features from the basic stats source, under their source column names.
CANDIDATE_FEATURES = (
    "age",
    "w",
    "l",
    "era",
    "gs",
    "sv",
    "ip",
    "h",
    "r",
    "er",
    "hr",
    "bb",
    "whip",
    "h9",
    "hr9",
    "bb9",
    "so9",
)


def get_available_features(df: DataFrame) -> list[str]:
    features = existing_columns(df, FEATURES)
    if not features:
        raise MissingColumnsError(
            f"The model needs at least one of the columns {', '.join(FEATURES)}."
        )
    return features


def with_target(df: DataFrame) -> DataFrame:
    """Add `target` (strikeouts per game) and keep only the rows where it is finite."""
    require_columns(df, ["strikeouts", "games"], "model input")
    return df.withColumn("target", F.try_divide("strikeouts", "games")).filter(
        is_finite(F.col("target"))
    )


def filter_usable_rows(df: DataFrame) -> DataFrame:
    """Return the rows with a finite target and no null or NaN features. Infinite feature values are allowed."""
    return with_target(nans_to_null(df)).dropna(subset=get_available_features(df))


def compute_finite_medians(
    df: DataFrame, features: Sequence[str]
) -> dict[str, float | None]:
    finite_columns = {
        name: finite_or_null(F.col(name).cast("double")) for name in features
    }
    return exact_medians(df.withColumns(finite_columns), features)


def impute(df: DataFrame, medians: dict[str, float | None]) -> DataFrame:
    """Replace null and infinite feature values with the median, and flag the affected rows as `imputed`."""
    finite_columns = {
        name: finite_or_null(F.col(name).cast("double")) for name in medians
    }
    imputed_columns = {
        name: F.coalesce(value, F.lit(medians[name]))
        for name, value in finite_columns.items()
    }
    return df.withColumns(
        {
            **imputed_columns,
            "imputed": F.greatest(
                F.lit(False), *map(F.isnull, finite_columns.values())
            ),
        }
    )


def prepare_samples(df: DataFrame) -> DataFrame:
    """Return the usable rows with finite features. Rows with a null feature are dropped; infinite values are imputed."""
    usable_df = filter_usable_rows(df)
    return impute(
        usable_df, compute_finite_medians(usable_df, get_available_features(df))
    )


def build_season_samples(basic_df: DataFrame) -> DataFrame:
    """Build samples from the basic stats source, keeping the pitcher's original name as `raw_name`."""
    samples = prepare_samples(
        select_basic_stats(basic_df).withColumnRenamed("name", "raw_name")
    )
    return samples.select(
        *existing_columns(samples, ["season", "raw_name", "team", "games", *FEATURES]),
        "target",
        "imputed",
    )


def compute_feature_statistics(df: DataFrame) -> DataFrame:
    """Compute the count, mean, exact median and range of each feature and of the target, over the samples in `df`."""
    usable_df = filter_usable_rows(df)
    variables = [*get_available_features(df), "target"]
    # Median imputation doesn't change the median, so it can be computed from the finite values alone.
    medians = compute_finite_medians(usable_df, variables)
    median = F.coalesce(
        *(F.when(F.col("variable") == name, value) for name, value in medians.items())
    ).cast("double")
    imputed_value = F.when(is_infinite(F.col("value")), median).otherwise(
        F.col("value")
    )
    return summarise_columns(
        usable_df,
        variables,
        *alias_columns(
            sample_count=F.count("value"),
            imputed_count=F.count_if(is_infinite(F.col("value"))),
            mean_value=F.avg(imputed_value),
            median_value=median,
            min_value=F.min(imputed_value),
            max_value=F.max(imputed_value),
        ),
    )


def estimate_medians(df: DataFrame, relative_error: float = 0.0001) -> DataFrame:
    """Approximate, in a single pass, the medians that `prepare_samples` would use for imputation."""
    finite_value = finite_or_null(F.col("value"))
    aggregations = alias_columns(
        finite_count=F.count(finite_value),
        infinite_count=F.count_if(is_infinite(F.col("value"))),
        median_estimate=F.percentile_approx(
            finite_value, 0.5, round(1 / relative_error)
        ),
    )
    summary_df = summarise_columns(
        filter_usable_rows(df), get_available_features(df), *aggregations
    )
    return summary_df.withColumnRenamed("variable", "feature")


def screen_features(
    basic_df: DataFrame, candidates: Sequence[str] = CANDIDATE_FEATURES
) -> DataFrame:
    """Count each candidate's missing and infinite values, and correlate its finite values with the target."""
    df = with_target(
        basic_df.withColumns({"strikeouts": F.col("so"), "games": F.col("g")})
    )
    value = finite_or_null(F.col("value"))
    target = F.when(value.isNotNull(), F.col("target"))
    infinite_count = F.count_if(is_infinite(F.col("value")))
    finite_count = F.count(value)
    both_have_variance = (F.min(value) < F.max(value)) & (F.min(target) < F.max(target))
    # In ANSI mode Spark's corr fails on a constant column.
    correlation = F.try_divide(
        F.covar_pop(value, target), F.stddev_pop(value) * F.stddev_pop(target)
    )
    aggregations = alias_columns(
        missing_rows=F.count("target") - infinite_count - finite_count,
        infinite_rows=infinite_count,
        finite_rows=finite_count,
        correlation=F.when(both_have_variance, correlation),
    )
    return summarise_columns(
        df, candidates, *aggregations, beside=["target"]
    ).withColumnRenamed("variable", "feature")
