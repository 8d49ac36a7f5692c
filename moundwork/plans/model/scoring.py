"""Score requests that contain user-entered feature values."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moundwork.functions.numbers import finite_or_null, parse_number
from moundwork.functions.text import strip
from moundwork.functions.times import format_period
from moundwork.operators.frames import alias_columns
from moundwork.plans.model.forest import StrikeoutModel
from moundwork.plans.model.samples import get_available_features

GIVEN = "given"


def compute_feature_means(samples: DataFrame) -> dict[str, float | None]:
    return (
        samples.agg(
            *(F.avg(name).alias(name) for name in get_available_features(samples))
        )
        .first()
        .asDict()
    )


def resolve_inputs(requests: DataFrame, means: Mapping[str, float | None]) -> DataFrame:
    """Parse each feature as a number and record the value's origin in `<feature>_source`.

    Any finite number is accepted as 'given', with no range check. A null value or missing column is
    'absent' and defaults to 0. A 'blank' or 'invalid' value is imputed with the feature's mean.
    """
    values, sources = {}, {}
    for feature, mean in means.items():
        text = strip(
            (F.col(feature) if feature in requests.columns else F.lit(None)).cast(
                "string"
            )
        )
        number = finite_or_null(parse_number(text))
        values[feature] = F.when(text.isNull(), 0.0).otherwise(
            F.coalesce(number, F.lit(mean))
        )
        sources[f"{feature}_source"] = (
            F.when(text.isNull(), "absent")
            .when(text == "", "blank")
            .when(number.isNull(), "invalid")
            .otherwise(GIVEN)
        )
    return requests.withColumns({**values, **sources})


def compute_input_drift(requests: DataFrame, samples: DataFrame) -> DataFrame:
    """Count, per month and feature, the requests whose value was defaulted or outside the range of the samples.

    A random forest treats an out-of-range value like the nearest end of the range, so these predictions are unreliable.
    """
    features = get_available_features(samples)
    aggregations = (
        F.struct(*alias_columns(mean=F.avg(name), low=F.min(name), high=F.max(name)))
        for name in features
    )
    stats = dict(zip(features, samples.agg(*aggregations).first()))
    inputs_df = resolve_inputs(requests, {name: stats[name].mean for name in features})

    def build_drift_flags(name: str) -> Column:
        given_value = F.when(F.col(f"{name}_source") == GIVEN, F.col(name))
        range_flags = alias_columns(
            is_below=given_value < stats[name].low,
            is_above=given_value > stats[name].high,
        )
        return F.struct(
            *alias_columns(feature=F.lit(name), is_defaulted=given_value.isNull()),
            *range_flags,
        )

    period = format_period(F.col("submitted_at"), "month").alias("period")
    return (
        inputs_df.select(period, F.inline(F.array(*map(build_drift_flags, features))))
        .groupBy("period", "feature")
        .agg(
            *alias_columns(
                requests=F.count("*"),
                defaulted=F.count_if("is_defaulted"),
                below_range=F.count_if("is_below"),
                above_range=F.count_if("is_above"),
            )
        )
    )


def score(requests: DataFrame, model: StrikeoutModel) -> DataFrame:
    """Score batch or streaming requests, returning the resolved inputs, `defaulted_fields` count and prediction."""
    defaulted_count = sum(
        (F.col(f"{feature}_source") != GIVEN).cast("int") for feature in model.features
    )
    inputs_df = resolve_inputs(requests, model.means).withColumn(
        "defaulted_fields", defaulted_count
    )
    return model.predict(inputs_df).drop("estimate")
