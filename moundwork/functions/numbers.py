"""Safe numeric parsing and division that do not raise, with or without ANSI mode."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# An optional sign, ASCII digits with an optional decimal point, and an optional exponent. A plain cast would
# also accept '3.5d', 'NaN' and surrounding whitespace.
NUMBER_PATTERN = r"\A[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\z"


def nan_to_null(value: Column) -> Column:
    return F.nanvl(value, F.lit(None))


def is_infinite(value: Column) -> Column:
    return F.abs(value) == math.inf


def is_finite(value: Column) -> Column:
    """Return false for infinities and for NaN, which Spark orders above infinity."""
    return F.abs(value) < math.inf


def finite_or_null(value: Column) -> Column:
    return F.when(is_finite(value), value)


def parse_number(text: Column) -> Column:
    """Parse decimal or scientific notation as a double, returning null for any other text."""
    return F.when(text.rlike(NUMBER_PATTERN), text.try_cast("double"))


def parse_stat(text: Column, data_type: str) -> Column:
    """Parse a statistics file value as 'double' (accepting inf and -inf) or 'int' (accepting 5.0 as 5)."""
    parsed = (
        F.when(text == "inf", math.inf)
        .when(text == "-inf", -math.inf)
        .otherwise(parse_number(text))
    )
    return to_exact_int(parsed) if data_type == "int" else parsed


def to_exact_int(value: Column) -> Column:
    """Cast a double to int, returning null if it has a fractional part or overflows."""
    return F.when(value % 1 == 0, value).try_cast("int")


def format_stat(value: Column) -> Column:
    """Format a double as a string that round-trips exactly through `parse_stat`."""
    return F.replace(value.cast("string"), F.lit("Infinity"), F.lit("inf"))


def guarded_ratio(numerator: Column, divisor: Column) -> Column:
    """Return the ratio, treating a zero divisor as one."""
    return numerator / F.when(divisor == 0, 1).otherwise(divisor)


def per_nine_innings(count: Column, innings: Column) -> Column:
    """Return the rate per nine innings. Zero innings gives signed infinity, or null if the count is also zero."""
    infinite_rate = F.when(count != 0, F.signum(count) * math.inf)
    return F.when(innings == 0, infinite_rate).otherwise(
        F.try_divide(count, innings) * 9
    )


def innings_to_outs(innings: Column) -> Column:
    """Convert innings in box score notation, where 6.1 means six and a third, to outs."""
    full_innings = F.floor(innings)
    return full_innings * 3 + F.floor((innings - full_innings) * 10 + 0.5)


def label_comparison(
    value: Column, threshold: Column, above: str, below: str, equal: str
) -> Column:
    """Label `value` as above, below or equal to `threshold`. Return null if either is null."""
    return (
        F.when(value > threshold, above)
        .when(value < threshold, below)
        .when(value == threshold, equal)
    )


def total(value: Column | str) -> Column:
    """Sum a column, returning 0 if it has no non-null values."""
    return F.coalesce(F.sum(value), F.lit(0))
