"""String predicates and trimming."""

from __future__ import annotations

import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

# U+3000 is the highest whitespace code point.
WHITESPACE = "".join(
    character for character in map(chr, range(0x3001)) if character.isspace()
)


def strip(text: Column) -> Column:
    """Strip leading and trailing Unicode whitespace. Spark's trim only removes ASCII spaces."""
    return F.btrim(text, F.lit(WHITESPACE))


def contains_any(text: Column, substrings: Iterable[str]) -> Column:
    return reduce(
        operator.or_,
        (text.contains(substring) for substring in substrings),
        F.lit(False),
    )


def has_digit(text: Column) -> Column:
    """Check whether the text contains any Unicode decimal digit."""
    return text.rlike(r"\p{Nd}")
