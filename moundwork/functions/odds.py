"""Parse betting lines and American odds from sportsbook text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

UNICODE_MINUS = "−"
LINE_PATTERN = r"\A[0-9]++(?:\.[0-9]++)?\z"
ODDS_PATTERN = r"\A[+-][0-9]{3,6}\z"
EVEN_ODDS = 100


def parse_betting_line(text: Column) -> Column:
    """Parse a line such as '4.5'. Return null for anything else, such as 'OFF'."""
    return F.when(text.rlike(LINE_PATTERN), text.try_cast("double"))


def parse_american_odds(text: Column) -> Column:
    """Parse odds such as '+105', '-140' or 'EVEN'. Return null for anything else."""
    normalised = F.replace(text, F.lit(UNICODE_MINUS), F.lit("-"))
    odds = F.when(normalised.rlike(ODDS_PATTERN), normalised.try_cast("int"))
    return F.when(text == "EVEN", EVEN_ODDS).when(F.abs(odds) >= EVEN_ODDS, odds)


def implied_probability(odds: Column) -> Column:
    """Return the break-even win probability implied by American odds."""
    return F.when(odds > 0, 100).otherwise(-odds) / (F.abs(odds) + 100)
