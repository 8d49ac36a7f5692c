"""Registry of built-in queries. Each takes a session and a table directory and returns a DataFrame."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from moundwork.plans.betting import queries as betting
from moundwork.plans.boards import queries as boards
from moundwork.plans.model import queries as model
from moundwork.plans.pages import queries as pages
from moundwork.plans.pitches import queries as pitches
from moundwork.plans.seasons import queries as seasons
from moundwork.streaming import queries as streaming

Query = Callable[[SparkSession, str], DataFrame]

QUERIES: dict[str, Query] = {
    name: function
    for module in (seasons, pitches, model, pages, boards, betting, streaming)
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}
