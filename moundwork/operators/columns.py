"""Helpers for handling schema drift and normalising missing values in source data."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moundwork.errors import MissingColumnsError
from moundwork.functions.numbers import nan_to_null, parse_stat


@dataclass(frozen=True)
class SourceColumn:
    """A canonical column and the source column names that map to it.

    `headers` lists its CSV header variants in priority order. `alias` is its name in tables, where headers
    with special characters are not valid column names.
    """

    name: str
    type: str
    headers: tuple[str, ...] = ()
    alias: str | None = None

    @property
    def file_spellings(self) -> tuple[str, ...]:
        return self.headers or (self.name,)

    @property
    def table_spellings(self) -> tuple[str, ...]:
        return tuple(
            dict.fromkeys((*self.file_spellings, self.alias or self.name, self.name))
        )


def normalise_header(header: str) -> str:
    return header.lower().replace(" ", "_")


def select_known_columns(
    df: DataFrame, known_columns: Sequence[SourceColumn]
) -> DataFrame:
    """Select the known columns present in `df`, using their canonical names and types.

    Names are normalised for case and spaces before matching, and the first of any duplicates is used.
    Multiple variants of the same column are coalesced in priority order. NaN is converted to null.
    """
    indexed_df = df.toDF(*(f"column_{position}" for position in range(len(df.columns))))
    by_header: dict[str, tuple[str, str]] = {}
    for header, source in zip(df.columns, indexed_df.dtypes):
        by_header.setdefault(normalise_header(header), source)

    selected = []
    for spec in known_columns:
        variants = [
            _cast_column(*by_header[name], spec.type)
            for name in spec.table_spellings
            if name in by_header
        ]
        if variants:
            selected.append(F.coalesce(*variants).alias(spec.name))
    return indexed_df.select(*selected)


def _cast_column(name: str, source_type: str, target_type: str) -> Column:
    if source_type == "string" and target_type in ("int", "double"):
        return parse_stat(F.col(name), target_type)
    value = (
        nan_to_null(F.col(name)) if source_type in ("float", "double") else F.col(name)
    )
    return value if source_type == target_type else value.try_cast(target_type)


def require_columns(df: DataFrame, required: Iterable[str], source: str) -> None:
    missing = sorted(set(required) - set(df.columns))
    if missing:
        raise MissingColumnsError(
            f"The {source} lacks required columns: {', '.join(missing)}."
        )


def existing_columns(df: DataFrame, requested: Iterable[str]) -> list[str]:
    """Return the requested column names that exist in `df`, in the requested order."""
    columns = set(df.columns)
    return [name for name in requested if name in columns]


def nans_to_null(df: DataFrame) -> DataFrame:
    """Replace NaN with null in every double column so that aggregations skip it."""
    return df.withColumns(
        {
            name: nan_to_null(F.col(name))
            for name, dtype in df.dtypes
            if dtype == "double"
        }
    )
