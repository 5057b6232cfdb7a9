"""One dashboard filter: its predicate, the matching rows, projection and
pages.

``Filters`` holds a date range and the six value lists of the sidebar;
``predicate`` compiles it into one ``Column`` so Spark pushes it down to
the scan (Parquet statistics, and the stop-year partition when the table
is partitioned by year).
"""

from __future__ import annotations

import math
from dataclasses import dataclass, field
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patrolbook.functions.numeric import n_rows
from patrolbook.schema import EXPLORER_COLUMNS, FACETS

PAGE_SIZES = (25, 50, 100, 200, 500)


@dataclass(frozen=True)
class Filters:
    """A date range (applied only when both ends are given) and accepted
    values per facet (an empty list accepts everything)."""
    date_from: date | None = None
    date_to: date | None = None
    values: dict[str, list[str]] = field(default_factory=dict)

    @classmethod
    def from_row(cls, row) -> "Filters":
        """From a ``filter_sets`` row."""
        lists = {facet: list(row[lst] or []) for facet, lst in FACETS}
        return cls(row["date_from"], row["date_to"], lists)


def filter_dates(df: DataFrame, start: date | None, end: date | None) -> DataFrame:
    """Rows dated within [start, end]; undated rows are dropped. Skipped
    unless both ends are given. When the data is partitioned by stop year,
    the year range is added so Spark prunes partitions."""
    if start is None or end is None:
        return df
    cond = F.col("date_of_stop").between(F.lit(start), F.lit(end))
    if "year_of_stop" in df.columns:
        cond = cond & F.col("year_of_stop").between(start.year, end.year)
    return df.where(cond)


def filter_in(df: DataFrame, column: str, values: list[str]) -> DataFrame:
    """Rows whose value is one of ``values``; an empty list keeps all."""
    return df.where(F.col(column).isin(list(values))) if values else df


def predicate(filters: Filters, with_year: bool = False) -> Column:
    """The whole filter as one condition."""
    cond = F.lit(True)
    if filters.date_from is not None and filters.date_to is not None:
        cond = cond & F.col("date_of_stop").between(F.lit(filters.date_from),
                                                    F.lit(filters.date_to))
        if with_year:
            cond = cond & F.col("year_of_stop").between(filters.date_from.year,
                                                        filters.date_to.year)
    for facet, _ in FACETS:
        values = filters.values.get(facet) or []
        if values:
            kept = [v for v in dict.fromkeys(values) if v is not None]
            cond = cond & F.col(facet).isin(kept)
    return cond


def apply_filters(df: DataFrame, filters: Filters) -> DataFrame:
    """Rows matching the filter."""
    return df.where(predicate(filters, "year_of_stop" in df.columns))


def match_count(df: DataFrame, filters: Filters) -> DataFrame:
    return apply_filters(df, filters).agg(n_rows().alias("matched_rows"))


def date_bounds(df: DataFrame) -> DataFrame:
    return df.agg(F.min("date_of_stop").alias("min_date"), F.max("date_of_stop").alias("max_date"))


def select_columns(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """The chosen columns, or the explorer's defaults that exist."""
    cols = columns or [c for c in EXPLORER_COLUMNS if c in df.columns]
    return df.select(*cols)


def page_count(rows: int, size: int) -> int:
    return max(1, math.ceil(rows / size))


def paginate(df: DataFrame, page: int = 1, size: int = 50,
             order_by: list[str] | None = None) -> DataFrame:
    """1-based page ``page`` of ``size`` rows in a stable order (the given
    columns, then all columns, ascending with nulls last)."""
    if size not in PAGE_SIZES:
        raise ValueError(f"page size must be one of {PAGE_SIZES}")
    keys = list(dict.fromkeys([*(order_by or []), *df.columns]))
    ordered = df.orderBy(*[F.col(c).asc_nulls_last() for c in keys])
    return ordered.offset((max(page, 1) - 1) * size).limit(size)
