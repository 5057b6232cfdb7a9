"""Generic aggregates: counts by key, top-k, fixed orders, shares and
long-form value counts.

They take column names, so they work on any table. Counting is always a
partial aggregate before the shuffle, so a hot key (one location holding a
large share of the rows) is pre-aggregated on every map task and never
concentrates raw rows in one reducer.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from patrolbook.functions.numeric import n_rows, pct


def count_by(df: DataFrame, keys: Sequence[str], name: str = "total",
             drop_null_keys: bool = False) -> DataFrame:
    """Rows per key combination; null keys form their own group unless
    ``drop_null_keys``."""
    if drop_null_keys:
        cond = F.lit(True)
        for k in keys:
            cond = cond & F.col(k).isNotNull()
        df = df.where(cond)
    return df.groupBy(*keys).agg(n_rows().alias(name))


def top_k(counts: DataFrame, measure: str, keys: Sequence[str], k: int) -> DataFrame:
    """The ``k`` rows with the largest ``measure`` (nulls last), ties broken
    by the keys ascending, nulls last. Planned as TakeOrderedAndProject."""
    order = [F.col(measure).desc_nulls_last()] + [F.col(c).asc_nulls_last() for c in keys]
    return counts.orderBy(*order).limit(k)


def by_measure(counts: DataFrame, measure: str, keys: Sequence[str]) -> DataFrame:
    """All rows ordered by ``measure`` descending, then keys ascending."""
    order = [F.col(measure).desc_nulls_last()] + [F.col(c).asc_nulls_last() for c in keys]
    return counts.orderBy(*order)


def list_position(c: Column | str, values: Sequence[str]) -> Column:
    """1-based position of the value in a fixed list (0 when unlisted)."""
    col = F.col(c) if isinstance(c, str) else c
    return F.array_position(F.array(*[F.lit(v) for v in values]), col)


def ordered_by_list(df: DataFrame, column: str, values: Sequence[str]) -> DataFrame:
    return df.orderBy(list_position(column, values), F.col(column))


def with_share(counts: DataFrame, measure: str, name: str = "pct",
               decimals: int = 2, partition: Sequence[str] = ()) -> DataFrame:
    """Adds ``measure``'s share of the sum over the rows of ``counts`` (per
    ``partition``), rounded half up.

    The denominator is taken from the grouped counts themselves, so the
    data is scanned once; ``counts`` must be a small, grouped result.
    """
    w = Window.partitionBy(*partition) if partition else Window.partitionBy()
    return counts.withColumn(name, pct(F.col(measure), F.sum(measure).over(w), decimals))


def long_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """One row per (input row, column): ``column_name`` and ``value`` as
    text. Feeding this to one aggregation counts many columns in one pass."""
    cells = F.array(*[F.struct(F.lit(c).alias("column_name"),
                               F.col(c).cast("string").alias("value"))
                      for c in columns])
    return df.select(F.inline(cells))


def value_counts(df: DataFrame, columns: Sequence[str], name: str = "total",
                 drop_nulls: bool = True) -> DataFrame:
    """Rows per (column_name, value) for several columns in one pass."""
    cells = long_values(df, columns)
    if drop_nulls:
        cells = cells.where(F.col("value").isNotNull())
    return cells.groupBy("column_name", "value").agg(n_rows().alias(name))


def ranked_within(counts: DataFrame, partition: Sequence[str], measure: str,
                  key: str, max_rank: int, rank_name: str = "rank") -> DataFrame:
    """Rank rows within each partition by ``measure`` descending, ``key``
    ascending, keeping ranks up to ``max_rank``.

    A literal bound on ``row_number`` lets Spark push a per-partition limit
    below the shuffle (WindowGroupLimit), so each group ships at most
    ``max_rank`` rows per map task.
    """
    w = Window.partitionBy(*partition).orderBy(F.col(measure).desc_nulls_last(),
                                                F.col(key).asc_nulls_last())
    return (counts.withColumn(rank_name, F.row_number().over(w))
            .where(F.col(rank_name) <= F.lit(max_rank)))


def mode_of(column: str, count_col: str = "n") -> Column:
    """Aggregate over (value, count) rows: the non-null value with the
    largest count, ties to the smallest value."""
    key = F.when(F.col(column).isNotNull(),
                 F.struct((-F.col(count_col)).alias("neg"), F.col(column).alias("v")))
    return F.min_by(F.col(column), key)
