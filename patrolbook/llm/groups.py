"""Helpers for operators that compare the rows of a group with each other."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def split_large_groups(rows: DataFrame, group_rows: int) -> DataFrame:
    """``rows``, dealt by their group ``g`` so that no group is much larger than
    twice ``group_rows``, yet any two rows of a group still meet.

    The rows of a larger group go to parts, by ``id``, and every two parts meet
    in a group of their own. ``part`` is the row's part, and ``within`` tells
    that the group holds a single part: a pair counts where its rows' parts
    differ or where ``within`` holds, and so exactly once.
    """
    large = rows.groupBy("g").count().where(F.col("count") > group_rows).select(
        "g", F.ceil(F.col("count") / group_rows).alias("n"))
    part = F.pmod(F.xxhash64("id"), F.coalesce("n", F.lit(1).cast("long")))
    others = F.sequence(F.lit(0).cast("long"), F.coalesce("n", F.lit(1).cast("long")) - 1)
    met = F.transform(others, lambda q: F.struct(
        F.when(F.col("n").isNull(), F.col("g")).otherwise(F.xxhash64("g", F.least(part, q), F.greatest(part, q))).alias("g"),
        (q == part).alias("within")))
    dealt = rows.join(large, "g", "left").withColumn("part", part).withColumn("met", F.explode(met))
    return dealt.select("met.g", "met.within", "part", *(c for c in rows.columns if c != "g"))


def whole_groups(parts: Iterator[pa.RecordBatch], rows: int) -> Iterator[pa.Table]:
    """The rows of sorted batches in tables of ``rows`` or more that never cut a
    group; the first column is the group."""
    kept: list[pa.Table] = []
    for part in parts:
        kept.append(pa.Table.from_batches([part]))
        if sum(t.num_rows for t in kept) > rows:
            table = pa.concat_tables(kept)
            groups = table.column(0).to_numpy()
            end = int(np.searchsorted(groups, groups[-1]))
            kept = [table.slice(end)]
            if end:
                yield table.slice(0, end)
    if kept and (table := pa.concat_tables(kept)).num_rows:
        yield table


def unite(classes: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Put the rows ``a`` in one class with the rows ``b``. A class goes by its
    first row, and every entry of ``classes`` names such a row."""
    while len(a):
        x, y = classes[a], classes[b]
        np.minimum.at(classes, np.maximum(x, y), np.minimum(x, y))
        while (classes[classes] != classes).any():
            classes[:] = classes[classes]
        apart = classes[a] != classes[b]
        a, b = a[apart], b[apart]
