"""Approximate summaries in bounded memory.

``approx_top_locations`` finds heavy hitters with mergeable Misra-Gries
summaries: every task keeps at most ``counters`` (value, count) pairs for
its rows, the summaries are merged by key, and the surviving candidates
are recounted exactly in a second pass that only matches the broadcast
candidate list. With c counters a summary under-counts any value by at most
N / (c + 1), so every value above that share of the rows survives.

``approx_daily_agencies_active`` replaces the exact distinct count of the
daily summary with HyperLogLog++ (``approx_count_distinct``).
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patrolbook.functions.numeric import hits, n_rows
from patrolbook.operators.aggregates import top_k


def _misra_gries(batches: Iterator[pd.DataFrame], counters: int) -> Iterator[pd.DataFrame]:
    """Misra-Gries summary of one partition, fed Arrow batch by batch.

    Each batch is counted with a vectorised ``value_counts`` and merged into
    the running summary; when more than ``counters`` values are held, the
    (counters + 1)-th largest count is subtracted from all and non-positive
    entries are dropped (the merge rule of mergeable summaries).
    """
    summary = pd.Series(dtype="int64")
    for batch in batches:
        counts = batch["value"].value_counts()
        summary = summary.add(counts, fill_value=0)
        if len(summary) > counters:
            cut = summary.nlargest(counters + 1).iloc[-1]
            summary = summary - cut
            summary = summary[summary > 0]
    yield pd.DataFrame({"value": summary.index.astype(str),
                        "n": summary.values.astype("int64")})


def heavy_hitter_candidates(values: DataFrame, counters: int = 2000) -> DataFrame:
    """At most ``counters`` candidate values: every value whose count is
    above N / (counters + 1) is among them."""
    per_task = values.mapInPandas(lambda it: _misra_gries(it, counters),
                                  "value string, n long")
    merged = per_task.groupBy("value").agg(F.sum("n").alias("n"))
    return top_k(merged, "n", ["value"], counters).select("value")


def approx_top_locations(df: DataFrame, k: int = 15, counters: int = 2000) -> DataFrame:
    """The ``k`` locations with most rows, from heavy-hitter candidates.

    The candidates' counts are then taken exactly, so every reported count
    is exact and every location far enough above the k-th count is found.
    """
    values = df.where(F.col("location").isNotNull()).select(F.col("location").alias("value"))
    # At most ``counters`` rows by construction, so broadcasting is bounded.
    candidates = F.broadcast(heavy_hitter_candidates(values, counters))
    counts = (values.join(candidates, "value", "left_semi")
              .groupBy("value").agg(n_rows().alias("incident_count")))
    return top_k(counts, "incident_count", ["value"], k).select(
        F.col("value").alias("location"), "incident_count")


def approx_daily_agencies_active(df: DataFrame, rsd: float = 0.01) -> DataFrame:
    """The daily summary with an estimated count of active sub-agencies."""
    return (df.groupBy("date_of_stop")
            .agg(n_rows().alias("total_violations"),
                 hits("accident").alias("total_accidents"),
                 hits("fatal").alias("total_fatalities"),
                 hits("personal_injury").alias("total_injuries"),
                 hits("alcohol").alias("alcohol_related"),
                 F.approx_count_distinct("sub_agency", rsd).alias("agencies_active"))
            .orderBy("date_of_stop"))
