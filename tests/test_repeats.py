"""Exact repeats are kept once, and rows without one stay where they are."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from patrolbook.operators import cleaning as C


@pytest.mark.parametrize("most", [0, C.MAX_REPEATED])
def test_repeats_and_nulls(spark, monkeypatch, most):
    monkeypatch.setattr(C, "MAX_REPEATED", most)
    rows = [("a", None), (None, "a"), ("a", None), ("b", "c"), (None, None), (None, None), (None, None)]
    records = spark.createDataFrame(rows, "x string, y string")
    got = C.drop_exact_repeats(records, ["x", "y"], copies="n").collect()
    assert sorted(map(tuple, got), key=str) == sorted([("a", None, 2), (None, "a", 1), ("b", "c", 1), (None, None, 3)], key=str)
    assert sorted(map(tuple, C.drop_exact_repeats(records, ["x", "y"]).collect()), key=str) == sorted(set(rows), key=str)


def test_rows_without_repeats_do_not_move(spark):
    records = spark.range(0, 300, 1, 3).select(F.greatest("id", F.lit(9)).cast("string").alias("x"))
    got = C.drop_exact_repeats(records, ["x"]).select(F.col("x").cast("int"), F.spark_partition_id()).collect()
    assert len(got) == 291
    assert all(at == x // 100 for x, at in got if x > 9)
