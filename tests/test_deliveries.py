"""Records that come in several deliveries, on rows made up for the tests."""

from __future__ import annotations

from pyspark.sql import functions as F

from patrolbook.plans import deliveries as D


def test_only_the_first_delivery_of_a_record_counts(spark):
    rows = [(i, i, 0, i % 3, 1, f"text {i}") for i in range(90)] + [(i, i, 0, 3, 2, f"text {i}") for i in range(5)]
    held = spark.createDataFrame(rows, "key_a long, key_b long, month int, delivery int, copies long, description string").repartition(3).localCheckpoint()
    first = D._first_delivered(held)
    assert sorted((r.key_a, r.delivery, r.description) for r in first.collect()) == [(i, i % 3, f"text {i}") for i in range(90)]
    # The records stay where they are.
    at = {r.key_a: r.p for r in held.where("delivery < 3").select("key_a", F.spark_partition_id().alias("p")).collect()}
    assert {r.key_a: r.p for r in first.select("key_a", F.spark_partition_id().alias("p")).collect()} == at
