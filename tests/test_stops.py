"""Work on whole stops, on small records made up for the tests."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from patrolbook.operators import stops as S


def _shifts(spark, rows):
    return spark.createDataFrame(rows, "started_at string, ended_at string").select(
        *(F.col(c).cast("timestamp") for c in ("started_at", "ended_at")))


def test_duty_hours_of_long_split_and_open_shifts(spark):
    def duty(rows):
        return {r.slot: r.duty / S.HOUR for r in S.duty_by_slot(_shifts(spark, rows)).collect()}

    # A Monday evening to Tuesday; open and reversed shifts add nothing.
    night = ("2024-01-01 21:40:00", "2024-01-02 06:00:00")
    got = duty([night, ("2024-01-01 08:00:00", None), ("2024-01-01 08:00:00", "2024-01-01 07:00:00")])
    assert got == pytest.approx({21: 1 / 3} | {h: 1 for h in range(22, 30)})
    assert duty([(night[0], "2024-01-02 01:15:30"), ("2024-01-02 01:15:30", night[1])]) == pytest.approx(got)
    # Three weeks and half an hour, from Sunday 23:45 on.
    long = duty([("2023-12-31 23:45:00", "2024-01-22 00:15:00")])
    assert long == pytest.approx({s: 3 for s in range(168)} | {167: 3.25, 0: 3.25})
    assert duty([]) == {}


def test_charge_sets_of_any_size(spark):
    held = [["a", "b", "c"]] * 5 + [["a", "b"]] * 2 + [["b", "d"]] * 4 + [["e"]] * 9 + [[None]]
    rows = [(str(i), c) for i, charges in enumerate(held) for c in [*charges, charges[0]]] + [(None, "a"), (None, "b")]
    records = spark.createDataFrame(rows, "seq_id string, charge string")
    got = {"".join(r.charges): (r.stops, r.lift) for r in S.frequent_charge_sets(records).collect()}
    lift = lambda n, *alone: n / 20 / math.prod(x / 20 for x in alone)
    assert got == {"ab": (7, pytest.approx(lift(7, 7, 11))), "ac": (5, pytest.approx(lift(5, 7, 5))),
                   "bc": (5, pytest.approx(lift(5, 11, 5))), "abc": (5, pytest.approx(lift(5, 7, 11, 5)))}
    # The least share is exact: 7 of 20 stops are 35 %.
    assert [r.charges for r in S.frequent_charge_sets(records, min_share=0.35).collect()] == [["a", "b"]]
    assert S.frequent_charge_sets(records.where("charge = 'x'")).count() == 0


def test_alcohol_risk_follows_time_and_place(spark):
    # Of stops at night, every fourth is related to alcohol in the north; otherwise one in forty.
    rows = spark.range(24_000).select(
        F.col("id").cast("string").alias("seq_id"), F.when(F.col("id") % 2 == 0, "North").otherwise("South").alias("sub_agency"),
        F.date_add(F.lit("2023-01-01").cast("date"), F.pmod(F.hash("id"), F.lit(700)).cast("int")).alias("date_of_stop"),
        F.format_string("%02d:10:00", F.pmod(F.xxhash64("id"), F.lit(24))).alias("time_of_stop"))
    risky = (F.col("sub_agency") == "North") & (F.substring("time_of_stop", 1, 2) < "04")
    rows = rows.withColumn("alcohol", F.pmod(F.xxhash64("seq_id"), F.when(risky, 4).otherwise(40)) == 0)
    got = S.alcohol_risk_by_time(rows).toPandas()
    assert len(got) == 2 * 168 and got.stops.sum() == 24_000 and got.risk.between(0, 1, inclusive="neither").all()
    night = got[got.stop_hour < 4].groupby("sub_agency").risk.mean()
    assert night["North"] > 0.15 > night["South"] and got[got.stop_hour >= 4].risk.mean() < 0.06
    none = S.alcohol_risk_by_time(rows.withColumn("alcohol", F.lit(False))).toPandas()
    assert none.risk.between(0, 0.01, inclusive="neither").all()
    assert S.alcohol_risk_by_time(rows.where("false")).count() == 0


def test_stops_are_counted_without_sorting(spark):
    rows = [("a", "2024-01-01", "09:10:00", None), ("a", "2024-01-01", "08:59:00", True), ("a", None, None, False), ("b", "2024-01-01", None, True)]
    records = spark.createDataFrame(rows, "seq_id string, date string, time_of_stop string, accident boolean").withColumn("date_of_stop", F.col("date").cast("date"))
    got = S.staffing_by_hour(records, _shifts(spark, [("2024-01-01 08:00:00", "2024-01-01 10:00:00")]))
    assert "SortAggregate" not in got._jdf.queryExecution().executedPlan().toString()
    assert [tuple(r) for r in got.where("stops > 0").collect()] == [("Monday", 8, 1.0, 1, 1, 1.0)]
