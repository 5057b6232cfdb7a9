"""Map samples, heavy hitters, approximate distinct counts and the report
and dashboard table sets, checked by their laws against exact results."""

from __future__ import annotations

import collections

from pyspark.sql import functions as F

from patrolbook.operators import approx as A
from patrolbook.operators import queries as Q
from patrolbook.operators import reports as R
from patrolbook.plans import analytics, report
from patrolbook.operators import filters as FL
from patrolbook.sources import tables as T
from tests.compare import assert_same_multiset, spark_rows


def test_heavy_hitters_within_tolerance(spark, sf001):
    df = analytics.cleaned(spark, sf001)
    exact = {r[0]: r[1] for r in Q.count_by(df, ["location"], "n", drop_null_keys=True).collect()}
    total = sum(exact.values())
    k = 15
    got = dict(spark_rows(A.approx_top_locations(df, k=k, counters=200)))
    assert len(got) <= k
    for loc, est in got.items():
        assert loc in exact and abs(est - exact[loc]) <= 0.001 * total
    kth = sorted(exact.values(), reverse=True)[k - 1]
    must = {loc for loc, c in exact.items() if c > kth + 0.002 * total}
    assert must <= set(got)


def test_misra_gries_keeps_frequent_values(spark):
    # Made-up skewed values for the test: one value holds a third of the rows.
    rows = [("hot",)] * 3000 + [(f"v{i % 700}",) for i in range(6000)]
    df = spark.createDataFrame(rows, "value string").repartition(4)
    cands = {r[0] for r in A.heavy_hitter_candidates(df, counters=20).collect()}
    assert "hot" in cands and len(cands) <= 20


def test_approx_distinct_agencies(spark, sf001):
    df = analytics.cleaned(spark, sf001)
    exact = {r[0]: r for r in Q.daily_summary(df).collect()}
    for r in A.approx_daily_agencies_active(df).collect():
        e = exact[r[0]]
        assert tuple(r)[:6] == tuple(e)[:6]
        assert abs(r["agencies_active"] - e["agencies_active"]) <= 0.05 * e["agencies_active"]
        assert (r["agencies_active"] == 0) == (e["agencies_active"] == 0)


def test_report_and_dashboard_tables(spark, sf0001):
    df = analytics.cleaned(spark, sf0001)
    tables = report.eda_report(df)
    assert len(tables) == 19
    assert tables["summary_rates"].first()["total_records"] == df.count()
    hours = {r[0]: r[1] for r in tables["stops_by_hour"].collect()}
    assert sum(hours.values()) == df.where(F.col("stop_hour").isNotNull()).count()
    dash = report.dashboard_tables(df, FL.Filters())
    kpis = dash["kpis"].first()
    assert kpis["total"] == dash["match_count"].first()[0]
    assert kpis["total"] == df.where(F.col("date_of_stop").isNotNull()).count()
    assert dash["weekday_profile"].count() == 7
    long = report.as_long_form(tables)
    assert long.select("table_name").distinct().count() <= 19


def test_report_charts_equal_the_single_queries(spark, odd):
    df = analytics.cleaned(spark, odd)
    tables = report.eda_report(df)
    for name, expected in {
        "summary_rates": R.summary_rates(df), "summary_modes": R.summary_modes(df),
        "top_descriptions": R.top_descriptions(df), "top_locations": Q.top_locations(df),
        "top_makes": R.top_values(df, {"make": 30}), "gender_pie": R.share_of_top(df, {"gender": None}),
        "race_by_violation_type": R.top_crosstab(df), "stops_by_hour": Q.stops_by_hour(df),
        "weekday_profile": R.weekday_profile(df), "month_profile": R.month_profile(df),
        "stops_by_time_of_day": Q.stops_by_time_of_day(df), "severity_indicators": R.severity_indicators(df),
        "vehicle_year_histogram": R.vehicle_year_histogram(df),
        "contribution_breakdown": R.contribution_breakdown(df),
    }.items():
        assert tables[name].dtypes == expected.dtypes, name
        assert spark_rows(tables[name]) == spark_rows(expected) or name in (
            "top_makes", "gender_pie", "race_by_violation_type", "contribution_breakdown"), name
        assert_same_multiset(spark_rows(tables[name]), spark_rows(expected), name)
