"""The batch report and the dashboard, each as a set of result tables.

Most charts count the values of one column or of a pair. All of these are
counted together in one pass over the records; the counts, far fewer than
the records, are stored, and each chart's table is made from them. Only the
small results reach the driver when a caller collects them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patrolbook.operators import filters as FL
from patrolbook.operators import geo as G
from patrolbook.operators import queries as Q
from patrolbook.operators import reports as R
from patrolbook.operators.aggregates import ordered_by_list, top_k
from patrolbook.plans.analytics import cleaned as cleaned_records
from patrolbook.schema import TIME_OF_DAY_ORDER
from patrolbook.session import stable
from patrolbook.sources import tables as T

CHART_COLUMNS = ["violation_type", "description", "sub_agency", "location", "race", "gender",
                 "stop_hour", "day_of_week", "month", "time_of_day", "make", "vehicle_type",
                 "vehicle_year", "contributed_to_accident", *R.SEVERITY_FLAGS]


def chart_counts(df: DataFrame) -> DataFrame:
    """Rows per value of every chart column (``column_name``, ``value``,
    ``total``; null values too) and, as ``race``, per violation type and race
    (``other``)."""
    cells = [F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value"),
                      F.lit(None).cast("string").alias("other")) for c in CHART_COLUMNS]
    pair = F.struct(F.lit("race_by_type").alias("column_name"), F.col("race").alias("value"),
                    F.col("violation_type").alias("other"))
    return stable(df.select(F.inline(F.array(*cells, pair))).groupBy("column_name", "value", "other")
                  .agg(F.count(F.lit(1)).alias("total")))


def chart_tables(df: DataFrame, k_race: int = 6) -> dict[str, DataFrame]:
    """The tables of all charts that count one column's values or a pair's."""
    counts = chart_counts(df)
    known = counts.where(F.col("value").isNotNull()).drop("other")

    def per(column: str, kind: str = "string", name: str = "total") -> DataFrame:
        return known.where(F.col("column_name") == column).select(
            F.col("value").cast(kind).alias(column), F.col("total").alias(name))

    def top(column: str, k: int) -> DataFrame:
        return R.top_counted(known.where(F.col("column_name") == column), {column: k})

    def pie(column: str, k: int | None) -> DataFrame:
        return R.shares_counted(known.where(F.col("column_name") == column), {column: k})

    def true(column: str):
        return F.coalesce(F.sum(F.when((F.col("column_name") == column) & (F.col("value") == "true"),
                                       F.col("total"))), F.lit(0))

    rows = F.coalesce(F.sum(F.when(F.col("column_name") == "accident", F.col("total"))), F.lit(0))
    rates = counts.agg(rows.alias("total_records"), *[true(c).alias(name) for c, name, _ in R.SUMMARY_FLAGS])
    padded = F.when(F.col("column_name") == "stop_hour", F.lpad("value", 2, "0")).otherwise(F.col("value"))
    modes = known.where(F.col("column_name").isin(list(R.MODE_COLUMNS))).select(
        "column_name", padded.alias("value"), F.col("total").alias("n"))
    pairs = counts.where(F.col("column_name") == "race_by_type").select(
        F.col("value").alias("race"), F.col("other").alias("violation_type"), "total")
    severity = counts.agg(*[true(c).alias(c) for c in R.SEVERITY_FLAGS])
    contributed = counts.where(F.col("column_name") == "contributed_to_accident").select(
        F.coalesce("value", F.lit("unknown")).alias("contributed"), "total")
    return {
        "summary_rates": R.rates_counted(rates),
        "summary_modes": R.modes_counted(modes),
        "top_violation_types": top("violation_type", 10),
        "top_descriptions": top_k(per("description"), "total", ["description"], 15),
        "violation_type_pie": pie("violation_type", 6),
        "top_sub_agencies": top("sub_agency", 10),
        "top_locations": top_k(per("location", name="incident_count"), "incident_count", ["location"], 15),
        "top_races": top("race", 10),
        "gender_pie": pie("gender", None),
        "race_by_violation_type": R.crosstab_counted(pairs, "race", "violation_type", k_race, 6),
        "stops_by_hour": per("stop_hour", "tinyint").orderBy("stop_hour"),
        "weekday_profile": R.weekdays_counted(per("day_of_week")),
        "month_profile": R.months_counted(per("month", "tinyint").orderBy("month")),
        "stops_by_time_of_day": ordered_by_list(per("time_of_day"), "time_of_day", TIME_OF_DAY_ORDER),
        "top_makes": top("make", 30),
        "vehicle_type_pie": pie("vehicle_type", 10),
        "vehicle_year_histogram": R.histogram_counted(per("vehicle_year", "smallint")),
        "severity_indicators": R.indicators_counted(severity),
        "contribution_breakdown": R.with_share(contributed, "total", "pct", 1),
    }


def eda_report(cleaned: DataFrame) -> dict[str, DataFrame]:
    """The summary figures and the seventeen chart tables of the report."""
    return chart_tables(cleaned)


def dashboard_tables(cleaned: DataFrame, filters: FL.Filters,
                     page: int = 1, page_size: int = 50) -> dict[str, DataFrame]:
    """KPIs and every dashboard tab's tables for one filter, the map's sample
    of points and heat-map cells included.

    Without a date range, the range defaults to the data's date bounds, so
    undated records are left out as on the dashboard.
    """
    if filters.date_from is None or filters.date_to is None:
        lo, hi = FL.date_bounds(cleaned).first()
        filters = FL.Filters(filters.date_from or lo, filters.date_to or hi, filters.values)
    df = FL.apply_filters(cleaned, filters)
    explorer = FL.select_columns(df)
    charts = chart_tables(df, k_race=7)
    return {
        **charts,
        "kpis": R.dashboard_kpis(df),
        "match_count": charts["summary_rates"].select(F.col("total_records").alias("matched_rows")),
        "daily_trend": R.daily_trend(df),
        "accident_rate_by_gender": Q.accident_rate_by_gender(df),
        "top_accident_makes": Q.top_accident_makes(df),
        "alcohol_by_hour": Q.alcohol_by_hour(df),
        "agency_scorecard": R.agency_scorecard(df),
        "map_points": G.sample_points(df),
        "map_density": G.density_grid(df),
        "map_centroid": G.point_centroid(df),
        "explorer_page": FL.paginate(explorer, page, page_size, ["date_of_stop", "time_of_stop"]),
    }


def as_long_form(tables: dict[str, DataFrame]) -> DataFrame:
    """All tables in one frame: table name and each row as JSON."""
    parts = [t.select(F.lit(name).alias("table_name"),
                      F.to_json(F.struct(*t.columns)).alias("row_json"))
             for name, t in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def eda_report_tables(spark: SparkSession, folder: str) -> DataFrame:
    """The report over the folder's records, in long form."""
    return as_long_form(eda_report(cleaned_records(spark, folder)))


def dashboard_tables_for_first_filter(spark: SparkSession, folder: str) -> DataFrame:
    """The dashboard for the saved filter with the smallest id, in long
    form."""
    sets = T.filter_sets(spark, folder)
    first = sets.orderBy("filter_id").limit(1).collect()
    filters = FL.Filters.from_row(first[0]) if first else FL.Filters()
    page, size = (first[0]["page"], first[0]["page_size"]) if first else (1, 50)
    return as_long_form(dashboard_tables(cleaned_records(spark, folder), filters, page, size))
