"""Analytic jobs over a data folder.

Each job cleans the raw ``stop_records`` of the folder (with its alias
tables) and runs one query on the cleaned records. In production the
queries run on the stored ``violations`` table instead; the operators take
any DataFrame with the cleaned schema.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patrolbook.operators import approx as A
from patrolbook.operators import cleaning as C
from patrolbook.operators import filter_sets as FS
from patrolbook.operators import geo as G
from patrolbook.operators import patrol as PT
from patrolbook.operators import profiling as P
from patrolbook.operators import queries as Q
from patrolbook.operators import reports as R
from patrolbook.operators import spelling as SP
from patrolbook.operators import stops as ST
from patrolbook.operators.cleaning import clean_records
from patrolbook.session import scratch_path
from patrolbook.sources import tables as T
from patrolbook.sources.catalog import read_violations, write_unsorted


# Cleaned records already prepared, per application and folder, with the state
# of the raw files that they were made from.
_CLEANED: dict[tuple[str, str, bool], tuple[tuple, DataFrame]] = {}


def _files_state(spark: SparkSession, folder: str) -> tuple:
    """Changes when the files of the raw records do. Lists the files and reads
    none of them."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(T.path_of(folder, T.STOP_RECORDS))
    return tuple(files.agg(F.count(F.lit(1)), F.max("modificationTime"), F.sum(F.xxhash64("path", "length", "modificationTime").cast("decimal(38,0)"))).first())


def cleaned(spark: SparkSession, folder: str, materialize: bool = True) -> DataFrame:
    """Cleaned records (no id) of the folder's raw stop records.

    Every query of a session starts from the same cleaned records, so they
    are prepared once per application and folder, and again when the raw files
    change: written as Parquet below the
    session's shared checkpoint folder and read back, which cuts the lineage and
    lets each query read only the columns it needs. The records stay in the tasks
    that cleaned them, as most queries read them all. Without a checkpoint folder (or with
    ``materialize=False``) the lazy cleaning plan is returned instead.
    """
    key = (spark.sparkContext.applicationId, folder, materialize)
    state = _files_state(spark, folder)
    if key not in _CLEANED or _CLEANED[key][0] != state:
        plan = clean_records(T.stop_records(spark, folder), T.make_aliases(spark, folder),
                             T.color_aliases(spark, folder))
        if materialize and _has_checkpoint_dir(spark):
            path = scratch_path(spark, "cleaned")
            write_unsorted(plan, path)
            plan = read_violations(spark, path, with_id=False)
        _CLEANED[key] = state, plan
    return _CLEANED[key][1]


def _has_checkpoint_dir(spark: SparkSession) -> bool:
    return bool(spark.conf.get("spark.checkpoint.dir", None)
                or spark.sparkContext.getCheckpointDir())


def total_count(spark: SparkSession, folder: str) -> DataFrame:
    return Q.total_count(cleaned(spark, folder))


def severity_totals(spark: SparkSession, folder: str) -> DataFrame:
    return Q.severity_totals(cleaned(spark, folder))


def violation_type_share(spark: SparkSession, folder: str) -> DataFrame:
    return Q.violation_type_share(cleaned(spark, folder))


def top_sub_agencies(spark: SparkSession, folder: str) -> DataFrame:
    return Q.top_sub_agencies(cleaned(spark, folder))


def top_locations(spark: SparkSession, folder: str) -> DataFrame:
    return Q.top_locations(cleaned(spark, folder))


def top_accident_locations(spark: SparkSession, folder: str) -> DataFrame:
    return Q.top_accident_locations(cleaned(spark, folder))


def stops_by_hour(spark: SparkSession, folder: str) -> DataFrame:
    return Q.stops_by_hour(cleaned(spark, folder))


def stops_by_weekday(spark: SparkSession, folder: str) -> DataFrame:
    return Q.stops_by_weekday(cleaned(spark, folder))


def stops_by_month(spark: SparkSession, folder: str) -> DataFrame:
    return Q.stops_by_month(cleaned(spark, folder))


def stops_by_time_of_day(spark: SparkSession, folder: str) -> DataFrame:
    return Q.stops_by_time_of_day(cleaned(spark, folder))


def monthly_trend(spark: SparkSession, folder: str) -> DataFrame:
    return Q.monthly_trend(cleaned(spark, folder))


def race_share(spark: SparkSession, folder: str) -> DataFrame:
    return Q.race_share(cleaned(spark, folder))


def gender_share(spark: SparkSession, folder: str) -> DataFrame:
    return Q.gender_share(cleaned(spark, folder))


def race_by_violation_type(spark: SparkSession, folder: str) -> DataFrame:
    return Q.race_by_violation_type(cleaned(spark, folder))


def accident_rate_by_gender(spark: SparkSession, folder: str) -> DataFrame:
    return Q.accident_rate_by_gender(cleaned(spark, folder))


def top_makes(spark: SparkSession, folder: str) -> DataFrame:
    return Q.top_makes(cleaned(spark, folder))


def stops_by_vehicle_type(spark: SparkSession, folder: str) -> DataFrame:
    return Q.stops_by_vehicle_type(cleaned(spark, folder))


def top_accident_makes(spark: SparkSession, folder: str) -> DataFrame:
    return Q.top_accident_makes(cleaned(spark, folder))


def stops_by_vehicle_year(spark: SparkSession, folder: str) -> DataFrame:
    return Q.stops_by_vehicle_year(cleaned(spark, folder))


def severity_by_sub_agency(spark: SparkSession, folder: str) -> DataFrame:
    return Q.severity_by_sub_agency(cleaned(spark, folder))


def latest_fatal_stops(spark: SparkSession, folder: str) -> DataFrame:
    return Q.latest_fatal_stops(cleaned(spark, folder))


def alcohol_by_hour(spark: SparkSession, folder: str) -> DataFrame:
    return Q.alcohol_by_hour(cleaned(spark, folder))


def search_breakdown(spark: SparkSession, folder: str) -> DataFrame:
    return Q.search_breakdown(cleaned(spark, folder))


def search_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    return Q.search_outcomes(cleaned(spark, folder))


def top_arrest_types(spark: SparkSession, folder: str) -> DataFrame:
    return Q.top_arrest_types(cleaned(spark, folder))


def high_risk_zones(spark: SparkSession, folder: str) -> DataFrame:
    return Q.high_risk_zones(cleaned(spark, folder))


def daily_summary(spark: SparkSession, folder: str) -> DataFrame:
    """The per-day view, also registered as ``vw_daily_summary``."""
    return Q.register_daily_view(cleaned(spark, folder))


def recent_days(spark: SparkSession, folder: str) -> DataFrame:
    return Q.recent_days(cleaned(spark, folder))


def date_bounds(spark: SparkSession, folder: str) -> DataFrame:
    return R.date_bounds(cleaned(spark, folder))


def daily_trend(spark: SparkSession, folder: str) -> DataFrame:
    return R.daily_trend(cleaned(spark, folder))


def top_values(spark: SparkSession, folder: str) -> DataFrame:
    return R.top_values(cleaned(spark, folder))


def top_descriptions(spark: SparkSession, folder: str) -> DataFrame:
    return R.top_descriptions(cleaned(spark, folder))


def share_of_top(spark: SparkSession, folder: str) -> DataFrame:
    return R.share_of_top(cleaned(spark, folder))


def top_crosstab(spark: SparkSession, folder: str) -> DataFrame:
    return R.top_crosstab(cleaned(spark, folder))


def weekday_profile(spark: SparkSession, folder: str) -> DataFrame:
    return R.weekday_profile(cleaned(spark, folder))


def month_profile(spark: SparkSession, folder: str) -> DataFrame:
    return R.month_profile(cleaned(spark, folder))


def vehicle_year_histogram(spark: SparkSession, folder: str) -> DataFrame:
    return R.vehicle_year_histogram(cleaned(spark, folder))


def vehicle_year_histogram_round(spark: SparkSession, folder: str) -> DataFrame:
    return R.vehicle_year_histogram_round(cleaned(spark, folder))


def severity_indicators(spark: SparkSession, folder: str) -> DataFrame:
    return R.severity_indicators(cleaned(spark, folder))


def summary_rates(spark: SparkSession, folder: str) -> DataFrame:
    return R.summary_rates(cleaned(spark, folder))


def summary_modes(spark: SparkSession, folder: str) -> DataFrame:
    return R.summary_modes(cleaned(spark, folder))


def dashboard_kpis(spark: SparkSession, folder: str) -> DataFrame:
    return R.dashboard_kpis(cleaned(spark, folder))


def contribution_breakdown(spark: SparkSession, folder: str) -> DataFrame:
    return R.contribution_breakdown(cleaned(spark, folder))


def agency_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    return R.agency_scorecard(cleaned(spark, folder))


def valid_points(spark: SparkSession, folder: str) -> DataFrame:
    return G.valid_points(cleaned(spark, folder))


def sample_points(spark: SparkSession, folder: str) -> DataFrame:
    return G.sample_points(cleaned(spark, folder))


def point_centroid(spark: SparkSession, folder: str) -> DataFrame:
    return G.point_centroid(cleaned(spark, folder))


def density_grid(spark: SparkSession, folder: str) -> DataFrame:
    return G.density_grid(cleaned(spark, folder))


def adaptive_density_map(spark: SparkSession, folder: str) -> DataFrame:
    return G.adaptive_density_map(cleaned(spark, folder))


def make_alias_proposals(spark: SparkSession, folder: str) -> DataFrame:
    return SP.make_alias_proposals(cleaned(spark, folder), T.make_aliases(spark, folder))


def unusual_days(spark: SparkSession, folder: str) -> DataFrame:
    return Q.unusual_days(cleaned(spark, folder))


def approx_top_locations(spark: SparkSession, folder: str) -> DataFrame:
    return A.approx_top_locations(cleaned(spark, folder))


def approx_daily_agencies_active(spark: SparkSession, folder: str) -> DataFrame:
    return A.approx_daily_agencies_active(cleaned(spark, folder))


def clean_stop_records(spark: SparkSession, folder: str) -> DataFrame:
    """The violations table (with ``id``) built from the folder's records."""
    return C.clean_stop_records(T.stop_records(spark, folder), T.make_aliases(spark, folder),
                                T.color_aliases(spark, folder))


def clean_when_fields(spark: SparkSession, folder: str) -> DataFrame:
    return C.when_fields(T.stop_records(spark, folder))


def clean_coordinates(spark: SparkSession, folder: str) -> DataFrame:
    return C.coordinates(T.stop_records(spark, folder))


def flag_value_map(spark: SparkSession, folder: str) -> DataFrame:
    return P.flag_value_map(T.stop_records(spark, folder))


def text_value_map(spark: SparkSession, folder: str) -> DataFrame:
    return P.text_value_map(T.stop_records(spark, folder))


def code_value_map(spark: SparkSession, folder: str) -> DataFrame:
    return P.code_value_map(T.stop_records(spark, folder))


def vehicle_value_map(spark: SparkSession, folder: str) -> DataFrame:
    return P.vehicle_value_map(T.stop_records(spark, folder), T.make_aliases(spark, folder),
                               T.color_aliases(spark, folder))


def duplicate_report(spark: SparkSession, folder: str) -> DataFrame:
    return P.duplicate_report(T.stop_records(spark, folder))


def null_profile(spark: SparkSession, folder: str) -> DataFrame:
    return P.null_profile(cleaned(spark, folder))


def rejected_value_counts(spark: SparkSession, folder: str) -> DataFrame:
    return P.rejected_value_counts(T.stop_records(spark, folder), T.make_aliases(spark, folder),
                                   T.color_aliases(spark, folder))


def filter_set_match_counts(spark: SparkSession, folder: str) -> DataFrame:
    return FS.filter_set_match_counts(cleaned(spark, folder), T.filter_sets(spark, folder))


def filter_set_kpis(spark: SparkSession, folder: str) -> DataFrame:
    return FS.filter_set_kpis(cleaned(spark, folder), T.filter_sets(spark, folder))


def filter_set_hourly_profile(spark: SparkSession, folder: str) -> DataFrame:
    return FS.filter_set_hourly_profile(cleaned(spark, folder), T.filter_sets(spark, folder))


def filter_set_daily_trend(spark: SparkSession, folder: str) -> DataFrame:
    return FS.filter_set_daily_trend(cleaned(spark, folder), T.filter_sets(spark, folder))


def filter_set_agency_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    return FS.filter_set_agency_scorecard(cleaned(spark, folder), T.filter_sets(spark, folder))


def filter_set_top_makes(spark: SparkSession, folder: str) -> DataFrame:
    return FS.filter_set_top_makes(cleaned(spark, folder), T.filter_sets(spark, folder))


def facet_options(spark: SparkSession, folder: str) -> DataFrame:
    return FS.facet_options(cleaned(spark, folder), T.filter_sets(spark, folder))


def filtered_page(spark: SparkSession, folder: str) -> DataFrame:
    return FS.filtered_page(cleaned(spark, folder), T.filter_sets(spark, folder))


def filter_set_sample_points(spark: SparkSession, folder: str) -> DataFrame:
    return FS.filter_set_sample_points(cleaned(spark, folder), T.filter_sets(spark, folder))


def hourly_by_weekday(spark: SparkSession, folder: str) -> DataFrame:
    return R.hourly_by_weekday(cleaned(spark, folder))


def stop_level_summary(spark: SparkSession, folder: str) -> DataFrame:
    return Q.stop_level_summary(cleaned(spark, folder))


def search_hit_rates(spark: SparkSession, folder: str) -> DataFrame:
    return Q.search_hit_rates(cleaned(spark, folder))


def accident_clusters(spark: SparkSession, folder: str) -> DataFrame:
    return G.accident_clusters(cleaned(spark, folder))


def dashboard_map(spark: SparkSession, folder: str) -> DataFrame:
    return FS.dashboard_map(cleaned(spark, folder), T.filter_sets(spark, folder))


def speeding_by_location(spark: SparkSession, folder: str) -> DataFrame:
    return PT.speeding_by_location(cleaned(spark, folder))


def repeat_vehicle_stops(spark: SparkSession, folder: str) -> DataFrame:
    return PT.repeat_vehicle_stops(cleaned(spark, folder))


def patrol_unit_workload(spark: SparkSession, folder: str) -> DataFrame:
    return PT.patrol_unit_workload(cleaned(spark, folder), T.patrol_shifts(spark, folder),
                                   T.stop_units(spark, folder))


def staffing_by_hour(spark: SparkSession, folder: str) -> DataFrame:
    return ST.staffing_by_hour(cleaned(spark, folder), T.patrol_shifts(spark, folder))


def frequent_charge_sets(spark: SparkSession, folder: str) -> DataFrame:
    return ST.frequent_charge_sets(cleaned(spark, folder))


def public_stop_counts(spark: SparkSession, folder: str) -> DataFrame:
    return ST.public_stop_counts(cleaned(spark, folder))


def alcohol_risk_by_time(spark: SparkSession, folder: str) -> DataFrame:
    return ST.alcohol_risk_by_time(cleaned(spark, folder))
