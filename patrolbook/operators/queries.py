"""The analytical queries over the cleaned records.

Each function takes the cleaned records (the violations table, with or
without ``id``) and returns a small result table. Output column names are
the published ones. Every count counts rows (charges), not distinct stops.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from patrolbook.functions.numeric import hits, mean_rounded, n_rows, pct
from patrolbook.operators.aggregates import (by_measure, count_by,
                                             ordered_by_list, top_k,
                                             with_share)
from patrolbook.schema import TIME_OF_DAY_ORDER, WEEKDAYS

DAILY_VIEW = "vw_daily_summary"


def total_count(df: DataFrame) -> DataFrame:
    return df.agg(n_rows().alias("total_violations"))


def severity_totals(df: DataFrame) -> DataFrame:
    """True counts of six flags; a column is null when no row knows its flag."""
    return df.agg(hits("accident").alias("total_accidents"),
                  hits("fatal").alias("total_fatalities"),
                  hits("personal_injury").alias("total_injuries"),
                  hits("property_damage").alias("total_property_damage"),
                  hits("alcohol").alias("alcohol_related"),
                  hits("hazmat").alias("hazmat_related"))


def violation_type_share(df: DataFrame) -> DataFrame:
    """Count and share of all rows per violation type; null is a group."""
    counts = count_by(df, ["violation_type"])
    return by_measure(with_share(counts, "total"), "total", ["violation_type"])


def top_sub_agencies(df: DataFrame, k: int = 10) -> DataFrame:
    return top_k(count_by(df, ["sub_agency"], "total_violations"),
                 "total_violations", ["sub_agency"], k)


def top_locations(df: DataFrame, k: int = 15) -> DataFrame:
    return top_k(count_by(df, ["location"], "incident_count", drop_null_keys=True),
                 "incident_count", ["location"], k)


def top_accident_locations(df: DataFrame, k: int = 10) -> DataFrame:
    return top_k(count_by(df.where(F.col("accident")), ["location"], "accidents"),
                 "accidents", ["location"], k)


def stops_by_hour(df: DataFrame) -> DataFrame:
    return count_by(df, ["stop_hour"], drop_null_keys=True).orderBy("stop_hour")


def stops_by_weekday(df: DataFrame) -> DataFrame:
    return ordered_by_list(count_by(df, ["day_of_week"], drop_null_keys=True),
                           "day_of_week", WEEKDAYS)


def stops_by_month(df: DataFrame) -> DataFrame:
    return count_by(df, ["month"], drop_null_keys=True).orderBy("month")


def stops_by_time_of_day(df: DataFrame) -> DataFrame:
    return ordered_by_list(count_by(df, ["time_of_day"], drop_null_keys=True),
                           "time_of_day", TIME_OF_DAY_ORDER)


def monthly_trend(df: DataFrame) -> DataFrame:
    return (count_by(df, ["year_of_stop", "month"], drop_null_keys=True)
            .orderBy("year_of_stop", "month"))


def _share_of_all(df: DataFrame, key: str) -> DataFrame:
    """Count per non-null key and its share of all rows, null key included
    in the denominator."""
    counts = with_share(count_by(df, [key]), "total")
    return by_measure(counts.where(F.col(key).isNotNull()), "total", [key])


def race_share(df: DataFrame) -> DataFrame:
    return _share_of_all(df, "race")


def gender_share(df: DataFrame) -> DataFrame:
    return _share_of_all(df, "gender")


def race_by_violation_type(df: DataFrame) -> DataFrame:
    counts = count_by(df, ["race", "violation_type"], drop_null_keys=True)
    return counts.orderBy(F.col("race"), F.col("total").desc(), F.col("violation_type"))


def accident_rate_by_gender(df: DataFrame) -> DataFrame:
    """Accidents and stops of male and female drivers, with the rate."""
    g = (df.where(F.col("gender").isin("M", "F"))
         .groupBy("gender")
         .agg(hits("accident").alias("accidents"), n_rows().alias("total_stops")))
    return g.withColumn("accident_rate_pct", pct(F.col("accidents"), F.col("total_stops")))


def top_makes(df: DataFrame, k: int = 15) -> DataFrame:
    return top_k(count_by(df, ["make"], drop_null_keys=True), "total", ["make"], k)


def stops_by_vehicle_type(df: DataFrame) -> DataFrame:
    return by_measure(count_by(df, ["vehicle_type"], drop_null_keys=True),
                      "total", ["vehicle_type"])


def top_accident_makes(df: DataFrame, k: int = 10) -> DataFrame:
    counts = count_by(df.where(F.col("accident")), ["make"], "accident_count",
                      drop_null_keys=True)
    return top_k(counts, "accident_count", ["make"], k)


def stops_by_vehicle_year(df: DataFrame) -> DataFrame:
    return count_by(df, ["vehicle_year"], drop_null_keys=True).orderBy("vehicle_year")


def severity_by_sub_agency(df: DataFrame, k: int = 15) -> DataFrame:
    """League table of sub-agencies ranked by accidents."""
    g = (df.where(F.col("sub_agency").isNotNull())
         .groupBy("sub_agency")
         .agg(n_rows().alias("total_stops"), hits("accident").alias("accidents"),
              hits("fatal").alias("fatalities"),
              hits("personal_injury").alias("injuries"),
              hits("alcohol").alias("alcohol_cases")))
    return top_k(g, "accidents", ["sub_agency"], k)


LATEST_FATAL_COLUMNS = ["date_of_stop", "location", "sub_agency", "race",
                        "gender", "make", "model", "vehicle_year", "charge"]


def latest_fatal_stops(df: DataFrame, k: int = 50) -> DataFrame:
    """The ``k`` newest fatal records; undated rows rank last."""
    order = ([F.col("date_of_stop").desc_nulls_last()]
             + [F.col(c).asc_nulls_last() for c in LATEST_FATAL_COLUMNS[1:]])
    return (df.where(F.col("fatal")).select(*LATEST_FATAL_COLUMNS)
            .orderBy(*order).limit(k))


def alcohol_by_hour(df: DataFrame) -> DataFrame:
    return (count_by(df.where(F.col("alcohol")), ["stop_hour"], "alcohol_violations",
                     drop_null_keys=True).orderBy("stop_hour"))


def search_breakdown(df: DataFrame) -> DataFrame:
    return count_by(df, ["search_conducted"])


def search_outcomes(df: DataFrame) -> DataFrame:
    kept = df.where(F.col("search_outcome") != F.lit("Not Applicable"))
    return by_measure(count_by(kept, ["search_outcome"]), "total", ["search_outcome"])


def top_arrest_types(df: DataFrame, k: int = 10) -> DataFrame:
    return top_k(count_by(df, ["arrest_type"], drop_null_keys=True),
                 "total", ["arrest_type"], k)


def high_risk_zones(df: DataFrame, k: int = 20) -> DataFrame:
    """Accident locations with their mean position, ranked by accidents.

    Means are exact: coordinates are summed as integers of 10^-7 degrees and
    rounded to 6 decimals with halves away from zero.
    """
    units = 10 ** 7
    g = (df.where(F.col("accident") & F.col("latitude").isNotNull()
                  & F.col("longitude").isNotNull())
         .groupBy("location")
         .agg(F.sum((F.col("latitude") * units).cast("long")).alias("_lat"),
              F.sum((F.col("longitude") * units).cast("long")).alias("_lon"),
              n_rows().alias("total_incidents"), hits("accident").alias("accidents")))
    out = g.select("location",
                   mean_rounded(F.col("_lat"), F.col("total_incidents")).alias("avg_lat"),
                   mean_rounded(F.col("_lon"), F.col("total_incidents")).alias("avg_lon"),
                   "total_incidents", "accidents")
    return top_k(out, "accidents", ["location"], k)


def daily_summary(df: DataFrame) -> DataFrame:
    """Per date (null is a group): stops, four severity counts and the exact
    number of distinct active sub-agencies."""
    return (df.groupBy("date_of_stop")
            .agg(n_rows().alias("total_violations"),
                 hits("accident").alias("total_accidents"),
                 hits("fatal").alias("total_fatalities"),
                 hits("personal_injury").alias("total_injuries"),
                 hits("alcohol").alias("alcohol_related"),
                 F.count_distinct("sub_agency").alias("agencies_active"))
            .orderBy("date_of_stop"))


def register_daily_view(df: DataFrame, name: str = DAILY_VIEW) -> DataFrame:
    """Publishes ``daily_summary`` of ``df`` as a temporary view."""
    view = daily_summary(df)
    view.createOrReplaceTempView(name)
    return view


def recent_days(df: DataFrame, k: int = 30) -> DataFrame:
    """The daily summary of the ``k`` latest dates with data, newest first."""
    return (daily_summary(df).orderBy(F.col("date_of_stop").desc_nulls_last())
            .limit(k))


def stop_level_summary(cleaned: DataFrame) -> DataFrame:
    """One row per stop: its charges, and whether any of them had an accident,
    an injury or a fatality (null when none of them tells). Records without a
    stop identifier are left out."""
    return cleaned.where(F.col("seq_id").isNotNull()).groupBy("seq_id").agg(
        n_rows().alias("charges"), F.bool_or("accident").alias("accident"),
        F.bool_or("personal_injury").alias("injury"), F.bool_or("fatal").alias("fatality"))


def search_hit_rates(cleaned: DataFrame) -> DataFrame:
    """Per sub-agency and driver race: stops, searched stops, searches that
    found contraband, and both rates. Counts are of stops, not of charges; a
    stop's smallest known sub-agency and race stand for it."""
    found = F.contains(F.lower("search_disposition"), F.lit("contraband"))
    stops = cleaned.where(F.col("seq_id").isNotNull()).groupBy("seq_id").agg(
        F.min("sub_agency").alias("sub_agency"), F.min("race").alias("race"),
        F.coalesce(F.bool_or("search_conducted"), F.lit(False)).alias("searched"),
        F.coalesce(F.bool_or(found), F.lit(False)).alias("found"))
    counts = stops.groupBy("sub_agency", "race").agg(
        n_rows().alias("stops"), F.count_if("searched").alias("searches"),
        F.count_if(F.col("searched") & F.col("found")).alias("hits"))
    return counts.select("*", pct("searches", "stops").alias("search_rate_pct"),
                         pct("hits", "searches").alias("hit_rate_pct"))


def unusual_days(cleaned: DataFrame, window: int = 28, factor: int = 3) -> DataFrame:
    """Days on which a sub-agency has far more or fewer records than in the
    ``window`` days before: the number differs from their mean by more than ``factor``
    standard deviations, compared in whole numbers.

    Days without records between a sub-agency's first and last date count zero.
    """
    known = cleaned.where(F.col("date_of_stop").isNotNull()).groupBy("sub_agency", "date_of_stop").agg(n_rows().alias("records"))
    ordered = Window.partitionBy("sub_agency").orderBy("date_of_stop")
    # Each date with the days without records that follow it.
    until = F.coalesce(F.date_sub(F.lead("date_of_stop").over(ordered), 1), F.col("date_of_stop"))
    filled = known.withColumn("until", until).withColumn("day", F.explode(F.sequence("date_of_stop", "until")))
    days = filled.select("sub_agency", F.col("day").alias("date_of_stop"),
                         F.when(F.col("day") == F.col("date_of_stop"), F.col("records")).otherwise(F.lit(0)).cast("long").alias("records"))
    before = ordered.rowsBetween(-window, -1)
    records = F.col("records")
    judged = days.select("*", F.count(F.lit(1)).over(before).alias("n"), F.sum("records").over(before).alias("total"),
                         F.sum(records * records).over(before).alias("squares"))
    apart, variance = window * records - F.col("total"), window * F.col("squares") - F.col("total") * F.col("total")
    return judged.where((F.col("n") == window) & (apart * apart > factor * factor * variance)).select(
        "sub_agency", "date_of_stop", "records", (F.col("total") / window).alias("usual"), (F.sqrt(variance) / window).alias("spread"))
