"""Column lists, types and fixed vocabularies of the stop-record data model.

There is one flat table in three forms:

* raw records: the 43 record columns of an export, every value a string;
* cleaned records: the typed ``violations`` table (``id`` plus 47 columns);
* database encoding: the cleaned table with flags as 1/0/null integers.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The 43 record columns of a raw export, in export order, after header
# normalisation.
RECORD_COLUMNS = [
    "seqid", "date_of_stop", "time_of_stop", "agency", "subagency",
    "description", "location", "latitude", "longitude", "accident", "belts",
    "personal_injury", "property_damage", "fatal", "commercial_license",
    "hazmat", "commercial_vehicle", "alcohol", "work_zone",
    "search_conducted", "search_disposition", "search_outcome",
    "search_reason", "search_reason_for_stop", "search_type",
    "search_arrest_reason", "state", "vehicletype", "year", "make", "model",
    "color", "violation_type", "charge", "article", "contributed_to_accident",
    "race", "gender", "driver_city", "driver_state", "dl_state",
    "arrest_type", "geolocation",
]

# The twelve yes/no columns.
FLAG_COLUMNS = [
    "accident", "belts", "personal_injury", "property_damage", "fatal",
    "commercial_license", "hazmat", "commercial_vehicle", "alcohol",
    "work_zone", "search_conducted", "contributed_to_accident",
]

# Raw name -> cleaned name for the four columns renamed on load.
RENAMES = {
    "seqid": "seq_id",
    "subagency": "sub_agency",
    "vehicletype": "vehicle_type",
    "year": "vehicle_year",
}

# Header spellings that normalise to a different name than the record
# column they stand for.
HEADER_ALIASES = {
    "sub_agency": "subagency",
    "vehicle_type": "vehicletype",
}

# Cell values read as missing: the empty string and pandas' default
# missing-value tokens, matched exactly (case-sensitive, untrimmed).
MISSING_TOKENS = [
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan",
    "1.#IND", "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a",
    "nan", "null",
]

# Spellings of a true and a false flag, after stripping and lower-casing.
FLAG_TRUE = ["yes", "y", "true", "1"]
FLAG_FALSE = ["no", "n", "false", "0"]

# Weekday names, Monday first, and month labels, January first.
WEEKDAYS = ["Monday", "Tuesday", "Wednesday", "Thursday", "Friday",
            "Saturday", "Sunday"]
MONTH_LABELS = ["Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug",
                "Sep", "Oct", "Nov", "Dec"]

# Time-of-day buckets in display order, and the hour ranges that define the
# first three (every other hour is Night; a missing hour is Unknown).
TIME_OF_DAY_ORDER = ["Morning", "Afternoon", "Evening", "Night", "Unknown"]
TIME_OF_DAY_HOURS = [("Morning", 5, 11), ("Afternoon", 12, 16),
                     ("Evening", 17, 20)]

# Race values that mean "not recorded" after upper-casing.
RACE_UNKNOWN = ["NAN", "", "UNKNOWN", "U"]

# Bounds of the service area and of plausible years.
LATITUDE_RANGE = (24, 50)
LONGITUDE_RANGE = (-125, -65)
VEHICLE_YEAR_RANGE = (1960, 2026)
MAX_STOP_YEAR = 2026

# Filled in for search fields that do not apply.
NOT_APPLICABLE = "Not Applicable"

COORD_TYPE = T.DecimalType(10, 7)

CLEANED_SCHEMA = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("seq_id", T.StringType()),
    T.StructField("date_of_stop", T.DateType()),
    T.StructField("time_of_stop", T.StringType()),
    T.StructField("agency", T.StringType()),
    T.StructField("sub_agency", T.StringType()),
    T.StructField("description", T.StringType()),
    T.StructField("location", T.StringType()),
    T.StructField("latitude", COORD_TYPE),
    T.StructField("longitude", COORD_TYPE),
    *[T.StructField(f, T.BooleanType()) for f in FLAG_COLUMNS[:11]],
    T.StructField("search_disposition", T.StringType()),
    T.StructField("search_outcome", T.StringType()),
    T.StructField("search_reason", T.StringType()),
    T.StructField("search_reason_for_stop", T.StringType()),
    T.StructField("search_type", T.StringType()),
    T.StructField("search_arrest_reason", T.StringType()),
    T.StructField("state", T.StringType()),
    T.StructField("vehicle_type", T.StringType()),
    T.StructField("vehicle_year", T.ShortType()),
    T.StructField("make", T.StringType()),
    T.StructField("model", T.StringType()),
    T.StructField("color", T.StringType()),
    T.StructField("violation_type", T.StringType()),
    T.StructField("charge", T.StringType()),
    T.StructField("article", T.StringType()),
    T.StructField("contributed_to_accident", T.BooleanType()),
    T.StructField("race", T.StringType()),
    T.StructField("gender", T.StringType()),
    T.StructField("driver_city", T.StringType()),
    T.StructField("driver_state", T.StringType()),
    T.StructField("dl_state", T.StringType()),
    T.StructField("arrest_type", T.StringType()),
    T.StructField("stop_hour", T.ByteType()),
    T.StructField("time_of_day", T.StringType()),
    T.StructField("day_of_week", T.StringType()),
    T.StructField("month", T.ByteType()),
    T.StructField("year_of_stop", T.ShortType()),
])

CLEANED_COLUMNS = [f.name for f in CLEANED_SCHEMA.fields]

# The explorer's default columns, in display order.
EXPLORER_COLUMNS = [
    "date_of_stop", "time_of_stop", "sub_agency", "description", "location",
    "violation_type", "race", "gender", "make", "model", "accident", "fatal",
    "arrest_type",
]

# Dashboard facets in sidebar order: (facet column, filter_sets list column).
FACETS = [
    ("sub_agency", "sub_agencies"),
    ("violation_type", "violation_types"),
    ("gender", "genders"),
    ("race", "races"),
    ("make", "makes"),
    ("time_of_day", "times_of_day"),
]
