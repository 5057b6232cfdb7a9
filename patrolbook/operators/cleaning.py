"""Cleaning: raw stop records -> the typed, deduplicated violations table.

The plan is a count of row hashes, then scans with row-local projections:

1. cells equal to a missing-value token become null (``null_record_tokens``);
2. rows equal in all 43 record columns are kept once (``drop_exact_repeats``):
   hashes tell which rows may have repeats, and only those are exchanged;
3. every column is cleaned by a ``Column`` rule, and make and colour codes
   are resolved through joins with the alias tables, which the planner
   broadcasts while their estimated size is under the broadcast threshold.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from patrolbook.functions import values as V
from patrolbook.functions import when as W
from patrolbook.functions.text import (null_tokens, strip_text, title_text,
                                       upper_text)
from patrolbook.schema import (CLEANED_COLUMNS, CLEANED_SCHEMA, FLAG_COLUMNS,
                               RECORD_COLUMNS, RENAMES)
from patrolbook.session import stable

# Repeated hashes that are sent to every task, at most: some 250 MB in memory.
MAX_REPEATED = 4_000_000

# Columns whose values cleaning leaves untouched (apart from token nulling).
COPIED = ["seqid", "vehicletype", "arrest_type", "search_reason",
          "search_reason_for_stop", "search_arrest_reason"]
UPPER_TEXT = ["agency", "subagency", "model"]
TITLE_TEXT = ["violation_type", "description", "location", "driver_city"]
STRIP_TEXT = ["charge", "article"]
STATE_CODES = ["state", "driver_state", "dl_state"]
NOT_APPLICABLE_FIELDS = ["search_disposition", "search_outcome",
                         "search_type"]


def cleaned_schema_for(columns: list[str]) -> T.StructType:
    """The cleaned schema restricted to ``columns``, in that order."""
    fields = {f.name: f for f in CLEANED_SCHEMA.fields}
    return T.StructType([fields[c] for c in columns])


def cleaned_name(raw: str) -> str:
    return RENAMES.get(raw, raw)


def null_record_tokens(raw: DataFrame, keep: list[str] = ()) -> DataFrame:
    """The 43 record columns with missing tokens nulled; absent columns are
    null. Other columns are dropped, except those named in ``keep``, which
    are passed through as text (null when absent)."""
    present = set(raw.columns)
    record = [(null_tokens(c) if c in present
               else F.lit(None).cast("string")).alias(c) for c in RECORD_COLUMNS]
    kept = [(F.col(c).cast("string") if c in present
             else F.lit(None).cast("string")).alias(c) for c in keep]
    return raw.select(record + kept)


def null_mask(columns: list[str]) -> Column:
    """A bigint with bit i set when column i is null.

    Spark's multi-column hashes skip nulls, so without the mask rows that
    differ only in which column is null would hash alike.
    """
    terms = " + ".join(f"IF(`{c}` IS NULL, {1 << i}L, 0L)" for i, c in enumerate(columns))
    return F.expr(terms)


def drop_exact_repeats(records: DataFrame, columns: list[str] | None = None,
                       copies: str | None = None) -> DataFrame:
    """Rows equal in every record column (nulls equal) kept once. With ``copies``
    the result also says how many input rows each kept row stands for.

    Rows are counted by a hash first. One whose hash is alone has no repeat and stays
    where it is; only the others are compared in full and exchanged, so most
    of a wide table never moves. Repeats collapse in the map-side part of the
    aggregate, so a record repeated many times never concentrates in one
    task. With more than ``MAX_REPEATED`` repeated hashes all rows are compared.
    """
    cols = list(columns or RECORD_COLUMNS)
    count = F.count(F.lit(1)).alias(copies or "_copies")
    kept = [*cols, copies] if copies else cols
    keyed = records.select(*cols, F.xxhash64(null_mask(cols), *cols).alias("_hash"))
    repeated = stable(keyed.groupBy("_hash").agg(F.count(F.lit(1)).alias("_rows")).where("_rows > 1").select("_hash"))
    if repeated.count() > MAX_REPEATED:
        return records.groupBy(*cols).agg(count).select(*kept)
    alone = keyed.join(F.broadcast(repeated), "_hash", "left_anti").withColumn(copies or "_copies", F.lit(1).cast("long"))
    several = keyed.join(F.broadcast(repeated), "_hash", "left_semi").groupBy(*cols).agg(count)
    return alone.select(*kept).unionByName(several.select(*kept))


def alias_table(aliases: DataFrame, value_col: str, prefix: str) -> DataFrame:
    """A lookup keyed by the stripped, upper-cased code, one row per code."""
    return (aliases
            .select(V.lookup_key(F.col("code")).alias(f"{prefix}_code"),
                    F.col(value_col).cast("string").alias(f"{prefix}_value"))
            .where(F.col(f"{prefix}_code").isNotNull())
            .groupBy(f"{prefix}_code")
            .agg(F.min(f"{prefix}_value").alias(f"{prefix}_value")))


def with_aliases(records: DataFrame, make_aliases: DataFrame,
                 color_aliases: DataFrame) -> DataFrame:
    """Adds make and colour lookup results (``_make_code``/``_make_value``,
    ``_color_code``/``_color_value``) by left joins on the code."""
    # The planner broadcasts a lookup when its estimated size is under
    # spark.sql.autoBroadcastJoinThreshold (the alias tables are a few KB)
    # and shuffles both sides otherwise, so no hint is forced here.
    makes = alias_table(make_aliases, "make", "_make")
    colors = alias_table(color_aliases, "color", "_color")
    return (records
            .join(makes, V.lookup_key(F.col("make")) == F.col("_make_code"), "left")
            .join(colors, V.lookup_key(F.col("color")) == F.col("_color_code"), "left"))


def cleaned_make() -> Column:
    key = V.lookup_key(F.col("make"))
    return V.apply_alias(key, F.col("_make_code").isNotNull(), F.col("_make_value"))


def cleaned_color() -> Column:
    key = V.lookup_key(F.col("color"))
    return V.apply_alias(key, F.col("_color_code").isNotNull(), F.col("_color_value"))


def cleaned_columns() -> dict[str, Column]:
    """Cleaned name -> expression over token-nulled raw records joined with
    the alias lookups (see ``with_aliases``).

    Nested rules repeat their inputs, so this form is meant for checks on
    one column at a time; ``clean_distinct_records`` stages the derived
    columns instead.
    """
    out = _direct_columns()
    out.update(_derived_columns(out["date_of_stop"], out["time_of_stop"]))
    return out


def _direct_columns() -> dict[str, Column]:
    """Cleaned columns computed from raw columns alone."""
    out: dict[str, Column] = {
        "seq_id": F.col("seqid"),
        "date_of_stop": W.parse_date(F.col("date_of_stop")),
        "time_of_stop": W.parse_time(F.col("time_of_stop")),
        "latitude": V.clean_latitude(F.col("latitude")),
        "longitude": V.clean_longitude(F.col("longitude")),
        "vehicle_type": F.col("vehicletype"),
        "vehicle_year": V.clean_vehicle_year(F.col("year")),
        "make": cleaned_make(),
        "color": cleaned_color(),
        "race": V.clean_race(F.col("race")),
        "gender": V.clean_gender(F.col("gender")),
    }
    for c in COPIED:
        out.setdefault(cleaned_name(c), F.col(c))
    for c in UPPER_TEXT:
        out[cleaned_name(c)] = upper_text(c)
    for c in TITLE_TEXT:
        out[c] = title_text(c)
    for c in STRIP_TEXT:
        out[c] = strip_text(c)
    for c in STATE_CODES:
        out[c] = V.clean_state(c)
    for c in NOT_APPLICABLE_FIELDS:
        out[c] = V.fill_not_applicable(c)
    for c in FLAG_COLUMNS:
        out[c] = V.standardize_flag(c)
    return out


def _derived_columns(date: Column, time: Column) -> dict[str, Column]:
    """Time features derived from the cleaned date and time."""
    hour = W.stop_hour(time)
    return {
        "stop_hour": hour,
        "time_of_day": W.time_of_day(hour),
        "day_of_week": W.day_of_week(date),
        "month": W.month_of(date),
        "year_of_stop": W.year_of(date),
    }


def clean_distinct_records(distinct: DataFrame, make_aliases: DataFrame,
                           color_aliases: DataFrame, keep: list[str] = ()) -> DataFrame:
    """Clean already token-nulled, deduplicated records (no id column). The
    columns named in ``keep`` are passed through.

    The columns are computed in stages (raw rules, then hour and calendar
    features, then the time-of-day bucket) so each parsed value is computed
    once and referenced by name afterwards.
    """
    direct = _direct_columns()
    joined = with_aliases(distinct, make_aliases, color_aliases)
    stage1 = joined.select([e.alias(c) for c, e in direct.items()] + list(keep))
    date = F.col("date_of_stop")
    stage2 = stage1.select("*", W.stop_hour(F.col("time_of_stop")).alias("stop_hour"),
                           W.day_of_week(date).alias("day_of_week"),
                           W.month_of(date).alias("month"),
                           W.year_of(date).alias("year_of_stop"))
    stage3 = stage2.withColumn("time_of_day", W.time_of_day(F.col("stop_hour")))
    return stage3.select([c for c in CLEANED_COLUMNS if c != "id"] + list(keep))


def clean_records(raw: DataFrame, make_aliases: DataFrame,
                  color_aliases: DataFrame) -> DataFrame:
    """Raw stop records -> cleaned records without the surrogate key.

    This is the input of every analytic query; it carries no ``id`` so the
    queries do not pay for assigning one.
    """
    distinct = drop_exact_repeats(null_record_tokens(raw))
    return clean_distinct_records(distinct, make_aliases, color_aliases)


def with_row_id(cleaned: DataFrame) -> DataFrame:
    """Adds ``id``, a unique bigint with no further meaning, first.

    ``monotonically_increasing_id`` combines the partition index and the
    position within the partition, so it is unique without a shuffle or a
    single-task pass; write the table once to fix the values.
    """
    return cleaned.select(F.monotonically_increasing_id().alias("id"),
                          *[c for c in cleaned.columns if c != "id"])


def clean_stop_records(raw: DataFrame, make_aliases: DataFrame,
                       color_aliases: DataFrame) -> DataFrame:
    """Raw stop records -> the violations table (``id`` plus 47 columns)."""
    return with_row_id(clean_records(raw, make_aliases, color_aliases))


def when_fields(raw: DataFrame) -> DataFrame:
    """Per raw row, repeats kept: the raw date and time and the parsed
    date, time, hour, time-of-day bucket, weekday, month and year."""
    staged = raw.select(null_tokens(F.col("date_of_stop").cast("string")).alias("raw_date"),
                        null_tokens(F.col("time_of_stop").cast("string")).alias("raw_time"))
    staged = staged.select("raw_date", "raw_time",
                           W.parse_date(F.col("raw_date")).alias("date_of_stop"),
                           W.parse_time(F.col("raw_time")).alias("time_of_stop"))
    staged = staged.withColumn("stop_hour", W.stop_hour(F.col("time_of_stop")))
    date = F.col("date_of_stop")
    return staged.select(
        "raw_date", "raw_time", "date_of_stop", "time_of_stop", "stop_hour",
        W.time_of_day(F.col("stop_hour")).alias("time_of_day"),
        W.day_of_week(date).alias("day_of_week"),
        W.month_of(date).alias("month"), W.year_of(date).alias("year_of_stop"))


def coordinates(raw: DataFrame) -> DataFrame:
    """Per raw row, repeats kept: raw and validated latitude and longitude."""
    la = null_tokens(F.col("latitude").cast("string"))
    lo = null_tokens(F.col("longitude").cast("string"))
    return raw.select(la.alias("raw_latitude"), lo.alias("raw_longitude"),
                      V.clean_latitude(la).alias("latitude"),
                      V.clean_longitude(lo).alias("longitude"))
