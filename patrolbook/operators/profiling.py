"""Profiles of the raw and cleaned records: how raw spellings map to
cleaned values, how many rows are repeats, how many values are null or
rejected.

Value maps count (column, raw value) pairs over all raw rows in one pass
and then apply each cleaning rule to the distinct raw values only, so the
rules run once per distinct spelling rather than once per row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patrolbook.functions import values as V
from patrolbook.functions.numeric import n_rows, pct
from patrolbook.functions.text import null_tokens, strip_text, title_text, upper_text
from patrolbook.operators.aggregates import long_values, top_k
from patrolbook.operators.cleaning import (STATE_CODES, alias_table, cleaned_columns,
                                           cleaned_name, drop_exact_repeats,
                                           null_record_tokens, with_aliases)
from patrolbook.operators.joins import checked_broadcast
from patrolbook.schema import FLAG_COLUMNS, RECORD_COLUMNS


def raw_value_counts(raw: DataFrame, columns: list[str], column_label: str = "column") -> DataFrame:
    """Rows per (column, token-nulled raw value); null is its own value."""
    tokens = raw.select([null_tokens(F.col(c).cast("string")).alias(c) for c in columns])
    return (long_values(tokens, columns)
            .groupBy(F.col("column_name").alias(column_label), F.col("value").alias("raw_value"))
            .agg(n_rows().alias("rows")))


def _by_column(rules: dict[str, Column], column_label: str = "column") -> Column:
    expr = None
    for name, rule in rules.items():
        cond = F.col(column_label) == F.lit(name)
        expr = F.when(cond, rule) if expr is None else expr.when(cond, rule)
    return expr


def flag_value_map(raw: DataFrame) -> DataFrame:
    """How each raw spelling of the twelve flags is read, with row counts."""
    counts = raw_value_counts(raw, FLAG_COLUMNS, "flag")
    return counts.select("flag", "raw_value",
                         V.standardize_flag(F.col("raw_value")).alias("value"), "rows")


TEXT_RULES = {
    "agency": upper_text, "subagency": upper_text, "model": upper_text,
    "violation_type": title_text, "description": title_text,
    "location": title_text, "driver_city": title_text,
    "charge": strip_text, "article": strip_text,
}


def text_value_map(raw: DataFrame) -> DataFrame:
    """How free-text and name columns are standardised."""
    counts = raw_value_counts(raw, list(TEXT_RULES))
    rv = F.col("raw_value")
    value = _by_column({c: rule(rv) for c, rule in TEXT_RULES.items()})
    return counts.select("column", "raw_value", value.alias("value"), "rows")


CODE_RULES = {
    "state": V.clean_state, "driver_state": V.clean_state, "dl_state": V.clean_state,
    "race": V.clean_race, "gender": V.clean_gender,
    "search_disposition": V.fill_not_applicable, "search_outcome": V.fill_not_applicable,
    "search_type": V.fill_not_applicable,
}


def code_value_map(raw: DataFrame) -> DataFrame:
    """How state codes, race, gender and search result fields are read."""
    counts = raw_value_counts(raw, list(CODE_RULES))
    rv = F.col("raw_value")
    value = _by_column({c: rule(rv) for c, rule in CODE_RULES.items()})
    return counts.select("column", "raw_value", value.alias("value"), "rows")


def vehicle_value_map(raw: DataFrame, make_aliases: DataFrame,
                      color_aliases: DataFrame) -> DataFrame:
    """How make and colour codes map to names and model years validate."""
    counts = raw_value_counts(raw, ["make", "color", "year"])
    makes = checked_broadcast(alias_table(make_aliases, "make", "_make"))
    colors = checked_broadcast(alias_table(color_aliases, "color", "_color"))
    key = V.lookup_key(F.col("raw_value"))
    joined = (counts
              .join(makes, (F.col("column") == "make") & (key == F.col("_make_code")), "left")
              .join(colors, (F.col("column") == "color") & (key == F.col("_color_code")), "left"))
    value = _by_column({
        "make": V.apply_alias(key, F.col("_make_code").isNotNull(), F.col("_make_value")),
        "color": V.apply_alias(key, F.col("_color_code").isNotNull(), F.col("_color_value")),
        "year": V.clean_vehicle_year(F.col("raw_value")).cast("string"),
    })
    return joined.select("column", "raw_value", value.alias("value"), "rows")


def duplicate_report(raw: DataFrame) -> DataFrame:
    """Raw rows, distinct records, repeats dropped by cleaning, repeats
    within one export file and records delivered again in a later file.

    The distinct (record, file, export time) rows carry how many raw rows
    they stand for. The distinct records are counted from the raw table, which is
    cheaper to read again than the former are to find again.
    """
    delivery = ["source_file", "exported_at"]
    tokens = null_record_tokens(raw, keep=delivery)
    per_delivery = drop_exact_repeats(tokens, RECORD_COLUMNS + delivery, copies="_copies")
    by_delivery = per_delivery.agg(F.coalesce(F.sum("_copies"), F.lit(0)).alias("raw_rows"),
                                   n_rows().alias("delivered"))
    records = drop_exact_repeats(tokens).agg(
        n_rows().alias("distinct_records"))
    cells = (by_delivery.select(F.inline(F.array(
                F.struct(F.lit("raw_rows").alias("k"), F.col("raw_rows").cast("long").alias("v")),
                F.struct(F.lit("delivered").alias("k"), F.col("delivered").alias("v")))))
             .unionByName(records.select(F.lit("distinct_records").alias("k"),
                                         F.col("distinct_records").alias("v"))))
    wide = cells.groupBy().pivot("k", ["raw_rows", "delivered", "distinct_records"]).agg(F.first("v"))
    return wide.select(
        F.col("raw_rows"), F.col("distinct_records"),
        (F.col("raw_rows") - F.col("distinct_records")).alias("duplicates_dropped"),
        (F.col("raw_rows") - F.col("delivered")).alias("repeated_in_file"),
        (F.col("delivered") - F.col("distinct_records")).alias("reexported"))


def null_profile(cleaned: DataFrame, k: int = 15) -> DataFrame:
    """Null count per cleaned column (id excluded), most nulls first."""
    cols = [c for c in cleaned.columns if c != "id"]
    wide = cleaned.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in cols])
    long = wide.unpivot([], cols, "column_name", "nulls").select(
        "column_name", F.col("nulls").cast("long").alias("nulls"))
    return top_k(long, "nulls", ["column_name"], k)


# Cleaned columns that cleaning can null from a present raw value, with the
# raw column each one reads.
REJECTABLE = (
    ["date_of_stop", "time_of_stop", "latitude", "longitude"] + FLAG_COLUMNS
    + STATE_CODES + ["race", "year", "color"]
    + ["agency", "subagency", "model", "violation_type", "description",
       "location", "driver_city", "charge", "article"])


def rejected_value_counts(raw: DataFrame, make_aliases: DataFrame,
                          color_aliases: DataFrame) -> DataFrame:
    """Per cleaned column: present raw values, how many cleaning rejected
    (turned into null) and the rejected share, over the distinct records."""
    distinct = drop_exact_repeats(null_record_tokens(raw))
    exprs = cleaned_columns()
    joined = with_aliases(distinct, make_aliases, color_aliases)
    aggs = []
    for r in REJECTABLE:
        c = cleaned_name(r)
        present = F.col(r).isNotNull()
        aggs.append(F.count_if(present).alias(f"{c}__present"))
        aggs.append(F.count_if(present & exprs[c].isNull()).alias(f"{c}__rejected"))
    wide = joined.agg(*aggs)
    names = [cleaned_name(r) for r in REJECTABLE]
    long = wide.select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("column_name"),
                 F.col(f"{c}__present").cast("long").alias("present"),
                 F.col(f"{c}__rejected").cast("long").alias("rejected"))
        for c in names])))
    return long.withColumn("rejected_pct", pct(F.col("rejected"), F.col("present")))


