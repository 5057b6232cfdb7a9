"""Tables behind the report's and the dashboard's charts.

Several columns are counted in one pass by unpivoting them into
(column_name, value) rows before a single aggregation, instead of one scan
per column.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from patrolbook.functions.numeric import count_true, n_rows, pct
from patrolbook.operators.aggregates import (count_by, long_values, mode_of,
                                             ranked_within, top_k,
                                             value_counts, with_share)
from patrolbook.schema import MONTH_LABELS, WEEKDAYS
from patrolbook.operators import queries as Q

# Report columns ranked by frequency, with how many values each shows.
TOP_VALUE_COLUMNS = {"violation_type": 10, "sub_agency": 10, "race": 10,
                     "vehicle_type": 10, "make": 30}
# Pie charts: column -> number of values shown (None shows all).
PIE_COLUMNS = {"violation_type": 6, "vehicle_type": 10, "gender": None}
# Severity bar chart: the seven flags, in chart order.
SEVERITY_FLAGS = ["accident", "personal_injury", "property_damage", "fatal",
                  "alcohol", "belts", "hazmat"]


def date_bounds(df: DataFrame) -> DataFrame:
    return df.agg(F.min("date_of_stop").alias("min_date"),
                  F.max("date_of_stop").alias("max_date"))


def daily_trend(df: DataFrame) -> DataFrame:
    return count_by(df, ["date_of_stop"], drop_null_keys=True).orderBy("date_of_stop")


def top_values(df: DataFrame, columns: dict[str, int] | None = None) -> DataFrame:
    """Most frequent non-null values of several columns, ranked 1..k each,
    ties by value; one aggregation over all columns."""
    columns = columns or TOP_VALUE_COLUMNS
    return top_counted(value_counts(df, list(columns)), columns)


def top_counted(counts: DataFrame, columns: dict[str, int]) -> DataFrame:
    """``top_values`` from the counts of the columns' values."""
    ranked = ranked_within(counts, ["column_name"], "total", "value",
                           max(columns.values()))
    limit = F.create_map(*[x for c, k in columns.items() for x in (F.lit(c), F.lit(k))])
    return (ranked.where(F.col("rank") <= limit[F.col("column_name")])
            .select("column_name", "value", "total", F.col("rank").cast("int").alias("rank")))


def top_descriptions(df: DataFrame, k: int = 15) -> DataFrame:
    return top_k(count_by(df, ["description"], drop_null_keys=True),
                 "total", ["description"], k)


def share_of_top(df: DataFrame, columns: dict[str, int | None] | None = None) -> DataFrame:
    """Pie shares among the values shown: each column's top-k values, with
    each value's share of the shown total, to one decimal."""
    columns = columns or PIE_COLUMNS
    return shares_counted(value_counts(df, list(columns)), columns)


def shares_counted(counts: DataFrame, columns: dict[str, int | None]) -> DataFrame:
    """``share_of_top`` from the counts of the columns' values."""
    w = Window.partitionBy("column_name").orderBy(F.col("total").desc(), F.col("value"))
    ranked = counts.withColumn("rank", F.row_number().over(w))
    limit = F.create_map(*[x for c, k in columns.items()
                           for x in (F.lit(c), F.lit(k if k is not None else 2 ** 31 - 1))])
    shown = ranked.where(F.col("rank") <= limit[F.col("column_name")])
    return (with_share(shown, "total", "share_pct", 1, ["column_name"])
            .select("column_name", "value", "total", "share_pct"))


def top_crosstab(df: DataFrame, row: str = "race", col: str = "violation_type",
                 k_row: int = 6, k_col: int = 6) -> DataFrame:
    """Zero-filled long-form matrix of the top ``k_row`` values of ``row``
    by the top ``k_col`` values of ``col``.

    The pairs are counted in one pass; both lists are ranked by all rows, and
    the grid is spanned by the labels that the pairs of listed values hold.
    """
    return crosstab_counted(count_by(df, [row, col]), row, col, k_row, k_col)


def crosstab_counted(pairs: DataFrame, row: str, col: str, k_row: int, k_col: int) -> DataFrame:
    """``top_crosstab`` from the counts of all pairs, null values included."""
    def top(c: str, k: int) -> DataFrame:
        sums = pairs.where(F.col(c).isNotNull()).groupBy(c).agg(F.sum("total").alias("total"))
        return F.broadcast(top_k(sums, "total", [c], k).select(c))

    counts = pairs.join(top(row, k_row), row, "left_semi").join(top(col, k_col), col, "left_semi")
    grid = (counts.agg(F.collect_set(row).alias("_rows"), F.collect_set(col).alias("_cols"))
            .select(F.explode("_rows").alias(row), "_cols")
            .select(row, F.explode("_cols").alias(col)))
    return (grid.join(counts, [row, col], "left")
            .select(row, col, F.coalesce(F.col("total"), F.lit(0)).cast("long").alias("total")))


def weekday_profile(df: DataFrame) -> DataFrame:
    """Seven rows, Monday to Sunday, 0 for days without rows.

    A pivot over the fixed weekday list gives one row of seven counts, and
    ``stack`` turns it back into seven rows; no join is needed.
    """
    return weekdays_counted(count_by(df, ["day_of_week"]))


def weekdays_counted(counts: DataFrame) -> DataFrame:
    """``weekday_profile`` from the counts per weekday."""
    wide = counts.groupBy().pivot("day_of_week", WEEKDAYS).agg(F.sum("total"))
    stacked = wide.select(F.inline(F.array(*[
        F.struct(F.lit(i).alias("_pos"), F.lit(d).alias("day_of_week"),
                 F.coalesce(F.col(d), F.lit(0)).cast("long").alias("total"))
        for i, d in enumerate(WEEKDAYS)])))
    return stacked.orderBy("_pos").drop("_pos")


def month_profile(df: DataFrame) -> DataFrame:
    return months_counted(Q.stops_by_month(df))


def months_counted(counts: DataFrame) -> DataFrame:
    """``month_profile`` from the counts per month."""
    labels = F.array(*[F.lit(m) for m in MONTH_LABELS])
    return (counts.select("month", F.element_at(labels, F.col("month").cast("int")).alias("month_name"),
                    "total"))


def _years_row(counts: DataFrame) -> DataFrame:
    """One row: lowest and highest model year and the count per year.

    Cleaning bounds model years to a fixed range, so the per-year list has
    a few dozen entries whatever the size of the data.
    """
    return (counts.withColumnRenamed("total", "n").agg(F.min("vehicle_year").alias("lo0"), F.max("vehicle_year").alias("hi0"),
                         F.collect_list(F.struct(F.col("vehicle_year").alias("y"), "n")).alias("ys"))
            .where(F.col("lo0").isNotNull()))


def vehicle_year_histogram(df: DataFrame, bins: int = 40) -> DataFrame:
    """Equal-width histogram of model years from the minimum to the maximum.

    Bin i covers [lo + (i-1)w, lo + iw) and the last bin also holds the
    maximum; all ``bins`` bins are returned, empty ones with 0. A constant
    column uses value +- 0.5.
    """
    return histogram_counted(count_by(df, ["vehicle_year"], drop_null_keys=True), bins)


def histogram_counted(counts: DataFrame, bins: int = 40) -> DataFrame:
    """``vehicle_year_histogram`` from the counts per model year."""
    row = _years_row(counts)
    same = F.col("lo0") == F.col("hi0")
    b = row.select(
        F.when(same, F.col("lo0") - 0.5).otherwise(F.col("lo0").cast("double")).alias("lo"),
        F.when(same, F.col("hi0") + 0.5).otherwise(F.col("hi0").cast("double")).alias("hi"),
        "ys").withColumn("w", (F.col("hi") - F.col("lo")) / bins)

    def edge(i):
        return F.col("lo") + (i - 1) * F.col("w")

    years = b.select("lo", "hi", "w", F.inline("ys"))
    v = F.col("y").cast("double")
    guess = F.least(F.greatest(F.floor((v - F.col("lo")) / F.col("w")) + 1, F.lit(1)), F.lit(bins))
    years = years.withColumn("g", guess.cast("int"))
    # Correct the estimate against the exact edges (floating point).
    fixed = (F.when(v < edge(F.col("g")), F.col("g") - 1)
             .when((F.col("g") < bins) & (v >= edge(F.col("g") + 1)), F.col("g") + 1)
             .otherwise(F.col("g")))
    counts = years.groupBy(fixed.alias("bin")).agg(F.sum("n").alias("total"))
    edges = b.select("lo", "hi", "w", F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin"))
    edges = edges.select(
        "bin", edge(F.col("bin")).alias("bin_start"),
        F.when(F.col("bin") == bins, F.col("hi")).otherwise(edge(F.col("bin") + 1)).alias("bin_end"))
    return (edges.join(counts, "bin", "left")
            .select(F.col("bin").cast("int").alias("bin"), "bin_start", "bin_end",
                    F.coalesce(F.col("total"), F.lit(0)).cast("long").alias("total"))
            .orderBy("bin"))


# Candidate bin widths: 1, 2 and 5 times each power of ten.
ROUND_WIDTHS = [m * 10 ** e for e in range(10) for m in (1, 2, 5)]


def vehicle_year_histogram_round(df: DataFrame, max_bins: int = 40) -> DataFrame:
    """Model-year histogram with the smallest round width (1, 2 or 5 x 10^n)
bins; empty bins are absent."""
    return round_histogram_counted(count_by(df, ["vehicle_year"], drop_null_keys=True), max_bins)


def round_histogram_counted(counts: DataFrame, max_bins: int = 40) -> DataFrame:
    """``vehicle_year_histogram_round`` from the counts per model year."""
    row = _years_row(counts)
    widths = F.array(*[F.lit(w) for w in ROUND_WIDTHS])

    def fits(w):
        return (F.floor(F.col("hi0") / w) - F.floor(F.col("lo0") / w) + 1) <= max_bins

    years = row.select(F.element_at(F.filter(widths, fits), 1).alias("bin_width"), F.inline("ys"))
    return (years.groupBy(
                (F.floor(F.col("y") / F.col("bin_width")) * F.col("bin_width"))
                .cast("int").alias("bin_start"),
                F.col("bin_width").cast("int").alias("bin_width"))
            .agg(F.sum("n").alias("total"))
            .orderBy("bin_start"))


def severity_indicators(df: DataFrame) -> DataFrame:
    """True counts of the seven severity flags, largest first."""
    return indicators_counted(df.agg(*[count_true(c).alias(c) for c in SEVERITY_FLAGS]))


def indicators_counted(wide: DataFrame) -> DataFrame:
    """``severity_indicators`` from its one row of counts."""
    return (wide.unpivot([], SEVERITY_FLAGS, "indicator", "total")
            .select("indicator", F.col("total").cast("long").alias("total"))
            .orderBy(F.col("total").desc(), F.col("indicator")))


SUMMARY_FLAGS = [("accident", "accidents", "accident_pct"),
                 ("fatal", "fatal", "fatal_pct"),
                 ("personal_injury", "personal_injuries", "personal_injury_pct"),
                 ("property_damage", "property_damage", "property_damage_pct"),
                 ("alcohol", "alcohol_related", "alcohol_pct")]


def summary_rates(df: DataFrame) -> DataFrame:
    """Total rows and, for five flags, the true count and its share."""
    return rates_counted(df.agg(n_rows().alias("total_records"),
                                *[count_true(c).alias(name) for c, name, _ in SUMMARY_FLAGS]))


def rates_counted(agg: DataFrame) -> DataFrame:
    """``summary_rates`` from its one row of counts."""
    out = [F.col("total_records")]
    for _, name, pct_name in SUMMARY_FLAGS:
        out += [F.col(name).cast("long").alias(name),
                pct(F.col(name), F.col("total_records")).alias(pct_name)]
    return agg.select(*out)


MODE_COLUMNS = {"violation_type": "top_violation_type", "make": "top_make",
                "race": "top_race", "gender": "top_gender", "stop_hour": "peak_hour"}


def summary_modes(df: DataFrame) -> DataFrame:
    """Most common violation type, make, race and gender and the peak hour.

    All five are counted in one aggregation of (column, value) pairs; each
    mode is then the top value of its column, ties to the smallest value.
    The hour is ranked as a number, not as text.
    """
    cells = long_values(df.withColumn("stop_hour", F.lpad(F.col("stop_hour").cast("string"), 2, "0")),
                        list(MODE_COLUMNS))
    counts = (cells.where(F.col("value").isNotNull())
              .groupBy("column_name", "value").agg(n_rows().alias("n")))
    return modes_counted(counts)


def modes_counted(counts: DataFrame) -> DataFrame:
    """``summary_modes`` from the counts ``n`` of the columns' known values;
    hours have two digits."""
    modes = counts.groupBy("column_name").agg(mode_of("value").alias("mode"))
    wide = modes.groupBy().pivot("column_name", list(MODE_COLUMNS)).agg(F.first("mode"))
    return wide.select(
        *[F.col(c).alias(MODE_COLUMNS[c]) for c in ["violation_type", "make", "race", "gender"]],
        F.when(F.col("stop_hour").isNotNull(), F.concat(F.col("stop_hour"), F.lit(":00")))
         .alias("peak_hour"))


KPI_FLAGS = [("accident", "accidents"), ("fatal", "fatalities"),
             ("personal_injury", "injuries"), ("alcohol", "alcohol_cases")]


def dashboard_kpis(df: DataFrame) -> DataFrame:
    """Rows, four true counts (0 when none) and the busiest sub-agency
    ('N/A' when none), from one aggregation per sub-agency."""
    per_agency = df.groupBy("sub_agency").agg(
        n_rows().alias("n"), *[count_true(c).alias(name) for c, name in KPI_FLAGS])
    return per_agency.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("total"),
        *[F.coalesce(F.sum(name), F.lit(0)).cast("long").alias(name) for _, name in KPI_FLAGS],
        F.coalesce(mode_of("sub_agency"), F.lit("N/A")).alias("busiest_sub_agency"))


def contribution_breakdown(df: DataFrame) -> DataFrame:
    label = F.coalesce(F.col("contributed_to_accident").cast("string"), F.lit("unknown"))
    counts = df.groupBy(label.alias("contributed")).agg(n_rows().alias("total"))
    return with_share(counts, "total", "pct", 1)


def agency_scorecard(df: DataFrame, k: int = 15) -> DataFrame:
    """Rows and true counts (0 when none) per sub-agency, by accidents."""
    g = (df.where(F.col("sub_agency").isNotNull()).groupBy("sub_agency")
         .agg(n_rows().alias("total"),
              count_true("accident").cast("long").alias("accidents"),
              count_true("fatal").cast("long").alias("fatalities"),
              count_true("personal_injury").cast("long").alias("injuries")))
    return top_k(g, "accidents", ["sub_agency"], k)


def hourly_by_weekday(df: DataFrame) -> DataFrame:
    """Rows per weekday and hour (both known), Monday first, hours
    ascending; the table behind a weekday-by-hour heat map. Empty cells
    are absent."""
    counts = count_by(df, ["day_of_week", "stop_hour"], drop_null_keys=True)
    days = F.array(*[F.lit(d) for d in WEEKDAYS])
    return counts.orderBy(F.array_position(days, F.col("day_of_week")), "stop_hour")
