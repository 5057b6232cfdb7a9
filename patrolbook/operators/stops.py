"""Work on whole stops: staffing, charges written together, counts fit for
publication and the risk of drunk driving.

A stop has one row per charge. Its records are brought together by their
identifier, and its value in a column is the smallest known one; records
without an identifier are left out.
"""

from __future__ import annotations

from decimal import ROUND_CEILING, Decimal

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patrolbook.functions.numeric import count_true, n_rows
from patrolbook.functions.when import day_of_week, stop_hour
from patrolbook.schema import WEEKDAYS
from patrolbook.session import stable

HOUR = 3_600_000_000  # in microseconds
SLOTS = 24 * 7        # hours of a week, from Monday 0:00
# Columns of published counts, and those given up in turn where groups are too small.
PUBLISHED = ["year_of_stop", "race", "gender", "sub_agency", "month", "make", "driver_city"]
GIVEN_UP = ["driver_city", "make", "month", "sub_agency"]


def _by_stop(cleaned: DataFrame, *values: Column) -> DataFrame:
    return cleaned.where(F.col("seq_id").isNotNull()).groupBy("seq_id").agg(*values)


def _hour() -> Column:
    """The hour of a stop's smallest time. Numbers are added up in hash tables, where
    texts would have all records sorted."""
    return F.min(stop_hour(F.col("time_of_stop"))).alias("hour")


def _slot(date: str, hour: str) -> Column:
    return F.weekday(date) * 24 + F.col(hour)


def _day_and_hour(slot: str) -> list[Column]:
    days = F.array(*map(F.lit, WEEKDAYS))
    return [F.get(days, F.floor(F.col(slot) / 24).cast("int")).alias("day_of_week"), (F.col(slot) % 24).cast("tinyint").alias("stop_hour")]


def duty_by_slot(shifts: DataFrame) -> DataFrame:
    """``slot``, an hour of the week, and ``duty``, the microseconds on duty in it.

    A shift gives one row per hour that it touches. Whole weeks of a shift that was
    closed much too late count once for each slot, so it never gives more than two
    weeks of rows. Clock times are taken as they stand.
    """
    def clock(c: str) -> str:
        since = f"CAST({c} AS TIMESTAMP_NTZ) - TIMESTAMP_NTZ'1970-01-05 00:00:00'"
        return f"CAST(CAST(CAST({since} AS INTERVAL SECOND) AS DECIMAL(18, 6)) * 1000000 AS BIGINT)"

    week = HOUR * SLOTS
    timed = (shifts.where("ended_at > started_at").select(F.expr(clock("started_at")).alias("a"), F.expr(clock("ended_at")).alias("b"))
             .select("a", F.expr(f"(b - a) div {week}").alias("weeks"), F.expr(f"a + (b - a) % {week}").alias("b")))
    first, last = F.floor(F.col("a") / HOUR), F.floor((F.col("b") - 1) / HOUR)
    touched = F.when(F.col("b") > F.col("a"), F.transform(F.sequence(first, last), lambda h: F.struct(
        F.pmod(h, F.lit(SLOTS)).cast("int").alias("slot"),
        (F.least("b", (h + 1) * HOUR) - F.greatest("a", h * HOUR)).alias("duty"))))
    full = F.when(F.col("weeks") > 0, F.transform(F.sequence(F.lit(0), F.lit(SLOTS - 1)), lambda s: F.struct(
        s.alias("slot"), (F.col("weeks") * HOUR).alias("duty"))))
    parts = F.flatten(F.array_compact(F.array(touched, full)))
    return timed.select(F.inline(parts)).groupBy("slot").agg(F.sum("duty").alias("duty"))


def staffing_by_hour(cleaned: DataFrame, shifts: DataFrame) -> DataFrame:
    """For each hour of the week: hours on duty, stops, stops with an accident,
    and these per hour on duty. Always 168 rows.

    Shifts that were not closed, or ended before they began, add no hours; stops
    without a date or time are left out.
    """
    stops = _by_stop(cleaned, F.min("date_of_stop").alias("date"), _hour(), F.bool_or("accident").alias("accident"))
    made = stops.groupBy(_slot("date", "hour").alias("slot")).agg(n_rows().alias("stops"), count_true("accident").alias("accident_stops"))
    slots = cleaned.sparkSession.range(SLOTS).select(F.col("id").cast("int").alias("slot"))
    known = lambda c: F.coalesce(c, F.lit(0))
    hours = known("duty").cast("double") / HOUR
    return slots.join(duty_by_slot(shifts), "slot", "left").join(made, "slot", "left").select(
        *_day_and_hour("slot"), hours.alias("duty_hours"), known("stops").alias("stops"), known("accident_stops").alias("accident_stops"),
        F.when(hours > 0, known("accident_stops") / hours).alias("accidents_per_duty_hour"))


def frequent_charge_sets(cleaned: DataFrame, min_share: float = 0.0002, min_stops: int = 5) -> DataFrame:
    """Sets of two or more charges that stand together at enough stops, with their
    share of the stops that have a charge, and their lift: how many times more
    often they meet than charges would that are written independently.

    FP-growth counts the sets where their stops are, without making candidates. Enough is
    at least ``min_stops`` and at least ``min_share`` of the stops, taken exactly.
    """
    stops = stable(_by_stop(cleaned, F.collect_set("charge").alias("items")).where(F.size("items") > 0))
    n = stops.count()
    enough = max(min_stops, int((Decimal(str(min_share)) * n).to_integral_value(ROUND_CEILING)), 1)
    if n < enough:
        return stops.select(F.col("items").alias("charges"), F.lit(0).cast("long").alias("stops"),
                            F.lit(0.0).alias("share_pct"), F.lit(0.0).alias("lift")).where(F.lit(False))
    # Half a stop less, as the share is multiplied by the number of stops again and rounded up.
    found = stable(FPGrowth(minSupport=(enough - 0.5) / n).fit(stops.select("items")).freqItemsets)
    alone = found.where(F.size("items") == 1).select(F.col("items")[0].alias("charge"), (F.col("freq") / n).alias("share"))
    sets = found.where(F.size("items") > 1).select(F.array_sort("items").alias("charges"), F.col("freq").alias("stops"))
    return (sets.withColumn("charge", F.explode("charges")).join(alone, "charge").groupBy("charges", "stops")
            .agg(F.product("share").alias("chance"))
            .select("charges", "stops", (100 * F.col("stops") / n).alias("share_pct"), (F.col("stops") / n / F.col("chance")).alias("lift")))


def public_stop_counts(cleaned: DataFrame, k: int = 10) -> DataFrame:
    """Stops counted by year, driver, place, month and vehicle, in groups of at
    least ``k``.

    Stops in smaller groups are counted again with fewer columns, level by
    level, and withheld if they stay too few. Each level reads only the counts that
    the one before left over.
    """
    stops = _by_stop(cleaned, *(F.min(c).alias(c) for c in PUBLISHED))
    columns, published = list(PUBLISHED), None
    left = stops.groupBy(*columns).agg(n_rows().alias("stops"))
    for level, given_up in enumerate([None, *GIVEN_UP]):
        if given_up:
            columns.remove(given_up)
            left = left.groupBy(*columns).agg(F.sum("stops").alias("stops"))
        left = stable(left)
        shown = [F.col(c) if c in columns else F.lit(None).cast(stops.schema[c].dataType).alias(c) for c in PUBLISHED]
        groups = left.where(F.col("stops") >= k).select(F.lit(level).alias("level"), *shown, "stops")
        published = groups if published is None else published.union(groups)
        left = left.where(F.col("stops") < k)
    return published


def alcohol_risk_by_time(cleaned: DataFrame, test_year: int = 2025) -> DataFrame:
    """For each sub-agency and hour of the week: the stops before ``test_year``, those
    related to alcohol, and the learned risk that a stop there and then is.

    A logistic regression on sub-agency, weekday, hour and hour at weekends learns
    from the counts of all stops, so its input is as large as the result, whatever
    the number of stops. Every slot counts as one stop more with the overall risk,
    which keeps the risk of rare slots above 0 and below 1.
    """
    stops = _by_stop(cleaned, F.min("sub_agency").alias("sub_agency"), F.min("date_of_stop").alias("date"),
                     _hour(), F.bool_or("alcohol").alias("alcohol"))
    known = stops.dropna().where(F.year("date") < test_year)
    counts = known.groupBy("sub_agency", _slot("date", "hour").alias("slot")).agg(n_rows().alias("stops"), count_true("alcohol").alias("alcohol_stops"))
    counts = stable(counts)
    every = counts.select("sub_agency").distinct().select("sub_agency", F.explode(F.sequence(F.lit(0), F.lit(SLOTS - 1))).alias("slot"))
    slots = stable(every.join(counts, ["sub_agency", "slot"], "left").fillna(0, ["stops", "alcohol_stops"])
                   .select("sub_agency", *_day_and_hour("slot"), "slot", "stops", "alcohol_stops"))
    total, hits = slots.agg(F.sum("stops"), F.sum("alcohol_stops")).first()
    shown = ["sub_agency", "day_of_week", "stop_hour", "stops", "alcohol_stops"]
    if not total:
        return slots.select(*shown, F.lit(0.5).alias("risk"))
    overall = (hits + 0.5) / (total + 1)

    # Nights belong to the day before: Saturday 2:00 is Friday night.
    night = F.floor(F.pmod(F.col("slot") - 6, F.lit(SLOTS)) / 24)
    numbered = slots.withColumns({"day": night, "hour": F.col("stop_hour").cast("int"),
                                  "weekend_hour": F.when(night.isin(4, 5), F.col("stop_hour") + 1).otherwise(0).cast("int")})
    numbered = stable(StringIndexer(inputCol="sub_agency", outputCol="agency").fit(numbered).transform(numbered))
    inputs = ["agency", "day", "hour", "weekend_hour"]
    encoder = OneHotEncoder(inputCols=inputs, outputCols=[f"{c}_is" for c in inputs]).fit(numbered)
    ready = VectorAssembler(inputCols=[f"{c}_is" for c in inputs], outputCol="features").transform(encoder.transform(numbered))
    case = F.explode(F.array(
        F.struct(F.lit(1.0).alias("label"), (F.col("alcohol_stops") + overall).alias("weight")),
        F.struct(F.lit(0.0).alias("label"), (F.col("stops") - F.col("alcohol_stops") + 1 - overall).alias("weight"))))
    cases = ready.select("features", case.alias("c")).select("features", "c.*")
    model = LogisticRegression(weightCol="weight", regParam=1e-4).fit(cases)

    # An input adds the weight of its value; the last value has none. Plain columns need no function objects sent to the tasks.
    log_odds, weights = F.lit(model.intercept), iter(model.coefficients.toArray().tolist())
    for c, size in zip(inputs, encoder.categorySizes, strict=True):
        log_odds += F.get(F.array(*[F.lit(next(weights)) for _ in range(size - 1)], F.lit(0.0)), F.col(c).cast("int"))
    return numbered.select(*shown, (1 / (1 + F.exp(-log_odds))).alias("risk"))
