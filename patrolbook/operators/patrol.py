"""Patrol work and road safety: unit workload, measured speeds and vehicles
stopped again.

A stop has one row per charge, so whatever counts stops first brings the
records of a stop together by its identifier.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from patrolbook.functions.numeric import n_rows

# The posted limit and, after it, the measured speed in a charge's wording.
CLOCKED = r"(?is)speed limit of ([0-9]{1,3}) mph.*?clocked at ([0-9]{1,3}) mph"
# What tells one vehicle from another; plates are not recorded.
VEHICLE = ["make", "model", "color", "state"]


def speeding_by_location(cleaned: DataFrame, percent: int = 85) -> DataFrame:
    """Per location and posted limit: speeding records, the ``percent``-th
    percentile and the maximum of the measured speeds, and the mean excess.

    Speeds have at most three digits, so counting them first leaves at most a
    thousand rows per location and limit, however many records there are.
    """
    def number(group: int):
        return F.regexp_extract("description", CLOCKED, group).cast("int")

    clocked = (cleaned.where(F.regexp_like("description", F.lit(CLOCKED)))
               .select("location", number(1).alias("speed_limit"), number(2).alias("speed")))
    counts = clocked.groupBy("location", "speed_limit", "speed").agg(n_rows().alias("n"))
    group = Window.partitionBy("location", "speed_limit")
    up_to = F.sum("n").over(group.orderBy("speed"))
    reached = up_to * 100 >= F.sum("n").over(group) * percent
    return (counts.withColumn("reached", reached).groupBy("location", "speed_limit").agg(
        F.sum("n").alias("records"),
        F.min(F.when(F.col("reached"), F.col("speed"))).alias(f"p{percent}_speed"),
        F.max("speed").alias("max_speed"),
        (F.sum((F.col("speed") - F.col("speed_limit")) * F.col("n")) / F.sum("n")).alias("mean_over")))


def repeat_vehicle_stops(cleaned: DataFrame, days: int = 30) -> DataFrame:
    """Per location: stops of vehicles whose previous stop, anywhere, was at
    most ``days`` days earlier, and the number of those vehicles.

    Of a vehicle's stops on one day only the first can lie further than that
    from the stop before it. So stops are counted by day and place, and only
    one row per vehicle and day is put in order: a common model's row of stops
    is as long as the calendar, not as its stops.
    """
    known = [F.col(c).isNotNull() for c in [*VEHICLE, "date_of_stop"]]
    stops = (cleaned.where(F.col("seq_id").isNotNull()).groupBy("seq_id")
             .agg(*[F.min(c).alias(c) for c in [*VEHICLE, "date_of_stop", "time_of_stop", "location"]]))
    for condition in known:
        stops = stops.where(condition)
    order = F.struct(F.col("time_of_stop").isNull().alias("untimed"), "time_of_stop", "seq_id", "location")
    placed = (stops.groupBy(*VEHICLE, "date_of_stop", "location")
              .agg(n_rows().alias("n"), F.min(order).alias("first")))
    daily = placed.groupBy(*VEHICLE, "date_of_stop").agg(F.min("first").alias("first"))
    before = F.lag("date_of_stop").over(Window.partitionBy(*VEHICLE).orderBy("date_of_stop"))
    fresh = (daily.withColumn("before", before)
             .where(F.col("before").isNull() | (F.datediff("date_of_stop", "before") > days))
             .select(*VEHICLE, F.col("first.location").alias("location"), F.lit(-1).cast("long").alias("n")))
    repeats = (placed.select(*VEHICLE, "location", "n").union(fresh)
               .groupBy(*VEHICLE, "location").agg(F.sum("n").alias("n")).where(F.col("n") > 0))
    return repeats.groupBy("location").agg(n_rows().alias("vehicles"), F.sum("n").alias("repeat_stops"))


def patrol_unit_workload(cleaned: DataFrame, shifts: DataFrame, stop_units: DataFrame) -> DataFrame:
    """Per patrol unit: shifts, hours on duty, stops attended, charges written
    and stops per hour.

    A shift that was not closed, or ended before it began, has an unknown
    length: it adds no hours, and its stops don't enter the rate. A stop
    attended by several units counts for each.
    """
    seconds = F.expr("CAST(CAST(ended_at - started_at AS INTERVAL SECOND) AS DECIMAL(18, 6))")
    timed = F.coalesce(F.col("ended_at") > F.col("started_at"), F.lit(False))
    duty = shifts.select("shift_id", "unit_id", timed.alias("timed"), F.when(timed, seconds).alias("seconds"))
    units = duty.groupBy("unit_id").agg(
        n_rows().alias("shifts"),
        (F.coalesce(F.sum("seconds"), F.lit(0)).cast("double") / 3600).alias("duty_hours"))
    attended = (stop_units.select("seqid", "shift_id").join(duty, "shift_id")
                .groupBy("unit_id", "seqid").agg(F.bool_or("timed").alias("timed")))
    charges = (cleaned.where(F.col("seq_id").isNotNull())
               .groupBy(F.col("seq_id").alias("seqid")).agg(n_rows().alias("charges")))
    work = attended.join(charges, "seqid", "left").groupBy("unit_id").agg(
        n_rows().alias("stops"), F.sum("charges").alias("charges"), F.count_if("timed").alias("timed_stops"))

    def known(c: str):
        return F.coalesce(F.col(c), F.lit(0)).cast("long")

    return units.join(work, "unit_id", "left").select(
        "unit_id", "shifts", "duty_hours", known("stops").alias("stops"), known("charges").alias("charges"),
        F.when(F.col("duty_hours") > 0, known("timed_stops") / F.col("duty_hours")).alias("stops_per_hour"))
