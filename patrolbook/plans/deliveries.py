"""Loading monthly deliveries one after another into the violations table.

A load reads the new delivery and what the loads before it left for it, not
their records:

* ``record_keys``: a 128-bit key of every loaded record with the month of its
  stop. Equal records have equal months, so only keys of months that the new
  delivery holds are read, and Parquet skips the others, which lie in order.
* ``daily_counts``: each load's counts per stop date with the sub-agencies seen,
  so that the daily summary can be brought up to date without earlier records.

Both tables have a partition per load, published before the load's records. A
load counts once its records are published; what a failed run left is replaced.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from patrolbook.functions import when as W
from patrolbook.functions.numeric import hits, n_rows
from patrolbook.operators import cleaning as C
from patrolbook.session import landed, scratch_path, stable
from patrolbook.sources import catalog
from patrolbook.sources import tables as T

KEYS, DAYS = "record_keys", "daily_counts"
KEY_COLUMNS = "key_a bigint, key_b bigint, month int"
DAY_COLUMNS = ("exported_at timestamp, date_of_stop date, total_violations bigint, total_accidents bigint, "
               "total_fatalities bigint, total_injuries bigint, alcohol_related bigint, agencies array<string>")
COUNTS = {"total_accidents": "accident", "total_fatalities": "fatal", "total_injuries": "personal_injury", "alcohol_related": "alcohol"}


def _key() -> list[Column]:
    """The record's key and the month of its stop, 0 where the date is none."""
    mask, date = C.null_mask(C.RECORD_COLUMNS), W.parse_date_any_year("date_of_stop")
    return [F.xxhash64(mask, *C.RECORD_COLUMNS).alias("key_a"), F.xxhash64(F.lit(1), mask, *reversed(C.RECORD_COLUMNS)).alias("key_b"),
            F.coalesce(12 * F.year(date) + F.month(date), F.lit(0)).alias("month")]


def _first_delivered(held: DataFrame) -> DataFrame:
    """``held`` without the records that an earlier delivery has too. Only keys are
    exchanged to find these, which are few."""
    key = ["key_a", "key_b", "month"]
    again = stable(held.groupBy(*key).agg(F.min("delivery").alias("_first"), F.count(F.lit(1)).alias("_n")).where("_n > 1").drop("_n"))
    if again.count() <= C.MAX_REPEATED:
        again = F.broadcast(again)
    return held.join(again, key, "left").where(F.col("_first").isNull() | (F.col("delivery") == F.col("_first"))).drop("_first", "copies")


def _loaded_before(records: DataFrame, keys: DataFrame) -> DataFrame:
    """``records`` without those whose key is among ``keys``."""
    months = [r[0] for r in records.select("month").distinct().collect()]  # as many as the calendar has
    return records.join(keys.where(F.col("month").isin(months)), ["key_a", "key_b", "month"], "left_anti")


def load_deliveries(raw: DataFrame, make_aliases: DataFrame, color_aliases: DataFrame,
                    database: str, location: str | None = None) -> DataFrame:
    """Loads the deliveries (source files) in ``raw`` that the violations table
    doesn't hold yet, in order of export, each with the records that no delivery
    before it held. Returns one row per delivery loaded: what it brought.

    All new deliveries are cleaned together. Each becomes a partition named
    after it, so the table itself tells which ones are loaded, a failed run
    leaves no part of one, and loading again adds nothing. ``raw`` needs to hold
    the new deliveries only. Records are told apart by 128-bit keys.
    """
    spark = raw.sparkSession
    name = catalog.create_table(spark, database, location=location)
    keys = catalog.create_table(spark, database, KEYS, columns=KEY_COLUMNS)
    days = catalog.create_table(spark, database, DAYS, columns=DAY_COLUMNS)
    loaded = sorted(catalog.loads_of(spark, name))
    new = raw.where(~F.col("source_file").isin(loaded))
    # One entry per monthly file.
    files = sorted((r["exported_at"], r["source_file"]) for r in
                   new.groupBy("source_file").agg(F.min("exported_at").alias("exported_at")).collect())
    order = spark.createDataFrame([(f, at, i) for i, (at, f) in enumerate(files)], "source_file string, exported_at timestamp, delivery int")
    records = C.null_record_tokens(new, keep=["source_file"]).join(F.broadcast(order), "source_file")
    held = landed(C.drop_exact_repeats(records, [*C.RECORD_COLUMNS, "delivery"], copies="copies").select("*", *_key()), "held")
    first = _first_delivered(held)
    if loaded:
        first = landed(_loaded_before(first, spark.table(keys).where(F.col(catalog.LOAD).isin(loaded))), "new")

    path = f"{catalog.database_location(spark, database)}/loads/{uuid.uuid4().hex}"
    cleaned = C.clean_distinct_records(first, make_aliases, color_aliases, keep=["delivery"])
    before, top = spark.table(name).agg(F.count(F.lit(1)), F.max("id")).first()
    rows = C.with_row_id(cleaned.hint("rebalance", "delivery"))
    rows = rows.withColumn("id", F.col("id") + F.lit(0 if top is None else top + 1))
    rows.sortWithinPartitions("delivery").write.partitionBy("delivery").parquet(f"{path}/records")
    (first.select("key_a", "key_b", "month", "delivery").hint("rebalance", "delivery").sortWithinPartitions("delivery", "month", "key_a")
     .write.partitionBy("delivery").parquet(f"{path}/keys"))
    counted = (spark.read.schema(rows.schema).parquet(f"{path}/records").join(order, "delivery").groupBy("delivery", "exported_at", "date_of_stop")
               .agg(n_rows().alias("total_violations"), *[hits(c).cast("long").alias(k) for k, c in COUNTS.items()],
                    F.collect_set("sub_agency").alias("agencies")))
    counted.repartition("delivery").write.partitionBy("delivery").parquet(f"{path}/days")
    for table, part in ((keys, "keys"), (days, "days"), (name, "records")):
        catalog.publish(spark, table, {f: f"{path}/{part}/delivery={i}" for i, (_, f) in enumerate(files)})

    brought = held.groupBy("delivery").agg(F.sum("copies").alias("rows_read"), F.count(F.lit(1)).alias("records"))
    added = first.groupBy("delivery").agg(F.count(F.lit(1)).alias("added"))
    so_far = Window.orderBy("delivery").rowsBetween(Window.unboundedPreceding, 0)
    rows_added = F.coalesce("added", F.lit(0).cast("long"))
    return brought.join(added, "delivery", "left").join(order, "delivery").select(
        "source_file", "rows_read", (F.col("rows_read") - F.col("records")).alias("repeated"),
        (F.col("records") - rows_added).alias("already_loaded"), rows_added.alias("rows_added"),
        (F.sum(rows_added).over(so_far) + F.lit(before)).alias("table_rows"))


def summary_after_each_load(spark: SparkSession, database: str) -> DataFrame:
    """The daily summary as it stood after each load, for the dates that the load
    changed. Reads the loads' daily counts, not their records."""
    loaded = sorted(catalog.loads_of(spark, f"`{database}`.`{catalog.TABLE}`"))
    counts = spark.table(f"`{database}`.`{DAYS}`").where(F.col(catalog.LOAD).isin(loaded))
    so_far = Window.partitionBy("date_of_stop").orderBy("exported_at", catalog.LOAD).rowsBetween(Window.unboundedPreceding, 0)
    seen = F.array_distinct(F.flatten(F.collect_list("agencies").over(so_far)))
    return counts.select(F.col(catalog.LOAD).alias("source_file"), "exported_at", "date_of_stop",
                         *[F.sum(c).over(so_far).alias(c) for c in ["total_violations", *COUNTS]],
                         F.size(seen).cast("long").alias("agencies_active"))


def current_daily_summary(spark: SparkSession, database: str) -> DataFrame:
    """The daily summary of all loaded records, from the loads' daily counts."""
    latest = Window.partitionBy("date_of_stop").orderBy(F.desc("exported_at"), F.desc("source_file"))
    return (summary_after_each_load(spark, database).withColumn("n", F.row_number().over(latest))
            .where("n = 1").drop("n", "source_file", "exported_at"))


def _load_all(spark: SparkSession, folder: str) -> tuple[DataFrame, str]:
    """Loads every delivery of the folder into a new database."""
    run = scratch_path(spark, "deliveries")
    database = run.rsplit("/", 1)[1].replace("-", "_")
    return load_deliveries(T.stop_records(spark, folder), T.make_aliases(spark, folder), T.color_aliases(spark, folder), database, run), database


def load_monthly_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    """What each delivery of the folder brings to a new violations table."""
    return _load_all(spark, folder)[0]


def daily_summary_by_delivery(spark: SparkSession, folder: str) -> DataFrame:
    """The dates that each delivery of the folder changes, with the daily summary
    as it then stands."""
    return summary_after_each_load(spark, _load_all(spark, folder)[1]).drop("exported_at")
