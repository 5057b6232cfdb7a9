"""Streaming ingest of stop records and CSV export files.

Every job keeps its progress and state in a checkpoint folder and writes
its output so that a replayed micro-batch replaces what the same batch
wrote before; stopping a job at any point and restarting it therefore
neither loses nor repeats a record.

* Exact repeats are dropped across all micro-batches with the streaming
  state store, keyed by the 128-bit fingerprint of the raw record (two
  64-bit hashes of the values and their null mask), 16 bytes of state per
  distinct record. There is no watermark: a record re-exported months
  later must still be recognised, and a late record must still be kept.
* Cleaned rows are written per micro-batch into ``batch_id=N`` (overwrite),
  partitioned by stop year inside; ids hold the batch number, the partition
  (up to 131,072) and the row in it (up to 268 million).
* The daily and sub-agency summaries keep one aggregate row per (date,
  sub-agency) in complete mode, a table bounded by the calendar and the
  number of sub-agencies, and each batch overwrites the published summary.
* CSV export files are deduplicated by file name (one state entry per
  file), parsed, and appended through Spark's file sink, whose commit log
  makes each file's records appear exactly once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from patrolbook.operators import cleaning as C
from patrolbook.operators.aggregates import top_k
from patrolbook.schema import RECORD_COLUMNS
from patrolbook.sources import catalog
from patrolbook.sources.csv_exports import parse_export_files

# Bits of a streamed id below the batch number and below the partition number.
BATCH_SHIFT, PARTITION_SHIFT = 45, 28


def raw_stream(spark: SparkSession, landing: str, schema, files_per_batch: int = 1) -> DataFrame:
    """Raw stop records landing as Parquet files in ``landing``."""
    return (spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch)
            .parquet(landing))


def distinct_records(stream: DataFrame) -> DataFrame:
    """Token-nulled records, each distinct record once across the whole
    stream (state-store deduplication on the record fingerprint)."""
    tokens = C.null_record_tokens(stream)
    mask = C.null_mask(RECORD_COLUMNS)
    keyed = tokens.select(
        "*", F.xxhash64(mask, *RECORD_COLUMNS).alias("_h1"),
        F.xxhash64(F.lit(0x5BD1E995), mask, *reversed(RECORD_COLUMNS)).alias("_h2"))
    return keyed.dropDuplicates(["_h1", "_h2"]).drop("_h1", "_h2")


STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def _run(writer, available_now: bool, spark: SparkSession,
         state_partitions: int | None) -> StreamingQuery:
    """Starts the query with its state in RocksDB, which keeps it on disk
    rather than in executor memory.

    The checkpoint fixes the number of state partitions at the first start:
    ``state_partitions``, or else the session's shuffle partitions. Settings
    changed for the start are restored afterwards."""
    writer = writer.trigger(availableNow=True) if available_now else writer
    wanted = {"spark.sql.streaming.stateStore.providerClass": STATE_STORE}
    if state_partitions:
        wanted["spark.sql.shuffle.partitions"] = str(state_partitions)
    before = {key: spark.conf.get(key, None) for key in wanted}
    for key, value in wanted.items():
        spark.conf.set(key, value)
    try:
        return writer.start()
    finally:
        for key, value in before.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def start_clean_ingest(stream: DataFrame, make_aliases: DataFrame, color_aliases: DataFrame,
                       target: str, checkpoint: str, available_now: bool = True,
                       state_partitions: int | None = None) -> StreamingQuery:
    """Cleans arriving records into the violations table at ``target``."""
    distinct = distinct_records(stream)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        cleaned = C.clean_distinct_records(batch, make_aliases, color_aliases)
        row = F.monotonically_increasing_id()  # the partition, then 33 bits for the row
        with_id = cleaned.withColumn("_row", row).select(
            (F.lit(batch_id << BATCH_SHIFT) + F.shiftleft(F.shiftright("_row", 33), PARTITION_SHIFT)
             + F.col("_row").bitwiseAND(F.lit((1 << 33) - 1))).alias("id"), *cleaned.columns)
        (with_id.write.mode("overwrite").partitionBy("year_of_stop")
         .parquet(f"{target}/batch_id={batch_id}"))

    writer = (distinct.writeStream.foreachBatch(write_batch)
              .option("checkpointLocation", checkpoint).outputMode("append"))
    return _run(writer, available_now, stream.sparkSession, state_partitions)


def read_violations(spark: SparkSession, target: str) -> DataFrame:
    """The streamed violations table, in the cleaned column order."""
    return catalog.read_violations(spark, target)


def _day_agency_counts(stream: DataFrame, make_aliases: DataFrame,
                       color_aliases: DataFrame) -> DataFrame:
    """Streaming aggregate per (date, sub-agency): rows, and per flag the
    true and the known counts (to keep the "null when unknown" rule)."""
    cleaned = C.clean_distinct_records(distinct_records(stream), make_aliases, color_aliases)
    flags = ["accident", "fatal", "personal_injury", "alcohol"]
    return cleaned.groupBy("date_of_stop", "sub_agency").agg(
        F.count(F.lit(1)).alias("n"),
        *[F.count_if(F.col(f)).alias(f"{f}_true") for f in flags],
        *[F.count(F.col(f)).alias(f"{f}_known") for f in flags])


def _flag_total(flag: str) -> F.Column:
    return F.when(F.sum(f"{flag}_known") > 0, F.sum(f"{flag}_true"))


def summary_from_counts(counts: DataFrame) -> DataFrame:
    """The daily summary from per (date, sub-agency) counts."""
    return counts.groupBy("date_of_stop").agg(
        F.sum("n").cast("long").alias("total_violations"),
        _flag_total("accident").cast("long").alias("total_accidents"),
        _flag_total("fatal").cast("long").alias("total_fatalities"),
        _flag_total("personal_injury").cast("long").alias("total_injuries"),
        _flag_total("alcohol").cast("long").alias("alcohol_related"),
        F.count("sub_agency").alias("agencies_active"))


def severity_from_counts(counts: DataFrame, k: int = 15) -> DataFrame:
    """The sub-agency severity table from per (date, sub-agency) counts."""
    g = counts.where(F.col("sub_agency").isNotNull()).groupBy("sub_agency").agg(
        F.sum("n").cast("long").alias("total_stops"),
        _flag_total("accident").cast("long").alias("accidents"),
        _flag_total("fatal").cast("long").alias("fatalities"),
        _flag_total("personal_injury").cast("long").alias("injuries"),
        _flag_total("alcohol").cast("long").alias("alcohol_cases"))
    return top_k(g, "accidents", ["sub_agency"], k)


def _start_summary(stream: DataFrame, make_aliases: DataFrame, color_aliases: DataFrame,
                   target: str, checkpoint: str, publish, available_now: bool,
                   state_partitions: int | None) -> StreamingQuery:
    counts = _day_agency_counts(stream, make_aliases, color_aliases)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        publish(batch).write.mode("overwrite").parquet(target)

    writer = (counts.writeStream.foreachBatch(write_batch).outputMode("complete")
              .option("checkpointLocation", checkpoint))
    return _run(writer, available_now, stream.sparkSession, state_partitions)


def start_daily_summary(stream: DataFrame, make_aliases: DataFrame, color_aliases: DataFrame,
                        target: str, checkpoint: str, available_now: bool = True,
                       state_partitions: int | None = None) -> StreamingQuery:
    """Keeps the per-day summary at ``target`` current."""
    return _start_summary(stream, make_aliases, color_aliases, target, checkpoint,
                          summary_from_counts, available_now, state_partitions)


def start_severity_by_sub_agency(stream: DataFrame, make_aliases: DataFrame,
                                 color_aliases: DataFrame, target: str, checkpoint: str,
                                 k: int = 15, available_now: bool = True,
                                 state_partitions: int | None = None) -> StreamingQuery:
    """Keeps the sub-agency severity table at ``target`` current."""
    return _start_summary(stream, make_aliases, color_aliases, target, checkpoint,
                          lambda b: severity_from_counts(b, k), available_now, state_partitions)


def read_daily_summary(spark: SparkSession, target: str) -> DataFrame:
    return spark.read.parquet(target).orderBy("date_of_stop")


def read_severity(spark: SparkSession, target: str, k: int = 15) -> DataFrame:
    return top_k(spark.read.parquet(target), "accidents", ["sub_agency"], k)


def export_files_stream(spark: SparkSession, landing: str, schema,
                        files_per_batch: int = 1) -> DataFrame:
    """CSV export files (one per row) landing as Parquet in ``landing``."""
    return (spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch)
            .parquet(landing))


def start_export_ingest(stream: DataFrame, target: str, checkpoint: str, available_now: bool = True,
                        state_partitions: int | None = None) -> StreamingQuery:
    """Parses each newly arrived export file once into the raw records
    table at ``target`` (file name plus the 43 record columns)."""
    once = stream.dropDuplicates(["file_name"])
    records = parse_export_files(once)
    writer = (records.writeStream.format("parquet").option("path", target)
              .option("checkpointLocation", checkpoint).outputMode("append"))
    return _run(writer, available_now, stream.sparkSession, state_partitions)


def read_raw_records(spark: SparkSession, target: str) -> DataFrame:
    return spark.read.parquet(target)


