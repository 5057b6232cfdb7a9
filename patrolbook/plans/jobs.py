"""Pipeline jobs over a data folder: parse exports, clean and store the
violations table, load it into a catalog, encode it for a database, and
round-trip it through CSV.

Jobs that write take their output location from the caller; the
folder-level variants used for checks write below the session's shared
checkpoint folder (``spark.checkpoint.dir``), a new subfolder per run.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from patrolbook.operators import cleaning as C
from patrolbook.operators import filters as FL
from patrolbook.operators.profiling import null_profile
from patrolbook.schema import EXPLORER_COLUMNS
from patrolbook.session import landed, scratch_path
from patrolbook.sources import catalog, cleaned_csv, jdbc
from patrolbook.sources import tables as T
from patrolbook.sources.csv_exports import parse_export_files, read_csv_folder


LOG = logging.getLogger(__name__)

# Catalog database of the loaded table.
DATABASE = "traffic"


def read_stop_exports(spark: SparkSession, folder: str) -> DataFrame:
    """Raw records of every CSV export file in the folder."""
    return parse_export_files(T.export_files(spark, folder))


def clean_job(raw: DataFrame, make_aliases: DataFrame, color_aliases: DataFrame,
              target: str) -> dict:
    """Cleans raw records into the violations table at ``target``
    (overwritten, partitioned by stop year) and reports the rows read, the
    repeats dropped and the null profile of the stored table."""
    tokens = C.null_record_tokens(raw)
    distinct = C.drop_exact_repeats(tokens, copies="_copies")
    seen = Observation()
    distinct = distinct.observe(seen, F.sum("_copies").alias("raw"), F.count(F.lit(1)).alias("kept"))
    cleaned = C.clean_distinct_records(distinct.drop("_copies"), make_aliases, color_aliases)
    catalog.write_violations(cleaned, target, with_id=True)
    stored = catalog.read_violations(raw.sparkSession, target)
    row = seen.get
    report = {"rows_read": int(row["raw"] or 0), "rows_kept": int(row["kept"]),
              "duplicates_dropped": int((row["raw"] or 0) - row["kept"]),
              "null_profile": [tuple(r) for r in null_profile(stored).collect()]}
    LOG.info("cleaned into %s: %s", target, report)
    return {**report, "table": stored}


def clean_stop_records(spark: SparkSession, folder: str) -> DataFrame:
    """Builds the violations table from the folder's raw records, stores
    it, and returns the stored table (whose ids are then fixed)."""
    target = scratch_path(spark, "violations")
    report = clean_job(T.stop_records(spark, folder), T.make_aliases(spark, folder),
                       T.color_aliases(spark, folder), target)
    return report["table"].select(*[c for c in C.CLEANED_COLUMNS])


def ingest_csv_exports(spark: SparkSession, folder: str) -> DataFrame:
    """End to end from the CSV export files: parse, clean, deduplicate and
    store the violations table; returns the stored table."""
    raw = landed(read_stop_exports(spark, folder).drop("file_name"), "parsed")
    target = scratch_path(spark, "violations")
    report = clean_job(raw, T.make_aliases(spark, folder), T.color_aliases(spark, folder),
                       target)
    return report["table"].select(*[c for c in C.CLEANED_COLUMNS])


def preprocess_csv_folder(spark: SparkSession, csv_path: str, make_aliases: DataFrame,
                          color_aliases: DataFrame, target: str) -> dict:
    """From a folder of raw CSV files to the cleaned dataset at ``target``,
    which is replaced. Returns the report of ``clean_job``."""
    raw = landed(read_csv_folder(spark, csv_path).drop("file_name"), "parsed")
    return clean_job(raw, make_aliases, color_aliases, target)


def load_violations_table(spark: SparkSession, folder: str) -> DataFrame:
    """Creates a catalog database and table (if missing), appends the
    cleaned records and verifies the load by row counts. Every run appends
    again. The records are cleaned and stored first, so a failure there adds
    nothing to the table."""
    report = catalog.load(spark, clean_stop_records(spark, folder), DATABASE,
                          location=scratch_path(spark, "warehouse"))
    return catalog.report_frame(spark, report)


def encode_for_jdbc(spark: SparkSession, folder: str) -> DataFrame:
    """The stored violations table in the database encoding, with its ids."""
    return jdbc.encode_for_jdbc(clean_stop_records(spark, folder))


def read_cleaned_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Writes the cleaned records as compressed CSV and reads them back typed."""
    cleaned = C.clean_stop_records(T.stop_records(spark, folder), T.make_aliases(spark, folder),
                                   T.color_aliases(spark, folder))
    path = scratch_path(spark, "cleaned-csv")
    cleaned_csv.write_csv(cleaned, path, compression="gzip")
    return cleaned_csv.read_csv(spark, path)


def export_filtered_csv(spark: SparkSession, folder: str, filter_id: int | None = None) -> DataFrame:
    """Writes the records matching one saved filter (the smallest id when
    none is given) with the explorer's columns as one CSV file set, and
    returns the rows written, read back from the file."""
    sets = T.filter_sets(spark, folder)
    if filter_id is None:
        filter_id = sets.agg(F.min("filter_id")).first()[0]
    rows = sets.where(F.col("filter_id") == F.lit(filter_id)).limit(1).collect()
    cleaned = C.clean_records(T.stop_records(spark, folder), T.make_aliases(spark, folder),
                              T.color_aliases(spark, folder))
    if rows:
        matched = FL.apply_filters(cleaned, FL.Filters.from_row(rows[0]))
    else:
        matched = cleaned.where(F.lit(False))
    path = scratch_path(spark, "export")
    cleaned_csv.write_csv(matched, path, EXPLORER_COLUMNS)
    schema = C.cleaned_schema_for(EXPLORER_COLUMNS)
    return cleaned_csv.read_csv(spark, path, schema)
