"""Reading the stored input tables of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

STOP_RECORDS = "stop_records"
EXPORT_FILES = "export_files"
FILTER_SETS = "filter_sets"
MAKE_ALIASES = "make_aliases"
COLOR_ALIASES = "color_aliases"
PATROL_SHIFTS = "patrol_shifts"
STOP_UNITS = "stop_units"


def path_of(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The Parquet table ``name`` stored in ``folder``."""
    return spark.read.parquet(path_of(folder, name))


def stop_records(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, STOP_RECORDS)


def make_aliases(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, MAKE_ALIASES)


def color_aliases(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, COLOR_ALIASES)


def filter_sets(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, FILTER_SETS)


def export_files(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, EXPORT_FILES)


def patrol_shifts(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, PATROL_SHIFTS)


def stop_units(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, STOP_UNITS)
