"""The ``violations`` table: writing it, creating it in a catalog,
appending to it and verifying a load.

The catalog table has one partition per load. A load's files are written
first, outside the table, and the partition that names them is added in one
catalog step, so a run that fails at any point adds nothing.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from patrolbook.functions.curve import place_and_day
from patrolbook.operators.cleaning import cleaned_name, with_row_id
from patrolbook.schema import CLEANED_SCHEMA

TABLE = "violations"
# The partition column of the catalog table.
LOAD = "load_id"

# Upper bound on rows per output file, so files stay a manageable size.
MAX_ROWS_PER_FILE = 5_000_000
# Size of the row groups that a reader can skip: small enough that each covers a
# small part of the map, large enough for long reads.
ROW_GROUP_BYTES = 32 * 1024 * 1024
# Bits of the curve within a stretch; a county's records of a year vary in some 40.
STRETCH_BITS = 34


def write_violations(cleaned: DataFrame, path: str, with_id: bool = False, row_group_bytes: int = ROW_GROUP_BYTES) -> None:
    """Writes the cleaned table as Parquet partitioned by stop year,
    replacing what is at ``path``.

    Within a year, rows follow a curve over sub-agency, position and date: they are
    brought together by stretches of the curve and sorted along it, so each row group
    holds few sub-agencies, a small area and a short time. Parquet's statistics and
    dictionaries then let a filter on any of these skip most row groups. Spark splits
    large stretches over several tasks and joins small ones. Ids, if
    wanted, are given by the task that writes the rows, so they stay unique
    when a lost task runs again. The whole dataset is replaced, also the years that
    the new rows lack, whatever the session says about overwriting partitions.
    """
    rows = cleaned.withColumn("stretch", F.shiftright(place_and_day(), STRETCH_BITS)).hint("rebalance", "year_of_stop", "stretch").drop("stretch")
    if with_id:
        rows = with_row_id(rows)
    (rows.sortWithinPartitions("year_of_stop", place_and_day())
     .write.mode("overwrite").option("partitionOverwriteMode", "static")
     .option("parquet.block.size", row_group_bytes).option("maxRecordsPerFile", MAX_ROWS_PER_FILE)
     .partitionBy("year_of_stop").parquet(path))


def write_unsorted(cleaned: DataFrame, path: str) -> None:
    """Writes cleaned records as Parquet at ``path``, each by the task that made it: for
    a table that is read as a whole and not kept, whose rows needn't be exchanged first."""
    cleaned.write.option("parquet.block.size", ROW_GROUP_BYTES).option("maxRecordsPerFile", MAX_ROWS_PER_FILE).parquet(path)


def read_violations(spark: SparkSession, path: str, with_id: bool = True) -> DataFrame:
    """The table written by ``write_violations`` or ``write_unsorted``, typed and in column
    order (the partition column is typed by the schema, not inferred)."""
    fields = [f for f in CLEANED_SCHEMA.fields if with_id or f.name != "id"]
    schema = T.StructType(fields)
    return spark.read.schema(schema).parquet(path).select(*[f.name for f in fields])


def _ddl_columns() -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in CLEANED_SCHEMA.fields)


def create_table(spark: SparkSession, database: str, table: str = TABLE,
                 location: str | None = None, columns: str | None = None) -> str:
    """Creates the database and the typed table, partitioned by load, if they
    do not exist; returns the qualified table name. The columns are those of the
    violations table unless given."""
    where = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`{where}")
    name = f"`{database}`.`{table}`"
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({columns or _ddl_columns()}, {LOAD} string) "
              f"USING parquet PARTITIONED BY ({LOAD})")
    return name


def _literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def publish(spark: SparkSession, table: str, loads: dict[str, str]) -> None:
    """Adds loads to the table: their names and the folders of their files. A load
    that the table has already gets the new folder; the old one stays on disk."""
    known = loads_of(spark, table) & set(loads) if loads else set()
    for name in known:
        spark.sql(f"ALTER TABLE {table} PARTITION ({LOAD}={_literal(name)}) SET LOCATION {_literal(loads[name])}")
    parts = [f"PARTITION ({LOAD}={_literal(name)}) LOCATION {_literal(path)}" for name, path in loads.items() if name not in known]
    if parts:
        spark.sql(f"ALTER TABLE {table} ADD {' '.join(parts)}")
    if loads:
        spark.catalog.refreshTable(table)


def loads_of(spark: SparkSession, table: str) -> set[str]:
    """The names of the loads that the table holds, one per load."""
    rows = spark.sql(f"SHOW PARTITIONS {table}").collect()
    return {unquote(r[0].removeprefix(f"{LOAD}=")) for r in rows}


def database_location(spark: SparkSession, database: str) -> str:
    return spark.catalog.getDatabase(database).locationUri.rstrip("/")


def conform(rows: DataFrame) -> DataFrame:
    """``rows`` with the columns of the violations table, in its order and types.

    Columns are found by their name there or by the raw name they come from, in any
    case. Absent ones are null and others are dropped; if both names are there, the
    table's own counts.
    """
    found = {cleaned_name(c.lower()): c for c in rows.columns} | {c.lower(): c for c in rows.columns if cleaned_name(c.lower()) == c.lower()}
    return rows.select(*[(F.col(f"`{found[f.name]}`") if f.name in found else F.lit(None)).cast(f.dataType).alias(f.name)
                         for f in CLEANED_SCHEMA.fields])


@dataclass(frozen=True)
class LoadReport:
    source_rows: int
    rows_before: int
    rows_added: int
    rows_after: int

    @property
    def verified(self) -> bool:
        return self.rows_added == self.source_rows


def load(spark: SparkSession, cleaned: DataFrame, database: str,
         table: str = TABLE, location: str | None = None) -> LoadReport:
    """Creates the table if missing, appends the cleaned rows (see ``conform`` for
    their columns) and reports source and target row counts. As with any append, running it twice
    adds the rows twice."""
    name = create_table(spark, database, table, location)
    before = spark.table(name).count()
    load_id = uuid.uuid4().hex
    path = f"{database_location(spark, database)}/loads/{load_id}"
    written = Observation()
    (conform(cleaned)
     .observe(written, F.count(F.lit(1)).alias("n")).write.parquet(path))
    publish(spark, name, {load_id: path})
    after = spark.table(name).count()
    return LoadReport(written.get["n"], before, after - before, after)


def report_frame(spark: SparkSession, report: LoadReport) -> DataFrame:
    return spark.createDataFrame(
        [(report.source_rows, report.rows_before, report.rows_added, report.rows_after,
          report.verified)],
        "source_rows bigint, rows_before bigint, rows_added bigint, rows_after bigint, "
        "verified boolean")
