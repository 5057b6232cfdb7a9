"""Cleaned records as CSV: writing them and reading them back typed.

The writer keeps outer spaces (Spark's CSV writer trims them by default)
and quotes fields holding separators, quotes or line breaks; the reader
takes every cell as text (multi-line aware) and restores the cleaned types
with ``try_`` casts, so a bad cell becomes null instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from patrolbook.schema import CLEANED_SCHEMA

CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
}


def write_csv(df: DataFrame, path: str, columns: list[str] | None = None, compression: str = "none") -> None:
    """Writes ``df`` (or the chosen columns) as UTF-8 CSV with a header,
    replacing what is at ``path``. ``read_csv`` also reads compressed files."""
    out = df.select(*columns) if columns else df
    out.write.mode("overwrite").options(**CSV_OPTIONS).csv(path, compression=compression)


def _typed(c: str, dtype: T.DataType) -> Column:
    x = F.col(c)
    if isinstance(dtype, T.BooleanType):
        return (F.when(x.isin("true", "1"), F.lit(True))
                .when(x.isin("false", "0"), F.lit(False)))
    if isinstance(dtype, T.DateType):
        return F.try_to_date(x, "yyyy-MM-dd")
    if isinstance(dtype, T.StringType):
        return x
    return x.try_cast(dtype)


def read_csv(spark: SparkSession, path: str,
             schema: T.StructType = CLEANED_SCHEMA) -> DataFrame:
    """Reads CSV written by ``write_csv`` back into ``schema``'s types.

    Cells are read as text (no type inference), empty cells are null, and
    each column is converted by name, so the file's column order does not
    matter; columns the file lacks are null.
    """
    raw = (spark.read.options(**CSV_OPTIONS).option("multiLine", "true")
           .option("inferSchema", "false").csv(path))
    present = set(raw.columns)
    return raw.select(*[
        (_typed(f.name, f.dataType) if f.name in present
         else F.lit(None).cast(f.dataType)).alias(f.name)
        for f in schema.fields])
