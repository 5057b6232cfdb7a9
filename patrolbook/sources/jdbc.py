"""The database encoding of the cleaned records and the JDBC sink.

Databases without a boolean type store flags as 1/0 integers and clock
times as ``HH:mm:ss`` text; ``encode_for_jdbc`` produces that encoding and
``write_jdbc`` appends it in parallel batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from patrolbook.functions.values import flag_to_int
from patrolbook.schema import FLAG_COLUMNS

# The first ``dd:dd:dd`` in a time value.
_TIME = r"([0-9]{2}:[0-9]{2}:[0-9]{2})"


def encode_for_jdbc(cleaned: DataFrame) -> DataFrame:
    """Flags as tinyint 1/0/null; time as its first ``dd:dd:dd`` or null;
    not-a-number values in floating columns as null. Other columns and
    their order are unchanged (``id`` is kept to match rows back)."""
    out = []
    for f in cleaned.schema.fields:
        c = F.col(f.name)
        if f.name in FLAG_COLUMNS:
            out.append(flag_to_int(c).alias(f.name))
        elif f.name == "time_of_stop":
            t = F.regexp_extract(c, _TIME, 1)
            out.append(F.when(t != "", t).alias(f.name))
        elif isinstance(f.dataType, (T.DoubleType, T.FloatType)):
            out.append(F.when(~F.isnan(c), c).alias(f.name))
        else:
            out.append(c)
    return cleaned.select(*out)


def decode_flags(encoded: DataFrame) -> DataFrame:
    """The inverse of the flag encoding: 1 -> true, 0 -> false."""
    return encoded.select(*[
        (F.col(c).cast("boolean").alias(c) if c in FLAG_COLUMNS else F.col(c))
        for c in encoded.columns])


def write_jdbc(df: DataFrame, url: str, table: str, properties: dict[str, str] | None = None,
               batch_size: int = 10_000, partitions: int | None = None) -> None:
    """Appends the rows to a database table over JDBC.

    Each task inserts its partition in batches of ``batch_size`` rows;
    ``partitions`` caps the number of concurrent connections. A failed task
    fails the job (Spark retries it), rather than skipping a batch.
    """
    out = df.coalesce(partitions) if partitions else df
    (out.write.mode("append").option("batchsize", str(batch_size))
     .jdbc(url, table, properties=properties or {}))
