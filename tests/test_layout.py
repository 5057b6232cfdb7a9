"""The stored table's layout: filters on place, sub-agency or date skip most row groups."""

from __future__ import annotations

from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from patrolbook.functions.curve import interleave
from patrolbook.sources import catalog


def test_interleaved_bits(spark):
    values = [(0, 0, 0, 0), (1, 2, 3, 4), (1023, 65535, 40000, 12345), (None, 7, None, 65535)]
    rows = spark.createDataFrame(values, "a int, b int, c int, d int")
    got = [r[0] for r in rows.select(interleave([F.col(c) for c in "abcd"])).collect()]
    assert got == [int("".join("".join(bits) for bits in zip(*(f"{v or 0:016b}" for v in row))), 2) for row in values]


@pytest.fixture(scope="module")
def row_groups(spark, tmp_path_factory):
    """The sub-agencies, latitudes, longitudes and dates of each row group of a table of
    made-up records, spread evenly."""
    path = str(tmp_path_factory.mktemp("layout") / "violations")
    part = lambda seed, n: F.pmod(F.xxhash64("id", F.lit(seed)), F.lit(n))
    rows = spark.range(60_000).select(
        F.concat(F.lit("District "), part(1, 12)).alias("sub_agency"),
        (39 + part(2, 500) / 1000).cast("decimal(10,7)").alias("latitude"), (-77.3 + part(3, 600) / 1000).cast("decimal(10,7)").alias("longitude"),
        F.date_add(F.lit("2020-01-01").cast("date"), part(4, 366).cast("int")).alias("date_of_stop"), F.lit(2020).cast("smallint").alias("year_of_stop"))
    catalog.write_violations(rows, path, row_group_bytes=1000)
    assert spark.read.parquet(path).count() == 60_000
    found = []
    for file in Path(path).rglob("*.parquet"):
        with pq.ParquetFile(file) as f:
            found += [f.read_row_group(i).to_pandas() for i in range(f.num_row_groups)]
    assert len(found) > 200
    return found


def _reads(groups, keep) -> float:
    return sum(map(keep, groups)) / len(groups)


def test_filters_skip_most_row_groups(row_groups):
    in_range = lambda c, lo, hi: lambda g: g[c].min() <= hi and g[c].max() >= lo
    lat, lon = in_range("latitude", 39.1, 39.12), in_range("longitude", -77.2, -77.18)
    assert _reads(row_groups, lambda g: lat(g) and lon(g)) < 0.25
    assert _reads(row_groups, lambda g: "District 3" in set(g["sub_agency"])) < 0.5
    june = in_range("date_of_stop", date(2020, 6, 3), date(2020, 6, 9))
    assert _reads(row_groups, june) < 0.5
