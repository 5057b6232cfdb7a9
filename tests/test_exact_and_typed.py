"""Exact rounding, column types of the stored table and per-stop counts, on
rows made up for the tests."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from patrolbook.functions.numeric import mean_rounded, pct
from patrolbook.operators import queries as Q
from patrolbook.plans import analytics, jobs
from patrolbook.schema import CLEANED_SCHEMA
from patrolbook.sources.csv_exports import parse_export_files


def test_rounding_is_exact_for_large_groups(spark):
    one = spark.range(1)
    assert one.select(pct(F.lit(666701), F.lit(2000003))).first()[0] == 33.33
    assert one.select(mean_rounded(F.lit(1500004), F.lit(300001))).first()[0] == 0.0
    assert one.select(pct(F.lit(1), F.lit(8), 2)).first()[0] == 12.5


def test_stored_table_has_the_declared_types(spark, sf0001):
    table = jobs.clean_stop_records(spark, sf0001)
    assert table.dtypes == [(f.name, f.dataType.simpleString()) for f in CLEANED_SCHEMA.fields]


def test_every_load_appends_again(spark, sf0001):
    first = jobs.load_violations_table(spark, sf0001).first()
    second = jobs.load_violations_table(spark, sf0001).first()
    assert first["verified"] and second["verified"]
    assert second["rows_before"] == first["rows_after"] > 0


def test_headers_that_normalise_alike_fail_any_query(spark):
    files = spark.createDataFrame([("a.csv", "Color,color \n1,2\n")], "file_name string, content string")
    with pytest.raises(Exception, match="normalise alike"):
        parse_export_files(files).count()


def test_stops_are_counted_once(spark, odd):
    rows = analytics.cleaned(spark, odd)
    stops = {r["seq_id"]: r for r in Q.stop_level_summary(rows).collect()}
    expected: dict[str, list] = {}
    for r in rows.collect():
        if r["seq_id"] is not None:
            expected.setdefault(r["seq_id"], []).append(r)

    def any_of(records, column):
        known = [r[column] for r in records if r[column] is not None]
        return any(known) if known else None
    assert {k: (v["charges"], v["accident"], v["injury"], v["fatality"]) for k, v in stops.items()} == {
        k: (len(v), any_of(v, "accident"), any_of(v, "personal_injury"), any_of(v, "fatal")) for k, v in expected.items()}
    rates = Q.search_hit_rates(rows).collect()
    assert sum(r["stops"] for r in rates) == len(expected)
    assert all(r["hits"] <= r["searches"] <= r["stops"] for r in rates)


def test_changed_input_gives_new_results(spark, sf0001, tmp_path):
    for name in ("stop_records", "make_aliases", "color_aliases"):
        spark.read.parquet(f"{sf0001}/{name}.parquet").write.parquet(f"{tmp_path}/{name}.parquet")
    before = analytics.total_count(spark, str(tmp_path)).first()[0]
    one = spark.read.parquet(f"{sf0001}/stop_records.parquet").limit(1).withColumn("seqid", F.lit("made-up-stop"))
    one.write.mode("append").parquet(f"{tmp_path}/stop_records.parquet")
    assert analytics.total_count(spark, str(tmp_path)).first()[0] == before + 1
