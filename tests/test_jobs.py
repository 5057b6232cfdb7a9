"""Sinks and pipeline jobs: round trips, load verification, encoding laws
and agreement between the raw-table and CSV-export ingest paths."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from patrolbook.operators import cleaning as C
from patrolbook.operators import filters as FL
from patrolbook.operators.queries import daily_summary
from patrolbook.plans import analytics, deliveries, jobs
from patrolbook.schema import CLEANED_COLUMNS, EXPLORER_COLUMNS, FLAG_COLUMNS
from patrolbook.sources import catalog, cleaned_csv, jdbc
from patrolbook.sources import tables as T
from tests.compare import assert_same_multiset, normalise, spark_rows


def _cleaned_with_id(spark, folder):
    return C.clean_stop_records(T.stop_records(spark, folder), T.make_aliases(spark, folder),
                                T.color_aliases(spark, folder))


def test_clean_stop_records_has_unique_ids_and_distinct_count(spark, sf001):
    table = jobs.clean_stop_records(spark, sf001)
    assert table.columns == CLEANED_COLUMNS
    n = table.count()
    assert table.select("id").distinct().count() == n
    raw = C.null_record_tokens(T.stop_records(spark, sf001))
    assert n == raw.distinct().count()
    assert_same_multiset(spark_rows(table.drop("id")), spark_rows(analytics.cleaned(spark, sf001)),
                         "stored table")


def test_cleaning_ignores_partitioning(spark, odd):
    raw = T.stop_records(spark, odd)
    a = C.clean_records(raw, T.make_aliases(spark, odd), T.color_aliases(spark, odd))
    b = C.clean_records(raw.repartition(7, "color").sortWithinPartitions("seqid"),
                        T.make_aliases(spark, odd), T.color_aliases(spark, odd))
    assert_same_multiset(spark_rows(a), spark_rows(b), "repartitioned")


def test_cleaned_csv_round_trip(spark, sf001):
    table = _cleaned_with_id(spark, sf001)
    back = jobs.read_cleaned_csv(spark, sf001)
    assert back.schema == C.cleaned_schema_for(CLEANED_COLUMNS)
    assert_same_multiset(spark_rows(back.drop("id")), spark_rows(table.drop("id")), "csv")


def test_csv_keeps_awkward_text(spark):
    # Made-up values for the test: separators, quotes, a line break and
    # outer spaces inside text fields.
    rows = [(1, ' a, "b"\nc ', "  padded  "), (2, None, "")]
    df = spark.createDataFrame(rows, "id bigint, description string, location string")
    path = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/out"
    cleaned_csv.write_csv(df, path)
    back = cleaned_csv.read_csv(spark, path, C.cleaned_schema_for(["id", "description", "location"]))
    got = {r["id"]: r for r in back.collect()}
    assert got[1]["description"] == ' a, "b"\nc '
    assert got[1]["location"] == "  padded  "
    assert got[2]["description"] is None


def test_encode_for_jdbc_laws(spark, sf001):
    table = _cleaned_with_id(spark, sf001)
    encoded = jdbc.encode_for_jdbc(table)
    for f in FLAG_COLUMNS:
        assert dict(encoded.dtypes)[f] == "tinyint"
    values = {r[0] for r in encoded.select(F.explode(F.array(*FLAG_COLUMNS))).distinct().collect()}
    assert values <= {0, 1, None}
    decoded = jdbc.decode_flags(encoded)
    assert_same_multiset(spark_rows(decoded), spark_rows(table), "decoded")


def test_load_appends_and_verifies(spark, sf0001):
    table = _cleaned_with_id(spark, sf0001)
    location = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/db"
    first = catalog.load(spark, table, "load_test", location=location)
    assert first.verified and first.rows_before == 0 and first.rows_added == first.source_rows
    second = catalog.load(spark, table, "load_test", location=location)
    assert second.verified and second.rows_after == 2 * first.source_rows
    spark.sql("DROP DATABASE load_test CASCADE")


def test_export_ingest_equals_cleaning_the_parsed_records(spark, odd):
    ingested = jobs.ingest_csv_exports(spark, odd)
    parsed = jobs.read_stop_exports(spark, odd).drop("file_name")
    expected = C.clean_records(parsed, T.make_aliases(spark, odd), T.color_aliases(spark, odd))
    assert ingested.select("id").distinct().count() == ingested.count()
    assert_same_multiset(spark_rows(ingested.drop("id")), spark_rows(expected), "ingest")


def test_export_filtered_csv_matches_brute_force(spark, sf001):
    sets = T.filter_sets(spark, sf001).orderBy("filter_id").collect()
    cleaned = analytics.cleaned(spark, sf001).collect()
    for row in sets[:3]:
        got = jobs.export_filtered_csv(spark, sf001, row["filter_id"])
        f = FL.Filters.from_row(row)

        def keep(r):
            if f.date_from is not None and f.date_to is not None:
                if r["date_of_stop"] is None or not f.date_from <= r["date_of_stop"] <= f.date_to:
                    return False
            return all(not vals or r[facet] in vals for facet, vals in f.values.items())
        expected = normalise([tuple(r[c] for c in EXPLORER_COLUMNS) for r in cleaned if keep(r)])
        assert_same_multiset(spark_rows(got), expected, f"export {row['filter_id']}")


def test_unknown_filter_exports_nothing(spark, sf0001):
    assert jobs.export_filtered_csv(spark, sf0001, -12345).count() == 0


def test_paging_tiles_the_rows(spark, sf0001):
    df = FL.select_columns(analytics.cleaned(spark, sf0001))
    n = df.count()
    pages = FL.page_count(n, 500)
    got = []
    for p in range(1, pages + 1):
        got += spark_rows(FL.paginate(df, p, 500, ["date_of_stop"]))
    assert_same_multiset(got, spark_rows(df), "pages")
    assert FL.page_count(0, 50) == 1 and FL.page_count(50, 50) == 1 and FL.page_count(51, 50) == 2
    assert os.path.exists(sf0001)


def test_date_filter_drops_undated_rows(spark, sf0001):
    df = analytics.cleaned(spark, sf0001)
    lo, hi = FL.date_bounds(df).first()
    kept = FL.filter_dates(df, lo, hi).count()
    assert kept == df.where(F.col("date_of_stop").isNotNull()).count()


def test_deliveries_are_loaded_once_and_in_order(spark, odd, tmp_path):
    raw = T.stop_records(spark, odd)
    aliases = T.make_aliases(spark, odd), T.color_aliases(spark, odd)
    files = sorted(map(tuple, raw.groupBy("source_file").agg(F.min("exported_at")).collect()), key=lambda r: (r[1], r[0]))
    seen, expected, total = set(), [], 0
    rows = {}
    for r in C.null_record_tokens(raw, keep=["source_file"]).collect():
        rows.setdefault(r["source_file"], []).append(tuple(r[c] for c in C.RECORD_COLUMNS))
    for name, _ in files:
        distinct = set(rows[name])
        total += len(distinct - seen)
        expected.append((name, len(rows[name]), len(rows[name]) - len(distinct), len(distinct & seen), len(distinct - seen), total))
        seen |= distinct
    # The first half arrives, then the rest alone, then everything again.
    early = [name for name, _ in files[: len(files) // 2]]
    got = []
    for part in (raw.where(F.col("source_file").isin(early)), raw.where(~F.col("source_file").isin(early)), raw):
        got.append(spark_rows(deliveries.load_deliveries(part, *aliases, "deliveries_test", str(tmp_path / "db"))))
    assert sorted(got[0] + got[1]) == sorted(expected) and got[2] == []
    table = spark.table("deliveries_test.violations")
    assert table.select("id").distinct().count() == table.count()
    assert_same_multiset(spark_rows(table.drop("id", catalog.LOAD)), spark_rows(C.clean_records(raw, *aliases)), "table")
    # The daily summary, from each load's counts, equals one over all records, at every load.
    changed = deliveries.summary_after_each_load(spark, "deliveries_test").drop("exported_at").collect()
    for count in (1, len(files) // 2, len(files)):
        names = [name for name, _ in files[:count]]
        latest = {r.date_of_stop: tuple(r)[1:] for name in names for r in changed if r.source_file == name}
        assert sorted(latest.values(), key=str) == sorted(spark_rows(daily_summary(table.where(F.col(catalog.LOAD).isin(names)))), key=str)
    assert_same_multiset(spark_rows(deliveries.current_daily_summary(spark, "deliveries_test")), spark_rows(daily_summary(table)), "days")
    # What a failed run published before its records is replaced.
    keys = "deliveries_test.record_keys"
    catalog.publish(spark, keys, {early[0]: str(tmp_path / "lost")})
    assert spark.table(keys).where(F.col(catalog.LOAD) == early[0]).count() == 0
    spark.sql("DROP DATABASE deliveries_test CASCADE")


def test_a_second_run_replaces_the_dataset(spark, sf0001, tmp_path):
    raw, aliases = T.stop_records(spark, sf0001), (T.make_aliases(spark, sf0001), T.color_aliases(spark, sf0001))
    target = str(tmp_path / "violations")
    jobs.clean_job(raw, *aliases, target)
    fewer = raw.where(F.col("date_of_stop").endswith("/2020"))
    report = jobs.clean_job(fewer, *aliases, target)
    assert 0 < report["rows_kept"] == report["table"].count() == spark.read.parquet(target).count()


def test_other_columns_are_conformed(spark, tmp_path):
    rows = spark.createDataFrame([("s1", "2015", "2020-01-02", "x"), ("s2", None, None, "y")], "SeqID string, year string, date_of_stop string, other string")
    report = catalog.load(spark, rows, "conform_test", location=str(tmp_path / "db"))
    assert (report.rows_added, report.verified) == (2, True)
    table = spark.table("conform_test.violations")
    assert sorted(map(tuple, table.select("seq_id", "vehicle_year", F.col("date_of_stop").cast("string"), "make").collect())) == [
        ("s1", 2015, "2020-01-02", None), ("s2", None, None, None)]
    spark.sql("DROP DATABASE conform_test CASCADE")
