"""What jobs store and exchange on the way to their results stays small."""

from __future__ import annotations

from pyspark.sql import functions as F

from patrolbook.plans import analytics, jobs


def _digest(df):
    return df.agg(F.count(F.lit(1)), F.sum(F.xxhash64(*sorted(df.columns)).cast("decimal(38,0)"))).first()


def test_cleaned_records_are_stored_where_they_are(spark, sf0001):
    stored = analytics.cleaned(spark, sf0001)
    assert not [f for f in stored.inputFiles() if "year_of_stop=" in f]
    assert _digest(stored) == _digest(analytics.cleaned(spark, sf0001, materialize=False))


def test_cleaned_csv_is_compressed(spark, sf0001):
    back = jobs.read_cleaned_csv(spark, sf0001)
    assert back.inputFiles() and all(f.endswith(".csv.gz") for f in back.inputFiles())
    assert back.count() == analytics.cleaned(spark, sf0001).count()
